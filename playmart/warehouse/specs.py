"""Table specifications, including the star schema definitions."""

from collections.abc import Collection
from dataclasses import dataclass, field, replace

from pyspark.sql import Column
from pyspark.sql import functions as F

from playmart.functions.values import column, quote_name


@dataclass(frozen=True)
class ByMonth:
    """Monthly partitioning on a timestamp column, with partition values like 201901."""

    source: str
    name: str = "year_month"

    def value(self, timestamp: Column | None = None) -> Column:
        """Return the partition value for ``timestamp``, which defaults to the source column."""
        day = (column(self.source) if timestamp is None else timestamp).cast("date")
        return F.year(day) * 100 + F.month(day)


@dataclass(frozen=True)
class ByDay:
    """Daily partitioning on a timestamp column, with partition values like 20190131."""

    source: str
    name: str = "year_month_day"

    def value(self, timestamp: Column | None = None) -> Column:
        """Return the partition value for ``timestamp``, which defaults to the source column."""
        day = (column(self.source) if timestamp is None else timestamp).cast("date")
        return F.year(day) * 10_000 + F.month(day) * 100 + F.dayofmonth(day)


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and constraints. Parquet has no keys or length limits, so writers enforce them.

    ``columns`` maps names to Spark SQL types, and ``max_lengths`` is measured in code points. The
    partition column is derived at write time and is not part of ``columns``.
    """

    name: str
    columns: dict[str, str]
    key: tuple[str, ...] = ()
    max_lengths: dict[str, int] = field(default_factory=dict)
    partitioning: ByMonth | ByDay | None = None

    @property
    def names(self) -> list[str]:
        return list(self.columns)

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{quote_name(name)} {data_type}"
            for name, data_type in self.columns.items()
        )

    def named(self, name: str) -> "TableSpec":
        return replace(self, name=name)

    def restricted_to(self, names: Collection[str]) -> "TableSpec":
        """Return a copy with only the key columns, the named columns and their constraints."""
        columns = {
            name: data_type
            for name, data_type in self.columns.items()
            if name in (*self.key, *names)
        }
        limits = {
            name: limit for name, limit in self.max_lengths.items() if name in columns
        }
        return replace(self, columns=columns, max_lengths=limits)

    def unconstrained(self) -> "TableSpec":
        """Return a copy without the primary key or length limits."""
        return replace(self, key=(), max_lengths={})


SONGPLAYS = TableSpec(
    "songplays",
    {
        "start_time": "timestamp_ntz",
        "user_id": "bigint",
        "level": "string",
        "song_id": "string",
        "artist_id": "string",
        "session_id": "bigint",
        "location": "string",
        "user_agent": "string",
    },
    key=("start_time", "user_id"),
    max_lengths={"song_id": 64, "artist_id": 64},
    partitioning=ByMonth("start_time"),
)

USERS = TableSpec(
    "users",
    {
        "user_id": "bigint",
        "first_name": "string",
        "last_name": "string",
        "gender": "string",
        "level": "string",
    },
    key=("user_id",),
    max_lengths={"first_name": 64, "last_name": 64, "gender": 1, "level": 32},
)

SONGS = TableSpec(
    "songs",
    {
        "song_id": "string",
        "title": "string",
        "artist_id": "string",
        "year": "int",
        "duration": "double",
    },
    key=("song_id",),
    max_lengths={"song_id": 64, "title": 256, "artist_id": 64},
)

ARTISTS = TableSpec(
    "artists",
    {
        "artist_id": "string",
        "name": "string",
        "location": "string",
        "latitude": "double",
        "longitude": "double",
    },
    key=("artist_id",),
    max_lengths={"artist_id": 64, "name": 256, "location": 256},
)

# One row per distinct play timestamp (in milliseconds), so this dimension grows with the fact table.
TIME = TableSpec(
    "time",
    {
        "start_time": "timestamp_ntz",
        "hour": "int",
        "day": "int",
        "week": "int",
        "month": "int",
        "year": "int",
        "weekday": "int",
    },
    key=("start_time",),
    partitioning=ByMonth("start_time"),
)

STAR_TABLES = (SONGPLAYS, USERS, SONGS, ARTISTS, TIME)

# Records that parsed but were rejected by the target table, stored as JSON. Two batches may reuse a
# file path, so the content is part of the key both here and in the quarantine table.
REJECTS = TableSpec(
    "rejects",
    {
        "table_name": "string",
        "file_path": "string",
        "line_no": "bigint",
        "reason": "string",
        "record": "string",
    },
    key=("table_name", "file_path", "line_no", "record"),
)

# Input lines that failed to parse. The ID is a hash of the line and its location; repairs reference it.
QUARANTINE = TableSpec(
    "quarantine",
    {
        "quarantine_id": "bigint",
        "tree": "string",
        "file_path": "string",
        "line_no": "bigint",
        "reason": "string",
        "bad_field": "string",
        "body": "string",
    },
    key=("quarantine_id", "tree", "file_path", "line_no"),
)


def rejected_files_spec(target: TableSpec) -> TableSpec:
    """Return the spec for the table of files rejected by a bulk load into ``target``."""
    columns = {"file_path": "string", "reason": "string", "n_bad_records": "bigint"}
    return TableSpec(f"{target.name}_refused_files", columns, key=("file_path",))


def seen_plays_spec(name: str) -> TableSpec:
    """Return the spec for a table of play keys, used by streams to deduplicate redelivered events.

    The table grows without bound, so it is stored in Parquet rather than in the executors' state
    stores. Each batch reads only the daily partitions it affects.
    """
    columns = {key_col: SONGPLAYS.columns[key_col] for key_col in SONGPLAYS.key}
    return TableSpec(name, columns, SONGPLAYS.key, partitioning=ByDay("start_time"))
