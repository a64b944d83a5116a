"""A warehouse backed by a Spark database of managed Parquet tables.

Inserts only append files, which become visible when the job commits. Updates stage the new data
alongside the old and then swap it in. There are no cross-table transactions, and each table assumes
a single writer at a time. Every public write method keeps the primary key non-null and unique.
"""

import json
import uuid
from collections.abc import Callable, Iterable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from playmart.functions.times import time_literal
from playmart.functions.values import column, quote_name
from playmart.operators.keys import keep_first
from playmart.operators.rows import require_columns, union_batches
from playmart.scratch import ScratchDir
from playmart.warehouse.constraints import (
    ConstraintError,
    enforce_constraints,
    enforce_new_keys,
    enforce_unique_keys,
    violations,
    cast_key_columns,
)
from playmart.warehouse.specs import STAR_TABLES, TableSpec

_KEY_PROPERTY = "playmart.key"
_LENGTHS_PROPERTY = "playmart.max_lengths"
# A filter with more ranges than this costs more to plan and evaluate than it saves.
_MAX_KEY_RANGES = 64
# Above this input size, an extra shuffle produces files with non-overlapping key ranges.
LARGE_WRITE_BYTES = 256 * 2**20


class Warehouse:
    """Manages the tables of one database.

    A new database gets its own directory, ``<location>/<database>.db``, so dropping it affects
    nothing else in ``location``. The location defaults to Spark's warehouse directory.
    """

    def __init__(self, spark: SparkSession, database: str, location: str | None = None):
        self.spark = spark
        self.database = database
        self.location = location

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Return a uniquely named warehouse in the shared scratch directory, deleted on application exit.

        Use a session without a metastore so that no catalog entry is left behind.
        """
        return cls(spark, f"playmart_{uuid.uuid4().hex}", ScratchDir(spark).folder)

    def qualified(self, spec: TableSpec) -> str:
        """Return the quoted, database-qualified table name for use in ``spark.sql``."""
        return f"{quote_name(self.database)}.{quote_name(spec.name)}"

    # DDL and metadata

    def create_database(self, recreate: bool = False) -> None:
        """Create the database if it is missing; ``recreate`` first drops it with all its tables."""
        name = quote_name(self.database)
        if recreate:
            self.spark.sql(f"DROP DATABASE IF EXISTS {name} CASCADE")
        location_clause = (
            " LOCATION " + _sql_literal(f"{self.location}/{self.database}.db")
            if self.location
            else ""
        )
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {name}{location_clause}")

    def create_tables(self, specs: Iterable[TableSpec] = STAR_TABLES) -> None:
        """Create missing tables, or restore them from the backup left by an interrupted swap."""
        self.create_database()
        tables_df = self.spark.sql(f"SHOW TABLES IN {quote_name(self.database)}")
        existing_tables = {row.tableName for row in tables_df.collect()}
        for spec in specs:
            if spec.name.lower() in existing_tables:
                continue
            if _previous_version_spec(spec).name.lower() in existing_tables:
                self._rename(_previous_version_spec(spec), spec)
            else:
                self._create(spec)

    def create_view(self, spec: TableSpec, query: str) -> None:
        """Create or replace a view of ``query``, named after ``spec``."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(spec)} AS {query}")

    def drop_tables(self, specs: Iterable[TableSpec] = STAR_TABLES) -> None:
        for spec in specs:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(spec)}")

    def reset(self, recreate_database: bool = False) -> None:
        """Drop and recreate the five star schema tables. Others are kept unless the database is recreated."""
        self.create_database(recreate_database)
        self.drop_tables([*map(_previous_version_spec, STAR_TABLES), *STAR_TABLES])
        self.create_tables()

    def clone_empty(self, spec: TableSpec, name: str) -> TableSpec:
        """Create an empty table with the schema and constraints of ``spec``."""
        clone = spec.named(name)
        self._create(clone)
        return clone

    def truncate(self, spec: TableSpec) -> None:
        """Remove all rows and keep the table definition."""
        self.spark.sql(f"TRUNCATE TABLE {self.qualified(spec)}")

    def properties(self, spec: TableSpec) -> dict[str, str]:
        return dict(
            self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified(spec)}").collect()
        )

    def describe(self, specs: Iterable[TableSpec] = STAR_TABLES) -> DataFrame:
        """Return one row of catalog metadata per column of each table, with the table's row count."""
        return union_batches(self._describe(spec) for spec in specs)

    # Reads

    def read(self, spec: TableSpec) -> DataFrame:
        table_df = self.spark.table(self.qualified(spec))
        return (
            table_df
            if spec.partitioning is None
            else table_df.drop(spec.partitioning.name)
        )

    def read_between(
        self, spec: TableSpec, start: datetime, end: datetime
    ) -> DataFrame:
        """Read a partitioned table from ``start`` to ``end`` inclusive, pruning all other partitions."""
        partitioning = spec.partitioning
        bounds = [time_literal(start), time_literal(end)]
        partition_predicate = column(partitioning.name).between(
            *map(partitioning.value, bounds)
        )
        return self._read_where(
            spec, partition_predicate & column(partitioning.source).between(*bounds)
        )

    def read_near(self, spec: TableSpec, rows: DataFrame) -> DataFrame:
        """Read only the partitions that ``rows`` belong to, in full.

        The cost of a batch then scales with the affected partitions rather than the full history.
        """
        if not self._has_partitions(spec):
            return self.read(spec)
        affected_partitions = {
            row[0]
            for row in rows.select(spec.partitioning.value()).distinct().collect()
        }
        return self._read_where(spec, _partition_filter(spec, affected_partitions))

    def read_around(self, spec: TableSpec, rows: DataFrame) -> DataFrame:
        """Read the existing rows within the key range of ``rows`` in each affected partition.

        The range filter uses the first key column and is pushed down to the scan for data skipping.
        """
        if not self._has_partitions(spec):
            return self.read(spec)
        leading_key = column(spec.key[0])
        key_type = spec.columns[spec.key[0]]
        bounds = [F.min(leading_key).cast("string"), F.max(leading_key).cast("string")]
        key_ranges = rows.groupBy(spec.partitioning.value()).agg(*bounds).collect()
        partition_predicate = _partition_filter(
            spec, {partition for partition, *_ in key_ranges}
        )
        if len(key_ranges) > _MAX_KEY_RANGES:
            return self._read_where(spec, partition_predicate)
        range_predicates = [
            f"{quote_name(spec.key[0])} BETWEEN CAST({_sql_literal(low)} AS {key_type}) AND CAST({_sql_literal(high)} AS {key_type})"
            for _, low, high in key_ranges
            if low is not None
        ]
        return self._read_where(
            spec, partition_predicate & F.expr(" OR ".join(range_predicates) or "false")
        )

    def new_rows(
        self, spec: TableSpec, rows: DataFrame, order: Sequence[str] = ()
    ) -> DataFrame:
        """Return the first row by ``order`` for each non-null key that is not yet in the table."""
        key = _get_key_columns(spec)
        existing_keys_df = self.read_around(spec, rows).select(*map(quote_name, key))
        return keep_first(rows, key, order).join(existing_keys_df, key, "left_anti")

    # Inserts

    def append(self, spec: TableSpec, rows: DataFrame) -> int:
        """Append all rows or none, matching columns by name, and return the number written.

        The write fails fast on a null, duplicate or existing key, or on a type or length violation.
        :meth:`insert` makes an extra pass to report every violation.
        """
        rows = enforce_constraints(rows, spec)
        if spec.key:
            rows = enforce_new_keys(
                enforce_unique_keys(rows, spec), spec, self.read_around(spec, rows)
            )
        return self._write(spec, rows)

    def insert(
        self, spec: TableSpec, rows: DataFrame, order: Sequence[str] = ()
    ) -> int:
        """Insert all rows, or insert none and raise a ``ConstraintError`` listing every violation.

        Violations identify a row by its ``order`` columns, or by a generated ``row_id``.
        """
        scratch = ScratchDir(self.spark)
        if not order:
            order = ["row_id"]
            rows = scratch.save(
                rows.withColumn("row_id", F.monotonically_increasing_id())
            )
        violations_df = violations(rows, spec, self.read(spec), order)
        violations_df, metrics = scratch.save_and_measure(
            violations_df, count=F.count("*")
        )
        if metrics["count"]:
            raise ConstraintError(spec.name, metrics["count"], violations_df)
        with scratch:
            return self._write(spec, enforce_constraints(rows, spec))

    def insert_ignore(
        self,
        spec: TableSpec,
        rows: DataFrame,
        order: Sequence[str] = (),
        complete: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> int:
        """Insert the first row for each new key and return the number written. Replays are idempotent.

        ``complete`` can add expensive columns to just the new rows; it must return each row exactly once.
        """
        new_df = self.new_rows(spec, cast_key_columns(rows, spec), order)
        return self._write(spec, enforce_constraints(complete(new_df), spec))

    # Updates and overwrites

    def upsert(
        self, spec: TableSpec, rows: DataFrame, update: Sequence[str] | None = None
    ) -> int:
        """Insert rows with new keys and overwrite the ``update`` columns of existing rows, even with null.

        All columns are overwritten by default. A duplicate key in ``rows`` fails the job.
        Returns the number of rows inserted.
        """
        key = _get_key_columns(spec)
        non_key_cols = [name for name in spec.names if name not in key]
        update = non_key_cols if update is None else update
        rows = enforce_constraints(rows, spec)
        require_columns(rows, update)
        old, new = F.col("_old"), F.col("_new")
        merged_cols = [
            (F.coalesce(new, old) if name in update else F.coalesce(old, new))[
                name
            ].alias(name)
            for name in non_key_cols
        ]
        existing_df = self.read_near(spec, rows)
        n_before = existing_df.count()
        joined_df = _pack_non_key_columns(existing_df, key, "_old").join(
            _pack_non_key_columns(enforce_unique_keys(rows, spec), key, "_new"),
            key,
            "full",
        )
        return (
            self._overwrite(spec, joined_df.select(*map(column, key), *merged_cols))
            - n_before
        )

    def update(self, spec: TableSpec, updates_df: DataFrame) -> None:
        """Update matching rows with the columns present in ``updates_df``. No rows are inserted.

        ``updates_df`` must have unique keys and include the table's partitioning source column.
        """
        key = _get_key_columns(spec)
        update_spec = spec.restricted_to(updates_df.columns)
        updates_df = enforce_constraints(updates_df, update_spec)
        new = F.col("_new")
        updated_cols = {
            name: F.when(new.isNull(), column(name)).otherwise(new[name])
            for name in update_spec.names
            if name not in key
        }
        existing_df = self.read_near(spec, updates_df)
        joined_df = existing_df.join(
            _pack_non_key_columns(
                enforce_unique_keys(updates_df, update_spec), key, "_new"
            ),
            key,
            "left",
        )
        self._overwrite(spec, joined_df.withColumns(updated_cols))

    def replace(self, spec: TableSpec, rows: DataFrame) -> None:
        """Overwrite the entire table with ``rows``, which may be derived from the table itself.

        The rows are written to a staging table that is then renamed, so a failed job leaves the
        table unchanged.
        """
        self._swap_in(spec, enforce_unique_keys(enforce_constraints(rows, spec), spec))

    def publish(self, spec: TableSpec, rows: DataFrame) -> DataFrame:
        """Create or replace a derived table and return a DataFrame that reads from it."""
        self.create_database()
        self.replace(spec, rows)
        return self.read(spec)

    def replace_partitions(self, spec: TableSpec, rows: DataFrame) -> None:
        """Overwrite only the partitions that ``rows`` belong to (dynamic partition overwrite).

        Old files are deleted only when the job commits. An unpartitioned table is replaced entirely.
        """
        self._overwrite(
            spec, enforce_unique_keys(enforce_constraints(rows, spec), spec)
        )

    def compact(self, spec: TableSpec) -> None:
        """Compact the small files left by incremental loads, without changing any rows.

        The new files have non-overlapping key ranges, so later loads can skip most of them.
        """
        rows = self.read(spec)
        self._swap_in(
            spec,
            (
                _repartition_by_key_range(rows, spec)
                if spec.key
                else rows.hint("rebalance")
            ),
        )

    def _overwrite(self, spec: TableSpec, rows: DataFrame) -> int:
        return (
            self._swap_in(spec, rows)
            if spec.partitioning is None
            else self._write(spec, rows, overwrite=True)
        )

    def _swap_in(self, spec: TableSpec, rows: DataFrame) -> int:
        staging_spec = spec.named(f"{spec.name}__next")
        backup_spec = _previous_version_spec(spec)
        self.drop_tables([staging_spec])
        self._create(staging_spec)
        try:
            n_rows = self._write(staging_spec, rows)
        except Exception:
            self.drop_tables([staging_spec])
            raise
        if self.spark.catalog.tableExists(self.qualified(spec)):
            self.drop_tables([backup_spec])
            self._rename(spec, backup_spec)
        self._rename(staging_spec, spec)
        self.drop_tables([backup_spec])
        return n_rows

    def _create(self, spec: TableSpec) -> None:
        properties = {
            _KEY_PROPERTY: json.dumps(spec.key),
            _LENGTHS_PROPERTY: json.dumps(spec.max_lengths),
        }
        properties_sql = ", ".join(
            f"{_sql_literal(k)} = {_sql_literal(v)}" for k, v in properties.items()
        )
        partition_clause = ""
        if spec.partitioning is not None:
            partition_col = quote_name(spec.partitioning.name)
            partition_clause = f"OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY ({partition_col} int)"
        self.spark.sql(
            f"CREATE TABLE {self.qualified(spec)} ({spec.ddl}) USING parquet {partition_clause} "
            f"TBLPROPERTIES ({properties_sql})"
        )

    def _rename(self, spec: TableSpec, target_spec: TableSpec) -> None:
        self.spark.sql(
            f"ALTER TABLE {self.qualified(spec)} RENAME TO {self.qualified(target_spec)}"
        )

    def _write(self, spec: TableSpec, rows: DataFrame, overwrite: bool = False) -> int:
        rows = rows.select(*map(quote_name, spec.names))
        if (partitioning := spec.partitioning) is not None:
            if spec.key and _estimate_input_bytes(rows) > LARGE_WRITE_BYTES:
                rows = _repartition_by_key_range(rows, spec)
            # The writer has to sort by partition anyway; the second sort key tightens min/max statistics.
            rows = rows.withColumn(partitioning.name, partitioning.value())
            rows = rows.sortWithinPartitions(partitioning.name, partitioning.source)
        observation = Observation()
        rows = rows.observe(observation, F.count("*").alias("count"))
        rows.write.insertInto(self.qualified(spec), overwrite)
        if rows.sparkSession is not self.spark:
            # A micro-batch runs in its own SparkSession, so this session's cached file listing is stale.
            self.spark.catalog.refreshTable(self.qualified(spec))
        return observation.get["count"]

    def _has_partitions(self, spec: TableSpec) -> bool:
        if spec.partitioning is None:
            return False
        return bool(self.spark.sql(f"SHOW PARTITIONS {self.qualified(spec)}").collect())

    def _read_where(self, spec: TableSpec, condition: Column) -> DataFrame:
        return (
            self.spark.table(self.qualified(spec))
            .filter(condition)
            .drop(spec.partitioning.name)
        )

    def _describe(self, spec: TableSpec) -> DataFrame:
        table_df = self.read(spec)
        properties = self.properties(spec)
        key = json.loads(properties.get(_KEY_PROPERTY, "[]"))
        max_lengths = json.loads(properties.get(_LENGTHS_PROPERTY, "{}"))
        column_metadata = [
            {
                "table_name": spec.name,
                "column_no": position,
                "column_name": name,
                "data_type": data_type,
                "max_length": max_lengths.get(name),
                "is_key": name in key,
            }
            for position, (name, data_type) in enumerate(table_df.dtypes, start=1)
        ]
        metadata_array = F.from_json(
            F.lit(json.dumps(column_metadata)),
            "array<struct<table_name string, column_no int, column_name string, "
            "data_type string, max_length int, is_key boolean>>",
        )
        return table_df.agg(F.count("*").alias("n_rows")).select(
            F.inline(metadata_array), "n_rows"
        )


def _partition_filter(spec: TableSpec, numbers: set[int | None]) -> Column:
    partition_col = column(spec.partitioning.name)
    predicate = partition_col.isin(sorted(numbers - {None}))
    return predicate | partition_col.isNull() if None in numbers else predicate


def _repartition_by_key_range(rows: DataFrame, spec: TableSpec) -> DataFrame:
    key = list(map(column, spec.key))
    return rows.repartitionByRange(*key).sortWithinPartitions(*key)


def _estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the input size of ``rows`` from plan statistics, ignoring sources of unknown size."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        int(str(leaves.apply(i).computeStats().sizeInBytes()))
        for i in range(leaves.size())
    )
    return sum(size for size in sizes if size < 2**63 - 1)


def _pack_non_key_columns(rows: DataFrame, key: list[str], name: str) -> DataFrame:
    """Select the key and a struct of the other columns. After an outer join, a null struct means no match."""
    non_key_cols = [
        column(col_name) for col_name in rows.columns if col_name not in key
    ]
    return rows.select(*map(column, key), F.struct(*non_key_cols).alias(name))


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _previous_version_spec(spec: TableSpec) -> TableSpec:
    return spec.named(f"{spec.name}__previous")


def _get_key_columns(spec: TableSpec) -> list[str]:
    if not spec.key:
        raise ValueError(f"Table {spec.name} has no key to compare rows by.")
    return list(spec.key)
