"""Jobs that replay the dataset through a streaming query.

The input arrives in several batches. After each batch, the query starts, resumes from its
checkpoint, processes the new data and stops, as it would under a scheduler.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.jobs.dataset import Dataset
from playmart.operators.joins import lookup_join
from playmart.operators.keys import flag_new_keys
from playmart.reports.wide import with_attributes
from playmart.schemas import LINEAGE_COLUMNS
from playmart.scratch import ScratchDir
from playmart.sources.archive import restore_tree
from playmart.streaming import counts, levels, matches, stretches
from playmart.streaming.loads import stream_file_tree
from playmart.streaming.runner import Schedule, split_into_batches
from playmart.warehouse.specs import ARTISTS, SONGPLAYS, SONGS, TIME, USERS
from playmart.warehouse.store import Warehouse

N_DELIVERIES = 3


class StreamSourceDir:
    """A temporary source directory that receives ``rows`` as Parquet batches in ``order_by`` order."""

    def __init__(self, rows: DataFrame, order_by: Column):
        self._folder = ScratchDir(rows.sparkSession).folder
        self._deliveries = split_into_batches(rows, order_by, N_DELIVERIES)
        self.stream = rows.sparkSession.readStream.schema(rows.schema).parquet(
            self._folder
        )

    def arrivals(self) -> Iterator[None]:
        """Append the next batch to the source directory on each iteration."""
        for batch in self._deliveries:
            yield batch.write.mode("append").parquet(self._folder)


def incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log files into the stored tables, and return the inserted plays."""
    data = Dataset(spark, data_dir)
    warehouse = data.sandbox(SONGS, SONGPLAYS, USERS, TIME)
    _replay_tree(data, warehouse, "log")
    new_plays = warehouse.read(SONGPLAYS).join(
        data.stored(SONGPLAYS), [*SONGPLAYS.key], "left_anti"
    )
    return with_attributes(new_plays, warehouse.read, ["user_level", "weekday"])


def stream_catalog_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the catalog files into the stored tables, and return the inserted songs."""
    data = Dataset(spark, data_dir)
    warehouse = data.sandbox(SONGS, ARTISTS)
    _replay_tree(data, warehouse, "song")
    new_songs = warehouse.read(SONGS).join(data.stored(SONGS), "song_id", "left_anti")
    artists = warehouse.read(ARTISTS).select(
        "artist_id", F.col("name").alias("artist_name")
    )
    artists = flag_new_keys(artists, data.stored(ARTISTS), "artist_id", "artist_is_new")
    songs_with_artists = lookup_join(new_songs, artists, "artist_id").fillna(
        False, "artist_is_new"
    )
    return songs_with_artists.select(*SONGS.names, "artist_name", "artist_is_new")


def stream_late_catalog_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both plays and catalog records, and return the final song match for each play."""
    data = Dataset(spark, data_dir)
    warehouse = data.sandbox()
    config = _create_schedule(spark)
    events = _create_file_source(data.events, "line_no", "page", "song", "length")
    records = _create_file_source(data.records, "song_id", "title", "duration")
    for _ in zip(events.arrivals(), records.arrivals()):
        matches.follow_matches(
            warehouse, events.stream, records.stream, config
        ).awaitTermination()
    return warehouse.read(matches.PLAY_MATCHES).select(*LINEAGE_COLUMNS, "song_id")


def stream_user_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log, and return each user's current subscription level."""
    data = Dataset(spark, data_dir)
    warehouse = data.sandbox()
    config = _create_schedule(spark)
    events = _create_file_source(data.events, "line_no", "ts", "userid", "level")
    for _ in events.arrivals():
        levels.follow_levels(warehouse, events.stream, config).awaitTermination()
    return warehouse.read(levels.CURRENT_LEVELS)


def stream_hourly_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log, and return play and listener counts per hour of event time."""
    data = Dataset(spark, data_dir)
    warehouse = data.sandbox()
    config = _create_schedule(spark)
    events = _create_file_source(data.events, "ts", "userid", "page")
    for _ in events.arrivals():
        counts.follow_hourly_plays(warehouse, events.stream, config).awaitTermination()
    return warehouse.read(counts.HOURLY_PLAYS)


def stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log, and return each user's listening sessions, split on inactivity gaps."""
    data = Dataset(spark, data_dir)
    warehouse = data.sandbox()
    config = _create_schedule(spark)
    events = _create_file_source(data.events, "ts", "userid", "page")
    for _ in events.arrivals():
        stretches.follow_stretches(warehouse, events.stream, config).awaitTermination()
    return warehouse.read(stretches.LISTENING_SESSIONS)


def stream_trending_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored plays, and return the top five artists per seven-day sliding window."""
    data = Dataset(spark, data_dir)
    warehouse = data.sandbox()
    config = _create_schedule(spark)
    artists = data.stored(ARTISTS)
    play_date = F.col("start_time").cast("date")
    plays = StreamSourceDir(
        data.stored(SONGPLAYS).select("start_time", "artist_id"), play_date
    )
    for _ in plays.arrivals():
        counts.follow_trending_artists(
            warehouse, plays.stream, artists, config
        ).awaitTermination()
    return warehouse.read(counts.TRENDING_ARTISTS)


def _create_schedule(spark: SparkSession) -> Schedule:
    return Schedule(ScratchDir(spark).path("checkpoint"))


def _create_file_source(records: DataFrame, *columns: str) -> StreamSourceDir:
    return StreamSourceDir(records.select("file_path", *columns), F.col("file_path"))


def _replay_tree(data: Dataset, warehouse: Warehouse, tree: str) -> None:
    root = ScratchDir(data.spark).folder
    config = _create_schedule(data.spark)
    for batch in split_into_batches(
        data.table(f"{tree}_lines"), F.col("file_path"), N_DELIVERIES
    ):
        stream_file_tree(
            warehouse, tree, restore_tree(batch, root), config
        ).awaitTermination()
