"""Jobs that clean, cast, filter and match raw log events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.functions.rich_text import sanitize_html
from playmart.jobs.dataset import Dataset
from playmart.operators import rows
from playmart.operators.keys import keep_first, prepare_batch
from playmart.plans.events import PLAY_PAGE, coerce_types, filter_plays
from playmart.plans.matching import (
    STRICT_MATCH_KEY,
    match_exact,
    match_fuzzy,
    songs_with_artists,
)
from playmart.schemas import LINEAGE_COLUMNS
from playmart.warehouse.specs import ARTISTS, SONGS


def sanitize_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sanitize HTML in the log's string columns, skipping the lineage columns."""
    return rows.sanitize_table(Dataset(spark, data_dir).events, skip=LINEAGE_COLUMNS)


def sanitize_rich_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sanitize full HTML pages: keep safe links, balance allowed tags and escape everything else."""
    return (
        Dataset(spark, data_dir)
        .table("pages")
        .withColumn("html", sanitize_html(F.col("html")))
    )


def sanitize_artist_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sanitize fan-written artist pages so they contain no scripts, event handlers or unsafe links."""
    return (
        Dataset(spark, data_dir)
        .table("artist_pages")
        .withColumn("html", sanitize_html(F.col("html")))
    )


def coerce_log_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the log to a typed schema, with timestamps, numeric user ids and nulls for empty strings."""
    return coerce_types(Dataset(spark, data_dir).events)


def dedupe_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate resent log events, keeping the first row per user, session and item."""
    dedup_key = ["userid", "sessionid", "iteminsession"]
    events = Dataset(spark, data_dir).events.select(
        *dedup_key, *LINEAGE_COLUMNS, "ts", "page", "level", "song"
    )
    return keep_first(events, dedup_key, LINEAGE_COLUMNS, n_rows=F.count("*"))


def prepare_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare catalog artist credits for loading: rename columns, deduplicate by id and name, and clean."""
    column_mapping = {
        "artist_id": "artist_id",
        "artist_name": "name",
        "artist_location": "location",
    }
    return prepare_batch(
        Dataset(spark, data_dir).records,
        column_mapping,
        ["artist_id", "name"],
        LINEAGE_COLUMNS,
    )


def filter_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select successful plays by paid users, without interpolating filter values into SQL."""
    conditions = {"page": PLAY_PAGE, "level": "paid", "status": 200}
    paid_plays = rows.filter_equals(Dataset(spark, data_dir).events, conditions)
    return paid_plays.select(
        *LINEAGE_COLUMNS, "ts", "userid", "artist", "song", "length"
    )


def join_song_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner-join stored songs to stored artists to add the artist name."""
    dataset = Dataset(spark, data_dir)
    return songs_with_artists(dataset.stored(SONGS), dataset.stored(ARTISTS)).select(
        *SONGS.names, "artist"
    )


def lookup_song_bulk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each play's song and artist ids in the stored catalog by title and duration."""
    dataset = Dataset(spark, data_dir)
    return match_exact(
        _select_play_lookup_keys(dataset).drop("artist"), dataset.stored(SONGS)
    ).drop(*STRICT_MATCH_KEY)


def lookup_song_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each play's song and artist ids by title, duration and artist name."""
    dataset = Dataset(spark, data_dir)
    return match_exact(
        _select_play_lookup_keys(dataset),
        dataset.stored(SONGS),
        dataset.stored(ARTISTS),
    ).drop(*STRICT_MATCH_KEY)


def lookup_song_tolerant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match plays to songs, ignoring escaping, case and spacing, with a two-second duration tolerance."""
    dataset = Dataset(spark, data_dir)
    return match_fuzzy(
        _select_play_lookup_keys(dataset).drop("artist"), dataset.stored(SONGS)
    ).drop(*STRICT_MATCH_KEY)


def _select_play_lookup_keys(dataset: Dataset) -> DataFrame:
    return filter_plays(dataset.events).select(*LINEAGE_COLUMNS, *STRICT_MATCH_KEY)
