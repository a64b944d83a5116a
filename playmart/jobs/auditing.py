"""Data quality jobs for the source data and the warehouse snapshot."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.jobs.dataset import SNAPSHOT_NAMES, Dataset
from playmart.operators.rows import union_batches, union_labelled
from playmart.plans import star
from playmart.quality import audits, deliveries, matches
from playmart.schemas import LINEAGE_COLUMNS, TREE_SCHEMAS
from playmart.warehouse.specs import ARTISTS, SONGPLAYS, SONGS, STAR_TABLES, TIME, USERS

# (referencing, referenced) table pairs. Each foreign key has the same name as the key it references.
FOREIGN_KEYS = (
    (SONGPLAYS, SONGS),
    (SONGPLAYS, ARTISTS),
    (SONGPLAYS, USERS),
    (SONGPLAYS, TIME),
    (SONGS, ARTISTS),
)


def preview_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five arbitrary rows and the row count of each stored table, to spot-check a load."""
    dataset = Dataset(spark, data_dir)
    previews = {
        name: audits.preview(dataset.table(name)) for name in SNAPSHOT_NAMES.values()
    }
    return union_labelled(previews, "table_name")


def audit_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that keys are non-null and unique in the stored tables and the raw inputs."""
    dataset = Dataset(spark, data_dir)
    table_keys = [
        *[(SNAPSHOT_NAMES[spec.name], spec.key) for spec in STAR_TABLES],
        ("song_records", "song_id"),
        ("song_records", "artist_id"),
        ("log_events", ("ts", "userid")),
    ]
    return union_batches(
        audits.audit_key(dataset.table(name), key).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name, key in table_keys
    )


def audit_star_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphaned foreign keys and unreferenced dimension rows in the stored tables."""
    dataset = Dataset(spark, data_dir)
    return union_batches(
        audits.audit_foreign_key(
            dataset.stored(source), dataset.stored(target), target.key[0]
        ).select(
            F.lit(SNAPSHOT_NAMES[source.name]).alias("table_name"),
            F.lit(target.key[0]).alias("column_name"),
            F.lit(SNAPSHOT_NAMES[target.name]).alias("target_table"),
            "*",
        )
        for source, target in FOREIGN_KEYS
    )


def audit_play_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored plays whose artist differs from the song's artist, which skews artist rankings."""
    dataset = Dataset(spark, data_dir)
    return matches.find_artist_mismatches(
        dataset.stored(SONGPLAYS), dataset.stored(SONGS)
    )


def stale_user_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored names, genders and levels that differ from the user's latest play event."""
    dataset = Dataset(spark, data_dir)
    return audits.diff_tables(
        dataset.stored(USERS), deliveries.get_latest_profiles(dataset.events), USERS.key
    )


def profile_log_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each log column for nulls, empty strings, distinct values, length and markup."""
    return audits.profile_columns(
        Dataset(spark, data_dir).events.drop(*LINEAGE_COLUMNS)
    )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the fields and value types in the raw JSON with the declared schemas."""
    dataset = Dataset(spark, data_dir)
    drift_reports = {
        tree: deliveries.detect_schema_drift(dataset.json_lines(tree), schema)
        for tree, schema in TREE_SCHEMAS.items()
    }
    return union_labelled(drift_reports, "tree")


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the log load and reconcile each file's event counts by outcome."""
    dataset = Dataset(spark, data_dir)
    return deliveries.reconcile_events(dataset.events, dataset.stored(SONGPLAYS))


def rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the load and list the records each table would reject, with the reason."""
    dataset = Dataset(spark, data_dir)
    candidates = [
        star.song_candidates(dataset.records),
        star.artist_candidates(dataset.records),
        star.get_user_candidates(dataset.events),
        star.get_play_candidates(dataset.events),
    ]
    return union_batches(rejected for _, rejected in candidates).drop("record")


def overruled_artist_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the names and locations that the catalog load discards by keeping each artist's first record."""
    candidates = star.artist_candidates(Dataset(spark, data_dir).records)
    return deliveries.find_discarded_values(candidates.accepted, ARTISTS)


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by arrival delay in days."""
    return deliveries.count_late_arrivals(Dataset(spark, data_dir).events)


def compare_match_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per day, the plays each lookup matches and those where the two load modes disagree."""
    dataset = Dataset(spark, data_dir)
    return matches.compare_modes(
        dataset.events, dataset.stored(SONGS), dataset.stored(ARTISTS)
    )


def ambiguous_catalog_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find (title, duration) join keys shared by multiple stored songs, and count the affected plays."""
    dataset = Dataset(spark, data_dir)
    return matches.find_ambiguous_matches(dataset.stored(SONGS), dataset.events)


def missing_catalog_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List played songs with no catalog match, with play and user counts and the likely cause."""
    dataset = Dataset(spark, data_dir)
    return matches.find_missing_songs(dataset.events, dataset.stored(SONGS))
