"""Jobs that report on the warehouse snapshot and the event log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.functions.times import year_bounds_millis
from playmart.jobs.dataset import Dataset
from playmart.plans import star
from playmart.reports import activity, catalog, charts, estimates, listeners, sessions
from playmart.reports.wide import with_attributes
from playmart.warehouse.specs import ARTISTS, SONGPLAYS, SONGS, TIME, USERS


def top_songs(
    spark: SparkSession, data_dir: str, year: int = 2019, k: int = 10
) -> DataFrame:
    """Return the ``k`` most played songs of a year from the warehouse."""
    data = Dataset(spark, data_dir)
    return charts.top_songs(
        *map(data.stored, (SONGPLAYS, SONGS, ARTISTS, TIME)), year, k
    )


def raw_to_top_songs(
    spark: SparkSession, data_dir: str, year: int = 2019, k: int = 10
) -> DataFrame:
    """Compute the ``k`` most played songs of a year from the raw catalog and log in one query plan."""
    data = Dataset(spark, data_dir)
    songs = star.dim_songs(data.records)
    artists = star.dim_artists(data.records)
    events = data.events.filter(F.col("ts").between(*year_bounds_millis(year)))
    return charts.most_played(star.get_play_ids(events, songs), songs, artists, k)


def count_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all-time plays by artist name and song title."""
    return charts.count_plays(
        *map(Dataset(spark, data_dir).stored, (SONGPLAYS, SONGS, ARTISTS))
    )


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize plays by joining the song, artist, user and time dimensions."""
    data = Dataset(spark, data_dir)
    return with_attributes(
        data.stored(SONGPLAYS).drop("location", "user_agent"), data.stored
    )


def weekly_song_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most played songs per week, with each song's rank in the previous week."""
    data = Dataset(spark, data_dir)
    return charts.weekly_chart(data.stored(SONGPLAYS), data.stored(SONGS))


def top_artists_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most played artists in each listener location."""
    data = Dataset(spark, data_dir)
    return charts.top_artists_by_location(data.stored(SONGPLAYS), data.stored(ARTISTS))


def artist_catalog_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each artist's catalog size and how much of the catalog has been played."""
    return catalog.artist_summary(
        *map(Dataset(spark, data_dir).stored, (ARTISTS, SONGS, SONGPLAYS))
    )


def artist_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster raw catalog artist IDs linked by shared names to identify likely duplicates."""
    return catalog.cluster_artist_ids(Dataset(spark, data_dir).records)


def plays_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays and listeners by weekday and hour."""
    data = Dataset(spark, data_dir)
    return activity.plays_by_weekday_hour(data.stored(SONGPLAYS), data.stored(TIME))


def plays_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays, listeners and songs by month, level and gender, including all subtotals."""
    data = Dataset(spark, data_dir)
    return activity.plays_cube(data.stored(SONGPLAYS), data.stored(USERS))


def peak_concurrent_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent plays per day."""
    data = Dataset(spark, data_dir)
    return activity.peak_concurrency(data.stored(SONGPLAYS), data.stored(SONGS))


def user_listening_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each user's listening activity, longest daily streak and favourite artist."""
    data = Dataset(spark, data_dir)
    return listeners.listening_summary(data.stored(USERS), data.stored(SONGPLAYS))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new users and rolling 1-, 7- and 28-day active users for each day."""
    return listeners.rolling_active_users(Dataset(spark, data_dir).stored(SONGPLAYS))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention rates, grouping users into cohorts by the week of their first play."""
    return listeners.cohort_retention(Dataset(spark, data_dir).stored(SONGPLAYS))


def user_level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history table of each user's free and paid subscription periods."""
    data = Dataset(spark, data_dir)
    return data.sandbox().publish(
        listeners.LEVEL_HISTORY, listeners.level_history(data.events)
    )


def upgrade_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the conversion funnel from free listening to upgrade page visit to first paid play."""
    return listeners.funnel(Dataset(spark, data_dir).events)


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each logged session: time span, plays, entry and exit pages, and missing events."""
    return sessions.summarize_sessions(Dataset(spark, data_dir).events)


def song_skip_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the skip rate for each song."""
    data = Dataset(spark, data_dir)
    return sessions.skip_rates(data.stored(SONGPLAYS), data.stored(SONGS))


def next_song_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute song-to-song transition probabilities within sessions, for use in autoplay."""
    return sessions.transition_probabilities(Dataset(spark, data_dir).stored(SONGPLAYS))


def similar_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find songs that co-occur in sessions, for "listeners also played" recommendations."""
    return sessions.similar_songs(Dataset(spark, data_dir).stored(SONGPLAYS))


def song_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank scores over the song transition graph."""
    return sessions.song_pagerank(Dataset(spark, data_dir).stored(SONGPLAYS))


def approx_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a listener sketch per artist and month, and estimate distinct listeners from the sketches."""
    data = Dataset(spark, data_dir)
    sketches = estimates.build_listener_sketches(data.stored(SONGPLAYS))
    return estimates.estimate_listeners(
        data.sandbox().publish(estimates.LISTENER_SKETCHES, sketches)
    )


def approx_heavy_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter songs in the raw log, using bounded memory and no catalog lookup."""
    return estimates.find_frequent_songs(Dataset(spark, data_dir).events)


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of track length for free and paid plays."""
    return estimates.length_quantiles(Dataset(spark, data_dir).events)
