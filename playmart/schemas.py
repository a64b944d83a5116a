"""Schemas for raw catalog records and log events, using the source JSON field names.

Parsed records have the two ``LINEAGE_COLUMNS`` followed by these fields with lowercase names.
"""

from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructType

# A record's source file and line. Sorting by these columns gives source order, which determines
# the first record when deduplicating by key.
LINEAGE_COLUMNS = ("file_path", "line_no")

SONG_SCHEMA = (
    StructType()
    .add("num_songs", IntegerType())
    .add("artist_id", StringType())
    .add("artist_latitude", DoubleType())
    .add("artist_longitude", DoubleType())
    .add("artist_location", StringType())
    .add("artist_name", StringType())
    .add("song_id", StringType())
    .add("title", StringType())
    .add("duration", DoubleType())
    .add("year", IntegerType())
)

LOG_SCHEMA = (
    StructType()
    .add("artist", StringType())
    .add("auth", StringType())
    .add("firstName", StringType())
    .add("gender", StringType())
    .add("itemInSession", IntegerType())
    .add("lastName", StringType())
    .add("length", DoubleType())
    .add("level", StringType())
    .add("location", StringType())
    .add("method", StringType())
    .add("page", StringType())
    .add("registration", DoubleType())
    .add("sessionId", LongType())
    .add("song", StringType())
    .add("status", IntegerType())
    .add("ts", LongType())
    .add("userAgent", StringType())
    .add("userId", StringType())
)

TREE_SCHEMAS = {"song": SONG_SCHEMA, "log": LOG_SCHEMA}
