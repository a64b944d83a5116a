"""Match a stream of plays to a stream of catalog records, regardless of arrival order.

A stream-stream join without a watermark would retain every play in the state store, and storing a
song ID on each play would require rewriting all of a song's plays when a late record arrives.
Instead, plays are append-only, matches are stored per title and duration, and a view joins the two.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playmart.operators.keys import keep_first
from playmart.plans.events import filter_plays
from playmart.plans.matching import MATCH_KEY
from playmart.schemas import LINEAGE_COLUMNS
from playmart.scratch import ScratchDir
from playmart.streaming.runner import Schedule
from playmart.warehouse.specs import TableSpec
from playmart.warehouse.store import Warehouse

_MATCH_KEY_COLUMNS = {"song": "string", "length": "double"}
LOGGED_PLAYS = TableSpec(
    "logged_plays", {"file_path": "string", "line_no": "bigint", **_MATCH_KEY_COLUMNS}
)
# The smallest song_id per title and duration in each micro-batch. The overall minimum is the match.
BEST_SONGS = TableSpec("best_songs", {**_MATCH_KEY_COLUMNS, "song_id": "string"})
PLAY_MATCHES = TableSpec(
    "play_matches", {**LOGGED_PLAYS.columns, "song_id": "string"}, key=LINEAGE_COLUMNS
)

# Deduplicate plays because a retried micro-batch may have appended them twice. As in
# playmart.operators.joins.lookup_join, the salt mitigates skew: it spreads null join keys across
# partitions and allows a hot key's partition to be split.
_MATCHES_SQL = """
SELECT p.file_path, p.line_no, p.song, p.length, b.song_id
FROM (SELECT DISTINCT * FROM {plays}) p
LEFT JOIN (SELECT song, length, min(song_id) AS song_id FROM {best} GROUP BY song, length) b
    ON hash(b.song) = if(p.song IS NULL OR p.length IS NULL, hash(p.file_path, p.line_no), hash(p.song))
    AND b.song = p.song AND b.length = p.length
"""


def follow_matches(
    warehouse: Warehouse,
    events: DataFrame,
    records: DataFrame,
    schedule: Schedule,
    compact_every: int = 100,
) -> StreamingQuery:
    """Maintain ``play_matches``, mapping each play to the smallest ``song_id`` with its title and duration.

    Micro-batches read no existing table data, except for a compaction that removes superseded
    matches every ``compact_every`` batches.
    """
    warehouse.create_tables([LOGGED_PLAYS, BEST_SONGS])
    table_names = {
        "plays": warehouse.qualified(LOGGED_PLAYS),
        "best": warehouse.qualified(BEST_SONGS),
    }
    warehouse.create_view(PLAY_MATCHES, _MATCHES_SQL.format(**table_names))
    candidates_df = records.filter(F.col("song_id") != "").selectExpr(
        "title AS song", "duration AS length", "song_id"
    )
    combined_df = (
        filter_plays(events)
        .select(*LINEAGE_COLUMNS, *MATCH_KEY)
        .unionByName(candidates_df, allowMissingColumns=True)
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with ScratchDir(warehouse.spark) as scratch:
            batch_df, metrics = scratch.save_and_measure(
                batch_df, offers=F.count("song_id"), plays=F.count("line_no")
            )
            if metrics["offers"]:
                new_songs_df = batch_df.filter("song_id IS NOT NULL").select(
                    *BEST_SONGS.names
                )
                warehouse.append(
                    BEST_SONGS, keep_first(new_songs_df, MATCH_KEY, ["song_id"])
                )
            if metrics["plays"]:
                warehouse.append(LOGGED_PLAYS, batch_df.filter("line_no IS NOT NULL"))
        if (batch_id + 1) % compact_every == 0:
            warehouse.replace(
                BEST_SONGS,
                keep_first(warehouse.read(BEST_SONGS), MATCH_KEY, ["song_id"]),
            )

    return schedule.start(combined_df, write_batch)
