"""Exact deduplication using an extendible hash index on shared storage (Fagin et al., 1979).

Texts are duplicates if their bytes match after ASCII lowercasing. The leading bits of a text's hash
select a directory slot, which points to a bucket. An overflowing bucket splits on one more bit, and
the directory doubles when a bucket's local depth exceeds the global depth. Each partition (``owner``)
gets consecutive buckets, which form one key range. Texts with the same key are chained and compared
byte for byte, so a hash collision never merges distinct texts.

To reduce shuffle volume, duplicates within a batch collapse to one representative (``delegate``).
Hot keys that span many batches are also salted and pre-aggregated to one representative per text
and salt (``team``).
"""

import hashlib
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm.frames import (
    Workspace,
    select_id_and_text,
    filter_documents_by_id,
    broadcast_if_small,
    write_table,
)
from playmart.operators.joins import lookup_join
from playmart.session import get_shuffle_partitions

# The directory is broadcast, so cap it at about a million slots. Past that, buckets grow instead.
MAX_DEPTH = 20
# Keys with more representatives than this are salted and pre-aggregated. Results are unaffected.
HOT_KEY_THRESHOLD = 128
_BYTES_PER_PARTITION = 128 << 20
_BYTES_PER_BATCH = 8 << 20

_ENTRY_SCHEMA = "doc_id bigint, key bigint, delegate bigint, n_copies bigint, n_bytes bigint, content binary"
_PAGE_SCHEMA = (
    "bucket bigint, key bigint, content binary, n_bytes bigint, text_sha256 string,"
    " keep_id bigint, group_size bigint, delegates array<bigint>"
)


@dataclass(frozen=True)
class HashIndex:
    """An immutable hash index on shared storage. A new index can be built from it incrementally."""

    spark: SparkSession
    folder: str

    @property
    def directory(self) -> DataFrame:
        """The ``(slot, depth, bucket, owner)`` table; a bucket's id is the first slot that points to it."""
        return self.spark.read.parquet(f"{self.folder}/directory")

    @property
    def pages(self) -> DataFrame:
        """One row per distinct text, sorted by bucket and key."""
        return self.spark.read.parquet(f"{self.folder}/pages")

    @property
    def members(self) -> DataFrame:
        """One row per document, with its hash key and duplicate group."""
        return self.spark.read.parquet(f"{self.folder}/members")

    def groups(self) -> DataFrame:
        """Return ``(doc_id, keep_id, group_size, kept, text_sha256)``, marking each group's largest id as kept.

        Null and empty texts form one group. Duplicate input rows are each counted and returned.
        """
        is_kept = (F.col("doc_id") == F.col("keep_id")).alias("kept")
        return self.members.select(
            "doc_id", "keep_id", "group_size", is_kept, "text_sha256"
        )


def build_index(
    docs: DataFrame,
    output_dir: str,
    base_index: HashIndex | None = None,
    bucket_bytes: int = 256 << 10,
    hash_text: Callable[[bytes], int] = xxhash.xxh3_64_intdigest,
) -> HashIndex:
    """Build an index of ``docs`` in a new ``output_dir``, merging in ``base_index`` if given.

    The base index's hash directory is extended, and its source documents are not needed. ``hash_text``
    must return an unsigned 64-bit integer and match the function used to build ``base_index``.
    """
    spark = docs.sparkSession
    with Workspace(spark) as workspace:
        hashed_docs = workspace.save(
            select_id_and_text(docs).mapInArrow(
                lambda batches: _deduplicate_within_batches(batches, hash_text),
                _ENTRY_SCHEMA,
            )
        )
        members = hashed_docs.select("doc_id", "key", "delegate")
        entries = hashed_docs.filter(F.col("n_copies") > 0).drop("doc_id")
        depths = np.zeros(1, np.int64)
        if base_index:
            members = members.union(
                base_index.members.select("doc_id", "key", "keep_id")
            )
            entries = entries.union(
                base_index.pages.select(
                    "key", "keep_id", "group_size", "n_bytes", "content"
                )
            )
            depths = base_index.directory.toArrow().sort_by("slot")["depth"].to_numpy()

        is_hot_key = F.col("n_delegates") > HOT_KEY_THRESHOLD
        key_stats, metrics = workspace.save_and_measure(
            entries.groupBy("key").agg(
                F.max("n_bytes").alias("n_bytes"), F.count("*").alias("n_delegates")
            ),
            n_bytes=F.sum(F.col("n_bytes") * F.col("n_delegates")),
            n_crowding=F.sum(F.when(is_hot_key, F.col("n_delegates"))),
        )
        if n_hot_entries := metrics["n_crowding"]:
            entries, members = _preaggregate_hot_keys(
                entries, members, key_stats.filter(is_hot_key), n_hot_entries, workspace
            )

        range_bytes = _measure_loads(
            key_stats, metrics["n_bytes"] or 0, len(depths), bucket_bytes
        )
        slots = _assign_bucket_partitions(
            grow_directory(depths, range_bytes, bucket_bytes),
            range_bytes,
            get_shuffle_partitions(spark),
        )
        directory = write_table(
            spark.createDataFrame(slots).coalesce(1), f"{output_dir}/directory"
        )
        partitioned_entries = (
            _with_slots(entries, len(slots))
            .join(F.broadcast(directory), "slot")
            .repartitionById(slots["owner"][-1].as_py() + 1, "owner")
            .sortWithinPartitions("key")
            .select("bucket", "key", "content", "delegate", "n_copies")
        )
        pages = write_table(
            partitioned_entries.mapInArrow(_build_index_pages, _PAGE_SCHEMA),
            f"{output_dir}/pages",
        )
        group_lookup = pages.select(
            "key",
            F.explode("delegates").alias("delegate"),
            "keep_id",
            "group_size",
            "text_sha256",
        )
        write_table(
            lookup_join(members, group_lookup, ["key", "delegate"]).drop("delegate"),
            f"{output_dir}/members",
        )
    return HashIndex(spark, output_dir)


def exact_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Return :meth:`HashIndex.groups` from a temporary index kept for the application's lifetime."""
    return build_index(docs, Workspace(docs.sparkSession).path("index")).groups()


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keep the document with the largest id in each duplicate group; repeated rows are kept once.

    The index stores a copy of every distinct text, so it is deleted as soon as the ids are known.
    """
    with Workspace(docs.sparkSession) as workspace:
        groups = build_index(docs, workspace.path("index")).groups()
        return filter_documents_by_id(docs, groups.filter("kept"), once=True)


def grow_directory(
    depths: np.ndarray, range_bytes: np.ndarray, capacity: int
) -> np.ndarray:
    """Split buckets until each fits within ``capacity`` or spans a single range of ``range_bytes``.

    ``depths`` holds the local depth of each slot's bucket. ``range_bytes`` is a histogram of bytes over
    equal-width key ranges; its length must be a power of two and at least the number of slots.
    """
    cumulative_bytes = np.append(0, np.cumsum(range_bytes))
    while True:
        widths = len(range_bytes) >> depths
        starts = (
            np.arange(0, len(range_bytes), len(range_bytes) // len(depths))
            // widths
            * widths
        )
        needs_split = (
            cumulative_bytes[starts + widths] - cumulative_bytes[starts] > capacity
        ) & (widths > 1)
        if not needs_split.any():
            return depths
        depths = depths + needs_split
        if 1 << depths.max() > len(depths):
            depths = np.repeat(depths, 2)


def _with_slots(entries: DataFrame, n_slots: int) -> DataFrame:
    """Add a ``slot`` column from the leading bits of each key.

    Keys use 63 bits so that their signed and unsigned sort orders match.
    """
    return entries.withColumn("slot", F.shiftright("key", 64 - n_slots.bit_length()))


def _preaggregate_hot_keys(
    entries: DataFrame,
    members: DataFrame,
    hot_keys: DataFrame,
    n_hot_entries: int,
    workspace: Workspace,
) -> tuple[DataFrame, DataFrame]:
    """Salt and pre-aggregate the entries for ``hot_keys``; return the updated entries and members.

    A key with ``n`` entries gets ``ceil(sqrt(n))`` salts, so each salted group and the final partition
    receive about that many of its rows: a few thousand for a text that appears in every batch of 100 TB.
    """
    hot_keys = broadcast_if_small(
        hot_keys.select("key", F.ceil(F.sqrt("n_delegates")).alias("n_teams")),
        n_hot_entries,
    )
    salted_groups = workspace.save(
        entries.join(hot_keys, "key")
        .groupBy(
            "key",
            "n_bytes",
            "content",
            F.pmod(F.xxhash64("delegate"), "n_teams").alias("team"),
        )
        .agg(
            F.max("delegate").alias("delegate"),
            F.sum("n_copies").alias("n_copies"),
            F.collect_set("delegate").alias("replaced"),
        )
    )
    id_mapping = salted_groups.select(
        "key",
        F.col("delegate").alias("successor"),
        F.explode("replaced").alias("delegate"),
    )
    members = members.join(
        broadcast_if_small(id_mapping, n_hot_entries), ["key", "delegate"], "left"
    )
    return (
        entries.join(hot_keys, "key", "left_anti").unionByName(
            salted_groups.drop("team", "replaced")
        ),
        members.select(
            "doc_id", "key", F.coalesce("successor", "delegate").alias("delegate")
        ),
    )


def _measure_loads(
    key_stats: DataFrame, total_bytes: int, n_slots: int, bucket_bytes: int
) -> np.ndarray:
    """Return the bytes to store per key range, using ranges a few times narrower than the buckets."""
    range_bytes = np.zeros(
        max(
            n_slots, 1 << min((4 * total_bytes // bucket_bytes).bit_length(), MAX_DEPTH)
        ),
        np.int64,
    )
    slot_totals = (
        _with_slots(key_stats, len(range_bytes))
        .groupBy("slot")
        .agg(F.sum("n_bytes"))
        .toArrow()
    )
    range_bytes[slot_totals[0].to_numpy()] = slot_totals[1].to_numpy()
    return range_bytes


def _assign_bucket_partitions(
    depths: np.ndarray, range_bytes: np.ndarray, min_partitions: int
) -> pa.Table:
    """Build the directory table, assigning consecutive buckets to partitions of roughly equal size."""
    slots = np.arange(len(depths))
    widths = len(depths) >> depths
    buckets = slots // widths * widths
    byte_offsets = np.append(0, np.cumsum(range_bytes))[
        buckets * (len(range_bytes) // len(depths))
    ]
    partition_bytes = min(range_bytes.sum() // min_partitions + 1, _BYTES_PER_PARTITION)
    partition_ids = np.unique(byte_offsets // partition_bytes, return_inverse=True)[1]
    return pa.table(
        {
            "slot": slots,
            "depth": depths,
            "bucket": buckets,
            "owner": partition_ids.astype(np.int32),
        }
    )


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch], hash_text: Callable[[bytes], int]
) -> Iterator[pa.RecordBatch]:
    """Pick one representative per distinct text in each batch, so large groups shuffle little data."""
    for batch in batches:
        ids_by_content = defaultdict(list)
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            ids_by_content[text.as_buffer().to_pybytes().lower()].append(doc_id)
        sizes = np.array([len(ids) for ids in ids_by_content.values()], np.int64)
        group_ids = np.repeat(np.arange(len(sizes)), sizes)
        is_group_start = np.diff(group_ids, prepend=-1) > 0
        yield pa.record_batch(
            {
                "doc_id": pa.array(
                    [doc_id for ids in ids_by_content.values() for doc_id in ids],
                    pa.int64(),
                ),
                "key": np.array(
                    [hash_text(content) >> 1 for content in ids_by_content], np.int64
                )[group_ids],
                "delegate": np.array(
                    [max(ids) for ids in ids_by_content.values()], np.int64
                )[group_ids],
                "n_copies": sizes[group_ids] * is_group_start,
                "n_bytes": np.array(
                    [len(content) for content in ids_by_content], np.int64
                )[group_ids],
                "content": pa.array(list(ids_by_content), pa.binary()).take(
                    pa.array(group_ids, mask=~is_group_start)
                ),
            }
        )


def _build_index_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Build index pages from a key-sorted partition, holding one collision chain in memory at a time."""
    entries = (entry for batch in batches for entry in zip(*batch.to_pydict().values()))
    page, n_bytes = [], 0
    for (bucket, key), key_entries in groupby(entries, itemgetter(0, 1)):
        chain = []
        for _, _, content, representative_id, n_copies in key_entries:
            counts_by_id = next(
                (
                    counts_by_id
                    for stored_content, counts_by_id in chain
                    if stored_content == content
                ),
                None,
            )
            if counts_by_id is None:
                chain.append((content, counts_by_id := defaultdict(int)))
            counts_by_id[representative_id] += n_copies
        for content, counts_by_id in chain:
            n_bytes += len(content) + 256
            page.append(
                {
                    "bucket": bucket,
                    "key": key,
                    "content": content,
                    "n_bytes": len(content),
                    "text_sha256": hashlib.sha256(content).hexdigest(),
                    "keep_id": max(counts_by_id),
                    "group_size": sum(counts_by_id.values()),
                    "delegates": list(counts_by_id),
                }
            )
        if n_bytes > _BYTES_PER_BATCH:
            yield pa.RecordBatch.from_pylist(page)
            page, n_bytes = [], 0
    if page:
        yield pa.RecordBatch.from_pylist(page)
