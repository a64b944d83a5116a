"""Near-duplicate detection with SimHash and an inverted index of positional bytes.

Fingerprints within Hamming distance ``d`` agree on at least ``8 - d`` of their eight bytes. The
index maps each ``(position, byte)`` to a posting list of fingerprints. Scanning the lists counts
the bytes each pair shares, and only pairs that reach that threshold are compared bit by bit.

A single index over the corpus would have posting lists of 1/256 of its size, so it is split into
shards whose members already share some bytes, and counting continues from those. A matching pair
has its first ``k`` shared bytes among the first ``d + k`` positions, so it always co-occurs in the
shard for those bytes. Oversized shards are split on one more byte; no entries are dropped.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import repeat
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.arrays import segment_positions, find_roots, split_by_budget
from playmart.llm.frames import Workspace, select_id_and_text, filter_documents_by_id
from playmart.operators.graphs import connected_components
from playmart.operators.joins import lookup_join
from playmart.session import get_shuffle_partitions

SEED = 42
_SHARD_KEY = ["mask", "shared"]
_ENTRIES_PER_BATCH = 100_000
_MAX_PAIRS_PER_CHUNK = 1_000_000


def simhash(text: bytes, shingle_words: int = 3) -> int:
    """Compute the SimHash of a text: the bitwise majority of the XXH64 hashes of its word shingles.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with too few words
    is treated as a single shingle; a text with no words returns 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2), "little", signed=True
    )


def compute_simhashes(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``(doc_id, fingerprint)`` for every row, with the fingerprint as a signed 64-bit integer."""
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = [
                simhash(text.as_buffer().to_pybytes(), shingle_words)
                for text in batch["text"]
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "fingerprint": pa.array(fingerprints, pa.int64()),
                }
            )

    return select_id_and_text(docs).mapInArrow(
        hash_batches, "doc_id bigint, fingerprint bigint"
    )


def cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int = 3, shard_size: int = 2048
) -> DataFrame:
    """Add ``component_id``, the smallest id in the connected component, to ``(doc_id, fingerprint)``.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. They are
    deduplicated before indexing. ``shard_size`` affects only the work per shard, not the result.
    """
    if not 0 <= max_distance < 8:
        raise ValueError(
            "Eight bytes guarantee a shared one only up to a distance of 7."
        )
    workspace = Workspace(fingerprints.sparkSession)
    fingerprints = workspace.save(fingerprints.select("doc_id", "fingerprint"))
    distinct, metrics = workspace.save_and_measure(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")),
        n=F.count("*"),
    )
    components = connected_components(
        _build_similarity_edges(
            distinct, metrics["n"], max_distance, shard_size, workspace
        )
    )
    workspace.keep_only(fingerprints, distinct)
    component_lookup = distinct.join(components, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    return lookup_join(fingerprints, component_lookup, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for every row, including duplicate rows.

    Texts with no words have fingerprint 0, which is matched like any other fingerprint.
    """
    return cluster_fingerprints(compute_simhashes(docs, shingle_words), max_distance)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the document with the smallest id in each group; duplicate rows are returned once."""
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance)
    representatives = groups.filter(F.col("doc_id") == F.col("component_id"))
    return filter_documents_by_id(docs, representatives, once=True)


def _build_similarity_edges(
    distinct: DataFrame,
    n: int,
    max_distance: int,
    shard_size: int,
    workspace: Workspace,
) -> DataFrame:
    """Build edges with the same connected components as the similarity graph, at most one per index entry."""
    entries = distinct.withColumns(
        {
            "position": F.lit(-1),
            "mask": F.lit(0).cast("bigint"),
            "shared": F.lit(0).cast("bigint"),
        }
    )
    max_depth = 7 - max_distance
    # With fewer shared bytes than this, even uniformly distributed fingerprints would overfill their shards.
    min_depth = next(
        (depth for depth in range(1, max_depth) if 2 * n <= shard_size * 256**depth),
        max_depth,
    )
    finalized = []
    n_entries = n * comb(max_distance + min_depth, min_depth)
    for depth in range(1, max_depth + 1):
        entries = _split_shards_by_next_byte(entries, max_distance + depth - 1)
        if not min_depth <= depth < max_depth:
            continue
        oversized_shards, metrics = workspace.save_and_measure(
            entries.groupBy(*_SHARD_KEY).count().filter(F.col("count") > shard_size),
            n=F.sum("count"),
        )
        if not metrics["n"]:
            break
        n_entries += metrics["n"] * max_distance
        finalized.append(
            lookup_join(entries, oversized_shards, _SHARD_KEY, "left_anti")
        )
        entries = workspace.save(
            lookup_join(entries, oversized_shards, _SHARD_KEY, "left_semi")
        )

    def find_edges(shards: pa.Table) -> pa.Table:
        return _find_spanning_edges(shards, max_distance)

    n_batches = max(
        8 * get_shuffle_partitions(distinct.sparkSession),
        n_entries // _ENTRIES_PER_BATCH,
    )
    index = reduce(DataFrame.unionByName, finalized, entries).select(
        F.pmod(F.xxhash64(*_SHARD_KEY), F.lit(n_batches)).alias("call"),
        "mask",
        "fingerprint",
        "node",
    )
    return index.groupBy("call").applyInArrow(
        find_edges, "source bigint, target bigint"
    )


def _split_shards_by_next_byte(entries: DataFrame, last_position: int) -> DataFrame:
    """Replicate each entry to one shard per possible position of a pair's next shared byte."""
    return (
        entries.withColumn(
            "position",
            F.explode(F.sequence(F.col("position") + 1, F.lit(last_position))),
        )
        .withColumn("mask", F.expr("mask | shiftleft(255L, 8 * position)"))
        .withColumn("shared", F.col("fingerprint").bitwiseAND(F.col("mask")))
    )


def _find_spanning_edges(shards: pa.Table, max_distance: int) -> pa.Table:
    """Run union-find on the matches within complete shards and return each non-root entry's edge to its root."""
    shards = shards.sort_by("node")
    nodes = shards["node"].to_numpy()
    fingerprints, masks = (
        shards[name].to_numpy().view(np.uint64) for name in ("fingerprint", "mask")
    )
    roots = np.arange(len(nodes))
    for left, right, n_shared in _count_shared_bytes(fingerprints, masks):
        is_candidate = n_shared >= 8 - max_distance
        left = left[is_candidate]
        right = right[is_candidate]
        is_match = (
            np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= max_distance
        )
        left = roots[left[is_match]]
        right = roots[right[is_match]]
        while (left != right).any():
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            roots = find_roots(roots)
            left, right = roots[left], roots[right]
    return pa.table({"source": nodes, "target": nodes[roots]}).filter(
        nodes != nodes[roots]
    )


def _count_shared_bytes(
    fingerprints: np.ndarray, masks: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield bounded chunks of entry pairs that share a posting list, with their shared byte counts.

    A shard indexes only the positions after its key bytes; the key bytes are added to each count.
    """
    byte_masks = np.uint64(255) << np.arange(0, 64, 8, dtype=np.uint64)
    entry, position = np.nonzero(byte_masks > masks[:, None])
    list_mask = masks[entry] | byte_masks[position]
    list_key = np.stack([fingerprints[entry] & list_mask, list_mask])
    order = np.lexsort(list_key)
    postings, rank = entry[order], np.argsort(order)
    list_ends = np.append(
        np.flatnonzero(np.diff(list_key[:, order]).any(axis=0)), len(order) - 1
    )
    n_following = list_ends[np.searchsorted(list_ends, rank)] - rank
    for start, stop in split_by_budget(
        np.bincount(entry, n_following), _MAX_PAIRS_PER_CHUNK
    ):
        chunk = slice(*np.searchsorted(entry, [start, stop]))
        neighbors = postings[
            np.repeat(rank[chunk] + 1, n_following[chunk])
            + segment_positions(n_following[chunk])
        ]
        pair_keys = (
            np.repeat(entry[chunk], n_following[chunk]) * len(fingerprints) + neighbors
        )
        pairs, counts = np.unique(pair_keys, return_counts=True)
        left, right = np.divmod(pairs, len(fingerprints))
        yield left, right, counts + np.bitwise_count(masks[left]) // 8
