"""Balance indivisible groups across shards using Karmarkar-Karp differencing (1982).

Each group starts as its own partial partition. The algorithm takes the two partial partitions with
the widest spread between largest and smallest shard, merges them by pairing their shards in
opposite size order, and repeats until one partition remains.

Each task does this for one block of groups. The few heavy groups are assigned first, by the same
method, and each block of light groups starts from its proportional share of the resulting skew.
Together the blocks can therefore compensate even for a group that fills most of a shard.
"""

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.arrays import find_roots
from playmart.llm.frames import (
    Workspace,
    select_id_and_text,
    text_or_empty,
    with_row_numbers,
)
from playmart.operators.joins import lookup_join

# Groups above this multiple of the mean weight are heavy, so fewer than 1 / factor of them qualify.
_HEAVY_GROUP_FACTOR = 8


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    group: Column | None = None,
    overhead_bytes: int = 16,
    groups_per_shard_and_block: int = 256,
) -> DataFrame:
    """Return ``(doc_id, size, text_crc32, shard, slot)`` for every row, including duplicates.

    A document's size is its UTF-8 byte length plus ``overhead_bytes``. Documents with the same
    ``group`` share a shard; the default groups by text, treating null as empty. Slots are zero-based
    within each shard and ordered by ID. Ties between equally sized groups are broken by hash.
    """
    if n_shards < 1 or overhead_bytes < 1:
        raise ValueError("The number of shards and the overhead must be positive.")
    group_key = F.xxhash64(text_or_empty() if group is None else group).alias("group")
    with Workspace(docs.sparkSession) as workspace:
        doc_sizes = workspace.save(
            select_id_and_text(docs, group_key).select(
                "doc_id",
                (F.octet_length("text").cast("bigint") + overhead_bytes).alias("size"),
                F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
                "group",
            )
        )
        groups = workspace.save(
            doc_sizes.groupBy("group").agg(F.sum("size").alias("weight"))
        )
        group_shards = _assign_groups_to_shards(
            groups, n_shards, n_shards * groups_per_shard_and_block, workspace
        )
        doc_shards = workspace.save(
            lookup_join(doc_sizes, group_shards.drop("weight"), "group").drop("group")
        )
        return with_row_numbers(
            doc_shards, ["doc_id", "text_crc32"], "slot", within="shard"
        )


def write_shards(docs: DataFrame, assignment: DataFrame, output_dir: str) -> None:
    """Write ``(slot, document)`` to one new directory per shard, with files range-partitioned by slot."""
    join_keys = ["doc_id", "text_crc32"]
    keyed_docs = docs.select(
        "doc_id",
        F.crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        F.struct("*").alias("document"),
    )
    assigned_docs = assignment.join(
        keyed_docs.dropDuplicates(join_keys), join_keys
    ).select("shard", "slot", "document")
    sorted_docs = assigned_docs.repartitionByRange(
        "shard", "slot"
    ).sortWithinPartitions("shard", "slot")
    sorted_docs.write.partitionBy("shard").parquet(output_dir)


def partition_by_differencing(weights: np.ndarray, loads: np.ndarray) -> np.ndarray:
    """Return a shard index for each weight, balancing the shards given their existing ``loads``.

    A partial partition holds its shard sums in descending order and each shard's union-find root,
    which is its highest-numbered member. The actual shards are also members, numbered after the
    weights, so every weight ends up with one of them as its root.
    """
    n, k = len(weights), len(loads)
    sentinel = -1
    parents = np.append(np.arange(n + k), sentinel)

    def build_heap_entry(sums: np.ndarray, roots: np.ndarray, tiebreaker: int) -> tuple:
        order = np.argsort(-sums, kind="stable")
        return (
            float(sums[order[-1]] - sums[order[0]]),
            tiebreaker,
            sums[order],
            roots[order],
        )

    def pop_max_spread() -> tuple[int, np.ndarray, np.ndarray]:
        _, tiebreaker, sums, roots = heapq.heappop(heap)
        if sums is None:
            sums, roots = np.zeros(k), np.full(k, sentinel)
            sums[0], roots[0] = weights[tiebreaker], tiebreaker
        return tiebreaker, sums, roots

    heap = [(-weight, i, None, None) for i, weight in enumerate(weights.tolist())]
    heap.append(build_heap_entry(loads.astype(float), np.arange(n, n + k), n))
    heapq.heapify(heap)
    while len(heap) > 1:
        (tiebreaker, sums, roots), (_, other_sums, other_roots) = (
            pop_max_spread(),
            pop_max_spread(),
        )
        merged_roots = np.maximum(roots, other_roots[::-1])
        parents[np.minimum(roots, other_roots[::-1])] = merged_roots
        heapq.heappush(
            heap, build_heap_entry(sums + other_sums[::-1], merged_roots, tiebreaker)
        )
    return find_roots(parents[:sentinel])[:n] - n


def _assign_groups_to_shards(
    groups: DataFrame, n_shards: int, block_size: int, workspace: Workspace
) -> DataFrame:
    """Add ``shard`` to ``(group, weight)`` rows. Only per-shard sums are collected to the driver."""
    n_groups, total_weight = groups.agg(F.count("*"), F.sum("weight")).first()
    loads, heavy_groups = np.zeros(n_shards), None
    if n_groups > block_size:
        is_heavy = F.col("weight") > _HEAVY_GROUP_FACTOR * total_weight / n_groups
        heavy_groups = _assign_groups_to_shards(
            groups.filter(is_heavy), n_shards, block_size, workspace
        )
        for shard, load in heavy_groups.groupBy("shard").sum("weight").collect():
            loads[shard] = load
        groups, total_weight = groups.filter(~is_heavy), total_weight - loads.sum()

    def assign_block(key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
        block = block.select(["group", "weight"]).sort_by("group")
        weights = block["weight"].to_numpy()
        # Rotate the shard order per block so that ties do not always favor the same shards.
        shard_order = np.roll(np.arange(n_shards, dtype=np.int32), -key[0].as_py())
        shards = shard_order[
            partition_by_differencing(
                weights, loads[shard_order] * (weights.sum() / total_weight)
            )
        ]
        return block.append_column("shard", pa.array(shards))

    blocks = groups.withColumn(
        "block", F.pmod("group", F.lit(max(1, -(-n_groups // block_size))))
    )
    light_groups = blocks.groupBy("block").applyInArrow(
        assign_block, "group bigint, weight bigint, shard int"
    )
    light_groups = workspace.save(light_groups)
    return light_groups if heavy_groups is None else light_groups.union(heavy_groups)
