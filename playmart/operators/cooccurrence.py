"""Exact co-occurrence counts for item pairs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.values import zero_if_null
from playmart.operators.joins import lookup_join
from playmart.scratch import ScratchDir
from playmart.session import get_shuffle_partitions


def find_cooccurring_pairs(
    df: DataFrame, group_cols: Sequence[str], item_col: str, block_size: int = 256
) -> DataFrame:
    """Find item pairs that co-occur in at least two groups. Groups and items must not be null.

    Returns ``item_a`` < ``item_b``, ``n_shared``, and each item's group count as ``n_a`` and
    ``n_b``. Groups may have any size. Those above ``block_size`` use prefix filtering (Chaudhuri
    et al., 2006): each item is withheld from the largest such group that contains it. Two items
    that share two groups are still paired in the smaller one, and one membership test per pair
    corrects the count for the withheld group. The largest group therefore generates no pairs, and
    other large groups only pair items that also occur in a larger one, in blocks spread over tasks.
    """
    group_cols = list(group_cols)
    scratch = ScratchDir(df.sparkSession)
    members = scratch.save(
        df.select(*group_cols, F.col(item_col).alias("item")).distinct()
    )
    group_sizes = members.groupBy(*group_cols).agg(F.count("*").alias("size"))
    large_groups = group_sizes.filter(F.col("size") > block_size)
    large_groups = scratch.save(
        large_groups.select(*group_cols, F.struct("size", *group_cols).alias("large"))
    )
    members = lookup_join(members, large_groups, group_cols)
    item_stats = members.groupBy("item").agg(
        F.count("*").alias("n"), F.max("large").alias("withheld")
    )
    item_stats = scratch.save(item_stats)

    withheld = item_stats.filter(F.col("withheld").isNotNull()).drop("n")
    prefix_members = lookup_join(members, withheld, "item").filter(
        "large IS NULL OR large != withheld"
    )
    cooccurrences = _generate_item_pairs(prefix_members, group_cols, block_size)
    pairs = cooccurrences.groupBy("item_a", "item_b", "may_share_more").agg(
        F.count("*").alias("n_met")
    )
    pairs = pairs.filter("n_met >= 2 OR may_share_more")
    for side in "ab":
        pairs = lookup_join(
            pairs,
            item_stats.toDF(*[f"{c}_{side}" for c in item_stats.columns]),
            f"item_{side}",
        )

    # Only the smaller of the two withheld groups can contain both items.
    probe_item = F.when(F.col("withheld_a") <= F.col("withheld_b"), F.col("item_b"))
    probes = pairs.withColumns(
        {
            "large": F.least("withheld_a", "withheld_b"),
            "item": probe_item.otherwise(F.col("item_a")),
        }
    )
    large_group_members = members.filter("large IS NOT NULL").select(
        "large", "item", F.lit(1).alias("extra")
    )
    n_shared = (F.col("n_met") + zero_if_null("extra")).alias("n_shared")
    pair_counts = lookup_join(probes, large_group_members, ["large", "item"])
    return pair_counts.select("item_a", "item_b", n_shared, "n_a", "n_b").filter(
        "n_shared >= 2"
    )


def _generate_item_pairs(
    members: DataFrame, group_cols: list[str], block_size: int
) -> DataFrame:
    """Return one row per group and item pair, pairing items within and across blocks."""
    n_blocks = F.ceil(F.count("*") / block_size).alias("n_blocks")
    block_counts = (
        members.filter("large IS NOT NULL").groupBy(*group_cols).agg(n_blocks)
    )
    with_block_counts = lookup_join(members, block_counts, group_cols).fillna(
        1, "n_blocks"
    )
    block = F.pmod(F.xxhash64("item"), F.col("n_blocks")).alias("block")
    entry = F.struct("item", F.col("withheld").isNotNull().alias("is_withheld"))
    blocks = with_block_counts.groupBy(*group_cols, "n_blocks", block).agg(
        F.collect_list(entry).alias("entries")
    )

    later_entries = F.slice("entries", F.col("index") + 2, F.size("entries"))
    intra_block_pairs = blocks.select(
        "entries", F.posexplode("entries").alias("index", "x")
    )
    intra_block_pairs = intra_block_pairs.select(
        "x", F.explode(later_entries).alias("y")
    )

    split_blocks = blocks.filter("n_blocks > 1")
    earlier_block = F.explode(F.sequence(F.lit(0), F.col("block") - 1)).alias("block")
    replicated_blocks = split_blocks.filter("block > 0").select(
        *group_cols, F.col("entries").alias("others"), earlier_block
    )
    # Set the partition count explicitly: a block pair is small but explodes into many item pairs.
    n_partitions = get_shuffle_partitions(members.sparkSession)
    block_pairs = replicated_blocks.join(
        split_blocks, [*group_cols, "block"]
    ).repartition(n_partitions, "entries", "others")
    cross_block_pairs = block_pairs.select(F.explode("entries").alias("x"), "others")
    cross_block_pairs = cross_block_pairs.select("x", F.explode("others").alias("y"))

    return intra_block_pairs.unionByName(cross_block_pairs).select(
        F.least("x.item", "y.item").alias("item_a"),
        F.greatest("x.item", "y.item").alias("item_b"),
        (F.col("x.is_withheld") & F.col("y.is_withheld")).alias("may_share_more"),
    )
