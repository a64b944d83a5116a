"""Tests for the generic operators, mostly against brute-force results on inputs with a hot key."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from playmart.operators.cooccurrence import find_cooccurring_pairs
from playmart.operators.graphs import connected_components, pagerank
from playmart.operators.joins import lookup_join
from playmart.operators.keys import drop_null_keys, keep_first, prepare_batch
from playmart.operators.ranking import rank_all, top_k, top_k_per_group
from playmart.operators.rows import (
    MissingColumnError,
    clean_values,
    filter_equals,
    select_rename,
    union_batches,
)
from playmart.operators.sequences import with_next, with_running_totals
from tests.support import assert_same_rows, get_final_plan, collect_sorted_rows


@pytest.fixture(scope="module")
def series(spark):
    """Return an irregularly spaced time series for several groups, with about half the rows in group 0."""
    rng = random.Random(1)
    rows = [
        (rng.choice([0, rng.randrange(1, 9)]), tick, rng.choice([None, 1, 2, 3]))
        for tick in rng.sample(range(5000), 600)
    ]
    return spark.createDataFrame(rows, "group int, tick int, value int")


def test_select_rename_orders_columns_and_rejects_unknown_columns(spark):
    df = spark.createDataFrame([(1, 2, 3)], ["a", "b.c", "d"])
    assert select_rename(df, {"b.c": "x", "a": "d"}).first().asDict() == {
        "x": 2,
        "d": 1,
    }
    with pytest.raises(MissingColumnError):
        select_rename(df, {"e": "e"})


def test_filter_equals_prevents_sql_injection(spark):
    injection_payload = "x' OR '1'='1"  # Synthetic test input.
    df = spark.createDataFrame(
        [(injection_payload, 1), ("x", 1), (None, 1), (injection_payload, 2)],
        ["a` b", "n"],
    )
    assert collect_sorted_rows(
        filter_equals(df, {"a` b": injection_payload, "n": 1})
    ) == [(injection_payload, 1)]
    assert collect_sorted_rows(filter_equals(df, {"a` b": None})) == []
    with pytest.raises(MissingColumnError):
        filter_equals(df, {"n = n OR n": 1})


def test_union_keeps_duplicates_and_resolves_columns_by_name(spark):
    df = spark.createDataFrame([(1, "x")], "a int, b string")
    assert collect_sorted_rows(union_batches([df, df.select("b", "a")])) == [
        (1, "x"),
        (1, "x"),
    ]


def test_clean_values_supports_any_schema(spark):
    df = spark.createDataFrame(
        [("<p>", "<p>", "<!-- -->", math.nan, 0)], ["id", "a.b", "c", "d", "e"]
    )
    assert collect_sorted_rows(clean_values(df, skip=["id"])) == [
        ("<p>", "&lt;p&gt;", None, None, 0)
    ]
    assert clean_values(df, keep_empty_text=True).first().c == ""


def test_drops_rows_with_null_in_any_key_column(spark):
    df = spark.createDataFrame([("a", "x"), ("b", None)], "first string, second string")
    counts = [
        drop_null_keys(df, key).count()
        for key in ("first", "second", ["first", "second"])
    ]
    assert counts == [2, 1, 1]
    assert collect_sorted_rows(
        drop_null_keys(spark.createDataFrame([(math.nan,), (0.0,)], "x double"), "x")
    ) == [(0.0,)]


@pytest.mark.parametrize("n_partitions", [1, 5])
def test_keep_first_keeps_whole_rows(spark, n_partitions):
    rows = [
        ("k", 2, "late"),
        ("k", 1, None),
        ("", 3, "b"),
        ("", 3, "a"),
        (None, 0, "no key"),
    ]
    rows = spark.createDataFrame(
        rows, "key string, place int, value string"
    ).repartition(n_partitions)
    deduplicated = keep_first(rows, "key", ["place"], n=F.count("*"))
    assert collect_sorted_rows(deduplicated) == [("", 3, "a", 2), ("k", 1, None, 2)]


def test_prepare_batch_deduplicates_before_cleaning(spark):
    df = spark.createDataFrame(
        [("&", "", 1), ("&amp;", "x", 2), ("&", "y", 3)], ["k", "v", "n"]
    )
    prepared = prepare_batch(df, {"v": "value", "k": "key"}, "key", ["n"])
    assert collect_sorted_rows(prepared) == [(1, None, "&amp;"), (2, "x", "&amp;")]


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(spark, how):
    rows = [
        (1, 0.0, "a"),
        (1, -0.0, "b"),
        (None, 0.0, "c"),
        (2, None, "d"),
        (3, 1.0, "e"),
    ]
    rows = spark.createDataFrame(rows, "k int, x double, name string")
    dimension = spark.createDataFrame(
        [(1, 0.0, 7), (None, 0.0, 8), (2, None, 9)], "k long, x double, v int"
    )
    assert collect_sorted_rows(
        lookup_join(rows, dimension, ["k", "x"], how)
    ) == collect_sorted_rows(rows.join(dimension, ["k", "x"], how))


def test_lookup_join_allows_aqe_skew_handling_where_plain_join_does_not(
    spark, configure
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
        }
    )
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 5000).alias("key")
    df = spark.range(60_000, numPartitions=8).select(
        key, F.xxhash64("id").alias("payload")
    )
    key_counts = df.groupBy("key").count()
    assert "skew=true" not in get_final_plan(df.join(key_counts, "key", "left"))
    assert "skew=true" in get_final_plan(lookup_join(df, key_counts, "key"))


@pytest.mark.parametrize("width", [1, 40, 10_000])
def test_with_next_matches_lead(series, width):
    expected_next = F.lead(F.struct("tick", "value")).over(
        Window.partitionBy("group").orderBy("tick")
    )
    actual = with_next(
        series, ["group"], "tick", F.floor(F.col("tick") / width), ["tick", "value"]
    )
    columns = ["tick", "next.tick", "next.value"]
    assert collect_sorted_rows(actual, *columns) == collect_sorted_rows(
        series.withColumn("next", expected_next), *columns
    )


@pytest.mark.parametrize("width", [1, 40, 10_000])
def test_running_totals_match_window_sum(series, width):
    amount = F.coalesce("value", F.lit(-2))
    expected_total = F.sum(amount).over(Window.partitionBy("group").orderBy("tick"))
    bucket = F.floor(F.col("tick") / width)
    actual = with_running_totals(series, ["group"], ["tick"], bucket, total=amount)
    assert collect_sorted_rows(actual, "tick", "total") == collect_sorted_rows(
        series.select("tick", expected_total)
    )


def test_rankings_match_window_row_number(series):
    order = [F.desc_nulls_last("value"), "tick"]
    group_ranks = series.withColumn(
        "rank", F.row_number().over(Window.partitionBy("group").orderBy(*order))
    )
    global_ranks = series.withColumn(
        "rank", F.row_number().over(Window.orderBy(*order))
    )
    assert collect_sorted_rows(
        rank_all(series, ["group"], "value", ["tick"])
    ) == collect_sorted_rows(group_ranks)
    assert collect_sorted_rows(
        rank_all(series, [], "value", ["tick"])
    ) == collect_sorted_rows(global_ranks)
    top_rows = top_k_per_group(series, ["group"], "value", ["tick"], 3)
    assert collect_sorted_rows(top_rows) == collect_sorted_rows(
        group_ranks.filter("rank <= 3")
    )
    assert "row_number(), 3, Partial" in get_final_plan(top_rows)
    top_rows = top_k(series, "value", ["tick"], 7)
    assert collect_sorted_rows(top_rows, *global_ranks.columns) == collect_sorted_rows(
        global_ranks.filter("rank <= 7")
    )


def test_rank_all_continues_ranks_across_range_partitions(series, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    window = Window.partitionBy("group").orderBy(F.desc_nulls_last("value"), "tick")
    expected = series.withColumn("rank", F.row_number().over(window))
    assert collect_sorted_rows(
        rank_all(series, ["group"], "value", ["tick"])
    ) == collect_sorted_rows(expected)


def test_top_k_sorts_null_tiebreakers_last_and_allows_fewer_than_k_rows(spark):
    df = spark.createDataFrame([(None, 5), ("b", 5), ("a", 1)], "name string, n int")
    assert top_k(df, "n", ["name"], 10).collect() == [
        (1, "b", 5),
        (2, None, 5),
        (3, "a", 1),
    ]


@pytest.mark.parametrize("block_size", [1, 4, 256])
def test_cooccurring_pairs_match_brute_force(spark, block_size):
    rng = random.Random(2)
    groups = [
        rng.sample(range(60), size)
        for size in [50, 20, 20, 9, 5, 5, 4, 4, 3, 3, 2, 1] * 2
    ]
    pair_counts = Counter(
        pair for items in groups for pair in combinations(sorted(items), 2)
    )
    item_counts = Counter(item for items in groups for item in items)
    rows = [
        (group, item)
        for group, items in enumerate(groups)
        for item in items + items[:2]
    ]
    pairs = find_cooccurring_pairs(
        spark.createDataFrame(rows, "g int, i int"), ["g"], "i", block_size
    )
    assert collect_sorted_rows(pairs) == sorted(
        (a, b, n, item_counts[a], item_counts[b])
        for (a, b), n in pair_counts.items()
        if n >= 2
    )


def test_large_group_does_not_cause_pair_explosion(spark):
    """Enumerating every pair in the large group would produce 20 billion rows."""
    large_group = spark.range(200_000).selectExpr("0 AS g", "id AS i")
    df = large_group.union(
        spark.createDataFrame([(1, 5), (1, 7), (2, 7), (2, -1)], large_group.schema)
    )
    assert collect_sorted_rows(find_cooccurring_pairs(df, ["g"], "i")) == [
        (5, 7, 2, 2, 3)
    ]


def test_connected_components_handles_long_chains_and_hubs(spark):
    chain = random.Random(3).sample(range(1000, 1200), 200)
    edges = [
        *pairwise(chain),
        *((50, leaf) for leaf in range(10, 90)),
        (3, 2),
        (2, 3),
        (7, 7),
    ]
    labels = dict(
        connected_components(
            spark.createDataFrame(edges, "source int, target int")
        ).collect()
    )
    assert labels == {
        **dict.fromkeys(chain, 1000),
        **dict.fromkeys(range(10, 90), 10),
        2: 2,
        3: 2,
    }


@pytest.mark.parametrize("iterations", [0, 1, 7])
def test_pagerank_with_sharded_hubs_matches_brute_force(spark, iterations):
    rng = random.Random(4)
    sources = [rng.choice([0, rng.randrange(12)]) for _ in range(60)]
    weights = {(source, rng.randrange(20)): rng.randint(1, 5) for source in sources}
    out_weights, in_weights = Counter(), Counter()
    for (source, target), weight in weights.items():
        out_weights[source] += weight
        in_weights[target] += weight
    nodes = set(out_weights) | set(in_weights)
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        dangling_mass = sum(
            score for node, score in scores.items() if not out_weights[node]
        )
        contributions = defaultdict(float)
        for (source, target), weight in weights.items():
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {
            node: (0.15 + 0.85 * dangling_mass) / len(nodes)
            + 0.85 * contributions[node]
            for node in nodes
        }

    edges = spark.createDataFrame(
        [(*edge, w) for edge, w in weights.items()], ["source", "target", "weight"]
    )
    ranked = pagerank(edges, iterations, edges_per_shard=3)
    assert_same_rows(
        ranked.collect(),
        [(node, scores[node], in_weights[node], out_weights[node]) for node in nodes],
    )
