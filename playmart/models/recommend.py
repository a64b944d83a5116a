"""Item-based collaborative filtering to recommend songs that a user has not heard.

Song similarity is based on shared listeners (Deshpande and Karypis, 2004). Every song in a user's
history contributes weighted votes to its nearest neighbours, so candidates are personalized and can
come from anywhere in the catalog. Votes are integers, so the recommendations do not depend on
partitioning.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playmart.functions.values import zero_if_null
from playmart.models.votes import add_up, count_shared, with_contenders, with_shared
from playmart.operators.joins import lookup_join
from playmart.operators.ranking import rank_all, top_k_per_group
from playmart.operators.rows import union_batches
from playmart.scratch import ScratchDir
from playmart.session import run_in_parallel

_USER_ITEM_KEY = ["user", "item"]
_ITEMS_PER_CHUNK = 10_000
# Approximate number of neighbour list entries that a task holds in memory at a time.
_ENTRIES_PER_BLOCK = 4_000_000
# Fixed-point scale. It is divided by a song's listener count, so it must far exceed the largest count.
_SCORE_SCALE = 1_000_000_000
# Added to every song's listener count to down-weight similarities based on few listeners.
_SHRINKAGE = 10
# Multiplier applied to the scan depth for users whose top k has not yet been resolved.
_DEPTH_GROWTH_FACTOR = 4


@dataclass(frozen=True)
class ListeningHistory:
    """User-song interactions, with users and songs indexed from 1.

    A song's index ``item`` is its rank by play count. ``users`` has ``user_id``, ``user`` and
    ``n_heard``; ``songs`` has ``song_id`` and ``item``; ``heard`` has ``user``, ``item``, ``n_plays``.
    """

    users: DataFrame
    songs: DataFrame
    heard: DataFrame
    n_songs: int


@dataclass(frozen=True)
class _NeighbourModel:
    """Neighbour lists and each user's weights for them.

    ``ballots`` has ``user``, ``list``, ``weight`` and the user's ``n_lists``. ``lists`` holds the
    neighbour lists, aggregated from ``n_pairs`` pairs.
    """

    ballots: DataFrame
    lists: DataFrame
    n_ballots: int
    n_pairs: int


def build_listening_history(plays: DataFrame) -> ListeningHistory:
    scratch = ScratchDir(plays.sparkSession)
    matched_plays = plays.filter(F.col("song_id").isNotNull())
    play_counts = scratch.save(
        matched_plays.groupBy("user_id", "song_id").agg(F.count("*").alias("n_plays"))
    )

    def assign_index(totals: DataFrame, index_col: str) -> DataFrame:
        key, measure = totals.columns
        return scratch.save(
            rank_all(totals, [], measure, [key]).withColumnRenamed("rank", index_col)
        )

    totals = {
        "user": play_counts.groupBy("user_id").agg(F.count("*").alias("n_heard")),
        "item": play_counts.groupBy("song_id").agg(
            F.sum("n_plays").alias("popularity")
        ),
    }
    index_jobs = {
        index_col: partial(assign_index, df, index_col)
        for index_col, df in totals.items()
    }
    users, songs = run_in_parallel(plays.sparkSession, index_jobs).values()
    heard, metrics = scratch.save_and_measure(
        lookup_join(
            lookup_join(play_counts, users, "user_id"), songs, "song_id"
        ).select(*_USER_ITEM_KEY, "n_plays"),
        n_songs=zero_if_null(F.max("item")),
    )
    scratch.keep_only(users, songs, heard)
    return ListeningHistory(users, songs.select("song_id", "item"), heard, **metrics)


def recommend(
    history: ListeningHistory, k: int = 10, n_related: int = 50, basket_size: int = 32
) -> DataFrame:
    """Return the top ``k`` unheard songs per user as ``(user_id, rank, song_id, score)``.

    Users with too few candidates are padded with their most popular unheard songs, which rank last
    and have negative scores. A user gets fewer than ``k`` rows only if no unheard songs remain.

    There is no minimum number of shared listeners. ``n_related`` is the initial scan depth of each
    neighbour list, and ``basket_size`` the number of songs paired at once; neither affects the result.
    """
    if min(n_related, basket_size) < 1:
        raise ValueError("At least one song must be read and paired at a time.")
    spark = history.heard.sparkSession
    with ScratchDir(spark) as scratch:
        model = _build_neighbour_model(history, n_related, basket_size, scratch)
        resolved, heavy = _generate_candidates(model, k, n_related, scratch)
        scored = _score_candidates(resolved, model, k).union(
            _score_by_co_listeners(heavy, history)
        )
        top_items = top_k_per_group(scored, ["user"], "votes", ["item"], k)
        personalized = ScratchDir(spark).save(
            top_items.select(
                *_USER_ITEM_KEY, (F.col("votes") / _SCORE_SCALE).alias("score"), "rank"
            )
        )
    fallback_users = history.users.join(
        personalized.filter(F.col("rank") == k), "user", "left_anti"
    )
    with_fallback = personalized.drop("rank").unionByName(
        _get_popular_unheard(fallback_users, history, k)
    )
    return _with_original_ids(_top_k_per_user(with_fallback, k), history)


def recommend_popular(history: ListeningHistory, k: int = 10) -> DataFrame:
    """Return the popularity baseline: the ``k`` most played songs that each user has not heard."""
    return _with_original_ids(
        _top_k_per_user(_get_popular_unheard(history.users, history, k), k), history
    )


def compute_hit_rates(
    recommendations: dict[str, DataFrame],
    history: ListeningHistory,
    holdout_plays: DataFrame,
) -> dict:
    """Return ``n_tested`` and the hit rate of each named set of recommendations.

    ``n_tested`` counts the known users with a matched play in ``holdout_plays``. The hit rate is the
    fraction of those users who played at least one recommended song.
    """
    played = (
        holdout_plays.filter(F.col("song_id").isNotNull())
        .select("user_id", "song_id")
        .distinct()
    )
    played = lookup_join(
        played, history.users.select("user_id"), "user_id", "left_semi"
    )
    recommended = union_batches(
        df.select("user_id", "song_id", F.lit(name).alias("list"))
        for name, df in recommendations.items()
    )
    hits = [
        F.max(F.col("list").eqNullSafe(name).cast("int")).alias(name)
        for name in recommendations
    ]
    user_hits = (
        played.join(recommended, ["user_id", "song_id"], "left")
        .groupBy("user_id")
        .agg(*hits)
    )
    rates = [F.avg(name).alias(name) for name in recommendations]
    return user_hits.agg(F.count("*").alias("n_tested"), *rates).first().asDict()


def _build_neighbour_model(
    history: ListeningHistory, depth: int, basket_size: int, scratch: ScratchDir
) -> _NeighbourModel:
    """Build the neighbour lists and the ballots, which hold each user's weight for a list.

    A song's list is keyed by its index and counts the listeners it shares with other songs. A user is
    "broad" if pairing their songs costs more than ``depth`` entries per overlap with another listener.
    Broad users skip pair generation and get their own list, keyed by their negated index. This gives
    the same votes while avoiding quadratic cost for an account that has heard half the catalog.
    """
    heard = history.heard
    n_heard = F.count("*")
    is_broad = F.col("is_broad")
    with_counts = scratch.save(
        lookup_join(
            heard, heard.groupBy("item").agg(F.count("*").alias("n_listeners")), "item"
        )
    )
    broad_flag = (n_heard**2 > F.sum("n_listeners") * depth).alias("is_broad")
    weight = F.length(F.bin("n_plays")) * F.ceil(
        _SCORE_SCALE / (F.col("n_listeners") + _SHRINKAGE)
    )
    interactions = lookup_join(
        with_counts,
        with_counts.groupBy("user").agg(n_heard.alias("n_heard"), broad_flag),
        "user",
        "inner",
    )
    interactions, pair_metrics = scratch.save_and_measure(
        interactions.select(
            *_USER_ITEM_KEY, weight.alias("weight"), "n_heard", "is_broad"
        ),
        n_pairs=zero_if_null(F.sum(F.when(is_broad, 1).otherwise(F.col("n_heard")))),
    )

    basket_id = F.pmod(
        F.xxhash64(*_USER_ITEM_KEY), F.ceil(F.col("n_heard") / basket_size)
    )
    baskets = interactions.groupBy("user", "is_broad", basket_id).agg(
        F.collect_list("item").alias("items")
    )
    list_baskets = lookup_join(
        interactions.filter(~is_broad).select(*_USER_ITEM_KEY),
        baskets.select("user", "items"),
        "user",
        "inner",
    )
    song_list_id = F.col("item").alias("list")
    user_list_id = F.negative("user").alias("list")
    list_baskets = list_baskets.select(song_list_id, "items").union(
        baskets.filter(is_broad).select(user_list_id, "items")
    )
    blocks = list_baskets.withColumn(
        "block", _assign_block(list_baskets, "list", pair_metrics["n_pairs"])
    ).groupBy("block")
    lists = blocks.applyInArrow(
        count_shared, "list int, items array<int>, shared array<int>"
    )

    broad_overlaps = lookup_join(
        interactions,
        interactions.filter(is_broad).select(user_list_id, "item"),
        "item",
        "inner",
    )
    ballots = (
        broad_overlaps.filter("list != -user")
        .groupBy("user", "list")
        .agg(F.sum("weight").alias("weight"))
    )
    ballots = ballots.union(interactions.select("user", song_list_id, "weight"))
    ballots, ballot_metrics = scratch.save_and_measure(
        lookup_join(
            ballots, ballots.groupBy("user").agg(F.count("*").alias("n_lists")), "user"
        ),
        n_ballots=F.count("*"),
    )
    return _NeighbourModel(
        ballots, scratch.save(lists), **ballot_metrics, **pair_metrics
    )


def _generate_candidates(
    model: _NeighbourModel, k: int, depth: int, scratch: ScratchDir
) -> tuple[DataFrame, DataFrame]:
    """Return the ballots with their user's top-``k`` candidate ``items``, and the ballots of heavy users.

    The scan depth grows until a user's lists are exhausted or no unscanned song can reach the top ``k``.
    A user is heavy if that takes more entries than the block size or the total number of ballots.
    """
    ballots = model.ballots
    n_pending = model.n_ballots
    resolved = []
    heavy = []
    while True:
        is_heavy = F.col("n_lists") * depth > min(model.n_ballots, _ENTRIES_PER_BLOCK)
        pending = ballots.filter(~is_heavy).withColumn(
            "block", _assign_block(ballots, "user", n_pending * depth)
        )
        # Deduplicate so that a block receives each list once, however many of its users reference it.
        required_lists = scratch.save(pending.select("block", "list").distinct())
        heads = model.lists.withColumns(
            {name: F.slice(name, 1, depth + 1) for name in ("items", "shared")}
        )
        schema = ballots.withColumn("items", F.lit(None).cast("array<int>")).schema
        evaluated = _cogroup_by_block(
            pending,
            required_lists.join(heads, "list"),
            partial(with_contenders, k=k, depth=depth),
            schema,
        )
        evaluated, metrics = scratch.save_and_measure(
            evaluated, n_open=F.count_if(F.isnull("items"))
        )
        resolved.append(evaluated.filter(F.size("items") > 0).drop("n_lists"))
        heavy.append(ballots.filter(is_heavy))
        if not (n_pending := metrics["n_open"]):
            return union_batches(resolved), union_batches(heavy)
        ballots = evaluated.filter(F.isnull("items")).drop("items")
        depth *= _DEPTH_GROWTH_FACTOR


def _score_candidates(ballots: DataFrame, model: _NeighbourModel, k: int) -> DataFrame:
    """Compute exact ``(user, item, votes)`` for the candidates from each user's full neighbour lists."""
    block = _assign_block(ballots, "list", model.n_pairs + model.n_ballots * k)
    schema = ballots.withColumn("shared", F.col("items")).schema
    counts = _cogroup_by_block(
        *(df.withColumn("block", block) for df in (ballots, model.lists)),
        with_shared,
        schema,
    )
    user_blocks = counts.withColumn(
        "block", _assign_block(counts, "user", model.n_ballots * k)
    ).groupBy("block")
    return user_blocks.applyInArrow(add_up, "user int, item int, votes bigint")


def _score_by_co_listeners(ballots: DataFrame, history: ListeningHistory) -> DataFrame:
    """Compute votes for all unheard songs by aggregating weights per co-listener.

    The votes match those of ``_score_candidates``, and each user costs at most two passes over the history.
    """
    user_items = ballots.filter("list > 0").select(
        "user", F.col("list").alias("item"), "weight"
    )
    other_items = history.heard.select(F.col("user").alias("other"), "item")
    overlaps = lookup_join(user_items, other_items, "item", "inner").filter(
        "user != other"
    )
    co_listeners = overlaps.groupBy("user", "other").agg(
        F.sum("weight").alias("weight")
    )
    votes = (
        lookup_join(co_listeners, other_items, "other", "inner")
        .groupBy(*_USER_ITEM_KEY)
        .agg(F.sum("weight").alias("votes"))
    )
    return _filter_unheard(votes, history)


def _assign_block(df: DataFrame, index_col: str, n_entries: int) -> Column:
    """Assign blocks round-robin, which balances them because users and songs are indexed by size."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return F.pmod(index_col, max(n_entries // _ENTRIES_PER_BLOCK, 2 * n_cores))


def _cogroup_by_block(
    ballots: DataFrame, lists: DataFrame, func: Callable, schema: StructType
) -> DataFrame:
    # Re-alias the columns to avoid an ambiguous self-join error when both sides share lineage.
    left, right = (df.toDF(*df.columns).groupBy("block") for df in (ballots, lists))
    return left.cogroup(right).applyInArrow(
        lambda left_table, right_table: func(left_table, right_table), schema
    )


def _get_popular_unheard(
    users: DataFrame, history: ListeningHistory, k: int
) -> DataFrame:
    """Return each user's unheard songs among the ``n_heard + k`` most popular, which include their top ``k``.

    The range is generated in chunks, since a shared account may have heard most of the catalog.
    """
    last_item = (
        F.least(F.col("n_heard") + k, F.lit(history.n_songs)).cast("int").alias("last")
    )
    chunk_start = F.explode(
        F.sequence(F.lit(1), "last", F.lit(_ITEMS_PER_CHUNK))
    ).alias("first")
    chunks = (
        users.select("user", last_item)
        .select("*", chunk_start)
        .repartition("user", "first")
    )
    items = F.sequence(
        "first", F.least("last", F.col("first") + (_ITEMS_PER_CHUNK - 1))
    )
    candidates = chunks.select("user", F.explode(items).alias("item"))
    return _filter_unheard(
        candidates.withColumn("score", F.negative("item").cast("double")), history
    )


def _filter_unheard(candidates: DataFrame, history: ListeningHistory) -> DataFrame:
    return candidates.join(
        history.heard.select(*_USER_ITEM_KEY), _USER_ITEM_KEY, "left_anti"
    )


def _top_k_per_user(candidates: DataFrame, k: int) -> DataFrame:
    deduplicated = candidates.groupBy(*_USER_ITEM_KEY).agg(
        F.max("score").alias("score")
    )
    return top_k_per_group(deduplicated, ["user"], "score", ["item"], k)


def _with_original_ids(
    recommendations: DataFrame, history: ListeningHistory
) -> DataFrame:
    with_ids = lookup_join(
        recommendations.join(history.users, "user"), history.songs, "item"
    )
    return with_ids.select("user_id", "rank", "song_id", "score")
