"""Mix sources with temperature sampling, which flattens their natural distribution.

A source's weight is its token share raised to an exponent, then normalized. An exponent of 1 keeps
the original distribution, and 0 weights all sources equally. The exponent is found by bisection.
Each source gets a quota of the token budget in proportion to its weight. Its documents are hashed
into blocks, each epoch reads the blocks in a different order, and sampling stops at the quota.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.frames import Workspace, select_id_and_text, broadcast_if_small
from playmart.operators.joins import lookup_join
from playmart.operators.sequences import with_running_totals

_WORD = r"[^\x20\x09-\x0D]+"
_SLICE_BITS = 16


@dataclass(frozen=True)
class MixConfig:
    """Configuration for temperature sampling.

    ``target_entropy`` is the desired entropy of the source weights, in bits. If unset, the target is
    a fraction ``flattening`` of the way from the corpus's entropy to that of uniform weights.
    Flattening stops early if any source would exceed ``max_epochs``. ``budget_tokens`` defaults to
    the size of the corpus.
    """

    target_entropy: float | None = None
    flattening: float = 0.75
    max_epochs: float = 4.0
    budget_tokens: int | None = None
    block_tokens: int = 16_384
    seed: int = 0


def solve_exponent(
    sizes: np.ndarray, n_sources: np.ndarray, budget: int, config: MixConfig
) -> float:
    """Find the sampling exponent for a corpus with ``n_sources[i]`` sources of ``sizes[i]`` tokens."""
    if budget > config.max_epochs * (sizes @ n_sources):
        raise ValueError(
            f"{budget} tokens are more than {config.max_epochs} passes over the corpus."
        )
    if len(sizes) < 2:
        return 1.0

    def compute_entropy_and_epochs(exponent: float) -> tuple[float, float]:
        weights = sizes**exponent / (sizes**exponent @ n_sources)
        return (
            -(weights * np.log2(weights)) @ n_sources,
            (budget * weights / sizes).max(),
        )

    target = config.target_entropy
    if target is None:
        corpus_entropy = compute_entropy_and_epochs(1.0)[0]
        target = corpus_entropy + config.flattening * (
            np.log2(n_sources.sum()) - corpus_entropy
        )
    low, high = 0.0, 1.0
    for _ in range(50):
        mid = (low + high) / 2
        entropy, epochs = compute_entropy_and_epochs(mid)
        if entropy > target or epochs > config.max_epochs:
            low = mid
        else:
            high = mid
    return high


def sample_by_source(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Return one row for each time a document is sampled from its ``source``.

    The columns are ``doc_id``, ``source``, ``epoch`` (zero-based), ``block``, ``n_tokens``, the
    source's ``weight`` and ``quota``, ``exponent``, and ``progress``. ``progress`` runs from 0 to 1
    over each quota, so sorting by it interleaves the sources proportionally.

    A document's token count is its word count plus one end token, so empty documents count too.
    Each source falls short of its quota by less than one document. Null sources are treated as one
    source. Rows with the same ID and source are sampled as one document of their combined size.
    """
    workspace = Workspace(docs.sparkSession)
    n_tokens = F.sum(F.regexp_count("text", F.lit(_WORD)) + 1).alias("n_tokens")
    doc_sizes = workspace.save(
        select_id_and_text(docs, _null_safe_source_key())
        .groupBy("origin", "doc_id")
        .agg(n_tokens)
    )
    sources = workspace.save(
        doc_sizes.groupBy("origin").agg(F.sum("n_tokens").alias("size"))
    )

    seed, size = F.lit(config.seed), F.col("size")
    last_epoch = F.greatest(F.ceil(F.col("quota") / size) - 1, F.lit(0)).cast("int")
    doc_epochs = (
        lookup_join(doc_sizes, _with_quotas(sources, config), "origin", "inner")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), last_epoch)))
        .withColumn(
            "block",
            F.pmod(F.xxhash64(seed, "doc_id"), F.ceil(size / config.block_tokens)),
        )
        .withColumn("turn", F.xxhash64(seed, "origin", "epoch", "block"))
    )
    # Split each epoch into up to 65,536 buckets so that no single task sums an entire source.
    bucket = F.col("epoch").cast("bigint") * 2**_SLICE_BITS + F.shiftright(
        "turn", 64 - _SLICE_BITS
    )
    order_by = ["turn", F.xxhash64(seed, "epoch", "doc_id"), "doc_id"]
    running_totals = with_running_totals(
        doc_epochs, ["origin"], order_by, bucket, n_read=F.col("n_tokens")
    )
    progress = (F.col("n_read") - F.col("n_tokens") / 2) / F.col("quota")
    return running_totals.filter(F.col("n_read") <= F.col("quota")).select(
        "doc_id",
        "origin.source",
        "epoch",
        "block",
        "n_tokens",
        "weight",
        "quota",
        "exponent",
        progress.alias("progress"),
    )


def mix_documents(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Return each row of ``docs`` as many times as it is sampled, which may be zero."""
    source_hash = F.xxhash64(_null_safe_source_key()).alias("origin")
    sample_counts, metrics = Workspace(docs.sparkSession).save_and_measure(
        sample_by_source(docs, config).groupBy("doc_id", source_hash).count(),
        n_rows=F.count("*"),
    )
    keyed_docs = docs.select("doc_id", source_hash, F.struct("*").alias("row"))
    sampled_docs = keyed_docs.join(
        broadcast_if_small(sample_counts, **metrics), ["doc_id", "origin"]
    )
    return sampled_docs.select("row", F.explode(F.sequence(F.lit(1), "count"))).select(
        "row.*"
    )


def _null_safe_source_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("source")).alias("origin")


def _with_quotas(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add ``weight``, ``quota`` and ``exponent`` to each source.

    Only distinct sizes are collected to the driver; there are fewer than ``sqrt(2 * total tokens)``.
    """
    histogram = sources.groupBy("size").count().toArrow().sort_by("size")
    sizes, n_sources = (column.to_numpy() for column in histogram.columns)
    budget = (
        int(sizes @ n_sources) if config.budget_tokens is None else config.budget_tokens
    )
    exponent = solve_exponent(sizes, n_sources, budget, config)
    weight = F.pow("size", exponent) / float(sizes**exponent @ n_sources)
    quota = F.least(
        F.round(weight * budget), F.floor(F.col("size") * config.max_epochs)
    ).cast("bigint")
    return sources.withColumns(
        {"weight": weight, "quota": quota, "exponent": F.lit(exponent)}
    )
