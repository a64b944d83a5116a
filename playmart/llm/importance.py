"""Quality-based data selection via importance resampling (Xie et al., 2023).

Two generative bag-of-hashed-n-grams models are fitted: one to the target documents and one to the
raw corpus. A document's importance weight is its target-to-raw likelihood ratio. Adding Gumbel
noise to the log weights and taking the top ``k`` samples ``k`` documents without replacement, in
proportion to their weights.

The features are unigrams, bigrams and word-shape bigrams. A shape encodes how a word starts and
ends and whether it repeats the previous word, so noisy text is detected even among unseen words.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.arrays import (
    TokenizedTexts,
    hash_pairs,
    slice_batches,
    split_words,
    segment_offsets,
    segment_sums,
)
from playmart.llm.frames import (
    Workspace,
    select_id_and_text,
    low_footprint_conf,
    filter_documents_by_id,
    deterministic_uniform,
    with_row_numbers,
)

_N_NGRAM_TYPES = 3
_SLICE_BYTES = 4 << 20


def fit_log_ratios(
    docs: DataFrame,
    target_ids: DataFrame,
    n_buckets: int = 8192,
    smoothing: float = 100.0,
    max_target_docs: int = 500_000,
) -> np.ndarray:
    """Return the log ratio of target to raw probability for each n-gram type and hash bucket.

    The raw model is fitted on all of ``docs``, and the target model on those in ``target_ids``. The ids
    are uniformly downsampled to at most ``max_target_docs`` and broadcast. The target model is shrunk
    towards the raw model by ``smoothing`` pseudocounts per bucket, and equals it if there are no targets.
    """

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw_counts, target_counts = np.zeros((2, _N_NGRAM_TYPES, n_buckets), np.int64)
        for batch in slice_batches(batches, _SLICE_BYTES):
            words = split_words(batch["text"])
            in_target = np.repeat(
                batch["is_target"].is_valid().to_numpy(zero_copy_only=False),
                words.per_text,
            )
            for ngram_type, buckets in enumerate(_hash_ngrams(words, n_buckets)):
                raw_counts[ngram_type] += np.bincount(buckets, minlength=n_buckets)
                target_counts[ngram_type] += np.bincount(
                    buckets[in_target], minlength=n_buckets
                )
        bucket_idx = np.flatnonzero(raw_counts)
        yield pa.record_batch(
            {
                "bucket": bucket_idx,
                "raw": raw_counts.flat[bucket_idx],
                "target": target_counts.flat[bucket_idx],
            }
        )

    targets = _sample_ids(
        target_ids.select("doc_id").distinct(), max_target_docs
    ).withColumn("is_target", F.lit(True))
    flagged_docs = select_id_and_text(docs).join(F.broadcast(targets), "doc_id", "left")
    counts = flagged_docs.mapInArrow(
        count_ngrams, "bucket bigint, raw bigint, target bigint"
    )
    with low_footprint_conf(docs.sparkSession):
        totals = counts.groupBy("bucket").sum("raw", "target").toArrow()
    raw_counts, target_counts = np.zeros((2, _N_NGRAM_TYPES, n_buckets))
    bucket_idx = totals[0].to_numpy()
    raw_counts.flat[bucket_idx], target_counts.flat[bucket_idx] = (
        totals[1].to_numpy(),
        totals[2].to_numpy(),
    )
    raw_model = (raw_counts + 1) / (raw_counts + 1).sum(axis=1, keepdims=True)
    expected_counts = raw_model * target_counts.sum(axis=1, keepdims=True)
    target_model = (
        raw_model * (target_counts + smoothing) / (expected_counts + smoothing)
    )
    return np.log(target_model / target_model.sum(axis=1, keepdims=True) / raw_model)


def compute_log_weights(docs: DataFrame, log_ratios: np.ndarray) -> DataFrame:
    """Return ``(doc_id, n_words, log_weight)`` for every row. Texts with no words have log weight 0."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _SLICE_BYTES):
            words = split_words(batch["text"])
            word_log_ratios = sum(
                map(np.take, log_ratios, _hash_ngrams(words, log_ratios.shape[1]))
            )
            log_weights = segment_sums(word_log_ratios, words.per_text)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": words.per_text,
                    "log_weight": log_weights,
                }
            )

    return select_id_and_text(docs).mapInArrow(
        score_batches, "doc_id bigint, n_words bigint, log_weight double"
    )


def gumbel_top_k(
    weights: DataFrame, k: int | None = None, seed: int = 0, min_share: float = 0.0
) -> DataFrame:
    """Add ``priority``, zero-based ``rank`` and ``kept`` to the output of :func:`compute_log_weights`.

    ``k`` defaults to the expected sample size when each weight is used as an acceptance probability:
    roughly the number of documents that are more likely under the target model than the raw model.
    This is noisy when the models are nearly identical, so ``min_share`` sets a minimum fraction to keep.
    Texts with no words rank last and are never kept. The Gumbel noise depends on ``seed`` and the id, so
    duplicate rows get adjacent ranks; other ties are broken by ascending id.
    """
    has_words = F.col("n_words") > 0
    priority = F.when(
        has_words,
        F.col("log_weight") - F.log(-F.log(deterministic_uniform("doc_id", seed=seed))),
    )
    accept_prob = F.when(has_words, F.exp(F.least("log_weight", F.lit(0.0))))
    with Workspace(weights.sparkSession) as workspace:
        perturbed, metrics = workspace.save_and_measure(
            weights.withColumn("priority", priority),
            n=F.count("*"),
            accepted=F.sum(accept_prob.cast("decimal(20, 6)")),
        )
        ranked = with_row_numbers(
            perturbed, [F.desc_nulls_last("priority"), "doc_id"], "rank"
        )
    if k is None:
        k = math.ceil(max(metrics["accepted"] or 0, min_share * metrics["n"]))
    return ranked.withColumn("kept", has_words & (F.col("rank") < k))


def resample(
    docs: DataFrame,
    target_ids: DataFrame,
    k: int | None = None,
    seed: int = 0,
    min_share: float = 0.0,
) -> DataFrame:
    """Fit both models and sample, returning ``(doc_id, n_words, log_weight, priority, rank, kept)`` per row."""
    return gumbel_top_k(
        compute_log_weights(docs, fit_log_ratios(docs, target_ids)), k, seed, min_share
    )


def resample_by_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Run :func:`resample`, targeting the documents with ``quality`` 1 in a labelled uniform sample.

    The minimum fraction kept is the positive label rate minus two standard errors. Null labels and
    labels for documents missing from ``docs`` are ignored.
    """
    is_positive = F.col("quality") == 1
    matched_labels = labels.select("doc_id", "quality").join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    n_positive, n_labelled = matched_labels.agg(
        F.count_if(is_positive), F.greatest(F.count("quality"), F.lit(1))
    ).first()
    pos_rate = n_positive / n_labelled
    return resample(
        docs,
        labels.filter(is_positive),
        min_share=pos_rate - 2 * math.sqrt(pos_rate * (1 - pos_rate) / n_labelled),
    )


def filter_by_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Filter ``docs`` using :func:`resample_by_labels`. Duplicate rows are all kept or all dropped."""
    return filter_documents_by_id(docs, resample_by_labels(docs, labels).filter("kept"))


def _sample_ids(ids: DataFrame, limit: int) -> DataFrame:
    """Return up to ``limit`` ids with the smallest hashes, filtering out most others before the sort."""
    sample_key = deterministic_uniform("doc_id", seed=-1)
    return (
        ids.filter(sample_key * ids.count() < 2 * limit)
        .orderBy(sample_key)
        .limit(limit)
    )


def _hash_ngrams(words: TokenizedTexts, n_buckets: int) -> Iterator[np.ndarray]:
    """For each n-gram type, yield the hash bucket of the n-gram ending at each word."""
    text_starts = segment_offsets(words.per_text)[words.per_text > 0]

    def lag(values: np.ndarray) -> np.ndarray:
        shifted = np.roll(values, 1)
        shifted[text_starts] = 0
        return shifted

    hashes = words.hashes()[words.tokens]
    prev_hashes = lag(hashes)
    shapes = _compute_word_shapes(words.vocabulary)[words.tokens] << 1 | (
        hashes == prev_hashes
    )
    for ngrams in (
        hashes,
        hash_pairs(prev_hashes, hashes),
        hash_pairs(lag(shapes), shapes),
    ):
        yield ((ngrams >> 32) * np.uint64(n_buckets) >> 32).view(np.int64)


def _compute_word_shapes(vocabulary: pa.Array) -> np.ndarray:
    """Encode the class of each word's first and last byte: uppercase, digit, specific symbol or other letter."""
    byte_classes = np.arange(256, dtype=np.uint64)
    for first, last in ("AZ", "az", "09"):
        byte_classes[ord(first) : ord(last) + 1] = ord(first)
    byte_classes[128:] = ord("a")
    lengths = pc.binary_length(vocabulary).to_numpy()
    word_bytes = np.frombuffer(vocabulary.buffers()[2] or b"", np.uint8)
    starts = segment_offsets(lengths)
    return (
        byte_classes[word_bytes[starts]] << 8
        | byte_classes[word_bytes[starts + lengths - 1]]
    )
