"""Score documents with a Katz backoff language model (Katz, 1987).

The probability of an n-gram seen ``r`` times is its Good-Turing discounted count divided by the
count of its context. The leftover probability mass goes to words never seen after that context, in
proportion to their lower-order probability; the backoff weight normalizes the total to exactly 1.
The leftover unigram mass goes to out-of-vocabulary words, each getting the mass of one occurrence.
Treating them all as a single event would make gibberish score better than prose.

Text is split on ASCII whitespace, A to Z are lowercased, and one end token is appended per text.
N-grams are keyed by 64-bit hashes and are never pruned. The corpus is stored in chunks of a few
million tokens. Each chunk looks up its distinct n-grams in the sharded model tables and evaluates
its own tokens. No task holds the full vocabulary or all successors of a word.
"""

import json
import logging
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm.arrays import (
    hash_pairs,
    slice_batches,
    split_words,
    segment_offsets,
    segment_sums,
)
from playmart.llm.frames import BATCH_BYTES, Workspace, select_id_and_text, write_table
from playmart.llm.tallies import (
    BLOCK_SCHEMA,
    STORED_SENDER_ID,
    Columns,
    decode_keys,
    decode_values,
    aggregate_blocks,
    encode_blocks,
)
from playmart.session import get_shuffle_partitions

logger = logging.getLogger(__name__)

# Counts above this threshold are considered reliable and are not discounted.
MAX_DISCOUNTED = 5
_END = xxhash.xxh3_64_intdigest(b"\n")
_START = np.uint64(0)
_TOKENS_PER_SHARD = 1_000_000

_CHUNK_SCHEMA = "doc_ids array<bigint>, trains array<boolean>, sizes array<bigint>, words binary, tokens binary"
_SCORE_SCHEMA = (
    "doc_id bigint, trained boolean, n_tokens bigint, n_known bigint, train_tokens bigint,"
    " base_score double, score double"
)


@dataclass(frozen=True)
class ModelSummary:
    """Model statistics. ``spectra[n - 1][r]`` is the number of n-grams seen ``r`` times."""

    n_shards: int
    n_tokens: int
    n_words: int
    spectra: list[list[int]]

    @property
    def order(self) -> int:
        return len(self.spectra)


@dataclass(frozen=True)
class KatzModel:
    """A model on shared storage: n-gram counts and backoff weights, split by order and key range."""

    spark: SparkSession
    folder: str

    def summary(self) -> ModelSummary:
        return ModelSummary(
            **json.loads(self.spark.read.text(f"{self.folder}/summary").first()[0])
        )

    def ngrams(self) -> DataFrame:
        """Return ``(n, key, count)`` for every n-gram in the training data."""
        return self._rows(self._stored("ngrams"), "count")

    def contexts(self, n: int) -> DataFrame:
        """Return ``(n, key, total, backoff)`` for every ``n``-gram context."""
        return self._rows(self._stored(f"contexts-{n}"), "total", "backoff")

    def score(self, docs: DataFrame) -> DataFrame:
        """Score new documents against the stored tables. See :func:`fit` for the output columns."""
        summary = self.summary()
        workspace = Workspace(self.spark)
        chunks = workspace.save(_build_chunks(docs, F.lit(False), BATCH_BYTES))

        def look_up(
            table: str, build_requests: Callable[[_Chunk], pa.Table]
        ) -> DataFrame:
            responses = aggregate_blocks(
                _map_chunks(chunks, summary.order, build_requests).unionByName(
                    self._stored(table)
                )
            )
            return workspace.save(responses.filter(F.col("sender") != STORED_SENDER_ID))

        responses = look_up("ngrams", partial(_count_ngrams, n_shards=summary.n_shards))
        for n in range(2, summary.order + 1):
            build_requests = partial(
                _build_context_requests, n=n, n_shards=summary.n_shards
            )
            responses = responses.unionByName(look_up(f"contexts-{n}", build_requests))
        return _evaluate(chunks, responses, summary, _score_chunk, _SCORE_SCHEMA)

    def _stored(self, table: str) -> DataFrame:
        blocks = self.spark.read.schema(f"{BLOCK_SCHEMA}, part string").parquet(
            f"{self.folder}/{table}"
        )
        return blocks.filter(F.col("part") == "stored").drop("part")

    def _rows(self, blocks: DataFrame, *value_cols: str) -> DataFrame:
        n_shards = self.summary().n_shards

        def decode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in (
                batch.slice(row, 1) for batch in batches for row in range(len(batch))
            ):
                keys = decode_keys(block, n_shards).view(np.int64)
                columns = [
                    pa.repeat(block["n"][0], len(keys)),
                    keys,
                    *decode_values(block),
                ]
                yield pa.record_batch(columns, ["n", "key", *value_cols])

        return blocks.mapInArrow(
            decode_batches,
            ", ".join(["n int, key bigint", *(f"{c} double" for c in value_cols)]),
        )


def fit(
    docs: DataFrame,
    model_dir: str,
    order: int = 2,
    train_on: Column | None = None,
    chunk_bytes: int = BATCH_BYTES,
) -> tuple[KatzModel, DataFrame]:
    """Train on documents matching ``train_on``, save to a new ``model_dir``, and score all documents.

    The scores have one row per row of ``docs``: ``doc_id``, ``trained``, ``n_tokens``,
    ``n_known`` (tokens seen in training), ``train_tokens``, and the log10 probability of the
    text under an add-one smoothed unigram model (``base_score``) and under this model (``score``).

    An empty text consists of just the end token. Duplicate rows are each counted, and a null
    ``train_on`` is treated as false. With no training data, every token is out of vocabulary and
    scores are 0. Lookup responses from training are stored alongside the tables, so scoring needs
    no second lookup.
    """
    if order < 1:
        raise ValueError("The order must be at least 1.")
    spark = docs.sparkSession
    chunks, metrics = Workspace(spark).save_and_measure(
        _build_chunks(docs, F.lit(True) if train_on is None else train_on, chunk_bytes),
        n_tokens=F.sum(
            F.aggregate(
                "sizes", F.lit(0).cast("bigint"), lambda total, size: total + size
            )
        ),
    )
    n_shards = max(
        2 * get_shuffle_partitions(spark),
        (metrics["n_tokens"] or 0) // _TOKENS_PER_SHARD,
    )

    def write_blocks(blocks: DataFrame, table: str) -> DataFrame:
        part = F.when(F.col("sender") == STORED_SENDER_ID, "stored").otherwise(
            "answers"
        )
        written = write_table(
            blocks.withColumn("part", part), f"{model_dir}/{table}", "part", "n"
        )
        return written.filter(F.col("part") == "answers").drop("part")

    model = KatzModel(spark, model_dir)
    responses = write_blocks(
        aggregate_blocks(
            _map_chunks(chunks, order, partial(_count_ngrams, n_shards=n_shards))
        ),
        "ngrams",
    )
    summary = _summarize(model._stored("ngrams"), order, n_shards)
    for n, spectrum in enumerate(summary.spectra, 1):
        if (compute_good_turing_discounts(spectrum) == 1).all():
            logger.warning(
                "Order %d is left undiscounted: no discounts fit its counts of counts, %s.",
                n,
                spectrum[1:],
            )
    spark.range(1, numPartitions=1).select(
        F.lit(json.dumps(asdict(summary)))
    ).write.text(f"{model_dir}/summary")
    for n in range(2, order + 1):
        # Materialize the sums to release their shuffle files before the next shuffle needs the space.
        with Workspace(spark) as workspace:
            sums = workspace.save(
                _evaluate(
                    chunks,
                    responses,
                    summary,
                    partial(_compute_context_sums, n=n),
                    BLOCK_SCHEMA,
                )
            )
            responses = responses.unionByName(
                write_blocks(
                    aggregate_blocks(sums, _compute_backoff_weights), f"contexts-{n}"
                )
            )
    return model, _evaluate(chunks, responses, summary, _score_chunk, _SCORE_SCHEMA)


def compute_good_turing_discounts(spectrum: list[int]) -> np.ndarray:
    """Return the discount factor for each count ``r`` in the frequency spectrum; the last is 1.

    If the spectrum is too noisy to give factors between 0 and 1, the discount cutoff is lowered.
    If that fails, the spectrum is smoothed. All factors are 1 only if smoothing also fails.
    """
    counts_of_counts = np.array(spectrum, float)
    factors = _compute_katz_discounts(counts_of_counts)
    return (
        factors
        if (factors < 1).any()
        else _compute_katz_discounts(_smooth_spectrum(counts_of_counts))
    )


def _smooth_spectrum(spectrum: np.ndarray) -> np.ndarray:
    """Smooth a spectrum with the power-law fit from Simple Good-Turing (Gale and Sampson, 1995).

    Requires at least two distinct observed counts and a fit that decays faster than ``1 / r``, as
    any other fit would inflate the counts. Otherwise the spectrum is returned unchanged.
    """
    r = np.flatnonzero(spectrum[1:]) + 1
    if len(r) < 2:
        return spectrum
    # Average each nonzero frequency over half of the gap on either side of it.
    padded_r = np.concatenate([[0], r, [2 * r[-1] - r[-2]]])
    slope, intercept = np.polyfit(
        np.log(r), np.log(2 * spectrum[r] / (padded_r[2:] - padded_r[:-2])), 1
    )
    if slope > -1 or np.isclose(slope, -1):
        return spectrum
    return np.append(0, np.exp(intercept + slope * np.log(np.arange(1, len(spectrum)))))


def _compute_katz_discounts(spectrum: np.ndarray) -> np.ndarray:
    factors = np.ones(len(spectrum))
    for cutoff in range(len(spectrum) - 2, 1, -1):
        if (
            spectrum[1 : cutoff + 2].all()
            and (correction := (cutoff + 1) * spectrum[cutoff + 1] / spectrum[1]) < 1
        ):
            r = np.arange(1, cutoff + 1)
            candidates = (
                (r + 1) * spectrum[r + 1] / (r * spectrum[r]) - correction
            ) / (1 - correction)
            if ((candidates > 0) & (candidates <= 1)).all():
                factors[r] = candidates
                break
    return factors


def _compute_backoff_weights(sums: Columns) -> Columns:
    """Return each context's total count and backoff weight.

    The inputs are the context count, the amount removed by discounting, and the lower-order
    probability mass of its observed successors. If discounting removes nothing, one unseen event
    is added so that no word has zero probability after the context.
    """
    count, leftover, successor_mass = sums
    total = count + (leftover == 0)
    return total, np.where(leftover == 0, 1, leftover) / total / np.maximum(
        1 - successor_mass, np.finfo(float).eps
    )


class _KeyIndex(NamedTuple):
    """A chunk's distinct keys in ascending order, and each token's index into them."""

    distinct: np.ndarray
    places: np.ndarray


class _Chunk:
    """A batch of whole tokenized documents, with the n-gram of each order ending at each token."""

    def __init__(self, row: pa.Table | pa.RecordBatch, order: int):
        self.sender = row["sender"][0].as_py()
        self.doc_ids, self.trains, self.sizes = (
            row[name][0].values.to_numpy(zero_copy_only=False)
            for name in ("doc_ids", "trains", "sizes")
        )
        self.in_training = np.repeat(self.trains, self.sizes)
        byte_planes = pa.decompress(
            row["tokens"][0].as_buffer(), 4 * self.sizes.sum(), "zstd"
        )
        tokens = (
            np.frombuffer(byte_planes, np.uint8)
            .reshape(4, -1)
            .T.copy()
            .view("<i4")
            .ravel()
        )
        words, ranks = np.unique(
            np.frombuffer(row["words"][0].as_py(), "<u8"), return_inverse=True
        )
        self.ngrams = {1: _KeyIndex(words, ranks.astype(np.int32)[tokens])}
        for n in range(2, order + 1):
            hashes = hash_pairs(np.take(*self.contexts(n)), np.take(*self.ngrams[1]))
            distinct, indices = np.unique(hashes, return_inverse=True)
            self.ngrams[n] = _KeyIndex(distinct, indices.astype(np.int32))

    def contexts(self, n: int) -> _KeyIndex:
        """Index the ``n - 1`` tokens preceding each token; a text's first token gets the start marker."""
        lower_order = self.ngrams[n - 1]
        indices = np.roll(lower_order.places, 1) + 1
        indices[segment_offsets(self.sizes)] = 0
        return _KeyIndex(np.append(_START, lower_order.distinct), indices)


class _Evaluation:
    """A chunk paired with its lookup responses from the model tables."""

    def __init__(self, chunk: _Chunk, responses: pa.Table, summary: ModelSummary):
        self.chunk = chunk
        self.answers = responses
        self.summary = summary

    def counts(self, n: int) -> np.ndarray:
        """Return the training count of the n-gram ending at each token."""
        (counts,) = self._entries(n, n_numbers=1)
        return counts[self.chunk.ngrams[n].places]

    def discounts(self, n: int, counts: np.ndarray) -> np.ndarray:
        return compute_good_turing_discounts(self.summary.spectra[n - 1]).take(
            counts.astype(np.int64), mode="clip"
        )

    def probabilities(self, n: int) -> np.ndarray:
        """Return each token's probability given the preceding ``n - 1`` tokens."""
        if n == 1:
            spectrum = self.summary.spectra[0]
            leftover = (
                (1 - compute_good_turing_discounts(spectrum)) * spectrum
            ) @ np.arange(len(spectrum))
            totals = self.summary.n_tokens + (leftover == 0)
            unseen_probs = min(leftover or 1, 1) / totals
        else:
            unseen_probs = self.probabilities(n - 1)
            totals, backoffs = self._entries(n, n_numbers=2)
            indices = self.chunk.contexts(n).places
            unseen_probs *= np.where(totals > 0, backoffs, 1)[indices]
            totals = np.maximum(totals, 1)[indices]
        counts = self.counts(n)
        return np.where(
            counts > 0, self.discounts(n, counts) * counts / totals, unseen_probs
        )

    def _entries(self, n: int, n_numbers: int) -> list[np.ndarray]:
        """Decode the responses for order ``n``. N-gram entries have one value; context entries have two."""
        predicate = (pc.field("n") == n) & (
            pc.list_value_length(pc.field("numbers")) == n_numbers
        )
        return decode_values(self.answers.filter(predicate).sort_by("shard"))


def _build_chunks(docs: DataFrame, train_on: Column, chunk_bytes: int) -> DataFrame:
    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, chunk_bytes):
            words = split_words(pc.ascii_lower(batch["text"]))
            tokens = np.insert(
                words.tokens, np.cumsum(words.per_text), len(words.vocabulary)
            ).astype("<i4")
            # Common words appear early and get small IDs, so the high byte planes compress well.
            byte_planes = tokens.view(np.uint8).reshape(-1, 4).T.tobytes()
            yield pa.record_batch(
                {
                    "doc_ids": [batch["doc_id"].to_numpy()],
                    "trains": [batch["trains"].to_pylist()],
                    "sizes": [words.per_text + 1],
                    "words": [
                        np.append(words.hashes(), np.uint64(_END))
                        .astype("<u8")
                        .tobytes()
                    ],
                    "tokens": [pa.compress(byte_planes, "zstd", asbytes=True)],
                }
            )

    texts = select_id_and_text(docs, F.coalesce(train_on, F.lit(False)).alias("trains"))
    return texts.mapInArrow(encode_batches, _CHUNK_SCHEMA).withColumn(
        "sender", F.monotonically_increasing_id()
    )


def _map_chunks(
    chunks: DataFrame, order: int, build_requests: Callable[[_Chunk], pa.Table]
) -> DataFrame:
    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                yield from build_requests(
                    _Chunk(batch.slice(row, 1), order)
                ).to_batches()

    return chunks.mapInArrow(map_batches, BLOCK_SCHEMA)


def _evaluate(
    chunks: DataFrame,
    responses: DataFrame,
    summary: ModelSummary,
    func: Callable[[_Evaluation], pa.Table],
    schema: str,
) -> DataFrame:
    def evaluate_chunk(chunk: pa.Table, chunk_responses: pa.Table) -> pa.Table:
        return func(_Evaluation(_Chunk(chunk, summary.order), chunk_responses, summary))

    return (
        chunks.groupBy("sender")
        .cogroup(responses.groupBy("sender"))
        .applyInArrow(evaluate_chunk, schema)
    )


def _count_ngrams(chunk: _Chunk, n_shards: int) -> pa.Table:
    return pa.concat_tables(
        encode_blocks(
            n,
            chunk.sender,
            keys.distinct,
            [np.bincount(keys.places, chunk.in_training)],
            n_shards,
        )
        for n, keys in chunk.ngrams.items()
    )


def _build_context_requests(chunk: _Chunk, n: int, n_shards: int) -> pa.Table:
    keys = chunk.contexts(n).distinct
    return encode_blocks(n, chunk.sender, keys, np.zeros((2, len(keys))), n_shards)


def _compute_context_sums(evaluation: _Evaluation, n: int) -> pa.Table:
    """Compute the chunk's partial sums for :func:`_compute_backoff_weights`.

    Each of an n-gram's ``r`` occurrences contributes ``1 / r`` of that n-gram's total.
    """
    chunk = evaluation.chunk
    lower_order_probs = evaluation.probabilities(n - 1)
    counts = evaluation.counts(n)
    contexts = chunk.contexts(n)
    terms = (
        1,
        1 - evaluation.discounts(n, counts),
        lower_order_probs / np.maximum(counts, 1),
    )
    sums = [
        np.bincount(contexts.places, term * chunk.in_training, len(contexts.distinct))
        for term in terms
    ]
    return encode_blocks(
        n, chunk.sender, contexts.distinct, sums, evaluation.summary.n_shards
    )


def _score_chunk(evaluation: _Evaluation) -> pa.Table:
    chunk = evaluation.chunk
    summary = evaluation.summary
    scores = segment_sums(
        np.log10(evaluation.probabilities(summary.order)), chunk.sizes
    )
    counts = evaluation.counts(1)
    return pa.table(
        {
            "doc_id": chunk.doc_ids,
            "trained": chunk.trains,
            "n_tokens": chunk.sizes,
            "n_known": segment_sums(counts > 0, chunk.sizes).astype(np.int64),
            "train_tokens": np.full(len(scores), summary.n_tokens),
            "base_score": segment_sums(
                np.log10((counts + 1) / (summary.n_tokens + summary.n_words + 1)),
                chunk.sizes,
            ),
            "score": scores,
        }
    )


def _summarize(ngram_blocks: DataFrame, order: int, n_shards: int) -> ModelSummary:
    n_bins = MAX_DISCOUNTED + 3

    def compute_counts_of_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in (
            batch.slice(row, 1) for batch in batches for row in range(len(batch))
        ):
            (counts,) = decode_values(block)
            bins = np.minimum(counts, n_bins - 1).astype(np.int64)
            yield pa.record_batch(
                {
                    "n": pa.repeat(block["n"][0], n_bins),
                    "r": np.arange(n_bins),
                    "n_ngrams": np.bincount(bins, minlength=n_bins),
                    "n_tokens": np.bincount(bins, counts, n_bins).astype(np.int64),
                }
            )

    partial_sums = ngram_blocks.drop("keys").mapInArrow(
        compute_counts_of_counts, "n int, r bigint, n_ngrams bigint, n_tokens bigint"
    )
    totals = np.zeros((order, n_bins, 2), np.int64)
    for n, r, *sums in (
        partial_sums.groupBy("n", "r").sum("n_ngrams", "n_tokens").collect()
    ):
        totals[n - 1, r] = sums
    n_words, n_tokens = totals[0].sum(axis=0).tolist()
    return ModelSummary(n_shards, n_tokens, n_words, totals[:, :-1, 0].tolist())
