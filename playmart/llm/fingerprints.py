"""Document fingerprinting based on locally consistent parsing.

Each text is parsed bottom-up into a hierarchy of phrases, each identified by a hash of its
children. Boundaries are chosen by deterministic coin tossing (Cole and Vishkin, 1986; Mehlhorn,
Sundar and Uhrig, 1997), which depends only on a few neighbouring symbols. Two copies of a passage
are therefore split identically except near their ends, regardless of position, and their interior
phrases have the same hashes.

A fingerprint is the hex-encoded root hash of the text followed by a consistent sample of its phrase
hashes. No shuffle is needed: every document is parsed within its input partition.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.arrays import GOLDEN_GAMMA, hash_pairs, slice_batches, segment_offsets
from playmart.llm.frames import select_id_and_text

SAMPLE_SIZE = 64
_ROOT_DIGITS = 16
_PHRASE_HASH_DIGITS = 10
_PHRASE_HASH_BITS = 4 * _PHRASE_HASH_DIGITS
# Unrelated texts share short phrases by chance. Sampling weight grows quadratically with phrase
# length between these bounds, so short phrases only dominate the samples of short texts.
_SHORTEST_SAMPLED, _FULL_WEIGHT_LENGTH = 4, 20
# Four rounds reduce 64-bit hashes to six colours, so a phrase has at most about ten children.
_COIN_TOSS_ROUNDS = 4
_SLICE_BYTES = 1 << 19


class Phrases(NamedTuple):
    """Phrases at one parse level: text index, start offset, length and hash (``name``) of each."""

    level: int
    text: np.ndarray
    start: np.ndarray
    length: np.ndarray
    name: np.ndarray


def fingerprint(text: Column) -> Column:
    """Return a deterministic fingerprint of the text, at most 656 hex digits long.

    Null or empty text yields sixteen zeros. Memory usage scales with the longest single text.
    """
    return fingerprint_texts(text)[0]


def fingerprint_texts(*texts: Column) -> Column:
    """Return an array with one fingerprint per text. Duplicates in nearby rows are parsed once."""
    n_texts = len(texts)

    @F.arrow_udf("array<string>")
    def parse_and_sample(rows: pa.Array) -> pa.Array:
        encoded = rows.flatten().dictionary_encode()
        slices = slice_batches(
            [pa.record_batch({"text": encoded.dictionary})], _SLICE_BYTES
        )
        fingerprints = pa.array(
            [
                fp
                for batch in slices
                for fp in _compute_fingerprints(_decode_texts(batch))
            ],
            pa.string(),
        )
        return pa.ListArray.from_arrays(
            np.arange(len(rows) + 1) * n_texts, fingerprints.take(encoded.indices)
        )

    return parse_and_sample(F.array(*(F.coalesce(text, F.lit("")) for text in texts)))


def estimate_similarity(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity of two texts' phrase sets from their fingerprints.

    Returns 1 for identical texts, including empty ones, and 0 for texts with no phrase in common.
    """
    hash_pattern = F.lit(f".{{{_PHRASE_HASH_DIGITS}}}")
    left_hashes, right_hashes = (
        F.regexp_extract_all(F.substr(fp, F.lit(_ROOT_DIGITS + 1)), hash_pattern, 0)
        for fp in (left, right)
    )
    sample = F.slice(
        F.sort_array(F.array_union(left_hashes, right_hashes)), 1, SAMPLE_SIZE
    )
    n_common = F.size(
        F.array_intersect(F.array_intersect(left_hashes, right_hashes), sample)
    )
    return F.greatest(
        (left == right).cast("double"), n_common / F.greatest(F.size(sample), F.lit(1))
    )


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return ``(doc_id, fingerprint)`` for every row, including duplicates."""
    return select_id_and_text(docs).select(
        "doc_id", fingerprint(F.col("text")).alias("fingerprint")
    )


def extract_phrases(docs: DataFrame, min_length: int = 64) -> DataFrame:
    """Return ``(doc_id, level, start, length, name)`` for phrases of at least ``min_length`` code points.

    ``name`` is the phrase hash. Equal hashes mean equal text, so grouping by it locates shared passages.
    """

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _SLICE_BYTES):
            for phrases in parse_phrases(_decode_texts(batch), min_length):
                columns = {
                    "doc_id": batch["doc_id"].take(phrases.text),
                    "level": np.full(len(phrases.text), phrases.level, np.int32),
                    "start": phrases.start,
                    "length": phrases.length,
                    "name": phrases.name.view(np.int64),
                }
                yield pa.record_batch(columns).filter(phrases.length >= min_length)

    schema = "doc_id bigint, level int, start bigint, length bigint, name bigint"
    return select_id_and_text(docs).mapInArrow(parse_batches, schema)


def parse_phrases(texts: list[str], min_length: int = 1) -> Iterator[Phrases]:
    """Parse each text in a batch independently, yielding the phrases one level at a time.

    Odd levels merge runs of a repeated symbol so that adjacent symbols differ; even levels merge the
    blocks found by coin tossing. Phrases shorter than ``min_length`` are omitted unless they span a whole text.
    """
    text_lengths = np.array([len(text) for text in texts], np.int64)
    text_starts = segment_offsets(text_lengths)
    char_to_text = np.repeat(np.arange(len(texts), dtype=np.int32), text_lengths)
    names = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
    # Each symbol's start offset and whether it starts a text. Both arrays end with a sentinel entry.
    bounds = np.arange(len(names) + 1, dtype=np.int32)
    is_text_start = np.zeros(len(bounds), bool)
    is_text_start[text_starts] = is_text_start[-1] = True
    level, new_idx = 0, text_starts[text_lengths == 1]
    while True:
        starts = bounds[new_idx]
        lengths = bounds[new_idx + 1] - bounds[new_idx]
        selected = np.flatnonzero(
            (lengths >= min_length)
            | (is_text_start[new_idx] & is_text_start[new_idx + 1])
        )
        text_idx = char_to_text[starts[selected]].astype(np.int64)
        start = starts[selected] - text_starts[text_idx]
        length = lengths[selected].astype(np.int64)
        yield Phrases(
            level, text_idx, start, length, names[new_idx[selected]].astype(np.uint64)
        )
        if is_text_start.all():
            return
        level += 1
        splits, names, new_idx = (_merge_runs if level % 2 else _merge_blocks)(
            names, is_text_start
        )
        bounds = bounds[splits]
        is_text_start = is_text_start[splits]


def _merge_runs(
    names: np.ndarray, opens: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge runs of equal symbols. Return the remaining boundaries, phrase hashes and new phrase indices."""
    is_split = opens.copy()
    is_split[1:-1] |= names[1:] != names[:-1]
    merged = names[is_split[:-1]].astype(np.uint64, copy=False)
    duplicate_idx = np.flatnonzero(~is_split)
    run_idx, n_repeats = np.unique(
        duplicate_idx - np.arange(1, len(duplicate_idx) + 1), return_counts=True
    )
    merged[run_idx] = hash_pairs(merged[run_idx], n_repeats.astype(np.uint64))
    return is_split, merged, run_idx


def _merge_blocks(
    names: np.ndarray, opens: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Like :func:`_merge_runs`, but merge blocks that start at each local maximum of the colouring."""
    colours = names
    text_starts = np.flatnonzero(opens[:-1])
    for _ in range(_COIN_TOSS_ROUNDS):
        colours = _deterministic_coin_toss(colours, text_starts)
    is_split = opens.copy()
    is_split[1:-2] |= (
        (colours[1:-1] > colours[:-2])
        & (colours[1:-1] > colours[2:])
        & ~opens[:-3]
        & ~opens[2:-1]
    )
    splits = np.flatnonzero(is_split)
    block_starts = splits[:-1]
    block_sizes = np.diff(splits)
    merged = names[block_starts]
    new_idx = np.flatnonzero(block_sizes > 1)
    active_idx = new_idx
    for offset in range(1, block_sizes.max()):
        merged[active_idx] = hash_pairs(
            merged[active_idx], ~names[block_starts[active_idx] + offset]
        )
        active_idx = active_idx[block_sizes[active_idx] > offset + 1]
    return splits, merged, new_idx


def _deterministic_coin_toss(
    colours: np.ndarray, text_starts: np.ndarray
) -> np.ndarray:
    """Recolour each symbol by the index and value of the lowest bit that differs from its predecessor."""
    diff_bits = np.empty_like(colours)
    np.bitwise_xor(colours[1:], colours[:-1], out=diff_bits[1:])
    diff_bits[text_starts] = 1
    lowest_bit = diff_bits & -diff_bits
    return 2 * np.bitwise_count(lowest_bit - 1) + ((colours & lowest_bit) != 0)


def _decode_texts(batch: pa.RecordBatch) -> list[str]:
    return [
        text.decode(errors="replace")
        for text in batch["text"].cast(pa.large_binary()).to_pylist()
    ]


def _compute_fingerprints(texts: list[str]) -> list[str]:
    text_lengths = np.array([len(text) for text in texts])
    root_hashes = np.zeros(len(texts), np.uint64)
    sample_keys = []
    for phrases in parse_phrases(texts, _SHORTEST_SAMPLED):
        is_root = phrases.length == text_lengths[phrases.text]
        root_hashes[phrases.text[is_root]] = phrases.name[is_root]
        weights = np.minimum(phrases.length, _FULL_WEIGHT_LENGTH) ** 2
        phrase_hashes = (phrases.name * GOLDEN_GAMMA >> 64 - _PHRASE_HASH_BITS).view(
            np.int64
        )
        sample_keys.append(phrases.text << _PHRASE_HASH_BITS | phrase_hashes // weights)
    sorted_keys = np.sort(np.concatenate(sample_keys))
    sorted_keys = sorted_keys[np.diff(sorted_keys, prepend=-1) != 0]
    bounds = np.searchsorted(
        sorted_keys >> _PHRASE_HASH_BITS, np.arange(len(texts) + 1)
    )
    hash_bytes = (
        sorted_keys.astype(">i8")
        .view(np.uint8)
        .reshape(-1, 8)[:, -_PHRASE_HASH_DIGITS // 2 :]
    )
    return [
        f"{root_hash:0{_ROOT_DIGITS}x}"
        + hash_bytes[start:stop][:SAMPLE_SIZE].tobytes().hex()
        for root_hash, (start, stop) in zip(root_hashes.tolist(), pairwise(bounds))
    ]
