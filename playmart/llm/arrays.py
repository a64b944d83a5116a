"""Vectorised NumPy and Arrow helpers for code that runs on executors."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 mixer."""
    values = values + GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        values ^= values >> shift
        values *= multiplier
    values ^= values >> 31
    return values


def hash_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two arrays of hashes element-wise into order-sensitive hashes."""
    return mix64(first * GOLDEN_GAMMA + second)


def segment_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous segments with the given sizes."""
    return np.cumsum(sizes) - sizes


def segment_positions(sizes: np.ndarray) -> np.ndarray:
    """Return each element's index within its segment: sizes 2 and 3 give 0, 1, 0, 1, 2."""
    return np.arange(sizes.sum()) - np.repeat(segment_offsets(sizes), sizes)


def split_by_budget(costs: np.ndarray, budget: int) -> Iterator[tuple[int, int]]:
    """Split a sequence into ``(start, stop)`` ranges that exceed ``budget`` by at most one element."""
    starts = np.flatnonzero(np.diff(segment_offsets(costs) // budget, prepend=-1))
    return pairwise([*starts.tolist(), len(costs)])


def find_roots(parents: np.ndarray) -> np.ndarray:
    """Return the root of each node in a forest whose roots are their own parents."""
    while not np.array_equal(grandparents := parents[parents], parents):
        parents = grandparents
    return parents


def slice_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``target_bytes`` of ``text`` to bound task memory."""
    for batch in batches:
        for start, stop in split_by_budget(
            pc.binary_length(batch["text"]).to_numpy() + 1, target_bytes
        ):
            yield batch.slice(start, stop - start)
    pa.default_memory_pool().release_unused()


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded tokens for a batch of texts, concatenated in input order."""

    vocabulary: pa.Array
    tokens: np.ndarray
    per_text: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word in the vocabulary."""
        words = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize on ASCII whitespace. Tokens are indices into a vocabulary of byte strings."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten().cast(pa.large_binary())
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    n_empty = np.searchsorted(
        np.flatnonzero(~is_nonempty), word_lists.offsets.to_numpy()
    )
    encoded = words.filter(is_nonempty).dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.diff(word_lists.offsets.to_numpy() - n_empty),
    )


def segment_sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum each segment of ``values`` in element order; empty segments sum to 0."""
    return np.bincount(
        np.repeat(np.arange(len(sizes)), sizes), values, len(sizes)
    ).astype(float)
