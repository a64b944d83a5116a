"""Tokenize documents into chunks of token ids, using a ``tokenizers`` vocabulary file."""

import string
from collections.abc import Iterator
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from playmart.llm.arrays import slice_batches, split_words
from playmart.llm.frames import select_id_and_text

ID_TYPE = np.dtype("<u4")
_SLICE_BYTES = 8 << 20
_WORD_CACHE_SIZE = 1_000_000
# Latin-1 letters, which are unchanged by Unicode normalization.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PROBE_TEXT = "The  cat's ÉTÉ, naïve.\nTwo\twords!! 42 it; (x) — ok?"


class Encoder:
    """A tokenizer wrapper that caches token ids per word when doing so gives the same output.

    This holds for vocabularies that ignore case and whitespace. Otherwise, whole texts are encoded.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._spellings: dict[str, bytes] = {}
        probe = pa.array([_PROBE_TEXT])
        self._by_word = self._encode_words(probe) == self._encode_whole(probe)

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the token ids of each text, without adding special tokens."""
        return self._encode_words(texts) if self._by_word else self._encode_whole(texts)

    def _encode_whole(self, texts: pa.Array) -> list[bytes]:
        decoded = (
            text.as_buffer().to_pybytes().decode(errors="replace") for text in texts
        )
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False) for text in decoded
        )
        return [np.array(encoding.ids, ID_TYPE).tobytes() for encoding in encodings]

    def _encode_words(self, texts: pa.Array) -> list[bytes]:
        words = split_words(texts)
        stems, suffixes = map(
            self._spell, _split_trailing_punctuation(words.vocabulary)
        )
        encoded_words = pc.binary_join_element_wise(
            stems, suffixes, pa.scalar(b"", stems.type)
        ).take(words.tokens)
        word_offsets = np.append(
            0, np.cumsum(pc.binary_length(encoded_words).to_numpy())
        )
        ids = memoryview(encoded_words.buffers()[2] or b"")
        return [
            bytes(ids[start:stop])
            for start, stop in pairwise(
                word_offsets[np.append(0, np.cumsum(words.per_text))]
            )
        ]

    def _spell(self, parts: pa.Array) -> pa.Array:
        """Return the token ids of each word or word part, calling the tokenizer only on cache misses."""
        if len(self._spellings) > _WORD_CACHE_SIZE:
            self._spellings.clear()
        dict_encoded = parts.view(pa.large_binary()).dictionary_encode()
        distinct = dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        token_ids = list(map(self._spellings.get, distinct))
        for miss_indices in batched(
            (idx for idx, ids in enumerate(token_ids) if ids is None), 500
        ):
            uncached = [distinct[idx].decode(errors="replace") for idx in miss_indices]
            encoding = self._tokenizer.encode(
                uncached, is_pretokenized=True, add_special_tokens=False
            )
            ids = np.array(encoding.ids, ID_TYPE).tobytes()
            offsets = (
                np.searchsorted(encoding.word_ids, np.arange(len(uncached) + 1))
                * ID_TYPE.itemsize
            )
            for idx, (start, stop) in zip(miss_indices, pairwise(offsets.tolist())):
                token_ids[idx] = self._spellings[distinct[idx]] = ids[start:stop]
        return pa.array(token_ids, pa.large_binary()).take(dict_encoded.indices)


def _split_trailing_punctuation(words: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Split alphabetic Latin-1 words into a lowercase stem and trailing punctuation; leave other words whole."""
    words = words.view(pa.large_string())
    is_alpha = pc.match_substring_regex(words, f"^[{_LETTERS}]+[[:punct:]]*$")
    alpha_words = pc.if_else(is_alpha, words, "")
    stems = pc.utf8_lower(pc.ascii_rtrim(alpha_words, string.punctuation))
    return pc.if_else(is_alpha, stems, words), pc.utf8_ltrim(alpha_words, _LETTERS)


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, max_length: int, end_id: int = 0
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and return ``(doc_id, piece, start, length, ids)`` chunks.

    A document is split only if it exceeds ``max_length`` ids, and only its last chunk can be shorter.
    ``ids`` holds little-endian unsigned 32-bit integers. An empty text yields just ``end_id``, and
    duplicate rows each produce their own chunks. Executors do not need the vocabulary file.
    """
    # Workers reuse broadcast values across tasks, which also preserves the encoder's word cache.
    broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text("utf-8")}
    )
    eos_bytes = np.array(end_id, ID_TYPE).tobytes()
    width = ID_TYPE.itemsize

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = Encoder(broadcast.value["definition"])
        for rows in slice_batches(batches, _SLICE_BYTES):
            ids_with_eos = (
                ids + eos_bytes
                for ids in broadcast.value["encoder"].encode(rows["text"])
            )
            chunks = [
                (doc_id, start, ids[start * width : (start + max_length) * width])
                for doc_id, ids in zip(rows["doc_id"].to_pylist(), ids_with_eos)
                for start in range(0, len(ids) // width, max_length)
            ]
            doc_ids, starts, token_ids = zip(*chunks)
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "piece": pa.array(
                        [start // max_length for start in starts], pa.int32()
                    ),
                    "start": starts,
                    "length": [len(ids) // width for ids in token_ids],
                    "ids": token_ids,
                }
            )

    return select_id_and_text(docs).mapInArrow(
        tokenize_batches,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )
