"""Sum values by hashed key, for tables with about as many keys as the corpus has words.

One Spark row per key would shuffle several times the corpus size. Instead, each row holds a block:
one sender's sorted keys for one shard, with their values. Shards are equal-width ranges of the
64-bit key space, and keys are unique per sender, so even a hot key adds at most one entry per
sender to its shard.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from playmart.llm.arrays import segment_offsets

BLOCK_SCHEMA = (
    "n int, shard int, sender bigint, size bigint, keys binary, numbers array<binary>"
)
# Sentinel sender id for the blocks that hold a shard's aggregated totals.
STORED_SENDER_ID = -1

Columns = Sequence[np.ndarray]


def encode_blocks(
    n: int, sender: int, keys: np.ndarray, values: Columns, n_shards: int
) -> pa.Table:
    """Encode the ascending ``keys`` of table ``n`` and their value columns as one block per shard."""
    width = _shard_width(n_shards)
    shards, sizes = np.unique(keys // width, return_counts=True)
    deltas = np.diff(keys, prepend=np.uint64(0))
    deltas[segment_offsets(sizes)] = keys[segment_offsets(sizes)] - shards * width
    return _blocks(n, shards, sender, sizes, _pack(deltas, sizes), values)


def decode_keys(blocks: pa.Table | pa.RecordBatch, n_shards: int) -> np.ndarray:
    sizes = blocks["size"].to_numpy()
    return _decode_key_offsets(blocks) + np.repeat(
        blocks["shard"].to_numpy().astype(np.uint64), sizes
    ) * _shard_width(n_shards)


def decode_values(blocks: pa.Table | pa.RecordBatch) -> list[np.ndarray]:
    """Decode the value columns, concatenated in block order. All blocks must have the same columns."""
    sizes = blocks["size"].to_numpy()
    packed = blocks["numbers"]
    columns = (pc.list_element(packed, idx) for idx in range(len(packed[0])))
    return [_unpack(column, sizes).byteswap().view(np.float64) for column in columns]


def aggregate_blocks(
    blocks: DataFrame, finalize: Callable[[Columns], Columns] = list
) -> DataFrame:
    """Sum values by key, apply ``finalize`` to the sums, and return response blocks for every sender.

    A response block has no keys; its results follow the key order of the sender's request. Each shard
    also emits one ``STORED_SENDER_ID`` block with the keys whose first sum is positive. To look up
    keys, aggregate the stored blocks with zero-valued blocks.
    """

    def aggregate_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("sender")
        n = shard["n"][0].as_py()
        shard_id = shard["shard"][0].as_py()
        offsets, inverse = np.unique(_decode_key_offsets(shard), return_inverse=True)
        sums = [np.bincount(inverse, column) for column in decode_values(shard)]
        results, is_positive = finalize(sums), sums[0] > 0
        senders = shard["sender"].to_numpy()
        sizes = shard["size"].to_numpy()
        null_keys = pa.nulls(len(sizes), pa.binary())
        responses = _blocks(
            n,
            shard_id,
            senders,
            sizes,
            null_keys,
            [column[inverse] for column in results],
        )
        stored_sizes = np.array(
            [is_positive.sum()] if is_positive.any() else [], np.int64
        )
        keys = _pack(np.diff(offsets[is_positive], prepend=np.uint64(0)), stored_sizes)
        stored = _blocks(
            n,
            shard_id,
            STORED_SENDER_ID,
            stored_sizes,
            keys,
            [column[is_positive] for column in results],
        )
        return pa.concat_tables([responses.filter(senders != STORED_SENDER_ID), stored])

    return blocks.groupBy("n", "shard").applyInArrow(aggregate_shard, BLOCK_SCHEMA)


def _shard_width(n_shards: int) -> np.uint64:
    return np.uint64(min(2**64 // n_shards + 1, 2**64 - 1))


def _decode_key_offsets(blocks: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Decode delta-encoded keys into offsets from the start of their shard."""
    sizes = blocks["size"].to_numpy()
    deltas = _unpack(blocks["keys"], sizes)
    prefix_sums = np.cumsum(deltas)
    starts = segment_offsets(sizes)
    return prefix_sums - np.repeat(prefix_sums[starts] - deltas[starts], sizes)


def _blocks(
    n: int,
    shard: int | np.ndarray,
    sender: int | np.ndarray,
    sizes: np.ndarray,
    keys: pa.Array,
    values: Columns,
) -> pa.Table:
    # Byte-swapping a double that holds a small whole number gives a small integer, which packs into few bytes.
    packed = pa.concat_arrays(
        [_pack(c.astype(np.float64).view(np.uint64).byteswap(), sizes) for c in values]
    )
    by_block = packed.take(np.arange(len(packed)).reshape(len(values), -1).T.ravel())
    return pa.table(
        {
            "n": np.full(len(sizes), n, np.int32),
            "shard": np.full(len(sizes), shard, np.int32),
            "sender": np.full(len(sizes), sender, np.int64),
            "size": sizes,
            "keys": keys,
            "numbers": pa.ListArray.from_arrays(
                np.arange(len(sizes) + 1) * len(values), by_block
            ),
        }
    )


def _pack(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Pack each block's values at the smallest byte width that fits its maximum value."""
    max_values = np.maximum.reduceat(values, segment_offsets(sizes))
    widths = (max_values[:, None] >> np.arange(0, 64, 8, dtype=np.uint64) > 0).sum(
        axis=1
    )
    data = values.astype("<u8", copy=False).view(np.uint8)[
        _used_bytes_mask(widths, sizes)
    ]
    offsets = np.append(0, np.cumsum(widths * sizes)).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def _unpack(packed: pa.Array | pa.ChunkedArray, sizes: np.ndarray) -> np.ndarray:
    byte_mask = _used_bytes_mask(pc.binary_length(packed).to_numpy() // sizes, sizes)
    values = np.zeros(len(byte_mask), np.uint8)
    values[byte_mask] = np.frombuffer(
        b"".join(packed.to_numpy(zero_copy_only=False)), np.uint8
    )
    return values.view("<u8")


def _used_bytes_mask(widths: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return np.repeat(np.arange(8) < widths[:, None], sizes, axis=0).ravel()
