"""Pack document pieces into as few training sequences as possible.

The bin-packing plan uses only the length histogram, which has one entry per length regardless of
corpus size. It specifies how many sequences use each combination of lengths. Pieces then get
distributed row numbers, ordered by length, and each row number maps to a sequence and offset.
"""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.arrays import segment_offsets
from playmart.llm.configurations import Configuration, plan_bins
from playmart.llm.frames import Workspace, with_row_numbers
from playmart.llm.tokens import ID_TYPE


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``doc_id``, ``piece`` and ``length``.

    Sequence IDs are zero-based, and each sequence's pieces are contiguous from offset 0. Pieces of
    equal length are ordered by ``doc_id`` and ``piece``; duplicate rows each get their own
    position. Raises ``ValueError`` if a length is null or outside the range 1 to ``capacity``.
    """
    with Workspace(pieces.sparkSession) as workspace:
        pieces = workspace.save(pieces.drop("sequence_id", "offset"))
        demand = np.zeros(capacity + 1, np.int64)
        valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
        for length, n_pieces in pieces.groupBy(valid_length).count().collect():
            if length is None:
                raise ValueError(
                    f"{n_pieces} pieces have no length between 1 and {capacity}."
                )
            demand[length] = n_pieces
        numbered_pieces = with_row_numbers(
            pieces.select(F.struct("*").alias("piece")),
            ["piece.length", "piece.doc_id", "piece.piece"],
            "number",
        )
    range_starts, first_sequence_ids, offsets = _compute_piece_ranges(plan_bins(demand))

    @F.arrow_udf("sequence_id bigint, offset bigint")
    def assign_positions(row_numbers: pa.Array) -> pa.Array:
        range_indices = np.searchsorted(range_starts, row_numbers, side="right") - 1
        sequence_ids = (
            first_sequence_ids[range_indices]
            + row_numbers.to_numpy()
            - range_starts[range_indices]
        )
        return pa.StructArray.from_arrays(
            [sequence_ids, offsets[range_indices]], ["sequence_id", "offset"]
        )

    return numbered_pieces.withColumn("place", assign_positions("number")).select(
        "piece.*", "place.*"
    )


def assemble(packed: DataFrame, capacity: int, pad_id: int = 0) -> DataFrame:
    """Return ``(sequence_id, n_tokens, doc_ids, offsets, ids)`` with token IDs padded to ``capacity``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padding = F.lit(np.array(pad_id, ID_TYPE).tobytes())
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), pieces)
        .select(
            "sequence_id",
            "n_tokens",
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
            F.rpad(concatenated_ids, capacity * ID_TYPE.itemsize, padding).alias("ids"),
        )
    )


def _compute_piece_ranges(
    bins: Counter[Configuration],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Assign each position in a configuration a range of piece row numbers, one per sequence."""
    ranges, first_sequence_id = [], 0
    for configuration, n_sequences in bins.items():
        offsets = segment_offsets(np.array(configuration)).tolist()
        ranges += [
            (length, first_sequence_id, offset, n_sequences)
            for length, offset in zip(configuration, offsets)
        ]
        first_sequence_id += n_sequences
    _, first_sequence_ids, offsets, sizes = (
        np.array(sorted(ranges), np.int64).reshape(-1, 4).T
    )
    return segment_offsets(sizes), first_sequence_ids, offsets
