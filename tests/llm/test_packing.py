import zlib
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from playmart.llm import jobs
from playmart.llm.configurations import solve_knapsacks, plan_bins, solve_relaxation
from playmart.llm.packing import assemble, pack
from playmart.llm.tokens import ID_TYPE, Encoder, tokenize_and_chunk
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_edge_case_documents,
    read_sample_documents,
)


def build_expected_chunks(tokenizer_path, docs, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for doc_id, text in docs:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], ID_TYPE
        )
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk), chunk.tobytes()


def validate_and_count_sequences(rows, capacity):
    """Assert that no sequence has gaps or exceeds capacity, and return the number of sequences."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_encoding_matches_tokenizer(tokenizer_folder, vocabulary):
    tokenizer = Tokenizer.from_file(f"{tokenizer_folder}/{vocabulary}")
    encoder = Encoder(tokenizer.to_str())
    edge_cases = st.sampled_from(
        [*"aBÉßÿİΣ'.,!7 \n\x1c\xa0\u0301中", "'s", "<|endoftext|>", "<|ENDOFTEXT|>"]
    )

    @settings(deadline=None, max_examples=300)
    @given(
        st.lists(
            st.lists(edge_cases | st.characters(codec="utf-8"), max_size=25).map(
                "".join
            ),
            min_size=1,
        )
    )
    def assert_encodings_match(texts):
        encoded = [
            np.frombuffer(ids, ID_TYPE).tolist()
            for ids in encoder.encode(pa.array(texts))
        ]
        assert encoded == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]

    assert_encodings_match()


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 2), st.integers(1, 9)), min_size=6, max_size=6)
)
def test_knapsack_solutions_match_brute_force(items):
    max_counts, prices = np.array([(0, 0), *items]).T
    candidates = np.array(list(product(*(range(n + 1) for n in max_counts))))
    for capacity, solution in enumerate(
        solve_knapsacks(prices, max_counts, list(range(7)))
    ):
        assert (
            sum(solution) <= capacity
            and (np.bincount(solution, minlength=7) <= max_counts).all()
        )
        assert (
            prices[solution].sum()
            == (candidates[candidates @ np.arange(7) <= capacity] @ prices).max()
        )


@settings(deadline=None, max_examples=40)
@given(st.lists(st.sampled_from([0, 0, 1, 2, 7, 10**9]), min_size=1, max_size=20))
def test_plan_allocates_exactly_one_slot_per_item(counts):
    demand = np.array([0, *counts])
    slot_counts = Counter()
    for configuration, n_bins in plan_bins(demand).items():
        assert sum(configuration) <= len(counts)
        for length in configuration:
            slot_counts[length] += n_bins
    assert [slot_counts[length] for length in range(len(demand))] == demand.tolist()


def test_linear_program_is_near_optimal_on_first_fit_decreasing_worst_case():
    demand = np.zeros(101, int)
    demand[[51, 27, 26, 23]] = 6000, 6000, 6000, 12_000
    assert sum(solve_relaxation(demand).values()) == pytest.approx(9000, rel=0.005)
    assert plan_bins(demand).total() <= 9020


def test_sample_packs_within_half_percent_of_lower_bound(
    spark, sample, tokenizer_folder
):
    rows = jobs.packed_pieces(spark, sample).collect()
    docs = [
        (row["doc_id"], row["text"])
        for row in read_sample_documents(sample).to_pylist()
    ]
    expected = build_expected_chunks(
        f"{tokenizer_folder}/{jobs.VOCABULARY}", docs, 2048
    )
    assert sorted(row[:5] for row in rows) == sorted(
        (*chunk[:4], zlib.crc32(chunk[4])) for chunk in expected
    )
    assert (
        validate_and_count_sequences(rows, 2048)
        <= 1.005 * sum(row.length for row in rows) / 2048
    )


def test_edge_cases_round_trip_through_assembled_sequences(spark, tokenizer_folder):
    docs = make_edge_case_documents(spark)
    tokenizer_path = f"{tokenizer_folder}/{jobs.VOCABULARY}"
    packed = pack(tokenize_and_chunk(docs, tokenizer_path, 64), 64)
    rows = packed.collect()
    sequences = {row.sequence_id: row.ids for row in assemble(packed, 64).collect()}
    assert validate_and_count_sequences(rows, 64) == len(sequences) and set(
        map(len, sequences.values())
    ) == {4 * 64}
    actual = [
        (*row[:4], sequences[row.sequence_id][4 * row.offset :][: 4 * row.length])
        for row in rows
    ]
    assert sorted(actual) == sorted(
        build_expected_chunks(
            tokenizer_path, [*enumerate(EDGE_CASE_TEXTS), (4, EDGE_CASE_TEXTS[4])], 64
        )
    )
    assert (
        pack(tokenize_and_chunk(docs.limit(0), tokenizer_path, 64), 64).collect() == []
    )
    with pytest.raises(ValueError, match="no length between"):
        pack(packed, 8)
