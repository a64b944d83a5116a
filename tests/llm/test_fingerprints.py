from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from playmart.llm.fingerprints import (
    fingerprint,
    fingerprint_documents,
    estimate_similarity,
    parse_phrases,
    extract_phrases,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_edge_case_documents,
    generate_text,
)


def get_phrases(texts, target_index=0):
    return {
        (int(start), int(length), int(phrase_hash))
        for phrases in parse_phrases(texts)
        for text_index, start, length, phrase_hash in zip(*phrases[1:])
        if text_index == target_index
    }


@settings(deadline=None)
@given(st.lists(st.text("ab é", max_size=60), min_size=1, max_size=4))
def test_parsing_is_independent_of_other_texts_in_batch(texts):
    for i, text in enumerate(texts):
        assert get_phrases(texts, i) == get_phrases([text])


@settings(deadline=None)
@given(st.text("abc", min_size=1, max_size=300))
def test_each_hash_maps_to_one_substring_and_root_phrase_spans_text(text):
    substrings_by_hash = defaultdict(set)
    for start, length, phrase_hash in get_phrases([text]):
        substrings_by_hash[phrase_hash].add(text[start : start + length])
    assert all(len(substrings) == 1 for substrings in substrings_by_hash.values())
    assert {text} in substrings_by_hash.values()


def test_interior_phrases_are_shift_invariant():
    passage = generate_text("passage", 1500)
    interior = {
        p
        for p in get_phrases([passage])
        if 1000 < p[0] < len(passage) - 1000 and p[1] < 30
    }
    assert len(interior) > 1000
    for offset in range(1, 40):
        shifted = get_phrases(
            [generate_text(offset, 50)[:offset] + passage + generate_text(-offset, 9)]
        )
        assert {
            (start + offset, length, phrase_hash)
            for start, length, phrase_hash in interior
        } <= shifted


def test_similarity_reflects_text_overlap(spark):
    text = generate_text(1, 3000)
    other = generate_text(2, 3000)
    variants = [
        text,
        "moved " + text,
        text[: len(text) // 2] + other[: len(text) // 2],
        other,
        "",
        None,
    ]
    similarity = estimate_similarity(
        fingerprint(F.lit(text)), fingerprint(F.col("text"))
    )
    identical, shifted, half, unrelated, empty, null = (
        row[0] for row in make_documents(spark, variants).select(similarity).collect()
    )
    assert (
        identical == 1
        and shifted > 0.9
        and 0.15 < half < 0.55
        and unrelated < 0.1
        and empty == null == 0
    )


def test_finds_shared_passages_with_offsets(spark):
    passage = generate_text("shared", 300)
    texts = [
        generate_text(1, 40) + " " + passage,
        passage + " " + generate_text(2, 90),
        generate_text(3, 300),
    ]
    matches_by_hash = defaultdict(dict)
    for row in extract_phrases(make_documents(spark, texts)).collect():
        matches_by_hash[row.name][row.doc_id] = texts[row.doc_id][
            row.start : row.start + row.length
        ]
    shared = [matches for matches in matches_by_hash.values() if len(matches) > 1]
    assert shared and all(
        matches.keys() == {0, 1} and matches[0] == matches[1] for matches in shared
    )


def test_handles_edge_cases(spark):
    rows = fingerprint_documents(make_edge_case_documents(spark)).collect()
    fingerprints = dict(rows)
    assert len(rows) == len(EDGE_CASE_TEXTS) + 1 and len(set(rows)) == len(
        EDGE_CASE_TEXTS
    )
    assert fingerprints[0] == fingerprints[1] == "0" * 16
    assert (
        len(set(fingerprints.values())) == len(EDGE_CASE_TEXTS) - 1
        and max(map(len, fingerprints.values())) == 656
    )
    assert (
        fingerprint_documents(make_edge_case_documents(spark).limit(0)).collect() == []
    )
