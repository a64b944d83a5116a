import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from playmart.llm import jobs, jobs_sql, katz, tallies
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_edge_case_documents,
    generate_text,
    run_sql,
    read_sample_documents,
)
from tests.support import assert_same_rows

ANY_UNKNOWN_WORD = object()


class ReferenceKatzModel:
    """Dictionary-based reference implementation of the Katz backoff model."""

    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(Counter)
        for text in texts:
            for context, word in self.events(text):
                for skip in range(order):
                    self.followers[context[skip:]][word] += 1
        count_of_counts = Counter(
            (len(context), r)
            for context, counts in self.followers.items()
            for r in counts.values()
        )
        self.factors = [
            katz.compute_good_turing_discounts(
                [count_of_counts[length, r] for r in range(7)]
            )
            for length in range(order)
        ]

    def events(self, text):
        tokens = (
            ["<s>"] * (self.order - 1)
            + (text or "").encode().lower().split()
            + ["</s>"]
        )
        return [
            (tuple(tokens[i - self.order + 1 : i]), tokens[i])
            for i in range(self.order - 1, len(tokens))
        ]

    def probability(self, context, word):
        counts = self.followers[context]
        discounts = self.factors[len(context)]
        total = counts.total() + all(discounts[min(r, 6)] == 1 for r in counts.values())
        if word in counts:
            return discounts[min(counts[word], 6)] * counts[word] / total
        leftover_mass = 1 - sum(
            self.probability(context, seen_word) for seen_word in counts
        )
        if not context:
            return (
                leftover_mass
                if word is ANY_UNKNOWN_WORD
                else min(leftover_mass, 1 / total)
            )
        lower_order_mass = 1 - sum(
            self.probability(context[1:], seen_word) for seen_word in counts
        )
        return leftover_mass / lower_order_mass * self.probability(context[1:], word)

    def score(self, text):
        return sum(
            n * math.log10(self.probability(*ngram))
            for ngram, n in Counter(self.events(text)).items()
        )


def test_discounts_match_good_turing_and_reserve_singleton_mass():
    count_of_counts = [0, 1000, 300, 140, 80, 50, 35]
    discounts = katz.compute_good_turing_discounts(count_of_counts)
    assert (
        discounts[1] == pytest.approx((2 * 300 / 1000 - 0.21) / (1 - 0.21))
        and discounts[6] == 1
    )
    assert sum(
        r * n * (1 - discount)
        for r, (n, discount) in enumerate(zip(count_of_counts, discounts))
    ) == pytest.approx(1000)
    assert (katz.compute_good_turing_discounts([0, 5, 0, 9, 0, 0, 0]) == 1).all()


@pytest.mark.parametrize(
    "spectrum", [[0, 1000, 900, 140, 200, 50, 35], [0, 0, 1000, 0, 300, 0, 140]]
)
def test_smooths_frequency_spectrum_of_duplicated_texts(spectrum):
    discounts = katz.compute_good_turing_discounts(spectrum)
    assert discounts[1] > 0 and (np.diff(discounts[1:]) > 0).all() and discounts[6] == 1


def test_discounts_duplicated_texts_and_logs_undiscounted_order(
    spark, tmp_path, caplog
):
    texts = [generate_text(i, 20, vocabulary=300) for i in range(30)] * 2
    reference = ReferenceKatzModel(texts, 2)
    assert all(discounts[2] < 1 for discounts in reference.factors)
    words = [*reference.followers[()], ANY_UNKNOWN_WORD]
    assert sum(
        reference.probability(("<s>",), word) for word in words
    ) == pytest.approx(1)
    _, scores = katz.fit(make_documents(spark, texts), str(tmp_path / "doubled"))
    assert [row.score for row in sorted(scores.collect())] == pytest.approx(
        list(map(reference.score, texts))
    )
    assert "undiscounted" not in caplog.text
    katz.fit(make_documents(spark, ["each word once"]), str(tmp_path / "tiny"), order=1)
    assert "Order 1 is left undiscounted" in caplog.text


@pytest.mark.parametrize("order", [1, 2, 3])
def test_fitted_and_reloaded_model_scores_match_reference(spark, tmp_path, order):
    texts = [generate_text(i, i % 25, vocabulary=3000) for i in range(120)]
    docs = make_documents(spark, texts)
    reference = ReferenceKatzModel(texts[12:], order)
    assert reference.factors[order - 1][1] < 1
    model, scores = katz.fit(
        docs, str(tmp_path / "model"), order, F.col("doc_id") >= 12, chunk_bytes=500
    )
    expected = pytest.approx(
        {doc_id: reference.score(text) for doc_id, text in enumerate(texts)}
    )
    assert dict(scores.select("doc_id", "score").collect()) == expected
    assert (
        dict(
            katz.KatzModel(spark, model.folder)
            .score(docs)
            .select("doc_id", "score")
            .collect()
        )
        == expected
    )
    assert model.ngrams().count() == sum(map(len, reference.followers.values()))


def test_reference_model_probabilities_sum_to_one():
    reference = ReferenceKatzModel(
        [generate_text(i, 20, vocabulary=300) for i in range(12)], 3
    )
    words = [*reference.followers[()], ANY_UNKNOWN_WORD]
    for context, _ in reference.events(
        generate_text(0, 4, vocabulary=300) + " unknown"
    ):
        assert sum(
            reference.probability(context, word) for word in words
        ) == pytest.approx(1)


def test_gibberish_scores_far_below_held_out_prose(spark, tmp_path):
    texts = [generate_text(i, 50, vocabulary=3000) for i in range(100)] + [
        " ".join(map(str, range(50)))
    ]
    _, scores = katz.fit(
        make_documents(spark, texts),
        str(tmp_path / "model"),
        train_on=F.col("doc_id") < 99,
    )
    prose_score, gibberish_score = (
        row.score for row in sorted(scores.filter("NOT trained").collect())
    )
    assert gibberish_score < prose_score - 25


def test_sample_matches_sql_counts_and_beats_baseline_on_held_out_text(spark, sample):
    docs = read_sample_documents(sample)
    held_out = [
        zlib.crc32(str(doc_id).encode()) % 7 == 2
        for doc_id in docs["doc_id"].to_pylist()
    ]
    folds = pa.table({"doc_id": docs["doc_id"], "held_out": held_out})
    rows = jobs.language_model_scores(spark, sample).collect()
    assert_same_rows(
        [row[:-1] for row in rows],
        run_sql(jobs_sql.ADD_ONE_SCORES, documents=docs, folds=folds),
    )
    gains = np.array([row.score - row.base_score for row in rows if row.held_out])
    assert gains.sum() > 0 and (gains > 0).mean() > 0.8


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(0, 2**64 - 1), st.floats(allow_nan=False), min_size=1),
    st.integers(1, 9),
)
def test_block_encoding_round_trips_keys_and_values(entries, n_shards):
    keys = np.array(sorted(entries), np.uint64)
    values = [np.array([entries[key] for key in sorted(entries)]), np.zeros(len(keys))]
    blocks = tallies.encode_blocks(1, 0, keys, values, n_shards)
    assert np.array_equal(tallies.decode_keys(blocks, n_shards), keys)
    assert np.array_equal(tallies.decode_values(blocks), values)


def test_handles_edge_cases(spark, tmp_path):
    docs = make_edge_case_documents(spark)
    reference = ReferenceKatzModel([*EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[4]], 2)
    rows = sorted(katz.fit(docs, str(tmp_path / "all"))[1].collect())
    assert [row.n_tokens for row in rows] == [1, 1, 1, 2, 3, 3, 3, 4, 60_001]
    assert [row.score for row in rows] == pytest.approx(
        [reference.score(EDGE_CASE_TEXTS[row.doc_id]) for row in rows]
    )
    _, untrained_scores = katz.fit(
        docs, str(tmp_path / "none"), train_on=F.lit(None).cast("boolean")
    )
    assert {row[3:] for row in untrained_scores.collect()} == {(0, 0, 0.0, 0.0)}
    assert katz.fit(docs.limit(0), str(tmp_path / "empty"))[1].collect() == []
