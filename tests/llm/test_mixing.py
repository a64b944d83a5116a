from collections import Counter
from itertools import groupby

import numpy as np
import pytest

from playmart.llm import jobs
from playmart.llm.mixing import (
    MixConfig,
    sample_by_source,
    mix_documents,
    solve_exponent,
)
from tests.llm.support import make_edge_case_documents

SIZES = np.array([1000, 9000, 90_000])
ONE_EACH = np.ones(3, int)


def compute_mixture_weights(config):
    powers = SIZES ** solve_exponent(SIZES, ONE_EACH, SIZES.sum(), config)
    return powers / powers.sum()


def test_bisection_reaches_target_entropy_unless_capped_by_max_epochs():
    weights = compute_mixture_weights(MixConfig(target_entropy=1.2, max_epochs=100))
    assert -(weights * np.log2(weights)).sum() == pytest.approx(1.2)
    assert (
        compute_mixture_weights(MixConfig(target_entropy=1.2, max_epochs=3))
        * SIZES.sum()
        / SIZES
    ).max() == pytest.approx(3)
    assert compute_mixture_weights(
        MixConfig(target_entropy=9, max_epochs=100)
    ) == pytest.approx(ONE_EACH / 3)
    assert compute_mixture_weights(MixConfig(target_entropy=0)) == pytest.approx(
        SIZES / SIZES.sum()
    )
    with pytest.raises(ValueError, match="passes"):
        solve_exponent(SIZES, ONE_EACH, 10**9, MixConfig())


def test_sampling_fills_source_quotas_by_block_and_epoch(spark):
    sources = [name for name, size in zip("abc", SIZES) for _ in range(size // 50)]
    input_rows = [(doc_id, "w " * 49, source) for doc_id, source in enumerate(sources)]
    docs = spark.createDataFrame(input_rows, "doc_id int, text string, source string")
    config = MixConfig(target_entropy=1.2, max_epochs=3.5, block_tokens=300)
    rows = sorted(
        sample_by_source(docs, config).collect(), key=lambda row: row.progress
    )
    for name, size, weight in zip("abc", SIZES, compute_mixture_weights(config)):
        source_rows = [row for row in rows if row.source == name]
        assert (
            0
            <= round(weight * SIZES.sum()) - sum(row.n_tokens for row in source_rows)
            <= 50
        )
        doc_counts = Counter(row.doc_id for row in source_rows)
        assert (
            max(doc_counts.values())
            == np.ceil(weight * SIZES.sum() / size)
            <= min(doc_counts.values()) + 1
        )
        block_order = [
            key for key, _ in groupby((row.epoch, row.block) for row in source_rows)
        ]
        assert len(block_order) == len(set(block_order)) and block_order != sorted(
            block_order
        )
    assert set(sample_by_source(docs.repartition(7), config).collect()) == set(rows)
    assert Counter(
        row.doc_id for row in mix_documents(docs, config).collect()
    ) == Counter(row.doc_id for row in rows)


def test_job_interleaves_sources(spark, sample):
    rows = sorted(
        jobs.mixed_sources(spark, sample).collect(), key=lambda row: row.position
    )
    assert [row.position for row in rows] == list(range(len(rows)))
    assert sum({row.source: row.weight for row in rows}.values()) == pytest.approx(1)
    assert {row.source for row in rows[: len(rows) // 4]} == {
        row.source for row in rows
    }


def test_handles_edge_cases(spark):
    docs = make_edge_case_documents(spark)
    unchanged = mix_documents(docs, MixConfig(flattening=0))
    assert unchanged.columns == docs.columns
    assert sorted(row.doc_id for row in unchanged.collect()) == [
        0,
        1,
        2,
        3,
        4,
        4,
        5,
        6,
        7,
    ]
    assert (
        Counter(
            row.doc_id
            for row in sample_by_source(docs).filter("source IS NULL").collect()
        )[3]
        > 1
    )
    assert sample_by_source(docs.limit(0)).collect() == []
