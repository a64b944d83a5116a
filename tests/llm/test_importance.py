import math

import numpy as np
from pyspark.sql import functions as F

from playmart.llm import jobs
from playmart.llm.importance import (
    fit_log_ratios,
    gumbel_top_k,
    filter_by_quality,
    resample,
    resample_by_labels,
)
from tests.llm.support import make_documents, make_edge_case_documents, generate_text


def test_resampling_separates_held_out_documents_by_quality(spark, sample):
    docs = jobs.table(spark, sample, "documents")
    held_out = F.col("doc_id") % 3 == 0
    labels = jobs.table(spark, sample, "labels")
    labelled = resample_by_labels(docs, labels.filter(~held_out)).join(
        labels.filter(held_out), "doc_id"
    )
    keep_rates = dict(
        labelled.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] > 0.97 and keep_rates[0] < 0.15


def test_keeps_all_documents_in_high_quality_corpus(spark):
    docs = make_documents(spark, [generate_text(i, 300) for i in range(300)])
    assert (
        filter_by_quality(
            docs, docs.filter("doc_id < 100").withColumn("quality", F.lit(1))
        ).count()
        == 300
    )


def test_job_ranks_all_documents_and_keeps_top_ranked(spark, sample):
    rows = sorted(
        jobs.quality_sample(spark, sample).collect(), key=lambda row: row.rank
    )
    assert [row.rank for row in rows] == list(
        range(jobs.table(spark, sample, "documents").count())
    )
    assert all(
        a.priority >= b.priority and a.kept >= b.kept for a, b in zip(rows, rows[1:])
    )


def test_sampling_is_proportional_to_weights(spark):
    weights = spark.range(40_000).select(
        F.col("id").alias("doc_id"),
        F.lit(1).alias("n_words"),
        (F.col("id") % 2 * math.log(3)).alias("log_weight"),
    )

    def sample_ids(df, seed):
        return {
            row.doc_id for row in gumbel_top_k(df, 2000, seed).filter("kept").collect()
        }

    ids = sample_ids(weights, 1)
    assert len(ids) == 2000 and 0.71 < np.mean([doc_id % 2 for doc_id in ids]) < 0.78
    assert ids == sample_ids(weights.repartition(5), 1) != sample_ids(weights, 2)


def test_fit_respects_max_target_docs(spark):
    docs = make_documents(spark, ["good words"] * 50 + ["BAD!!"] * 50)
    log_ratios = fit_log_ratios(docs, docs.filter("doc_id < 50"), max_target_docs=7)
    assert np.array_equal(log_ratios, fit_log_ratios(docs, docs.filter("doc_id < 7")))


def test_handles_edge_cases(spark):
    docs = make_edge_case_documents(spark)
    without_targets = resample(docs, docs.limit(0)).collect()
    assert all(abs(row.log_weight) < 1e-6 for row in without_targets)
    assert sorted(row.doc_id for row in without_targets if row.kept) == [
        3,
        4,
        4,
        5,
        6,
        7,
    ]
    assert [row.doc_id for row in sorted(without_targets, key=lambda row: row.rank)][
        -3:
    ] == [0, 1, 2]
    filtered = filter_by_quality(
        docs, docs.withColumn("quality", F.when(F.col("doc_id") > 3, 1))
    )
    assert filtered.columns == docs.columns and filtered.count() == 6
    assert resample(docs.limit(0), docs).collect() == []
    assert resample(docs.filter("doc_id < 3"), docs).filter("kept").count() == 0
