import numpy as np
import pytest

from playmart.llm import frames, jobs, jobs_sql
from playmart.llm.exact import (
    build_index,
    drop_exact_duplicates,
    exact_duplicate_groups,
    grow_directory,
)
from tests.llm.support import (
    make_documents,
    make_edge_case_documents,
    generate_text,
    run_sql,
    read_sample_documents,
)
from tests.support import assert_same_rows


def assert_groups(groups, docs):
    valid_docs = docs.filter("doc_id IS NOT NULL").select("doc_id", "text").toArrow()
    assert_same_rows(
        groups.collect(), run_sql(jobs_sql.EXACT_DUPLICATE_GROUPS, documents=valid_docs)
    )


def test_sample_matches_reference_sql(spark, sample):
    expected = run_sql(
        jobs_sql.EXACT_DUPLICATE_GROUPS, documents=read_sample_documents(sample)
    )
    assert_same_rows(jobs.exact_duplicates(spark, sample).collect(), expected)


def test_grow_directory_splits_only_overflowing_buckets():
    loads = np.array([9, 9, 1, 1, 1, 1, 1, 1])
    assert grow_directory(np.zeros(1, int), loads, 30).tolist() == [0]
    assert grow_directory(np.zeros(1, int), loads, 20).tolist() == [1, 1]
    assert grow_directory(np.zeros(1, int), loads, 18).tolist() == [2, 2, 1, 1]
    assert grow_directory(np.array([2, 2, 1, 1]), loads, 5).tolist() == [
        3,
        3,
        2,
        2,
        1,
        1,
        1,
        1,
    ]


def test_hash_collisions_are_resolved_by_comparing_bytes(spark, tmp_path):
    docs = make_documents(spark, [generate_text(i % 40, 5) for i in range(200)])
    index = build_index(
        docs, str(tmp_path / "index"), hash_text=lambda content: len(content) % 3 << 62
    )
    assert index.pages.select("key").distinct().count() == 3
    assert_groups(index.groups(), docs)


def test_incremental_batch_extends_index(spark, tmp_path):
    docs = make_documents(
        spark, [generate_text(i % 300 if i % 3 else "hot", 30) for i in range(900)]
    )
    first = build_index(
        docs.filter("doc_id < 60"), str(tmp_path / "first"), bucket_bytes=2000
    )
    second = build_index(
        docs.filter("doc_id >= 60"), str(tmp_path / "second"), first, bucket_bytes=2000
    )
    assert_groups(second.groups(), docs)
    assert second.directory.count() > first.directory.count() > 1
    assert (
        max(size for _, size in second.pages.groupBy("bucket").sum("n_bytes").collect())
        <= 2000
    )
    assert len(second.pages.filter("group_size = 300").first().delegates) < 10


@pytest.mark.parametrize("max_broadcast_rows", [0, frames.MAX_BROADCAST_ROWS])
def test_hot_key_in_every_batch_produces_few_delegates(
    spark, tmp_path, configure, monkeypatch, max_broadcast_rows
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    docs = make_documents(
        spark, [text for i in range(900) for text in ("Hot", "toh", f"text {i % 500}")]
    )
    docs = docs.union(docs.filter("doc_id < 30"))
    index = build_index(
        docs, str(tmp_path / "index"), hash_text=lambda content: sum(content) << 50
    )
    assert_groups(index.groups(), docs)
    first, second = index.pages.filter("group_size = 910").collect()
    assert (
        first.key == second.key
        and max(len(first.delegates), len(second.delegates)) < 50
    )


def test_handles_edge_cases(spark):
    docs = make_edge_case_documents(spark)
    assert_groups(exact_duplicate_groups(docs), docs)
    deduped = drop_exact_duplicates(docs)
    assert deduped.columns == docs.columns and sorted(
        row.doc_id for row in deduped.collect()
    ) == [1, 2, 3, 5, 6, 7]
    assert exact_duplicate_groups(docs.limit(0)).collect() == []
    assert (
        exact_duplicate_groups(make_documents(spark, ["É", "é", "é "]))
        .filter("kept")
        .count()
        == 3
    )
