import random

from pyspark.sql import functions as F

from playmart.llm import jobs, jobs_sql
from playmart.llm.lines import remove_repeated_lines
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_edge_case_documents,
    run_sql,
    read_sample_documents,
)


def assert_job_equals_sql(spark, data_dir):
    actual = [
        tuple(row.values())
        for row in jobs.deduplicated_lines(spark, data_dir).toArrow().to_pylist()
    ]
    expected = run_sql(
        jobs_sql.DOCUMENTS_WITHOUT_REPEATED_LINES,
        documents=read_sample_documents(data_dir),
    )
    assert sorted(actual) == sorted(expected) and any(row[-1] for row in actual)


def test_sample_matches_reference_sql(spark, sample):
    assert_job_equals_sql(spark, sample)


def test_low_cardinality_lines_match_reference_sql(spark, tmp_path):
    rng = random.Random(0)
    lines = ["", " ", "a", " a\r", "ab", *"bcdefghijk"]
    texts = [
        None,
        *("\n".join(rng.choices(lines, k=rng.randrange(25))) for _ in range(200)),
    ]
    docs = make_documents(spark, texts).withColumns(
        {"lang": F.lit("x"), "source": F.lit("y"), "n_chars": F.lit(0)}
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert_job_equals_sql(spark, str(tmp_path))


def test_removes_later_duplicates_and_keeps_short_repeats(spark):
    texts = {
        7: "x\na\nb\n\nc\nd\ny",
        3: "a\nb\nc\nd",
        8: "a\nb\nz",
        9: "b\nc\nd",
        10: "ab\nc\nd",
        11: "r\n" * 50_000,
    }
    rows = remove_repeated_lines(make_documents(spark, texts)).collect()
    assert {row.doc_id: row.text for row in rows} == {
        **texts,
        7: "x\ny",
        9: "",
        11: "r\n",
    }
    assert {row.doc_id: row.removed_spans for row in rows}[7] == [(1, 5)]


def test_handles_edge_cases(spark):
    docs = make_edge_case_documents(spark).withColumn("n_removed", F.lit("replaced"))
    deduped = remove_repeated_lines(docs)
    assert deduped.columns == [*docs.columns, "n_lines", "removed_spans"]
    rows = deduped.collect()
    assert len(rows) == len(EDGE_CASE_TEXTS) + 1
    assert all(
        (row.text, row.n_removed, row.lines)
        == (EDGE_CASE_TEXTS[row.doc_id], 0, "extra")
        for row in rows
    )
    single_doc = make_documents(spark, ["a\nb\nc"])
    assert [
        row.text
        for row in remove_repeated_lines(single_doc.union(single_doc)).collect()
    ] == ["a\nb\nc"] * 2
    assert remove_repeated_lines(docs.limit(0)).collect() == []
