import zlib
from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

import corpus_pipeline
from playmart.llm import frames, jobs
from playmart.llm.__main__ import main
from tests.llm.support import make_documents, make_edge_case_documents


@pytest.fixture
def corpus(spark, sample, tmp_path):
    """Write the sample dataset plus near-duplicates of every tenth document that differ only in whitespace."""
    docs = jobs.table(spark, sample, "documents")
    near_duplicate_columns = {
        "doc_id": -1 - F.col("doc_id"),
        "text": F.regexp_replace("text", " ", "  "),
    }
    docs.union(
        docs.filter("doc_id % 10 = 0").withColumns(near_duplicate_columns)
    ).write.parquet(f"{tmp_path}/documents.parquet")
    jobs.table(spark, sample, "labels").write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


def test_each_stage_transforms_previous_stage_output(
    spark, corpus, tokenizer_folder, monkeypatch
):
    tables = [jobs.table(spark, corpus, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        tables.append(frames.Workspace(spark).save(stage(spark, tables[-1], corpus)))
    assert all(docs.dtypes == tables[0].dtypes for docs in tables[:-1])
    raw, filtered, exact_deduped, near_deduped, mixed, chunks = (
        docs.collect() for docs in tables
    )
    assert (
        set(raw) > set(filtered) > set(exact_deduped) > set(near_deduped) > set(mixed)
    )
    assert len(filtered) > 0.8 * len(raw)
    assert sorted(row.text.encode().lower() for row in exact_deduped) == sorted(
        {row.text.encode().lower() for row in filtered}
    )
    doc_counts = Counter(row.doc_id for row in mixed)
    assert (
        max(doc_counts.values()) == 2
        and Counter(row.doc_id for row in chunks if row.piece == 0) == doc_counts
    )
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 0)
    assert sorted(corpus_pipeline.run(spark, corpus).collect()) == sorted(chunks)


@pytest.mark.parametrize("n_rows", [100, 0])
def test_handles_edge_cases_and_empty_input(spark, tmp_path, tokenizer_folder, n_rows):
    docs = make_edge_case_documents(spark).limit(n_rows)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    docs.select("doc_id", F.lit(None).cast("int").alias("quality")).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    packed_ids = {
        row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
    }
    assert packed_ids - {7} == ({3, 5, 6} if n_rows else set())


def test_failed_build_resumes_and_writes_planned_sequences(
    spark, tmp_path, tokenizer_folder, monkeypatch
):
    make_edge_case_documents(spark).write.parquet(str(tmp_path / "documents.parquet"))
    output_dir = str(tmp_path / "output")

    def duplicate_rows(spark, docs, data_dir):
        return docs.union(docs)

    def fail_midway(spark, docs, data_dir):
        return docs.filter(
            F.assert_true(F.col("doc_id") < 7, "Stopped halfway").isNull()
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("mix", duplicate_rows), ("plan", fail_midway)]
    )
    with pytest.raises(PySparkException, match="Stopped halfway"):
        corpus_pipeline.main([str(tmp_path), output_dir], spark)
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("mix", fail_midway), ("plan", corpus_pipeline.pack_sequences)],
    )
    counts = corpus_pipeline.build(spark, str(tmp_path), output_dir)

    plan = spark.read.parquet(f"{output_dir}/plan").collect()
    sequences = {
        row.sequence_id: row
        for row in spark.read.parquet(f"{output_dir}/sequences").collect()
    }
    assert counts == {
        "documents": 10,
        "mix": 20,
        "plan": len(plan),
        "sequences": len(sequences),
    }
    assert (
        sum(row.n_tokens for row in sequences.values())
        == sum(chunk.length for chunk in plan)
        > 120_000
    )
    for chunk in plan:
        assert (
            zlib.crc32(
                sequences[chunk.sequence_id].ids[4 * chunk.offset :][: 4 * chunk.length]
            )
            == chunk.ids_crc32
        )


def test_rejects_documents_changed_after_planning(spark, tokenizer_folder):
    plan = jobs.build_packing_plan(make_documents(spark, ["one text", "another"]))
    with pytest.raises(PySparkException, match="Document 1 is not as it was"):
        jobs.training_sequences(
            make_documents(spark, ["one text", "changed"]), plan
        ).collect()


def test_cli_writes_job_output(spark, sample, tmp_path):
    main(["page_texts", sample, str(tmp_path / "texts")], spark)
    assert (
        spark.read.parquet(str(tmp_path / "texts")).count()
        == jobs.table(spark, sample, "pages").count()
    )
