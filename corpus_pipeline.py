"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the dataset directory. All but the
last return documents; the last returns the sequence and offset of every chunk.
"""

import argparse
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from playmart.llm import exact, importance, jobs, mixing, simhash
from playmart.llm.frames import Workspace, write_if_absent
from playmart.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by importance resampling, using the documents labelled good as the target distribution."""
    return importance.filter_by_quality(docs, jobs.table(spark, sf_dir, "labels"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents with identical text, keeping the largest id."""
    return exact.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop SimHash near-duplicates, keeping the smallest id in each connected component."""
    return simhash.drop_near_duplicates(docs, jobs.SHINGLE_WORDS, jobs.MAX_BIT_DISTANCE)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones; a repeated document keeps its id."""
    return mixing.mix_documents(docs, jobs.RECIPE)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk a sequence and offset."""
    return jobs.build_packing_plan(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    workspace = Workspace(spark)
    docs = jobs.table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = workspace.save(stage(spark, docs, sf_dir))
        workspace.keep_only(docs)
    return docs


def build(spark: SparkSession, sf_dir: str, output: str) -> dict[str, int]:
    """Write each stage's result and the token id ``sequences`` to ``output``, and return row counts.

    Existing tables are reused, so an interrupted run resumes where it stopped. Use a new ``output``
    if the documents or settings change.
    """
    docs = jobs.table(spark, sf_dir, "documents")
    tables = {"documents": docs}
    for name, stage in STAGES:
        docs = tables[name] = write_if_absent(
            spark, output, name, partial(stage, spark, docs, sf_dir)
        )
    *_, mixed_docs, packing_plan = tables.values()
    tables["sequences"] = write_if_absent(
        spark,
        output,
        "sequences",
        partial(jobs.training_sequences, mixed_docs, packing_plan),
    )
    return {name: df.count() for name, df in tables.items()}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder, or that of a stopped run")
    args = parser.parse_args(argv)
    for name, n_rows in build(
        spark or build_session(metastore=False), args.data_dir, args.output
    ).items():
        print(f"{name}: {n_rows} rows")


if __name__ == "__main__":
    main()
