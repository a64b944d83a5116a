"""Small synthetic corpora for the tests."""

import random

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import functions as F

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row key group count fingerprint node shard slot size weight rank kept origin version lines spans"
    " epoch block range piece length ids chosen_id bucket delegate trains is_target page site known"
).split()


def generate_text(seed, n_words, vocabulary=400):
    """Generate text with a long-tailed word distribution, as in natural language."""
    rng = random.Random(seed)
    ranks = (int(vocabulary ** rng.random()) for _ in range(n_words))
    return " ".join(
        "".join(chr(97 + int(digit)) for digit in str(rank * 7)) for rank in ranks
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "a",
    "Tie tie",
    "tie TIE",
    "É é\xa0x y 😀\0",
    generate_text("long", 60_000),
]


def make_documents(spark, texts, n_partitions=3):
    """Create a documents DataFrame, using list indices or dict keys as document IDs."""
    rows = list(texts.items() if isinstance(texts, dict) else enumerate(texts))
    return spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(
        n_partitions
    )


def make_edge_case_documents(spark):
    """Create documents from ``EDGE_CASE_TEXTS``, adding a duplicate of document 4, a null ID and conflicting columns."""
    rows = [*enumerate(EDGE_CASE_TEXTS), (4, EDGE_CASE_TEXTS[4]), (None, "no id")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(2)
    source = F.when(F.col("doc_id") % 3 > 0, F.concat(F.lit("s"), F.col("doc_id") % 3))
    return with_conflicting_columns(docs.withColumn("source", source))


def with_conflicting_columns(df):
    extra_columns = {name: F.lit("extra") for name in CONFLICTING_COLUMNS}
    return df.withColumns(
        {**extra_columns, "odd.name": F.create_map(F.lit(1), F.lit(2))}
    )


def read_sample_documents(data_dir):
    return pq.read_table(f"{data_dir}/documents.parquet")


def run_sql(query, **tables):
    connection = duckdb.connect()
    for name, table in tables.items():
        connection.register(name, table)
    return connection.sql(query).fetchall()
