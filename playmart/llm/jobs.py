"""Jobs that run the operators with production settings on the tables in a dataset folder.

* ``documents``: ``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``.
* ``labels``: ``doc_id`` and ``quality`` (1 means high quality), for a subset of the documents.
* ``pages``: ``page_id``, ``url``, ``html``.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm import (
    exact,
    importance,
    katz,
    lines,
    mixing,
    packing,
    sharding,
    simhash,
    style_tree,
    tokens,
)
from playmart.llm.fingerprints import fingerprint_documents
from playmart.llm.frames import Workspace, with_row_numbers

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 3
N_SHARDS = 40
SEQUENCE_LENGTH = 2048
VOCABULARY = "word_bpe_49k.json"
RECIPE = mixing.MixConfig(flattening=0.75, max_epochs=2.0)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_folder: str | None = None
) -> DataFrame:
    """Tokenize documents into pieces that fit the sequence length, adding a checksum to each.

    The vocabulary is loaded from ``tokenizer_folder``, which defaults to ``$TOKENIZER_DIR``.
    """
    vocab_path = os.path.join(
        tokenizer_folder or os.environ["TOKENIZER_DIR"], VOCABULARY
    )
    return tokens.tokenize_and_chunk(docs, vocab_path, SEQUENCE_LENGTH).withColumn(
        "ids_crc32", F.crc32("ids")
    )


def build_packing_plan(
    docs: DataFrame, tokenizer_folder: str | None = None
) -> DataFrame:
    """Assign each document piece to a sequence, keeping its checksum instead of its token ids."""
    return packing.pack(
        tokenize_into_pieces(docs, tokenizer_folder).drop("ids"), SEQUENCE_LENGTH
    )


def training_sequences(
    docs: DataFrame, plan: DataFrame, tokenizer_folder: str | None = None
) -> DataFrame:
    """Assemble padded token id sequences according to a plan from :func:`build_packing_plan`.

    The job fails if a planned piece is missing because the documents or vocabulary have changed.
    """
    join_keys = ["doc_id", "piece", "ids_crc32"]
    pieces = (
        tokenize_into_pieces(docs, tokenizer_folder)
        .select(*join_keys, "ids")
        .dropDuplicates(join_keys)
    )
    mismatch_error = F.raise_error(
        F.format_string(
            "Document %d is not as it was when packing was planned.", "doc_id"
        )
    )
    plan_with_tokens = plan.join(pieces, join_keys, "left").withColumn(
        "ids", F.coalesce("ids", mismatch_error)
    )
    return packing.assemble(plan_with_tokens, SEQUENCE_LENGTH)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a fingerprint per document for estimating pairwise similarity."""
    return fingerprint_documents(table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component of near-duplicates."""
    groups = simhash.find_near_duplicate_groups(
        table(spark, folder, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates."""
    return exact.exact_duplicate_groups(table(spark, folder, "documents"))


def quality_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Score documents by similarity to the high-quality ones and flag those selected by resampling."""
    return importance.resample_by_labels(
        table(spark, folder, "documents"), table(spark, folder, "labels")
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's log probability under a bigram model trained on 6/7 of the corpus."""
    is_train = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 != 2
    _, scores = katz.fit(
        table(spark, folder, "documents"), Workspace(spark).path("model"), 2, is_train
    )
    return scores.withColumn("trained", ~F.col("trained")).withColumnRenamed(
        "trained", "held_out"
    )


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by bytes and co-locating identical texts.

    ``law`` is the balancing criterion. Adding a shard requires recomputing the byte balance, so
    ``grown_shard`` is null.
    """
    assignments = sharding.assign_shards(table(spark, folder, "documents"), N_SHARDS)
    balance_by = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assignments.select(
        "doc_id", "size", "text_crc32", balance_by, "shard", "slot", grown_shard
    )


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Build an ordered, corpus-sized sample with a more uniform source distribution."""
    with Workspace(spark) as workspace:
        sampled = workspace.save(
            mixing.sample_by_source(table(spark, folder, "documents"), RECIPE)
        )
        return with_row_numbers(sampled, ["progress", "source"], "position")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sequence and offset assigned to each document piece."""
    return build_packing_plan(table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main content of each web page, removing boilerplate."""
    return style_tree.extract_main_texts(table(spark, folder, "pages"))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate spans of three or more lines across the corpus, keeping the first occurrence."""
    deduplicated = lines.remove_repeated_lines(table(spark, folder, "documents"))
    return deduplicated.withColumn("n_chars", F.length("text").cast("bigint"))
