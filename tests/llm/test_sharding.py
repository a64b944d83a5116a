import zlib
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from playmart.llm import jobs
from playmart.llm.sharding import assign_shards, partition_by_differencing, write_shards
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_edge_case_documents,
    generate_text,
    read_sample_documents,
)


def validate_and_get_shard_sizes(rows, texts):
    """Validate sizes, checksums, slots and co-location of identical texts, and return the bytes per shard."""
    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    shards_by_content = defaultdict(set)
    for row in rows:
        content = (texts[row.doc_id] or "").encode()
        assert (row.size, row.text_crc32) == (len(content) + 16, zlib.crc32(content))
        shard_sizes[row.shard] += row.size
        slots_by_shard[row.shard].append(row.slot)
        shards_by_content[content].add(row.shard)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(len(shards) == 1 for shards in shards_by_content.values())
    return shard_sizes


def test_differencing_matches_published_example_where_greedy_is_worse():
    weights = np.array([8, 7, 6, 5, 4])
    assert sorted(
        np.bincount(partition_by_differencing(weights, np.zeros(2)), weights)
    ) == [14, 16]
    assert sorted(
        np.bincount(partition_by_differencing(weights, np.zeros(3)), weights)
    ) == [8, 11, 11]


def test_sample_shards_are_balanced_within_tenth_of_percent(spark, sample):
    texts = {
        row["doc_id"]: row["text"] for row in read_sample_documents(sample).to_pylist()
    }
    rows = jobs.balanced_shards(spark, sample).collect()
    shard_sizes = validate_and_get_shard_sizes(rows, texts)
    assert sorted(row.doc_id for row in rows) == sorted(texts) and sorted(
        shard_sizes
    ) == list(range(40))
    assert max(shard_sizes.values()) < 1.001 * min(shard_sizes.values())


def test_compensates_for_skewed_groups_across_blocks(spark):
    texts = [generate_text(i, 5 + i % 50) for i in range(2000)]
    texts += [generate_text("a", 30)] * 1200 + [generate_text("b", 30)] * 300
    rows = assign_shards(
        make_documents(spark, texts), 6, groups_per_shard_and_block=40
    ).collect()
    *other_sizes, max_size = sorted(validate_and_get_shard_sizes(rows, texts).values())
    assert (
        max_size == 1200 * (len(generate_text("a", 30)) + 16)
        and other_sizes[-1] < 1.005 * other_sizes[0]
    )


def test_supports_custom_group_column(spark):
    rows = assign_shards(
        make_documents(spark, ["x"] * 30), 3, group=F.col("doc_id") % 3
    ).collect()
    assert (
        len({(row.doc_id % 3, row.shard) for row in rows})
        == len({row.shard for row in rows})
        == 3
    )


def test_assigns_and_writes_edge_case_rows(spark, tmp_path):
    docs = make_edge_case_documents(spark)
    assignment = assign_shards(docs, 40)
    assert (
        len(validate_and_get_shard_sizes(assignment.collect(), EDGE_CASE_TEXTS))
        == len(EDGE_CASE_TEXTS) - 1
    )
    write_shards(docs, assignment, str(tmp_path / "shards"))
    written = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert sorted(
        (row.shard, row.slot, row.document.text) for row in written
    ) == sorted(
        (row.shard, row.slot, EDGE_CASE_TEXTS[row.doc_id])
        for row in assignment.collect()
    )
    assert (
        len(written) == len(EDGE_CASE_TEXTS) + 1
        and assign_shards(docs.limit(0), 40).collect() == []
    )
