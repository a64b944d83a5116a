import random
import re

import numpy as np
import pytest
import xxhash

from playmart.llm import jobs
from playmart.llm.simhash import (
    drop_near_duplicates,
    cluster_fingerprints,
    find_near_duplicate_groups,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_edge_case_documents,
    read_sample_documents,
)


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_connected_components(fingerprints, max_distance):
    ids = np.array(list(fingerprints))
    values = np.array(list(fingerprints.values()), np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= max_distance
    labels = ids
    while not np.array_equal(
        new_labels := np.where(adjacency, labels, ids.max()).min(axis=1), labels
    ):
        labels = new_labels
    return dict(zip(ids.tolist(), labels.tolist()))


def test_sample_matches_brute_force(spark, sample):
    fingerprints = {
        row["doc_id"]: reference_simhash(row["text"])
        for row in read_sample_documents(sample).to_pylist()
    }
    components = brute_force_connected_components(fingerprints, 3)
    expected = {
        (doc_id, f"{value:016x}", components[doc_id])
        for doc_id, value in fingerprints.items()
    }
    assert set(jobs.near_duplicates(spark, sample).collect()) == expected


@pytest.mark.parametrize(
    "max_distance, shard_size", [(3, 2048), (3, 40), (3, 2), (0, 2048), (7, 2048)]
)
def test_clusters_match_brute_force_regardless_of_shard_size(
    spark, max_distance, shard_size
):
    rng = random.Random(max_distance)
    values = [rng.getrandbits(64) for _ in range(40)] + [0, 2**64 - 1]
    for _ in range(900):
        base_value = values[0] if rng.random() < 0.4 else rng.choice(values)
        values.append(
            base_value
            ^ sum(
                1 << bit
                for bit in rng.sample(range(64), rng.randrange(max_distance + 3))
            )
        )
    rng.shuffle(values)
    signed_values = np.array(values, np.uint64).view(np.int64).tolist()
    fingerprints = spark.createDataFrame(
        list(enumerate(signed_values)), "doc_id bigint, fingerprint bigint"
    )
    clusters = cluster_fingerprints(fingerprints, max_distance, shard_size).select(
        "doc_id", "component_id"
    )
    assert dict(clusters.collect()) == brute_force_connected_components(
        dict(enumerate(values)), max_distance
    )


def test_handles_edge_cases(spark):
    docs = make_edge_case_documents(spark)
    rows = find_near_duplicate_groups(docs).collect()
    assert sorted((row.doc_id, row.component_id) for row in rows) == [
        (0, 0),
        (1, 0),
        (2, 0),
        (3, 3),
        (4, 4),
        (4, 4),
        (5, 4),
        (6, 6),
        (7, 7),
    ]
    assert all(
        row.fingerprint % 2**64 == reference_simhash(EDGE_CASE_TEXTS[row.doc_id])
        for row in rows
    )
    deduped = drop_near_duplicates(docs)
    assert deduped.columns == docs.columns and sorted(
        row.doc_id for row in deduped.collect()
    ) == [0, 3, 4, 6, 7]
    assert find_near_duplicate_groups(docs.limit(0)).collect() == []
