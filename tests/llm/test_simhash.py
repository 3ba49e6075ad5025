"""Tests for SimHash fingerprints, BK-trees and near-duplicate clustering against brute force."""

import random
from collections import Counter, defaultdict
from itertools import combinations, combinations_with_replacement

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col, lit, spark_partition_id, xxhash64

from clickledger.llm.bk_trees import build_trees, search_trees
from clickledger.llm.components import connected_components
from clickledger.llm.queries import simhash_groups
from clickledger.llm.simhash import (
    drop_near_duplicates,
    find_similarity_edges,
    near_duplicates,
    shard_masks,
    plan_tree_searches,
)
from clickledger.session import setting
from tests.llm.support import make_corpus_df, edge_case_documents, rank, split_words
from tests.support import assert_same_rows


def reference_fingerprint(text: str | None) -> int:
    words = [word.lower() for word in split_words(text)]
    starts = range(max(len(words) - 3, bool(words)))
    shingles = (b" ".join(words[start : start + 4]) for start in starts)
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def reference_components(edges) -> dict[int, frozenset]:
    components = {}
    for a, b in edges:
        if b not in components.get(a, ()):
            merged = components.get(a, frozenset([a])) | components.get(
                b, frozenset([b])
            )
            components |= dict.fromkeys(merged, merged)
    return components


def reference_near_dedup(rows: list[dict]) -> list[tuple]:
    fingerprints = [reference_fingerprint(row["text"]) for row in rows]
    rows_by_hash = defaultdict(list)
    for row, fingerprint in zip(rows, fingerprints, strict=True):
        rows_by_hash[fingerprint].append(row)
    components = reference_components(
        pair
        for pair in combinations(rows_by_hash, 2)
        if reference_hamming_distance(*pair) <= 4
    )

    def get_canonical_row(fingerprint):
        return min(
            (
                row
                for v in components.get(fingerprint, [fingerprint])
                for row in rows_by_hash[v]
            ),
            key=rank,
        )

    return [
        (row["doc_id"], v, get_canonical_row(v)["doc_id"])
        for row, v in zip(rows, fingerprints, strict=True)
    ]


def clustered_fingerprints(count: int) -> list[int]:
    """Generate signed fingerprints by flipping a few bits of previously generated ones."""
    rng = random.Random(1)
    values = [0, 2**64 - 1, 0x0123456789ABCDEF]
    while len(values) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        values.append(rng.choice(values) ^ flip_mask)
    return np.array(sorted(set(values)), np.uint64).view(np.int64).tolist()


@pytest.mark.parametrize("radius", [0, 4, 64])
def test_bk_tree_radius_search_matches_brute_force(radius):
    values = clustered_fingerprints(700)
    fingerprints = np.array(values).view(np.uint64)
    bounds = np.array([0, 1, 300, len(values)])
    tree_ids = np.arange(len(values)) % 3
    batches = search_trees(
        build_trees(fingerprints, bounds), bounds, fingerprints, tree_ids, radius
    )
    actual = [pair for batch in batches for pair in zip(*batch, strict=True)]
    assert sorted(actual) == [
        (query, node)
        for query, tree_id in enumerate(tree_ids)
        for node in range(bounds[tree_id], bounds[tree_id + 1])
        if reference_hamming_distance(values[query], values[node]) <= radius
    ]


@pytest.mark.parametrize("n_fingerprints", [0, 10**7, 10**10, 10**15])
def test_any_four_bit_flips_leave_at_least_one_mask_unaffected(n_fingerprints):
    masks = shard_masks(n_fingerprints, 4)
    rng = random.Random(2)
    for _ in range(2000):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(not mask & flip_mask for mask in masks)


@pytest.mark.parametrize("broadcast_bytes", [0, 10_000, 10**8])
def test_skewed_shards_preserve_components_at_any_broadcast_limit(
    spark, broadcast_bytes
):
    values = clustered_fingerprints(600)
    edges = find_similarity_edges(
        spark.createDataFrame(zip(values), "fingerprint long"), 4, 20, broadcast_bytes
    )
    expected_edges = (
        pair
        for pair in combinations(values, 2)
        if reference_hamming_distance(*pair) <= 4
    )
    assert reference_components(edges.collect()) == reference_components(expected_edges)


def test_single_shard_searches_are_distributed_across_tasks(spark):
    # Use a single byte as a placeholder for each serialized tree.
    stub_trees = [bytes([part]) for part in range(30)]
    rows = [(7, len(stub_trees), part, tree) for part, tree in enumerate(stub_trees)]
    trees = spark.createDataFrame(
        rows, "shard long, n_trees long, part long, tree binary"
    )
    with setting(spark, "spark.sql.adaptive.enabled", False):
        searches = (
            plan_tree_searches(trees, 0)
            .withColumn("task", spark_partition_id())
            .collect()
        )
    pairs = sorted((row.tree, row.queries) for row in searches)
    assert pairs == list(combinations_with_replacement(stub_trees, 2))
    assert max(Counter(row.task for row in searches).values()) < len(searches) / 4


def test_connected_components_of_path_and_star_graphs(spark):
    edges = (
        [(n, n + 1) for n in range(60)]
        + [(-n, -1) for n in range(1, 200)]
        + [(99, 98)] * 2
    )
    labels = connected_components(
        spark.createDataFrame(edges, "a long, b long")
    ).collect()
    assert len({row.label for row in labels}) == 3
    assert reference_components(labels) == reference_components(edges)


def test_high_degree_node_does_not_skew_partitions(spark, limit_broadcasts):
    limit_broadcasts(0)
    min_hash_node = spark.range(4000).orderBy(xxhash64(lit(0), "id")).first().id
    star_edges = spark.range(4000).select(
        col("id").alias("a"), lit(min_hash_node).alias("b")
    )
    with setting(spark, "spark.sql.adaptive.enabled", False):
        labels = (
            connected_components(star_edges)
            .groupBy("label", spark_partition_id())
            .count()
        )
        labels, _, sizes = zip(*labels.collect(), strict=True)
    assert len(set(labels)) == 1
    assert sum(sizes) == 4000 and max(sizes) < 1500


def test_handles_edge_cases(spark, awkward_rows):
    result = near_duplicates(make_corpus_df(spark, awkward_rows)).collect()
    actual = [(row.doc_id, row.fingerprint % 2**64, row.component_id) for row in result]
    assert_same_rows(actual, reference_near_dedup(awkward_rows))


def test_keeps_one_row_per_component(spark):
    docs = make_corpus_df(spark, edge_case_documents())
    deduped_docs = drop_near_duplicates(docs)
    assert deduped_docs.schema.names == docs.schema.names
    expected = {
        (doc_id, v)
        for doc_id, v, canonical_id in reference_near_dedup(edge_case_documents())
        if doc_id == canonical_id
    }
    assert_same_rows(
        [(r.doc_id, reference_fingerprint(r.text)) for r in deduped_docs.collect()],
        expected,
    )


def test_query_on_sample_data(spark, sample_dir, sample_rows):
    expected = [
        (doc_id, f"{v:016x}", canonical_id)
        for doc_id, v, canonical_id in reference_near_dedup(sample_rows)
    ]
    assert_same_rows(simhash_groups(spark, sample_dir).collect(), expected)
