"""Tests that shards are balanced, contiguous and shuffled, and preserve the source distribution."""

import re
import zlib
from collections import Counter, defaultdict
from fractions import Fraction

import pyarrow.parquet as pq
import pytest

from clickledger.llm.queries import mixed_shards
from clickledger.llm.sharding import assign_shards, count_steps, write_shards
from tests.llm.support import make_corpus_df, make_document
from tests.support import assert_same_rows, physical_plan

SOURCES = ["big"] * 6000 + ["mid"] * 2500 + [None] * 700 + [""] * 31 + ["tiny"] * 2
MIXED_SOURCE_DOCUMENTS = [
    make_document(n, None, source=source) for n, source in enumerate(SOURCES)
]
RANGES_SCHEMA = "before long, count long, total long, phase double"


def assert_balanced_and_contiguous(rows, n_shards: int) -> None:
    slots_by_shard = defaultdict(list, {shard: [] for shard in range(n_shards)})
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert len(slots_by_shard) == n_shards
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert (
        max(map(len, slots_by_shard.values())) - min(map(len, slots_by_shard.values()))
        <= 1
    )


@pytest.fixture(scope="module")
def assigned(spark):
    return (
        assign_shards(make_corpus_df(spark, MIXED_SOURCE_DOCUMENTS), 7)
        .drop("doc")
        .collect()
    )


def test_every_shard_preserves_source_distribution(assigned):
    assert_balanced_and_contiguous(assigned, 7)
    counts = Counter((row.shard, SOURCES[row.doc_id]) for row in assigned)
    for source, total in Counter(SOURCES).items():
        assert all(abs(counts[shard, source] - total / 7) <= 2 for shard in range(7))


def test_sources_interleave_within_a_shard(assigned):
    head_counts = Counter(
        SOURCES[row.doc_id] for row in assigned if row.shard == 3 and row.slot < 100
    )
    assert all(
        abs(head_counts[s] - 100 * n / len(SOURCES)) <= 2
        for s, n in Counter(SOURCES).items()
    )


def test_shuffle_order_depends_only_on_seed(spark, assigned, limit_broadcasts):
    limit_broadcasts(10)
    docs = make_corpus_df(spark, reversed(MIXED_SOURCE_DOCUMENTS)).repartition(5)
    assert_same_rows(assign_shards(docs, 7).drop("doc").collect(), assigned)
    assert (
        len(set(assign_shards(docs, 7, seed=1).drop("doc").collect()) & set(assigned))
        < 20
    )


def test_count_steps_matches_brute_force(spark):
    ranges = [(0, 1, 1, 0.99), (0, 2, 2, 0.0), (0, 7, 7, 0.3)]
    ranges += [(0, 37, 100, 0.5), (37, 63, 100, 0.5)]
    expected = Counter(
        int((rank + Fraction(phase)) * 12 / total)
        for offset, count, total, phase in ranges
        for rank in range(offset, offset + count)
    )
    steps = count_steps(spark.createDataFrame(ranges, RANGES_SCHEMA), 12)
    assert Counter(dict(steps.collect())) == expected


def test_count_steps_scales_to_very_large_sources(spark):
    steps = count_steps(
        spark.createDataFrame([(0, 10**14, 10**14, 0.25)], RANGES_SCHEMA), 1000
    )
    assert dict(steps.collect()) == dict.fromkeys(range(1000), 10**11)


def test_handles_edge_cases(spark, awkward_rows):
    docs = make_corpus_df(spark, awkward_rows)
    result = assign_shards(docs, 24).collect()
    assert_balanced_and_contiguous(result, 24)
    assert_same_rows([row.doc for row in result], docs.collect())


def test_written_shards_are_in_slot_order(spark, tmp_path):
    write_shards(
        assign_shards(make_corpus_df(spark, MIXED_SOURCE_DOCUMENTS[::100]), 3),
        str(tmp_path / "shards"),
    )
    for shard in range(3):
        slots = pq.read_table(tmp_path / "shards" / f"shard={shard}")["slot"]
        assert slots.to_pylist() == list(range(31))


def test_query_on_sample_data_uses_no_python_udfs_or_rdds(
    spark, sample_dir, sample_rows
):
    result = mixed_shards(spark, sample_dir)
    assert not re.search("EvalPython|InPandas|InArrow|RDD", physical_plan(result))
    rows = result.collect()
    texts = {r["doc_id"]: r["text"].encode() for r in sample_rows}
    assert_balanced_and_contiguous(rows, 24)
    expected = [
        (n, len(text) + 8, zlib.crc32(text), "rows", None) for n, text in texts.items()
    ]
    assert_same_rows([(*row[:4], row.grown_shard) for row in rows], expected)
