"""Tests for cross-document substring deduplication, using handwritten cases and brute force."""

from hashlib import sha256
from itertools import compress

import pytest

from clickledger.llm.anchors import PartitionSizes
from clickledger.llm.queries import repeated_words
from clickledger.llm.substring_dedup import remove_repeated_words
from tests.llm.support import (
    make_corpus_df,
    make_documents,
    random_text,
    rank,
    removed_spans,
    repetitive_documents,
    split_words,
)
from tests.support import assert_same_rows


def reference_substring_dedup(rows: list[dict], window: int = 13) -> list[tuple]:
    first_seen, result = {}, []
    for row in sorted(rows, key=rank):
        words = split_words(row["text"])
        keep_mask = [True] * len(words)
        for start in range(len(words) - window + 1):
            if first_seen.setdefault(
                tuple(words[start : start + window]), rank(row)
            ) < rank(row):
                keep_mask[start : start + window] = [False] * window
        deduped = b" ".join(compress(words, keep_mask)).decode()
        result.append((row["doc_id"], len(words), removed_spans(keep_mask), deduped))
    return result


def run_substring_dedup(spark, rows: list[dict], *args) -> list[tuple]:
    result = remove_repeated_words(make_corpus_df(spark, rows), *args).collect()
    return [
        (row.doc_id, row.n_words, list(map(tuple, row.spans)), row.text)
        for row in result
    ]


def test_finds_duplicate_windows_regardless_of_block_alignment(spark):
    original = random_text(1, 400).split()
    excerpts = [
        original[start : start + size]
        for size in (13, 12)
        for start in range(0, 350, 50)
    ]
    excerpt_texts = (
        " \n".join([f"<{n}", *excerpt]) for n, excerpt in enumerate(excerpts)
    )
    rows = make_documents([" ".join(original), *excerpt_texts])
    spans = [row[2] for row in sorted(run_substring_dedup(spark, rows))]
    assert spans == [[]] + [[(1, 14)]] * 7 + [[]] * 7


def test_deduplicates_long_periodic_text(spark):
    rows = make_documents(["tra la " * 100_000, "oh " + "la tra " * 100_000 + "oh"])
    assert [row[2] for row in sorted(run_substring_dedup(spark, rows))] == [
        [],
        [(1, 200_001)],
    ]


def test_handles_edge_cases(spark, awkward_rows):
    assert_same_rows(
        run_substring_dedup(spark, awkward_rows),
        reference_substring_dedup(awkward_rows),
    )


@pytest.mark.parametrize(
    ("window", "crowd"), [(1, 10**6), (8, 10**6), (13, 10**6), (13, 16)]
)
def test_matches_reference_on_repetitive_text_with_small_partitions(
    spark, window, crowd
):
    rows = repetitive_documents(window, ["a ", "b\n"], 90)
    sizes = PartitionSizes(
        pack_bytes=500, bucket_anchors=200, bucket_stretches=200, crowd=crowd
    )
    assert_same_rows(
        run_substring_dedup(spark, rows, window, sizes),
        reference_substring_dedup(rows, window),
    )


def test_query_on_sample_data(spark, sample_dir, sample_rows):
    expected = [
        (
            doc_id,
            n_words,
            n_words - len(split_words(deduped)),
            sha256(deduped.encode()).hexdigest(),
        )
        for doc_id, n_words, _, deduped in reference_substring_dedup(sample_rows)
    ]
    assert_same_rows(repeated_words(spark, sample_dir).collect(), expected)
