"""Tests for merging sorted runs, and for byte-level deduplication against brute force."""

from hashlib import sha256
from itertools import compress
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from clickledger.llm import sorted_runs
from clickledger.llm.anchors import PartitionSizes
from clickledger.llm.queries import repeated_bytes
from clickledger.llm.sorted_runs import encode_run, merge_runs
from clickledger.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.support import (
    make_corpus_df,
    make_documents,
    random_text,
    rank,
    removed_spans,
    repetitive_documents,
)
from tests.support import assert_same_rows

STRINGS = st.text("\0ab", max_size=6).map(str.encode)


def reference_suffix_dedup(rows: list[dict], min_length: int = 100) -> list[tuple]:
    texts = [(row, (row["text"] or "").encode()) for row in rows]
    first_seen = {}
    for row, text in texts:
        for start in range(len(text) - min_length + 1):
            substring = text[start : start + min_length]
            position = (rank(row), start)
            if position < first_seen.setdefault(substring, position):
                first_seen[substring] = position
    result = []
    for row, text in texts:
        keep_mask = [True] * len(text)
        for start in range(len(text) - min_length + 1):
            if first_seen[text[start : start + min_length]] < (rank(row), start):
                keep_mask[start : start + min_length] = [False] * min_length
        deduped = bytes(compress(text, keep_mask))
        result.append((row["doc_id"], len(text), removed_spans(keep_mask), deduped))
    return result


def run_suffix_dedup(spark, rows: list[dict], *args) -> list[tuple]:
    result = remove_repeated_bytes(make_corpus_df(spark, rows), *args).collect()
    return [(*row[:2], list(map(tuple, row.spans)), bytes(row.kept)) for row in result]


def merge_string_runs(runs: list[list[bytes]]):
    strings = [string for run in runs for string in run]
    indices = np.split(np.arange(len(strings)), np.cumsum([len(run) for run in runs]))
    result = merge_runs(list(map(encode_run, runs, indices)), np.dtype(np.int64))
    return [strings[index] for index in result.payloads], result


@given(st.lists(st.lists(STRINGS, min_size=1).map(sorted), min_size=1, max_size=9))
def test_merge_sorts_and_finds_common_prefixes(runs):
    strings, result = merge_string_runs(runs)
    assert strings == sorted(string for run in runs for string in run)
    pairs = zip([b"", *strings], strings, strict=False)
    assert result.common.tolist() == [len(commonprefix(pair)) for pair in pairs]
    assert result.sizes.tolist() == list(map(len, strings))


def test_merge_skips_known_common_prefixes(monkeypatch):
    runs = [[b"x" * 90 + b"%03d" % n for n in range(run, 800, 8)] for run in range(8)]
    encoded = [encode_run(run, np.zeros(len(run), np.int8)) for run in runs]
    lcp_lengths = []
    compute_lcp = sorted_runs.common_prefix
    monkeypatch.setattr(
        sorted_runs,
        "common_prefix",
        lambda a, b: lcp_lengths.append(compute_lcp(a, b)) or lcp_lengths[-1],
    )
    input_lcp_sum = sum(
        compute_lcp(a, b) for run in runs for a, b in zip(run, run[1:], strict=False)
    )
    assert merge_runs(encoded, np.dtype(np.int8)).common.sum() == input_lcp_sum + sum(
        lcp_lengths
    )


def test_duplicate_must_reach_min_length_within_one_document(spark):
    text = random_text(1, 40, "abcdefgh")[:100]
    rows = make_documents([text, f"<{text}>", f"[{text[:99]}]", text[:50], text[50:]])
    spans = [row[2] for row in sorted(run_suffix_dedup(spark, rows))]
    assert spans == [[], [(1, 101)], [], [], []]


def test_handles_edge_cases(spark, awkward_rows):
    assert_same_rows(
        run_suffix_dedup(spark, awkward_rows), reference_suffix_dedup(awkward_rows)
    )


@pytest.mark.parametrize(
    ("length", "crowd"), [(2, 10**6), (13, 4), (13, 10**6), (100, 3)]
)
def test_matches_reference_on_repetitive_text_with_small_partitions(
    spark, length, crowd
):
    tokens = (
        ["a", "b", "\0", "é"]
        if length < 100
        else [random_text(seed, 6) for seed in range(4)]
    )
    rows = repetitive_documents(
        length, tokens[: 2 + length % 3], 120 if length < 100 else 12
    )
    sizes = PartitionSizes(
        pack_bytes=500, bucket_anchors=200, bucket_stretches=200, crowd=crowd
    )
    assert_same_rows(
        run_suffix_dedup(spark, rows, length, sizes),
        reference_suffix_dedup(rows, length),
    )


def test_query_on_sample_data(spark, sample_dir, sample_rows):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduped),
            len(spans),
            sha256(deduped).hexdigest(),
        )
        for doc_id, n_bytes, spans, deduped in reference_suffix_dedup(sample_rows)
    ]
    assert_same_rows(repeated_bytes(spark, sample_dir).collect(), expected)
