"""Tests for benchmark contamination detection against a dynamic-programming edit distance."""

import re

from hypothesis import given
from hypothesis import strategies as st

from clickledger.llm.decontamination import find_contamination, min_edit_distance
from clickledger.llm.queries import benchmark_leaks
from tests.llm.support import (
    make_corpus_df,
    make_documents,
    random_lines,
    random_text,
    repetitive_documents,
)
from tests.support import assert_same_rows, read_table_rows

SYMBOLS = st.integers(0, 2)


def reference_edit_distance(pattern, text) -> int:
    row = [0] * (len(text) + 1)
    for symbol in pattern:
        prev_row, row = row, [row[0] + 1]
        for position, text_symbol in enumerate(text):
            substitution_cost = prev_row[position] + (symbol != text_symbol)
            row.append(min(substitution_cost, prev_row[position + 1] + 1, row[-1] + 1))
    return min(row)


def matches(spark, rows, items, **options) -> list[tuple]:
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    result = (
        find_contamination(make_corpus_df(spark, rows), benchmark, **options)
        .drop("doc")
        .collect()
    )
    assert all(row.contaminated == bool(row.matches) for row in result)
    return [(row.doc_id, list(map(tuple, row.matches))) for row in result]


@given(st.lists(SYMBOLS, min_size=1, max_size=90), st.lists(SYMBOLS, max_size=120))
def test_bit_vector_edit_distance_matches_reference(pattern, text):
    assert min_edit_distance(pattern, text) == reference_edit_distance(pattern, text)


def test_matches_within_edit_distance_threshold(spark):
    item = "one two three four five six seven eight nine tén"
    texts = [
        "So: “ONE, two; three\nfour five — six seven eight nine TÉN!”",
        "one two three five six seven and eight nine tén",
        "one x three four x six seven eight nine tén",
        "one two three four x x x eight nine tén",
        "one two three four five",
        "six seven eight nine tén",
    ]
    actual = sorted(matches(spark, make_documents(texts), [(4, item)]))
    assert [pairs for _, pairs in actual] == [[(4, 0)], [(4, 2)], [(4, 2)], [], [], []]


def test_handles_edge_case_documents_and_items(spark, awkward_rows):
    leak = random_lines(1, 6)
    items = [
        (1, leak),
        (1, leak),
        (None, leak),
        (2, None),
        (3, ""),
        (4, "one"),
        (5, random_text(99, 20)),
    ]
    leak_matches = [(None, 0), (1, 0)]
    expected = [
        (r["doc_id"], leak_matches if leak in (r["text"] or "") else [])
        for r in awkward_rows
    ]
    assert_same_rows(matches(spark, awkward_rows, items), expected)


def test_empty_benchmark_has_no_matches(spark):
    assert matches(spark, make_documents(["some words"]), []) == [(0, [])]


def test_sharded_benchmark_matches_reference_on_repetitive_text(spark):
    tokens = ["a ", "b ", "c, "]
    rows = repetitive_documents(1, tokens, 40)
    items = list(
        enumerate(row["text"] for row in repetitive_documents(2, tokens, 16, count=25))
    )

    def expected_matches(text):
        for item_id, item in items:
            pattern = re.findall(r"\w", item)
            distance = reference_edit_distance(pattern, re.findall(r"\w", text))
            if len(pattern) >= 5 and 100 * distance <= 25 * len(pattern):
                yield item_id, distance

    actual = matches(spark, rows, items, error_percent=25, shard_bytes=400)
    assert_same_rows(
        actual, [(row["doc_id"], list(expected_matches(row["text"]))) for row in rows]
    )


def test_common_phrase_is_not_flagged_as_contamination(spark):
    phrase = "which of the following is"
    items = [(n, f"{phrase} {random_text(n, 19)}") for n in range(1000)]
    texts = [
        f"{random_text(1000 + n, 10)} {phrase} {random_text(2000 + n, 30)}"
        for n in range(1000)
    ]
    texts += [items[0][1], f"{phrase} {items[999][1].replace('following', 'above')}"]
    leaks = {
        doc_id: hits
        for doc_id, hits in matches(spark, make_documents(texts), items)
        if hits
    }
    assert leaks == {1000: [(0, 0)], 1001: [(999, 1)]}


def test_query_finds_all_exact_matches_and_no_false_positives(
    spark, sample_dir, sample_rows
):
    items = read_table_rows(sample_dir, "benchmark")
    exact_matches = {
        (row["doc_id"], item["item_id"])
        for row in sample_rows
        for item in items
        if item["text"] in row["text"]
    }
    result = benchmark_leaks(spark, sample_dir).collect()
    actual = {(row.doc_id, item_id) for row in result for item_id in row.item_ids}
    assert len(result) == len(sample_rows)
    assert exact_matches and exact_matches <= actual
    for doc_id, item_id in actual - exact_matches:
        item_words, doc_words = (
            re.findall(r"\w+", row["text"].lower())
            for row in (items[item_id], sample_rows[doc_id])
        )
        assert 5 * reference_edit_distance(item_words, doc_words) <= len(item_words)
