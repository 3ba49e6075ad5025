"""Tests for line-window deduplication, using handwritten cases and a brute-force reference."""

import pytest

from clickledger.llm.corpus import as_documents
from clickledger.llm.line_dedup import remove_repeated_lines
from clickledger.llm.queries import repeated_lines
from tests.llm.support import make_corpus_df, make_documents, rank, repetitive_documents
from tests.support import assert_same_rows


def reference_line_dedup(rows: list[dict], window: int = 3) -> list[tuple]:
    def iter_windows(row):
        lines = [line.strip() for line in (row["text"] or "").encode().split(b"\n")]
        nonblank_indices = [index for index, line in enumerate(lines) if line]
        for start in range(len(nonblank_indices) - window + 1):
            indices = nonblank_indices[start : start + window]
            yield tuple(lines[index] for index in indices), indices

    first_seen = {}
    for row in rows:
        for key, indices in iter_windows(row):
            first_seen[key] = min(
                first_seen.get(key, (2**63, 0)), (rank(row), indices[0])
            )
    result = []
    for row in rows:
        duplicates = [
            idxs
            for key, idxs in iter_windows(row)
            if first_seen[key] < (rank(row), idxs[0])
        ]
        removed = {
            index for idxs in duplicates for index in range(idxs[0], idxs[-1] + 1)
        }
        kept_lines = [
            line
            for n, line in enumerate((row["text"] or "").split("\n"))
            if n not in removed
        ]
        result.append(
            (row["doc_id"], row["text"] and "\n".join(kept_lines), sorted(removed))
        )
    return result


def test_merges_overlapping_windows_and_keeps_shorter_duplicates(spark):
    texts = ["a\nb\nc\nd", "x\na\nb\nc\nd\ny", "a\nb\nz\nc\nd"]
    texts += [" b \n\nc\r\nd\n", "e\nf\ng\ne\nf\ng"]
    docs = make_corpus_df(spark, make_documents(texts))
    result = as_documents(remove_repeated_lines(docs))
    assert result.schema.names == docs.schema.names
    assert [(row.text, row.n_chars) for row in sorted(result.collect())] == [
        ("a\nb\nc\nd", 7),
        ("x\ny", 3),
        ("a\nb\nz\nc\nd", 9),
        ("", 0),
        ("e\nf\ng", 5),
    ]


def test_handles_edge_cases(spark, awkward_rows):
    result = remove_repeated_lines(make_corpus_df(spark, awkward_rows))
    actual = result.select("doc_id", "text", "removed_lines").collect()
    assert_same_rows(actual, reference_line_dedup(awkward_rows))


@pytest.mark.parametrize("window", [1, 4])
def test_matches_reference_on_repetitive_text(spark, window):
    rows = repetitive_documents(window, ["a\n", "b\n", "c", " ", "\n"], 25)
    result = remove_repeated_lines(make_corpus_df(spark, rows), window)
    actual = result.select("doc_id", "text", "removed_lines").collect()
    assert_same_rows(actual, reference_line_dedup(rows, window))


def test_query_on_sample_data(spark, sample_dir, sample_rows):
    expected = [
        (doc_id, row["text"].count("\n") + 1, len(removed), text)
        for row, (doc_id, text, removed) in zip(
            sample_rows, reference_line_dedup(sample_rows), strict=True
        )
    ]
    assert_same_rows(repeated_lines(spark, sample_dir).collect(), expected)
