"""Tests for quality metrics against a Python reference, plus handwritten boilerplate cases."""

from collections import Counter

from clickledger.llm.quality import (
    MEASURES,
    QualityRules,
    apply_quality_rules,
    evaluate_quality,
)
from clickledger.llm.queries import quality_verdicts
from tests.llm.support import make_corpus_df, make_document, random_text, split_words
from tests.support import assert_same_rows


def measures(row: dict) -> tuple:
    text = row["text"] or ""
    words = split_words(row["text"])
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeated = {
        start + i
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    return (
        row["doc_id"],
        len(words),
        sum(len(word.decode()) for word in words),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 50 or 2 * len(repeated) > len(words),
    )


def assert_quality_metrics(result, rows: list[dict]) -> None:
    actual = result.select("doc_id", *MEASURES, "base_failed", "kept").collect()
    assert_same_rows([row[:-1] for row in actual], map(measures, rows))
    assert not any(row.kept and row.base_failed for row in actual)


def test_handles_edge_cases(spark, awkward_rows):
    assert_quality_metrics(
        evaluate_quality(make_corpus_df(spark, awkward_rows)), awkward_rows
    )


def test_removes_boilerplate_per_host_and_drops_documents_with_too_little_content(
    spark,
):
    menu = random_text(1000, 70)
    bodies = [random_text(seed, 80) for seed in range(20)]
    footers = [f"© 20{year} Éxample  Ltd." for year in range(10, 15)] + [
        "© 1999 éXAMPLE, ltd"
    ]
    rows = [
        *(
            make_document(n, f"{bodies[n]}\n---\n{footers[n]}", source=None)
            for n in range(6)
        ),
        *(
            make_document(n, f"{bodies[n]}\n{footers[0]}", source="five")
            for n in range(6, 11)
        ),
        *(
            make_document(n, f"{menu}\n{bodies[n]}\n", source="menu")
            for n in range(11, 15)
        ),
        make_document(15, f"{menu}\n{random_text(15, 70)}", source="menu"),
        make_document(16, f"{menu}\n{random_text(16, 69)}", source="menu"),
        make_document(17, f"{random_text(17, 49)}\n{footers[1]}", source=None),
        *(make_document(n, bodies[18], source="copies") for n in range(20, 30)),
    ]
    docs = make_corpus_df(spark, rows)
    filtered_docs = apply_quality_rules(docs)
    assert filtered_docs.schema.names == docs.schema.names
    assert {row.doc_id: row.text for row in filtered_docs.collect()} == {
        **{n: f"{bodies[n]}\n---" for n in range(6)},
        **{n: f"{bodies[n]}\n{footers[0]}" for n in range(6, 11)},
        **{n: f"{bodies[n]}\n" for n in range(11, 15)},
        15: random_text(15, 70),
        **{n: bodies[18] for n in range(20, 30)},
    }


def test_boilerplate_line_must_exceed_per_host_percent_threshold(spark):
    footers = ["\noften\nseldom"] * 10 + ["\noften"] + [""] * 39
    rows = [
        make_document(n, random_text(n, 60) + footer)
        for n, footer in enumerate(footers)
    ]
    result = evaluate_quality(
        make_corpus_df(spark, rows), QualityRules(max_line_percent=20)
    )
    assert {
        row.doc_id: row.removed_lines for row in result.collect() if row.removed_lines
    } == {n: [1] for n in range(11)}


def test_query_on_sample_data_keeps_high_quality_documents(
    spark, sample_dir, sample_rows
):
    result = quality_verdicts(spark, sample_dir)
    assert_quality_metrics(result, sample_rows)
    passed = result.filter("NOT base_failed").collect()
    assert sum(row.kept for row in passed) > 0.99 * len(passed)
    assert any(row.n_removed_lines for row in passed)
