"""Quality filtering: compute text metrics, remove per-host boilerplate, drop low-quality texts."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_set,
    count_distinct,
    inline,
    lit,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from clickledger.llm.arrays import (
    bounds_from_sizes,
    factorize,
    to_list_array,
    segment_ids,
    to_struct_array,
)
from clickledger.llm.corpus import (
    IDENTITY_COLUMNS,
    as_documents,
    with_document_identity,
    join_salted_aggregates,
    with_salt,
    materialize,
    aggregate_salted,
    remove_lines,
)
from clickledger.llm.texts import (
    Texts,
    Words,
    is_continuation,
    is_white_space,
    apply_text_udf,
)
from clickledger.operators.lookup import broadcast_if_small

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3

_LINE_DTYPE = np.dtype([("number", "i4"), ("line", "u8"), ("line_words", "i4")])
_PROFILE_SCHEMA = (
    ", ".join(f"{name} long" for name in MEASURES)
    + ", lines array<struct<number: int, line: long, line_words: int>>"
)
_DIGITS_TO_ZERO = bytes.maketrans(string.digits.encode(), b"0" * 10)
_IGNORED_BYTES = (string.punctuation + string.whitespace).replace("\n", "").encode()


@dataclass(frozen=True)
class QualityRules:
    """Quality filter thresholds. Percentages are integers so that comparisons are exact."""

    # Minimum word count, both before and after boilerplate removal.
    min_words: int = 50
    # Maximum percentage of words covered by trigrams that repeat within the document.
    max_repeat_percent: int = 50
    # A line is boilerplate if its document frequency within a host exceeds both thresholds.
    max_line_documents: int = 5
    max_line_percent: int = 1
    # Maximum percentage of a document's words that may be removed as boilerplate.
    max_removed_percent: int = 50


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), host: str = "source"
) -> DataFrame:
    """Compute quality metrics, detect boilerplate lines and flag the documents to keep.

    Lines are normalised by lowercasing, stripping ASCII punctuation and whitespace, and mapping all
    digits to 0. Each line's document frequency is counted per `host` over the whole corpus. Exact
    duplicate texts count once, since deduplication handles those and retains one copy.

    Returns `doc_id`, the `MEASURES`, `base_failed` (too short or too repetitive), `removed_lines`
    (zero-based line numbers), `n_removed_words`, `kept` and the `IDENTITY_COLUMNS`. Null or empty
    texts have all-zero metrics and fail; long texts are not truncated. Null hosts form one group.
    IDs do not affect the result, so null IDs and duplicate rows are evaluated like any other row.
    Other columns are ignored, and empty input returns no rows.
    """
    profiles = materialize(
        with_document_identity(docs, host)
        .select(
            *IDENTITY_COLUMNS,
            "doc.doc_id",
            xxhash64(col("doc")[host]).alias("host"),
            xxhash64("doc.text").alias("content"),
            apply_text_udf(col("doc.text"), _profile_texts, _PROFILE_SCHEMA).alias(
                "profile"
            ),
        )
        .select(*IDENTITY_COLUMNS, "doc_id", "host", "content", "profile.*"),
        "text-profiles",
    )
    n_words = col("n_words")
    n_removed_words = zeroifnull("n_removed_words")
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    boilerplate_failed = (n_words - n_removed_words < rules.min_words) | (
        100 * n_removed_words > rules.max_removed_percent * n_words
    )
    return profiles.join(
        _find_boilerplate(profiles, rules), IDENTITY_COLUMNS, "left"
    ).select(
        "doc_id",
        *MEASURES,
        base_failed.alias("base_failed"),
        (~base_failed & ~boilerplate_failed).alias("kept"),
        coalesce("removed_lines", array()).alias("removed_lines"),
        n_removed_words.alias("n_removed_words"),
        *IDENTITY_COLUMNS,
    )


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules(), host: str = "source"
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with all columns and without boilerplate."""
    passed = evaluate_quality(docs, rules, host).filter("kept")
    removals = materialize(
        passed.select(*IDENTITY_COLUMNS, "removed_lines").distinct(), "quality-verdicts"
    )
    text = remove_lines(col("doc.text"), col("removed_lines"))
    return as_documents(
        with_document_identity(docs, host)
        .join(removals, IDENTITY_COLUMNS)
        .withColumn("text", text)
    )


def _find_boilerplate(profiles: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the lines above the per-host frequency thresholds, for each document that has any."""
    line_keys = ["host", "line"]
    lines = with_salt(
        profiles.select(*IDENTITY_COLUMNS, "host", "content", inline("lines")),
        *IDENTITY_COLUMNS,
    )
    line_counts = aggregate_salted(
        lines, line_keys, documents=count_distinct("content")
    )
    host_counts = profiles.groupBy("host").agg(
        count_distinct("content").alias("host_documents")
    )
    host_counts = materialize(
        host_counts.filter(col("host_documents") > rules.max_line_documents),
        "host-sizes",
    )
    frequent_lines = (
        line_counts.filter(col("documents") > rules.max_line_documents)
        .join(broadcast_if_small(host_counts), "host")
        .filter(100 * col("documents") > rules.max_line_percent * col("host_documents"))
    )
    return (
        join_salted_aggregates(lines, frequent_lines, line_keys)
        .groupBy(*IDENTITY_COLUMNS)
        .agg(sort_array(collect_set(struct("number", "line_words"))).alias("found"))
        .select(
            *IDENTITY_COLUMNS,
            col("found.number").alias("removed_lines"),
            aggregate(
                "found.line_words", lit(0).cast("long"), lambda acc, x: acc + x
            ).alias("n_removed_words"),
        )
    )


def _profile_texts(texts: Texts) -> pa.Array:
    words = texts.words()
    n_ignored_bytes = texts.count(
        is_white_space(texts.data) | is_continuation(texts.data)
    )
    lines_per_doc = [_hash_lines(text) for text in texts]
    lines = np.array(
        [line for doc_lines in lines_per_doc for line in doc_lines], _LINE_DTYPE
    )
    return to_struct_array(
        n_words=np.diff(words.bounds),
        word_chars=np.diff(texts.bounds) - n_ignored_bytes,
        n_symbols=texts.count(np.isin(np.arange(256), list(SYMBOLS)).take(texts.data)),
        n_dup_lines=np.array(
            [_count_duplicate_lines(text) for text in texts], np.int64
        ),
        n_repeat_words=_count_repeated_words(words),
        lines=to_list_array(
            to_struct_array(
                number=lines["number"],
                line=lines["line"].astype(np.int64),
                line_words=lines["line_words"],
            ),
            bounds_from_sizes([len(doc_lines) for doc_lines in lines_per_doc]),
        ),
    )


def _hash_lines(text: bytes) -> list[tuple[int, int, int]]:
    """Return (line number, normalised hash, word count) for lines not empty once normalised."""
    normalised = (
        text.decode(errors="replace")
        .lower()
        .encode()
        .translate(_DIGITS_TO_ZERO, _IGNORED_BYTES)
    )
    line_pairs = zip(text.split(b"\n"), normalised.split(b"\n"), strict=True)
    return [
        (line_number, xxhash.xxh3_64_intdigest(normalised_line), len(line.split()))
        for line_number, (line, normalised_line) in enumerate(line_pairs)
        if normalised_line
    ]


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words in each document covered by an n-gram that repeats within that document."""
    starts = words.window_starts(REPEAT_WINDOW)
    word_ids = factorize(words.strings())
    doc_indices = segment_ids(words.bounds)
    key_columns = [
        doc_indices[starts],
        *(word_ids[starts + i] for i in range(REPEAT_WINDOW)),
    ]
    ngram_ids = factorize(np.stack(key_columns, axis=1, dtype=np.int32))
    repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    is_covered = np.zeros(len(doc_indices), bool)
    is_covered[repeated_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return np.bincount(doc_indices[is_covered], minlength=len(words.bounds) - 1)
