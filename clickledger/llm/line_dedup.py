"""Deduplicate sequences of lines across a corpus using sliding windows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrays_zip,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    inline,
    isnull,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from clickledger.llm.corpus import (
    IDENTITY_COLUMNS,
    with_document_identity,
    join_salted_aggregates,
    with_salt,
    materialize,
    aggregate_salted,
    remove_lines,
)

_TRIM_CHARS = " \t\x0b\x0c\r"
# Two independent hashes form a 128-bit key, so collisions are negligible at a trillion windows.
_HASH_COLUMNS = ["high", "low"]


def remove_repeated_lines(docs: DataFrame, window_size: int = 3) -> DataFrame:
    """Remove every line covered by a window that duplicates an earlier one.

    A window is `window_size` consecutive non-blank lines, compared after trimming whitespace. Blank
    lines inside a duplicate window are also removed. Occurrences are ordered by `doc_id`, then by
    line number. Duplicates are detected on the original input, so the first occurrence is never
    removed as a duplicate of itself.

    Returns `doc_id`, the remaining `text`, `n_lines`, `removed_lines` (zero-based) and the input
    row as `doc`. Null text stays null, and null or empty text has zero lines. Text shorter than a
    window is unchanged, and long text is not truncated. Null ids sort last, and duplicate rows get
    the same result. Empty input returns no rows.
    """
    if window_size < 1:
        raise ValueError("a window needs at least one line")
    keyed_docs = with_document_identity(docs)
    windows_df = with_salt(
        materialize(_windows(keyed_docs, window_size), "line-windows"),
        *IDENTITY_COLUMNS,
    )
    position = struct("rank", "first_line")
    duplicates_df = aggregate_salted(
        windows_df, _HASH_COLUMNS, earliest=F.min(position), n=count("*")
    ).filter("n > 1")
    duplicate_lines_df = (
        join_salted_aggregates(windows_df, duplicates_df, _HASH_COLUMNS)
        .filter(position > col("earliest"))
        .select(
            *IDENTITY_COLUMNS,
            explode(sequence("first_line", "last_line")).alias("line"),
        )
        .groupBy(*IDENTITY_COLUMNS)
        .agg(sort_array(collect_set("line")).alias("lines"))
    )
    text = col("doc.text")
    removed_lines = coalesce("lines", array())
    return keyed_docs.join(duplicate_lines_df, IDENTITY_COLUMNS, "left").select(
        "doc.doc_id",
        when(isnull("lines"), text)
        .otherwise(remove_lines(text, removed_lines))
        .alias("text"),
        when(text != "", size(split(text, "\n"))).otherwise(0).alias("n_lines"),
        removed_lines.alias("removed_lines"),
        "doc",
    )


def _windows(keyed_docs: DataFrame, window_size: int) -> DataFrame:
    """Return the hash key and the first and last line numbers of every sliding window."""
    hashed_lines = array_compact(transform(split("doc.text", "\n"), _hash_line))
    n_windows = greatest(size("lines") - window_size + 1, lit(0))
    shifted = [
        F.slice("lines", shift + 1, n_windows).alias(f"line{shift}")
        for shift in range(window_size)
    ]
    key_columns = [
        xxhash64(*(f"line{i}.{name}" for i in range(window_size))).alias(name)
        for name in _HASH_COLUMNS
    ]
    return (
        keyed_docs.select(*IDENTITY_COLUMNS, hashed_lines.alias("lines"))
        .select(*IDENTITY_COLUMNS, inline(arrays_zip(*shifted)))
        .select(
            *IDENTITY_COLUMNS,
            *key_columns,
            col("line0.number").alias("first_line"),
            col(f"line{window_size - 1}.number").alias("last_line"),
        )
    )


def _hash_line(line: Column, number: Column) -> Column:
    trimmed = btrim(line, lit(_TRIM_CHARS))
    hashes = [xxhash64(lit(name), trimmed).alias(name) for name in _HASH_COLUMNS]
    return when(trimmed != "", struct(number.alias("number"), *hashes))
