"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from clickledger.llm.corpus import MAX_RANK

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "rank tag doc salt salts lines line n count label weight draw ids word position rare kept score"
    " fingerprint first shard slot range step total pack notes data matches found host repeat"
).split()


def make_document(
    doc_id: int | None, text: str | None, lang="en", source="site"
) -> dict:
    """Build a single document row."""
    n_chars = None if text is None else len(text)
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": n_chars,
    }


def make_documents(texts: Iterable[str | None]) -> list[dict]:
    """Build documents with sequential IDs starting at 0."""
    return [make_document(doc_id, text) for doc_id, text in enumerate(texts)]


def make_corpus_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns to expose column name collisions."""
    docs = spark.createDataFrame(pa.Table.from_pylist(list(rows), SCHEMA))
    return docs.withColumns(
        {name: lit(name) for name in [*CONFLICTING_COLUMNS, "odd.name"]}
    ).coalesce(3)


def random_text(seed: int, n_words: int, alphabet: str = "abcdefghijklmnopé") -> str:
    """Generate a sequence of random words unique to `seed`."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    )


def random_lines(seed: int, n_lines: int, words_per_line: int = 12) -> str:
    """Generate `n_lines` lines with `random_text`."""
    return "\n".join(
        random_text(seed * 100_003 + i, words_per_line) for i in range(n_lines)
    )


def rank(row: dict) -> int:
    """Return a row's sort key in the corpus, with null IDs last."""
    return MAX_RANK if row["doc_id"] is None else row["doc_id"]


def split_words(text: str | None) -> list[bytes]:
    """Split UTF-8 encoded text on ASCII whitespace."""
    return (text or "").encode().split()


def removed_spans(keep_mask: list[bool]) -> list[tuple[int, int]]:
    """Return the half-open (start, end) span of each run of False values in `keep_mask`."""
    runs = (
        list(run)
        for keep, run in groupby(range(len(keep_mask)), keep_mask.__getitem__)
        if not keep
    )
    return [(run[0], run[-1] + 1) for run in runs]


def edge_case_documents() -> list[dict]:
    """Build documents that cover edge cases.

    Includes nulls in every column, empty and very long texts, and duplicate texts, IDs and rows.
    """
    shared_text = random_lines(1, 6)
    long_text = random_lines(2, 16_000)
    return [
        make_document(7, shared_text),
        make_document(3, shared_text, source=None),
        make_document(
            -5, f"{random_text(3, 30)}\n{shared_text}\n{random_text(4, 30)}", lang=None
        ),
        make_document(8, None, None, None),
        make_document(9, ""),
        make_document(10, " \t\n\r\x0b\x0c \n"),
        make_document(11, "one"),
        make_document(12, "12 + 34 = 46!"),
        make_document(13, "Ünï cödé 漢字 😀\x00 İſ x\x1c\x85y\r\n" * 30),
        make_document(14, "a" * 3000),
        make_document(15, "la " * 500),
        make_document(16, f"{long_text}\n{shared_text}"),
        make_document(2**62, long_text[-5000:]),
        *[make_document(20, f"{random_lines(5, 6)}\n{shared_text}")] * 3,
        make_document(21, random_lines(6, 6)),
        make_document(21, f"{random_text(7, 9)}\n{random_lines(6, 6)}"),
        make_document(None, shared_text),
        *[make_document(None, random_lines(8, 6))] * 2,
        make_document(None, None),
    ]


def repetitive_documents(
    seed: int, tokens: list[str], max_tokens: int, count: int = 60
) -> list[dict]:
    """Generate documents from a small token set to produce many overlapping duplicate spans."""
    rng = random.Random(seed)
    texts = (
        "".join(rng.choices(tokens, k=rng.randint(0, max_tokens))) for _ in range(count)
    )
    return [make_document(rng.randrange(count), text) for text in texts]
