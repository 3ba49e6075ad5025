"""Store a corpus as numbered, compressed packs of whole documents.

Operators that scan every position of every text need a compact way to address those positions,
which a (pack number, offset) pair provides. Packs are written to shared storage once, so addresses
are stable across later passes and task retries.

Results are joined back to a pack as annotations: rows of a `pack` number and an integer array,
`notes`.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    flatten,
    monotonically_increasing_id,
)

from clickledger.llm.arrays import (
    to_list_array,
    segment_ids_at,
    run_bounds,
    to_struct_array,
)
from clickledger.llm.corpus import MAX_RANK
from clickledger.llm.texts import Texts, limit_arrow_batch_bytes, text_chunk_slices
from clickledger.session import scratch_folder

SPANS_SCHEMA = "array<struct<start: long, end: long>>"

# Rows are megabytes each, so the Parquet writer must check its buffer size after every row.
_FILE_OPTIONS = {
    "parquet.block.size": 8 * 1024**2,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}


@dataclass(frozen=True)
class Pack:
    """A batch of documents and the annotations joined to it."""

    number: int
    doc_ids: pa.Array
    texts: Texts
    notes: np.ndarray

    def ranks(self) -> np.ndarray:
        """Return each document's rank in the corpus, with null ids last."""
        return self.doc_ids.fill_null(MAX_RANK).to_numpy()


@dataclass(frozen=True)
class Cover:
    """Merged spans to remove from the documents delimited by `bounds`."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, encoded_spans: np.ndarray, bounds: np.ndarray) -> "Cover":
        """Merge overlapping or adjacent spans from `encode_spans` within each document."""
        starts, ends = decode_spans(np.sort(encoded_spans))
        ends = np.maximum.accumulate(ends)
        is_break = np.ones(len(encoded_spans) + 1, bool)
        is_break[1:-1] = (starts[1:] > ends[:-1]) | (
            np.diff(segment_ids_at(bounds, starts)) > 0
        )
        return cls(starts[is_break[:-1]], ends[is_break[1:]], bounds)

    def spans(self) -> pa.Array:
        """Return each document's spans as `SPANS_SCHEMA`, with document-relative offsets."""
        doc_offsets = self.bounds[segment_ids_at(self.bounds, self.starts)]
        relative_spans = to_struct_array(
            start=self.starts - doc_offsets, end=self.ends - doc_offsets
        )
        return to_list_array(relative_spans, np.searchsorted(self.starts, self.bounds))

    def remainders(
        self, extract_ranges: Callable[[np.ndarray, np.ndarray], Iterator[bytes]]
    ) -> list[bytes]:
        """Return each document with its spans removed, using `extract_ranges` to read the rest."""
        retained_segments = extract_ranges(
            np.sort(np.append(self.bounds[:-1], self.ends)),
            np.sort(np.append(self.starts, self.bounds[1:])),
        )
        span_counts = np.diff(np.searchsorted(self.starts, self.bounds))
        return [
            b"".join([next(retained_segments) for _ in range(count + 1)])
            for count in span_counts.tolist()
        ]


def write_packs(docs: DataFrame, pack_bytes: int) -> DataFrame:
    """Write packs of at most `pack_bytes` of text (or one larger document), without a shuffle."""
    spark = docs.sparkSession
    limit_arrow_batch_bytes(spark)
    packs_df = (
        docs.select(col("doc_id").cast("long"), col("text").cast("binary"))
        .mapInArrow(
            partial(_serialize_packs, pack_bytes),
            "doc_ids array<long>, bounds array<long>, n_bytes long, data binary",
        )
        .withColumn("pack", monotonically_increasing_id())
    )
    path = scratch_folder(spark, "packs")
    packs_df.write.options(**_FILE_OPTIONS).parquet(path)
    return spark.read.schema(packs_df.schema).parquet(path)


def map_packs(
    packs_df: DataFrame,
    func: Callable[[Iterator[Pack]], Iterator[pa.RecordBatch]],
    schema: str,
    annotations_df: DataFrame | None = None,
) -> DataFrame:
    """Apply `func` to an iterator over each partition's packs, with their annotations attached."""
    if annotations_df is not None:
        grouped_df = annotations_df.groupBy("pack").agg(
            flatten(collect_list("notes")).alias("notes")
        )
        packs_df = packs_df.join(grouped_df, "pack", "left")
    return packs_df.mapInArrow(
        lambda batches: func(_deserialize_packs(batches)), schema
    )


def build_annotation_table(pack_ids: np.ndarray, annotations: np.ndarray) -> pa.Table:
    """Group annotations into a table with one row per pack."""
    order = np.argsort(pack_ids, kind="stable")
    bounds = run_bounds(pack_ids[order])
    return pa.table(
        {
            "pack": pack_ids[order[bounds[:-1]]],
            "notes": to_list_array(annotations[order], bounds),
        }
    )


def encode_spans(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Encode each (start, end) span within a pack as a single int64 annotation."""
    return starts.astype(np.int64) * 2**32 + ends


def decode_spans(encoded_spans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of `encode_spans` into start and end offsets."""
    return np.divmod(encoded_spans, 2**32)


def _serialize_packs(
    pack_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in text_chunk_slices(batch["text"], pack_bytes):
            doc_ids = batch["doc_id"][rows]
            texts = Texts.of(batch["text"][rows])
            yield pa.record_batch(
                {
                    "doc_ids": to_list_array(doc_ids, [0, len(doc_ids)]),
                    "bounds": [texts.bounds],
                    "n_bytes": [len(texts.data)],
                    "data": [zstandard.compress(texts.data)],
                }
            )


def _deserialize_packs(batches: Iterator[pa.RecordBatch]) -> Iterator[Pack]:
    for batch in batches:
        for row in batch.to_struct_array():
            data = np.frombuffer(
                zstandard.decompress(row["data"].as_buffer()), np.uint8
            )
            annotations = row["notes"].values if "notes" in batch.schema.names else None
            yield Pack(
                row["pack"].as_py(),
                row["doc_ids"].values,
                Texts(data, row["bounds"].values.to_numpy()),
                (
                    np.empty(0, np.int64)
                    if annotations is None
                    else annotations.to_numpy()
                ),
            )
