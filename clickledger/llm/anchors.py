"""Co-locate the text around matching anchors without shuffling the rest of the corpus.

An *anchor* is a short substring that two texts must share if they share a long window. Its *span*
covers the windows it represents. The first pass shuffles only four bytes per anchor to find
duplicate anchors. The second routes only their spans to buckets, where an operator compares the
actual text. Hash collisions affect performance but never correctness.
"""

import math
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode

from clickledger.llm.arrays import (
    to_binary_array,
    factorize,
    from_binary_array,
    hash_strings,
    has_earlier_duplicate,
    to_list_array,
    chunk_slices,
    concat_ranges,
    run_bounds,
)
from clickledger.llm.corpus import materialize
from clickledger.llm.packs import Pack, build_annotation_table, map_packs, encode_spans

ANCHOR_SPAN_DTYPE = np.dtype(
    [("hash", "u8"), ("anchor", "i4"), ("start", "i4"), ("end", "i4")]
)
# Bucket input: operator-specific bytes, or span annotations already resolved for a `pack`.
PAYLOAD_SCHEMA = "bucket int, cargo binary, pack long"

_ANNOTATIONS_SCHEMA = "pack long, notes array<long>"
# Layout of a 32-bit index entry: hash, "indexed" flag, and log2 of the anchor's count.
_HASH_BITS, _COUNT_BITS = 27, 4
_FLAG_BITS = _COUNT_BITS + 1
_SPAN_BATCH_SIZE = 65_536
_MAX_TASKS = 100_000


@dataclass(frozen=True)
class PartitionSizes:
    """Partitioning settings for duplicate detection. They do not affect results."""

    pack_bytes: int = 4 * 1024**2
    # Approximate number of anchor hashes and of spans per bucket.
    bucket_anchors: int = 1_000_000
    bucket_stretches: int = 100_000
    # Skew threshold: an anchor about this frequent is hot, and its windows are routed individually.
    crowd: int = 8192


@dataclass(frozen=True)
class BucketRouter:
    """Routes the spans of shared anchors so that identical windows land in the same bucket."""

    window: int
    key_buckets: int
    buckets: int

    def route(
        self,
        pack: Pack,
        spans: np.ndarray,
        slice_text: Callable[[np.ndarray, np.ndarray], Iterator[bytes]],
        get_sort_keys: Callable[[np.ndarray], np.ndarray],
        send_ties: bool = True,
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Yield batches of (resolved `PAYLOAD_SCHEMA` rows, unresolved spans, their bucket IDs).

        A span whose text occurs earlier in the same pack is resolved locally, so its text is never
        shuffled. A hot anchor's spans are split into windows, each routed by the hash of its text.
        If `send_ties` is false, only one of the identical spans with the same sort key is sent,
        and the caller must apply its result to the others.
        """
        annotation_indices = pc.index_in(
            _anchor_keys(spans["hash"], self.key_buckets), pa.array(pack.notes >> 1)
        )
        spans = spans[annotation_indices.is_valid().to_numpy(zero_copy_only=False)]
        is_hot = (pack.notes[annotation_indices.drop_null().to_numpy()] & 1).astype(
            bool
        )

        def classify_spans(candidates: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            text_codes = factorize(
                pa.array(
                    list(slice_text(candidates["start"], candidates["end"])),
                    pa.large_binary(),
                )
            )
            is_duplicate = has_earlier_duplicate(
                text_codes, get_sort_keys(candidates["start"])
            )
            should_send = ~is_duplicate
            if not send_ties:
                dedup_keys = (
                    text_codes * self.window
                    + candidates["anchor"]
                    - candidates["start"]
                )[should_send]
                should_send[~is_duplicate] = ~has_earlier_duplicate(
                    factorize(dedup_keys), np.arange(len(dedup_keys))
                )
            return is_duplicate, should_send

        def build_output(duplicates: np.ndarray, unresolved: np.ndarray) -> tuple:
            encoded_spans = encode_spans(
                duplicates["start"], duplicates["end"]
            ).tobytes()
            bucket_ids = (unresolved["hash"] >> np.uint64(32)).astype(
                np.int64
            ) % self.buckets
            pack_bucket_id = zlib.crc32(pack.number.to_bytes(8)) % self.buckets
            return (
                build_payload_batch([pack_bucket_id], [encoded_spans], pack.number),
                unresolved,
                bucket_ids,
            )

        for offset in range(0, len(spans), _SPAN_BATCH_SIZE):
            batch = spans[offset : offset + _SPAN_BATCH_SIZE]
            hot_mask, (duplicate_mask, send_mask) = is_hot[
                offset : offset + _SPAN_BATCH_SIZE
            ], classify_spans(batch)
            yield build_output(batch[duplicate_mask], batch[send_mask & ~hot_mask])
            for windows in self._windows(batch[send_mask & hot_mask]):
                duplicates, unresolved = (
                    windows[mask] for mask in classify_spans(windows)
                )
                unresolved["hash"] = hash_strings(
                    slice_text(unresolved["start"], unresolved["end"])
                )
                yield build_output(duplicates, unresolved)

    def _windows(self, spans: np.ndarray) -> Iterator[np.ndarray]:
        window_counts = spans["end"] - spans["start"] - self.window + 1
        for chunk in chunk_slices(window_counts, _SPAN_BATCH_SIZE):
            windows = np.repeat(spans[chunk], window_counts[chunk])
            windows["start"] = concat_ranges(
                spans["start"][chunk], window_counts[chunk]
            )
            windows["end"] = windows["start"] + self.window
            yield windows


def find_shared_anchors(
    packs: DataFrame,
    anchors_of: Callable[[Pack], tuple[np.ndarray, np.ndarray]],
    anchors_per_byte: float,
    window_size: int,
    sizes: PartitionSizes,
) -> tuple[DataFrame, BucketRouter]:
    """Return annotations listing each pack's shared anchors, and the router that consumes them.

    `anchors_of` returns a pack's anchor hashes and a mask of the indexed ones. An anchor is
    shared if it occurs at least twice and at least one occurrence is indexed.
    """
    n_bytes = packs.agg(F.sum("n_bytes")).first()[0] or 0
    key_buckets = 1 + int(n_bytes * anchors_per_byte / sizes.bucket_anchors)
    entries_df = map_packs(
        packs,
        partial(_build_index_entries, anchors_of, key_buckets),
        "bucket int, pack long, entries binary",
    )
    shared_anchors_df = _group_by_bucket(entries_df, key_buckets).applyInArrow(
        lambda table: _annotate_shared_anchors(table, sizes.crowd), _ANNOTATIONS_SCHEMA
    )
    shared_anchors_df = materialize(shared_anchors_df, "shared-anchors")
    annotations_df = shared_anchors_df.select(explode("notes").alias("note"))
    n_spans = (
        annotations_df.agg(F.sum(1 + col("note") % 2 * window_size)).first()[0] or 0
    )
    n_buckets = max(
        packs.sparkSession.sparkContext.defaultParallelism,
        math.ceil(n_spans / sizes.bucket_stretches),
        key_buckets,
    )
    return shared_anchors_df, BucketRouter(window_size, key_buckets, n_buckets)


def build_payload_batch(
    bucket_ids: list[int], payloads: list[bytes], pack_id: int | None = None
) -> pa.RecordBatch:
    """Build a record batch that matches `PAYLOAD_SCHEMA`."""
    schema = pa.schema({"bucket": pa.int32(), "cargo": pa.binary(), "pack": pa.int64()})
    return pa.record_batch([bucket_ids, payloads, [pack_id] * len(payloads)], schema)


def compare_in_buckets(
    payload_df: DataFrame,
    router: BucketRouter,
    compare: Callable[[list[bytes]], pa.Table],
) -> DataFrame:
    """Return the span annotations `compare` finds per bucket, plus those the router resolved."""

    def process_bucket(table: pa.Table) -> pa.Table:
        resolved = table.filter(table["pack"].is_valid())
        annotations = to_list_array(
            *from_binary_array(resolved["cargo"].combine_chunks(), np.int64)
        )
        results = [pa.table({"pack": resolved["pack"], "notes": annotations})]
        if payloads := table["cargo"].filter(table["pack"].is_null()).to_pylist():
            results.append(compare(payloads))
        return pa.concat_tables(results)

    return materialize(
        _group_by_bucket(payload_df, router.buckets).applyInArrow(
            process_bucket, _ANNOTATIONS_SCHEMA
        ),
        "repeated-spans",
    )


def _group_by_bucket(df: DataFrame, n_buckets: int) -> GroupedData:
    """Group by bucket. Buckets are equally sized, so partition them round-robin, not by hash."""
    return df.repartitionById(min(n_buckets, _MAX_TASKS), "bucket").groupBy("bucket")


def _anchor_keys(hashes: np.ndarray, key_buckets: int) -> np.ndarray:
    """Map hashes to keys made of a bucket ID and a hash within that bucket.

    The key space grows with the number of buckets, so false positives stay rare.
    """
    return (hashes // np.uint64(2**64 // (key_buckets << _HASH_BITS) + 1)).astype(
        np.int64
    )


def _build_index_entries(
    anchors_of: Callable, key_buckets: int, packs: Iterator[Pack]
) -> Iterator:
    for pack in packs:
        hashes, is_indexed = anchors_of(pack)
        flagged_keys = np.sort(_anchor_keys(hashes, key_buckets) << 1 | is_indexed)
        key_bounds = run_bounds(flagged_keys >> 1)
        log_counts = np.minimum(
            np.log2(np.diff(key_bounds)).astype(np.int64), 2**_COUNT_BITS - 1
        )
        entries = flagged_keys[key_bounds[1:] - 1] << _COUNT_BITS | log_counts
        bucket_bounds = run_bounds(entries >> 32)
        yield pa.record_batch(
            {
                "bucket": (entries[bucket_bounds[:-1]] >> 32).astype(np.int32),
                "pack": np.full(len(bucket_bounds) - 1, pack.number),
                "entries": to_binary_array(
                    entries.astype(np.uint32), bucket_bounds
                ).cast(pa.binary()),
            }
        )


def _annotate_shared_anchors(table: pa.Table, skew_threshold: int) -> pa.Table:
    """Annotate each pack with its shared anchors, encoded as a key and a one-bit "hot" flag."""
    entries, bounds = from_binary_array(table["entries"].combine_chunks(), np.uint32)
    order = np.argsort(entries)
    entries = entries[order]
    pack_ids = np.repeat(table["pack"].to_numpy(), np.diff(bounds))[order]
    key_bounds = run_bounds(entries >> _FLAG_BITS)
    min_counts = np.add.reduceat(
        1 << entries % 2**_COUNT_BITS, key_bounds[:-1], dtype=np.int64
    )
    is_indexed = (entries[key_bounds[1:] - 1] >> _COUNT_BITS & 1).astype(bool)
    is_shared = np.repeat(is_indexed & (min_counts > 1), np.diff(key_bounds))
    is_hot = np.repeat(min_counts >= skew_threshold, np.diff(key_bounds))[is_shared]
    hashes = (entries[is_shared] >> _FLAG_BITS).astype(np.int64)
    keys = table["bucket"][0].as_py() << _HASH_BITS | hashes
    return build_annotation_table(pack_ids[is_shared], keys << 1 | is_hot)
