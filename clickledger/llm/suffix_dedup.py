"""Remove repeated byte strings with a sparse suffix array, built by a distributed merge sort.

Every window of `length` bytes has an anchor: the start of its minimizer, the k-gram with the
smallest hash. The anchor depends only on the window's bytes, so equal windows have their anchors at
the same offset. Sorting only the suffixes at anchors (one position in 35, for 100-byte windows)
therefore finds every duplicate.

1. Suffixes whose first k-gram is unique cannot match, so they are dropped before the shuffle.
2. Each task sorts the rest, truncated after their last window, into one front-coded run per bucket.
3. Each bucket merges its runs with a loser tree, which also yields the longest common prefix (LCP)
   lengths.
4. Two windows are equal if the LCP extends to their end and their bytes before the anchor match.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clickledger.llm.anchors import (
    PAYLOAD_SCHEMA,
    ANCHOR_SPAN_DTYPE,
    BucketRouter,
    PartitionSizes,
    build_payload_batch,
    compare_in_buckets,
    find_shared_anchors,
)
from clickledger.llm.arrays import (
    factorize,
    cut_out,
    has_earlier_duplicate,
    segment_ids_at,
    run_bounds,
    window_hashes,
)
from clickledger.llm.packs import (
    SPANS_SCHEMA,
    Cover,
    Pack,
    build_annotation_table,
    map_packs,
    encode_spans,
    write_packs,
)
from clickledger.llm.sorted_runs import encode_run, merge_runs
from clickledger.llm.texts import Texts

# Windows are hashed in tiles that fit in the CPU cache.
_TILE_SIZE = 32_768
_SUFFIXES_PER_SORT = 100_000


@dataclass(frozen=True)
class _WindowLayout:
    """Sizes and payload dtype derived from the window length."""

    length: int

    @property
    def piece(self) -> int:
        return max(1, min(32, self.length // 2))

    @property
    def reach(self) -> int:
        """The maximum number of bytes before the anchor in a window."""
        return self.length - self.piece

    @property
    def payload(self) -> np.dtype:
        """The dtype of a suffix's payload: its location and preceding bytes, in reverse order."""
        location_fields = [
            ("rank", "<i8"),
            ("offset", "<i4"),
            ("pack", "<i8"),
            ("anchor", "<i4"),
        ]
        return np.dtype(
            [*location_fields, ("n_before", "<i4"), ("before", "u1", (self.reach,))]
        )


def remove_repeated_bytes(
    docs: DataFrame, length: int = 100, sizes: PartitionSizes = PartitionSizes()
) -> DataFrame:
    """Remove every byte covered by a substring of `length` bytes that has an earlier occurrence.

    Earlier means a smaller `doc_id`, or the same id and a smaller offset. Substrings never cross
    document boundaries, may overlap their own duplicate, and are matched against the original
    input. Bytes are compared rather than hashes, so the result is exact.

    Returns `doc_id`, `n_bytes`, `spans` (the maximal removed ranges) and `kept`, which is binary
    because a range may end inside a character. Null texts are treated as empty, and long texts are
    not truncated. Null ids sort last, and duplicate rows get the same result. Other columns are
    ignored, and empty input returns no rows.
    """
    if length < 2:
        raise ValueError("a repeat needs at least two bytes")
    shape = _WindowLayout(length)
    packs = write_packs(docs, sizes.pack_bytes)
    shared_anchors, router = find_shared_anchors(
        packs, partial(_anchor_hashes, shape), 2 / (shape.reach + 2), length, sizes
    )
    runs = map_packs(
        packs,
        partial(_build_sorted_runs, shape, router),
        PAYLOAD_SCHEMA,
        shared_anchors,
    )
    spans = compare_in_buckets(runs, router, partial(_find_duplicate_spans, shape))
    return map_packs(
        packs,
        _remove_duplicate_spans,
        f"doc_id long, n_bytes long, spans {SPANS_SCHEMA}, kept binary",
        spans,
    )


def _anchor_spans(shape: _WindowLayout, texts: Texts) -> np.ndarray:
    """Return the spans of consecutive windows that share an anchor."""
    # Between adjacent split points, windows are either all within one text or all cross a boundary.
    splits = np.union1d(texts.bounds, texts.bounds - shape.length + 1)
    span_chunks = [np.empty(0, ANCHOR_SPAN_DTYPE)]
    for tile_start in range(0, len(texts.data) - shape.length + 1, _TILE_SIZE):
        hashes = window_hashes(
            texts.data[tile_start : tile_start + _TILE_SIZE + shape.length - 1],
            shape.piece,
        )
        anchors = _minimizer_positions(hashes, shape.reach + 1)
        tile_splits = (
            splits[
                slice(*np.searchsorted(splits, [tile_start, tile_start + len(anchors)]))
            ]
            - tile_start
        )
        bounds = np.union1d(run_bounds(anchors), tile_splits)
        tile = np.empty(len(bounds) - 1, ANCHOR_SPAN_DTYPE)
        tile["hash"] = hashes[anchors[bounds[:-1]]].byteswap()
        tile["anchor"] = tile_start + anchors[bounds[:-1]]
        tile["start"] = tile_start + bounds[:-1]
        tile["end"] = tile_start + bounds[1:] - 1 + shape.length
        span_chunks.append(
            tile[
                tile["end"]
                <= texts.bounds[segment_ids_at(texts.bounds, tile["start"]) + 1]
            ]
        )
    spans = np.concatenate(span_chunks)
    # Rehash, because minimizer hashes are not uniformly distributed.
    spans["hash"] = window_hashes(spans["hash"], 1)
    return spans


def _minimizer_positions(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the leftmost argmin of each window of `width` hashes, comparing the upper 32 bits."""
    index_mask = np.uint64(2**32 - 1)
    minima = hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return (minima & index_mask).view(np.int64)


def _anchor_hashes(shape: _WindowLayout, pack: Pack) -> tuple[np.ndarray, np.ndarray]:
    hashes = _anchor_spans(shape, pack.texts)["hash"]
    return hashes, np.ones(len(hashes), bool)


def _build_sorted_runs(
    shape: _WindowLayout, router: BucketRouter, packs: Iterator[Pack]
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for pack in packs:
        slice_bytes = partial(cut_out, pack.texts.data.tobytes())
        spans = _anchor_spans(shape, pack.texts)
        for resolved_batch, unresolved, buckets in router.route(
            pack, spans, slice_bytes, partial(_corpus_order, pack)
        ):
            yield resolved_batch
            suffixes = pa.array(
                list(slice_bytes(unresolved["anchor"], unresolved["end"])),
                pa.large_binary(),
            )
            buffer.append(
                (buckets, suffixes, _build_suffix_payloads(shape, pack, unresolved))
            )
            if sum(len(chunk[0]) for chunk in buffer) >= _SUFFIXES_PER_SORT:
                yield _front_code_runs(buffer)
                buffer = []
    if buffer:
        yield _front_code_runs(buffer)


def _build_suffix_payloads(
    shape: _WindowLayout, pack: Pack, spans: np.ndarray
) -> np.ndarray:
    anchors = spans["anchor"]
    distances = np.arange(1, shape.reach + 1, dtype=np.int32)
    payloads = np.empty(len(spans), shape.payload)
    payloads["rank"], payloads["offset"] = _ranks_and_offsets(pack, anchors)
    payloads["pack"], payloads["anchor"] = pack.number, anchors
    payloads["n_before"] = anchors - spans["start"]
    preceding_bytes = pack.texts.data.take(anchors[:, None] - distances, mode="clip")
    payloads["before"] = preceding_bytes * (distances <= payloads["n_before"][:, None])
    return payloads


def _front_code_runs(
    buffer: list[tuple[np.ndarray, pa.Array, np.ndarray]],
) -> pa.RecordBatch:
    """Sort the buffered suffixes and encode one run per bucket."""
    buckets, suffixes, payloads = zip(*buffer, strict=True)
    table = pa.table(
        {"bucket": np.concatenate(buckets), "suffix": pa.concat_arrays(suffixes)}
    )
    table = table.append_column("row", pa.array(np.arange(len(table))))
    table = table.sort_by([("bucket", "ascending"), ("suffix", "ascending")])
    buckets, suffixes, order = (column.to_numpy() for column in table.columns)
    payloads, bounds = np.concatenate(payloads)[order], run_bounds(buckets)
    runs = [
        encode_run(suffixes[run], payloads[run])
        for run in map(slice, bounds[:-1], bounds[1:])
    ]
    return build_payload_batch(buckets[bounds[:-1]], runs)


def _find_duplicate_spans(shape: _WindowLayout, runs: list[bytes]) -> pa.Table:
    """For each suffix in a bucket, return the span of its windows that also occur earlier."""
    merged = merge_runs(runs, shape.payload)
    suffixes = merged.payloads
    order = _order(suffixes["rank"], suffixes["offset"])
    n_before = suffixes["n_before"].copy()
    # Row i is the key of a window of suffix i: its LCP interval id, then the preceding bytes.
    keys = np.hstack([np.empty((len(order), 4), np.uint8), suffixes["before"]])
    max_offset = np.full(len(order), -1)
    min_offset = np.full(len(order), shape.reach)
    for anchor_offset in range(shape.reach + 1):
        rows = np.flatnonzero(
            (n_before >= anchor_offset) & (merged.sizes >= shape.length - anchor_offset)
        )
        interval_ids = np.cumsum(
            merged.common < shape.length - anchor_offset, dtype=np.int32
        )
        window_keys = keys[rows, : 4 + anchor_offset]
        window_keys[:, :4] = interval_ids[rows, None].view(np.uint8)
        duplicates = rows[has_earlier_duplicate(factorize(window_keys), order[rows])]
        max_offset[duplicates], min_offset[duplicates] = anchor_offset, np.minimum(
            min_offset[duplicates], anchor_offset
        )
    # All windows of a suffix contain its anchor, so their union is one contiguous range.
    anchors = suffixes["anchor"]
    has_duplicate = max_offset >= 0
    spans = encode_spans(anchors - max_offset, anchors - min_offset + shape.length)
    return build_annotation_table(suffixes["pack"][has_duplicate], spans[has_duplicate])


def _ranks_and_offsets(
    pack: Pack, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    doc_indices = segment_ids_at(pack.texts.bounds, positions)
    return pack.ranks()[doc_indices], positions - pack.texts.bounds[doc_indices]


def _order(ranks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.unique(ranks, return_inverse=True)[1] * 2**32 + offsets


def _corpus_order(pack: Pack, positions: np.ndarray) -> np.ndarray:
    return _order(*_ranks_and_offsets(pack, positions))


def _remove_duplicate_spans(packs: Iterator[Pack]) -> Iterator[pa.RecordBatch]:
    for pack in packs:
        cover = Cover.of(pack.notes, pack.texts.bounds)
        deduplicated = cover.remainders(partial(cut_out, pack.texts.data.tobytes()))
        yield pa.record_batch(
            {
                "doc_id": pack.doc_ids,
                "n_bytes": np.diff(pack.texts.bounds),
                "spans": cover.spans(),
                "kept": pa.array(deduplicated, pa.binary()),
            }
        )
