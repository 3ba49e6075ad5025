"""Exact substring deduplication: remove passages that appear verbatim in an earlier document.

Each document is indexed by non-overlapping blocks of half a window. Every window contains a full
block, so probing the index at every word position finds any later duplicate of that window.

1. Shuffle the hash of every block-length sliding window to match it against the index.
2. Send each hit and each matched block, with its surrounding words, to the block's bucket.
3. Within each bucket, extend hits in both directions against all occurrences of the block at once
   rather than pairwise. A hit extends to the enclosing windows that occur in an earlier document.
4. Merge each document's extended hits into maximal duplicate spans.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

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
    to_binary_array,
    bounds_from_sizes,
    factorize,
    cut_out,
    hash_strings,
    has_earlier_duplicate,
    segment_ids_at,
    concat_ranges,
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
    decode_spans,
    write_packs,
)
from clickledger.llm.texts import SPACE, Words

_HIT_DTYPE = np.dtype(
    [
        ("rank", "<i8"),
        ("pack", "<i8"),
        ("anchor", "<i4"),
        ("start", "<i4"),
        ("end", "<i4"),
    ]
)
_COUNT_BYTES = 4
_WORDS_PER_BYTE = 1 / 6


def remove_repeated_words(
    docs: DataFrame, window: int = 13, sizes: PartitionSizes = PartitionSizes()
) -> DataFrame:
    """Remove every sequence of `window` consecutive words that also occurs in an earlier document.

    Words are split on ASCII whitespace and not normalised. Earlier means a smaller `doc_id`, so
    repetition within a document does not by itself cause removal. Windows are matched against the
    original input. The result is exact because words are compared rather than hashes.

    Returns `doc_id`, `n_words`, `spans` (the maximal removed word ranges) and `text` (the remaining
    words joined by single spaces). Null texts are treated as empty, and long texts are not
    truncated. Null IDs sort last, and duplicate rows get the same result. Other columns are
    ignored, and empty input returns no rows.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    packs = write_packs(docs, sizes.pack_bytes)
    hits, router = find_shared_anchors(
        packs, partial(_blocks_and_probes, window), _WORDS_PER_BYTE, window, sizes
    )
    contexts = map_packs(
        packs, partial(_extract_hit_contexts, router), PAYLOAD_SCHEMA, hits
    )
    spans = compare_in_buckets(contexts, router, partial(_extend_matches, window))
    schema = f"doc_id long, n_words long, spans {SPANS_SCHEMA}, text binary"
    result = map_packs(packs, partial(_remove_duplicate_spans, window), schema, spans)
    return result.withColumn("text", col("text").cast("string"))


def _block_length(window: int) -> int:
    """Return the largest block length for which every window contains a full block."""
    return (window + 1) // 2


def _probes(window: int, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchor span of each block-length sliding window and a mask of indexed blocks."""
    block_length = _block_length(window)
    counts = words.window_counts(block_length) * (words.window_counts(window) > 0)
    anchors = concat_ranges(words.bounds[:-1], counts)
    doc_starts = np.repeat(words.bounds[:-1], counts)
    encoded = words.strings().dictionary_encode()
    hashes = hash_strings(encoded.dictionary.to_numpy(zero_copy_only=False))[
        encoded.indices.to_numpy()
    ]
    spans = np.empty(len(anchors), ANCHOR_SPAN_DTYPE)
    spans["hash"], spans["anchor"] = (
        window_hashes(hashes, block_length)[anchors],
        anchors,
    )
    spans["start"] = np.maximum(anchors + block_length - window, doc_starts)
    spans["end"] = np.minimum(anchors + window, np.repeat(words.bounds[1:], counts))
    return spans, (anchors - doc_starts) % block_length == 0


def _blocks_and_probes(window: int, pack: Pack) -> tuple[np.ndarray, np.ndarray]:
    spans, is_block = _probes(window, pack.texts.words())
    return spans["hash"], is_block


def _extract_hit_contexts(
    router: BucketRouter, packs: Iterator[Pack]
) -> Iterator[pa.RecordBatch]:
    """Yield each pack's hit positions and surrounding words, grouped by bucket."""
    for pack in packs:
        words = pack.texts.words()
        slice_words = partial(_slice_words, words.data.tobytes(), words.offsets)
        get_ranks = partial(_document_ranks, pack, words)
        spans, _ = _probes(router.window, words)
        for resolved, pending, buckets in router.route(
            pack, spans, slice_words, get_ranks, send_ties=False
        ):
            yield resolved
            pending = pending[np.argsort(buckets, kind="stable")]
            buckets = np.sort(buckets)
            hits, bounds = np.empty(len(pending), _HIT_DTYPE), run_bounds(buckets)
            hits[["anchor", "start", "end"]] = pending[["anchor", "start", "end"]]
            hits["rank"], hits["pack"] = get_ranks(pending["anchor"]), pack.number
            payloads = [
                _encode_payload(
                    bucket_hits, slice_words(bucket_hits["start"], bucket_hits["end"])
                )
                for bucket_hits in np.split(hits, bounds[1:])[:-1]
            ]
            yield build_payload_batch(buckets[bounds[:-1]], payloads)


def _extend_matches(window: int, cargoes: list[bytes]) -> pa.Table:
    """Extend each hit in a bucket to the enclosing windows that occur in an earlier document."""
    hits, data = (
        np.concatenate(column)
        for column in zip(*map(_decode_payload, cargoes), strict=True)
    )
    words = to_binary_array(data, np.append(0, np.flatnonzero(data == SPACE) + 1))
    windows = _encode_windows(words, window)
    n_before = hits["anchor"] - hits["start"]
    n_after = hits["end"] - hits["anchor"]
    block_starts = bounds_from_sizes(n_before + n_after)[:-1] + n_before
    max_shift = np.full(len(hits), -1)
    min_shift = np.full(len(hits), window)
    for shift in range(window - _block_length(window) + 1):
        candidates = np.flatnonzero((n_before >= shift) & (n_after >= window - shift))
        duplicates = candidates[
            has_earlier_duplicate(
                factorize(windows[block_starts[candidates] - shift]),
                hits["rank"][candidates],
            )
        ]
        max_shift[duplicates], min_shift[duplicates] = shift, np.minimum(
            min_shift[duplicates], shift
        )
    spans = encode_spans(
        hits["anchor"] - max_shift, hits["anchor"] - min_shift + window
    )
    return build_annotation_table(hits["pack"][max_shift >= 0], spans[max_shift >= 0])


def _add_intra_document_repeats(window: int, pack: Pack, words: Words) -> np.ndarray:
    """Return a pack's span annotations plus repeats of matched windows within the same document.

    These repeats are left out of the shuffle so that a highly repetitive text cannot skew a bucket.
    """
    starts, ends = decode_spans(pack.notes)
    match_starts = np.append(starts, ends - window)
    ranks = pack.ranks()
    counts = words.window_counts(window) * np.isin(
        ranks, _document_ranks(pack, words, match_starts)
    )
    if not counts.any():
        return pack.notes
    positions = concat_ranges(words.bounds[:-1], counts)
    ranks = np.repeat(ranks, counts)
    window_ids = factorize(_encode_windows(words.strings(), window)[positions])
    group_ids = factorize(window_ids * len(positions) + factorize(ranks))
    repeated_starts = positions[
        np.isin(group_ids, group_ids[np.searchsorted(positions, match_starts)])
    ]
    return encode_spans(repeated_starts, repeated_starts + window)


def _encode_windows(words: pa.Array, window: int) -> np.ndarray:
    """Return a matrix whose row i holds the IDs of the `window` words starting at word i."""
    return np.lib.stride_tricks.sliding_window_view(
        factorize(words).astype(np.int32), window
    )


def _encode_payload(hits: np.ndarray, texts: Iterator[bytes]) -> bytes:
    header = len(hits).to_bytes(_COUNT_BYTES)
    return zstandard.compress(b"".join([header, hits.tobytes(), *texts]), 1)


def _decode_payload(cargo: bytes) -> tuple[np.ndarray, np.ndarray]:
    raw = zstandard.decompress(cargo)
    hits = np.frombuffer(
        raw, _HIT_DTYPE, int.from_bytes(raw[:_COUNT_BYTES]), _COUNT_BYTES
    )
    return hits, np.frombuffer(raw, np.uint8, offset=_COUNT_BYTES + hits.nbytes)


def _document_ranks(pack: Pack, words: Words, positions: np.ndarray) -> np.ndarray:
    return pack.ranks()[segment_ids_at(words.bounds, positions)]


def _slice_words(
    raw: bytes, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> Iterator[bytes]:
    return cut_out(raw, offsets[starts], offsets[ends])


def _remove_duplicate_spans(
    window: int, packs: Iterator[Pack]
) -> Iterator[pa.RecordBatch]:
    for pack in packs:
        words = pack.texts.words()
        coverage = Cover.of(
            _add_intra_document_repeats(window, pack, words), words.bounds
        )
        deduped_texts = coverage.remainders(
            partial(_slice_words, words.data.tobytes(), words.offsets)
        )
        yield pa.record_batch(
            {
                "doc_id": pack.doc_ids,
                "n_words": np.diff(words.bounds),
                "spans": coverage.spans(),
                "text": pa.array(
                    [text.removesuffix(b" ") for text in deduped_texts], pa.binary()
                ),
            }
        )
