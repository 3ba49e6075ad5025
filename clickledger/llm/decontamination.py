"""Detect benchmark contamination in a corpus using word-level approximate matching.

An item that allows k edits is split into k + 1 pieces. By the pigeonhole principle, every match
contains at least one piece exactly, so only the text around an exact hit is compared with the item.
For large benchmarks nearly all hits are common phrases, so they are prefiltered by word overlap.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    isnotnull,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    sort_array,
    xxhash64,
    zeroifnull,
)

from clickledger.llm.arrays import (
    bounds_from_sizes,
    to_list_array,
    segment_ids_at,
    segment_ids,
    chunk_slices,
    concat_ranges,
    run_bounds,
    to_struct_array,
    window_hashes,
)
from clickledger.llm.corpus import IDENTITY_COLUMNS, with_document_identity, materialize
from clickledger.llm.texts import Texts, apply_text_udf

_HIT_BATCH_SIZE = _WORDS_AT_ONCE = 65_536
# Size of each item's Bloom filter, in slots per word.
_SLOTS_PER_WORD = 16


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    error_percent: int = 20,
    min_words: int = 5,
    shard_bytes: int = 8 * 1024**2,
) -> DataFrame:
    """Flag documents that contain an item from `benchmark` (`item_id`, `text`).

    Texts are compared as lowercase words, ignoring punctuation. A passage matches an item if their
    word-level edit distance is at most `error_percent` of the item's word count. Items shorter than
    `min_words` words, including null items, are skipped because they would match by chance.
    The benchmark is broadcast in shards of about `shard_bytes`, with one corpus scan per shard.

    Returns `doc_id`, `contaminated`, `matches` (each `item_id` with its minimum `distance`) and the
    input row as `doc`. Null or empty text is never flagged, and long text is not truncated. Rows
    with a null id and duplicate rows are searched normally. An empty corpus returns no rows, and an
    empty benchmark flags no documents.
    """
    if not 0 <= error_percent < 100 or min_words < 1:
        raise ValueError("an item must keep at least one word that has to match")
    keyed_docs = with_document_identity(docs)
    match_type = f"struct<item_id: {dict(benchmark.dtypes)['item_id']}, distance: int>"
    match_dfs = []
    for shard in _shard_benchmark(benchmark, shard_bytes):
        broadcast_items = docs.sparkSession.sparkContext.broadcast(shard.toArrow())
        matcher = _BenchmarkMatcher(broadcast_items, error_percent, min_words)
        matches = apply_text_udf(
            make_valid_utf8("doc.text"), matcher, f"array<{match_type}>"
        )
        hits_df = keyed_docs.select(*IDENTITY_COLUMNS, matches.alias("matches"))
        match_dfs.append(
            materialize(
                hits_df.select(*IDENTITY_COLUMNS, explode("matches").alias("match")),
                "leaks",
            )
        )
        broadcast_items.destroy()
    matches_by_doc = reduce(DataFrame.union, match_dfs).groupBy(*IDENTITY_COLUMNS)
    matches_by_doc = matches_by_doc.agg(
        sort_array(collect_set("match")).alias("matches")
    )
    return keyed_docs.join(matches_by_doc, IDENTITY_COLUMNS, "left").select(
        "doc.doc_id",
        isnotnull("matches").alias("contaminated"),
        coalesce("matches", array()).alias("matches"),
        "doc",
    )


def min_edit_distance(pattern: Sequence[int], text: Sequence[int]) -> int:
    """Return the minimum edit distance between `pattern` and any substring of `text`.

    Uses the bit-vector algorithm of Myers (1999). `v_pos` and `v_neg` encode one column of the
    distance matrix as positive and negative vertical deltas, with one bit per pattern symbol.
    """
    symbol_masks: dict[int, int] = {}
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << position
    column_mask = (1 << len(pattern)) - 1
    high_bit = 1 << len(pattern) - 1
    v_pos, v_neg = column_mask, 0
    distance = min_distance = len(pattern)
    for symbol in text:
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = ((match_mask & v_pos) + v_pos ^ v_pos) | match_mask | v_neg
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        distance += bool(h_pos & high_bit) - bool(h_neg & high_bit)
        min_distance = min(min_distance, distance)
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos << 1)) & column_mask
        v_neg = h_pos << 1 & diag_zero & column_mask
    return min_distance


def _shard_benchmark(benchmark: DataFrame, max_bytes: int) -> Iterator[DataFrame]:
    """Split the benchmark into shards whose measured size is at most `max_bytes` plus one item."""
    items_df = benchmark.select(
        "item_id", make_valid_utf8("text").alias("text")
    ).distinct()
    item_bytes, n_shards = zeroifnull(octet_length("text")) + 8, 1
    while True:
        shard_id = pmod(xxhash64("item_id", "text"), lit(n_shards))
        sizes_df = items_df.groupBy(shard_id).agg(
            (F.sum(item_bytes) - F.max(item_bytes)).alias("bytes")
        )
        if sizes_df.filter(col("bytes") > max_bytes).isEmpty():
            return (items_df.filter(shard_id == i) for i in range(n_shards))
        n_shards *= 2


@dataclass(frozen=True)
class _Pieces:
    """Search index for one shard: its dictionary-encoded items and their pieces, in item order."""

    vocabulary: pa.Array
    words: np.ndarray
    bounds: np.ndarray
    budgets: np.ndarray
    item: np.ndarray
    offset: np.ndarray
    length: np.ndarray
    hashes: np.ndarray
    filters: np.ndarray

    @classmethod
    def of(cls, texts: Texts, error_percent: int, min_words: int) -> "_Pieces":
        terms = texts.terms()
        encoded = terms.strings().dictionary_encode()
        word_ids = encoded.indices.to_numpy()
        sizes = np.diff(terms.bounds)
        max_edits = sizes * error_percent // 100
        piece_counts = np.where(sizes >= min_words, max_edits + 1, 0)
        item_idx = np.repeat(np.arange(len(sizes)), piece_counts)
        piece_idx = concat_ranges(0, piece_counts)
        offset = piece_idx * sizes[item_idx] // piece_counts[item_idx]
        length = (piece_idx + 1) * sizes[item_idx] // piece_counts[item_idx] - offset
        hashes = np.empty(len(item_idx), np.uint64)
        for width in np.unique(length):
            starts = (terms.bounds[item_idx] + offset)[length == width]
            hashes[length == width] = _width_salted_hashes(word_ids, width)[starts]
        bloom_filters = np.zeros(_SLOTS_PER_WORD * len(word_ids), bool)
        bloom_filters[
            _bloom_slots(terms.bounds, segment_ids(terms.bounds), word_ids)
        ] = True
        return cls(
            encoded.dictionary,
            word_ids,
            terms.bounds,
            max_edits,
            item_idx,
            offset,
            length,
            hashes,
            bloom_filters,
        )

    def hits(self, word_ids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the pieces found in `word_ids` and their positions, in batches of whole items."""
        hashes = [np.empty(0, np.uint64)]
        positions = [np.empty(0, np.int64)]
        unknown_cumsum = bounds_from_sizes(word_ids < 0)
        for width in np.unique(self.length):
            starts = np.flatnonzero(unknown_cumsum[width:] == unknown_cumsum[:-width])
            ngram_hashes = _width_salted_hashes(word_ids, width)[starts]
            is_hit = np.isin(ngram_hashes, self.hashes[self.length == width])
            hashes.append(ngram_hashes[is_hit])
            positions.append(starts[is_hit])
        order = np.argsort(np.concatenate(hashes))
        hashes = np.concatenate(hashes)[order]
        positions = np.concatenate(positions)[order]
        hit_starts = np.searchsorted(hashes, self.hashes)
        counts = np.searchsorted(hashes, self.hashes, side="right") - hit_starts
        hit_pieces = np.flatnonzero(counts)
        item_bounds = run_bounds(self.item[hit_pieces])
        for chunk in chunk_slices(
            np.diff(bounds_from_sizes(counts[hit_pieces])[item_bounds]), _HIT_BATCH_SIZE
        ):
            batch = hit_pieces[item_bounds[chunk.start] : item_bounds[chunk.stop]]
            yield np.repeat(batch, counts[batch]), positions[
                concat_ranges(hit_starts[batch], counts[batch])
            ]

    def passages(
        self, hit_pieces: np.ndarray, positions: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        """Expand hits into candidate (item, start, end) passages, clipped to their texts.

        Overlapping passages for the same item are merged.
        """
        item_idx = self.item[hit_pieces]
        text_idx = segment_ids_at(bounds, positions)
        aligned_starts = positions - self.offset[hit_pieces]
        max_edits = self.budgets[item_idx]
        starts, ends = (
            np.sort(
                item_idx * 2**32
                + np.clip(boundary, bounds[text_idx], bounds[text_idx + 1])
            )
            for boundary in (
                aligned_starts - max_edits,
                aligned_starts + np.diff(self.bounds)[item_idx] + max_edits,
            )
        )
        is_break = np.concatenate([[True], starts[1:] >= ends[:-1], [True]])
        return np.stack(
            [*np.divmod(starts[is_break[:-1]], 2**32), ends[is_break[1:]] % 2**32],
            axis=1,
        )

    def plausible(
        self, passages: np.ndarray, word_ids: np.ndarray
    ) -> Iterator[list[int]]:
        """Yield passages that share enough words with their item, with no false negatives."""
        min_overlap = np.diff(self.bounds) - self.budgets
        for chunk in chunk_slices(passages[:, 2] - passages[:, 1], _WORDS_AT_ONCE):
            item_idx, starts, ends = passages[chunk].T
            passage_words = word_ids[concat_ranges(starts, ends - starts)]
            in_filter = self.filters[
                _bloom_slots(
                    self.bounds, np.repeat(item_idx, ends - starts), passage_words
                )
            ]
            overlap = np.diff(
                bounds_from_sizes(in_filter & (passage_words >= 0))[
                    bounds_from_sizes(ends - starts)
                ]
            )
            yield from passages[chunk][overlap >= min_overlap[item_idx]].tolist()


@dataclass
class _BenchmarkMatcher:
    """Matches texts against one benchmark shard, building the search index once per task."""

    items: Broadcast
    error_percent: int
    min_words: int
    pieces: _Pieces | None = None

    def __call__(self, texts: Texts) -> pa.Array:
        item_ids, item_texts = (
            column.combine_chunks() for column in self.items.value.columns
        )
        if self.pieces is None:
            self.pieces = _Pieces.of(
                Texts.of(item_texts), self.error_percent, self.min_words
            )
        min_distances: dict[tuple[int, int], int] = {}
        for text_idx, item_idx, distance in _verify_matches(self.pieces, texts):
            min_distances[text_idx, item_idx] = min(
                distance, min_distances.get((text_idx, item_idx), distance)
            )
        match_rows = np.array(
            [(*key, min_distances[key]) for key in sorted(min_distances)], np.int32
        ).reshape(-1, 3)
        matches = to_struct_array(
            item_id=item_ids.take(match_rows[:, 1]), distance=match_rows[:, 2]
        )
        return to_list_array(
            matches, np.searchsorted(match_rows[:, 0], np.arange(len(texts) + 1))
        )


def _verify_matches(pieces: _Pieces, texts: Texts) -> Iterator[tuple[int, int, int]]:
    """Yield (text index, item index, edit distance) for each candidate within the edit limit."""
    terms = texts.terms()
    word_ids = pc.index_in(terms.strings(), pieces.vocabulary).fill_null(-1).to_numpy()
    for hit_pieces, positions in pieces.hits(word_ids):
        passages = pieces.passages(hit_pieces, positions, terms.bounds)
        for item_idx, start, end in pieces.plausible(passages, word_ids):
            pattern = pieces.words[
                pieces.bounds[item_idx] : pieces.bounds[item_idx + 1]
            ]
            distance = min_edit_distance(pattern.tolist(), word_ids[start:end].tolist())
            if distance <= pieces.budgets[item_idx]:
                yield segment_ids_at(terms.bounds, start), item_idx, distance


def _bloom_slots(
    bounds: np.ndarray, item_idx: np.ndarray, word_ids: np.ndarray
) -> np.ndarray:
    """Return each word's slot in its item's Bloom filter. The filters are stored contiguously."""
    starts = _SLOTS_PER_WORD * bounds[item_idx]
    ends = _SLOTS_PER_WORD * bounds[item_idx + 1]
    return starts + word_ids % (ends - starts)


def _width_salted_hashes(word_ids: np.ndarray, width: int) -> np.ndarray:
    return window_hashes(word_ids, width) + np.uint64(width)
