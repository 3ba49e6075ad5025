"""Byte-level BPE tokenization that encodes each distinct word once and joins the ids back."""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode_outer,
    get,
    greatest,
    lit,
    make_valid_utf8,
    octet_length,
    sequence,
    size,
    struct,
    when,
)

from clickledger.llm.arrays import (
    GOLDEN_RATIO_64,
    bounds_from_sizes,
    from_binary_array,
    to_list_array,
    segment_ids_at,
    chunk_slices,
    concat_ranges,
    run_bounds,
)
from clickledger.llm.corpus import (
    IDENTITY_COLUMNS,
    with_document_identity,
    top_rows_condition,
    materialize,
)
from clickledger.llm.texts import (
    BATCH_BYTES,
    Texts,
    limit_arrow_batch_bytes,
    apply_text_udf,
    text_chunk_slices,
)
from clickledger.llm.vocabulary import Vocabulary, split_words
from clickledger.operators.lookup import fits_broadcast

# Per-word overhead: two Arrow offsets and a hash.
_EXTRA_BYTES_PER_WORD = 12
# Sending a row to Python costs far more than a join, so several token ids are batched per row.
_IDS_PER_ROW = 8
# Without codegen, Spark copies the whole array for each chunk, so arrays are split in two stages.
_IDS_PER_BLOCK = 1024


def encode(
    docs: DataFrame, vocabulary: Vocabulary, common_bytes: int = 16 * 1024**2
) -> DataFrame:
    """Tokenize each document and return its `doc_id` and token `ids`.

    The most frequent rows of `word_table`, up to `common_bytes`, are broadcast because they cover
    nearly all occurrences and would skew a shuffle. The remaining occurrences are shuffle-joined
    with the word table and merged back into their documents by position.

    Special tokens in the text are encoded, but none are added. Null or empty text produces no ids,
    long text is not truncated, and invalid UTF-8 is read as U+FFFD. Rows with a null id and
    duplicate rows are encoded normally. Other columns are ignored, and empty input returns no rows.
    """
    spark = docs.sparkSession
    specials = tuple(vocabulary.specials)
    words_df = materialize(word_table(docs, vocabulary), "word-table")
    row_bytes = octet_length("word") + octet_length("ids") + _EXTRA_BYTES_PER_WORD
    is_common = top_rows_condition(words_df, col("n"), row_bytes, common_bytes)
    common = spark.sparkContext.broadcast(
        _sort_by_hash(words_df.filter(is_common).select("word", "ids").toArrow())
    )
    keyed_docs = with_document_identity(docs).select(
        *IDENTITY_COLUMNS,
        col("doc.doc_id").cast("long").alias("doc_id"),
        make_valid_utf8("doc.text").alias("text"),
    )
    rare_words_df = (
        keyed_docs.mapInArrow(
            partial(_extract_rare_words, specials, common),
            "rank long, tag long, position int, word binary",
        )
        .join(words_df.filter(~is_common), "word")
        .groupBy(*IDENTITY_COLUMNS)
        .agg(collect_set(struct("position", "ids")).alias("rare"))
    )
    # Compress the text before the shuffle join; this is half the size Spark's own codec achieves.
    return (
        keyed_docs.withColumn(
            "text", apply_text_udf(col("text"), _compress_texts, "binary")
        )
        .join(materialize(rare_words_df, "rare-words"), IDENTITY_COLUMNS, "left")
        .mapInArrow(
            partial(_assemble_token_ids, specials, common, vocabulary.id_type),
            "doc_id long, ids array<int>",
        )
    )


def word_table(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each distinct `word` with its count `n` and token `ids` packed as `id_type`."""
    limit_arrow_batch_bytes(docs.sparkSession)
    return (
        docs.select(make_valid_utf8("text").alias("text"))
        .mapInArrow(
            partial(_count_words, tuple(vocabulary.specials)), "word binary, n long"
        )
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
        .withColumn(
            "ids", apply_text_udf(col("word"), vocabulary.encode_words, "binary")
        )
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace the `ids` column with the decoded `text`, including special tokens.

    Token ids are broadcast-joined with the vocabulary's pieces. There is no shuffle, so each row's
    pieces stay contiguous and ordered, and only the first needs to carry the other columns.

    Null and unknown ids are skipped, a null or empty array decodes to an empty string, and invalid
    UTF-8 becomes U+FFFD. An existing `text` column is overwritten.
    """
    spark = encoded_df.sparkSession
    limit_arrow_batch_bytes(spark)
    table = pa.table(
        {"id": list(vocabulary.pieces), "piece": list(vocabulary.pieces.values())}
    )
    pieces_df = materialize(spark.createDataFrame(table), "pieces")
    if not fits_broadcast(pieces_df):
        raise ValueError("the vocabulary is above the session's limit for broadcasts")
    passthrough_schema = encoded_df.drop("ids", "text").schema
    row = struct("*").withField("text", lit(False)).dropFields("ids")
    chunks_df = _runs(
        _runs(encoded_df.select(row.alias("row"), "ids"), _IDS_PER_BLOCK), _IDS_PER_ROW
    )
    for n in range(_IDS_PER_ROW):
        lookup_df = broadcast(pieces_df.toDF(f"id{n}", f"piece{n}"))
        chunks_df = chunks_df.join(lookup_df, get("ids", n) == col(f"id{n}"), "left")
    piece_columns = (coalesce(f"piece{n}", lit(b"")) for n in range(_IDS_PER_ROW))
    joined_df = chunks_df.select("row", concat(*piece_columns).alias("piece"))
    decoded_df = joined_df.mapInArrow(_concat_pieces, joined_df.schema)
    return decoded_df.select(
        *(col("row")[name].alias(name) for name in passthrough_schema.names),
        col("piece").cast("string").alias("text"),
    )


def _runs(df: DataFrame, chunk_size: int) -> DataFrame:
    """Split `ids` into one or more rows of at most `chunk_size` ids; only the first keeps `row`.

    Avoids higher-order functions because Spark would interpret the lambda for every id.
    """
    starts = sequence(lit(1), greatest(size("ids"), lit(1)), lit(chunk_size))
    return df.withColumn("start", explode_outer(starts)).select(
        when(col("start") == 1, col("row")).alias("row"),
        F.slice("ids", col("start"), chunk_size).alias("ids"),
    )


def _hashes(words: pa.Array) -> np.ndarray:
    """Compute a 32-bit hash of each word's first and last eight bytes."""
    data, bounds = from_binary_array(words)
    uint64_view = np.ndarray(len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=1)
    width = np.minimum(np.diff(bounds), 8)
    shift = (64 - 8 * width).view(np.uint64)
    prefix, suffix = (
        uint64_view[pos] << shift >> shift for pos in (bounds[:-1], bounds[1:] - width)
    )
    return ((prefix * GOLDEN_RATIO_64 + suffix) * GOLDEN_RATIO_64 >> 32).astype(
        np.uint32
    )


def _sort_by_hash(table: pa.Table) -> pa.RecordBatch:
    """Add a `hash` column to the word table and sort by it, so tasks need not rebuild an index."""
    words, ids = (table[name].combine_chunks() for name in ("word", "ids"))
    return pa.record_batch({"hash": _hashes(words), "word": words, "ids": ids}).sort_by(
        "hash"
    )


def _lookup_common_words(
    words: pa.Array, common: pa.RecordBatch
) -> tuple[pa.Array, np.ndarray]:
    """Return token ids per distinct word (null if not common) and each word's index into them.

    Hashes only select candidates for an exact comparison, so collisions are safe.
    """
    encoded = pc.dictionary_encode(words)
    hashes, query_hashes = common["hash"].to_numpy(), np.sort(
        _hashes(encoded.dictionary)
    )
    query_hashes = query_hashes[run_bounds(query_hashes)[:-1]]
    starts, ends = (
        np.searchsorted(hashes, query_hashes, side) for side in ("left", "right")
    )
    candidates = common.take(concat_ranges(starts, ends - starts))
    return candidates["ids"].take(
        pc.index_in(encoded.dictionary, candidates["word"])
    ), np.array(encoded.indices)


def _split_words_chunked(
    texts: pa.Array, specials: tuple
) -> tuple[pa.Array, np.ndarray]:
    """Run `split_words` in small chunks, since its memory use per character is high."""
    chunks = [
        split_words(Texts.of(texts[rows]), specials)
        for rows in text_chunk_slices(texts, 2**18)
    ]
    words = pa.concat_arrays([words.cast(pa.binary()) for words, _ in chunks])
    return words, bounds_from_sizes(
        np.concatenate([np.diff(bounds) for _, bounds in chunks])
    )


def _count_words(
    specials: tuple, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in text_chunk_slices(batch["text"], BATCH_BYTES):
            words, _ = _split_words_chunked(batch["text"][rows], specials)
            distinct_words, counts = pc.value_counts(words).flatten()
            yield pa.record_batch({"word": distinct_words, "n": counts})


def _extract_rare_words(
    specials: tuple, common: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in text_chunk_slices(batch["text"], BATCH_BYTES):
            words, bounds = _split_words_chunked(batch["text"][rows], specials)
            common_ids, indices = _lookup_common_words(words, common.value)
            rare_positions = np.flatnonzero(
                common_ids.is_null().to_numpy(zero_copy_only=False)[indices]
            )
            text_idx = segment_ids_at(bounds, rare_positions)
            yield (
                batch.select(IDENTITY_COLUMNS)[rows]
                .take(text_idx)
                .append_column(
                    "position", pa.array(rare_positions - bounds[text_idx], pa.int32())
                )
                .append_column("word", words.take(rare_positions))
            )


def _compress_texts(texts: Texts) -> pa.Array:
    return pa.array(map(zstandard.ZstdCompressor(1).compress, texts), pa.binary())


def _assemble_token_ids(
    specials: tuple,
    common: Broadcast,
    id_type: np.dtype,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Build each document's token ids from the broadcast common words and its joined rare words."""
    decompress = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        frames = list(Texts.of(batch["text"]))
        for rows in chunk_slices(
            list(map(zstandard.frame_content_size, frames)), BATCH_BYTES
        ):
            words, bounds = _split_words_chunked(
                pa.array(map(decompress, frames[rows]), pa.binary()), specials
            )
            common_ids, indices = _lookup_common_words(words, common.value)
            rare_words = batch["rare"][rows]
            positions, rare_ids = rare_words.flatten().flatten()
            doc_offsets = np.repeat(
                bounds[:-1], rare_words.value_lengths().fill_null(0).to_numpy()
            )
            indices[doc_offsets + positions.to_numpy()] = len(common_ids) + np.arange(
                len(rare_ids)
            )
            ids, id_bounds = from_binary_array(
                pa.concat_arrays([common_ids, rare_ids]).take(indices), id_type
            )
            ids = to_list_array(ids.astype(np.int32), id_bounds[bounds])
            yield pa.record_batch({"doc_id": batch["doc_id"][rows], "ids": ids})


def _concat_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate the pieces from each non-null `row` up to the next, across batch boundaries."""
    # This worker runs alongside the encoding worker, so release memory left by earlier tasks.
    pa.default_memory_pool().release_unused()
    pending_row, pending_parts = None, []
    for batch in batches:
        data, bounds = from_binary_array(batch["piece"])
        row_starts = np.flatnonzero(
            batch["row"].is_valid().to_numpy(zero_copy_only=False)
        )
        continuation, *texts = (
            data[a:b].tobytes()
            for a, b in pairwise([0, *bounds[row_starts], len(data)])
        )
        pending_parts.append(continuation)
        if texts:
            rows = batch["row"].take(row_starts)
            if pending_row is not None:
                rows = pa.concat_arrays([pending_row, rows])
                texts = [b"".join(pending_parts), *texts]
            yield _build_decoded_batch(rows[:-1], texts[:-1])
            pending_row, pending_parts = rows[-1:], texts[-1:]
    if pending_row is not None:
        yield _build_decoded_batch(pending_row, [b"".join(pending_parts)])


def _build_decoded_batch(rows: pa.Array, texts: list[bytes]) -> pa.RecordBatch:
    valid_texts = [text.decode(errors="replace") for text in texts]
    return pa.record_batch({"row": rows, "piece": pa.array(valid_texts, pa.binary())})
