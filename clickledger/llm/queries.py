"""Queries that run each corpus operator on the full `documents` table of a dataset directory.

Each query returns one row per document, with digests in place of texts, for comparing runs.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    substring,
    to_json,
)

from clickledger.llm import bpe
from clickledger.llm.corpus import IDENTITY_COLUMNS, read
from clickledger.llm.decontamination import find_contamination
from clickledger.llm.language import fit_language_classifier, identify_languages
from clickledger.llm.line_dedup import remove_repeated_lines
from clickledger.llm.quality import evaluate_quality
from clickledger.llm.sharding import assign_shards
from clickledger.llm.simhash import near_duplicates
from clickledger.llm.substring_dedup import remove_repeated_words
from clickledger.llm.suffix_dedup import remove_repeated_bytes
from clickledger.llm.toxicity import fit_toxicity, score_toxicity
from clickledger.llm.training import in_fold
from clickledger.llm.vocabulary import Vocabulary

VOCABULARY_FILE = "byte_bpe_50k.json"
TOXICITY_THRESHOLD = 0.3
SHARDS = 24
# Storage overhead per record, in addition to its text.
RECORD_HEADER_BYTES = 8


def load_standard_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the byte-level BPE vocabulary from `tokenizer_dir`, defaulting to `$TOKENIZER_DIR`."""
    vocabulary_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return Vocabulary.load(os.path.join(vocabulary_dir, VOCABULARY_FILE))


def with_digests(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace `ids` with the token count and SHA-256 digests of the IDs and the decoded text."""
    # JSON without its brackets gives comma-separated IDs and avoids creating a string per ID.
    encoded = encoded.withColumns(
        {
            "n_tokens": size("ids").cast("long"),
            "ids_sha256": to_json("ids").cast("binary"),
        }
    )
    ids_csv = substring("ids_sha256", 2, length("ids_sha256") - 2)
    decoded = bpe.decode(
        encoded.withColumn("ids_sha256", sha2(ids_csv, 256)), vocabulary
    )
    return decoded.withColumn("decoded_sha256", sha2("text", 256)).drop("text")


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with previously seen three-line windows removed."""
    return remove_repeated_lines(read(spark, data_dir, "documents")).select(
        "doc_id",
        col("n_lines").cast("long"),
        size("removed_lines").cast("long").alias("n_removed"),
        "text",
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing previously seen 100-byte substrings."""
    return remove_repeated_bytes(read(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token IDs and decoded text."""
    vocabulary = load_standard_vocabulary(tokenizer_dir)
    return with_digests(
        bpe.encode(read(spark, data_dir, "documents"), vocabulary), vocabulary
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag and the `benchmark` items it matches."""
    docs, benchmark = (
        read(spark, data_dir, table) for table in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "contaminated",
        size("matches").alias("n_items"),
        col("matches.item_id").alias("item_ids"),
        array_min("matches.distance").alias("least_distance"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, boilerplate counts and `kept` flag."""
    results = evaluate_quality(read(spark, data_dir, "documents"))
    n_removed_lines = size("removed_lines").cast("long")
    return results.withColumn("n_removed_lines", n_removed_lines).drop(
        "removed_lines", *IDENTITY_COLUMNS
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest `doc_id` in its near-duplicate cluster."""
    return near_duplicates(read(spark, data_dir, "documents")).select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out the labels of one of four folds from training."""
    docs = read(spark, data_dir, "documents")
    held_out = in_fold(col("doc_id"), 2, folds=4)
    model = fit_toxicity(docs, read(spark, data_dir, "labels").filter(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def mixed_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 24 shards of equal row count, stratified by source."""
    text = coalesce("text", lit("")).cast("binary")
    docs = read(spark, data_dir, "documents").select(
        "doc_id",
        "source",
        (length(text).cast("long") + RECORD_HEADER_BYTES).alias("size"),
        crc32(text).alias("text_crc32"),
    )
    return assign_shards(docs, SHARDS).select(
        "doc_id",
        "doc.size",
        "doc.text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one of three folds from training."""
    docs = read(spark, data_dir, "documents")
    held_out = in_fold(col("doc_id"), 1, folds=3)
    return identify_languages(
        docs, fit_language_classifier(docs.filter(~held_out))
    ).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing 13-word windows seen in earlier documents."""
    n_removed = aggregate(
        "spans", lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return remove_repeated_words(read(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        n_removed.alias("n_removed"),
        sha2("text", 256).alias("kept_sha256"),
    )
