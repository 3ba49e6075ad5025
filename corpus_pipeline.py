"""Convert raw documents to token IDs: filter, deduplicate, decontaminate and encode.

Each stage takes a SparkSession, the previous stage's output and the dataset directory. All but the
last preserve the input schema and update `n_chars` to match the new text. Null IDs, languages and
sources pass through. The first stage drops null and empty texts, and the third drops duplicate
rows. Long texts are not truncated, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from clickledger.llm import bpe
from clickledger.llm.corpus import as_documents, read, materialize
from clickledger.llm.decontamination import find_contamination
from clickledger.llm.line_dedup import remove_repeated_lines
from clickledger.llm.quality import apply_quality_rules
from clickledger.llm.queries import load_standard_vocabulary, with_digests
from clickledger.llm.simhash import drop_near_duplicates
from clickledger.session import session_builder


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate lines and drop short, repetitive or boilerplate-heavy texts."""
    return apply_quality_rules(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate three-line windows, keeping the first, and drop documents this leaves blank."""
    deduped_df = remove_repeated_lines(docs)
    return as_documents(
        deduped_df.filter((size("removed_lines") == 0) | col("text").rlike(r"\S"))
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each cluster linked by a SimHash Hamming distance of at most 4."""
    return drop_near_duplicates(docs, shingle_words=4, radius=4)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the dataset's `benchmark` table."""
    flagged_df = find_contamination(docs, read(spark, sf_dir, "benchmark"))
    return as_documents(flagged_df.filter(~col("contaminated")))


def tokenization(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token `ids`, token count, and digests of the IDs and decoded text."""
    vocabulary = load_standard_vocabulary()
    encoded_df = bpe.encode(docs, vocabulary).withColumn("tokens", col("ids"))
    return with_digests(encoded_df, vocabulary).withColumnRenamed("tokens", "ids")


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("simhash_near_dedup", near_dedup),
    ("benchmark_decontamination", decontamination),
    ("bpe_encoding_and_decoding", tokenization),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result in shared scratch space."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline on the directory given on the command line and write Parquet output."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="a folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new Parquet folder for the token ids")
    args = parser.parse_args()
    spark = session_builder("corpus pipeline").getOrCreate()
    run(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
