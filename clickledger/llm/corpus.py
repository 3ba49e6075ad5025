"""Shared DataFrame helpers for corpus operators: join keys, staging, salting and text rewriting."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_prepend,
    array_repeat,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    flatten,
    floor,
    isnull,
    length,
    lit,
    log2,
    pmod,
    size,
    split,
    struct,
    when,
    xxhash64,
    zip_with,
)

from clickledger.session import SHUFFLE_PARTITIONS, materialized, setting

# Rank assigned to documents with a null id, so they sort last.
MAX_RANK = 2**63 - 1
# Join keys for attaching results to their source document. Both are non-null.
IDENTITY_COLUMNS = ["rank", "tag"]

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read `<table>.parquet` from a dataset directory."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{table}.parquet")


def with_document_identity(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Wrap each row in a `doc` struct and add the join keys `rank` (corpus order) and `tag`.

    The tag is a hash of the text and `extra_columns` that distinguishes rows with the same id.
    """
    return docs.select(
        coalesce(col("doc_id").cast("long"), lit(MAX_RANK)).alias("rank"),
        xxhash64("text", isnull("text"), *extra_columns).alias("tag"),
        struct("*").alias("doc"),
    )


def as_documents(result_df: DataFrame) -> DataFrame:
    """Unpack the input rows from an operator's result, applying its updated `text` if present."""
    doc = col("doc")
    if "text" in result_df.columns:
        doc = doc.withField("text", col("text"))
        if "n_chars" in result_df.schema["doc"].dataType.names:
            doc = doc.withField("n_chars", length("text").cast("long"))
    return result_df.select(doc.alias("doc")).select("doc.*")


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` in shared scratch storage and clean up its shuffle files."""
    with setting(df.sparkSession, _SHUFFLE_CLEANUP_SETTING, True):
        return materialized(df, label)


def top_rows_condition(
    df: DataFrame, metric: Column, row_size: Column, max_size: int
) -> Column:
    """Build a filter for the top rows by positive `metric` whose total size fits in `max_size`.

    This guarantees a bound on broadcast size while collecting at most a few hundred bucket totals.
    """
    buckets = (
        df.groupBy(floor(8 * log2(metric)))
        .agg(F.min(metric), F.sum(row_size))
        .collect()
    )
    buckets.sort(reverse=True)
    totals = accumulate(bucket[2] for bucket in buckets)
    thresholds = [
        bucket[1]
        for bucket, total in zip(buckets, totals, strict=True)
        if total <= max_size
    ]
    return metric >= min(thresholds) if thresholds else lit(False)


def with_salt(df: DataFrame, *columns: str) -> DataFrame:
    """Add a `salt` column, hashed from `columns`, to spread skewed keys across all partitions."""
    n_partitions = int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS))
    return df.withColumn("salt", pmod(F.hash(*columns), lit(4 * n_partitions)))


def aggregate_salted(
    df: DataFrame, keys: Sequence[str], **aggregations: Column
) -> DataFrame:
    """Aggregate salted rows by key and collect each key's distinct salt values into `salts`."""
    agg_columns = [expr.alias(name) for name, expr in aggregations.items()]
    return df.groupBy(*keys).agg(*agg_columns, collect_set("salt").alias("salts"))


def join_salted_aggregates(
    df: DataFrame, aggregates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join salted rows with their aggregates, replicated only for the salts in use."""
    replicated_df = aggregates_df.withColumn("salt", explode("salts")).drop("salts")
    return df.join(replicated_df, [*keys, "salt"]).drop("salt")


def remove_lines(text: Column, line_numbers: Column) -> Column:
    """Remove the given lines from `text`. `line_numbers` must be zero-based, sorted and unique."""
    mask_segments = zip_with(
        line_numbers,
        F.slice(array_prepend(line_numbers, -1), 1, size(line_numbers)),
        lambda current, previous: array_append(
            array_repeat(lit(False), current - previous - 1), True
        ),
    )
    retained_lines = zip_with(
        split(text, "\n"),
        flatten(mask_segments),
        lambda line, drop: when(drop, None).otherwise(line),
    )
    return when(text.isNotNull(), concat_ws("\n", retained_lines))
