"""Audit the append-only fact table for stalled loads, retried loads and overlapping writers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, nullifzero, when

from clickledger.functions.measures import sum_or_zero
from clickledger.functions.times import hour_start, micros_between
from clickledger.operators.merge import sum_by_key
from clickledger.operators.timeline import with_previous_time
from clickledger.schemas import BATCH_SOURCE, FACTS_SCHEMA, ID_COLUMNS, STREAM_SOURCE
from clickledger.sources.dataset import Dataset


def compute_load_metrics(facts: DataFrame) -> DataFrame:
    """Compute each load's row counts, totals, hour range and time since its writer's last load."""
    copies = col("copies")
    loads = (
        _count_copies(facts)
        .groupBy("sources", "updated_at")
        .agg(
            F.sum(copies).alias("fact_rows"),
            count("*").alias("distinct_rows"),
            sum_or_zero(when(col("dates").isNull(), copies)).alias("undated_rows"),
            _weighted_sum("clicks", copies).alias("clicks"),
            _weighted_sum("spend_hour", copies).alias("spend"),
            F.min(hour_start()).alias("first_hour"),
            F.max(hour_start()).alias("last_hour"),
        )
    )
    gap_seconds = micros_between(col("previous_time"), col("updated_at")) / 1e6
    return (
        with_previous_time(loads, ["sources"], "updated_at", times=facts)
        .withColumn("seconds_since_previous", gap_seconds)
        .drop("previous_time")
    )


def compute_double_counts(facts: DataFrame) -> DataFrame:
    """Compute each day's overcount from duplicate rows and the number of keys in both writers."""
    copies = col("copies")
    duplicates = nullifzero(col("copies") - 1)
    in_batch, in_stream = (
        bool_or(col("sources") == s) for s in (BATCH_SOURCE, STREAM_SOURCE)
    )
    # The stream writer stores a null id as 0, so normalize all keys that way before comparing.
    key_totals = (
        _count_copies(facts)
        .fillna(0, list(ID_COLUMNS))
        .groupBy("dates", "hours", *ID_COLUMNS)
        .agg(
            F.sum(copies).alias("fact_rows"),
            _weighted_sum("spend_hour", copies).alias("spend"),
            sum_or_zero(duplicates).alias("surplus_rows"),
            _weighted_sum("clicks", duplicates).alias("surplus_clicks"),
            _weighted_sum("spend_hour", duplicates).alias("surplus_spend"),
            (in_batch & in_stream).cast("long").alias("shared_keys"),
        )
    )
    return sum_by_key(key_totals.drop("hours", *ID_COLUMNS), ["dates"])


def _count_copies(facts: DataFrame) -> DataFrame:
    return facts.groupBy(FACTS_SCHEMA.names).agg(count("*").alias("copies"))


def _weighted_sum(measure: str, weight: Column) -> Column:
    return sum_or_zero(col(measure) * weight)


def load_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report metrics for each load in the fact history, to detect stalls and retries."""
    return compute_load_metrics(Dataset(spark, data_dir).read("fact_history"))


def facts_double_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report possible daily overcounts in the fact history from retries and overlapping writers."""
    return compute_double_counts(Dataset(spark, data_dir).read("fact_history"))
