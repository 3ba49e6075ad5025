"""Derive a traffic plan from publisher profiles and compare it with the event log."""

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    count,
    explode,
    inline,
    lit,
    pmod,
    row_number,
    struct,
    when,
)

from clickledger.functions import rules
from clickledger.functions.measures import (
    is_track,
    safe_divide,
    sum_or_zero,
    track_count,
)
from clickledger.operators.lookup import lookup_join
from clickledger.operators.masters import publisher_ids, with_profile
from clickledger.operators.merge import sum_by_key
from clickledger.schemas import CLICK, TRACKS
from clickledger.sources.dataset import Dataset

_SALT_BUCKETS = 64


def compute_publisher_weights(publishers: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return each listed publisher with its profile (or the default) and its traffic `weight`."""
    publisher_profiles = with_profile(
        publisher_ids(publishers), profiles, *rules.DEFAULT_PROFILE
    )
    return publisher_profiles.withColumn("weight", rules.traffic_weight(col("traffic")))


def compute_traffic_shares(log: DataFrame, publisher_weights: DataFrame) -> DataFrame:
    """Add planned and observed traffic shares to the output of `compute_publisher_weights`."""
    event_counts = log.groupBy("publisher_id").agg(count("*").alias("event_rows"))
    joined_df = publisher_weights.join(event_counts, "publisher_id", "left").fillna(
        0, ["event_rows"]
    )
    totals = struct(
        F.sum("weight").alias("weight"), F.sum("event_rows").alias("event_rows")
    )
    return joined_df.withColumn("all", joined_df.agg(totals).scalar()).select(
        *publisher_weights.columns,
        safe_divide("weight", "all.weight").alias("planned_share"),
        "event_rows",
        safe_divide("event_rows", "all.event_rows").alias("observed_share"),
    )


def with_assigned_publisher(
    events: DataFrame, publisher_weights: DataFrame
) -> DataFrame:
    """Add `assigned_publisher_id` using deterministic weighted sampling on the event key.

    Each publisher gets one numbered slot (`ticket`) per unit of weight, which turns sampling into
    an equi-join. Slots are numbered per hash bucket (`book`) to avoid a single-partition window.
    """
    slots = publisher_weights.select(
        explode(array_repeat("publisher_id", col("weight"))).alias(
            "assigned_publisher_id"
        ),
        pmod(F.hash("publisher_id"), lit(_SALT_BUCKETS)).alias("book"),
    )
    bucket_sizes = dict(slots.groupBy("book").count().collect())
    *offsets, slot_count = accumulate(
        (bucket_sizes.get(bucket, 0) for bucket in range(_SALT_BUCKETS)), initial=0
    )
    index_in_bucket = row_number().over(
        Window.partitionBy("book").orderBy("assigned_publisher_id")
    )
    slot_id = lit(offsets)[col("book")].cast("long") + index_in_bucket
    sampled_slot = rules.deterministic_randint(
        col("create_time"), "publisher", 1, max(slot_count, 1)
    )
    return lookup_join(
        events.withColumn("ticket", sampled_slot),
        slots.select(slot_id.alias("ticket"), "assigned_publisher_id"),
        "ticket",
    ).drop("ticket")


def compare_track_distribution(log: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return expected and observed event counts per track, publisher quality and job band."""
    counts = (
        log.filter(col("job_id").isNotNull() & is_track(*TRACKS))
        .groupBy("publisher_id", rules.job_band(col("job_id")).alias("job_band"))
        .agg(*(track_count(track).alias(track) for track in TRACKS))
    )
    group_cols = ["quality", "job_band"]
    thresholds = {
        "conversion_threshold": rules.conversion_threshold(
            col("quality"), col("job_band")
        ),
        "qualify_threshold": rules.qualify_threshold(col("quality")),
    }
    total_events = sum(map(col, TRACKS))
    track_structs = [
        struct(
            lit(track).alias("custom_track"),
            (total_events * share).alias("expected"),
            col(track).alias("observed"),
        )
        for track, share in rules.track_shares(*map(col, thresholds)).items()
    ]
    return (
        sum_by_key(
            with_profile(counts, profiles, "quality").drop("publisher_id"), group_cols
        )
        .withColumns(thresholds)
        .select(*group_cols, *thresholds, inline(array(*track_structs)))
        .select(*group_cols, "custom_track", *thresholds, "expected", "observed")
    )


def compare_bids_to_range(log: DataFrame, profiles: DataFrame) -> DataFrame:
    """Count null, below-, above- and in-range click bids per publisher, and sum the overspend."""
    bid_counts = log.filter(is_track(CLICK)).groupBy("publisher_id", "bid").count()
    bid, low, high, clicks = map(col, ("bid", "bid_low", "bid_high", "count"))
    is_above = (bid >= low) & (bid > high)
    return (
        with_profile(bid_counts, profiles, "bid_low", "bid_high")
        .groupBy("publisher_id", "bid_low", "bid_high")
        .agg(
            sum_or_zero(when(bid.isNull(), clicks)).alias("null_bids"),
            sum_or_zero(when(bid < low, clicks)).alias("below_range"),
            sum_or_zero(when(is_above, clicks)).alias("above_range"),
            sum_or_zero(when(bid.between(low, high), clicks)).alias("in_range"),
            sum_or_zero(when(is_above, (bid.cast("long") - high) * clicks)).alias(
                "overspend"
            ),
        )
    )


def publisher_traffic_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each publisher's resolved profile with its planned and observed traffic shares."""
    dataset = Dataset(spark, data_dir)
    publisher_weights = compute_publisher_weights(
        dataset.read("master_publisher"), dataset.read("publisher_profile")
    )
    return compute_traffic_shares(dataset.read("tracking"), publisher_weights)


def weighted_publisher_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically assign the log's events to publishers by traffic weight."""
    dataset = Dataset(spark, data_dir)
    publisher_weights = compute_publisher_weights(
        dataset.read("master_publisher"), dataset.read("publisher_profile")
    )
    events = dataset.read("tracking").select("create_time", "publisher_id").distinct()
    return with_assigned_publisher(events, publisher_weights)


def funnel_expected_vs_observed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the log's track distribution with the one predicted by the planning rules."""
    dataset = Dataset(spark, data_dir)
    return compare_track_distribution(
        dataset.read("tracking"), dataset.read("publisher_profile")
    )


def bid_range_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the log's click bids against each publisher's bid range."""
    dataset = Dataset(spark, data_dir)
    return compare_bids_to_range(
        dataset.read("tracking"), dataset.read("publisher_profile")
    )
