"""Reports on each ad's event timeline: last-click attribution and bid history."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from clickledger.functions.measures import is_track
from clickledger.functions.times import DAY
from clickledger.operators.skew import has_hot_key
from clickledger.operators.timeline import aggregate_as_of, value_periods
from clickledger.schemas import AD_KEY, CLICK, CONVERSION
from clickledger.sources.dataset import Dataset

LOOKBACK = DAY


def attribute_last_click(log: DataFrame, lookback: timedelta = LOOKBACK) -> DataFrame:
    """Return each application with the latest preceding click on its ad within `lookback`, if any."""
    is_attributable = col("created_at").isNotNull()
    for name in AD_KEY:
        is_attributable &= col(name).isNotNull()
    click_struct = struct(
        col("created_at").alias("clicked_at"),
        col("create_time").alias("click_key"),
        col("campaign_id").alias("click_campaign_id"),
        col("bid").alias("click_bid"),
    )
    application_cols = ("create_time", "created_at", *AD_KEY)
    events = log.filter(is_track(CLICK, CONVERSION) & is_attributable).select(
        *application_cols, "custom_track", "campaign_id", "bid"
    )
    is_hot_key = has_hot_key(events, AD_KEY)
    # Duplicates don't affect the max. Drop them early only for hot keys, which can overload a task.
    timeline = events.filter(~is_hot_key).unionByName(
        events.filter(is_hot_key).distinct()
    )
    click_timeline = timeline.withColumn("click", when(is_track(CLICK), click_struct))
    attributed_df = aggregate_as_of(
        click_timeline,
        AD_KEY,
        "created_at",
        {"click": F.max},
        is_track(CONVERSION),
        is_hot_key,
    )
    unattributable_df = log.filter(is_track(CONVERSION) & ~is_attributable).select(
        *application_cols
    )
    is_within_lookback = col("click.clicked_at") >= col("created_at") - lookback
    return (
        attributed_df.select(
            *application_cols, when(is_within_lookback, col("click")).alias("click")
        )
        .unionByName(unattributable_df, allowMissingColumns=True)
        .select(
            *application_cols,
            "click.click_key",
            "click.clicked_at",
            "click.click_campaign_id",
            "click.click_bid",
        )
        .distinct()
    )


def compute_bid_periods(log: DataFrame) -> DataFrame:
    """Return the periods during which each ad's click bid stayed constant."""
    clicks = (
        log.filter(is_track(CLICK))
        .select("create_time", "created_at", *AD_KEY, "bid")
        .dropna()
    )
    order_cols = ["created_at", "create_time"]
    return value_periods(
        clicks, AD_KEY, order_cols, "bid", has_hot_key(clicks, AD_KEY)
    ).select(
        *AD_KEY,
        "period_no",
        col("value").alias("bid"),
        col("previous_value").alias("previous_bid"),
        "valid_from",
        "valid_to",
        col("rows").alias("clicks"),
    )


def application_last_click(
    spark: SparkSession, data_dir: str, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Attribute each application in the log to the last click on the same job and publisher."""
    return attribute_last_click(Dataset(spark, data_dir).read("tracking"), lookback)


def bid_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ad's click bid history as validity periods."""
    return compute_bid_periods(Dataset(spark, data_dir).read("tracking"))
