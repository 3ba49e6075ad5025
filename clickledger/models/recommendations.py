"""Recommend new publishers for a job based on where similar jobs get their clicks.

Jobs are similar if they share the same top publisher by clicks, their *anchor*. Candidates are
ranked by popularity among jobs with the same anchor, falling back to global popularity.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    desc,
    explode,
    lit,
    max_by,
    row_number,
    sequence,
    struct,
    when,
)

from clickledger.functions.measures import is_track
from clickledger.functions.times import timestamp_literal
from clickledger.operators.lookup import lookup_join
from clickledger.schemas import AD_KEY, CLICK
from clickledger.session import materialized, scratch_folder
from clickledger.sources.dataset import Dataset
from clickledger.sources.versioned import VersionedTable

SUGGESTIONS = 3


def suggest_publishers(ads: DataFrame, count: int = SUGGESTIONS) -> DataFrame:
    """Return the top `count` unused publishers for each job in `ads` (job, publisher, clicks).

    A job that uses n publishers only needs the top n + `count` entries of a ranking, so the cost
    scales with the number of ads, not with jobs times publishers.
    """
    jobs = ads.groupBy("job_id").agg(
        max_by("publisher_id", struct("clicks", "publisher_id")).alias("anchor"),
        F.count("*").cast("int").alias("used"),
    )
    # Each job uses its anchor's ranking and the global ranking, which has a null anchor.
    job_anchors = jobs.withColumn("anchor", explode(array("anchor", lit(None))))
    usage = ads.join(job_anchors, "job_id").groupBy("anchor", "publisher_id").count()
    anchor_window = Window.partitionBy("anchor")
    share = col("count") / F.sum("count").over(anchor_window)
    rank = row_number().over(anchor_window.orderBy(desc("count"), "publisher_id"))
    rankings = usage.select(
        struct("anchor", rank.alias("rank")).alias("entry"),
        "publisher_id",
        when(col("anchor").isNull(), share - 1).otherwise(share).alias("score"),
    )
    candidate_keys = job_anchors.select(
        "*", explode(sequence(lit(1), col("used") + count)).alias("rank")
    ).select("job_id", struct("anchor", "rank").alias("entry"))
    score_window = Window.partitionBy("job_id").orderBy(desc("score"), "publisher_id")
    return (
        lookup_join(candidate_keys, materialized(rankings, "rankings"), "entry")
        .filter(col("publisher_id").isNotNull())
        .groupBy(*AD_KEY)
        .agg(F.max("score").alias("score"))
        .join(ads, list(AD_KEY), "left_anti")
        .select(
            "job_id",
            row_number().over(score_window).alias("place"),
            "publisher_id",
            "score",
        )
        .filter(col("place") <= count)
    )


def publisher_recommendations(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2025, 3, 17),
    suggestions: str | None = None,
) -> DataFrame:
    """Recommend three publishers per job from clicks before `cutoff`; flag those clicked later."""
    is_before_cutoff = col("created_at") < timestamp_literal(cutoff)
    counts = (
        Dataset(spark, data_dir)
        .read("tracking")
        .filter(is_track(CLICK))
        .select("create_time", "created_at", *AD_KEY)
        .dropna()
        .distinct()
        .groupBy(*AD_KEY)
        .agg(
            count_if(is_before_cutoff).alias("clicks"),
            bool_or(~is_before_cutoff).alias("clicked_later"),
        )
    )
    ads = materialized(counts, "ads")
    suggested = suggest_publishers(ads.filter(col("clicks") > 0).drop("clicked_later"))
    evaluated = suggested.join(ads, list(AD_KEY), "left").fillna(
        {"clicked_later": False}
    )
    table = VersionedTable(spark, suggestions or scratch_folder(spark, "suggestions"))
    table.replace(evaluated.select(*suggested.columns, "clicked_later"))
    return table.read()
