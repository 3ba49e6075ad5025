"""Job ad performance reports over time and across publishers.

Facts are pre-aggregated by job and day (or publisher), so even the busiest job contributes at
most one row per calendar day to a window.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    row_number,
    struct,
    trunc,
    unix_date,
    when,
)

from clickledger.functions.measures import (
    fact_totals,
    is_known_id,
    percentage,
    safe_divide,
)
from clickledger.functions.times import integer_divide
from clickledger.sources.dataset import Dataset

WEEK_DAYS = 7
MIN_STREAK_DAYS = 3


def compute_rolling_funnel(facts: DataFrame) -> DataFrame:
    """Compute funnel metrics over a rolling 7-calendar-day window for each job and active day."""
    rolling_window = (
        Window.partitionBy("job_id")
        .orderBy(unix_date("dates"))
        .rangeBetween(1 - WEEK_DAYS, 0)
    )
    return (
        _daily_job_totals(facts)
        .select(
            "job_id",
            "dates",
            F.sum("clicks").over(rolling_window).alias("clicks_7d"),
            F.sum("applications").over(rolling_window).alias("apps_7d"),
            F.sum("qualified").over(rolling_window).alias("qualified_7d"),
            F.sum("spend").over(rolling_window).alias("spend_7d"),
        )
        .withColumn("conversion_rate", percentage("apps_7d", "clicks_7d"))
        .withColumn("qualification_rate", percentage("qualified_7d", "apps_7d"))
    )


def find_zero_application_streaks(
    facts: DataFrame, min_days: int = MIN_STREAK_DAYS
) -> DataFrame:
    """Find streaks of at least `min_days` days on which a job had spend but no applications."""
    zero_apps_df = _daily_job_totals(facts).filter(
        (col("spend") > 0) & (col("applications") == 0)
    )
    job_window = Window.partitionBy("job_id").orderBy("dates")
    # Gaps and islands: the date minus the row number is constant across consecutive days.
    streak_id = unix_date("dates") - row_number().over(job_window)
    return (
        zero_apps_df.withColumn("spell", streak_id)
        .groupBy("job_id", "spell")
        .agg(
            F.min("dates").alias("first_day"),
            F.max("dates").alias("last_day"),
            count("*").cast("int").alias("dry_days"),
            F.sum("clicks").alias("clicks"),
            F.sum("spend").alias("spend"),
        )
        .filter(col("dry_days") >= min_days)
        .drop("spell")
    )


def build_age_cohorts(facts: DataFrame) -> DataFrame:
    """Aggregate job activity by cohort (first active week) and age in whole weeks."""
    sum_exprs = [
        F.sum(name).alias(name) for name in ("clicks", "applications", "spend")
    ]
    cohort_week = trunc("first_day", "week")
    age_weeks = integer_divide(datediff("dates", "first_day"), WEEK_DAYS).cast("int")
    cohorts_df = (
        _daily_job_totals(facts)
        .withColumn("first_day", F.min("dates").over(Window.partitionBy("job_id")))
        .groupBy(
            "job_id", cohort_week.alias("cohort_week"), age_weeks.alias("age_weeks")
        )
        .agg(*sum_exprs)
        .groupBy("cohort_week", "age_weeks")
        .agg(count("*").alias("active_jobs"), *sum_exprs)
    )
    # Every job in a cohort is active at age 0, so the maximum active count is the cohort size.
    cohort_size = F.max("active_jobs").over(Window.partitionBy("cohort_week"))
    return cohorts_df.select(
        "cohort_week",
        "age_weeks",
        cohort_size.alias("cohort_jobs"),
        "active_jobs",
        "clicks",
        "applications",
        "spend",
    )


def find_cheapest_publishers(facts: DataFrame) -> DataFrame:
    """Return each job's publisher with the lowest cost per application (CPA) and the job's CPA."""
    ad_totals_df = (
        facts.filter(is_known_id("job_id") & is_known_id("publisher_id"))
        .groupBy("job_id", "publisher_id")
        .agg(*fact_totals("spend", "applications"))
    )
    is_candidate = (col("spend") > 0) & (col("applications") > 0)
    ranking_struct = struct(
        safe_divide("spend", "applications").alias("cpa"),
        (-col("applications")).alias("most_applications_first"),
        "publisher_id",
        "spend",
        "applications",
    )
    job_summary_df = ad_totals_df.groupBy("job_id").agg(
        F.min(when(is_candidate, ranking_struct)).alias("best"),
        count_if(is_candidate).alias("candidates"),
        F.sum("spend").alias("job_spend"),
        F.sum("applications").alias("job_applications"),
    )
    return job_summary_df.filter(col("candidates") > 0).select(
        "job_id",
        "best.publisher_id",
        "best.spend",
        "best.applications",
        "best.cpa",
        "candidates",
        safe_divide("job_spend", "job_applications").alias("job_cpa"),
    )


def _daily_job_totals(facts: DataFrame) -> DataFrame:
    return (
        facts.filter(col("dates").isNotNull() & is_known_id("job_id"))
        .groupBy("job_id", "dates")
        .agg(*fact_totals("clicks", "applications", "qualified", "spend"))
    )


def job_funnel_rolling_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each job's rolling 7-day funnel, since single days have too few applications."""
    return compute_rolling_funnel(Dataset(spark, data_dir).read("fact_history"))


def jobs_spending_without_applications(
    spark: SparkSession, data_dir: str, min_days: int = MIN_STREAK_DAYS
) -> DataFrame:
    """Report streaks of consecutive days on which a job had spend but no applications."""
    return find_zero_application_streaks(
        Dataset(spark, data_dir).read("fact_history"), min_days
    )


def job_age_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how clicks and applications decline as job ads age."""
    return build_age_cohorts(Dataset(spark, data_dir).read("fact_history"))


def best_publisher_per_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the publisher with the lowest cost per application for each job."""
    return find_cheapest_publishers(Dataset(spark, data_dir).read("fact_history"))
