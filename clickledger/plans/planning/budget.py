"""Reallocate each campaign's budget across publishers to maximize qualified leads."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    greatest,
    least,
    lit,
    nullifzero,
    zeroifnull,
)

from clickledger.functions.measures import fact_totals, is_known_id
from clickledger.operators.lookup import lookup_join
from clickledger.operators.masters import with_job, with_profile
from clickledger.operators.merge import sum_by_key
from clickledger.session import materialized
from clickledger.sources.dataset import Dataset

# Maximum relative spend change per campaign and publisher. Yields extrapolate poorly beyond it.
MAX_SHIFT = 0.5
# Prior strength: the lead count at which observed results and the group prior have equal weight.
PRIOR_LEADS = 10.0


def aggregate_placements(facts: DataFrame, jobs: DataFrame) -> DataFrame:
    """Sum spend and qualified leads per campaign and publisher, keeping only positive spend.

    Retried loads are deduplicated, and facts without a campaign fall back to their job's campaign.
    """
    job_totals = (
        facts.filter(is_known_id("publisher_id"))
        .distinct()
        .groupBy("campaign_id", "job_id", "publisher_id")
        .agg(*fact_totals("spend", "qualified"))
    )
    campaign_id = coalesce(nullifzero("campaign_id"), col("job_campaign"))
    return (
        with_job(job_totals, jobs, job_campaign="campaign_id")
        .groupBy(campaign_id.alias("campaign_id"), "publisher_id")
        .agg(
            F.sum("spend").alias("spend"),
            greatest(F.sum("qualified"), lit(0)).alias("qualified"),
        )
        .filter(col("campaign_id").isNotNull() & (col("spend") > 0))
    )


def with_lead_yield(placements: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add `lead_yield`, the expected number of qualified leads per unit of spend.

    Most placements have too few leads for a reliable estimate. Each publisher's yield is therefore
    shrunk toward its quality class's yield, and each placement's toward its publisher's yield,
    scaled by campaign performance.
    """
    spend = col("spend")
    qualified = col("qualified")
    quality_window = Window.partitionBy("quality")
    campaign_window = Window.partitionBy("campaign_id")
    class_yield = F.sum(qualified).over(quality_window) / F.sum(spend).over(
        quality_window
    )
    publisher_yields = with_profile(
        sum_by_key(placements.drop("campaign_id"), ["publisher_id"]),
        profiles,
        "quality",
    ).select("publisher_id", _shrunk_yield(class_yield).alias("publisher_yield"))
    expected_leads = F.sum(spend * col("publisher_yield")).over(campaign_window)
    campaign_factor = _shrunk_ratio(
        F.sum(qualified).over(campaign_window), expected_leads
    )
    return (
        lookup_join(placements, publisher_yields, "publisher_id")
        .withColumn(
            "lead_yield", _shrunk_yield(col("publisher_yield") * campaign_factor)
        )
        .drop("publisher_yield")
    )


def reallocate_spend(placements: DataFrame, max_shift: float = MAX_SHIFT) -> DataFrame:
    """Add the `planned_spend` that maximizes each campaign's leads for the same total `spend`.

    Each placement's spend is cut by the fraction `max_shift`. The freed budget is reallocated in
    descending `lead_yield` order, capped at `max_shift` above the original spend. This greedy
    allocation solves the linear program exactly.
    """
    if not 0 <= max_shift <= 1:
        raise ValueError("max_shift must be between 0 and 1")
    spend = col("spend")
    campaign_window = Window.partitionBy("campaign_id")
    higher_yield_window = campaign_window.orderBy(
        desc("lead_yield"), "publisher_id"
    ).rowsBetween(Window.unboundedPreceding, -1)
    freed_budget = max_shift * F.sum(spend).over(campaign_window)
    capacity = 2 * max_shift * spend
    remaining_budget = greatest(
        freed_budget - zeroifnull(F.sum(capacity).over(higher_yield_window)), lit(0.0)
    )
    return (
        placements.withColumn(
            "planned_spend", (1 - max_shift) * spend + least(remaining_budget, capacity)
        )
        .withColumn("spend_change", col("planned_spend") - spend)
        .withColumn("expected_qualified", spend * col("lead_yield"))
        .withColumn("planned_qualified", col("planned_spend") * col("lead_yield"))
    )


def budget_reallocation(
    spark: SparkSession, data_dir: str, max_shift: float = MAX_SHIFT
) -> DataFrame:
    """Return current and planned spend and expected qualified leads per campaign and publisher."""
    dataset = Dataset(spark, data_dir)
    placements = aggregate_placements(dataset.read("fact_history"), dataset.read("job"))
    placement_yields = with_lead_yield(
        materialized(placements, "results"), dataset.read("publisher_profile")
    )
    return reallocate_spend(placement_yields, max_shift)


def _shrunk_ratio(observed: Column, expected: Column) -> Column:
    return (observed + PRIOR_LEADS) / (expected + PRIOR_LEADS)


def _shrunk_yield(prior: Column) -> Column:
    return prior * _shrunk_ratio(col("qualified"), col("spend") * prior)
