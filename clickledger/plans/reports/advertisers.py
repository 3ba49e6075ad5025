"""Spend and performance reports for companies and their campaigns."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    desc,
    grouping,
    row_number,
    trunc,
    when,
)

from clickledger.functions.measures import (
    REPORT_NAMES,
    fact_totals,
    is_known_id,
    percentage,
    safe_divide,
)
from clickledger.operators.masters import with_job
from clickledger.schemas import FACTS_SCHEMA, JOBS_SCHEMA
from clickledger.session import scratch_folder
from clickledger.sources.dataset import Dataset
from clickledger.sources.locations import read_table
from clickledger.sources.versioned import VersionedTable

JOBS_PER_COMPANY = 3


def build_monthly_statements(facts: DataFrame, jobs: DataFrame) -> DataFrame:
    """Sum spend and results per company and month, deduplicating loads to avoid double billing."""
    measures = ("spend", "clicks", "applications", "qualified")
    monthly_job_totals = (
        facts.filter(col("dates").isNotNull())
        .distinct()
        .groupBy("company_id", "job_id", trunc("dates", "month").alias("month_start"))
        .agg(*fact_totals(*measures))
    )
    return (
        with_job(monthly_job_totals, jobs, job_company="company_id")
        .groupBy(
            coalesce("company_id", "job_company").alias("company_id"), "month_start"
        )
        .agg(
            count_distinct(when(is_known_id("job_id"), col("job_id"))).alias(
                "active_jobs"
            ),
            *(F.sum(name).alias(name) for name in measures),
        )
        .withColumn("cpa", safe_divide("spend", "applications"))
    )


def build_campaign_rollup(facts: DataFrame) -> DataFrame:
    """Roll up funnel measures by job, group, campaign and total; `grain` identifies the level."""
    levels = ("campaign_id", "group_id", "job_id")
    grain = (
        when(grouping("campaign_id") == 1, "total")
        .when(grouping("group_id") == 1, "campaign")
        .when(grouping("job_id") == 1, "group")
        .otherwise("job")
    )
    # Pre-aggregate by job, because a rollup replicates each input row once per level.
    return (
        facts.groupBy(*levels)
        .agg(*fact_totals(*REPORT_NAMES))
        .rollup(*levels)
        .agg(grain.alias("grain"), *(F.sum(name).alias(name) for name in REPORT_NAMES))
        .select(
            "grain",
            *levels,
            *REPORT_NAMES,
            percentage("applications", "clicks").alias("conversion_rate"),
            safe_divide("spend", "qualified").alias("cpql"),
        )
    )


def get_top_jobs(
    facts: DataFrame, jobs: DataFrame, count: int = JOBS_PER_COMPANY
) -> DataFrame:
    """Return each company's top `count` jobs by qualified leads, with their share of its spend."""
    job_companies = jobs.select(col("id").alias("job_id"), "company_id").dropna()
    job_totals = (
        facts.groupBy("job_id")
        .agg(*fact_totals("qualified", "applications", "spend"))
        .join(job_companies, "job_id")
    )
    rank_window = Window.partitionBy("company_id").orderBy(
        desc("qualified"), desc("applications"), "job_id"
    )
    ranked_jobs = job_totals.withColumn("place", row_number().over(rank_window))
    # Spark also applies this filter before the shuffle, so a large company does not cause skew.
    top_jobs = ranked_jobs.filter(col("place") <= count)
    company_totals = job_totals.groupBy("company_id").agg(
        F.sum("spend").alias("company_spend")
    )
    return top_jobs.join(company_totals, "company_id").select(
        "company_id",
        "place",
        "job_id",
        "qualified",
        "applications",
        "spend",
        safe_divide("spend", "company_spend").alias("spend_share"),
    )


def write_statements(
    spark: SparkSession, facts: str, jobs: str, statements: str
) -> VersionedTable:
    """Write the monthly statements, replacing the months that the fact table covers."""
    table = VersionedTable(spark, statements, day="month_start")
    statements_df = build_monthly_statements(
        read_table(spark, facts, FACTS_SCHEMA), read_table(spark, jobs, JOBS_SCHEMA)
    )
    table.replace_their_days(statements_df)
    return table


def company_monthly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's monthly statement of advertising spend and results."""
    input_paths = map(Dataset(spark, data_dir).location, ("fact_history", "job"))
    return write_statements(
        spark, *input_paths, scratch_folder(spark, "statements")
    ).read()


def campaign_funnel_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return funnel measures and spend with subtotals for drilling down from campaigns to jobs."""
    return build_campaign_rollup(Dataset(spark, data_dir).read("fact_history"))


def top_jobs_per_company(
    spark: SparkSession, data_dir: str, count: int = JOBS_PER_COMPANY
) -> DataFrame:
    """Return each company's top jobs by qualified leads."""
    dataset = Dataset(spark, data_dir)
    return get_top_jobs(dataset.read("fact_history"), dataset.read("job"), count)
