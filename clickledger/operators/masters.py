"""Enrichment from the job master, the publisher master and the publisher profiles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from clickledger.functions.rules import DEFAULT_PROFILE
from clickledger.operators.lookup import broadcast_if_small, lookup_join


def with_job(df: DataFrame, jobs: DataFrame, **columns: str) -> DataFrame:
    """Add columns from the job master, specified as `new_name="master_column"`."""
    job_columns = [col(column).alias(name) for name, column in columns.items()]
    return lookup_join(
        df, jobs.select(col("id").alias("job_id"), *job_columns), "job_id"
    )


def with_company(df: DataFrame, jobs: DataFrame) -> DataFrame:
    """Add `company_id` to aggregated rows. It is null for a null or unknown job.

    Aggregation has removed most skew, so a plain join is enough and evaluates `df` only once.
    """
    companies = jobs.select(col("id").alias("job_id"), "company_id")
    return df.join(broadcast_if_small(companies), "job_id", "left")


def with_publisher_name(df: DataFrame, publishers: DataFrame) -> DataFrame:
    """Add `publisher_name`, taking the minimum so duplicate master rows cause no join fan-out."""
    names = publishers.groupBy(col("id").alias("publisher_id")).agg(
        F.min("publisher_name").alias("publisher_name")
    )
    return lookup_join(df, names, "publisher_id")


def with_profile(df: DataFrame, profiles: DataFrame, *columns: str) -> DataFrame:
    """Add `columns` from each publisher's profile, falling back to the default profile."""
    joined = lookup_join(df, profiles.select("publisher_id", *columns), "publisher_id")
    return joined.fillna({column: DEFAULT_PROFILE[column] for column in columns})


def publisher_ids(publishers: DataFrame) -> DataFrame:
    """Return the distinct ids in the publisher master."""
    return publishers.select(col("id").alias("publisher_id")).distinct()
