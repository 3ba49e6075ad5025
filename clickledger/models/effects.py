"""Estimate separate job and publisher effects on the application rate.

An ad's applications are modelled as clicks x overall rate x job factor x publisher factor. Job and
publisher factors are fitted alternately, each shrunk towards 1 by a pseudocount of one application.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide

from clickledger.functions.measures import is_track, track_count
from clickledger.operators.lookup import fits_broadcast
from clickledger.schemas import AD_KEY, CLICK, CONVERSION
from clickledger.session import cached, materialized
from clickledger.sources.dataset import Dataset

SWEEPS = 10
PRIOR_APPLICATIONS = 1


def ad_counts(log: DataFrame) -> DataFrame:
    """Count deduplicated clicks and applications for every ad with at least one click."""
    return (
        log.filter(is_track(CLICK, CONVERSION))
        .select("create_time", "custom_track", *AD_KEY)
        .dropna()
        .distinct()
        .groupBy(*AD_KEY)
        .agg(
            track_count(CLICK).alias("clicks"),
            track_count(CONVERSION).alias("applications"),
        )
        .filter(col("clicks") > 0)
    )


def fit_effects(ads: DataFrame, sweeps: int = SWEEPS) -> DataFrame:
    """Fit job and publisher factors to `ad_counts` output in `sweeps` alternating iterations.

    Ads are partitioned by job once. Job factors stay co-partitioned with their ads, so each
    iteration shuffles only one partial sum per task and publisher.
    """
    if sweeps < 1:
        raise ValueError("at least one sweep is needed")
    with cached(ads.repartition("job_id")) as ads_by_job:
        rate = (
            ads_by_job.agg(try_divide(F.sum("applications"), F.sum("clicks"))).first()[
                0
            ]
            or 0.0
        )
        expected = rate * F.sum(col("clicks") * col("factor"))
        agg_exprs = [
            F.sum("clicks").alias("clicks"),
            F.sum("applications").alias("applications"),
            (
                (F.sum("applications") + PRIOR_APPLICATIONS)
                / (expected + PRIOR_APPLICATIONS)
            ).alias("factor"),
        ]

        def update_factors(
            group_key: str, fixed_factors: DataFrame, join_key: str, join_hint: str
        ) -> DataFrame:
            factors = fixed_factors.select(join_key, "factor").hint(join_hint)
            return ads_by_job.join(factors, join_key).groupBy(group_key).agg(*agg_exprs)

        publishers = ads_by_job.select(
            "publisher_id", lit(1.0).alias("factor")
        ).distinct()
        join_hint = "broadcast" if fits_broadcast(publishers) else "merge"
        for _ in range(sweeps):
            jobs = update_factors("job_id", publishers, "publisher_id", join_hint)
            publishers = materialized(
                update_factors("publisher_id", jobs, "job_id", "merge"), "factors"
            )
        return materialized(
            _with_entity_kind("job", jobs).union(
                _with_entity_kind("publisher", publishers)
            ),
            "fit",
        )


def _with_entity_kind(kind: str, factors: DataFrame) -> DataFrame:
    entities = factors.withColumnRenamed(f"{kind}_id", "entity_id")
    return entities.select(lit(kind).alias("kind"), "*")


def job_publisher_effects(
    spark: SparkSession, data_dir: str, sweeps: int = SWEEPS
) -> DataFrame:
    """Estimate each job's and publisher's effect on the application rate from the tracking log."""
    return fit_effects(ad_counts(Dataset(spark, data_dir).read("tracking")), sweeps)
