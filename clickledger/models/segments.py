"""Cluster jobs by observed metrics, as an alternative to the fixed bands of the planning rules."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    lit,
    log,
    stddev_pop,
)

from clickledger.functions.measures import fact_totals, is_known_id, safe_divide
from clickledger.session import materialized, scratch_folder
from clickledger.sources.dataset import Dataset
from clickledger.sources.versioned import VersionedTable

SEGMENTS = 5
# Rates are mostly noise for jobs with fewer clicks.
MIN_CLICKS = 10

_SEED = 1
_MAX_ITERATIONS = 100
# K-means has converged when no centroid moves by more than this many standard deviations.
_TOLERANCE = 0.005
_JOBS_PER_TASK = 250_000


def job_profiles(facts: DataFrame) -> DataFrame:
    """Return click volume, application rate and cost per click for jobs with enough clicks."""
    return (
        facts.filter(is_known_id("job_id"))
        .groupBy("job_id")
        .agg(*fact_totals("clicks", "applications", "spend"))
        .filter(col("clicks") >= MIN_CLICKS)
        .select(
            "job_id",
            "clicks",
            safe_divide("applications", "clicks").alias("application_rate"),
            safe_divide("spend", "clicks").alias("cpc"),
        )
    )


def fit_segments(profiles: DataFrame, model: str, num_segments: int = SEGMENTS) -> None:
    """Fit k-means on standardized `job_profiles`, and save the scaling parameters and centroids."""
    moments = [
        array(avg(feature), stddev_pop(feature)) for feature in _feature_columns()
    ]
    job_count, *scaling = profiles.agg(count("*"), *moments).first()
    centroids = []
    if job_count:
        # Seeded initialization samples by position, so the layout must depend only on the data.
        features = (
            profiles.repartition(math.ceil(job_count / _JOBS_PER_TASK), "job_id")
            .sortWithinPartitions("job_id")
            .select(
                array_to_vector(array(*_standardized_features(scaling))).alias(
                    "features"
                )
            )
        )
        kmeans = KMeans(
            k=num_segments, seed=_SEED, maxIter=_MAX_ITERATIONS, tol=_TOLERANCE
        )
        centroids = sorted(
            centroid.tolist() for centroid in kmeans.fit(features).clusterCenters()
        )
    VersionedTable(profiles.sparkSession, model).record(
        {"scaling": scaling, "centres": centroids}
    )


def with_segment(profiles: DataFrame, model: str) -> DataFrame:
    """Add the index of the nearest saved centroid. Segments are ordered by ascending volume."""
    metadata = VersionedTable(profiles.sparkSession, model).progress
    features = _standardized_features(metadata["scaling"])
    distances = array(
        *(
            sum(
                (feature - mean) ** 2
                for feature, mean in zip(features, centroid, strict=True)
            )
            for centroid in metadata["centres"]
        )
    ).cast("array<double>")
    nearest = array_position(distances, array_min(distances)) - 1
    return profiles.withColumn("segment", nearest.cast("int"))


def _feature_columns() -> list[Column]:
    return [log("clicks"), col("application_rate"), col("cpc")]


def _standardized_features(scaling: list[list[float]]) -> list[Column]:
    return [
        (feature - mean) / stddev if stddev else lit(0.0)
        for feature, (mean, stddev) in zip(_feature_columns(), scaling, strict=True)
    ]


def job_segments(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Cluster jobs in the fact history into five segments by volume, application rate and CPC."""
    profiles = materialized(
        job_profiles(Dataset(spark, data_dir).read("fact_history")), "jobs"
    )
    model = model or scratch_folder(spark, "model")
    fit_segments(profiles, model)
    return with_segment(profiles, model)
