"""Predict binary funnel outcomes: whether a visit converts and whether an applicant qualifies.

An ad's log-odds are an intercept plus one effect per level, from coarse to fine. Each level is
fitted to the residuals of the coarser levels and shrunk towards zero, so a new or low-volume job
falls back on the coarser estimates. Training uses counts aggregated per ad and stores the effects
as tables, so the model scales with the number of jobs without having to fit on one machine.
"""

import logging
import math
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    exp,
    greatest,
    least,
    lit,
    log1p,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from clickledger.functions.measures import is_track, sum_or_zero
from clickledger.functions.rules import job_band
from clickledger.functions.times import timestamp_literal
from clickledger.operators.lookup import lookup_join
from clickledger.operators.masters import with_company, with_profile
from clickledger.schemas import AD_KEY, CLICK, CONVERSION, QUALIFIED, UNQUALIFIED
from clickledger.session import materialized, scratch_folder
from clickledger.sources.dataset import Dataset
from clickledger.sources.versioned import VersionedTable

logger = logging.getLogger(__name__)

CUTOFF = datetime(2025, 3, 24)
# The levels in fitting order, each with the prior pseudo-count that shrinks its effects.
LEVEL_PRIORS = {
    "quality": 1,
    "job_band": 10,
    "publisher_id": 20,
    "company_id": 60,
    "job_id": 6,
}
# Keeps probabilities strictly between 0 and 1 in floating point.
_MAX_LOG_ODDS = 30.0


def with_levels(ads: DataFrame, jobs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add the model's level columns to rows that have `job_id` and `publisher_id`."""
    band = when(col("job_id").isNotNull(), job_band(col("job_id")))
    return with_profile(with_company(ads, jobs), profiles, "quality").withColumn(
        "job_band", band
    )


def fit_odds(ads: DataFrame, model: str) -> None:
    """Fit and save the model from rows with the level columns and `yes` and `no` counts."""
    spark = ads.sparkSession
    positives, negatives = ads.agg(sum_or_zero("yes"), sum_or_zero("no")).first()
    intercept = math.log((positives + 1) / (negatives + 1))
    fitted = ads.withColumn("log_odds", lit(intercept))
    versions = {}
    for level, prior in LEVEL_PRIORS.items():
        trials = col("yes") + col("no")
        prob = _probability()
        effect = F.log((F.sum("yes") + prior) / (F.sum(trials * prob) + prior)) - F.log(
            (F.sum("no") + prior) / (F.sum(trials * (1 - prob)) + prior)
        )
        effects = VersionedTable(spark, f"{model}/{level}")
        effects.replace(
            fitted.dropna(subset=level).groupBy(level).agg(effect.alias("effect"))
        )
        fitted, versions[level] = (
            _with_effect(fitted, effects.read(), level),
            effects.version,
        )
    # Until this final commit, scoring keeps using the previous fit for every level.
    VersionedTable(spark, model).record(
        {"base_log_odds": intercept, "levels": versions}
    )


def with_probability(df: DataFrame, model: str) -> DataFrame:
    """Score rows by their level columns with a saved model; null and unseen ids have no effect."""
    spark = df.sparkSession
    metadata = VersionedTable(spark, model).progress
    scored = df.withColumn("log_odds", lit(metadata["base_log_odds"]))
    for level, version in metadata["levels"].items():
        effects = VersionedTable(spark, f"{model}/{level}", version=version)
        scored = _with_effect(scored, effects.read(), level)
    return scored.select(*df.columns, _probability().alias("probability"))


def log_losses(scored: DataFrame) -> dict[str, float | None]:
    """Return the mean holdout log loss of the model and of the training base rate."""
    holdout_pos = col("later_yes")
    holdout_neg = col("later_no")

    def log_loss(positives: Column, negatives: Column, prob: Column) -> Column:
        return -positives * F.log(prob) - negatives * log1p(-prob)

    base_rate = try_divide(F.sum("yes"), F.sum("yes") + F.sum("no"))
    losses = {
        "model": F.sum(log_loss(holdout_pos, holdout_neg, col("probability"))),
        "baseline": log_loss(F.sum(holdout_pos), F.sum(holdout_neg), base_rate),
    }
    means = [
        try_divide(v, F.sum(holdout_pos + holdout_neg)).alias(k)
        for k, v in losses.items()
    ]
    return scored.agg(*means).first().asDict()


def backtest(
    log: DataFrame,
    jobs: DataFrame,
    profiles: DataFrame,
    tracks: tuple[str, str],
    cutoff: datetime,
    model: str,
) -> DataFrame:
    """Fit a model on the (positive, negative) `tracks` before `cutoff`, and score all ads.

    Returns one row per ad with events of these tracks, or with any event at or after the cutoff.
    """
    is_holdout = col("created_at") >= timestamp_literal(cutoff)
    is_outcome = is_track(*tracks)
    # Only outcomes need the event key for deduplication; other events just mark an ad as live.
    events = log.filter(
        col("created_at").isNotNull() & (is_outcome | is_holdout)
    ).select(
        *AD_KEY,
        is_holdout.alias("is_later"),
        *(
            when(is_outcome, col(name)).alias(name)
            for name in ("create_time", "custom_track")
        ),
    )
    holdout_flag = col("is_later")
    by_ad = events.distinct().groupBy(*AD_KEY)
    counts = by_ad.agg(
        count_if(~holdout_flag & is_track(tracks[0])).alias("yes"),
        count_if(~holdout_flag & is_track(tracks[1])).alias("no"),
        count_if(holdout_flag & is_track(tracks[0])).alias("later_yes"),
        count_if(holdout_flag & is_track(tracks[1])).alias("later_no"),
        bool_or(holdout_flag).alias("is_live"),
    )
    ads = materialized(with_levels(counts, jobs, profiles), "ads")
    fit_odds(ads.filter(col("yes") + col("no") > 0), model)
    scored = materialized(with_probability(ads, model), "scores")
    logger.info("held-out log loss of %s against %s: %s", *tracks, log_losses(scored))
    return scored


def _probability() -> Column:
    log_odds = least(greatest("log_odds", lit(-_MAX_LOG_ODDS)), lit(_MAX_LOG_ODDS))
    return 1 / (1 + exp(-log_odds))


def _with_effect(df: DataFrame, effects: DataFrame, level: str) -> DataFrame:
    log_odds = col("log_odds") + zeroifnull("effect")
    return (
        lookup_join(df, effects, level).withColumn("log_odds", log_odds).drop("effect")
    )


def application_rate_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = CUTOFF,
    model: str | None = None,
) -> DataFrame:
    """Return each click and application from `cutoff` on, with its application probability."""
    dataset = Dataset(spark, data_dir)
    model = model or scratch_folder(spark, "model")
    log = dataset.read("tracking")
    tracks = (CONVERSION, CLICK)
    ads = backtest(
        log,
        dataset.read("job"),
        dataset.read("publisher_profile"),
        tracks,
        cutoff,
        model,
    )
    # Use a struct as the join key so that null ids match too.
    ad_key = struct(*AD_KEY).alias("ad")
    events = (
        log.filter(is_track(*tracks) & (col("created_at") >= timestamp_literal(cutoff)))
        .select("create_time", is_track(CONVERSION).cast("int").alias("label"), ad_key)
        .distinct()
    )
    return lookup_join(
        events, ads.filter("is_live").select(ad_key, "probability"), "ad"
    ).drop("ad")


def qualification_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = CUTOFF,
    model: str | None = None,
) -> DataFrame:
    """Return outcome counts and the predicted qualification rate per ad live from `cutoff` on."""
    dataset = Dataset(spark, data_dir)
    model = model or scratch_folder(spark, "model")
    log = dataset.read("tracking").dropna(subset=list(AD_KEY))
    tracks = (QUALIFIED, UNQUALIFIED)
    ads = backtest(
        log,
        dataset.read("job"),
        dataset.read("publisher_profile"),
        tracks,
        cutoff,
        model,
    )
    outcome_counts = col("later_yes").alias(QUALIFIED), col("later_no").alias(
        UNQUALIFIED
    )
    return ads.filter("is_live").select(*AD_KEY, *outcome_counts, "probability")
