"""Planning rules that derive expected traffic from publisher profiles and job bands."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, when, xxhash64

from clickledger.schemas import CLICK, CONVERSION, QUALIFIED, UNQUALIFIED

# Default for publishers without a profile.
DEFAULT_PROFILE = {
    "profile_name": "Unknown",
    "bid_low": 5,
    "bid_high": 10,
    "quality": "MED",
    "traffic": "MED",
}
# Relative share of events by the profile's traffic level.
TRAFFIC_WEIGHTS = {"LOW": 2, "MED": 5, "HIGH": 10}

# A funnel step succeeds if a random integer in [0, 100] is at most its threshold.
ROLL_SIDES = 101
BASE_CONVERSION_THRESHOLD = 10
QUALITY_CONVERSION_BONUS = {"LOW": -5, "MED": 0, "HIGH": 30}
HOT_JOB_CONVERSION_BONUS = 40
DEAD_JOB_CONVERSION_THRESHOLD = 1
QUALIFY_THRESHOLDS = {"LOW": 20, "MED": 50, "HIGH": 70}
# Percentage of converting visits that are still logged as a plain click.
LOGGED_AS_CLICK_PERCENT = 80

# Fallbacks for when neither the event nor its job specifies a group or campaign.
DEFAULT_GROUP = 0
FALLBACK_CAMPAIGNS = (1, 10)


def deterministic_randint(
    key: Column, salt: str, low: Column | int, high: Column | int
) -> Column:
    """Return a uniform integer in [`low`, `high`], determined by `key` and `salt`.

    Different salts give independent draws. Values are hash-based, so they are stable across task
    retries and when other rows are added.
    """
    return lit(low) + pmod(xxhash64(lit(salt), key), lit(high).cast("long") - low + 1)


def traffic_weight(traffic_level: Column) -> Column:
    """Return a publisher's weight in the traffic plan."""
    return _value_for_level(traffic_level, TRAFFIC_WEIGHTS)


def job_band(job_id: Column) -> Column:
    """Assign a popularity band: 'HOT' if the ID is divisible by 3, 'DEAD' if by 2, else 'MED'."""
    return when(job_id % 3 == 0, "HOT").when(job_id % 2 == 0, "DEAD").otherwise("MED")


def conversion_threshold(quality: Column, band: Column) -> Column:
    """Return the highest random draw for which a visit converts to an application."""
    threshold = BASE_CONVERSION_THRESHOLD + _value_for_level(
        quality, QUALITY_CONVERSION_BONUS
    )
    return (
        when(band == "DEAD", DEAD_JOB_CONVERSION_THRESHOLD)
        .when(band == "HOT", threshold + HOT_JOB_CONVERSION_BONUS)
        .otherwise(threshold)
    )


def qualify_threshold(quality: Column) -> Column:
    """Return the highest random draw for which an applicant qualifies."""
    return _value_for_level(quality, QUALIFY_THRESHOLDS)


def track_shares(
    conversion_cutoff: Column, qualify_cutoff: Column
) -> dict[str, Column]:
    """Return each track's probability given the conversion and qualification thresholds."""
    apply_prob = (
        (100 - LOGGED_AS_CLICK_PERCENT) / 100 * (conversion_cutoff + 1) / ROLL_SIDES
    )
    qualify_prob = (qualify_cutoff + 1) / ROLL_SIDES
    return {
        CLICK: 1 - apply_prob,
        CONVERSION: apply_prob * qualify_prob / 2,
        QUALIFIED: apply_prob * qualify_prob / 2,
        UNQUALIFIED: apply_prob * (1 - qualify_prob),
    }


def _value_for_level(level: Column, values: Mapping[str, int]) -> Column:
    """Look up the value for a level, treating anything other than 'LOW' or 'HIGH' as 'MED'."""
    return (
        when(level == "LOW", values["LOW"])
        .when(level == "HIGH", values["HIGH"])
        .otherwise(values["MED"])
    )
