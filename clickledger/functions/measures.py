"""Aggregates and ratios for funnel metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from clickledger.schemas import CLICK

# Maps report measure names to fact table columns.
REPORT_NAMES = {
    "spend": "spend_hour",
    "clicks": "clicks",
    "applications": "conversion",
    "qualified": "qualified_application",
    "disqualified": "disqualified_application",
}


def is_track(*tracks: str) -> Column:
    """Check whether `custom_track` is in `tracks`. Matching is case- and whitespace-sensitive."""
    return col("custom_track").isin(*tracks)


def track_count(track: str) -> Column:
    """Count the events with the given track."""
    return count_if(is_track(track))


def click_bid() -> Column:
    """Return the cost of an event: its bid for a click, otherwise null."""
    return when(is_track(CLICK), col("bid"))


def is_known_id(column: str) -> Column:
    """Check whether a fact row has a known ID. The stream writer stores missing IDs as 0."""
    return col(column) != 0


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no values."""
    return coalesce(F.sum(column), lit(0))


def fact_totals(*measure_names: str) -> list[Column]:
    """Sum fact measures, aliased to their report names such as "spend" or "applications"."""
    return [sum_or_zero(REPORT_NAMES[name]).alias(name) for name in measure_names]


def safe_divide(numerator: str, denominator: str) -> Column:
    """Divide two columns if the denominator is positive, otherwise return 0.

    A null numerator gives null when the denominator is positive.
    """
    return when(col(denominator) > 0, col(numerator) / col(denominator)).otherwise(0.0)


def percentage(numerator: str, denominator: str) -> Column:
    """Like `safe_divide`, but return a percentage."""
    return when(
        col(denominator) > 0, 100.0 * col(numerator) / col(denominator)
    ).otherwise(0.0)


def mean_bid(spend_col: str, bid_count_col: str) -> Column:
    """Return spend per bid, rounded half away from zero to two decimals; null without bids."""
    return when(col(bid_count_col) > 0, F.round(col(spend_col) / col(bid_count_col), 2))
