"""Aggregate events into hourly facts.

Tracks become columns by conditional aggregation. This takes one shuffle where `pivot` takes two,
and map-side partial aggregation reduces a hot job to one row per hour and ad.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, hour, lit, nullifzero, try_divide, when

from clickledger.functions.measures import (
    click_bid,
    is_track,
    mean_bid,
    sum_or_zero,
    track_count,
)
from clickledger.functions.times import day_of
from clickledger.operators.masters import with_company
from clickledger.schemas import FACT_KEY, ID_COLUMNS, TRACK_COUNTS, TRACKS


def event_hour() -> tuple[Column, Column]:
    """Return the `dates` and `hours` columns derived from the event time."""
    return day_of("created_at").alias("dates"), hour("created_at").alias("hours")


def event_measures() -> list[Column]:
    """Return additive aggregates for the fact measures, which are 0 when no events match."""
    counts = [track_count(track).alias(name) for track, name in TRACK_COUNTS.items()]
    return [sum_or_zero(click_bid()).cast("double").alias("spend_hour"), *counts]


def hourly_totals(
    events: DataFrame, *extra: Column, ids: Sequence[str] = ID_COLUMNS
) -> DataFrame:
    """Compute the fact measures and any `extra` aggregates, grouped by hour and `ids`."""
    return events.groupBy(*event_hour(), *ids).agg(*event_measures(), *extra)


def bid_count() -> Column:
    """Count clicks with a bid, so the mean bid can be recomputed from partial sums."""
    return count(click_bid()).alias("bid_count")


def batch_facts(events: DataFrame, jobs: DataFrame) -> DataFrame:
    """Build facts in the batch writer's format: with the company, and null for empty measures."""
    totals = hourly_totals(events.filter(col("created_at").isNotNull()), bid_count())
    facts = totals.select(
        *FACT_KEY,
        mean_bid("spend_hour", "bid_count").alias("bid_set"),
        when(col("bid_count") > 0, col("spend_hour")).alias("spend_hour"),
        *(nullifzero(name).alias(name) for name in TRACK_COUNTS.values()),
    )
    return with_company(facts, jobs)


def stream_facts(events: DataFrame) -> DataFrame:
    """Build facts in the stream writer's format: a null company, and 0 for other numeric nulls.

    Nulls are filled after grouping, so a null id and a real 0 produce two rows with the same key.
    """
    return (
        hourly_totals(events, bid_count())
        .withColumn("bid_set", mean_bid("spend_hour", "bid_count"))
        .drop("bid_count")
        .fillna(0, ["hours", *ID_COLUMNS, "bid_set"])
        .withColumn("company_id", lit(None).cast("long"))
    )


def track_measures(events: DataFrame) -> DataFrame:
    """Compute each track's count, bid sum and mean bid by hour and ids; null for absent tracks."""
    measures = []
    for track in TRACKS:
        bid = when(is_track(track), col("bid"))
        measures += [
            nullifzero(track_count(track)).alias(f"{track}_count"),
            F.sum(bid).alias(f"{track}_spend"),
            try_divide(F.sum(bid), count(bid)).alias(f"{track}_avg_bid"),
        ]
    dated_events = events.filter(col("created_at").isNotNull())
    return dated_events.groupBy(*event_hour(), *ID_COLUMNS).agg(*measures)
