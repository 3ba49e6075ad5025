"""Render and run the SQL queries for dashboard panels."""

import re
from collections.abc import Mapping
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from clickledger.functions.measures import sum_or_zero
from clickledger.plans.dashboard import views
from clickledger.schemas import FACTS_SCHEMA, PUBLISHERS_SCHEMA
from clickledger.session import setting
from clickledger.sources.dataset import Dataset
from clickledger.sources.locations import read_table

DATABASE = "ads"

# Maps each panel name to its SQL template and the column summed for its control total.
PANELS = {
    "total_clicks": (
        "SELECT zeroifnull(sum(clicks)) AS total FROM {database}.events"
        " WHERE $__timeFilter(updated_at)",
        "total",
    ),
    "total_applications": (
        "SELECT zeroifnull(sum(conversion)) AS total FROM {database}.events"
        " WHERE $__timeFilter(updated_at)",
        "total",
    ),
    "total_spend": (
        "SELECT zeroifnull(sum(spend_hour)) AS total FROM events WHERE $__timeFilter(updated_at)",
        "total",
    ),
    "hourly_trend_panel": (
        "SELECT * FROM view_hourly_trend WHERE $__timeFilter(updated_at) ORDER BY metric_time",
        "traffic_volume",
    ),
    "marketing_roi_panel": (
        "SELECT * FROM view_marketing_roi WHERE dates >= date_sub(current_date, 7) ORDER BY cpql",
        "total_spend",
    ),
    "job_funnel_top20": (
        "SELECT * FROM view_job_funnel WHERE dates >= date_sub(current_date, 7)"
        " ORDER BY total_clicks DESC, job_id NULLS LAST, dates LIMIT 20",
        "total_clicks",
    ),
}

_DOUBLE_QUOTED_NAMES = "spark.sql.ansi.doubleQuotedIdentifiers"
# Matches string literals, quoted identifiers and comments, which are excluded from substitution.
_QUOTED_OR_COMMENT_PATTERN = r"""'(?:\\.|[^'\\])*'|"[^"]*"|`[^`]*`|--[^\n]*|/\*.*?\*/"""


def render_panel_sql(
    sql: str, database: str, start: datetime, end: datetime, today: date | None
) -> str:
    """Substitute the time range and current date into panel SQL, and strip the database qualifier."""
    escaped_db = re.escape(database)
    token_pattern = (
        rf"""(?P<database>(?<![\w.])(?:{escaped_db}|`{escaped_db}`|"{escaped_db}")\s*\.\s*)"""
        r"""(?=[`"]?(?:events|master_publisher|view_\w+)\b)"""
        r"|\$__timeFilter\((?P<time>[^()]+)\)"
        r"|(?P<today>\bcurdate\(\s*\)|\bcurrent_date\b(?:\(\s*\))?)"
    )

    def replace_token(match: re.Match) -> str:
        if match["time"]:
            return f"({match['time']} BETWEEN TIMESTAMP_NTZ '{start}' AND TIMESTAMP_NTZ '{end}')"
        if match["today"] and today:
            return f"DATE '{today}'"
        return "" if match["database"] else match[0]

    return re.sub(
        f"{token_pattern}|{_QUOTED_OR_COMMENT_PATTERN}",
        replace_token,
        sql,
        flags=re.IGNORECASE | re.DOTALL,
    )


def run_panel_queries(
    spark: SparkSession,
    facts: str,
    publishers: str,
    panels: Mapping[str, str],
    database: str = DATABASE,
    start: datetime = datetime.min,
    end: datetime = datetime.max,
    today: date | None = None,
) -> dict[str, DataFrame]:
    """Return the full result of each panel's query, keyed by panel name. See `query_dashboard`."""
    views.register_views(
        read_table(spark, facts, FACTS_SCHEMA),
        read_table(spark, publishers, PUBLISHERS_SCHEMA),
    )
    with setting(spark, _DOUBLE_QUOTED_NAMES, True):
        return {
            name: spark.sql(render_panel_sql(sql, database, start, end, today))
            for name, sql in panels.items()
        }


def query_dashboard(
    spark: SparkSession,
    facts: str,
    publishers: str,
    sql: str,
    start: datetime = datetime.min,
    end: datetime = datetime.max,
    today: date | None = None,
    database: str = DATABASE,
) -> DataFrame:
    """Run a panel's SQL against `events`, `master_publisher` and the three dashboard views.

    Names may be unqualified or qualified with `database`. The `$__timeFilter(column)` macro filters
    to timestamps between `start` and `end` inclusive, and `today` overrides the current date.
    """
    return run_panel_queries(
        spark, facts, publishers, {"": sql}, database, start, end, today
    )[""]


def dashboard_panel_sql(
    spark: SparkSession,
    data_dir: str,
    start: datetime = views.RANGE_START,
    end: datetime = views.RANGE_END,
    today: date = views.AS_OF,
    database: str = DATABASE,
) -> DataFrame:
    """Run each panel's query and return its row count and control total."""
    locations = map(
        Dataset(spark, data_dir).location, ("fact_history", "master_publisher")
    )
    queries = {name: sql.format(database=database) for name, (sql, _) in PANELS.items()}
    results = run_panel_queries(spark, *locations, queries, database, start, end, today)
    control_totals = (
        results[name].agg(
            lit(name).alias("panel"),
            count("*").alias("row_count"),
            sum_or_zero(column).cast("double").alias("control_total"),
        )
        for name, (_, column) in PANELS.items()
    )
    return reduce(DataFrame.union, control_totals)
