"""Tests for panel SQL queries against the dashboard views."""

from datetime import date

import pytest

from clickledger.plans.dashboard import panel_sql
from tests.support import add_file, parse_ts, make_fact

PERIOD = (parse_ts("2025-02-17"), parse_ts("2025-03-03"), date(2025, 3, 3))


@pytest.fixture
def inputs(tmp_path) -> tuple[str, str]:
    facts = [make_fact("2025-02-25", conversion=1), make_fact("2025-01-06", clicks=40)]
    publishers = [{"id": 10, "publisher_name": "Alpha"}]
    return (
        add_file(tmp_path, "fact_history", facts),
        add_file(tmp_path, "master_publisher", publishers),
    )


def test_panel_sql_supports_custom_database_and_current_date(spark, inputs):
    sql = """SELECT SUM(e.clicks), 'shop.events CURDATE()' AS "shop.events"
        FROM `shop`.`events` e JOIN SHOP.master_publisher ON id = publisher_id
        WHERE dates >= CURDATE() - INTERVAL 7 DAY"""
    result_df = panel_sql.query_dashboard(
        spark, *inputs, sql, today=PERIOD[2], database="shop"
    )
    assert result_df.columns[1] == "shop.events"
    assert result_df.collect() == [(2, "shop.events CURDATE()")]


@pytest.mark.parametrize(
    ("sql", "expected"),
    [
        (
            'SELECT SUM(clicks) AS "Paid clicks" FROM events WHERE $__timeFilter(updated_at)',
            2,
        ),
        (
            "SELECT MAX(traffic_volume) FROM view_hourly_trend WHERE $__timeFilter(metric_time)",
            2,
        ),
        (
            "SELECT MIN(cpc) FROM view_marketing_roi WHERE dates < CURDATE() - INTERVAL 1 DAY",
            0.25,
        ),
        (
            "SELECT MAX(IF(total_apps > 0, conversion_rate, 0)) FROM view_job_funnel",
            50.0,
        ),
    ],
)
def test_panel_sql(spark, inputs, sql, expected):
    assert panel_sql.query_dashboard(spark, *inputs, sql, *PERIOD[:2]).collect() == [
        (expected,)
    ]


def test_panel_sql_without_time_range_includes_all_rows(spark, inputs):
    sql = "SELECT COUNT(*) FROM events WHERE $__timeFilter(updated_at)"
    assert panel_sql.query_dashboard(spark, *inputs, sql).collect() == [(2,)]
