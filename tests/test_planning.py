"""Test deterministic weighted sampling and constrained budget optimization."""

import math
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest

from clickledger.plans.audits.master_data import fill_master_defaults
from clickledger.plans.planning import budget, traffic
from clickledger.schemas import DOUBLE, LONG, make_schema
from clickledger.session import create_local_df
from tests import odd_rows
from tests.support import (
    assert_same_rows,
    read_distinct_events,
    make_fact,
    read_table_rows,
    write_dataset,
)


def read_rows_by_id(data_dir: str, table: str, key: str) -> dict[int, dict]:
    return defaultdict(
        dict, {row[key]: row for row in read_table_rows(data_dir, table)}
    )


def assert_near(observed: int, expected: float) -> None:
    assert abs(observed - expected) <= 5 * math.sqrt(expected) + 5


def test_publishers_are_sampled_by_weight(spark, any_data):
    profiles = read_rows_by_id(any_data, "publisher_profile", "publisher_id")
    weights = {
        row["id"]: {"HIGH": 10, "LOW": 2}.get(profiles[row["id"]].get("traffic"), 5)
        for row in read_table_rows(any_data, "master_publisher")
    }
    rows = traffic.weighted_publisher_assign(spark, any_data).collect()
    assert_same_rows(
        [row[:2] for row in rows],
        [
            (key, row["publisher_id"])
            for key, row in read_distinct_events(any_data).items()
        ],
    )
    assignment_counts = Counter(row.assigned_publisher_id for row in rows)
    assert assignment_counts.keys() <= weights.keys()
    for publisher, weight in weights.items():
        assert_near(
            assignment_counts[publisher], len(rows) * weight / sum(weights.values())
        )


def test_assignment_is_independent_of_other_events(spark, odd_data, tmp_path):
    tables = {name: rows[::-1] for name, rows in odd_rows.tables().items()}
    subset_dir = write_dataset(
        tmp_path, **tables | {"tracking": tables["tracking"][::3]}
    )
    assert set(traffic.weighted_publisher_assign(spark, subset_dir).collect()) < set(
        traffic.weighted_publisher_assign(spark, odd_data).collect()
    )


def test_assignment_is_null_without_publishers(spark, tmp_path):
    data_dir = write_dataset(tmp_path, **odd_rows.tables() | {"master_publisher": []})
    rows = traffic.weighted_publisher_assign(spark, data_dir).collect()
    assert Counter(row.assigned_publisher_id for row in rows) == {
        None: len(read_distinct_events(data_dir))
    }


def test_missing_ids_fall_back_to_job_then_defaults(spark, any_data):
    jobs = read_rows_by_id(any_data, "job", "id")

    def resolve_id(row: dict, column: str, default: int | None) -> tuple:
        candidates = [(row[column], "event"), (jobs[row["job_id"]].get(column), "job")]
        return next(
            (pair for pair in candidates if pair[0] is not None), (default, "default")
        )

    expected = []
    for key, row in read_distinct_events(any_data).items():
        campaign, campaign_origin = resolve_id(row, "campaign_id", None)
        group, group_origin = resolve_id(row, "group_id", 0)
        expected.append(
            (key, row["job_id"], campaign, group, campaign_origin, group_origin)
        )
    result = fill_master_defaults(spark, any_data)
    assert_same_rows(result.drop("fallback_campaign_id").collect(), expected)
    for row in result.collect():
        assert row.fallback_campaign_id in (
            range(1, 11) if row.campaign_id is None else [None]
        )
    assert_same_rows(result.collect(), fill_master_defaults(spark, any_data).collect())


def test_budget_plan_preserves_campaign_spend_without_reducing_leads(spark, any_data):
    campaigns = defaultdict(list)
    for row in budget.budget_reallocation(spark, any_data).collect():
        assert abs(row.planned_spend / row.spend - 1) <= budget.MAX_SHIFT + 1e-9
        campaigns[row.campaign_id].append(row)
    gains = []
    for rows in campaigns.values():
        assert sum(row.spend_change for row in rows) == pytest.approx(0, abs=1e-6)
        gains.append(
            sum(row.planned_qualified - row.expected_qualified for row in rows)
        )
    assert min(gains) >= -1e-9
    assert sum(gains) > 0


def test_budget_plan_matches_brute_force_optimum(spark):
    spends = [8, 2, 12, 6]
    yields = [0.3, 0.9, 0.1, 0.3]
    schema = make_schema(
        campaign_id=LONG, publisher_id=LONG, spend=DOUBLE, lead_yield=DOUBLE
    )
    placements_df = create_local_df(
        spark, zip([1] * 4, range(4), spends, yields, strict=True), schema
    )
    plans = product(*(range(spend // 2, 3 * spend // 2 + 1) for spend in spends))
    max_leads = max(np.dot(plan, yields) for plan in plans if sum(plan) == sum(spends))
    planned = budget.reallocate_spend(placements_df, max_shift=0.5).collect()
    assert sum(row.planned_qualified for row in planned) == pytest.approx(max_leads)


def test_spend_shifts_to_publisher_with_lower_cost_per_lead(spark, tmp_path):
    facts = [
        *[make_fact(publisher_id=10, spend_hour=1000.0, qualified_application=5)] * 2,
        make_fact(
            publisher_id=11,
            spend_hour=400.0,
            qualified_application=50,
            campaign_id=None,
        ),
        make_fact(publisher_id=12, spend_hour=None),
        make_fact(publisher_id=0, qualified_application=500),
    ]
    data_dir = write_dataset(
        tmp_path, fact_history=facts, job=[{"id": 1, "campaign_id": 100}]
    )
    plan_df = budget.budget_reallocation(spark, data_dir)
    assert_same_rows(
        plan_df.select(
            "campaign_id", "publisher_id", "spend", "planned_spend"
        ).collect(),
        [(100, 10, 1000.0, 800.0), (100, 11, 400.0, 600.0)],
    )
