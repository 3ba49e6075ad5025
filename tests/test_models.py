"""Test the models against Python reference implementations and evaluate them on held-out data."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from clickledger.models import effects, forecast, odds, recommendations, segments
from clickledger.plans.loading.batch import batch_full_rebuild
from clickledger.sources.dataset import Dataset
from tests import odd_rows
from tests.support import (
    assert_same_rows,
    parse_ts,
    read_distinct_events,
    make_fact,
    make_df,
    sample_data_dir,
    read_table_rows,
    write_dataset,
)


@pytest.fixture(scope="module")
def large_data() -> str:
    return sample_data_dir("sf0.1")


def ad_key(row: dict) -> tuple:
    return row["job_id"], row["publisher_id"]


def read_ad_events(data_dir: str) -> list[dict]:
    rows = read_distinct_events(data_dir).values()
    return [row for row in rows if row["created_at"] and None not in ad_key(row)]


def log_loss(positives: int, negatives: int, probability: float) -> float:
    return -positives * math.log(probability) - negatives * math.log1p(-probability)


def test_effects_match_reference_alternating_fit(spark, any_data):
    counts = defaultdict(Counter)
    for row in read_distinct_events(any_data).values():
        if None not in ad_key(row):
            counts[ad_key(row)][row["custom_track"]] += 1
    ads = {ad: (n["click"], n["conversion"]) for ad, n in counts.items() if n["click"]}
    total_clicks, total_applications = map(sum, zip(*ads.values(), strict=True))
    factors, expected = [{}, {}], {}
    for _ in range(effects.SWEEPS):
        for axis, kind in enumerate(("job", "publisher")):
            sums = defaultdict(lambda: np.zeros(3))
            for ad, (clicks, applications) in ads.items():
                weight = clicks * factors[1 - axis].get(ad[1 - axis], 1)
                sums[ad[axis]] += (clicks, applications, weight)
            for entity, (clicks, applications, weight) in sums.items():
                factor = float(
                    (applications + 1)
                    / (total_applications / total_clicks * weight + 1)
                )
                factors[axis][entity] = factor
                expected[kind, entity] = (
                    kind,
                    entity,
                    int(clicks),
                    int(applications),
                    factor,
                )
    assert_same_rows(
        effects.job_publisher_effects(spark, any_data).collect(), expected.values()
    )


def test_application_model_scores_all_held_out_clicks_and_applications(spark, odd_data):
    labels = {
        key: int(row["custom_track"] == "conversion")
        for key, row in read_distinct_events(odd_data).items()
        if row["custom_track"] in ("click", "conversion")
        if row["created_at"] and row["created_at"] >= odds.CUTOFF
    }
    rows = odds.application_rate_model(spark, odd_data).collect()
    assert_same_rows([row[:2] for row in rows], labels.items())
    assert all(0 < row.probability < 1 for row in rows)


def test_application_model_beats_training_base_rate(spark, large_data, reports):
    track_counts = Counter(
        row["custom_track"]
        for row in read_distinct_events(large_data).values()
        if row["created_at"] and row["created_at"] < odds.CUTOFF
    )
    base_rate = track_counts["conversion"] / (
        track_counts["conversion"] + track_counts["click"]
    )
    rows = odds.application_rate_model(spark, large_data).collect()
    loss = sum(log_loss(row.label, 1 - row.label, row.probability) for row in rows)
    assert loss < 0.98 * sum(
        log_loss(row.label, 1 - row.label, base_rate) for row in rows
    )
    assert "held-out log loss" in reports.text


def test_qualification_model_beats_training_base_rate(spark, large_data):
    train_events = [
        row for row in read_ad_events(large_data) if row["created_at"] < odds.CUTOFF
    ]
    track_counts = Counter(row["custom_track"] for row in train_events)
    base_rate = track_counts["qualified"] / (
        track_counts["qualified"] + track_counts["unqualified"]
    )
    rows = odds.qualification_model(spark, large_data).collect()
    loss = sum(
        log_loss(row.qualified, row.unqualified, row.probability) for row in rows
    )
    assert loss < 0.95 * sum(
        log_loss(row.qualified, row.unqualified, base_rate) for row in rows
    )


def test_qualification_model_counts_held_out_labels_without_leakage(
    spark, odd_data, tmp_path
):
    label_counts = defaultdict(Counter)
    for row in read_ad_events(odd_data):
        if row["created_at"] >= odds.CUTOFF:
            label_counts[ad_key(row)][row["custom_track"]] += 1
    scored_df = odds.qualification_model(spark, odd_data)
    assert_same_rows(
        scored_df.drop("probability").collect(),
        [
            (*ad, counts["qualified"], counts["unqualified"])
            for ad, counts in label_counts.items()
        ],
    )

    tables = odd_rows.tables()
    relabeled_events = [
        row | {"custom_track": "qualified"} if is_held_out else row
        for row in tables["tracking"]
        for is_held_out in [row["created_at"] and row["created_at"] >= odds.CUTOFF]
    ]
    relabeled_dir = write_dataset(tmp_path, **tables | {"tracking": relabeled_events})
    assert_same_rows(
        odds.qualification_model(spark, relabeled_dir)
        .drop("qualified", "unqualified")
        .collect(),
        scored_df.drop("qualified", "unqualified").collect(),
    )


def test_forecast_beats_mean_baseline(spark, large_data):
    cutoff = date(2025, 2, 24)
    past_clicks = Counter()
    first_day = date.max
    for row in read_table_rows(large_data, "fact_history"):
        if row["dates"] and row["publisher_id"] and row["dates"] < cutoff:
            past_clicks[row["publisher_id"]] += row["clicks"] or 0
            first_day = min(first_day, row["dates"])
    hours = (cutoff - first_day).days * 24
    rows = forecast.hourly_click_forecast(spark, large_data).collect()
    assert Counter(row.publisher_id for row in rows) == dict.fromkeys(past_clicks, 168)
    error = sum(abs(row.forecast_clicks - row.actual_clicks) for row in rows)
    baseline_error = sum(
        abs(past_clicks[row.publisher_id] / hours - row.actual_clicks) for row in rows
    )
    assert error < 0.85 * baseline_error
    actual = sum(row.actual_clicks for row in rows)
    assert sum(row.forecast_clicks for row in rows) == pytest.approx(actual, rel=0.15)


def forecast_totals(facts_df, cutoff: date) -> tuple[float, int]:
    forecast_df = forecast.weekly_forecast(
        forecast.hourly_publisher_clicks(facts_df, cutoff), cutoff
    )
    return forecast_df.groupBy().sum("forecast_clicks", "actual_clicks").first()


def test_forecast_ignores_sparse_old_rows(spark, large_data):
    history_df = Dataset(spark, large_data).read("fact_history")
    cutoff = date(2025, 2, 24)
    old_df = make_df(
        spark,
        "fact_history",
        [make_fact(f"2024-{month:02}-01") for month in range(1, 13)],
    )
    expected, _ = forecast_totals(history_df, cutoff)
    assert forecast_totals(history_df.union(old_df), cutoff)[0] == pytest.approx(
        expected, rel=0.001
    )


def test_forecast_on_rebuilt_table_is_close_to_actuals(spark, large_data):
    predicted, actual = forecast_totals(
        batch_full_rebuild(spark, large_data), date(2025, 3, 24)
    )
    assert predicted == pytest.approx(actual, rel=0.15)


def test_forecast_adapts_to_level_shift():
    steady_then_doubled = {
        hour: 10 + 10 * (hour >= -168) for hour in range(-5 * 168 + 30, 0)
    }
    assert forecast.predict_weekly_pattern(steady_then_doubled).tolist() == [20.0] * 168


def test_forecast_captures_weekly_seasonality(spark, tmp_path):
    mondays = [str(date(2025, 2, 24) - timedelta(weeks=weeks)) for weeks in range(4)]
    facts = [make_fact(day, hours=9, clicks=30) for day in mondays]
    facts += [
        make_fact(day, hours=9, clicks=10, publisher_id=11) for day in mondays[1:]
    ]
    facts += [
        make_fact(None),
        make_fact(mondays[1], publisher_id=0),
        make_fact(mondays[0], publisher_id=12),
    ]
    result = forecast.hourly_click_forecast(
        spark, write_dataset(tmp_path, fact_history=facts)
    )
    assert result.count() == 2 * 168
    assert_same_rows(
        result.filter("forecast_clicks > 0 OR actual_clicks > 0").collect(),
        [
            (10, parse_ts("2025-02-24 09:00"), 30, 30.0),
            (11, parse_ts("2025-02-24 09:00"), 0, 10.0),
        ],
    )


def test_forecast_on_edge_cases_is_finite_and_includes_actuals(spark, odd_data):
    actual = Counter()
    for row in read_table_rows(odd_data, "fact_history"):
        actual[row["publisher_id"], row["dates"], row["hours"]] += row["clicks"] or 0
    for publisher, time, clicks, predicted in forecast.hourly_click_forecast(
        spark, odd_data
    ).collect():
        assert clicks == actual[publisher, time.date(), time.hour]
        assert 0 <= predicted < math.inf


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_segments_are_compact_and_deterministic(spark, scale):
    jobs = segments.job_segments(spark, sample_data_dir(scale)).collect()
    features = np.array(
        [(math.log(job.clicks), job.application_rate, job.cpc) for job in jobs]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = np.array([job.segment for job in jobs])
    assert set(labels) == set(range(5))
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(5)])
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert distances[np.arange(len(jobs)), labels].sum() <= 0.6 * (features**2).sum()
    assert_same_rows(
        segments.job_segments(spark, sample_data_dir(scale)).collect(), jobs
    )


def test_saved_model_assigns_segments_to_new_jobs(spark, tmp_path):
    clicks = {1: 10, 2: 10, 3: 5000, 4: 9, 0: 99, None: 99}
    facts = [
        make_fact(job_id=job, clicks=n, spend_hour=2.0 * n) for job, n in clicks.items()
    ]
    data_dir = write_dataset(tmp_path / "now", fact_history=facts)
    model_path = str(tmp_path / "model")
    assert_same_rows(
        segments.job_segments(spark, data_dir, model_path).collect(),
        [(1, 10, 0.0, 2.0, 0), (2, 10, 0.0, 2.0, 0), (3, 5000, 0.0, 2.0, 1)],
    )
    new_data_dir = write_dataset(
        tmp_path / "later", fact_history=[make_fact(job_id=8, clicks=3000)]
    )
    profiles_df = segments.job_profiles(
        Dataset(spark, new_data_dir).read("fact_history")
    )
    assert segments.with_segment(profiles_df, model_path).first().segment == 1


def clicked_publishers(data_dir: str) -> tuple[dict[int, set], set[tuple]]:
    """Return each job's publishers before the recommendation cutoff and the ads clicked since."""
    seen_by_job = defaultdict(set)
    held_out_ads = set()
    for row in read_ad_events(data_dir):
        if row["custom_track"] == "click" and row["created_at"] < parse_ts("17 00:00"):
            seen_by_job[row["job_id"]].add(row["publisher_id"])
        elif row["custom_track"] == "click":
            held_out_ads.add(ad_key(row))
    return seen_by_job, held_out_ads


def test_recommends_top_unseen_publishers_for_each_job(spark, any_data):
    seen_by_job, held_out_ads = clicked_publishers(any_data)
    publishers = set().union(*seen_by_job.values())
    recommended_by_job = defaultdict(list)
    result = recommendations.publisher_recommendations(spark, any_data)
    for row in result.orderBy("place").collect():
        assert row.clicked_later == ((row.job_id, row.publisher_id) in held_out_ads)
        recommended_by_job[row.job_id].append(row)
    assert recommended_by_job.keys() <= seen_by_job.keys()
    for job, seen in seen_by_job.items():
        rows, count = recommended_by_job[job], min(3, len(publishers - seen))
        assert [row.place for row in rows] == list(range(1, count + 1))
        assert len({row.publisher_id for row in rows} & (publishers - seen)) == count
        assert [row.score for row in rows] == sorted(
            (row.score for row in rows), reverse=True
        )


def test_recommendations_beat_popularity_baseline(spark, large_data):
    seen_by_job, held_out_ads = clicked_publishers(large_data)
    job_counts = Counter(
        publisher for seen in seen_by_job.values() for publisher in seen
    )
    popular = sorted(
        job_counts, key=lambda publisher: (-job_counts[publisher], publisher)
    )
    baseline_hits = sum(
        (job, publisher) in held_out_ads
        for job, seen in seen_by_job.items()
        for publisher in [publisher for publisher in popular if publisher not in seen][
            :3
        ]
    )
    result = recommendations.publisher_recommendations(spark, large_data)
    assert result.filter("clicked_later").count() >= 1.25 * baseline_hits
