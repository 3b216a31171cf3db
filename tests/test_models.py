"""Evaluate the trained models on held-out months."""

from collections import Counter, defaultdict
from datetime import date
from math import dist, log
from statistics import mean

import pandas as pd
import pytest

from tests.support import LANDED_EVENT_DDL, assert_matches_sql, create_df, run_sql
from tierlake.models import behaviour, segments
from tierlake.queries import models, models_sql
from tierlake.sources.dataset import Dataset

STATES = ["Basic", "Premium", "Ultra", "Other"]


@pytest.fixture(params=["population_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def compute_roc_auc(scores, labels):
    ranks = pd.Series(scores).rank()[labels]
    positives = len(ranks)
    negatives = len(scores) - len(ranks)
    return (ranks.sum() - positives * (positives + 1) / 2) / (positives * negatives)


def compute_clustering_cost(points, get_cluster):
    clusters = defaultdict(list)
    for point in points:
        clusters[get_cluster(point)].append(point)
    centroids = {
        label: [mean(axis) for axis in zip(*members)]
        for label, members in clusters.items()
    }
    return sum(dist(point, centroids[get_cluster(point)]) ** 2 for point in points)


def test_churn_scores_meet_auc_and_calibration_thresholds(spark, data_dir):
    predictions = models.churn_risk_scores(spark, data_dir).collect()
    september_states = dict(run_sql(data_dir, models_sql.STATES_IN_SEPTEMBER))
    paying_users = [
        (user, state) for user, state in september_states.items() if state != "Other"
    ]
    assert sorted(row[:2] for row in predictions) == sorted(paying_users)

    year_end_states = dict(run_sql(data_dir, models_sql.STATES_AT_YEAR_END))
    probabilities = [row.churn_chance for row in predictions]
    churned = [year_end_states[row.user_id] == "Other" for row in predictions]
    assert compute_roc_auc(probabilities, churned) >= 0.62
    assert abs(mean(probabilities) - mean(churned)) <= 0.03


def test_next_tier_log_loss_beats_transition_frequency_baseline(spark, data_dir):
    predictions = models.next_tier_prediction(spark, data_dir).collect()
    october = dict(run_sql(data_dir, models_sql.STATES_IN_OCTOBER))
    november = dict(run_sql(data_dir, models_sql.STATES_IN_NOVEMBER))
    assert sorted(row[:2] for row in predictions) == sorted(november.items())
    assert all(
        min(row[2:]) > 0 and sum(row[2:]) == pytest.approx(1) for row in predictions
    )

    year_end = dict(run_sql(data_dir, models_sql.STATES_AT_YEAR_END))
    transitions = Counter((state, november[user]) for user, state in october.items())
    state_counts = Counter(october.values())
    baseline_loss = mean(
        -log((transitions[s, year_end[u]] + 1) / (state_counts[s] + 4))
        for u, s in november.items()
    )
    model_loss = mean(
        -log(row[2 + STATES.index(year_end[row.user_id])]) for row in predictions
    )
    assert model_loss < baseline_loss


def test_examples_exclude_events_landed_after_cutoff(spark, messy_dir):
    events = Dataset(spark, messy_dir).events

    def collect_examples(df):
        examples = behaviour.month_end_examples(df, date(2024, 6, 30), months_ahead=1)
        return Counter(examples.past.collect()), Counter(examples.present.collect())

    assert collect_examples(events) == collect_examples(
        events.where("landed_at < '2024-07-01'")
    )


@pytest.mark.parametrize("months_ahead", [1, 3, 12])
def test_examples_are_labelled_with_state_at_prediction_horizon(spark, months_ahead):
    tiers = {
        1: "Basic",
        2: "Ultra",
        3: "Paused",
        4: "Premium",
        9: "Cancelled",
        11: "Basic",
    }
    states = [
        "Basic",
        "Ultra",
        "Other",
        *["Premium"] * 5,
        "Other",
        "Other",
        "Basic",
        "Basic",
    ]
    rows = [("a", tier, *[f"2024-{month:02}-10"] * 2) for month, tier in tiers.items()]
    events = create_df(spark, LANDED_EVENT_DDL, rows)
    transitions = Counter()
    examples = behaviour.month_end_examples(events, date(2024, 12, 31), months_ahead)
    for row in examples.past.collect():
        transitions[row.tier_state, row.outcome] += row.weight
    assert transitions == Counter(zip(states, states[months_ahead:]))


@pytest.mark.parametrize("dataset", ["messy_dir", "population_dir"])
def test_segment_clustering_cost_beats_dominant_tier_baseline(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    result = models.subscriber_segments(spark, data_dir)
    assert_matches_sql(result.drop("segment"), data_dir, models_sql.TIER_SHARES)

    rows = result.collect()
    points = [row[1:5] for row in rows]
    segment_by_point = {row[1:5]: row.segment for row in rows}
    assert all(segment_by_point[row[1:5]] == row.segment for row in rows)
    assert set(segment_by_point.values()) == set(range(5))
    assert compute_clustering_cost(
        points, segment_by_point.get
    ) < compute_clustering_cost(points, lambda point: point.index(max(point)))


def test_new_users_are_assigned_to_nearest_stored_segment(spark, path):
    schema = "user_id string, low double, high double"
    segments.fit_segments(
        spark, create_df(spark, schema, [("a", 1, 0), ("b", 0, 1)]), path
    )
    users_df = create_df(spark, schema, [("a", 1, 0), ("c", 0.8, 0.2), ("d", 0.3, 0.7)])
    assigned = (
        segments.assign_segments(spark, users_df, path).orderBy("user_id").collect()
    )
    assert [row.segment for row in assigned] == [0, 0, 1]


def test_injected_anomalies_rank_first_and_normal_users_are_not_flagged(
    spark, population_dir
):
    ranked = sorted(models.abnormal_account_detection(spark, population_dir).collect())
    users_sql = (
        "SELECT DISTINCT user_id FROM subscription_events WHERE user_id IS NOT NULL"
    )
    assert sorted((row.user_id,) for row in ranked) == sorted(
        run_sql(population_dir, users_sql)
    )
    assert {row.user_id for row in ranked[:3]} == {"shared", "script", "hot"}
    assert all(row.is_abnormal for row in ranked[:3])
    assert not [row for row in ranked if row.is_abnormal and len(row.user_id) == 10]

    scores = [row.anomaly_score for row in ranked]
    assert [row.place for row in ranked] == [
        scores.index(score) + 1 for score in scores
    ]
    assert scores == sorted(scores, reverse=True)
