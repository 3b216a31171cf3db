"""Forecasting, prediction, segmentation and anomaly detection queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tierlake.models import anomalies, behaviour, forecast, segments
from tierlake.queries.settings import EVENT_PERIOD
from tierlake.sources.dataset import Dataset
from tierlake.sources.scratch import materialize, new_scratch_path


def mrr_markov_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project existing users and their MRR over 24 months using observed tier transitions."""
    return forecast.project_users(
        Dataset(spark, data_dir).events, EVENT_PERIOD, months_ahead=24
    )


def tier_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate future revenue per user for each tier, discounted by 1% per month."""
    return forecast.lifetime_values(
        Dataset(spark, data_dir).events, EVENT_PERIOD, discount=0.99
    )


def mrr_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each paid tier's month-end MRR for six months using a linear trend."""
    return forecast.forecast_linear_trend(
        Dataset(spark, data_dir).events, EVENT_PERIOD, months_ahead=6
    )


def churn_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each user paying on 2024-09-30 is not paying at year end."""
    events = Dataset(spark, data_dir).events
    models_path = new_scratch_path(spark, "models")
    return behaviour.churn_risks(events, date(2024, 9, 30), models_path, months_ahead=3)


def next_tier_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each user's tier probabilities one month ahead, as of 2024-11-30."""
    events = Dataset(spark, data_dir).events
    models_path = new_scratch_path(spark, "models")
    return behaviour.next_states(
        events, date(2024, 11, 30), models_path, months_ahead=1
    )


def subscriber_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's share of events per tier and assign the user to one of five segments."""
    tier_shares = materialize(
        segments.tier_shares(Dataset(spark, data_dir).events), "shares"
    )
    centroids_path = new_scratch_path(spark, "centres")
    segments.fit_segments(spark, tier_shares, centroids_path, count=5)
    return segments.assign_segments(spark, tier_shares, centroids_path)


def abnormal_account_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all accounts by deviation from the baseline, with the top contributing feature."""
    features = materialize(
        anomalies.account_signals(Dataset(spark, data_dir).events), "signals"
    )
    baseline_path = new_scratch_path(spark, "baseline")
    anomalies.fit_baseline(spark, features, baseline_path)
    return anomalies.rank_accounts(spark, features, baseline_path)
