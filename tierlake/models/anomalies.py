"""Rank accounts by anomaly score to surface shared logins, scripts and test accounts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_if,
    datediff,
    desc,
    greatest,
    inline,
    isnotnull,
    lag,
    lit,
    log1p,
    percentile_approx,
    sqrt,
    struct,
    to_date,
    when,
    zeroifnull,
)

from tierlake.analytics.timeline import detect_hot_users, user_window
from tierlake.operators.skew import aggregate_within_keys
from tierlake.schema import DATE, LANDED_AT, TIER, USER_ID
from tierlake.sources.table import Table, read_table

# Counts that stay low for a typical user who renews monthly and occasionally changes tier.
SIGNALS = (
    "events",
    "crowded_days",
    "conflict_days",
    "quick_switches",
    "implausible_dates",
)

_FREQUENT_ACTIVITY_GAP_DAYS = 7
_MAX_PLAUSIBLE_LAG_DAYS = 365
# A signal's scale is the distance from its median to this quantile, in log space.
_UPPER_QUANTILE = 0.99


def account_signals(events: DataFrame) -> DataFrame:
    """Compute the `SIGNALS` counts for each user.

    A day counts toward `crowded_days` if it is within a week of the user's previous active day, and
    toward `quick_switches` if it also ends on a different tier. `conflict_days` counts days with
    multiple tiers. `implausible_dates` counts events dated over a year from their ingestion date.
    """
    window = user_window(DATE)
    is_implausible = F.abs(datediff(to_date(LANDED_AT), DATE)) > _MAX_PLAUSIBLE_LAG_DAYS
    is_frequent = datediff(DATE, lag(DATE).over(window)) <= _FREQUENT_ACTIVITY_GAP_DAYS
    daily_aggs = {
        "events": (F.sum, lit(1)),
        "implausible_dates": (F.sum, when(is_implausible, 1).otherwise(0)),
        "least_tier": (F.min, col(TIER)),
        "greatest_tier": (F.max, col(TIER)),
        "last": (F.max, struct(LANDED_AT, TIER)),
    }
    last_tier = col("last")[TIER]
    user_events = events.filter(isnotnull(USER_ID))
    return (
        aggregate_within_keys(
            user_events, [USER_ID], [DATE], daily_aggs, detect_hot_users(events)
        )
        .withColumns(
            {"crowded": is_frequent, "switch": last_tier != lag(last_tier).over(window)}
        )
        .groupBy(USER_ID)
        .agg(
            F.sum("events").alias("events"),
            count_if("crowded").alias("crowded_days"),
            count_if(col("least_tier") != col("greatest_tier")).alias("conflict_days"),
            count_if(col("crowded") & col("switch")).alias("quick_switches"),
            F.sum("implausible_dates").alias("implausible_dates"),
        )
    )


def fit_baseline(spark: SparkSession, signals: DataFrame, baseline_path: str) -> None:
    """Save each signal's median and scale in log space, using outlier-robust quantiles."""
    rows = []
    for signal in SIGNALS:
        quantiles = percentile_approx(log1p(signal), [0.5, _UPPER_QUANTILE], 1_000)
        # Without a floor, a single occurrence of a very rare signal would dominate the ranking.
        scale = greatest(quantiles[1] - quantiles[0], lit(1.0)).alias("scale")
        rows.append(
            struct(lit(signal).alias("signal"), quantiles[0].alias("usual"), scale)
        )
    baseline = signals.agg(array(*rows).alias("rows")).select(inline("rows"))
    Table(spark, baseline_path).replace(baseline.fillna(0.0))


def rank_accounts(
    spark: SparkSession,
    signals: DataFrame,
    baseline_path: str,
    anomaly_threshold: float = 3.0,
) -> DataFrame:
    """Score and rank each account against the saved baseline; `place` 1 is the most anomalous.

    `anomaly_score` is the L2 norm of the scaled deviations above the baseline medians, and
    `main_signal` names the largest. Scores are rounded to three decimals so ranks can be derived
    from a count per score, avoiding a global sort of the accounts. Tied scores share a rank.
    """
    deviations = {
        signal: greatest((log1p(signal) - median) / scale, lit(0.0))
        for signal, median, scale in read_table(spark, baseline_path).collect()
    }
    structs = [
        struct(dev.alias("size"), lit(n).alias("name")) for n, dev in deviations.items()
    ]
    top_signal = greatest(*structs)
    scored = signals.withColumns(
        {
            "anomaly_score": F.round(
                sqrt(sum(dev * dev for dev in deviations.values())), 3
            ),
            "main_signal": when(top_signal["size"] > 0, top_signal["name"]),
        }
    )
    window = Window.orderBy(desc("anomaly_score")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranks = (
        scored.groupBy("anomaly_score")
        .count()
        .select(
            "anomaly_score",
            (zeroifnull(F.sum("count").over(window)) + 1).alias("place"),
        )
    )
    # Safe to broadcast: the log of a 64-bit count is below 44, giving under 100,000 distinct scores.
    return scored.join(broadcast(ranks), "anomaly_score").select(
        "place",
        USER_ID,
        "anomaly_score",
        (col("anomaly_score") > anomaly_threshold).alias("is_abnormal"),
        "main_signal",
        *SIGNALS,
    )
