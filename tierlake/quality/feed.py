"""Source feed checks: schema drift, duplicate ids and files, conflicts and volume anomalies."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    bool_or,
    coalesce,
    col,
    collect_list,
    conv,
    count_distinct,
    date_sub,
    explode,
    get,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    posexplode,
    sequence,
    sha2,
    sort_array,
    struct,
    substring,
    to_date,
    when,
)

from tierlake.analytics.timeline import (
    filter_complete_events,
    get_event_order_columns,
    detect_hot_users,
    get_latest_events,
    user_window,
)
from tierlake.functions.json_text import json_kind, json_text, with_json_members
from tierlake.functions.pricing import LIST_PRICES, Prices, round_money, lookup_price
from tierlake.functions.text import normalize_id
from tierlake.operators.skew import aggregate_within_keys, join_summary
from tierlake.schema import DATE, FILE_NAME, LANDED_AT, RAW_LINE, TIER, USER_ID
from tierlake.sources.landing import top_level_fields
from tierlake.sources.scratch import materialize


def schema_drift(lines: DataFrame, baseline_before: date) -> DataFrame:
    """Find (field, JSON type) pairs not seen in any line that landed before `baseline_before`.

    `drift` is 'new_kind' if the baseline has the field with a different type, else 'new_field'.
    """
    in_baseline = to_date("first_landed_at") < baseline_before
    is_known_field = bool_or(in_baseline).over(Window.partitionBy("field_name"))
    measures = {
        "line_count": F.count("*"),
        "file_count": count_distinct(FILE_NAME),
        "first_landed_at": F.min(LANDED_AT),
    }
    return (
        top_level_fields(lines.select(FILE_NAME, LANDED_AT, RAW_LINE))
        .groupBy("field_name", json_kind(col("value")).alias("json_kind"))
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .filter(isnotnull("json_kind"))
        .withColumn("drift", when(is_known_field, "new_kind").otherwise("new_field"))
        .filter(~in_baseline)
        .select("field_name", "json_kind", "drift", *measures)
    )


def renamed_field_candidates(
    lines: DataFrame, field: str, expected_values: Collection[str]
) -> DataFrame:
    """Find fields that contain one of `expected_values` in lines that have no value for `field`.

    This suggests the field was renamed upstream. Ingestion silently accepts such lines and sets
    the field to null.
    """
    payload = col("sent")
    return (
        with_json_members(lines.select(LANDED_AT, RAW_LINE), "sent", RAW_LINE)
        .filter(payload[field].isNull())
        .withColumn(USER_ID, json_text(payload[USER_ID]))
        .select(LANDED_AT, USER_ID, explode(payload).alias("field_name", "value"))
        .filter(json_text(col("value")).isin(list(expected_values)))
        .groupBy("field_name")
        .agg(
            F.count("*").alias("line_count"),
            count_distinct(USER_ID).alias("users"),
            F.min(LANDED_AT).alias("first_landed_at"),
        )
    )


def duplicate_ids(events: DataFrame, prices: Prices = LIST_PRICES) -> DataFrame:
    """Find ids that differ only by padding or leading zeros and are double-counted in MRR.

    For each account, the id variant with the latest event is the `kept_id`. Every other variant
    gets a row with its own latest tier and that tier's price as `extra_mrr`.
    """
    latest_event = F.max(struct(*get_event_order_columns(events), USER_ID))
    normalized_df = get_latest_events(events).withColumn(
        "account", normalize_id(USER_ID)
    )
    id_variants = materialize(normalized_df.filter(col("account") != ""), "spellings")
    duplicate_accounts = (
        id_variants.groupBy("account")
        .agg(latest_event[USER_ID].alias("kept_id"), F.count("*").alias("spellings"))
        .filter(col("spellings") > 1)
    )
    return (
        id_variants.join(duplicate_accounts, "account")
        .filter(col(USER_ID) != col("kept_id"))
        .select(
            USER_ID,
            "kept_id",
            TIER,
            round_money(lookup_price(TIER, prices)).alias("extra_mrr"),
        )
    )


def duplicate_files(lines: DataFrame) -> DataFrame:
    """Find files with the same multiset of lines as a file that landed earlier.

    A file's fingerprint is its line count and two sums over 60-bit slices of the lines' SHA-256
    digests. Sums are order-independent and allow partial aggregation, so no file is collected or
    sorted and no text is shuffled. The collision probability for two files is about 2**-120.
    """
    hash_slices = [
        conv(substring("digest", pos, 15), 16, 10).cast("decimal(20,0)")
        for pos in (1, 16)
    ]
    fingerprints = (
        lines.withColumn("digest", sha2(RAW_LINE, 256))
        .groupBy(FILE_NAME)
        .agg(
            F.min(LANDED_AT).alias(LANDED_AT),
            F.count("*").alias("line_count"),
            array(*map(F.sum, hash_slices)).alias("sums"),
        )
    )
    files = materialize(fingerprints, "fingerprints")
    fingerprint_cols = ["line_count", "sums"]
    earliest_file = F.min(struct(LANDED_AT, FILE_NAME))[FILE_NAME]
    originals = (
        files.groupBy(*fingerprint_cols)
        .agg(earliest_file.alias("original_file"), F.count("*").alias("deliveries"))
        .filter(col("deliveries") > 1)
    )
    return (
        join_summary(files, originals, fingerprint_cols)
        .filter(col(FILE_NAME) != col("original_file"))
        .select(FILE_NAME, "original_file", "line_count")
    )


def conflicting_dates(events: DataFrame) -> DataFrame:
    """Find dates on which a user has multiple tiers and a tiebreaker decides which applies.

    `decided_by` is 'arrival' if the last events to land share a tier, else 'tier'. `is_latest`
    flags a conflict on the user's latest date, which affects current MRR.
    """
    event_window = user_window(DATE, LANDED_AT, TIER)
    date_window = Window.partitionBy(USER_ID, DATE)
    arrival_key = struct(DATE, LANDED_AT)
    measures = {"events": (F.sum, lit(1)), LANDED_AT: (F.max, col(LANDED_AT))}
    candidates = aggregate_within_keys(
        filter_complete_events(events),
        [USER_ID],
        [DATE, TIER],
        measures,
        detect_hot_users(events),
    ).withColumns(
        {
            "next_date": lead(DATE).over(event_window),
            "tied": lag(arrival_key).over(event_window) == arrival_key,
            "event_count": F.sum("events").over(date_window),
            "tier_count": F.count("*").over(date_window),
        }
    )
    is_last_for_date = ~col("next_date").eqNullSafe(col(DATE))
    return candidates.filter(is_last_for_date & (col("tier_count") > 1)).select(
        USER_ID,
        DATE,
        "event_count",
        "tier_count",
        col(TIER).alias("winning_tier"),
        when(col("tied"), "tier").otherwise("arrival").alias("decided_by"),
        isnull("next_date").alias("is_latest"),
    )


def users_blocked_by_future_events(
    events: DataFrame, today: date, prices: Prices = LIST_PRICES
) -> DataFrame:
    """Find users whose events are ignored because one dated after `today` takes precedence.

    These users stay on `reported_tier` until `frozen_until`, even though their latest event dated
    up to `today` landed more recently. `mrr_error` is the amount by which their MRR is overstated.
    """
    event = struct(DATE, LANDED_AT, TIER)
    reported = col("reported")
    due = col("due")
    due_event = when(col(DATE) <= today, event)
    mrr_error = lookup_price(reported[TIER], prices) - lookup_price(due[TIER], prices)
    return (
        filter_complete_events(events)
        .groupBy(USER_ID)
        .agg(F.max(event).alias("reported"), F.max(due_event).alias("due"))
        .filter(due[LANDED_AT] > reported[LANDED_AT])
        .select(
            USER_ID,
            reported[TIER].alias("reported_tier"),
            reported[DATE].alias("frozen_until"),
            due[TIER].alias("due_tier"),
            due[DATE].alias("due_date"),
            round_money(mrr_error).alias("mrr_error"),
        )
    )


def volume_anomalies(
    events: DataFrame, baseline_days: int = 28, min_days: int = 7, factor: float = 2
) -> DataFrame:
    """Compare each landing day's event count with the median of the preceding `baseline_days`.

    A day is 'low' or 'high' if it deviates by more than a factor of `factor`, and 'unknown' if
    fewer than `min_days` precede it. Days with no events are included.
    """
    day = col("landing_day")
    count = col("event_count")
    baseline = col("baseline")
    # These windows are unpartitioned, but their input is only one row per day.
    day_window = Window.orderBy(day)
    daily_counts = (
        events.groupBy(to_date(LANDED_AT).alias("landing_day"))
        .count()
        .withColumn(
            "quiet_until", coalesce(date_sub(lead(day).over(day_window), 1), day)
        )
    )
    trailing_counts = collect_list(count).over(
        day_window.rowsBetween(-baseline_days, -1)
    )
    gap_filled_df = (
        daily_counts.select(
            "count",
            posexplode(sequence(day, "quiet_until")).alias("offset", "landing_day"),
        )
        .withColumn("event_count", when(col("offset") == 0, col("count")).otherwise(0))
        .withColumn("recent", sort_array(trailing_counts))
    )
    num_days = array_size("recent")
    lower, upper = (
        get("recent", (n / 2).cast("int")) for n in (num_days - 1, num_days)
    )
    status = (
        when(baseline.isNull(), "unknown")
        .when(count * factor < baseline, "low")
        .when(count > baseline * factor, "high")
        .otherwise("ok")
    )
    median = when(num_days >= min_days, (lower + upper) / 2)
    return gap_filled_df.select(day, count, median.alias("baseline")).withColumn(
        "status", status
    )
