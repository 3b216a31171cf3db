"""Jobs that validate landing lines, quarantine invalid ones and replay them with repair rules."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, when

from tierlake.functions.dates import parse_date_strict
from tierlake.functions.json_text import parse_iso_date, with_json_texts
from tierlake.functions.text import is_blank
from tierlake.operators.skew import join_summary
from tierlake.schema import (
    DATE,
    EVENT_COLUMNS,
    FILE_NAME,
    RAW_LINE,
    LINE_NO,
    TIER,
    USER_ID,
)
from tierlake.sources.scratch import materialize
from tierlake.sources.table import Table

# Part label for accepted events that were recovered from quarantine.
_RECOVERED = "recovered"


@dataclass(frozen=True)
class RepairRules:
    """Fallbacks for parsing lines that would otherwise fail validation.

    Attributes:
        other_names: fallback field names for each event field, used when it is missing or blank.
        date_formats: additional Spark date patterns, with numeric fields only.
    """

    other_names: Mapping[str, Sequence[str]] = field(default_factory=dict)
    date_formats: Sequence[str] = ()


def validate_lines(lines: DataFrame, rules: RepairRules) -> DataFrame:
    """Parse non-blank lines into typed events, with the first failed check in `reason`.

    Numeric ids, unknown tiers and extra fields are allowed. Only rejected lines retain their raw
    text.
    """
    payload = col("sent")

    def first_non_blank(name: str) -> Column:
        aliases = name, *rules.other_names.get(name, ())
        return coalesce(
            *(when(~is_blank(payload[alias], " "), payload[alias]) for alias in aliases)
        )

    raw_date = coalesce(first_non_blank(DATE), payload[DATE])
    parsed_date = coalesce(
        parse_iso_date(raw_date),
        *(parse_date_strict(raw_date, fmt) for fmt in rules.date_formats)
    )
    reason = (
        when(payload.isNull(), "not_json_object")
        .when(raw_date.isNotNull() & isnull(DATE), "bad_date")
        .when(isnull(USER_ID), "no_user")
        .when(isnull(TIER), "no_tier")
        .when(isnull(DATE), "no_date")
    )
    fields = list(dict.fromkeys(chain(EVENT_COLUMNS, *rules.other_names.values())))
    return (
        with_json_texts(lines.filter(~is_blank(RAW_LINE)), "sent", RAW_LINE, fields)
        .withColumns(
            {
                USER_ID: first_non_blank(USER_ID),
                TIER: first_non_blank(TIER),
                DATE: parsed_date,
            }
        )
        .withColumn("reason", reason)
        .withColumn(RAW_LINE, when(isnotnull("reason"), col(RAW_LINE)))
        .drop("sent")
    )


def quarantine_lines(
    spark: SparkSession, lines: DataFrame, accepted_path: str, quarantine_path: str
) -> None:
    """Append each line to the accepted or quarantine table, with its file name and line number.

    The accepted table is written last, so files with lines in it are fully processed and are not
    parsed again. The quarantine skips files that it already holds, or once held, lines from. Reruns
    are therefore idempotent, and a run interrupted between the two writes is completed by the next.
    """
    accepted = Table(spark, accepted_path)
    quarantine = Table(spark, quarantine_path)
    if accepted.exists:
        lines = _exclude_processed_files(lines, accepted.read_except(_RECOVERED))
    valid_df, invalid_df = _split_valid_invalid(lines, RepairRules())
    if quarantine.exists:
        invalid_df = _exclude_processed_files(invalid_df, quarantine.read())
    if accepted.exists:
        invalid_df = _exclude_processed_files(
            invalid_df, recovered_events(spark, accepted_path)
        )
    quarantine.append(invalid_df)
    accepted.append(valid_df)


def replay_quarantine(
    spark: SparkSession, accepted_path: str, quarantine_path: str, rules: RepairRules
) -> None:
    """Move quarantined lines that `rules` can repair to the accepted table, exactly once.

    Other lines remain verbatim, with an updated rejection reason. Events are committed idempotently
    before their lines are removed from quarantine, so the next replay completes an interrupted one.
    """
    accepted = Table(spark, accepted_path)
    quarantine = Table(spark, quarantine_path)
    repaired_df, invalid_df = _split_valid_invalid(
        quarantine.read().drop("reason"), rules
    )
    if repaired_df.isEmpty():
        return
    if accepted.exists:
        new_df = repaired_df.join(
            recovered_events(spark, accepted_path), [FILE_NAME, LINE_NO], "left_anti"
        )
        repaired_df = accepted.read([]).unionByName(new_df, allowMissingColumns=True)
    new_parts = [
        replace(part, label=_RECOVERED) for part in accepted.stage(repaired_df)
    ]
    accepted.commit([*accepted.parts, *new_parts], repaired_df.schema, rows_kept=True)
    quarantine.replace(invalid_df)


def recovered_events(spark: SparkSession, accepted_path: str) -> DataFrame:
    """Read the accepted events recovered from quarantine, without scanning other files."""
    accepted = Table(spark, accepted_path)
    return accepted.read([part for part in accepted.parts if part.label == _RECOVERED])


def _split_valid_invalid(
    lines: DataFrame, rules: RepairRules
) -> tuple[DataFrame, DataFrame]:
    """Return the valid events and the invalid lines, parsing the input only once."""
    validated_df = materialize(validate_lines(lines, rules), "judged-lines")
    invalid_df = validated_df.filter(isnotnull("reason")).select(
        *lines.drop(RAW_LINE).columns, "reason", RAW_LINE
    )
    return validated_df.filter(isnull("reason")).drop("reason", RAW_LINE), invalid_df


def _exclude_processed_files(lines: DataFrame, processed_df: DataFrame) -> DataFrame:
    """Drop lines whose source file already appears in `processed_df`."""
    return join_summary(
        lines, processed_df.select(FILE_NAME).distinct(), [FILE_NAME], "left_anti"
    )
