"""Jobs that validate that the stored layers are readable and consistent with each other."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, count, count_if

from tierlake.functions.pricing import LIST_PRICES, Prices
from tierlake.plans.revenue import preview_report
from tierlake.quality.layers import (
    check_schemas,
    reconcile_counts,
    reconcile_mrr,
    require,
)
from tierlake.schema import IS_ACTIVE
from tierlake.sources.literals import create_literal_df
from tierlake.sources.table import read_table

SUCCESS = "SUCCESS"
FAILED = "FAILED"

_REPORT_SCHEMA = (
    "layer string, metric string, value bigint, status string, error_text string"
)


@dataclass(frozen=True)
class ValidationResult:
    """`report` has one row per layer and metric; `preview` holds the top rows of gold."""

    report: DataFrame
    preview: list[Row]


def validate_layers(
    spark: SparkSession,
    bronze_path: str,
    silver_path: str,
    gold_path: str,
    *,
    strict: bool = False,
) -> ValidationResult:
    """Count rows in each layer concurrently, reporting the underlying error for unreadable layers.

    Every layer is attempted. With `strict`, any failure then fails the job.
    """
    total_metric = {"total_rows": count("*")}
    scd_metrics = {
        "active_rows": count_if(IS_ACTIVE),
        "expired_rows": count_if(~col(IS_ACTIVE)),
    }
    layers = {
        "bronze": (bronze_path, total_metric),
        "silver": (silver_path, total_metric | scd_metrics),
        "gold": (gold_path, total_metric),
    }

    def collect_metrics(layer: str) -> tuple[Row, list[Row]]:
        path, metrics = layers[layer]
        values = read_table(spark, path).agg(*metrics.values()).first()
        return values, preview_report(spark, path).collect() if layer == "gold" else []

    with ThreadPoolExecutor(len(layers)) as pool:
        with_session = inheritable_thread_target(spark)
        futures = {
            layer: pool.submit(with_session(collect_metrics), layer) for layer in layers
        }

    results, preview = [], []
    for layer, (_, metrics) in layers.items():
        if error := futures[layer].exception():
            error_text = f"{type(error).__name__}: {error}"
            results += [(layer, metric, None, FAILED, error_text) for metric in metrics]
        else:
            values, top_rows = futures[layer].result()
            results += [
                (layer, *measurement, SUCCESS, None)
                for measurement in zip(metrics, values)
            ]
            preview += top_rows
    report = create_literal_df(spark, results, _REPORT_SCHEMA)
    if strict:
        require(report, col("status") == SUCCESS, "the validation of the layers")
    return ValidationResult(report, preview)


def reconcile_layers(
    spark: SparkSession,
    bronze_path: str,
    silver_path: str,
    gold_path: str,
    prices: Prices = LIST_PRICES,
    *,
    strict: bool = False,
) -> dict[str, DataFrame]:
    """Run the 'schemas', 'counts' and 'mrr' checks, which require a full scan of bronze."""
    paths = bronze_path, silver_path, gold_path
    bronze, silver, gold = (read_table(spark, path) for path in paths)
    return {
        "schemas": check_schemas({"bronze": bronze, "silver": silver}, strict=strict),
        "counts": reconcile_counts(bronze, silver, gold, strict=strict),
        "mrr": reconcile_mrr(bronze, gold, prices, strict=strict),
    }
