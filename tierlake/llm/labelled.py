"""Bounded, deterministic samples of labelled documents for training classifiers."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return `text` and a 0/1 `label` for up to `max_rows` documents that appear in `labels`.

    Null labels and null ids are ignored. Rows are deduplicated by id, keeping the maximum label
    and text. Sampling uses only the ids, so text outside the sample is never shuffled.
    """
    binary_labels = (
        labels.filter(col(label_col).isNotNull())
        .groupBy("doc_id")
        .agg(F.max(col(label_col).cast("boolean").cast("int")).alias("label"))
    )
    sampled_labels = (
        binary_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    return (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
        .select("text", "label")
    )


def collect_training_arrays(
    sample: DataFrame, features: Column, n_features: int, *extra_cols: str
) -> list[np.ndarray]:
    """Collect a bounded sample's feature matrix and `extra_cols` in a deterministic row order."""
    table = sample.select(features.alias("features"), *extra_cols).toArrow()
    matrix = (
        table["features"].combine_chunks().flatten().to_numpy().reshape(-1, n_features)
    )
    columns = [table[name].to_numpy() for name in extra_cols]
    order = np.lexsort([*columns, *matrix.T])
    return [values[order] for values in (matrix, *columns)]
