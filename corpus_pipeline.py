"""Build a training mix, removing toxic text, near-duplicates, benchmark contamination and secrets.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py CORPUS OUTPUT

A corpus is a directory with `documents`, `labels` and `benchmark` stored as `<name>.parquet`. Each
stage consumes the full output of the previous one. All stages treat null text as empty, process
text without truncation, pass extra columns through unchanged, and return no rows for empty input.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from tierlake import build_session
from tierlake.llm.decontamination import drop_contaminated
from tierlake.llm.mixing import mix_documents
from tierlake.llm.queries import read_corpus_table, build_mix_plan
from tierlake.llm.secret_scan import fit_randomness, labelled_strings, redact_secrets
from tierlake.llm.simhash import drop_near_duplicates
from tierlake.llm.toxicity import drop_toxic, fit_toxicity
from tierlake.sources.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic rows, scoring each independently with a model trained on the labelled corpus."""
    training_docs, labels = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return drop_toxic(docs, fit_toxicity(training_docs, labels), threshold=0.7)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the lowest ID per near-duplicate cluster. Drop rows with a null ID."""
    return drop_near_duplicates(docs, shingle_words=4, distance=4)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows containing ten consecutive words of a benchmark item, or an entire shorter item."""
    return drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark"), window=10
    )


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update `n_chars` where the text changed. No rows are dropped."""
    original_df = docs.select(struct("*").alias("row"), "text")
    redacted_df = redact_secrets(original_df, fit_randomness(labelled_strings(docs)))
    is_changed = col("text") != col("row.text")
    n_chars = when(is_changed, length("text")).otherwise(col("row.n_chars"))
    row = col("row").withField("text", col("text")).withField("n_chars", n_chars)
    return redacted_df.select(row.alias("row")).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample rows to match the target language and source weights, adding a `copy` column."""
    return mix_documents(docs, *build_mix_plan(docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("secret_scan", remove_secrets),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing each result in the shared scratch directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    corpus, output = sys.argv[1:]
    run(build_session(), corpus).write.parquet(output)
