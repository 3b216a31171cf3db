"""Queries that run each operator on a full stored corpus and summarize the results.

A corpus is a directory containing the `documents`, `labels`, `benchmark`, `pages` and `embeddings`
tables, each stored as `<name>.parquet`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
)

from tierlake.llm.decontamination import find_benchmark_overlap
from tierlake.llm.domains import DomainModel, fit_domains
from tierlake.llm.licences import scan_licences
from tierlake.llm.mixing import (
    MixTargets,
    compute_mixing_rates,
    compute_tempered_weights,
)
from tierlake.llm.neighbours import nearest_neighbours
from tierlake.llm.quality import fit_quality_rules
from tierlake.llm.simhash import near_duplicate_groups
from tierlake.llm.site_templates import extract_main_text
from tierlake.llm.suffix_dedup import remove_duplicate_substrings
from tierlake.llm.toxicity import fit_toxicity

# Target fraction of tokens for each language in the data mix.
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.18, "fr": 0.18, "es": 0.14}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table from a corpus directory."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def build_mix_plan(docs: DataFrame) -> tuple[DomainModel, MixTargets]:
    """Fit a language classifier on `docs` and build mix targets with tempered source weights."""
    model = fit_domains(docs, "lang", list(LANGUAGE_WEIGHTS))
    return model, MixTargets(LANGUAGE_WEIGHTS, compute_tempered_weights(docs))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's quality probability, holding out a fifth of the labels."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = _fold_id(5) == 0
    model = fit_quality_rules(docs, labels.filter(~held_out))
    return _score_documents(docs, held_out, model.score("text"), threshold=0.3)


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's 10-gram benchmark overlap: words covered and items matched."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_benchmark_overlap(docs, benchmark, window=10).select(
        "doc_id",
        "n_words",
        _total_span_length("spans").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids, 256).alias("items_sha256"),
        (size("spans") > 0).alias("contaminated"),
    )


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate top 20 neighbours by inner product for every twentieth embedding."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.filter(col("vec_id") % 20 == 0), k=20
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-document sampling rates and copy counts for the language and source targets."""
    docs = read_corpus_table(spark, data_dir, "documents")
    posterior_cols = {
        f"p_{name}": coalesce(col("posterior")[name], lit(0.0))
        for name in LANGUAGE_WEIGHTS
    }
    return (
        compute_mixing_rates(docs, *build_mix_plan(docs))
        .withColumns(posterior_cols)
        .drop("posterior")
    )


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's matched licence sentences, detected licences and licence category."""
    matches = scan_licences(read_corpus_table(spark, data_dir, "documents"))
    return matches.withColumns(
        {name: array_join(name, ",") for name in ("sentence_ids", "licences")}
    )


def html_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's article text, with site boilerplate removed."""
    articles = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return articles.withColumn("n_chars", length("text").cast("long"))


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in an earlier document and return a per-document summary."""
    return remove_duplicate_substrings(
        read_corpus_table(spark, data_dir, "documents"), depth=50
    ).select(
        "doc_id",
        "n_bytes",
        _total_span_length("removed").alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and its component's smallest id (Hamming distance <= 4)."""
    docs = read_corpus_table(spark, data_dir, "documents")
    groups = near_duplicate_groups(docs, shingle_words=4, distance=4)
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, holding out a third of the labels."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = _fold_id(3) == 1
    model = fit_toxicity(docs, labels.filter(~held_out))
    return _score_documents(docs, held_out, model.score("text"), threshold=0.7)


def _fold_id(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds


def _score_documents(
    docs: DataFrame, held_out: Column, score: Column, threshold: float
) -> DataFrame:
    scores = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scores.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _total_span_length(spans_col: str) -> Column:
    return aggregate(
        spans_col,
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
