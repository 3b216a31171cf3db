"""A naive Bayes classifier of text domains, fitted and applied with built-in Spark functions."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from math import log
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_remove,
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    exp,
    explode,
    expr,
    greatest,
    lit,
    posexplode_outer,
    replace,
    split,
    sqrt,
    transform,
    xxhash64,
)

from tierlake.sources.scratch import materialize

_SMOOTHING = 0.5


def tokenize(text: Column | str) -> Column:
    """Split text into tokens on ASCII whitespace. Null text yields an empty array."""
    normalized = coalesce(text, lit(""))
    for whitespace in "\t\n\v\f\r":
        normalized = replace(normalized, lit(whitespace), lit(" "))
    # Splitting on a single literal character avoids the regex engine and is several times faster.
    return array_remove(split(normalized, " "), "")


@dataclass(frozen=True)
class DomainModel:
    """A fitted model. `weights` has a row of per-domain log-likelihoods for each `token` hash."""

    domains: list[str]
    log_priors: list[float]
    weights: DataFrame

    def posteriors(self, docs: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return `n_rows`, `n_tokens` per row and the `posterior` for each distinct key in `docs`.

        Rows with equal `keys` must have the same `text`. The log-likelihood of n tokens is divided
        by sqrt(n) because tokens are far from independent; this spreads the posterior of a mixed
        text over several domains. A text with no in-vocabulary tokens gets the priors.
        """
        domain_indices = range(len(self.domains))
        scored = (
            docs.select(
                *keys, posexplode_outer(tokenize("text")).alias("place", "word")
            )
            .select(*keys, "place", xxhash64("word").alias("token"))
            .join(broadcast(self.weights), "token", "left")
            .groupBy(*keys)
            .agg(
                count_if(coalesce("place", lit(0)) == 0).alias("n_rows"),
                F.count("place").alias("seen"),
                *(F.sum(f"weight{d}").alias(f"evidence{d}") for d in domain_indices),
            )
            .withColumn("n_tokens", expr("seen div n_rows"))
        )
        damping = col("n_rows") * sqrt(greatest("n_tokens", lit(1)))
        logits = [
            coalesce(f"evidence{d}", lit(0.0)) / damping + self.log_priors[d]
            for d in domain_indices
        ]
        exp_logits = transform("logits", lambda logit: exp(logit - array_max("logits")))
        normalizer = reduce(add, (col("odds")[d] for d in domain_indices), lit(0.0))
        return (
            scored.withColumn("logits", array(*logits).cast("array<double>"))
            .withColumn("odds", exp_logits)
            .withColumn("posterior", transform("odds", lambda x: x / normalizer))
            .select(*keys, "n_rows", "n_tokens", "posterior")
        )


def fit_domains(
    labelled_docs: DataFrame,
    label_col: str,
    domains: Sequence[str],
    sample_rows: int = 10_000,
    vocab_size: int = 30_000,
) -> DomainModel:
    """Fit the classifier on up to `sample_rows` document ids whose `label_col` is in `domains`.

    The model keeps the `vocab_size` most frequent tokens to bound its broadcast size. Rows with a
    null id, or a null or unlisted label, are ignored. Domains without sampled rows are omitted.
    """
    eligible_docs = labelled_docs.select(
        "doc_id", "text", col(label_col).alias("domain")
    )
    eligible_docs = eligible_docs.filter(col("domain").isin(list(domains)))
    sampled_ids = (
        eligible_docs.select("doc_id")
        .distinct()
        .orderBy(xxhash64("doc_id"))
        .limit(sample_rows)
    )
    sample = eligible_docs.join(
        broadcast(materialize(sampled_ids, "domain-sample")), "doc_id", "left_semi"
    )
    row_counts = dict(sample.groupBy("domain").count().collect())
    observed_domains = [domain for domain in domains if domain in row_counts]
    count_cols = [f"uses{d}" for d in range(len(observed_domains))]
    domain_count_exprs = (count_if(col("domain") == name) for name in observed_domains)
    token_counts = materialize(
        sample.select("domain", explode(tokenize("text")).alias("word"))
        .groupBy(xxhash64("word"))
        .agg(F.count("*"), *domain_count_exprs)
        .toDF("token", "uses", *count_cols)
        .orderBy(desc("uses"), "token")
        .limit(vocab_size),
        "domain-tokens",
    )
    smoothed = [col(name) + _SMOOTHING for name in count_cols]
    _, *totals = token_counts.agg(F.count("*"), *map(F.sum, smoothed)).first()
    weights = (
        F.log(count / totals[d]).alias(f"weight{d}") for d, count in enumerate(smoothed)
    )
    log_priors = [
        log(row_counts[domain] / sum(row_counts.values()))
        for domain in observed_domains
    ]
    return DomainModel(
        observed_domains, log_priors, token_counts.select("token", *weights)
    )
