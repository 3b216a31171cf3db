"""Resample a corpus to target weights using only built-in Spark functions.

Each document is soft-assigned to domains by its posterior and hard-assigned to its source. Its
sampling rate is its expected number of copies in the mix. The rates minimise the squared error
between the expected token totals and their targets, each normalised by the total at rate 1. They
are fitted by projected gradient descent: each step joins a per-source table to the rates, then
aggregates the updated rates into the next per-source table. Only per-domain totals are collected
to the driver, regardless of the number of sources.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import count, islice
from math import inf
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    floor,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    map_from_arrays,
    octet_length,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tierlake.llm.domains import DomainModel
from tierlake.llm.joins import salt_join_inputs
from tierlake.sources.literals import create_literal_df
from tierlake.sources.scratch import materialize

_KEY_COLUMNS = ["doc_id", "source", "version"]
_STEPS_PER_CHECKPOINT = 8


@dataclass(frozen=True)
class MixTargets:
    """Target composition of the mix. Weights are relative and must be non-negative.

    `sources` is a mapping, or a DataFrame of `source` and `weight` in which duplicate sources are
    summed. Domains and sources with no tokens are excluded and the remaining weights rescaled.
    Unlisted sources, including null, keep their current combined share. `size` is the mix's token
    count as a multiple of the corpus's. Rates are uncapped unless `max_rate` is set.
    """

    domains: Mapping[str, float]
    sources: Mapping[str, float] | DataFrame
    size: float = 1.0
    max_rate: float = inf

    def __post_init__(self) -> None:
        source_weights = (
            () if isinstance(self.sources, DataFrame) else self.sources.values()
        )
        if min(self.size, self.max_rate, *self.domains.values(), *source_weights) < 0:
            raise ValueError("weights, size and max_rate must not be negative")


def compute_tempered_weights(docs: DataFrame, power: float = 0.5) -> DataFrame:
    """Return each `source` with a `weight` of its byte count raised to `power`, to reduce imbalance."""
    total_bytes = F.sum(coalesce(octet_length("text"), lit(0)))
    docs_with_source = docs.filter(col("source").isNotNull())
    return docs_with_source.groupBy("source").agg((total_bytes**power).alias("weight"))


def compute_mixing_rates(
    docs: DataFrame,
    model: DomainModel,
    targets: MixTargets,
    max_steps: int | None = None,
    tolerance: float = 1e-3,
    seed: int = 0,
) -> DataFrame:
    """Return `doc_id`, `source`, `n_tokens`, `posterior`, `rate` and `copies` for each input row.

    `copies` is the rate stochastically rounded using a hash of the row and `seed`. Gradient descent
    starts at rate 1 and stops when no total changes by more than `tolerance` relative to its
    baseline, or after `max_steps` if set. Infeasible targets are approximated as closely as the
    rate bounds allow.

    Null or empty text has no tokens, and its rate is determined by the priors and its source.
    Duplicate rows are all counted and get the same result. Ids may be null. Other columns are
    ignored.
    """
    rates = _fit_rates(docs, model, targets, max_steps, tolerance, seed)
    domain_names = lit(model.domains).cast("array<string>")
    return rates.withColumn("row", explode(sequence(lit(1), "n_rows"))).select(
        "doc_id",
        "source",
        "n_tokens",
        map_from_arrays(domain_names, "posterior").alias("posterior"),
        "rate",
        "copies",
    )


def mix_documents(
    docs: DataFrame,
    model: DomainModel,
    targets: MixTargets,
    max_steps: int | None = None,
    tolerance: float = 1e-3,
    seed: int = 0,
) -> DataFrame:
    """Resample `docs`, emitting each row `copies` times as computed by `compute_mixing_rates`.

    Copies are numbered from 1 in a `copy` column, which replaces any existing one. All other
    columns are unchanged.
    """
    rates = _fit_rates(docs, model, targets, max_steps, tolerance, seed)
    copy_counts = rates.filter("copies > 0").select(
        struct(*_KEY_COLUMNS).alias("key"), "copies"
    )
    keyed_docs = docs.select(
        struct(*_key_columns()).alias("key"), struct("*").alias("row")
    )
    return (
        keyed_docs.join(copy_counts.hint("shuffle_hash"), "key")
        .select("row", explode(sequence(lit(1), "copies")).alias("copy"))
        .select(col("row").withField("copy", col("copy")).alias("row"))
        .select("row.*")
    )


def _key_columns() -> list[Column]:
    return [col("doc_id"), col("source"), xxhash64("text").alias("version")]


def _fit_rates(
    docs: DataFrame,
    model: DomainModel,
    targets: MixTargets,
    max_steps: int | None,
    tolerance: float,
    seed: int,
) -> DataFrame:
    n_domains = len(model.domains)
    rates = checkpoint = _initialize_rates(docs, model, targets)
    sources = _aggregate_source_tokens(rates, n_domains)
    sources = sources.withColumns({"size": col("now"), "before": col("now")})
    baseline_totals, _ = _collect_token_totals(sources, n_domains)
    target_totals, tokens_per_weight = _compute_token_targets(
        baseline_totals, sources, model.domains, targets
    )
    # Memberships sum to 1 over domains and to 1 over sources, which bounds the curvature.
    step_size = 1 / (1 + bool(n_domains))
    # `sources` carries one rate delta column for each step since the last checkpoint.
    totals = baseline_totals
    rate = col("rate")
    delta_cols = []
    for step in islice(count(1), max_steps):
        components = zip(target_totals, totals, baseline_totals, strict=True)
        deltas = [
            step_size * (target - total) / base if base else 0.0
            for target, total, base in components
        ]
        delta_cols.append(f"pull{len(delta_cols)}")
        rate = _apply_gradient_step(rate, deltas, col(delta_cols[-1]), targets.max_rate)
        source_deltas = _compute_source_gradients(
            sources, delta_cols, tokens_per_weight, step_size
        )
        rates = checkpoint.join(source_deltas, ["group", "salt"], "left").withColumn(
            "rate", rate
        )
        if step % _STEPS_PER_CHECKPOINT == 0:
            rates = materialize(rates.drop(*delta_cols), "rates")
            checkpoint = rates.drop("size", "before")
            rate = col("rate")
            delta_cols = []
        sources = _aggregate_source_tokens(
            rates, n_domains, ["size", "before", *delta_cols]
        )
        previous_totals = totals
        totals, max_source_change = _collect_token_totals(sources, n_domains)
        changes = zip(previous_totals, totals, baseline_totals, strict=True)
        converged = all(
            abs(total - prev) <= tolerance * base for prev, total, base in changes
        )
        if converged and max_source_change <= tolerance:
            break
    uniform_draw = shiftrightunsigned(xxhash64(*_KEY_COLUMNS, lit(seed)), 11) / 2.0**53
    return rates.withColumn("copies", floor(col("rate") + uniform_draw).cast("int"))


def _initialize_rates(
    docs: DataFrame, model: DomainModel, targets: MixTargets
) -> DataFrame:
    """Return the documents at rate 1, with their source's `weight` (if any) and a join `salt`."""
    weights = targets.sources
    if not isinstance(weights, DataFrame):
        weight_rows = [(source, float(weight)) for source, weight in weights.items()]
        weights = create_literal_df(
            docs.sparkSession, weight_rows, "source string, weight double"
        )
    group = col("source").cast("string").alias("group")
    weights = weights.groupBy(group).agg(F.sum("weight").cast("double").alias("weight"))
    posteriors = model.posteriors(docs.select(*_key_columns(), "text"), _KEY_COLUMNS)
    memberships = materialize(posteriors.select("*", group), "memberships")
    salted_docs, salted_weights = salt_join_inputs(
        memberships, weights, "group", struct(*_KEY_COLUMNS)
    )
    weighted = salted_docs.join(
        materialize(salted_weights, "source-weights"), ["group", "salt"], "left"
    )
    return materialize(weighted.withColumn("rate", lit(1.0)), "rates")


def _apply_gradient_step(
    rate: Column, deltas: list[float], source_delta: Column, max_rate: float
) -> Column:
    """Apply one gradient step to `rate` and clip the result to [0, `max_rate`].

    `deltas` has one rate update per domain, followed by the fallback for a null `source_delta`.
    """
    n_domains = len(deltas) - 1
    # Round so that floating-point summation order across tasks does not affect the rates.
    delta_array = expr(f"array({', '.join(f'{delta:.9e}D' for delta in deltas)})")
    domain_deltas = (col("posterior")[d] * delta_array[d] for d in range(n_domains))
    new_rate = reduce(
        add, domain_deltas, rate + coalesce(source_delta, delta_array[n_domains])
    )
    return least(greatest(new_rate, lit(0.0)), lit(float(max_rate)))


def _compute_source_gradients(
    sources: DataFrame,
    delta_cols: list[str],
    tokens_per_weight: float,
    step_size: float,
) -> DataFrame:
    """Return `delta_cols` for each weighted source and salt. Only the last is newly computed."""
    delta = try_divide(
        step_size * (tokens_per_weight * col("weight") - col("now")), col("size")
    )
    return sources.filter(isnotnull("weight")).select(
        "group",
        explode(sequence(lit(0), "last_salt")).alias("salt"),
        "size",
        col("now").alias("before"),
        *delta_cols[:-1],
        F.round(zeroifnull(delta), 10).alias(delta_cols[-1]),
    )


def _aggregate_source_tokens(
    rates: DataFrame, n_domains: int, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Aggregate and materialize each source's expected tokens, in total (`now`) and per domain."""
    expected_tokens = col("rate") * col("n_tokens") * col("n_rows")
    sources = rates.groupBy("group").agg(
        *(F.max(name).alias(name) for name in ("weight", *passthrough_cols)),
        F.max("salt").alias("last_salt"),
        F.sum(expected_tokens).alias("now"),
        *(
            F.sum(expected_tokens * col("posterior")[d]).alias(f"domain{d}")
            for d in range(n_domains)
        ),
    )
    return materialize(sources, "source-tokens")


def _collect_token_totals(
    sources: DataFrame, n_domains: int
) -> tuple[list[float], float]:
    """Collect the expected tokens per domain, followed by the total for all unweighted sources.

    Also return the last step's largest change to any weighted source, relative to its baseline.
    """
    token_cols = [
        *(f"domain{d}" for d in range(n_domains)),
        when(isnull("weight"), col("now")),
    ]
    relative_change = try_divide(F.abs(col("now") - col("before")), col("size"))
    stats = sources.agg(*map(F.sum, token_cols), F.max(relative_change)).first()
    *totals, max_source_change = (value or 0.0 for value in stats)
    return totals, max_source_change


def _compute_token_targets(
    baseline_totals: list[float],
    sources: DataFrame,
    domains: list[str],
    targets: MixTargets,
) -> tuple[list[float], float]:
    """Return a target for each of `baseline_totals`, and the tokens per unit of source weight."""
    nonempty_weight = when(col("size") > 0, col("weight"))
    stats = sources.filter(isnotnull("weight")).agg(
        F.sum("size"), F.sum(nonempty_weight), F.min("weight")
    )
    listed_tokens, total_weight, min_weight = (value or 0.0 for value in stats.first())
    if min_weight < 0:
        raise ValueError("weights must not be negative")
    *domain_tokens, unlisted_tokens = baseline_totals
    domain_sizes = zip(domains, domain_tokens, strict=True)
    weights = [
        targets.domains.get(domain, 0.0) if size else 0.0
        for domain, size in domain_sizes
    ]
    unscaled_targets = [
        *(
            (unlisted_tokens + listed_tokens) * weight / (sum(weights) or 1)
            for weight in weights
        ),
        unlisted_tokens,
    ]
    return [
        targets.size * tokens for tokens in unscaled_targets
    ], targets.size * listed_tokens / (total_weight or 1)
