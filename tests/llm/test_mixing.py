"""Test that source mixing meets its targets, both in expectation and in the sampled rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.llm.support import (
    CONFLICTING_COLUMNS,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows, create_df, get_physical_plan
from tierlake.llm import queries
from tierlake.llm.domains import fit_domains
from tierlake.llm.joins import ROWS_PER_SALT
from tierlake.llm.mixing import (
    MixTargets,
    mix_documents,
    compute_mixing_rates,
    compute_tempered_weights,
)

SYLLABLES = {"code": ["if", "for", "x"], "news": ["said", "the", "on"]}
SCHEMA = "doc_id long, text string, source string, kind string"


@pytest.fixture(scope="module")
def corpus(spark):
    """Return a corpus skewed towards news and a single source, along with its domain model.

    Every tenth document is half code and unlabelled.
    """
    rows = []
    for n in range(1500):
        domain = "code" if n % 5 == 0 else "news"
        source = "crawl" if n % 7 < 5 else f"site{n % 7}"
        if n % 10 == 3:
            rows.append(
                (
                    n,
                    " ".join(
                        generate_text(n, 20, syllables)
                        for syllables in SYLLABLES.values()
                    ),
                    source,
                    None,
                )
            )
        else:
            rows.append(
                (n, generate_text(n, 20 + n % 30, SYLLABLES[domain]), source, domain)
            )
    docs = with_conflicting_columns(create_df(spark, SCHEMA, rows))
    return docs, fit_domains(docs, "kind", ["code", "news", "absent"], sample_rows=400)


def shares(rates, weight_col="rate"):
    weighted_tokens = rates[weight_col] * rates.n_tokens
    code_tokens = (
        weighted_tokens * [dict(posterior)["code"] for posterior in rates.posterior]
    ).sum()
    return [
        weighted_tokens.sum() / rates.n_tokens.sum(),
        code_tokens / weighted_tokens.sum(),
        weighted_tokens[rates.source == "crawl"].sum() / weighted_tokens.sum(),
    ]


def test_meets_domain_source_and_size_targets(corpus):
    docs, model = corpus
    targets = MixTargets(
        {"code": 1, "news": 1, "absent": 5},
        {"crawl": 2, "site5": 1, "site6": 1},
        size=0.6,
    )
    result = compute_mixing_rates(docs, model, targets)
    rates = result.toArrow().to_pandas()
    assert "Python" not in get_physical_plan(
        result
    ) and "Arrow" not in get_physical_plan(result)
    assert len(rates) == 1500 and rates.rate.min() >= 0
    assert shares(rates) == pytest.approx([0.6, 0.5, 0.5], abs=0.005)
    assert shares(rates, "copies") == pytest.approx([0.6, 0.5, 0.5], abs=0.05)
    code_probs = np.array([dict(posterior)["code"] for posterior in rates.posterior])
    assert code_probs[rates.doc_id % 5 == 0].min() > 0.99
    assert 0.05 < np.median(code_probs[rates.doc_id % 10 == 3]) < 0.95


def test_approaches_infeasible_target_within_rate_bounds(corpus):
    docs, model = corpus
    rates = (
        compute_mixing_rates(docs, model, MixTargets({"code": 1}, {}, max_rate=2))
        .toArrow()
        .to_pandas()
    )
    assert set(rates.rate[rates.doc_id % 5 == 0]) == {2}
    assert (
        rates.rate.between(0, 2).all() and rates.rate[rates.doc_id % 5 == 1].max() < 0.5
    )


@pytest.fixture
def salted_shuffles(spark):
    """Simulate large-corpus joins by disabling automatic broadcasts and salting hot keys."""
    settings = {ROWS_PER_SALT: "100", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


def test_applies_temperature_scaling_to_high_cardinality_sources(
    spark, salted_shuffles
):
    n_hot_rows, n_small_sources = 5_000, 10_000
    sources = (
        ["crawl"] * n_hot_rows
        + [f"site{n}" for n in range(n_small_sources)]
        + [None] * 300
    )
    rows = [(n, "a b c", source, "en") for n, source in enumerate(sources)]
    docs = create_df(spark, SCHEMA, rows).withColumnRenamed("kind", "lang")
    rates = (
        compute_mixing_rates(docs, *queries.build_mix_plan(docs)).toArrow().to_pandas()
    )
    upsample_rate = (n_hot_rows + n_small_sources) / (n_hot_rows**0.5 + n_small_sources)
    expected = (
        [upsample_rate / n_hot_rows**0.5] * n_hot_rows
        + [upsample_rate] * n_small_sources
        + [1] * 300
    )
    assert list(rates.sort_values("doc_id").rate) == pytest.approx(expected, abs=0.002)


@pytest.mark.parametrize(
    ("rare", "share"),
    [
        (("los dos " * 50, "crawl", "es"), 0.14 / (0.14 + 0.5)),
        (("the one " * 50, "site", "en"), 1 / (1 + 99**0.5)),
    ],
    ids=["language", "source"],
)
def test_upsamples_rare_group_to_target_share(spark, rare, share):
    rows = [
        (n, *(rare if n < 10 else ("the one " * 50, "crawl", "en")))
        for n in range(1000)
    ]
    docs = create_df(spark, SCHEMA, rows).withColumnRenamed("kind", "lang")
    rates = (
        compute_mixing_rates(docs, *queries.build_mix_plan(docs)).toArrow().to_pandas()
    )
    expected = [share / 0.01] * 10 + [(1 - share) / 0.99] * 990
    assert list(rates.sort_values("doc_id").rate) == pytest.approx(expected, abs=0.005)


def test_mixes_edge_case_rows_and_preserves_columns(spark, corpus):
    rows = [(*row, None, None) for row in make_edge_case_rows(0)] + [
        (20, generate_text(1, 100_000), "a", "code")
    ]
    docs = with_conflicting_columns(create_df(spark, SCHEMA, rows))
    empty_model = fit_domains(docs.where("kind IS NULL"), "kind", ["code"])
    mixed_df = mix_documents(
        docs, empty_model, MixTargets({}, compute_tempered_weights(docs), size=2)
    )
    extra_values = [f"own {name}" for name in CONFLICTING_COLUMNS]
    assert_rows(
        mixed_df, [(*row, *extra_values, copy) for row in rows for copy in (1, 2)]
    )
    rates = compute_mixing_rates(
        docs, corpus[1], MixTargets({"code": 1, "news": 1}, {})
    )
    token_counts = rates.select("doc_id", "n_tokens")
    assert_rows(
        token_counts, [(doc_id, len((text or "").split())) for doc_id, text, *_ in rows]
    )


def test_handles_empty_input(spark):
    docs = create_df(spark, SCHEMA, []).withColumnRenamed("kind", "lang")
    assert_rows(mix_documents(docs, *queries.build_mix_plan(docs)), [])


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="negative"):
        MixTargets({"code": -1}, {})


def test_rejects_negative_weights_in_dataframe(spark, corpus):
    weights = create_df(spark, "source string, weight double", [("crawl", -1.0)])
    with pytest.raises(ValueError, match="negative"):
        compute_mixing_rates(*corpus, MixTargets({}, weights))


def test_query_meets_language_targets_on_recorded_documents(spark, medium_dir):
    weighted_tokens = col("rate") * col("n_tokens")
    language_shares = (
        F.sum(weighted_tokens * col(f"p_{lang}")) / F.sum(weighted_tokens)
        for lang in queries.LANGUAGE_WEIGHTS
    )
    actual = queries.source_mixing(spark, medium_dir).agg(*language_shares).first()
    assert list(actual) == pytest.approx(
        list(queries.LANGUAGE_WEIGHTS.values()), abs=0.005
    )


def test_optimizer_converges_to_target_share_for_rare_language(spark, medium_dir):
    docs = queries.read_corpus_table(spark, medium_dir, "documents")
    docs = docs.where("lang != 'es' OR pmod(xxhash64(doc_id), 30) = 0")
    weighted_tokens = col("rate") * col("n_tokens")
    spanish_share = F.sum(weighted_tokens * col("posterior")["es"]) / F.sum(
        weighted_tokens
    )
    [actual] = (
        compute_mixing_rates(docs, *queries.build_mix_plan(docs))
        .agg(spanish_share)
        .first()
    )
    assert actual == pytest.approx(queries.LANGUAGE_WEIGHTS["es"], abs=0.001)
