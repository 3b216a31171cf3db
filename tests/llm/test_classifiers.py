"""Test the quality and toxicity classifiers on held-out data. All toxic examples are synthetic."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from tests.llm.support import (
    CONFLICTING_COLUMNS,
    documents,
    make_edge_case_rows,
    generate_text,
    read_recorded_table,
    with_conflicting_columns,
)
from tests.support import assert_rows, create_df, get_physical_plan, collect_row_counts
from tierlake.llm import queries
from tierlake.llm.quality import (
    Condition,
    RuleEnsemble,
    fit_quality_rules,
    fit_lasso_logistic,
)
from tierlake.llm.text_statistics import TextStatistics, text_statistics
from tierlake.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    isotonic_knots,
)
from tierlake.llm.toxicity_features import STRONG, WEAK, toxicity_features
from tierlake.llm.trees import Tree, fit_boosted_trees, sigmoid

CASES = {
    "quality": (queries.quality_scores, 5, 0, 0.3),
    "toxic": (queries.toxicity_scores, 3, 1, 0.7),
}


def create_labels_df(spark, rows):
    return with_conflicting_columns(create_df(spark, "doc_id long, mark int", rows))


def score_texts(spark, model, texts):
    scored_df = documents(spark, enumerate(texts)).select("doc_id", model.score("text"))
    return [score for _, score in sorted(scored_df.collect())]


@pytest.mark.parametrize(("label", "accuracy"), [("quality", 0.97), ("toxic", 0.92)])
def test_held_out_accuracy_on_recorded_documents(spark, medium_dir, label, accuracy):
    query, n_folds, held_out_fold, threshold = CASES[label]
    result = query(spark, medium_dir)
    labels = dict(read_recorded_table(medium_dir, "labels", "doc_id", label))
    rows = result.collect()
    assert "Exchange" not in get_physical_plan(result)
    assert len(rows) == len(read_recorded_table(medium_dir, "documents", "doc_id"))
    for row in rows:
        assert row.held_out == (
            zlib.crc32(str(row.doc_id).encode()) % n_folds == held_out_fold
        )
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= threshold)
    is_correct = [
        row.predicted == labels[row.doc_id]
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    assert np.mean(is_correct) >= accuracy


@pytest.mark.parametrize("label", CASES)
def test_held_out_labels_and_metadata_do_not_affect_scores(
    spark, small_dir, tmp_path, label
):
    query, n_folds, held_out_fold, _ = CASES[label]
    docs, labels = (
        queries.read_corpus_table(spark, small_dir, name)
        for name in ("documents", "labels")
    )
    masked_docs = docs.withColumns(
        {"lang": lit(None).cast("string"), "source": lit("one")}
    )
    masked_docs.repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    flipped_label = expr(
        f"if(crc32(string(doc_id)) % {n_folds} = {held_out_fold}, 1 - {label}, {label})"
    )
    labels.withColumn(label, flipped_label).write.parquet(f"{tmp_path}/labels.parquet")
    assert collect_row_counts(query(spark, tmp_path)) == collect_row_counts(
        query(spark, small_dir)
    )


@pytest.mark.parametrize("fit", [fit_quality_rules, fit_toxicity])
def test_fit_handles_edge_cases_single_class_and_empty_tables(spark, fit):
    docs = documents(spark, make_edge_case_rows(0))
    labels = [(0, 1), (1, 0), (2, None), (None, 1), (5, 0), (5, 1), (6, 0), (99, 1)]
    model = fit(docs, create_labels_df(spark, labels), "mark")
    assert all(
        0 <= score <= 1
        for score in score_texts(spark, model, [None, "", generate_text(1, 100_000)])
    )
    single_class_model = fit(
        docs, create_labels_df(spark, [(3, 1), (4, 1), (5, 1)]), "mark"
    )
    assert score_texts(spark, single_class_model, ["any", None]) == pytest.approx(
        [3.5 / 4] * 2
    )
    untrained_model = fit(documents(spark, []), create_labels_df(spark, []), "mark")
    assert score_texts(spark, untrained_model, ["any"]) == [0.5]


def test_learns_toxic_words_in_unknown_language_and_detects_obfuscation(spark):
    slurs = ["grolsk", "vixnat", "drubbik", "snorgel"]
    rng = random.Random(0)

    def make_training_text(doc_id):
        return f"{generate_text(doc_id, 80)} {' '.join(rng.sample(slurs, 2)) * (doc_id % 5 == 0)}"

    docs = documents(
        spark, [(doc_id, make_training_text(doc_id)) for doc_id in range(400)]
    )
    model = fit_toxicity(
        docs,
        create_labels_df(spark, [(n, int(n % 5 == 0)) for n in range(400)]),
        "mark",
    )
    clean_rows = [
        (1, generate_text(1000, 80)),
        (2, generate_text(1001, 5000)),
        *make_edge_case_rows(10),
    ]
    toxic_rows = [
        (3, f"{generate_text(1002, 80)} Grolsk, drubbik!"),
        (4, f"{generate_text(1003, 80)} gr0lsk v1xn4t"),
    ]
    extra_values = [f"own {name}" for name in CONFLICTING_COLUMNS]
    assert_rows(
        drop_toxic(documents(spark, clean_rows + toxic_rows), model),
        [(*row, *extra_values) for row in clean_rows],
    )


def test_extracts_toxicity_features():
    features = toxicity_features(
        "«You» FOOL! a daft f00l".encode(), {b"fool": STRONG, b"daft": WEAK}
    )
    assert (features.strong_kinds, features.strong_density, features.weak_kinds) == (
        1,
        0.4,
        2,
    )
    assert (features.addressed_hits, features.second_person_proximity) == (1, 1)
    assert (features.obfuscated_hits, features.obfuscation_rate) == (1, 0.2)
    assert not any(toxicity_features(b"", {})) and not any(text_statistics(b""))


@pytest.mark.parametrize(
    ("surety", "expected"),
    [(WEAK, (0, 0, 0)), (STRONG, (2, 1, 1 / 3)), (0.9, (2, 1, 1 / 3))],
)
def test_all_strong_terms_count_towards_burst_and_second_person_features(
    surety, expected
):
    text = f"you are a fool {'and so on ' * 10} fool {'and so on ' * 40} fool"
    features = toxicity_features(text.encode(), {b"fool": surety})
    assert (
        features.strong_burst,
        features.addressed_hits,
        features.second_person_proximity,
    ) == expected


def test_isotonic_calibration_pools_adjacent_violators_and_interpolates(spark):
    knots = isotonic_knots(np.array([1.0, 2, 3, 3, 4]), np.array([0, 1, 0, 1, 1]))
    assert knots == (pytest.approx([1, 8 / 3, 4]), pytest.approx([0, 2 / 3, 1]))
    for margin in (-9, 1.5, 2, 3.5, 9):
        scores = score_texts(spark, ToxicityModel({}, [Tree(margin)], *knots), [""])
        assert scores == pytest.approx([np.interp(margin, *knots)])


def test_boosted_trees_learn_feature_interaction():
    x = np.random.default_rng(0).random((2000, 4))
    y = ((x[:, 0] > 0.3) & (x[:, 2] <= 0.6)).astype(int)
    margin = sum(
        tree.predict(x[1000:])
        for tree in fit_boosted_trees(x[:1000], y[:1000], 20, 2, 1.0)
    )
    assert np.mean((margin > 0) == y[1000:]) > 0.98


def test_lasso_meets_optimality_conditions_and_drops_noise_features():
    rng = np.random.default_rng(0)
    x = rng.random((3000, 8)) < 0.3
    y = rng.random(3000) < sigmoid(3.0 * x[:, 0] - 2.0 * x[:, 1])
    intercept, *weights = fit_lasso_logistic(x, y.astype(int), 0.01)
    gradient = (sigmoid(intercept + x @ weights) - y) @ x / len(y)
    assert gradient[:2] == pytest.approx([-0.01, 0.01], abs=1e-4)
    assert not any(weights[2:]) and np.abs(gradient[2:]).max() <= 0.01


def test_compiled_rules_match_string_representation(spark):
    mostly_uppercase = Condition(TextStatistics._fields.index("capitals"), True, 0.5)
    few_words = Condition(TextStatistics._fields.index("log_words"), False, 1.0)
    model = RuleEnsemble(
        1.0, {(mostly_uppercase,): -2.0, (mostly_uppercase, few_words): 0.5}
    )
    assert str(model).splitlines()[2] == "+0.500 if capitals > 0.5 and log_words <= 1"
    scores = score_texts(spark, model, ["calm", "LOUD", "VERY LOUD"])
    assert scores == pytest.approx(sigmoid(np.array([1, -0.5, -1])))
