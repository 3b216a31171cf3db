"""Test that each stage removes exactly the data it targets. Insults and secrets are synthetic."""

import pytest

import corpus_pipeline
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows, create_df
from tierlake.sources.scratch import materialize

BENCHMARK_ITEM = generate_text(9000, 25)
SECRET = "token = 'correct.horse.battery'"


def write_corpus(spark, output_dir, texts, labels=(), items=()):
    rows = [
        (
            doc_id,
            text,
            ["en", "de", None][n % 3],
            [None, "a", "b", "b"][n % 4],
            text and len(text) or None,
        )
        for n, (doc_id, text) in enumerate(texts)
    ]
    tables = {
        "documents": create_df(
            spark,
            "doc_id long, text string, lang string, source string, n_chars long",
            rows,
        ),
        "labels": create_df(spark, "doc_id long, toxic int", labels),
        "benchmark": create_df(spark, "item_id long, text string", items),
    }
    for name, df in tables.items():
        with_conflicting_columns(df).write.parquet(f"{output_dir}/{name}.parquet")


def test_each_stage_produces_expected_output(spark, tmp_path):
    texts = {
        n: generate_text(n, 100) + " you stupid idiot" * (n % 6 == 0)
        for n in range(120)
    }
    long_text = generate_text(500, 60_000)
    texts |= {
        200: long_text,
        201: f"{long_text} more",
        202: texts[1],
        203: f"{generate_text(501, 50)} {BENCHMARK_ITEM}",
    }
    texts |= {
        204: f"{generate_text(502, 50)} {SECRET}",
        205: None,
        206: "",
        None: generate_text(503, 50),
    }
    labels = [(n, int(n % 6 == 0)) for n in range(90)] + [(91, None), (None, 1)]
    write_corpus(
        spark,
        tmp_path,
        [*texts.items(), (2, texts[2])],
        labels,
        [(1, BENCHMARK_ITEM), (2, None)],
    )

    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    input_dtypes, remaining_ids = docs.dtypes, set(texts)
    removed_by_stage = [set(range(0, 120, 6)), {201, 202, 206, None}, {203}, set()]
    for (name, stage), removed_ids in zip(
        corpus_pipeline.STAGES[:-1], removed_by_stage, strict=True
    ):
        docs = materialize(stage(spark, docs, tmp_path), name)
        remaining_ids -= removed_ids
        assert docs.dtypes == input_dtypes
        assert {row.doc_id for row in docs.select("doc_id").collect()} == remaining_ids
    texts[204] = f"{generate_text(502, 50)} token = '[SECRET]'"
    expected = [
        (doc_id, texts[doc_id], texts[doc_id] and len(texts[doc_id]))
        for doc_id in remaining_ids
    ]
    assert_rows(docs.select("doc_id", "text", "n_chars"), expected)

    mixed_df = corpus_pipeline.STAGES[-1][1](spark, docs, tmp_path)
    assert mixed_df.dtypes == [*input_dtypes, ("copy", "int")]
    assert mixed_df.drop("copy").subtract(docs).isEmpty()
    assert_rows(
        mixed_df.select(*CONFLICTING_COLUMNS).distinct(),
        [tuple(f"own {name}" for name in CONFLICTING_COLUMNS)],
    )


@pytest.mark.parametrize("texts", [[], [(1, None)]])
def test_handles_empty_corpus_and_null_text(spark, tmp_path, texts):
    write_corpus(spark, tmp_path, texts)
    assert_rows(corpus_pipeline.run(spark, tmp_path).select("doc_id", "text"), texts)
