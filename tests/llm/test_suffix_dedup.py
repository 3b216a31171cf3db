"""Tests that suffix deduplication exactly matches a brute-force sliding-window reference."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_recorded_table,
)
from tests.support import assert_rows
from tierlake.llm import queries
from tierlake.llm.suffix_dedup import (
    _plan_buckets,
    _with_content_version,
    remove_duplicate_substrings,
)
from tierlake.llm.suffix_sort import SuffixRuns


def brute_force_dedup(rows, depth):
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_window = {}
    for doc_id, body in sorted(row for row in encoded_docs if row[0] is not None):
        for offset in range(len(body) - depth + 1):
            first_doc_by_window.setdefault(body[offset : offset + depth], doc_id)
    for doc_id, body in encoded_docs:
        removal_mask = bytearray(len(body))
        for offset in range(len(body) - depth + 1):
            if (
                doc_id is not None
                and first_doc_by_window[body[offset : offset + depth]] < doc_id
            ):
                removal_mask[offset : offset + depth] = b"x" * depth
        spans = tuple(match.span() for match in re.finditer(b"x+", removal_mask))
        yield doc_id, len(body), spans, bytes(
            byte
            for byte, removed in zip(body, removal_mask, strict=True)
            if not removed
        )


def assert_matches_brute_force(spark, rows, depth, **options):
    result = remove_duplicate_substrings(
        documents(spark, rows), depth, **options
    ).collect()
    actual = Counter(
        (r.doc_id, r.n_bytes, tuple(map(tuple, r.removed)), bytes(r.kept))
        for r in result
    )
    assert actual == Counter(brute_force_dedup(rows, depth))


def test_removes_substrings_seen_in_earlier_documents(spark):
    rows = [(2, "xxabcdexxcdef"), (1, "abcde abcde"), (3, "cdef, bcd")]
    result = remove_duplicate_substrings(documents(spark, rows), depth=4).selectExpr(
        "doc_id", "string(kept)"
    )
    assert_rows(result, [(1, "abcde abcde"), (2, "xxxxcdef"), (3, ", bcd")])


def test_handles_edge_cases_duplicates_and_long_text(spark):
    passage = generate_text(1, 60)
    long_text = generate_text(2, 40_000)
    rows = [
        (-5, f"{generate_text(3, 20)} {passage}"),
        (7, long_text + passage),
        (8, long_text[65_500:65_600] + "é" * 80),
        (9, "è" + "é" * 30),
        (2**62, passage[:50]),
        (10, passage.encode()[:49].decode(errors="ignore")),
        (200, generate_text(901, 40) + generate_text(903, 40) + generate_text(904, 40)),
        (106, passage),
        *make_edge_case_rows(100),
    ]
    assert_matches_brute_force(spark, rows, 50, bucket_suffixes=20_000)


@pytest.mark.parametrize(
    ("depth", "held"), [(1, 1), (8, 1), (13, 1), (50, 1), (13, 3), (50, 32)]
)
def test_small_alphabet_with_multi_stage_partitioning(spark, depth, held):
    rng = random.Random(depth)
    rows = [
        (n, "".join(rng.choices("ab", [1, 12], k=rng.randrange(300))))
        for n in range(40)
    ]
    assert_matches_brute_force(
        spark, rows, depth, bucket_suffixes=300, fan_out=3, held_buckets=held
    )


def test_splits_bucket_skewed_by_common_phrase_without_changing_result(spark):
    rows = [
        (n, f"{generate_text(n, 3)}{'=' * 45}{generate_text(n // 2, 3)}")
        for n in range(600)
    ]
    small_batch_session = spark.newSession()
    small_batch_session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    assert len(
        _plan_buckets(_with_content_version(documents(spark, rows)), 50, 200).oversized
    )
    assert_matches_brute_force(small_batch_session, rows, 50, bucket_suffixes=200)


def test_longer_anchors_reduce_skew_and_preserve_suffix_runs(spark):
    words = generate_text(1, 12).split()
    rng = random.Random(0)
    rows = [(n, " ".join(rng.choices(words, k=200))) for n in range(300)]
    docs_df = _with_content_version(documents(spark, rows))
    buckets = _plan_buckets(docs_df, 50, 2000)
    runs = SuffixRuns.concat(
        list(buckets._dealt(map(SuffixRuns.of_texts, docs_df.toArrow().to_batches())))
    )
    assert len(buckets.oversized[0]) >= 10
    assert np.bincount(runs.addresses, runs.lengths).max() <= 3 * 2000
    assert runs.lengths.mean() >= 3
    assert_matches_brute_force(spark, rows, 50, bucket_suffixes=2000, fan_out=16)


def test_empty_input(spark):
    assert_matches_brute_force(spark, [], 50)


def test_query_matches_brute_force_on_recorded_documents(spark, small_dir):
    rows = brute_force_dedup(
        read_recorded_table(small_dir, "documents", "doc_id", "text"), 50
    )
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained_bytes in rows
    ]
    assert_rows(queries.suffix_dedup(spark, small_dir), expected)
