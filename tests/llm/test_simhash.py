"""Tests that the Gray-order search finds the same groups as a brute-force pairwise comparison."""

import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.support import (
    CONFLICTING_COLUMNS,
    documents,
    make_edge_case_rows,
    generate_text,
    read_recorded_table,
)
from tests.support import assert_rows, create_df
from tierlake.llm import queries
from tierlake.llm.gray_index import GrayIndex
from tierlake.llm.simhash import (
    drop_near_duplicates,
    hamming_groups,
    near_duplicate_groups,
)


def reference_simhash(text):
    words = re.findall(
        "[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def brute_force_groups(rows, distance=4):
    fingerprints = np.array([value for _, value in rows], np.uint64)
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= distance
    group_ids = np.array(
        [np.inf if doc_id is None else doc_id for doc_id, _ in rows], float
    )
    while not np.array_equal(
        propagated_ids := np.where(adjacency, group_ids, np.inf).min(axis=1), group_ids
    ):
        group_ids = propagated_ids
    return [
        (*row, None if np.isinf(g) else int(g))
        for row, g in zip(rows, group_ids, strict=True)
    ]


def flip_random_bits(rng, value, num_bits):
    return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))


@pytest.mark.parametrize(
    ("distance", "blocks", "page_size"), [(4, 2, 50), (3, 1, 8192), (0, 1, 7)]
)
def test_groups_chains_and_dense_cluster_across_pages(
    spark, distance, blocks, page_size
):
    rng = random.Random(distance)
    centre = rng.getrandbits(64)
    chain = [rng.getrandbits(64)]
    for step in range(80):
        chain.append(flip_random_bits(rng, chain[-1], distance + (step % 30 == 29)))
    cluster = [flip_random_bits(rng, centre, rng.randint(1, 5)) for _ in range(400)]
    fingerprints = [
        *chain,
        *cluster,
        0,
        15,
        2**64 - 1,
        2**63,
        *(rng.getrandbits(64) for _ in range(200)),
    ]
    rng.shuffle(fingerprints)
    fingerprints_df = create_df(
        spark,
        "doc_id long, fingerprint long",
        enumerate(map(to_signed_int64, fingerprints)),
    )
    expected = [
        (doc_id, to_signed_int64(fp), group_id)
        for doc_id, fp, group_id in brute_force_groups(
            list(enumerate(fingerprints)), distance
        )
    ]
    assert_rows(hamming_groups(fingerprints_df, distance, blocks, page_size), expected)


def test_index_finds_each_close_pair_within_group_exactly_once():
    fingerprints = np.random.default_rng(0).integers(0, 2**14, 600).astype(np.int64)
    index = GrayIndex(fingerprints, np.array([1, 399, 200]))
    pairs = np.hstack(list(index.close_leaves(index.roots, index.roots, 3)))
    group_ids = np.repeat([0, 1, 2], [1, 399, 200])
    adjacency = (np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 3) & (
        group_ids[:, None] == group_ids
    )
    assert (
        sorted(np.sort(pairs.T).tolist()) == np.argwhere(np.triu(adjacency, 1)).tolist()
    )


def test_handles_edge_cases_and_long_text(spark):
    long_text = generate_text(1, 30_000)
    rows = [
        (1, long_text),
        (2, long_text.upper() + " more"),
        (3, "A\vb"),
        (4, "a  B"),
        (5, "a\xa0b"),
        *make_edge_case_rows(10),
    ]
    groups = brute_force_groups(
        [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    )
    assert_rows(
        near_duplicate_groups(documents(spark, rows)),
        [(doc_id, to_signed_int64(fp), group_id) for doc_id, fp, group_id in groups],
    )


def test_dedup_keeps_one_unmodified_row_per_group(spark):
    text = generate_text(1, 3000)
    other_text = generate_text(2, 50)
    rows = [
        (5, text),
        (3, text + " end"),
        (4, other_text),
        (4, other_text),
        (8, None),
        (9, ""),
        (None, "alone"),
    ]
    extra_values = [f"own {name}" for name in CONFLICTING_COLUMNS]
    expected = [
        (3, text + " end", *extra_values),
        (4, other_text, *extra_values),
        (8, None, *extra_values),
    ]
    assert_rows(drop_near_duplicates(documents(spark, rows)), expected)


def test_empty_input(spark):
    assert_rows(near_duplicate_groups(documents(spark, [])), [])


def test_query_matches_brute_force_on_recorded_documents(spark, small_dir):
    rows = read_recorded_table(small_dir, "documents", "doc_id", "text")
    groups = brute_force_groups(
        [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    )
    assert_rows(
        queries.simhash_dedup(spark, small_dir),
        [(doc_id, f"{fp:016x}", group_id) for doc_id, fp, group_id in groups],
    )
