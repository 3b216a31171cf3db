"""Test that winnowing finds exactly the same n-gram matches as a brute-force search."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from tests.llm.support import (
    CONFLICTING_COLUMNS,
    documents,
    make_edge_case_rows,
    generate_text,
    read_recorded_table,
    with_conflicting_columns,
)
from tests.support import assert_rows, create_df
from tierlake.llm import queries
from tierlake.llm.decontamination import find_benchmark_overlap, drop_contaminated


def tokenize_words(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased))


def brute_force_overlap(rows, items, window):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            ngram_index[words[start : start + window]].add(item_id)
    sizes = set(map(len, ngram_index))
    for doc_id, text in rows:
        words, matched_ids = tokenize_words(text), set()
        match_mask = bytearray(len(words))
        for size in sizes:
            for start in range(len(words) - size + 1):
                if words[start : start + size] in ngram_index:
                    match_mask[start : start + size] = b"x" * size
                    matched_ids |= ngram_index[words[start : start + size]]
        spans = tuple(match.span() for match in re.finditer(b"x+", match_mask))
        yield doc_id, len(words), spans, tuple(sorted(matched_ids - {None}))


def benchmark(spark, items):
    return with_conflicting_columns(
        create_df(spark, "item_id long, text string", items)
    )


def assert_matches_brute_force(spark, rows, items, window=10, ngram_size=6):
    tables = documents(spark, rows), benchmark(spark, items)
    result = find_benchmark_overlap(*tables, window, ngram_size).collect()
    actual = Counter(
        (r.doc_id, r.n_words, tuple(map(tuple, r.spans)), tuple(r.item_ids))
        for r in result
    )
    assert actual == Counter(brute_force_overlap(rows, items, window))


def test_matches_every_ten_word_window_but_not_nine_words(spark):
    words = generate_text(1, 60).split()
    rows = [
        (100 * n + start, f"X {' '.join(words[start : start + n])} y")
        for n in (9, 10)
        for start in range(52)
    ]
    assert_matches_brute_force(spark, rows, [(1, " ".join(words))])


@pytest.mark.parametrize(("window", "gram"), [(10, 6), (10, 1), (7, 7), (3, 6)])
def test_handles_two_word_vocabulary_and_varying_item_lengths(spark, window, gram):
    rng = random.Random(window)

    def make_random_text(n_words):
        return " ".join(rng.choices(["a", "B"], k=n_words))

    items = [(n, make_random_text(n)) for n in range(5, 25)] + [(99, "a " * 30)]
    assert_matches_brute_force(
        spark,
        [(n, make_random_text(rng.randrange(50))) for n in range(60)]
        + [(60, "a," * 40)],
        items,
        window,
        gram,
    )


def test_handles_edge_cases_short_items_and_long_text(spark):
    passage = generate_text(2, 14)
    long_word = "{0}x{0}".format("abcdefgh")
    items = [
        (1, passage),
        (1, passage),
        (10, "X"),
        (2, None),
        (3, "..."),
        (None, generate_text(904, 40)),
    ]
    items += [
        (4, generate_text(902, 40)),
        (5, "É two"),
        (6, long_word),
        (7, "end start"),
    ]
    rows = [
        (1, f"{generate_text(3, 200_000)} {passage}"),
        (2, "é two"),
        (3, "É_TWO"),
        (4, long_word.replace("x", "y")),
    ]
    assert_matches_brute_force(
        spark, [*rows, (5, "the end"), (6, "start it"), *make_edge_case_rows(10)], items
    )


def test_handles_empty_tables(spark):
    assert_matches_brute_force(spark, [], [(1, "item")])
    assert_matches_brute_force(spark, [(1, "text")], [])


def test_drops_only_contaminated_rows(spark):
    rows = [
        (1, "a secret test"),
        (1, "clean"),
        (None, "secret test"),
        (None, None),
        (2, ""),
        (2, ""),
    ]
    clean_df = drop_contaminated(
        documents(spark, rows), benchmark(spark, [(1, "Secret test")])
    )
    extra_values = [f"own {name}" for name in CONFLICTING_COLUMNS]
    assert_rows(
        clean_df,
        [(*row, *extra_values) for row in rows if "test" not in (row[1] or "")],
    )


def test_query_matches_brute_force_on_recorded_documents(spark, medium_dir):
    rows = read_recorded_table(medium_dir, "documents", "doc_id", "text")
    expected = []
    items = read_recorded_table(medium_dir, "benchmark", "item_id", "text")
    for doc_id, n_words, spans, item_ids in brute_force_overlap(rows, items, 10):
        digest = hashlib.sha256(
            ",".join(sorted(map(str, item_ids))).encode()
        ).hexdigest()
        expected.append(
            (
                doc_id,
                n_words,
                sum(end - start for start, end in spans),
                len(item_ids),
                digest,
                bool(spans),
            )
        )
    assert_rows(queries.benchmark_decontamination(spark, medium_dir), expected)
