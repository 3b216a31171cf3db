"""Sentence-based licence detection using built-in Spark functions, with no shuffle.

Text is split into sentences, each sentence is normalised and mapped to the id of the pattern it
matches, and ordered rules are matched against the resulting sequence of ids (German,
Manabe and Inoue, "A Sentence-Matching Method for Automatic License Identification", 2010).
"""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_remove,
    arrays_zip,
    coalesce,
    col,
    concat,
    exists,
    inline_outer,
    lit,
    regexp_like,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
)

from tierlake.llm.columns import evaluate_once
from tierlake.llm.licence_rules import (
    KEYWORDS,
    RULES,
    SENTENCE_PATTERNS,
    TERMS,
    LicenceRule,
)

UNKNOWN_SENTENCE_ID = "_"

_COMMENT_MARKS = r"(?m)^[ \t]*+(?:/?\*++/?|//++|#++|--++|;++|%++|<!--)"
_SENTENCE_END = r"""(?ix)
      [.!?:;] \s (?<! (?:\ v\.|\ inc\.|\ ltd\.|\ corp\.|identifier:|licen[cs]e:|foundation;) \s )
    | \n \s*? \n                                               # a blank line
    | \n (?= [\ \t]*+ (?:spdx-|licen[cs]ed?\ ?(?:under|:)) )   # before a tag
    | \n (?<= spdx-[^\n]{1,80}\n | reserved\r?\n )             # after a line that needs no stop
"""


def scan_licences(
    docs: DataFrame,
    sentence_patterns: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenceRule] = RULES,
    keywords: Sequence[str] = KEYWORDS,
) -> DataFrame:
    """Detect licences, returning `doc_id`, `sentence_ids`, `licences` and `terms` per input row.

    `sentence_ids` lists all matched sentences in order, `licences` is deduplicated and sorted, and
    `terms` is their most restrictive category, or `none`. Only sentences containing one of the
    `keywords` can match. Null and empty texts have no sentences. Rows are processed independently,
    regardless of id. Other columns are ignored, and empty input produces empty output.
    """

    def build_result(ids: Column) -> Column:
        known_ids = array_remove(ids, UNKNOWN_SENTENCE_ID)
        licences = when(size(known_ids) > 0, _match_licences(ids, rules)).otherwise(
            array()
        )
        return array(
            struct(known_ids.alias("sentence_ids"), licences.alias("licences"))
        )

    ids = when(
        _contains_any_keyword(col("text"), keywords),
        _identify_sentences(sentence_patterns, keywords),
    )
    scanned = docs.select(
        "doc_id", inline_outer(evaluate_once(ids.otherwise(array()), build_result))
    )
    return scanned.withColumn("terms", _classify_terms(col("licences")))


def _contains_any_keyword(text: Column, keywords: Sequence[str]) -> Column:
    keyword_array = lit(list(keywords))
    return evaluate_once(
        F.lower(text),
        lambda lower: exists(keyword_array, lambda word: lower.contains(word)),
    )


def _identify_sentences(
    sentence_patterns: Mapping[str, str], keywords: Sequence[str]
) -> Column:
    def match_patterns(normalized: Column) -> Column:
        candidates = (
            when(normalized.rlike(rf"\b(?:{pattern})\b"), name)
            for name, pattern in sentence_patterns.items()
        )
        return coalesce(*candidates, lit(UNKNOWN_SENTENCE_ID))

    def identify_sentence(sentence: Column) -> Column:
        sentence_id = evaluate_once(_normalize_sentence(sentence), match_patterns)
        return when(_contains_any_keyword(sentence, keywords), sentence_id).otherwise(
            UNKNOWN_SENTENCE_ID
        )

    segments = split(regexp_replace("text", _COMMENT_MARKS, ""), _SENTENCE_END)
    # Drop list markers such as "1." and "a.", which are not sentences.
    return transform(
        F.filter(segments, lambda segment: segment.rlike(r"\p{L}{2}")),
        identify_sentence,
    )


def _normalize_sentence(sentence: Column) -> Column:
    us_spelling = replace(F.lower(sentence), lit("licenc"), lit("licens"))
    without_dots = regexp_replace(us_spelling, r"(?<![0-9])\.|\.(?![0-9])", " ")
    return trim(regexp_replace(without_dots, r"[^\p{L}0-9.]+", " "))


def _match_licences(ids: Column, rules: Sequence[LicenceRule]) -> Column:
    """Apply the rules in order and return the matched licences. Each match consumes its sentences."""

    def apply_rule(state: Column, rule: Column) -> Column:
        remaining = regexp_replace(
            state["rest"], rule["pattern"], f"<{UNKNOWN_SENTENCE_ID}>"
        )
        licences = array_append(state["found"], rule["licence"])
        matches = regexp_like(state["rest"], rule["pattern"])
        has_required_id = state["rest"].contains(rule["needs"])
        return when(has_required_id & matches, _state(remaining, licences)).otherwise(
            state
        )

    rule_array = arrays_zip(
        lit([rule.licence for rule in rules]).alias("licence"),
        lit([_build_rule_pattern(rule) for rule in rules]).alias("pattern"),
        lit([_get_first_required_sentence(rule) for rule in rules]).alias("needs"),
    )
    sequence = concat(lit("<"), array_join(ids, "><"), lit(">"))
    initial_state = _state(sequence, array().cast("array<string>"))
    return sort_array(
        array_distinct(aggregate(rule_array, initial_state, apply_rule)["found"])
    )


def _state(remaining: Column, licences: Column) -> Column:
    return struct(remaining.alias("rest"), licences.alias("found"))


def _build_rule_pattern(rule: LicenceRule) -> str:
    return "".join(
        f"(?:<{re.escape(name.removesuffix('?'))}>){'?' * name.endswith('?')}"
        for name in rule.sentences.split()
    )


def _get_first_required_sentence(rule: LicenceRule) -> str:
    return next(
        f"<{name}>" for name in rule.sentences.split() if not name.endswith("?")
    )


def _classify_terms(licences: Column) -> Column:
    def has_match(pattern: str) -> Column:
        return exists(licences, lambda licence: licence.rlike(f"^(?:{pattern})$"))

    return coalesce(
        *(when(has_match(p), terms) for terms, p in TERMS.items()), lit("none")
    )
