"""Dense feature extraction for the toxicity classifier."""

import re
from bisect import bisect_left
from collections.abc import Mapping, Set
from math import log1p
from string import punctuation
from typing import NamedTuple

from tierlake.llm.text_statistics import character_ratios

# A lexicon maps each word to a confidence: a lower bound on the fraction of texts containing it
# that are toxic. These thresholds range from weak indicators to nearly conclusive ones.
WEAK, MEDIUM, STRONG = 0.3, 0.4, 0.6

# Second-person pronouns of English, German, French and Spanish.
_SECOND_PERSON = frozenset(
    b"you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta vous votre"
    b" ti tus usted ustedes vosotros".split()
)
# Common leetspeak substitutions of digits and symbols for letters.
_LEET_TRANSLATION = bytes.maketrans(b"013457@$", b"oieastas")
_OBFUSCATION_CHARS = b"013457@$*"
_PUNCTUATION_TO_SPACES = bytes.maketrans(punctuation.encode(), b" " * len(punctuation))
_SHAPE_TRANSLATION = bytes(
    ord("?" if b in _OBFUSCATION_CHARS else "a" if b > 127 or chr(b).isalpha() else " ")
    for b in range(256)
)
_OBFUSCATED_SHAPE_PATTERN = re.compile(rb"(?<![a?])\?*+a++\?++a[a?]*+")
_TYPOGRAPHIC_MARKS = re.compile(r"[¡«»¿\u00a0\u2000-\u206f]")
_PROXIMITY_WINDOW_WORDS = 4
_BURST_WINDOW_WORDS = 100


class ToxicityFeatures(NamedTuple):
    """Model input features for a text. Densities and rates are per word; all are 0 for empty text."""

    evidence: float
    surest_hit: float
    strong_hits: float
    strong_kinds: float
    strong_burst: float
    strong_density: float
    medium_kinds: float
    medium_density: float
    weak_kinds: float
    weak_density: float
    second_person_density: float
    addressed_hits: float
    second_person_proximity: float
    capitals: float
    exclamations: float
    symbols: float
    obfuscation_rate: float
    obfuscated_hits: float


def tokenize_words(text: bytes) -> list[bytes]:
    """Split a text into lowercase words, dropping punctuation."""
    lowered = _TYPOGRAPHIC_MARKS.sub(" ", text.decode(errors="replace").lower())
    return lowered.encode().translate(_PUNCTUATION_TO_SPACES).split()


def toxicity_features(text: bytes, lexicon: Mapping[bytes, float]) -> ToxicityFeatures:
    """Extract features from the full text. `lexicon` maps words to their confidence."""
    words = tokenize_words(text)
    n_words = max(len(words), 1)
    decoded_words = _decode_obfuscated_words(text)
    confidence = {
        word: lexicon[word] for word in lexicon.keys() & {*words, *decoded_words}
    }
    hit_positions = _find_word_positions(words, confidence.keys())
    pronoun_positions = _find_word_positions(words, _SECOND_PERSON)
    decoded_hits = [word for word in decoded_words if word in confidence]
    hits = [words[pos] for pos in hit_positions] + decoded_hits
    weak, medium, strong = (
        [w for w in hits if confidence[w] >= threshold]
        for threshold in (WEAK, MEDIUM, STRONG)
    )
    strong_positions = [
        pos for pos in hit_positions if confidence[words[pos]] >= STRONG
    ]
    distances = (
        [_distance_to_nearest(pronoun_positions, pos) for pos in strong_positions]
        if pronoun_positions
        else []
    )
    burst_counts = (
        bisect_left(strong_positions, pos + _BURST_WINDOW_WORDS) - i
        for i, pos in enumerate(strong_positions)
    )
    ratios = character_ratios(text)
    return ToxicityFeatures(
        evidence=log1p(sum(confidence[word] ** 2 for word in hits)),
        surest_hit=max(confidence.values(), default=0),
        strong_hits=log1p(len(strong)),
        strong_kinds=len(set(strong)),
        strong_burst=max(burst_counts, default=0),
        strong_density=len(strong) / n_words,
        medium_kinds=len(set(medium)),
        medium_density=len(medium) / n_words,
        weak_kinds=len(set(weak)),
        weak_density=len(weak) / n_words,
        second_person_density=len(pronoun_positions) / n_words,
        addressed_hits=sum(
            distance <= _PROXIMITY_WINDOW_WORDS for distance in distances
        ),
        second_person_proximity=1 / max(min(distances), 1) if distances else 0,
        capitals=ratios.capitals,
        exclamations=ratios.exclamations,
        symbols=ratios.symbols,
        obfuscation_rate=len(decoded_words) / n_words,
        obfuscated_hits=len(decoded_hits),
    )


def _find_word_positions(words: list[bytes], targets: Set[bytes]) -> list[int]:
    if targets.isdisjoint(words):
        return []
    return [pos for pos, word in enumerate(words) if word in targets]


def _distance_to_nearest(positions: list[int], target: int) -> int:
    insertion_idx = bisect_left(positions, target)
    return min(
        abs(pos - target)
        for pos in positions[max(insertion_idx - 1, 0) : insertion_idx + 1]
    )


def _decode_obfuscated_words(text: bytes) -> list[bytes]:
    """Find and decode words with a leetspeak substitution between letters, such as `id1ot`."""
    shape = text.translate(_SHAPE_TRANSLATION)
    if b"?a" not in shape:
        return []
    spans = (match.span() for match in _OBFUSCATED_SHAPE_PATTERN.finditer(shape))
    return [
        text[start:end].lower().translate(_LEET_TRANSLATION) for start, end in spans
    ]
