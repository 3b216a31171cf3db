"""Language-agnostic text statistics for quality filtering."""

from collections import Counter
from math import log1p
from string import ascii_uppercase, digits, punctuation
from typing import NamedTuple

_PROSE_PUNCTUATION = ".,;:'\"()-"
_CHAR_CLASSES = {
    b"U": ascii_uppercase,
    b"9": digits,
    b"#": punctuation,
    b".": _PROSE_PUNCTUATION,
    b"!": "!?",
}
_CLASS_BY_BYTE = {
    ord(char): name[0] for name, chars in _CHAR_CLASSES.items() for char in chars
}
_CLASS_TRANSLATION = bytes(_CLASS_BY_BYTE.get(byte, 0) for byte in range(256))


class CharacterRatios(NamedTuple):
    """The fraction of a text's bytes in each of several ASCII character classes."""

    capitals: float
    digits: float
    symbols: float
    prose_marks: float
    exclamations: float


class TextStatistics(NamedTuple):
    """Length, composition and repetition metrics for a text. All are 0 for empty text."""

    capitals: float
    digits: float
    symbols: float
    prose_marks: float
    exclamations: float
    log_words: float
    word_length: float
    short_words: float
    top_word: float
    repeated_words: float
    repeated_word_pairs: float
    words_per_line: float
    repeated_lines: float
    unfinished_lines: float


def character_ratios(text: bytes) -> CharacterRatios:
    classes = text.translate(_CLASS_TRANSLATION)
    return CharacterRatios(
        *(classes.count(name) / max(len(text), 1) for name in _CHAR_CLASSES)
    )


def text_statistics(text: bytes) -> TextStatistics:
    words = text.split()
    lines = [line for line in map(bytes.strip, text.splitlines()) if line]
    counts = Counter(words)
    lengths = list(map(len, words))
    bigrams = list(zip(words, words[1:], strict=False))
    n_words = max(len(words), 1)
    n_lines = max(len(lines), 1)
    return TextStatistics(
        *character_ratios(text),
        log_words=log1p(len(words)),
        word_length=sum(lengths) / n_words,
        short_words=sum(map(lengths.count, (1, 2, 3))) / n_words,
        top_word=(max(counts.values(), default=1) - 1) / n_words,
        repeated_words=(len(words) - len(counts)) / n_words,
        repeated_word_pairs=(len(bigrams) - len(set(bigrams))) / n_words,
        words_per_line=len(words) / n_lines,
        repeated_lines=(len(lines) - len(set(lines))) / n_lines,
        unfinished_lines=sum(line[-1] not in b".!?\"'" for line in lines) / n_lines,
    )
