"""Normalization of inconsistently formatted ids and tier names in source data."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, ltrim, translate

# Space, tab and no-break space.
_PADDING = " \t\u00a0"


def is_blank(text: Column | str, padding: str = " \t") -> Column:
    """Return whether the text is empty or contains only `padding` characters."""
    # Trimming on the right as well would decode every character of every string.
    return ltrim(text, lit(padding)) == ""


def normalize_name(name: Column | str) -> Column:
    """Trim padding and lowercase ASCII letters, leaving accented characters unchanged."""
    return translate(
        _trim_padding(name), string.ascii_uppercase, string.ascii_lowercase
    )


def normalize_id(identifier: Column | str) -> Column:
    """Strip padding and leading zeros from an id."""
    return ltrim(_trim_padding(identifier), lit("0"))


def _trim_padding(text: Column | str) -> Column:
    return btrim(text, lit(_PADDING))
