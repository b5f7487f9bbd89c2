"""Normalization and matching of manually entered text."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce
from itertools import product, takewhile

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_PREFIXES = 64
MAX_PREFIX_LETTERS = 3
# The only non-ASCII letters whose lowercase form starts with an ASCII letter.
_NON_ASCII_UPPERCASE = {
    "i": "\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}",
    "k": "\N{KELVIN SIGN}",
}


def normalize_text(text: Column | str) -> Column:
    """Convert to uppercase, collapse repeated spaces and trim leading and trailing spaces."""
    return F.trim(F.regexp_replace(F.upper(text), "  +", " "))


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null; whitespace-only strings are preserved."""
    return F.nullif(text, F.lit(""))


def is_any_of(text: Column | str, names: Iterable[str]) -> Column:
    """Check whether the text is in `names`, case-insensitively. Whitespace is significant."""
    return F.lower(text).isin([name.lower() for name in names])


def build_prefix_pushdown_filter(column: str, names: Iterable[str]) -> Column:
    """Build a Parquet pushdown predicate that matches a superset of the rows `is_any_of` matches.

    Column statistics can't be used on a lowercased column, so this enumerates every case variant of
    each name's prefix. Prefixes are shortened as needed to limit the number of variants.
    """
    ascii_prefixes = ["".join(takewhile(str.isascii, name.lower())) for name in names]
    for length in range(MAX_PREFIX_LETTERS, 0, -1):
        variants = {
            variant
            for prefix in ascii_prefixes
            for variant in _case_variants(prefix[:length])
        }
        if len(variants) <= MAX_PREFIXES:
            break
    return reduce(
        operator.or_, map(F.col(column).startswith, sorted(variants)), F.lit(False)
    )


def _case_variants(prefix: str) -> Iterable[str]:
    char_variants = [
        {char, char.upper(), _NON_ASCII_UPPERCASE.get(char, char)} for char in prefix
    ]
    return map("".join, product(*char_variants))
