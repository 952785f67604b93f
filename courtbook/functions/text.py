"""String helpers for name normalization and match keys."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lower-case Latin letters with a stroke, which Unicode does not decompose into letter and accent.
_STROKED_LETTERS = {"đ": "d", "ħ": "h", "ł": "l", "ø": "o", "ŧ": "t"}
_ACCENTED_LATIN = range(0xC0, 0x250)


def _build_accent_map() -> dict[str, str]:
    bases = {
        chr(code): unicodedata.normalize("NFD", chr(code))[0]
        for code in _ACCENTED_LATIN
    }
    return {
        letter: base for letter, base in bases.items() if "a" <= base <= "z"
    } | _STROKED_LETTERS


_ACCENT_MAP = _build_accent_map()


def null_if_empty(text: Column) -> Column:
    return F.nullif(text, F.lit(""))


def full_name(
    first: Column | str = "first_name", last: Column | str = "last_name"
) -> Column:
    """Join the first and last name with a space. Returns null if either is null."""
    return F.concat(first, F.lit(" "), last)


def composite_key(*parts: Column | str) -> Column:
    """Build a pipe-delimited key. Returns null if any part is null."""
    return F.concat(*[token for part in parts for token in (F.lit("|"), part)][1:])


def folded(text: Column | str) -> Column:
    """Trim and lowercase text, preserving accents and inner spaces."""
    return F.lower(F.trim(text))


def match_key(text: Column | str) -> Column:
    """Normalize text to lowercase, unaccented letters and digits. Returns null if none remain."""
    lowercased = F.lower(text)
    unaccented = F.translate(
        lowercased, "".join(_ACCENT_MAP), "".join(_ACCENT_MAP.values())
    )
    is_ascii = F.octet_length(text) == F.length(text)
    normalized = F.when(is_ascii, lowercased).otherwise(unaccented)
    return null_if_empty(F.regexp_replace(normalized, r"[^\p{L}\p{N}]+", ""))


def deletion_neighbourhood_keys(text: Column) -> Column:
    """Generate blocking keys for fuzzy matching with an equi-join.

    The keys are hashes of the text and of each single-character deletion. Two strings share a key
    if they differ by one inserted, deleted, substituted or moved character.
    """
    return F.transform(
        F.sequence(F.lit(1), F.length(text) + 1),
        lambda position: F.xxhash64(F.overlay(text, F.lit(""), position, F.lit(1))),
    )
