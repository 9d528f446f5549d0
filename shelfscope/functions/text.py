"""Text expressions for product names, brands and search terms."""

from __future__ import annotations

import string
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps each lower-case Latin letter with an accent or a stroke to its base letter.
_ACCENT_FOLDING_MAP = {
    letter: name[3].lower()
    for letter in map(chr, range(0xC0, 0x250))
    if (name := unicodedata.name(letter).split())[:3] == ["LATIN", "SMALL", "LETTER"]
    and len(name[3]) == 1
}


def title_case(text: Column) -> Column:
    """Capitalize each sequence of letters, including after a hyphen, and lower-case the rest."""
    tokens = F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+|\P{L}+"), 0)
    return F.array_join(F.transform(tokens, F.initcap), "")


def fold_ascii(text: Column | str) -> Column:
    """Trim spaces and lower-case ASCII letters, leaving all other characters unchanged."""
    return F.translate(F.trim(text), string.ascii_uppercase, string.ascii_lowercase)


def fold_accents(text: Column | str) -> Column:
    """Lower-case text, remove apostrophes and strip accents from Latin letters."""
    folded = F.translate(
        F.lower(text),
        "".join(_ACCENT_FOLDING_MAP),
        "".join(_ACCENT_FOLDING_MAP.values()),
    )
    return F.regexp_replace(folded, r"['\u2019\u0300-\u036F]", "")


def words(text: Column | str) -> Column:
    """Tokenize text into distinct lower-cased words and numbers, in order of first appearance."""
    return F.array_distinct(
        F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    )
