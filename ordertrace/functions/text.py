"""String expressions: one-to-one upper-casing, LIKE search, attribute parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters whose full upper-case form is longer than one character (such as
# 'ß' -> 'SS').  Searches upper-case one character to exactly one character,
# so these are shielded from Spark's full case mapping and stay as they are.
# The list is derived from the Unicode tables, not written out by hand.
_MULTI_UPPER = "".join(
    chr(c) for c in range(0x10000) if not 0xD800 <= c < 0xE000 and len(chr(c).upper()) != 1
)
# Stand-ins from the Private Use Area, which upper() leaves alone.
_SHIELD = "".join(chr(0xE000 + i) for i in range(len(_MULTI_UPPER)))

# Whitespace as JavaScript's trim() and \s understand it.
WS_CLASS = r"[\s\u00A0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000\uFEFF]"


def fold_upper(c: Column) -> Column:
    """Upper-case each character to exactly one character ('ß' stays 'ß')."""
    shielded = F.translate(c, _MULTI_UPPER, _SHIELD)
    return F.translate(F.upper(shielded), _SHIELD, _MULTI_UPPER)


def like_contains_pattern(q: str) -> str:
    """LIKE pattern for "contains q": % and _ stay wildcards, backslash is literal."""
    return "%" + q.replace("\\", "\\\\") + "%"


def contains_like(c: Column, q: str) -> Column:
    """Case-insensitive LIKE containment of ``q`` in ``c``; NULL never matches."""
    pattern = fold_upper(F.lit(like_contains_pattern(q)))
    return F.coalesce(F.like(fold_upper(c), pattern), F.lit(False))


def normalize_search(q: str | None) -> str | None:
    """Trim blanks at both ends; an empty search is no search."""
    if q is None:
        return None
    q = q.strip(" ")
    return q or None


def strip_ws(c: Column) -> Column:
    return F.regexp_replace(c, rf"^{WS_CLASS}+|{WS_CLASS}+$", "")


# The sales-order attribute names its program as "PROGRAM: <name>;" in any case;
# the match is unanchored, so "SUBPROGRAM:" counts as well.
PROGRAM_ATTRIBUTE_PATTERN = rf"(?i)PROGRAM:{WS_CLASS}*([^;]+)"


def program_from_attribute(attribute: Column) -> Column:
    """Program named in a sales order's free-text attribute, trimmed and upper-cased.

    NULL when the attribute is NULL or names no program; a whitespace-only
    name gives ''.
    """
    raw = F.regexp_extract(attribute, PROGRAM_ATTRIBUTE_PATTERN, 1)
    return F.when(raw == "", F.lit(None).cast("string")).otherwise(fold_upper(strip_ws(raw)))
