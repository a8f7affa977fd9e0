"""String expressions: name tokens and normalized codes."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# A name token is a run of characters that are not white space.  ``(?U)`` makes
# Java's ``\s`` cover Unicode white space (tab, U+00A0, U+3000, ...); the
# information separators U+001C-U+001F are white space for Python's split too.
NAME_TOKEN_PATTERN = r"(?U)[^\s\x1c-\x1f]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def name_tokens(name: Column | str) -> Column:
    """Array of the white-space separated tokens of a name (empty for blank, NULL for NULL)."""
    return F.regexp_extract_all(_col(name), F.lit(NAME_TOKEN_PATTERN), 0)


def first_last_name(name: Column | str) -> tuple[Column, Column]:
    """First and last token of a name; both NULL for a blank or NULL name."""
    tokens = name_tokens(name)
    return F.try_element_at(tokens, F.lit(1)), F.try_element_at(tokens, F.lit(-1))


def norm_lower(c: Column | str) -> Column:
    """Trimmed, lower-cased text (status and type codes)."""
    return F.lower(F.trim(_col(c)))


def norm_upper(c: Column | str) -> Column:
    """Trimmed, upper-cased text (payment methods, warehouses)."""
    return F.upper(F.trim(_col(c)))


def digits_only(c: Column | str) -> Column:
    return F.regexp_replace(_col(c), r"[^0-9]", "")
