"""International phone prefixes from a dial-code lookup."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def dial_code_lookup(dial_codes: DataFrame) -> DataFrame:
    """One row per country code: the dial code of its smallest ``entry_no``.

    The result has one row per distinct country code, so its size is bounded by
    the number of countries and it is safe to broadcast.
    """
    return (dial_codes
            .where(F.col("code").isNotNull())
            .groupBy("code")
            .agg(F.min_by("dial_code", "entry_no").alias("dial_code")))


def country_key(country: Column | str) -> Column:
    """Country as matched against the lookup: trailing spaces removed, case kept."""
    c = F.col(country) if isinstance(country, str) else country
    return F.rtrim(c)


def prefixed_phone(phone: Column | str, dial_code: Column | str) -> Column:
    """Keep a phone starting with '+'; otherwise prepend the dial code verbatim.

    A missing dial code (unknown or NULL country, or a NULL entry) gives NULL;
    an empty dial code leaves the phone as it is.
    """
    p = F.col(phone) if isinstance(phone, str) else phone
    d = F.col(dial_code) if isinstance(dial_code, str) else dial_code
    return F.when(p.startswith("+"), p).otherwise(F.concat(d, p))
