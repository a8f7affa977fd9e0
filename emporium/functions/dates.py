"""Calendar expressions.  Sessions run in UTC, so dates are UTC dates."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_of(ts: Column | str) -> Column:
    """UTC calendar day of a timestamp (the day partition value)."""
    return F.to_date(_col(ts))


def month_start(ts: Column | str) -> Column:
    """First day of the UTC month of a timestamp."""
    return F.trunc(F.to_date(_col(ts)), "month")


def date_key(ts_or_date: Column | str) -> Column:
    """Integer ``yyyyMMdd`` key of a timestamp's or date's UTC day; NULL stays NULL."""
    d = F.to_date(_col(ts_or_date))
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def hour_start(ts: Column | str) -> Column:
    return F.date_trunc("hour", _col(ts))


SECOND_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss"


def to_second_text(ts: Column | str) -> Column:
    return F.date_format(_col(ts), SECOND_TEXT_FORMAT)


def parse_second_text(text: Column | str) -> Column:
    return F.to_timestamp(_col(text), SECOND_TEXT_FORMAT)
