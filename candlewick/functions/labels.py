"""Calendar helpers and display labels.

Calendar functions assume a UTC session time zone, which the jobs set.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(c: Column | str) -> Column:
    """The calendar date of a timestamp."""
    return F.to_date(_col(c))


def utc_midnight(c: Column | str) -> Column:
    """The timestamp truncated to midnight of its day."""
    return F.date_trunc("day", _col(c))


def day_label(c: Column | str) -> Column:
    """``yyyy-MM-dd`` label of a timestamp."""
    return F.date_format(_col(c), "yyyy-MM-dd")


def minute_label(c: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm`` label; seconds and fractions are cut, not rounded."""
    return F.date_format(_col(c), "yyyy-MM-dd HH:mm")


def second_label(c: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` label; fractions of a second are cut."""
    return F.date_format(_col(c), "yyyy-MM-dd HH:mm:ss")


#: Label formats by grain.
LABEL_FORMATS = {"day": "yyyy-MM-dd", "minute": "yyyy-MM-dd HH:mm", "second": "yyyy-MM-dd HH:mm:ss"}


def time_label(c: Column | str, grain: str) -> Column:
    """Label of a timestamp at ``day``, ``minute`` or ``second`` grain; finer parts are cut."""
    if grain not in LABEL_FORMATS:
        raise ValueError(f"grain must be one of {sorted(LABEL_FORMATS)}, not {grain!r}")
    return F.date_format(_col(c), LABEL_FORMATS[grain])


def parse_time(c: Column | str, pattern: str) -> Column:
    """Text to a timestamp with a datetime pattern; text that does not fit is null."""
    return F.try_to_timestamp(_col(c), F.lit(pattern))


def display_label(name: Column | str, symbol: Column | str) -> Column:
    """``Bitcoin (BTC)``; null when either part is null."""
    return F.concat(_col(name), F.lit(" ("), _col(symbol), F.lit(")"))


def direction(move: Column | str) -> Column:
    """``up`` for a move of zero or more, ``down`` below zero, else null."""
    m = _col(move)
    return F.when(m >= 0, F.lit("up")).when(m < 0, F.lit("down"))
