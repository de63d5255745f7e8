"""Filters and orderings used by the dashboard questions.

Filters compare bare columns with literals so Catalyst pushes them into the
Parquet scan, and on tables laid out by UTC day they also name the days, so
only those partitions are listed and read; orderings spell out where nulls go, following the SQL
convention of the dashboards (nulls last ascending, first descending).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_names(df: DataFrame, names: Sequence[str] | None, column: str = "name") -> DataFrame:
    """Keep rows whose name is one of ``names``; ``None`` keeps every row.

    Names are compared exactly: case and spaces matter. ``[]`` keeps none.
    """
    if names is None:
        return df
    return df.where(F.col(column).isin(list(names)))


#: Partition column of tables laid out by UTC calendar day.
DAY_PARTITION = "day"


def _utc(instant: dt.datetime) -> dt.datetime:
    """An instant in UTC; a naive one is taken as UTC, whatever the machine's zone."""
    if instant.tzinfo is None:
        return instant.replace(tzinfo=dt.timezone.utc)
    return instant.astimezone(dt.timezone.utc)


def _days(df: DataFrame, first: dt.datetime, last: dt.datetime) -> DataFrame:
    """Add the day-partition predicate implied by a time range, when the
    table is laid out by UTC day: only those partitions are read."""
    if DAY_PARTITION not in df.columns:
        return df
    day = F.col(DAY_PARTITION)
    return df.where((day >= F.lit(_utc(first).date())) & (day <= F.lit(_utc(last).date())))


def filter_at(df: DataFrame, instant: dt.datetime, column: str = "timestamp") -> DataFrame:
    """Rows stamped exactly at ``instant``."""
    return _days(df, instant, instant).where(F.col(column) == F.lit(_utc(instant)))


def filter_minute(df: DataFrame, minute: dt.datetime, column: str = "timestamp") -> DataFrame:
    """Rows in the half-open minute ``[minute, minute + 1 minute)``."""
    start = _utc(minute).replace(second=0, microsecond=0)
    end = start + dt.timedelta(minutes=1)
    return (_days(df, start, end - dt.timedelta(microseconds=1))
            .where((F.col(column) >= F.lit(start)) & (F.col(column) < F.lit(end))))


def filter_between(df: DataFrame, start: dt.datetime, end: dt.datetime,
                   column: str = "timestamp") -> DataFrame:
    """Rows with ``start <= column <= end``, both ends inclusive."""
    return (_days(df, start, end)
            .where((F.col(column) >= F.lit(_utc(start))) & (F.col(column) <= F.lit(_utc(end)))))


def filter_year_to_date(df: DataFrame, as_of: dt.datetime, column: str = "timestamp") -> DataFrame:
    """Rows from January 1 of ``as_of``'s year in UTC to ``as_of``, both inclusive."""
    start = dt.datetime(_utc(as_of).year, 1, 1, tzinfo=dt.timezone.utc)
    return filter_between(df, start, as_of, column)


def exclude_symbols(df: DataFrame, fragment: str = "USD", column: str = "symbol") -> DataFrame:
    """Drop rows whose symbol contains ``fragment`` (case-sensitive) or is null."""
    return df.where(~F.col(column).contains(fragment))


def sort_key(column: str, direction: str = "ASC") -> Column:
    """Sort expression with SQL null placement: last ascending, first descending."""
    direction = direction.upper()
    if direction == "ASC":
        return F.asc_nulls_last(column)
    if direction == "DESC":
        return F.desc_nulls_first(column)
    raise ValueError(f"direction must be ASC or DESC, not {direction!r}")


def first_n_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                      n: int) -> DataFrame:
    """The first ``n`` rows of each group by ``order``.

    Planned with a ``WindowGroupLimit`` that keeps only ``n`` rows per group
    on each partition before the shuffle, so a large group never reaches
    one task whole.
    """
    from pyspark.sql import Window

    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")
