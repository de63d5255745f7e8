"""Reshaping long rows: one wide series per time, grouped reductions, casts.

These are what a chart viewer does to query results (split rows into one
series per name, or group and reduce), expressed as DataFrame operators so
they run in the cluster on whole tables.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Reductions ``group_reduce`` understands, by name.
REDUCERS = {"mean": F.avg, "sum": F.sum, "min": F.min, "max": F.max, "count": F.count}


def pivot_series(df: DataFrame, names: Sequence[str], metric: str, time: str = "timestamp",
                 key: str = "name", tie: str = "seq") -> DataFrame:
    """One row per ``time`` at which any of ``names`` has a row, with one
    column per name (in the order given) holding that name's ``metric``.

    Several rows of one name at one time resolve to the one with the largest
    ``tie``. Rows with a null time are left out. The values of ``names`` are
    fixed, so the pivot needs no pass to discover them.
    """
    rows = df.where(F.col(time).isNotNull() & F.col(key).isin(list(names)))
    return rows.groupBy(time).pivot(key, list(names)).agg(F.max_by(metric, tie))


def group_reduce(df: DataFrame, keys: Sequence[str], reductions: Mapping[str, str],
                 count_rows: bool = True) -> DataFrame:
    """Group by ``keys`` and reduce each column with the named reduction.

    ``{"price": "mean"}`` gives ``avg_price``-style columns named
    ``<reduction>_<column>`` (``mean`` is spelled ``avg``), plus ``rows``.
    Every reduction combines partially before the shuffle.
    """
    aggregates: list[Column] = []
    for column, how in reductions.items():
        if how not in REDUCERS:
            raise ValueError(f"unknown reduction {how!r}; use one of {sorted(REDUCERS)}")
        label = "avg" if how == "mean" else how
        aggregates.append(REDUCERS[how](column).alias(f"{label}_{column}"))
    if count_rows:
        aggregates.append(F.count(F.lit(1)).alias("rows"))
    return df.groupBy(*keys).agg(*aggregates)


def try_cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast the named columns, turning values that do not convert into null
    instead of failing the job; binary columns become UTF-8 text first when
    cast to a string."""
    return df.withColumns({c: F.col(c).try_cast(t) for c, t in types.items()})
