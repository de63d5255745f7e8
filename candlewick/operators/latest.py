"""Latest row per key.

Written as a grouped ``max_by`` over a struct of the wanted columns rather
than a ``row_number`` window: the aggregate combines partially on the map
side, so a key holding a large share of all rows ships one row per input
partition instead of all of its rows to a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence[str],
              columns: Sequence[str] | None = None) -> DataFrame:
    """For each ``keys`` group, the row with the largest ``order`` tuple.

    ``columns`` (default: all non-key columns) are all taken from that one
    row, nulls included: no older value fills a null. Rows tied on the whole
    ``order`` tuple must be equal for the result to be deterministic.
    """
    keys = list(keys)
    wanted = [c for c in (columns or df.columns) if c not in keys]
    rank = F.struct(*[F.col(c) for c in order])
    row = F.struct(*[F.col(c) for c in wanted])
    return (df.groupBy(*keys)
              .agg(F.max_by(row, rank).alias("_latest"))
              .select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in wanted]))
