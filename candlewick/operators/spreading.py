"""Joining rows back to a summary of their own groups, where one group may be huge."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Parts into which the rows of every group are dealt.
PARTS = 32


def join_summary(rows: DataFrame, summary: DataFrame, keys: list[str], row_id: list[str],
                 parts: int = PARTS) -> DataFrame:
    """Inner join of ``rows`` with ``summary``, which has one row per group of ``keys``.

    Each group's rows are dealt into ``parts`` by a digest of ``row_id``, and
    its summary row is repeated for every part, so no task has to take a whole
    group. The digest gives a recomputed row the same part again. ``row_id``
    should tell the rows of a group apart; rows that it doesn't still join.
    """
    part = F.pmod(F.xxhash64(*row_id), F.lit(parts)).cast("int")
    repeated = summary.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    return rows.withColumn("_part", part).join(repeated, [*keys, "_part"]).drop("_part")
