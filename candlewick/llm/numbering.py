"""Positions of rows within sorted groups, without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.session import materialize


def numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with their ``_position`` from 0 and the ``_size`` of their group.

    The rows are dealt out as sorted ranges, so a group of any size is spread
    over many tasks; the positions follow from how many rows of a group lie
    in earlier ranges. ``group`` and ``order`` should tell all rows apart:
    rows that they don't are numbered in any order. A null group is a group.
    ``rows`` are read twice, so store them first if they cost much to compute.
    """
    dealt = materialize(rows.repartitionByRange(group, *order)
                        .sortWithinPartitions(group, *order)
                        .withColumn("_at", F.monotonically_increasing_id()))
    # The upper bits of these ids number the ranges.
    part = F.shiftright("_at", 33).alias("_part")
    along = Window.partitionBy("_group").orderBy("_part")
    parts = (dealt.groupBy(F.col(group).alias("_group"), part)
                  .agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
                  .withColumn("_size", F.sum("_n").over(Window.partitionBy("_group")))
                  .withColumn("_before", F.sum("_n").over(along) - F.col("_n")))
    same = dealt[group].eqNullSafe(parts["_group"]) & (F.shiftright("_at", 33) == parts["_part"])
    return (dealt.join(parts, same)
                 .withColumn("_position", F.col("_at") - F.col("_first") + F.col("_before"))
                 .drop("_at", "_part", "_group", "_first", "_n", "_before"))
