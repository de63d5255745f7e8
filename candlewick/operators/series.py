"""One price per asset and day, and what happens along such a series.

A series holds at most one entry per calendar day, so windows over a whole one
are bounded by the calendar (some 18,000 entries in fifty years), however many
rows an asset has. These rows are reduced to days before any window runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Relative difference below which two values count as equal.
CLOSE = 1e-9

#: Entries on both sides that a turning point must exceed.
SIDE = 5


def daily_entries(rows: DataFrame, *columns: str) -> DataFrame:
    """Per name and UTC day, ``columns`` of the row that was loaded first (smallest ``seq``)."""
    return (rows.where("name IS NOT NULL AND timestamp IS NOT NULL")
                .groupBy("name", F.to_date("timestamp").alias("day"))
                .agg(F.min_by(F.struct(*columns), "seq").alias("_first"))
                .select("name", "day", "_first.*"))


def price_series(rows: DataFrame, *columns: str) -> DataFrame:
    """The daily entries with a price above 0; of several on a day, the first such one."""
    return daily_entries(rows.where("price > 0"), "price", *columns)


def along(name: str = "name") -> Window:
    return Window.partitionBy(name).orderBy("day")


def numbered_series(series: DataFrame) -> DataFrame:
    """A series with the ``number`` of each entry from 1, their count ``n`` and the next price."""
    return series.select("*", F.row_number().over(along()).alias("number"),
                         F.count("*").over(Window.partitionBy("name")).alias("n"),
                         F.lead("price").over(along()).alias("next_price"))


def mean_of_last(count: int) -> Column:
    return F.avg("price").over(along().rowsBetween(1 - count, 0))


def rising(short: Column, long: Column) -> Column:
    """Whether the short mean exceeds the long one, beyond rounding."""
    return short - long >= CLOSE * long


def growth_while(held: Column) -> Column:
    """Growth of what is invested at those entries of a group where ``held``, until the next."""
    return F.product(F.when(held, F.col("next_price") / F.col("price")).otherwise(1.0))


def later_entries(marks: DataFrame, series: DataFrame, after: str) -> DataFrame:
    """Every mark with each later entry of its series, as ``later_day`` and ``later_price``.

    Marks are few (turning points, sharp falls) and their series bounded.
    """
    later = series.select("name", F.col("day").alias("later_day"), F.col("price").alias("later_price"))
    return marks.join(later, "name").where(F.col("later_day") > F.col(after))


def double_tops(series: DataFrame, tolerance: float = 0.03, mirrored: bool = False) -> DataFrame:
    """Confirmed double tops, or double bottoms with ``mirrored``.

    A top exceeds ``SIDE`` entries on both sides. Two neighbouring tops within
    ``tolerance`` of the first form a pattern, which the first later price below
    the lowest one between them confirms, unless one above both tops comes
    before. A bottom is a top of the negative prices.
    """
    sign = -1 if mirrored else 1
    level = series.select("name", "day", (sign * F.col("price")).alias("price"))
    before, after = along().rowsBetween(-SIDE, -1), along().rowsBetween(1, SIDE)
    is_top = ((F.count("price").over(before) == SIDE) & (F.count("price").over(after) == SIDE)
              & (F.col("price") > F.max("price").over(before))
              & (F.col("price") > F.max("price").over(after)))
    marked = level.withColumn("top", is_top)
    # An entry belongs to the last top up to it; what follows the top itself lies before the next.
    parts = (marked.withColumn("part", F.count_if("top").over(along()))
                   .where("part > 0").groupBy("name", "part")
                   .agg(F.min("day").alias("first_day"), F.min_by("price", "day").alias("first"),
                        F.min(F.expr("if(top, null, price)")).alias("neckline")))
    next_top = Window.partitionBy("name").orderBy("part")
    pairs = (parts.withColumn("second_day", F.lead("first_day").over(next_top))
                  .withColumn("second", F.lead("first").over(next_top))
                  .where(F.abs(F.col("second") - F.col("first")) <= tolerance * F.abs("first")))
    high = F.greatest("first", "second")
    return (later_entries(pairs, level, "second_day")
            .groupBy("name", "first_day", "second_day", "neckline")
            .agg(F.min(F.when(F.col("later_price") < F.col("neckline"), F.col("later_day")))
                  .alias("confirmed_day"),
                 F.min(F.when(F.col("later_price") > high, F.col("later_day"))).alias("broken_day"))
            .where("confirmed_day < coalesce(broken_day, date'9999-12-31')")
            .select("name", F.lit("double_bottom" if mirrored else "double_top").alias("pattern"),
                    "first_day", "second_day", (sign * F.col("neckline")).alias("neckline"),
                    "confirmed_day"))
