"""Candles that a stream closed too early, and what they should have been."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.operators.feed import OFFSET_BLOCK, max_before
from candlewick.operators.rollup import candle_prices


def flag_late(ticks: DataFrame, width: str = "3 minutes", allowance_seconds: int = 30) -> DataFrame:
    """``ticks`` with their ``window`` and whether they came after it had closed (``late``).

    A window closes when an earlier record of the partition holds a tick of
    ``allowance_seconds`` or more past its end. The quotes of a record share its
    time, so lateness is judged per record. ``ticks`` are read twice.
    """
    records = ticks.where("pos = 0").select("kafka_partition", "kafka_offset", "timestamp").distinct()
    seen = max_before(records, "kafka_partition", "kafka_offset", "timestamp",
                      F.floor(F.col("kafka_offset") / F.lit(OFFSET_BLOCK)), "newest")
    closed = F.col("newest") >= F.window("timestamp", width)["end"] + F.make_dt_interval(
        secs=F.lit(allowance_seconds))
    late = seen.where(closed).select("kafka_partition", "kafka_offset", F.lit(True).alias("late"))
    return (ticks.join(late, ["kafka_partition", "kafka_offset"], "left")
                 .withColumn("late", F.coalesce("late", F.lit(False)))
                 .withColumn("window", F.window("timestamp", width)))


def corrected_candles(flagged: DataFrame) -> DataFrame:
    """Every candle with a late tick: as it was stored, and as all its ticks make it."""
    return (flagged.groupBy("name", "window")
            .agg(F.count_if("late").alias("late_ticks"), *candle_prices(~F.col("late"), "stored_"),
                 *candle_prices(F.lit(True)))
            .where("late_ticks > 0")
            .select("name", F.col("window.start").alias("window_start"),
                    F.col("window.end").alias("window_end"), "late_ticks", "stored_open", "stored_high",
                    "stored_low", "stored_close", "open", "high", "low", "close"))
