"""Open/high/low/close candles over tumbling event-time windows.

The same ``ohlc`` function serves batch tables and streaming DataFrames.
Windows are aligned to the epoch (optionally shifted by ``start_time``), and
open and close are chosen by an explicit ordering, never by arrival order,
so the result does not depend on partitioning. All four aggregates are
declarative and combine partially before the shuffle, so a hot asset only
ships one partial row per (window, input partition).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.functions.labels import direction


#: Integer types that fit in a signed 64-bit tie-break.
_INTEGRAL = {"tinyint", "smallint", "int", "bigint"}
#: Spacing of whole microseconds in the packed key; above every shifted tie-break.
_TIE_SPAN = "100000000000000000000"
#: Shift that makes every signed 64-bit tie-break non-negative.
_TIE_SHIFT = "9223372036854775808"


def ordering_key(df: DataFrame, order: Sequence[str]) -> Column:
    """One sortable value that orders rows like the tuple ``order``.

    For (timestamp, integer) the pair is packed exactly into one
    ``DECIMAL(38,0)``: microseconds times 10**20 plus the tie-break shifted
    to be non-negative (a null tie-break sorts first, as in a struct). With
    a scalar key ``min_by``/``max_by`` over a double run as hash aggregates;
    a struct key forces a sort of every input split. Other tuples fall back
    to the struct.
    """
    types = dict(df.dtypes)
    if len(order) == 2 and types.get(order[0]) == "timestamp" and types.get(order[1]) in _INTEGRAL:
        micros = F.unix_micros(order[0]).cast("decimal(18,0)")
        tie = F.coalesce(F.col(order[1]).cast("decimal(20,0)")
                         + F.lit(_TIE_SHIFT).cast("decimal(20,0)"),
                         F.lit(-1).cast("decimal(20,0)"))
        return micros * F.lit(_TIE_SPAN).cast("decimal(21,0)") + tie
    return F.struct(*[F.col(c) for c in order])


def ohlc(ticks: DataFrame, duration: str = "3 minutes",
         order: Sequence[str] = ("timestamp", "seq"), start_time: str | None = None,
         key: str = "name", time: str = "timestamp", price: str = "price") -> DataFrame:
    """Candles per ``key`` and window.

    Ticks with a null time are ignored. ``open``/``close`` are the prices of
    the first/last tick with a price by ``order``; ``high``/``low`` are the
    extreme non-null prices; all four are null when no tick has a price. A
    null key forms its own group.
    """
    rank = F.when(F.col(price).isNotNull(), ordering_key(ticks, order))
    window = (F.window(time, duration, startTime=start_time) if start_time
              else F.window(time, duration))
    return (ticks
            .where(F.col(time).isNotNull())
            .groupBy(F.col(key).alias("name"), window.alias("window"))
            .agg(F.min_by(price, rank).alias("open"),
                 F.max(price).alias("high"),
                 F.min(price).alias("low"),
                 F.max_by(price, rank).alias("close"))
            .select("name",
                    F.col("window.start").alias("window_start"),
                    F.col("window.end").alias("window_end"),
                    "open", "high", "low", "close"))


def label_direction(candles: DataFrame) -> DataFrame:
    """Add ``move = close - open`` and ``direction`` (``up``/``down``/null)."""
    move = F.col("close") - F.col("open")
    return candles.withColumn("move", move).withColumn("direction", direction("move"))
