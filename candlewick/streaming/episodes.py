"""Episodes of strong price moves, kept up to date while snapshots stream in.

The strong snapshots are stored by day, each once. After a micro-batch, the
episodes of the days it touched are built anew, together with neighbouring days
that an episode connects across midnight, so late ticks can extend or join
episodes of any age at the cost of a few days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.session import materialize
from candlewick.streaming.keyed import merge_days, read_days, touched_days


def strong_snapshots(ticks: DataFrame, min_change: float) -> DataFrame:
    """Name, direction and time of ticks that changed by ``min_change`` percent or more."""
    change = F.col("percentage_change")
    direction = F.when(change >= min_change, "up").when(change <= -min_change, "down")
    return farthest(ticks.select("name", direction.alias("direction"), "timestamp",
                                 F.to_date("timestamp").alias("day"), change.alias("change"))
                         .where("name IS NOT NULL AND direction IS NOT NULL"))


def farthest(rows: DataFrame) -> DataFrame:
    """Of several changes at one time the one farthest from 0."""
    return rows.groupBy("name", "direction", "timestamp", "day").agg(
        F.max_by("change", F.abs("change")).alias("change"))


def episodes(strong: DataFrame, max_pause: int) -> DataFrame:
    """Snapshots at most ``max_pause`` seconds apart, as one row with the day it begins on."""
    # Spark also joins a row that comes exactly when a session ends.
    session = F.session_window("timestamp", f"{max_pause} seconds")
    return (strong.groupBy("name", "direction", session)
                  .agg(F.min("timestamp").alias("episode_start"), F.max("timestamp").alias("episode_end"),
                       F.count("*").alias("snapshots"),
                       F.max_by("change", F.abs("change")).alias("peak_change"))
                  .drop("session_window").withColumn("day", F.to_date("episode_start")))


def _connected(strong: DataFrame, days: list[dt.date], max_pause: int) -> list[dt.date]:
    """``days`` and all that an episode connects with them across midnight."""
    midnight = F.to_date(F.col("timestamp") + F.make_dt_interval(secs=F.lit(max_pause)))
    early = F.unix_micros("timestamp") - F.unix_micros(F.col("day").cast("timestamp")) <= max_pause * 1_000_000
    late = midnight > F.col("day")
    near = (strong.where(early | late)
                  .select("name", "direction", F.explode(F.filter(F.array(
                      F.when(late, F.struct(midnight.alias("day"), F.lit(0).alias("after"))),
                      F.when(early, F.struct("day", F.lit(1).alias("after")))), lambda x: x.isNotNull()))
                          .alias("side"))
                  .groupBy("name", "direction", "side.day").agg(F.count_distinct("side.after").alias("sides")))
    crossed = {r[0] for r in near.where("sides = 2").select("day").distinct().collect()}
    found, day = set(days), dt.timedelta(days=1)
    edge = list(days)
    while edge:
        at = edge.pop()
        for other, border in ((at - day, at), (at + day, at + day)):
            if border in crossed and other not in found:
                found.add(other)
                edge.append(other)
    return sorted(found)


def update_episodes(ticks: DataFrame, root: str, min_change: float, max_pause: int) -> None:
    """Fold a batch of ticks into ``root/strong`` and correct ``root/episodes``."""
    fresh = materialize(strong_snapshots(ticks, min_change))
    days = touched_days(fresh)
    if not days:
        return
    merge_days(fresh, f"{root}/strong", farthest)
    strong = read_days(fresh.sparkSession, f"{root}/strong", fresh.schema)
    days = _connected(strong, days, max_pause)
    rebuilt = episodes(strong.where(F.col("day").isin(days)), max_pause)
    # A row without a name keeps a day's folder, which would else not be replaced when its
    # last episode has become part of an earlier one.
    marks = fresh.sparkSession.createDataFrame([(d,) for d in days], "day date")
    (rebuilt.unionByName(marks, allowMissingColumns=True)
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("day").parquet(f"{root}/episodes"))
