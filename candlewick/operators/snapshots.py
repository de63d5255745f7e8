"""Typed snapshots: all quotes of one instant packed into one record.

A snapshot is ``{timestamp, data: [quote, ...]}``, the shape the collector
publishes. Packing groups rows by instant; a group is one listing page at
one moment, so its size is bounded by the number of listed assets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.schemas import PUBLISH_TIME_FORMAT, TYPED_QUOTE

QUOTE_COLUMNS = [f.name for f in TYPED_QUOTE.fields]


def nest_snapshots(rows: DataFrame) -> DataFrame:
    """One ``(timestamp, data)`` row per distinct non-null timestamp.

    ``data`` holds the instant's quotes ordered by place (nulls last), then
    ``seq``.
    """
    keyed = F.struct(F.col("place").isNull().alias("_no_place"), F.col("place").alias("_place"),
                     F.col("seq").alias("_seq"),
                     F.struct(*[F.col(c) for c in QUOTE_COLUMNS]).alias("quote"))
    packed = (rows.where(F.col("timestamp").isNotNull())
                  .groupBy("timestamp")
                  .agg(F.array_sort(F.collect_list(keyed)).alias("_quotes")))
    return packed.select("timestamp", F.transform("_quotes", lambda q: q["quote"]).alias("data"))


def encode_snapshots(snapshots: DataFrame) -> DataFrame:
    """Serialize each snapshot as one JSON message ``value``.

    Times are written with microseconds in the session zone (UTC), and null
    fields are written as JSON null so that every key is present.
    """
    value = F.to_json(F.struct("timestamp", "data"),
                      {"timestampFormat": PUBLISH_TIME_FORMAT, "ignoreNullFields": "false"})
    return snapshots.select("timestamp", value.alias("value"))


def unnest_snapshots(snapshots: DataFrame) -> DataFrame:
    """One row per quote with its 0-based array position ``pos``."""
    fields = ["name", "symbol", "place", "price", "volume", "top_tier_volume", "market_cap",
              "percentage_change"]
    return (snapshots.select("timestamp", F.posexplode("data").alias("pos", "quote"))
                     .select("timestamp", F.col("pos").cast("int").alias("pos"),
                             *[F.col(f"quote.{f}").alias(f) for f in fields]))
