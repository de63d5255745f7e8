"""Feed quality: how the live tick feed and the daily table agree, where an
asset's live quotes went silent, and how far dollar stablecoins drift from
their peg.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.functions.labels import utc_date
from candlewick.operators.feed import max_before
from candlewick.operators.ingest import message_ticks
from candlewick.operators.latest import latest_by
from candlewick.operators.rollup import FEED_ORDER
from candlewick.plans.daily import fullest_rows_per_day
from candlewick.plans.messages import MESSAGE_TICKS_SQL
from candlewick.session import materialize, prepare
from candlewick.sources.tables import DAILY_QUOTES, MARKET_TICKS, RETAINED_MESSAGES, read_table

#: An asset quoted every ~30 s counts as silent after this many seconds.
DEFAULT_ASSET_GAP_SECONDS = 90
#: Width of a block of the per-asset time-ordered scan.
GAP_BLOCK_SECONDS = 3_600


def fullest_daily_rows(daily: DataFrame) -> DataFrame:
    """One daily row per asset name and UTC day, with ``day`` (see
    ``fullest_rows_per_day``), narrowed to what the reconciliation compares."""
    return fullest_rows_per_day(daily).select("name", "day", "seq", "timestamp", "price",
                                              "percentage_change")


def live_daily_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each asset's last live tick of a UTC day beside the daily table's row.

    Both sides are reduced to one row per (name, day) before the join, so
    the join shuffles one row per asset and day whatever the tick volume.
    Only days that both feeds hold are compared.
    """
    prepare(spark)
    ticks = (read_table(spark, data_dir, MARKET_TICKS)
             .where(F.col("timestamp").isNotNull() & F.col("name").isNotNull())
             .withColumn("day", utc_date("timestamp")))
    live = latest_by(ticks, ["name", "day"], ["timestamp", "seq"],
                     ["timestamp", "price", "percentage_change"])
    stored = fullest_daily_rows(read_table(spark, data_dir, DAILY_QUOTES))
    gap_pct = F.when(F.col("daily_price") != 0,
                     F.lit(100.0) * (F.try_divide(F.col("live_price"), F.col("daily_price"))
                                     - F.lit(1.0)))
    return (live.select("name", "day", F.col("timestamp").alias("live_time"),
                        F.col("price").alias("live_price"),
                        F.col("percentage_change").alias("live_change"))
                .join(stored.select("name", "day", F.col("timestamp").alias("daily_time"),
                                    F.col("price").alias("daily_price"),
                                    F.col("percentage_change").alias("daily_change")),
                      ["name", "day"])
                .withColumns({"price_gap": F.col("live_price") - F.col("daily_price"),
                              "price_gap_pct": gap_pct}))


#: Last tick per name and UTC day joined with the fullest daily row.
LIVE_DAILY_RECONCILIATION_SQL = """
WITH live AS (
  SELECT name, day, timestamp AS live_time, price AS live_price, percentage_change AS live_change
  FROM (SELECT *, CAST(timezone('UTC', timestamp) AS DATE) AS day,
               row_number() OVER (PARTITION BY name, CAST(timezone('UTC', timestamp) AS DATE)
                                  ORDER BY timestamp DESC, seq DESC) AS rn
        FROM market_ticks WHERE timestamp IS NOT NULL AND name IS NOT NULL) t
  WHERE rn = 1
), stored AS (
  SELECT name, day, timestamp AS daily_time, price AS daily_price,
         percentage_change AS daily_change
  FROM (SELECT *, CAST(timezone('UTC', timestamp) AS DATE) AS day,
               row_number() OVER (PARTITION BY name, CAST(timezone('UTC', timestamp) AS DATE)
                                  ORDER BY market_cap IS NOT NULL DESC,
                                           top_tier_volume IS NOT NULL DESC, seq) AS rn
        FROM daily_quotes WHERE timestamp IS NOT NULL AND name IS NOT NULL) d
  WHERE rn = 1
)
SELECT l.name, l.day, live_time, live_price, live_change, daily_time, daily_price, daily_change,
       live_price - daily_price AS price_gap,
       CASE WHEN daily_price <> 0 THEN 100 * (live_price / daily_price - 1) END AS price_gap_pct
FROM live l JOIN stored s ON l.name = s.name AND l.day = s.day
"""


def asset_quote_gaps(spark: SparkSession, data_dir: str,
                     max_gap_seconds: float = DEFAULT_ASSET_GAP_SECONDS) -> DataFrame:
    """Silences longer than ``max_gap_seconds`` between consecutive distinct
    tick times of each asset name.

    The previous time comes from a blocked running-maximum scan (hour
    blocks per name), so an asset that holds a large share of all ticks is
    scanned by many tasks rather than one. Repeated times need no separate
    deduplication: the first of equal times sees the previous distinct time,
    and the others see a gap of zero, which is never reported.
    """
    prepare(spark)
    times = (read_table(spark, data_dir, MARKET_TICKS)
             .where(F.col("timestamp").isNotNull() & F.col("name").isNotNull())
             .select("name", "timestamp"))
    block = F.floor(F.unix_micros("timestamp") / F.lit(GAP_BLOCK_SECONDS * 1_000_000))
    scanned = max_before(times, "name", "timestamp", "timestamp", block, "gap_start")
    gap_micros = F.unix_micros("timestamp") - F.unix_micros("gap_start")
    return (scanned.where(F.col("gap_start").isNotNull()
                          & (gap_micros > F.lit(int(max_gap_seconds * 1_000_000))))
                   .select("name", "gap_start", F.col("timestamp").alias("gap_end"),
                           (gap_micros / F.lit(1e6)).alias("gap_seconds")))


#: Gaps over 90 s between consecutive distinct tick times per name.
ASSET_QUOTE_GAPS_SQL = """
SELECT name, gap_start, timestamp AS gap_end,
       (epoch_us(timestamp) - epoch_us(gap_start)) / 1e6 AS gap_seconds
FROM (SELECT name, timestamp, lag(timestamp) OVER (PARTITION BY name ORDER BY timestamp) AS gap_start
      FROM (SELECT DISTINCT name, timestamp FROM market_ticks
            WHERE timestamp IS NOT NULL AND name IS NOT NULL) t) g
WHERE gap_start IS NOT NULL AND epoch_us(timestamp) - epoch_us(gap_start) > 90000000
"""


#: Symbols of dollar stablecoins start with this text.
STABLECOIN_PREFIX = "USD"
#: A stablecoin quote further than this from one dollar is off its peg.
PEG_BAND = 0.005


def stablecoin_peg_deviation(spark: SparkSession, data_dir: str,
                             band: float = PEG_BAND) -> DataFrame:
    """How far each dollar stablecoin strays from one dollar, per UTC day.

    Over the priced live ticks of assets whose symbol starts with ``USD``:
    the number of ticks, the mean and the largest absolute deviation of the
    price from 1, and the share of ticks outside ``1 +- band``. A plain
    grouped aggregate, combined on the map side.
    """
    prepare(spark)
    quotes = (read_table(spark, data_dir, MARKET_TICKS)
              .where(F.col("symbol").startswith(STABLECOIN_PREFIX)
                     & F.col("timestamp").isNotNull() & F.col("price").isNotNull()))
    gap = F.abs(F.col("price") - F.lit(1.0))
    return (quotes.groupBy("name", "symbol", utc_date("timestamp").alias("day"))
                  .agg(F.count(F.lit(1)).alias("ticks"),
                       F.avg(gap).alias("mean_deviation"),
                       F.max(gap).alias("max_deviation"),
                       F.avg((gap > F.lit(band)).cast("double")).alias("off_peg_share")))


#: Per stablecoin and UTC day: deviation of tick prices from one dollar.
STABLECOIN_PEG_DEVIATION_SQL = """
SELECT name, symbol, CAST(timezone('UTC', timestamp) AS DATE) AS day, count(*) AS ticks,
       avg(abs(price - 1)) AS mean_deviation, max(abs(price - 1)) AS max_deviation,
       avg(CASE WHEN abs(price - 1) > 0.005 THEN 1.0 ELSE 0.0 END) AS off_peg_share
FROM market_ticks
WHERE starts_with(symbol, 'USD') AND timestamp IS NOT NULL AND price IS NOT NULL
GROUP BY ALL
"""


def day_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 24-hour change a listing shows against the asset's own price a day earlier.

    Every priced tick of the slower collector is compared with the latest one
    of its name that is at least 24 hours older. That one is found by a running
    maximum in blocks of a day, so an asset's ticks are never in one task. The
    earlier ticks take part shifted by 24 hours, just ahead of ticks of the
    same instant.
    """
    ticks = materialize(message_ticks(read_table(prepare(spark), data_dir, RETAINED_MESSAGES))
                        .where("name IS NOT NULL AND price > 0"))
    tick = F.struct(*FEED_ORDER, "price")
    known = ticks.select("name", (F.col("timestamp") + F.expr("INTERVAL 24 HOURS")).alias("at"),
                         F.lit(0).alias("asks"), tick.alias("known"), F.lit(None).alias("own"))
    asking = ticks.select("name", F.col("timestamp").alias("at"), F.lit(1).alias("asks"),
                          F.lit(None).alias("known"), F.struct(*FEED_ORDER, "price",
                                                               "percentage_change").alias("own"))
    rows = known.unionByName(asking).withColumn("order", F.struct("at", "asks"))
    found = max_before(rows, "name", "order", "known", F.to_date("at"), "earlier")
    change = 100 * (F.col("own.price") / F.col("earlier.price") - 1)
    return (found.where("asks = 1 AND earlier IS NOT NULL")
            .select("own.kafka_partition", "own.kafka_offset", "own.pos", "name", "own.timestamp",
                    "own.price", "own.percentage_change", F.col("earlier.timestamp").alias("earlier_time"),
                    F.col("earlier.price").alias("earlier_price"), change.alias("computed_change"),
                    (F.col("own.percentage_change") - change).alias("difference")))


#: Shown changes against the price a day earlier.
DAY_CHANGE_AUDIT_SQL = f"""
WITH ticks AS MATERIALIZED (
  SELECT * FROM ({MESSAGE_TICKS_SQL.replace('quote_messages', 'retained_messages')}) t
  WHERE name IS NOT NULL AND price > 0),
latest AS (
  SELECT name, timestamp AS earlier_time,
         arg_max(price, (kafka_partition, kafka_offset, pos)) AS earlier_price
  FROM ticks GROUP BY name, timestamp)
SELECT kafka_partition, kafka_offset, pos, t.name, timestamp, price, percentage_change, earlier_time,
       earlier_price, 100 * (price / earlier_price - 1) AS computed_change,
       percentage_change - 100 * (price / earlier_price - 1) AS difference
FROM ticks t ASOF JOIN latest l ON l.name = t.name AND t.timestamp - INTERVAL 24 HOUR >= l.earlier_time
"""
