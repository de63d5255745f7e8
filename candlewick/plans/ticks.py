"""Questions over the live tick table ``market_ticks``.

The tick table has one typed quote per asset per snapshot, about one every
30 seconds per asset, with a tie-break ``seq`` for equal timestamps. Rows
with equal ``seq`` are replayed copies; several of the questions below are
written so that such copies change nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.functions.labels import display_label, utc_midnight
from candlewick.operators.candles import label_direction, ohlc
from candlewick.operators.feed import previous_values
from candlewick.operators.latest import latest_by
from candlewick.operators.reshape import pivot_series
from candlewick.operators.selection import (
    filter_between,
    filter_minute,
    filter_names,
    first_n_per_group,
    sort_key,
)
from candlewick.session import prepare, run_dir
from candlewick.sources.tables import MARKET_TICKS, read_table, replace_table

#: Rows shown by the comparison dashboard's panels.
PANEL_ROWS = 50
#: Default minute of the live cross-section.
DEFAULT_MINUTE = dt.datetime(2024, 3, 5, 12, 0, tzinfo=dt.timezone.utc)
#: The asset that the price pivot always shows first.
PIVOT_LEAD = "Orvanta"

TICK_ORDER = ("timestamp", "seq")


def ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, data_dir, MARKET_TICKS)


def candles(spark: SparkSession, data_dir: str, duration: str = "3 minutes") -> DataFrame:
    """Candles of the tick table, the input of the candle panels and indicators."""
    return ohlc(ticks(spark, data_dir), duration, order=TICK_ORDER)


# --- candles -----------------------------------------------------------------

def ohlc_candles(spark: SparkSession, data_dir: str, duration: str = "3 minutes") -> DataFrame:
    """Open/high/low/close per asset name and epoch-aligned window.

    Open and close are the first and last priced ticks by (timestamp, seq),
    so replayed copies and arrival order change nothing.
    """
    return candles(spark, data_dir, duration)


#: Candles of ``market_ticks`` in 3-minute windows.
OHLC_CANDLES_SQL = """
SELECT name, window_start, window_start + INTERVAL 3 MINUTE AS window_end,
       arg_min(price, (timestamp, seq)) FILTER (WHERE price IS NOT NULL) AS open,
       max(price) AS high, min(price) AS low,
       arg_max(price, (timestamp, seq)) FILTER (WHERE price IS NOT NULL) AS close
FROM (SELECT *, to_timestamp((epoch_us(timestamp) // 180000000) * 180) AS window_start
      FROM market_ticks WHERE timestamp IS NOT NULL) t
GROUP BY name, window_start
"""


def daily_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-day candles per asset name; windows are UTC calendar days."""
    return candles(spark, data_dir, "1 day")


#: Candles of ``market_ticks`` in UTC calendar days.
DAILY_CANDLES_SQL = """
SELECT name, window_start, window_start + INTERVAL 1 DAY AS window_end,
       arg_min(price, (timestamp, seq)) FILTER (WHERE price IS NOT NULL) AS open,
       max(price) AS high, min(price) AS low,
       arg_max(price, (timestamp, seq)) FILTER (WHERE price IS NOT NULL) AS close
FROM (SELECT *, to_timestamp((epoch_us(timestamp) // 86400000000) * 86400) AS window_start
      FROM market_ticks WHERE timestamp IS NOT NULL) t
GROUP BY name, window_start
"""


def _panel(c: DataFrame) -> DataFrame:
    return c.select(F.col("window_start").alias("time"), "open", "high", "low", "close", "name")


#: Width of the panel candles in microseconds.
PANEL_WIDTH_MICROS = 180_000_000
_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _instant(micros: int) -> dt.datetime:
    return _EPOCH + dt.timedelta(microseconds=micros)


def _edge(t: DataFrame, moments: DataFrame, newest: bool, width: int, n: int) -> DataFrame:
    """Rows of ``t`` from the ``n`` oldest (or newest) ``moments`` on their side.

    ``moments`` has a column ``at`` in microseconds, each the start of ``width``
    of them. Only the bounds reach the driver. The time filter reaches the scan
    and prunes day partitions, so other columns are read for that stretch alone.
    """
    edge = (moments.orderBy(F.desc("at") if newest else F.asc("at")).limit(n)
                   .agg(F.min("at").alias("first"), F.max("at").alias("last")).first())
    if edge["first"] is None:
        return t.limit(0)
    return filter_between(t, _instant(edge["first"]), _instant(edge["last"] + width - 1))


def edge_candles(t: DataFrame, newest: bool, n: int = PANEL_ROWS) -> DataFrame:
    """Candles of the windows that hold the ``n`` oldest (or newest) ones."""
    timed = t.where(F.col("timestamp").isNotNull())
    at = F.unix_micros("timestamp")
    windows = timed.select((at - F.pmod(at, F.lit(PANEL_WIDTH_MICROS))).alias("at"), "name").distinct()
    return ohlc(_edge(timed, windows, newest, PANEL_WIDTH_MICROS, n), order=TICK_ORDER)


def candle_series(spark: SparkSession, data_dir: str,
                  names: Sequence[str] | None = None) -> DataFrame:
    """The oldest 50 candles across the selected names (the candlestick panel)."""
    c = edge_candles(filter_names(ticks(spark, data_dir), names), newest=False)
    return _panel(c.orderBy("window_start", F.asc_nulls_last("name")).limit(PANEL_ROWS))


#: The 50 oldest candles, ties broken by name.
CANDLE_SERIES_SQL = f"""
SELECT window_start AS time, open, high, low, close, name
FROM ({OHLC_CANDLES_SQL}) c
ORDER BY window_start, name NULLS LAST
LIMIT 50
"""


def newest_candles(spark: SparkSession, data_dir: str,
                   names: Sequence[str] | None = None) -> DataFrame:
    """The newest 50 candles across the selected names, so new data keeps showing."""
    c = edge_candles(filter_names(ticks(spark, data_dir), names), newest=True)
    return _panel(c.orderBy(F.desc("window_start"), F.asc_nulls_last("name")).limit(PANEL_ROWS))


#: The 50 newest candles, ties broken by name.
NEWEST_CANDLES_SQL = f"""
SELECT window_start AS time, open, high, low, close, name
FROM ({OHLC_CANDLES_SQL}) c
ORDER BY window_start DESC, name NULLS LAST
LIMIT 50
"""


def candle_series_per_name(spark: SparkSession, data_dir: str,
                           names: Sequence[str] | None = None) -> DataFrame:
    """The oldest 50 candles of each selected name (the panel repeated per name)."""
    c = filter_names(candles(spark, data_dir), names)
    return _panel(first_n_per_group(c, ["name"], [F.col("window_start")], PANEL_ROWS))


#: Each name's 50 oldest candles.
CANDLE_SERIES_PER_NAME_SQL = f"""
SELECT window_start AS time, open, high, low, close, name
FROM (SELECT *, row_number() OVER (PARTITION BY name ORDER BY window_start) AS rn
      FROM ({OHLC_CANDLES_SQL}) c) r
WHERE rn <= 50
"""


def direction_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every candle labelled ``up`` (close >= open) or ``down``, with its move."""
    return label_direction(candles(spark, data_dir)).select(
        "name", "window_start", "direction", "move")


#: Candle direction and move.
DIRECTION_LABELS_SQL = f"""
SELECT name, window_start,
       CASE WHEN close - open >= 0 THEN 'up' WHEN close - open < 0 THEN 'down' END AS direction,
       close - open AS move
FROM ({OHLC_CANDLES_SQL}) c
"""


def candle_name_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names offered by the comparison picker: every name that has a candle.

    A name has a candle exactly when it has a tick with a timestamp, so the
    list is taken from the ticks directly without building candles.
    """
    t = ticks(spark, data_dir)
    return (t.where(F.col("timestamp").isNotNull()).select("name").distinct()
             .orderBy(F.asc_nulls_last("name")))


#: Distinct names among the candles.
CANDLE_NAME_OPTIONS_SQL = f"""
SELECT DISTINCT name FROM ({OHLC_CANDLES_SQL}) c ORDER BY name NULLS LAST
"""


# --- latest values -------------------------------------------------------------

def latest_change(spark: SparkSession, data_dir: str,
                  names: Sequence[str] | None = None) -> DataFrame:
    """Newest 24-hour change of each selected name; the 50 smallest names."""
    t = filter_names(ticks(spark, data_dir), names)
    t = t.where(F.col("timestamp").isNotNull() & F.col("name").isNotNull())
    # The panel shows the first 50 names only: find them from the name column
    # alone (at most 50 reach the driver), then look up just their latest ticks.
    shown = [r["name"] for r in
             t.select("name").distinct().orderBy("name").limit(PANEL_ROWS).collect()]
    newest = latest_by(t.where(F.col("name").isin(shown)), ["name"], TICK_ORDER,
                       ["percentage_change"])
    return (newest.select("name", F.col("percentage_change").alias("latest_percentage_change"))
                  .orderBy("name").limit(PANEL_ROWS))


#: Newest change per name, first 50 names.
LATEST_CHANGE_SQL = """
SELECT name, percentage_change AS latest_percentage_change
FROM (SELECT *, row_number() OVER (PARTITION BY name ORDER BY timestamp DESC, seq DESC) AS rn
      FROM market_ticks WHERE timestamp IS NOT NULL AND name IS NOT NULL) r
WHERE rn = 1
ORDER BY name
LIMIT 50
"""


LATEST_COLUMNS = ["seq", "timestamp", "symbol", "place", "price", "volume",
                  "top_tier_volume", "market_cap", "percentage_change"]


def latest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest quote of every name, every column from that one tick."""
    t = ticks(spark, data_dir).where(F.col("timestamp").isNotNull())
    return latest_by(t, ["name"], TICK_ORDER, LATEST_COLUMNS)


#: Newest tick per name.
LATEST_METRICS_SQL = """
SELECT name, seq, timestamp, symbol, place, price, volume, top_tier_volume, market_cap,
       percentage_change
FROM (SELECT *, row_number() OVER (PARTITION BY name ORDER BY timestamp DESC, seq DESC) AS rn
      FROM market_ticks WHERE timestamp IS NOT NULL) r
WHERE rn = 1
"""


def snapshot_at_minute(spark: SparkSession, data_dir: str, minute: dt.datetime = DEFAULT_MINUTE,
                       direction: str = "ASC", names: Sequence[str] | None = None) -> DataFrame:
    """Cross-section of live quotes in one minute: each name's latest tick, by price."""
    t = filter_names(ticks(spark, data_dir), names)
    t = filter_minute(t, minute).where(F.col("name").isNotNull())
    newest = latest_by(t, ["name"], TICK_ORDER,
                       ["timestamp", "seq", "symbol", "price", "volume", "market_cap",
                        "percentage_change"])
    return (newest.select("name", display_label("name", "symbol").alias("name_with_symbol"),
                          "timestamp", "price", "volume", "market_cap", "percentage_change")
                  .orderBy(sort_key("price", direction)))


#: Latest tick of each name within 2024-03-05 12:00 UTC, ascending by price.
SNAPSHOT_AT_MINUTE_SQL = """
SELECT name, name || ' (' || symbol || ')' AS name_with_symbol, timestamp, price, volume,
       market_cap, percentage_change
FROM (SELECT *, row_number() OVER (PARTITION BY name ORDER BY timestamp DESC, seq DESC) AS rn
      FROM market_ticks
      WHERE name IS NOT NULL
        AND timestamp >= TIMESTAMPTZ '2024-03-05 12:00:00+00'
        AND timestamp < TIMESTAMPTZ '2024-03-05 12:01:00+00') r
WHERE rn = 1
ORDER BY price ASC NULLS LAST
"""


# --- series --------------------------------------------------------------------

def change_rate_series(spark: SparkSession, data_dir: str,
                       names: Sequence[str] | None = None) -> DataFrame:
    """The oldest 50 change points across the selected names (comparison chart)."""
    timed = filter_names(ticks(spark, data_dir), names).where(F.col("timestamp").isNotNull())
    moments = timed.select(F.unix_micros("timestamp").alias("at"))
    t = _edge(timed, moments, newest=False, width=1, n=PANEL_ROWS)
    return (t.orderBy("timestamp", F.asc_nulls_last("name"), "seq").limit(PANEL_ROWS)
             .select(F.col("timestamp").alias("time"),
                     F.col("percentage_change").alias("change_rate"), "name"))


#: The 50 oldest ticks as change points.
CHANGE_RATE_SERIES_SQL = """
SELECT timestamp AS time, percentage_change AS change_rate, name
FROM market_ticks WHERE timestamp IS NOT NULL
ORDER BY timestamp, name NULLS LAST, seq
LIMIT 50
"""


def default_pivot_names(t: DataFrame) -> list[str]:
    """``Orvanta`` and the two other names with the most ticks (ties: smaller name).

    Only the two winning names reach the driver.
    """
    top = (t.where(F.col("name").isNotNull() & (F.col("name") != PIVOT_LEAD))
            .groupBy("name").count()
            .orderBy(F.desc("count"), "name").limit(2).collect())
    return [PIVOT_LEAD, *[r["name"] for r in top]]


def pivot_prices(spark: SparkSession, data_dir: str,
                 names: Sequence[str] | None = None) -> DataFrame:
    """One row per time with the prices of three names side by side.

    Each price is that name's tick at the time with the largest ``seq``.
    """
    t = ticks(spark, data_dir)
    chosen = list(names) if names is not None else default_pivot_names(t)
    if len(chosen) != 3:
        raise ValueError("pivot_prices shows exactly three names")
    wide = pivot_series(t, chosen, "price")
    return wide.toDF("time", *[f"price_{i}" for i in range(1, len(chosen) + 1)])


#: Prices of Orvanta and the two busiest other names per time.
PIVOT_PRICES_SQL = """
WITH chosen AS (
  SELECT name, 1 AS k FROM (SELECT 'Orvanta' AS name) o
  UNION ALL
  SELECT name, 1 + row_number() OVER (ORDER BY n DESC, name) AS k
  FROM (SELECT name, count(*) AS n FROM market_ticks
        WHERE name IS NOT NULL AND name <> 'Orvanta' GROUP BY name
        ORDER BY n DESC, name LIMIT 2) top
), picked AS (
  SELECT t.timestamp, c.k, t.price,
         row_number() OVER (PARTITION BY t.timestamp, c.k ORDER BY t.seq DESC) AS rn
  FROM market_ticks t JOIN chosen c ON t.name = c.name
  WHERE t.timestamp IS NOT NULL
)
SELECT timestamp AS time,
       max(price) FILTER (WHERE k = 1 AND rn = 1) AS price_1,
       max(price) FILTER (WHERE k = 2 AND rn = 1) AS price_2,
       max(price) FILTER (WHERE k = 3 AND rn = 1) AS price_3
FROM picked GROUP BY timestamp
"""


# --- maintenance and rollups -----------------------------------------------------

def deduplicated_ticks(t: DataFrame) -> DataFrame:
    """One row per ``seq``: replayed copies share a ``seq`` and are equal.

    Rows that share name and timestamp but not ``seq`` are distinct quotes
    and all stay. The shuffle is on ``seq`` alone, which has no hot values.
    """
    return t.dropDuplicates(["seq"])


def dedup_ticks(spark: SparkSession, data_dir: str, table: str = MARKET_TICKS) -> DataFrame:
    """Remove replayed rows and publish the result as the new tick table.

    The clean rows are written to a new folder under the shared folder and
    swapped in with one catalog update, so readers never see a partial table.
    """
    clean = deduplicated_ticks(ticks(spark, data_dir))
    return spark.read.parquet(replace_table(spark, clean, table, run_dir(spark, "dedup_ticks")))


#: One row per seq.
DEDUP_TICKS_SQL = """
SELECT DISTINCT seq, timestamp, name, symbol, place, price, volume, top_tier_volume,
       market_cap, percentage_change
FROM market_ticks
"""


def mean_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean 24-hour change per symbol over the whole tick table."""
    return (ticks(spark, data_dir).groupBy("symbol")
            .agg(F.avg("percentage_change").alias("avg_change")))


#: Mean change per symbol.
MEAN_CHANGE_SQL = """
SELECT symbol, avg(percentage_change) AS avg_change FROM market_ticks GROUP BY symbol
"""


def daily_close_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per name and UTC day from the day's last tick, stamped at midnight."""
    t = ticks(spark, data_dir).where(F.col("timestamp").isNotNull())
    t = t.withColumn("day", utc_midnight("timestamp"))
    last = latest_by(t, ["name", "day"], TICK_ORDER,
                     ["seq", "timestamp", "symbol", "place", "price", "volume",
                      "top_tier_volume", "market_cap", "percentage_change"])
    return last.select("seq", F.col("day").alias("timestamp"), "name", "symbol", "place",
                       "price", "volume", "top_tier_volume", "market_cap", "percentage_change")


#: Last tick per name and UTC day.
DAILY_CLOSE_ROLLUP_SQL = """
SELECT seq, to_timestamp((epoch_us(timestamp) // 86400000000) * 86400) AS timestamp, name,
       symbol, place, price, volume, top_tier_volume, market_cap, percentage_change
FROM (SELECT *, row_number() OVER (PARTITION BY name, epoch_us(timestamp) // 86400000000
                                   ORDER BY timestamp DESC, seq DESC) AS rn
      FROM market_ticks WHERE timestamp IS NOT NULL) r
WHERE rn = 1
"""


# --- rank movements ---------------------------------------------------------------

#: Width of a block of the per-asset tick scan.
RANK_BLOCK_SECONDS = 3_600


def rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticks at which an asset's listing rank differs from its previous tick's.

    Ticks need a name and a timestamp and are ordered per name by
    (timestamp, seq); both ranks must be known. ``move`` is positive when
    the asset climbed (previous rank minus new rank). The previous tick
    comes from a blocked scan (hour blocks per name), so an asset quoted
    far more often than the rest is scanned by many tasks.
    """
    t = (ticks(spark, data_dir).where(F.col("name").isNotNull() & F.col("timestamp").isNotNull())
         .select("name", "timestamp", "seq", "place"))
    block = F.floor(F.unix_micros("timestamp") / F.lit(RANK_BLOCK_SECONDS * 1_000_000))
    scanned = previous_values(t, "name", TICK_ORDER, ["place"], block)
    return (scanned.where(F.col("place").isNotNull() & F.col("previous_place").isNotNull()
                          & (F.col("place") != F.col("previous_place")))
                   .select("name", "timestamp", "seq", "place", "previous_place",
                           "previous_timestamp",
                           (F.col("previous_place") - F.col("place")).alias("move")))


#: Rank differs from the previous tick's rank, per name by (timestamp, seq).
RANK_CHANGES_SQL = """
SELECT name, timestamp, seq, place, previous_place, previous_timestamp,
       previous_place - place AS move
FROM (SELECT name, timestamp, seq, place,
             lag(place) OVER w AS previous_place, lag(timestamp) OVER w AS previous_timestamp
      FROM market_ticks WHERE name IS NOT NULL AND timestamp IS NOT NULL
      WINDOW w AS (PARTITION BY name ORDER BY timestamp, seq)) r
WHERE place IS NOT NULL AND previous_place IS NOT NULL AND place <> previous_place
"""
