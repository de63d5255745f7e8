"""Questions over the daily table ``daily_quotes``.

One row per asset per day, stamped at midnight UTC; history backfills add
second rows for some days and a few rows are stamped during the day. These
jobs serve the snapshot, growth and history dashboards and the derived
indicators (returns, market share, momentum, weekly candles).

Per-asset windows here are bounded by the calendar, not by data volume:
an asset has at most one or two rows per day.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlewick.functions.labels import day_label, display_label, minute_label, utc_date
from candlewick.operators.latest import latest_by
from candlewick.operators.candles import ohlc, ordering_key
from candlewick.operators.feed import max_before
from candlewick.operators.reshape import group_reduce
from candlewick.operators.selection import (
    exclude_symbols,
    filter_at,
    filter_between,
    filter_names,
    filter_year_to_date,
    sort_key,
)
from candlewick.operators.spreading import join_summary
from candlewick.session import prepare
from candlewick.sources.tables import DAILY_QUOTES, read_table

UTC = dt.timezone.utc
#: Default instant of the snapshot dashboard.
DEFAULT_INSTANT = dt.datetime(2024, 1, 15, tzinfo=UTC)
#: Default range of the growth dashboard's date pickers.
DEFAULT_START = dt.datetime(2024, 1, 5, tzinfo=UTC)
DEFAULT_END = dt.datetime(2024, 1, 20, tzinfo=UTC)
#: The instant taken as "now" by the year-to-date panel unless given.
DEFAULT_AS_OF = dt.datetime(2024, 1, 20, tzinfo=UTC)
#: Symbols containing this text are dollar stablecoins, left out of growth.
DOLLAR_FRAGMENT = "USD"
#: Trailing entries of the volume momentum signal.
MOMENTUM_ENTRIES = 7

ROW_ORDER = ("timestamp", "seq")


def fullest_rows_per_day(rows: DataFrame) -> DataFrame:
    """One row per asset name and UTC day, with ``day``: the fullest row of the
    day (one with a market cap, then one with a top-tier volume, then the
    lowest ``seq``). Rows without a name or timestamp are left out."""
    dated = (rows.where(F.col("timestamp").isNotNull() & F.col("name").isNotNull())
                 .withColumns({"day": utc_date("timestamp"),
                               "_has_cap": F.col("market_cap").isNotNull(),
                               "_has_top": F.col("top_tier_volume").isNotNull(),
                               "_first": -F.col("seq")}))
    columns = [c for c in rows.columns if c != "name"]
    return latest_by(dated, ["name", "day"], ["_has_cap", "_has_top", "_first"], columns)


def daily(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, data_dir, DAILY_QUOTES)


# --- snapshot dashboard ----------------------------------------------------------

def _snapshot(spark, data_dir, metric: str, order_by: str, instant: dt.datetime,
              direction: str, names: Sequence[str] | None) -> DataFrame:
    rows = filter_names(filter_at(daily(spark, data_dir), instant), names)
    return (rows.orderBy(sort_key(order_by, direction))
                .select(display_label("name", "symbol").alias("name_with_symbol"), metric))


def snapshot_change(spark: SparkSession, data_dir: str, instant: dt.datetime = DEFAULT_INSTANT,
                    direction: str = "ASC", names: Sequence[str] | None = None) -> DataFrame:
    """24-hour changes of the selected assets at one instant, ordered by price."""
    return _snapshot(spark, data_dir, "percentage_change", "price", instant, direction, names)


def snapshot_market_cap(spark: SparkSession, data_dir: str, instant: dt.datetime = DEFAULT_INSTANT,
                        direction: str = "ASC", names: Sequence[str] | None = None) -> DataFrame:
    """Market caps of the selected assets at one instant, ordered by price."""
    return _snapshot(spark, data_dir, "market_cap", "price", instant, direction, names)


def snapshot_price(spark: SparkSession, data_dir: str, instant: dt.datetime = DEFAULT_INSTANT,
                   direction: str = "ASC", names: Sequence[str] | None = None) -> DataFrame:
    """Prices of the selected assets at one instant, ordered by price."""
    return _snapshot(spark, data_dir, "price", "price", instant, direction, names)


def snapshot_volume(spark: SparkSession, data_dir: str, instant: dt.datetime = DEFAULT_INSTANT,
                    direction: str = "ASC", names: Sequence[str] | None = None) -> DataFrame:
    """24-hour volumes of the selected assets at one instant, ordered by volume."""
    return _snapshot(spark, data_dir, "volume", "volume", instant, direction, names)


def _snapshot_sql(metric: str, order_by: str) -> str:
    return f"""
SELECT name || ' (' || symbol || ')' AS name_with_symbol, {metric}
FROM daily_quotes WHERE timestamp = TIMESTAMPTZ '2024-01-15 00:00:00+00'
ORDER BY {order_by} ASC NULLS LAST
"""


#: Changes at 2024-01-15 00:00 UTC by price.
SNAPSHOT_CHANGE_SQL = _snapshot_sql("percentage_change", "price")
#: Market caps at 2024-01-15 00:00 UTC by price.
SNAPSHOT_MARKET_CAP_SQL = _snapshot_sql("market_cap", "price")
#: Prices at 2024-01-15 00:00 UTC by price.
SNAPSHOT_PRICE_SQL = _snapshot_sql("price", "price")
#: Volumes at 2024-01-15 00:00 UTC by volume.
SNAPSHOT_VOLUME_SQL = _snapshot_sql("volume", "volume")


# --- pickers ------------------------------------------------------------------------

def asset_name_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names offered by the snapshot and history pickers, in code-point order."""
    return daily(spark, data_dir).select("name").distinct().orderBy(F.asc_nulls_last("name"))


#: Distinct names of the daily table.
ASSET_NAME_OPTIONS_SQL = """
SELECT DISTINCT name FROM daily_quotes ORDER BY name NULLS LAST
"""


def day_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day labels offered by the growth dashboard's date pickers, newest first."""
    d = daily(spark, data_dir).where(F.col("timestamp").isNotNull())
    return d.select(day_label("timestamp").alias("day")).distinct().orderBy(F.desc("day"))


#: Distinct day labels, newest first.
DAY_OPTIONS_SQL = """
SELECT DISTINCT strftime(timezone('UTC', timestamp), '%Y-%m-%d') AS day
FROM daily_quotes WHERE timestamp IS NOT NULL ORDER BY day DESC
"""


def minute_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minute labels offered by the snapshot picker, newest first."""
    d = daily(spark, data_dir).where(F.col("timestamp").isNotNull())
    return d.select(minute_label("timestamp").alias("minute")).distinct().orderBy(F.desc("minute"))


#: Distinct minute labels, newest first.
MINUTE_OPTIONS_SQL = """
SELECT DISTINCT strftime(timezone('UTC', timestamp), '%Y-%m-%d %H:%M') AS minute
FROM daily_quotes WHERE timestamp IS NOT NULL ORDER BY minute DESC
"""


# --- growth dashboard ---------------------------------------------------------------

def mean_change_by_symbol(rows: DataFrame) -> DataFrame:
    """Plain mean of the 24-hour change per symbol: no compounding or weighting."""
    return rows.groupBy("symbol").agg(F.avg("percentage_change").alias("avg_change"))


def growth_between(spark: SparkSession, data_dir: str, start: dt.datetime = DEFAULT_START,
                   end: dt.datetime = DEFAULT_END) -> DataFrame:
    """Mean change per non-dollar symbol with ``start <= timestamp <= end``."""
    rows = exclude_symbols(filter_between(daily(spark, data_dir), start, end), DOLLAR_FRAGMENT)
    return mean_change_by_symbol(rows)


#: Mean change per non-dollar symbol, 2024-01-05 to 2024-01-20 midnight.
GROWTH_BETWEEN_SQL = """
SELECT symbol, avg(percentage_change) AS avg_change FROM daily_quotes
WHERE timestamp BETWEEN TIMESTAMPTZ '2024-01-05 00:00:00+00' AND TIMESTAMPTZ '2024-01-20 00:00:00+00'
  AND symbol NOT LIKE '%USD%'
GROUP BY symbol
"""


def growth_year_to_date(spark: SparkSession, data_dir: str,
                        as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Mean change per non-dollar symbol from January 1 of ``as_of``'s year to ``as_of``."""
    rows = exclude_symbols(filter_year_to_date(daily(spark, data_dir), as_of), DOLLAR_FRAGMENT)
    return mean_change_by_symbol(rows)


#: Mean change per non-dollar symbol, 2024-01-01 to 2024-01-20 midnight.
GROWTH_YEAR_TO_DATE_SQL = """
SELECT symbol, avg(percentage_change) AS avg_change FROM daily_quotes
WHERE timestamp BETWEEN TIMESTAMPTZ '2024-01-01 00:00:00+00' AND TIMESTAMPTZ '2024-01-20 00:00:00+00'
  AND symbol NOT LIKE '%USD%'
GROUP BY symbol
"""


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean change and row count per non-dollar symbol and calendar month."""
    rows = exclude_symbols(daily(spark, data_dir).where(F.col("timestamp").isNotNull()),
                           DOLLAR_FRAGMENT)
    return (rows.groupBy("symbol", F.trunc(utc_date("timestamp"), "month").alias("month"))
                .agg(F.avg("percentage_change").alias("avg_change"),
                     F.count(F.lit(1)).alias("rows")))


#: Mean change per non-dollar symbol and month.
MONTHLY_GROWTH_SQL = """
SELECT symbol, CAST(date_trunc('month', timezone('UTC', timestamp)) AS DATE) AS month,
       avg(percentage_change) AS avg_change, count(*) AS rows
FROM daily_quotes WHERE timestamp IS NOT NULL AND symbol NOT LIKE '%USD%'
GROUP BY ALL
"""

MEASURES = ["price", "volume", "top_tier_volume", "market_cap", "percentage_change"]


def symbol_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol, the mean of every measure and the row count."""
    return group_reduce(daily(spark, data_dir), ["symbol"], {m: "mean" for m in MEASURES})


#: Mean of every measure per symbol.
SYMBOL_MEANS_SQL = """
SELECT symbol, avg(price) AS avg_price, avg(volume) AS avg_volume,
       avg(top_tier_volume) AS avg_top_tier_volume, avg(market_cap) AS avg_market_cap,
       avg(percentage_change) AS avg_percentage_change, count(*) AS rows
FROM daily_quotes GROUP BY symbol
"""

#: Relative accuracy setting of the quantile sketch: rank error about n / 10000.
QUANTILE_ACCURACY = 10_000


def change_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of the daily change per symbol, with the exact count.

    The sketch aggregates partially on each partition, so one symbol holding
    a large share of rows costs no more than any other.
    """
    rows = daily(spark, data_dir).where(
        F.col("symbol").isNotNull() & F.col("percentage_change").isNotNull())
    q = F.percentile_approx("percentage_change", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return (rows.groupBy("symbol")
                .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
                .select("symbol", "n", *[F.col("q")[i].alias(c)
                                         for i, c in enumerate(["p25", "p50", "p75"])]))


# --- history dashboard ----------------------------------------------------------------

def _history(spark, data_dir, metric: str, names: Sequence[str] | None) -> DataFrame:
    rows = filter_names(daily(spark, data_dir), names)
    return rows.select("name", metric, F.col("timestamp").alias("time"))


def price_history(spark: SparkSession, data_dir: str,
                  names: Sequence[str] | None = None) -> DataFrame:
    """Whole price history of the selected assets, one series per name."""
    return _history(spark, data_dir, "price", names)


def market_cap_history(spark: SparkSession, data_dir: str,
                       names: Sequence[str] | None = None) -> DataFrame:
    """Whole market-cap history of the selected assets (nulls kept)."""
    return _history(spark, data_dir, "market_cap", names)


def volume_history(spark: SparkSession, data_dir: str,
                   names: Sequence[str] | None = None) -> DataFrame:
    """Whole volume history of the selected assets, in each row's own unit."""
    return _history(spark, data_dir, "volume", names)


def change_history(spark: SparkSession, data_dir: str,
                   names: Sequence[str] | None = None) -> DataFrame:
    """Whole 24-hour change history of the selected assets."""
    return _history(spark, data_dir, "percentage_change", names)


PRICE_HISTORY_SQL = "SELECT name, price, timestamp AS time FROM daily_quotes"
MARKET_CAP_HISTORY_SQL = "SELECT name, market_cap, timestamp AS time FROM daily_quotes"
VOLUME_HISTORY_SQL = "SELECT name, volume, timestamp AS time FROM daily_quotes"
CHANGE_HISTORY_SQL = "SELECT name, percentage_change, timestamp AS time FROM daily_quotes"


# --- calendar ---------------------------------------------------------------------------

def calendar_grid(spark: SparkSession, data_dir: str, start: dt.date = DEFAULT_START.date(),
                  end: dt.date = DEFAULT_END.date()) -> DataFrame:
    """Every day of ``[start, end]`` paired with every non-null name.

    The days are generated next to each name (no join), so the work is
    exactly the size of the output.
    """
    names = daily(spark, data_dir).where(F.col("name").isNotNull()).select("name").distinct()
    if end < start:
        return names.select(F.lit(None).cast("date").alias("day"), "name").limit(0)
    days = F.explode(F.sequence(F.lit(start), F.lit(end)))
    return names.select(days.alias("day"), "name")


#: Days 2024-01-05 to 2024-01-20 with every name.
CALENDAR_GRID_SQL = """
SELECT CAST(d AS DATE) AS day, name
FROM (SELECT DISTINCT name FROM daily_quotes WHERE name IS NOT NULL) n,
     range(DATE '2024-01-05', DATE '2024-01-21', INTERVAL 1 DAY) t(d)
"""


def missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days strictly inside each name's first-to-last span on which it has no row."""
    rows = daily(spark, data_dir).where(F.col("timestamp").isNotNull() & F.col("name").isNotNull())
    present = rows.select("name", utc_date("timestamp").alias("day")).distinct()
    spans = present.groupBy("name").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    expected = spans.select("name", F.explode(F.sequence("first", "last")).alias("day"))
    return expected.join(present, ["name", "day"], "left_anti")


#: Calendar holes per name.
MISSING_DAYS_SQL = """
WITH present AS (
  SELECT DISTINCT name, CAST(timezone('UTC', timestamp) AS DATE) AS day
  FROM daily_quotes WHERE timestamp IS NOT NULL AND name IS NOT NULL
), spans AS (SELECT name, min(day) AS first, max(day) AS last FROM present GROUP BY name)
SELECT s.name, CAST(d AS DATE) AS day
FROM spans s, range(s.first, s.last, INTERVAL 1 DAY) t(d)
WHERE NOT EXISTS (SELECT 1 FROM present p WHERE p.name = s.name AND p.day = CAST(d AS DATE))
"""


# --- returns and indicators ---------------------------------------------------------------

def _per_name(order: Sequence[str] = ROW_ORDER) -> Window:
    return Window.partitionBy("name").orderBy(*order)


def compound_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each asset's price and market-cap path rebuilt by compounding daily returns.

    The returns stand in as ``percentage_change / 100`` (null as 0); the seeds
    are the asset's first price and market cap; the first row is already
    compounded. The running product carries the state from day to day.
    """
    rows = daily(spark, data_dir).where(F.col("name").isNotNull() & F.col("timestamp").isNotNull())
    r = F.coalesce(F.col("percentage_change"), F.lit(0.0)) / F.lit(100.0)
    running = _per_name().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    growth = F.product(F.lit(1.0) + F.col("r")).over(running)
    seed_price = F.first("price").over(running)
    seed_cap = F.first("market_cap").over(running)
    return (rows.withColumn("r", r)
                .select("seq", "name", "timestamp",
                        (seed_price * growth).alias("price_index"),
                        (seed_cap * growth).alias("market_cap_index"),
                        (F.lit(100.0) * F.col("r")).alias("percentage_change")))


#: Compounded paths per name.
COMPOUND_RETURNS_SQL = """
SELECT seq, name, timestamp,
       first_value(price) OVER w * product(1 + r) OVER w AS price_index,
       first_value(market_cap) OVER w * product(1 + r) OVER w AS market_cap_index,
       100 * r AS percentage_change
FROM (SELECT *, coalesce(percentage_change, 0) / 100 AS r FROM daily_quotes
      WHERE name IS NOT NULL AND timestamp IS NOT NULL) d
WINDOW w AS (PARTITION BY name ORDER BY timestamp, seq
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def volume_momentum(spark: SparkSession, data_dir: str, n: int = MOMENTUM_ENTRIES) -> DataFrame:
    """Each daily volume against the mean of the ``n`` entries before it."""
    rows = daily(spark, data_dir).where(F.col("name").isNotNull() & F.col("timestamp").isNotNull()
                                        & F.col("volume").isNotNull())
    before = _per_name().rowsBetween(-n, -1)
    trailing = F.when(F.count("volume").over(before) == n, F.avg("volume").over(before))
    momentum = F.when(F.col("trailing_mean") != 0,
                      F.try_divide(F.col("volume"), F.col("trailing_mean")))
    return (rows.select("seq", "name", "timestamp", "volume", trailing.alias("trailing_mean"))
                .withColumn("momentum", momentum))


#: Volume against its trailing 7-entry mean.
VOLUME_MOMENTUM_SQL = """
SELECT seq, name, timestamp, volume, trailing_mean,
       CASE WHEN trailing_mean <> 0 THEN volume / trailing_mean END AS momentum
FROM (SELECT seq, name, timestamp, volume,
             CASE WHEN count(volume) OVER w = 7 THEN avg(volume) OVER w END AS trailing_mean
      FROM daily_quotes
      WHERE name IS NOT NULL AND timestamp IS NOT NULL AND volume IS NOT NULL
      WINDOW w AS (PARTITION BY name ORDER BY timestamp, seq ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)) v
"""


def _caps_per_instant(rows: DataFrame) -> DataFrame:
    return rows.groupBy("timestamp").agg(F.sum("market_cap").alias("total_market_cap"),
                                         F.count("market_cap").alias("reporting"),
                                         F.count(F.lit(1)).alias("listed"))


def market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row's share of the total market cap of its exact instant.

    Totals are aggregated per instant first (partially, before the shuffle).
    For the join back, the rows of an instant are spread over many tasks, since
    all assets may report at midnight.
    """
    rows = daily(spark, data_dir).where(F.col("timestamp").isNotNull())
    totals = _caps_per_instant(rows).select("timestamp", F.col("total_market_cap").alias("total"))
    share: Column = F.when(F.col("total") != 0, F.try_divide(F.col("market_cap"), F.col("total")))
    return (join_summary(rows, totals, ["timestamp"], ["seq"])
            .select("seq", "name", "timestamp", "market_cap", share.alias("share")))


#: Share of the instant's total market cap.
MARKET_SHARE_SQL = """
SELECT seq, name, timestamp, market_cap,
       CASE WHEN total <> 0 THEN market_cap / total END AS share
FROM (SELECT *, sum(market_cap) OVER (PARTITION BY timestamp) AS total
      FROM daily_quotes WHERE timestamp IS NOT NULL) d
"""


def total_market_cap_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total market cap per instant, with how many rows report one and are listed."""
    return _caps_per_instant(daily(spark, data_dir).where(F.col("timestamp").isNotNull()))


#: Total market cap per instant.
TOTAL_MARKET_CAP_SERIES_SQL = """
SELECT timestamp, sum(market_cap) AS total_market_cap, count(market_cap) AS reporting,
       count(*) AS listed
FROM daily_quotes WHERE timestamp IS NOT NULL GROUP BY timestamp
"""


def implied_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Circulating supply implied by each row: market cap over price."""
    d = daily(spark, data_dir)
    supply = F.when(F.col("price") != 0, F.try_divide(F.col("market_cap"), F.col("price")))
    return d.select("seq", "name", "timestamp", supply.alias("supply"))


#: Market cap over price.
IMPLIED_SUPPLY_SQL = """
SELECT seq, name, timestamp, CASE WHEN price <> 0 THEN market_cap / price END AS supply
FROM daily_quotes
"""


def weekly_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly candles per asset with weeks starting Sunday 00:00 UTC.

    Epoch-aligned 7-day windows start on Thursdays; shifting them by three
    days makes them start on Sundays, as in the weekly history files.
    """
    return ohlc(daily(spark, data_dir), "7 days", order=ROW_ORDER, start_time="3 days")


#: Sunday-to-Sunday candles of the daily rows.
WEEKLY_CANDLES_SQL = """
SELECT name, window_start, window_start + INTERVAL 7 DAY AS window_end,
       arg_min(price, (timestamp, seq)) FILTER (WHERE price IS NOT NULL) AS open,
       max(price) AS high, min(price) AS low,
       arg_max(price, (timestamp, seq)) FILTER (WHERE price IS NOT NULL) AS close
FROM (SELECT *, to_timestamp(((epoch_us(timestamp) - 259200000000) // 604800000000) * 604800
                             + 259200) AS window_start
      FROM daily_quotes WHERE timestamp IS NOT NULL) t
GROUP BY name, window_start
"""


# --- movers -------------------------------------------------------------------------------

#: Rows per side of the daily movers report.
MOVERS_PER_SIDE = 5


def top_movers(spark: SparkSession, data_dir: str, k: int = MOVERS_PER_SIDE) -> DataFrame:
    """The ``k`` largest gains and the ``k`` largest losses of each UTC day.

    Rows need a name, a timestamp and a change. Gains rank by change
    descending, losses ascending; ties go to the smaller name, then the
    smaller ``seq``. A day with fewer than ``k`` rows lists what it has on
    both sides. The per-day limit is applied on every partition before the
    shuffle, so a crowded day never reaches one task whole.
    """
    rows = (daily(spark, data_dir)
            .where(F.col("name").isNotNull() & F.col("timestamp").isNotNull()
                   & F.col("percentage_change").isNotNull())
            .select(utc_date("timestamp").alias("day"), "name", "symbol", "seq",
                    "percentage_change"))
    sides = []
    for side, change in (("gain", F.desc("percentage_change")),
                         ("loss", F.asc("percentage_change"))):
        w = Window.partitionBy("day").orderBy(change, F.asc("name"), F.asc("seq"))
        sides.append(rows.withColumn("rank", F.row_number().over(w))
                         .where(F.col("rank") <= k)
                         .withColumn("side", F.lit(side)))
    return sides[0].unionByName(sides[1]).select(
        "day", "side", F.col("rank").cast("int").alias("rank"), "name", "symbol", "seq",
        "percentage_change")


#: Five largest gains and losses per UTC day.
TOP_MOVERS_SQL = """
WITH r AS (
  SELECT CAST(timezone('UTC', timestamp) AS DATE) AS day, name, symbol, seq, percentage_change
  FROM daily_quotes
  WHERE name IS NOT NULL AND timestamp IS NOT NULL AND percentage_change IS NOT NULL
)
SELECT day, side, CAST(rank AS INTEGER) AS rank, name, symbol, seq, percentage_change FROM (
  SELECT *, 'gain' AS side, row_number() OVER (PARTITION BY day
           ORDER BY percentage_change DESC, name, seq) AS rank FROM r
  UNION ALL
  SELECT *, 'loss' AS side, row_number() OVER (PARTITION BY day
           ORDER BY percentage_change ASC, name, seq) AS rank FROM r
) x WHERE rank <= 5
"""


# --- breadth and drawdowns -------------------------------------------------------------------

#: Width of a block of the per-asset running-peak scan.
PEAK_BLOCK_DAYS = 64


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day, how many assets rose, fell or stood still, and the breadth
    ``(rising - falling) / counted``.

    Each asset counts once per day, from its fullest row of the day (a row
    with a market cap, then one with a top-tier volume, then the lowest
    ``seq``); rows without a 24-hour change are not counted.
    """
    rows = fullest_rows_per_day(daily(spark, data_dir)).where(
        F.col("percentage_change").isNotNull())
    change = F.col("percentage_change")
    counted = F.count(F.lit(1))
    rising = F.count(F.when(change > 0, F.lit(1)))
    falling = F.count(F.when(change < 0, F.lit(1)))
    return (rows.groupBy("day")
                .agg(rising.alias("rising"), falling.alias("falling"),
                     F.count(F.when(change == 0, F.lit(1))).alias("unchanged"),
                     ((rising - falling) / counted).alias("breadth")))


#: Rising, falling and unchanged assets per UTC day, one fullest row per asset and day.
MARKET_BREADTH_SQL = """
WITH d AS (
  SELECT * FROM (
    SELECT *, CAST(timezone('UTC', timestamp) AS DATE) AS day,
           row_number() OVER (PARTITION BY name, CAST(timezone('UTC', timestamp) AS DATE)
                              ORDER BY market_cap IS NOT NULL DESC,
                                       top_tier_volume IS NOT NULL DESC, seq) AS rn
    FROM daily_quotes WHERE timestamp IS NOT NULL AND name IS NOT NULL) r
  WHERE rn = 1 AND percentage_change IS NOT NULL
)
SELECT day, count(*) FILTER (WHERE percentage_change > 0) AS rising,
       count(*) FILTER (WHERE percentage_change < 0) AS falling,
       count(*) FILTER (WHERE percentage_change = 0) AS unchanged,
       (count(*) FILTER (WHERE percentage_change > 0)
        - count(*) FILTER (WHERE percentage_change < 0)) / count(*) AS breadth
FROM d GROUP BY day
"""


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each asset's deepest fall from a running peak of its daily prices.

    Rows with a name, a timestamp and a positive price, ordered by
    (timestamp, seq); the peak includes the row itself. ``max_drawdown`` is
    the smallest ``price / peak - 1`` (0 for an asset that never fell);
    ``trough_time`` and ``peak_price`` belong to the row where it happens
    (the earliest such row). The running peak comes from a blocked scan, so
    a long series is spread over many tasks.
    """
    rows = (daily(spark, data_dir)
            .where(F.col("name").isNotNull() & F.col("timestamp").isNotNull()
                   & (F.col("price") > 0))
            .select("name", "timestamp", "seq", "price"))
    keyed = rows.withColumn("_order", ordering_key(rows, ["timestamp", "seq"]))
    block = F.floor(F.unix_micros("timestamp") / F.lit(PEAK_BLOCK_DAYS * 86_400_000_000))
    peaks = (max_before(keyed, "name", "_order", "price", block, "_before")
             .withColumn("peak", F.greatest("price", "_before"))
             .withColumn("drawdown", F.col("price") / F.col("peak") - F.lit(1.0)))
    deepest = F.min_by(F.struct("timestamp", "peak"), F.struct("drawdown", "_order"))
    return (peaks.groupBy("name")
                 .agg(F.min("drawdown").alias("max_drawdown"), deepest.alias("_at"))
                 .select("name", "max_drawdown", F.col("_at.timestamp").alias("trough_time"),
                         F.col("_at.peak").alias("peak_price")))


#: Deepest fall from the running peak per name, with the trough's time and peak.
MAX_DRAWDOWN_SQL = """
WITH r AS (
  SELECT name, timestamp, seq, price,
         max(price) OVER (PARTITION BY name ORDER BY timestamp, seq
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak
  FROM daily_quotes WHERE name IS NOT NULL AND timestamp IS NOT NULL AND price > 0
)
SELECT name, min(price / peak - 1) AS max_drawdown,
       arg_min(timestamp, (price / peak - 1, timestamp, seq)) AS trough_time,
       arg_min(peak, (price / peak - 1, timestamp, seq)) AS peak_price
FROM r GROUP BY name
"""
