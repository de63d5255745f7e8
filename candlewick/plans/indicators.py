"""Trend and momentum indicators of 3-minute candle closes per asset name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlewick.operators.indicators import (
    bollinger,
    daily_volatility,
    exponential_average,
    moving_average,
    relative_strength,
)
from candlewick.operators.candles import ohlc
from candlewick.plans.ticks import OHLC_CANDLES_SQL, candles
from candlewick.session import prepare
from candlewick.sources.tables import DAILY_QUOTES, read_table


def moving_average_close(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Simple moving average of candle closes over ``n`` candles."""
    return moving_average(candles(spark, data_dir), n)


def bollinger_bands(spark: SparkSession, data_dir: str, n: int = 20, k: float = 2.0) -> DataFrame:
    """Moving mean of closes plus and minus ``k`` population standard deviations."""
    return bollinger(candles(spark, data_dir), n, k)


def rsi_14(spark: SparkSession, data_dir: str, n: int = 14) -> DataFrame:
    """Relative strength index of closes over ``n`` periods, simple means."""
    return relative_strength(candles(spark, data_dir), n)


def ema_close(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Exponential moving average of closes, carried from candle to candle."""
    return exponential_average(candles(spark, data_dir), n)


_SERIES = f"""
SELECT name, window_start, close FROM ({OHLC_CANDLES_SQL}) c WHERE close IS NOT NULL
"""

#: 20-candle moving average of closes.
MOVING_AVERAGE_CLOSE_SQL = f"""
SELECT name, window_start, close,
       CASE WHEN count(close) OVER w = 20 THEN avg(close) OVER w END AS ma
FROM ({_SERIES}) s
WINDOW w AS (PARTITION BY name ORDER BY window_start ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
"""

#: 20-candle Bollinger bands, k = 2.
BOLLINGER_BANDS_SQL = f"""
SELECT name, window_start, middle, middle + 2 * sd AS upper, middle - 2 * sd AS lower
FROM (SELECT name, window_start,
             CASE WHEN count(close) OVER w = 20 THEN avg(close) OVER w END AS middle,
             CASE WHEN count(close) OVER w = 20 THEN stddev_pop(close) OVER w END AS sd
      FROM ({_SERIES}) s
      WINDOW w AS (PARTITION BY name ORDER BY window_start
                   ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)) b
"""

#: 14-period RSI with simple means.
RSI_14_SQL = f"""
SELECT name, window_start, avg_gain, avg_loss,
       CASE WHEN avg_loss > 0 THEN 100 - 100 / (1 + avg_gain / avg_loss)
            WHEN avg_gain > 0 THEN 100 END AS rsi
FROM (SELECT name, window_start,
             CASE WHEN count(d) OVER w = 14 THEN avg(greatest(d, 0)) OVER w END AS avg_gain,
             CASE WHEN count(d) OVER w = 14 THEN avg(greatest(-d, 0)) OVER w END AS avg_loss
      FROM (SELECT *, close - lag(close) OVER (PARTITION BY name ORDER BY window_start) AS d
            FROM ({_SERIES}) s) x
      WINDOW w AS (PARTITION BY name ORDER BY window_start
                   ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)) r
"""

def _ema_sql(series: str) -> str:
    return f"""
WITH RECURSIVE s AS (
  SELECT name, window_start, close,
         row_number() OVER (PARTITION BY name ORDER BY window_start) AS k
  FROM ({series}) c
), e AS (
  SELECT name, window_start, k, close AS ema FROM s WHERE k = 1
  UNION ALL
  SELECT s.name, s.window_start, s.k, (2.0 / 21.0) * s.close + (1 - 2.0 / 21.0) * e.ema
  FROM e JOIN s ON s.name IS NOT DISTINCT FROM e.name AND s.k = e.k + 1
)
SELECT name, window_start, ema FROM e
"""


#: 20-candle EMA, alpha = 2 / 21, by recursion along each series.
EMA_CLOSE_SQL = _ema_sql(_SERIES)


def ema_close_daily(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Exponential moving average of daily closes per asset name.

    A day's close is the last priced row of the daily table on that UTC day
    by (timestamp, seq), so a merged history row or a row stamped during the
    day settles the close the same way every time. The long-horizon
    companion of the 3-minute EMA.
    """
    prepare(spark)
    days = ohlc(read_table(spark, data_dir, DAILY_QUOTES), "1 day", order=("timestamp", "seq"))
    return exponential_average(days, n)


#: 20-day EMA of the daily table's closes, by recursion along each series.
EMA_CLOSE_DAILY_SQL = _ema_sql("""
SELECT name, window_start, close FROM (
  SELECT name, to_timestamp((epoch_us(timestamp) // 86400000000) * 86400) AS window_start,
         arg_max(price, (timestamp, seq)) FILTER (WHERE price IS NOT NULL) AS close
  FROM daily_quotes WHERE timestamp IS NOT NULL GROUP BY 1, 2) d
WHERE close IS NOT NULL
""")


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily realized volatility of 3-minute log returns per asset name.

    Returns link consecutive candles with a close of the same name and UTC
    day; each day stands alone. ``volatility`` is the sample standard
    deviation of the day's log returns (null with fewer than two), and
    ``range_pct`` the day's high over its low, minus one, in percent.
    """
    return daily_volatility(candles(spark, data_dir))


#: Per name and UTC day, sample deviation of log returns between 3-minute closes.
REALIZED_VOLATILITY_SQL = f"""
SELECT name, day, count(r) AS returns, stddev_samp(r) AS volatility,
       CASE WHEN min(low) > 0 THEN 100 * (max(high) / min(low) - 1) END AS range_pct
FROM (SELECT name, day, high, low,
             CASE WHEN close / prev > 0 THEN ln(close / prev) END AS r
      FROM (SELECT name, CAST(timezone('UTC', window_start) AS DATE) AS day, high, low, close,
                   lag(close) OVER (PARTITION BY name, CAST(timezone('UTC', window_start) AS DATE)
                                    ORDER BY window_start) AS prev
            FROM ({OHLC_CANDLES_SQL}) c WHERE close IS NOT NULL) p) x
GROUP BY name, day
"""
