"""Questions of an investor over the daily table: patterns, backtests and risk."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlewick.operators.series import (
    CLOSE,
    along,
    daily_entries,
    double_tops,
    growth_while,
    later_entries,
    mean_of_last,
    numbered_series,
    price_series,
    rising,
)
from candlewick.session import materialize, prepare
from candlewick.sources.tables import DAILY_QUOTES, read_table

#: Windows of moving averages that are tried out for each asset.
SHORT_WINDOWS, LONG_WINDOWS = (3, 5, 7, 10, 14), (20, 30, 50, 100)

#: Entries a series needs for a test on newer prices.
LEAST_ENTRIES = 200

#: A variance below this is none.
LEAST_VARIANCE = 1e-12


def _daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(prepare(spark), data_dir, DAILY_QUOTES)


def chart_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confirmed double tops and double bottoms of each asset's daily prices."""
    series = materialize(price_series(_daily(spark, data_dir)))
    return double_tops(series).unionByName(double_tops(series, mirrored=True))


def crossover_backtest(spark: SparkSession, data_dir: str, short: int = 7,
                       long: int = 30) -> DataFrame:
    """A moving-average crossover on each asset against simply holding it.

    From the ``long``-th entry on, the asset is held until the next entry
    whenever the mean of the last ``short`` prices exceeds that of the last
    ``long``. ``trades`` counts the unbroken runs of such entries.
    """
    series = numbered_series(price_series(_daily(spark, data_dir)))
    held = (rising(mean_of_last(short), mean_of_last(long))
            & (F.col("number") >= long) & (F.col("number") < F.col("n")))
    played = series.withColumn("held", held).withColumn(
        "bought", F.col("held") & ~F.lag("held", 1, False).over(along()))
    return (played.where(F.col("n") > long).groupBy("name")
            .agg(F.count_if("held").alias("days_held"), F.count_if("bought").alias("trades"),
                 growth_while(F.col("held")).alias("strategy_growth"),
                 (F.max_by("price", "number") / F.max(F.when(F.col("number") == long, F.col("price"))))
                 .alias("hold_growth")))


def crossover_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best pair of windows on each asset's older prices, tested on its newer ones.

    The first two thirds of a series choose the pair; growth there is measured
    from the entry at which the longest mean exists.
    """
    series = (numbered_series(price_series(_daily(spark, data_dir))).where(F.col("n") >= LEAST_ENTRIES)
              .withColumn("split", F.expr("2 * n div 3")))
    series = series.withColumns({f"mean_{n}": mean_of_last(n) for n in SHORT_WINDOWS + LONG_WINDOWS})
    training = F.col("number").between(LONG_WINDOWS[-1], F.col("split") - 1)
    testing = (F.col("number") >= F.col("split")) & (F.col("number") < F.col("n"))
    pairs = [(s, l, rising(F.col(f"mean_{s}"), F.col(f"mean_{l}")))
             for s in SHORT_WINDOWS for l in LONG_WINDOWS]
    tried = series.groupBy("name").agg(
        F.array(*[F.struct(F.lit(s).alias("short"), F.lit(l).alias("long"),
                           growth_while(held & training).alias("train_growth"),
                           growth_while(held & testing).alias("test_growth"))
                  for s, l, held in pairs]).alias("tried"),
        (F.max_by("price", "number")
         / F.max(F.when(F.col("number") == F.col("split"), F.col("price")))).alias("hold_growth"))
    best = F.array_max(F.transform("tried", lambda t: t["train_growth"]))
    # The smallest struct has the smallest short window, then the smallest long one.
    chosen = F.array_min(F.filter("tried", lambda t: t["train_growth"] >= best * (1 - CLOSE)))
    return tried.withColumn("chosen", chosen).select("name", "chosen.*", "hold_growth")


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Beta and correlation of each asset's daily returns with the cap-weighted market.

    An asset weighs by its market cap of the calendar day before. Both values
    are null where a variance they divide by is nil.
    """
    entries = daily_entries(_daily(spark, data_dir), "percentage_change", "market_cap")
    day_before = F.lag("day").over(along()) == F.date_sub("day", 1)
    returns = materialize(entries.select(
        "name", "day", F.col("percentage_change").alias("r"),
        F.when(day_before, F.lag("market_cap").over(along())).alias("weight")).where("r IS NOT NULL"))
    market = (returns.where("weight > 0").groupBy("day")
                     .agg((F.sum(F.col("r") * F.col("weight")) / F.sum("weight")).alias("m")))
    moments = returns.join(market, "day").groupBy("name").agg(
        F.count("*").alias("days"), F.covar_pop("r", "m").alias("both"), F.var_pop("r").alias("own"),
        F.var_pop("m").alias("market"))
    moves = (F.col("days") >= 2) & (F.col("market") >= LEAST_VARIANCE)
    return moments.select(
        "name", "days", F.when(moves, F.col("both") / F.col("market")).alias("beta"),
        F.when(moves & (F.col("own") >= LEAST_VARIANCE),
               F.col("both") / F.sqrt(F.col("own") * F.col("market"))).alias("correlation"))


def fall_rebounds(spark: SparkSession, data_dir: str, min_fall: float = 5.0) -> DataFrame:
    """Daily falls of ``min_fall`` percent or more, and when the price came back.

    ``lowest_price`` is the lowest from the fall until the rebound, or until
    the end of the series without one.
    """
    series = materialize(price_series(_daily(spark, data_dir)))
    falls = series.select("name", F.col("day").alias("fall_day"), F.col("price").alias("fall_price"),
                          F.lag("price").over(along()).alias("before_price")).where(
        F.col("fall_price") / F.col("before_price") <= 1 - min_fall / 100 + CLOSE)
    falls = materialize(falls)
    keys = ["name", "fall_day"]
    back = (later_entries(falls, series, "fall_day").where("later_price >= before_price")
            .groupBy(*keys).agg(F.min("later_day").alias("rebound_day")))
    known = materialize(falls.join(back, keys, "left"))
    low = (later_entries(known, series, "fall_day")
           .where("later_day < coalesce(rebound_day, date'9999-12-31')")
           .groupBy(*keys).agg(F.min("later_price").alias("low")))
    return known.join(low, keys, "left").select(
        *keys, "before_price", "fall_price", "rebound_day",
        F.least("fall_price", "low").alias("lowest_price"))


def size_group_growth(spark: SparkSession, data_dir: str, groups: int = 5) -> DataFrame:
    """Mean growth in the month after ranking, of assets grouped by market cap.

    Group 1 holds the smallest assets of a month; groups are equal in number.
    """
    month = F.trunc("day", "month").alias("month")
    ends = (price_series(_daily(spark, data_dir), "market_cap").groupBy("name", month)
            .agg(F.max_by(F.struct("price", "market_cap"), "day").alias("end"))
            .select("name", "month", "end.*"))
    by_month = Window.partitionBy("name").orderBy("month")
    follows = F.lead("month").over(by_month) == F.add_months("month", 1)
    grown = ends.withColumn("growth", F.when(
        follows, F.lead("price").over(by_month) / F.col("price"))).where(
        "growth IS NOT NULL AND market_cap > 0")
    # A month holds one row per asset.
    size = Window.partitionBy("month")
    number = F.row_number().over(size.orderBy("market_cap", "name")) - 1
    return (grown.withColumn("size_group", (1 + F.floor(groups * number / F.count("*").over(size)))
                             .cast("int"))
                 .groupBy("month", "size_group")
                 .agg(F.count("*").alias("names"), F.avg("growth").alias("mean_growth")))


# --- the same questions in SQL ------------------------------------------------

_SERIES_SQL = """
SELECT name, day, price, market_cap, row_number() OVER (PARTITION BY name ORDER BY day) AS i,
       count(*) OVER (PARTITION BY name) AS n, lead(price) OVER (PARTITION BY name ORDER BY day) AS later
FROM (SELECT *, row_number() OVER (PARTITION BY name, day ORDER BY seq) AS rn
      FROM (SELECT *, CAST(timezone('UTC', timestamp) AS DATE) AS day FROM daily_quotes
            WHERE name IS NOT NULL AND timestamp IS NOT NULL AND price > 0) d) r
WHERE rn = 1
"""


def _patterns_sql(pattern: str, sign: int) -> str:
    around = " AND ".join(f"v > lag(v, {k}) OVER w AND v > lead(v, {k}) OVER w" for k in range(1, 6))
    return f"""
SELECT name, '{pattern}' AS pattern, day AS first_day, next_day AS second_day,
       {sign} * neck AS neckline, confirmed AS confirmed_day
FROM (SELECT p.*, (SELECT min(day) FROM s WHERE s.name = p.name AND s.i > p.next_i
                                            AND {sign} * s.price < neck) AS confirmed,
             (SELECT min(day) FROM s WHERE s.name = p.name AND s.i > p.next_i
                                       AND {sign} * s.price > greatest(p.v, p.next_v)) AS broken
      FROM (SELECT t.*, (SELECT min({sign} * price) FROM s WHERE s.name = t.name AND s.i > t.i
                                                           AND s.i < t.next_i) AS neck
            FROM (SELECT name, day, i, v, lead(day) OVER w AS next_day, lead(i) OVER w AS next_i,
                         lead(v) OVER w AS next_v
                  FROM (SELECT name, day, i, v, {around} AS top
                        FROM (SELECT *, {sign} * price AS v FROM s) x
                        WINDOW w AS (PARTITION BY name ORDER BY i)) y
                  WHERE top WINDOW w AS (PARTITION BY name ORDER BY i)) t
            WHERE abs(next_v - v) <= 0.03 * abs(v)) p) q
WHERE confirmed IS NOT NULL AND (broken IS NULL OR broken > confirmed)
"""


#: Double tops and bottoms.
CHART_PATTERNS_SQL = f"""
WITH s AS MATERIALIZED ({_SERIES_SQL})
{_patterns_sql('double_top', 1)} UNION ALL {_patterns_sql('double_bottom', -1)}
"""


def _mean_sql(count: int) -> str:
    return f"avg(price) OVER (PARTITION BY name ORDER BY i ROWS BETWEEN {count - 1} PRECEDING AND CURRENT ROW)"


#: Crossover of 7 and 30 entries against holding.
CROSSOVER_BACKTEST_SQL = f"""
SELECT name, count(*) FILTER (WHERE held) AS days_held,
       count(*) FILTER (WHERE held AND NOT coalesce(held_before, false)) AS trades,
       product(CASE WHEN held THEN later / price ELSE 1 END) AS strategy_growth,
       arg_max(price, i) / max(price) FILTER (WHERE i = 30) AS hold_growth
FROM (SELECT *, lag(held) OVER (PARTITION BY name ORDER BY i) AS held_before
      FROM (SELECT *, i >= 30 AND i < n AND short - long >= 1e-9 * long AS held
            FROM (SELECT *, {_mean_sql(7)} AS short, {_mean_sql(30)} AS long
                  FROM ({_SERIES_SQL}) s) m) h) b
WHERE n > 30 GROUP BY name
"""


def _tuning_sql(shorts: Sequence[int], longs: Sequence[int]) -> str:
    means = ", ".join(f"{_mean_sql(k)} AS m{k}" for k in (*shorts, *longs))
    tried = " UNION ALL ".join(f"""
        SELECT name, {s} AS short, {l} AS long,
               product(CASE WHEN i >= 100 AND i < split AND m{s} - m{l} >= 1e-9 * m{l}
                            THEN later / price ELSE 1 END) AS train_growth,
               product(CASE WHEN i >= split AND i < n AND m{s} - m{l} >= 1e-9 * m{l}
                            THEN later / price ELSE 1 END) AS test_growth,
               arg_max(price, i) / max(price) FILTER (WHERE i = split) AS hold_growth
        FROM m GROUP BY name""" for s in shorts for l in longs)
    return f"""
WITH m AS MATERIALIZED (SELECT *, 2 * n // 3 AS split, {means} FROM ({_SERIES_SQL}) s WHERE n >= 200),
tried AS ({tried})
SELECT name, short, long, train_growth, test_growth, hold_growth
FROM (SELECT *, row_number() OVER (PARTITION BY name ORDER BY short, long) AS rn
      FROM (SELECT *, max(train_growth) OVER (PARTITION BY name) AS best FROM tried) b
      WHERE train_growth >= best * (1 - 1e-9)) c
WHERE rn = 1
"""


#: The best windows on older prices, tested on newer ones.
CROSSOVER_TUNING_SQL = _tuning_sql(SHORT_WINDOWS, LONG_WINDOWS)

#: Returns against the cap-weighted market.
MARKET_BETA_SQL = """
WITH entries AS (
  SELECT name, day, percentage_change AS r, market_cap
  FROM (SELECT *, row_number() OVER (PARTITION BY name, day ORDER BY seq) AS rn
        FROM (SELECT *, CAST(timezone('UTC', timestamp) AS DATE) AS day FROM daily_quotes
              WHERE name IS NOT NULL AND timestamp IS NOT NULL) d) x
  WHERE rn = 1),
market AS (
  SELECT e.day, sum(e.r * b.market_cap) / sum(b.market_cap) AS m
  FROM entries e JOIN entries b ON b.name = e.name AND b.day = e.day - 1
  WHERE e.r IS NOT NULL AND b.market_cap > 0 GROUP BY e.day)
SELECT name, count(*) AS days,
       CASE WHEN count(*) >= 2 AND var_pop(m) >= 1e-12 THEN covar_pop(r, m) / var_pop(m) END AS beta,
       CASE WHEN count(*) >= 2 AND var_pop(m) >= 1e-12 AND var_pop(r) >= 1e-12
            THEN covar_pop(r, m) / sqrt(var_pop(r) * var_pop(m)) END AS correlation
FROM entries JOIN market USING (day) WHERE r IS NOT NULL GROUP BY name
"""

#: Falls of 5 percent or more and their rebounds.
FALL_REBOUNDS_SQL = f"""
WITH s AS MATERIALIZED ({_SERIES_SQL}),
falls AS (SELECT f.*, (SELECT min(day) FROM s WHERE s.name = f.name AND s.i > f.i
                                                AND s.price >= f.before_price) AS rebound_day
          FROM (SELECT *, lag(price) OVER (PARTITION BY name ORDER BY i) AS before_price FROM s) f
          WHERE price / before_price <= 0.95 + 1e-9)
SELECT name, day AS fall_day, before_price, price AS fall_price, rebound_day,
       (SELECT min(s.price) FROM s WHERE s.name = falls.name AND s.day >= falls.day
           AND (falls.rebound_day IS NULL OR s.day <= falls.rebound_day)) AS lowest_price
FROM falls
"""

#: Growth by size group in the month after ranking.
SIZE_GROUP_GROWTH_SQL = f"""
WITH ends AS (
  SELECT name, CAST(date_trunc('month', day) AS DATE) AS month, arg_max(price, i) AS price,
         arg_max(struct_pack(cap := market_cap), i).cap AS cap
  FROM ({_SERIES_SQL}) s GROUP BY ALL),
ranked AS (
  SELECT a.month, b.price / a.price AS growth, count(*) OVER (PARTITION BY a.month) AS n,
         row_number() OVER (PARTITION BY a.month ORDER BY a.cap, a.name) - 1 AS number
  FROM ends a JOIN ends b ON b.name = a.name AND b.month = a.month + INTERVAL 1 MONTH
  WHERE a.cap > 0)
SELECT month, CAST(1 + 5 * number // n AS INTEGER) AS size_group, count(*) AS names,
       avg(growth) AS mean_growth
FROM ranked GROUP BY ALL
"""
