"""Tables laid out by UTC day: the time filters read only the days they need
and return what the flat tables return."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from candlewick.plans import daily, ticks
from candlewick.sources.tables import write_by_day
from tests.compare import assert_same_bag, spark_rows
from tests.conftest import data_dir


def _by_day_copy(spark, tables):
    folder = tempfile.mkdtemp(prefix="by-day-")
    for table in tables:
        source = spark.read.parquet(os.path.join(data_dir("sf0.01"), f"{table}.parquet"))
        write_by_day(source, os.path.join(folder, f"{table}.parquet"))
    return folder


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_time_filters_prune_day_partitions(spark):
    folder = _by_day_copy(spark, ["daily_quotes", "market_ticks"])
    flat = data_dir("sf0.01")
    for job in (daily.snapshot_price, daily.snapshot_volume, daily.growth_between,
                daily.growth_year_to_date, ticks.snapshot_at_minute, ticks.newest_candles,
                ticks.change_rate_series):
        partitioned = job(spark, folder)
        assert_same_bag(spark_rows(partitioned), spark_rows(job(spark, flat)))
        plan = _plan(partitioned)
        assert "PartitionFilters: [isnotnull(day" in plan, job.__name__
    days = spark.read.parquet(os.path.join(folder, "daily_quotes.parquet")).select("day")
    assert days.distinct().count() > 300


def test_a_crowded_day_is_written_by_several_tasks(spark):
    # Small data would be coalesced into one task; keep the range split visible.
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        _write_crowded_day(spark)
    finally:
        spark.conf.set(key, before)


def _write_crowded_day(spark):
    start = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)
    crowded = spark.range(20_000).select(
        (F.lit(start) + F.make_dt_interval(secs=F.col("id") % 80_000)).alias("timestamp"),
        F.col("id").alias("seq"))
    quiet = spark.range(10).select(
        (F.lit(start + dt.timedelta(days=1)) + F.make_dt_interval(secs=F.col("id"))).alias(
            "timestamp"), (F.col("id") + 100_000).alias("seq"))
    folder = os.path.join(tempfile.mkdtemp(prefix="crowded-"), "t")
    write_by_day(crowded.unionByName(quiet), folder)
    days = sorted(d for d in os.listdir(folder) if d.startswith("day="))
    files = [f for f in os.listdir(os.path.join(folder, days[0])) if f.endswith(".parquet")]
    assert len(days) == 2 and len(files) > 1
    assert spark.read.parquet(folder).count() == 20_010
