"""Tables that late ticks correct: batch sizes, restarts and repeated runs change nothing."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from candlewick.operators.repair import flag_late
from candlewick.operators.rollup import merged_candles, partial_candles
from candlewick.plans import live
from candlewick.plans.messages import decoded_ticks, message_candles
from candlewick.session import run_dir
from candlewick.streaming.episodes import update_episodes
from candlewick.streaming.jobs import await_queries
from candlewick.streaming.keyed import merge_days, start_appending_new
from tests.compare import assert_same_bag, duck_rows, spark_rows
from tests.conftest import data_dir, duck_for

TABLES = ["quote_messages", "retained_messages"]
JOBS = [(live.live_daily_rollup, live.LIVE_DAILY_ROLLUP_SQL),
        (live.live_comparison_dashboard, live.LIVE_COMPARISON_DASHBOARD_SQL),
        (live.live_merged_ticks, live.LIVE_MERGED_TICKS_SQL),
        (live.live_collector_comparison, live.LIVE_COLLECTOR_COMPARISON_SQL),
        (live.surge_episodes, live.SURGE_EPISODES_SQL)]


@pytest.fixture(scope="module")
def folders(spark):
    """The stored records as folders of several files, in order of arrival."""
    root = run_dir(spark, "test_folders")
    for table in TABLES:
        records = spark.read.parquet(f"{data_dir('sf0.01')}/{table}.parquet")
        for number in range(4):
            # One after the other, as a stream takes files by their age.
            (records.withColumn("part", F.ntile(4).over(Window.orderBy("broker_time")))
                    .where(F.col("part") == number + 1).drop("part").coalesce(1)
                    .write.mode("append").parquet(f"{root}/{table}.parquet"))
    return root


@pytest.mark.parametrize("job, sql", JOBS)
def test_small_batches_and_a_restart_change_nothing(spark, folders, job, sql):
    root = run_dir(spark, "test_restart")
    job(spark, folders, root=root, files_per_batch=1)
    again = job(spark, folders, root=root, files_per_batch=1)
    assert_same_bag(spark_rows(again), duck_rows(duck_for(data_dir("sf0.01")), sql))


def test_a_live_job_goes_on_with_new_files(spark):
    source, root = run_dir(spark, "test_source"), run_dir(spark, "test_tables")
    records = spark.read.parquet(f"{data_dir('sf0.01')}/retained_messages.parquet")
    late = F.pmod(F.xxhash64("kafka_offset"), F.lit(3)) == 0
    counts = []
    for part in (~late, late):
        records.where(part).write.mode("append").parquet(f"{source}/retained_messages.parquet")
        result = live.live_daily_rollup(spark, source, root=root)
        counts.append(result.count())
    assert counts[0] <= counts[1]
    assert_same_bag(spark_rows(result), duck_rows(duck_for(data_dir("sf0.01")), live.LIVE_DAILY_ROLLUP_SQL))


def test_only_new_records_become_rows_and_none_is_shuffled(spark):
    source, root = run_dir(spark, "test_source"), run_dir(spark, "test_appended")
    worked_on, plans = [], []

    def rows(fresh):
        worked_on.append(sorted(r.key for r in fresh.collect()))
        plans.append(fresh._jdf.queryExecution().executedPlan().toString())
        return fresh.select("key", F.explode(F.array(F.lit(0), F.lit(1))).alias("pos"), "day")

    # Made-up records: copies within a batch, in a later one, and records that give no rows.
    first, second = "2024-01-01", "2024-01-02"
    for batch in ([("a", first), ("a", first), ("b", second), ("x", None), (None, None)],
                  [("x", None)], [("b", second), ("c", first), ("a", first), ("c", first)]):
        (spark.createDataFrame(batch, "key string, day string").selectExpr("key", "date(day) AS day")
              .write.mode("append").parquet(source))
        stream = spark.readStream.schema("key string, day date").parquet(source)
        await_queries([start_appending_new(stream, f"{root}/rows", f"{root}/checkpoint", "key", rows,
                                           live.UNTIL_CAUGHT_UP)])
    assert worked_on == [["a", "b"], ["c"]]
    assert not any("Exchange hashpartitioning" in plan for plan in plans)
    assert sorted((r.key, r.pos, str(r.day)) for r in spark.read.parquet(f"{root}/rows").collect()) == [
        (key, pos, day) for key, day in (("a", first), ("b", second), ("c", first)) for pos in (0, 1)]


def test_repaired_candles_equal_those_of_all_ticks(spark):
    folder = data_dir("sf0.01")
    candles = f"{run_dir(spark, 'test_repair')}/candles"
    on_time = flag_late(decoded_ticks(spark, folder)).where("NOT late")
    merge_days(partial_candles(on_time), candles, merged_candles)
    expected = spark_rows(message_candles(spark, folder))
    columns = message_candles(spark, folder).columns
    assert spark_rows(spark.read.parquet(candles).select(columns)) != expected
    first = spark_rows(live.late_candle_repair(spark, folder, candles))
    for _ in range(2):
        assert_same_bag(spark_rows(spark.read.parquet(candles).select(columns)), expected)
        assert_same_bag(spark_rows(live.late_candle_repair(spark, folder, candles)), first)
    assert first


def test_late_ticks_join_episodes_across_midnight(spark):
    root = run_dir(spark, "test_episodes")
    rows = [("A", f"2024-01-{day:02d} {time}", change) for day, time, change in [
        (1, "23:50:00", 6.0), (2, "00:00:00", 7.0), (2, "00:05:00", -9.0), (3, "12:00:00", 5.0),
        (1, "23:55:00", 5.0), (2, "00:00:00", 8.0), (3, "12:05:00.000001", 5.0)]]
    ticks = spark.createDataFrame(rows, "name string, time string, percentage_change double").withColumn(
        "timestamp", F.to_timestamp("time"))
    for part in ("time NOT LIKE '%23:55%' AND percentage_change < 8", "true", "true"):
        update_episodes(ticks.where(part), root, 5.0, 300)
    found = spark.read.parquet(f"{root}/episodes").where("name IS NOT NULL")
    assert {(r.direction, str(r.episode_start)[5:], r.snapshots, r.peak_change)
            for r in found.withColumn("episode_start", F.col("episode_start").cast("string")).collect()} == {
        ("up", "01-01 23:50:00", 3, 8.0), ("down", "01-02 00:05:00", 1, -9.0),
        ("up", "01-03 12:00:00", 1, 5.0), ("up", "01-03 12:05:00.000001", 1, 5.0)}
