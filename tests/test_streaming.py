"""Streaming jobs: late data, micro-batch independence and restarts."""

import datetime as dt
import json
import os
import shutil
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from candlewick.operators.ingest import message_ticks
from candlewick.plans.live import live_candle_stream
from candlewick.plans.messages import message_candles
from candlewick.streaming.jobs import (
    KEPT_VERSIONS,
    await_queries,
    rows_dropped_as_late,
    run_pipeline,
    start_daily_rollup,
    start_candle_stream,
    start_latest_quotes,
    start_quote_ingest,
    stream_candles,
)
from candlewick.streaming.sources import read_record_files
from tests.compare import assert_same_bag, spark_rows
from tests.conftest import data_dir

UNTIL_CAUGHT_UP = {"availableNow": True}

RECORD_SCHEMA = pa.schema([("kafka_offset", pa.int64()), ("kafka_partition", pa.int32()),
                           ("topic", pa.string()), ("broker_time", pa.timestamp("us", tz="UTC")),
                           ("value", pa.binary())])


def _payload(time: str, price: float) -> bytes:
    # A made-up one-quote snapshot in the collector's format.
    quote = {"place": "1", "name": "Alpha\nALP", "price": f"$ {price}", "volume": "$ 1 M",
             "top_tier_volume": "$ 1 M", "market_cap": "$ 1 B", "percentage_change": "0.5%"}
    return json.dumps({"timestamp": f"2024-01-01 {time}", "data": [quote]}).encode()


def _write_batches(folder, batches):
    """One Parquet file per batch, with increasing modification times."""
    offset = 0
    base = 1_700_000_000
    for i, batch in enumerate(batches):
        rows = []
        for value in batch:
            rows.append({"kafka_offset": offset, "kafka_partition": 0, "topic": "t",
                         "broker_time": dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc),
                         "value": value})
            offset += 1
        path = os.path.join(folder, f"batch-{i:04d}.parquet")
        pq.write_table(pa.Table.from_pylist(rows, schema=RECORD_SCHEMA), path)
        os.utime(path, (base + i, base + i))


REPLAY = [
    [("00:01:00", 5), ("00:00:10", 3)],  # out of order within a batch; the open is 3
    [("00:03:20", 7)],                   # opens the second window
    [("00:02:59", 9)],                   # late but accepted: the first window is open
    [("00:03:40", 8)],                   # moves the watermark past 00:03:00
    [("00:04:00", 8)],                   # lets the new watermark take effect
    [("00:00:30", 99)],                  # too late: dropped
]


def _replay_folder():
    folder = tempfile.mkdtemp(prefix="replay-")
    _write_batches(folder, [[_payload(t, p) for t, p in b] for b in REPLAY])
    return folder


def test_closed_candles_and_late_ticks(spark):
    folder = _replay_folder()
    out = tempfile.mkdtemp(prefix="candles-")
    records = read_record_files(spark, folder, max_files_per_trigger=1)
    query = start_candle_stream(records, f"{out}/candles", f"{out}/chk", trigger=UNTIL_CAUGHT_UP)
    await_queries([query])
    rows = [tuple(r) for r in spark.read.parquet(f"{out}/candles")
            .select(F.date_format("window_start", "HH:mm"), "open", "high", "low", "close").collect()]
    assert rows == [("00:00", 3.0, 9.0, 3.0, 9.0)]
    assert rows_dropped_as_late(query) == 1
    with open(f"{out}/chk/candles/offsets/0") as offsets:
        assert "RocksDBStateStoreProvider" in offsets.read()


def test_live_candles_update_mode(spark):
    folder = _replay_folder()
    out = tempfile.mkdtemp(prefix="live-")
    records = read_record_files(spark, folder, max_files_per_trigger=1)
    query = (stream_candles(message_ticks(records)).writeStream.outputMode("update")
             .format("memory").queryName("live_candles_update")
             .option("checkpointLocation", f"{out}/chk").trigger(availableNow=True).start())
    await_queries([query])
    rows = spark.table("live_candles_update").collect()
    assert len(rows) == 5
    last = [r for r in rows if r.window_start.strftime("%H:%M") == "00:03"][-1]
    assert (last.open, last.high, last.low, last.close) == (7.0, 8.0, 7.0, 8.0)


def _split_records(source: str, folder: str, parts: int):
    table = pq.read_table(source).cast(RECORD_SCHEMA)
    step = -(-table.num_rows // parts)
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:04d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def _batch_ticks(spark):
    records = spark.read.parquet(os.path.join(data_dir("sf0.01"), "quote_messages.parquet"))
    return sorted(tuple(r) for r in message_ticks(records).collect())


def test_ingest_is_independent_of_micro_batches(spark):
    folder = tempfile.mkdtemp(prefix="records-")
    _split_records(os.path.join(data_dir("sf0.01"), "quote_messages.parquet"), folder, 7)
    out = tempfile.mkdtemp(prefix="ingest-")
    records = read_record_files(spark, folder, max_files_per_trigger=2)
    queries = start_quote_ingest(records, f"{out}/ticks", f"{out}/rejects", f"{out}/chk",
                                 trigger=UNTIL_CAUGHT_UP)
    await_queries(queries)
    streamed = sorted(tuple(r) for r in spark.read.parquet(f"{out}/ticks").collect())
    assert streamed == _batch_ticks(spark)
    assert spark.read.parquet(f"{out}/rejects").count() > 0


def test_ingest_restart_neither_loses_nor_repeats(spark):
    staged = tempfile.mkdtemp(prefix="staged-")
    _split_records(os.path.join(data_dir("sf0.01"), "quote_messages.parquet"), staged, 4)
    folder = tempfile.mkdtemp(prefix="landing-")
    out = tempfile.mkdtemp(prefix="restart-")
    files = sorted(os.listdir(staged))
    for round_files in (files[:2], files[2:]):
        for name in round_files:
            os.link(os.path.join(staged, name), os.path.join(folder, name))
        records = read_record_files(spark, folder, max_files_per_trigger=1)
        queries = start_quote_ingest(records, f"{out}/ticks", f"{out}/rejects", f"{out}/chk",
                                     trigger=UNTIL_CAUGHT_UP)
        await_queries(queries)
    streamed = sorted(tuple(r) for r in spark.read.parquet(f"{out}/ticks").collect())
    assert streamed == _batch_ticks(spark)


def test_pipeline_runs_ingest_and_candles_together(spark):
    folder = _replay_folder()
    out = tempfile.mkdtemp(prefix="pipeline-")
    records = read_record_files(spark, folder, max_files_per_trigger=1)
    queries = run_pipeline(records, out, trigger=UNTIL_CAUGHT_UP)
    assert len(queries) == 3 and not any(q.isActive for q in queries)
    ticks = spark.read.parquet(f"{out}/ticks")
    assert ticks.count() == sum(len(b) for b in REPLAY)
    candles = [tuple(r) for r in spark.read.parquet(f"{out}/candles")
               .select(F.date_format("window_start", "HH:mm"), "open", "close").collect()]
    assert candles == [("00:00", 3.0, 9.0)]


def test_ingest_can_lay_ticks_out_by_day(spark):
    folder = tempfile.mkdtemp(prefix="records-")
    _split_records(os.path.join(data_dir("sf0.01"), "quote_messages.parquet"), folder, 2)
    out = tempfile.mkdtemp(prefix="by-day-")
    queries = start_quote_ingest(read_record_files(spark, folder), f"{out}/ticks",
                                 f"{out}/rejects", f"{out}/chk", trigger=UNTIL_CAUGHT_UP,
                                 by_day=True)
    await_queries(queries)
    assert any(name.startswith("day=") for name in os.listdir(f"{out}/ticks"))
    streamed = sorted(tuple(r) for r in spark.read.parquet(f"{out}/ticks").drop("day").collect())
    assert streamed == _batch_ticks(spark)


def test_latest_quotes_keep_a_bounded_number_of_versions(spark):
    folder = tempfile.mkdtemp(prefix="records-")
    _split_records(os.path.join(data_dir("sf0.01"), "quote_messages.parquet"), folder, 5)
    out = tempfile.mkdtemp(prefix="latest-")
    table = "latest_quotes_versions_test"
    query = start_latest_quotes(spark, read_record_files(spark, folder, max_files_per_trigger=1),
                                table, f"{out}/tables", f"{out}/chk", trigger=UNTIL_CAUGHT_UP)
    await_queries([query])
    assert len(os.listdir(f"{out}/tables/{table}")) == KEPT_VERSIONS
    ticks = message_ticks(spark.read.parquet(folder))
    assert spark.table(table).count() == ticks.select("name").distinct().count()


def test_latest_quotes_survive_a_restart_without_the_session_catalog(spark):
    parts, folder = tempfile.mkdtemp(prefix="parts-"), tempfile.mkdtemp(prefix="records-")
    _split_records(os.path.join(data_dir("sf0.01"), "quote_messages.parquet"), parts, 4)
    out, table = tempfile.mkdtemp(prefix="latest-"), "latest_quotes_restart_test"
    files = sorted(f for f in os.listdir(parts) if f.endswith(".parquet"))
    for added in (files[:-1], files[-1:]):
        for name in added:
            shutil.copy(f"{parts}/{name}", folder)
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        await_queries([start_latest_quotes(spark, read_record_files(spark, folder), table,
                                           f"{out}/tables", f"{out}/chk", trigger=UNTIL_CAUGHT_UP)])
    ticks = message_ticks(spark.read.parquet(parts))
    assert spark.table(table).count() == ticks.select("name").distinct().count()


def test_closed_stream_candles_equal_batch_candles(spark):
    folder = data_dir("sf0.01")
    streamed = live_candle_stream(spark, folder)
    records = spark.read.parquet(os.path.join(folder, "quote_messages.parquet"))
    newest = message_ticks(records).agg(F.max("timestamp")).first()[0]
    watermark = newest - dt.timedelta(seconds=30)
    closed = message_candles(spark, folder).where(F.col("window_end") <= F.lit(watermark))
    assert_same_bag(spark_rows(streamed), spark_rows(closed))
    assert streamed.count() > 0


def test_one_failing_query_stops_the_others(spark):
    folder = _replay_folder()
    out = tempfile.mkdtemp(prefix="failing-")
    records = read_record_files(spark, folder, max_files_per_trigger=1)

    def fail(batch, epoch):
        raise ValueError("made-up failure for the test")

    healthy = (records.writeStream.format("noop").option("checkpointLocation", f"{out}/ok")
               .trigger(processingTime="1 second").start())
    failing = (records.writeStream.option("checkpointLocation", f"{out}/bad")
               .foreachBatch(fail).start())
    with pytest.raises(RuntimeError):
        await_queries([healthy, failing])
    assert not healthy.isActive and not failing.isActive


def test_pipeline_can_build_candles_from_landed_ticks(spark):
    folder = tempfile.mkdtemp(prefix="records-")
    _split_records(os.path.join(data_dir("sf0.01"), "quote_messages.parquet"), folder, 3)
    shared, separate = tempfile.mkdtemp(prefix="shared-"), tempfile.mkdtemp(prefix="separate-")
    run_pipeline(read_record_files(spark, folder), shared, trigger=UNTIL_CAUGHT_UP,
                 candles_from_ticks=True, daily_rollup=True)
    run_pipeline(read_record_files(spark, folder), separate, trigger=UNTIL_CAUGHT_UP,
                 daily_rollup=True)
    got = spark_rows(spark.read.parquet(f"{shared}/candles"))
    assert got
    assert_same_bag(got, spark_rows(spark.read.parquet(f"{separate}/candles")))
    assert os.path.isdir(f"{shared}/daily") and os.path.isdir(f"{separate}/daily")


def test_daily_rollup_appends_closed_days(spark):
    folder = tempfile.mkdtemp(prefix="replay-")
    # Made-up snapshots on both sides of midnight; the last one moves the watermark.
    batches = [[("23:59:00", 5)], [("23:59:40", 6)]]
    _write_batches(folder, [[_payload(t, p) for t, p in b] for b in batches])
    late = os.path.join(folder, "batch-0002.parquet")
    rows = [{"kafka_offset": 10, "kafka_partition": 0, "topic": "t",
             "broker_time": dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc),
             "value": json.dumps({"timestamp": "2024-01-02 00:05:00", "data": [
                 {"place": "1", "name": "Alpha\nALP", "price": "$ 7", "volume": "$ 1 M",
                  "top_tier_volume": "$ 1 M", "market_cap": "$ 1 B",
                  "percentage_change": "0.5%"}]}).encode()}]
    pq.write_table(pa.Table.from_pylist(rows, schema=RECORD_SCHEMA), late)
    os.utime(late, (1_700_000_002, 1_700_000_002))
    out = tempfile.mkdtemp(prefix="daily-")
    query = start_daily_rollup(read_record_files(spark, folder, max_files_per_trigger=1),
                               f"{out}/daily", f"{out}/chk", trigger=UNTIL_CAUGHT_UP)
    await_queries([query])
    got = [tuple(r) for r in spark.read.parquet(f"{out}/daily").select(
        "name", "symbol", "price", F.date_format("last_tick_time", "HH:mm:ss"),
        F.date_format("timestamp", "yyyy-MM-dd HH:mm")).collect()]
    assert got == [("Alpha", "ALP", 6.0, "23:59:40", "2024-01-01 00:00")]
