"""The live jobs: tick ingest, closed candles and a latest-quote table.

Every query is checkpointed under the shared folder, so a restart resumes
from the last committed micro-batch. Ticks and candles land in Parquet file
sinks, whose commit log makes them exactly-once; the latest-quote table is
rewritten per micro-batch by an idempotent merge, so a replayed batch
leaves it unchanged.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candlewick.operators.candles import ohlc
from candlewick.operators.ingest import message_rejects, message_ticks
from candlewick.operators.latest import latest_by
from candlewick.sources.tables import newest_version, remove_folder, replace_table, write_jdbc
from candlewick.streaming.sources import read_tick_files

#: Decoded ticks are ordered by payload time, then by their place in the feed.
FEED_ORDER = ("timestamp", "kafka_partition", "kafka_offset", "pos")
#: Late ticks within this delay still update an open candle.
CANDLE_LATENESS = "30 seconds"
CANDLE_WIDTH = "3 minutes"
#: Session setting that picks the state store of stateful queries.
STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
#: Spark's RocksDB-backed state store.
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _writer(df: DataFrame, checkpoint: str, trigger: dict | None, name: str):
    w = df.writeStream.option("checkpointLocation", checkpoint).queryName(name)
    return w.trigger(**trigger) if trigger else w


def append_stream(stream: DataFrame, path: str, checkpoint: str,
                  trigger: dict | None = None) -> StreamingQuery:
    """Append the rows of a stream to ``path``, each exactly once."""
    return (_writer(stream, checkpoint, trigger, f"append-{_tag(checkpoint)}")
            .format("parquet").option("path", path).outputMode("append").start())


def start_quote_ingest(records: DataFrame, tick_path: str, reject_path: str,
                       checkpoint_root: str, trigger: dict | None = None,
                       compat: bool = False, by_day: bool = False) -> list[StreamingQuery]:
    """Start the ingest: typed ticks appended to ``tick_path``, undecodable
    records and fields to ``reject_path``.

    The file sinks add files next to existing ones and never overwrite; an
    existing tick folder is simply extended. With ``by_day`` the ticks are
    laid out in ``day=`` folders by the UTC day of their time, which the
    time filters of the dashboard jobs use to read only the days they need.
    """
    ticks = message_ticks(records, compat=compat)
    rejects = message_rejects(records)
    tick_writer = _writer(ticks.withColumn("day", F.to_date("timestamp")) if by_day else ticks,
                          f"{checkpoint_root}/ticks", trigger, f"ticks-{_tag(checkpoint_root)}")
    if by_day:
        tick_writer = tick_writer.partitionBy("day")
    return [
        tick_writer.format("parquet").option("path", tick_path).outputMode("append").start(),
        _writer(rejects, f"{checkpoint_root}/rejects", trigger, f"rejects-{_tag(checkpoint_root)}")
        .format("parquet").option("path", reject_path).outputMode("append").start(),
    ]


def stream_candles(ticks: DataFrame, width: str = CANDLE_WIDTH,
                   lateness: str = CANDLE_LATENESS,
                   order: Sequence[str] = FEED_ORDER) -> DataFrame:
    """Candles of a tick stream with a watermark on the payload time.

    State holds one row per open (name, window); a window is final once the
    watermark passes its end, and later ticks for it are dropped.
    """
    return ohlc(ticks.withWatermark("timestamp", lateness), width, order=order)


@contextmanager
def _session_setting(spark: SparkSession, key: str, value: str | None):
    """Apply one session setting for the duration of a block, then restore it."""
    if value is None:
        yield
        return
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def start_candle_stream(records: DataFrame, candle_path: str, checkpoint_root: str,
                        trigger: dict | None = None,
                        state_store: str | None = ROCKSDB_STATE_STORE) -> StreamingQuery:
    """Append each candle to ``candle_path`` once its window has closed.

    Open windows are kept in the RocksDB state store by default, which
    keeps state off the JVM heap and spills to local disk, so many assets
    and long lateness allowances fit; ``state_store=None`` leaves the
    session's choice. The store and the number of state partitions (the
    session's shuffle partitions) are fixed by the first start of a
    checkpoint.
    """
    return start_tick_candles(message_ticks(records), candle_path, checkpoint_root, trigger,
                              state_store)


def start_tick_candles(ticks: DataFrame, candle_path: str, checkpoint_root: str,
                       trigger: dict | None = None,
                       state_store: str | None = ROCKSDB_STATE_STORE) -> StreamingQuery:
    """Append closed candles of a stream of decoded ticks (see ``start_candle_stream``).

    Fed from the tick folder that the ingest lands, the candle stream needs
    no second decode of the broker payloads.
    """
    candles = stream_candles(ticks)
    writer = (_writer(candles, f"{checkpoint_root}/candles", trigger,
                      f"candles-{_tag(checkpoint_root)}")
              .format("parquet").option("path", candle_path).outputMode("append"))
    with _session_setting(ticks.sparkSession, STATE_STORE_SETTING, state_store):
        return writer.start()


def start_daily_rollup(records: DataFrame, rollup_path: str, checkpoint_root: str,
                       trigger: dict | None = None, lateness: str = CANDLE_LATENESS,
                       state_store: str | None = ROCKSDB_STATE_STORE) -> StreamingQuery:
    """Append one row per asset name and closed UTC day: the day's last tick
    by (timestamp, partition, offset, position), stamped at midnight.

    The rows have the daily table's columns, so the live feed can extend it.
    A day is appended once the watermark (newest time minus ``lateness``)
    has passed its end; later ticks for it are dropped. State holds one row
    per open (name, day).
    """
    return start_tick_daily_rollup(message_ticks(records), rollup_path, checkpoint_root,
                                   trigger, lateness, state_store)


def start_tick_daily_rollup(ticks: DataFrame, rollup_path: str, checkpoint_root: str,
                            trigger: dict | None = None, lateness: str = CANDLE_LATENESS,
                            state_store: str | None = ROCKSDB_STATE_STORE) -> StreamingQuery:
    """The daily rollup of a stream of decoded ticks (see ``start_daily_rollup``)."""
    timed = ticks.withWatermark("timestamp", lateness)
    last = F.max_by(F.struct("timestamp", "symbol", "place", "price", "volume",
                             "top_tier_volume", "market_cap", "percentage_change"),
                    F.struct(*[F.col(c) for c in FEED_ORDER]))
    rollup = (timed.groupBy("name", F.window("timestamp", "1 day").alias("_day"))
                   .agg(last.alias("_last"))
                   .select(F.col("_day.start").alias("timestamp"), "name", "_last.symbol",
                           "_last.place", "_last.price", "_last.volume", "_last.top_tier_volume",
                           "_last.market_cap", "_last.percentage_change",
                           F.col("_last.timestamp").alias("last_tick_time")))
    writer = (_writer(rollup, f"{checkpoint_root}/daily", trigger,
                      f"daily-{_tag(checkpoint_root)}")
              .format("parquet").option("path", rollup_path).outputMode("append"))
    with _session_setting(ticks.sparkSession, STATE_STORE_SETTING, state_store):
        return writer.start()


def start_live_candles_console(records: DataFrame, trigger: dict | None = None) -> StreamingQuery:
    """Print in-progress candles, re-emitted whenever a micro-batch touches them."""
    candles = stream_candles(message_ticks(records))
    w = candles.writeStream.outputMode("update").format("console").option("truncate", False)
    return (w.trigger(**trigger) if trigger else w).start()


def start_console(stream: DataFrame, mode: str = "update",
                  trigger: dict | None = None) -> StreamingQuery:
    """Print each micro-batch of ``stream`` (for watching a job by eye)."""
    w = stream.writeStream.outputMode(mode).format("console").option("truncate", False)
    return (w.trigger(**trigger) if trigger else w).start()


def start_jdbc_sink(stream: DataFrame, url: str, table: str, checkpoint: str,
                    properties: dict[str, str] | None = None,
                    trigger: dict | None = None) -> StreamingQuery:
    """Append every micro-batch of an append-mode stream to a SQL table.

    The checkpoint makes a restart resume after the last committed batch;
    a batch that failed midway is written again, so rows can repeat
    (at-least-once). The file sinks above are exactly-once.
    """
    def write(batch: DataFrame, _epoch: int) -> None:
        write_jdbc(batch, url, table, properties)

    return _writer(stream, checkpoint, trigger, f"jdbc-{_tag(checkpoint)}").foreachBatch(
        write).start()


def _await_first_commit(spark: SparkSession, sink_path: str, writers: Sequence[StreamingQuery],
                        poll_seconds: float = 0.5) -> bool:
    """Wait until the file sink at ``sink_path`` has committed a batch.

    A stream over that folder then reads it through the sink's commit log,
    seeing committed files only. Returns False when the writers have all
    stopped without committing anything; a failed writer is raised.
    """
    jvm = spark.sparkContext._jvm
    log = jvm.org.apache.hadoop.fs.Path(f"{sink_path}/_spark_metadata")
    fs = log.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    while True:
        if fs.exists(log) and len(fs.listStatus(log)) > 0:
            return True
        failed = [q for q in writers if not q.isActive and q.exception() is not None]
        if failed or not any(q.isActive for q in writers):
            if failed:
                await_queries(writers)
            return fs.exists(log) and len(fs.listStatus(log)) > 0
        time.sleep(poll_seconds)


def run_pipeline(records: DataFrame, root: str, trigger: dict | None = None,
                 console: bool = False, candles_from_ticks: bool = False,
                 daily_rollup: bool = False) -> list[StreamingQuery]:
    """Start the whole live job off one record stream and wait for it.

    Ticks and rejects land under ``root/ticks`` and ``root/rejects``, closed
    candles under ``root/candles``; with ``console`` the decoded ticks and
    the in-progress candles are also printed. Each query has its own
    checkpoint below ``root/checkpoints``. If any query fails, the others
    are stopped and the failure is raised; with a trigger such as
    ``availableNow`` the call returns once every query has caught up.

    With ``candles_from_ticks`` the candle stream reads the landed tick
    files instead of the broker records, so each payload is decoded once
    for both outputs. The tick file sink's commit log keeps that
    exactly-once. The candles start once the tick sink has committed its
    first batch (under a run-to-completion trigger, once the ingest has
    caught up); if the ingest lands nothing, there are no candles to build.
    With ``daily_rollup`` the closed days also land under ``root/daily``,
    fed the same way as the candles.
    """
    checkpoints = f"{root}/checkpoints"
    queries = start_quote_ingest(records, f"{root}/ticks", f"{root}/rejects", checkpoints,
                                 trigger=trigger)
    if candles_from_ticks:
        spark = records.sparkSession
        if trigger and (trigger.get("availableNow") or trigger.get("once")):
            await_queries(queries)
        if _await_first_commit(spark, f"{root}/ticks", queries):
            ticks = read_tick_files(spark, f"{root}/ticks")
            queries.append(start_tick_candles(ticks, f"{root}/candles", checkpoints, trigger))
            if daily_rollup:
                queries.append(start_tick_daily_rollup(ticks, f"{root}/daily", checkpoints,
                                                       trigger))
    else:
        queries.append(start_candle_stream(records, f"{root}/candles", checkpoints,
                                           trigger=trigger))
        if daily_rollup:
            queries.append(start_daily_rollup(records, f"{root}/daily", checkpoints, trigger))
    if console:
        queries.append(start_console(message_ticks(records), "append", trigger))
        queries.append(start_live_candles_console(records, trigger))
    await_queries(queries)
    return queries


#: Versions of the latest-quote table a running query keeps on storage.
KEPT_VERSIONS = 2


def merge_latest(spark: SparkSession, batch: DataFrame, table: str, root: str, epoch: int,
                 order: Sequence[str] = FEED_ORDER) -> str:
    """Fold micro-batch number ``epoch`` of ticks into the latest-quote table.

    The new table is the latest row per name over the stored rows and the
    batch, so merging the same batch twice changes nothing. The table has one
    row per name, whatever the feed volume, and is swapped in atomically.
    The stored rows are those of the newest earlier batch found on storage,
    so a job restarted in a new process goes on from where it stopped.
    Returns the folder of the new version.
    """
    columns = [c for c in batch.columns if c != "name"]
    fresh = latest_by(batch, ["name"], order, columns)
    stored = newest_version(spark, table, root, epoch)
    if stored:
        fresh = fresh.unionByName(spark.read.parquet(stored))
    merged = latest_by(fresh, ["name"], order, columns)
    return replace_table(spark, merged.select("name", *columns), table, root, epoch)


def start_latest_quotes(spark: SparkSession, records: DataFrame, table: str, root: str,
                        checkpoint_root: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep ``table`` holding the newest quote per name as records stream in.

    Each micro-batch publishes a new version of the table; the query deletes
    the versions it wrote itself once ``KEPT_VERSIONS`` newer ones exist, so
    a long-running query keeps a bounded number of folders. Versions of an
    earlier process stay.
    """
    written: list[str] = []

    def merge(batch: DataFrame, epoch: int) -> None:
        written.append(merge_latest(spark, batch, table, root, epoch))
        while len(written) > KEPT_VERSIONS:
            remove_folder(spark, written.pop(0))

    ticks = message_ticks(records)
    return (_writer(ticks, f"{checkpoint_root}/latest", trigger, f"latest-{_tag(checkpoint_root)}")
            .foreachBatch(merge).start())


def rows_dropped_as_late(query: StreamingQuery) -> int:
    """Ticks a stateful query dropped for arriving after the watermark passed
    their window, summed over the progress reports the query still holds.

    Late ticks still reach the tick table; only the candles ignore them.
    """
    return sum(op.get("numRowsDroppedByWatermark", 0)
               for progress in query.recentProgress
               for op in progress.get("stateOperators", []))


def await_queries(queries: Sequence[StreamingQuery], poll_seconds: float = 0.5) -> None:
    """Wait until every query has stopped; if one fails, stop the rest and raise."""
    while True:
        failed = [q for q in queries if not q.isActive and q.exception() is not None]
        if failed:
            for q in queries:
                if q.isActive:
                    q.stop()
            raise RuntimeError(f"streaming query {failed[0].name} failed") from failed[0].exception()
        if not any(q.isActive for q in queries):
            return
        time.sleep(poll_seconds)


def _tag(path: str) -> str:
    return path.rstrip("/").rsplit("/", 1)[-1][:12]
