"""The live jobs over a data folder's broker records, run until they have caught up.

Each job streams the stored records with an ``availableNow`` trigger, so it
processes everything present and stops; pointed at a Kafka topic instead
(``candlewick.streaming.sources.read_kafka_records``) the same queries run
continuously.

Every job takes ``root``, the folder of its tables and checkpoints. A job that is
started again with the same one goes on where it stopped; without one it starts
anew in a folder of its own. ``files_per_batch`` bounds a micro-batch where the
records lie in many files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators.ingest import (
    RECORD_KEYS,
    clean_quotes,
    decode_messages,
    explode_quotes,
    message_ticks,
)
from candlewick.operators.repair import corrected_candles, flag_late
from candlewick.operators.rollup import (
    FEED_ORDER,
    QUOTED,
    day_quotes,
    last_quotes,
    merged_candles,
    partial_candles,
)
from candlewick.plans.messages import MESSAGE_CANDLES_SQL, MESSAGE_TICKS_SQL, decoded_ticks
from candlewick.schemas import MESSAGE_TICK
from candlewick.session import materialize, prepare, run_dir
from candlewick.sources.tables import QUOTE_MESSAGES, RETAINED_MESSAGES, is_folder, table_path
from candlewick.streaming.episodes import episodes, strong_snapshots, update_episodes
from candlewick.streaming.jobs import (
    append_stream,
    await_queries,
    start_candle_stream,
    start_latest_quotes,
    start_quote_ingest,
)
from candlewick.streaming.keyed import (
    merge_days,
    read_days,
    start_appending_new,
    start_merging,
)
from candlewick.streaming.sources import read_record_files, read_tick_files

UNTIL_CAUGHT_UP = {"availableNow": True}
#: How far the broker times of one topic's records may be out of order when topics are compared.
TOPIC_DISORDER = "1 hour"


def _records(spark: SparkSession, data_dir: str, files_per_batch: int | None = None,
             table: str = QUOTE_MESSAGES) -> DataFrame:
    """A table of broker records as a stream, whether it is one file or a folder of them."""
    path = table_path(data_dir, table)
    if is_folder(spark, path):
        return read_record_files(spark, path, max_files_per_trigger=files_per_batch)
    # A stream reads folders only; the pattern keeps to the one file.
    return read_record_files(spark, data_dir, f"{table}.parquet", files_per_batch)


def live_quote_ingest(spark: SparkSession, data_dir: str, root: str | None = None,
                      files_per_batch: int | None = None) -> DataFrame:
    """Stream broker records into the tick table (and rejects), exactly once.

    Returns the tick table as committed by the file sink.
    """
    prepare(spark)
    root = root or run_dir(spark, "live_quote_ingest")
    queries = start_quote_ingest(_records(spark, data_dir, files_per_batch), f"{root}/ticks", f"{root}/rejects",
                                 f"{root}/checkpoints", trigger=UNTIL_CAUGHT_UP)
    await_queries(queries)
    return spark.read.parquet(f"{root}/ticks")


def live_candle_stream(spark: SparkSession, data_dir: str, root: str | None = None,
                       files_per_batch: int | None = None) -> DataFrame:
    """Stream records into 3-minute candles with a 30-second watermark.

    Only closed candles are appended, so windows ending within the lateness
    of the newest tick are still open when the stream catches up.
    """
    prepare(spark)
    root = root or run_dir(spark, "live_candle_stream")
    query = start_candle_stream(_records(spark, data_dir, files_per_batch), f"{root}/candles",
                                f"{root}/checkpoints", trigger=UNTIL_CAUGHT_UP)
    await_queries([query])
    return spark.read.parquet(f"{root}/candles")


def live_latest_quotes(spark: SparkSession, data_dir: str, root: str | None = None,
                       files_per_batch: int | None = None) -> DataFrame:
    """Stream records into a table of the newest quote per name."""
    prepare(spark)
    root = root or run_dir(spark, "live_latest_quotes")
    table = f"latest_quotes_{root.rsplit('/', 1)[-1][:12]}"
    query = start_latest_quotes(spark, _records(spark, data_dir, files_per_batch), table, f"{root}/tables",
                                f"{root}/checkpoints", trigger=UNTIL_CAUGHT_UP)
    await_queries([query])
    return spark.table(table)


def live_daily_rollup(spark: SparkSession, data_dir: str, root: str | None = None,
                      files_per_batch: int | None = None) -> DataFrame:
    """Stream the slower collector's records into one row per name and UTC day.

    A row is the day's last tick, stamped at midnight like the rows of the
    daily table. A tick that arrives after its day is over, even days later,
    still corrects it; only the days that a micro-batch touches are rewritten.
    """
    prepare(spark)
    root = root or run_dir(spark, "live_daily_rollup")
    records = _records(spark, data_dir, files_per_batch, RETAINED_MESSAGES)
    await_queries([start_merging(message_ticks(records), f"{root}/daily", f"{root}/checkpoints/daily",
                                 day_quotes, last_quotes, UNTIL_CAUGHT_UP)])
    stored = read_days(spark, f"{root}/daily", day_quotes(spark.createDataFrame([], MESSAGE_TICK)).schema)
    return stored.select(F.col("day").cast("timestamp").alias("timestamp"), "name", *QUOTED)


def late_candle_repair(spark: SparkSession, data_dir: str, candles: str | None = None) -> DataFrame:
    """Correct the stored candles that were closed before late ticks arrived.

    The watermark of the candle stream is replayed over the records to find the
    ticks it dropped. Candles with such ticks are replaced in the table at
    ``candles`` and all others left alone, so a second run changes nothing.
    Without a table, one is stored first as the stream would have left it. The
    result lists each corrected candle before and after.
    """
    flagged = materialize(flag_late(materialize(decoded_ticks(spark, data_dir))))
    if candles is None:
        candles = f"{run_dir(spark, 'late_candle_repair')}/candles"
        merge_days(partial_candles(flagged.where("NOT late")), candles, merged_candles)
    repairs = materialize(corrected_candles(flagged))
    touched = flagged.alias("f").join(repairs.alias("r"), F.expr(
        "f.name <=> r.name AND f.window.start = r.window_start"), "left_semi")
    merge_days(partial_candles(touched), candles, merged_candles)
    return repairs


def live_comparison_dashboard(spark: SparkSession, data_dir: str, names: Sequence[str] | None = None,
                              root: str | None = None,
                              files_per_batch: int | None = None) -> DataFrame:
    """Run the live job, then answer the comparison dashboard from the tables it keeps.

    One row per candle of the selected ``names`` (all by default), with the
    24-hour change of the name's latest tick in that window and of its latest
    tick of all. Open windows are shown as they stand, and late ticks correct
    closed ones. The candles are built from the stored ticks, so each payload is
    decoded once.
    """
    prepare(spark)
    root = root or run_dir(spark, "live_comparison_dashboard")
    records = _records(spark, data_dir, files_per_batch)
    await_queries(start_quote_ingest(records, f"{root}/ticks", f"{root}/rejects",
                                     f"{root}/checkpoints", trigger=UNTIL_CAUGHT_UP))
    await_queries([start_merging(read_tick_files(spark, f"{root}/ticks", files_per_batch),
                                 f"{root}/candles", f"{root}/checkpoints/candles", partial_candles,
                                 merged_candles, UNTIL_CAUGHT_UP)])
    return comparison(spark, root, names)


def comparison(spark: SparkSession, root: str, names: Sequence[str] | None = None) -> DataFrame:
    """The comparison dashboard over the tick and candle tables stored below ``root``."""
    ticks = spark.read.parquet(f"{root}/ticks")
    candles = read_days(spark, f"{root}/candles", partial_candles(ticks).schema)
    if names is not None:
        ticks, candles = (df.where(F.col("name").isin(*names)) for df in (ticks, candles))
    newest = F.max_by(F.struct("percentage_change"), F.struct(*FEED_ORDER))
    rates = (ticks.groupBy("name", F.window("timestamp", "3 minutes")["start"].alias("time"))
                  .agg(newest.alias("_in"), F.max(F.struct(*FEED_ORDER)).alias("_at")))
    last = rates.groupBy("name").agg(F.max_by("_in", "_at").alias("_last"))
    shown = candles.select("name", F.col("window_start").alias("time"), "open", "high", "low", "close")
    rates, last = rates.alias("r"), last.alias("l")
    return (shown.alias("c")
            .join(rates, F.expr("c.name <=> r.name AND c.time = r.time"))
            .join(last, F.expr("c.name <=> l.name"))
            .select("c.*", F.col("r._in.percentage_change").alias("change_rate"),
                    F.col("l._last.percentage_change").alias("latest_percentage_change")))


def live_merged_ticks(spark: SparkSession, data_dir: str, root: str | None = None,
                      files_per_batch: int | None = None) -> DataFrame:
    """Merge both collectors' records into one tick table that holds each snapshot once.

    Records with the same payload are copies, in either topic and however far
    apart. Copies share the payload's time, so a batch is compared with the
    snapshots stored for its days only, and no copy is forgotten with age.
    """
    prepare(spark)
    root = root or run_dir(spark, "live_merged_ticks")
    records = [_records(spark, data_dir, files_per_batch, t) for t in (QUOTE_MESSAGES, RETAINED_MESSAGES)]
    decoded = decode_messages(records[0].unionByName(records[1]))
    snapshots = decoded.select(F.sha2("value", 256).alias("snapshot"), "message", "payload_time", F.when(
        F.size("message.data") > 0, F.to_date("payload_time")).alias("day"))

    def ticks(fresh: DataFrame) -> DataFrame:
        return clean_quotes(explode_quotes(fresh, ["snapshot"])).select(
            "snapshot", "pos", "timestamp", "name", *QUOTED, F.to_date("timestamp").alias("day"))

    await_queries([start_appending_new(snapshots, f"{root}/ticks", f"{root}/checkpoints/ticks", "snapshot",
                                       ticks, UNTIL_CAUGHT_UP)])
    return spark.read.parquet(f"{root}/ticks").drop("day", "batch")


def live_collector_comparison(spark: SparkSession, data_dir: str, max_apart: int = 15,
                              root: str | None = None,
                              files_per_batch: int | None = None) -> DataFrame:
    """Pair what both collectors deliver for an asset within ``max_apart`` seconds.

    Both topics are buffered by broker time until neither can bring a partner
    any more, so it does not matter which is ahead. Within a topic, records may
    be out of order by up to ``TOPIC_DISORDER``. ``price_gap`` is how far the
    second collector's price lies above the first one's in percent, ``age_gap``
    by how many seconds its quote is older.
    """
    prepare(spark)
    root = root or run_dir(spark, "live_collector_comparison")
    keys = [*RECORD_KEYS, "broker_time"]
    # Ticks meet by name and stretch of time, so that none is compared with all others of its name.
    apart = 1_000_000 * int(max_apart)
    stretch, at = 2 * max(apart, 1_000_000), F.unix_micros("broker_time")
    own = F.floor(at / stretch)
    touched = F.explode(F.sequence(F.floor((at - apart) / stretch), F.floor((at + apart) / stretch)))
    one, other = (clean_quotes(explode_quotes(decode_messages(
        _records(spark, data_dir, files_per_batch, table)), keys)).where("name IS NOT NULL")
        .select(*keys, "pos", "timestamp", "name", "price").withWatermark("broker_time", TOPIC_DISORDER)
        .withColumn("stretch", stretches)
        for table, stretches in ((QUOTE_MESSAGES, own), (RETAINED_MESSAGES, touched)))
    near = F.expr(f"""a.name = b.name AND a.stretch = b.stretch
        AND b.broker_time >= a.broker_time - INTERVAL {int(max_apart)} SECONDS
        AND b.broker_time <= a.broker_time + INTERVAL {int(max_apart)} SECONDS""")
    ratio = F.try_divide(F.col("b.price"), F.col("a.price"))
    pairs = one.alias("a").join(other.alias("b"), near).select(
        "a.kafka_partition", "a.kafka_offset", "a.pos",
        F.col("b.kafka_partition").alias("retained_partition"),
        F.col("b.kafka_offset").alias("retained_offset"), F.col("b.pos").alias("retained_pos"),
        "a.name", "a.timestamp", F.col("b.timestamp").alias("retained_timestamp"), "a.price",
        F.col("b.price").alias("retained_price"), (100 * (ratio - 1)).alias("price_gap"),
        ((F.unix_micros("a.timestamp") - F.unix_micros("b.timestamp")) / 1e6).alias("age_gap"))
    await_queries([append_stream(pairs, f"{root}/pairs", f"{root}/checkpoints/pairs", UNTIL_CAUGHT_UP)])
    return spark.read.parquet(f"{root}/pairs")


def surge_episodes(spark: SparkSession, data_dir: str, min_change: float = 5.0, max_pause: int = 300,
                   root: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Keep a list of the episodes in which an asset surges or slumps.

    An episode is a run of snapshots with a 24-hour change of ``min_change``
    percent or more in one direction, at most ``max_pause`` seconds apart.
    """
    prepare(spark)
    root = root or run_dir(spark, "surge_episodes")
    ticks = message_ticks(_records(spark, data_dir, files_per_batch))
    query = (ticks.writeStream.option("checkpointLocation", f"{root}/checkpoints/episodes")
                  .foreachBatch(lambda batch, _: update_episodes(batch, root, min_change, max_pause))
                  .trigger(**UNTIL_CAUGHT_UP).start())
    await_queries([query])
    none = episodes(strong_snapshots(spark.createDataFrame([], MESSAGE_TICK), min_change), max_pause)
    return read_days(spark, f"{root}/episodes", none.schema).where("name IS NOT NULL").drop("day")


# --- the same questions in SQL ------------------------------------------------

_RETAINED_TICKS_SQL = MESSAGE_TICKS_SQL.replace("quote_messages", "retained_messages")

#: Last tick per name and UTC day of the slower collector.
LIVE_DAILY_ROLLUP_SQL = f"""
SELECT timezone('UTC', day) AS timestamp, name, symbol, place, price, volume, top_tier_volume,
       market_cap, percentage_change
FROM (SELECT *, row_number() OVER (PARTITION BY name, day
                                   ORDER BY timestamp DESC, kafka_partition DESC,
                                            kafka_offset DESC, pos DESC) AS rn
      FROM (SELECT *, date_trunc('day', timezone('UTC', timestamp)) AS day
            FROM ({_RETAINED_TICKS_SQL}) t) d) r
WHERE rn = 1
"""

#: Candles with late ticks, before and after.
LATE_CANDLE_REPAIR_SQL = f"""
WITH ticks AS (SELECT *, to_timestamp((epoch_us(timestamp) // 180000000) * 180) AS window_start
               FROM ({MESSAGE_TICKS_SQL}) t),
seen AS (SELECT kafka_partition, kafka_offset,
                max(timestamp) OVER (PARTITION BY kafka_partition ORDER BY kafka_offset
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
         FROM (SELECT DISTINCT kafka_partition, kafka_offset, timestamp FROM ticks) r),
judged AS (SELECT t.*, coalesce(newest >= window_start + INTERVAL 210 SECOND, false) AS late,
                  (timestamp, t.kafka_partition, t.kafka_offset, pos) AS place_in_feed
           FROM ticks t JOIN seen USING (kafka_partition, kafka_offset))
SELECT name, window_start, window_start + INTERVAL 3 MINUTE AS window_end,
       count(*) FILTER (WHERE late) AS late_ticks,
       arg_min(price, place_in_feed) FILTER (WHERE NOT late AND price IS NOT NULL) AS stored_open,
       max(price) FILTER (WHERE NOT late) AS stored_high,
       min(price) FILTER (WHERE NOT late) AS stored_low,
       arg_max(price, place_in_feed) FILTER (WHERE NOT late AND price IS NOT NULL) AS stored_close,
       arg_min(price, place_in_feed) FILTER (WHERE price IS NOT NULL) AS open, max(price) AS high,
       min(price) AS low, arg_max(price, place_in_feed) FILTER (WHERE price IS NOT NULL) AS close
FROM judged GROUP BY name, window_start HAVING count(*) FILTER (WHERE late) > 0
"""

#: Candles with the newest change in their window and of all.
LIVE_COMPARISON_DASHBOARD_SQL = f"""
WITH ranked AS (
  SELECT name, to_timestamp((epoch_us(timestamp) // 180000000) * 180) AS time, percentage_change,
         row_number() OVER (PARTITION BY name, epoch_us(timestamp) // 180000000
                            ORDER BY timestamp DESC, kafka_partition DESC, kafka_offset DESC,
                                     pos DESC) AS in_window,
         row_number() OVER (PARTITION BY name ORDER BY timestamp DESC, kafka_partition DESC,
                                                       kafka_offset DESC, pos DESC) AS in_all
  FROM ({MESSAGE_TICKS_SQL}) t)
SELECT c.name, c.window_start AS time, open, high, low, close, r.percentage_change AS change_rate,
       l.percentage_change AS latest_percentage_change
FROM ({MESSAGE_CANDLES_SQL}) c
JOIN ranked r ON r.name IS NOT DISTINCT FROM c.name AND r.time = c.window_start AND r.in_window = 1
JOIN ranked l ON l.name IS NOT DISTINCT FROM c.name AND l.in_all = 1
"""

#: The quotes of every distinct payload of both topics.
LIVE_MERGED_TICKS_SQL = f"""
WITH sources AS (SELECT kafka_partition, kafka_offset, sha256(value) AS snapshot, 0 AS topic
                 FROM quote_messages
                 UNION ALL SELECT kafka_partition, kafka_offset, sha256(value), 1 FROM retained_messages),
ticks AS (SELECT *, 0 AS topic FROM ({MESSAGE_TICKS_SQL}) a
          UNION ALL SELECT *, 1 FROM ({_RETAINED_TICKS_SQL}) b)
SELECT DISTINCT snapshot, pos, timestamp, name, symbol, place, price, volume, top_tier_volume,
       market_cap, percentage_change
FROM ticks JOIN sources USING (topic, kafka_partition, kafka_offset)
"""

#: Ticks of both topics whose records came within 15 seconds of each other.
LIVE_COLLECTOR_COMPARISON_SQL = f"""
WITH a AS (SELECT t.*, broker_time FROM ({MESSAGE_TICKS_SQL}) t
           JOIN quote_messages USING (kafka_partition, kafka_offset)),
b AS (SELECT t.*, broker_time FROM ({_RETAINED_TICKS_SQL}) t
      JOIN retained_messages USING (kafka_partition, kafka_offset))
SELECT a.kafka_partition, a.kafka_offset, a.pos, b.kafka_partition AS retained_partition,
       b.kafka_offset AS retained_offset, b.pos AS retained_pos, a.name, a.timestamp,
       b.timestamp AS retained_timestamp, a.price, b.price AS retained_price,
       CASE WHEN a.price <> 0 THEN 100 * (b.price / a.price - 1) END AS price_gap,
       (epoch_us(a.timestamp) - epoch_us(b.timestamp)) / 1e6 AS age_gap
FROM a JOIN b ON a.name = b.name AND b.broker_time BETWEEN a.broker_time - INTERVAL 15 SECOND
                                                       AND a.broker_time + INTERVAL 15 SECOND
"""

#: Runs of changes of 5 percent or more, at most 5 minutes apart.
SURGE_EPISODES_SQL = f"""
WITH strong AS (
  SELECT name, CASE WHEN percentage_change > 0 THEN 'up' ELSE 'down' END AS direction, timestamp,
         arg_max(percentage_change, abs(percentage_change)) AS change
  FROM ({MESSAGE_TICKS_SQL}) t WHERE name IS NOT NULL AND abs(percentage_change) >= 5 GROUP BY ALL),
parts AS (
  SELECT *, sum(CASE WHEN timestamp - before <= INTERVAL 5 MINUTE THEN 0 ELSE 1 END)
                OVER (PARTITION BY name, direction ORDER BY timestamp) AS part
  FROM (SELECT *, lag(timestamp) OVER (PARTITION BY name, direction ORDER BY timestamp) AS before
        FROM strong) b)
SELECT name, direction, min(timestamp) AS episode_start, max(timestamp) AS episode_end,
       count(*) AS snapshots, arg_max(change, abs(change)) AS peak_change
FROM parts GROUP BY name, direction, part
"""
