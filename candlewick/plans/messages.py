"""Questions over the broker's snapshot records, ``quote_messages``.

Each record carries one JSON snapshot of the listing. The batch jobs here
replay the live job over the stored records (ticks, candles, rejects) and
audit the feed itself: late deliveries, collector outages and duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlewick.operators.candles import ohlc
from candlewick.operators.feed import (
    collector_gaps as find_gaps,
    late_records,
    redelivered,
)
from candlewick.operators.ingest import message_rejects, message_ticks
from candlewick.session import prepare
from candlewick.sources.tables import QUOTE_MESSAGES, read_table

#: Order that makes open and close deterministic for decoded ticks.
MESSAGE_TICK_ORDER = ("timestamp", "kafka_partition", "kafka_offset", "pos")
#: The candle stream's lateness allowance.
LATENESS_SECONDS = 30
#: The collector polls every 30 s; a longer silence than this is an outage.
DEFAULT_MAX_GAP_SECONDS = 60


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, data_dir, QUOTE_MESSAGES)


def decoded_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every quote of every usable snapshot record as a typed tick."""
    return message_ticks(records(spark, data_dir))


def message_candles(spark: SparkSession, data_dir: str, duration: str = "3 minutes") -> DataFrame:
    """Batch replay of the live job: records to ticks to 3-minute candles.

    Open and close follow (timestamp, partition, offset, position), so a
    redelivered copy, which repeats its original's prices at a later offset,
    never changes a candle.
    """
    return ohlc(decoded_ticks(spark, data_dir), duration, order=MESSAGE_TICK_ORDER)


def quote_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and quote fields the ingest could not use, with the reason."""
    return message_rejects(records(spark, data_dir))


def clean_quotes_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticks cleaned with the legacy rules, to reproduce values stored under them."""
    return message_ticks(records(spark, data_dir), compat=True)


def late_message_report(spark: SparkSession, data_dir: str,
                        allowance_seconds: int = LATENESS_SECONDS) -> DataFrame:
    """Records whose payload time trails an earlier record's by more than the allowance."""
    return late_records(records(spark, data_dir), allowance_seconds)


def collector_gaps(spark: SparkSession, data_dir: str,
                   max_gap_seconds: float = DEFAULT_MAX_GAP_SECONDS) -> DataFrame:
    """Silences of the snapshot collector longer than ``max_gap_seconds``."""
    return find_gaps(records(spark, data_dir), max_gap_seconds)


def redelivered_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that repeat an earlier record's exact payload bytes."""
    return redelivered(records(spark, data_dir))


# --- the same questions in SQL ------------------------------------------------

_NUMBER = r"[+-]?(?:\d+\.?\d*|\.\d+)(?:E[+-]?\d+)?"


def _sql_amount(x: str) -> str:
    t = f"upper(regexp_replace({x}, '[\\s$,%]', '', 'g'))"
    pattern = f"^({_NUMBER})([KMBT]?)$"
    return (f"CASE WHEN regexp_matches({t}, '{pattern}') THEN "
            f"CAST(regexp_extract({t}, '{pattern}', 1) AS DOUBLE) * "
            f"CASE regexp_extract({t}, '{pattern}', 2) WHEN 'K' THEN 1e3 WHEN 'M' THEN 1e6 "
            f"WHEN 'B' THEN 1e9 WHEN 'T' THEN 1e12 ELSE 1.0 END END")


def _sql_percent(x: str) -> str:
    t = f"upper(regexp_replace({x}, '[\\s$,%]', '', 'g'))"
    return f"CASE WHEN regexp_matches({t}, '^{_NUMBER}$') THEN CAST({t} AS DOUBLE) END"


def _sql_plain(t: str) -> str:
    return f"CASE WHEN regexp_matches({t}, '^(?:\\d+\\.?\\d*|\\.\\d+)$') THEN CAST({t} AS DOUBLE) END"


def _sql_compat_amount(x: str) -> str:
    t = f"regexp_replace({x}, '[^\\d.MB]', '', 'g')"
    no_b = f"replace({t}, 'B', '')"
    no_m = f"replace({t}, 'M', '')"
    return (f"CASE WHEN ends_with({t}, 'B') THEN {_sql_plain(no_b)} * 1e9 "
            f"WHEN ends_with({t}, 'M') THEN {_sql_plain(no_m)} * 1e6 "
            f"ELSE {_sql_plain(t)} END")


def _sql_compat_percent(x: str) -> str:
    return _sql_plain(f"regexp_replace({x}, '[^\\d.MB]', '', 'g')")


def _sql_place(x: str) -> str:
    return f"CASE WHEN regexp_matches(trim({x}), '^[+-]?[0-9]+$') THEN TRY_CAST(trim({x}) AS INTEGER) END"


#: Records decoded: ``m`` is the snapshot when the payload is an object with an
#: array ``data``; ``ts`` its time when readable.
DECODED_RECORDS_SQL = """
SELECT kafka_partition, kafka_offset, broker_time, v, m,
       timezone('UTC', try_strptime(m.timestamp, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S'])) AS ts
FROM (SELECT kafka_partition, kafka_offset, broker_time, v,
             CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT'
                       AND json_type(v, '$.data') = 'ARRAY'
                  THEN json_transform(v, '{"timestamp": "VARCHAR", "data": [{"place": "VARCHAR",
                       "name": "VARCHAR", "price": "VARCHAR", "volume": "VARCHAR",
                       "top_tier_volume": "VARCHAR", "market_cap": "VARCHAR",
                       "percentage_change": "VARCHAR"}]}') END AS m
      FROM (SELECT kafka_partition, kafka_offset, broker_time, decode(value) AS v
            FROM quote_messages) r) d
"""

#: One row per quote of a decodable record, fields still text.
RAW_QUOTES_SQL = f"""
SELECT kafka_partition, kafka_offset, CAST(i - 1 AS INTEGER) AS pos, ts AS timestamp,
       q.place AS place, q.name AS raw_name, q.price AS price, q.volume AS volume,
       q.top_tier_volume AS top_tier_volume, q.market_cap AS market_cap,
       q.percentage_change AS percentage_change
FROM (SELECT kafka_partition, kafka_offset, ts, unnest(m.data) AS q,
             generate_subscripts(m.data, 1) AS i
      FROM ({DECODED_RECORDS_SQL}) d
      WHERE m IS NOT NULL AND ts IS NOT NULL) x
"""


def _ticks_sql(amount, percent) -> str:
    return f"""
SELECT kafka_partition, kafka_offset, pos, timestamp,
       CASE WHEN strpos(raw_name, chr(10)) > 0 THEN substr(raw_name, 1, strpos(raw_name, chr(10)) - 1)
            ELSE raw_name END AS name,
       CASE WHEN strpos(raw_name, chr(10)) > 0 THEN substr(raw_name, strpos(raw_name, chr(10)) + 1) END
           AS symbol,
       {_sql_place('place')} AS place,
       {amount('price')} AS price,
       {amount('volume')} AS volume,
       {amount('top_tier_volume')} AS top_tier_volume,
       {amount('market_cap')} AS market_cap,
       {percent('percentage_change')} AS percentage_change
FROM ({RAW_QUOTES_SQL}) q
"""


#: Typed ticks of every decodable record (the live ingest's rows).
MESSAGE_TICKS_SQL = _ticks_sql(_sql_amount, _sql_percent)

#: Ticks under the legacy cleaning rules.
CLEAN_QUOTES_COMPAT_SQL = _ticks_sql(_sql_compat_amount, _sql_compat_percent)

#: 3-minute candles of the decoded ticks.
MESSAGE_CANDLES_SQL = f"""
SELECT name, window_start, window_start + INTERVAL 3 MINUTE AS window_end,
       arg_min(price, (timestamp, kafka_partition, kafka_offset, pos))
           FILTER (WHERE price IS NOT NULL) AS open,
       max(price) AS high, min(price) AS low,
       arg_max(price, (timestamp, kafka_partition, kafka_offset, pos))
           FILTER (WHERE price IS NOT NULL) AS close
FROM (SELECT *, to_timestamp((epoch_us(timestamp) // 180000000) * 180) AS window_start
      FROM ({MESSAGE_TICKS_SQL}) t) w
GROUP BY name, window_start
"""

#: Record- and field-level rejects of the ingest.
QUOTE_REJECTS_SQL = f"""
SELECT kafka_partition, kafka_offset, CAST(NULL AS INTEGER) AS pos, CAST(NULL AS VARCHAR) AS field,
       CASE WHEN m IS NULL THEN 'bad_message' ELSE 'no_timestamp' END AS reason, v AS raw
FROM ({DECODED_RECORDS_SQL}) d
WHERE m IS NULL OR ts IS NULL
UNION ALL
SELECT kafka_partition, kafka_offset, pos, field, 'bad_field' AS reason, raw
FROM (SELECT q.kafka_partition, q.kafka_offset, q.pos, f.field, f.raw, f.parsed_null
      FROM ({RAW_QUOTES_SQL}) q,
      LATERAL (VALUES
        ('place', q.place, {_sql_place('q.place')} IS NULL),
        ('price', q.price, {_sql_amount('q.price')} IS NULL),
        ('volume', q.volume, {_sql_amount('q.volume')} IS NULL),
        ('top_tier_volume', q.top_tier_volume, {_sql_amount('q.top_tier_volume')} IS NULL),
        ('market_cap', q.market_cap, {_sql_amount('q.market_cap')} IS NULL),
        ('percentage_change', q.percentage_change, {_sql_percent('q.percentage_change')} IS NULL)
      ) AS f(field, raw, parsed_null)) x
WHERE raw IS NOT NULL AND parsed_null
"""

#: Records more than 30 s behind the newest earlier payload time of their partition.
LATE_MESSAGE_REPORT_SQL = f"""
SELECT kafka_partition, kafka_offset, payload_time, broker_time, max_earlier_time,
       (epoch_us(max_earlier_time) - epoch_us(payload_time)) / 1e6 AS lag_seconds,
       (epoch_us(broker_time) - epoch_us(payload_time)) / 1e6 AS delivery_seconds
FROM (SELECT kafka_partition, kafka_offset, ts AS payload_time, broker_time,
             max(ts) OVER (PARTITION BY kafka_partition ORDER BY kafka_offset
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_earlier_time
      FROM ({DECODED_RECORDS_SQL}) d
      WHERE m IS NOT NULL AND ts IS NOT NULL) w
WHERE epoch_us(max_earlier_time) - epoch_us(payload_time) > 30000000
"""

#: Gaps of more than 60 s between consecutive distinct payload times.
COLLECTOR_GAPS_SQL = f"""
SELECT kafka_partition, gap_start, gap_end,
       (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
FROM (SELECT kafka_partition, lag(ts) OVER (PARTITION BY kafka_partition ORDER BY ts) AS gap_start,
             ts AS gap_end
      FROM (SELECT DISTINCT kafka_partition, ts FROM ({DECODED_RECORDS_SQL}) d
            WHERE m IS NOT NULL AND ts IS NOT NULL) s) g
WHERE gap_start IS NOT NULL AND epoch_us(gap_end) - epoch_us(gap_start) > 60000000
"""

#: Records that repeat an earlier payload of their partition.
REDELIVERED_MESSAGES_SQL = """
SELECT kafka_partition, kafka_offset, first_offset, copies
FROM (SELECT kafka_partition, kafka_offset,
             min(kafka_offset) OVER (PARTITION BY kafka_partition, value) AS first_offset,
             count(*) OVER (PARTITION BY kafka_partition, value) AS copies
      FROM quote_messages WHERE value IS NOT NULL) r
WHERE kafka_offset <> first_offset
"""

#: Newest decoded tick per name.
LIVE_LATEST_QUOTES_SQL = f"""
SELECT name, kafka_partition, kafka_offset, pos, timestamp, symbol, place, price, volume,
       top_tier_volume, market_cap, percentage_change
FROM (SELECT *, row_number() OVER (PARTITION BY name
                                   ORDER BY timestamp DESC, kafka_partition DESC,
                                            kafka_offset DESC, pos DESC) AS rn
      FROM ({MESSAGE_TICKS_SQL}) t) r
WHERE rn = 1
"""
