"""Declared schemas of the feed's messages, tables and files."""

from pyspark.sql import types as T

#: The seven display strings of one quote, in listing order.
QUOTE_FIELDS = ["place", "name", "price", "volume", "top_tier_volume", "market_cap",
                "percentage_change"]

#: The four money columns that carry an optional K/M/B/T suffix.
AMOUNT_FIELDS = ["price", "volume", "top_tier_volume", "market_cap"]

RAW_QUOTE = T.StructType([T.StructField(f, T.StringType()) for f in QUOTE_FIELDS])

#: A snapshot message as the collector publishes it. The timestamp is read as
#: text and parsed separately so that an unreadable time can be reported.
SNAPSHOT_MESSAGE = T.StructType([
    T.StructField("timestamp", T.StringType()),
    T.StructField("data", T.ArrayType(RAW_QUOTE)),
])

#: The same with each quote as JSON text.
SNAPSHOT_ELEMENTS = T.StructType([T.StructField("data", T.ArrayType(T.StringType()))])

#: Broker records, with the column names the tables use for Kafka metadata.
MESSAGE_RECORD = T.StructType([
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("topic", T.StringType()),
    T.StructField("broker_time", T.TimestampType()),
    T.StructField("value", T.BinaryType()),
])

TICK_MEASURES = [
    T.StructField("place", T.IntegerType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
    T.StructField("top_tier_volume", T.DoubleType()),
    T.StructField("market_cap", T.DoubleType()),
    T.StructField("percentage_change", T.DoubleType()),
]

#: Stored ticks and daily rows share this layout; ``seq`` is the tie-break.
TICK = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("name", T.StringType()),
    T.StructField("symbol", T.StringType()),
    *TICK_MEASURES,
])
TICK_COLUMNS = [f.name for f in TICK.fields]

#: Ticks decoded from broker records, identified by their record and position.
MESSAGE_TICK = T.StructType([
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("name", T.StringType()),
    T.StructField("symbol", T.StringType()),
    *TICK_MEASURES,
])
MESSAGE_TICK_COLUMNS = [f.name for f in MESSAGE_TICK.fields]

CANDLE = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
])
CANDLE_COLUMNS = [f.name for f in CANDLE.fields]

#: One typed quote inside a typed snapshot.
TYPED_QUOTE = T.StructType([
    T.StructField("place", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
    T.StructField("top_tier_volume", T.DoubleType()),
    T.StructField("market_cap", T.DoubleType()),
    T.StructField("percentage_change", T.DoubleType()),
])
TYPED_SNAPSHOT = T.StructType([
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("data", T.ArrayType(TYPED_QUOTE)),
])

#: A history bar as downloaded; every field is read as text.
HISTORY_BAR_FIELDS = ["Date", "Price", "Open", "High", "Low", "Vol.", "Change %"]
HISTORY_BAR = T.StructType([T.StructField(f, T.StringType()) for f in HISTORY_BAR_FIELDS])
HISTORY_FILE_BARS = T.ArrayType(HISTORY_BAR)
HISTORY_FILE_WRAPPED = T.StructType([
    T.StructField("timestamp", T.StringType()),
    T.StructField("data", HISTORY_FILE_BARS),
])

#: Timestamp text format of snapshot payloads, microseconds optional.
PAYLOAD_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"
#: Timestamp text format written into published snapshots.
PUBLISH_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
