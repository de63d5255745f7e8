"""From broker records to typed ticks, and from ticks back to snapshots.

The live job receives one JSON snapshot per record:
``{"timestamp": ..., "data": [quote, ...]}`` where every quote field is a
display string. ``message_ticks`` decodes, unnests and cleans them in one
narrow plan (no shuffle), and ``message_rejects`` reports what it could not
use, so that bad input is quarantined instead of failing the stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.functions.parsing import (
    compat_amount,
    compat_percent,
    json_values,
    only_value,
    parse_amount,
    parse_percent,
    parse_json,
    parse_place,
    split_name,
)
from candlewick.schemas import (
    AMOUNT_FIELDS,
    PAYLOAD_TIME_FORMAT,
    RAW_QUOTE,
    SNAPSHOT_ELEMENTS,
    SNAPSHOT_MESSAGE,
)

#: Record identity carried from the broker onto every tick.
RECORD_KEYS = ["kafka_partition", "kafka_offset"]

#: Quote fields checked for unreadable text, in report order.
CHECKED_FIELDS = ["place", "price", "volume", "top_tier_volume", "market_cap",
                  "percentage_change"]
#: The parser that types each checked field.
FIELD_PARSERS = {"place": parse_place, "price": parse_amount, "volume": parse_amount,
                 "top_tier_volume": parse_amount, "market_cap": parse_amount,
                 "percentage_change": parse_percent}


def decode_messages(records: DataFrame, value: str = "value") -> DataFrame:
    """Parse each record's payload into ``message`` and ``payload_time``.

    ``message`` is null-free only for JSON objects; its ``data`` is null for
    anything that is not an object with an array ``data`` (truncated JSON,
    bare strings, arrays, an object followed by other text). An element of
    ``data`` that is no object keeps its place, with null fields, and leaves the
    others as they are. ``payload_time`` is the parsed snapshot time.
    """
    text = F.col(value).cast("string")
    # One odd element spoils the array for the quick parser, so such payloads, and the
    # unreadable ones, are read again element by element.
    elements = parse_json(text, SNAPSHOT_ELEMENTS)["data"]
    quotes = F.transform(elements, lambda e: F.when(e.startswith("{"), F.from_json(e, RAW_QUOTE)))
    one_by_one = F.struct(F.col("message.timestamp").alias("timestamp"), quotes.alias("data"))
    return (records
            # In two steps, since one expression would read each payload twice.
            .withColumn("message", json_values(text, SNAPSHOT_MESSAGE))
            .withColumn("message", only_value("message"))
            .withColumn("message", F.when(F.col("message.data").isNotNull(), F.col("message"))
                                    .otherwise(one_by_one))
            .withColumn("payload_time",
                        F.try_to_timestamp(F.col("message.timestamp"), F.lit(PAYLOAD_TIME_FORMAT))))


def explode_quotes(decoded: DataFrame, keys: list[str] = RECORD_KEYS) -> DataFrame:
    """One row per quote of every usable snapshot, with its array position.

    A snapshot is usable when it has an array ``data`` and a readable time;
    an empty array gives no rows. The time travels inside the generated
    rows and unusable records are dropped after the generator, so no
    filter is pushed below the JSON parse and each payload is parsed once.
    """
    t = F.col("payload_time")
    items = F.when(t.isNotNull(), F.transform(
        "message.data", lambda q: F.struct(t.alias("timestamp"), q.alias("quote"))))
    return (decoded.select(*keys, F.posexplode_outer(items).alias("pos", "item"))
                   .where(F.col("pos").isNotNull())
                   .select(*keys, "pos", "item.timestamp", "item.quote.*"))


def clean_quotes(raw: DataFrame, compat: bool = False) -> DataFrame:
    """Type the seven display strings of each quote.

    With ``compat=False`` amounts keep their sign, exponent and any K, M, B or
    T suffix. ``compat=True`` applies the legacy rules of older tick tables: only
    digits, dots, M and B survive, so signs and other suffixes are lost.
    Unreadable text is null in both modes. Other columns pass through.
    """
    amount = compat_amount if compat else parse_amount
    percent = compat_percent if compat else parse_percent
    name, symbol = split_name("name")
    cleaned: dict[str, Column] = {f: amount(f) for f in AMOUNT_FIELDS}
    cleaned["percentage_change"] = percent("percentage_change")
    cleaned["place"] = parse_place("place")
    cleaned["symbol"] = symbol
    cleaned["name"] = name
    return raw.withColumns(cleaned)


def message_ticks(records: DataFrame, compat: bool = False) -> DataFrame:
    """Broker records to typed ticks keyed by (partition, offset, position)."""
    ticks = clean_quotes(explode_quotes(decode_messages(records)), compat=compat)
    return ticks.select(
        "kafka_partition", "kafka_offset", "pos", "timestamp", "name", "symbol", "place",
        "price", "volume", "top_tier_volume", "market_cap", "percentage_change")


def _bad_fields(quote: Column, pos: Column) -> Column:
    """The fields of one quote whose non-null text parses to null."""
    checks = F.array(*[
        F.struct(pos.cast("int").alias("pos"), F.lit(f).alias("field"),
                 F.lit("bad_field").alias("reason"), quote[f].alias("raw"),
                 (quote[f].isNotNull() & FIELD_PARSERS[f](quote[f]).isNull()).alias("bad"))
        for f in CHECKED_FIELDS])
    return F.filter(checks, lambda c: c["bad"])


def message_rejects(records: DataFrame) -> DataFrame:
    """Records and quote fields the ingest cannot use.

    * ``bad_message``: the payload is not a JSON object with an array ``data``
    * ``no_timestamp``: such an object without a readable time
    * ``bad_field``: a non-null quote field whose text parses to null

    ``raw`` is the whole payload for record-level reasons, else the field text.
    Both kinds come out of one generator over the parsed payload, so each
    record is read and parsed once.
    """
    decoded = decode_messages(records)
    data = F.col("message.data")
    reason = (F.when(data.isNull(), F.lit("bad_message"))
               .when(F.col("payload_time").isNull(), F.lit("no_timestamp")))
    whole_record = F.array(F.struct(
        F.lit(None).cast("int").alias("pos"), F.lit(None).cast("string").alias("field"),
        reason.alias("reason"), F.col("value").cast("string").alias("raw"),
        F.lit(True).alias("bad")))
    fields = F.flatten(F.transform(data, lambda q, i: _bad_fields(q, i)))
    rejects = F.when(reason.isNotNull(), whole_record).otherwise(fields)
    return (decoded.select(*RECORD_KEYS, F.explode_outer(rejects).alias("r"))
                   .where(F.col("r").isNotNull())
                   .select(*RECORD_KEYS, "r.pos", "r.field", "r.reason", "r.raw"))
