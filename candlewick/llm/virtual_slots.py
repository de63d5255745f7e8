"""Dealing a dataset out to shards of near equal size that can be rebalanced later.

Rows are hashed into a fixed number of slots, far more than there are shards,
and a small stored table says which shard holds which slot. Only that table
changes when shards are rebalanced or added, in a new version each time, so most
rows stay where they are and an older version still tells where they were.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm.numbering import numbered
from candlewick.session import materialize, prepare, run_dir
from candlewick.sources.tables import read_table

#: Slots of a dataset. The table of slots, which the driver holds, has as many rows.
SLOTS = 8192

#: Bytes that a row takes besides its text.
ROW_BYTES = 8

#: Shards of a document set.
SHARDS = 24


def slot_of(key: Column, slots: int = SLOTS) -> Column:
    """The slot of a row, for good."""
    return F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")


def slot_loads(rows: DataFrame, slot: str, size: str, slots: int = SLOTS) -> np.ndarray:
    """Bytes in each slot."""
    loads = np.zeros(slots, np.int64)
    for number, total in rows.groupBy(slot).agg(F.sum(size)).collect():
        loads[number] = total or 0
    return loads


def balanced(owners: np.ndarray, loads: np.ndarray, shards: int,
             taker: int | None = None) -> np.ndarray:
    """The shard of each slot after slots have moved from full shards to empty ones.

    The fullest shard gives the emptiest one, or always the ``taker``, the slot
    that evens them out best, until no slot of it would. A shard that a single
    huge slot fills is left with that one.
    """
    owners, full = owners.copy(), np.zeros(shards, bool)
    totals = np.bincount(owners, loads, shards).astype(np.int64)
    while not full.all():
        high = int(np.where(full, -1, totals).argmax())
        low = int(totals.argmin()) if taker is None else taker
        gap = totals[high] - totals[low]
        movable = np.flatnonzero((owners == high) & (loads > 0) & (loads < gap))
        if not len(movable):
            full[high] = True
            continue
        # A taker gets its part from all others, not half of the first one.
        slot = movable[np.abs(loads[movable] - gap / (2 if taker is None else shards)).argmin()]
        owners[slot] = low
        totals[high] -= loads[slot]
        totals[low] += loads[slot]
    return owners


def with_new_shard(owners: np.ndarray, loads: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each slot after shard number ``shards`` has joined the others.

    It takes slots from whichever shard is fullest until all are even; no slot
    moves between the others.
    """
    return balanced(owners, loads, shards + 1, taker=shards)


def store_map(spark: SparkSession, root: str, version: int, owners: np.ndarray) -> None:
    """Keep a version of the map below ``root``; a stored one is never changed."""
    rows = [(slot, int(shard)) for slot, shard in enumerate(owners)]
    (spark.createDataFrame(rows, "slot int, shard int").coalesce(1)
          .write.mode("errorifexists").parquet(f"{root}/version={version}"))


def read_map(spark: SparkSession, root: str, version: int | None = None) -> DataFrame:
    """``slot`` and ``shard`` of one version of the map, the newest by default."""
    stored = spark.read.schema("slot int, shard int, version int").parquet(root)
    if version is None:
        version = stored.agg(F.max("version")).first()[0]
    return stored.where(F.col("version") == version).select("slot", "shard")


def deal_out(rows: DataFrame, key: str, size: str, shards: int, root: str,
             slots: int = SLOTS) -> DataFrame:
    """``rows`` with their ``shard`` and their ``place`` in it, counted from 0 by key.

    The map goes to ``root``: version 1 deals the slots out evenly, version 2
    also evens out the bytes of column ``size``. Equal keys share a slot; a
    null key is one too, and a null size counts as 0. Columns named ``shard``
    or ``place`` are replaced. The rows are stored on the way, so leave long
    texts out and join them to the result.
    """
    spark = rows.sparkSession
    stored = materialize(rows.drop("shard", "place").withColumn("_slot", slot_of(F.col(key), slots)))
    first = np.arange(slots) % shards
    store_map(spark, root, 1, first)
    store_map(spark, root, 2, balanced(first, slot_loads(stored, "_slot", size, slots), shards))
    dealt = stored.join(read_map(spark, root).withColumnRenamed("slot", "_slot"), "_slot").drop("_slot")
    order = [key, *[c for c in dealt.columns if c not in (key, "shard")]]
    return numbered(materialize(dealt), "shard", order).withColumnRenamed("_position", "place").drop("_size")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document and its place there, shards being near equal in bytes."""
    text = F.col("text")
    docs = read_table(prepare(spark), data_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_BYTES).cast("long").alias("bytes"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"))
    dealt = deal_out(docs, "doc_id", "bytes", SHARDS, run_dir(spark, "shard_map"))
    return dealt.select("doc_id", F.col("bytes").alias("size"), "text_crc32",
                        F.lit("bytes").alias("law"), "shard", F.col("place").alias("slot"),
                        F.lit(None).cast("int").alias("grown_shard"))
