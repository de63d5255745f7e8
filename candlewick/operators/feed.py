"""Audits of the broker feed: late records, collector outages, duplicates.

Running "largest value so far" scans are computed in blocks: each block of
a partition is scanned in parallel, block maxima are combined in a small
table, and the two are joined back. No task ever holds a whole broker
partition, however many records it has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.operators.ingest import decode_messages
from candlewick.operators.spreading import join_summary
from candlewick.session import materialize

#: Records per block of the offset-ordered scan.
OFFSET_BLOCK = 1 << 20
#: Width of a block of the time-ordered scan.
TIME_BLOCK_SECONDS = 86_400


def max_before(df: DataFrame, group: str, order: str, value: str, block: Column,
               out: str) -> DataFrame:
    """Add ``out``: the largest ``value`` among earlier rows (by ``order``) of the group.

    ``block`` must be non-decreasing in ``order`` within a group. The scan
    runs per (group, block); the maxima of all earlier blocks come from a
    per-block summary, which has one row per block.
    """
    blocked = df.withColumn("_block", block)
    within = Window.partitionBy(group, "_block").orderBy(order).rowsBetween(
        Window.unboundedPreceding, -1)
    blocked = blocked.withColumn("_within", F.max(value).over(within))
    summary = blocked.groupBy(group, "_block").agg(F.max(value).alias("_block_max"))
    earlier = Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    prior = summary.select(F.col(group).alias("_group"), F.col("_block").alias("_prior_block"),
                           F.max("_block_max").over(earlier).alias("_prior"))
    joined = blocked.join(prior, blocked[group].eqNullSafe(prior["_group"])
                          & (blocked["_block"] == prior["_prior_block"]))
    return (joined.withColumn(out, F.greatest("_within", "_prior"))
                  .drop("_block", "_within", "_prior", "_group", "_prior_block"))


def previous_values(df: DataFrame, group: str, order: Sequence[str], values: Sequence[str],
                    block: Column, prefix: str = "previous_") -> DataFrame:
    """Add ``prefix + c`` for every ``c`` in ``values`` and ``order``: that
    column of the previous row of the group by ``order`` (null for a first row).

    ``block`` must be non-decreasing in ``order`` within a group. Rows are
    ordered within (group, block); a block's first row takes the last row
    of the group's nearest earlier block, found from a summary with one row
    per block. A group holding a large share of all rows is spread over its
    blocks, never gathered in one task. Rows tied on the whole ``order``
    must be equal for the result to be deterministic.
    """
    carry = [*values, *[c for c in order if c not in values]]
    blocked = df.withColumn("_block", block)
    within = Window.partitionBy(group, "_block").orderBy(*order)
    scanned = blocked.withColumn("_pos", F.row_number().over(within)).withColumns(
        {f"_lag_{c}": F.lag(c).over(within) for c in carry})
    last = (blocked.groupBy(group, "_block")
                   .agg(F.max_by(F.struct(*carry), F.struct(*order)).alias("_last")))
    earlier = Window.partitionBy(group).orderBy("_block")
    carried = last.select(F.col(group).alias("_group"), F.col("_block").alias("_carried_block"),
                          F.lag("_last").over(earlier).alias("_carried"))
    joined = scanned.join(carried, scanned[group].eqNullSafe(carried["_group"])
                          & (scanned["_block"] == carried["_carried_block"]))
    first = F.col("_pos") == 1
    return (joined.withColumns({f"{prefix}{c}": F.when(first, F.col("_carried")[c])
                                .otherwise(F.col(f"_lag_{c}")) for c in carry})
                  .drop("_block", "_pos", "_group", "_carried_block", "_carried",
                        *[f"_lag_{c}" for c in carry]))


def _timed_records(records: DataFrame) -> DataFrame:
    """Record identity and times of every decodable record, decoded once.

    The blocked scan reads its input twice (per-block scan and block
    summary), so the decoded times are materialized: each payload is parsed
    once and only four narrow columns are stored.
    """
    decoded = decode_messages(records)
    return materialize(
        decoded.where(F.col("message.data").isNotNull() & F.col("payload_time").isNotNull())
               .select("kafka_partition", "kafka_offset", "broker_time", "payload_time"))


def _seconds_between(later: str, earlier: str) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1e6)


def late_records(records: DataFrame, allowance_seconds: float = 30) -> DataFrame:
    """Records whose payload time is more than the allowance behind the newest
    payload time of any earlier record (smaller offset) of their partition.

    Copies of redelivered records are judged on their own.
    """
    timed = _timed_records(records)
    scanned = max_before(timed, "kafka_partition", "kafka_offset", "payload_time",
                         F.floor(F.col("kafka_offset") / F.lit(OFFSET_BLOCK)), "max_earlier_time")
    lag = _seconds_between("max_earlier_time", "payload_time")
    return (scanned.where(F.unix_micros("max_earlier_time") - F.unix_micros("payload_time")
                          > F.lit(int(allowance_seconds * 1_000_000)))
                   .select("kafka_partition", "kafka_offset", "payload_time", "broker_time",
                           "max_earlier_time", lag.alias("lag_seconds"),
                           _seconds_between("broker_time", "payload_time").alias("delivery_seconds")))


def collector_gaps(records: DataFrame, max_gap_seconds: float = 60) -> DataFrame:
    """Pairs of consecutive distinct payload times, per partition, further apart
    than ``max_gap_seconds``. Redeliveries and arrival order do not matter:
    of several records with one payload time, the first in the scan sees the
    previous distinct time and the others a gap of zero, so no separate
    deduplication (and no extra shuffle) is needed.
    """
    times = _timed_records(records).select("kafka_partition", "payload_time")
    block = F.floor(F.unix_micros("payload_time") / F.lit(TIME_BLOCK_SECONDS * 1_000_000))
    scanned = max_before(times, "kafka_partition", "payload_time", "payload_time", block,
                         "gap_start")
    gap_micros = F.unix_micros("payload_time") - F.unix_micros("gap_start")
    return (scanned.where(F.col("gap_start").isNotNull()
                          & (gap_micros > F.lit(int(max_gap_seconds * 1_000_000))))
                   .select("kafka_partition", "gap_start", F.col("payload_time").alias("gap_end"),
                           _seconds_between("payload_time", "gap_start").alias("gap_seconds")))


def redelivered(records: DataFrame) -> DataFrame:
    """Every record that repeats the exact payload bytes of a lower offset.

    Copies are grouped per partition by the SHA-256 digest of their bytes, so
    the payloads themselves are not shuffled; null payloads are never grouped.
    A hot payload (say, a heartbeat string sent many times) is counted before
    the shuffle, and its records are spread over many tasks for the join back.
    """
    valued = records.where(F.col("value").isNotNull()).select(
        "kafka_partition", "kafka_offset", F.sha2("value", 256).alias("digest"))
    groups = (valued.groupBy("kafka_partition", "digest")
                    .agg(F.min("kafka_offset").alias("first_offset"),
                         F.count(F.lit(1)).alias("copies"))
                    .where(F.col("copies") > 1))
    return (join_summary(valued, groups, ["kafka_partition", "digest"], ["kafka_offset"])
                  .where(F.col("kafka_offset") != F.col("first_offset"))
                  .select("kafka_partition", "kafka_offset", "first_offset", "copies"))
