"""Stored tables that a stream corrects: one row per key, however late its data comes.

A table lies in one folder per UTC day. A micro-batch reads and rewrites only
the days it touches, so its cost follows the batch and not the table. Merging is
idempotent: a batch that is repeated after a failure leaves the same rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from candlewick.session import materialize
from candlewick.sources.tables import is_folder

Merge = Callable[[DataFrame], DataFrame]


def read_days(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows of a table laid out by ``day``; no rows where nothing has been stored yet."""
    if not is_folder(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def touched_days(fresh: DataFrame) -> list:
    """The days of a batch, of which there are no more than days in the feed."""
    return [r[0] for r in fresh.select("day").distinct().collect()]


def merge_days(fresh: DataFrame, path: str, merge: Merge) -> None:
    """Fold rows into the table at ``path``, which is created where it is missing.

    ``merge`` takes stored and fresh rows together and returns what the table
    shall hold for them; it must give the same result when fresh rows are
    stored already. Days without fresh rows are neither read nor written.
    """
    fresh = materialize(fresh)
    days = touched_days(fresh)
    if not days:
        return
    stored = read_days(fresh.sparkSession, path, fresh.schema).where(F.col("day").isin(days))
    # Computed before the write, which replaces the folders that this reads.
    merged = materialize(merge(stored.select(fresh.columns).unionByName(fresh)))
    (merged.repartition("day", F.pmod(F.hash(*merged.columns), F.lit(8)))
           .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
           .partitionBy("day").parquet(path))


def start_merging(stream: DataFrame, path: str, checkpoint: str, fresh: Merge, merge: Merge,
                  trigger: dict | None = None) -> StreamingQuery:
    """Keep the table at ``path`` up to date with a stream.

    ``fresh`` turns a micro-batch into rows of the table and ``merge`` joins
    these with stored ones (see :func:`merge_days`).
    """
    writer = (stream.writeStream.option("checkpointLocation", checkpoint)
                    .foreachBatch(lambda batch, _: merge_days(fresh(batch), path, merge)))
    return (writer.trigger(**trigger) if trigger else writer).start()


def start_appending_new(stream: DataFrame, path: str, checkpoint: str, key: str, rows: Merge,
                        trigger: dict | None = None) -> StreamingQuery:
    """Append the rows of records with a new ``key`` to the table at ``path``, however long ago a copy came.

    ``rows`` turns records into rows of the table, which keep ``key`` and ``day``. Copies share
    their day, so a batch is compared only with the keys of the days it touches; a record
    without one gives no rows. Each batch lands in a folder of its own below the day, which a
    repeated batch replaces.
    """
    def append(batch: DataFrame, number: int) -> None:
        batch = materialize(batch.withColumn("record", F.monotonically_increasing_id())).where("day IS NOT NULL")
        days = touched_days(batch)
        if not days:
            return
        known = (read_days(batch.sparkSession, path, batch.select("day", key).schema.add("batch", "long"))
                 .where(F.col("day").isin(days) & (F.col("batch") < number)).select(key).distinct())
        new = batch.groupBy(key).agg(F.min("record").alias("record")).join(known, key, "left_anti")
        # Copies are few: with their numbers stored, the records themselves need no shuffle.
        copies = materialize(batch.select("record").join(new, "record", "left_anti"))
        (rows(batch.join(copies, "record", "left_anti")).withColumn("batch", F.lit(number))
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("day", "batch").parquet(path))

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(append)
    return (writer.trigger(**trigger) if trigger else writer).start()
