"""Streaming sources of broker records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.schemas import MESSAGE_RECORD, MESSAGE_TICK


def read_kafka_records(spark: SparkSession, servers: str, topic: str,
                       starting_offsets: str = "earliest",
                       max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to a Kafka topic; columns renamed to the record table's names.

    ``max_offsets_per_trigger`` bounds a micro-batch, so a backlog is worked
    off in batches of known size instead of one huge first batch. Needs the
    Spark Kafka connector on the classpath.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    raw = reader.load()
    return raw.select(F.col("offset").alias("kafka_offset"),
                      F.col("partition").alias("kafka_partition"),
                      "topic",
                      F.col("timestamp").alias("broker_time"),
                      "value")


def read_record_files(spark: SparkSession, folder: str, file_glob: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed Parquet record files in ``folder`` as a stream.

    Each new file is picked up once; ``file_glob`` restricts the files read
    (for example one table of a data folder) and ``max_files_per_trigger``
    bounds a micro-batch.
    """
    reader = spark.readStream.schema(MESSAGE_RECORD)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def read_tick_files(spark: SparkSession, folder: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """The decoded ticks that the ingest lands in ``folder``, as a stream.

    A folder written by a file sink is read through its commit log, so only
    committed files are seen, each once.
    """
    reader = spark.readStream.schema(MESSAGE_TICK)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)
