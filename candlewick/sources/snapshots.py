"""Publishing snapshot messages and round-tripping typed snapshot files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlewick.schemas import PUBLISH_TIME_FORMAT, TYPED_SNAPSHOT


def publish_messages(messages: DataFrame, folder: str | None = None,
                     servers: str | None = None, topic: str | None = None) -> None:
    """Send every ``value`` as one message.

    With ``servers`` and ``topic`` the messages go to a Kafka topic (unkeyed,
    as the collector sends them); otherwise each message is one line of text
    files in ``folder``, which must not exist yet.
    """
    if servers:
        if not topic:
            raise ValueError("a topic is needed to publish to a broker")
        (messages.selectExpr("CAST(value AS STRING) AS value")
                 .write.format("kafka")
                 .option("kafka.bootstrap.servers", servers)
                 .option("topic", topic)
                 .save())
        return
    if not folder:
        raise ValueError("give a broker or a folder to publish to")
    messages.select("value").write.mode("errorifexists").text(folder)


def write_snapshot_files(snapshots: DataFrame, folder: str) -> None:
    """Replace ``folder`` with the snapshots as JSON Lines files, nulls kept."""
    (snapshots.write.mode("overwrite")
              .option("ignoreNullFields", "false")
              .option("timestampFormat", PUBLISH_TIME_FORMAT)
              .json(folder))


def read_snapshot_files(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Typed snapshots from JSON files read with the declared schema.

    ``multi_line`` reads files that each hold one JSON array of snapshots.
    """
    return (spark.read.schema(TYPED_SNAPSHOT)
                 .option("multiLine", multi_line)
                 .option("timestampFormat", PUBLISH_TIME_FORMAT)
                 .json(path))
