"""One group with most of the rows is spread over tasks, and the rows stay the same."""

import datetime as dt

from pyspark.sql import functions as F

from candlewick.operators.feed import redelivered
from candlewick.operators.spreading import join_summary


def test_a_dominant_group_reaches_several_tasks(spark):
    rows = spark.range(4000).select("id", F.when(F.col("id") % 10 < 9, 0).otherwise(F.col("id"))
                                    .alias("key"))
    summary = rows.groupBy("key").agg(F.count("*").alias("n"))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        joined = join_summary(rows, summary, ["key"], ["id"]).withColumn("task", F.spark_partition_id())
        hot = joined.where("key = 0").groupBy("task").count().collect()
        assert joined.count() == 4000 and joined.where("n <> IF(key = 0, 3600, 1)").count() == 0
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len(hot) >= 4 and max(r["count"] for r in hot) < 1800


def test_repeated_payloads_are_told_apart_by_partition_and_bytes(spark):
    # Payloads made up for the test.
    records = [(0, 1, b"beat"), (0, 2, b"beat"), (0, 5, b"beat"), (0, 3, b"Beat"), (1, 9, b"beat"),
               (1, 1, None), (1, 2, None), (1, 3, b""), (1, 4, b"")]
    df = spark.createDataFrame(records, "kafka_partition int, kafka_offset long, value binary")
    assert sorted(map(tuple, redelivered(df).collect())) == [(0, 2, 1, 3), (0, 5, 1, 3), (1, 4, 3, 2)]
