"""Shared folders and lineage cuts."""

from pyspark.sql import functions as F

from candlewick.session import materialize, run_dir, shared_dir


def test_run_folders_are_fresh_and_under_the_shared_folder(spark):
    root = shared_dir(spark)
    first, second = run_dir(spark, "job"), run_dir(spark, "job")
    assert first != second
    assert first.startswith(f"{root}/candlewick/job/")


def test_materialized_frames_keep_their_rows_and_drop_their_lineage(spark):
    df = spark.range(1000).withColumn("twice", F.col("id") * 2).where(F.col("id") % 3 == 0)
    cut = materialize(df)
    assert sorted(tuple(r) for r in cut.collect()) == sorted(tuple(r) for r in df.collect())
    plan = cut._jdf.queryExecution().optimizedPlan().toString()
    assert "Range" not in plan
