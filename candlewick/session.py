"""Session settings and shared folders used by the jobs."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

#: Settings every job relies on: UTC calendar semantics, adaptive execution
#: (runtime coalescing, broadcast conversion and skew-join splitting), and
#: Arrow batches of at most 1000 rows, since a row handed to Python may be a
#: whole stored web page.
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
}


#: Lets Spark delete the shuffle files of a query as soon as the query ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: Folders stored since the innermost :func:`keep_results` began.
_PASSING: ContextVar[list | None] = ContextVar("passing", default=None)


def build_session(app_name: str = "candlewick", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session configured for the jobs in this package."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in JOB_SETTINGS.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.ui.enabled", "false")
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the job settings to an existing session.

    All calendar logic (UTC days, minute labels, month starts) assumes a
    UTC session time zone, so every job entry point calls this first.
    """
    for key, value in JOB_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Stream checkpoints, published tables and lineage cuts live there, never
    in a machine-local temporary folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    try:
        current = spark.sparkContext.getCheckpointDir()
    except Exception:
        current = None
    if configured:
        if not current:
            # Set after the context started: lineage cuts must land there too.
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current:
        return current.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        # One machine runs every task, so a folder beside the tables is shared;
        # clusters must name their shared folder.
        folder = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/.candlewick"
        spark.sparkContext.setCheckpointDir(folder)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor can reach")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/candlewick/{job}/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into Parquet files in the shared folder and read them back.

    For an intermediate result that a plan reads twice (a scan and a join
    back to its own summary): without it each read recomputes the whole
    input. A lost executor costs a re-read of the stored files, not a
    recomputation; later reads take only the columns they need; and a join
    on the stored rows gets its own shuffle, which adaptive execution can
    split where one key holds most rows. The files are deleted when the
    application ends, or earlier within :func:`keep_results`; what was shuffled
    to compute them goes at once.
    """
    spark = df.sparkSession
    location = run_dir(spark, "stored")
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(location)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(location)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files.deleteOnExit(path)
    if _PASSING.get() is not None:
        _PASSING.get().append((files, path))
    return spark.read.schema(df.schema).parquet(location)


def keep_results(step: Callable[[], list[DataFrame]]) -> list[DataFrame]:
    """Store what ``step`` returns, and delete what :func:`materialize` stored on the way to it.

    For steps of many joins, whose intermediate results would otherwise add up
    on disk until the application ends.
    """
    passing: list = []
    token = _PASSING.set(passing)
    try:
        results = step()
    finally:
        _PASSING.reset(token)
    kept = [materialize(result) for result in results]
    for files, path in passing:
        files.delete(path, True)
    return kept
