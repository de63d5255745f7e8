"""Reading the feed's tables and publishing derived ones.

Tables are Parquet; a data folder holds one ``<name>.parquet`` per table.
Published tables are registered in the session catalog: a replacement is
written to a fresh folder first and then swapped in with one catalog
update, so readers see the old or the new table, never a partial one.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

QUOTE_MESSAGES = "quote_messages"
MARKET_TICKS = "market_ticks"
DAILY_QUOTES = "daily_quotes"
HISTORY_FILES = "history_files"
LISTING_PAGES = "listing_pages"
RETAINED_MESSAGES = "retained_messages"


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, as Spark writes tables, and not a single file."""
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.exists(location) and files.getFileStatus(location).isDirectory()


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """A table of a data folder as a DataFrame (filters and columns are pushed into the scan)."""
    return spark.read.parquet(table_path(data_dir, table))


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def write_by_day(df: DataFrame, path: str, time_column: str = "timestamp") -> None:
    """Write ``df`` as Parquet partitioned by the UTC day of ``time_column``.

    Each day becomes one ``day=yyyy-MM-dd`` folder; the time filters of the
    dashboard jobs then read only the days they ask for. Rows are range
    partitioned by (day, time) before the write: each task writes a
    contiguous stretch of time, so a day gets few files, and a crowded day is
    split over several tasks instead of landing on one. The folder must not
    exist yet.
    """
    dated = df.withColumn("day", F.to_date(F.col(time_column)))
    (dated.repartitionByRange("day", time_column).sortWithinPartitions("day", time_column)
          .write.mode("errorifexists").partitionBy("day").parquet(path))


def table_exists(spark: SparkSession, name: str) -> bool:
    """Whether the catalog has such a table; a temporary view of that name is none."""
    return spark.catalog.tableExists(name) and not spark.catalog.getTable(name).isTemporary


def ensure_table(spark: SparkSession, name: str, like: DataFrame, location: str) -> bool:
    """Create an empty Parquet table shaped like ``like`` unless one exists.

    An existing table is never replaced or emptied, nor are files at
    ``location``: where the catalog has forgotten a table (a new process with
    an in-memory catalog), its stored rows are found again. Returns True when
    the catalog entry was created by this call.
    """
    if table_exists(spark, name):
        return False
    like.limit(0).write.mode("ignore").parquet(location)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {_quote(name)} USING parquet LOCATION '{location}'")
    return True


def append_table(df: DataFrame, name: str) -> None:
    """Append ``df`` to a catalog table in one write job (one commit)."""
    df.write.insertInto(name)


def newest_version(spark: SparkSession, name: str, root: str, before: int) -> str | None:
    """Folder of the newest complete numbered version of a table, below ``before``.

    Found on storage, so a new process finds what an earlier one published
    even when its session catalog is empty.
    """
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{name.replace('.', '_')}")
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(folder):
        return None
    found = []
    for status in fs.listStatus(folder):
        number = re.match(r"v-(\d+)-", status.getPath().getName())
        if number and int(number[1]) < before and fs.exists(
                jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            found.append((int(number[1]), status.getPath().toString()))
    return max(found)[1] if found else None


def replace_table(spark: SparkSession, df: DataFrame, name: str, root: str,
                  version: int | None = None) -> str:
    """Publish ``df`` as the new content of table ``name``, atomically.

    The rows are written to a new folder below ``root``; only after that
    write has committed is the catalog entry pointed at it. Earlier versions
    are left in place for readers that still hold them. A ``version`` number
    lets :func:`newest_version` find the folder again. Returns the folder.
    """
    tag = uuid.uuid4().hex if version is None else f"{version:012d}-{uuid.uuid4().hex[:12]}"
    location = f"{root.rstrip('/')}/{name.replace('.', '_')}/v-{tag}"
    df.write.mode("errorifexists").parquet(location)
    if table_exists(spark, name):
        spark.sql(f"ALTER TABLE {_quote(name)} SET LOCATION '{location}'")
        spark.sql(f"REFRESH TABLE {_quote(name)}")
    else:
        spark.sql(f"CREATE TABLE {_quote(name)} USING parquet LOCATION '{location}'")
    return location


def remove_folder(spark: SparkSession, location: str) -> None:
    """Delete a folder through the cluster's file system (local, HDFS, S3...).

    Only for folders the caller wrote itself in the same run.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop a catalog table if it exists (its files are kept)."""
    spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """A table of a SQL database over JDBC.

    With ``partition_column`` and its bounds the read is split into
    ``num_partitions`` range queries that run in parallel; otherwise one
    task reads the table. Filters on bare columns are pushed to the database.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partitioned read needs both bounds and a partition count")
        reader = (reader.option("partitionColumn", partition_column)
                        .option("lowerBound", lower_bound).option("upperBound", upper_bound)
                        .option("numPartitions", num_partitions))
    return reader.load()


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
               mode: str = "append", batch_size: int = 10_000) -> None:
    """Write ``df`` to a SQL table over JDBC in batched inserts.

    ``mode="ignore"`` creates an empty table shaped like ``df`` only when
    none exists (pass ``df.limit(0)``); an existing table is never emptied.
    Each partition commits on its own, so a retried task can insert twice:
    use a file table where exactly-once output matters.
    """
    writer = (df.write.format("jdbc").mode(mode).option("url", url).option("dbtable", table)
                .option("batchsize", batch_size))
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()
