"""Reading downloaded price-history files straight from storage.

Each file is one JSON document (pretty-printed, so one document spans many
lines). The files are read whole, one row per file, and take the shape of
the ``history_files`` table: a load id, the file's name and its text. The
asset is named only by the file name, so the name is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_history_files(spark: SparkSession, path: str,
                       file_glob: str = "*Data*.json") -> DataFrame:
    """``(file_id, file_name, content)`` for every history file under ``path``.

    ``file_id`` is a hash of the file's full path, stable across reads of
    the same file. Splitting happens per file, so many files read in
    parallel; a single file is never split (its JSON must be read whole).
    """
    files = spark.read.option("pathGlobFilter", file_glob).text(path, wholetext=True)
    return files.select(F.xxhash64(F.col("_metadata.file_path")).alias("file_id"),
                        F.col("_metadata.file_name").alias("file_name"),
                        F.col("value").alias("content"))
