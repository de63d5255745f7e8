"""Snapshots built from the daily table: publishing and the file round trip."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlewick.operators.snapshots import encode_snapshots, nest_snapshots, unnest_snapshots
from candlewick.session import materialize, prepare, run_dir
from candlewick.sources.snapshots import (
    publish_messages,
    read_snapshot_files,
    write_snapshot_files,
)
from candlewick.sources.tables import DAILY_QUOTES, append_table, ensure_table, read_table


def snapshot_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One JSON message per instant of the daily table."""
    prepare(spark)
    return encode_snapshots(nest_snapshots(read_table(spark, data_dir, DAILY_QUOTES)))


def snapshot_publish(spark: SparkSession, data_dir: str, servers: str | None = None,
                     topic: str | None = None) -> DataFrame:
    """Pack daily rows into snapshots and publish one message per snapshot.

    Messages go to ``topic`` on ``servers`` when a broker is given, else to
    a new folder under the shared folder. Returns the published messages,
    which are computed once: both the publishing and the returned rows read
    the same materialized snapshots.
    """
    messages = materialize(snapshot_messages(spark, data_dir))
    folder = None if servers else f"{run_dir(spark, 'snapshot_publish')}/messages"
    publish_messages(messages, folder=folder, servers=servers, topic=topic)
    return messages


def snapshot_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write typed snapshot files, read them back with the schema, unnest and append.

    The snapshot folder is overwritten; the unnested rows are appended to a
    snapshot-row table, created on first use, whose rows are returned.
    """
    prepare(spark)
    root = run_dir(spark, "snapshot_file_load")
    folder = f"{root}/snapshots"
    write_snapshot_files(nest_snapshots(read_table(spark, data_dir, DAILY_QUOTES)), folder)
    rows = unnest_snapshots(read_snapshot_files(spark, folder))
    table = f"snapshot_rows_{root.rsplit('/', 1)[-1][:12]}"
    ensure_table(spark, table, rows, f"{root}/{table}")
    append_table(rows, table)
    return spark.table(table)


#: Daily rows with their position in their instant's snapshot.
SNAPSHOT_FILE_LOAD_SQL = """
SELECT timestamp,
       CAST(row_number() OVER (PARTITION BY timestamp ORDER BY place NULLS LAST, seq) - 1 AS INTEGER)
           AS pos,
       name, symbol, place, price, volume, top_tier_volume, market_cap, percentage_change
FROM daily_quotes WHERE timestamp IS NOT NULL
"""
