"""Stored listing pages: typed ticks from the first ten rows, and their candles."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators.candles import ohlc
from candlewick.operators.ingest import clean_quotes
from candlewick.session import prepare, run_dir
from candlewick.sources.pages import MIN_CELLS, extract_listing
from candlewick.sources.tables import LISTING_PAGES, append_table, ensure_table, read_table

#: Capture time of pages stored without a fetch time.
DEFAULT_AS_OF = dt.datetime(2024, 3, 10, tzinfo=dt.timezone.utc)
PAGE_TICK_ORDER = ("timestamp", "page_id", "row_index")
PAGE_TICK_COLUMNS = ["page_id", "row_index", "timestamp", "name", "symbol", "place", "price",
                     "volume", "top_tier_volume", "market_cap", "percentage_change"]


def split_rows(rows: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> tuple[DataFrame, DataFrame]:
    """Split extracted listing rows into typed ticks and rejected rows.

    A tick is stamped with its page's fetch time, or ``as_of`` when the page
    has none. A row with fewer than ten cells is rejected (it still counts
    toward the page's first ten).
    """
    kept = rows.where(F.col("cells") >= MIN_CELLS)
    stamped = kept.withColumn("timestamp", F.coalesce("fetched_at", F.lit(as_of)))
    ticks = clean_quotes(stamped).select(*PAGE_TICK_COLUMNS)
    rejects = (rows.where(F.col("cells") < MIN_CELLS)
                   .select("page_id", "row_index", "cells",
                           F.lit("too_few_cells").alias("reason")))
    return ticks, rejects


def page_ticks(pages: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> tuple[DataFrame, DataFrame]:
    """Typed ticks and rejected rows of stored pages (see ``split_rows``)."""
    return split_rows(extract_listing(pages), as_of)


def listing_page_ingest(spark: SparkSession, data_dir: str,
                        as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Typed ticks from the first ten listing rows of every stored page.

    The job appends the ticks to a tick table and quarantines rejected rows
    (with page id and row index) in a reject table, both under the shared
    folder, and returns the ticks it appended.
    """
    prepare(spark)
    pages = read_table(spark, data_dir, LISTING_PAGES)
    root = run_dir(spark, "listing_page_ingest")
    # The extraction lands once in the shared folder; ticks and rejects are
    # both read from it, so each page is parsed once and a lost executor
    # costs a re-read, not a re-parse.
    extract_listing(pages).write.parquet(f"{root}/extracted")
    ticks, rejects = split_rows(spark.read.parquet(f"{root}/extracted"), as_of)
    suffix = root.rsplit("/", 1)[-1][:12]
    return ingest_pages(spark, ticks, rejects, f"page_ticks_{suffix}",
                        f"page_rejects_{suffix}", root)


def ingest_pages(spark: SparkSession, ticks: DataFrame, rejects: DataFrame, tick_table: str,
                 reject_table: str, root: str) -> DataFrame:
    """Append ticks and rejects to their tables, creating missing tables only.

    Each append is one write job, which commits once. Returns the tick table.
    """
    ensure_table(spark, tick_table, ticks, f"{root}/{tick_table}")
    ensure_table(spark, reject_table, rejects, f"{root}/{reject_table}")
    append_table(ticks, tick_table)
    append_table(rejects, reject_table)
    return spark.table(tick_table)


def page_candles(spark: SparkSession, data_dir: str, duration: str = "3 minutes",
                 as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Stored pages to 3-minute candles, end to end."""
    prepare(spark)
    ticks, _ = page_ticks(read_table(spark, data_dir, LISTING_PAGES), as_of)
    return ohlc(ticks, duration, order=PAGE_TICK_ORDER)
