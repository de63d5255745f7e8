"""Plan checks: Python runs only where HTML is parsed, no job pairs rows with a
cross join, and filters reach the scan."""

import pytest

from candlewick.cli import jobs
from candlewick.plans import daily, ticks
from tests.conftest import data_dir

#: Jobs that write or train while they are built; their plans are not lazy.
EAGER = {"dedup_ticks", "listing_page_ingest", "history_backfill", "snapshot_publish",
         "snapshot_file_load", "live_quote_ingest", "live_candle_stream", "live_latest_quotes",
         "price_direction_model"}
#: Jobs that parse stored HTML pages with Python.
HTML = {"page_candles"}
PYTHON_NODES = ["BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF"]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(set(jobs()) - EAGER))
def test_no_python_outside_html_extraction_and_no_cross_joins(spark, name):
    plan = _plan(jobs()[name](spark, data_dir("sf0.001")))
    python = [node for node in PYTHON_NODES if node in plan]
    assert bool(python) == (name in HTML), python
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


@pytest.fixture
def full_metadata(spark):
    """Show whole filter lists in plan strings for the duration of a test."""
    key = "spark.sql.maxMetadataStringLength"
    before = spark.conf.get(key)
    spark.conf.set(key, "10000")
    yield
    spark.conf.set(key, before)


def test_filters_reach_the_scan(spark, full_metadata):
    folder = data_dir("sf0.001")
    assert "PushedFilters: [IsNotNull(timestamp), EqualTo(timestamp" in _plan(
        daily.snapshot_price(spark, folder))
    between = _plan(daily.growth_between(spark, folder))
    assert "GreaterThanOrEqual(timestamp" in between and "LessThanOrEqual(timestamp" in between
    assert "PushedFilters: [IsNotNull(timestamp), In(name" in _plan(
        ticks.pivot_prices(spark, folder, ["Orvanta", "A", "B"]))


def test_scans_read_only_the_needed_columns(spark, full_metadata):
    plan = _plan(daily.price_history(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<timestamp:timestamp,name:string,price:double>" in plan
