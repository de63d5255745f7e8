"""The command line runs a job and writes its result; JDBC arguments are checked."""

import os
import tempfile

import pytest

from candlewick.cli import jobs, main
from candlewick.sources.tables import read_jdbc
from tests.conftest import data_dir


def test_every_job_is_reachable_by_name():
    registry = jobs()
    assert len(registry) >= 67 and all(callable(job) for job in registry.values())


def test_job_result_is_written(spark, capsys):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "candles")
    assert main(["ohlc_candles", data_dir("sf0.001"), out]) == 0
    written = spark.read.parquet(out)
    assert written.columns[:3] == ["name", "window_start", "window_end"]
    assert written.count() > 0
    assert main(["--list"]) == 0
    assert "ohlc_candles" in capsys.readouterr().out


def test_unknown_job_is_refused():
    with pytest.raises(SystemExit):
        main(["no_such_job", "/nowhere", "/nowhere"])


def test_partitioned_jdbc_read_needs_bounds(spark):
    with pytest.raises(ValueError):
        read_jdbc(spark, "jdbc:none", "t", partition_column="id", num_partitions=4)
