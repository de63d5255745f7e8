"""Blocked scans equal their one-pass definitions, whatever the block size."""

import datetime as dt
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from candlewick.operators.feed import max_before, previous_values
from candlewick.plans.ticks import rank_changes


def made_up_rows(seed=11):
    """Groups of uneven size with gaps, ties on the value and a null group."""
    rng = random.Random(seed)
    rows = []
    for group, count in (("hot", 200), ("cold", 9), (None, 12), ("single", 1)):
        t = 0
        for _ in range(count):
            t += rng.choice([1, 1, 2, 3, 40])
            value = None if rng.random() < 0.1 else rng.randint(1, 5)
            rows.append((group, t, value))
    return rows


def one_pass(rows):
    out, previous = {}, {}
    for group, t, value in sorted(rows, key=lambda r: (str(r[0]), r[1])):
        key = group
        out[(group, t)] = previous.get(key, (None, None))
        previous[key] = (value, t)
    return out


@pytest.mark.parametrize("width", [1, 5, 1000])
def test_previous_values_equal_a_single_pass(spark, width):
    rows = made_up_rows()
    df = spark.createDataFrame(rows, "g string, t long, v int")
    got = previous_values(df, "g", ["t"], ["v"], F.floor(F.col("t") / width)).collect()
    expected = one_pass(rows)
    assert len(got) == len(rows)
    for r in got:
        assert (r.previous_v, r.previous_t) == expected[(r.g, r.t)]


@pytest.mark.parametrize("width", [1, 7])
def test_max_before_equals_a_single_pass(spark, width):
    rows = [r for r in made_up_rows() if r[2] is not None]
    df = spark.createDataFrame(rows, "g string, t long, v int")
    got = max_before(df, "g", "t", "v", F.floor(F.col("t") / width), "m").collect()
    assert len(got) == len(rows)
    for r in got:
        earlier = [v for g, t, v in rows if g == r.g and t < r.t]
        assert r.m == (max(earlier) if earlier else None)


def test_rank_changes_find_moves(spark):
    # Made-up ticks: Alpha climbs from 3 to 1 and drops back, Beta loses its rank once.
    start = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)
    rows = [(i, start + dt.timedelta(seconds=30 * i), name, place)
            for i, (name, place) in enumerate([
                ("Alpha", 3), ("Beta", 2), ("Alpha", 3), ("Alpha", 1), ("Beta", None),
                ("Beta", 2), ("Alpha", 1), ("Alpha", 2), (None, 5), (None, 6)])]
    folder = tempfile.mkdtemp(prefix="ticks-")
    (spark.createDataFrame(rows, "seq long, timestamp timestamp, name string, place int")
          .withColumns({c: F.lit(None).cast("double") for c in
                        ["price", "volume", "top_tier_volume", "market_cap", "percentage_change"]})
          .withColumn("symbol", F.lit(None).cast("string"))
          .write.parquet(f"{folder}/market_ticks.parquet"))
    moves = sorted((r.name, r.seq, r.previous_place, r.place, r.move)
                   for r in rank_changes(spark, folder).collect())
    assert moves == [("Alpha", 3, 3, 1, 2), ("Alpha", 7, 1, 2, -1)]
