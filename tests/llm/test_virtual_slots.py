"""Shards of near equal size, on made-up rows of very unequal ones."""

import numpy as np
import pytest

from candlewick.llm.virtual_slots import balanced, deal_out, read_map, with_new_shard
from candlewick.session import run_dir

SCHEMA = "id long, bytes long, shard string"


def test_rows_are_dealt_out_evenly_and_numbered(spark):
    rows = [(i, 10 + i % 90 + (20_000 if i == 77 else 0), "old") for i in range(3000)]
    root = run_dir(spark, "test_map")
    dealt = deal_out(spark.createDataFrame(rows, SCHEMA), "id", "bytes", 6, root, slots=500).collect()
    assert sorted((r["id"], r["bytes"]) for r in dealt) == [r[:2] for r in rows]
    shards = {}
    for r in sorted(dealt, key=lambda r: r["id"]):
        shards.setdefault(r["shard"], []).append(r)
    assert set(shards) == set(range(6))
    for held in shards.values():
        assert [r["place"] for r in held] == list(range(len(held)))
    sizes = [sum(r["bytes"] for r in held) for held in shards.values()]
    assert max(sizes) - min(sizes) < 0.01 * np.mean(sizes)
    # The first version stays as it was.
    assert [tuple(r) for r in read_map(spark, root, 1).orderBy("slot").collect()] == [
        (slot, slot % 6) for slot in range(500)]


def test_null_and_repeated_keys_and_sizes(spark):
    rows = [(None, 5, ""), (None, None, ""), (7, 5, ""), (7, 5, ""), (7, 0, "")]
    dealt = deal_out(spark.createDataFrame(rows, SCHEMA), "id", "bytes", 2, run_dir(spark, "test_map"))
    held = [(r["shard"], r["place"]) for r in dealt.collect()]
    assert len(set(held)) == 5
    assert deal_out(spark.createDataFrame([], SCHEMA), "id", "bytes", 2,
                    run_dir(spark, "test_map")).count() == 0


@pytest.mark.parametrize("seed", range(5))
def test_a_new_shard_takes_an_equal_part_and_moves_nothing_else(seed):
    rnd = np.random.default_rng(seed)
    loads = rnd.integers(0, 10_000, 2000)
    loads[0] = loads.sum() // 3
    owners = balanced(np.arange(2000) % 7, loads, 7)
    totals = np.bincount(owners, loads, 7)
    others = np.delete(totals, owners[0])
    assert totals[owners[0]] == loads[0] and others.max() - others.min() <= 0.01 * others.mean()
    grown = with_new_shard(owners, loads, 7)
    assert set(grown[grown != owners]) == {7}
    others = np.delete(np.bincount(grown, loads, 8), owners[0])
    assert others.max() - others.min() <= 0.02 * others.mean()
