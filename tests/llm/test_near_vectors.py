"""Links and groups against comparing all pairs of made-up vectors."""

import math
import os
from urllib.parse import urlparse

import numpy as np

from candlewick.llm import near_vectors as module
from candlewick.llm.near_vectors import near_vectors
from tests.llm.test_near_duplicates import components_by_search


def _made_up_vectors():
    rng = np.random.default_rng(1)
    rows = []
    for group in range(12):
        base = rng.standard_normal(24)
        for spread in np.linspace(0.01, 0.35, 14):
            rows.append(((base + spread * rng.standard_normal(24)).tolist(), group % 2))
    rows += [(rows[0][0], 0)] * 5 + [((np.array(rows[3][0]) * 7).tolist(), 1)]
    rows += [(None, 0), ([0.0] * 24, 0), ([math.nan] * 24, 0), ([math.inf] + [1.0] * 23, 0),
             ([None] + [1.0] * 23, 0), (rows[0][0], None), ([1.0, 2.0], 0), ([1.0, 2.1], 0), ([], 0)]
    return dict(enumerate(rows))


def _check(spark):
    rows = _made_up_vectors()
    usable = {k: np.array(v) for k, (v, label) in rows.items()
              if v and None not in v and np.isfinite(v).all() and any(v) and label is not None}
    links = [(a, b) for a in usable for b in usable
             if a != b and rows[a][1] == rows[b][1] and len(usable[a]) == len(usable[b])
             and usable[a] @ usable[b] / math.sqrt((usable[a] @ usable[a]) * (usable[b] @ usable[b]))
             >= 0.98]
    groups = components_by_search(rows, links)
    df = spark.createDataFrame([(k, v, label, "x") for k, (v, label) in rows.items()],
                               "vec_id long, embedding array<double>, label int, kept string")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors(df).collect()}
    assert got == {k: (sum(a == k for a, _ in links), groups[k], groups[k] == k) for k in rows}
    assert len(links) > 200


def test_links_equal_those_of_all_pairs(spark):
    _check(spark)


def test_crowded_cells_are_split_without_changing_the_links(spark, monkeypatch):
    monkeypatch.setattr(module, "SIDE", 5)
    _check(spark)


def test_missing_keys_repeated_rows_and_empty_tables(spark):
    df = spark.createDataFrame([(None, [1.0, 0.0], 1), (5, [1.0, 0.0], 1), (5, [1.0, 0.0], 1),
                                (8, [2.0, 0.0], 1)], "vec_id long, embedding array<double>, label int")
    rows = sorted((r.vec_id or 0, r.n_links, r.component_id, r.kept)
                  for r in near_vectors(df).collect())
    assert rows == [(0, 0, None, True), (5, 1, 5, True), (5, 1, 5, True), (8, 1, 5, False)]
    assert near_vectors(df.limit(0)).count() == 0


def test_vectors_are_not_copied_for_their_comparisons(spark, monkeypatch):
    stored = []

    def materialize(df, store=module.materialize):
        stored.append(store(df))
        return stored[-1]

    monkeypatch.setattr(module, "materialize", materialize)
    monkeypatch.setattr(module, "SIDE", 100)
    vectors = np.random.default_rng(3).standard_normal((1000, 64))
    df = spark.createDataFrame([(k, v.tolist(), 1) for k, v in enumerate(vectors)],
                               "vec_id long, embedding array<double>, label int")
    near_vectors(df)
    size = sum(os.path.getsize(urlparse(f).path) for table in stored for f in table.inputFiles())
    assert size < 2 * vectors.nbytes
