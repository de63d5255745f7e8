"""The hash tree against one that hashes everything anew, on made-up rows."""

import hashlib

import pytest
from pyspark.sql import functions as F

from candlewick.llm.merkle_manifest import Parent, row_digest, verify_rows

SCHEMA = "id long, lang string, text string, leaf string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def framed(*values):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(nodes):
    """Top of a tree, and for every leaf the siblings on its way up, each level apart."""
    ways = [[] for _ in nodes]
    place = list(range(len(nodes)))
    while len(nodes) > 1:
        for way, i in zip(ways, place):
            run = nodes[i // 8 * 8:i // 8 * 8 + 8]
            way.append((run, i % 8))
        nodes = [digest(*nodes[i:i + 8]) for i in range(0, len(nodes), 8)]
        place = [i // 8 for i in place]
    return nodes[0], ways


def expected(rows, received):
    branches = {}
    for key, lang, text in sorted(rows, key=lambda r: r[0]):
        branches.setdefault(lang, []).append(key)
    order = sorted(branches, key=lambda x: (x is not None, (x or "").encode()))
    leaves = {key: framed(key, lang, text) for key, lang, text in rows}
    tops = {b: tree([leaves[k] for k in branches[b]]) for b in order}
    root, upper = tree([tops[b][0] for b in order])
    found = set()
    for b, last in zip(order, upper):
        for key, way in zip(branches[b], tops[b][1]):
            new, proof = received.get(key, leaves[key]), ""
            for run, slot in way + last:
                proof += "".join(run[:slot] + run[slot + 1:])
                new = digest(*run[:slot], new, *run[slot + 1:])
            found.add((key, leaves[key], tops[b][0], root, digest(proof), new, new == root))
    return found


@pytest.mark.parametrize("sizes", [[1], [8, 1, 1], [9, 65, 0, 2], [4097, 3] + [1] * 9])
def test_tree_equals_one_hashed_anew(spark, sizes):
    names = [None, "", "é", "z", "en", "de"] + [f"l{i}" for i in range(9)]
    rows = [(100 * i + branch if i < 40 else 10_000 + 20 * i + branch, name, None if i == 3 else f"t{i}")
            for branch, (name, size) in enumerate(zip(names, sizes)) for i in range(size)]
    received = {key: framed(key, lang, "another") for key, lang, _ in rows if key % 3 == 0}
    df = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA)
    df = df.withColumn("leaf", row_digest(F.col("id"), F.col("lang"), F.col("text")))
    other = row_digest(F.col("id"), F.col("lang"), F.lit("another"))
    df = df.withColumn("root", F.when(F.col("id") % 3 == 0, other).otherwise(F.col("leaf")))
    found = verify_rows(df.repartition(5), "id", "lang", "leaf", "root").collect()
    assert len(found) == len(rows)
    assert {tuple(r) for r in found} == expected(rows, received)


def test_repeated_rows_have_places_of_their_own(spark):
    df = spark.createDataFrame([(1, "en", "a", digest("a"))] * 3 + [(1, "en", "b", digest("b"))], SCHEMA)
    found = verify_rows(df, "id", "lang", "leaf", "leaf").collect()
    assert len(found) == 4 and all(r["verified"] for r in found)
    assert {r["root"] for r in found} == {digest(*sorted([digest("a")] * 3 + [digest("b")]))}


def test_no_rows_give_no_tree(spark):
    assert verify_rows(spark.createDataFrame([], SCHEMA), "id", "lang", "leaf", "leaf").count() == 0


def test_a_parent_resumes_its_state_before_a_slot():
    children = [digest(str(i)).encode() for i in range(8)]
    parent = Parent(children)
    assert parent.with_child(7, children[7]) == parent.digest
    assert parent.with_child(2, b"x") == hashlib.sha256(
        b"".join(children[:2] + [b"x"] + children[3:])).hexdigest().encode()
