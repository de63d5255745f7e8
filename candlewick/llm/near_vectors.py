"""Near-duplicate embeddings by comparing blocks of vectors of one label.

The distinct vectors of a label are dealt into blocks of bounded size, stored
once. Every block meets itself and the label's other blocks as Spark reads
them, so neither vectors nor pairs are copied to disk for a comparison, and no
task holds more than two blocks.

Within two blocks, a few coordinates and the length of the rest bound the
cosine of each pair from above. A fixed random rotation first spreads the
vectors evenly over their coordinates, so the bound rules out nearly all pairs
that are not alike; the cosines of the others are computed in full. Links are
counted where they are found and never travel as pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick.llm.components import connected_components
from candlewick.session import materialize, prepare
from candlewick.sources.tables import read_table

#: Vectors of a block.
SIDE = 2000

#: Coordinates that bound a cosine from above, besides the length of the others.
LEADS = 15

#: Vectors of a block compared at a time with all of the other one.
ROWS = 64

#: Room for rounding in the bounds; cosines themselves are compared exactly.
_SLACK = 1e-5


@cache
def _rotation(size: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(5).standard_normal((size, size)))[0]


def _pack(stored: str):
    """Vectors that can be compared, as bytes of ``stored`` floats; null for others."""
    @F.pandas_udf(T.BinaryType())
    def pack(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for vectors in batches:
            packed = []
            for values in vectors:
                array = None if values is None else np.asarray(values, dtype=stored)
                usable = array is not None and np.isfinite(array).all() and array.any()
                packed.append(array.tobytes() if usable else None)
            yield pd.Series(packed, dtype=object)
    return pack


class _Block:
    """The vectors of a block at length 1, and the few numbers that bound their cosines."""

    def __init__(self, members: pa.StructArray, stored: str) -> None:
        self.nodes = members.field("node")
        self.ids = self.nodes.to_numpy(zero_copy_only=False)
        self.copies = members.field("copies").to_numpy()
        vectors = np.frombuffer(b"".join(members.field("vector").to_pylist()), stored)
        vectors = vectors.reshape(len(members), -1).astype("<f8")
        self.units = vectors / np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]
        leads = self.units @ _rotation(vectors.shape[1])[:, :LEADS]
        rest = np.sqrt(np.maximum(1 - np.einsum("ij,ij->i", leads, leads), 0))
        self.bounds = np.column_stack([leads, rest]).astype(np.float32)


def _join_groups(first: np.ndarray, second: np.ndarray, size: int) -> np.ndarray:
    """Smallest position reachable from each of ``size`` positions over the given links."""
    lowest = np.arange(size)
    while True:
        low = np.minimum(lowest[first], lowest[second])
        new = lowest.copy()
        np.minimum.at(new, first, low)
        np.minimum.at(new, second, low)
        new = new[new]
        if (new == lowest).all():
            return lowest
        lowest = new


def _linked(one: _Block, other: _Block, min_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the linked vectors of two blocks; a block with itself gives each pair once."""
    found = []
    for start in range(0, len(one.ids), ROWS):
        first = start + 1 if one is other else 0
        may_be = one.bounds[start:start + ROWS] @ other.bounds[first:].T >= min_cosine - _SLACK
        if not may_be.any():
            continue
        a, b = np.flatnonzero(may_be.any(1)) + start, np.flatnonzero(may_be.any(0)) + first
        i, j = np.nonzero(one.units[a] @ other.units[b].T >= min_cosine)
        a, b = a[i], b[j]
        once = one.ids[a] != other.ids[b]
        if one is other:
            once &= a < b
        found.append((a[once], b[once]))
    if not found:
        return np.zeros(0, int), np.zeros(0, int)
    a, b = (np.concatenate(x) for x in zip(*found, strict=True))
    return a, b


def _compare(min_cosine: float, stored: str):
    """Links within a block, or between two: counts by vector, and a vector of its group."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                blocks = [_Block(column[row].values, stored) for column in batch.columns
                          if column[row].is_valid]
                a, b = _linked(blocks[0], blocks[-1], min_cosine)
                if not len(a):
                    continue
                size = len(blocks[0].ids)
                nodes, copies = blocks[0].nodes, blocks[0].copies
                if len(blocks) > 1:
                    b = b + size
                    nodes = pa.concat_arrays([nodes, blocks[1].nodes])
                    copies = np.concatenate([copies, blocks[1].copies])
                links = (np.bincount(a, copies[b], len(nodes))
                         + np.bincount(b, copies[a], len(nodes))).astype(np.int64)
                lowest = _join_groups(a, b, len(nodes))
                useful = np.flatnonzero(links)
                yield pa.RecordBatch.from_arrays(
                    [nodes.take(pa.array(useful)), nodes.take(pa.array(lowest[useful])),
                     pa.array(links[useful])], ["node", "other", "links"])
    return compare


def near_vectors(df: DataFrame, key: str = "vec_id", vector: str = "embedding",
                 label: str = "label", min_cosine: float = 0.98) -> DataFrame:
    """Links between vectors of one label whose cosine is at least ``min_cosine``.

    One row per row of ``df``: its ``key``, ``n_links`` (other vectors linked
    directly), ``component_id`` (the smallest key reachable, itself included)
    and ``kept``, true for one vector of each group. Vectors that are null,
    zero or hold a null or non-finite number, and those without a label or
    key, are linked with nothing; so are vectors of different length. Rows
    that repeat a key and its vector count once. Other columns are ignored.

    Equal vectors are compared once and count as often as they occur.
    """
    element = df.schema[vector].dataType.elementType
    stored = "<f4" if isinstance(element, T.FloatType) else "<f8"
    packed = (df.select(F.col(f"`{key}`").alias("id"), F.col(f"`{label}`").alias("label"),
                        _pack(stored)(F.col(f"`{vector}`")).alias("vector"))
                .withColumn("digest", F.unhex(F.sha2("vector", 256))))
    rows = materialize(packed.drop("vector"))
    usable = "id IS NOT NULL AND label IS NOT NULL AND digest IS NOT NULL"
    kinds = materialize(rows.where(usable).distinct().groupBy("label", "digest")
                            .agg(F.min("id").alias("node"), F.count("*").alias("copies")))
    leads = packed.where(usable).groupBy("label", "digest").agg(F.first("vector").alias("vector"))
    crowds = kinds.groupBy("label").agg(F.ceil(F.count("*") / SIDE).cast("int").alias("parts"))
    group = ["label", "parts", "size", "part"]
    blocks = materialize(
        leads.join(kinds, ["label", "digest"]).join(crowds, "label")
             .select("label", "parts", F.length("vector").alias("size"),
                     F.pmod(F.xxhash64("digest"), F.col("parts")).alias("part"),
                     F.struct("node", "copies", "vector").alias("member"))
             .repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *group)
             .groupBy(*group).agg(F.collect_list("member").alias("members")))
    # Not joined by label: a join by key would bring all blocks of a label to one task.
    several = blocks.where("parts > 1")
    others = several.alias("a").hint("shuffle_replicate_nl").join(several.alias("b"), F.expr(
        "a.label = b.label AND a.size = b.size AND a.part < b.part"))
    meetings = blocks.select("members", F.lit(None).cast(blocks.schema["members"].dataType)
                                         .alias("others")).union(
        others.select("a.members", "b.members"))
    key_type = dict(kinds.dtypes)["node"]
    found = materialize(meetings.mapInArrow(_compare(min_cosine, stored),
                                            f"node {key_type}, other {key_type}, links long"))
    direct = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(found, "node", "other")
    placed = materialize(kinds.join(direct, "node", "left").join(groups, "node", "left").select(
        "label", "digest", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "node").alias("group")))
    known = F.col("id").isNotNull()
    return (rows.join(placed, ["label", "digest"], "left")
            .select(F.col("id").alias(key),
                    F.when(known, F.coalesce("n_links", F.lit(0))).otherwise(0).cast("long")
                     .alias("n_links"),
                    F.when(known, F.coalesce("group", "id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(f"`{key}`") == F.col("component_id"), F.lit(True))))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of at least 0.98."""
    return near_vectors(read_table(prepare(spark), data_dir, "embeddings"))
