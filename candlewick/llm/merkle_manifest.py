"""A hash tree over stored rows: one digest for a whole dataset, and proofs for single rows.

Every row is a leaf. Runs of eight neighbours share a parent, first within a
branch (such as a language), then over the branches, up to one root. A parent
keeps a copy of its hash state from before each child, so putting another row
in a child's place resumes that state and reads only the siblings to its right.
Whether a received row belongs to the dataset is thus known from the root and a
few digests, without the other rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.llm.numbering import numbered
from candlewick.session import materialize

#: Children of a parent.
RUN = 8

#: Levels that one task builds at a time, and the leaves below such a subtree.
LEVELS = 4
SUBTREE = RUN ** LEVELS


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row as lowercase hex, which no two different rows share.

    A null becomes ``-``, any other value its length in UTF-8 bytes, a colon
    and the value as text.
    """
    def framed(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(framed, values)), 256)


class Parent:
    """A parent of some digests, with the hash state before each of them."""

    def __init__(self, children: Iterable[bytes]):
        self.children, self.states, state = list(children), [], hashlib.sha256()
        for child in self.children:
            self.states.append(state.copy())
            state.update(child)
        self.digest = state.hexdigest().encode()

    def with_child(self, slot: int, digest: bytes) -> bytes:
        """The parent's digest if ``digest`` stood in this slot."""
        state = self.states[slot].copy()
        state.update(digest)
        for sibling in self.children[slot + 1:]:
            state.update(sibling)
        return state.hexdigest().encode()

    def siblings(self, slot: int) -> list[bytes]:
        return self.children[:slot] + self.children[slot + 1:]


def _grown(digests: list[bytes], whole: bool) -> tuple[bytes, list[list[Parent]]]:
    """Top of a subtree, and its parents level by level.

    A ``whole`` tree ends where one node is left; a part of a larger one has
    all its levels, even above few leaves.
    """
    levels: list[list[Parent]] = []
    while len(digests) > 1 if whole else len(levels) < LEVELS:
        levels.append([Parent(digests[i:i + RUN]) for i in range(0, len(digests), RUN)])
        digests = [parent.digest for parent in levels[-1]]
    return digests[0], levels


def _subtree_top(leaves: pd.DataFrame) -> pd.DataFrame:
    leaves = leaves.sort_values("_position")
    size = int(leaves["_size"].iloc[0])
    top, _ = _grown([x.encode() for x in leaves["leaf"]], size <= SUBTREE)
    return pd.DataFrame({"tree": leaves["branch"].iloc[:1], "place": leaves["subtree"].iloc[:1],
                         "size": [-(-size // SUBTREE)], "digest": [top.decode()]})


def _climb(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The top of every tree over ``nodes`` (tree, place, size, digest), and each node's way up.

    The way lists, level by level, the run of siblings that holds the node or
    its ancestor and its slot there. The driver learns only how high the
    highest tree is.
    """
    ways = nodes.select("tree", "place", F.expr(
        "cast(array() AS array<struct<run: array<string>, slot: int>>)").alias("way"))
    widest, span = nodes.agg(F.max("size")).first()[0] or 0, 1
    while widest > 1:
        runs = materialize(
            nodes.where("size > 1")
                 .groupBy("tree", "size", F.expr(f"place div {RUN}").alias("above"))
                 .agg(F.array_sort(F.collect_list(F.struct("place", "digest"))).alias("run"))
                 .select("tree", "above", F.ceil(F.col("size") / RUN).alias("size"),
                         F.col("run.digest").alias("run")))
        ways = (ways.withColumn("above", F.expr(f"place div {span * RUN}"))
                    .join(runs.select("tree", "above", "run"), ["tree", "above"], "left")
                    .withColumn("way", F.when(F.col("run").isNull(), F.col("way")).otherwise(
                        F.array_append("way", F.struct("run", F.expr(
                            f"cast(place div {span} % {RUN} AS int)").alias("slot")))))
                    .drop("above", "run"))
        nodes = nodes.where("size = 1").unionByName(runs.select(
            "tree", F.col("above").alias("place"), "size",
            F.sha2(F.array_join("run", ""), 256).alias("digest")))
        widest, span = -(-widest // RUN), span * RUN
    return nodes.select("tree", "digest"), ways


def _fold(leaves: pd.DataFrame, ways: pd.DataFrame) -> pd.DataFrame:
    """Root and proof for the leaves of one subtree, the received row in each one's place."""
    leaves = leaves.sort_values("_position")
    known = [x.encode() for x in leaves["leaf"]]
    _, levels = _grown(known, int(leaves["_size"].iloc[0]) <= SUBTREE)
    upper = [(Parent(x.encode() for x in step["run"]), step["slot"]) for step in ways["way"].iloc[0]]
    proofs, folded = [], []
    for i, digest in enumerate(leaves["received"]):
        digest, place, proof = digest.encode(), i, hashlib.sha256()
        steps = []
        for level in levels:
            steps.append((level[place // RUN], place % RUN))
            place //= RUN
        for parent, slot in steps + upper:
            proof.update(b"".join(parent.siblings(slot)))
            digest = parent.with_child(slot, digest)
        proofs.append(proof.hexdigest())
        folded.append(digest.decode())
    return pd.DataFrame({"key": leaves["key"], "leaf": leaves["leaf"],
                         "subroot": ways["subroot"].iloc[0], "root": ways["root"].iloc[0],
                         "proof_sha256": proofs, "folded_root": folded})


def verify_rows(rows: DataFrame, key: str, branch: str, leaf: str, received: str) -> DataFrame:
    """Build the tree over ``rows`` and check a received digest for each of them.

    ``leaf`` is the digest of the stored row and ``received`` that of the row
    to check (see :func:`row_digest`). The result has one row for each of
    ``rows``: its ``key``, ``leaf``, the ``subroot`` of its branch, the
    dataset's ``root``, ``proof_sha256`` (digest of its siblings from the leaf
    up), ``folded_root``, the root with the received row in its place, and
    whether that is the root (``verified``).

    Branches follow each other by the bytes of their name, null first; their
    leaves by key, then by digest, so repeated keys and rows have places of
    their own. Other columns are ignored. No rows give no tree.
    """
    name = F.col(f"`{branch}`").cast("string")
    narrow = rows.select(F.col(f"`{key}`").alias("key"), F.col(f"`{leaf}`").alias("leaf"),
                         F.col(f"`{received}`").alias("received"),
                         # A mark before each name keeps null apart from the empty one.
                         F.coalesce(F.concat(F.lit("="), name), F.lit("")).alias("branch"))
    leaves = materialize(numbered(materialize(narrow), "branch", ["key", "leaf", "received"])
                         .withColumn("subtree", F.expr(f"_position div {SUBTREE}")))
    subtrees = materialize(leaves.drop("key", "received").groupBy("branch", "subtree").applyInPandas(
        _subtree_top, "tree string, place long, size long, digest string"))
    subroots, ways = _climb(subtrees)
    subroots = materialize(numbered(materialize(subroots.withColumn("all", F.lit(""))), "all",
                                    ["tree"]))
    root, upper = _climb(subroots.select(F.col("all").alias("tree"), F.col("_position").alias("place"),
                                         F.col("_size").alias("size"), "digest"))
    branches = (subroots.join(upper.select(F.col("place").alias("_position"), "way"), "_position")
                        .join(root.select(F.col("tree").alias("all"), F.col("digest").alias("root")),
                              "all")
                        .select(F.col("tree").alias("branch"), F.col("digest").alias("subroot"),
                                "root", F.col("way").alias("last")))
    ways = (ways.select(F.col("tree").alias("branch"), F.col("place").alias("subtree"), "way")
                .join(branches, "branch")
                .select("branch", "subtree", "subroot", "root", F.concat("way", "last").alias("way")))
    kind = narrow.schema["key"].dataType.simpleString()
    checked = (leaves.groupBy("branch", "subtree").cogroup(ways.groupBy("branch", "subtree"))
               .applyInPandas(_fold, f"key {kind}, leaf string, subroot string, root string, "
                                     "proof_sha256 string, folded_root string"))
    return (checked.withColumnRenamed("key", key)
                   .withColumn("verified", F.col("folded_root") == F.col("root")))
