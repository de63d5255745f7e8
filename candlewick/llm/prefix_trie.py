"""The trie of conversation beginnings, which tells what shared openings cost.

Conversations are cut into blocks of eight turns. Those that begin with the same
blocks are grouped by the digests of these blocks alone; single turns are looked
at only inside blocks where a group's continuations differ. Each distinct block
is looked at once, however many conversations hold it.

A sequence of turns has a key of two 64-bit numbers: the digests of its turns,
each mixed with its place, under exclusive or. The key of a longer sequence
thus follows from that of its beginning, wherever it is cut.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.llm.numbering import numbered
from candlewick.session import materialize

#: Turns of a block.
BLOCK = 8

#: Rows of a conversation that one task scans for a running total.
STRETCH = 1024

#: Conversations listed in one piece of text.
PIECE = 4096

#: Key of the empty sequence, the root.
ROOT = "named_struct('a', 0L, 'b', 0L)"


def _before(rows: DataFrame, order: str, values: list[str], total: Callable[[str], Column],
            add: Callable[[Column, Column], Column]) -> DataFrame:
    """Add ``<value>_before``, the total over a conversation's earlier rows, for each of ``values``.

    ``order`` numbers the rows of a conversation. Long ones are scanned in
    stretches; a summary with one row a stretch carries the totals on.
    """
    rows = rows.withColumn("_stretch", F.expr(f"{order} div {STRETCH}"))
    within = Window.partitionBy("conv", "_stretch").orderBy(order).rowsBetween(
        Window.unboundedPreceding, -1)
    along = Window.partitionBy("conv").orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    carried = (rows.groupBy("conv", "_stretch").agg(*[total(v).alias(f"_{v}") for v in values])
                   .select("conv", "_stretch", *[F.coalesce(total(f"_{v}").over(along), F.lit(0))
                                                 .alias(f"_{v}") for v in values]))
    scanned = rows.withColumns({f"{v}_before": F.coalesce(total(v).over(within), F.lit(0))
                                for v in values})
    return (scanned.join(carried, ["conv", "_stretch"])
                   .withColumns({f"{v}_before": add(F.col(f"{v}_before"), F.col(f"_{v}"))
                                 for v in values})
                   .drop("_stretch", *[f"_{v}" for v in values]))


def _blocks(turns: DataFrame) -> DataFrame:
    """Every block of a conversation: the keys ``before`` and ``after`` it and its turns' ``steps``."""
    placed = numbered(materialize(turns), "conv", ["turn", "one", "two"]).select(
        "conv", "_size", "chars", F.col("_position").alias("place"),
        F.xxhash64("_position", "one", "two").alias("a"),
        F.xxhash64("two", "_position", "one").alias("b"))
    blocks = materialize(
        placed.groupBy("conv", F.expr(f"place div {BLOCK}").alias("block"))
              .agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"),
                   F.max(F.col("place") + 1 == F.col("_size")).alias("last"),
                   F.array_sort(F.collect_list(F.struct("place", "a", "b", "chars"))).alias("turns")))
    blocks = _before(blocks, "block", ["a", "b"], F.bit_xor, Column.bitwiseXOR)
    key = "aggregate(slice(turns, 1, i{}), before, (k, t) -> struct(k.a ^ t.a AS a, k.b ^ t.b AS b))"
    return (blocks.withColumn("before", F.struct(F.col("a_before").alias("a"),
                                                 F.col("b_before").alias("b")))
            .withColumn("after", F.struct(F.col("a").bitwiseXOR(F.col("a_before")).alias("a"),
                                          F.col("b").bitwiseXOR(F.col("b_before")).alias("b")))
            .select("conv", "last", "before", "after", F.expr(
                f"transform(turns, (t, i) -> struct(t.place + 1 AS depth, {key.format(' + 1')} AS key, "
                f"{key.format('')} AS parent, t.chars AS chars))").alias("steps")))


def _by_turn(blocks: DataFrame, *values: Column) -> DataFrame:
    """One row per node in distinct ``blocks``, with ``values`` over the blocks that hold it.

    Where only one block follows (``branches`` is 1), all its nodes share its
    values; elsewhere the blocks are compared turn by turn.
    """
    names = [c for c in blocks.columns if c not in ("before", "after", "branches", "steps")]
    node = ["depth", "key", "parent", "chars"]
    turns = blocks.select("branches", *names, F.inline("steps"))
    alone = turns.where("branches = 1").select(*node, *names)
    return alone.unionByName(turns.where("branches > 1").groupBy(*node).agg(*values))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None,
                      conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                      text: str = "text") -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and which conversations end at which node.

    A node is a distinct sequence of first turns, equal in role and text; null
    counts as empty. Its columns: ``key`` and ``parent`` (null for the root,
    the empty sequence), ``depth``, ``conv`` (the smallest conversation that
    begins so), ``parent_conv``, ``n_convs``, ``n_children``, ``n_leaves``
    (childless nodes below, or itself) and ``saved``, the characters of turns
    below that need no storing or reading again, as an earlier conversation has
    them. The second table has ``key`` and ``conv``.

    Turns are ordered by ``turn``, null first; equal numbers and repeated rows
    follow each other in a fixed order. ``conversations`` may list ids that have
    no turns and end at the root. Rows without a conversation are left out, and
    without any conversation there is no node, not even the root.
    """
    said = turns.where(F.col(f"`{conversation}`").isNotNull())
    who, what = (F.coalesce(F.col(f"`{c}`"), F.lit("")) for c in (role, text))
    blocks = materialize(_blocks(said.select(
        F.col(f"`{conversation}`").alias("conv"), F.col(f"`{turn}`").alias("turn"),
        F.xxhash64(who, what).alias("one"), F.xxhash64(what, who, F.lit(1)).alias("two"),
        F.char_length(what).cast("long").alias("chars"))))
    known = blocks.select("conv").distinct()
    listed = known if conversations is None else known.union(conversations.select(
        F.col(f"`{conversation}`").alias("conv")).where("conv IS NOT NULL")).distinct()
    listed = materialize(listed)

    distinct = materialize(blocks.groupBy("before", "after").agg(
        F.count("*").alias("n_convs"), F.min("conv").alias("conv"), F.first("steps").alias("steps")))
    branches = materialize(distinct.groupBy("before").agg(F.count("*").alias("branches")))
    distinct = materialize(distinct.join(branches, "before"))
    root = listed.agg(F.count("*").alias("n_convs"), F.min("conv").alias("conv")).where("n_convs > 0")
    nodes = materialize(
        _by_turn(distinct, F.sum("n_convs").alias("n_convs"), F.min("conv").alias("conv"))
        .unionByName(root.select(F.lit(0).cast("long").alias("depth"), F.expr(ROOT).alias("key"),
                                 F.lit(None).cast("struct<a: bigint, b: bigint>").alias("parent"),
                                 F.lit(0).cast("long").alias("chars"), "n_convs", "conv")))
    children = materialize(nodes.where("depth > 0").groupBy(F.col("parent").alias("key"))
                                .agg(F.count("*").alias("n_children")))
    nodes = materialize(nodes.join(children, "key", "left").fillna(0, ["n_children"])
                             .withColumn("saved", (F.col("n_convs") - 1) * F.col("chars")))

    # A conversation owns the nodes whose smallest one it is: its own last stretch. What lies
    # below a node is what its conversations own, less what the smallest owns further up.
    owned = materialize(nodes.groupBy("conv").agg(
        F.sum("saved").alias("below"), F.max(F.expr("int(n_children = 0)")).alias("n_leaves")))
    sums = [F.sum("below").alias("below"), F.sum("n_leaves").alias("n_leaves")]
    held = materialize(blocks.select("conv", "before", "after").join(owned, "conv")
                             .groupBy("before", "after").agg(*sums))
    below = (_by_turn(distinct.select("before", "after", "branches", "steps")
                              .join(held, ["before", "after"]), *sums)
             .select("key", "below", "n_leaves")
             .unionByName(owned.agg(*sums).select(F.expr(ROOT).alias("key"), "below", "n_leaves")))
    above = _before(nodes, "depth", ["saved"], F.sum, Column.__add__)
    parents = nodes.select(F.col("key").alias("parent"), F.col("conv").alias("parent_conv"))
    trie = (materialize(above.join(materialize(below), "key"))
            .join(parents, "parent", "left")
            .select("key", "parent", "depth", "conv", "parent_conv", "n_convs", "n_children", "n_leaves",
                    (F.col("below") - F.col("saved_before")).alias("saved")))
    ends = blocks.where("last").select(F.col("after").alias("key"), "conv").unionByName(
        listed.join(known, "conv", "left_anti").select(F.expr(ROOT).alias("key"), "conv"))
    return trie, ends


def list_digests(members: DataFrame) -> DataFrame:
    """``key`` and ``sha256`` of the ascending, comma-joined ``conv`` of each key.

    Long lists become text piece by piece in many tasks; only the digest runs
    over the pieces of a key in order, and it holds one piece at a time.
    """
    numbers = F.transform(F.array_sort(F.collect_list("conv")), lambda c: c.cast("string"))
    pieces = (numbered(materialize(members), "key", ["conv"])
              .groupBy("key", F.expr(f"_position div {PIECE}").alias("piece"))
              .agg(F.array_join(numbers, ",").alias("text"))
              .select("key.a", "key.b", "piece", "text"))

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, state = None, None
        for batch in batches:
            done = []
            for a, b, text in zip(batch["a"], batch["b"], batch["text"]):
                if (a, b) == key:
                    state.update(b",")
                else:
                    if state:
                        done.append((*key, state.hexdigest()))
                    key, state = (a, b), hashlib.sha256()
                state.update(text.encode())
            yield pd.DataFrame(done, columns=["a", "b", "sha256"])
        if state:
            yield pd.DataFrame([(*key, state.hexdigest())], columns=["a", "b", "sha256"])

    return (materialize(pieces).repartition("a", "b").sortWithinPartitions("a", "b", "piece")
            .mapInPandas(digests, "a long, b long, sha256 string")
            .select(F.struct("a", "b").alias("key"), "sha256"))


def trie_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every node of the trie, with a digest of the conversations that end there."""
    trie, ends = conversation_trie(turns, conversations)
    nothing = F.sha2(F.lit("").cast("binary"), 256)
    return (trie.join(materialize(list_digests(ends)), "key", "left")
                .select(F.col("conv").alias("conv_id"), "depth",
                        F.col("parent_conv").alias("parent_conv_id"), "n_convs", "n_children",
                        "n_leaves", F.col("saved").alias("saved_tokens"),
                        F.coalesce("sha256", nothing).alias("ends_sha256")))
