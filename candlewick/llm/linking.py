"""From candidate buckets to groups of alike sets, without comparing every pair.

Of a group of near copies each member first meets one other of its buckets;
from then on only members of different groups are candidates. No pair that
could join two groups is left out, so the groups are those that comparing all
pairs within the buckets would give.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.llm.components import connected_components
from candlewick.session import keep_results, materialize


def shared_buckets(keys: DataFrame) -> DataFrame:
    """``key``, ``node`` and ``hub`` (the bucket's smallest node) of buckets with several nodes.

    A node may be listed in a bucket more than once; it comes back once.
    """
    buckets = materialize(keys.groupBy("key").agg(F.min("node").alias("hub"),
                                                  F.max("node").alias("last"))
                              .where("hub != last").select("key", "hub"))
    return materialize(keys.join(buckets, "key").distinct())


def _linked(common: Column, first: Column, second: Column, percent: int) -> Column:
    """Whether sets of these sizes are ``percent`` alike, in whole numbers."""
    return common * (100 + percent) >= (first + second) * percent


def _common(percent: int) -> Callable[[Column, Column], Column]:
    """The test whether two arrays of distinct hashes are ``percent`` alike."""
    return lambda a, b: _linked(F.size(F.array_intersect(a, b)), F.size(a), F.size(b), percent)


def _different(a: str, b: str) -> Column:
    """How many bits of two parity sketches differ; the longer one is folded to the shorter.

    Sketches have as many words as some power of two. One word of a folded
    sketch is that of both halves, under exclusive or.
    """
    def folded(words: str) -> Column:
        half = (F.size(words) / 2).cast("int")
        return F.zip_with(F.slice(words, F.lit(1), half), F.slice(words, half + 1, half),
                          lambda x, y: x.bitwiseXOR(y))

    def bits(x: Column, y: Column) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda v, w: F.bit_count(v.bitwiseXOR(w))), F.lit(0),
                           lambda total, n: total + n)

    return (F.when(F.size(a) > F.size(b), bits(folded(a), F.col(b)))
             .when(F.size(a) < F.size(b), bits(F.col(a), folded(b)))
             .otherwise(bits(F.col(a), F.col(b))))


def _may_be_alike(percent: int, different: Column) -> Column:
    """Whether sizes and sketches of the sets a and b allow them to be alike.

    The sketches differ in at most as many bits as the sets do in members.
    """
    sizes = F.col("a.n") + F.col("b.n")
    return (_linked(F.least("a.n", "b.n"), F.col("a.n"), F.col("b.n"), percent)
            & (different * (100 + percent) <= sizes * (100 - percent)))


def _confirm(pairs: DataFrame, sets: DataFrame, alike: Callable[[Column, Column], Column]) -> DataFrame:
    """Those of the pairs whose full sets are alike."""
    whole = pairs
    for end in ("a", "b"):
        whole = whole.join(sets.select(F.col("node").alias(end), F.col("hashes").alias(f"{end}_set")),
                           end)
    return materialize(whole.where(alike(F.col("a_set"), F.col("b_set"))).select("a", "b"))


def _joined(groups: DataFrame, links: DataFrame) -> DataFrame:
    """The groups after more links; what linked their members before need not be read again."""
    return connected_components(groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
                                      .unionByName(links))


def _between_groups(members: DataFrame, sets: DataFrame, groups: DataFrame, percent: int,
                    meeting: int | None = None) -> DataFrame:
    """Pairs that share a bucket, lie in different groups and may be alike.

    In a bucket, every document outside its first group meets all documents of
    other groups, unless their sizes or sketches rule the pair out.
    In a numbered ``meeting`` they only meet one member of the first group and
    one from outside it, others each time, so a second large group of the
    bucket comes together as well.
    """
    placed = materialize(members.join(groups, "node", "left")
                                .select("key", "node", F.coalesce("component", "node").alias("group")))
    split = materialize(placed.groupBy("key").agg(F.min("group").alias("main"),
                                                  F.max("group").alias("last"))
                              .where("main != last").select("key", "main"))
    placed = materialize(placed.join(split, "key").join(
        sets.select("node", "n", "parity"), "node"))
    a, b = placed.where("group != main").alias("a"), placed.alias("b")
    if meeting is not None:
        drawn = F.min(F.struct(F.xxhash64("node", F.lit(meeting)).alias("draw"), "node", "group", "n",
                               "parity"))
        b = materialize(placed.groupBy("key", F.expr("group = main")).agg(drawn.alias("one"))
                              .select("key", "one.*")).alias("b")
    different = _different("a.parity", "b.parity")
    may_be = (F.col("a.group") != F.col("b.group")) & _may_be_alike(percent, different)
    return (a.join(b, (F.col("a.key") == F.col("b.key")) & may_be)
             .select(F.col("a.node").alias("a"), F.col("b.node").alias("b"),
                     F.col("b.group").alias("group"), (different / (F.col("a.n") + F.col("b.n"))).alias("distance")))


def linked_groups(members: DataFrame, sets: DataFrame, percent: int, meetings: int = 0,
                  alike: Callable[[Column, Column], Column] | None = None) -> DataFrame:
    """``node`` and ``component`` of every node linked with another.

    ``members`` come from :func:`shared_buckets`. ``sets`` holds for each of
    their nodes the distinct ``hashes`` of its set and a ``parity`` sketch:
    whether an odd number of hashes falls on each of its bits. Sets are linked that are ``percent`` alike, the
    common ones measured against all. Where groups of thousands of near copies
    are usual, some ``meetings`` first join most of each group in linear time.
    With a test ``alike`` of its own, ``hashes`` may hold what the sets are made
    from, and ``n`` their sizes.
    """
    if alike is None:
        alike, sets = _common(percent), sets.withColumn("n", F.size("hashes"))
    met = members.where("node != hub").groupBy(F.col("node").alias("a")).agg(F.min("hub").alias("b"))
    sketched = sets.select("node", "n", "parity")
    met = (met.join(sketched.alias("a"), F.col("a") == F.col("a.node"))
              .join(sketched.alias("b"), F.col("b") == F.col("b.node"))
              .where(_may_be_alike(percent, _different("a.parity", "b.parity"))).select("a", "b"))
    [groups] = keep_results(lambda: [connected_components(_confirm(met, sets, alike))])

    def after(choose: Callable[[DataFrame], DataFrame], meeting: int | None = None) -> DataFrame:
        pairs = choose(_between_groups(members, sets, groups, percent, meeting))
        return _joined(groups, _confirm(pairs, sets, alike))

    def every(pairs: DataFrame) -> DataFrame:
        return pairs.select("a", "b").distinct()

    def likeliest(pairs: DataFrame) -> DataFrame:
        return (pairs.groupBy("a", "group").agg(F.min(F.struct("distance", "b")).alias("best"))
                     .select("a", "best.b"))

    for number in range(meetings):
        [groups] = keep_results(lambda: [after(every, number)])
    # First the likeliest pair between a node and each other group, then all that remain.
    [groups] = keep_results(lambda: [after(likeliest)])
    return keep_results(lambda: [after(every)])[0]
