"""Finding benchmark passages in a corpus by Wu-Manber multi-pattern search.

The benchmark's test strings are runs of ten words. The search runs over
words rather than letters: its alphabet is the words themselves, a block is
two adjacent ones. For every block the shift table tells how far the search
may jump because no test string can end any sooner; where it may not jump,
the block selects the few test strings that end in it, and comparing the
words confirms an occurrence. Most of a clean text is jumped over.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from string import ascii_lowercase, ascii_uppercase

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick.session import materialize, prepare
from candlewick.sources.tables import read_table

#: Words of a test string.
WINDOW = 10

#: Benchmark text searched for in one pass over the corpus; its tables, some
#: tens of times as large, are held by every task.
PASS_BYTES = 1 << 20

#: ASCII characters that separate words; digits, letters and everything beyond ASCII make them up.
SEPARATORS = bytes(c for c in range(128) if not chr(c).isalnum())
#: Lowers ASCII letters only and blanks the separators.
_PLAIN = bytes.maketrans(ascii_uppercase.encode() + SEPARATORS,
                         ascii_lowercase.encode() + b" " * len(SEPARATORS))


def words_of(text: str | None) -> list[bytes]:
    """The words in UTF-8, where one table look-up a byte does for texts in any script."""
    return (text or "").encode().translate(_PLAIN).split()


def windows_of(words: list[bytes], size: int = WINDOW) -> Iterable[tuple[bytes, ...]]:
    """Every run of ``size`` words; a shorter text is one run, an empty one none."""
    if not words:
        return []
    return (tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1)))


class WuManber:
    """Searches word lists for many word sequences at once."""

    def __init__(self, patterns: Iterable[tuple[bytes, ...]]):
        patterns = set(patterns)
        self.reach = min(map(len, patterns))          # words in the search window
        self.block = min(2, self.reach)
        self.shift: dict[tuple[bytes, ...], int] = {}
        # Patterns by the block their first ``reach`` words end in, then by first block.
        self.buckets: dict[tuple, dict[tuple, list]] = {}
        for pattern in patterns:
            for stop in range(self.block, self.reach + 1):
                block = pattern[stop - self.block:stop]
                self.shift[block] = min(self.shift.get(block, self.reach), self.reach - stop)
            last = pattern[self.reach - self.block:self.reach]
            bucket = self.buckets.setdefault(last, {})
            bucket.setdefault(pattern[:self.block], []).append(pattern)

    def find(self, words: list[bytes]) -> Iterator[tuple[int, tuple[bytes, ...]]]:
        """Start and pattern of every occurrence, in order of start."""
        reach, block, far = self.reach, self.block, self.reach - self.block + 1
        shift, stop, size = self.shift.get, self.reach, len(words)
        while stop <= size:
            last = tuple(words[stop - block:stop])
            jump = shift(last, far)
            if jump:
                stop += jump
                continue
            start = stop - reach
            for pattern in self.buckets[last].get(tuple(words[start:start + block]), ()):
                if tuple(words[start:start + len(pattern)]) == pattern:
                    yield start, pattern
            stop += 1


def _searchers(items: list[tuple[object, str]], window: int):
    """Items by test string, and one searcher for full windows and one for short items.

    A single short item would shorten every jump of a common searcher.
    """
    owners: dict[tuple[bytes, ...], set] = defaultdict(set)
    for item, text in items:
        for pattern in windows_of(words_of(text), window):
            owners[pattern].add(item)
    full = [p for p in owners if len(p) == window]
    short = [p for p in owners if len(p) < window]
    return owners, [WuManber(group) for group in (full, short) if group]


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, text: str = "text",
                   item_id: str = "item_id", item_text: str = "text", window: int = WINDOW,
                   pass_bytes: int = PASS_BYTES) -> DataFrame:
    """``docs`` with the benchmark passages found in their whole texts.

    Adds ``n_words``, ``hit_spans`` (first word and the one after the last of
    each stretch covered by test strings, which may overlap) and ``hit_items``
    (ids, as text, of the items they come from, sorted as text). A null or
    empty text has no words and no hits; items without words match nothing,
    and an item without an id marks words but is not listed. Repeated items
    count once, repeated documents keep their rows. Columns of these names
    are replaced.

    The benchmark goes to every task, so its size is checked: a larger one is
    searched for in several passes over the corpus, each stored before the
    next one starts.
    """
    found = T.StructType([
        T.StructField("n_words", T.LongType(), False),
        T.StructField("spans", T.ArrayType(T.ArrayType(T.LongType())), False),
        T.StructField("items", T.ArrayType(T.StringType()), False)])
    items = benchmark.select(F.col(f"`{item_id}`").cast("string").alias("item"),
                             F.col(f"`{item_text}`").alias("passage")).where("passage IS NOT NULL")
    size = items.agg(F.sum(F.octet_length("passage"))).first()[0] or 0
    passes = max(1, math.ceil(size / pass_bytes))

    def search(part: int):
        # Rows of one pass: about ``pass_bytes`` of text, dealt by its digest.
        own = items.where(F.pmod(F.xxhash64("passage"), F.lit(passes)) == part)
        shared = docs.sparkSession.sparkContext.broadcast(
            _searchers([tuple(r) for r in own.collect()], window))

        @F.pandas_udf(found)
        def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            owners, searchers = shared.value
            for texts in batches:
                rows = []
                for words in map(words_of, texts):
                    hits = sorted((start, start + len(pattern), pattern)
                                  for searcher in searchers
                                  for start, pattern in searcher.find(words))
                    spans: list[list[int]] = []
                    for start, stop, _ in hits:
                        if spans and start <= spans[-1][1]:
                            spans[-1][1] = max(spans[-1][1], stop)
                        else:
                            spans.append([start, stop])
                    owned = {item for p in {p for _, _, p in hits} for item in owners[p]}
                    rows.append((len(words), spans, sorted(owned - {None})))
                yield pd.DataFrame(rows, columns=["n_words", "spans", "items"])

        return scan(F.col(f"`{text}`"))

    own_columns = ["n_words", "hit_spans", "hit_items"]
    out = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c not in own_columns],
                      search(0).alias("_hits"))
    for part in range(1, passes):
        out = materialize(out).withColumn("_more", search(part)).withColumn("_hits", F.struct(
            F.col("_hits.n_words").alias("n_words"),
            F.concat("_hits.spans", "_more.spans").alias("spans"),
            F.array_sort(F.array_union("_hits.items", "_more.items")).alias("items"),
        )).drop("_more")
    return (out.withColumn("n_words", F.col("_hits.n_words"))
               .withColumn("hit_spans", F.transform(
                   "_hits.spans", lambda s: F.struct(s[0].alias("start"), s[1].alias("stop"))))
               .withColumn("hit_items", F.col("_hits.items")).drop("_hits"))


def words_hit(spans: str = "hit_spans"):
    """Words covered by at least one of the spans."""
    ordered = F.array_sort(F.col(spans))
    start = F.struct(F.lit(0).cast("long").alias("hit"), F.lit(0).cast("long").alias("stop"))
    return F.aggregate(ordered, start, lambda done, s: F.struct(
        (done.hit + F.greatest(F.lit(0), s.stop - F.greatest(s.start, done.stop))).alias("hit"),
        F.greatest(done.stop, s.stop).alias("stop")), lambda done: done.hit)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats benchmark passages, and how many items it touches."""
    prepare(spark)
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = benchmark_hits(docs, read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", words_hit().alias("n_hit"),
        F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"),
        (F.size("hit_spans") > 0).alias("contaminated"), "hit_items")
