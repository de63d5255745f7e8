"""Near-duplicate documents by min-max hashing of word shingles.

A document's signature keeps both the smallest and the largest value of its
shingles under each permutation, so one pass of hashing gives two independent
samples. Documents that agree on a band of the signature are candidates;
counting the common shingles of the full sets decides.

Copies with equal sets count as one document throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm.linking import linked_groups, shared_buckets
from candlewick.session import materialize, prepare
from candlewick.sources.tables import read_table

#: Bands and values in a band: of two documents that share 85 % of their
#: shingles, one pair in forty million agrees on no band; at 80 %, one in 150,000.
BANDS, ROWS = 30, 5

#: 64-bit words of the parity sketches that rule out unlike pairs.
PARITY = 16

_MIX = np.uint64(0x9E3779B97F4A7C15)
_PERMUTATIONS = np.random.default_rng(17).integers(
    1, 1 << 63, BANDS * ROWS // 2, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class _WordHashes(dict):
    """64-bit hashes of the words a worker has met lately."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 500_000:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


_HASHES = _WordHashes()


def shingle_hashes(text: str | None, size: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``size`` words; a shorter text is one run."""
    words = (text or "").encode("utf-8").lower().split()
    values = np.fromiter(map(_HASHES.__getitem__, words), np.uint64, len(words))
    if not len(values):
        return values
    size = min(size, len(values))
    runs = len(values) - size + 1
    mixed = np.full(runs, size, np.uint64)
    for k in range(size):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * _MIX + values[k:k + runs]
    mixed = (mixed ^ (mixed >> np.uint64(32))) * _MIX
    return np.unique(mixed ^ (mixed >> np.uint64(29)))


def band_keys(hashes: np.ndarray) -> np.ndarray:
    """One key per band of the min-max signature."""
    low = np.full(len(_PERMUTATIONS), np.iinfo(np.uint64).max, np.uint64)
    high = np.zeros_like(low)
    for start in range(0, len(hashes), 512):
        permuted = hashes[start:start + 512, None] * _PERMUTATIONS
        np.minimum(low, permuted.min(axis=0), out=low)
        np.maximum(high, permuted.max(axis=0), out=high)
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in np.concatenate([low, high]).reshape(ROWS, BANDS):
        keys = (keys ^ (keys >> np.uint64(31))) * _MIX + column
    return (keys ^ (keys >> np.uint64(32))).view(np.int64)


def _parity(hashes: np.ndarray) -> np.ndarray:
    """Whether an odd number of hashes falls on each of 1024 bits."""
    bits = np.bincount((hashes >> np.uint64(54)).astype(np.int64), minlength=64 * PARITY) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.int64)


def _sketch(size: int):
    @F.pandas_udf("n long, digest binary, keys array<long>")
    def sketch(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for hashes in (shingle_hashes(text, size) for text in texts):
                rows.append((len(hashes), xxhash.xxh3_128_digest(hashes.tobytes()),
                             band_keys(hashes) if len(hashes) else []))
            yield pd.DataFrame(rows, columns=["n", "digest", "keys"])
    return sketch


def _sets(size: int):
    @F.pandas_udf("hashes array<long>, parity array<long>")
    def sets(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = [shingle_hashes(text, size) for text in texts]
            yield pd.DataFrame({"hashes": [x.view(np.int64) for x in found],
                                "parity": [_parity(x) for x in found]})
    return sets


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 5,
                    percent: int = 80) -> DataFrame:
    """Groups of documents that share ``percent`` of their ``shingle``-word runs.

    One row per row of ``docs``: its ``key``, ``n_shingles``, ``component_id``
    (the smallest key reachable over links, itself included) and ``kept``,
    true for one document of each group. Similarity is common over all
    distinct shingles, ASCII letters in lower case. A text without words is
    linked with nothing. Rows that share a key count as one document with
    the links of all its texts; rows without a key stay by themselves, kept
    and without a component. Other columns are ignored.
    """
    rows = docs.select(F.col(f"`{key}`").alias("node"), F.col(f"`{text}`").alias("text"))
    sketched = materialize(rows.select("node", _sketch(shingle)("text").alias("s"))
                               .select("node", "s.*"))
    usable = sketched.where("n > 0 AND node IS NOT NULL")
    copies = materialize(usable.groupBy("digest").agg(F.min("node").alias("first")))
    leads = usable.join(copies.withColumnRenamed("first", "node"), ["digest", "node"])
    members = shared_buckets(leads.select("node", F.explode("keys").alias("key")))
    alone = materialize(members.select("node").distinct())
    sets = materialize(rows.join(alone, "node").select("node", _sets(shingle)("text").alias("s"))
                           .select("node", "s.*"))
    groups = linked_groups(members, sets, percent).withColumnRenamed("node", "first")
    placed = materialize(copies.join(groups, "first", "left")
                               .select("digest", F.coalesce("component", "first").alias("group")))
    return (sketched.join(placed, "digest", "left")
            .withColumn("component_id", F.when(F.col("node").isNotNull(),
                                               F.coalesce("group", "node")))
            .select(F.col("node").alias(key), F.col("n").alias("n_shingles"), "component_id",
                    F.coalesce(F.col("node") == F.col("component_id"), F.lit(True)).alias("kept")))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word runs."""
    docs = read_table(prepare(spark), data_dir, "documents")
    return near_duplicates(docs, shingle=3, percent=85)
