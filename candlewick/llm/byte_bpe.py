"""Byte-level BPE encoding and decoding of a text column.

Each text is cut into pieces by the tokenizer's split pattern, and the byte
pairs of a piece are merged in the order of their ranks. A segment tree over
the byte positions keeps the leftmost pair of the lowest rank at its root, so
a merge costs a few updates of logarithmic depth: a piece of n bytes takes
n log n steps however long it is, where rescanning it for every merge would
take n squared.

Token ids travel as packed little-endian 32-bit integers, the layout training
shards use; four bytes per token, whatever the text.
"""

from __future__ import annotations

import base64
import os
import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.session import prepare
from candlewick.sources.tables import read_table

#: How the vocabulary's texts were cut into pieces before merging.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")

#: The largest vocabulary file handed to every executor; known ones take a few MB.
MAX_VOCABULARY_BYTES = 64 << 20

#: Pieces a worker remembers, and the longest piece worth remembering.
REMEMBERED_PIECES, REMEMBERED_BYTES = 1_000_000, 64

_NO_PAIR = 1 << 62


def default_vocabulary() -> str:
    """The multilingual rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to id, from lines of base64 text and rank."""
    if os.path.getsize(path) > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is too large for a vocabulary that every task holds")
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank)
                for token, rank in (line.split() for line in lines if line.strip())}


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one piece."""
    if piece in ranks:
        return [ranks[piece]]
    size = len(piece)
    leaves = 1 << max(size - 1, 1).bit_length()
    end = list(range(1, size + 1))            # where the part starting here ends
    before = list(range(-1, size - 1))        # start of the live part on the left

    def pair(start: int) -> int:
        """Rank and position of the pair that starts here, as one ordered number."""
        middle = end[start]
        if middle >= size:
            return _NO_PAIR
        rank = ranks.get(piece[start:end[middle]])
        return _NO_PAIR if rank is None else rank * leaves + start

    tree = [_NO_PAIR] * (2 * leaves)
    tree[leaves:leaves + size] = [pair(start) for start in range(size)]
    for node in range(leaves - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])

    def update(start: int, value: int) -> None:
        node = leaves + start
        tree[node] = value
        while node > 1:
            node >>= 1
            least = min(tree[2 * node], tree[2 * node + 1])
            if tree[node] == least:
                break
            tree[node] = least

    while tree[1] != _NO_PAIR:
        left = tree[1] % leaves
        right = end[left]
        end[left] = end[right]
        if end[left] < size:
            before[end[left]] = left
        update(right, _NO_PAIR)
        update(left, pair(left))
        if before[left] >= 0:
            update(before[left], pair(before[left]))

    ids, start = [], 0
    while start < size:
        ids.append(ranks[piece[start:end[start]]])
        start = end[start]
    return ids


class PieceIds(dict):
    """Packed ids by piece; a new piece is merged once and remembered while there is room.

    It is broadcast empty and stays with the worker from task to task.
    """

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks

    def __missing__(self, piece: str) -> bytes:
        ids = merge_piece(piece.encode("utf-8"), self.ranks)
        ids = struct.pack(f"<{len(ids)}I", *ids)
        if len(piece) <= REMEMBERED_BYTES:
            if len(self) >= REMEMBERED_PIECES:
                self.clear()
            self[piece] = ids
        return ids


def encode(df: DataFrame, ranks_path: str, text: str = "text", ids: str = "token_ids",
           pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``df`` with the packed token ids of its ``text`` column in ``ids``.

    Control strings in a text are ordinary text. A null text has no tokens,
    like an empty one. A column already named ``ids`` is replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(PieceIds(read_ranks(ranks_path)))

    @F.pandas_udf("binary")
    def pack(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pieces, split = shared.value, regex.compile(pattern).findall
        for texts in batches:
            yield pd.Series([b"".join(map(pieces.__getitem__, split(x or ""))) for x in texts],
                            dtype=object)

    return df.withColumn(ids, pack(F.col(f"`{text}`")))


def decode(df: DataFrame, ranks_path: str, ids: str = "token_ids",
           decoded: str = "decoded") -> DataFrame:
    """``df`` with the bytes that the packed ids stand for; null ids give no bytes."""
    shared = df.sparkSession.sparkContext.broadcast(
        {rank: token for token, rank in read_ranks(ranks_path).items()})

    @F.pandas_udf("binary")
    def unpack(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokens = shared.value
        for packed in batches:
            yield pd.Series([
                b"".join(map(tokens.__getitem__, np.frombuffer(x or b"", "<u4").tolist()))
                for x in packed], dtype=object)

    return df.withColumn(decoded, unpack(F.col(f"`{ids}`")))


def token_count(ids: str = "token_ids"):
    """Tokens in a column of packed ids."""
    return (F.length(F.col(f"`{ids}`")) / 4).cast("long")


def document_tokens(spark: SparkSession, data_dir: str,
                    ranks_path: str | None = None) -> DataFrame:
    """Token count and digests of every document, encoded and decoded again.

    ``decoded_sha256`` equals the digest of the text itself when the round
    trip loses nothing.
    """
    path = ranks_path or default_vocabulary()
    docs = read_table(prepare(spark), data_dir, "documents").select("doc_id", "text")
    coded = decode(encode(docs, path), path)
    return coded.select("doc_id", token_count().alias("n_tokens"),
                        F.sha2("token_ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
