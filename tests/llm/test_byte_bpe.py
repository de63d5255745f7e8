"""Encoding against the tiktoken library, and the round trip."""

import hashlib

import numpy as np
import pytest
import tiktoken

from candlewick.llm.byte_bpe import (
    SPLIT_PATTERN,
    decode,
    default_vocabulary,
    encode,
    merge_piece,
    read_ranks,
    token_count,
)

# Invented texts: empty, control strings, broken layout, several scripts, one long word.
TEXTS = [None, "", " ", "It's 42 degrees,\n\n  isn't it?", "<|endoftext|> is plain text",
         "Öffnungszeiten: 9–17 Uhr 🙂🙂", "こんにちは世界", "a" * 5000, "x y" * 3000,
         "\t\t tabs \x00 and ​ marks", "It's 42 degrees,\n\n  isn't it?"]


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(default_vocabulary())


def test_texts_are_encoded_as_by_tiktoken_and_decoded_whole(spark, ranks):
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                special_tokens={})
    df = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(TEXTS)],
                               "id int, text string, decoded string")
    path = default_vocabulary()
    rows = decode(encode(df, path), path).withColumn("n", token_count()).orderBy("id").collect()
    assert len(rows) == len(TEXTS)
    for row, text in zip(rows, TEXTS, strict=True):
        expected = library.encode_ordinary(text or "")
        assert np.frombuffer(row.token_ids, "<u4").tolist() == expected
        assert row.n == len(expected)
        assert bytes(row.decoded).decode() == (text or "")


def test_an_empty_table_stays_empty(spark):
    assert encode(spark.createDataFrame([], "text string"), default_vocabulary()).count() == 0


def test_merging_takes_the_leftmost_of_equal_pairs():
    ranks = {bytes([b]): b for b in range(256)} | {b"aa": 256, b"aab": 257}
    assert merge_piece(b"aaab", ranks) == [256, 97, 98]
    assert merge_piece(b"aabaa", ranks) == [257, 256]


def test_long_random_pieces_match_the_library(ranks):
    library = tiktoken.Encoding("own", pat_str=r"(?s).+", mergeable_ranks=ranks,
                                special_tokens={})
    for seed in range(20):
        letters = hashlib.sha256(str(seed).encode()).hexdigest() * 5
        piece = letters.translate(str.maketrans("0123456789", "etaoinshrl"))
        assert merge_piece(piece.encode(), ranks) == library.encode_ordinary(piece)
