"""What the learned text classifiers share: training samples, splits and word scores."""

from __future__ import annotations

import re
import sys
from collections.abc import Callable, Sequence
from itertools import groupby
from unicodedata import category

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words: runs of letters of any script with their marks, longer ones in parts of 40 characters.
LETTER_RUNS = r"\p{L}[\p{L}\p{M}]{0,39}"


def _letter_pattern(last: int) -> re.Pattern:
    """The same for ``re``, which has no classes by category, with letters up to code point ``last``."""
    def of_category(kinds: str) -> str:
        found = groupby(range(last + 1), lambda c: category(chr(c))[0] in kinds)
        runs = [list(run) for known, run in found if known]
        return "".join(f"\\U{run[0]:08x}-\\U{run[-1]:08x}" for run in runs)

    return re.compile(f"[{of_category('L')}][{of_category('LM')}]{{0,39}}")


#: Classes without characters past the first 65,536 are six times as fast.
LETTERS, ALL_LETTERS = _letter_pattern(0xFFFF), _letter_pattern(sys.maxunicode)


def letter_runs(text: str) -> list[str]:
    """The words of a text, cut like :data:`LETTER_RUNS`."""
    beyond = len(text.encode("utf-16-le", "surrogatepass")) > 2 * len(text)
    return (ALL_LETTERS if beyond else LETTERS).findall(text)


#: Words a worker keeps scores of, unless a model says otherwise.
REMEMBERED_WORDS = 500_000


def fold(key: str, folds: int) -> Column:
    """Fold of a row by the CRC-32 of its key, written as text; null keys fall into fold 0."""
    return F.coalesce(F.crc32(F.col(f"`{key}`").cast("string").cast("binary")), F.lit(0)) % folds


def bounded_sample(rows: DataFrame, label: str, per_label: int, seed: int = 7) -> DataFrame:
    """About ``per_label`` rows of each label, or all where there are fewer.

    A digest of the row decides, so the sample doesn't depend on how the rows
    are stored. One count per label comes to the driver, so this is for labels
    of few values; rows without a label are left out.
    """
    known = rows.where(F.col(label).isNotNull())
    counts = {r[0]: r[1] for r in known.groupBy(label).count().collect()}
    parts = 1 << 30
    share = F.lit(0)
    for value, n in counts.items():
        share = F.when(F.col(label) == F.lit(value), min(parts, parts * per_label // n)).otherwise(share)
    return known.where(F.pmod(F.xxhash64(F.lit(seed), *known.columns), F.lit(parts)) < share)


def labelled_words(rows: DataFrame, text: str, label: str) -> DataFrame:
    """How often each lower-case word occurs under each label."""
    words = F.explode(F.regexp_extract_all(F.lower(F.col(text)), F.lit(LETTER_RUNS), F.lit(0)))
    return (rows.select(F.col(label).alias("label"), words.alias("word"))
                .groupBy("word", "label").agg(F.count("*").alias("n")))


class WordScores(dict):
    """Scores by word, worked out at a word's first use and remembered.

    Maps a word to its row of ``table``. The object is broadcast empty and
    stays with the worker, so later tasks find the words of earlier ones.
    """

    def __init__(self, score: Callable[[str], Sequence[float]], width: int,
                 remembered: int = REMEMBERED_WORDS):
        super().__init__()
        self.score, self.table, self.remembered = score, np.empty((1024, width)), remembered

    def __missing__(self, word: str) -> int:
        row = len(self)
        if row == len(self.table):
            self.table = np.concatenate([self.table, np.empty_like(self.table)])
        self.table[row] = self.score(word)
        self[word] = row
        return row

    def of(self, text: str | None) -> np.ndarray:
        """One row of scores for each word of a text."""
        if len(self) > self.remembered:
            # Frequent words come early; of the later ones most are never seen again.
            while len(self) > self.remembered // 2:
                self.popitem()
        words = letter_runs((text or "").lower())
        rows = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        return self.table[rows]
