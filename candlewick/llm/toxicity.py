"""Scoring texts for toxicity with two Kneser-Ney language models.

One model learns how toxic texts spell their words, the other ordinary ones.
Both count character sequences; where a sequence is rare, both fall back to
the same counts of how many contexts a shorter one continues, so rare
spellings count for neither side. Each word gets the difference of its two
log-likelihoods, and the most toxic passage of a few words, normalised by its
length, decides on the text: one insult weighs the same in a long text as in
a short one.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm.learning import WordScores, bounded_sample, fold, labelled_words
from candlewick.session import materialize, prepare
from candlewick.sources.tables import read_table

#: Training texts of each kind; they bound the size of the models.
TEXTS_PER_CLASS = 3_000

#: Characters of the longest sequence counted.
ORDER = 5

#: Taken off every count and given to shorter sequences.
DISCOUNT = 0.75

#: Words a worker keeps scores of. A score costs little here, and memory is shared by all workers.
REMEMBERED_WORDS = 100_000

#: Words of a passage.
PASSAGE = 3


class Backoff:
    """How likely a character follows others in words of either kind."""

    def __init__(self, grams: set[str]):
        self.shared: dict[str, float] = {"": 1 / 256}
        self.shared_left: dict[str, float] = {}
        self._share(grams)

    def _share(self, grams: set[str]) -> None:
        """Probabilities of shorter sequences by the number of characters they follow."""
        levels = []
        while grams:
            follows: dict[str, int] = defaultdict(int)
            for gram in grams:
                if len(gram) > 1:
                    follows[gram[1:]] += 1
            levels.append(follows)
            grams = set(follows)
        joined: dict[str, int] = defaultdict(int)
        for follows in levels:
            for gram, n in follows.items():
                joined[gram] = max(joined[gram], n)
        totals, kinds = defaultdict(int), defaultdict(int)
        for gram, n in joined.items():
            totals[gram[:-1]] += n
            kinds[gram[:-1]] += 1
        self.shared_left = {c: DISCOUNT * kinds[c] / n for c, n in totals.items()}
        for gram in sorted(joined, key=len):
            context = gram[:-1]
            self.shared[gram] = ((joined[gram] - DISCOUNT) / totals[context]
                                 + self.shared_left[context] * self.backoff(gram[1:]))

    def backoff(self, gram: str) -> float:
        """Common probability of a sequence's last character after the others."""
        weight = 1.0
        while gram not in self.shared:
            weight *= self.shared_left.get(gram[:-1], 1.0)
            gram = gram[1:]
        return weight * self.shared[gram]


class ClassModels:
    """Character models of toxic and ordinary words with a common backoff.

    Only the ratios of the two are kept, since every worker holds them: one
    for each sequence counted, and one for each context. After a context that
    is followed by something new, the common probability is part of both
    likelihoods and cancels out.
    """

    def __init__(self, counts: Iterable[tuple[str, float, float]]):
        """``counts``: sequences, each with its toxic and its ordinary occurrences."""
        counts = list(counts)
        sums, kinds = defaultdict(lambda: [0.0, 0.0]), defaultdict(lambda: [0, 0])
        for gram, *ns in counts:
            for k, n in enumerate(ns):
                sums[gram[:-1]][k] += n
                kinds[gram[:-1]][k] += n > 0
        left = {context: [DISCOUNT * kinds[context][k] / n if n else 1.0
                          for k, n in enumerate(total)] for context, total in sums.items()}
        common = Backoff({gram for gram, *_ in counts})
        self.new = {context: math.log(toxic / ordinary) for context, (toxic, ordinary) in left.items()}
        self.seen: dict[str, float] = {}
        for gram, *ns in counts:
            context, share = gram[:-1], common.backoff(gram[1:])
            toxic, ordinary = ((max(n - DISCOUNT, 0) / sums[context][k] if n else 0.0)
                               + left[context][k] * share for k, n in enumerate(ns))
            self.seen[gram] = math.log(toxic / ordinary)

    def ratio(self, gram: str) -> float:
        """Toxic less ordinary log-probability of a sequence's last character after the others."""
        found = self.seen.get(gram)
        return self.new.get(gram[:-1], 0.0) if found is None else found

    def score(self, word: str) -> tuple[float]:
        """Toxic less ordinary log-likelihood of a word."""
        text = f" {word} "
        return (sum(self.ratio(text[max(0, stop - ORDER):stop]) for stop in range(2, len(text) + 1)),)


class ToxicityModel:
    """The two language models and the line that turns their difference into a score."""

    def __init__(self, models: ClassModels, slope: float = 1.0, shift: float = 0.0):
        self.words = WordScores(models.score, 1, REMEMBERED_WORDS)
        self.slope, self.shift = slope, shift

    def difference(self, text: str | None) -> float:
        """Length-normalised log-likelihood difference of the most toxic passage."""
        scores = self.words.of(text)[:, 0]
        if not len(scores):
            return 0.0
        size = min(PASSAGE, len(scores))
        sums = np.concatenate([[0.0], np.cumsum(scores)])
        return float((sums[size:] - sums[:-size]).max() / size)


def _line(x: np.ndarray, toxic: np.ndarray, rounds: int = 50) -> tuple[float, float]:
    """Slope and shift of a logistic curve, both kinds of text weighing the same."""
    spread = x.std() or 1.0
    z = np.stack([(x - x.mean()) / spread, np.ones_like(x)], 1)
    weight = np.where(toxic, 0.5 / max(toxic.mean(), 1e-9), 0.5 / max(1 - toxic.mean(), 1e-9))
    line = np.zeros(2)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(z @ line, -30, 30)))
        slope = z.T @ (weight * (toxic - p)) - 0.01 * line
        curve = (z * (weight * p * (1 - p))[:, None]).T @ z + 0.01 * np.eye(2)
        line += np.linalg.solve(curve, slope)
    return line[0] / spread, line[1] - line[0] * x.mean() / spread


def train_toxicity(labelled: DataFrame, text: str = "text", toxic: str = "toxic",
                   per_class: int = TEXTS_PER_CLASS) -> ToxicityModel:
    """Fit the models on about ``per_class`` texts of each kind.

    Three quarters of the texts, chosen by their digest, teach the language
    models; the others, which the models have not seen, set the line between
    the kinds. Rows without text or label teach nothing. If one kind is
    missing, no text is scored above 0.5.
    """
    rows = bounded_sample(labelled.select(F.col(f"`{text}`").alias("text"),
                                          F.col(f"`{toxic}`").cast("int").alias("toxic"))
                          .where("text IS NOT NULL AND toxic IN (0, 1)"), "toxic", per_class)
    rows = rows.withColumn("tuning", F.pmod(F.xxhash64("text"), F.lit(4)) == 0)
    rows = materialize(rows)
    words = labelled_words(rows.where("NOT tuning"), "text", "toxic")
    padded = F.concat(F.lit(" "), "word", F.lit(" "))
    grams = F.explode(F.transform(F.sequence(F.lit(2), F.length(padded)), lambda stop: F.substr(
        padded, F.greatest(stop - ORDER + 1, F.lit(1)), F.least(stop, F.lit(ORDER)))))
    counts = (words.select("label", "n", grams.alias("gram")).groupBy("gram")
                   .agg(F.sum(F.expr("if(label = 1, n, 0)")).cast("double").alias("toxic"),
                        F.sum(F.expr("if(label = 0, n, 0)")).cast("double").alias("ordinary")))
    model = ToxicityModel(ClassModels(counts.toPandas().itertuples(index=False, name=None)))
    tuning = (rows.where("tuning").select("toxic", _difference(rows, model)("text").alias("x"))
                  .toPandas())
    if tuning["toxic"].nunique() == 2:
        model.slope, model.shift = _line(tuning["x"].to_numpy(), tuning["toxic"].to_numpy() == 1)
    else:
        model.slope, model.shift = 0.0, -1.0
    return model


def _difference(df: DataFrame, model: ToxicityModel):
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def difference(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(shared.value.difference, na_action=None).astype(float)

    return difference


def score_toxicity(df: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``df`` with ``score`` (0 to 1, higher is likelier toxic) and ``predicted`` (1 from 0.5).

    Whole texts are read; a null text and one without letters are scored like
    a passage that fits both models equally. Columns of these names are
    replaced.
    """
    line = F.lit(float(model.slope)) * _difference(df, model)(F.col(f"`{text}`")) \
        + F.lit(float(model.shift))
    return (df.withColumn("score", 1 / (1 + F.exp(-line)))
              .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def labelled_documents(docs: DataFrame, labels: DataFrame,
                       per_class: int = TEXTS_PER_CLASS) -> DataFrame:
    """Texts with their toxicity labels, about ``per_class`` of each kind open to learning.

    The documents are chosen by their ids and labels alone, so only the texts
    of the sample travel.
    """
    known = labels.select("doc_id", "toxic").where((fold("doc_id", 5) != 0) & F.col("toxic").isin(0, 1))
    # At most a few thousand ids, whatever the size of the tables.
    return docs.select("doc_id", "text").join(
        F.broadcast(bounded_sample(known, "toxic", per_class)), "doc_id")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from four fifths of the labelled ones."""
    prepare(spark)
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = train_toxicity(labelled_documents(docs, read_table(spark, data_dir, "labels")))
    return (score_toxicity(docs, model)
            .select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", "predicted"))
