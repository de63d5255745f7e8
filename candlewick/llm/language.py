"""Identifying a text's language by its words, and by their parts where a word is new.

Every word that the training texts hold votes with its log frequency in each
language. A word they lack is read as character n-grams: at each position the
longest known one counts, down to single letters.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm.learning import WordScores, bounded_sample, fold, labelled_words
from candlewick.session import materialize, prepare
from candlewick.sources.tables import read_table

#: Training texts per language; they bound the size of the model.
TEXTS_PER_LANGUAGE = 2_000

#: Letters of the longest n-gram tried.
LONGEST_GRAM = 5

#: Occurrences in the training texts from which a word or an n-gram is known.
KNOWN_FROM = 2

#: What is predicted for a text without letters.
UNDETERMINED = "und"


class LanguageModel:
    """Log frequencies of words and n-grams in each language."""

    def __init__(self, languages: list[str], words: pd.DataFrame, grams: pd.DataFrame):
        """``words`` and ``grams``: a ``term`` and its count in each language, by row."""
        self.languages = languages
        self.words, self.new_word = self._logs(words)
        self.grams, self.new_gram = self._logs(grams)

    def _logs(self, counts: pd.DataFrame) -> tuple[dict[str, tuple], tuple]:
        """Smoothed log frequencies by term, and those of a term never seen."""
        table = counts[self.languages].to_numpy(dtype=float) + 0.5
        total = np.log(table.sum(axis=0) + 1.0)
        logs = (np.log(table) - total).tolist()
        return (dict(zip(counts["term"], map(tuple, logs), strict=True)),
                tuple((math.log(0.5) - total).tolist()))

    def score(self, word: str) -> tuple[float, ...]:
        if word in self.words:
            return self.words[word]
        padded, votes = f" {word} ", []
        for start in range(len(padded)):
            for size in range(min(LONGEST_GRAM, len(padded) - start), 0, -1):
                known = self.grams.get(padded[start:start + size])
                if known or size == 1:
                    votes.append(known or self.new_gram)
                    break
        return tuple(sum(logs) / len(votes) for logs in zip(*votes, strict=True))


def train_languages(labelled: DataFrame, text: str = "text", language: str = "lang",
                    per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Fit a model on about ``per_language`` texts of each language.

    Words and n-grams are counted by Spark; the model holds those that occur
    at least twice, a number that the sample bounds. Rows without a language
    or text teach nothing; with no usable row at all the model has no
    language, and every prediction is undetermined.
    """
    rows = labelled.select(F.col(f"`{text}`").alias("text"), F.col(f"`{language}`").alias("lang"))
    words = materialize(labelled_words(bounded_sample(rows, "lang", per_language), "text", "lang"))
    padded = F.concat(F.lit(" "), "word", F.lit(" "))
    grams = F.explode(F.flatten(F.transform(
        F.sequence(F.lit(1), F.lit(LONGEST_GRAM)), lambda size: F.transform(
            F.sequence(F.lit(1), F.greatest(F.length(padded) - size + 1, F.lit(1))),
            lambda start: F.substr(padded, start, size)))))
    parts = words.select("label", "n", grams.alias("term"))
    languages = sorted(r[0] for r in words.select("label").distinct().collect())
    by_language = [F.sum(F.when(F.col("label") == name, F.col("n")).otherwise(0)).alias(name)
                   for name in languages]
    known = [counts.groupBy("term").agg(F.sum("n").alias("_all"), *by_language)
                   .where(F.col("_all") >= KNOWN_FROM).drop("_all").toPandas()
             for counts in (words.withColumnRenamed("word", "term"), parts)]
    return LanguageModel(languages, *known)


def identify_language(df: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``df`` with ``lang_pred`` and ``score``, the model's confidence from 0 to 1.

    Whole texts are read. A text that is null or has no letters is
    undetermined with score 0; between equally likely languages the first in
    the alphabet wins. Columns of these names are replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(
        WordScores(model.score, len(model.languages)))

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scores = shared.value
        languages = scores.score.__self__.languages
        for texts in batches:
            rows = []
            for text_ in texts:
                votes = scores.of(text_)
                if not len(votes) or not languages:
                    rows.append((UNDETERMINED, 0.0))
                    continue
                total = votes.sum(axis=0)
                best = int(total.argmax())
                rows.append((languages[best], float(1 / np.exp(total - total[best]).sum())))
            yield pd.DataFrame(rows, columns=["lang", "score"])

    return (df.withColumn("_language", predict(F.col(f"`{text}`")))
              .withColumn("lang_pred", F.col("_language.lang"))
              .withColumn("score", F.col("_language.score")).drop("_language"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learned from three quarters of them."""
    prepare(spark)
    docs = (read_table(spark, data_dir, "documents")
            .select("doc_id", "text", "lang", (fold("doc_id", 4) == 2).alias("held_out")))
    model = train_languages(docs.where("NOT held_out"))
    return (identify_language(docs.drop("lang"), model)
            .select("doc_id", "held_out", "lang_pred", "score"))
