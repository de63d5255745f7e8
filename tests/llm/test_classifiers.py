"""Held-out accuracy on made-up languages and insults, and odd texts."""

import random

from candlewick.llm.language import identify_language, train_languages
from candlewick.llm.learning import bounded_sample, labelled_words, letter_runs
from candlewick.llm.toxicity import ClassModels, ToxicityModel, score_toxicity, train_toxicity

RND = random.Random(9)
SYLLABLES = {"xa": ["ka", "to", "mi", "ru", "se"], "xb": ["schl", "ung", "ber", "ö", "ich"]}


def _words(language, count):
    return ["".join(RND.choice(SYLLABLES[language]) for _ in range(3)) for _ in range(count)]


def test_languages_are_told_apart_even_by_new_words(spark):
    rows = [(lang, " ".join(_words(lang, 40))) for lang in SYLLABLES for _ in range(40)]
    rows += [(None, "ignored"), ("xa", None)]
    model = train_languages(spark.createDataFrame(rows, "lang string, text string"))
    new = [("xa", "KATOMIRUSE mikamika"), ("xb", "berbericher"), ("und", None), ("und", " 12 !"),
           ("und", "½ ② ²"), ("und", "\u0301"), ("xa", "ka\u0301tomi"),
           ("xb", " ".join(_words("xb", 50000)))]
    df = spark.createDataFrame([(t, want, 0) for want, t in new], "text string, want string, score int")
    rows = identify_language(df, model).collect()
    assert [r.lang_pred for r in rows] == [r.want for r in rows]
    assert all(0 <= r.score <= 1 for r in rows)


def test_without_training_rows_every_language_is_undetermined(spark):
    empty = spark.createDataFrame([], "lang string, text string")
    model = train_languages(empty)
    df = spark.createDataFrame([("some words",)], "text string")
    assert identify_language(df, model).first().lang_pred == "und"


def test_toxic_texts_are_found_in_long_texts_and_by_new_forms(spark):
    def text(toxic, length=60):
        words = _words("xa", length)
        if toxic:  # Invented insults: one stem with changing ends.
            for _ in range(3):
                words[RND.randrange(length)] = "zgrob" + RND.choice(["a", "im", "ulo", "et"])
        return " ".join(words)

    rows = [(k % 4 == 0, text(k % 4 == 0)) for k in range(400)]
    df = spark.createDataFrame([(int(y), t) for y, t in rows] + [(None, "x"), (1, None)],
                               "toxic int, text string")
    model = train_toxicity(df)
    held_out = [(int(k % 2), text(k % 2, 60 if k < 60 else 3000)) for k in range(80)]
    held_out += [(1, "ka zgrobus toto mimika"), (0, None), (0, ""), (0, "ka to")]
    found = score_toxicity(spark.createDataFrame(held_out, "want int, text string"), model).collect()
    assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.5) for r in found)
    assert sum(r.want == r.predicted for r in found) >= len(found) - 2


def test_one_kind_of_label_rejects_nothing(spark):
    df = spark.createDataFrame([(0, "some words here")] * 5, "toxic int, text string")
    for rows in (df, df.limit(0)):
        assert score_toxicity(df, train_toxicity(rows)).where("predicted = 1").count() == 0


def test_words_keep_their_marks_and_long_runs_are_cut(spark):
    text = "हिन्दी भाषा ½x² " + "字" * 90
    expected = ["हिन्दी", "भाषा", "x", "字" * 40, "字" * 40, "字" * 10]
    assert letter_runs(text) == expected
    assert letter_runs(f"{text} 𐐨𐐩 😀") == [*expected, "𐐨𐐩"]
    df = spark.createDataFrame([("hi", text)], "lang string, text string")
    assert {(r.word, r.n) for r in labelled_words(df, "text", "lang").collect()} == {
        (w, expected.count(w)) for w in expected}


def test_a_sample_does_not_depend_on_how_rows_are_stored(spark):
    df = spark.range(5000).selectExpr("id", "int(id % 10 = 0) AS label")
    some = bounded_sample(df, "label", 300).collect()
    assert sorted(some) == sorted(bounded_sample(df.repartition(7, "label"), "label", 300).collect())
    assert 250 < sum(r.label for r in some) < 350 and 250 < sum(1 - r.label for r in some) < 350


def test_toxicity_scores_stay_right_while_few_words_are_remembered():
    counts = [(" z", 9.0, 1.0), (" zg", 9.0, 0.0), (" k", 1.0, 9.0), (" ka", 1.0, 8.0)]
    model = ToxicityModel(ClassModels(counts))
    first = model.difference("zgrob")
    assert first > 0 > model.difference("ka")
    letters = "abcdefghijklmnopqrst"
    for start in letters:  # 160,000 made-up words.
        model.difference(" ".join(start + a + b + c for a in letters for b in letters for c in letters))
    assert model.difference("zgrob") == first and model.difference("ka zgrob ka") < first
    assert len(model.words) <= 110_000
