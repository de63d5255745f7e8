"""The pattern search against comparing every window at every position."""

import random

from candlewick.llm.decontamination import benchmark_hits, windows_of, words_hit, words_of


def _brute(text, items, window):
    words, covered, owners = words_of(text), set(), set()
    for item, passage in items:
        for pattern in windows_of(words_of(passage), window):
            for start in range(len(words) - len(pattern) + 1):
                if tuple(words[start:start + len(pattern)]) == pattern:
                    covered.update(range(start, start + len(pattern)))
                    owners.add(item)
    return len(words), len(covered), sorted(str(i) for i in owners if i is not None)


def _made_up(seed=3):
    """Texts over a tiny vocabulary, so that passages overlap and nearly match."""
    rnd = random.Random(seed)
    text = lambda n: " ".join(rnd.choice(["a", "b", "Ça", "d1"]) for _ in range(n))
    items = [(i, text(n)) for i, n in enumerate([4, 5, 9, 2, 1, 0, 7, 7, 12])]
    items += [(2, items[2][1]), (None, text(5)), (20, None), (11, "b, B; b? b")]
    docs = [text(n) for n in [0, 1, 3, 8, 30, 60, 200, 2000]] + [None, "... !", "x " * 5000]
    docs += [f"zz {items[8][1].upper()} zz", docs[5]]
    return docs, items


def _compare(spark, window, drop_short, **options):
    docs, items = _made_up()
    if drop_short:
        items = [x for x in items if x[1] and len(words_of(x[1])) >= window]
    df = spark.createDataFrame(list(enumerate(docs)), "id int, text string")
    found = benchmark_hits(df.selectExpr("*", "1 AS n_words", "2 AS item_id"),
                           spark.createDataFrame(items, "item_id int, text string"),
                           window=window, **options)
    got = {r.id: (r.n_words, r.hit, r.hit_items)
           for r in found.withColumn("hit", words_hit()).collect()}
    assert got == {i: _brute(text, items, window) for i, text in enumerate(docs)}


def test_words_are_cut_at_ascii_separators_only():
    # Made-up text: only ASCII letters are lowered, and blanks beyond ASCII belong to words.
    text = "B2b_X\x1c9  ÇA\u00a0É\u2003z\tK\x00\x7f `{@[ 語-Ω"
    assert words_of(text) == [w.encode() for w in ("b2b", "x", "9", "Ça\u00a0É\u2003z", "k", "語", "Ω")]
    assert words_of(None) == words_of("") == words_of(" ._\n") == []


def test_every_occurrence_is_found(spark):
    _compare(spark, 3, drop_short=False)
    _compare(spark, 5, drop_short=True)


def test_a_large_benchmark_is_searched_in_several_passes(spark):
    _compare(spark, 4, drop_short=False, pass_bytes=60)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some text")], "id int, text string")
    items = spark.createDataFrame([], "item_id int, text string")
    row = benchmark_hits(docs, items).first()
    assert (row.n_words, row.hit_spans, row.hit_items) == (2, [], [])
    assert benchmark_hits(docs.limit(0), items).count() == 0
