"""Groups against comparing all pairs, on made-up texts with near and exact copies."""

import random

from candlewick.llm.components import connected_components
from candlewick.llm.near_duplicates import near_duplicates


def components_by_search(nodes, links):
    found = {n: n for n in nodes}
    while True:
        changed = False
        for a, b in links:
            low = min(found[a], found[b])
            changed |= found[a] != low or found[b] != low
            found[a] = found[b] = low
        if not changed:
            return found


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (3, 2)]
    links += [(200, 201), (None, 5), (202, 201), (200, 202)]
    df = spark.createDataFrame(links, "a int, b int")
    known = [x for x in links if None not in x]
    expected = components_by_search({n for x in known for n in x}, known)
    assert {tuple(r) for r in connected_components(df).collect()} == set(expected.items())
    assert connected_components(df.limit(0)).count() == 0


def _shingles(text, size):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def _made_up_texts():
    rnd = random.Random(5)
    word = lambda: "".join(rnd.choice("abcdeé") for _ in range(5))
    texts = [None, "", " \t ", "one", "One", "two words", "x " * 3000, "X " * 4000]
    for length, copies in ((300, 12), (40, 15), (120, 10)):
        base = [word() for _ in range(length)]
        for k in range(copies):
            changed = list(base)
            for _ in range(k % 6):
                changed[rnd.randrange(length)] = word()
            texts += [" ".join(changed), " ".join(changed).upper() if k % 3 == 0 else word()]
    return texts


def test_groups_equal_those_of_all_pairs(spark):
    texts = dict(enumerate(_made_up_texts(), 1))
    sets = {k: _shingles(t, 3) for k, t in texts.items()}
    links = [(a, b) for a in texts for b in texts if a < b and sets[a]
             and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    expected = components_by_search(texts, links)
    df = spark.createDataFrame([(k, t, 1) for k, t in texts.items()],
                               "doc_id int, text string, kept int").repartition(5)
    rows = near_duplicates(df, shingle=3, percent=85).collect()
    assert {r.doc_id: r.component_id for r in rows} == expected
    assert {r.doc_id: r.n_shingles for r in rows} == {k: len(s) for k, s in sets.items()}
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)
    assert len(set(expected.values())) < len(texts)


def test_rows_without_or_with_repeated_keys(spark):
    df = spark.createDataFrame([(None, "a b c d e f"), (4, "a b c d e f"), (4, "a b c d e f"),
                                (9, "a b c d e f")], "doc_id int, text string")
    rows = sorted((r.doc_id or 0, r.component_id, r.kept) for r in near_duplicates(df).collect())
    assert rows == [(0, None, True), (4, 4, True), (4, 4, True), (9, 4, False)]
    assert near_duplicates(df.limit(0)).count() == 0
