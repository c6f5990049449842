import random

import pytest

from vigilant.llm import near_duplicates as nd
from vigilant.llm.graph import connected_components

WORDS = [f"w{i}" for i in range(400)]


def edited(rng, words, n):
    words = list(words)
    for i in rng.sample(range(len(words)), n):
        words[i] = rng.choice(WORDS)
    return words


def shingles(text, size):
    words = (text or "").encode().lower().split()
    return frozenset(zip(*(words[i:] for i in range(min(size, len(words)))))) if words else frozenset()


def brute_force(rows, size, percent):
    """Smallest doc_id reachable by links, from all pairs."""
    sets = {i: shingles(text, size) for i, text in rows}
    best = {i: i for i, _ in rows}
    changed = True
    while changed:
        changed = False
        for i, a in sets.items():
            for j, b in sets.items():
                if best[j] < best[i] and a and b and 100 * len(a & b) >= percent * len(a | b):
                    best[i], changed = best[j], True
    return {i: (len(s), best[i]) for i, s in sets.items()}


def count_links(rows, size, percent):
    """Number of other documents that each one links with, from all pairs."""
    sets = {i: shingles(text, size) for i, text in rows}
    return {i: sum(i != j and bool(a) and 100 * len(a & b) >= percent * len(a | b) for j, b in sets.items())
            for i, a in sets.items()}


def made_up_texts(rng):
    rows = []
    for n in (3, 12, 40, 40, 90, 200):
        base = rng.choices(WORDS, k=n)
        rows += [" ".join(edited(rng, base, rng.randint(0, max(1, n // 25)))) for _ in range(18)]
    shared = rng.choices(WORDS, k=60)  # a passage in otherwise different texts
    rows += [" ".join(rng.choices(WORDS, k=70) + shared) for _ in range(15)]
    rows += ["", " \n", None, "Word", "word ", "a b c", "A b c", rows[0], rows[0], " ".join(WORDS * 50)]
    rng.shuffle(rows)
    return list(enumerate(rows))


@pytest.mark.parametrize(("size", "percent", "block"), [(4, 85, 256), (5, 80, 7)])
def test_components_match_all_pairs(spark, monkeypatch, size, percent, block):
    monkeypatch.setattr(nd, "BLOCK_CLASSES", block)
    rows = made_up_texts(random.Random(size))
    docs = spark.createDataFrame([(i, text, i) for i, text in rows], "doc_id long, text string, class long")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in nd.near_duplicates(docs, size, percent).collect()}
    expected = brute_force(rows, size, percent)
    assert found == expected
    kept = nd.keep_one_of_each(docs, size, percent)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, (_, first) in expected.items() if i == first}


@pytest.mark.parametrize("block", [256, 7])
def test_all_links_are_counted(spark, monkeypatch, block):
    monkeypatch.setattr(nd, "BLOCK_CLASSES", block)
    rows = made_up_texts(random.Random(6))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    expected = count_links(rows, 5, 80)
    assert max(expected.values()) > 10
    assert {r.doc_id: r.n_links for r in nd.near_duplicates(docs).collect()} == expected


def test_texts_without_id_link_like_others(spark):
    words = [f"w{i}" for i in range(60)]
    rows = [(None, words), (None, words), (None, [*words, "end"]), (3, ["start", *words])]
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in rows], "doc_id long, text string")
    assert {(r.component_id, r.n_links) for r in nd.near_duplicates(docs).collect()} == {(3, 3)}


def test_null_ids_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b c d e"), (1, "a b c d e"), (2, "a b c d e"), (None, "a b c d e"), (None, None)],
                                 "doc_id long, text string")
    rows = nd.near_duplicates(docs).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in rows) == [(0, 0), (0, 1), (1, 1), (1, 1), (2, 1)]
    assert sorted(map(tuple, nd.keep_one_of_each(docs).collect()), key=str) == [(1, "a b c d e"), (None, None)]
    assert nd.near_duplicates(docs.limit(0)).count() == 0


def test_an_id_with_two_texts_links_by_both(spark):
    one, other = ([f"{c}{i}" for i in range(60)] for c in "ab")
    rows = [(5, one), (5, other), (6, [*other, "end"]), (7, [*one, "end"]), (8, one[:30] + other[:30])]
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in rows], "doc_id long, text string")
    assert sorted((r.doc_id, r.component_id) for r in nd.near_duplicates(docs).collect()) == [
        (5, 5), (5, 5), (6, 5), (7, 5), (8, 8)]


def test_texts_are_kept_by_content_and_not_by_id(spark):
    one, other, third = (" ".join(f"{c}{i}" for i in range(20)) for c in "abc")
    rows = [(5, one), (5, other), (6, one), (None, one), (None, third), (None, third), (None, " "), (None, "")]
    kept = nd.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted(
        [(5, one), (5, other), (None, third), (None, " "), (None, "")], key=str)


def test_connected_components(spark):
    edges = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(200, 200), (7, 3), (3, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(31)} | {i: 100 for i in range(100, 140)}
