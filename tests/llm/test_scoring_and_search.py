import math
import random
import tracemalloc
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from vigilant.llm import katz, vector_search


def test_scores_of_repeated_and_new_texts(spark):
    rng = random.Random(5)
    phrases = [f"w{i} w{i + 1} w{i + 2} w{i + 3}" for i in range(0, 60, 4)]
    texts = [" ".join(rng.choices(phrases, k=10)) for _ in range(80)]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(1001, texts[3].upper(), "x"), (1002, None, "x"), (1003, "new new", "x"),
                                                        (None, "w1", "x"), (2**60 + 1, "w1", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    out = {r.doc_id: r for r in katz.score(docs, F.col("doc_id") < 1000).collect()}
    assert out[1001].score == pytest.approx(out[3].score) and out[3].score > out[3].base_score
    assert (out[1002].n_tokens, out[1002].n_known, out[1003].n_known) == (1, 1, 1)
    assert out[1].train_tokens == 80 * 41
    # Single words with one count added: 3280 tokens of 61 kinds.
    assert out[1002].base_score == pytest.approx(math.log10(81 / (3280 + 61 + 1)))
    assert out[None].score == out[2**60 + 1].score
    assert katz.score(docs.limit(0), F.lit(True)).count() == 0


class PlainModel:
    """The same model with dictionaries; texts are lists of words and end with None."""

    def __init__(self, texts, order):
        self.counts = [Counter(g for t in texts for g in self.ngrams(t, n)) for n in range(1, order + 1)]
        self.words = set(self.counts[0])
        self.ratios = [self.discounts(c) for c in self.counts]
        self.total = sum(self.counts[0].values())

    @staticmethod
    def ngrams(text, n):
        padded = [None] * (n - 1) + text + [None]
        # Contexts that begin before the text count from its start on.
        return [tuple(padded[i:i + n]) for i in range(len(text) + 1)]

    @staticmethod
    def discounts(counts):
        n = Counter(counts.values())
        shift = 6 * n[6] / n[1] if n[1] else 1
        out = {}
        for r in range(1, 6):
            d = ((r + 1) * n[r + 1] / n[r] / r - shift) / (1 - shift) if n[r] and shift < 1 else 0
            out[r] = d if 0 < d < 1 else 0.5 if r == 1 else 1
        return out

    def cut(self, gram):
        c = self.counts[len(gram) - 1][gram]
        return c * self.ratios[len(gram) - 1].get(c, 1)

    def p(self, gram):
        if len(gram) == 1:
            known = sum(self.cut((w,)) for w, in self.words) / self.total
            unknown = max(1 - known, 1 / (self.total + len(self.words) + 1))
            return (self.cut(gram) / self.total if gram in self.words else unknown) / (known + unknown)
        after = [(*gram[:-1], w) for w, in self.words if self.counts[len(gram) - 1][(*gram[:-1], w)]]
        if not after:
            return self.p(gram[1:])
        count, kept = sum(self.counts[len(gram) - 1][g] for g in after), sum(map(self.cut, after))
        freed = max(1 - kept / count, 0.5 / (count + 1))
        if gram in after:
            return self.cut(gram) / kept * (1 - freed)
        return freed / (1 - sum(self.p(g[1:]) for g in after)) * self.p(gram[1:])


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_match_a_plain_model(spark, order):
    rng = random.Random(order)
    texts = [rng.choices("abcdefghijklmnop", weights=range(1, 17), k=rng.randrange(12)) for _ in range(120)]
    plain = PlainModel(texts[:100], order)
    contexts = {g[:-1] for t in texts for g in plain.ngrams(t, order)}
    for context in contexts:  # over all known words and an unknown one
        assert sum(plain.p((*context, w)) for w in [*(w for w, in plain.words), "new"]) == pytest.approx(1)
    texts += [["a", "new", "b"], ["new"]]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string").repartition(3)
    got = {r.doc_id: r.score for r in katz.score(docs, F.col("doc_id") < 100, order).collect()}
    assert got == pytest.approx({i: sum(math.log10(plain.p(g)) for g in plain.ngrams(t, order)) for i, t in enumerate(texts)})


def test_chunks_and_slices_do_not_change_scores(spark, monkeypatch):
    rng = random.Random(8)
    docs = spark.createDataFrame([(i, " ".join(rng.choices("abcdefghij", k=rng.randrange(30)))) for i in range(60)],
                                 "doc_id long, text string").coalesce(1)
    whole = {r.doc_id: r.score for r in katz.score(docs, F.col("doc_id") < 50, 3).collect()}
    chunks = katz._chunks
    monkeypatch.setattr(katz, "SLICE", 100)
    monkeypatch.setattr(katz, "_chunks", lambda docs, learn: chunks(docs.repartition(7), learn))
    assert {r.doc_id: r.score for r in katz.score(docs, F.col("doc_id") < 50, 3).collect()} == pytest.approx(whole)


def brute_force(vectors, k, every):
    ids = np.array([i for i, _ in vectors])
    x = np.floor(np.array([v for _, v in vectors]) * 256).astype(int)
    out = set()
    for i in np.flatnonzero(ids % every == 0):
        scores = x @ x[i]
        order = [j for j in np.lexsort((ids, -scores)) if ids[j] != ids[i]][:k]
        out |= {(int(ids[i]), rank + 1, int(ids[j]), int(scores[j])) for rank, j in enumerate(order)}
    return out


@pytest.mark.parametrize("n", [3, 400])
def test_search_is_exact(spark, monkeypatch, n):
    monkeypatch.setattr(vector_search, "QUERIES_AT_ONCE", 7)
    rng = np.random.default_rng(n)
    vectors = [(i, rng.normal(size=9).round(1).tolist()) for i in range(n)]
    vectors += [(n + i, vectors[0][1]) for i in range(n // 3)]  # ties
    odd = [(5000, None), (5050, [1.0, None] + [0.0] * 7), (5100, [float("nan")] * 9), (5150, [float("inf")] * 9), (5200, [])]
    table = spark.createDataFrame([(i, v, 1) for i, v in vectors + odd + vectors[:1]],
                                  "vec_id long, embedding array<double>, rank int").repartition(5)
    assert {tuple(r) for r in vector_search.top_k(table, k=5, every=50).collect()} == brute_force(vectors, 5, 50)
    assert vector_search.top_k(table.limit(0)).count() == 0


def test_search_memory_does_not_grow_with_the_queries():
    rng = np.random.default_rng(5)
    q = rng.integers(-256, 256, (3000, 8)).astype(float)
    batch = pd.DataFrame({"vec_id": np.arange(5000), "q": list(rng.integers(-256, 256, (5000, 8)))})
    for cutoffs in (None, np.full(len(q), -np.inf)):
        tracemalloc.start()
        found = vector_search.search_batch(np.arange(len(q)), q, batch, 5, cutoffs)
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert len(found) == 5 * len(q)
        assert peak < 120e6  # a single matrix over all pairs has 120 MB
