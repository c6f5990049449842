"""Hard negatives and vector codes against plain versions, over made-up vectors."""

import hashlib

import numpy as np
import pytest

from vigilant.llm import hard_negatives, vector_codes

ODD = [(7000, 1, None), (7100, 2, [1.0, None]), (7200, 2, [float("nan")] * 16), (7300, None, [0.5] * 16)]


def table(spark, rows):
    return spark.createDataFrame([(i, v, label, 0) for i, label, v in rows],
                                 "vec_id long, embedding array<double>, label int, rank int").repartition(5)


def made_up(seed, n):
    rng = np.random.default_rng(seed)
    rows = [(i, int(rng.integers(4)), (rng.normal(size=16) + 0.4).round(1).tolist()) for i in range(n)]
    return rows + [(n + i, rows[i][1], rows[0][2]) for i in range(n // 4)]  # ties


def plain_negatives(rows, every):
    ids, labels = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    x = np.floor(np.array([r[2] for r in rows]) * 256).astype(int)
    out = set()
    for a in np.flatnonzero(ids % every == 0):
        scores = x @ x[a]
        order = [i for i in np.lexsort((ids, -scores)) if i != a]
        for p in [i for i in order if labels[i] == labels[a]][:5]:
            hits = [i for i in order if labels[i] != labels[a]
                    and 30 * scores[p] <= 100 * scores[i] <= 90 * scores[p]][:10]
            out |= {(int(ids[a]), int(ids[p]), rank + 1, int(ids[i]), int(scores[p]), int(scores[i]))
                    for rank, i in enumerate(hits)}
    return out


@pytest.mark.parametrize("n", [3, 20, 600])
def test_hard_negatives_are_exact(spark, monkeypatch, n):
    for name, size in {"ANCHORS": 5, "VECTORS": 150, "AT_ONCE": 2}.items():
        monkeypatch.setattr(hard_negatives, name, size)
    rows = made_up(n, n)
    found = hard_negatives.mine(table(spark, rows + ODD + rows[:1]), every=20)
    assert sorted(map(tuple, found.collect())) == sorted(plain_negatives(rows, 20))


def test_an_empty_table_has_no_negatives_and_no_codes(spark):
    assert hard_negatives.mine(table(spark, ODD[:3])).count() == 0
    assert vector_codes.code_report(*vector_codes.encode(table(spark, ODD[:3]))).count() == 0


def plain_codes(rows):
    """Lloyd's rounds with all distances."""
    x = np.floor(np.array([r[2] for r in rows]) * 4096).astype(int).reshape(len(rows), 8, -1)
    start = np.argsort([r[0] for r in rows], kind="stable")[:16]
    books = x[start].transpose(1, 0, 2).copy()
    for step in range(7):
        distances = ((x.transpose(1, 0, 2)[:, :, None] - books[:, None]) ** 2).sum(-1)
        codes = distances.argmin(2)
        for part in range(8 if step < 6 else 0):
            for entry in set(codes[part]):
                held = x[codes[part] == entry, part]
                books[part, entry] = held.sum(0) // len(held)
    error = distances.min(2).sum(0)
    checksum = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    labels = [r[1] for r in rows]
    return sorted((r[0], "".join(f"{c:02x}" for c in codes[:, i]), int(error[i]),
                   int(sum(e for e, label in zip(error, labels) if label == r[1])), checksum)
                  for i, r in enumerate(rows))


@pytest.mark.parametrize("n", [5, 900])
def test_codes_match_plain_k_means(spark, n):
    rows = made_up(n, n) + ODD[3:]
    got = vector_codes.code_report(*vector_codes.encode(table(spark, rows + ODD[:3]))).collect()
    assert sorted(map(tuple, got)) == plain_codes(rows)


def test_balls_compare_fewer_distances(monkeypatch):
    rng = np.random.default_rng(1)
    book = rng.integers(-9999, 9999, (16, 4))
    points = book[rng.integers(16, size=2000)] + rng.integers(-900, 900, (2000, 4))
    held, _ = vector_codes.nearest(points, book)
    moved = np.zeros(16, bool)
    moved[3] = True
    book[3] += 50
    compared = []
    apart = vector_codes._apart
    monkeypatch.setattr(vector_codes, "_apart", lambda a, b: compared.append(np.broadcast(a, b).size // 4) or apart(a, b))
    entries, distances = vector_codes.reassign(points, held, book, moved)
    spent = sum(compared)
    plain = vector_codes.nearest(points, book)
    assert (entries == plain[0]).all() and (distances == plain[1]).all()
    assert spent < 2000 * 16 / 4
