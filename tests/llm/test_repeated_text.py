"""Repeated strings against a plain search. All texts are made up for the test."""

import random

import pyarrow as pa
import pytest

from vigilant.llm import repeated_text


def plain(docs):
    """Remove what ``remove_repeats`` should, with a set of all strings seen so far."""
    seen, out = set(), {}
    for doc_id, text in sorted(docs, key=lambda d: (d[0] is not None, d[0])):
        data = (text or "").encode()
        gone = set()
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                gone.update(range(i, i + 100))
            seen.add(data[i:i + 100])
        out[doc_id] = bytes(b for i, b in enumerate(data) if i not in gone), len(gone)
    return out


def corpus(rng):
    words = ["señal", "alarm", "panel", "door", "x", "日本", "sensor", "\0"]
    prose = lambda n: " ".join(rng.choice(words) + str(rng.randrange(99)) for _ in range(n))
    passage = prose(40)
    docs = [f"{prose(rng.randrange(30))} {passage} {prose(rng.randrange(30))}" for _ in range(25)]
    docs += [docs[3], docs[3], docs[4][:150] + "!" + docs[4][150:], passage * 3, "a" * 700, "b" + "a" * 120, "ab" * 300]
    docs += ["", None, "short", "a" * 99, "a" * 100, prose(3000), docs[5] + docs[6]]
    rng.shuffle(docs)
    return [(None, prose(20) + passage), *enumerate(docs)]


@pytest.mark.parametrize("at_once", [50_000, 3])
def test_matches_a_plain_search(spark, at_once):
    docs = corpus(random.Random(at_once))
    table = spark.createDataFrame([(i, t, "x", 1) for i, t in docs], "doc_id long, text string, row string, kinds int")
    cleaned = repeated_text.remove_repeats(table.repartition(5), at_once)
    got = {r.doc_id: (bytes(r.kept), sum(s.end - s.start for s in r.removed)) for r in cleaned.collect()}
    assert got == plain(docs)


def test_repeated_rows_fare_alike_and_an_empty_table_gives_none(spark):
    text = "".join(map(str, range(100)))
    docs = spark.createDataFrame([(1, text), (1, text), (2, text), (3, None)], "doc_id long, text string")
    got = sorted(tuple(r)[:4] for r in repeated_text.removal_digests(repeated_text.remove_repeats(docs)).collect())
    assert got == [(1, 190, 0, 0), (1, 190, 0, 0), (2, 190, 190, 1), (3, 0, 0, 0)]
    assert repeated_text.remove_repeats(docs.limit(0)).count() == 0


def test_blocks_of_long_texts_join_up(spark, monkeypatch):
    monkeypatch.setattr(repeated_text, "BLOCK", 64)
    docs = corpus(random.Random(7))
    texts = [(i, 0, (t or "").encode()) for i, t in docs]
    batch = pa.RecordBatch.from_pylist([dict(zip(("doc_id", "row", "text"), t)) for t in texts])
    starts = sum(x for b in repeated_text.find_excerpts(iter([batch])) for x in b["windows"].to_pylist())
    assert starts == sum(max(len(t) - 99, 0) for _, _, t in texts)
