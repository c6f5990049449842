"""A word-level Katz backoff model of any order, trained and applied with Spark.

Counts of n-grams are discounted by Good-Turing; what this frees goes to words that
were never seen after the same context, in proportion to their probability after the
context without its first word. The backoff weight of each context is exactly what makes
its probabilities add up to 1. Words that training never saw share the probability of
one unknown word, which is the Good-Turing estimate for new words.

Texts are stored in chunks of numbered words. A chunk asks for each of its distinct
n-grams once. The n-grams are dealt out to slices of bounded size, which add up what the
chunks have and store the sums for them; a frequent word is one entry of each chunk. The
weights of contexts are found in the same way, from short contexts to long ones. A chunk
then evaluates its words recursively from the stored sums. Nothing that grows with the
corpus reaches a single machine.

Words and n-grams are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilant.llm.storage import discard, settings, stored, stored_at
from vigilant.session import work_dir

#: Key of a text's end, and of the place before its first word.
END = 0
#: Counts above this one are taken as they are.
RELIABLE = 5
#: Tokens in a chunk, but for a single longer text, and n-grams in a slice on average.
CHUNK, SLICE = 1 << 20, 1 << 20

_MIX = np.uint64(0x9E3779B97F4A7C15)
_TEXTS = ("chunk long, doc_ids array<long>, named array<boolean>, learned array<boolean>, starts array<int>, "
          "words binary, tokens binary, size long")
_REQUEST = "part int, slice long, chunk long, keys binary, amounts binary"
_SUMS = "part int, slice long, chunk long, sums binary, first binary, tally array<double>"
_SCORES = "doc_id long, n_tokens long, n_known long, base_score double, score double"
#: Rows hold long arrays, so they are read and passed on a few at a time, not by the thousand.
_LONG_ROWS = {"spark.sql.parquet.enableNestedColumnVectorizedReader": "false",
              "spark.sql.execution.arrow.maxRecordsPerBatch": "64"}


def pack(values: np.ndarray) -> bytes:
    """Compress an array; equal bytes of its entries come together, as most of them are small numbers."""
    return zstandard.compress(np.ascontiguousarray(values).reshape(-1, 1).view(np.uint8).T.tobytes(), 1)


def unpack(data: bytes, kind: type = float) -> np.ndarray:
    columns = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(columns.T).view(kind).ravel()


def word_keys(text: str | None) -> np.ndarray:
    """Hashes of the words and the end of a text; A-Z count as lower case."""
    words = (text or "").encode().lower().split()
    return np.fromiter((*map(xxhash.xxh3_64_intdigest, words), END), np.uint64, len(words) + 1).view(np.int64)


def _chunks(docs: DataFrame, learn: Column) -> DataFrame:
    """Texts in chunks: their doc_ids, whether they are learned from, where they start, and their words by number."""
    def batches(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        chunk, rows, size = TaskContext.get().partitionId() << 33, [], 0

        def close() -> pd.DataFrame:
            doc_ids, named, learned, keys = zip(*rows, strict=True)
            tokens, words = pd.factorize(np.concatenate(keys))
            starts = np.cumsum([0, *map(len, keys[:-1])])
            return pd.DataFrame({"chunk": [chunk], "doc_ids": [list(doc_ids)], "named": [list(named)],
                                 "learned": [list(learned)], "starts": [starts.astype("int32")],
                                 "words": [pack(words)], "tokens": [pack(tokens.astype("int32"))], "size": [len(tokens)]})

        for frame in frames:
            for doc_id, named, learned, text in frame.itertuples(index=False):
                keys = word_keys(text)
                if rows and size + len(keys) > CHUNK:
                    yield close()
                    chunk, rows, size = chunk + 1, [], 0
                rows.append((doc_id, named, learned, keys))
                size += len(keys)
        if rows:
            yield close()

    doc_id = F.col("doc_id")
    return docs.select(F.coalesce(doc_id, F.lit(0)).alias("doc_id"), doc_id.isNotNull().alias("named"),
                       F.coalesce(learn, F.lit(False)).alias("learned"), "text").mapInPandas(batches, _TEXTS)


def ngrams(words: np.ndarray, starts: np.ndarray, order: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each length from 1 to ``order``, keys of the n-gram that ends at each word and of its context."""
    grams = [(words, np.zeros_like(words))]
    for _ in range(1, order):
        context = np.r_[END, grams[-1][0][:-1]]
        context[starts] = END
        key = context.view(np.uint64) * _MIX + words.view(np.uint64)
        key = (key ^ (key >> np.uint64(32))) * _MIX
        grams.append(((key ^ (key >> np.uint64(29))).view(np.int64), context))
    return grams


def _numbered(keys: np.ndarray, slices: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of each entry among the distinct keys, these in the order of their slices, and the slices."""
    number, distinct = pd.factorize(keys)
    part = (distinct.view(np.uint64) >> np.uint64(8)) % np.uint64(slices)
    order = np.argsort(part, kind="stable")
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    return place[number], distinct[order], part[order].astype(np.int64)


def _request(chunk: int, part: int, keys: np.ndarray, amounts: list[np.ndarray], slices: int) -> pd.DataFrame:
    """One row for each slice that has keys of the chunk, with the chunk's own sums by key."""
    number, distinct, of = _numbered(keys, slices)
    sums = np.array([np.bincount(number, a, len(distinct)) for a in amounts])
    found, begin = np.unique(of, return_index=True)
    return pd.DataFrame({"part": part, "slice": found, "chunk": chunk, "keys": [*map(pack, np.split(distinct, begin[1:]))],
                         "amounts": [pack(s) for s in np.split(sums, begin[1:], axis=1)]})


def _add_up(group: pd.DataFrame) -> pd.DataFrame:
    """Sums over all chunks for the keys of each, and which chunk is the first to have an amount of a key.

    ``tally`` has the sum of amounts, the number of keys with one, and how many have 1, 2 and so on.
    """
    group = group.sort_values("chunk")
    keys = [unpack(k, np.int64) for k in group["keys"]]
    sizes = [*map(len, keys)]
    number, _ = pd.factorize(np.concatenate(keys))
    amounts = np.concatenate([unpack(a).reshape(-1, n) for a, n in zip(group["amounts"], sizes, strict=True)], axis=1)
    sums = np.array([np.bincount(number, a) for a in amounts])
    having = np.flatnonzero(amounts[0] > 0)
    first = np.zeros(len(number), bool)
    first[having[np.unique(number[having], return_index=True)[1]]] = True
    low = sums[0][(sums[0] > 0) & (sums[0] <= RELIABLE + 1)].astype(int)
    tally = [sums[0].sum(), (sums[0] > 0).sum(), *np.bincount(low, minlength=RELIABLE + 2)[1:]]
    cuts = np.cumsum(sizes)[:-1]
    return pd.DataFrame({
        "part": group["part"], "slice": group["slice"], "chunk": group["chunk"],
        "sums": [pack(s) for s in np.split(sums[:, number], cuts, axis=1)], "first": [*map(pack, np.split(first, cuts))],
        "tally": [np.array(tally, float)] + [None] * (len(group) - 1)})


class Level(NamedTuple):
    """What holds for all n-grams of one length."""

    total: float
    kinds: float
    ratios: np.ndarray
    seen: float

    def discounted(self, c: np.ndarray) -> np.ndarray:
        """Counts after their discount."""
        return c * self.ratios[np.minimum(c, RELIABLE + 1).astype(int)]


def good_turing(tally: list[float]) -> Level:
    """Discount ratios of the counts 1 to ``RELIABLE``; 1 where the corpus is too small for them.

    With n[r] different entries of count r, the ratio of r is (r* / r - s) / (1 - s),
    where r* = (r + 1) n[r + 1] / n[r] and s = (RELIABLE + 1) n[RELIABLE + 1] / n[1].
    """
    total, kinds, *n = tally
    n = [0.0, *n]
    shift = (RELIABLE + 1) * n[RELIABLE + 1] / n[1] if n[1] else 1.0
    ratios = np.ones(RELIABLE + 2)
    for r in range(1, RELIABLE + 1):
        ratio = ((r + 1) * n[r + 1] / (n[r] * r) - shift) / (1 - shift) if n[r] and shift < 1 else 0.0
        ratios[r] = ratio if 0 < ratio < 1 else (0.5 if r == 1 else 1.0)
    freed = sum(n[r] * r * (1 - ratios[r]) for r in range(1, RELIABLE + 1))
    return Level(total, kinds, ratios, (total - freed) / total if total else 0.0)


def word_probability(c: np.ndarray, level: Level) -> np.ndarray:
    """Probabilities of single words with counts ``c``; with one unknown word they add up to 1."""
    unknown = max(1 - level.seen, 1 / (level.total + level.kinds + 1))
    return np.where(c > 0, level.discounted(c) / max(level.total, 1), unknown) / (level.seen + unknown)


def backed_off(c: np.ndarray, context: np.ndarray, shorter: np.ndarray, level: Level) -> np.ndarray:
    """Probabilities of words after a context, from those after the shorter one.

    ``context`` has the sums over the n-grams seen in each context: counts, discounted counts and ``shorter``.
    """
    count, kept, seen = context
    known = count > 0
    # In a context whose n-grams all keep their counts, other words get a little all the same.
    freed = np.maximum(1 - kept / np.where(known, count, 1), 0.5 / (count + 1))
    backoff = np.where(known, freed / np.maximum(1 - seen, 1e-12), 1.0)
    return np.where(c > 0, level.discounted(c) / np.where(known, kept, 1) * (1 - freed), backoff * shorter)


def words_of(row) -> np.ndarray:
    """Keys of all words in a stored chunk."""
    return unpack(row["words"], np.int64)[unpack(row["tokens"], np.int32)]


class _Chunk:
    """A stored chunk with what the slices have told about it."""

    def __init__(self, texts: pd.DataFrame, sums: pd.DataFrame, levels: list[Level], slices: int):
        row = texts.iloc[0]
        self.chunk, self.starts = int(row["chunk"]), row["starts"]
        self.doc_ids = pd.Series(row["doc_ids"], dtype="Int64").where(row["named"])
        self.grams = ngrams(words_of(row), self.starts, len(levels))
        self.levels, self.slices, self.told = levels, slices, dict(list(sums.sort_values("slice").groupby("part")))

    def counts(self, n: int) -> np.ndarray:
        """For each word, the count of its n-gram."""
        number, _, _ = _numbered(self.grams[n - 1][0], self.slices)
        return np.concatenate([*map(unpack, self.told[n]["sums"])])[number]

    def stands(self, n: int) -> np.ndarray:
        """Whether a word stands for its n-gram in the whole corpus; one of each n-gram learned does."""
        number, distinct, _ = _numbered(self.grams[n - 1][0], self.slices)
        last = np.empty(len(distinct), int)
        last[number] = np.arange(len(number))
        stands = np.zeros(len(number), bool)
        stands[last[np.concatenate([unpack(f, bool) for f in self.told[n]["first"]])]] = True
        return stands

    def contexts(self, n: int) -> np.ndarray:
        """For each word, the sums of its context of n - 1 words."""
        number, _, _ = _numbered(self.grams[n - 1][1], self.slices)
        return np.concatenate([unpack(s).reshape(3, -1) for s in self.told[-n]["sums"]], axis=1)[:, number]

    def probabilities(self, n: int) -> np.ndarray:
        """Probability of each word after the n - 1 words before it."""
        if n == 1:
            return word_probability(self.counts(1), self.levels[0])
        return backed_off(self.counts(n), self.contexts(n), self.probabilities(n - 1), self.levels[n - 1])

    def context_request(self, n: int) -> pd.DataFrame:
        """Ask for the sums of all contexts of n - 1 words; each n-gram of the corpus is added by one chunk."""
        count, stands = self.counts(n), self.stands(n)
        amounts = [count, self.levels[n - 1].discounted(count), self.probabilities(n - 1)]
        return _request(self.chunk, -n, self.grams[n - 1][1], [a * stands for a in amounts], self.slices)

    def scores(self) -> pd.DataFrame:
        count, words = self.counts(1), self.levels[0]
        base = np.log10((count + 1) / (words.total + words.kinds + 1))
        per_text = [np.add.reduceat(x, self.starts) for x in (
            np.ones(len(count), int), (count > 0).astype(int), base, np.log10(self.probabilities(len(self.levels))))]
        return pd.DataFrame(dict(zip(("doc_id", "n_tokens", "n_known", "base_score", "score"),
                                     (self.doc_ids, *per_text), strict=True)))


def score(docs: DataFrame, learn: Column, order: int = 2) -> DataFrame:
    """Log10 probabilities of all texts under a model of those for which ``learn`` holds.

    ``docs`` has doc_id and text; ``learn`` is an expression over doc_id. ``order`` is the length of the
    longest n-grams. Returns doc_id, n_tokens (words and one end), n_known, train_tokens, base_score (single
    words with one count added to each) and score. A null text is empty. Repeated rows count and are
    scored separately; a null doc_id is never learned from. An empty table gives no rows.
    """
    with settings(docs.sparkSession, _LONG_ROWS):
        scores, total = _score_chunks(stored(_chunks(docs, learn), "texts"), order)
    return scores.select("doc_id", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
                         "base_score", "score")


def _score_chunks(texts: DataFrame, order: int) -> tuple[DataFrame, int]:
    """Scores of the texts in all chunks, and the number of tokens learned from."""
    slices = -(-(texts.agg(F.sum("size")).first()[0] or 0) // SLICE) or 1

    def count_request(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for _, row in frame.iterrows():
                words = words_of(row)
                learned = np.repeat(row["learned"].astype(float), np.diff(np.r_[row["starts"], len(words)]))
                for n, (keys, _) in enumerate(ngrams(words, row["starts"], order), 1):
                    yield _request(row["chunk"], n, keys, [learned], slices)

    def add_up(requests: DataFrame, name: str) -> DataFrame:
        return stored(requests.groupBy("part", "slice").applyInPandas(_add_up, _SUMS), name)

    sums = [add_up(texts.mapInPandas(count_request, _REQUEST), "ngram-counts")]
    tallies = {part: tally for part, *tally in sums[0].groupBy("part").agg(
        *(F.sum(F.get("tally", F.lit(i))) for i in range(RELIABLE + 3))).collect()}
    levels = [good_turing(tallies.get(n, [0.0] * (RELIABLE + 3))) for n in range(1, order + 1)]

    def with_sums(use, schema: str, *needless: str, chunks: Column | None = None) -> DataFrame:
        chunks = F.lit(True) if chunks is None else chunks
        told = reduce(DataFrame.unionByName, sums).drop("tally", *needless)
        return texts.where(chunks).groupBy("chunk").cogroup(told.where(chunks).groupBy("chunk")).applyInPandas(
            lambda chunk, told: use(_Chunk(chunk, told, levels, slices)), schema)

    for n in range(2, order + 1):
        # What chunks ask for is stored and then added up in halves, so that few shuffled copies exist at a time.
        path = work_dir(texts.sparkSession, "context-requests")
        requests = stored_at(with_sums(lambda chunk, n=n: chunk.context_request(n), _REQUEST), path)
        sums += [add_up(requests.where(F.col("slice") % 2 == half), "context-sums") for half in range(2)]
        discard(texts.sparkSession, path)
    # All texts and sums meet by chunk. One half follows the other, so that only half of them lie on disk twice.
    scores = [stored(with_sums(_Chunk.scores, _SCORES, "first", chunks=F.pmod(F.xxhash64("chunk"), F.lit(2)) == half),
                     "scores") for half in range(2)]
    return reduce(DataFrame.unionByName, scores), int(levels[0].total)
