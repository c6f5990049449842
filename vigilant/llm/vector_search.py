"""Exact top-k inner product search in three phases with a uniform threshold.

The components of all vectors are split into slices, each of which gives a partial
score. First, every task takes the vectors that lead in some slice and reports their
total scores; the k-th best of all reports is a score that the answer surely reaches.
This cutoff goes back to the tasks: a vector can only reach it if at least one of its
partial scores reaches an equal share. The tasks collect these vectors, add up what is
missing of their scores, and return those that pass.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigilant.llm.storage import stored

#: Queries whose vectors and cutoffs are broadcast at once.
QUERIES_AT_ONCE = 8192
#: Pairs of a query and a vector that a task scores at once: 8 MB for each matrix over them.
PAIRS_AT_ONCE = 1 << 20
SLICES = 2
HITS = "query_id long, vec_id long, score long"


def quantise(vectors: DataFrame) -> DataFrame:
    """vec_id and ``q``, the components as whole 256ths, rounded down.

    Null or empty vectors, and those with a null or non-finite component, are left out.
    """
    x = F.transform("embedding", lambda v: v.cast("double"))
    bad = F.exists("embedding", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & ~bad).select(
        "vec_id", F.transform(x, lambda v: F.floor(v * 256)).alias("q"))


def _matrix(rows: Iterable, width: int) -> np.ndarray:
    """Rows as one matrix; missing components count as 0."""
    out = np.zeros((len(rows), width))
    for line, row in zip(out, rows, strict=True):
        line[:min(len(row), width)] = row[:width]
    return out


class Block:
    """Partial scores of some vectors for some queries. Sums below 2**53 are exact."""

    def __init__(self, query_ids: np.ndarray, q: np.ndarray, ids: np.ndarray, x: np.ndarray):
        self.ids, self.query_ids = ids, query_ids
        cuts = np.linspace(0, q.shape[1], SLICES + 1).astype(int)
        self.partial = [q[:, a:b] @ x[:, a:b].T for a, b in zip(cuts, cuts[1:], strict=False)]
        self.own = self.query_ids[:, None] == self.ids[None, :]

    def leaders(self, k: int) -> pd.DataFrame:
        """For each query, the k best totals among the vectors that lead in some slice."""
        able = np.zeros(self.own.shape, bool)
        for part in self.partial:
            part = np.where(self.own, -np.inf, part)
            top = np.argpartition(-part, min(k, part.shape[1] - 1), axis=1)[:, :k]
            np.put_along_axis(able, top, True, axis=1)
        return self.best(able, k)

    def sufficient(self, cutoffs: np.ndarray, k: int) -> pd.DataFrame:
        """For each query, the k best totals among those that reach its cutoff."""
        able = reduce(np.logical_or, (part >= cutoffs[:, None] / SLICES for part in self.partial))
        return self.best(able & (sum(self.partial) >= cutoffs[:, None]), k)

    def best(self, able: np.ndarray, k: int) -> pd.DataFrame:
        """For each query, the k best totals among the vectors marked in ``able``."""
        query, vector = np.nonzero(able & ~self.own)
        score = sum(part[query, vector] for part in self.partial)
        order = np.lexsort((self.ids[vector], -score, query))
        query, vector, score = query[order], vector[order], score[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        top = rank < k
        return pd.DataFrame({"query_id": self.query_ids[query[top]], "vec_id": self.ids[vector[top]],
                             "score": score[top].astype("int64")})


def search_batch(query_ids: np.ndarray, q: np.ndarray, batch: pd.DataFrame, k: int,
                 cutoffs: np.ndarray | None = None) -> pd.DataFrame:
    """The leaders of a batch of vectors for all queries or, given their cutoffs, the vectors that reach them.

    Queries are taken a few at a time, so memory does not grow with their number.
    """
    ids, x = batch["vec_id"].to_numpy(), _matrix(batch["q"], q.shape[1])
    step = max(1, PAIRS_AT_ONCE // max(1, len(batch)))
    found = []
    for some in (slice(i, i + step) for i in range(0, len(query_ids), step)):
        block = Block(query_ids[some], q[some], ids, x)
        found.append(block.leaders(k) if cutoffs is None else block.sufficient(cutoffs[some], k))
    return pd.concat(found)


def _search_block(vectors: DataFrame, queries: pd.DataFrame, k: int) -> DataFrame:
    spark = vectors.sparkSession
    shared = spark.sparkContext.broadcast(
        (queries["vec_id"].to_numpy(), _matrix(queries["q"], max(map(len, queries["q"])))))

    def leaders(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield search_batch(*shared.value, batch, k)

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    cutoffs = (vectors.mapInPandas(leaders, HITS).withColumn("rank", F.row_number().over(best))
               .where(F.col("rank") == k).select("query_id", "score").toPandas())
    safe = spark.sparkContext.broadcast(
        queries["vec_id"].map(cutoffs.drop_duplicates("query_id").set_index("query_id")["score"])
        .astype(float).fillna(-np.inf).to_numpy())

    def sufficient(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield search_batch(*shared.value, batch, k, safe.value)

    return vectors.mapInPandas(sufficient, HITS)


def top_k(vectors: DataFrame, k: int = 5, every: int = 50) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of each query's k best vectors.

    ``vectors`` has vec_id and embedding. Queries are the rows whose vec_id is divisible by ``every``; a
    query never finds its own vec_id. Scores are inner products of the quantised
    vectors, ties go to the smaller vec_id, and a shorter vector counts as ending in
    zeros. With fewer than k candidates, all are returned. Repeated rows are found
    (and asked for) once. An empty table gives no rows.
    """
    ready = stored(quantise(vectors).distinct(), "vectors")
    asked = ready.where(F.col("vec_id") % every == 0)
    blocks = -(-asked.count() // QUERIES_AT_ONCE)
    parts = []
    for i in range(blocks):
        block = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == i).toPandas()
        if len(block):
            parts.append(_search_block(ready, block, k))
    if not parts:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = reduce(DataFrame.unionByName, parts).distinct()
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
