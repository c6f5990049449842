"""Hard negatives: vectors of other labels that score just below an anchor's positives.

Each positive allows negatives up to a share of its own score. These upper limits split
the scores of an anchor into slots that don't overlap. Tasks keep the k best negatives of each
slot; then one pass from the lowest slot to the highest merges them, and what it holds after
a slot is the answer for the positive whose limit tops that slot.

Anchors meet vectors block by block: a task scores one block of anchors against one of vectors.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigilant.llm.storage import stored
from vigilant.llm.whole_vectors import whole

#: Rows of a block, and anchors that are scored at once within one.
ANCHORS, VECTORS, AT_ONCE = 4096, 8192, 256
FOUND = "anchor_id long, slot int, vec_id long, score long"


def _matrix(q: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as one matrix; shorter ones end in zeros."""
    out = np.zeros((len(q), width))
    for line, row in zip(out, q.to_pylist(), strict=True):
        line[:len(row)] = row
    return out


def _best(scores: np.ndarray, able: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the k best scores of each row among those marked; ties go to smaller ids."""
    scores = np.where(able, scores, -np.inf)
    if k < scores.shape[1]:
        able = able & (scores >= np.partition(scores, -k, axis=1)[:, -k:-k + 1 or None])
    row, column = np.nonzero(able)
    order = np.lexsort((ids[column], -scores[row, column], row))
    row, column = row[order], column[order]
    top = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[top], column[top]


def _score_blocks(anchors: DataFrame, vectors: DataFrame, k: int, slots: Callable) -> DataFrame:
    """The k best vectors of each anchor and slot in each pair of blocks.

    ``slots`` gives, for some anchors, their scores and whether labels agree, one mask for each slot.
    """
    n_anchors, n_vectors = anchors.count() // ANCHORS + 1, vectors.count() // VECTORS + 1

    def dealt(rows: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        rows = rows.select(*[F.col(c).alias(c) for c in rows.columns])  # apart from the other side of the same table
        return (rows.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))).groupBy("a", "v"))

    def score(asked: pa.Table, block: pa.Table) -> pa.Table:
        found = []
        if len(asked) and len(block):
            width = max(map(len, asked["q"].to_pylist()))
            width = max(width, max(map(len, block["q"].to_pylist())))
            x, ids, labels = _matrix(block["q"], width), block["vec_id"].to_numpy(), block["label"].to_numpy()
            for begin in range(0, len(asked), AT_ONCE):
                some = asked.slice(begin, AT_ONCE)
                own = some["vec_id"].to_numpy()
                scores = _matrix(some["q"], width) @ x.T
                same = some["label"].to_numpy()[:, None] == labels
                for slot, able in enumerate(slots(some, scores, same)):
                    row, column = _best(scores, able & (own[:, None] != ids), ids, k)
                    found.append(pa.table({"anchor_id": own[row], "slot": np.full(len(row), slot, "i4"),
                                           "vec_id": ids[column], "score": scores[row, column].astype("i8")}))
        empty = pa.schema([("anchor_id", pa.int64()), ("slot", pa.int32()), ("vec_id", pa.int64()), ("score", pa.int64())])
        return pa.concat_tables(found) if found else empty.empty_table()

    found = dealt(anchors, "a", n_anchors, "v", n_vectors).cogroup(
        dealt(vectors, "v", n_vectors, "a", n_anchors)).applyInArrow(score, FOUND)
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine(vectors: DataFrame, every: int = 100, positives: int = 5, k: int = 10,
         least: int = 30, most: int = 90) -> DataFrame:
    """anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score.

    ``vectors`` has vec_id, label and embedding; scores are inner products of components in whole 256ths.
    Anchors are the rows whose vec_id is divisible by ``every``, their positives the best others of the same
    label. For each positive, the k best vectors of other labels count whose score is ``least`` to ``most``
    percent of the positive's. Ties go to the smaller vec_id; with fewer than k, all are returned.
    A row without id or label, or with an unusable vector, takes no part. Of several rows with one vec_id, that
    with the least label and vector counts. A shorter vector ends in zeros. An empty table gives no rows.
    """
    ready = stored(whole(vectors, 256).where("vec_id IS NOT NULL AND label IS NOT NULL")
                   .select("vec_id", F.struct(F.col("label").cast("long").alias("label"), "q").alias("row"))
                   .groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*"), "vectors")
    anchors = ready.where(F.col("vec_id") % every == 0)
    best = stored(_score_blocks(anchors, ready, positives, lambda some, scores, same: [same])
                  .select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"),
                          F.floor(F.col("score") * most / 100).alias("top")).where("positive_score >= 0"), "positives")
    limits = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.sort_array(F.collect_set("top"), asc=False).alias("tops"))

    def slots(some: pa.Table, scores: np.ndarray, same: np.ndarray) -> list[np.ndarray]:
        tops = np.full((len(some), positives + 1), -np.inf)
        for line, row in zip(tops, some["tops"].to_pylist(), strict=True):
            line[:len(row)] = row
        return [~same & (scores <= top[:, None]) & (scores > below[:, None]) for top, below in zip(tops.T, tops.T[1:])]

    slot = F.struct((-F.col("score")).alias("under"), F.col("vec_id").alias("negative_id"))
    per_slot = (_score_blocks(anchors.join(limits, "vec_id"), ready, k, slots)
                .groupBy("anchor_id").agg(F.collect_list(F.struct("slot", slot.alias("hit"))).alias("hits")))

    def in_slot(number):
        return F.transform(F.filter("hits", lambda x: x["slot"] == number), lambda x: x["hit"])

    # From the lowest slot up: the k best so far are the answer below the slot's limit.
    none = F.array().cast("array<struct<under:bigint,negative_id:bigint>>")
    answers = F.aggregate(
        F.sequence(F.lit(positives - 1), F.lit(0)), F.array(none),
        lambda acc, number: F.array_prepend(
            acc, F.slice(F.array_sort(F.concat(F.get(acc, F.lit(0)), in_slot(number))), 1, k)))
    hits = F.filter(F.get("answers", F.array_position("tops", F.col("top")).cast("int") - 1),
                    lambda x: -x["under"] * 100 >= F.col("positive_score") * least)
    return (best.join(per_slot.select("anchor_id", answers.alias("answers")), "anchor_id")
            .join(limits.withColumnRenamed("vec_id", "anchor_id"), "anchor_id")
            .select("anchor_id", "positive_id", "positive_score", F.posexplode(hits).alias("rank", "hit"))
            .select("anchor_id", "positive_id", (F.col("rank") + 1).alias("rank"), "hit.negative_id", "positive_score",
                    (-F.col("hit.under")).alias("negative_score")))
