"""Short codes for vectors: a product quantiser whose codebooks ball k-means fits.

Vectors are cut into parts, each with a codebook of its own. The parts that an entry holds form
a ball. Only entries less than twice the ball's radius away are its neighbours. If neither the
entry nor a neighbour has moved, the ball stays as it is. Otherwise each part is compared only with
those neighbours that its distance from the entry lets in: none in the stable core, more from ring to ring.

All numbers are whole, so results don't depend on how rows are spread over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilant.llm.storage import discard, stored_at
from vigilant.llm.whole_vectors import whole
from vigilant.session import work_dir

PARTS, ENTRIES, ROUNDS = 8, 16, 6


def _parts(q: pa.Array, width: int) -> np.ndarray:
    """Vectors as parts x rows x components; short ones end in zeros."""
    out = np.zeros((len(q), PARTS * width), "i8")
    for line, row in zip(out, q.to_pylist(), strict=True):
        line[:len(row)] = row
    return out.reshape(len(q), PARTS, width).transpose(1, 0, 2)


def _apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances."""
    return ((a - b) ** 2).sum(-1)


def nearest(points: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each point and its squared distance, by comparing all."""
    distances = _apart(points[:, None], book)
    entries = distances.argmin(1)
    return entries, distances[np.arange(len(points)), entries]


def reassign(points: np.ndarray, held: np.ndarray, book: np.ndarray, moved: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As ``nearest``, from the entries that held the points before some of them ``moved``."""
    entries, distances = held.copy(), _apart(points, book[held])
    between = _apart(book[:, None], book)
    for entry in np.unique(held):
        ball = np.flatnonzero(held == entry)
        reach = 4 * distances[ball]
        near = [j for j in np.argsort(between[entry]) if j != entry and between[entry, j] <= reach.max()]
        if not moved[[entry, *near]].any():
            continue
        for other in near:
            ring = ball[reach >= between[entry, other]]
            to_other = _apart(points[ring], book[other])
            closer = (to_other < distances[ring]) | ((to_other == distances[ring]) & (other < entries[ring]))
            entries[ring[closer]], distances[ring[closer]] = other, to_other[closer]
    return entries, distances


def _assign(books: np.ndarray, before: np.ndarray | None):
    """Give each part its nearest entry of ``books``; ``before`` are the codebooks of the last assignment."""
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = _parts(batch["q"], books.shape[2])
            if before is None:
                found = [nearest(points, book) for points, book in zip(parts, books, strict=True)]
            else:
                held = np.frombuffer(b"".join(batch["codes"].to_pylist()), "u1").reshape(-1, PARTS).T.astype("i8")
                moved = (books != before).any(2)
                found = [reassign(*x) for x in zip(parts, held, books, moved, strict=True)]
            codes = np.array([entries for entries, _ in found], "u1").T
            yield pa.record_batch([batch["vec_id"], batch["label"], batch["q"],
                                   pa.array([row.tobytes() for row in codes], pa.binary()),
                                   pa.array(sum(distances for _, distances in found), pa.int64())],
                                  ["vec_id", "label", "q", "codes", "error"])
    return assign


def _sums(shape: tuple[int, int, int]):
    """Count and sum of the parts that each entry holds, one row per component."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, counts = np.zeros(shape, "i8"), np.zeros(shape, "i8")
        for batch in batches:
            codes = np.frombuffer(b"".join(batch["codes"].to_pylist()), "u1").reshape(-1, PARTS).T
            for part, (points, entries) in enumerate(zip(_parts(batch["q"], shape[2]), codes, strict=True)):
                np.add.at(totals[part], entries, points)
                counts[part] += np.bincount(entries, minlength=shape[1])[:, None]
        used = np.flatnonzero(counts)
        yield pa.record_batch({"at": used, "n": counts.ravel()[used], "total": totals.ravel()[used]})
    return add


def encode(vectors: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """(vec_id, label, code, error) of the vectors, and the codebooks as parts x entries x components.

    Components count in whole 4096ths. The codebooks start from the vectors of the smallest ids (a
    missing id comes last) and have fewer entries if the table has fewer rows. ``code`` has two hex digits per
    part; ``error`` is the squared distance to what the code stands for. Ties go to the lower entry, and unused
    entries stay. Unusable vectors are left out, repeated rows count each time, and a
    shorter vector ends in zeros. An empty table gives no rows and empty codebooks.
    """
    spark, folder = vectors.sparkSession, work_dir(vectors.sparkSession, "vector-codes")
    rows = stored_at(whole(vectors, 4096), f"{folder}/start")
    first = rows.orderBy(F.col("vec_id").asc_nulls_last(), "q").limit(ENTRIES).select("q").toArrow()["q"]
    width = -(-(rows.agg(F.max(F.size("q"))).first()[0] or 0) // PARTS)
    books, before, last = _parts(first, width).copy(), None, "start"
    for step in range(ROUNDS + 1):
        schema = "vec_id long, label long, q array<long>, codes binary, error long"
        name = f"round-{step}"
        rows = stored_at(rows.withColumn("label", F.col("label").cast("long")).mapInArrow(_assign(books, before), schema),
                         f"{folder}/{name}")
        discard(spark, f"{folder}/{last}")
        before, last = books, name
        if step < ROUNDS:
            sums = (rows.select("q", "codes").mapInArrow(_sums(books.shape), "at long, n long, total long")
                    .groupBy("at").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).toArrow())
            books = books.copy()
            books.reshape(-1)[sums["at"].to_numpy()] = sums["total"].to_numpy() // sums["n"].to_numpy()
    return rows.select("vec_id", "label", F.lower(F.hex("codes")).alias("code"), "error"), books


def code_report(coded: DataFrame, books: np.ndarray) -> DataFrame:
    """Codes with the total error of each label (null labels together) and a checksum of the codebooks."""
    errors = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    checksum = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(errors, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(checksum).alias("codebooks_sha256"))
