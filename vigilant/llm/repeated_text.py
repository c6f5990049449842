"""Remove long strings that repeat anywhere in a collection of texts, keeping the first of each.

Any string of LENGTH bytes has an anchor: its GRAM bytes with the least hash. Neighbouring
strings mostly share theirs, so texts fall into short excerpts of one anchor each, and equal
strings always lie in excerpts of equal anchors, at the same distance from them.

Excerpts that are copies of an earlier one are settled by their hash. What differs is lined up
by the anchors and sorted column by column from the right: each round puts one more
symbol in front of every excerpt, which updates the collection's Burrows-Wheeler order and the
common prefix of each pair of neighbours. Neighbours with LENGTH bytes in common are repeats.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilant.llm.storage import stored

LENGTH, GRAM = 100, 16
#: Strings that can have the same anchor.
WIDTH = LENGTH - GRAM + 1
#: Excerpts that one task sorts at once. An anchor with more gets longer keys.
AT_ONCE = 50_000
#: Starts that are scanned at once; positions among them must fit PLACE_BITS.
BLOCK, PLACE_BITS = 1 << 20, 24

#: ``first`` is the offset of an excerpt in its text, ``anchor`` that of the anchor in the excerpt.
EXCERPT = "doc_id long, row long, first int, anchor int, windows int, key long, piece long"
PLACE = "doc_id long, row long, start int, end int"
FACTOR, OTHER_FACTOR = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def _powers(base: int) -> np.ndarray:
    return np.multiply.accumulate(np.full(BLOCK + LENGTH, base, "u8"))


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the GRAM bytes from each position on."""
    words = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    mixed = words[:-8] * FACTOR
    mixed ^= mixed >> np.uint64(29)
    mixed += words[8:]
    mixed *= OTHER_FACTOR
    return mixed ^ (mixed >> np.uint64(32))


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of ``width`` values from each position on."""
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[:len(values) - rest], values[rest:])


def bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a binary array and the offsets at which its values start and end."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    kind = "i8" if pa.types.is_large_binary(texts.type) else "i4"
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, kind, len(texts) + 1, texts.offset * np.dtype(kind).itemsize).astype("i8")
    return np.frombuffer(data or b"", "u1"), ends


def find_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All excerpts of the texts (doc_id, row, text)."""
    powers, inverse = _powers(int(FACTOR)), _powers(pow(int(FACTOR), -1, 1 << 64))
    for batch in batches:
        data, ends = bytes_of(batch["text"])
        for begin in range(int(ends[0]), int(ends[-1]) - LENGTH + 1, BLOCK):
            part = data[begin:min(begin + BLOCK + LENGTH - 1, int(ends[-1]))]
            hashes = gram_hashes(part)
            places = np.arange(len(hashes), dtype="u8")
            low = np.uint64((1 << PLACE_BITS) - 1)
            anchors = (sliding_least((hashes & ~low) | places, WIDTH) & low).astype("i8")
            # Excerpts end where the anchor changes, and where a text begins or has less than LENGTH bytes left.
            cut = np.append(True, anchors[1:] != anchors[:-1])
            for edges in (ends - begin, ends - begin - LENGTH + 1):
                cut[edges[(edges > 0) & (edges < len(cut))]] = True
            first = np.flatnonzero(cut)
            last = np.append(first[1:], len(cut))
            text = np.searchsorted(ends, first + begin, "right") - 1
            whole = first + begin + LENGTH <= ends[text + 1]
            first, last, text = first[whole], last[whole], text[whole]
            sums = np.append(np.uint64(0), np.cumsum(hashes * powers[:len(hashes)]))
            piece = (sums[last + WIDTH - 1] - sums[first]) * inverse[first]
            at = anchors[first]
            yield pa.record_batch({
                "doc_id": batch["doc_id"].take(pa.array(text)), "row": batch["row"].take(pa.array(text)),
                "first": (first + begin - ends[text]).astype("i4"), "anchor": (at - first).astype("i4"),
                "windows": (last - first).astype("i4"), "key": hashes[at].view("i8"), "piece": piece.view("i8")})


def mark_copies(excerpts: DataFrame) -> DataFrame:
    """Add ``copied`` (an equal excerpt comes earlier) and ``kinds`` (different excerpts of the key).

    What the joins look up is stored first, so that adaptive execution can split frequent keys.
    """
    place = F.struct("doc_id", "row", "first")
    firsts = stored(excerpts.groupBy("key", "piece").agg(F.min(place).alias("earliest")), "first-excerpts")
    kinds = stored(firsts.groupBy("key").agg(F.count(F.lit(1)).alias("kinds")), "excerpt-kinds")
    return (excerpts.join(firsts.join(kinds, "key"), ["key", "piece"])
            .withColumn("copied", ~place.eqNullSafe(F.col("earliest"))).drop("earliest")
            .where("copied OR kinds > 1"))


def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The wanted excerpts of each text, with their bytes."""
    for batch in batches:
        texts, wanted = batch["text"].to_pylist(), batch["wanted"].flatten()
        whose = np.repeat(np.arange(len(texts)), batch["wanted"].value_lengths().to_numpy())
        parts = {name: wanted.field(i) for i, name in enumerate(("first", "anchor", "windows", "key", "kinds"))}
        first = parts["first"].to_numpy()
        ends = first + parts["windows"].to_numpy() + LENGTH - 1
        yield pa.record_batch({
            "doc_id": batch["doc_id"].take(pa.array(whose)), "row": batch["row"].take(pa.array(whose)), **parts,
            "text": pa.array([texts[i][a:b] for i, a, b in zip(whose, first, ends, strict=True)], pa.binary())})


def repeated_starts(texts: list[bytes], anchors: np.ndarray) -> np.ndarray:
    """Which strings of LENGTH bytes appear in an earlier excerpt, by distance WIDTH - 1 to 0 before the anchor.

    The columns are read from the last to the first. ``order`` sorts the excerpts by what has been
    read of them, ``common`` is what each of them shares with the one before it.
    """
    columns = np.full((WIDTH - 1 + LENGTH, len(texts)), 0xFF, "u1")  # no byte of UTF-8
    begins = WIDTH - 1 - anchors
    for i, (text, begin) in enumerate(zip(texts, begins, strict=True)):
        columns[begin:begin + len(text), i] = np.frombuffer(text, "u1")
    order, common = np.arange(len(texts)), np.zeros(len(texts) + 1, "i4")
    repeated = np.zeros((WIDTH, len(texts)), bool)
    for column in reversed(range(len(columns))):
        symbols = columns[column, order]
        into = np.argsort(symbols, kind="stable")
        symbols, order = symbols[into], order[into]
        same = np.flatnonzero(symbols[1:] == symbols[:-1]) + 1
        updated = np.zeros_like(common)
        if len(same):
            # Neighbours with equal symbols share what all those between them shared before.
            between = np.column_stack((into[same - 1] + 1, into[same] + 1)).ravel()
            updated[same] = np.minimum.reduceat(common, between)[::2] + 1
        common = updated
        if column < WIDTH:
            runs = np.flatnonzero(common[:-1] < LENGTH)
            earliest = np.repeat(np.minimum.reduceat(order, runs), np.diff(np.append(runs, len(order))))
            repeated[column, order[order != earliest]] = True
    within = np.arange(WIDTH)[:, None] - begins
    lengths = np.array([len(text) for text in texts])
    return repeated & (within >= 0) & (within + LENGTH <= lengths)


def compare(excerpts: pa.Table) -> pa.Table:
    """Spans of the excerpts' repeated strings."""
    order = excerpts.group_by(["doc_id", "row", "first", "anchor", "windows"]).aggregate([("text", "min")])
    order = order.take(pc.sort_indices(order, [(name, "ascending") for name in ("doc_id", "row", "first")],
                                       null_placement="at_start"))
    anchors, first = order["anchor"].to_numpy(), order["first"].to_numpy()
    marks = repeated_starts(order["text_min"].to_pylist(), anchors)
    edges = np.diff(np.pad(marks.T, ((0, 0), (1, 1))).astype("i1"), axis=1)
    (who, start), (_, end) = np.nonzero(edges == 1), np.nonzero(edges == -1)
    shift = first[who] - (WIDTH - 1 - anchors[who])
    return pa.table({"doc_id": order["doc_id"].take(pa.array(who)), "row": order["row"].take(pa.array(who)),
                     "start": (start + shift).astype("i4"), "end": (end + shift + LENGTH - 1).astype("i4")})


def narrow(width: int):
    """Split excerpts so that each has at most ``width`` strings, whose common text becomes the key."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for x in batch.to_pylist():
                for group in range((x["anchor"] - x["windows"] + 1) // width, x["anchor"] // width + 1):
                    # Strings that start ``group * width`` and more before the anchor, the farthest first.
                    begin = max(x["anchor"] - group * width - width + 1, 0)
                    end = min(x["anchor"] - group * width, x["windows"] - 1)
                    text = x["text"][begin:end + LENGTH]
                    shared = x["text"][x["anchor"] - group * width:x["anchor"] - (group + 1) * width + 1 + LENGTH]
                    parts.append({**x, "first": x["first"] + begin, "anchor": x["anchor"] - begin,
                                  "windows": end - begin + 1, "text": text, "key": _hash(b"%d:" % group + shared),
                                  "piece": _hash(text)})
            yield pa.RecordBatch.from_pylist(parts, pa.schema([
                *[batch.schema.field(n) for n in ("doc_id", "row", "first", "anchor", "windows", "key")],
                ("piece", pa.int64()), ("text", pa.binary())]))
    return split


def _hash(text: bytes) -> int:
    return int.from_bytes(hashlib.blake2b(text, digest_size=8).digest(), signed=True)


def _same_document(left: DataFrame, right: DataFrame) -> Column:
    return left["doc_id"].eqNullSafe(right["doc_id"]) & (left["row"] == right["row"])


def _copies(marked: DataFrame) -> DataFrame:
    return marked.where("copied").select("doc_id", "row", F.col("first").alias("start"),
                                         (F.col("first") + F.col("windows") + LENGTH - 1).alias("end"))


def repeated_spans(texts: DataFrame, at_once: int = AT_ONCE) -> DataFrame:
    """Spans (doc_id, row, start, end) of all strings that repeat earlier ones; they may overlap."""
    excerpts = texts.mapInArrow(find_excerpts, EXCERPT)
    keys = stored(excerpts.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key"), "keys")
    marked = stored(mark_copies(stored(excerpts.join(keys, "key"), "excerpts")), "marked-excerpts")
    wanted = (marked.where("NOT copied").groupBy("doc_id", "row").agg(F.collect_set(
        F.struct("first", "anchor", "windows", "key", "kinds")).alias("wanted")))
    left = stored(texts.join(wanted, _same_document(texts, wanted)).select(texts["*"], "wanted").mapInArrow(
        cut_out, "doc_id long, row long, first int, anchor int, windows int, key long, kinds long, text binary"),
        "excerpt-texts")
    spans, width = [_copies(marked)], WIDTH
    while True:
        few = left.where(F.col("kinds") <= at_once)
        buckets = few.count() // at_once + 1
        spans.append(few.groupBy(F.pmod("key", F.lit(buckets)).alias("bucket")).applyInArrow(compare, PLACE))
        many = left.where(F.col("kinds") > at_once)
        if many.isEmpty():
            return reduce(DataFrame.unionByName, spans)
        # In the end each string is its own key, and all excerpts of a key are copies.
        width = -(-width // 8)
        marked = stored(mark_copies(many.drop("kinds").mapInArrow(narrow(width), f"{EXCERPT}, text binary")),
                        "marked-excerpts")
        spans.append(_copies(marked))
        left = marked.where("NOT copied").drop("copied", "piece")


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, removed = [], []
        for text, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist(), strict=True):
            merged: list[list[int]] = []
            for span in sorted((x["start"], x["end"]) for x in spans or []):
                if merged and span[0] <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], span[1])
                else:
                    merged.append(list(span))
            edges = [0, *[x for span in merged for x in span], len(text)]
            kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
            removed.append([{"start": a, "end": b} for a, b in merged])
        yield pa.record_batch([batch["doc_id"], pa.array(kept, pa.binary()),
                               pa.array(removed, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))],
                              ["doc_id", "kept", "removed"])


def remove_repeats(docs: DataFrame, at_once: int = AT_ONCE) -> DataFrame:
    """doc_id, ``kept`` (the remaining bytes) and ``removed`` (maximal spans, as byte offsets) of each document.

    A byte goes if it lies in a string of LENGTH bytes of UTF-8 that also starts earlier: in a document of smaller
    doc_id, or further ahead in the same one. Documents without an id come first. Rows equal in doc_id
    and text count as one document and fare alike; texts that share a doc_id have a fixed order of their own.
    A null text counts as empty; further columns play no part.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text")).withColumn(
        "row", F.xxhash64("text"))
    spans = repeated_spans(texts, at_once).groupBy("doc_id", "row").agg(
        F.collect_list(F.struct("start", "end")).alias("spans"))
    return (texts.join(spans, _same_document(texts, spans), "left").select(texts["*"], "spans")
            .mapInArrow(_remove, "doc_id long, kept binary, removed array<struct<start:int,end:int>>"))


def removal_digests(cleaned: DataFrame) -> DataFrame:
    """Sizes and a checksum of what ``remove_repeats`` did to each document."""
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda acc, x: acc + x["end"] - x["start"])
    return cleaned.select("doc_id", (F.length("kept") + gone).cast("long").alias("n_bytes"), gone.alias("n_removed"),
                          F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
