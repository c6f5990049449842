"""Exact Jaccard join of documents on word n-grams, and the groups that its links form.

Two documents link if their sets of word shingles overlap by a share of their union
of at least ``percent``. All such links are found, without comparing all documents:

1. Documents with equal sets are one class; only one text of each class goes on.
2. Shingles have a global order, rare ones first. Linked classes share a shingle among
   the first few of both (the more alike they must be, the fewer), so only these are
   joined. What they have in common there splits the classes into small clusters.
3. Each cluster is compared in tiles of two blocks of classes of like size. Hashed
   bitmaps bound each overlap from above; all pairs that may reach the threshold are
   settled by counting what they have in common. Each pair meets in one tile only, and
   a tile returns sums by class, so large groups are never written out as pairs.

Shingles, sets and rows are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigilant.llm.graph import connected_components
from vigilant.llm.storage import stored

#: The order of shingles starts with their quarter of the hash range.
QUARTERS = 4
#: Shingles and classes that a block of a tile holds at most, but for a single class.
BLOCK_SHINGLES, BLOCK_CLASSES = 1 << 20, 256

_MIX = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of the text's ``size``-word shingles.

    A-Z count as lower case and ASCII white space separates words. A shorter text is one shingle,
    one without words has none.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    k = min(size, len(words))
    total = np.full(len(words) - k + 1, k, np.uint64)
    for i in range(k):
        total = total * _MIX + hashes[i:len(words) - k + 1 + i]
    total ^= total >> np.uint64(31)
    total *= _MIX
    return np.unique(total ^ (total >> np.uint64(29)))


def set_key(shingles: np.ndarray) -> int:
    """Hash of a whole set, which names its class."""
    return int(np.uint64(xxhash.xxh3_64_intdigest(shingles.tobytes())).astype(np.int64))


def prefix_length(n: np.ndarray | int, percent: int) -> np.ndarray | int:
    """How many of a set's first shingles hold one that any linked set shares."""
    return n - -(-percent * n // 100) + 1


def row_key() -> Column:
    """Hash of a document's id and text, which finds its text again."""
    return F.xxhash64(F.col("doc_id").isNull(), "doc_id", "text")


def _classes(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, row_key, n_shingles, class (hash of the set) and the number of shingles in each quarter."""
    def batches(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for text in frame["text"]:
                shingles = shingle_set(text, size)
                quarters = np.bincount((shingles >> np.uint64(62)).astype(int), minlength=QUARTERS)
                rows.append((len(shingles), set_key(shingles), quarters.tolist()))
            out = pd.DataFrame(rows, columns=["n_shingles", "class", "quarters"])
            out.insert(0, "doc_id", frame["doc_id"].astype("Int64").to_numpy(dtype=object, na_value=None))
            out.insert(1, "row_key", frame["row_key"].to_numpy())
            yield out

    return docs.select("doc_id", "text", row_key().alias("row_key")).mapInPandas(
        batches, "doc_id long, row_key long, n_shingles long, class long, quarters array<int>")


def _postings(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Distinct (shingle, class) for the first quarters of each set that hold its prefix."""
    def batches(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        done = set()  # copies within a task are sent on once
        for frame in frames:
            kept, classes = [], []
            for text in frame["text"]:
                shingles = shingle_set(text, size)
                if not len(shingles) or (key := set_key(shingles)) in done:
                    continue
                done.add(key)
                last = shingles[prefix_length(len(shingles), percent) - 1] >> np.uint64(62)
                kept.append(shingles[:np.searchsorted(shingles >> np.uint64(62), last, side="right")])
                classes.append(key)
            if kept:
                yield pd.DataFrame({"shingle": np.concatenate(kept).view(np.int64),
                                    "class": np.repeat(np.array(classes, np.int64), list(map(len, kept)))})

    # Dealt out by shingle, which also serves the counts by shingle that follow.
    return (docs.select("text").mapInPandas(batches, "shingle long, class long")
            .repartition("shingle").distinct())


def _clusters(postings: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(class, cluster) such that linked classes share a cluster; classes without partners are left out."""
    common = (postings.withColumn("df", F.count(F.lit(1)).over(Window.partitionBy("shingle")))
              .where("df > 1"))
    # A set's shingles by quarter, then rarity: those that no other set has come first.
    quarter = F.when(F.col("shingle") >= 0, F.lit(0)).otherwise(F.lit(2)) + F.shiftright("shingle", 62).bitwiseAND(1)
    ranked = Window.partitionBy("class", "quarter")
    earlier = F.aggregate(F.slice("quarters", F.lit(1), F.col("quarter")), F.lit(0), lambda a, b: a + b)
    place = (earlier + F.get("quarters", F.col("quarter")) - F.count(F.lit(1)).over(ranked)
             + F.row_number().over(ranked.orderBy("df", "shingle")) - 1)
    # Past this size, a partner would need a larger overlap than what is left from here on.
    reach = F.floor((F.col("n") - F.col("place")) * (100 + percent) / percent) - F.col("n")
    placed = (common.withColumn("quarter", quarter).join(sets, "class")
              .withColumn("place", place).withColumn("reach", reach)
              .where(F.col("reach") * 100 >= F.col("n") * percent))
    # By size, a gap that no set reaches across separates the sets that share a shingle.
    by_size = Window.partitionBy("shingle").orderBy("n", "class")
    before = by_size.rowsBetween(Window.unboundedPreceding, -1)
    gap = F.coalesce(F.max("reach").over(before) < F.col("n"), F.lit(True))
    part = (placed.withColumn("gap", gap.cast("int"))
            .withColumn("part", F.sum("gap").over(by_size.rowsBetween(Window.unboundedPreceding, 0))))
    whole = Window.partitionBy("shingle", "part")
    meeting = (part.withColumn("least", F.min("n").over(whole)).where("reach >= least")
               .withColumn("first", F.min("class").over(whole)))
    return connected_components(meeting.where("class != first").select(
        F.col("class").alias("a"), F.col("first").alias("b")))


def _bitmaps(sets: list[np.ndarray]) -> np.ndarray:
    """One row of bits for each set, with about four times as many bits as its largest set has shingles."""
    bits = 1 << max(6, int(max(map(len, sets))).bit_length() + 2)
    out = np.zeros((len(sets), bits), bool)
    for row, shingles in zip(out, sets, strict=True):
        row[shingles & np.uint64(bits - 1)] = True
    return np.packbits(out, axis=1).view(np.uint64)


def link_tile(sets: list[np.ndarray], copies: np.ndarray, split: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """For each set of a tile, how many documents it links with and the first set that links connect it to.

    The first ``split`` sets are compared with all others from there on, or with each other
    if there are no others. ``copies`` has the number of documents of each set.
    """
    sizes, bitmaps, parent = np.array(list(map(len, sets))), _bitmaps(sets), list(range(len(sets)))
    shingles, places = np.unique(np.concatenate(sets), return_inverse=True)
    places = np.split(places, np.cumsum(sizes)[:-1])
    common = np.zeros(len(shingles), np.int64)

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    links = np.zeros(len(sets), np.int64)
    for i in range(split):
        start = split if split < len(sets) else i + 1
        own, rest = bitmaps[i], slice(start, None)
        # Each bit that only one set has stands for at least one shingle that the other lacks.
        bound = np.minimum(sizes[i] - np.bitwise_count(own & ~bitmaps[rest]).sum(axis=1, dtype=np.int64),
                           sizes[rest] - np.bitwise_count(bitmaps[rest] & ~own).sum(axis=1, dtype=np.int64))
        able = np.flatnonzero(bound * (100 + percent) >= percent * (sizes[i] + sizes[rest])) + start
        if not len(able):
            continue
        common[places[i]] = 1
        overlap = np.add.reduceat(common[np.concatenate([places[j] for j in able])],
                                  np.cumsum(sizes[able]) - sizes[able])
        common[places[i]] = 0
        linked = able[overlap * (100 + percent) >= percent * (sizes[i] + sizes[able])]
        links[i] += copies[linked].sum()
        links[linked] += copies[i]
        for j in linked.tolist():
            a, b = sorted((root(i), root(j)))
            parent[b] = a
    return links, np.array(list(map(root, range(len(sets)))))


def _links(members: DataFrame, size: int, percent: int) -> DataFrame:
    """(a, b, n_links): a class, one that links connect it to, and with how many documents of other classes it links.

    A class has a row for each tile in which it has links. ``members`` has cluster, class, n, copies and text.
    """
    band = F.floor(F.log(F.col("n")) / F.log(F.lit(100 / percent)) + F.lit(1e-9)).cast("int")
    banded = members.withColumn("band", band)
    # Bands that are too large for one block are dealt out to several.
    blocks = banded.groupBy("cluster", "band").agg(F.greatest(
        F.ceil(F.sum("n") / BLOCK_SHINGLES), F.ceil(F.count(F.lit(1)) / BLOCK_CLASSES)).alias("blocks"))
    near = blocks.select("cluster", "band", F.explode(F.array(F.col("band") - 1, F.col("band"), F.col("band") + 1))
                         .alias("other"), "blocks")
    # For each band, how many blocks it has itself and its neighbours have.
    around = near.groupBy("cluster", F.col("other").alias("band")).agg(
        *(F.coalesce(F.max(F.when(F.col("band") == F.col("other") + d, F.col("blocks"))), F.lit(0)).alias(name)
          for d, name in ((-1, "below"), (0, "same"), (1, "above"))))

    def ids(shift: int, count: str):
        return F.when(F.col(count) > 0, F.transform(
            F.sequence(F.lit(0), F.col(count) - 1),
            lambda i: F.struct((F.col("band") + shift).alias("band"), i.alias("block")))).otherwise(F.array())

    own = F.struct("band", F.pmod(F.xxhash64("class"), F.col("same")).alias("block"))
    tiles = (banded.join(around, ["cluster", "band"])
             .withColumn("own", own)
             .withColumn("other", F.explode(F.concat(ids(-1, "below"), ids(0, "same"), ids(1, "above"))))
             .select("cluster", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                     (F.col("own") <= F.col("other")).alias("in_low"), "class", "copies", "text"))

    def compare(tile: pd.DataFrame) -> pd.DataFrame:
        # Pairs inside a block are left to the tile that has this block alone.
        tile = tile.sort_values("in_low", ascending=False, kind="stable")
        classes = tile["class"].to_numpy()
        links, first = link_tile([shingle_set(text, size) for text in tile["text"]], tile["copies"].to_numpy(),
                                 int(tile["in_low"].sum()), percent)
        return pd.DataFrame({"a": classes, "b": classes[first], "n_links": links})[links > 0]

    return tiles.groupBy("cluster", "low", "high").applyInPandas(compare, "a long, b long, n_links long")


def _groups(docs: DataFrame, classes: DataFrame, size: int, percent: int) -> DataFrame:
    """(class, first, n_links) for the classes with words.

    ``first`` is the document with the smallest doc_id that links lead to, nulls last.
    """
    sets = (classes.where("n_shingles > 0").groupBy("class")
            .agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")).alias("first"),
                 F.count(F.lit(1)).alias("copies"), F.first("n_shingles").alias("n"),
                 F.first("quarters").alias("quarters")))
    clusters = _clusters(_postings(docs, size, percent), sets.select("class", "n", "quarters"), percent)
    # Only texts with possible partners are compared.
    needed = clusters.select(F.col("node").alias("class"), F.col("component").alias("cluster")).join(sets, "class").select(
        F.col("first.row_key").alias("row_key"), "class", "n", "copies", "cluster")
    members = (docs.where("text IS NOT NULL").select(row_key().alias("row_key"), "text").join(needed, "row_key")
               .dropDuplicates(["row_key"]))
    links = stored(_links(members, size, percent), "links")
    components = connected_components(links).select(F.col("node").alias("class"), "component")
    others = links.groupBy(F.col("a").alias("class")).agg(F.sum("n_links").alias("others"))
    linked = (sets.select("class", "first", "copies").join(components, "class", "left").join(others, "class", "left")
              .select("class", "first", F.coalesce("component", "class").alias("group"),
                      (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links")))
    smallest = linked.groupBy("group").agg(F.min("first").alias("first"))
    return linked.drop("first").join(smallest, "group").select("class", "first", "n_links")


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id, the smallest doc_id reachable by links, and n_links.

    ``n_links`` is the number of other documents that a document links with, copies included.
    ``docs`` has doc_id and text; other columns are ignored. Documents without words
    (null, empty or only white space) link with nothing, each is its own component.
    Repeated rows link like any equal texts and stay. Rows with a null doc_id link like others and
    get a component_id from the others of their component, or null. An empty table gives no rows.
    """
    classes = stored(_classes(docs, size), "shingle-classes")
    return classes.join(_groups(docs, classes, size, percent), "class", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("first.doc_id")).otherwise(F.col("doc_id")).alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"))


def keep_one_of_each(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The documents without near copies: of each group, the one with the smallest doc_id stays, nulls last.

    Different texts that share a doc_id are different documents. Of repeated rows one
    stays. Documents without words all stay.
    """
    classes = stored(_classes(docs, size), "shingle-classes")
    first = _groups(docs, classes, size, percent).select(F.col("first.row_key").alias("_row_key")).distinct()
    has_words = F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    named = (docs.where(has_words).withColumn("_row_key", row_key()).join(first, "_row_key", "left_semi")
             .dropDuplicates(["_row_key"]).select(docs.columns))
    return named.unionByName(docs.where(~has_words))
