"""Mix document sources to target weights by water-filling with an epoch cap.

Each source should supply words in proportion to its weight, but none more than
``max_epochs`` times what it has. Sources that hit this cap are clamped and their
excess goes to the others by weight, until no source is above its cap. The common
level at which this settles is found directly: with sources sorted by cap per unit
of weight, the capped ones come first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPACE = r"\x20\x09-\x0D"
#: Each source is dealt into this many random groups, so that running sums over a
#: source of any size never meet in one task.
GROUPS = 4096
#: Columns that ``mix`` adds, in the place of any of these names.
ADDED = ("size", "source_size", "target", "taken")


def word_count(text: Column) -> Column:
    """Words of a text, separated by ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{SPACE}]+")), F.lit(0)).cast("long")


def water_fill(sources: DataFrame, max_epochs: float = 3.0) -> DataFrame:
    """Add ``target`` to one row per source with ``source_size`` and ``weight``.

    Targets add up to all sizes together and stay within ``max_epochs`` times the
    source's size. The windows run over one row per source.
    """
    everything = Window.partitionBy()
    order = Window.orderBy(F.col("_cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onwards = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    total = F.sum("source_size").over(everything)
    # The level if all earlier sources are capped and this one and the later ones aren't.
    level = (total - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))) / F.sum("weight").over(onwards)
    fits = F.col("_level") * F.col("weight") <= F.col("_cap")
    return (sources
            .withColumn("_cap", F.col("source_size") * F.lit(float(max_epochs)))
            .withColumn("_level", level)
            .withColumn("_first", F.max(F.when(fits, F.col("_level"))).over(everything))
            .withColumn("target", F.least("_cap", F.coalesce(F.col("_first") * F.col("weight"), "_cap")))
            .drop("_cap", "_level", "_first"))


def weigh_by_rank(sizes: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Give sources, in code point order with null last, the ``weights`` in turn."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sizes.withColumn("weight", F.get(F.array(*map(F.lit, map(float, weights))), rank % len(weights)))


def mix(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_epochs: float = 3.0,
        seed: int = 0) -> DataFrame:
    """Decide how many words the mix takes of each document.

    Adds ``size`` (words), ``source_size``, ``target`` (both of the source) and
    ``taken`` to doc_id, source, text and any other columns. A source whose target is 2.4 times
    its size repeats each document twice; of a seeded random order of its documents
    the first ones are taken once more until their words make up the missing 0.4.
    The last of these is taken in part, so every source meets its target to the word.

    A null text has size 0. Documents with a null source form a source of their own.
    Rows with a repeated doc_id count separately. The same rows and seed always give
    the same mix; an empty table gives no rows.
    """
    sized = docs.withColumn("size", word_count(F.col("text")))
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = water_fill(weigh_by_rank(sizes, weights), max_epochs).select(
        F.col("source").alias("_source"), "source_size", "target",
        F.floor(F.col("target") / F.greatest("source_size", F.lit(1))).alias("_whole"))

    lottery = F.xxhash64(F.lit(seed), "doc_id", "size")
    dealt = sized.withColumn("_draw", lottery).withColumn("_group", F.pmod("_draw", F.lit(GROUPS)))
    earlier = Window.partitionBy("_source").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    # At most GROUPS rows per source.
    groups = (dealt.groupBy(F.col("source").alias("_source"), F.col("_group")).agg(F.sum("size").alias("_words"))
              .withColumn("_before", F.coalesce(F.sum("_words").over(earlier), F.lit(0)))
              .join(targets.withColumnRenamed("_source", "_s"), F.col("_source").eqNullSafe(F.col("_s")))
              .select("_source", F.col("_group").alias("_g"), "_before", "source_size", "target", "_whole"))

    within = (Window.partitionBy("source", "_group").orderBy("_draw", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    missing = F.round(F.col("target") - F.col("_whole") * F.col("source_size")).cast("long")
    position = F.col("_before") + F.col("_inside")
    extra = F.greatest(F.lit(0), F.least(F.col("size"), missing - position))
    return (dealt.withColumn("_inside", F.coalesce(F.sum("size").over(within), F.lit(0)))
            .join(groups, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_group") == F.col("_g")))
            .withColumn("taken", F.col("_whole") * F.col("size") + extra)
            .select(*[c for c in docs.columns if c not in ADDED], *ADDED))


def repeat_documents(mixed: DataFrame) -> DataFrame:
    """Write the mix out: a row for each repetition, with the whole text.

    A partial repetition is written whole or not at all, whichever is nearer, so a source
    misses its target by half a document at most. Documents without words are kept once. ``mixed`` comes from :func:`mix`; its
    added columns are dropped again.
    """
    rounds = F.when(F.col("size") == 0, 1).otherwise(F.round(F.col("taken") / F.col("size")))
    return (mixed.withColumn("_rounds", rounds.cast("int")).where("_rounds > 0")
            .withColumn("_round", F.explode(F.sequence(F.lit(1), "_rounds")))
            .withColumn("n_chars", F.length("text").cast("long"))
            .drop("_round", "_rounds", *ADDED))
