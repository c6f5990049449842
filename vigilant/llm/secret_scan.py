"""Find secrets in texts: known formats by pattern, others by how random their characters are.

Two first-order Markov models of characters are learned from labelled samples, one of
random strings and one of ordinary identifiers. A long token that the first explains
far better than the second is taken for a secret. Scanning and redaction use Spark
expressions only; the models become one array of log-likelihood ratios.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kind -> pattern and the least length of its secret part (a group number, 0 for all).
#: The order is that of spans which start at the same place.
PATTERNS: dict[str, tuple[str, int, int]] = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
#: Tokens that the models judge, and the least length of what is left of one beside known formats.
LEAST = 20
CANDIDATE = rf"[A-Za-z0-9+/_=-]{{{LEAST},}}"
#: How many occurrences of a character its overall frequency is worth in a model of what follows another.
PRIOR = 3
#: One in so many samples is held out, to tell where the models' judgements part.
HELD_OUT = 5
#: Printable ASCII, the characters of the models.
FIRST, SIGNS = 32, 96
SMALL = range(ord("a") - FIRST, ord("z") - FIRST + 1)
BLOCK = 256


def add(a: Column, b: Column) -> Column:
    return a + b


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once. Inside a lambda, it would be anew for each element."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running_sum(lengths: Column) -> Column:
    """For each number of an array, the sum of those before it.

    Works in blocks, as appending to one long array would take quadratic time.
    """
    def block(numbers: Column, b: Column) -> Column:
        return F.slice(numbers, b * BLOCK + 1, F.lit(BLOCK))

    def inside(numbers: Column, before: Column) -> Column:
        start = F.struct(before.alias("at"), F.array().cast("array<int>").alias("out"))
        return F.aggregate(
            numbers, start,
            lambda acc, n: F.struct((acc["at"] + n).alias("at"), F.array_append(acc["out"], acc["at"]).alias("out")),
            lambda acc: acc["out"])

    def summed(numbers: Column) -> Column:
        blocks = F.sequence(F.lit(0), F.floor((F.size(numbers) - 1) / BLOCK).cast("int"))
        return let(F.transform(blocks, lambda b: F.aggregate(block(numbers, b), F.lit(0), add)),
                   lambda sums: F.flatten(F.transform(blocks, lambda b: inside(
                       block(numbers, b), F.aggregate(F.slice(sums, F.lit(1), b), F.lit(0), add)))))

    return let(lengths, summed)


def matches(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches as (start, end, value), in code points."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    # What lies between the matches tells where they are. There is one gap more than there are matches.
    gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found))
    steps = F.zip_with(gaps, found, lambda gap, value: F.struct(
        F.length(gap).alias("gap"), F.length(value).alias("size"), value.alias("value")))

    def placed(steps: Column) -> Column:
        return F.zip_with(steps, running_sum(F.transform(steps, lambda x: x["gap"] + x["size"])), lambda x, before: F.struct(
            (before + x["gap"]).alias("start"), (before + x["gap"] + x["size"]).alias("end"), x["value"].alias("value")))

    return F.when(F.size(found) > 0, let(steps, placed)).otherwise(
        F.array().cast("array<struct<start:int,end:int,value:string>>"))


def pattern_spans(text: Column) -> Column:
    """Spans (start, kind number, end, value) of the known formats, in order."""
    def kind_spans(number: int, pattern: str, group: int, least: int) -> Column:
        kept = F.filter(matches(text, pattern),
                        lambda m: F.length(F.regexp_extract(m["value"], pattern, group)) >= least)
        return F.transform(kept, lambda m: F.struct(
            m["start"].alias("start"), F.lit(number).alias("kind"), m["end"].alias("end"), m["value"].alias("value")))

    kinds = [kind_spans(number, *rule) for number, rule in enumerate(PATTERNS.values())]
    return F.array_sort(F.concat(*kinds))


def _pairs(value: Column) -> Column:
    """Numbers of the pairs of neighbouring characters, and a null at the end."""
    codes = F.transform(F.regexp_extract_all(value, F.lit("[ -~]"), F.lit(0)), lambda c: F.ascii(c) - FIRST)
    return let(codes, lambda codes: F.zip_with(codes, F.slice(codes, F.lit(2), F.size(codes)),
                                               lambda code, following: code * SIGNS + following))


def _model(counts: dict[int, float]) -> list[float]:
    """Log probability of each character after each, backing off to how frequent it is after any."""
    total, after = sum(counts.values()), [0] * SIGNS
    single = [0.5] * SIGNS
    for pair, n in counts.items():
        after[pair // SIGNS] += n
        single[pair % SIGNS] += n
    return [math.log((counts.get(pair, 0) + PRIOR * single[pair % SIGNS] / (total + SIGNS / 2))
                     / (after[pair // SIGNS] + PRIOR)) for pair in range(SIGNS ** 2)]


def _evened(counts: dict[int, int]) -> dict[int, float]:
    """Counts shared out among small letters, capitals, digits and other signs, as random strings draw from these evenly."""
    kinds = [next((kind for kind, test in enumerate((str.islower, str.isupper, str.isdigit)) if test(chr(FIRST + sign))), 3)
             for sign in range(SIGNS)]
    totals: dict[tuple[int, int], float] = {}
    for pair, n in counts.items():
        key = kinds[pair // SIGNS], kinds[pair % SIGNS]
        totals[key] = totals.get(key, 0) + n / (kinds.count(key[0]) * kinds.count(key[1]))
    return {pair: totals.get((kinds[pair // SIGNS], kinds[pair % SIGNS]), 0) for pair in range(SIGNS ** 2)}


def train(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of each pair of characters, from samples (value, random).

    Random strings also count in capitals and in small letters, as keys come in all three, and identifiers as
    parts of longer ones, joined by signs or capitals. The ratios are shifted so
    that the sum over a string is above 0 if it is rather random: at the point that held-out random strings
    and identifiers are equally many standard deviations from. Small letters decide, being hardest to tell. At most 4 x SIGNS squared counts reach
    the driver. Null values are skipped; without samples of both kinds all ratios are 0.
    """
    word = F.initcap("value")
    joined = [F.concat("value", F.lit(sign), "value") for sign in "_-/"]
    value = F.explode(F.when(F.col("random"), F.array("value", F.lower("value"), F.upper("value")))
                      .otherwise(F.array(*joined, F.upper(joined[0]), F.concat(word, word)))).alias("value")
    held_out = F.pmod(F.xxhash64("value"), F.lit(HELD_OUT)) == 0
    counts = (samples.where("value IS NOT NULL AND random IS NOT NULL").select("random", held_out.alias("held_out"), value)
              .select("random", "held_out", F.explode(_pairs(F.col("value"))).alias("pair")).where("pair IS NOT NULL")
              .groupBy("random", "held_out", "pair").count().collect())
    seen = {(random, held): {r["pair"]: r["count"] for r in counts if (r["random"], r["held_out"]) == (random, held)}
            for random in (True, False) for held in (True, False)}
    if not (seen[True, False] and seen[False, False]):
        return [0.0] * SIGNS ** 2
    ratios = [a - b for a, b in zip(_model(_evened(seen[True, False])), _model(seen[False, False]), strict=True)]

    def spread(kind: bool) -> tuple[float, float]:
        tested = seen[kind, True] or seen[kind, False]
        tested = {pair: n for pair, n in tested.items() if pair // SIGNS in SMALL and pair % SIGNS in SMALL} or tested
        total = sum(tested.values())
        mean = sum(n * ratios[pair] for pair, n in tested.items()) / total
        return mean, math.sqrt(sum(n * (ratios[pair] - mean) ** 2 for pair, n in tested.items()) / total) + 1e-9

    (high, high_spread), (low, low_spread) = spread(True), spread(False)
    middle = (high * low_spread + low * high_spread) / (high_spread + low_spread)
    return [ratio - middle for ratio in ratios]


def labelled_samples(docs: DataFrame, max_docs: int = 20_000) -> DataFrame:
    """Samples (value, random) from about ``max_docs`` documents, chosen by a hash of their text.

    Values of known secret formats count as random strings, other words of 8 or more
    letters, digits and underscores as ordinary identifiers.
    """
    share = max_docs / max(docs.count(), 1)
    chosen = docs.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000).select("text")
    secrets = chosen.select(F.explode(pattern_spans(F.col("text"))).alias("s")).select(
        F.regexp_extract("s.value", r"([A-Za-z0-9+/_.=-]+)$", 1).alias("value"), F.lit(True).alias("random"))
    names = chosen.select(F.explode(F.regexp_extract_all("text", F.lit(r"(?<![\w+/=-])[A-Za-z_]{8,}(?![\w+/=-])"),
                                                         F.lit(0))).alias("value"), F.lit(False).alias("random"))
    return secrets.unionByName(names)


def _uncovered(m: Column, spans: Column) -> Column:
    """Parts (start, end, value) of a match that none of the sorted ``spans`` covers; some may be empty."""
    def part(start: Column, end: Column) -> Column:
        return F.struct(start.alias("start"), end.alias("end"),
                        F.substr(m["value"], start - m["start"] + 1, F.greatest(end - start, F.lit(0))).alias("value"))

    return F.aggregate(
        F.filter(spans, lambda s: (s["start"] < m["end"]) & (m["start"] < s["end"])),
        F.struct(m["start"].alias("at"), F.array().cast("array<struct<start:int,end:int,value:string>>").alias("out")),
        lambda acc, s: F.struct(F.greatest(acc["at"], s["end"]).alias("at"),
                                F.array_append(acc["out"], part(acc["at"], s["start"])).alias("out")),
        lambda acc: F.array_append(acc["out"], part(acc["at"], m["end"])))


def scan(docs: DataFrame, ratios: list[float]) -> DataFrame:
    """Add ``spans`` to the documents: (start, kind, end, value), sorted, in code points.

    All spans of known formats stay; random tokens are added, and random parts of tokens that known
    formats cover only partly. A null or empty text has no spans. All rows and other columns stay as they are.
    """
    table = F.split(F.lit(",".join(f"{x:.4f}" for x in ratios)), ",").cast("array<double>")

    def is_random(m: Column) -> Column:
        return F.aggregate(_pairs(m["value"]), F.lit(0.0), lambda acc, p: acc + F.coalesce(F.get(table, p), F.lit(0.0))) > 0

    text = F.coalesce("text", F.lit(""))
    known = docs.withColumn("_known", pattern_spans(text)).withColumn("_tokens", matches(text, CANDIDATE))
    parts = F.flatten(F.transform("_tokens", lambda m: _uncovered(m, F.col("_known"))))
    free = F.filter(parts, lambda m: (F.length(m["value"]) >= LEAST) & is_random(m))
    added = F.transform(free, lambda m: F.struct(
        m["start"].alias("start"), F.lit(len(PATTERNS)).alias("kind"), m["end"].alias("end"), m["value"].alias("value")))
    return known.withColumn("spans", F.array_sort(F.concat("_known", added))).drop("_known", "_tokens")


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    kinds = F.array(*map(F.lit, [*PATTERNS, "random"]))
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(kinds, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))))


def span_report(scanned: DataFrame) -> DataFrame:
    """Per document: how many secrets of each known format, a checksum of these, and all spans."""
    known = F.filter("spans", lambda s: s["kind"] < len(PATTERNS))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, i))).cast("long").alias(f"n_{kind}")
              for i, kind in enumerate(PATTERNS)]
    return scanned.select("doc_id", *counts, F.sha2(span_list(known), 256).alias("base_sha256"),
                          span_list(F.col("spans")).alias("spans"))


def redact(scanned: DataFrame, mask: str = "[secret]") -> DataFrame:
    """Put ``mask`` in the place of every span and drop the ``spans`` column; n_chars follows the text."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))

    def step(acc: Column, s: Column) -> Column:
        piece = F.concat(F.substr("text", acc["at"] + 1, s["start"] - acc["at"]), F.lit(mask))
        return F.struct(F.greatest(acc["at"], s["end"]).alias("at"),
                        F.when(s["start"] >= acc["at"], F.array_append(acc["out"], piece))
                        .otherwise(acc["out"]).alias("out"))

    clean = F.aggregate("spans", start, step, lambda acc: F.concat(
        F.concat_ws("", acc["out"]), F.substr("text", acc["at"] + 1)))
    text = F.when(F.size("spans") > 0, clean).otherwise(F.col("text"))
    return (scanned.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).drop("spans"))
