"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document. The ledger keeps what was measured and
one bit per failed rule, so a change of policy (which rules count) or a look at what
a single rule removes needs no second pass over the texts: policies are bit masks,
and ablations are sums over bit patterns.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYMBOLS = "#*$%&|<>"
WINDOW = 5
MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]

#: Rule name -> condition under which a document fails. The order gives the bits, so
#: new rules go to the end.
RULES: dict[str, str] = {
    "too_short": "n_words < 10",
    "repeated_passages": "100 * n_repeat_words > 20 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "duplicate_lines": "100 * n_dup_lines > 30 * n_lines",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 20 * n_words",
}
#: Policy version -> rules that count.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("too_short", "repeated_passages"),
    "v1": tuple(RULES),
}


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words that lie in a window of ``window`` words which the text holds twice or more."""
    first: dict[tuple, int] = {}
    covered = bytearray(len(words))
    mark = b"\1" * window
    for i, gram in enumerate(zip(*(words[k:] for k in range(window)), strict=False)):
        if (j := first.setdefault(gram, i)) != i:
            covered[i:i + window] = covered[j:j + window] = mark
    return sum(covered)


def measure(text: str | None) -> tuple[int, ...]:
    """The values of ``MEASURES``; words are separated by ASCII white space."""
    text = text or ""
    words = text.encode().split()
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    return (len(words), len(text) - sum(map(text.count, " \t\n\v\f\r")), sum(map(text.count, SYMBOLS)),
            len(lines), len(lines) - len(set(lines)), repeated_words(words))


def _measure_batches(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        values = pd.DataFrame([measure(text) for text in batch["text"]], columns=MEASURES, dtype="int64")
        yield pd.concat([batch[["doc_id"]].reset_index(drop=True), values], axis=1)


def build_ledger(docs: DataFrame) -> DataFrame:
    """doc_id, the measures and ``failed``: bit i is set if rule i of ``RULES`` fails.

    A null or empty text has no words and fails ``too_short``. Repeated rows and
    doc_ids each get their own row; other columns of ``docs`` are ignored.
    """
    schema = "doc_id long, " + ", ".join(f"{name} long" for name in MEASURES)
    measured = docs.select("doc_id", "text").mapInPandas(_measure_batches, schema)
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(F.lit(0)) for i, rule in enumerate(RULES.values())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measured.withColumn("failed", failed.cast("long"))


def policy_mask(rules: Iterable[str]) -> int:
    """The bits of the named rules."""
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in set(rules))


def fails(policy: str) -> Column:
    """Whether a ledger row fails any rule of the policy."""
    return F.col("failed").bitwiseAND(F.lit(policy_mask(POLICIES[policy]))) != 0


def ablations(ledger: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy removes: ``n_failed`` in all, ``n_only`` by this rule alone.

    ``n_only`` is how many documents would come back without the rule. Documents are
    first counted by their pattern of failures, of which there are few.
    """
    mask = policy_mask(POLICIES[policy])
    patterns = (ledger.groupBy(F.col("failed").bitwiseAND(F.lit(mask)).alias("pattern"))
                .agg(F.count(F.lit(1)).alias("n")))
    bits = F.explode(F.array(*(
        F.struct(F.lit(name).alias("rule"), F.lit(policy_mask([name])).cast("long").alias("bit"))
        for name in POLICIES[policy]))).alias("r")
    failed = F.col("pattern").bitwiseAND(F.col("r.bit")) != 0
    return (patterns.select("pattern", "n", bits).groupBy("r.rule").agg(
        F.coalesce(F.sum(F.when(failed, F.col("n"))), F.lit(0)).alias("n_failed"),
        F.coalesce(F.sum(F.when(F.col("pattern") == F.col("r.bit"), F.col("n"))), F.lit(0)).alias("n_only")))
