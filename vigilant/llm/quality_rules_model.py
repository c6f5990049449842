"""A quality classifier made of readable rules.

Shallow trees are grown on text statistics; every path from a root to a node is a
rule, a conjunction of comparisons. A logistic regression with a lasso penalty weighs
the rules and drops most of them. What is left is compiled into one Spark expression,
so scoring a corpus needs neither the trees nor Python.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilant.llm.storage import stored

SPACE = r"\x20\x09-\x0D"
#: Statistics of a text, as Spark SQL over ``chars``, ``words``, ``lines`` and ``text``.
STATISTICS: dict[str, str] = {
    "n_words": "size(words)",
    "word_length": "chars / greatest(size(words), 1)",
    "distinct_words": "size(array_distinct(words)) / greatest(size(words), 1)",
    "distinct_lines": "size(array_distinct(lines)) / greatest(size(lines), 1)",
    "words_per_line": "size(words) / greatest(size(lines), 1)",
    "upper": "(chars - length(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', ''))) / greatest(chars, 1)",
    "digits": "(chars - length(translate(text, '0123456789', ''))) / greatest(chars, 1)",
    "stops": "(chars - length(translate(text, '.,;:!?', ''))) / greatest(chars, 1)",
    "symbols": "(chars - length(translate(text, '#*$%&|<>{}[]()=+_/@~^', ''))) / greatest(chars, 1)",
}

#: A comparison: statistic, whether it must be at most (else above), bound.
Condition = tuple[str, bool, float]


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules; the score is the logistic function of the weights of those that hold."""

    intercept: float
    rules: tuple[tuple[tuple[Condition, ...], float], ...]

    def score(self) -> Column:
        """The score as an expression over the statistics' columns."""
        total = F.lit(self.intercept)
        for rule, weight in self.rules:
            total = total + F.when(holds(rule), F.lit(weight)).otherwise(F.lit(0.0))
        return 1 / (1 + F.exp(-total))


def holds(rule: tuple[Condition, ...]) -> Column:
    """Whether all comparisons of a rule hold."""
    out = F.lit(True)
    for name, at_most, bound in rule:
        out = out & ((F.col(name) <= bound) if at_most else (F.col(name) > bound))
    return out


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add the ``STATISTICS`` to documents, dropping the text; a null text counts as empty."""
    text = F.coalesce("text", F.lit(""))
    parts = docs.select(
        *(c for c in docs.columns if c not in ("text", *STATISTICS)), text.alias("text"),
        F.length(text).alias("chars"),
        F.filter(F.split(text, f"[{SPACE}]+"), lambda w: w != "").alias("words"),
        F.filter(F.split(text, r"\n[\x20\x09-\x0D]*"), lambda line: line != "").alias("lines"))
    return parts.select("*", *(F.expr(sql).cast("double").alias(name) for name, sql in STATISTICS.items())).drop(
        "text", "chars", "words", "lines")


def tree_rules(description: str) -> set[tuple[Condition, ...]]:
    """All paths from the roots of a forest, as described by Spark, to its inner nodes and leaves."""
    names, path, rules = list(STATISTICS), [], set()
    for line in description.splitlines():
        if m := re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) ([-\d.Ee]+)\)", line):
            depth = len(m[1])
            path = [(d, c) for d, c in path if d < depth]
            path.append((depth, (names[int(m[2])], m[3] == "<=", float(m[4]))))
            rules.add(tuple(dict.fromkeys(c for _, c in path)))
    return rules


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, n_trees: int = 12, depth: int = 3,
        penalty: float = 0.001, seed: int = 7) -> RuleModel:
    """Learn from about ``max_rows`` labelled documents, chosen by a hash of their doc_id.

    ``labels`` has doc_id and quality (1 good, 0 bad); rows with nulls are skipped, and
    a doc_id with both labels counts as bad. With labels of one kind only, the model
    gives every text that kind's share, smoothed.
    """
    clean = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(
        F.min("quality").cast("double").alias("label"))
    n, good = clean.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if good in (0, n):
        return RuleModel(log_odds(good, n), ())
    share = max_rows / n
    # Bounded by max_rows, so it can go to every task.
    sample = F.broadcast(clean.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
                         .withColumnRenamed("doc_id", "_labelled"))
    data = stored(with_statistics(docs.select("doc_id", "text").join(sample, F.col("doc_id") == F.col("_labelled"))),
                  "quality-sample").coalesce(4)
    features = array_to_vector(F.array(*STATISTICS)).alias("features")
    forest = RandomForestClassifier(numTrees=n_trees, maxDepth=depth, seed=seed, featureSubsetStrategy="onethird",
                                    minInstancesPerNode=5).fit(data.select("label", features))
    rules = sorted(tree_rules(forest.toDebugString))
    held = array_to_vector(F.array(*(holds(rule).cast("double") for rule in rules))).alias("features")
    weights = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=60, standardization=False).fit(
        data.select("label", held))
    return RuleModel(float(weights.intercept), tuple(
        (rule, float(w)) for rule, w in zip(rules, weights.coefficients, strict=True) if w))


def log_odds(good: float, n: int) -> float:
    """Log odds of a good label with half a count added to both kinds."""
    return math.log((good + 0.5) / (n - good + 0.5))


def score(docs: DataFrame, model: RuleModel) -> DataFrame:
    """The documents' columns without the text, with ``score``: near 1 for good texts, also for empty ones' own odds.

    A column of that name is replaced; all others stay, whatever their names.
    """
    others = F.struct(*(c for c in docs.columns if c not in ("text", "score"))).alias("_row")
    return with_statistics(docs.select(others, "text")).select("_row.*", model.score().alias("score"))
