import random

from pyspark.sql import functions as F

from vigilant.llm import quality_ledger as ledger
from vigilant.llm import quality_rules_model as model

WORDS = "the of and river stone light walks under morning paper window seven garden quiet letter".split()


def prose(rng, n=80):
    return ". ".join(" ".join(rng.choices(WORDS, k=8)).capitalize() for _ in range(n // 8))


def test_measures_by_hand():
    assert ledger.measure(None) == ledger.measure("") == (0, 0, 0, 0, 0, 0)
    assert ledger.measure("a b\na b\n \n<é>") == (5, 7, 2, 3, 1, 0)
    assert ledger.repeated_words(list("abcdeXabcdefabcde")) == 15
    assert ledger.repeated_words(list("aaaaaa")) == 6
    assert ledger.repeated_words(list("aaaaa")) == 0
    assert ledger.measure("a b\x1cc")[0] == 1  # only ASCII white space separates words


def test_ledger_policies_and_ablations(spark):
    # Made-up texts: good, short, full of symbols, and with repeated lines.
    good = "\n".join(f"line {i} has some words number {i} of its own" for i in range(9))
    texts = [good, "short", " ".join(f"w{i}#" for i in range(40)), "one two three\n" * 12, None, good]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("failed", F.lit("x"))
    built = ledger.build_ledger(docs).withColumn("kept", ~ledger.fails("v1")).cache()
    assert [r.kept for r in built.orderBy("doc_id").collect()] == [True, False, False, False, False, True]
    rules = {r.rule: (r.n_failed, r.n_only) for r in ledger.ablations(built, "v1").collect()}
    assert rules["too_short"] == (2, 2)
    assert rules["many_symbols"] == (1, 1)
    assert rules["duplicate_lines"] == (1, 0)  # this text also repeats passages
    assert ledger.build_ledger(docs.limit(0)).count() == 0


def test_rule_model_on_held_out_texts(spark):
    rng = random.Random(1)
    rows = [(i, prose(rng) if i % 3 else prose(rng).upper().replace(".", "!!"), i % 3 > 0) for i in range(600)]
    docs = spark.createDataFrame([(i, text, "x", 0.5) for i, text, _ in rows],
                                 "doc_id long, text string, n_words string, score double").drop("score")
    labels = spark.createDataFrame([(i, int(good)) for i, _, good in rows if i < 400] + [(None, 1), (5, None)],
                                   "doc_id long, quality int")
    fitted = model.fit(docs, labels)
    assert fitted.rules
    extra = spark.createDataFrame([(1000, None, "x"), (1001, "", "x"), (1002, "word " * 200_000, "x")],
                                  "doc_id long, text string, n_words string")
    scores = {r.doc_id: r.score for r in model.score(docs.unionByName(extra), fitted).collect()}
    assert sum((scores[i] >= 0.5) == good for i, _, good in rows if i >= 400) >= 0.97 * 200
    assert scores[1000] == scores[1001] and all(0 <= s <= 1 for s in scores.values())


def test_rule_model_with_labels_of_one_kind(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, "c")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 1)], "doc_id long, quality int")
    assert {round(r.score, 3) for r in model.score(docs, model.fit(docs, labels)).collect()} == {0.833}
    assert {r.score for r in model.score(docs, model.fit(docs, labels.limit(0))).collect()} == {0.5}


def test_tree_paths():
    description = """Tree 0 (weight 1.0):
    If (feature 0 <= 5.0)
     If (feature 1 > 2.5E-3)
      Predict: 0.0
     Else (feature 1 <= 2.5E-3)
      Predict: 1.0
    Else (feature 0 > 5.0)
     Predict: 1.0"""
    low, high = ("n_words", True, 5.0), ("n_words", False, 5.0)
    assert model.tree_rules(description) == {
        (low,), (high,), (low, ("word_length", False, 0.0025)), (low, ("word_length", True, 0.0025))}
