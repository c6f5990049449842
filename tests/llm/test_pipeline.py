"""The chained stages and the ready-made jobs, over small tables made up for the test."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from vigilant.llm import jobs, mixing, quality_rules_model


@pytest.fixture()
def folder(spark, scratch):
    rng = random.Random(1)
    words = [f"{a}{b}" for a in ("ba", "ke", "lo", "mi") for b in ("ran", "tel", "sor", "nid", "pum")]
    prose = lambda: " ".join(" ".join(rng.choices(words, k=9)).capitalize() + "." for _ in range(6))
    texts = [prose() for _ in range(150)] + ["#### $$$ " * 30 + str(i) for i in range(50)]
    texts[1] = texts[0] + " Baran."                                # a near copy
    texts[2] += " api_key = " + "".join(rng.choices("abcdefgh0123456789", k=30))
    texts[3] = None
    docs = [(i, t, "en", "ab"[i % 2], len(t or ""), f"own {i}", i, i) for i, t in enumerate(texts)]
    (spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long, spans string, "
                           "size int, words int").write.parquet(f"{scratch}/documents.parquet"))
    (spark.createDataFrame([(i, int(i < 150), 0) for i in range(200) if i != 3], "doc_id long, quality int, toxic int")
     .write.parquet(f"{scratch}/labels.parquet"))
    return scratch


def test_each_stage_keeps_what_it_should(spark, folder):
    docs = jobs.table(spark, folder, "documents")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, stage(spark, docs, folder)
        if name != "packing":
            assert docs.columns == before.columns
            kept[name] = {r.doc_id: r for r in docs.collect()}
            assert all(r["size"] == r.words == r.doc_id and r.spans == f"own {r.doc_id}" for r in kept[name].values())
    good, single, clean, mixed = kept.values()
    assert set(range(150)) - {3} <= set(good) <= set(range(150))
    assert set(single) == set(good) - {1}
    assert set(clean) == set(single) and clean[2].text.endswith("[secret]") and clean[0].text == good[0].text
    assert set(mixed) <= set(clean)
    pieces = docs.groupBy("doc_id").count().collect()
    assert {r.doc_id for r in pieces} == set(mixed)


def test_columns_of_any_name_survive(spark):
    docs = spark.createDataFrame([(1, "a b", "s", 7, 8, 9)], "doc_id long, text string, source string, words int, chars int, size int")
    scored = quality_rules_model.score(docs, quality_rules_model.RuleModel(0.0, ())).first()
    assert (scored.words, scored.chars, scored["size"], scored.score) == (7, 8, 9, 0.5)
    assert mixing.mix(docs).columns.count("size") == 1


def test_held_out_documents_are_those_of_one_fold(spark, folder):
    scored = jobs.score_quality(spark, folder)
    assert scored.where(F.col("held_out") != (F.crc32(F.col("doc_id").cast("string")) % 4 == 2)).count() == 0
    rows = scored.where("held_out AND doc_id != 3").collect()
    assert sum(r.predicted == (r.doc_id < 150) for r in rows) >= 0.95 * len(rows)
