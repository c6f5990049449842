import pytest

from vigilant.llm import mixing

SCHEMA = "doc_id long, source string, text string, lang string, n_chars long"


def docs(spark, rows):
    return spark.createDataFrame([(i, source, text, "en", 0) for i, (source, text) in enumerate(rows)], SCHEMA)


def brute_force_targets(sizes, weights, cap):
    """Clamp and share anew until no source is above its cap."""
    total, fixed = sum(sizes), {}
    while True:
        free = [i for i in range(len(sizes)) if i not in fixed]
        rest = total - sum(fixed.values())
        share = {i: rest * weights[i] / sum(weights[j] for j in free) for i in free}
        over = [i for i in free if share[i] > cap * sizes[i]]
        if not over:
            return [fixed.get(i, share.get(i)) for i in range(len(sizes))]
        fixed.update({i: cap * sizes[i] for i in over})


@pytest.mark.parametrize("sizes", [[10, 400, 30, 5, 1000, 7], [1, 1, 1, 1, 1, 100], [50, 50, 50, 50, 50, 50]])
def test_targets_match_repeated_clamping(spark, sizes):
    table = docs(spark, [(f"s{i}", "w " * n) for i, n in enumerate(sizes)])
    rows = mixing.mix(table).orderBy("source").collect()
    expected = brute_force_targets(sizes, [5, 2, 1] * 2, 3)
    assert [r.target for r in rows] == pytest.approx(expected)
    assert [r.taken for r in rows] == pytest.approx(expected, abs=0.51)


def test_whole_and_partial_repetitions(spark):
    table = docs(spark, [("a", f"w{i} " * (i % 7)) for i in range(100)] + [("b", "x\ty\nz") for _ in range(150)])
    mixed = mixing.mix(table, weights=(3, 1))
    rows = mixed.collect()
    for source in "ab":
        own = [r for r in rows if r.source == source]
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, abs=0.51)
    assert all(r.taken <= 3 * r.size for r in rows)
    assert sorted(rows) == sorted(mixing.mix(table.repartition(5), weights=(3, 1)).collect())
    written = mixing.repeat_documents(mixed)
    assert written.columns == table.columns
    texts = written.collect()
    for source, longest in (("a", 6), ("b", 3)):
        words = sum(len(r.text.split()) for r in texts if r.source == source)
        assert abs(words - sum(r.taken for r in rows if r.source == source)) <= longest / 2
    assert {r.text for r in texts} == {r.text for r in table.collect()}


def test_documents_are_written_whole(spark):
    table = docs(spark, [("a", "a b c d e f g h i j"), ("b", "k l m n o p q r s t")])
    rows = mixing.repeat_documents(mixing.mix(table, weights=(13, 7))).collect()  # 13 and 7 words
    assert sorted(r.text for r in rows) == ["a b c d e f g h i j", "k l m n o p q r s t"]


def test_nulls_repeats_and_empty_table(spark):
    table = docs(spark, [(None, "a b"), (None, None), ("s", "")]).unionByName(docs(spark, [(None, "a b")]))
    rows = mixing.mix(table).collect()
    assert sorted(r.taken for r in rows) == [0, 0, 2, 2]
    assert {r.source_size for r in rows if r.source is None} == {4}
    assert mixing.repeat_documents(mixing.mix(table)).count() == 4
    assert mixing.mix(table.limit(0)).count() == 0
