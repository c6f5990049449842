"""The exact half-up percentage against Python's decimal arithmetic, on generated counts."""

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from vigilant.functions.common import pct, round_half_up_avg


def _half_up(x: Decimal) -> float:
    return float(x.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


pairs = st.lists(st.tuples(st.integers(0, 10**9), st.integers(0, 10**9)), min_size=1,
                 max_size=60)


@settings(max_examples=15, deadline=None)
@given(pairs)
def test_pct_matches_decimal_half_up(spark, rows):
    rows = [(min(a, b), b) for a, b in rows]
    df = spark.createDataFrame(rows, "a long, b long")
    got = [r[0] for r in df.select(pct(F.col("a"), F.col("b"))).collect()]
    exp = [None if b == 0 else _half_up(Decimal(100 * a) / Decimal(b)) for a, b in rows]
    assert got == exp


@settings(max_examples=15, deadline=None)
@given(pairs)
def test_mean_matches_decimal_half_up(spark, rows):
    df = spark.createDataFrame(rows, "a long, b long")
    got = [r[0] for r in df.select(round_half_up_avg(F.col("a"), F.col("b"))).collect()]
    exp = [None if b == 0 else _half_up(Decimal(a) / Decimal(b)) for a, b in rows]
    assert got == exp


def test_ties_round_away_from_zero(spark):
    df = spark.createDataFrame([(1, 8), (1, 200), (1, 400), (5, 800)], "a long, b long")
    got = [r[0] for r in df.select(pct(F.col("a"), F.col("b"))).collect()]
    assert got == [12.5, 0.5, 0.25, 0.63]
