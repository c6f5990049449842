"""The distributed global row index against a single-partition row_number."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from vigilant.functions.ordering import with_row_index


def test_matches_row_number_with_a_heavy_key(spark):
    # One key holds a third of the rows, as a house account might.
    df = spark.range(3000).select(
        F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 97).alias("k"),
        (F.col("id") * 7919 % 3001).alias("v"), F.col("id"))
    got = with_row_index(df.repartition(5), ["k", "v", "id"], "g")
    exp = df.withColumn("g", F.row_number().over(Window.orderBy("k", "v", "id")) - 1)
    assert got.exceptAll(exp).isEmpty() and exp.exceptAll(got).isEmpty()


def test_empty_input(spark):
    df = spark.range(0).withColumn("k", F.lit(1))
    assert with_row_index(df, ["id"], "g").count() == 0
