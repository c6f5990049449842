"""Vectors with whole components, so that scores and distances are exact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def whole(vectors: DataFrame, scale: int) -> DataFrame:
    """vec_id, label and ``q``: the components of ``embedding`` times ``scale``, rounded down.

    Rows whose vector is null or has a null or non-finite component are left out.
    """
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.where(F.col("embedding").isNotNull() & ~bad).select(
        "vec_id", "label", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("q"))
