"""How many installation visits a region must be able to make."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilant.functions.common import SLA_DAYS, distinct_customers
from vigilant.sources.tables import Tables


def visits_per_day_needed(days: list[int], visits: list[int], sla_days: int) -> int:
    """The fewest visits a day that serve everyone within ``sla_days``, given the visits wanted on each of ``days``.

    ``days`` ascend. First come, first served is best, as everybody may wait equally long. Then nobody waits too
    long if what is left at the end of a day always fits in the ``sla_days`` that follow.
    """
    def enough(capacity: int) -> bool:
        waiting, last = 0, days[0]
        for day, wanted in zip(days, visits, strict=True):
            waiting = max(0, waiting - capacity * (day - last - 1)) if day > last else 0
            waiting, last = max(0, waiting + wanted - capacity), day
            if waiting > capacity * sla_days:
                return False
        return True

    low, high = 1, max(1, *visits)
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if enough(middle) else (middle + 1, high)
    return low


def install_capacity_by_region(t: Tables, sla_days: int = SLA_DAYS) -> DataFrame:
    """Per region: visits, late ones, the most completed in a day, and the visits a day that keep the SLA.

    Visits are counted by region and day first; what one region's task gets is a row for each day.
    """
    regions = distinct_customers(t.customers.select("customer_id", "region"))
    visits = t.installations.where(F.col("scheduled_date").isNotNull()).join(regions, "customer_id")
    late = F.coalesce(F.col("installation_delay_days") > sla_days, F.lit(False)).cast("long")
    zero, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    events = visits.select("region", F.explode(F.array(
        F.struct(F.unix_date("scheduled_date").alias("day"), one.alias("visits"), late.alias("late"), zero.alias("done")),
        F.struct(F.unix_date("completed_date").alias("day"), zero.alias("visits"), zero.alias("late"), one.alias("done")),
    )).alias("e")).select("region", "e.*").where(F.col("day").isNotNull())
    daily = events.groupBy("region", "day").agg(*[F.sum(c).alias(c) for c in ("visits", "late", "done")])

    def summary(rows: pd.DataFrame) -> pd.DataFrame:
        wanted = rows[rows["visits"] > 0].sort_values("day")
        return pd.DataFrame({
            "region": rows["region"].iloc[:1], "visits": rows["visits"].sum(), "late_visits": rows["late"].sum(),
            "peak_completed": rows["done"].max(),
            "visits_per_day_needed": visits_per_day_needed(wanted["day"].tolist(), wanted["visits"].tolist(), sla_days)})

    return daily.groupBy("region").applyInPandas(
        summary, "region string, visits long, late_visits long, peak_completed long, visits_per_day_needed long")
