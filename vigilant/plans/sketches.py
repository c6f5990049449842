"""Approximate dashboards: distinct counts and quantiles from mergeable sketches.

``approx_count_distinct`` (HyperLogLog++) and ``percentile_approx`` (Greenwald-
Khanna summaries) are partial aggregates: each task builds a small sketch and
only sketches cross the network, whatever the group sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilant.functions.common import distinct_customers, year_month
from vigilant.sources.tables import Tables

# Relative standard deviation of the distinct-count sketch (about 1%).
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: rank error at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10000


def approx_paying_customers_by_month(t: Tables, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct customers with any payment row, per month of payment date."""
    return (t.payments.groupBy(year_month(F.col("payment_date")).alias("month"))
            .agg(F.approx_count_distinct("customer_id", rsd).cast("double")
                 .alias("paying_customers_estimate")))


def approx_resolution_quantiles(t: Tables, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of resolution hours per issue type."""
    tickets = (t.support_tickets.dropDuplicates(["ticket_id"])
               .where(F.col("resolution_time_hours").isNotNull()))
    q = F.percentile_approx("resolution_time_hours", [0.5, 0.9, 0.99], accuracy)
    return (tickets.groupBy("issue_type").agg(q.alias("q"))
            .select("issue_type", F.col("q")[0].cast("double").alias("p50"),
                    F.col("q")[1].cast("double").alias("p90"),
                    F.col("q")[2].cast("double").alias("p99")))


def approx_delay_quantiles_by_region(t: Tables, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile installation delay per customer region."""
    inst = (t.installations.where(F.col("installation_delay_days").isNotNull())
            .select("customer_id", "installation_delay_days")
            .join(distinct_customers(t.customers.select("customer_id", "region")),
                  "customer_id", "inner"))
    q = F.percentile_approx("installation_delay_days", [0.5, 0.9], accuracy)
    return (inst.groupBy("region").agg(q.alias("q"))
            .select("region", F.col("q")[0].cast("double").alias("p50"),
                    F.col("q")[1].cast("double").alias("p90")))
