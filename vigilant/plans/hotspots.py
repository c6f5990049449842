"""Customer groups that cancel clearly more often than the average."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilant.functions.common import churned_flag, delay_bucket, distinct_customers
from vigilant.operators.rules import first_installation
from vigilant.sources.tables import Tables

ATTRIBUTES = ["region", "age_group", "acquisition_channel", "contract_length_months", "delay_bucket", "has_ticket",
              "has_upsell"]


def subscription_profiles(t: Tables) -> DataFrame:
    """Number of subscriptions ``n``, and of cancelled ones ``x``, for each combination of attributes."""
    visits = first_installation(t.installations).select(
        "customer_id", delay_bucket(F.col("installation_delay_days")).alias("delay_bucket"))
    having = {flag: rows.select("customer_id").distinct().withColumn(flag, F.lit(1))
              for flag, rows in (("has_ticket", t.support_tickets), ("has_upsell", t.upsells))}
    subs = t.subscriptions.select("customer_id", churned_flag(F.col("cancellation_date")).alias("cancelled"))
    for rows in (visits, *having.values()):
        subs = subs.join(rows, "customer_id", "left")
    return (subs.fillna(0, list(having)).join(distinct_customers(t.customers), "customer_id")
            .groupBy(*ATTRIBUTES).agg(F.count(F.lit(1)).alias("n"), F.sum("cancelled").alias("x")))


def churn_hotspots(t: Tables, depth: int = 3, min_size: int = 30, deviations: float = 3.0) -> DataFrame:
    """Groups of at least ``min_size`` subscriptions that share up to ``depth`` attributes and cancel too often.

    Too often means more cancellations than expected at the overall rate by over ``deviations`` standard
    deviations. Attributes that don't define a group are null; a missing value defines none. Subscriptions are
    first counted by combination of all attributes, and groups are formed from these counts.
    """
    profiles = subscription_profiles(t)
    sets = [[F.col(c) for c in chosen] for size in range(1, depth + 1) for chosen in combinations(ATTRIBUTES, size)]
    groups = profiles.groupingSets(sets, *ATTRIBUTES).agg(
        F.sum("n").alias("subscriptions"), F.sum("x").alias("cancelled"),
        *[F.grouping(c).alias(f"any_{c}") for c in ATTRIBUTES])
    for c in ATTRIBUTES:
        groups = groups.where((F.col(f"any_{c}") == 1) | F.col(c).isNotNull())
    share = profiles.agg(F.sum("x") / F.sum("n")).scalar()
    expected = F.col("subscriptions") * F.col("share")
    excess = F.col("cancelled") - expected
    return (groups.where(F.col("subscriptions") >= min_size).withColumn("share", share)
            .where(excess > deviations * F.sqrt(expected * (1 - F.col("share"))))
            .select(*ATTRIBUTES, "subscriptions", "cancelled", excess.alias("excess_cancellations")))


# The same result as DuckDB SQL.
CHURN_HOTSPOTS_SQL = f"""
WITH first_visit AS (
  SELECT customer_id, CASE WHEN installation_delay_days <= 2 THEN '0–2' WHEN installation_delay_days <= 5 THEN '3–5'
                      ELSE '6+' END AS delay_bucket FROM installations
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY scheduled_date NULLS LAST, installation_id) = 1),
s AS (SELECT region, age_group, acquisition_channel, contract_length_months, delay_bucket,
             CAST(customer_id IN (SELECT customer_id FROM support_tickets) AS INTEGER) AS has_ticket,
             CAST(customer_id IN (SELECT customer_id FROM upsells) AS INTEGER) AS has_upsell,
             CAST(cancellation_date IS NOT NULL AS INTEGER) AS gone
      FROM subscriptions JOIN (SELECT DISTINCT * FROM customers) c USING (customer_id)
      LEFT JOIN first_visit USING (customer_id)),
g AS (SELECT {", ".join(ATTRIBUTES)}, COUNT(*) AS n, SUM(gone) AS x, (SELECT AVG(gone) FROM s) AS p,
             7 - bit_count(GROUPING({", ".join(ATTRIBUTES)})) AS size
      FROM s GROUP BY CUBE ({", ".join(ATTRIBUTES)}))
SELECT {", ".join(ATTRIBUTES)}, n, CAST(x AS BIGINT), x - n * p FROM g
WHERE size BETWEEN 1 AND 3 AND n >= 30 AND x - n * p > 3 * sqrt(n * p * (1 - p))
  AND size = {" + ".join(f"({c} IS NOT NULL)::INTEGER" for c in ATTRIBUTES)}
"""
