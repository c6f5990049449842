"""What customers owe, and what they are expected to bring in."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigilant.functions.common import CYCLE_DAYS, MONEY, MONEY_SUM, OBS_END, current_payments, upsell_list_price
from vigilant.operators.rules import LIST_PRICES_SQL, subscription_recurring_fees
from vigilant.plans.analytics import tenure_survival_curve
from vigilant.sources.tables import Tables

#: Upper ages in days of the buckets of open charges; older ones fall in the last bucket.
AGES = (30, 60, 90)


def charges_before(start: Column, day: Column) -> Column:
    """How many charges, one each cycle from ``start`` on, fall before ``day``."""
    return F.greatest(F.ceil(F.datediff(day, start) / CYCLE_DAYS), F.lit(0))


def receivables_aging(t: Tables, as_of: dt.date = OBS_END) -> DataFrame:
    """Per customer with an open balance: what is owed on ``as_of``, by age of the charges.

    Payments settle the oldest charges first. An add-on is charged with every charge from its purchase on. Charges
    are counted by dates and never listed, so a subscription costs the same whatever its age.
    """
    at = F.lit(as_of)
    subs = t.subscriptions.where(F.col("start_date").isNotNull() & F.col("monthly_fee").isNotNull()).select(
        "customer_id", "start_date", "monthly_fee",
        F.date_add(F.least(F.coalesce("cancellation_date", at), at), 1).alias("end"))
    addons = (t.upsells.where(F.col("upsell_date") <= at).dropDuplicates(["upsell_id"])
              .groupBy("customer_id", "upsell_date").agg(F.sum(upsell_list_price(F.col("upsell_type"))).alias("price"))
              .where(F.col("price").isNotNull()))
    fees = subs.select("customer_id", "start_date", "end", F.col("start_date").alias("since"), F.col("monthly_fee").alias("fee"))
    fees = fees.unionByName(subs.join(addons, "customer_id").select(
        "customer_id", "start_date", "end", F.col("upsell_date").alias("since"), F.col("price").alias("fee")))

    def charged(older_than: int) -> Column:
        until = F.least("end", F.date_sub(at, older_than))
        n = charges_before(F.col("start_date"), until) - charges_before(F.col("start_date"), F.col("since"))
        return F.sum(F.col("fee") * F.greatest(n, F.lit(0)).cast("decimal(9,0)")).cast(MONEY_SUM)

    charges = fees.groupBy("customer_id").agg(charged(-1).alias("all"), *[charged(age).alias(f"over_{age}") for age in AGES])
    paid = (current_payments(t.payments).where((F.col("payment_status") == "paid") & (F.col("payment_date") <= at))
            .groupBy("customer_id").agg(F.sum("amount").alias("paid")))
    balance = charges.join(paid, "customer_id", "left").withColumn("paid", F.coalesce("paid", F.lit(0)).cast(MONEY_SUM))
    left = [F.greatest(F.col(c) - F.col("paid"), F.lit(0)).cast(MONEY_SUM) for c in ("all", *(f"over_{a}" for a in AGES))]
    buckets = [(newer - older).cast(MONEY_SUM) for newer, older in zip(left, left[1:])] + left[-1:]
    names = ["due_0_30", "due_31_60", "due_61_90", "due_over_90"]
    return balance.where(F.col("all") > F.col("paid")).select(
        "customer_id", left[0].alias("owed"), *[b.alias(name) for name, b in zip(names, buckets)])


def predicted_customer_value(t: Tables, as_of: dt.date = OBS_END, horizon_days: int = 360) -> DataFrame:
    """Charges and revenue that each subscription live on ``as_of`` should still bring within ``horizon_days``.

    A future charge counts with the chance that a subscription of this age lasts until then, by the survival
    curve. The chances depend on the age alone, so they are added up once for each age in days.
    """
    at = F.lit(as_of)
    bought = Tables(loader=lambda name: t.upsells.where(F.col("upsell_date") <= at) if name == "upsells" else getattr(t, name))
    live = subscription_recurring_fees(bought).where(
        (F.col("start_date") <= at) & (F.col("cancellation_date").isNull() | (F.col("cancellation_date") > at))
    ).withColumn("age", F.datediff(at, "start_date"))
    ages = live.select("age").distinct()
    ahead = ages.select("age", F.explode(F.sequence(F.col("age") + 1, F.col("age") + horizon_days)).alias("t"))
    points = ages.select("age", F.col("age").alias("day"), F.lit(True).alias("now")).unionByName(
        ahead.where(F.col("t") % CYCLE_DAYS == 0).select("age", (F.col("t") - 1).alias("day"), F.lit(False).alias("now")))
    steps = tenure_survival_curve(t, as_of).select(F.col("tenure_days").alias("day"), "survival")
    # A few rows for each day of age: the last step of the curve up to a day holds for that day.
    so_far = Window.orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    alive = (points.unionByName(steps, allowMissingColumns=True)
             .withColumn("alive", F.coalesce(F.min("survival").over(so_far), F.lit(1.0))).where(F.col("age").isNotNull()))
    expected = alive.groupBy("age").agg(
        (F.coalesce(F.sum(F.when(~F.col("now"), F.col("alive"))), F.lit(0.0)) / F.max(F.when(F.col("now"), F.col("alive"))))
        .alias("expected_charges"))
    return live.join(expected, "age").select(
        "subscription_id", "customer_id", F.col("fee").cast(MONEY).alias("recurring_fee"), "expected_charges",
        (F.col("expected_charges") * F.col("fee").cast("double")).alias("expected_revenue"))


# The same balances as DuckDB SQL, from a list of all charges.
RECEIVABLES_AGING_SQL = f"""
WITH charges AS (
  SELECT customer_id, monthly_fee, CAST(unnest(generate_series(start_date,
           least(COALESCE(cancellation_date, DATE '{{as_of}}'), DATE '{{as_of}}'), INTERVAL 30 DAY)) AS DATE) AS d
  FROM subscriptions WHERE start_date IS NOT NULL AND monthly_fee IS NOT NULL),
addons AS (SELECT DISTINCT upsell_id, customer_id, upsell_date, price FROM upsells u JOIN {LIST_PRICES_SQL}
           ON u.upsell_type = lp.upsell_type),
due AS (SELECT customer_id, DATE '{{as_of}}' - d AS age, monthly_fee AS fee FROM charges
        UNION ALL SELECT c.customer_id, DATE '{{as_of}}' - d, a.price
        FROM charges c JOIN addons a ON a.customer_id = c.customer_id AND a.upsell_date <= d),
paid AS (SELECT customer_id, SUM(amount) AS paid FROM (
           SELECT DISTINCT * FROM payments QUALIFY rank() OVER (PARTITION BY payment_id ORDER BY recorded_at DESC) = 1) p
         WHERE payment_status = 'paid' AND payment_date <= DATE '{{as_of}}' GROUP BY customer_id),
o AS (SELECT customer_id, SUM(fee) - COALESCE(ANY_VALUE(paid), 0) AS o0,
             greatest(COALESCE(SUM(fee) FILTER (age > 30), 0) - COALESCE(ANY_VALUE(paid), 0), 0) AS o30,
             greatest(COALESCE(SUM(fee) FILTER (age > 60), 0) - COALESCE(ANY_VALUE(paid), 0), 0) AS o60,
             greatest(COALESCE(SUM(fee) FILTER (age > 90), 0) - COALESCE(ANY_VALUE(paid), 0), 0) AS o90
      FROM due LEFT JOIN paid USING (customer_id) GROUP BY customer_id)
SELECT customer_id, o0, o0 - o30, o30 - o60, o60 - o90, o90 FROM o WHERE o0 > 0
"""
