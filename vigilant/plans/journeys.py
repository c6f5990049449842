"""What happened to each customer, in order, and what follows a failed charge."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilant.functions.common import CYCLE_DAYS, OBS_END, current_payments, pct
from vigilant.functions.ordering import with_group_position
from vigilant.sources.tables import Tables

#: Event type -> table, date column and id column. Events of one day come in this order.
EVENTS = {
    "signup": ("customers", "signup_date", "customer_id"),
    "subscription_started": ("subscriptions", "start_date", "subscription_id"),
    "installation_completed": ("installations", "completed_date", "installation_id"),
    "ticket_opened": ("support_tickets", "created_date", "ticket_id"),
    "addon_bought": ("upsells", "upsell_date", "upsell_id"),
    "charge_paid": ("payments", "payment_date", "payment_id"),
    "charge_failed": ("payments", "payment_date", "payment_id"),
    "subscription_cancelled": ("subscriptions", "cancellation_date", "subscription_id"),
}
CHARGES = {"charge_paid": "paid", "charge_failed": "failed"}


def customer_event_log(t: Tables) -> DataFrame:
    """One dated, numbered row per event of a customer, from signup to cancellation.

    Charges count by their latest version. Accounts that no customer row names are included, and
    one that holds a large share of all payments is numbered by many tasks.
    """
    payments = current_payments(t.payments).where(F.col("payment_status").isin(*CHARGES.values()))

    def events(number: int, kind: str) -> DataFrame:
        table, date, key = EVENTS[kind]
        rows = payments.where(F.col("payment_status") == CHARGES[kind]) if kind in CHARGES else getattr(t, table)
        found = rows.where(F.col(date).isNotNull()).select(
            "customer_id", F.col(date).alias("event_date"), F.lit(number).alias("_order"),
            F.lit(kind).alias("event_type"), F.col(key).cast("long").alias("source_id"))
        return found if kind in CHARGES else found.distinct()

    log = reduce(DataFrame.unionByName, [events(i, kind) for i, kind in enumerate(EVENTS)])
    numbered = with_group_position(log, "customer_id", ["event_date", "_order", "source_id"], "event_no",
                                   {"_previous": "event_date"})
    return numbered.select("customer_id", F.col("event_no").cast("long"), "event_date", "event_type", "source_id",
                           F.datediff("event_date", "_previous").alias("days_since_previous"))


def churn_after_failed_charge(t: Tables, obs_end: dt.date = OBS_END, days: int = 60) -> DataFrame:
    """Share of subscriptions cancelled within ``days`` days after a failed and after a paid charge, by tenure.

    Charges count for every subscription of the customer that is live on their date, if the days
    after them are fully observed. They are first counted per customer and day, so an account with a large share
    of all payments brings few rows to the join.
    """
    charges = (current_payments(t.payments).where(F.col("payment_status").isin("paid", "failed"))
               .where(F.col("payment_date") <= F.date_sub(F.lit(obs_end), days))
               .groupBy("customer_id", "payment_date", "payment_status").agg(F.count(F.lit(1)).alias("n")))
    cancelled_in = F.datediff("cancellation_date", "payment_date")
    live = (charges.join(t.subscriptions.select("customer_id", "start_date", "cancellation_date"), "customer_id")
            .where((F.col("start_date") <= F.col("payment_date")) & (cancelled_in.isNull() | (cancelled_in > 0))))
    period = F.floor(F.datediff("payment_date", "start_date") / CYCLE_DAYS) + 1
    counts = live.groupBy(period.cast("int").alias("period"), "payment_status").agg(
        F.sum("n").alias("charges"),
        F.coalesce(F.sum(F.when(cancelled_in <= days, F.col("n"))), F.lit(0)).cast("long").alias("cancelled_60d"))
    return counts.withColumn("cancelled_pct", pct(F.col("cancelled_60d"), F.col("charges")))


# The same results as DuckDB SQL.

CUSTOMER_EVENT_LOG_SQL = """
WITH latest AS (SELECT DISTINCT * FROM payments p WHERE recorded_at =
                (SELECT MAX(recorded_at) FROM payments q WHERE q.payment_id = p.payment_id)),
events AS (
  SELECT customer_id, signup_date AS d, 1 AS o, 'signup' AS e, customer_id AS id FROM customers
  UNION SELECT customer_id, start_date, 2, 'subscription_started', subscription_id FROM subscriptions
  UNION SELECT customer_id, completed_date, 3, 'installation_completed', installation_id FROM installations
  UNION SELECT customer_id, created_date, 4, 'ticket_opened', ticket_id FROM support_tickets
  UNION SELECT customer_id, upsell_date, 5, 'addon_bought', upsell_id FROM upsells
  UNION SELECT customer_id, payment_date, 6, 'charge_paid', payment_id FROM latest WHERE payment_status = 'paid'
  UNION SELECT customer_id, payment_date, 7, 'charge_failed', payment_id FROM latest WHERE payment_status = 'failed'
  UNION SELECT customer_id, cancellation_date, 8, 'subscription_cancelled', subscription_id FROM subscriptions)
SELECT customer_id, row_number() OVER w AS event_no, d AS event_date, e AS event_type, id AS source_id,
       CAST(d - lag(d) OVER w AS INTEGER) AS days_since_previous
FROM events WHERE d IS NOT NULL WINDOW w AS (PARTITION BY customer_id ORDER BY d, o, id)
"""

CHURN_AFTER_FAILED_CHARGE_SQL = """
WITH pairs AS (
  SELECT CAST((p.payment_date - s.start_date) // 30 + 1 AS INTEGER) AS period, payment_status,
         COALESCE(s.cancellation_date - p.payment_date <= 60, FALSE) AS gone
  FROM (SELECT DISTINCT * FROM payments) p JOIN subscriptions s USING (customer_id)
  WHERE NOT EXISTS (SELECT 1 FROM payments q WHERE q.payment_id = p.payment_id AND q.recorded_at > p.recorded_at)
    AND payment_status IN ('paid', 'failed') AND p.payment_date >= s.start_date
    AND (s.cancellation_date IS NULL OR s.cancellation_date > p.payment_date)
    AND p.payment_date + 60 <= DATE '{obs_end}')
SELECT period, payment_status, COUNT(*) AS charges, COUNT(*) FILTER (WHERE gone) AS cancelled_60d,
       (20000 * COUNT(*) FILTER (WHERE gone) + COUNT(*)) // (2 * COUNT(*)) / 100.0 AS cancelled_pct
FROM pairs GROUP BY ALL
"""
