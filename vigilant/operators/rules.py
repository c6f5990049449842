"""Business rules of the subscription service as DataFrame operators.

Pricing, installation SLA, service risk, add-on pricing, recurring fee,
onboarding tickets, the fixed churn score, the cancellation window and the
30-day billing schedule. Every rule is a column expression or a join on
``customer_id``; per-customer inputs are aggregated before they are joined.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from vigilant.functions.common import (CHANNEL_FEE_ADJUSTMENTS, CYCLE_DAYS, FEE_CEILING,
                                       FEE_FLOOR, MONEY, OBS_END, REGION_FEE_ADJUSTMENTS,
                                       SLA_DAYS, clamp, distinct_customers, lookup, sigmoid,
                                       upsell_list_price)
from vigilant.sources.tables import Tables

_ADJ = DecimalType(4, 2)
_EXACT = DecimalType(38, 30)  # fees have at most 17 significant digits

# Coefficients of the fixed churn score.
CHURN_INTERCEPT = -2.1
CHURN_W_DELAY = 0.75
CHURN_W_TICKETS = 0.55
CHURN_W_OVER_SLA = 0.35
CHURN_W_NO_UPSELL = 0.20


def rule_fee(base_fee: Column, region: Column, channel: Column) -> Column:
    """Base fee + region + channel adjustment, clamped to the fee range, half-even to cents.

    Computed in decimals from the base fee's shortest decimal form, so a base fee
    such as 30.115 rounds as written rather than as its binary approximation.
    """
    raw = (base_fee.cast(_EXACT) + lookup(REGION_FEE_ADJUSTMENTS, region, _ADJ)
           + lookup(CHANNEL_FEE_ADJUSTMENTS, channel, _ADJ))
    bounded = clamp(raw, FEE_FLOOR, FEE_CEILING)
    return F.bround(bounded, 2).cast(MONEY)


def price_subscriptions(fee_quotes: DataFrame) -> DataFrame:
    """Monthly fee for each price quote by the pricing rule; NULL on unknown names."""
    return fee_quotes.select(
        "quote_id", "customer_id",
        rule_fee(F.col("base_fee"), F.col("region"), F.col("acquisition_channel"))
        .alias("monthly_fee"))


def installation_sla(forecasts: DataFrame, sla_days: int = SLA_DAYS) -> DataFrame:
    """Whole delay days (clamped 0..30, half to even), completion date and SLA breach flag."""
    delay = F.bround(clamp(F.col("raw_delay_days"), 0.0, 30.0), 0).cast("int")
    return (forecasts.select("forecast_id", "installation_id", "scheduled_date",
                             delay.alias("installation_delay_days"))
            .select("forecast_id", "installation_id", "installation_delay_days",
                    F.date_add("scheduled_date", F.col("installation_delay_days"))
                    .alias("completed_date"),
                    (F.col("installation_delay_days") > sla_days).alias("over_sla_flag")))


def service_risk_scores(installations: DataFrame) -> DataFrame:
    """First-visit success likelihood, ticket probability and ticket intensity from the delay."""
    d = F.col("installation_delay_days").cast("double")
    failed = F.when(F.col("first_time_success_flag").isNotNull(),
                    F.when(~F.col("first_time_success_flag"), 0.18).otherwise(0.0))
    return installations.select(
        "installation_id", "customer_id",
        clamp(F.lit(0.95) - d / 60.0, 0.75, 0.97).alias("success_prob"),
        clamp(F.lit(0.22) + d / 80.0 + failed, 0.05, 0.75).alias("ticket_prob"),
        (F.lit(1.0) + d / 12.0).alias("ticket_intensity"))


def price_upsells(upsells: DataFrame) -> DataFrame:
    """List monthly price of every stored add-on row by its type (recorded fee ignored)."""
    return upsells.select("upsell_id", "customer_id", "upsell_type",
                          upsell_list_price(F.col("upsell_type")).alias("upsell_monthly_fee"))


def upsell_fee_per_customer(upsells: DataFrame) -> DataFrame:
    """Sum of list prices of each customer's add-ons, each upsell_id once, known types only."""
    return (upsells.select("upsell_id", "customer_id", "upsell_type").dropDuplicates(["upsell_id"])
            .withColumn("_price", upsell_list_price(F.col("upsell_type")))
            .where(F.col("_price").isNotNull())
            .groupBy("customer_id").agg(F.sum("_price").alias("upsell_fee")))


def recurring_fee(t: Tables) -> DataFrame:
    """Per subscription: add-on fees, add-on flag and total recurring monthly fee."""
    fees = upsell_fee_per_customer(t.upsells)
    out = t.subscriptions.select("subscription_id", "customer_id", "monthly_fee") \
        .join(fees, "customer_id", "left")
    upsell_fee = F.coalesce(F.col("upsell_fee"), F.lit(0)).cast(MONEY)
    return out.select(
        "subscription_id", "customer_id", upsell_fee.alias("upsell_fee"),
        F.when(upsell_fee > 0, 1).otherwise(0).cast("int").alias("has_upsell"),
        (F.col("monthly_fee") + upsell_fee).cast(MONEY).alias("total_monthly_fee"))


def subscription_recurring_fees(t: Tables) -> DataFrame:
    """Subscriptions with their recurring fee (monthly fee + add-on list prices) as ``fee``."""
    fees = upsell_fee_per_customer(t.upsells)
    return (t.subscriptions.join(fees, "customer_id", "left")
            .withColumn("fee", (F.col("monthly_fee")
                                + F.coalesce(F.col("upsell_fee"), F.lit(0)).cast(MONEY))
                        .cast(MONEY))
            .drop("upsell_fee"))


def onboarding_tickets(t: Tables, days: int = 60) -> DataFrame:
    """Per distinct customer: distinct tickets opened 0..days after signup (0 if none)."""
    cust = distinct_customers(t.customers.select("customer_id", "signup_date"))
    tickets = (t.support_tickets.select("ticket_id", "customer_id", "created_date")
               .join(cust.where(F.col("signup_date").isNotNull()), "customer_id", "inner")
               .where(F.datediff("created_date", "signup_date").between(0, days))
               .groupBy("customer_id")
               .agg(F.count_distinct("ticket_id").alias("tickets_first_60d")))
    return (cust.select("customer_id").join(tickets, "customer_id", "left")
            .select("customer_id", F.coalesce(F.col("tickets_first_60d"), F.lit(0)).cast("long")
                    .alias("tickets_first_60d")))


def first_installation(installations: DataFrame) -> DataFrame:
    """Per customer the installation with the earliest scheduled_date (NULLs last), then id."""
    first = (installations.groupBy("customer_id")
             .agg(F.min(F.struct(F.col("scheduled_date").isNull().alias("_nulls_last"),
                                 "scheduled_date", "installation_id",
                                 "installation_delay_days", "first_time_success_flag"))
                  .alias("_first")))
    return first.select("customer_id", "_first.installation_id", "_first.scheduled_date",
                        "_first.installation_delay_days", "_first.first_time_success_flag")


def churn_features(t: Tables) -> DataFrame:
    """Score inputs per customer present in customers, subscriptions and installations.

    Columns: customer_id, d (delay of the first installation), tickets (first 60
    days), no_upsell, label (any subscription with a cancellation date), and the
    normalised features delay_norm, tickets_norm, over_sla.
    """
    cust = t.customers.select("customer_id").distinct()
    subs = (t.subscriptions.groupBy("customer_id")
            .agg(F.max(F.col("cancellation_date").isNotNull().cast("int")).alias("label")))
    inst = first_installation(t.installations).select(
        "customer_id", F.col("installation_delay_days").alias("d"))
    known = (t.upsells.where(upsell_list_price(F.col("upsell_type")).isNotNull())
             .select("customer_id").distinct().withColumn("_known", F.lit(1)))
    base = (cust.join(subs, "customer_id", "inner").join(inst, "customer_id", "inner")
            .join(onboarding_tickets(t), "customer_id", "left")
            .join(known, "customer_id", "left"))
    d = F.col("d").cast("double")
    return base.select(
        "customer_id", "d", "label",
        F.coalesce(F.col("tickets_first_60d"), F.lit(0)).alias("tickets"),
        F.when(F.col("_known").isNull(), 1).otherwise(0).alias("no_upsell"),
        clamp(d / 10.0, 0.0, 3.0).alias("delay_norm"),
        F.least(F.coalesce(F.col("tickets_first_60d"), F.lit(0)) / 3.0, F.lit(2.0))
        .alias("tickets_norm"),
        F.when(F.col("d").isNotNull(), (F.col("d") > SLA_DAYS).cast("int")).alias("over_sla"))


def churn_logit(intercept: Column | float = CHURN_INTERCEPT) -> Column:
    """Linear predictor of the fixed churn score over ``churn_features`` columns."""
    b = intercept if isinstance(intercept, Column) else F.lit(intercept)
    return (b + F.lit(CHURN_W_DELAY) * F.col("delay_norm")
            + F.lit(CHURN_W_TICKETS) * F.col("tickets_norm")
            + F.lit(CHURN_W_OVER_SLA) * F.col("over_sla")
            + F.lit(CHURN_W_NO_UPSELL) * F.col("no_upsell"))


def churn_risk_score(t: Tables) -> DataFrame:
    """Fixed-coefficient logistic churn score per customer; NULL without a delay."""
    f = churn_features(t)
    return (f.select("customer_id", churn_logit().alias("churn_logit"))
            .select("customer_id", "churn_logit", sigmoid(F.col("churn_logit")).alias("churn_prob")))


def _contract_months(t: Tables) -> DataFrame:
    return distinct_customers(t.customers.select("customer_id", "contract_length_months"))


def cancellation_window(t: Tables, obs_end: dt.date = OBS_END) -> DataFrame:
    """Per subscription: the dates between which it may be cancelled, and whether it can be."""
    s = t.subscriptions.select("subscription_id", "customer_id", "start_date") \
        .join(_contract_months(t), "customer_id", "left")
    contract_end = F.date_add("start_date", F.col("contract_length_months") * 30)
    latest = F.when(contract_end.isNotNull(), F.least(F.lit(obs_end), contract_end))
    return (s.select("subscription_id", "customer_id", "start_date",
                     F.date_add("start_date", 30).alias("earliest_cancel_date"),
                     latest.alias("latest_cancel_date"))
            .select("subscription_id", "customer_id", "earliest_cancel_date", "latest_cancel_date",
                    F.datediff("latest_cancel_date", "start_date").alias("window_days"))
            .withColumn("can_cancel", F.col("window_days") > 30))


def billing_schedule(t: Tables, obs_end: dt.date = OBS_END,
                     cycle_days: int = CYCLE_DAYS) -> DataFrame:
    """Expand each subscription into its charges every ``cycle_days`` up to its stop date.

    The stop date is the earlier of the cancellation date and ``obs_end``;
    contract length does not stop billing, and add-ons are billed from the first
    charge. The expansion is a local ``explode`` after the only join (to the
    per-customer add-on fees), so it adds no shuffle.
    """
    subs = subscription_recurring_fees(t).where(F.col("start_date").isNotNull())
    stop = F.least(F.coalesce(F.col("cancellation_date"), F.lit(obs_end)), F.lit(obs_end))
    n = F.floor(F.datediff(stop, F.col("start_date")) / cycle_days).cast("int")
    return (subs.where(stop >= F.col("start_date"))
            .select("subscription_id", "customer_id", "start_date", "fee",
                    F.explode(F.sequence(F.lit(0), n)).alias("k"))
            .select("subscription_id", "customer_id", (F.col("k") + 1).cast("int").alias("charge_no"),
                    F.date_add("start_date", F.col("k") * cycle_days).alias("payment_date"),
                    F.col("fee").alias("amount")))


PRICE_SUBSCRIPTIONS_SQL = """
SELECT quote_id, customer_id,
  CAST(round_even(CASE WHEN r.adj IS NOT NULL AND c.adj IS NOT NULL AND base_fee IS NOT NULL THEN
    least(greatest(CAST(base_fee AS DECIMAL(24,10)) + r.adj + c.adj, 19.90), 69.90) END, 2)
    AS DECIMAL(12,2)) AS monthly_fee
FROM fee_quotes q
LEFT JOIN (VALUES ('Madrid', 2.5), ('Barcelona', 2.0), ('País Vasco', 1.5), ('Valencia', 1.0),
                  ('Canarias', 0.5), ('Andalucía', 0.0), ('Galicia', -0.5)) r(name, adj)
  ON q.region = r.name
LEFT JOIN (VALUES ('Partner', 0.8), ('In-store', 0.3), ('Phone', 0.0), ('Web', -0.5),
                  ('Referral', -1.0)) c(name, adj)
  ON q.acquisition_channel = c.name
"""

INSTALLATION_SLA_SQL = """
SELECT forecast_id, installation_id, installation_delay_days,
       scheduled_date + installation_delay_days AS completed_date,
       installation_delay_days > 7 AS over_sla_flag
FROM (SELECT forecast_id, installation_id, scheduled_date,
             CAST(CASE WHEN raw_delay_days IS NOT NULL
                  THEN round_even(least(greatest(raw_delay_days, 0.0), 30.0), 0) END AS INTEGER)
               AS installation_delay_days
      FROM install_forecasts) x
"""

SERVICE_RISK_SCORES_SQL = """
SELECT installation_id, customer_id,
       CASE WHEN installation_delay_days IS NOT NULL THEN
         least(greatest(0.95 - installation_delay_days / 60.0, 0.75), 0.97) END AS success_prob,
       CASE WHEN installation_delay_days IS NOT NULL AND first_time_success_flag IS NOT NULL THEN
         least(greatest(0.22 + installation_delay_days / 80.0
             + CASE WHEN first_time_success_flag THEN 0.0 ELSE 0.18 END, 0.05), 0.75) END
         AS ticket_prob,
       1.0 + installation_delay_days / 12.0 AS ticket_intensity
FROM (SELECT installation_id, customer_id, CAST(installation_delay_days AS DOUBLE)
             AS installation_delay_days, first_time_success_flag FROM installations) x
"""

# List prices of add-on types, as a relation for reference queries.
LIST_PRICES_SQL = """(VALUES ('Indoor Camera', 4.99), ('Outdoor Camera', 6.99),
  ('Extra Sensors', 3.49), ('Smoke Detector', 2.99), ('Premium Monitoring', 7.99))
  AS lp(upsell_type, price)"""

PRICE_UPSELLS_SQL = f"""
SELECT u.upsell_id, u.customer_id, u.upsell_type,
       CAST(lp.price AS DECIMAL(12,2)) AS upsell_monthly_fee
FROM upsells u LEFT JOIN {LIST_PRICES_SQL} ON u.upsell_type = lp.upsell_type
"""

UPSELL_FEE_PER_CUSTOMER_SQL = f"""
SELECT customer_id, SUM(CAST(lp.price AS DECIMAL(12,2))) AS upsell_fee
FROM (SELECT DISTINCT upsell_id, customer_id, upsell_type FROM upsells) u
JOIN {LIST_PRICES_SQL} ON u.upsell_type = lp.upsell_type
GROUP BY customer_id
"""

RECURRING_FEE_SQL = f"""
SELECT s.subscription_id, s.customer_id,
       CAST(COALESCE(f.upsell_fee, 0) AS DECIMAL(12,2)) AS upsell_fee,
       CAST(CASE WHEN COALESCE(f.upsell_fee, 0) > 0 THEN 1 ELSE 0 END AS INTEGER) AS has_upsell,
       CAST(s.monthly_fee + COALESCE(f.upsell_fee, 0) AS DECIMAL(12,2)) AS total_monthly_fee
FROM subscriptions s LEFT JOIN ({UPSELL_FEE_PER_CUSTOMER_SQL}) f ON s.customer_id = f.customer_id
"""

ONBOARDING_TICKETS_SQL = """
WITH c AS (SELECT DISTINCT customer_id, signup_date FROM customers)
SELECT c.customer_id, CAST(COUNT(DISTINCT t.ticket_id) AS BIGINT) AS tickets_first_60d
FROM c LEFT JOIN support_tickets t
  ON t.customer_id = c.customer_id
 AND t.created_date - c.signup_date BETWEEN 0 AND 60
GROUP BY c.customer_id
"""

CHURN_FEATURES_SQL = f"""
WITH firsti AS (
  SELECT customer_id, installation_delay_days AS d FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id
        ORDER BY scheduled_date NULLS LAST, installation_id) AS rn FROM installations) x
  WHERE rn = 1),
lab AS (SELECT customer_id, MAX(CASE WHEN cancellation_date IS NOT NULL THEN 1 ELSE 0 END)
          AS label FROM subscriptions GROUP BY customer_id),
known AS (SELECT DISTINCT u.customer_id FROM upsells u JOIN {LIST_PRICES_SQL}
          ON u.upsell_type = lp.upsell_type),
tk AS ({ONBOARDING_TICKETS_SQL})
SELECT c.customer_id, f.d, l.label, COALESCE(tk.tickets_first_60d, 0) AS tickets,
       CASE WHEN k.customer_id IS NULL THEN 1 ELSE 0 END AS no_upsell,
       least(greatest(f.d / 10.0, 0.0), 3.0) AS delay_norm,
       least(COALESCE(tk.tickets_first_60d, 0) / 3.0, 2.0) AS tickets_norm,
       CAST(f.d > 7 AS INTEGER) AS over_sla
FROM (SELECT DISTINCT customer_id FROM customers) c
JOIN lab l ON c.customer_id = l.customer_id
JOIN firsti f ON c.customer_id = f.customer_id
LEFT JOIN tk ON c.customer_id = tk.customer_id
LEFT JOIN known k ON c.customer_id = k.customer_id
"""

CHURN_RISK_SCORE_SQL = f"""
SELECT customer_id, z AS churn_logit, 1.0 / (1.0 + exp(-z)) AS churn_prob
FROM (SELECT customer_id, -2.1 + 0.75 * delay_norm + 0.55 * tickets_norm + 0.35 * over_sla
             + 0.20 * no_upsell AS z FROM ({CHURN_FEATURES_SQL}) f) x
"""

CANCELLATION_WINDOW_SQL = """
SELECT subscription_id, customer_id, earliest_cancel_date, latest_cancel_date,
       CAST(latest_cancel_date - start_date AS INTEGER) AS window_days,
       latest_cancel_date - start_date > 30 AS can_cancel
FROM (SELECT s.subscription_id, s.customer_id, s.start_date,
             CAST(s.start_date + 30 AS DATE) AS earliest_cancel_date,
             CAST(CASE WHEN s.start_date IS NOT NULL AND c.contract_length_months IS NOT NULL
                  THEN least(DATE '{obs_end}', s.start_date + 30 * c.contract_length_months)
                  END AS DATE) AS latest_cancel_date
      FROM subscriptions s
      LEFT JOIN (SELECT DISTINCT customer_id, contract_length_months FROM customers) c
        ON s.customer_id = c.customer_id) x
"""

BILLING_SCHEDULE_SQL = f"""
WITH s AS (
  SELECT s.subscription_id, s.customer_id, s.start_date,
         CAST(s.monthly_fee + COALESCE(f.upsell_fee, 0) AS DECIMAL(12,2)) AS fee,
         least(COALESCE(s.cancellation_date, DATE '{{obs_end}}'), DATE '{{obs_end}}') AS stop
  FROM subscriptions s LEFT JOIN ({UPSELL_FEE_PER_CUSTOMER_SQL}) f
    ON s.customer_id = f.customer_id
  WHERE s.start_date IS NOT NULL)
SELECT subscription_id, customer_id, CAST(k + 1 AS INTEGER) AS charge_no,
       CAST(start_date + CAST(k * {{cycle}} AS INTEGER) AS DATE) AS payment_date, fee AS amount
FROM (SELECT *, unnest(generate_series(0, (stop - start_date) // {{cycle}})) AS k
      FROM s WHERE stop >= start_date) x
"""
