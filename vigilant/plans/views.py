"""The four analysis views: customer base, enriched payments, churn drivers, monthly KPIs.

Each view is a function returning a lazy DataFrame; ``register_views`` also names
them for SQL. Per-customer aggregates are computed before they are joined, so a
customer with many tickets or add-ons never multiplies the customer rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilant.functions.common import MONEY_SUM, churned_flag, sum_or_zero, year_month
from vigilant.sources.tables import Tables

V_CUSTOMER_BASE_COLUMNS = [
    "customer_id", "signup_date", "region", "age_group", "acquisition_channel",
    "contract_length_months", "subscription_id", "subscription_start_date", "monthly_fee",
    "subscription_status", "cancellation_date", "is_churned", "install_date",
    "install_delay_days", "tickets_60d", "avg_resolution_time_hours_60d", "has_upsell",
]

V_CHURN_DRIVERS_COLUMNS = [
    "customer_id", "region", "age_group", "acquisition_channel", "contract_length_months",
    "install_delay_days", "tickets_60d", "avg_resolution_time_hours_60d", "has_upsell",
    "monthly_fee", "is_churned",
]


def v_customer_base(t: Tables, as_of: dt.date, days: int = 60) -> DataFrame:
    """One row per customers row x matching subscription x matching installation.

    Recent tickets are those created on or after ``as_of - days`` (no upper bound);
    ``has_upsell`` looks at add-ons of any date.
    """
    subs = t.subscriptions.select(
        "customer_id", "subscription_id",
        F.col("start_date").alias("subscription_start_date"), "monthly_fee",
        F.col("status").alias("subscription_status"), "cancellation_date")
    installs = t.installations.select(
        "customer_id", F.col("completed_date").alias("install_date"),
        F.col("installation_delay_days").alias("install_delay_days"))
    cutoff = F.date_sub(F.lit(as_of), days)
    recent = (t.support_tickets.where(F.col("created_date") >= cutoff)
              .groupBy("customer_id")
              .agg(F.count(F.lit(1)).alias("tickets_60d"),
                   F.avg("resolution_time_hours").alias("avg_resolution_time_hours_60d")))
    upsold = t.upsells.select("customer_id").distinct().withColumn("has_upsell", F.lit(1))
    out = (t.customers
           .join(subs, "customer_id", "left")
           .join(installs, "customer_id", "left")
           .join(recent, "customer_id", "left")
           .join(upsold, "customer_id", "left"))
    return out.select(
        "customer_id", "signup_date", "region", "age_group", "acquisition_channel",
        "contract_length_months", "subscription_id", "subscription_start_date", "monthly_fee",
        "subscription_status", "cancellation_date",
        churned_flag(F.col("cancellation_date")).alias("is_churned"),
        "install_date", "install_delay_days",
        F.coalesce(F.col("tickets_60d"), F.lit(0)).cast("long").alias("tickets_60d"),
        F.col("avg_resolution_time_hours_60d").cast("double"),
        F.coalesce(F.col("has_upsell"), F.lit(0)).cast("int").alias("has_upsell"))


def v_payments_enriched(t: Tables) -> DataFrame:
    """Every payment row with the payer's attributes and subscription state (final state).

    Customers and subscriptions are joined first, so the ledger is shuffled once, and
    adaptive execution can split the partition of a customer with very many payments.
    """
    cust = t.customers.select("customer_id", "region", "age_group", "acquisition_channel",
                              "contract_length_months")
    subs = t.subscriptions.select("customer_id", "subscription_id", "monthly_fee",
                                  F.col("status").alias("subscription_status"),
                                  "cancellation_date")
    out = (t.payments.select("payment_id", "customer_id", "payment_date", "amount",
                             "payment_status")
           .join(cust.join(subs, "customer_id", "full"), "customer_id", "left"))
    return out.select(
        "payment_id", "customer_id", "payment_date", "amount", "payment_status", "region",
        "age_group", "acquisition_channel", "contract_length_months", "subscription_id",
        "monthly_fee", "subscription_status", "cancellation_date",
        churned_flag(F.col("cancellation_date")).alias("is_churned"))


def v_churn_drivers(t: Tables, as_of: dt.date, days: int = 60) -> DataFrame:
    """The modelling columns of the customer base view, with the churn label."""
    return v_customer_base(t, as_of, days).select(*V_CHURN_DRIVERS_COLUMNS)


def monthly_payment_kpis(payments: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Paid revenue, charge counts and cancellations per month of payments.

    One aggregation pass over payments computes all three measures; cancellations
    are counted per month separately and attached. Months come from payments only.
    """
    paid = F.col("payment_status") == "paid"
    pay = (payments.groupBy(year_month(F.col("payment_date")).alias("year_month"))
           .agg(sum_or_zero(F.when(paid, F.col("amount"))).alias("revenue_paid"),
                F.count(F.lit(1)).alias("payments_total"),
                F.count_if(paid).alias("payments_paid")))
    churn = (subscriptions.where(F.col("cancellation_date").isNotNull())
             .groupBy(year_month(F.col("cancellation_date")).alias("year_month"))
             .agg(F.count(F.lit(1)).alias("churned_customers")))
    return (pay.join(churn, "year_month", "left")
            .select("year_month", F.col("revenue_paid").cast(MONEY_SUM),
                    F.col("payments_total").cast("long"), F.col("payments_paid").cast("long"),
                    F.coalesce(F.col("churned_customers"), F.lit(0)).cast("long")
                    .alias("churned_customers")))


def v_monthly_kpis(t: Tables) -> DataFrame:
    """Paid revenue, charge counts and cancellations per month; every stored payment row counts."""
    return monthly_payment_kpis(t.payments, t.subscriptions)


def register_views(t: Tables, as_of: dt.date, days: int = 60) -> dict[str, DataFrame]:
    """Create or replace the four views as temporary views so SQL can use them by name."""
    views = {
        "v_customer_base": v_customer_base(t, as_of, days),
        "v_payments_enriched": v_payments_enriched(t),
        "v_churn_drivers": v_churn_drivers(t, as_of, days),
        "v_monthly_kpis": v_monthly_kpis(t),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return views
