"""Customer, churn, support and revenue analyses over the raw tables.

Design notes for large inputs:

* Calendars (months or days of the observation window) are generated from the
  parameters with ``spark.range`` and are bounded by the window length, never by
  the data volume.
* Counts "active at each month end" or "open on each day" use difference arrays:
  each subscription or job adds +1 where its interval starts and -1 where it
  ends, the deltas are aggregated per period (one small row per period), and a
  running sum over the bounded calendar gives the level. Nothing is exploded per
  row and period.
* Per-customer measures are aggregated before joining, so the house account's
  many payments collapse map-side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigilant.functions.common import (MONEY, MONEY_SUM, OBS_END, OBS_START,
                                       current_payments, distinct_customers, pct, pct_sql,
                                       sigmoid, sum_or_zero, year_month)
from vigilant.operators.rules import churn_features, churn_logit, subscription_recurring_fees
from vigilant.sources.tables import Tables


def _month_index(d, origin: dt.date):
    """Calendar months from ``origin``'s month to the month of date ``d``."""
    return ((F.year(d) - origin.year) * 12 + (F.month(d) - origin.month)).cast("int")


def month_calendar(spark: SparkSession, first: dt.date, last: dt.date) -> DataFrame:
    """One row per calendar month from ``first``'s month to ``last``'s: idx, year_month, month_end."""
    n = (last.year - first.year) * 12 + last.month - first.month + 1
    start = dt.date(first.year, first.month, 1)
    return (spark.range(n).select(F.col("id").cast("int").alias("idx"))
            .withColumn("_m1", F.add_months(F.lit(start), F.col("idx")))
            .select("idx", year_month(F.col("_m1")).alias("year_month"),
                    F.last_day(F.col("_m1")).alias("month_end")))


def day_calendar(spark: SparkSession, first: dt.date, last: dt.date) -> DataFrame:
    """One row per calendar day from ``first`` to ``last``: idx, day."""
    n = (last - first).days + 1
    return (spark.range(n).select(F.col("id").cast("int").alias("idx"))
            .select("idx", F.date_add(F.lit(first), F.col("idx")).alias("day")))


def _customer_subscription_pairs(t: Tables) -> DataFrame:
    return t.customers.join(t.subscriptions.select("customer_id", "cancellation_date"),
                            "customer_id", "inner")


def churn_rate_by_segment(t: Tables) -> DataFrame:
    """Churn rate per stored value of region, age group, channel and contract length.

    Each pair row is unpivoted into its four (dimension, value) cells so that all
    four breakdowns share one aggregation and one shuffle.
    """
    pairs = _customer_subscription_pairs(t)
    cells = F.array(*[
        F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value"))
        for d in ["region", "age_group", "acquisition_channel", "contract_length_months"]])
    return (pairs.select(F.inline(cells), "cancellation_date")
            .groupBy("dimension", "value")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.count_if(F.col("cancellation_date").isNotNull()).alias("_churned"))
            .select("dimension", "value", F.col("customers").cast("long"),
                    pct(F.col("_churned"), F.col("customers")).alias("churn_rate_pct")))


def cohort_retention(t: Tables, obs_end: dt.date = OBS_END) -> DataFrame:
    """Share of each start-month cohort not cancelled after each 30-day period.

    Subscriptions are first collapsed to (start_date, cancellation_date) counts,
    a relation bounded by the window length squared, and only then expanded into
    periods.
    """
    subs = (t.subscriptions.where(F.col("start_date").isNotNull()
                                  & (F.col("start_date") <= F.lit(obs_end)))
            .groupBy("start_date", "cancellation_date").agg(F.count(F.lit(1)).alias("n")))
    last_p = F.floor(F.datediff(F.lit(obs_end), F.col("start_date")) / 30).cast("int")
    periods = subs.select("start_date", "cancellation_date", "n",
                          F.explode(F.sequence(F.lit(0), last_p)).alias("period"))
    checkpoint = F.date_add(F.col("start_date"), F.col("period") * 30)
    retained = F.col("cancellation_date").isNull() | (F.col("cancellation_date") > checkpoint)
    return (periods.groupBy(year_month(F.col("start_date")).alias("cohort_month"), "period")
            .agg(F.sum("n").alias("observed"), F.sum(F.when(retained, F.col("n")).otherwise(0))
                 .alias("retained"))
            .select("cohort_month", F.col("period").cast("int"),
                    F.col("observed").cast("long"), F.col("retained").cast("long"),
                    pct(F.col("retained"), F.col("observed")).alias("retention_pct")))


def tenure_survival_curve(t: Tables, obs_end: dt.date = OBS_END) -> DataFrame:
    """Kaplan-Meier survival of subscription tenure; active subscriptions censored at obs_end.

    Rows are reduced to (time, events, exits) per distinct tenure day, at most the
    number of days in the window, before the running product is taken.
    """
    subs = t.subscriptions.where(
        (F.col("start_date") <= F.lit(obs_end))
        & ~F.coalesce(F.col("cancellation_date") < F.col("start_date"), F.lit(False)))
    event = F.col("cancellation_date").isNotNull() & (F.col("cancellation_date") <= F.lit(obs_end))
    time = F.when(event, F.datediff("cancellation_date", "start_date")) \
        .otherwise(F.datediff(F.lit(obs_end), F.col("start_date")))
    per_time = (subs.select(time.alias("t"), event.cast("int").alias("e"))
                .groupBy("t").agg(F.count(F.lit(1)).alias("exits"), F.sum("e").alias("events")))
    # Both windows run over one row per distinct tenure day (bounded by the window).
    desc = Window.orderBy(F.col("t").desc()).rowsBetween(Window.unboundedPreceding, 0)
    asc = Window.orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    curve = (per_time.withColumn("at_risk", F.sum("exits").over(desc))
             .where(F.col("events") > 0)
             .withColumn("_factor", F.lit(1.0) - F.col("events") / F.col("at_risk"))
             .withColumn("survival", F.product("_factor").over(asc)))
    return curve.select(F.col("t").cast("int").alias("tenure_days"),
                        F.col("at_risk").cast("long"), F.col("events").cast("long"),
                        F.col("survival").cast("double"))


def customer_360(t: Tables) -> DataFrame:
    """One summary row per customer across subscriptions, tickets, add-ons and payments."""
    cust = distinct_customers(t.customers.select("customer_id", "signup_date", "region"))
    subs = (t.subscriptions.groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("subscriptions"),
                 F.count_if(F.col("cancellation_date").isNull()).alias("active_subscriptions")))
    tickets = t.support_tickets.groupBy("customer_id").agg(
        F.count_distinct("ticket_id").alias("tickets"))
    ups = t.upsells.groupBy("customer_id").agg(F.count_distinct("upsell_id").alias("upsells"))
    pays = (current_payments(t.payments).groupBy("customer_id")
            .agg(sum_or_zero(F.when(F.col("payment_status") == "paid", F.col("amount")))
                 .alias("paid_amount"),
                 F.count_if(F.col("payment_status") == "failed").alias("failed_payments"),
                 F.max("payment_date").alias("last_payment_date")))
    out = (cust.join(subs, "customer_id", "left").join(tickets, "customer_id", "left")
           .join(ups, "customer_id", "left").join(pays, "customer_id", "left"))
    zero = F.lit(0)
    return out.select(
        "customer_id", "signup_date", "region",
        F.coalesce("subscriptions", zero).cast("long").alias("subscriptions"),
        F.coalesce("active_subscriptions", zero).cast("long").alias("active_subscriptions"),
        F.coalesce("tickets", zero).cast("long").alias("tickets"),
        F.coalesce("upsells", zero).cast("long").alias("upsells"),
        F.coalesce("paid_amount", zero).cast(MONEY_SUM).alias("paid_amount"),
        F.coalesce("failed_payments", zero).cast("long").alias("failed_payments"),
        "last_payment_date")


def ltv_by_segment(t: Tables) -> DataFrame:
    """Paid revenue per customer by acquisition channel (current payment versions)."""
    cust = distinct_customers(t.customers.select("customer_id", "acquisition_channel"))
    paid = (current_payments(t.payments).where(F.col("payment_status") == "paid")
            .groupBy("customer_id").agg(F.sum("amount").alias("_paid")))
    g = (cust.join(paid, "customer_id", "left").groupBy("acquisition_channel")
         .agg(F.count(F.lit(1)).alias("customers"), sum_or_zero(F.col("_paid")).alias("paid_amount")))
    return g.select("acquisition_channel", F.col("customers").cast("long"), "paid_amount",
                    F.round(F.col("paid_amount") / F.col("customers"), 2).cast(MONEY_SUM)
                    .alias("avg_paid_per_customer"))


def ticket_stats_by_issue_type(t: Tables) -> DataFrame:
    """Volume, resolved share, mean and lower median resolution time per issue type."""
    tickets = t.support_tickets.dropDuplicates(["ticket_id"])
    return (tickets.groupBy("issue_type")
            .agg(F.count(F.lit(1)).alias("tickets"),
                 F.count_if(F.col("resolved_flag")).alias("_resolved"),
                 F.count("resolved_flag").alias("_flagged"),
                 F.avg("resolution_time_hours").alias("avg_resolution_hours"),
                 F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY resolution_time_hours)")
                 .alias("median_resolution_hours"))
            .select("issue_type", F.col("tickets").cast("long"),
                    pct(F.col("_resolved"), F.col("_flagged")).alias("resolved_pct"),
                    F.col("avg_resolution_hours").cast("double"),
                    F.col("median_resolution_hours").cast("double")))


def daily_ticket_volume(t: Tables) -> DataFrame:
    """Tickets per calendar day with trailing 7- and 61-day totals, empty days included."""
    tickets = t.support_tickets.dropDuplicates(["ticket_id"])
    per_day = tickets.groupBy(F.col("created_date").alias("day")).agg(
        F.count(F.lit(1)).alias("tickets"))
    bounds = per_day.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    # One row per calendar day: the window below is bounded by the date range.
    w = Window.orderBy("day")
    full = days.join(per_day, "day", "left").withColumn(
        "tickets", F.coalesce(F.col("tickets"), F.lit(0)).cast("long"))
    return full.select(
        "day", "tickets",
        F.sum("tickets").over(w.rowsBetween(-6, 0)).cast("long").alias("trailing_7d"),
        F.sum("tickets").over(w.rowsBetween(-60, 0)).cast("long").alias("trailing_60d"))


def upsell_adoption_by_cohort(t: Tables, days: int = 90) -> DataFrame:
    """Share of each signup-month cohort with an add-on bought within ``days`` of signup."""
    cust = distinct_customers(t.customers.select("customer_id", "signup_date")) \
        .where(F.col("signup_date").isNotNull())
    adopters = (t.upsells.select("customer_id", "upsell_date")
                .join(cust, "customer_id", "inner")
                .where(F.datediff("upsell_date", "signup_date").between(0, days))
                .select("customer_id").distinct().withColumn("_adopter", F.lit(1)))
    g = (cust.join(adopters, "customer_id", "left")
         .groupBy(year_month(F.col("signup_date")).alias("cohort_month"))
         .agg(F.count(F.lit(1)).alias("customers"), F.count("_adopter").alias("adopters")))
    return g.select("cohort_month", F.col("customers").cast("long"),
                    F.col("adopters").cast("long"),
                    pct(F.col("adopters"), F.col("customers")).alias("adoption_pct"))


def contract_renewals_due(t: Tables, as_of: dt.date, horizon_days: int = 60) -> DataFrame:
    """Live subscriptions whose contract term ends within ``horizon_days`` after ``as_of``."""
    months = distinct_customers(t.customers.select("customer_id", "contract_length_months")) \
        .where(F.col("contract_length_months").isNotNull())
    live = t.subscriptions.where(
        (F.col("start_date") <= F.lit(as_of))
        & (F.col("cancellation_date").isNull() | (F.col("cancellation_date") > F.lit(as_of))))
    end = F.date_add("start_date", F.col("contract_length_months") * 30)
    return (live.join(months, "customer_id", "inner")
            .select("subscription_id", "customer_id", end.alias("contract_end_date"))
            .where((F.col("contract_end_date") > F.lit(as_of))
                   & (F.col("contract_end_date") <= F.date_add(F.lit(as_of), horizon_days)))
            .withColumn("days_left", F.datediff("contract_end_date", F.lit(as_of)).cast("int")))


def _with_customer(df: DataFrame, t: Tables, *cols: str) -> DataFrame:
    """Attach customer attributes; repeated customer rows are identical, so dedupe first."""
    return df.join(distinct_customers(t.customers.select("customer_id", *cols)),
                   "customer_id", "inner")


def fee_by_region_channel(t: Tables) -> DataFrame:
    """Subscription count and fee level per (region, acquisition channel)."""
    s = _with_customer(t.subscriptions.select("customer_id", "monthly_fee"), t, "region",
                       "acquisition_channel")
    return (s.groupBy("region", "acquisition_channel")
            .agg(F.count(F.lit(1)).cast("long").alias("subscriptions"),
                 (F.sum("monthly_fee").cast("double") / F.count("monthly_fee")).alias("avg_fee"),
                 F.min("monthly_fee").cast(MONEY).alias("min_fee"),
                 F.max("monthly_fee").cast(MONEY).alias("max_fee")))


def arpu_by_month(t: Tables) -> DataFrame:
    """Paid revenue, paying customers and revenue per paying customer per month."""
    paid = current_payments(t.payments).where(F.col("payment_status") == "paid")
    g = (paid.groupBy(year_month(F.col("payment_date")).alias("year_month"))
         .agg(F.sum("amount").cast(MONEY_SUM).alias("paid_revenue"),
              F.count_distinct("customer_id").cast("long").alias("paying_customers")))
    return g.withColumn("arpu", F.round(F.col("paid_revenue") / F.col("paying_customers"), 2)
                        .cast(MONEY_SUM))


def mrr_by_month(t: Tables, obs_end: dt.date = OBS_END, first: dt.date = OBS_START) -> DataFrame:
    """Active subscriptions and their recurring revenue at every month end.

    A subscription is active at month end e when start_date <= e and it is not
    cancelled by e: that is the month index range [month(start), month(cancel)).
    """
    cal = month_calendar(t.subscriptions.sparkSession, first, obs_end)
    m = (obs_end.year - first.year) * 12 + obs_end.month - first.month + 1
    subs = subscription_recurring_fees(t).where(F.col("start_date").isNotNull())
    a = F.greatest(_month_index(F.col("start_date"), first), F.lit(0))
    b = F.coalesce(_month_index(F.col("cancellation_date"), first), F.lit(m))
    b = F.least(b, F.lit(m))
    spans = subs.select(a.alias("a"), b.alias("b"), F.col("fee")).where(F.col("a") < F.col("b"))
    fee0 = F.coalesce(F.col("fee"), F.lit(0).cast(MONEY))
    deltas = (spans.select(F.explode(F.array(
        F.struct(F.col("a").alias("idx"), F.lit(1).alias("dn"), fee0.alias("dfee")),
        F.struct(F.col("b").alias("idx"), F.lit(-1).alias("dn"), (-fee0).alias("dfee"))))
        .alias("d")).select("d.*")
        .groupBy("idx").agg(F.sum("dn").alias("dn"), F.sum("dfee").alias("dfee")))
    # Running sum over one row per month of the window.
    w = Window.orderBy("idx").rowsBetween(Window.unboundedPreceding, 0)
    out = cal.join(deltas, "idx", "left").select(
        "idx", "year_month",
        F.sum(F.coalesce("dn", F.lit(0))).over(w).alias("active_subscriptions"),
        F.sum(F.coalesce("dfee", F.lit(0))).over(w).alias("mrr"))
    return out.select("year_month", F.col("active_subscriptions").cast("long"),
                      F.col("mrr").cast(MONEY_SUM)).orderBy("year_month")


def billing_forecast(t: Tables, obs_end: dt.date = OBS_END, horizon_days: int = 90) -> DataFrame:
    """Charges and amounts per month for ``horizon_days`` after obs_end, continuing each cycle."""
    subs = subscription_recurring_fees(t).where(
        F.col("start_date").isNotNull()
        & (F.col("cancellation_date").isNull() | (F.col("cancellation_date") > F.lit(obs_end))))
    horizon_end = F.date_add(F.lit(obs_end), horizon_days)
    stop = F.least(horizon_end, F.coalesce(F.col("cancellation_date"), horizon_end))
    # First cycle index strictly after obs_end, last one on or before stop.
    k_lo = F.greatest(F.floor(F.datediff(F.lit(obs_end), F.col("start_date")) / 30) + 1, F.lit(0))
    k_hi = F.floor(F.datediff(stop, F.col("start_date")) / 30)
    charges = (subs.select("start_date", "fee", k_lo.cast("int").alias("lo"),
                           k_hi.cast("int").alias("hi"))
               .where(F.col("hi") >= F.col("lo"))
               .select("start_date", "fee", F.explode(F.sequence("lo", "hi")).alias("k")))
    return (charges.groupBy(year_month(F.date_add("start_date", F.col("k") * 30))
                            .alias("year_month"))
            .agg(F.count(F.lit(1)).cast("long").alias("forecast_charges"),
                 F.sum("fee").cast(MONEY_SUM).alias("forecast_amount")))


def installation_backlog_by_day(t: Tables, from_date: dt.date = OBS_START,
                                to_date: dt.date = OBS_END) -> DataFrame:
    """Open installation jobs, completions and late completions on every day of a range."""
    spark = t.installations.sparkSession
    cal = day_calendar(spark, from_date, to_date)
    n = (to_date - from_date).days + 1
    inst = t.installations.where(F.col("scheduled_date").isNotNull())
    a = F.greatest(F.datediff("scheduled_date", F.lit(from_date)), F.lit(0))
    b = F.least(F.coalesce(F.datediff("completed_date", F.lit(from_date)), F.lit(n)), F.lit(n))
    spans = inst.select(a.alias("a"), b.alias("b")).where(F.col("a") < F.col("b"))
    deltas = (spans.select(F.explode(F.array(
        F.struct(F.col("a").alias("idx"), F.lit(1).alias("d")),
        F.struct(F.col("b").alias("idx"), F.lit(-1).alias("d")))).alias("x")).select("x.*")
        .groupBy("idx").agg(F.sum("d").alias("d")))
    done = (inst.where(F.col("completed_date").between(F.lit(from_date), F.lit(to_date)))
            .groupBy(F.datediff("completed_date", F.lit(from_date)).alias("idx"))
            .agg(F.count(F.lit(1)).alias("completed"),
                 F.count_if(F.col("over_sla_flag")).alias("over_sla_completed")))
    # Running sum over one row per calendar day of the range.
    w = Window.orderBy("idx").rowsBetween(Window.unboundedPreceding, 0)
    out = cal.join(deltas, "idx", "left").join(done, "idx", "left")
    return out.select(
        "day", F.sum(F.coalesce("d", F.lit(0))).over(w).cast("long").alias("backlog"),
        F.coalesce("completed", F.lit(0)).cast("long").alias("completed"),
        F.coalesce("over_sla_completed", F.lit(0)).cast("long").alias("over_sla_completed"))


def churn_by_region_month(t: Tables) -> DataFrame:
    """Cancellations per region and cancellation month, with the region's subscription count."""
    s = _with_customer(t.subscriptions.select("customer_id", "cancellation_date"), t, "region")
    base = s.groupBy("region").agg(F.count(F.lit(1)).alias("region_subscriptions"))
    cancels = (s.where(F.col("cancellation_date").isNotNull())
               .groupBy("region", year_month(F.col("cancellation_date")).alias("year_month"))
               .agg(F.count(F.lit(1)).alias("cancellations")))
    return (cancels.join(base, cancels["region"].eqNullSafe(base["region"]), "inner")
            .select(cancels["region"], "year_month", F.col("cancellations").cast("long"),
                    F.col("region_subscriptions").cast("long")))


def sla_breach_rate_by_region_month(t: Tables) -> DataFrame:
    """Share of completed installations over the SLA per region and completion month."""
    inst = t.installations.where(F.col("completed_date").isNotNull()
                                 & F.col("over_sla_flag").isNotNull())
    g = (_with_customer(inst.select("customer_id", "completed_date", "over_sla_flag"), t, "region")
         .groupBy("region", year_month(F.col("completed_date")).alias("year_month"))
         .agg(F.count(F.lit(1)).alias("completed"), F.count_if(F.col("over_sla_flag"))
              .alias("breaches")))
    return g.select("region", "year_month", F.col("completed").cast("long"),
                    F.col("breaches").cast("long"),
                    pct(F.col("breaches"), F.col("completed")).alias("breach_pct"))


def revenue_at_risk_by_region(t: Tables) -> DataFrame:
    """Recurring revenue of active subscriptions weighted by the fixed churn score, per region."""
    prob = (churn_features(t).where(F.col("d").isNotNull())
            .select("customer_id", sigmoid(churn_logit()).alias("churn_prob")))
    subs = (subscription_recurring_fees(t)
            .where(F.col("cancellation_date").isNull() & F.col("fee").isNotNull())
            .select("customer_id", "fee")
            .join(prob, "customer_id", "inner"))
    g = (_with_customer(subs, t, "region").groupBy("region")
         .agg(F.count(F.lit(1)).cast("long").alias("active_subscriptions"),
              F.sum("fee").cast(MONEY_SUM).alias("mrr"),
              F.sum(F.col("fee").cast("double") * F.col("churn_prob")).alias("revenue_at_risk")))
    return g


def monthly_customer_snapshots(t: Tables, first: dt.date = OBS_START,
                               last: dt.date = OBS_END) -> DataFrame:
    """Per customer and month end: an active subscription flag and trailing-60-day tickets.

    Each subscription expands only to the months it is active, each ticket only to
    the (at most three) month ends whose trailing window holds it, so the work is
    proportional to the output, which has one row per customer and month.
    """
    m = (last.year - first.year) * 12 + last.month - first.month + 1
    cal = month_calendar(t.customers.sparkSession, first, last)
    cust = distinct_customers(t.customers.select("customer_id", "signup_date")) \
        .where(F.col("signup_date").isNotNull())
    # First month whose end is on or after signup is the signup month.
    c_lo = F.greatest(_month_index(F.col("signup_date"), first), F.lit(0))
    base = (cust.select("customer_id", c_lo.alias("lo")).where(F.col("lo") < m)
            .select("customer_id", F.explode(F.sequence("lo", F.lit(m - 1))).alias("idx")))
    s_lo = F.greatest(_month_index(F.col("start_date"), first), F.lit(0))
    s_hi = F.least(F.coalesce(_month_index(F.col("cancellation_date"), first), F.lit(m)),
                   F.lit(m)) - 1
    active = (t.subscriptions.where(F.col("start_date").isNotNull())
              .select("customer_id", s_lo.alias("lo"), s_hi.alias("hi"))
              .where(F.col("lo") <= F.col("hi"))
              .select("customer_id", F.explode(F.sequence("lo", "hi")).alias("idx"))
              .distinct().withColumn("active", F.lit(1)))
    # A ticket created on c counts at month ends e with c <= e <= c + 60.
    tk = t.support_tickets.select("ticket_id", "customer_id", "created_date").dropDuplicates(
        ["ticket_id"])
    t_lo = F.greatest(_month_index(F.col("created_date"), first), F.lit(0))
    t_hi = F.least(_month_index(F.date_add("created_date", 60), first), F.lit(m - 1))
    tickets = (tk.select("customer_id", "created_date", t_lo.alias("lo"), t_hi.alias("hi"))
               .where(F.col("lo") <= F.col("hi"))
               .select("customer_id", "created_date",
                       F.explode(F.sequence("lo", "hi")).alias("idx"))
               .join(F.broadcast(cal.select("idx", "month_end")), "idx")
               .where(F.datediff("month_end", "created_date").between(0, 60))
               .groupBy("customer_id", "idx").agg(F.count(F.lit(1)).alias("tickets_60d")))
    out = (base.join(active, ["customer_id", "idx"], "left")
           .join(tickets, ["customer_id", "idx"], "left")
           .join(F.broadcast(cal.select("idx", "year_month")), "idx"))
    return out.select("customer_id", "year_month",
                      F.coalesce("active", F.lit(0)).cast("int").alias("active"),
                      F.coalesce("tickets_60d", F.lit(0)).cast("long").alias("tickets_60d"))


def ticket_resolution_sla(t: Tables) -> DataFrame:
    """Per issue type and month opened: tickets resolved within 24 and within 72 hours.

    Tickets are distinct ticket_id. A ticket meets a target when it is resolved
    (resolved_flag true) and its resolution time is at most the target; hours of
    unresolved tickets do not count. Percentages are of all tickets in the group.
    """
    tk = t.support_tickets.dropDuplicates(["ticket_id"])
    resolved = F.coalesce(F.col("resolved_flag"), F.lit(False))
    hours = F.col("resolution_time_hours")
    g = (tk.groupBy("issue_type", year_month(F.col("created_date")).alias("year_month"))
         .agg(F.count(F.lit(1)).alias("tickets"),
              F.count_if(resolved).alias("resolved"),
              F.count_if(resolved & (hours <= 24)).alias("within_24h"),
              F.count_if(resolved & (hours <= 72)).alias("within_72h")))
    return g.select("issue_type", "year_month", F.col("tickets").cast("long"),
                    F.col("resolved").cast("long"), F.col("within_24h").cast("long"),
                    F.col("within_72h").cast("long"),
                    pct(F.col("within_24h"), F.col("tickets")).alias("within_24h_pct"),
                    pct(F.col("within_72h"), F.col("tickets")).alias("within_72h_pct"))


def churn_by_term_position(t: Tables) -> DataFrame:
    """Where in the contract term cancellations fall, per contract length.

    For each cancelled subscription with a start date, a cancellation on or after
    it and a customer contract length, the elapsed share of the term (30 x months
    days) at cancellation puts it in a quarter of the term, or 'after_term'.
    cancellations counts them; share_pct is their share of the contract length's
    cancellations. Cancellations dated before the start are left to the status audit.
    """
    months = distinct_customers(t.customers.select("customer_id", "contract_length_months")) \
        .where(F.col("contract_length_months").isNotNull())
    s = (t.subscriptions.where(F.col("cancellation_date") >= F.col("start_date"))
         .select("customer_id", "start_date", "cancellation_date")
         .join(months, "customer_id", "inner"))
    elapsed = F.datediff("cancellation_date", "start_date") / (
        F.col("contract_length_months") * 30)
    position = (F.when(elapsed < 0.25, "first_quarter").when(elapsed < 0.5, "second_quarter")
                .when(elapsed < 0.75, "third_quarter").when(elapsed <= 1, "final_quarter")
                .otherwise("after_term"))
    g = (s.groupBy("contract_length_months", position.alias("term_position"))
         .agg(F.count(F.lit(1)).alias("cancellations")))
    total = F.sum("cancellations").over(Window.partitionBy("contract_length_months"))
    return g.select("contract_length_months", "term_position",
                    F.col("cancellations").cast("long"),
                    pct(F.col("cancellations"), total).alias("share_pct"))


# Reference SQL (DuckDB dialect).

CHURN_RATE_BY_SEGMENT_SQL = " UNION ALL ".join(f"""
SELECT '{d}' AS dimension, CAST(c.{d} AS VARCHAR) AS value, CAST(COUNT(*) AS BIGINT) AS customers,
       {pct_sql('COUNT(s.cancellation_date)', 'COUNT(*)')} AS churn_rate_pct
FROM customers c JOIN subscriptions s ON c.customer_id = s.customer_id GROUP BY c.{d}"""
    for d in ["region", "age_group", "acquisition_channel", "contract_length_months"])

COHORT_RETENTION_SQL = f"""
WITH p AS (
  SELECT strftime(start_date, '%Y-%m') AS cohort_month, k AS period,
         cancellation_date IS NULL OR cancellation_date > start_date + CAST(30 * k AS INTEGER)
           AS kept
  FROM (SELECT *, unnest(generate_series(0, (DATE '{{obs_end}}' - start_date) // 30)) AS k
        FROM subscriptions WHERE start_date <= DATE '{{obs_end}}') x)
SELECT cohort_month, CAST(period AS INTEGER) AS period, CAST(COUNT(*) AS BIGINT) AS observed,
       CAST(COUNT(*) FILTER (WHERE kept) AS BIGINT) AS retained,
       {pct_sql('COUNT(*) FILTER (WHERE kept)', 'COUNT(*)')} AS retention_pct
FROM p GROUP BY cohort_month, period
"""

TENURE_SURVIVAL_CURVE_SQL = """
WITH s AS (
  SELECT CASE WHEN cancellation_date IS NOT NULL AND cancellation_date <= DATE '{obs_end}'
              THEN cancellation_date - start_date ELSE DATE '{obs_end}' - start_date END AS t,
         CASE WHEN cancellation_date IS NOT NULL AND cancellation_date <= DATE '{obs_end}'
              THEN 1 ELSE 0 END AS e
  FROM subscriptions
  WHERE start_date <= DATE '{obs_end}'
    AND NOT COALESCE(cancellation_date < start_date, FALSE)),
times AS (SELECT DISTINCT t FROM s WHERE e = 1),
km AS (
  SELECT times.t, (SELECT COUNT(*) FROM s WHERE s.t >= times.t) AS at_risk,
         (SELECT COUNT(*) FROM s WHERE s.t = times.t AND e = 1) AS events
  FROM times)
SELECT CAST(t AS INTEGER) AS tenure_days, CAST(at_risk AS BIGINT) AS at_risk,
       CAST(events AS BIGINT) AS events,
       exp(SUM(ln(1.0 - events / at_risk)) OVER (ORDER BY t)) AS survival
FROM km
"""

CUSTOMER_360_SQL = """
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY recorded_at DESC)
                 AS rn FROM payments) x WHERE rn = 1),
c AS (SELECT DISTINCT customer_id, signup_date, region FROM customers),
s AS (SELECT customer_id, COUNT(*) AS n, COUNT(*) FILTER (WHERE cancellation_date IS NULL) AS a
      FROM subscriptions GROUP BY customer_id),
tk AS (SELECT customer_id, COUNT(DISTINCT ticket_id) AS n FROM support_tickets GROUP BY 1),
u AS (SELECT customer_id, COUNT(DISTINCT upsell_id) AS n FROM upsells GROUP BY 1),
p AS (SELECT customer_id, SUM(amount) FILTER (WHERE payment_status = 'paid') AS paid,
             COUNT(*) FILTER (WHERE payment_status = 'failed') AS failed,
             MAX(payment_date) AS last_date FROM cur GROUP BY 1)
SELECT c.customer_id, c.signup_date, c.region, CAST(COALESCE(s.n, 0) AS BIGINT) AS subscriptions,
       CAST(COALESCE(s.a, 0) AS BIGINT) AS active_subscriptions,
       CAST(COALESCE(tk.n, 0) AS BIGINT) AS tickets, CAST(COALESCE(u.n, 0) AS BIGINT) AS upsells,
       CAST(COALESCE(p.paid, 0) AS DECIMAL(22,2)) AS paid_amount,
       CAST(COALESCE(p.failed, 0) AS BIGINT) AS failed_payments, p.last_date AS last_payment_date
FROM c LEFT JOIN s USING (customer_id) LEFT JOIN tk USING (customer_id)
LEFT JOIN u USING (customer_id) LEFT JOIN p USING (customer_id)
"""

CURRENT_PAYMENTS_SQL = """(SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (
  PARTITION BY payment_id ORDER BY recorded_at DESC) AS rn FROM payments) x WHERE rn = 1)"""

LTV_BY_SEGMENT_SQL = f"""
WITH c AS (SELECT DISTINCT customer_id, acquisition_channel FROM customers),
p AS (SELECT customer_id, SUM(amount) AS paid FROM {CURRENT_PAYMENTS_SQL} cur
      WHERE payment_status = 'paid' GROUP BY 1),
g AS (SELECT acquisition_channel, COUNT(*) AS customers,
             CAST(COALESCE(SUM(p.paid), 0) AS DECIMAL(22,2)) AS paid_amount
      FROM c LEFT JOIN p USING (customer_id) GROUP BY acquisition_channel)
SELECT acquisition_channel, CAST(customers AS BIGINT) AS customers, paid_amount,
       CAST(sign(paid_amount) * ((abs(CAST(paid_amount * 100 AS BIGINT)) * 2 + customers)
            // (2 * customers)) / 100 AS DECIMAL(22,2)) AS avg_paid_per_customer
FROM g
"""

TICKET_STATS_BY_ISSUE_TYPE_SQL = f"""
WITH tk AS (SELECT DISTINCT * FROM support_tickets),
ranked AS (
  SELECT issue_type, resolution_time_hours AS h,
         row_number() OVER (PARTITION BY issue_type ORDER BY resolution_time_hours) AS r,
         COUNT(resolution_time_hours) OVER (PARTITION BY issue_type) AS n
  FROM tk WHERE resolution_time_hours IS NOT NULL),
med AS (SELECT issue_type, MIN(h) AS m FROM ranked WHERE 2 * r >= n GROUP BY issue_type)
SELECT tk.issue_type, CAST(COUNT(*) AS BIGINT) AS tickets,
       {pct_sql('COUNT(*) FILTER (WHERE resolved_flag)', 'COUNT(resolved_flag)')} AS resolved_pct,
       CAST(AVG(resolution_time_hours) AS DOUBLE) AS avg_resolution_hours,
       CAST(ANY_VALUE(med.m) AS DOUBLE) AS median_resolution_hours
FROM tk LEFT JOIN med ON tk.issue_type IS NOT DISTINCT FROM med.issue_type
GROUP BY tk.issue_type
"""

DAILY_TICKET_VOLUME_SQL = """
WITH tk AS (SELECT DISTINCT ticket_id, created_date FROM support_tickets),
days AS (SELECT CAST(unnest(generate_series(MIN(created_date), MAX(created_date),
                INTERVAL 1 DAY)) AS DATE) AS day FROM tk),
per AS (SELECT created_date AS day, COUNT(*) AS n FROM tk GROUP BY 1)
SELECT d.day, CAST(COALESCE(p.n, 0) AS BIGINT) AS tickets,
       CAST((SELECT COUNT(*) FROM tk WHERE created_date BETWEEN d.day - 6 AND d.day) AS BIGINT)
         AS trailing_7d,
       CAST((SELECT COUNT(*) FROM tk WHERE created_date BETWEEN d.day - 60 AND d.day) AS BIGINT)
         AS trailing_60d
FROM days d LEFT JOIN per p ON d.day = p.day
"""

UPSELL_ADOPTION_BY_COHORT_SQL = f"""
WITH c AS (SELECT DISTINCT customer_id, signup_date FROM customers WHERE signup_date IS NOT NULL),
a AS (SELECT DISTINCT c.customer_id FROM c JOIN upsells u ON u.customer_id = c.customer_id
      WHERE u.upsell_date - c.signup_date BETWEEN 0 AND {{days}})
SELECT strftime(signup_date, '%Y-%m') AS cohort_month, CAST(COUNT(*) AS BIGINT) AS customers,
       CAST(COUNT(a.customer_id) AS BIGINT) AS adopters,
       {pct_sql('COUNT(a.customer_id)', 'COUNT(*)')} AS adoption_pct
FROM c LEFT JOIN a USING (customer_id) GROUP BY 1
"""

CONTRACT_RENEWALS_DUE_SQL = """
SELECT subscription_id, customer_id, contract_end_date,
       CAST(contract_end_date - DATE '{as_of}' AS INTEGER) AS days_left
FROM (SELECT s.subscription_id, s.customer_id,
             CAST(s.start_date + 30 * c.contract_length_months AS DATE) AS contract_end_date
      FROM subscriptions s
      JOIN (SELECT DISTINCT customer_id, contract_length_months FROM customers
            WHERE contract_length_months IS NOT NULL) c ON s.customer_id = c.customer_id
      WHERE s.start_date <= DATE '{as_of}'
        AND (s.cancellation_date IS NULL OR s.cancellation_date > DATE '{as_of}')) x
WHERE contract_end_date > DATE '{as_of}' AND contract_end_date <= DATE '{as_of}' + {horizon}
"""

FEE_BY_REGION_CHANNEL_SQL = """
SELECT c.region, c.acquisition_channel, CAST(COUNT(*) AS BIGINT) AS subscriptions,
       CAST(AVG(s.monthly_fee) AS DOUBLE) AS avg_fee, MIN(s.monthly_fee) AS min_fee,
       MAX(s.monthly_fee) AS max_fee
FROM subscriptions s
JOIN (SELECT DISTINCT customer_id, region, acquisition_channel FROM customers) c
  ON s.customer_id = c.customer_id
GROUP BY c.region, c.acquisition_channel
"""

ARPU_BY_MONTH_SQL = f"""
SELECT year_month, paid_revenue, paying_customers,
       CAST(sign(paid_revenue) * ((abs(CAST(paid_revenue * 100 AS BIGINT)) * 2 + paying_customers)
            // (2 * paying_customers)) / 100 AS DECIMAL(22,2)) AS arpu
FROM (SELECT strftime(payment_date, '%Y-%m') AS year_month,
             CAST(SUM(amount) AS DECIMAL(22,2)) AS paid_revenue,
             CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS paying_customers
      FROM {CURRENT_PAYMENTS_SQL} cur WHERE payment_status = 'paid' GROUP BY 1) x
"""

_FEES_SQL = """(SELECT s.*, CAST(s.monthly_fee + COALESCE(f.upsell_fee, 0) AS DECIMAL(12,2)) AS fee
  FROM subscriptions s LEFT JOIN (
    SELECT customer_id, SUM(lp.price) AS upsell_fee
    FROM (SELECT DISTINCT upsell_id, customer_id, upsell_type FROM upsells) u
    JOIN (VALUES ('Indoor Camera', 4.99), ('Outdoor Camera', 6.99), ('Extra Sensors', 3.49),
                 ('Smoke Detector', 2.99), ('Premium Monitoring', 7.99)) lp(upsell_type, price)
      ON u.upsell_type = lp.upsell_type GROUP BY customer_id) f
  ON s.customer_id = f.customer_id)"""

MRR_BY_MONTH_SQL = f"""
WITH m AS (SELECT CAST(d AS DATE) AS m1 FROM generate_series(DATE '2024-01-01',
           DATE '{{obs_end}}', INTERVAL 1 MONTH) g(d)),
e AS (SELECT strftime(m1, '%Y-%m') AS year_month, last_day(m1) AS e FROM m)
SELECT e.year_month, CAST(COUNT(s.subscription_id) AS BIGINT) AS active_subscriptions,
       CAST(COALESCE(SUM(s.fee), 0) AS DECIMAL(22,2)) AS mrr
FROM e LEFT JOIN {_FEES_SQL} s
  ON s.start_date <= e.e AND (s.cancellation_date IS NULL OR s.cancellation_date > e.e)
GROUP BY e.year_month
"""

BILLING_FORECAST_SQL = f"""
WITH s AS (SELECT * FROM {_FEES_SQL} x WHERE start_date IS NOT NULL
           AND (cancellation_date IS NULL OR cancellation_date > DATE '{{obs_end}}')),
c AS (SELECT fee, CAST(start_date + CAST(30 * k AS INTEGER) AS DATE) AS d, cancellation_date
      FROM (SELECT *, unnest(generate_series(0, (DATE '{{obs_end}}' + {{horizon}} - start_date) // 30))
            AS k FROM s) y)
SELECT strftime(d, '%Y-%m') AS year_month, CAST(COUNT(*) AS BIGINT) AS forecast_charges,
       CAST(SUM(fee) AS DECIMAL(22,2)) AS forecast_amount
FROM c WHERE d > DATE '{{obs_end}}' AND d <= DATE '{{obs_end}}' + {{horizon}}
  AND (cancellation_date IS NULL OR d <= cancellation_date)
GROUP BY 1
"""

INSTALLATION_BACKLOG_BY_DAY_SQL = """
WITH days AS (SELECT CAST(d AS DATE) AS day FROM generate_series(DATE '{from_date}',
              DATE '{to_date}', INTERVAL 1 DAY) g(d)),
i AS (SELECT * FROM installations WHERE scheduled_date IS NOT NULL)
SELECT day,
  CAST((SELECT COUNT(*) FROM i WHERE scheduled_date <= day
        AND (completed_date IS NULL OR completed_date > day)) AS BIGINT) AS backlog,
  CAST((SELECT COUNT(*) FROM i WHERE completed_date = day) AS BIGINT) AS completed,
  CAST((SELECT COUNT(*) FROM i WHERE completed_date = day AND over_sla_flag) AS BIGINT)
    AS over_sla_completed
FROM days
"""

CHURN_BY_REGION_MONTH_SQL = """
WITH s AS (SELECT c.region, s.cancellation_date FROM subscriptions s
           JOIN (SELECT DISTINCT customer_id, region FROM customers) c
             ON s.customer_id = c.customer_id),
b AS (SELECT region, COUNT(*) AS n FROM s GROUP BY region)
SELECT s.region, strftime(s.cancellation_date, '%Y-%m') AS year_month,
       CAST(COUNT(*) AS BIGINT) AS cancellations, CAST(ANY_VALUE(b.n) AS BIGINT)
         AS region_subscriptions
FROM s JOIN b ON s.region IS NOT DISTINCT FROM b.region
WHERE s.cancellation_date IS NOT NULL GROUP BY s.region, 2
"""

SLA_BREACH_RATE_BY_REGION_MONTH_SQL = f"""
SELECT c.region, strftime(i.completed_date, '%Y-%m') AS year_month,
       CAST(COUNT(*) AS BIGINT) AS completed,
       CAST(COUNT(*) FILTER (WHERE i.over_sla_flag) AS BIGINT) AS breaches,
       {pct_sql('COUNT(*) FILTER (WHERE i.over_sla_flag)', 'COUNT(*)')} AS breach_pct
FROM installations i JOIN (SELECT DISTINCT customer_id, region FROM customers) c
  ON i.customer_id = c.customer_id
WHERE i.completed_date IS NOT NULL AND i.over_sla_flag IS NOT NULL
GROUP BY c.region, 2
"""

MONTHLY_CUSTOMER_SNAPSHOTS_SQL = """
WITH m AS (SELECT CAST(d AS DATE) AS m1 FROM generate_series(DATE '2024-01-01',
           DATE '2025-12-01', INTERVAL 1 MONTH) g(d)),
e AS (SELECT strftime(m1, '%Y-%m') AS year_month, last_day(m1) AS e FROM m),
c AS (SELECT DISTINCT customer_id, signup_date FROM customers WHERE signup_date IS NOT NULL),
base AS (SELECT c.customer_id, e.year_month, e.e FROM c JOIN e ON c.signup_date <= e.e),
act AS (SELECT DISTINCT b.customer_id, b.year_month FROM base b JOIN subscriptions s
        ON s.customer_id = b.customer_id AND s.start_date <= b.e
       AND (s.cancellation_date IS NULL OR s.cancellation_date > b.e)),
tk AS (SELECT b.customer_id, b.year_month, COUNT(DISTINCT t.ticket_id) AS n FROM base b
       JOIN support_tickets t ON t.customer_id = b.customer_id
        AND t.created_date BETWEEN b.e - 60 AND b.e GROUP BY 1, 2)
SELECT b.customer_id, b.year_month,
       CAST(CASE WHEN a.customer_id IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS active,
       CAST(COALESCE(tk.n, 0) AS BIGINT) AS tickets_60d
FROM base b LEFT JOIN act a ON a.customer_id = b.customer_id AND a.year_month = b.year_month
LEFT JOIN tk ON tk.customer_id = b.customer_id AND tk.year_month = b.year_month
"""

REVENUE_AT_RISK_BY_REGION_SQL = f"""
WITH prob AS (
  SELECT customer_id, 1.0 / (1.0 + exp(-(-2.1 + 0.75 * delay_norm + 0.55 * tickets_norm
         + 0.35 * over_sla + 0.20 * no_upsell))) AS p
  FROM ({{features}}) f WHERE d IS NOT NULL),
s AS (SELECT x.customer_id, x.fee FROM {_FEES_SQL} x
      WHERE x.cancellation_date IS NULL AND x.fee IS NOT NULL)
SELECT c.region, CAST(COUNT(*) AS BIGINT) AS active_subscriptions,
       CAST(SUM(s.fee) AS DECIMAL(22,2)) AS mrr, SUM(CAST(s.fee AS DOUBLE) * prob.p)
         AS revenue_at_risk
FROM s JOIN prob ON s.customer_id = prob.customer_id
JOIN (SELECT DISTINCT customer_id, region FROM customers) c ON s.customer_id = c.customer_id
GROUP BY c.region
"""

TICKET_RESOLUTION_SLA_SQL = f"""
SELECT issue_type, strftime(created_date, '%Y-%m') AS year_month,
       CAST(COUNT(*) AS BIGINT) AS tickets,
       CAST(COUNT(*) FILTER (WHERE resolved_flag) AS BIGINT) AS resolved,
       CAST(COUNT(*) FILTER (WHERE resolved_flag AND resolution_time_hours <= 24) AS BIGINT)
         AS within_24h,
       CAST(COUNT(*) FILTER (WHERE resolved_flag AND resolution_time_hours <= 72) AS BIGINT)
         AS within_72h,
       {pct_sql('COUNT(*) FILTER (WHERE resolved_flag AND resolution_time_hours <= 24)',
                'COUNT(*)')} AS within_24h_pct,
       {pct_sql('COUNT(*) FILTER (WHERE resolved_flag AND resolution_time_hours <= 72)',
                'COUNT(*)')} AS within_72h_pct
FROM (SELECT DISTINCT * FROM support_tickets) t
GROUP BY 1, 2
"""

CHURN_BY_TERM_POSITION_SQL = f"""
WITH s AS (
  SELECT c.contract_length_months,
         CASE WHEN e < 0.25 THEN 'first_quarter' WHEN e < 0.5 THEN 'second_quarter'
              WHEN e < 0.75 THEN 'third_quarter' WHEN e <= 1 THEN 'final_quarter'
              ELSE 'after_term' END AS term_position
  FROM (SELECT s.*, c.contract_length_months,
               (s.cancellation_date - s.start_date) / (c.contract_length_months * 30.0) AS e
        FROM subscriptions s
        JOIN (SELECT DISTINCT customer_id, contract_length_months FROM customers
              WHERE contract_length_months IS NOT NULL) c ON s.customer_id = c.customer_id
        WHERE s.cancellation_date >= s.start_date) c),
g AS (SELECT contract_length_months, term_position, COUNT(*) AS n FROM s GROUP BY 1, 2)
SELECT contract_length_months, term_position, CAST(n AS BIGINT) AS cancellations,
       {pct_sql('n', 'SUM(n) OVER (PARTITION BY contract_length_months)')} AS share_pct
FROM g
"""
