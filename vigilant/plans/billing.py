"""Payment-ledger analyses: reconciliation, leakage, failure streaks, dunning and retries.

All of them read the current version of each payment (latest ``recorded_at``).
Matching a charge against later charges of the same customer never joins a
customer's rows with each other: a single account can hold a large share of the
ledger, and such a self-join would grow with the square of its rows. Instead
the work is keyed by (customer, day) or by position in a global order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilant.functions.common import (MONEY_SUM, OBS_END, current_payments, pct,
                                       sum_null_if_any_null, sum_or_zero, year_month)
from vigilant.functions.ordering import with_row_index
from vigilant.operators.rules import billing_schedule
from vigilant.sources.tables import Tables

_ORDER = ["customer_id", "payment_date", "recorded_at", "payment_id"]


def payment_reconciliation(t: Tables, obs_end: dt.date = OBS_END) -> DataFrame:
    """Expected against actual charges per (customer, day): match, mismatch, missing, unexpected."""
    expected = (billing_schedule(t, obs_end).groupBy("customer_id", "payment_date")
                .agg(sum_null_if_any_null(F.col("amount")).alias("expected_amount"))
                .withColumn("_scheduled", F.lit(True)))
    actual = (current_payments(t.payments).groupBy("customer_id", "payment_date")
              .agg(sum_null_if_any_null(F.col("amount")).alias("actual_amount"))
              .withColumn("_paid", F.lit(True)))
    both = expected.join(actual, ["customer_id", "payment_date"], "full_outer")
    status = (F.when(F.col("_paid").isNull(), "missing")
              .when(F.col("_scheduled").isNull(), "unexpected")
              .when(F.col("expected_amount").isNotNull() & F.col("actual_amount").isNotNull()
                    & (F.col("expected_amount") == F.col("actual_amount")), "match")
              .otherwise("mismatch"))
    return both.select("customer_id", "payment_date", "expected_amount", "actual_amount",
                       status.alias("match_status"))


def revenue_leakage_by_month(t: Tables, obs_end: dt.date = OBS_END) -> DataFrame:
    """Billed amounts split by outcome per month, set against the scheduled amount."""
    pay = current_payments(t.payments)
    status = F.col("payment_status")
    billed = (pay.groupBy(year_month(F.col("payment_date")).alias("year_month"))
              .agg(sum_or_zero(F.col("amount")).alias("billed_amount"),
                   sum_or_zero(F.when(status == "paid", F.col("amount"))).alias("paid_amount"),
                   sum_or_zero(F.when(status == "failed", F.col("amount"))).alias("failed_amount")))
    expected = (billing_schedule(t, obs_end)
                .groupBy(year_month(F.col("payment_date")).alias("year_month"))
                .agg(sum_or_zero(F.col("amount")).alias("expected_amount")))
    zero = F.lit(0).cast(MONEY_SUM)
    out = billed.join(expected, "year_month", "full_outer")
    b, p, f = (F.coalesce(F.col(c), zero) for c in ("billed_amount", "paid_amount",
                                                     "failed_amount"))
    return out.select("year_month", b.cast(MONEY_SUM).alias("billed_amount"),
                      p.cast(MONEY_SUM).alias("paid_amount"),
                      f.cast(MONEY_SUM).alias("failed_amount"),
                      (b - p - f).cast(MONEY_SUM).alias("other_amount"),
                      F.coalesce(F.col("expected_amount"), zero).cast(MONEY_SUM)
                      .alias("expected_amount"))


def failed_payment_streaks(t: Tables, min_streak: int = 2) -> DataFrame:
    """Customers with at least ``min_streak`` consecutive failed charges, longest run first found.

    Gaps and islands on global positions: with g the position of a charge among
    all paid/failed charges and h its position among failed charges only (both in
    customer, date, arrival, id order), g - h is constant along a run of
    consecutive failures and changes after any paid charge. Runs are then plain
    groups on (customer_id, g - h), so a heavy account is spread over its runs.
    """
    rows = (current_payments(t.payments)
            .where(F.col("payment_status").isin("paid", "failed"))
            .select(*_ORDER, "payment_status"))
    g = with_row_index(rows, _ORDER, "g")
    failed = with_row_index(g.where(F.col("payment_status") == "failed"), _ORDER, "h")
    runs = (failed.groupBy("customer_id", (F.col("g") - F.col("h")).alias("_run"))
            .agg(F.count(F.lit(1)).alias("n"), F.min("g").alias("first_g"),
                 F.min("payment_date").alias("start"), F.max("payment_date").alias("end")))
    best = (runs.groupBy("customer_id")
            .agg(F.max(F.struct(F.col("n"), (-F.col("first_g")).alias("neg_first"),
                                F.col("start"), F.col("end"))).alias("b"),
                 F.sum("n").alias("failed_charges")))
    return (best.where(F.col("b.n") >= min_streak)
            .select("customer_id", F.col("b.n").cast("int").alias("max_failed_streak"),
                    F.col("b.start").alias("streak_start_date"),
                    F.col("b.end").alias("streak_end_date"),
                    F.col("failed_charges").cast("long")))


def dunning_recovery(t: Tables, grace_days: int = 7) -> DataFrame:
    """Per month of failed charges: how many a paid charge of the customer recovered in time.

    Each failed charge expands into the ``grace_days`` (customer, day) keys after
    it and is matched against the distinct (customer, day) keys of paid charges.
    Only failed charges (a small share) are expanded, and the join key includes
    the day, so no customer's charges are paired with each other.
    """
    pay = current_payments(t.payments)
    failed = (pay.where(F.col("payment_status") == "failed")
              .select("payment_id", "customer_id", "payment_date"))
    paid_days = (pay.where(F.col("payment_status") == "paid")
                 .select("customer_id", F.col("payment_date").alias("_paid_day")).distinct())
    recovered = (failed.select("payment_id", "customer_id",
                               F.explode(F.sequence(F.date_add("payment_date", 1),
                                                    F.date_add("payment_date", grace_days)))
                               .alias("_paid_day"))
                 .join(paid_days, ["customer_id", "_paid_day"], "left_semi")
                 .select("payment_id").distinct().withColumn("_recovered", F.lit(1)))
    flagged = failed.join(recovered, "payment_id", "left")
    g = (flagged.groupBy(year_month(F.col("payment_date")).alias("year_month"))
         .agg(F.count(F.lit(1)).alias("failed_charges"),
              F.count("_recovered").alias("recovered_charges")))
    return g.select("year_month", F.col("failed_charges").cast("long"),
                    F.col("recovered_charges").cast("long"),
                    pct(F.col("recovered_charges"), F.col("failed_charges"))
                    .alias("recovery_rate_pct"))


def link_payment_retries(t: Tables, retry_days: int = 10) -> DataFrame:
    """Link every failed charge to the customer's next charge of equal amount within retry_days.

    Charges of other amounts may lie between the two, as for a customer with two subscriptions. The next
    charge is the following row in (customer, amount, date, arrival, id) order, found by an equi-join on global
    position. A subscription must have been live on the failed charge's date (with several, the
    earliest start counts): the house account has charges but no subscription, so no
    retries. Each link carries the subscription, the retry's outcome and its attempt number in the chain of consecutive retries.
    """
    pay = current_payments(t.payments).select(*_ORDER, "payment_status", "amount")
    idx = with_row_index(pay, ["customer_id", "amount", *_ORDER[1:]], "g")
    nxt = idx.select(*[F.col(c).alias("r_" + c) for c in idx.columns])
    links = (idx.where(F.col("payment_status") == "failed")
             .join(nxt, F.col("r_g") == F.col("g") + 1, "inner")
             .where((F.col("r_customer_id") == F.col("customer_id"))
                    & F.col("r_amount").eqNullSafe(F.col("amount"))
                    & (F.datediff("r_payment_date", "payment_date").between(0, retry_days))))
    links = links.select(
        "customer_id", F.col("payment_id").alias("failed_payment_id"),
        F.col("payment_date").alias("failed_date"),
        F.col("r_payment_id").alias("retry_payment_id"),
        F.col("r_payment_date").alias("retry_date"),
        F.col("r_payment_status").alias("retry_status"),
        F.col("r_amount").alias("retry_amount"),
        F.datediff("r_payment_date", "payment_date").alias("days_to_retry"),
        F.col("g"))
    subs = t.subscriptions.select("customer_id", "subscription_id", "start_date",
                                  "cancellation_date")
    live = (links.join(subs, "customer_id")
            .where((F.col("start_date") <= F.col("failed_date"))
                   & (F.col("cancellation_date").isNull()
                      | (F.col("cancellation_date") >= F.col("failed_date"))))
            .groupBy("failed_payment_id")
            .agg(F.min(F.struct("start_date", "subscription_id")).alias("_s")))
    out = links.join(live.select("failed_payment_id", F.col("_s.subscription_id")),
                     "failed_payment_id")
    # A failed retry that is retried again extends the chain: attempt numbers come
    # from runs of consecutive links, g minus the position among links.
    ranked = with_row_index(out, ["g"], "_k")
    chains = ranked.withColumn("_chain", F.col("g") - F.col("_k"))
    first = chains.groupBy("_chain").agg(F.min("g").alias("_g0"),
                                         F.min_by("failed_payment_id", "g").alias("chain_root"))
    return (chains.join(first, "_chain")
            .select("customer_id", "subscription_id", "chain_root", "failed_payment_id",
                    "failed_date", "retry_payment_id", "retry_date", "retry_status",
                    "retry_amount", F.col("days_to_retry").cast("int"),
                    (F.col("g") - F.col("_g0") + 1).cast("int").alias("attempt_no")))


def dunning_chain_summary(t: Tables, retry_days: int = 10) -> DataFrame:
    """Per month of the first failed charge: retry chains, their length and how they end.

    A chain is a run of consecutive retry links (see ``link_payment_retries``):
    a failed charge, retried within ``retry_days``, whose retry may fail and be
    retried again. attempts = retries in the chain; a chain is recovered when its
    last retry is a charge with status exactly 'paid'.
    """
    links = link_payment_retries(t, retry_days)
    chains = (links.groupBy("chain_root")
              .agg(F.min("failed_date").alias("start"),
                   F.max("attempt_no").alias("attempts"),
                   F.max_by("retry_status", "attempt_no").alias("last_status")))
    g = (chains.groupBy(year_month(F.col("start")).alias("year_month"))
         .agg(F.count(F.lit(1)).alias("chains"),
              F.avg("attempts").alias("avg_attempts"),
              F.max("attempts").alias("max_attempts"),
              F.count_if(F.col("last_status") == "paid").alias("recovered_chains")))
    return g.select("year_month", F.col("chains").cast("long"),
                    F.col("avg_attempts").cast("double"), F.col("max_attempts").cast("int"),
                    F.col("recovered_chains").cast("long"),
                    pct(F.col("recovered_chains"), F.col("chains")).alias("recovery_rate_pct"))


def late_arrivals_report(t: Tables, late_days: int = 3) -> DataFrame:
    """Per month of payment date: rows, late rows and the longest ledger lag in days."""
    lag = F.datediff(F.to_date("recorded_at"), F.col("payment_date"))
    return (t.payments.select("payment_date", lag.alias("lag"))
            .groupBy(year_month(F.col("payment_date")).alias("year_month"))
            .agg(F.count(F.lit(1)).cast("long").alias("rows"),
                 F.count_if(F.col("lag") >= late_days).cast("long").alias("late_rows"),
                 F.max("lag").cast("int").alias("max_lag_days")))


_CUR = """(SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (
  PARTITION BY payment_id ORDER BY recorded_at DESC) AS rn FROM payments) x WHERE rn = 1)"""

_SCHEDULE = """(
  SELECT customer_id, CAST(start_date + CAST(30 * k AS INTEGER) AS DATE) AS payment_date,
         fee AS amount
  FROM (SELECT *, unnest(generate_series(0, (stop - start_date) // 30)) AS k FROM (
    SELECT s.customer_id, s.start_date,
           CAST(s.monthly_fee + COALESCE(f.upsell_fee, 0) AS DECIMAL(12,2)) AS fee,
           least(COALESCE(s.cancellation_date, DATE '{obs_end}'), DATE '{obs_end}') AS stop
    FROM subscriptions s LEFT JOIN (
      SELECT customer_id, SUM(lp.price) AS upsell_fee
      FROM (SELECT DISTINCT upsell_id, customer_id, upsell_type FROM upsells) u
      JOIN (VALUES ('Indoor Camera', 4.99), ('Outdoor Camera', 6.99), ('Extra Sensors', 3.49),
                   ('Smoke Detector', 2.99), ('Premium Monitoring', 7.99)) lp(upsell_type, price)
        ON u.upsell_type = lp.upsell_type GROUP BY customer_id) f
      ON s.customer_id = f.customer_id
    WHERE s.start_date IS NOT NULL) a WHERE stop >= start_date) b)"""

PAYMENT_RECONCILIATION_SQL = f"""
WITH e AS (SELECT customer_id, payment_date,
                  CASE WHEN COUNT(*) = COUNT(amount) THEN SUM(amount) END AS expected_amount
           FROM {_SCHEDULE} s GROUP BY 1, 2),
a AS (SELECT customer_id, payment_date,
             CASE WHEN COUNT(*) = COUNT(amount) THEN SUM(amount) END AS actual_amount
      FROM {_CUR} c GROUP BY 1, 2)
SELECT COALESCE(e.customer_id, a.customer_id) AS customer_id,
       COALESCE(e.payment_date, a.payment_date) AS payment_date,
       CAST(e.expected_amount AS DECIMAL(22,2)) AS expected_amount,
       CAST(a.actual_amount AS DECIMAL(22,2)) AS actual_amount,
       CASE WHEN a.customer_id IS NULL THEN 'missing'
            WHEN e.customer_id IS NULL THEN 'unexpected'
            WHEN e.expected_amount = a.actual_amount THEN 'match'
            ELSE 'mismatch' END AS match_status
FROM e FULL OUTER JOIN a ON e.customer_id = a.customer_id AND e.payment_date = a.payment_date
"""

REVENUE_LEAKAGE_BY_MONTH_SQL = f"""
WITH b AS (SELECT strftime(payment_date, '%Y-%m') AS ym,
                  COALESCE(SUM(amount), 0) AS billed,
                  COALESCE(SUM(amount) FILTER (WHERE payment_status = 'paid'), 0) AS paid,
                  COALESCE(SUM(amount) FILTER (WHERE payment_status = 'failed'), 0) AS failed
           FROM {_CUR} c GROUP BY 1),
e AS (SELECT strftime(payment_date, '%Y-%m') AS ym, COALESCE(SUM(amount), 0) AS expected
      FROM {_SCHEDULE} s GROUP BY 1)
SELECT COALESCE(b.ym, e.ym) AS year_month,
       CAST(COALESCE(billed, 0) AS DECIMAL(22,2)) AS billed_amount,
       CAST(COALESCE(paid, 0) AS DECIMAL(22,2)) AS paid_amount,
       CAST(COALESCE(failed, 0) AS DECIMAL(22,2)) AS failed_amount,
       CAST(COALESCE(billed, 0) - COALESCE(paid, 0) - COALESCE(failed, 0) AS DECIMAL(22,2))
         AS other_amount,
       CAST(COALESCE(expected, 0) AS DECIMAL(22,2)) AS expected_amount
FROM b FULL OUTER JOIN e ON b.ym = e.ym
"""

FAILED_PAYMENT_STREAKS_SQL = f"""
WITH r AS (
  SELECT customer_id, payment_date, payment_status,
         row_number() OVER (PARTITION BY customer_id ORDER BY payment_date, recorded_at,
                            payment_id) AS g
  FROM {_CUR} c WHERE payment_status IN ('paid', 'failed')),
f AS (SELECT *, g - row_number() OVER (PARTITION BY customer_id ORDER BY g) AS run
      FROM r WHERE payment_status = 'failed'),
runs AS (SELECT customer_id, run, COUNT(*) AS n, MIN(g) AS g0, MIN(payment_date) AS s,
                MAX(payment_date) AS e FROM f GROUP BY 1, 2),
best AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, g0) AS k,
                SUM(n) OVER (PARTITION BY customer_id) AS total FROM runs)
SELECT customer_id, CAST(n AS INTEGER) AS max_failed_streak, s AS streak_start_date,
       e AS streak_end_date, CAST(total AS BIGINT) AS failed_charges
FROM best WHERE k = 1 AND n >= {{min_streak}}
"""

DUNNING_RECOVERY_SQL = f"""
WITH c AS {_CUR},
f AS (SELECT c.*, EXISTS (SELECT 1 FROM c p WHERE p.customer_id = c.customer_id
        AND p.payment_status = 'paid' AND p.payment_date > c.payment_date
        AND p.payment_date <= c.payment_date + {{grace}}) AS rec
      FROM c WHERE payment_status = 'failed')
SELECT strftime(payment_date, '%Y-%m') AS year_month, CAST(COUNT(*) AS BIGINT) AS failed_charges,
       CAST(COUNT(*) FILTER (WHERE rec) AS BIGINT) AS recovered_charges,
       CAST(((20000 * COUNT(*) FILTER (WHERE rec) + COUNT(*)) // (2 * COUNT(*))) / 100.0
            AS DOUBLE) AS recovery_rate_pct
FROM f GROUP BY 1
"""

LATE_ARRIVALS_REPORT_SQL = """
SELECT strftime(payment_date, '%Y-%m') AS year_month, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) FILTER (WHERE CAST(recorded_at AS DATE) - payment_date >= {late_days})
            AS BIGINT) AS late_rows,
       CAST(MAX(CAST(recorded_at AS DATE) - payment_date) AS INTEGER) AS max_lag_days
FROM payments GROUP BY 1
"""
