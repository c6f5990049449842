"""How monthly revenue came about: restated by late records, and moved by customers who come, change and go."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigilant.functions.common import MONEY_SUM, OBS_END, OBS_START, sum_or_zero, upsell_list_price, year_month
from vigilant.sources.tables import Tables


def revenue_restatement_by_month(t: Tables) -> DataFrame:
    """Paid revenue of each month as the ledger had it when the month ended, and as it has it now.

    A version of a payment is part of a ledger from its arrival until the next version's. With the time of
    the next version and of the first one beside each row, one pass gives both ledgers. Copies need no
    special care: each but the last is replaced at once.
    """
    versions = Window.partitionBy("payment_id").orderBy("recorded_at")
    close = F.add_months(F.trunc("payment_date", "month"), 1).cast("timestamp_ntz")
    rows = t.payments.select(
        "payment_date", "amount", "payment_status", "recorded_at", close.alias("close"),
        F.lead("recorded_at").over(versions).alias("replaced_at"),
        F.first("recorded_at").over(versions).alias("first_at"))
    paid = F.col("payment_status") == "paid"
    at_close = (F.col("recorded_at") < F.col("close")) & F.coalesce(F.col("replaced_at") >= F.col("close"), F.lit(True))
    final = F.col("replaced_at").isNull()
    sums = {"revenue_at_close": at_close, "late_revenue": final & (F.col("first_at") >= F.col("close")),
            "revenue_final": final}
    return (rows.where(F.col("payment_date").isNotNull()).groupBy(year_month(F.col("payment_date")).alias("year_month"))
            .agg(*[sum_or_zero(F.when(paid & rule, F.col("amount"))).alias(name) for name, rule in sums.items()])
            .select("year_month", "revenue_at_close", "late_revenue",
                    (F.col("revenue_final") - F.col("revenue_at_close") - F.col("late_revenue")).cast(MONEY_SUM)
                    .alias("corrected_revenue"), "revenue_final"))


def mrr_movements_by_month(t: Tables, start: dt.date = OBS_START, end: dt.date = OBS_END) -> DataFrame:
    """Each month's change in recurring revenue by new, returning, growing, shrinking and lost customers.

    Subscriptions and add-ons become changes that take effect at a month's end, summed per customer and
    month. Running sums give a customer's revenue before and after each change; months without one need no row.
    What happened before the first month is its opening state.
    """
    opening = F.lit(start - dt.timedelta(days=1)).cast("date")

    def change(date: str, **values) -> list:
        month = F.last_day(F.greatest(F.col(date), opening)).alias("month")
        return ["customer_id", month, *[F.lit(values.get(name, 0)).cast(kind).alias(name) for name, kind in (
            ("live", "long"), ("started", "long"), ("fee", MONEY_SUM), ("addons", MONEY_SUM))]]

    started = t.subscriptions.where(F.col("start_date").isNotNull())
    live = started.where(F.col("cancellation_date").isNull() | (F.col("cancellation_date") > F.col("start_date")))
    fee = F.coalesce("monthly_fee", F.lit(0))
    addons = t.upsells.dropDuplicates(["upsell_id"]).where(F.col("upsell_date").isNotNull())
    changes = (started.select(*change("start_date", started=1))
               .unionByName(live.select(*change("start_date", live=1, fee=fee)))
               .unionByName(live.where(F.col("cancellation_date").isNotNull())
                            .select(*change("cancellation_date", live=-1, fee=-fee)))
               .unionByName(addons.select(*change("upsell_date", addons=F.coalesce(
                   upsell_list_price(F.col("upsell_type")), F.lit(0)))))
               .where(F.col("month") <= F.lit(end)).groupBy("customer_id", "month")
               .agg(*[F.sum(c).alias(c) for c in ("live", "started", "fee", "addons")]))
    so_far = Window.partitionBy("customer_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    live_now, started_now = F.sum("live").over(so_far), F.sum("started").over(so_far)
    states = changes.select(
        "month", live_now.alias("live_now"), (live_now - F.col("live")).alias("live_before"),
        (started_now - F.col("started")).alias("started_before"),
        F.when(live_now > 0, F.sum("fee").over(so_far) + F.sum("addons").over(so_far)).otherwise(0).alias("now"),
        F.when(live_now - F.col("live") > 0, F.sum("fee").over(so_far) - F.col("fee") + F.sum("addons").over(so_far)
               - F.col("addons")).otherwise(0).alias("before"))
    joins = (F.col("live_now") > 0) & (F.col("live_before") == 0)
    leaves = (F.col("live_now") == 0) & (F.col("live_before") > 0)
    stays = (F.col("live_now") > 0) & (F.col("live_before") > 0)
    growth = F.col("now") - F.col("before")
    moves = {"new_mrr": F.when(joins & (F.col("started_before") == 0), F.col("now")),
             "reactivated_mrr": F.when(joins & (F.col("started_before") > 0), F.col("now")),
             "expansion_mrr": F.when(stays & (growth > 0), growth),
             "contraction_mrr": F.when(stays & (growth < 0), -growth),
             "churned_mrr": F.when(leaves, F.col("before"))}
    calendar = t.subscriptions.sparkSession.range(1).select(F.explode(F.sequence(
        F.trunc(opening, "month"), F.lit(end), F.expr("INTERVAL 1 MONTH"))).alias("first")).select(
            F.last_day("first").alias("month"))
    monthly = calendar.join(states.groupBy("month").agg(
        F.sum(growth).alias("growth"), *[F.sum(x).alias(name) for name, x in moves.items()]), "month", "left")
    # One row per month: bounded by the calendar, not the data.
    closing = F.sum(F.coalesce("growth", F.lit(0))).over(Window.orderBy("month"))
    money = [F.coalesce(name, F.lit(0)).cast(MONEY_SUM).alias(name) for name in moves]
    return (monthly.select("month", closing.cast(MONEY_SUM).alias("closing_mrr"), "growth", *money)
            .where(F.col("month") > opening)
            .select(year_month(F.col("month")).alias("year_month"),
                    (F.col("closing_mrr") - F.coalesce("growth", F.lit(0))).cast(MONEY_SUM).alias("opening_mrr"),
                    *moves, "closing_mrr"))


# The same results as DuckDB SQL.

REVENUE_RESTATEMENT_BY_MONTH_SQL = """
WITH v AS (SELECT DISTINCT * FROM payments),
months AS (SELECT DISTINCT strftime(payment_date, '%Y-%m') AS m,
                  CAST(last_day(payment_date) + 1 AS TIMESTAMP) AS close FROM v WHERE payment_date IS NOT NULL),
closing AS (SELECT m, SUM(amount) FILTER (WHERE payment_status = 'paid') AS a FROM months, v
            WHERE strftime(payment_date, '%Y-%m') = m AND recorded_at < close AND NOT EXISTS (
              SELECT 1 FROM v n WHERE n.payment_id = v.payment_id AND n.recorded_at > v.recorded_at
                                      AND n.recorded_at < close) GROUP BY m),
final AS (SELECT m, SUM(amount) AS a, SUM(amount) FILTER (WHERE NOT EXISTS (
            SELECT 1 FROM v n WHERE n.payment_id = v.payment_id AND n.recorded_at < close)) AS late FROM months, v
          WHERE strftime(payment_date, '%Y-%m') = m AND payment_status = 'paid' AND NOT EXISTS (
            SELECT 1 FROM v n WHERE n.payment_id = v.payment_id AND n.recorded_at > v.recorded_at) GROUP BY m)
SELECT m AS year_month, COALESCE(c.a, 0), COALESCE(late, 0), COALESCE(f.a, 0) - COALESCE(c.a, 0) - COALESCE(late, 0),
       COALESCE(f.a, 0)
FROM months LEFT JOIN closing c USING (m) LEFT JOIN final f USING (m)
"""

MRR_MOVEMENTS_BY_MONTH_SQL = """
WITH ends AS (SELECT last_day(CAST(d AS DATE)) AS e, last_day(CAST(d - INTERVAL 1 MONTH AS DATE)) AS p
              FROM generate_series(TIMESTAMP '{start}', TIMESTAMP '{end}', INTERVAL 1 MONTH) s(d)),
points AS (SELECT e AS x FROM ends UNION SELECT p FROM ends),
price AS (SELECT DISTINCT upsell_id, customer_id, upsell_date, CASE upsell_type WHEN 'Indoor Camera' THEN 4.99
          WHEN 'Outdoor Camera' THEN 6.99 WHEN 'Extra Sensors' THEN 3.49 WHEN 'Smoke Detector' THEN 2.99
          WHEN 'Premium Monitoring' THEN 7.99 ELSE 0 END AS price FROM upsells),
fees AS (SELECT x, customer_id, SUM(COALESCE(monthly_fee, 0)) AS fee FROM points JOIN subscriptions
         ON start_date <= x AND (cancellation_date IS NULL OR cancellation_date > x) GROUP BY ALL),
bought AS (SELECT x, customer_id, SUM(price) AS extra FROM points JOIN price ON upsell_date <= x GROUP BY ALL),
state AS (SELECT x, customer_id, fee + COALESCE(extra, 0) AS r FROM fees LEFT JOIN bought USING (x, customer_id)),
pairs AS (SELECT e, p, b.r AS b, a.r AS a, EXISTS (SELECT 1 FROM subscriptions s
                 WHERE s.customer_id = a.customer_id AND s.start_date <= p) AS old
          FROM ends JOIN (SELECT DISTINCT customer_id FROM state) c ON TRUE
          LEFT JOIN state a ON a.x = e AND a.customer_id = c.customer_id
          LEFT JOIN state b ON b.x = p AND b.customer_id = c.customer_id)
SELECT strftime(e, '%Y-%m') AS year_month, COALESCE(SUM(b), 0),
       COALESCE(SUM(a) FILTER (WHERE b IS NULL AND NOT old), 0), COALESCE(SUM(a) FILTER (WHERE b IS NULL AND old), 0),
       COALESCE(SUM(a - b) FILTER (WHERE a > b), 0), COALESCE(SUM(b - a) FILTER (WHERE a < b), 0),
       COALESCE(SUM(b) FILTER (WHERE a IS NULL), 0), COALESCE(SUM(a), 0)
FROM pairs GROUP BY e
"""
