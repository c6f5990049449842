"""Which live subscriptions are likely to be cancelled soon, and why."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilant.functions.common import CYCLE_DAYS, OBS_END, SLA_DAYS, clamp, current_payments, sigmoid
from vigilant.sources.tables import Tables

FEATURES = ["delay", "tickets", "addon", "tenure"]


def live_features(t: Tables, day: dt.date, ticket_days: int = 60) -> DataFrame:
    """Subscriptions live on ``day`` with what was known of them then; ``delay`` is null without a visit."""
    at = F.lit(day)
    visits = t.installations.where(F.col("completed_date") <= at).groupBy("customer_id").agg(F.min_by(
        F.struct("installation_delay_days"),
        F.struct(F.col("scheduled_date").isNull(), "scheduled_date", "installation_id")).alias("visit"))
    tickets = (t.support_tickets.where(F.col("created_date").between(F.date_sub(at, ticket_days), at))
               .groupBy("customer_id").agg(F.count_distinct("ticket_id").alias("n")))
    buyers = t.upsells.where(F.col("upsell_date") <= at).select("customer_id", F.lit(1.0).alias("bought")).distinct()
    return (t.subscriptions.where((F.col("start_date") <= at)
                                  & (F.col("cancellation_date").isNull() | (F.col("cancellation_date") > at)))
            .join(visits, "customer_id", "left").join(tickets, "customer_id", "left").join(buyers, "customer_id", "left")
            .select("subscription_id", "customer_id", "cancellation_date",
                    (F.col("visit.installation_delay_days") / 10).alias("delay"),
                    F.coalesce("n", F.lit(0)).cast("double").alias("tickets"),
                    F.coalesce("bought", F.lit(0.0)).alias("addon"),
                    (F.datediff(at, F.col("start_date")) / 365).alias("tenure")))


def score_live_subscriptions(t: Tables, as_of: dt.date = OBS_END, horizon_days: int = 90) -> DataFrame:
    """Chance that each subscription live on ``as_of`` is cancelled within ``horizon_days``.

    The model learns from what had become, by ``as_of``, of the subscriptions that were live ``horizon_days`` before,
    with features as they stood then. The score is null without an installation delay, or if all labels are equal.
    """
    label = F.coalesce(F.col("cancellation_date") <= F.lit(as_of), F.lit(False)).cast("double")
    rows = live_features(t, as_of - dt.timedelta(days=horizon_days)).where(F.col("delay").isNotNull())
    _, weights = penalised_fit(rows.withColumn("label", label), FEATURES)
    score = F.lit(None).cast("double")
    if weights:
        score = sigmoid(sum((F.lit(w) * F.col(name) for name, w in zip(FEATURES, weights[1:])), F.lit(weights[0])))
    return live_features(t, as_of).select("subscription_id", "customer_id", score.alias("churn_prob"))


def penalised_fit(rows: DataFrame, features: list[str]) -> tuple[int, list[float] | None]:
    """Number of rows, and the intercept and coefficients of a logistic model of ``label`` (None if all are equal).

    The fit maximises the log-likelihood less half the sum of squared coefficients. Equal rows are counted
    together first.
    """
    rows = rows.groupBy("label", *features).agg(F.count(F.lit(1)).cast("double").alias("weight")).cache()
    try:
        total = {r.label: r.weight for r in rows.groupBy("label").agg(F.sum("weight").alias("weight")).collect()}
        n = int(sum(total.values()))
        if len(total) < 2:
            return n, None
        # The fit divides the likelihood by the total weight, so the penalty is divided too.
        model = LogisticRegression(featuresCol="features", weightCol="weight", standardization=False,
                                   regParam=1 / n, tol=1e-13, maxIter=500).fit(
            VectorAssembler(inputCols=features, outputCol="features").transform(rows))
        return n, [float(model.intercept), *map(float, model.coefficients)]
    finally:
        rows.unpersist()


HAZARDS = ["delay", "over_sla", "tickets", "no_upsell", "failed_charge", "periods"]


def billing_periods(t: Tables, as_of: dt.date = OBS_END) -> DataFrame:
    """One row per subscription and 30-day period that it began alive and that ended by ``as_of``.

    ``label`` tells whether it was cancelled in the period, the ``HAZARDS`` describe the customer at its beginning.
    Periods without a known installation delay are left out. Tickets and failed charges are assigned to the few
    periods they bear on, so no period is compared with all of a customer's history.
    """
    subs = t.subscriptions.where(F.col("start_date").isNotNull()).select(
        "subscription_id", "customer_id", "start_date", "cancellation_date")
    span = F.datediff(F.least(F.coalesce(F.col("cancellation_date") + F.lit(CYCLE_DAYS - 1), F.lit(as_of)), F.lit(as_of)), "start_date")
    periods = subs.where(span >= CYCLE_DAYS).withColumn(
        "k", F.explode(F.sequence(F.lit(0), F.floor(span / CYCLE_DAYS).cast("int") - 1)))
    periods = periods.withColumn("begin", F.date_add("start_date", F.col("k") * CYCLE_DAYS))

    def affected(events: DataFrame, date: str, days: int) -> DataFrame:
        """The events with each period that begins from their date to ``days`` days later."""
        age = F.datediff(date, "start_date")
        first, last = F.greatest(F.ceil(age / CYCLE_DAYS), F.lit(0)), F.floor((age + days) / CYCLE_DAYS)
        return (events.join(subs, "customer_id").where(first <= last)
                .withColumn("k", F.explode(F.sequence(first.cast("int"), last.cast("int")))))

    key = ["subscription_id", "k"]
    tickets = affected(t.support_tickets.select("ticket_id", "customer_id", "created_date").distinct(), "created_date", 60
                       ).groupBy(*key).agg(F.count_distinct("ticket_id").alias("opened"))
    failed = affected(current_payments(t.payments).where("payment_status = 'failed'").select("customer_id", "payment_date")
                      .distinct(), "payment_date", CYCLE_DAYS - 1).select(*key, F.lit(1.0).alias("failed")).distinct()
    bought = t.upsells.groupBy("customer_id").agg(F.min("upsell_date").alias("bought"))
    visits = t.installations.where(F.col("completed_date").isNotNull()).select(
        "customer_id", "completed_date", F.struct(F.col("scheduled_date").isNull(), "scheduled_date", "installation_id",
                                                  "installation_delay_days").alias("visit"))
    delays = (periods.join(visits, "customer_id").where(F.col("completed_date") <= F.col("begin"))
              .groupBy(*key, "customer_id", "begin", "cancellation_date")
              .agg(F.min("visit")["installation_delay_days"].alias("d")).where(F.col("d").isNotNull()))
    return (delays.join(bought, "customer_id", "left").join(tickets, key, "left").join(failed, key, "left").select(
        *key, F.coalesce(F.col("cancellation_date") <= F.date_add("begin", CYCLE_DAYS), F.lit(False)).cast("double").alias("label"),
        clamp(F.col("d") / 10, 0.0, 3.0).alias("delay"), (F.col("d") > SLA_DAYS).cast("double").alias("over_sla"),
        F.least(F.coalesce("opened", F.lit(0)) / 3, F.lit(2.0)).alias("tickets"),
        F.when(F.col("bought") <= F.col("begin"), 0.0).otherwise(1.0).alias("no_upsell"),
        F.coalesce("failed", F.lit(0.0)).alias("failed_charge"), (F.col("k") / 12).alias("periods")))


def churn_hazard_model(t: Tables, as_of: dt.date = OBS_END) -> DataFrame:
    """How much each of the ``HAZARDS`` adds to the log odds of cancelling within the next 30 days, all weighed together.

    Coefficients are null if all labels are equal.
    """
    n, weights = penalised_fit(billing_periods(t, as_of), HAZARDS)
    terms = ["intercept", *HAZARDS]
    return t.subscriptions.sparkSession.createDataFrame(
        [(term, w, n) for term, w in zip(terms, weights or [None] * len(terms))],
        "term string, coefficient double, rows_used long")
