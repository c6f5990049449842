"""Churn and support models: evaluation of the fixed churn score, its calibration,
and coefficients learned from the data.

Fits use Spark MLlib (iteratively reweighted least squares for the logistic
models, the normal equations for the fee model), so every pass over the rows is
a distributed aggregation and only the handful of coefficients reach the driver.
"""

from __future__ import annotations

import math

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigilant.functions.common import CHANNELS, REGIONS, distinct_customers, sigmoid
from vigilant.functions.ordering import with_row_index
from vigilant.operators.rules import churn_features, churn_logit, first_installation
from vigilant.sources.tables import Tables

CHURN_TERMS = ["delay_norm", "tickets_norm", "over_sla", "no_upsell"]


def churn_population(t: Tables) -> DataFrame:
    """Customers in customers, subscriptions and installations whose first install has a delay."""
    return (churn_features(t).where(F.col("d").isNotNull())
            .select("customer_id", F.col("label").cast("int"),
                    *[F.col(c).cast("double") for c in CHURN_TERMS]))


def _one_row(spark: SparkSession, row: dict, ddl: str) -> DataFrame:
    """A one-row result built from scalars computed by distributed aggregations."""
    return spark.createDataFrame([tuple(row.values())], ddl)


def _auc(scored: DataFrame, score: str = "score", label: str = "label",
         counts: tuple[int, int] | None = None) -> float | None:
    """Area under the ROC curve, ties counting one half; None without both classes.

    BinaryClassificationEvaluator sorts by score across the cluster and groups
    ties into one threshold, so its trapezoidal area equals the pairwise share.
    numBins=0 keeps every distinct score (no down-sampling). ``counts`` (positives,
    rows) saves a pass when the caller already has them.
    """
    if counts is None:
        row = scored.agg(F.sum(label).alias("p"), F.count(F.lit(1)).alias("n")).first()
        counts = (int(row["p"] or 0), int(row["n"] or 0))
    pos, n = counts
    if pos == 0 or pos == n:
        return None
    ev = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label,
                                       metricName="areaUnderROC", numBins=0)
    return float(ev.evaluate(scored.select(F.col(score).cast("double"),
                                           F.col(label).cast("double"))))


def risk_score_evaluation(t: Tables) -> DataFrame:
    """Population size, churn share and ROC AUC of the fixed churn score.

    Customers are first grouped by score, of which there are a few hundred; the AUC
    is the share of (churned, kept) pairs that the score orders rightly, ties half.
    """
    pop = churn_population(t).withColumn("score", sigmoid(churn_logit()))
    by_score = pop.groupBy("score").agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("churned"))
    kept = F.col("n") - F.col("churned")
    below = F.coalesce(F.sum(kept).over(Window.orderBy("score").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    total = (by_score.withColumn("right", F.col("churned") * (below + kept / 2)).withColumn("kept", kept)
             .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("customers"), F.sum("churned").alias("churned"),
                  F.sum("kept").alias("kept"), F.sum("right").alias("right")))
    pairs = F.col("churned").cast("double") * F.col("kept")
    return total.select("customers", F.try_divide(F.col("churned"), F.col("customers")).cast("double").alias("churn_rate"),
                        F.try_divide(F.col("right"), pairs).cast("double").alias("auc"))


def churn_score_deciles(t: Tables) -> DataFrame:
    """Mean fixed score against observed churn in ten equal-count bands of the score."""
    pop = churn_population(t).withColumn("score", sigmoid(churn_logit()))
    ranked = with_row_index(pop.select("customer_id", "label", "score"),
                            ["score", "customer_id"], "r")
    n = ranked.count()
    return (ranked.withColumn("decile", (F.floor(F.col("r") * 10 / F.lit(n)) + 1).cast("int"))
            .groupBy("decile")
            .agg(F.count(F.lit(1)).cast("long").alias("customers"),
                 F.avg("score").cast("double").alias("mean_score"),
                 F.avg("label").cast("double").alias("churn_rate")))


def calibrate_churn_intercept(t: Tables, tol: float = 1e-9) -> DataFrame:
    """Intercept b at which the mean fixed-coefficient score equals the observed churn share.

    The population is reduced to rows per distinct linear predictor without intercept.
    The mean score rises with b, so the root is bracketed; Newton steps that leave the
    bracket are replaced by bisection. Each step costs one small aggregation. All columns are null if nobody or everybody churned.
    """
    pop = churn_population(t)
    compact = (pop.groupBy(churn_logit(0.0).alias("x"))
               .agg(F.count(F.lit(1)).alias("w"), F.sum("label").alias("y"))).cache()
    ddl = "intercept double, target_rate double, mean_prob double"
    try:
        tot = compact.agg(F.sum("w").alias("n"), F.sum("y").alias("p"),
                          F.min("x").alias("lo"), F.max("x").alias("hi")).first()
        n, p = int(tot["n"] or 0), int(tot["p"] or 0)
        if p in (0, n):
            return _one_row(pop.sparkSession, dict.fromkeys(["intercept", "target_rate", "mean_prob"]), ddl)
        target = p / n
        # With all predictors at one end of their range, the intercept would be exact there.
        log_odds = math.log(target / (1 - target))
        low, high = log_odds - float(tot["hi"]) - 1e-6, log_odds - float(tot["lo"]) + 1e-6
        b = log_odds
        while True:
            if not low < b < high:
                b = (low + high) / 2
            p_x = sigmoid(F.lit(b) + F.col("x"))
            mean, slope = compact.agg(F.sum(F.col("w") * p_x) / n, F.sum(F.col("w") * p_x * (1 - p_x)) / n).first()
            if abs(mean - target) < tol:
                return _one_row(pop.sparkSession, {"intercept": b, "target_rate": target, "mean_prob": mean}, ddl)
            low, high = (b, high) if mean < target else (low, b)
            if math.nextafter(low, high) >= high:
                raise ArithmeticError(f"no intercept gives a mean score within {tol} of {target}")
            b += (target - mean) / slope if slope else math.inf
    finally:
        compact.unpersist()


def _logistic_fit(df: DataFrame, features: list[str], label: str = "label"):
    assembled = VectorAssembler(inputCols=features, outputCol="_features").transform(df)
    glr = GeneralizedLinearRegression(family="binomial", link="logit", featuresCol="_features",
                                      labelCol=label, regParam=0.0, maxIter=100, tol=1e-10)
    return glr.fit(assembled.select("_features", F.col(label).cast("double").alias(label)))


def _coefficients(spark: SparkSession, names: list[str], intercept: float, coefs,
                  rows_used: int) -> DataFrame:
    rows = [("intercept", float(intercept), rows_used)] + [
        (n, float(c), rows_used) for n, c in zip(names, coefs)]
    return spark.createDataFrame(rows, "term string, coefficient double, rows_used bigint")


def fit_churn_model(t: Tables) -> DataFrame:
    """Unpenalised maximum-likelihood logistic coefficients on the fixed score's features."""
    pop = churn_population(t)
    n = pop.count()
    model = _logistic_fit(pop, CHURN_TERMS)
    return _coefficients(pop.sparkSession, CHURN_TERMS, model.intercept,
                         model.coefficients.toArray(), n)


def churn_model_holdout_auc(t: Tables) -> DataFrame:
    """Fit on customers whose id is not divisible by 5, report AUC on those that are."""
    pop = churn_population(t)
    test_mask = (F.col("customer_id") % 5) == 0
    train, test = pop.where(~test_mask), pop.where(test_mask)
    n_train, n_test = train.count(), test.count()
    auc = None
    if n_train:
        model = _logistic_fit(train, CHURN_TERMS)
        z = F.lit(float(model.intercept))
        for name, c in zip(CHURN_TERMS, model.coefficients.toArray()):
            z = z + F.lit(float(c)) * F.col(name)
        auc = _auc(test.withColumn("score", z)) if n_test else None
    return _one_row(pop.sparkSession, {"train_rows": n_train, "test_rows": n_test, "auc": auc},
                    "train_rows bigint, test_rows bigint, auc double")


def ticket_propensity_model(t: Tables, days: int = 60) -> DataFrame:
    """Logistic model of an onboarding ticket on installation delay and a failed first visit."""
    cust = distinct_customers(t.customers.select("customer_id", "signup_date")) \
        .where(F.col("signup_date").isNotNull())
    inst = first_installation(t.installations).where(
        F.col("installation_delay_days").isNotNull()
        & F.col("first_time_success_flag").isNotNull())
    with_ticket = (t.support_tickets.select("customer_id", "created_date")
                   .join(cust, "customer_id", "inner")
                   .where(F.datediff("created_date", "signup_date").between(0, days))
                   .select("customer_id").distinct().withColumn("label", F.lit(1.0)))
    pop = (cust.join(inst, "customer_id", "inner").join(with_ticket, "customer_id", "left")
           .select(F.coalesce("label", F.lit(0.0)).alias("label"),
                   F.col("installation_delay_days").cast("double").alias("delay_days"),
                   F.when(~F.col("first_time_success_flag"), 1.0).otherwise(0.0)
                   .alias("first_visit_failed")))
    n = pop.count()
    terms = ["delay_days", "first_visit_failed"]
    model = _logistic_fit(pop, terms)
    return _coefficients(pop.sparkSession, terms, model.intercept, model.coefficients.toArray(), n)


def estimate_fee_adjustments(t: Tables) -> DataFrame:
    """Least-squares region and channel fee adjustments against Andalucía and Phone."""
    regions = [r for r in REGIONS if r != "Andalucía"]
    channels = [c for c in CHANNELS if c != "Phone"]
    cust = distinct_customers(t.customers.select("customer_id", "region", "acquisition_channel")) \
        .where(F.col("region").isin(REGIONS) & F.col("acquisition_channel").isin(CHANNELS))
    rows = (t.subscriptions.where(F.col("monthly_fee").isNotNull())
            .select("customer_id", F.col("monthly_fee").cast("double").alias("fee"))
            .join(cust, "customer_id", "inner"))
    names = [f"region={r}" for r in regions] + [f"channel={c}" for c in channels]
    cols = ([(F.col("region") == r).cast("double").alias(f"_r{i}") for i, r in enumerate(regions)]
            + [(F.col("acquisition_channel") == c).cast("double").alias(f"_c{i}")
               for i, c in enumerate(channels)])
    design = rows.select("fee", *cols)
    feats = [c for c in design.columns if c != "fee"]
    assembled = VectorAssembler(inputCols=feats, outputCol="_features").transform(design)
    n = rows.count()
    lr = LinearRegression(featuresCol="_features", labelCol="fee", regParam=0.0,
                          elasticNetParam=0.0, solver="normal", fitIntercept=True,
                          standardization=False)
    model = lr.fit(assembled)
    return _coefficients(rows.sparkSession, names, model.intercept, model.coefficients.toArray(),
                         n)


# Reference SQL (DuckDB dialect) for the fixed-score evaluations.

RISK_SCORE_EVALUATION_SQL = """
WITH pop AS (SELECT customer_id, label,
               1.0 / (1.0 + exp(-(-2.1 + 0.75 * delay_norm + 0.55 * tickets_norm
                                  + 0.35 * over_sla + 0.20 * no_upsell))) AS score
             FROM ({features}) f WHERE d IS NOT NULL),
g AS (SELECT score, SUM(label) AS pos, COUNT(*) - SUM(label) AS neg FROM pop GROUP BY score),
c AS (SELECT score, pos, neg,
             COALESCE(SUM(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING
                                     AND 1 PRECEDING), 0) AS neg_below FROM g),
tot AS (SELECT SUM(pos) AS p, SUM(neg) AS n FROM g)
SELECT CAST((SELECT COUNT(*) FROM pop) AS BIGINT) AS customers,
       (SELECT AVG(label) FROM pop) AS churn_rate,
       CASE WHEN p > 0 AND n > 0 THEN
         (SELECT SUM(pos * (neg_below + 0.5 * neg)) FROM c) / (p * n) END AS auc
FROM tot
"""

CHURN_SCORE_DECILES_SQL = """
WITH pop AS (SELECT customer_id, label,
               1.0 / (1.0 + exp(-(-2.1 + 0.75 * delay_norm + 0.55 * tickets_norm
                                  + 0.35 * over_sla + 0.20 * no_upsell))) AS score
             FROM ({features}) f WHERE d IS NOT NULL),
r AS (SELECT *, row_number() OVER (ORDER BY score, customer_id) AS rk,
             COUNT(*) OVER () AS n FROM pop)
SELECT CAST(floor(10 * (rk - 1) / n) + 1 AS INTEGER) AS decile,
       CAST(COUNT(*) AS BIGINT) AS customers, AVG(score) AS mean_score,
       AVG(label) AS churn_rate
FROM r GROUP BY 1
"""
