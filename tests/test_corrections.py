"""Small made-up cases for rules that are easy to get almost right."""

import datetime as dt
import os
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F
from vigilant.functions.common import pct
from vigilant.operators.rules import price_subscriptions
from vigilant.plans import analytics, billing, jobs, models, views
from vigilant.sources.tables import SCHEMAS, Tables, from_rows, read_csv_table

DAY = dt.date(2024, 3, 1)


def bundle(spark, **rows):
    return Tables(**{name: from_rows(spark, name, rows.get(name, [])) for name in SCHEMAS})


@pytest.mark.parametrize("churned", [0, 1, 90, 99, 100])
def test_calibrated_intercept_at_any_share(spark, churned):
    t = bundle(spark, customers=[(i, DAY, "Madrid", "18-24", "Web", 24) for i in range(100)],
               subscriptions=[(i, i, DAY, D("30.00"), "active", DAY if i < churned else None) for i in range(100)],
               installations=[(i, i, DAY, DAY, i % 20, i % 20 > 7, True) for i in range(100)])
    row = models.calibrate_churn_intercept(t).first()
    if churned in (0, 100):
        assert tuple(row) == (None, None, None)
    else:
        assert row.target_rate == churned / 100 and abs(row.mean_prob - row.target_rate) < 1e-6


def test_retries_need_a_live_subscription_and_the_same_amount(spark):
    def charge(i, customer, day, amount, status):
        at = dt.datetime.combine(day, dt.time())
        return i, customer, day, D(amount), status, at

    later = DAY + dt.timedelta(days=3)
    t = bundle(spark, payments=[
        charge(1, 1, DAY, "5.00", "failed"), charge(2, 1, later, "5.00", "paid"),      # house account
        charge(3, 2, DAY, "30.00", "failed"), charge(4, 2, later, "30.00", "paid"),
        charge(5, 3, DAY, "30.00", "failed"), charge(6, 3, later, "9.00", "paid"),     # another charge
        charge(7, 4, DAY, "30.00", "failed"), charge(8, 4, later, "30.00", "paid")],   # cancelled before
        subscriptions=[(20, 2, DAY, D("30.00"), "active", None), (21, 2, later, D("30.00"), "active", None),
                       (30, 3, DAY, D("30.00"), "active", None),
                       (40, 4, dt.date(2024, 1, 1), D("30.00"), "cancelled", dt.date(2024, 2, 1))])
    assert [(r.failed_payment_id, r.retry_payment_id, r.subscription_id)
            for r in billing.link_payment_retries(t).collect()] == [(3, 4, 20)]


def test_exact_numbers(spark):
    t = bundle(spark, customers=[(i, DAY, "Madrid", "18-24", "Web", 24) for i in range(3)],
               subscriptions=[(i, i, DAY, D(fee), "active", None) for i, fee in enumerate(["10.00", "10.00", "10.01"])])
    assert analytics.fee_by_region_channel(t).first().avg_fee == 10.003333333333334
    quotes = from_rows(spark, "fee_quotes", [(1, 1, "Andalucía", "Phone", 30.12500000000001, None),
                                             (2, 1, "Andalucía", "Phone", 30.125, None)])
    fees = {r[0]: r[-1] for r in price_subscriptions(quotes).collect()}
    assert fees == {1: D("30.13"), 2: D("30.12")}
    a, b = 12_345_678_901_234, 39_999_999_999_999
    got = spark.range(1).select(pct(F.lit(a), F.lit(b))).first()[0]
    assert got == ((20000 * a + b) // (2 * b)) / 100


@pytest.mark.parametrize("mark", ["", "﻿"])
def test_swapped_csv_columns_fail(spark, scratch, mark):
    columns = SCHEMAS["customers"].fieldNames()
    columns[2], columns[3] = columns[3], columns[2]
    with open(f"{scratch}/a.csv", "w", encoding="utf-8") as file:
        file.write(mark + ",".join(columns) + "\n1,2024-01-01,18-24,Madrid,Web,24\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE|header"):
        read_csv_table(spark, scratch, "customers").collect()


def test_bad_date_fails_even_if_row_counts_differ(spark, scratch):
    t = bundle(spark)
    jobs.export_tables_csv(t, scratch)
    with open(f"{scratch}/customers/part-9.csv", "w") as file:
        file.write(",".join(SCHEMAS["customers"].fieldNames()) + "\n1,2024-13-45,Madrid,18-24,Web,24\n")
    with pytest.raises(Exception, match="2024-13-45|MALFORMED|FAILED_READ_FILE"):
        jobs.load_csv_tables(spark, scratch, t)


def test_payments_of_one_customer_are_split(spark):
    """The ledger meets the other tables in one join, whose skewed partitions Spark can split."""
    keys = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}
    before = {k: spark.conf.get(k, None) for k in keys}
    try:
        for k, v in keys.items():
            spark.conf.set(k, v)
        n = 40_000
        ledger = spark.range(n).repartition(8).select(
            F.col("id").alias("payment_id"), F.when(F.col("id") % 2 == 0, 1).otherwise(F.col("id")).alias("customer_id"),
            F.lit(DAY).alias("payment_date"), F.lit(D("1.00")).cast("decimal(12,2)").alias("amount"),
            F.sha2(F.col("id").cast("string"), 256).alias("payment_status"), F.lit(None).cast("timestamp_ntz").alias("recorded_at"))
        t = bundle(spark, customers=[(1, DAY, "Madrid", "18-24", "Web", 24)])
        t = Tables(customers=t.customers, subscriptions=t.subscriptions, payments=ledger)
        view = views.v_payments_enriched(t)
        assert len(view.collect()) == n
        assert "skew=true" in view._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
