"""Event logs, revenue changes, retention scores, repairs and publishing, over made-up rows."""

import datetime as dt
import os
import random
import unicodedata
from decimal import Decimal as D

import numpy as np
import pytest
from pyspark.sql import functions as F

from vigilant.functions.ordering import with_group_position
from vigilant.plans import journeys, repairs, retention, revenue_changes
from vigilant.sources.tables import SCHEMAS, Tables, from_rows, load_tables


def day(text):
    return dt.date.fromisoformat(text)


def ts(text):
    return dt.datetime.fromisoformat(text)


def tables(spark, **rows):
    return Tables(**{name: from_rows(spark, name, rows.get(name, [])) for name in SCHEMAS})


def test_positions_in_a_group_that_fills_many_partitions(spark):
    rng = random.Random(1)
    rows = [(7 if i % 3 else rng.choice([None, 1, 2, 9]), i) for i in range(3000)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        df = spark.createDataFrame(rows, "g long, v int").repartition(3)
        got = with_group_position(df, "g", ["v"], "n", {"before": "v"}).withColumn("p", F.spark_partition_id()).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(got) == 3000 and len({r.p for r in got if r.g == 7}) > 1
    for group in {g for g, _ in rows}:
        values = sorted(v for g, v in rows if g == group)
        found = sorted((r.n, r.v, r.before) for r in got if r.g == group)
        assert found == [(i + 1, v, values[i - 1] if i else None) for i, v in enumerate(values)]


def test_event_log_orders_the_events_of_a_day(spark):
    d = day("2024-03-01")
    t = tables(spark, customers=[(1, d, None, None, None, 24)] * 2,
               subscriptions=[(5, 1, d, None, "cancelled", day("2024-03-11"))],
               support_tickets=[(8, 1, d, None, None, None), (9, 2, d, None, None, None)],
               payments=[(4, 1, d, D(1), "pending", ts("2024-03-01 01:00")), (4, 1, d, D(1), "failed", ts("2024-03-01 02:00")),
                         (3, 1, d, D(1), "Paid ", ts("2024-03-01 01:00"))])
    got = sorted(tuple(r) for r in journeys.customer_event_log(t).collect())
    assert [(r[0], r[1], r[3], r[4], r[5]) for r in got] == [
        (1, 1, "signup", 1, None), (1, 2, "subscription_started", 5, 0), (1, 3, "ticket_opened", 8, 0),
        (1, 4, "charge_failed", 4, 0), (1, 5, "subscription_cancelled", 5, 10), (2, 1, "ticket_opened", 9, None)]


def test_restatement_tells_late_records_from_corrections(spark):
    jan = day("2024-01-10")
    rows = [(1, 1, jan, D("10"), "paid", ts("2024-01-11 00:00")),                    # never changes
            (2, 1, jan, D("20"), "paid", ts("2024-01-31 23:59")), (2, 1, jan, D("5"), "paid", ts("2024-02-01 00:00")),
            (3, 1, jan, D("40"), "paid", ts("2024-02-01 00:00")),                    # late by no more than the close
            (4, 1, jan, D("80"), "pending", ts("2024-01-12 00:00")), (4, 1, jan, D("80"), "paid", ts("2024-03-01 00:00"))]
    out = revenue_changes.revenue_restatement_by_month(tables(spark, payments=rows + rows[1:3])).collect()
    assert [tuple(r) for r in out] == [("2024-01", D("30.00"), D("40.00"), D("65.00"), D("135.00"))]


def test_revenue_movements_explain_each_month(spark):
    jan, feb, mar = day("2024-01-31"), day("2024-02-01"), day("2024-03-10")
    subs = [(1, 1, day("2023-05-01"), D(30), "", feb), (2, 1, mar, D(20), "", None),       # leaves, comes back
            (3, 2, jan, D(40), "", None), (4, 3, mar, D(9), "", day("2024-03-20")),        # never live at a month's end
            (5, 2, mar, None, "", None), (6, 4, jan, D(10), "", mar), (7, 4, mar, D(7), "", None)]
    addons = [(1, 2, "Smoke Detector", feb, None)] * 2 + [(2, 9, "Smoke Detector", feb, None), (3, 2, "?", feb, None)]
    out = revenue_changes.mrr_movements_by_month(tables(spark, subscriptions=subs, upsells=addons), end=day("2024-04-30"))
    got = {r[0]: tuple(map(float, r[1:])) for r in out.collect()}
    assert got == {"2024-01": (30, 50, 0, 0, 0, 0, 80), "2024-02": (80, 0, 0, 2.99, 0, 30, 52.99),
                   "2024-03": (52.99, 0, 20, 0, 3, 0, 69.99), "2024-04": (69.99, 0, 0, 0, 0, 0, 69.99)}


def test_charges_of_a_large_account_are_counted_before_the_join(spark):
    d = day("2024-03-01")
    pays = [(i, 1, d, D(1), "failed" if i % 2 else "paid", ts("2024-03-01 00:00")) for i in range(100)]
    subs = [(1, 1, d, D(1), "", day("2024-04-30")), (2, 1, day("2024-01-31"), D(1), "", None), (3, 1, d, D(1), "", d)]
    t = tables(spark, payments=pays, subscriptions=subs)
    assert sorted(map(tuple, journeys.churn_after_failed_charge(t).collect())) == [
        (1, "failed", 50, 50, 100.0), (1, "paid", 50, 50, 100.0), (2, "failed", 50, 0, 0.0), (2, "paid", 50, 0, 0.0)]


def test_scores_follow_the_penalised_likelihood(spark):
    rng = np.random.default_rng(3)
    as_of, earlier = day("2025-12-31"), day("2025-10-02")
    subs, visits, tickets, addons = [], [], [], []
    for i in range(400):
        delay, start = int(rng.integers(0, 20)), earlier - dt.timedelta(days=int(rng.integers(0, 500)))
        gone = rng.random() < 0.1 + delay / 40
        subs.append((i, i, start, D(30), "", as_of - dt.timedelta(days=int(rng.integers(0, 80))) if gone else None))
        visits.append((i, i, start, start, delay, None, None))
        tickets += [(i, i, earlier, None, None, None)] * int(rng.integers(0, 3))
        addons += [(i, i, "?", start, None)] * int(rng.integers(0, 2))
    subs.append((999, 999, earlier, D(1), "", None))  # no visit
    t = tables(spark, subscriptions=subs, installations=visits, support_tickets=tickets, upsells=addons)
    got = {r.subscription_id: r.churn_prob for r in retention.score_live_subscriptions(t, as_of).collect()}

    has = lambda rows: {r[0] for r in rows}
    x = np.array([[v[4] / 10, i in has(tickets), i in has(addons), (earlier - s[2]).days / 365, 1]
                  for i, (s, v) in enumerate(zip(subs, visits))], float)
    y, w, penalty = np.array([s[5] is not None for s in subs[:400]], float), np.zeros(5), np.diag([1, 1, 1, 1, 0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve((x.T * p * (1 - p)) @ x + penalty, x.T @ (p - y) + penalty @ w)
    later = x + np.array([0, 0, 0, 90 / 365, 0])
    later[:, 1] = 0  # tickets are more than 60 days old by then
    expected = dict(enumerate(1 / (1 + np.exp(-later @ w))))
    assert got.pop(999) is None and set(got) == {s[0] for s in subs[:400] if s[5] is None}
    assert all(got[i] == pytest.approx(expected[i], abs=1e-6) for i in got)
    none_left = tables(spark, subscriptions=[s for s in subs if s[5] is None], installations=visits)
    assert {r.churn_prob for r in retention.score_live_subscriptions(none_left, as_of).collect()} == {None}


def plain_repair(column, value):
    if value is None:
        return None
    for mark in "​‌‍﻿":
        value = value.replace(mark, "")
    fold = lambda v: repairs.plain_letters(v).strip()
    known = {fold(v): v for v in repairs.VALUE_SETS[column]} | repairs.SYNONYMS.get(column, {})
    return known.get(fold(value))


def test_repairs_ignore_accents_and_invisible_characters(spark, scratch):
    rng = random.Random(2)
    spellings = ["Madrid", "andalucia", "PAÍS VASCO", unicodedata.normalize("NFD", "País Vasco"), "​ Mädrid　",
                 "Pais  Vasco", "Ｍadrid", "Madrid-2", "", None, " galicia\t\n", "Ga﻿licia", "Kanarias"]
    spellings += ["".join(rng.choice([c, c.upper(), c + "́"]) for c in "valencia") for _ in range(20)]
    t = tables(spark, customers=[(i, None, s, None, "web ", 24) for i, s in enumerate(spellings)],
               subscriptions=[(1, 1, None, None, "Canceled", None), (2, 1, None, None, "cancelled", None)],
               payments=[(1, 1, None, D(1), "Paid​", None)])
    report = repairs.repair_category_values(t, scratch).collect()
    names = ["customers", "subscriptions", "payments"]
    fixed = load_tables(spark, scratch, names=names)
    got = {r.customer_id: r.region for r in fixed.customers.collect()}
    assert got == {i: plain_repair("region", s) or s for i, s in enumerate(spellings)}
    assert {r.acquisition_channel for r in fixed.customers.collect()} == {"Web"}
    assert [r.payment_status for r in fixed.payments.collect()] == ["paid"]
    rows = {tuple(r)[:3]: tuple(r)[3:] for r in report}
    assert rows["subscriptions", "status", "cancelled"] == (2, 1)
    assert rows["customers", "region", "Valencia"][0] == 20 and rows["customers", "region", None] == (1, 0)
    again = repairs.repair_category_values(fixed, os.path.join(scratch, "again")).collect()
    assert {tuple(r)[:4] for r in again} == {tuple(r)[:4] for r in report if r.table_name in names}
    assert sum(r.repaired_rows for r in again) == 0


@pytest.mark.parametrize("form", ["{}", "file:{}", "file://{}"])
def test_optional_tables_are_found_by_any_form_of_path(spark, data_dir, scratch, form):
    assert load_tables(spark, form.format(os.path.join(data_dir, "odd"))).fee_quotes is not None
    assert load_tables(spark, form.format(scratch)).fee_quotes is None
