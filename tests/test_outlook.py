"""Open balances, future value, hazards, hotspots, visit capacity and purging, over made-up rows."""

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import Decimal as D

import numpy as np
import pytest

from vigilant.plans import capacity, hotspots, purge, receivables, retention
from vigilant.plans.analytics import tenure_survival_curve
from vigilant.sources.tables import SCHEMAS, Tables, from_rows, load_tables

END = dt.date(2025, 12, 31)


def ago(days):
    return END - dt.timedelta(days=days)


def tables(spark, **rows):
    return Tables(**{name: from_rows(spark, name, rows.get(name, [])) for name in SCHEMAS})


def test_payments_settle_the_oldest_charges_first(spark):
    now = dt.datetime(2026, 1, 1)
    subs = [(1, 1, ago(95), D(10), "", None),            # charged 95, 65, 35 and 5 days ago
            (2, 2, ago(60), D(10), "", ago(30)),         # 60 and 30 days ago; the day of cancellation counts
            (3, 3, ago(0), D(10), "", None), (4, 4, None, D(10), "", None), (5, 5, ago(9), None, "", None),
            (6, 6, ago(9), D(10), "", ago(10))]          # cancelled before it began
    addons = [(1, 1, "Smoke Detector", ago(35), None)] * 2 + [(2, 1, "unknown", ago(90), None), (3, 2, "Smoke Detector", None, None)]
    pays = [(1, 1, ago(90), D(12), "paid", now), (2, 1, ago(90), D(50), "paid", now - dt.timedelta(1)),
            (2, 1, ago(90), D(50), "failed", now), (3, 3, ago(0), D(10), "paid", now), (4, 1, ago(-1), D(99), "paid", now)]
    out = receivables.receivables_aging(tables(spark, subscriptions=subs, upsells=addons, payments=pays)).collect()
    assert {r[0]: tuple(map(float, r[1:])) for r in out} == {
        1: (33.98, 12.99, 12.99, 8.0, 0.0), 2: (20.0, 10.0, 10.0, 0.0, 0.0)}


def test_future_charges_count_with_the_chance_to_last(spark):
    rng = random.Random(5)
    subs = [(i, i, start := ago(rng.randrange(0, 700)), D(20), "",
             start + dt.timedelta(days=rng.randrange(0, 900)) if rng.random() < 0.6 else None) for i in range(150)]
    subs += [(900, 900, ago(40), None, "", None), (901, 901, ago(-3), D(1), "", None)]
    t = tables(spark, subscriptions=subs, upsells=[(1, 900, "Smoke Detector", ago(1), None), (2, 0, "Smoke Detector", ago(-1), None)])
    curve = sorted((r.tenure_days, r.survival) for r in tenure_survival_curve(t).collect())
    alive = lambda day: min([1.0] + [s for d, s in curve if d <= day])
    expected = {}
    for i, _, start, fee, _, end in subs:
        if start <= END and (end is None or end > END):
            age = (END - start).days
            n = sum(alive(k - 1) for k in range(0, 2000, 30) if age < k <= age + 360) / alive(age)
            expected[i] = (n, None if fee is None else n * 20)
    got = {r.subscription_id: (r.expected_charges, r.expected_revenue) for r in receivables.predicted_customer_value(t).collect()}
    assert set(got) == set(expected) and len(got) > 40
    assert all(got[i] == pytest.approx(expected[i]) for i in got)


def test_hazards_describe_each_period_and_follow_the_penalised_likelihood(spark):
    rng = random.Random(6)
    some = lambda n: [rng.randrange(0, 60) for _ in range(n)]
    subs = [(i, i // 2 if i < 20 else i, start := ago(rng.randrange(0, 400)), D(9), "",
             start + dt.timedelta(days=rng.randrange(-5, 300)) if rng.random() < 0.7 else None) for i in range(60)]
    visits = [(i, c, rng.choice([None, ago(rng.randrange(0, 400))]), ago(rng.randrange(0, 400)), rng.choice([None, 1, 7, 9, 40]), None, None)
              for i, c in enumerate(some(90))]
    tickets = [(i, c, ago(rng.randrange(0, 400)), None, None, None) for i, c in enumerate(some(150))]
    addons = [(i, c, "?", ago(rng.randrange(0, 400)), None) for i, c in enumerate(some(30))]
    pays = [(i, c, ago(rng.randrange(0, 400)), D(1), rng.choice(["failed", "paid"]), dt.datetime(2026, 1, 1)) for i, c in enumerate(some(200))]
    expected = Counter()
    for _, c, start, _, _, end in subs:
        for k in range(20):
            b = start + dt.timedelta(days=30 * k)
            known = [v for v in visits if v[1] == c and v[3] <= b]
            if b > ago(30) or (end and end <= b) or not known:
                continue
            d = min(known, key=lambda v: (v[2] is None, v[2] or b, v[0]))[4]
            if d is not None:
                since = lambda rows, days: [r for r in rows if r[1] == c and 0 <= (b - r[2]).days <= days]
                expected[(float(end is not None and (end - b).days <= 30), min(d / 10, 3), float(d > 7),
                          min(len(since(tickets, 60)) / 3, 2), float(not [a for a in addons if a[1] == c and a[3] <= b]),
                          float(any(p[4] == "failed" for p in since(pays, 29))), k / 12)] += 1
    t = tables(spark, subscriptions=subs, installations=visits, support_tickets=tickets * 2, upsells=addons, payments=pays)
    rows = retention.billing_periods(t).select("label", *retention.HAZARDS).collect()
    assert Counter(tuple(r) for r in rows) == expected and len(rows) > 100

    data = np.array(rows)
    x, y, w, penalty = np.c_[np.ones(len(data)), data[:, 1:]], data[:, 0], np.zeros(7), np.diag([0] + [1] * 6)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve((x.T * p * (1 - p)) @ x + penalty, x.T @ (p - y) + penalty @ w)
    model = retention.churn_hazard_model(t).collect()
    assert [r.term for r in model] == ["intercept", *retention.HAZARDS] and {r.rows_used for r in model} == {len(rows)}
    assert [r.coefficient for r in model] == pytest.approx(list(w), abs=1e-5)
    assert {(r.coefficient, r.rows_used) for r in retention.churn_hazard_model(tables(spark)).collect()} == {(None, 0)}


def test_hotspots_are_groups_that_cancel_more_often(spark):
    customers = [(i, None, "Madrid" if i < 40 else None, "55+" if i % 2 else "18-24", "Web", 24) for i in range(400)]
    subs = [(i, i, ago(90), D(1), "", ago(1) if i < 30 or i % 20 == 0 else None) for i in range(400)]
    out = hotspots.churn_hotspots(tables(spark, customers=customers * 2, subscriptions=subs)).collect()
    assert {r.region for r in out} == {"Madrid"} and {(r.subscriptions, r.cancelled) for r in out} == {(40, 30)}
    # Region alone, or with one or two of the four attributes that all its customers share.
    assert len(out) == 1 + 4 + 6
    assert hotspots.churn_hotspots(tables(spark)).collect() == []


def test_capacity_is_the_least_that_serves_every_window(spark):
    rng = random.Random(7)
    for _ in range(200):
        wanted = Counter(rng.choice([0, 1, 2, 3, 9, 30, rng.randrange(60)]) for _ in range(rng.randrange(1, 80)))
        days, sla = sorted(wanted), rng.randrange(0, 8)
        # Visits wanted from one day to another have all days up to the last one's deadline, and no others.
        needed = max(-(-sum(wanted[d] for d in days if a <= d <= b) // (b - a + sla + 1)) for a in days for b in days if a <= b)
        assert capacity.visits_per_day_needed(days, [wanted[d] for d in days], sla) == needed
    customers = [(1, None, "Madrid", None, None, 24)] * 2 + [(2, None, None, None, None, 24)]
    visits = [(i, 1, ago(50), ago(40) if i < 5 else None, 10 if i < 5 else None, None, None) for i in range(17)]
    visits += [(20, 2, ago(9), None, None, None, None), (21, 3, ago(9), None, None, None, None), (22, 1, None, ago(9), 9, None, None)]
    out = capacity.install_capacity_by_region(tables(spark, customers=customers, installations=visits)).collect()
    assert {tuple(r) for r in out} == {("Madrid", 17, 5, 5, 3), (None, 1, 0, 0, 1)}


def test_purging_keeps_revenue_and_leaves_nothing_to_purge(spark, scratch):
    subs = [(1, 10, ago(900), D(1), "", ago(366)), (2, 11, ago(900), D(1), "", ago(365)), (3, 12, ago(900), D(1), "", ago(500)),
            (4, 12, ago(300), D(1), "", None)]
    ids = [1, 10, 10, 11, 12, 13]
    t = tables(spark, subscriptions=subs, customers=[(c, None, None, None, None, None) for c in ids],
               installations=[(c * 10 + i, c, None, None, None, None, None) for i, c in enumerate(ids)],
               install_forecasts=[(1, 101, None, None, None), (2, 113, None, None, None), (3, 999, None, None, None)],
               payments=[(i, c, ago(c), D(c), "paid", None) for i, c in enumerate(ids)])
    for _ in range(2):  # a rerun replaces the tables
        report = {r[0]: tuple(r)[1:] for r in purge.purge_former_customers(t, scratch + "/first").collect()}
    assert report == defaultdict(lambda: (0, 0, 0, 0), report) and len(report) == 8
    assert report["customers"] == report["installations"] == (6, 2, 0, 4) and report["subscriptions"] == (4, 1, 0, 3)
    assert report["install_forecasts"] == (3, 1, 0, 2) and report["payments"] == (6, 0, 2, 6)
    kept = load_tables(spark, scratch + "/first")
    assert sorted((r.payment_id, r.customer_id, r.amount) for r in kept.payments.collect()) == [
        (i, 1 if c == 10 else c, D(c)) for i, c in enumerate(ids)]
    again = purge.purge_former_customers(kept, scratch + "/second").collect()
    assert all(r.rows_removed == r.rows_anonymized == 0 for r in again)
