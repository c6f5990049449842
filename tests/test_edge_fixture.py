"""Reports, views and rules on the hand-written edge-case rows, against worked results."""

import datetime as dt
from decimal import Decimal as D

import pytest

from edge_fixture import AS_OF, edge_tables
from vigilant.operators import rules
from vigilant.plans import views


@pytest.fixture(scope="module")
def t(spark):
    return edge_tables(spark)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_monthly_kpis_drops_month_without_charges(t):
    assert sorted(rows(views.v_monthly_kpis(t))) == [
        ("2024-01", D("77.98"), 3, 2, 0), ("2024-02", D("33.49"), 1, 1, 0),
        ("2024-03", D("110.00"), 4, 3, 1), ("2024-04", D("0.00"), 1, 0, 0),
        ("2024-06", D("45.00"), 1, 1, 0)]


def test_customer_base_columns(t):
    base = {r.customer_id: r for r in views.v_customer_base(t, AS_OF).collect()}
    assert len(base) == 6
    assert [base[c].is_churned for c in range(1, 7)] == [0, 1, 1, 0, 0, 0]
    assert [base[c].tickets_60d for c in range(1, 7)] == [0, 0, 0, 1, 1, 0]
    assert [base[c].avg_resolution_time_hours_60d for c in range(1, 7)] == [
        None, None, None, 5.5, 12.0, None]
    assert [base[c].has_upsell for c in range(1, 7)] == [1, 0, 1, 0, 0, 0]
    assert base[6].subscription_id is None and base[6].install_date is None
    drivers = views.v_churn_drivers(t, AS_OF)
    assert drivers.columns == views.V_CHURN_DRIVERS_COLUMNS
    assert drivers.count() == 6


def test_payments_enriched_keeps_orphan_payment(t):
    out = {r.payment_id: r for r in views.v_payments_enriched(t).collect()}
    assert len(out) == 10
    assert out[9].region is None and out[9].subscription_id is None and out[9].is_churned == 0


def test_service_risk_scores(t):
    got = {r.installation_id: r for r in rules.service_risk_scores(t.installations).collect()}
    exp = {1: (0.916667, 0.245, 1.166667), 2: (0.816667, 0.5, 1.666667),
           3: (0.866667, 0.2825, 1.416667), 4: (0.833333, 0.3075, 1.583333)}
    for k, (s, p, i) in exp.items():
        assert got[k].success_prob == pytest.approx(s, abs=1e-6)
        assert got[k].ticket_prob == pytest.approx(p, abs=1e-6)
        assert got[k].ticket_intensity == pytest.approx(i, abs=1e-6)
    assert got[5].success_prob is None and got[5].ticket_prob is None


def test_recurring_fee_and_onboarding(t):
    fees = {r.customer_id: r.total_monthly_fee for r in rules.recurring_fee(t).collect()}
    assert fees == {1: D("37.98"), 2: D("40.00"), 3: D("33.49"), 4: D("35.00"), 5: D("45.00")}
    onboard = {r.customer_id: r.tickets_first_60d for r in rules.onboarding_tickets(t).collect()}
    assert onboard == {1: 0, 2: 2, 3: 0, 4: 1, 5: 1, 6: 0}


def test_churn_risk_score(t):
    got = {r.customer_id: r for r in rules.churn_risk_score(t).collect()}
    exp = {1: (-1.95, 0.124553), 2: (-0.583333, 0.358166), 3: (-1.725, 0.151228),
           4: (-1.191667, 0.232961)}
    for k, (z, p) in exp.items():
        assert got[k].churn_logit == pytest.approx(z, abs=1e-6)
        assert got[k].churn_prob == pytest.approx(p, abs=1e-6)
    assert got[5].churn_logit is None and got[5].churn_prob is None
    assert 6 not in got


def test_cancellation_window(t):
    got = {r.customer_id: r for r in rules.cancellation_window(t, AS_OF).collect()}
    assert {k: v.window_days for k, v in got.items()} == {1: 181, 2: 151, 3: 136, 4: 121, 5: 20}
    assert {k: v.can_cancel for k, v in got.items()} == {1: True, 2: True, 3: True, 4: True,
                                                         5: False}


def test_billing_schedule_counts_and_edges(t):
    sched = rules.billing_schedule(t, AS_OF).collect()
    counts = {}
    for r in sched:
        counts[r.customer_id] = counts.get(r.customer_id, 0) + 1
    assert counts == {1: 7, 2: 3, 3: 4, 4: 5, 5: 1}
    # Customer 2 cancels on a billing day: that charge is included.
    assert max(r.payment_date for r in sched if r.customer_id == 2) == dt.date(2024, 3, 31)
    assert {r.amount for r in sched if r.customer_id == 1} == {D("37.98")}


def test_pricing_rules(spark):
    from vigilant.sources.tables import from_rows
    quotes = from_rows(spark, "fee_quotes", [
        (1, 1, "Madrid", "Web", 30.0, None), (2, 2, "Galicia", "Referral", 20.0, None),
        (3, 3, "Madrid", "Partner", 69.0, None), (4, 4, "Atlantis", "Web", 30.0, None)])
    got = {r.quote_id: r.monthly_fee for r in rules.price_subscriptions(quotes).collect()}
    assert got == {1: D("32.00"), 2: D("19.90"), 3: D("69.90"), 4: None}
    forecasts = from_rows(spark, "install_forecasts", [
        (i, i, dt.date(2024, 1, 1), raw, None) for i, raw in
        enumerate([-1.0, 2.5, 7.5, 41.0, None], start=1)])
    got = {r.forecast_id: (r.installation_delay_days, r.over_sla_flag)
           for r in rules.installation_sla(forecasts).collect()}
    assert got == {1: (0, False), 2: (2, False), 3: (8, True), 4: (30, True), 5: (None, None)}


def test_price_upsells_unknown_type(spark):
    from vigilant.sources.tables import from_rows
    ups = from_rows(spark, "upsells", [(1, 1, "Indoor Camera", None, None),
                                       (2, 1, "indoor camera", None, None),
                                       (3, 1, None, None, None)])
    got = {r.upsell_id: r.upsell_monthly_fee for r in rules.price_upsells(ups).collect()}
    assert got == {1: D("4.99"), 2: None, 3: None}
