"""Queries without reference SQL, checked against direct pandas / NumPy computations."""

import os
import unicodedata

import numpy as np
import pandas as pd
import pytest

from vigilant.plans import audits, billing, models
from vigilant.sources.tables import load_tables


@pytest.fixture(scope="module")
def t(spark, data_dir):
    return load_tables(spark, os.path.join(data_dir, "odd"))


def _fold(v):
    return unicodedata.normalize("NFC", v).strip().casefold()


def test_category_variants_match_direct_count(t):
    expected = {}
    for table, col in audits.CATEGORY_COLUMNS:
        allowed = audits.VALUE_SETS[col]
        folded = {_fold(a): a for a in allowed}
        values = getattr(t, table).select(col).toPandas()[col].dropna()
        for v, n in values[~values.isin(allowed)].value_counts().items():
            expected[(table, col, v)] = (folded.get(_fold(v)), int(n))
    got = {(r.table_name, r.column_name, r.stored_value): (r.canonical_value, r.rows)
           for r in audits.category_variants_report(t).collect()}
    assert got == expected


def _newton_logit(x, y, iters=50):
    x1 = np.column_stack([np.ones(len(x)), x])
    b = np.zeros(x1.shape[1])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-x1 @ b))
        b = b + np.linalg.solve((x1 * (p * (1 - p))[:, None]).T @ x1, x1.T @ (y - p))
    return b


def test_ticket_propensity_model_is_the_mle(spark, data_dir):
    t = load_tables(spark, os.path.join(data_dir, "sf0.01"))
    cust = t.customers.dropDuplicates(["customer_id"]).toPandas()
    cust = cust[cust.signup_date.notna()]
    inst = t.installations.toPandas()
    inst["_nulls_last"] = inst.scheduled_date.isna()
    first = (inst.sort_values(["customer_id", "_nulls_last", "scheduled_date", "installation_id"])
             .groupby("customer_id").head(1))
    first = first[first.installation_delay_days.notna() & first.first_time_success_flag.notna()]
    tk = t.support_tickets.toPandas().merge(cust[["customer_id", "signup_date"]], on="customer_id")
    days = (pd.to_datetime(tk.created_date) - pd.to_datetime(tk.signup_date)).dt.days
    with_ticket = set(tk[(days >= 0) & (days <= 60)].customer_id)
    pop = cust.merge(first, on="customer_id")
    y = pop.customer_id.isin(with_ticket).to_numpy(float)
    x = np.column_stack([pop.installation_delay_days.to_numpy(float),
                         (~pop.first_time_success_flag.astype(bool)).to_numpy(float)])
    expected = _newton_logit(x, y)
    got = {r.term: (r.coefficient, r.rows_used)
           for r in models.ticket_propensity_model(t).collect()}
    assert np.allclose([got[n][0] for n in ["intercept", "delay_days", "first_visit_failed"]],
                       expected, atol=1e-5)
    assert {v[1] for v in got.values()} == {len(y)}


def retries(t, pay, nxt):
    """Charges of equal amount whose customer has a live subscription on the first one's date."""
    spans = {}
    for s in t.subscriptions.collect():
        if s.start_date is not None:
            spans.setdefault(s.customer_id, []).append((s.start_date, s.cancellation_date))
    live = [any(a <= day and (b is None or b >= day) for a, b in spans.get(customer, []))
            for customer, day in zip(pay.customer_id, pay.payment_date)]
    return ((pay.amount == nxt.amount) | (pay.amount.isna() & nxt.amount.isna())) & pd.Series(live, index=pay.index)


def test_retry_links_follow_the_next_charge(t):
    pay = t.payments.toPandas().assign(amount=lambda p: p.amount.astype(float).fillna(-1))
    pay = (pay.sort_values("recorded_at").groupby("payment_id").tail(1)
           .sort_values(["customer_id", "amount", "payment_date", "recorded_at", "payment_id"]))
    nxt = pay.groupby("customer_id", sort=False).shift(-1)
    gap = (pd.to_datetime(nxt.payment_date) - pd.to_datetime(pay.payment_date)).dt.days
    mask = (pay.payment_status == "failed") & nxt.payment_id.notna() & (gap <= 10) & retries(t, pay, nxt)
    expected = set(zip(pay.payment_id[mask], nxt.payment_id[mask].astype("int64")))
    got = {(r.failed_payment_id, r.retry_payment_id)
           for r in billing.link_payment_retries(t).collect()}
    assert got == expected


def test_dunning_chains_follow_consecutive_retries(t):
    pay = t.payments.toPandas().assign(amount=lambda p: p.amount.astype(float).fillna(-1))
    pay = (pay.sort_values("recorded_at").groupby("payment_id").tail(1)
           .sort_values(["customer_id", "amount", "payment_date", "recorded_at", "payment_id"])
           .reset_index(drop=True))
    nxt = pay.groupby("customer_id", sort=False).shift(-1)
    gap = (pd.to_datetime(nxt.payment_date) - pd.to_datetime(pay.payment_date)).dt.days
    link = (pay.payment_status == "failed") & nxt.payment_id.notna() & (gap <= 10) & retries(t, pay, nxt)
    chains, current = [], None
    for i in range(len(pay)):
        if link[i]:
            if current is None:
                current = {"start": pay.payment_date[i], "attempts": 0}
            current["attempts"] += 1
            current["last"] = nxt.payment_status[i]
            if not (i + 1 < len(pay) and link[i + 1]):
                chains.append(current)
                current = None
    exp = {}
    for c in chains:
        m = c["start"].strftime("%Y-%m")
        n, a, mx, rec = exp.get(m, (0, 0, 0, 0))
        exp[m] = (n + 1, a + c["attempts"], max(mx, c["attempts"]), rec + (c["last"] == "paid"))
    got = {r.year_month: r for r in billing.dunning_chain_summary(t).collect()}
    assert set(got) == set(exp)
    for m, (n, a, mx, rec) in exp.items():
        r = got[m]
        assert (r.chains, r.max_attempts, r.recovered_chains) == (n, mx, rec)
        assert r.avg_attempts == pytest.approx(a / n)
