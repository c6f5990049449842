"""Approximate answers stay within their stated error against exact computations."""

import os

import numpy as np
import pytest

from vigilant.plans import sketches
from vigilant.sources.tables import load_tables


@pytest.fixture(scope="module")
def t(spark, data_dir):
    return load_tables(spark, os.path.join(data_dir, "sf0.01"))


def test_paying_customers_estimate_within_five_percent(t):
    pay = t.payments.toPandas()
    exact = pay.groupby(pay.payment_date.map(lambda d: d.strftime("%Y-%m"))).customer_id.nunique()
    got = {r.month: r.paying_customers_estimate
           for r in sketches.approx_paying_customers_by_month(t).collect()}
    assert set(got) == set(exact.index)
    for m, n in exact.items():
        assert abs(got[m] - n) <= 0.05 * n


def _rank_ok(values, v, q):
    n = len(values)
    below = (values < v).sum()
    at_or_below = (values <= v).sum()
    return v in values and below <= q * n + 0.01 * n and at_or_below >= q * n - 0.01 * n


def test_resolution_quantiles_rank_error(t):
    tk = t.support_tickets.dropDuplicates(["ticket_id"]).toPandas()
    tk = tk[tk.resolution_time_hours.notna()]
    for r in sketches.approx_resolution_quantiles(t).collect():
        vals = tk[tk.issue_type.isna()] if r.issue_type is None else tk[tk.issue_type == r.issue_type]
        vals = vals.resolution_time_hours.to_numpy()
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            assert _rank_ok(vals, v, q), (r.issue_type, q, v)


def test_delay_quantiles_rank_error(t):
    inst = t.installations.toPandas()
    cust = t.customers.dropDuplicates(["customer_id"]).toPandas()[["customer_id", "region"]]
    df = inst[inst.installation_delay_days.notna()].merge(cust, on="customer_id")
    for r in sketches.approx_delay_quantiles_by_region(t).collect():
        vals = (df[df.region.isna()] if r.region is None else df[df.region == r.region])
        vals = vals.installation_delay_days.to_numpy(float)
        assert _rank_ok(vals, r.p50, 0.5) and _rank_ok(vals, r.p90, 0.9)
    assert np.isfinite([r.p50 for r in sketches.approx_delay_quantiles_by_region(t).collect()]).all()
