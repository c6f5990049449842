"""Physical plans: no Python in the batch reports, pushed-down filters, top-k, group limits."""

import os

import pytest

from vigilant.functions.common import current_payments
from vigilant.plans import analytics, billing, views
from vigilant.functions.common import OBS_END
from vigilant.sources.tables import load_tables


@pytest.fixture(scope="module")
def t(spark, data_dir):
    return load_tables(spark, os.path.join(data_dir, "sf0.001"))


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


@pytest.mark.parametrize("build", [
    
    views.v_monthly_kpis, views.v_payments_enriched, analytics.customer_360,
    analytics.mrr_by_month, billing.payment_reconciliation, billing.dunning_recovery])
def test_no_python_evaluation(t, build):
    p = plan(build(t))
    assert not any(n in p for n in PYTHON_NODES), p


def test_current_payments_limits_groups_before_shuffle(t):
    p = plan(current_payments(t.payments))
    assert "WindowGroupLimit" in p


def test_ticket_window_filter_reaches_scan(t):
    df = views.v_customer_base(t, OBS_END)
    df._jdf.queryExecution().executedPlan()
    p = df._jdf.queryExecution().sparkPlan().toString()
    assert "PushedFilters: [IsNotNull(created_date), GreaterThanOrEqual(created_date" in p


def _key(row):
    return tuple((x is None, str(x)) for x in row)
