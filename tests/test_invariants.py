"""Relations that must hold between reports, on the stored tables."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from vigilant.functions.common import year_month
from vigilant.plans import views
from vigilant.sources.tables import load_tables


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def t(request, spark, data_dir):
    return load_tables(spark, os.path.join(data_dir, request.param))


def test_views_keep_every_payment_and_customer_row(t):
    assert views.v_payments_enriched(t).count() >= t.payments.count()
    base = views.v_customer_base(t, dt.date(2025, 12, 31))
    assert base.count() >= t.customers.count()
    assert base.select("customer_id").distinct().count() == \
        t.customers.select("customer_id").distinct().count()
