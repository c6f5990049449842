"""Stream jobs: restarts, replays, late and out-of-order versions, re-deliveries.

All payment rows here are made up for the test.
"""

import datetime as dt
import os
import shutil
from decimal import Decimal as D

import pytest

from vigilant.functions.common import current_payments
from vigilant.plans.views import monthly_payment_kpis
from vigilant.sources.tables import from_rows
from vigilant.streaming import payments as S
from vigilant.streaming import support


def ts(s):
    return dt.datetime.fromisoformat(s)


JAN, FEB = dt.date(2024, 1, 10), dt.date(2024, 2, 10)
BATCH_1 = [
    (1, 10, JAN, D("30.00"), "pending", ts("2024-01-10 08:00")),
    (2, 10, JAN, D("12.50"), "failed", ts("2024-01-10 09:00")),
    (3, 11, JAN, None, "paid", ts("2024-01-10 10:00")),
]
BATCH_2 = [
    (1, 10, JAN, D("30.00"), "paid", ts("2024-01-11 08:00")),      # later version of 1
    (2, 10, JAN, D("12.50"), "failed", ts("2024-01-10 09:00")),    # exact re-delivery
    (4, 12, FEB, D("40.00"), "Paid ", ts("2024-02-10 08:00")),     # status variant
]
BATCH_3 = [
    (5, 12, JAN, D("20.00"), "paid", ts("2024-02-20 08:00")),      # arrives 41 days late
    (4, 12, FEB, D("40.00"), "failed", ts("2024-02-09 08:00")),    # older version, late
    (6, None, FEB, D("1.00"), "paid", ts("2024-02-21 08:00")),     # invalid: no customer
]


def _add_batch(spark, folder, i, rows):
    from_rows(spark, "payments", rows).coalesce(1).write.parquet(
        os.path.join(folder, f"slice={i:04d}"))


def _expected_kpis(spark, rows):
    pay = from_rows(spark, "payments", rows)
    subs = from_rows(spark, "subscriptions", [])
    return monthly_payment_kpis(current_payments(pay), subs).drop("churned_customers")


def _same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_monthly_kpis_restart_and_corrections(spark, scratch):
    src, out = os.path.join(scratch, "src"), os.path.join(scratch, "out")
    _add_batch(spark, src, 0, BATCH_1)
    first = S.stream_monthly_kpis(S.read_stream(spark, src, "payments", 1), out)
    assert _same(first, _expected_kpis(spark, BATCH_1))
    # Restart on the same checkpoint with new files: nothing lost, nothing counted twice.
    _add_batch(spark, src, 1, BATCH_2)
    _add_batch(spark, src, 2, BATCH_3)
    final = S.stream_monthly_kpis(S.read_stream(spark, src, "payments", 1), out)
    assert _same(final, _expected_kpis(spark, BATCH_1 + BATCH_2 + BATCH_3))
    # A restart without new data changes nothing.
    again = S.stream_monthly_kpis(S.read_stream(spark, src, "payments", 1), out)
    assert _same(again, final)


def test_result_does_not_depend_on_batching(spark, scratch):
    rows = BATCH_1 + BATCH_2 + BATCH_3
    one = os.path.join(scratch, "one")
    _add_batch(spark, one, 0, rows)
    a = S.stream_customer_ltv(S.read_stream(spark, one, "payments"), os.path.join(scratch, "a"))
    many = os.path.join(scratch, "many")
    for i, r in enumerate(reversed(rows)):
        _add_batch(spark, many, i, [r])
    b = S.stream_customer_ltv(S.read_stream(spark, many, "payments", 1),
                              os.path.join(scratch, "b"))
    assert _same(a, b)
    got = {r.customer_id: (r.paid_amount, r.payments) for r in b.collect()}
    assert got[10] == (D("30.00"), 2) and got[12] == (D("20.00"), 2)


def test_ingest_quarantines_and_keeps_latest(spark, scratch):
    src = os.path.join(scratch, "src")
    for i, b in enumerate([BATCH_1, BATCH_2, BATCH_3]):
        _add_batch(spark, src, i, b)
    out = os.path.join(scratch, "out")
    cur = {r.payment_id: r for r in
           S.stream_payments_ingest(S.read_stream(spark, src, "payments", 1), out).collect()}
    assert sorted(cur) == [1, 2, 3, 4, 5]
    assert cur[1].payment_status == "paid" and cur[4].payment_status == "Paid "
    assert spark.read.parquet(os.path.join(out, "quarantine")).count() == 1


def test_failed_alert_raised_once(spark, scratch):
    src = os.path.join(scratch, "src")
    for i, b in enumerate([BATCH_1, BATCH_2, BATCH_3]):
        _add_batch(spark, src, i, b)
    out = os.path.join(scratch, "out")
    alerts = S.stream_failed_payment_alerts(S.read_stream(spark, src, "payments", 1), out)
    got = {r.payment_id: r.alerted_at for r in alerts.collect()}
    assert got == {2: ts("2024-01-10 09:00"), 4: ts("2024-02-09 08:00")}
    again = S.stream_failed_payment_alerts(S.read_stream(spark, src, "payments", 1), out)
    assert again.count() == 2


def test_late_payments_and_paying_customers(spark, scratch):
    src = os.path.join(scratch, "src")
    for i, b in enumerate([BATCH_1, BATCH_2, BATCH_3]):
        _add_batch(spark, src, i, b)
    late = S.stream_late_payments(S.read_stream(spark, src, "payments", 1),
                                  os.path.join(scratch, "late"))
    # Flags do not quarantine: payment 6 has no customer but is still 11 days late.
    assert sorted((r.payment_id, r.lag_days) for r in late.collect()) == [(5, 41), (6, 11)]
    paying = S.stream_paying_customers_by_month(S.read_stream(spark, src, "payments", 1),
                                                os.path.join(scratch, "paying"))
    # February: the variant 'Paid ' does not count; payment 6 is paid but has no customer.
    assert sorted(tuple(r) for r in paying.collect()) == [("2024-01", 3), ("2024-02", 0)]


def test_ticket_counts(spark, scratch):
    d = dt.date(2024, 3, 1)
    rows = [(1, 7, d, "Billing", True, 1.0), (1, 7, d, "Billing", True, 1.0),
            (2, 7, dt.date(2024, 3, 5), "Billing", None, 2.0), (3, 8, d, None, False, None)]
    src = os.path.join(scratch, "src")
    for i, r in enumerate(rows):
        from_rows(spark, "support_tickets", [r]).write.parquet(os.path.join(src, f"slice={i}"))
    out = S.stream_ticket_counts(S.read_stream(spark, src, "support_tickets", 1),
                                 os.path.join(scratch, "out"))
    assert sorted(tuple(r) for r in out.collect()) == [
        (7, 2, 1, dt.date(2024, 3, 5)), (8, 1, 1, d)]


def test_payments_upsert_is_order_free_and_reapplicable(spark, scratch):
    rows = BATCH_1 + BATCH_2 + BATCH_3
    forward = os.path.join(scratch, "forward")
    for i, b in enumerate([BATCH_1, BATCH_2, BATCH_3]):
        _add_batch(spark, forward, i, b)
    a = S.payments_upsert(S.read_stream(spark, forward, "payments", 1),
                          os.path.join(scratch, "a"))
    backward = os.path.join(scratch, "backward")
    for i, b in enumerate([BATCH_3, BATCH_2, BATCH_1, BATCH_2]):
        _add_batch(spark, backward, i, b)          # batch 2 applied twice
    b = S.payments_upsert(S.read_stream(spark, backward, "payments", 1),
                          os.path.join(scratch, "b"))
    assert _same(a, b)
    assert _same(a, current_payments(from_rows(spark, "payments", rows)))


def test_monthly_kpi_refresh_attaches_cancellations(spark, scratch):
    src = os.path.join(scratch, "src")
    for i, b in enumerate([BATCH_1, BATCH_2, BATCH_3]):
        _add_batch(spark, src, i, b)
    subs = from_rows(spark, "subscriptions", [
        (1, 10, JAN, D("30.00"), "cancelled", dt.date(2024, 1, 20)),
        (2, 11, JAN, D("30.00"), "cancelled", dt.date(2024, 3, 2))])
    out = S.monthly_kpi_refresh(S.read_stream(spark, src, "payments", 1), subs,
                                os.path.join(scratch, "out"))
    got = {r.year_month: (r.payments_total, r.churned_customers) for r in out.collect()}
    assert got == {"2024-01": (4, 1), "2024-02": (2, 0)}


def test_watermarked_kpis_finalise_and_drop_late_records(spark, scratch):
    # Made-up settled charges, one month per batch, then a late January one.
    jan, feb, mar = dt.date(2024, 1, 15), dt.date(2024, 2, 15), dt.date(2024, 3, 15)
    apr = dt.date(2024, 4, 15)
    batches = [
        [(1, 1, jan, D("10.00"), "paid", ts("2024-01-15 09:00")),
         (2, 1, jan, D("5.00"), "failed", ts("2024-01-15 10:00")),
         (2, 1, jan, D("5.00"), "failed", ts("2024-01-15 10:00"))],   # re-delivery
        [(3, 2, feb, D("20.00"), "paid", ts("2024-02-15 09:00"))],
        [(4, 2, mar, D("30.00"), "paid", ts("2024-03-15 09:00"))],
        [(6, 2, apr, D("40.00"), "paid", ts("2024-04-15 09:00"))],    # January is final now
        [(5, 3, jan, D("99.00"), "paid", ts("2024-04-20 09:00"))],    # too late for January
    ]
    src = os.path.join(scratch, "src")
    for i, b in enumerate(batches):
        _add_batch(spark, src, i, b)
    out = S.stream_monthly_kpis_watermarked(S.read_stream(spark, src, "payments", 1),
                                            os.path.join(scratch, "out"))
    got = {r.year_month: (r.revenue_paid, r.payments_total, r.payments_paid, r.payments_failed)
           for r in out.collect()}
    assert got["2024-01"] == (D("10.00"), 2, 1, 1)
    assert "2024-04" not in got


def test_tickets_are_flagged_whichever_side_comes_first(spark, scratch):
    day = lambda n: dt.date(2024, 3, 1) + dt.timedelta(days=n)
    ticket = lambda i, customer, n: (i, customer, day(n), "Billing", None, None)
    pay = lambda i, customer, n, status, at="2024-03-02 08:00": (i, customer, day(n), D("9.00"), status, ts(at))
    batches = [([ticket(1, 7, 30), ticket(2, 7, 31), ticket(3, 8, 0)], [pay(1, 7, 0, "failed")]),
               ([ticket(1, 7, 30)], [pay(2, 8, 0, "failed"), pay(3, 8, 1, "failed"), pay(4, 8, 0, "Failed")]),
               ([ticket(4, 8, 5), ticket(5, None, 5)], [pay(1, 7, 0, "paid", "2024-03-09 08:00"), pay(2, 8, 0, "failed")])]
    sources = {name: os.path.join(scratch, name) for name in ("support_tickets", "payments")}
    out = os.path.join(scratch, "out")
    run = lambda: support.stream_tickets_after_failed_charge(
        *[S.read_stream(spark, path, name) for name, path in sources.items()], out)
    for i, batch in enumerate(batches):
        for (name, path), rows in zip(sources.items(), batch):
            from_rows(spark, name, rows).write.parquet(os.path.join(path, f"slice={i}"))
        run()
    # A stop before the last batch was marked as done repeats it.
    for name in ("2", ".2.crc"):
        os.remove(os.path.join(out, "_checkpoint", "commits", name))
    assert sorted((r.ticket_id, r.payment_id) for r in run().collect()) == [(1, 1), (3, 2), (4, 2), (4, 3)]


def test_corrections_move_revenue_and_paying_customers(spark, scratch):
    src, at = os.path.join(scratch, "src"), lambda hour: dt.datetime(2024, 3, 1, hour)
    _add_batch(spark, src, 0, [(1, 10, JAN, D("30.00"), "paid", at(1)), (2, 10, JAN, D("5.00"), "failed", at(1)),
                               (3, 11, JAN, D("7.00"), "paid", at(1)), (4, 12, JAN, D("9.00"), "paid", at(1))])
    _add_batch(spark, src, 1, [(1, 10, FEB, D("20.00"), "paid", at(2)), (3, 12, JAN, D("7.00"), "paid", at(2)),
                               (2, 10, JAN, D("5.00"), "paid", at(2)), (4, 12, JAN, D("9.00"), "failed", at(2))])
    run = lambda job: job(S.read_stream(spark, src, "payments", 1), os.path.join(scratch, job.__name__))
    assert {tuple(r) for r in run(S.stream_daily_revenue).collect()} == {(JAN, 3, D("12.00"), 1), (FEB, 1, D("20.00"), 0)}
    assert {tuple(r) for r in run(S.stream_paying_customers_by_month).collect()} == {("2024-01", 2), ("2024-02", 1)}
    assert {tuple(r) for r in run(S.stream_monthly_kpis).collect()} == {("2024-01", D("12.00"), 3, 2), ("2024-02", D("20.00"), 1, 1)}


def test_latest_payment_date_goes_back_with_corrections(spark, scratch):
    day = lambda n: dt.date(2024, 1, n)
    row = lambda i, customer, n, hour: (i, customer, day(n), D("5.00"), "paid", dt.datetime(2024, 2, 1, hour))
    src, out = os.path.join(scratch, "src"), os.path.join(scratch, "out")
    steps = [([row(1, 7, 30, 1), row(2, 7, 10, 1)], {(7, 2, day(30))}),
             ([row(1, 7, 5, 2)], {(7, 2, day(10))}),                    # to an earlier date
             ([row(3, 7, 20, 3)], {(7, 3, day(20))}),
             ([row(3, 8, 20, 4), row(2, 8, 10, 4)], {(7, 1, day(5)), (8, 2, day(20))}),  # to another customer
             ([row(1, 8, 5, 5)], {(8, 3, day(20))}),
             ([row(4, 7, 2, 6)], {(7, 1, day(2)), (8, 3, day(20))})]
    for i, (rows, expected) in enumerate(steps):
        _add_batch(spark, src, i, rows)
        got = S.stream_customer_ltv(S.read_stream(spark, src, "payments", 1), out)
        assert {(r.customer_id, r.payments, r.last_payment_date) for r in got.collect()} == expected
