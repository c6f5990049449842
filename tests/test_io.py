"""Reading, writing and round trips of the raw tables."""

import codecs
import datetime as dt
import glob
import os
from decimal import Decimal as D

import pytest
from pyspark.errors import AnalysisException

from vigilant.plans import jobs
from vigilant.sources import tables
from vigilant.sources.tables import (SchemaMismatch, Tables, check_schema, from_rows,
                                     read_csv_table, write_table)

# Made-up customer rows with text that stresses CSV quoting.
TRICKY = [
    (1, dt.date(2024, 1, 1), "País Vasco", "25-34", "Web, \"promo\"", 24),
    (2, None, "Andalucía", None, "line one\nline two", None),
    (3, dt.date(2025, 12, 31), " Madrid ", "", "Referral", 36),
]


def _same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_csv_round_trip_keeps_text_nulls_and_types(spark, scratch):
    df = from_rows(spark, "customers", TRICKY)
    path = os.path.join(scratch, "customers")
    write_table(df, path, "csv")
    back = read_csv_table(spark, path, "customers")
    assert back.schema == df.schema
    assert _same(back, df)


def test_csv_with_byte_order_mark(spark, scratch):
    df = from_rows(spark, "customers", TRICKY)
    path = os.path.join(scratch, "customers")
    write_table(df, path, "csv")
    for part in glob.glob(os.path.join(path, "part-*.csv")):
        body = open(part, "rb").read()
        open(part, "wb").write(codecs.BOM_UTF8 + body)
        # The checksum sidecar written with the part no longer matches it.
        crc = os.path.join(os.path.dirname(part), f".{os.path.basename(part)}.crc")
        if os.path.exists(crc):
            os.remove(crc)
    assert _same(read_csv_table(spark, path, "customers"), df)


def test_csv_bad_date_fails_the_load(spark, scratch):
    path = os.path.join(scratch, "customers")
    os.makedirs(path)
    with open(os.path.join(path, "part-0.csv"), "w", encoding="utf-8") as fh:
        fh.write("customer_id,signup_date,region,age_group,acquisition_channel,"
                 "contract_length_months\n1,2024-13-45,Madrid,25-34,Web,24\n")
    with pytest.raises(Exception):
        read_csv_table(spark, path, "customers").collect()


def test_money_and_timestamps_round_trip(spark, scratch):
    pay = from_rows(spark, "payments", [
        (1, 2, dt.date(2024, 1, 1), D("30.10"), "paid", dt.datetime(2024, 1, 1, 8, 0, 0, 123456)),
        (2, 2, dt.date(2024, 1, 2), None, None, dt.datetime(2024, 1, 2, 0, 0))])
    path = os.path.join(scratch, "payments")
    write_table(pay, path, "csv")
    text = "".join(open(p, encoding="utf-8").read()
                   for p in glob.glob(os.path.join(path, "part-*.csv")))
    assert "30.10" in text
    assert _same(read_csv_table(spark, path, "payments"), pay)


def test_schema_check_rejects_drift(spark):
    df = spark.createDataFrame([(1, "x")], "customer_id string, region string")
    with pytest.raises(SchemaMismatch):
        check_schema("customers", df)


def test_export_and_load_csv_tables(spark, data_dir, scratch):
    from vigilant.sources.tables import load_tables
    t = load_tables(spark, os.path.join(data_dir, "odd"))
    summary = {r.table_name: r.rows for r in jobs.export_tables_csv(t, scratch).collect()}
    assert summary == {n: getattr(t, n).count() for n in summary}
    loaded = {r.table_name: r.round_trip_equal for r in
              jobs.load_csv_tables(spark, scratch, t).collect()}
    assert all(loaded.values()) and len(loaded) == 6


def test_views_are_registered_for_sql(spark, scratch):
    import sys
    sys.path.insert(0, os.path.dirname(__file__))
    from edge_fixture import AS_OF, edge_tables
    t = edge_tables(spark)
    out = {r.view_name: r.rows for r in jobs.export_views(t, AS_OF, scratch).collect()}
    assert out == {"v_customer_base": 6, "v_payments_enriched": 10, "v_churn_drivers": 6,
                   "v_monthly_kpis": 5}
    assert spark.sql("SELECT COUNT(*) FROM v_monthly_kpis").first()[0] == 5


def test_ingest_rerun_gives_same_tables(spark, data_dir, scratch):
    src = os.path.join(data_dir, "odd")
    first = jobs.ingest_raw_tables(spark, src, scratch).collect()
    clean = sorted(spark.read.parquet(os.path.join(scratch, "clean", "payments.parquet")).collect())
    again = jobs.ingest_raw_tables(spark, src, scratch).collect()
    assert sorted(first) == sorted(again)
    assert clean == sorted(spark.read.parquet(os.path.join(scratch, "clean", "payments.parquet")).collect())
    q = spark.read.parquet(os.path.join(scratch, "quarantine", "payments"))
    assert "reason" in q.columns


def test_missing_table_raises(spark, scratch):
    from vigilant.sources.tables import read_table
    with pytest.raises(AnalysisException):
        read_table(spark, scratch, "customers")


def test_tables_bundle_items(spark):
    t = Tables(*[from_rows(spark, n, []) for n in
                 ["customers", "subscriptions", "installations", "support_tickets", "upsells",
                  "payments"]])
    assert [n for n, _ in t.items()][:2] == ["customers", "subscriptions"]


def test_billing_run_rerun_has_no_duplicates(spark, scratch):
    import sys
    sys.path.insert(0, os.path.dirname(__file__))
    from edge_fixture import AS_OF, edge_tables
    t = edge_tables(spark)
    jobs.billing_run(t, scratch, AS_OF).count()
    out = jobs.billing_run(t, scratch, AS_OF)
    keys = [(r.subscription_id, r.charge_no) for r in out.collect()]
    assert len(keys) == len(set(keys)) == 20
    assert {r.charge_month for r in out.collect()} == {
        "2024-01", "2024-02", "2024-03", "2024-04", "2024-05", "2024-06"}


def test_analysis_run_writes_every_report(spark, scratch):
    import sys
    sys.path.insert(0, os.path.dirname(__file__))
    from edge_fixture import edge_tables
    out = {r.report_name: r.rows for r in jobs.analysis_run(edge_tables(spark), scratch).collect()}
    assert out == {"table_row_counts": 6, "executive_kpis": 1, "churn_by_install_delay": 3,
                   "churn_by_ticket": 2, "churn_by_upsell": 2, "monthly_revenue": 5,
                   "top_lifetime_value": 6, "churn_driver_matrix": 3}
    assert spark.read.parquet(os.path.join(scratch, "churn_driver_matrix")).count() == 3


def test_csv_files_stay_small_enough_for_one_task(spark, scratch, monkeypatch):
    monkeypatch.setattr(tables, "CSV_FILE_ROWS", 10, raising=False)
    df = from_rows(spark, "customers", [(i, *TRICKY[i % 3][1:]) for i in range(25)]).coalesce(1)
    path = os.path.join(scratch, "customers")
    write_table(df, path, "csv")
    assert len(glob.glob(os.path.join(path, "*.csv"))) == 3
    assert _same(read_csv_table(spark, path, "customers"), df)
