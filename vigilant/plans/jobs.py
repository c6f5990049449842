"""Batch jobs that write results: ingestion with quarantine, CSV exchange, view export,
the reporting run and the partitioned billing run.

Every job replaces its own outputs (mode overwrite), so a rerun after a stop
gives the same tables, and reports row counts read back from what it wrote.
"""

from __future__ import annotations

import datetime as dt
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilant.functions.common import OBS_END, current_payments, year_month
from vigilant.operators.rules import billing_schedule
from vigilant.plans import reports, views
from vigilant.sources.tables import (ALL_TABLES, CORE_TABLES, SCHEMAS, Tables, load_tables,
                                     read_csv_table, read_table, table_path, write_table)


def _summary(spark: SparkSession, rows: list, ddl: str) -> DataFrame:
    return spark.createDataFrame(rows, ddl)


def _quarantine_reason(name: str, df: DataFrame, customers: DataFrame,
                       installations: DataFrame) -> DataFrame:
    """Attach ``_reason`` (NULL for a valid row) by the key rules of table ``name``."""
    first = df.columns[0]
    reason = F.when(F.col(first).isNull(), F.lit(f"null_{first}"))
    if name not in ("customers", "install_forecasts"):
        keys = customers.select(F.col("customer_id").alias("_ck")).where(
            F.col("_ck").isNotNull()).distinct()
        df = df.join(keys, df["customer_id"] == keys["_ck"], "left")
        reason = (reason.when(F.col("customer_id").isNull(), F.lit("null_customer_id"))
                  .when(F.col("_ck").isNull(), F.lit("unknown_customer_id")))
    if name == "install_forecasts":
        keys = installations.select(F.col("installation_id").alias("_ik")).where(
            F.col("_ik").isNotNull()).distinct()
        df = df.join(keys, df["installation_id"] == keys["_ik"], "left")
        reason = (reason.when(F.col("installation_id").isNull(), F.lit("null_installation_id"))
                  .when(F.col("_ik").isNull(), F.lit("unknown_installation_id")))
    return df.withColumn("_reason", reason).drop("_ck", "_ik")


def _clean(name: str, valid: DataFrame) -> DataFrame:
    """Collapse repeats: payments keep their latest version per payment_id, which also drops exact copies
    (they share payment_id and recorded_at); other tables drop whole-row repeats."""
    return current_payments(valid) if name == "payments" else valid.distinct()


def ingest_raw_tables(spark: SparkSession, source_root: str, target_root: str) -> DataFrame:
    """Read the raw tables with declared schemas, quarantine, collapse repeats and versions.

    Writes ``clean/<table>.parquet`` (input columns and types, values as stored) and
    ``quarantine/<table>`` (the rejected rows plus a ``reason`` column). Exact
    repeats collapse to one row; payments keep only their latest version.
    """
    raw = {n: read_table(spark, source_root, n) for n in ALL_TABLES}
    rows = []
    for name in ALL_TABLES:
        df = raw[name]
        cols = df.columns
        tagged = _quarantine_reason(name, df, raw["customers"], raw["installations"])
        bad = tagged.where(F.col("_reason").isNotNull()).select(*cols,
                                                               F.col("_reason").alias("reason"))
        good = tagged.where(F.col("_reason").isNull()).select(*cols)
        good = _clean(name, good)
        clean_path = table_path(os.path.join(target_root, "clean"), name)
        bad_path = os.path.join(target_root, "quarantine", name)
        write_table(good, clean_path, "parquet")
        write_table(bad, bad_path, "parquet")
        read = df.count()
        quarantined = spark.read.parquet(bad_path).count()
        written = spark.read.parquet(clean_path).count()
        rows.append((name, read, quarantined, read - quarantined - written, written))
    return _summary(spark, rows, "table_name string, rows_read bigint, rows_quarantined bigint, "
                                 "rows_duplicate bigint, rows_written bigint")


def export_tables_csv(t: Tables, target_root: str) -> DataFrame:
    """Write the six core tables as CSV folders with a header; rows written per table.

    Every stored row is written, so the count comes from the stored table (cheap
    for Parquet: row counts live in the file footers) rather than from parsing the
    CSV output again; ``load_csv_tables`` checks the round trip itself.
    """
    spark = t.customers.sparkSession
    rows = []
    for name in CORE_TABLES:
        df = getattr(t, name)
        write_table(df, os.path.join(target_root, name), "csv")
        rows.append((name, df.count()))
    return _summary(spark, rows, "table_name string, rows bigint")


def load_csv_tables(spark: SparkSession, csv_root: str, stored: Tables) -> DataFrame:
    """Load the core tables from CSV folders and check them against the stored tables.

    ``round_trip_equal`` is a multiset comparison (``exceptAll`` both ways) of the
    rows read against the stored rows, text compared byte for byte.
    """
    rows = []
    for name in CORE_TABLES:
        loaded = read_csv_table(spark, os.path.join(csv_root, name), name)
        orig = getattr(stored, name)
        # The checksum makes every value parse; a bare count would skip that.
        n = loaded.agg(F.count(F.lit(1)), F.max(F.xxhash64(*loaded.columns))).first()[0]
        equal = (n == orig.count() and loaded.exceptAll(orig).isEmpty()
                 and orig.exceptAll(loaded).isEmpty())
        rows.append((name, n, bool(equal)))
    return _summary(spark, rows, "table_name string, rows bigint, round_trip_equal boolean")


def export_views(t: Tables, as_of: dt.date, target_root: str) -> DataFrame:
    """Register the four views for SQL and save each as a CSV folder with a header."""
    spark = t.customers.sparkSession
    registered = views.register_views(t, as_of)
    rows = []
    for name in registered:
        path = os.path.join(target_root, name)
        df = spark.table(name)
        # One row per month: small and bounded, so it is saved as a single file.
        write_table(df.coalesce(1) if name == "v_monthly_kpis" else df, path, "csv")
        rows.append((name, spark.read.option("header", "true").option("multiLine", "true")
                     .csv(path).count()))
    return _summary(spark, rows, "view_name string, rows bigint")


ANALYSIS_REPORTS = ["table_row_counts", "executive_kpis", "churn_by_install_delay",
                    "churn_by_ticket", "churn_by_upsell", "monthly_revenue",
                    "top_lifetime_value", "churn_driver_matrix"]


def analysis_run(t: Tables, target_root: str, top_n: int = 20) -> DataFrame:
    """Run the eight reports and write each under its own name; fails if any report fails."""
    spark = t.customers.sparkSession
    rows = []
    for name in ANALYSIS_REPORTS:
        fn = reports.REPORTS[name]
        df = fn(t, top_n) if name == "top_lifetime_value" else fn(t)
        path = os.path.join(target_root, name)
        write_table(df.coalesce(1), path, "parquet")
        rows.append((name, spark.read.parquet(path).count()))
    return _summary(spark, rows, "report_name string, rows bigint")


#: Columns that identify a report's rows; the others are its measures.
REPORT_KEYS = {"table_row_counts": ["table_name"], "executive_kpis": [], "churn_by_install_delay": ["delay_group"],
               "churn_by_ticket": ["has_ticket"], "churn_by_upsell": ["has_upsell"], "monthly_revenue": ["month"],
               "top_lifetime_value": ["customer_id"], "churn_driver_matrix": ["has_ticket", "has_upsell", "delay_bucket"]}


def report_measures(name: str, report: DataFrame) -> DataFrame:
    """A report as (report_name, row_key, metric, value), one row per row and measure."""
    keys = REPORT_KEYS[name]
    measures = F.array(*[F.struct(F.lit(c).alias("metric"), F.col(c).cast("double").alias("value"))
                         for c in report.columns if c not in keys])
    row_key = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys])
    return report.select(F.lit(name).alias("report_name"), row_key.alias("row_key"), F.explode(measures).alias("m")).select(
        "report_name", "row_key", "m.metric", "m.value")


def publish_clean_reports(t: Tables, target_root: str) -> DataFrame:
    """Store the six core tables clean in ``target_root``, and the eight reports computed from this copy.

    Tables are cleaned as by ``ingest_raw_tables`` and read back with their declared schemas, so that
    the published numbers can be traced to the stored rows beside them. Returns all reports as one long table.
    A rerun replaces tables and reports.
    """
    spark = t.customers.sparkSession
    for name in CORE_TABLES:
        table = getattr(t, name)
        valid = _quarantine_reason(name, table, t.customers, t.installations).where(F.col("_reason").isNull())
        write_table(_clean(name, valid.select(table.columns)), table_path(target_root, name), "parquet")
    analysis_run(load_tables(spark, target_root, names=CORE_TABLES), os.path.join(target_root, "reports"))
    return reduce(DataFrame.unionByName, [
        report_measures(name, spark.read.parquet(os.path.join(target_root, "reports", name))) for name in REPORT_KEYS])


def billing_run(t: Tables, target_root: str, obs_end: dt.date = OBS_END,
                cycle_days: int = 30) -> DataFrame:
    """Write the billing schedule partitioned by charge month and return what was written.

    The whole schedule is replaced in one write, so a rerun after a stop leaves
    neither duplicate nor missing charges. Rows are range-partitioned by (month,
    subscription) before the write: each task writes few month folders, and a
    large month is still split over many tasks.
    """
    spark = t.customers.sparkSession
    sched = billing_schedule(t, obs_end, cycle_days).withColumn(
        "charge_month", year_month(F.col("payment_date")))
    (sched.repartitionByRange("charge_month", "subscription_id").write.mode("overwrite").partitionBy("charge_month")
     .parquet(target_root))
    return (spark.read.parquet(target_root)
            .select("subscription_id", "customer_id", "charge_no", "payment_date", "amount",
                    F.col("charge_month").cast("string")))


# Reference SQL (DuckDB) for the summaries the jobs return.

def ingest_raw_tables_sql() -> str:
    parts = []
    for name in ALL_TABLES:
        first = SCHEMAS[name].fieldNames()[0]
        bad = f"{first} IS NULL"
        if name not in ("customers", "install_forecasts"):
            bad += (" OR customer_id IS NULL OR customer_id NOT IN "
                    "(SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)")
        if name == "install_forecasts":
            bad += (" OR installation_id IS NULL OR installation_id NOT IN "
                    "(SELECT installation_id FROM installations WHERE installation_id IS NOT NULL)")
        good = f"(SELECT DISTINCT * FROM {name} WHERE NOT ({bad}))"
        if name == "payments":
            good = (f"(SELECT DISTINCT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER ("
                    f"PARTITION BY payment_id ORDER BY recorded_at DESC) AS rn FROM {good} g) x "
                    f"WHERE rn = 1)")
        parts.append(f"""SELECT '{name}' AS table_name, CAST(r AS BIGINT) AS rows_read,
  CAST(q AS BIGINT) AS rows_quarantined, CAST(r - q - w AS BIGINT) AS rows_duplicate,
  CAST(w AS BIGINT) AS rows_written
FROM (SELECT (SELECT COUNT(*) FROM {name}) AS r,
             (SELECT COUNT(*) FROM {name} WHERE {bad}) AS q,
             (SELECT COUNT(*) FROM {good} gg) AS w) t""")
    return "\nUNION ALL\n".join(parts)


EXPORT_TABLES_CSV_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows FROM {n}" for n in CORE_TABLES)

BILLING_RUN_SQL = """
SELECT *, strftime(payment_date, '%Y-%m') AS charge_month FROM ({schedule}) s
"""
