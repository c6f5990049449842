"""Data-quality audits of the raw tables: nulls, invalid categories, broken keys,
repeats, contradictory statuses and dates, and prices that disagree with the rules.

Values are compared exactly as stored: case, spaces and Unicode form matter.
"""

from __future__ import annotations

import datetime as dt
import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from vigilant.functions.common import (AGE_GROUPS, CHANNELS, CONTRACT_LENGTHS, ISSUE_TYPES,
                                       MONEY, OBS_END, PAYMENT_STATUSES, REGIONS, SLA_DAYS,
                                       SUBSCRIPTION_STATUSES, UPSELL_TYPES, distinct_customers,
                                       upsell_list_price)
from vigilant.operators.rules import rule_fee
from vigilant.sources.tables import ALL_TABLES, SCHEMAS, Tables

# The per-group helpers below run in Python workers; ship them with the task
# rather than requiring the package to be installed on every executor.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Allowed value set of each categorical column, by column name.
VALUE_SETS = {
    "region": REGIONS,
    "age_group": AGE_GROUPS,
    "acquisition_channel": CHANNELS,
    "status": SUBSCRIPTION_STATUSES,
    "payment_status": PAYMENT_STATUSES,
    "issue_type": ISSUE_TYPES,
    "upsell_type": UPSELL_TYPES,
    "contract_length_months": CONTRACT_LENGTHS,
}


def _tables(t: Tables, names=ALL_TABLES):
    return [(n, getattr(t, n)) for n in names if getattr(t, n) is not None]


def data_quality_report(t: Tables) -> DataFrame:
    """Per table and column: stored rows, nulls and values outside the allowed set.

    One aggregation pass per table computes every column's counts at once; the
    one-row result is then unpivoted into one row per column.
    """
    parts = []
    for name, df in _tables(t):
        aggs = [F.count(F.lit(1)).alias("rows")]
        cells = []
        for i, c in enumerate(df.columns):
            aggs.append(F.count_if(F.col(c).isNull()).alias(f"n{i}"))
            allowed = VALUE_SETS.get(c)
            if allowed is None:
                aggs.append(F.lit(0).cast("long").alias(f"i{i}"))
            else:
                aggs.append(F.count_if(F.col(c).isNotNull() & ~F.col(c).isin(allowed))
                            .alias(f"i{i}"))
            cells.append(F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("null_count"),
                                  F.col(f"i{i}").alias("invalid_count")))
        one = df.agg(*aggs)
        parts.append(one.select(F.lit(name).alias("table_name"), "rows",
                                F.inline(F.array(*cells))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "column_name", F.col("rows").cast("long"),
                      F.col("null_count").cast("long"), F.col("invalid_count").cast("long"))


FOREIGN_KEYS = [
    ("subscriptions", "customer_id", "customers", "customer_id"),
    ("installations", "customer_id", "customers", "customer_id"),
    ("support_tickets", "customer_id", "customers", "customer_id"),
    ("upsells", "customer_id", "customers", "customer_id"),
    ("payments", "customer_id", "customers", "customer_id"),
    ("fee_quotes", "customer_id", "customers", "customer_id"),
    ("install_forecasts", "installation_id", "installations", "installation_id"),
]


def referential_integrity_report(t: Tables) -> DataFrame:
    """For each foreign key: child rows, rows with a NULL key, rows pointing to no parent."""
    parts = []
    for child, ccol, parent, pcol in FOREIGN_KEYS:
        cdf, pdf = getattr(t, child), getattr(t, parent)
        if cdf is None or pdf is None:
            continue
        keys = pdf.select(F.col(pcol).alias("_k")).where(F.col("_k").isNotNull()).distinct() \
            .withColumn("_hit", F.lit(1))
        j = cdf.select(F.col(ccol).alias("_k")).join(keys, "_k", "left")
        parts.append(j.agg(
            F.count(F.lit(1)).cast("long").alias("child_rows"),
            F.count_if(F.col("_k").isNull()).cast("long").alias("null_keys"),
            F.count_if(F.col("_k").isNotNull() & F.col("_hit").isNull()).cast("long")
            .alias("orphan_rows"))
            .select(F.lit(child).alias("child_table"), F.lit(ccol).alias("child_column"),
                    F.lit(parent).alias("parent_table"), "child_rows", "null_keys",
                    "orphan_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def subscription_status_audit(t: Tables) -> DataFrame:
    """Subscriptions whose status contradicts the cancellation date, or with impossible dates."""
    s, c = F.col("status"), F.col("cancellation_date")
    issue = (F.when(~s.isin(SUBSCRIPTION_STATUSES) | s.isNull(), "unknown_status")
             .when((s == "cancelled") & c.isNull(), "cancelled_without_date")
             .when((s == "active") & c.isNotNull(), "active_with_date")
             .when(c < F.col("start_date"), "cancel_before_start"))
    return (t.subscriptions.select("subscription_id", "customer_id", "status", "start_date",
                                   "cancellation_date", issue.alias("issue"))
            .where(F.col("issue").isNotNull()))


def installation_sla_audit(t: Tables, sla_days: int = SLA_DAYS) -> DataFrame:
    """Installations whose recorded delay or SLA flag disagrees with their dates and the SLA."""
    d, flag = F.col("installation_delay_days"), F.col("over_sla_flag")
    done, sched = F.col("completed_date"), F.col("scheduled_date")
    pending = done.isNull() & d.isNull() & flag.isNull()
    issue = (F.when(sched.isNull() | done.isNull() | d.isNull() | flag.isNull(), "incomplete")
             .when(F.datediff(done, sched) != d, "delay_mismatch")
             .when(flag != (d > sla_days), "flag_mismatch"))
    return (t.installations.where(~pending)
            .select("installation_id", "customer_id", "installation_delay_days", "over_sla_flag",
                    issue.alias("issue"))
            .where(F.col("issue").isNotNull()))


def duplicate_records_report(t: Tables) -> DataFrame:
    """Per table: stored rows, distinct whole rows and distinct non-null first-column values.

    Rows are first grouped on all columns (repeats collapse map-side), then one
    aggregation over the groups gives all three counts.
    """
    parts = []
    for name, df in _tables(t):
        first = df.columns[0]
        groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(groups.agg(
            F.sum("_n").cast("long").alias("rows"),
            F.count(F.lit(1)).cast("long").alias("distinct_rows"),
            F.count_distinct(first).cast("long").alias("distinct_keys"))
            .select(F.lit(name).alias("table_name"),
                    F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
                    "distinct_rows", "distinct_keys"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def cancellation_window_violations(t: Tables, obs_end: dt.date = OBS_END) -> DataFrame:
    """Subscriptions cancelled before the 30-day minimum or after their contract window."""
    months = distinct_customers(t.customers.select("customer_id", "contract_length_months")) \
        .where(F.col("contract_length_months").isNotNull())
    s = (t.subscriptions.where(F.col("start_date").isNotNull()
                               & F.col("cancellation_date").isNotNull())
         .join(months, "customer_id", "inner")
         .select("subscription_id", "customer_id", "cancellation_date",
                 F.date_add("start_date", 30).alias("earliest_cancel_date"),
                 F.least(F.lit(obs_end), F.date_add("start_date",
                                                    F.col("contract_length_months") * 30))
                 .alias("latest_cancel_date")))
    v = (F.when(F.col("cancellation_date") < F.col("earliest_cancel_date"), "too_early")
         .when(F.col("cancellation_date") > F.col("latest_cancel_date"), "too_late"))
    return s.withColumn("violation", v).where(F.col("violation").isNotNull())


def canonical_form(values: pd.Series) -> pd.Series:
    """NFC, Unicode white space trimmed at both ends, case folded."""
    return values.map(lambda v: None if v is None
                      else unicodedata.normalize("NFC", v).strip().casefold())


CATEGORY_COLUMNS = [
    ("customers", "region"), ("customers", "acquisition_channel"),
    ("fee_quotes", "region"), ("fee_quotes", "acquisition_channel"),
    ("subscriptions", "status"), ("payments", "payment_status"),
    ("support_tickets", "issue_type"), ("upsells", "upsell_type"),
]


def category_variants_report(t: Tables) -> DataFrame:
    """Stored category spellings outside the allowed sets, with the value each maps to.

    Rows are first counted per distinct stored value (map-side), so the light
    normalisation runs once per distinct spelling, in a vectorised pandas UDF,
    and never per row.
    """
    from pyspark.sql.functions import pandas_udf

    @pandas_udf(StringType())
    def fold(values: pd.Series) -> pd.Series:
        return canonical_form(values)

    spark = t.customers.sparkSession
    members = spark.createDataFrame(
        [(col, v, canonical_form(pd.Series([v]))[0]) for _, col in CATEGORY_COLUMNS
         for v in VALUE_SETS[col]], "column_name string, canonical_value string, _key string")
    members = members.dropDuplicates(["column_name", "canonical_value"])
    parts = []
    for table, col in CATEGORY_COLUMNS:
        df = getattr(t, table)
        if df is None:
            continue
        parts.append(df.where(F.col(col).isNotNull() & ~F.col(col).isin(VALUE_SETS[col]))
                     .groupBy(F.col(col).alias("stored_value"))
                     .agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
                             "stored_value", "rows"))
    variants = parts[0]
    for p in parts[1:]:
        variants = variants.unionByName(p)
    keyed = variants.withColumn("_key", fold(F.col("stored_value")))
    out = keyed.join(F.broadcast(members), ["column_name", "_key"], "left")
    return out.select("table_name", "column_name", "stored_value", "canonical_value",
                      F.col("rows").cast("long"))


def fee_quote_pricing_audit(t: Tables) -> DataFrame:
    """Each subscription's fee against the rule price of the customer's latest quote."""
    latest = (t.fee_quotes.groupBy("customer_id")
              .agg(F.max(F.struct("quoted_at", "quote_id", "base_fee", "region",
                                  "acquisition_channel")).alias("q"))
              .select("customer_id", F.col("q.quote_id").alias("quote_id"),
                      rule_fee(F.col("q.base_fee"), F.col("q.region"),
                               F.col("q.acquisition_channel")).alias("quoted_fee"))
              .where(F.col("quoted_fee").isNotNull()))
    return (t.subscriptions.where(F.col("monthly_fee").isNotNull())
            .select("subscription_id", "customer_id", "monthly_fee")
            .join(latest, "customer_id", "inner")
            .select("subscription_id", "customer_id", "quote_id", "quoted_fee", "monthly_fee",
                    (F.col("monthly_fee") - F.col("quoted_fee")).cast("decimal(13,2)")
                    .alias("fee_diff")))


def upsell_fee_audit(t: Tables) -> DataFrame:
    """Add-on purchases whose recorded fee is missing, of unknown type, or off the list price."""
    u = t.upsells.dropDuplicates(["upsell_id"])
    lst = upsell_list_price(F.col("upsell_type"))
    issue = (F.when(lst.isNull(), "unknown_type")
             .when(F.col("upsell_monthly_fee").isNull(), "missing_fee")
             .when(F.col("upsell_monthly_fee") != lst, "price_differs"))
    return (u.select("upsell_id", "customer_id", "upsell_type",
                     F.col("upsell_monthly_fee").cast(MONEY).alias("recorded_fee"),
                     lst.alias("list_fee"), issue.alias("issue"))
            .where(F.col("issue").isNotNull()))


def dataset_summary(t: Tables) -> DataFrame:
    """One-row sanity summary: stored row counts and headline rates as unrounded fractions.

    Churn here is the stored status 'cancelled', not the cancellation date. Each
    table contributes a narrow tagged projection and one aggregation computes all
    measures.
    """
    names = ["customers", "subscriptions", "installations", "support_tickets", "upsells",
             "payments"]

    def part(df, tag, flag=None, delay=None):
        return df.select(F.lit(tag).alias("_t"),
                         (flag if flag is not None else F.lit(None)).cast("int").alias("_flag"),
                         (delay if delay is not None else F.lit(None)).cast("int").alias("_delay"),
                         F.lit(None).cast("boolean").alias("_key"))

    def keys(df, tag):
        return (df.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
                .select(F.lit(tag).alias("_t"), F.lit(None).cast("int").alias("_flag"),
                        F.lit(None).cast("int").alias("_delay"), F.lit(True).alias("_key")))

    rows = (part(t.customers, "customers")
            .unionByName(part(t.subscriptions, "subscriptions",
                              flag=(F.col("status") == "cancelled")))
            .unionByName(part(t.installations, "installations",
                              delay=F.col("installation_delay_days")))
            .unionByName(part(t.support_tickets, "support_tickets"))
            .unionByName(part(t.upsells, "upsells"))
            .unionByName(part(t.payments, "payments"))
            .unionByName(keys(t.customers, "k_customers"))
            .unionByName(keys(t.support_tickets, "k_tickets"))
            .unionByName(keys(t.upsells, "k_upsells")))
    tag = F.col("_t")
    one = rows.agg(*[F.count_if(tag == n).alias(f"{n}_rows") for n in names],
                   F.sum("_flag").alias("_cancelled"), F.avg("_delay").alias("avg_delay_days"),
                   F.count_if(tag == "k_customers").alias("_nc"),
                   F.count_if(tag == "k_tickets").alias("_tc"),
                   F.count_if(tag == "k_upsells").alias("_uc"))
    den = F.nullif(F.col("_nc"), F.lit(0))
    return one.select(*[F.col(f"{n}_rows").cast("long") for n in names],
                      (F.col("_cancelled") / F.nullif(F.col("subscriptions_rows"), F.lit(0)))
                      .cast("double").alias("churn_rate"),
                      F.col("avg_delay_days").cast("double"),
                      (F.col("_tc") / den).cast("double").alias("ticket_customer_rate"),
                      (F.col("_uc") / den).cast("double").alias("upsell_customer_rate"))


# Reference SQL (DuckDB dialect).

def _in_list(values) -> str:
    return ", ".join(f"'{v}'" if isinstance(v, str) else str(v) for v in values)


def data_quality_report_sql() -> str:
    parts = []
    for name in ALL_TABLES:
        for c in SCHEMAS[name].fieldNames():
            allowed = VALUE_SETS.get(c)
            inv = (f"COUNT(*) FILTER (WHERE {c} IS NOT NULL AND {c} NOT IN ({_in_list(allowed)}))"
                   if allowed else "0")
            parts.append(f"SELECT '{name}' AS table_name, '{c}' AS column_name, "
                         f"CAST(COUNT(*) AS BIGINT) AS rows, "
                         f"CAST(COUNT(*) - COUNT({c}) AS BIGINT) AS null_count, "
                         f"CAST({inv} AS BIGINT) AS invalid_count FROM {name}")
    return "\nUNION ALL\n".join(parts)


REFERENTIAL_INTEGRITY_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS child_table, '{cc}' AS child_column, '{p}' AS parent_table,
  CAST(COUNT(*) AS BIGINT) AS child_rows, CAST(COUNT(*) - COUNT(x.{cc}) AS BIGINT) AS null_keys,
  CAST(COUNT(*) FILTER (WHERE x.{cc} IS NOT NULL AND NOT EXISTS
       (SELECT 1 FROM {p} y WHERE y.{pc} = x.{cc})) AS BIGINT) AS orphan_rows
FROM {c} x""" for c, cc, p, pc in FOREIGN_KEYS)

SUBSCRIPTION_STATUS_AUDIT_SQL = """
SELECT * FROM (
  SELECT subscription_id, customer_id, status, start_date, cancellation_date,
    CASE WHEN status IS NULL OR status NOT IN ('active', 'cancelled') THEN 'unknown_status'
         WHEN status = 'cancelled' AND cancellation_date IS NULL THEN 'cancelled_without_date'
         WHEN status = 'active' AND cancellation_date IS NOT NULL THEN 'active_with_date'
         WHEN cancellation_date < start_date THEN 'cancel_before_start' END AS issue
  FROM subscriptions) x WHERE issue IS NOT NULL
"""

INSTALLATION_SLA_AUDIT_SQL = """
SELECT * FROM (
  SELECT installation_id, customer_id, installation_delay_days, over_sla_flag,
    CASE WHEN scheduled_date IS NULL OR completed_date IS NULL OR installation_delay_days IS NULL
              OR over_sla_flag IS NULL THEN 'incomplete'
         WHEN completed_date - scheduled_date <> installation_delay_days THEN 'delay_mismatch'
         WHEN over_sla_flag <> (installation_delay_days > {sla}) THEN 'flag_mismatch' END AS issue
  FROM installations
  WHERE NOT (completed_date IS NULL AND installation_delay_days IS NULL
             AND over_sla_flag IS NULL)) x
WHERE issue IS NOT NULL
"""

DUPLICATE_RECORDS_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{n}' AS table_name, CAST((SELECT COUNT(*) FROM {n}) AS BIGINT) AS rows,
  CAST((SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {n})) AS BIGINT) AS distinct_rows,
  CAST((SELECT COUNT(DISTINCT {SCHEMAS[n].fieldNames()[0]}) FROM {n}) AS BIGINT) AS distinct_keys"""
    for n in ALL_TABLES)

CANCELLATION_WINDOW_VIOLATIONS_SQL = """
SELECT * FROM (
  SELECT subscription_id, customer_id, cancellation_date, earliest_cancel_date,
         latest_cancel_date,
         CASE WHEN cancellation_date < earliest_cancel_date THEN 'too_early'
              WHEN cancellation_date > latest_cancel_date THEN 'too_late' END AS violation
  FROM (SELECT s.subscription_id, s.customer_id, s.cancellation_date,
               CAST(s.start_date + 30 AS DATE) AS earliest_cancel_date,
               CAST(least(DATE '{obs_end}', s.start_date + 30 * c.contract_length_months) AS DATE)
                 AS latest_cancel_date
        FROM subscriptions s JOIN (SELECT DISTINCT customer_id, contract_length_months
                                   FROM customers WHERE contract_length_months IS NOT NULL) c
          ON s.customer_id = c.customer_id
        WHERE s.start_date IS NOT NULL AND s.cancellation_date IS NOT NULL) a) b
WHERE violation IS NOT NULL
"""

FEE_QUOTE_PRICING_AUDIT_SQL = """
WITH q AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id
                   ORDER BY quoted_at DESC, quote_id DESC) AS rn FROM fee_quotes) x WHERE rn = 1),
p AS (
  SELECT q.customer_id, q.quote_id,
    CAST(round_even(CASE WHEN r.adj IS NOT NULL AND c.adj IS NOT NULL AND base_fee IS NOT NULL
      THEN least(greatest(CAST(base_fee AS DECIMAL(24,10)) + r.adj + c.adj, 19.90), 69.90) END, 2)
      AS DECIMAL(12,2)) AS quoted_fee
  FROM q
  LEFT JOIN (VALUES ('Madrid', 2.5), ('Barcelona', 2.0), ('País Vasco', 1.5), ('Valencia', 1.0),
                    ('Canarias', 0.5), ('Andalucía', 0.0), ('Galicia', -0.5)) r(name, adj)
    ON q.region = r.name
  LEFT JOIN (VALUES ('Partner', 0.8), ('In-store', 0.3), ('Phone', 0.0), ('Web', -0.5),
                    ('Referral', -1.0)) c(name, adj)
    ON q.acquisition_channel = c.name)
SELECT s.subscription_id, s.customer_id, p.quote_id, p.quoted_fee, s.monthly_fee,
       CAST(s.monthly_fee - p.quoted_fee AS DECIMAL(13,2)) AS fee_diff
FROM subscriptions s JOIN p ON s.customer_id = p.customer_id
WHERE s.monthly_fee IS NOT NULL AND p.quoted_fee IS NOT NULL
"""

UPSELL_FEE_AUDIT_SQL = """
SELECT * FROM (
  SELECT u.upsell_id, u.customer_id, u.upsell_type, u.upsell_monthly_fee AS recorded_fee,
         CAST(lp.price AS DECIMAL(12,2)) AS list_fee,
         CASE WHEN lp.price IS NULL THEN 'unknown_type'
              WHEN u.upsell_monthly_fee IS NULL THEN 'missing_fee'
              WHEN u.upsell_monthly_fee <> lp.price THEN 'price_differs' END AS issue
  FROM (SELECT DISTINCT * FROM upsells) u
  LEFT JOIN (VALUES ('Indoor Camera', 4.99), ('Outdoor Camera', 6.99), ('Extra Sensors', 3.49),
                    ('Smoke Detector', 2.99), ('Premium Monitoring', 7.99)) lp(upsell_type, price)
    ON u.upsell_type = lp.upsell_type) x
WHERE issue IS NOT NULL
"""

DATASET_SUMMARY_SQL = """
SELECT CAST((SELECT COUNT(*) FROM customers) AS BIGINT) AS customers_rows,
       CAST((SELECT COUNT(*) FROM subscriptions) AS BIGINT) AS subscriptions_rows,
       CAST((SELECT COUNT(*) FROM installations) AS BIGINT) AS installations_rows,
       CAST((SELECT COUNT(*) FROM support_tickets) AS BIGINT) AS support_tickets_rows,
       CAST((SELECT COUNT(*) FROM upsells) AS BIGINT) AS upsells_rows,
       CAST((SELECT COUNT(*) FROM payments) AS BIGINT) AS payments_rows,
       (SELECT COUNT(*) FILTER (WHERE status = 'cancelled') / NULLIF(COUNT(*), 0)
        FROM subscriptions) AS churn_rate,
       (SELECT AVG(installation_delay_days) FROM installations) AS avg_delay_days,
       (SELECT COUNT(DISTINCT customer_id) FROM support_tickets)
         / NULLIF((SELECT COUNT(DISTINCT customer_id) FROM customers), 0) AS ticket_customer_rate,
       (SELECT COUNT(DISTINCT customer_id) FROM upsells)
         / NULLIF((SELECT COUNT(DISTINCT customer_id) FROM customers), 0) AS upsell_customer_rate
"""
