"""Structured Streaming jobs over the payment ledger and the support-ticket feed.

Exactly-once without a transactional table format
-------------------------------------------------
Each job keeps its progress in a checkpoint folder. Its sink writes every
micro-batch to its own folder ``batch_id=N`` with mode overwrite, so a batch
that is replayed after a crash replaces its own earlier output instead of
adding to it: a restart neither loses nor double counts.

Later versions of a payment
---------------------------
Every batch is merged into the current payments (see ``upserts``). The merge
returns each new current version with sign +1 and each one that it replaces with sign
-1; exact re-deliveries change nothing. Every measure is then a sum of signed deltas,
keyed by month, day or customer. Measures that are not sums (distinct customers, latest
date) come from signed per-key counts: a (month, customer) pair counts while its count
of current paid charges is positive.

``vigilant.session.build_session`` selects the RocksDB state store, which keeps
state off the JVM heap.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilant.functions.common import MONEY_SUM, year_month
from vigilant.sources.tables import SCHEMAS
from vigilant.streaming.upserts import (add_up, bucket_of, buckets_in, merge, merge_payments, payment_changes,
                                        read_current_payments, read_kept, read_or_empty, upsert)


def read_stream(spark: SparkSession, path: str, table: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder of Parquet files as a stream with the table's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def run_to_completion(df: DataFrame, checkpoint: str,
                      batch_fn: Callable[[DataFrame, int], None] | None = None,
                      sink_path: str | None = None, output_mode: str = "append") -> None:
    """Process everything available now, with progress kept in ``checkpoint``.

    Either ``batch_fn`` (called once per micro-batch with its id) or a Parquet
    file sink at ``sink_path`` (exactly-once through its own metadata log).
    """
    writer = (df.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
              .trigger(availableNow=True))
    if batch_fn is not None:
        q = writer.foreachBatch(batch_fn).start()
    else:
        q = writer.format("parquet").option("path", sink_path).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def write_batch(df: DataFrame, root: str, batch_id: int, by: list[str] | None = None) -> None:
    """Replace the output of one micro-batch (idempotent under replay), partitioned by the columns ``by``."""
    df.write.mode("overwrite").partitionBy(*(by or [])).parquet(os.path.join(root, f"batch_id={batch_id}"))


def read_batches(spark: SparkSession, root: str, schema, before: int | None = None,
                 only: int | None = None) -> DataFrame:
    """Micro-batch outputs under ``root``: all, those ``before`` a batch id, or ``only`` one (empty when there are none)."""
    columns = spark.createDataFrame([], schema).schema
    names = list(columns.names)
    found = read_or_empty(spark, root, columns.add("batch_id", "long"))
    if before is not None:
        found = found.where(F.col("batch_id") < before)
    if only is not None:
        found = found.where(F.col("batch_id") == only)
    return found.select(*names)


def write_new(df: DataFrame, root: str, batch_id: int, keys: list[str], by: list[str] | None = None) -> None:
    """Write the rows whose keys no earlier batch has written.

    Output is partitioned by ranges of the first key, so a batch is only compared with the ranges that it
    touches, and by the columns ``by``.
    """
    placed = df.withColumn("bucket", bucket_of(F.col(keys[0])))
    earlier = (read_batches(df.sparkSession, root, placed.schema, before=batch_id)
               .where(F.col("bucket").isin(buckets_in(placed))).select(*keys))
    write_batch(placed.join(earlier, keys, "left_anti").select(*placed.columns), root, batch_id, ["bucket", *(by or [])])


def _signed(col, cond=None):
    val = col * F.col("sign")
    return val if cond is None else F.when(cond, val)


def _paid():
    return F.col("payment_status") == "paid"


def _failed():
    return F.col("payment_status") == "failed"


# Current deduplicated payments table

def _invalid():
    return (F.col("payment_id").isNull() | F.col("customer_id").isNull()
            | F.col("payment_date").isNull() | F.col("recorded_at").isNull())


def stream_payments_ingest(stream: DataFrame, out_root: str) -> DataFrame:
    """Quarantine invalid records and keep the latest valid version; returns the current table.

    Valid rows of each batch are merged into the current payments, invalid ones go to
    ``quarantine/batch_id=N``. Late records of any age count.
    """
    quarantine = os.path.join(out_root, "quarantine")

    def batch_fn(df: DataFrame, batch_id: int) -> None:
        write_batch(df.where(_invalid()), quarantine, batch_id)
        merge_payments(df.where(~_invalid()), out_root, batch_id, replaced=[])

    run_to_completion(stream, os.path.join(out_root, "_checkpoint"), batch_fn)
    return read_current_payments(stream.sparkSession, out_root)


# Monthly and daily KPIs with corrections applied

#: What revenue and charge counts need of a payment.
_MEASURED = ["payment_date", "amount", "payment_status"]

_KPI_DELTA = "key string, revenue_paid decimal(22,2), payments_total long, payments_paid long"


def _kpi_job(stream: DataFrame, out_root: str, key, apply: Callable[[DataFrame, int], None]) -> None:
    """Call ``apply`` with each batch's changes per ``key``."""

    def batch_fn(df: DataFrame, batch_id: int) -> None:
        changes = merge_payments(df, out_root, batch_id, _MEASURED)
        agg = (changes.groupBy(key.alias("key"))
               .agg(F.sum(_signed(F.col("amount"), _paid())).cast(MONEY_SUM).alias("revenue_paid"),
                    F.sum("sign").cast("long").alias("payments_total"),
                    F.sum(_signed(F.lit(1), _paid())).cast("long").alias("payments_paid")))
        apply(agg, batch_id)

    run_to_completion(stream, os.path.join(out_root, "_checkpoint"), batch_fn)


def stream_monthly_kpis(stream: DataFrame, out_root: str) -> DataFrame:
    """Monthly paid revenue and charge counts over current payment versions."""
    deltas = os.path.join(out_root, "deltas")
    _kpi_job(stream, out_root, year_month(F.col("payment_date")),
             lambda changed, batch_id: write_batch(changed, deltas, batch_id))
    return (read_batches(stream.sparkSession, deltas, _KPI_DELTA).groupBy(F.col("key").alias("year_month"))
            .agg(F.coalesce(F.sum("revenue_paid"), F.lit(0)).cast(MONEY_SUM).alias("revenue_paid"),
                 F.sum("payments_total").cast("long").alias("payments_total"),
                 F.coalesce(F.sum("payments_paid"), F.lit(0)).cast("long").alias("payments_paid"))
            .where(F.col("payments_total") > 0))


_DAY_DELTA = "day date, attempts long, paid_revenue decimal(22,2), failed long"


def stream_daily_revenue(stream: DataFrame, out_root: str) -> DataFrame:
    """Daily charge attempts, paid revenue and failures over current payment versions."""
    deltas = os.path.join(out_root, "deltas")

    def batch_fn(df: DataFrame, batch_id: int) -> None:
        changes = merge_payments(df, out_root, batch_id, _MEASURED)
        write_batch(changes.groupBy(F.col("payment_date").alias("day"))
                    .agg(F.sum("sign").cast("long").alias("attempts"),
                         F.sum(_signed(F.col("amount"), _paid())).cast(MONEY_SUM)
                         .alias("paid_revenue"),
                         F.sum(_signed(F.lit(1), _failed())).cast("long").alias("failed")),
                    deltas, batch_id)

    run_to_completion(stream, os.path.join(out_root, "_checkpoint"), batch_fn)
    d = read_batches(stream.sparkSession, deltas, _DAY_DELTA)
    return (d.groupBy("day")
            .agg(F.sum("attempts").cast("long").alias("attempts"),
                 F.coalesce(F.sum("paid_revenue"), F.lit(0)).cast(MONEY_SUM).alias("paid_revenue"),
                 F.coalesce(F.sum("failed"), F.lit(0)).cast("long").alias("failed"))
            .where(F.col("attempts") > 0))


_LTV = "customer_id long, paid_amount decimal(22,2), payments long, last_payment_date date"


def stream_customer_ltv(stream: DataFrame, out_root: str) -> DataFrame:
    """Per customer: paid total, current payments and latest payment date.

    Each batch's changes per customer are stored in ``totals`` and added to the rows in ``customers``. A latest
    date only goes back when a payment moves to another date or customer; it is then looked up among all changes.
    """
    totals, table = os.path.join(out_root, "totals"), os.path.join(out_root, "customers")
    date = F.col("payment_date")

    def batch_fn(df: DataFrame, batch_id: int) -> None:
        changes = merge_payments(df, out_root, batch_id)
        write_batch(changes.groupBy("customer_id")
                    .agg(F.coalesce(F.sum(_signed(F.col("amount"), _paid())), F.lit(0)).cast(MONEY_SUM).alias("paid_amount"),
                         F.sum("sign").cast("long").alias("payments"),
                         F.max(F.when(F.col("sign") == 1, date)).alias("last_payment_date"),
                         F.max(F.when(F.col("sign") == -1, date)).alias("replaced_date")), totals, batch_id)
        rows = read_batches(stream.sparkSession, totals, f"{_LTV}, replaced_date date", only=batch_id)
        back = F.col("replaced_date") > F.coalesce("last_payment_date", F.lit("0001-01-01").cast("date"))
        moved, rows = rows.where(back).select("customer_id"), rows.withColumn("looked_up", F.coalesce(back, F.lit(False)))
        if not moved.isEmpty():
            found = _latest_dates(payment_changes(stream.sparkSession, out_root).where(F.col("batch_id") <= batch_id), moved)
            rows = (rows.join(found, F.col("customer_id").eqNullSafe(F.col("_customer")), "left")
                    .withColumn("last_payment_date", F.when(F.col("looked_up"), F.col("_latest"))
                                .otherwise(F.col("last_payment_date"))))
        add_up(rows.select("customer_id", "paid_amount", "payments", "last_payment_date", "looked_up"), table,
               ["customer_id"], bucket_of(F.col("customer_id")), batch_id,
               {"last_payment_date": F.max(F.struct("looked_up", "last_payment_date"))["last_payment_date"],
                "looked_up": F.lit(False)})

    run_to_completion(stream, os.path.join(out_root, "_checkpoint"), batch_fn)
    return read_kept(stream.sparkSession, table, _LTV).drop("bucket").where(F.col("payments") > 0)


def _latest_dates(changes: DataFrame, customers: DataFrame) -> DataFrame:
    """The latest date among the current payments of some customers, as ``_customer`` and ``_latest``."""
    wanted = customers.select(F.col("customer_id").alias("_customer"))
    return (changes.join(wanted, F.col("customer_id").eqNullSafe(F.col("_customer")), "left_semi")
            .groupBy(F.col("customer_id").alias("_customer"), "payment_date").agg(F.sum("sign").alias("n"))
            .where(F.col("n") > 0).groupBy("_customer").agg(F.max("payment_date").alias("_latest")))


_PAYING_DELTA = "year_month string, customer_id long, paid long"


def stream_paying_customers_by_month(stream: DataFrame, out_root: str) -> DataFrame:
    """Exact distinct customers with a current paid charge per month."""
    deltas = os.path.join(out_root, "deltas")

    def batch_fn(df: DataFrame, batch_id: int) -> None:
        changes = merge_payments(df, out_root, batch_id, ["customer_id", "payment_date", "payment_status"])
        write_batch(changes.where(_paid())
                    .groupBy(year_month(F.col("payment_date")).alias("year_month"), "customer_id")
                    .agg(F.sum("sign").cast("long").alias("paid")),
                    deltas, batch_id)

    run_to_completion(stream, os.path.join(out_root, "_checkpoint"), batch_fn)
    d = read_batches(stream.sparkSession, deltas, _PAYING_DELTA)
    return (d.groupBy("year_month", "customer_id").agg(F.sum("paid").alias("paid"))
            .where(F.col("paid") > 0)
            .groupBy("year_month")
            .agg(F.count("customer_id").cast("long").alias("paying_customers")))


# Alerts and flags

_ALERT_SCHEMA = ("payment_id long, customer_id long, payment_date date, amount decimal(12,2), "
                 "alerted_at timestamp_ntz")


def stream_failed_payment_alerts(stream: DataFrame, out_root: str) -> DataFrame:
    """Append one alert per payment the first time it arrives with status exactly 'failed'."""
    alerts = os.path.join(out_root, "alerts")

    def batch_fn(df: DataFrame, batch_id: int) -> None:
        row = F.struct("customer_id", "payment_date", "amount", F.col("recorded_at").alias("alerted_at"))
        first = df.where(_failed()).groupBy("payment_id").agg(F.min_by(row, "recorded_at").alias("first"))
        write_new(first.select("payment_id", "first.*"), alerts, batch_id, ["payment_id"])

    run_to_completion(stream, os.path.join(out_root, "_checkpoint"), batch_fn)
    return read_batches(stream.sparkSession, alerts, _ALERT_SCHEMA)


_LATE_SCHEMA = ("payment_id long, customer_id long, payment_date date, "
                "recorded_at timestamp_ntz, lag_days int")


def stream_late_payments(stream: DataFrame, out_root: str, late_days: int = 3) -> DataFrame:
    """Flag records that reach the ledger ``late_days`` or more after their payment date, once each."""
    flags = os.path.join(out_root, "flags")
    lag = F.datediff(F.to_date("recorded_at"), F.col("payment_date")).cast("int")

    def batch_fn(df: DataFrame, batch_id: int) -> None:
        late = (df.select("payment_id", "customer_id", "payment_date", "recorded_at", lag.alias("lag_days"))
                .where(F.col("lag_days") >= late_days).dropDuplicates(["payment_id", "recorded_at"]))
        write_new(late, flags, batch_id, ["payment_id", "recorded_at"])

    run_to_completion(stream, os.path.join(out_root, "_checkpoint"), batch_fn)
    return read_batches(stream.sparkSession, flags, _LATE_SCHEMA)


# Support tickets

_TICKET_COUNTS = "customer_id long, tickets long, open_tickets long, last_created_date date"


def stream_ticket_counts(stream: DataFrame, out_root: str) -> DataFrame:
    """Per customer: distinct tickets, those not resolved, and the latest ticket date.

    Each batch is merged into ``tickets``, in the buckets of its customers, and upserts
    the rows of these customers in ``counts``.
    """
    spark = stream.sparkSession
    tickets, counts = os.path.join(out_root, "tickets"), os.path.join(out_root, "counts")
    bucket = bucket_of(F.col("customer_id"))

    def batch_fn(df: DataFrame, batch_id: int) -> None:
        arrived = df.dropDuplicates(["ticket_id"])
        touched = arrived.select(F.col("customer_id").alias("_touched")).distinct()
        changed = (upsert(arrived, tickets, "ticket_id", bucket, batch_id).join(touched, F.col("customer_id").eqNullSafe(F.col("_touched")), "left_semi")
                   .groupBy("customer_id")
                   .agg(F.count(F.lit(1)).cast("long").alias("tickets"),
                        F.count_if(~F.coalesce(F.col("resolved_flag"), F.lit(False)))
                        .cast("long").alias("open_tickets"),
                        F.max("created_date").alias("last_created_date")))
        upsert(changed, counts, "customer_id", bucket, batch_id)

    run_to_completion(stream, os.path.join(out_root, "_checkpoint"), batch_fn)
    return read_kept(spark, counts, _TICKET_COUNTS).drop("bucket")


# Monthly KPIs finalised after a lateness allowance

_WATERMARKED_SCHEMA = ("year_month string, revenue_paid decimal(22,2), payments_total long, "
                       "payments_paid long, payments_failed long")


def stream_monthly_kpis_watermarked(stream: DataFrame, out_root: str,
                                    lateness_months: int = 1) -> DataFrame:
    """Monthly KPIs of settled charges, each month emitted once when it is final.

    Only settled outcomes count: the first 'paid' or 'failed' record of each
    payment_id (pending versions are superseded later). The event time of a
    record is the last day of its payment month and the watermark trails the
    latest event time seen by ``31 x lateness_months`` days. As in any Spark
    stream, a batch works with the watermark reached by the batches before it: a
    month's row is appended in the first batch whose watermark is past the
    month's last day, and records of that month arriving in later batches are
    dropped.
    """
    settled = (stream.where(_paid() | _failed())
               .withColumn("event_time", F.to_timestamp(F.last_day("payment_date")))
               .withWatermark("event_time", f"{31 * lateness_months} days")
               .dropDuplicatesWithinWatermark(["payment_id"]))
    monthly = (settled.groupBy("event_time")
               .agg(F.coalesce(F.sum(F.when(_paid(), F.col("amount"))), F.lit(0)).cast(MONEY_SUM)
                    .alias("revenue_paid"),
                    F.count(F.lit(1)).cast("long").alias("payments_total"),
                    F.count_if(_paid()).cast("long").alias("payments_paid"),
                    F.count_if(_failed()).cast("long").alias("payments_failed"))
               .select(year_month(F.col("event_time")).alias("year_month"), "revenue_paid",
                       "payments_total", "payments_paid", "payments_failed"))
    sink = os.path.join(out_root, "final")
    run_to_completion(monthly, os.path.join(out_root, "_checkpoint"), sink_path=sink)
    return stream.sparkSession.read.schema(_WATERMARKED_SCHEMA).parquet(sink)


# Batch-wise merges driven by the same machinery

def payments_upsert(stream: DataFrame, target_root: str) -> DataFrame:
    """Merge arriving batches of payment records into the current payments table.

    After every batch, the table has the latest version per payment_id of all records so
    far. The result depends neither on how rows are split into batches nor on their order.
    """
    run_to_completion(stream, os.path.join(target_root, "_checkpoint"),
                      lambda df, batch_id: merge_payments(df, target_root, batch_id, replaced=[]))
    return read_current_payments(stream.sparkSession, target_root)


_KPIS = ("year_month string, revenue_paid decimal(22,2), payments_total long, payments_paid long, "
         "churned_customers long")


def monthly_kpi_refresh(stream: DataFrame, subscriptions: DataFrame, out_root: str) -> DataFrame:
    """Keep the monthly payment KPI table current as payment records arrive.

    Each batch is added to the rows of its months in ``kpis``, which have the
    cancellations per month attached.
    """
    table = os.path.join(out_root, "kpis")
    churn = (subscriptions.where(F.col("cancellation_date").isNotNull())
             .groupBy(year_month(F.col("cancellation_date")).alias("year_month"))
             .agg(F.count(F.lit(1)).alias("churned")))

    def total(kept: DataFrame, changed: DataFrame) -> DataFrame:
        return (kept.unionByName(changed).groupBy("year_month", "bucket")
                .agg(F.coalesce(F.sum("revenue_paid"), F.lit(0)).cast(MONEY_SUM).alias("revenue_paid"),
                     F.sum("payments_total").cast("long").alias("payments_total"),
                     F.coalesce(F.sum("payments_paid"), F.lit(0)).cast("long").alias("payments_paid"))
                .join(churn, "year_month", "left")
                .withColumn("churned_customers", F.coalesce("churned", F.lit(0)).cast("long")).drop("churned"))

    def refresh(changed: DataFrame, batch_id: int) -> None:
        rows = changed.withColumnRenamed("key", "year_month").withColumn("churned_customers", F.lit(0).cast("long"))
        merge(rows, table, _year_of(F.col("year_month")), batch_id, total)

    _kpi_job(stream, out_root, year_month(F.col("payment_date")), refresh)
    return read_kept(stream.sparkSession, table, _KPIS).drop("bucket").where(F.col("payments_total") > 0)


def _year_of(month: Column) -> Column:
    """A month's bucket."""
    return F.coalesce(F.left(month, F.lit(4)).cast("long"), F.lit(-1).cast("long"))
