"""Delete the data of customers who left long ago."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilant.functions.common import OBS_END
from vigilant.session import work_dir
from vigilant.sources.tables import Tables, read_table, table_path, write_table

#: Account for receipts that belong to no customer.
HOUSE_ACCOUNT = 1


class NotPurged(RuntimeError):
    """A written table still holds data of a former customer."""


def former_customers(subscriptions: DataFrame, as_of: dt.date, keep_days: int) -> DataFrame:
    """Customers whose subscriptions all ended more than ``keep_days`` before ``as_of``."""
    ended = F.coalesce(F.col("cancellation_date") < F.date_sub(F.lit(as_of), keep_days), F.lit(False))
    return (subscriptions.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
            .agg(F.every(ended).alias("ended")).where("ended").select("customer_id"))


def purge_former_customers(t: Tables, target_root: str, as_of: dt.date = OBS_END, keep_days: int = 365) -> DataFrame:
    """Write all tables to ``target_root`` without former customers; returns the rows read, removed and kept of each.

    Their payments stay, as revenue must not change, but pass to the house account. Everything else is written as
    stored. The written tables are read back, and the job fails if they still hold a former customer or one of
    their installations. ``target_root`` must not be where the tables are read from. A rerun replaces the tables.
    """
    spark = t.subscriptions.sparkSession
    kept = work_dir(spark, "former_customers")
    keys = {"customer_id": former_customers(t.subscriptions, as_of, keep_days)}
    keys["installation_id"] = t.installations.join(keys["customer_id"], "customer_id", "left_semi").select("installation_id")
    for key, ids in keys.items():
        write_table(ids, os.path.join(kept, key), "parquet")
        keys[key] = spark.read.schema(ids.schema).parquet(os.path.join(kept, key))

    report = []
    for name, stored in t.items():
        key = "installation_id" if name == "install_forecasts" else "customer_id"
        former, moved = keys[key], 0
        if name == "payments":
            former = former.where(F.col(key) != HOUSE_ACCOUNT)
            moved = stored.join(former, key, "left_semi").count()
            result = stored.join(former.withColumn("gone", F.lit(True)), key, "left").withColumn(
                key, F.when(F.col("gone"), F.lit(HOUSE_ACCOUNT).cast("long")).otherwise(F.col(key))).select(stored.columns)
        else:
            result = stored.join(former, key, "left_anti").select(stored.columns)
        write_table(result, table_path(target_root, name), "parquet")
        written = read_table(spark, target_root, name)
        if not written.join(former, key, "left_semi").isEmpty():
            raise NotPurged(name)
        before, after = stored.count(), written.count()
        report.append((name, before, before - after, moved, after))
    return spark.createDataFrame(report, "table_name string, rows_read long, rows_removed long, rows_anonymized long, "
                                         "rows_written long")


# The same report as DuckDB SQL.
PURGE_FORMER_CUSTOMERS_SQL = """
WITH former AS (SELECT customer_id FROM subscriptions GROUP BY customer_id
                HAVING bool_and(COALESCE(cancellation_date < DATE '{as_of}' - {keep_days}, FALSE))),
n AS (""" + " UNION ALL ".join(
    f"SELECT '{name}' AS t, COUNT(*) AS n, COUNT(*) FILTER (customer_id IN (FROM former)) AS f FROM {name}"
    for name in ("customers", "subscriptions", "installations", "support_tickets", "upsells", "payments", "fee_quotes")
) + """ UNION ALL SELECT 'install_forecasts', COUNT(*), COUNT(*) FILTER (installation_id IN (
  SELECT installation_id FROM installations WHERE customer_id IN (FROM former))) FROM install_forecasts)
SELECT t, n, CASE WHEN t = 'payments' THEN 0 ELSE f END, CASE WHEN t = 'payments' THEN f ELSE 0 END,
       CASE WHEN t = 'payments' THEN n ELSE n - f END FROM n
"""
