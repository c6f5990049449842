"""Declared schemas of the raw tables and the readers and writers that use them.

Tables are read with their declared schema, never inferred, so a file whose
columns or types drift fails the load instead of silently changing a report.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DateType, DecimalType, DoubleType, IntegerType,
                               LongType, StringType, StructField, StructType, TimestampNTZType)

_MONEY = DecimalType(12, 2)


def _schema(*cols) -> StructType:
    return StructType([StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, StructType] = {
    "customers": _schema(
        ("customer_id", LongType()), ("signup_date", DateType()), ("region", StringType()),
        ("age_group", StringType()), ("acquisition_channel", StringType()),
        ("contract_length_months", IntegerType())),
    "subscriptions": _schema(
        ("subscription_id", LongType()), ("customer_id", LongType()), ("start_date", DateType()),
        ("monthly_fee", _MONEY), ("status", StringType()), ("cancellation_date", DateType())),
    "installations": _schema(
        ("installation_id", LongType()), ("customer_id", LongType()),
        ("scheduled_date", DateType()), ("completed_date", DateType()),
        ("installation_delay_days", IntegerType()), ("over_sla_flag", BooleanType()),
        ("first_time_success_flag", BooleanType())),
    "support_tickets": _schema(
        ("ticket_id", LongType()), ("customer_id", LongType()), ("created_date", DateType()),
        ("issue_type", StringType()), ("resolved_flag", BooleanType()),
        ("resolution_time_hours", DoubleType())),
    "upsells": _schema(
        ("upsell_id", LongType()), ("customer_id", LongType()), ("upsell_type", StringType()),
        ("upsell_date", DateType()), ("upsell_monthly_fee", _MONEY)),
    "payments": _schema(
        ("payment_id", LongType()), ("customer_id", LongType()), ("payment_date", DateType()),
        ("amount", _MONEY), ("payment_status", StringType()),
        ("recorded_at", TimestampNTZType())),
    "fee_quotes": _schema(
        ("quote_id", LongType()), ("customer_id", LongType()), ("region", StringType()),
        ("acquisition_channel", StringType()), ("base_fee", DoubleType()),
        ("quoted_at", TimestampNTZType())),
    "install_forecasts": _schema(
        ("forecast_id", LongType()), ("installation_id", LongType()),
        ("scheduled_date", DateType()), ("raw_delay_days", DoubleType()),
        ("forecast_at", TimestampNTZType())),
}

CORE_TABLES = ["customers", "subscriptions", "installations", "support_tickets", "upsells",
               "payments"]
ALL_TABLES = CORE_TABLES + ["fee_quotes", "install_forecasts"]


class Tables:
    """The bundle of raw tables every job reads from.

    Tables can be given as DataFrames or, through ``loader``, read on first use,
    so a job only lists and checks the files of the tables it actually touches.
    """

    def __init__(self, customers=None, subscriptions=None, installations=None,
                 support_tickets=None, upsells=None, payments=None, fee_quotes=None,
                 install_forecasts=None, *, loader=None):
        given = dict(zip(ALL_TABLES, [customers, subscriptions, installations, support_tickets,
                                      upsells, payments, fee_quotes, install_forecasts]))
        self.__dict__["_frames"] = {n: df for n, df in given.items() if df is not None}
        self.__dict__["_loader"] = loader

    def __getattr__(self, name: str):
        if name not in ALL_TABLES:
            raise AttributeError(name)
        frames = self.__dict__["_frames"]
        if name not in frames:
            loader = self.__dict__["_loader"]
            frames[name] = loader(name) if loader is not None else None
        return frames[name]

    def items(self):
        for name in ALL_TABLES:
            df = getattr(self, name)
            if df is not None:
                yield name, df


class SchemaMismatch(ValueError):
    pass


def check_schema(name: str, df: DataFrame) -> DataFrame:
    """Fail when a stored table's columns or types differ from the declared schema."""
    expected = [(f.name, f.dataType) for f in SCHEMAS[name].fields]
    actual = [(f.name, f.dataType) for f in df.schema.fields]
    if expected != actual:
        raise SchemaMismatch(f"{name}: expected {expected}, found {actual}")
    return df


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    return os.path.join(root, f"{name}.{fmt}") if fmt == "parquet" else os.path.join(root, name)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in the storage that ``path`` names, or Spark's default one."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()).exists(found)


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one table by name with its declared schema."""
    if fmt == "parquet":
        df = spark.read.parquet(table_path(root, name, fmt))
        return check_schema(name, df)
    if fmt == "csv":
        return read_csv_table(spark, os.path.join(root, name), name)
    raise ValueError(f"unknown format {fmt!r}")


def load_tables(spark: SparkSession, root: str, fmt: str = "parquet",
                names: list[str] | None = None) -> Tables:
    """The raw tables under ``root`` (``<name>.parquet`` or a CSV folder), read on first use.

    Optional tables that are absent come back as None.
    """
    if names is None:
        names = [n for n in ALL_TABLES if n in CORE_TABLES or fmt != "parquet"
                 or path_exists(spark, table_path(root, n, fmt))]
    wanted = set(names)
    return Tables(loader=lambda n: read_table(spark, root, n, fmt) if n in wanted else None)


def from_rows(spark: SparkSession, name: str, rows: list) -> DataFrame:
    """Build a typed table from in-memory rows (tuples in schema order or dicts)."""
    return spark.createDataFrame(rows, SCHEMAS[name])


CSV_OPTIONS = {
    "header": "true",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    "encoding": "UTF-8",
    "escape": '"',
    "multiLine": "true",
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

#: Most rows in one CSV file. Text may hold line breaks, so a file cannot be split and one task reads all of it.
CSV_FILE_ROWS = 1_000_000


# Stands for a quoted empty field while parsing, so it is not confused with NULL.
_EMPTY_MARK = "\u0000"


def read_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a CSV folder with a header, with or without a byte-order mark.

    FAILFAST makes a date or number that does not parse fail the load instead of
    becoming NULL, and so does a header that differs from the declared columns or their
    order.
    """
    schema = SCHEMAS[name]
    df = (spark.read.schema(schema).options(**CSV_OPTIONS)
          .option("emptyValue", _EMPTY_MARK)
          .option("mode", "FAILFAST").option("enforceSchema", "false").csv(path))
    # An unquoted empty field is NULL; a quoted empty field ("") is the empty string.
    return df.select(*[
        F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, StringType) else F.col(f.name) for f in schema.fields])


def write_table(df: DataFrame, path: str, fmt: str) -> None:
    """Replace the dataset at ``path`` with ``df`` as Parquet or CSV with a header."""
    writer = df.write.mode("overwrite")
    if fmt == "parquet":
        writer.parquet(path)
    elif fmt == "csv":
        writer.options(**CSV_OPTIONS).option("quoteAll", "false").option("maxRecordsPerFile", CSV_FILE_ROWS).csv(path)
    else:
        raise ValueError(f"unknown format {fmt!r}")


def write_tables(tables: Tables, root: str, fmt: str = "parquet",
                 names: list[str] | None = None) -> dict[str, str]:
    """Write each table to its own folder under ``root``, where ``load_tables`` finds it; returns name -> path."""
    out = {}
    for name, df in tables.items():
        if names is not None and name not in names:
            continue
        path = table_path(root, name, fmt)
        write_table(df, path, fmt)
        out[name] = path
    return out
