"""Column expressions and small building blocks shared by every job.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation; nothing calls back into Python per row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(12, 2)
MONEY_SUM = DecimalType(22, 2)

# End of the observation window of the data set.
OBS_END = dt.date(2025, 12, 31)
OBS_START = dt.date(2024, 1, 1)

# Monthly list price of each add-on type (exact text match).
UPSELL_LIST_PRICES = {
    "Indoor Camera": "4.99",
    "Outdoor Camera": "6.99",
    "Extra Sensors": "3.49",
    "Smoke Detector": "2.99",
    "Premium Monitoring": "7.99",
}

# Fee adjustment of each customer region, added to the base fee.
REGION_FEE_ADJUSTMENTS = {
    "Madrid": 2.5,
    "Barcelona": 2.0,
    "País Vasco": 1.5,
    "Valencia": 1.0,
    "Canarias": 0.5,
    "Andalucía": 0.0,
    "Galicia": -0.5,
}

# Fee adjustment of each acquisition channel, added to the base fee.
CHANNEL_FEE_ADJUSTMENTS = {
    "Partner": 0.8,
    "In-store": 0.3,
    "Phone": 0.0,
    "Web": -0.5,
    "Referral": -1.0,
}

# Allowed values of the categorical columns.
REGIONS = ["Madrid", "Barcelona", "Valencia", "Andalucía", "País Vasco", "Galicia", "Canarias"]
AGE_GROUPS = ["18-24", "25-34", "35-44", "45-54", "55+"]
CHANNELS = ["Web", "Phone", "Partner", "In-store", "Referral"]
SUBSCRIPTION_STATUSES = ["active", "cancelled"]
PAYMENT_STATUSES = ["paid", "failed", "pending"]
ISSUE_TYPES = ["App/Login", "False Alarm", "Sensor Issue", "Installation Follow-up", "Billing",
               "Connectivity"]
UPSELL_TYPES = list(UPSELL_LIST_PRICES)
CONTRACT_LENGTHS = [24, 36]

FEE_FLOOR = 19.90
FEE_CEILING = 69.90
SLA_DAYS = 7
CYCLE_DAYS = 30


def lookup(mapping: dict, key: Column, value_type=None) -> Column:
    """Exact-match lookup of ``key`` in a literal map; NULL for an unknown or NULL key."""
    pairs = []
    for k, v in mapping.items():
        val = F.lit(v)
        if value_type is not None:
            val = val.cast(value_type)
        pairs += [F.lit(k), val]
    return F.try_element_at(F.create_map(*pairs), key)


def upsell_list_price(upsell_type: Column) -> Column:
    """List monthly price of an add-on type as decimal(12,2); NULL when unknown."""
    return lookup(UPSELL_LIST_PRICES, upsell_type, MONEY)


def pct(numerator: Column, denominator: Column) -> Column:
    """100 x a / b rounded to 2 places half away from zero, for counts a, b >= 0.

    Computed exactly in integers, floor((20000 a + b) / (2 b)) / 100, so that the
    result does not depend on how an engine rounds binary floats. NULL when b is 0.
    """
    a = numerator.cast("long")
    b = denominator.cast("long")
    return F.when(b > 0, _exact_div(a * 20000 + b, b * 2) / F.lit(100.0)).cast("double")


def round_half_up_avg(total: Column, count: Column) -> Column:
    """Mean of integers rounded to 2 places half away from zero, exactly (non-negative input)."""
    a = total.cast("long")
    b = count.cast("long")
    return F.when(b > 0, _exact_div(a * 200 + b, b * 2) / F.lit(100.0)).cast("double")


def pct_sql(a: str, b: str) -> str:
    """The same rate as ``pct`` written as SQL text, for reference queries."""
    return (f"CAST(CASE WHEN {b} > 0 THEN ((20000 * CAST({a} AS BIGINT) + {b}) // (2 * {b}))"
            f" / 100.0 END AS DOUBLE)")


def _exact_div(x: Column, y: Column) -> Column:
    """Integer floor division of non-negative longs, without a detour through floats."""
    return F.call_function("div", x, y)


def clamp(x: Column, lo: float, hi: float) -> Column:
    """Bound x to [lo, hi]; NULL stays NULL (least/greatest alone would return a bound)."""
    return F.when(x.isNotNull(), F.least(F.greatest(x, F.lit(lo)), F.lit(hi)))


def sigmoid(z: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def year_month(d: Column) -> Column:
    """yyyy-MM text of a date."""
    return F.date_format(d, "yyyy-MM")


def churned_flag(cancellation_date: Column) -> Column:
    """1 when a cancellation date is set, else 0 (also for a missing subscription)."""
    return F.when(cancellation_date.isNotNull(), 1).otherwise(0).cast("int")


def delay_bucket(delay: Column, suffix: str = "") -> Column:
    """Bucket a delay: at most 2, at most 5, anything else (NULL included). Dash is U+2013."""
    return (F.when(delay <= 2, F.lit("0–2" + suffix))
            .when(delay <= 5, F.lit("3–5" + suffix))
            .otherwise(F.lit("6+" + suffix)))


def sum_or_zero(x: Column) -> Column:
    """Decimal sum as decimal(22,2); 0.00 over no non-null values."""
    return F.coalesce(F.sum(x), F.lit(0)).cast(MONEY_SUM)


def sum_null_if_any_null(x: Column) -> Column:
    """Sum that is NULL when any input is NULL (or when there is no row)."""
    return F.when(F.count_if(x.isNull()) == 0, F.sum(x)).cast(MONEY_SUM)


def current_payments(payments: DataFrame) -> DataFrame:
    """Latest version of every payment: per payment_id the row with the greatest recorded_at.

    Rows tied on (payment_id, recorded_at) are identical copies, so any one of them
    stands for the group. The ``row_number() == 1`` filter lets Spark insert a
    map-side group limit before the shuffle, so stale versions and re-deliveries are
    dropped before they cross the network.
    """
    w = Window.partitionBy("payment_id").orderBy(F.col("recorded_at").desc())
    return (payments.withColumn("_version", F.row_number().over(w))
            .where(F.col("_version") == 1)
            .drop("_version"))


def distinct_customers(customers: DataFrame) -> DataFrame:
    """One row per customer_id; repeated customer rows are exact copies."""
    return customers.dropDuplicates(["customer_id"])


def add_days(d: Column, days: Column | int) -> Column:
    return F.date_add(d, days if isinstance(days, Column) else F.lit(days))
