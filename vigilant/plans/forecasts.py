"""How planned installation visits turned out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilant.functions.common import SLA_DAYS, year_month
from vigilant.operators.rules import installation_sla
from vigilant.sources.tables import Tables


def install_forecast_accuracy(t: Tables, sla_days: int = SLA_DAYS) -> DataFrame:
    """Per month scheduled: error of the last forecast delay in days, and how many SLA breaches it foresaw.

    Forecasts become whole days by the same rule as planned visits. Installations without a usable
    forecast or a recorded delay are left out.
    """
    usable = t.install_forecasts.where(F.col("raw_delay_days").isNotNull() & ~F.isnan("raw_delay_days"))
    latest = usable.groupBy("installation_id").agg(
        F.max(F.struct("forecast_at", "forecast_id", "scheduled_date", "raw_delay_days")).alias("last")).select(
            "installation_id", "last.*")
    predicted = installation_sla(latest, sla_days).select(
        "installation_id", F.col("installation_delay_days").alias("predicted"), F.col("over_sla_flag").alias("foreseen"))
    actual = F.col("installation_delay_days")
    error, breach = F.col("predicted") - actual, actual > sla_days
    return (t.installations.where(actual.isNotNull()).join(predicted, "installation_id")
            .groupBy(year_month(F.col("scheduled_date")).alias("year_month"))
            .agg(F.count(F.lit(1)).alias("installations"), F.avg(error).alias("mean_error"),
                 F.avg(F.abs(error)).alias("mean_abs_error"), F.count_if(breach).alias("breaches"),
                 F.count_if("foreseen").alias("predicted_breaches"),
                 F.count_if(breach & F.col("foreseen")).alias("caught_breaches")))


# The same result as DuckDB SQL.
INSTALL_FORECAST_ACCURACY_SQL = """
WITH f AS (SELECT installation_id, round_even(greatest(0, least(30, raw_delay_days)), 0) AS predicted
           FROM install_forecasts WHERE raw_delay_days IS NOT NULL AND NOT isnan(raw_delay_days)
           QUALIFY row_number() OVER (PARTITION BY installation_id ORDER BY forecast_at DESC, forecast_id DESC) = 1),
b AS (SELECT strftime(scheduled_date, '%Y-%m') AS m, predicted AS p, installation_delay_days AS a
      FROM installations JOIN f USING (installation_id) WHERE installation_delay_days IS NOT NULL)
SELECT m AS year_month, COUNT(*) AS installations, AVG(p - a) AS mean_error, AVG(abs(p - a)) AS mean_abs_error,
       COUNT(*) FILTER (WHERE a > {sla}) AS breaches, COUNT(*) FILTER (WHERE p > {sla}) AS predicted_breaches,
       COUNT(*) FILTER (WHERE a > {sla} AND p > {sla}) AS caught_breaches
FROM b GROUP BY m
"""
