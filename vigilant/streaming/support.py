"""Streams that bring support tickets and payments together."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilant.functions.common import year_month
from vigilant.streaming.payments import read_batches, run_to_completion, write_batch, write_new

_TICKET = "ticket_id long, customer_id long, created_date date, issue_type string"
_CHARGE = "payment_id long, customer_id long, payment_date date, amount decimal(12,2)"
_FLAG = ("ticket_id long, payment_id long, customer_id long, created_date date, issue_type string, "
         "payment_date date, amount decimal(12,2)")


def tickets_near_failed_charges(tickets: DataFrame, charges: DataFrame, days: int) -> DataFrame:
    """Pairs of a ticket and a charge of the same customer at most ``days`` before it.

    Rows meet by customer and period of more than ``days`` days, so a customer with a long history is
    spread over many join keys.
    """
    def period(date: Column) -> Column:
        return F.floor(F.unix_date(date) / (days + 1))

    near = tickets.withColumn("_period", F.explode(F.array(period(F.col("created_date")) - 1,
                                                           period(F.col("created_date")))))
    return (near.join(charges.withColumn("_period", period(F.col("payment_date"))), ["customer_id", "_period"])
            .where(F.datediff("created_date", "payment_date").between(0, days))
            .select("ticket_id", "payment_id", "customer_id", "created_date", "issue_type", "payment_date", "amount"))


def _months(rows: DataFrame, first: Column, last: Column) -> list[str]:
    """The months that the rows' date ranges touch."""
    months = F.sequence(F.trunc(first, "month"), F.trunc(last, "month"), F.expr("INTERVAL 1 MONTH"))
    return [r.month for r in rows.select(F.explode(months).alias("month")).distinct()
            .select(year_month(F.col("month")).alias("month")).collect()]


def stream_tickets_after_failed_charge(tickets: DataFrame, payments: DataFrame, out_root: str,
                                       days: int = 30) -> DataFrame:
    """Flag each ticket of a customer who had a failed charge at most ``days`` days before.

    Both streams run in one job. New tickets and new failed charges are kept by month, and each is matched with
    what the other side has had so far, so either may come first, however late. A batch reads
    only the months within reach of its own rows. A charge counts by its first row with status exactly 'failed',
    whatever follows. Repeated rows add nothing, and a repeated batch replaces its own output.
    """
    spark = tickets.sparkSession
    sides = {"ticket": tickets, "payment": payments}
    both = [side.select(*[F.struct(*sides[name].columns).alias(name) if side is sides[name]
                          else F.lit(None).cast(sides[name].select(F.struct(*sides[name].columns)).schema[0].dataType)
                          .alias(name) for name in sides]) for side in sides.values()]
    paths = {name: os.path.join(out_root, name) for name in ("tickets", "charges", "flags")}

    def seen(name: str, schema: str, batch_id: int, months: list[str]) -> DataFrame:
        kept = read_batches(spark, paths[name], f"{schema}, month string", before=batch_id)
        return kept.where(F.col("month").isin(months)).drop("month")

    def flag(df: DataFrame, batch_id: int) -> None:
        arrived = df.where("ticket IS NOT NULL").select("ticket.*").dropDuplicates(["ticket_id"]).select(
            "ticket_id", "customer_id", "created_date", "issue_type", year_month(F.col("created_date")).alias("month"))
        failed = (df.where("payment.payment_status = 'failed'").groupBy("payment.payment_id")
                  .agg(F.min_by("payment", "payment.recorded_at").alias("first")).select(
                      "payment_id", "first.customer_id", "first.payment_date", "first.amount",
                      year_month(F.col("first.payment_date")).alias("month")))
        write_new(arrived, paths["tickets"], batch_id, ["ticket_id"], by=["month"])
        write_new(failed, paths["charges"], batch_id, ["payment_id"], by=["month"])
        new_tickets = read_batches(spark, paths["tickets"], _TICKET, only=batch_id)
        new_charges = read_batches(spark, paths["charges"], _CHARGE, only=batch_id)
        created, paid = F.col("created_date"), F.col("payment_date")
        charges = seen("charges", _CHARGE, batch_id, _months(new_tickets, F.date_sub(created, days), created))
        earlier = seen("tickets", _TICKET, batch_id, _months(new_charges, paid, F.date_add(paid, days)))
        write_batch(tickets_near_failed_charges(new_tickets, charges.unionByName(new_charges), days)
                    .unionByName(tickets_near_failed_charges(earlier, new_charges, days)), paths["flags"], batch_id)

    run_to_completion(both[0].unionByName(both[1]), os.path.join(out_root, "_checkpoint"), flag)
    return read_batches(spark, paths["flags"], _FLAG)
