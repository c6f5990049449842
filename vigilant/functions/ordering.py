"""Global row numbering without funnelling a whole group into one task.

``row_number()`` over a window partitioned by customer puts every row of a
customer into one task, and over no partition at all puts the whole table into
one task. When an account can hold a large share of all rows, neither scales.
``with_row_index`` instead range-partitions the rows by the sort key (the range
sampler splits a heavy key across many partitions), numbers rows inside each
partition, and adds the row count of all earlier partitions, taken from a table
with one row per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigilant.session import work_dir


def with_row_index(df: DataFrame, order_cols: list, name: str = "row_index") -> DataFrame:
    """Add ``name``: the 0-based position of each row in the total order ``order_cols``.

    ``order_cols`` must be a total order (unique per row) for the numbering to be
    deterministic. The range-sorted, numbered rows are checkpointed once so that
    partition contents and local positions stay fixed while partition sizes are
    counted and added back; this needs a checkpoint folder on the session.
    """
    cols = df.columns
    if not df.sparkSession.sparkContext.getCheckpointDir():
        work_dir(df.sparkSession, "checkpoint")  # sets the session's folder
    ordered = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
    tagged = ordered.select("*", F.spark_partition_id().alias("_pid"),
                            F.monotonically_increasing_id().alias("_mid"))
    tagged = tagged.checkpoint(eager=True)
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: bounded by the partition count, not the data.
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (tagged.join(F.broadcast(offsets), "_pid")
            .select(*cols, (F.col("_off") + local).alias(name)))


def with_group_position(df: DataFrame, group: str, order_cols: list[str], position: str,
                        previous: dict[str, str]) -> DataFrame:
    """Number the rows of each ``group`` from 1 in the order of ``order_cols``, whatever the group's size.

    ``previous`` maps new columns to those whose value they take from the group's preceding row. Rows are
    range-partitioned, so a large group spreads over many partitions and is numbered within each. What
    precedes a partition comes from a table with a row per partition and group that crosses a border.
    """
    cols = df.columns
    if not df.sparkSession.sparkContext.getCheckpointDir():
        work_dir(df.sparkSession, "checkpoint")  # sets the session's folder
    rows = (df.repartitionByRange(group, *order_cols).withColumn("_pid", F.spark_partition_id())
            .checkpoint(eager=True))
    local = Window.partitionBy("_pid", group).orderBy(*order_cols)
    numbered = rows.select("*", F.row_number().over(local).alias("_n"),
                           *[F.lag(F.struct(c)).over(local).alias(name) for name, c in previous.items()])
    # A group that crosses a border comes first in some partition.
    first = rows.groupBy("_pid").agg(F.min(F.struct(group)).alias("g")).select(F.col("g")[group].alias("_group")).distinct()
    crossing = (rows.join(F.broadcast(first), F.col(group).eqNullSafe(F.col("_group")), "left_semi")
                .groupBy("_pid", group).agg(F.count(F.lit(1)).alias("n"),
                                            F.max(F.struct(*dict.fromkeys([*order_cols, *previous.values()]))).alias("last")))
    before = Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (crossing.select(F.col("_pid").alias("_at"), F.col(group).alias("_group"),
                               F.sum("n").over(before).alias("_before"), F.last("last").over(before).alias("_last"))
               .where("_before IS NOT NULL"))
    return (numbered.join(F.broadcast(offsets), (F.col("_pid") == F.col("_at"))
                          & F.col(group).eqNullSafe(F.col("_group")), "left")
            .select(*cols, (F.col("_n") + F.coalesce("_before", F.lit(0))).alias(position),
                    *[F.when(F.col(name).isNull(), F.col("_last")[c]).otherwise(F.col(name)[c]).alias(name)
                      for name, c in previous.items()]))
