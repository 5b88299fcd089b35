"""Running totals over a whole table in a global order, without a single-task sort.

The table is range-partitioned on the order columns and stored; every
partition is summed once, the (few) partition totals are accumulated, and each
row's running total is its partition's offset plus a sum inside the partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.session import materialize, work_path


def running_totals(df: DataFrame, order_by: Sequence[str | Column], values: dict[str, str], by: str | None = None) -> DataFrame:
    """Adds, for every ``output: column`` of ``values``, the inclusive running total of the column.

    Totals run over all rows in the order of ``order_by`` and start anew for
    each value of ``by`` (null is a value too). ``output_total`` holds the sum
    over all rows, or over the row's value of ``by``. The columns should order all
    different rows; equal rows are interchangeable. Null values count as 0.
    Also adds ``part`` and ``part_row``, which together name a row. An empty
    table gives an empty result. ``df`` should hold light rows: it is
    shuffled twice and stored once under the session's shared work folder.
    """
    groups = [by] if by else []
    ranged = materialize(
        df.repartitionByRange(*groups, *order_by).withColumn("part", F.spark_partition_id()),
        work_path(df.sparkSession, "ranged"),
    )
    totals = ranged.groupBy("part", *groups).agg(*(F.sum(column).alias(f"{out}_sum") for out, column in values.items()))
    earlier = Window.partitionBy(*groups).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        F.col("part").alias("of_part"),
        *(F.col(g).alias("of_group") for g in groups),
        *(F.coalesce(F.sum(f"{out}_sum").over(earlier), F.lit(0)).alias(f"{out}_before") for out in values),
        *(F.sum(f"{out}_sum").over(Window.partitionBy(*groups)).alias(f"{out}_total") for out in values),
    )
    same = F.col("part") == F.col("of_part")
    if by:
        same = same & F.col(by).eqNullSafe(F.col("of_group"))
    inside = Window.partitionBy("part", *groups).orderBy(*order_by).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    in_part = Window.partitionBy("part", *groups).orderBy(*order_by)
    sums = ranged.select(
        "*",
        *(F.coalesce(F.sum(column).over(inside), F.lit(0)).alias(f"{out}_inside") for out, column in values.items()),
        F.row_number().over(in_part).alias("part_row"),
    )
    return sums.join(offsets, same).select(
        *ranged.columns,
        "part_row",
        *((F.col(f"{out}_before") + F.col(f"{out}_inside")).alias(out) for out in values),
        *(f"{out}_total" for out in values),
    )
