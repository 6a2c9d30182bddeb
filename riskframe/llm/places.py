"""Running totals over rows in seeded order, within groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows that one task sorts at once, about.
ROWS_PER_SLICE = 50_000


def slice_count(rows: DataFrame, rows_per_slice: int = ROWS_PER_SLICE) -> int:
    """How many slices keep a group of all rows in pieces of about ``rows_per_slice``."""
    return rows.count() // rows_per_slice + 1


def running_start(rows: DataFrame, group: str, order: list[Column], size: Column, slices: int, name: str) -> DataFrame:
    """Adds ``name``: the total ``size`` of the rows that stand before a row in its group.

    The order is that of ``slices`` hash slices, and of ``order`` inside each.
    Slices are summed first, so no task needs a whole group; rows move once.
    """
    cut = rows.withColumns({"__slice": F.pmod(F.xxhash64(*order), F.lit(slices)), "__size": size})
    sums = cut.groupBy(group, "__slice").agg(F.sum("__size").alias("__total"))
    before = Window.partitionBy(group).orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(F.col(group).alias("__group"), F.col("__slice").alias("__of"), F.coalesce(F.sum("__total").over(before), F.lit(0)).alias("__before"))
    inside = Window.partitionBy(group, "__slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    placed = cut.withColumn(name, F.coalesce(F.sum("__size").over(inside), F.lit(0)))
    joined = placed.join(sums, F.col(group).eqNullSafe(F.col("__group")) & (F.col("__slice") == F.col("__of")), "left")
    return joined.withColumn(name, (F.col(name) + F.col("__before")).cast("long")).drop("__slice", "__size", "__group", "__of", "__before")
