"""Exact positions and running totals within ordered groups, without one task per group.

A window ``PARTITION BY group ORDER BY ...`` sends a whole group to one task; a
run's test set or a feature's training values can be a single huge group.  Here
rows are range-partitioned on (group, order) into bounded slices, each slice
computes its local running totals, and a small table of per-slice totals (one
row per slice and group it touches, so about slices + groups rows) supplies
each slice's offset.  The sliced rows are checkpointed to the session's
checkpoint folder so both uses see one slice assignment.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.session import ensure_checkpoint_dir


def _sort_key(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _null_safe_on(left: DataFrame, right: DataFrame, pairs) -> Column:
    cond = F.lit(True)
    for lname, rname in pairs:
        cond = cond & left[lname].eqNullSafe(right[rname])
    return cond


def running_totals(df: DataFrame, group_cols: Sequence[str], order: Sequence, values: Sequence[str] = (),
                   partitions: int | None = None, totals: bool = False) -> DataFrame:
    """Adds ``position`` (1-based) and inclusive running sums ``cum_<v>`` within each group.

    With ``totals``, also ``group_rows`` and ``total_<v>`` of the whole group.
    They come from the per-slice totals, so no row is joined on its group alone.

    ``order`` holds column names or sort expressions.  Rows tied on the full
    order get distinct positions in an arbitrary order; add a unique
    tie-breaker when positions of tied rows matter.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    group_cols = list(group_cols)
    values = list(values)
    order_keys = [_sort_key(o) for o in order]
    # Slices are numbered by the task that holds them; the numbered rows are
    # checkpointed so the per-slice totals and the local running totals are
    # computed from one and the same assignment, even if a task is retried.
    ensure_checkpoint_dir(spark)
    ranged = df.repartitionByRange(n, *[F.col(g) for g in group_cols], *order_keys).withColumn(
        "__slice", F.spark_partition_id()).checkpoint(eager=True)
    local_w = Window.partitionBy("__slice", *group_cols).orderBy(*order_keys).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    local = ranged.select(
        "*",
        F.count(F.lit(1)).over(local_w).alias("__lpos"),
        *[F.sum(v).over(local_w).alias(f"__lcum_{v}") for v in values],
    )
    slices = ranged.groupBy("__slice", *group_cols).agg(
        F.count(F.lit(1)).alias("__n"), *[F.sum(v).alias(f"__t_{v}") for v in values]
    )
    before = Window.partitionBy(*group_cols).orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    renamed = {g: f"__og{i}" for i, g in enumerate(group_cols)}
    group_w = Window.partitionBy(*group_cols)
    whole = [F.sum("__n").over(group_w).alias("group_rows"),
             *[F.sum(f"__t_{v}").over(group_w).alias(f"total_{v}") for v in values]] if totals else []
    offsets = slices.select(
        F.col("__slice").alias("__oslice"), *[F.col(g).alias(renamed[g]) for g in group_cols],
        F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off_n"),
        *[F.coalesce(F.sum(f"__t_{v}").over(before), F.lit(0)).alias(f"__off_{v}") for v in values],
        *whole,
    )
    on = _null_safe_on(local, offsets, [("__slice", "__oslice")] + [(g, renamed[g]) for g in group_cols])
    joined = local.join(offsets, on, "inner")
    return joined.select(
        *[F.col(c) for c in df.columns],
        (F.col("__lpos") + F.col("__off_n")).alias("position"),
        *[(F.col(f"__lcum_{v}") + F.col(f"__off_{v}")).alias(f"cum_{v}") for v in values],
        *(["group_rows", *[f"total_{v}" for v in values]] if totals else []),
    )


def exact_percentiles(df: DataFrame, group_cols: Sequence[str], value_col: str, ps: Sequence[float],
                      names: Sequence[str]) -> DataFrame:
    """Per group, the smallest non-NULL, non-NaN value v with at least a share p of values <= v.

    The same result as ``percentile_disc``, but no group is held in one task:
    equal values are counted first, ``running_totals`` adds up the counts, and
    the value that covers position ceil(p * n) is picked.
    """
    v = F.col(value_col).cast("double")
    clean = df.select(*group_cols, v.alias("value")).where(v.isNotNull() & ~F.isnan(v))
    return counted_percentiles(clean.groupBy(*group_cols, "value").agg(F.count(F.lit(1)).alias("rows")), group_cols, ps, names)


def counted_percentiles(counted: DataFrame, group_cols: Sequence[str], ps: Sequence[float], names: Sequence[str]) -> DataFrame:
    """``exact_percentiles`` of values that are already counted: one row per group and ``value``, with its ``rows``."""
    group_cols = list(group_cols)
    ranked = running_totals(counted, group_cols, ["value"], ["rows"], totals=True)

    def covers(p: float) -> Column:
        at = F.greatest(F.ceil(F.col("total_rows") * F.lit(float(p))), F.lit(1))
        return (F.col("cum_rows") >= at) & (F.col("cum_rows") - F.col("rows") < at)

    return ranked.groupBy(*group_cols).agg(*[
        F.max(F.when(covers(p), F.col("value"))).alias(name) for p, name in zip(ps, names)
    ])
