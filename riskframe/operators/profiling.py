"""Profiling of a raw (all-string) table: summary, missing values, duplicates, cardinality.

Every report is one aggregation pass with map-side partial aggregation, so its
shuffle carries per-partition partial results, never raw rows (except the
duplicate count, whose exact grouping needs the full non-sensitive row).
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.parsing import is_blank
from riskframe.spec import CREDIT, PortfolioSpec


def _pairs(cols: Sequence[str], value=lambda c: F.col(c)):
    """Array of (column, value) structs, for unpivoting several columns in one pass."""
    return F.array(*[F.struct(F.lit(c).alias("column"), value(c).cast("string").alias("value")) for c in cols])


def table_summary(df: DataFrame, expected: Sequence[str], cutoff: _dt.date = CREDIT.cutoff) -> DataFrame:
    """(metric, value) rows: rows, columns, expected_columns_match, cut_off_date."""
    return _summary(df.agg(F.count(F.lit(1)).alias("__rows")), df.columns, expected, cutoff)


def _summary(counted: DataFrame, columns: Sequence[str], expected: Sequence[str], cutoff: _dt.date) -> DataFrame:
    metrics = [
        ("rows", F.col("__rows").cast("string")),
        ("columns", F.lit(str(len(columns)))),
        ("expected_columns_match", F.lit("true" if list(columns) == list(expected) else "false")),
        ("cut_off_date", F.lit(str(cutoff))),
    ]
    return counted.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("metric"), value.alias("value")) for name, value in metrics
    ])))


def _blank_counts(cols: Sequence[str]) -> list:
    return [F.count(F.lit(1)).alias("__rows"), *[F.count_if(is_blank(c)).alias(c) for c in cols]]


def null_profile(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """(column, null_count, null_pct): NULL or blank text counts as missing."""
    cols = list(df.columns if cols is None else cols)
    return _null_shares(df.agg(*_blank_counts(cols)), cols)


def _null_shares(counted: DataFrame, cols: Sequence[str]) -> DataFrame:
    return counted.unpivot("__rows", list(cols), "column", "null_count").select(
        "column",
        F.col("null_count").cast("bigint").alias("null_count"),
        F.coalesce(F.try_divide(F.col("null_count"), F.col("__rows")), F.lit(0.0)).cast("double").alias("null_pct"),
    )


def column_reports(df: DataFrame, expected: Sequence[str], categories: Sequence[str], cutoff: _dt.date = CREDIT.cutoff) -> dict[str, DataFrame]:
    """The reports ``summary``, ``nulls`` and ``cardinality`` of all columns.

    Counts share one pass.  Sketches take another: together with them, the counts
    would leave generated code.
    """
    counted = df.sparkSession.createDataFrame(df.agg(*_blank_counts(df.columns)).collect())
    return {"summary": _summary(counted, df.columns, expected, cutoff), "nulls": _null_shares(counted, df.columns),
            "cardinality": cardinality_approx(df, categories)}


def duplicate_count(df: DataFrame, ignore: Sequence[str] = CREDIT.sensitive_columns) -> DataFrame:
    """One row: duplicate_rows = sum over groups of equal rows (ignoring ``ignore``) of size - 1."""
    cols = [c for c in df.columns if c not in set(ignore)]
    groups = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    return groups.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows"))


def cardinality_exact(df: DataFrame, cols: Sequence[str] = CREDIT.profiled_categories) -> DataFrame:
    """(column, distinct_count) of non-NULL values, for the listed columns present."""
    present = [c for c in cols if c in df.columns]
    pairs = df.select(F.inline(_pairs(present))).where(F.col("value").isNotNull())
    distinct = pairs.groupBy("column", "value").count()
    counted = distinct.groupBy("column").agg(F.count(F.lit(1)).alias("distinct_count"))
    order = F.array_position(F.array(*[F.lit(c) for c in present]), F.col("column"))
    return counted.orderBy(order).select("column", "distinct_count")


def cardinality_approx(df: DataFrame, cols: Sequence[str] = CREDIT.profiled_categories, rsd: float = 0.05) -> DataFrame:
    """(column, approx_distinct) from HyperLogLog++ sketches (mergeable, fixed size)."""
    present = [c for c in cols if c in df.columns]
    if not present:
        return df.sparkSession.createDataFrame([], "column string, approx_distinct bigint")
    sketches = df.agg(*[F.approx_count_distinct(c, rsd).alias(c) for c in present])
    return sketches.unpivot([], present, "column", "approx_distinct").select(
        "column", F.col("approx_distinct").cast("bigint")
    )


def value_counts(df: DataFrame, cols: Sequence[str], numeric: Sequence[str] = ()) -> DataFrame:
    """(column, value, count) per listed column; NULL is a value.

    Ordered by column (as listed), count descending, then value ascending with
    NULL first; columns in ``numeric`` sort their values as numbers.
    """
    structs = [
        F.struct(
            F.lit(i).alias("pos"), F.lit(c).alias("column"), F.col(c).cast("string").alias("value"),
            (F.col(c).cast("double") if c in numeric else F.lit(None).cast("double")).alias("num"),
        )
        for i, c in enumerate(cols)
    ]
    exploded = df.select(F.inline(F.array(*structs)))
    counted = exploded.groupBy("pos", "column", "value", "num").agg(F.count(F.lit(1)).alias("count"))
    return counted.orderBy(
        "pos", F.desc("count"), F.asc_nulls_first("num"), F.asc_nulls_first("value")
    ).select("column", "value", "count")


def unknown_codes(df: DataFrame, known: dict = CREDIT.known_codes) -> DataFrame:
    """(column, value, count) of stripped values outside each column's known code list."""
    structs = [
        F.struct(F.lit(i).alias("pos"), F.lit(c).alias("column"), F.trim(F.col(c)).alias("value"))
        for i, c in enumerate(known)
    ]
    exploded = df.select(F.inline(F.array(*structs)))
    unknown = F.lit(False)
    for c, codes in known.items():
        unknown = unknown | ((F.col("column") == c) & ~F.coalesce(F.col("value").isin(list(codes)), F.lit(False)))
    counted = exploded.where(unknown).groupBy("pos", "column", "value").agg(F.count(F.lit(1)).alias("count"))
    return counted.orderBy("pos", F.desc("count"), F.asc_nulls_first("value")).select("column", "value", "count")


#: A stored profile: one row per column, with sketches that can be merged.
SKETCHES = "column string, registros bigint, faltantes bigint, values binary, quantiles binary"


def column_sketches(rows: DataFrame, spec: PortfolioSpec = CREDIT) -> DataFrame:
    """Rows, missing values (NULL or "") and sketches of the distinct values and, for numbers, the quantiles of each column.

    Distinct counts are within about 3%, ranks of quantiles within 1%, however many profiles are merged.
    """
    columns = [c for c in spec.raw_columns if c not in (spec.year_col, spec.month_col)]
    numbers = (spec.days_col, *spec.amount_columns)
    value = lambda c: F.nullif(F.col(c).cast("string"), F.lit(""))
    sums = [F.struct(F.lit(c).alias("column"), F.count(F.lit(1)).alias("registros"), F.count_if(value(c).isNull()).alias("faltantes"),
                     F.hll_sketch_agg(value(c), 13).alias("values"),
                     (F.kll_sketch_agg_double(F.col(c).cast("double"), 600) if c in numbers else F.lit(None).cast("binary")).alias("quantiles")) for c in columns]
    return rows.agg(F.array(*sums).alias("columns")).select(F.inline("columns"))


def sketch_report(profiles: DataFrame, spec: PortfolioSpec = CREDIT) -> DataFrame:
    """The profiles of all months, and one of all rows that is merged from them (``es_total``)."""
    total = profiles.groupBy("column").agg(F.sum("registros").alias("registros"), F.sum("faltantes").alias("faltantes"), F.hll_union_agg("values").alias("values"),
                                           F.kll_merge_agg_double("quantiles").alias("quantiles"))
    none = {c: F.lit(None).cast("int") for c in (spec.year_col, spec.month_col)}
    both = profiles.withColumn("es_total", F.lit(False)).unionByName(total.withColumns({"es_total": F.lit(True), **none}))
    has_values = F.col("column").isin(spec.days_col, *spec.amount_columns) & (F.col("faltantes") < F.col("registros"))
    quantile = lambda p: F.when(has_values, F.kll_sketch_get_quantile_double("quantiles", F.lit(p)))
    return both.select("es_total", spec.year_col, spec.month_col, "column", "registros", "faltantes", F.hll_sketch_estimate("values").alias("distintos"),
                       quantile(0.5).alias("p50"), quantile(0.95).alias("p95"))
