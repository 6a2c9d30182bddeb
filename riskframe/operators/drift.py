"""How far predictors moved between two snapshot months, and how balances did."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.operators.ordering import running_totals
from riskframe.spec import CREDIT, PortfolioSpec


def month_number(spec: PortfolioSpec = CREDIT) -> Column:
    """Months since year 0, so that the month before is one less, across years too."""
    return 12 * F.col(spec.year_col) + F.col(spec.month_col)


def _two_months(rows: DataFrame, year: int, month: int, spec: PortfolioSpec) -> DataFrame:
    """The rows of a month and the one before, with ``current`` 1 or 0."""
    now = 12 * year + month
    number = month_number(spec)
    return rows.where(number.isin(now, now - 1)).withColumn("current", (number == now).cast("long"))


def predictor_drift(active: DataFrame, year: int, month: int, spec: PortfolioSpec = CREDIT) -> DataFrame:
    """(predictor, missing_base, missing_current, drift) for every predictor, against the month before.

    Drift lies in 0 to 1.  For categories it is half the sum of the differences
    between the shares of each value, with NULL and "" as one value; for numbers,
    the largest difference between the shares of values up to any number.  It is
    NULL where a month has nothing to divide by, as missing shares are.

    Equal values are counted before anything is ordered, and the running totals
    are cut into slices, so no task holds a month or a predictor.
    """
    text, number = F.col("text"), F.col("number")
    cells = [F.struct(F.lit(c).alias("predictor"), F.nullif(F.col(c), F.lit("")).alias("text"), F.lit(None).cast("double").alias("number"))
             for c in spec.categorical_predictors]
    cells += [F.struct(F.lit(c).alias("predictor"), F.lit(None).cast("string").alias("text"), F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")).alias("number"))
              for c in spec.numeric_predictors]
    long = _two_months(active, year, month, spec).select("current", F.inline(F.array(*cells)))
    counts = long.groupBy("predictor", "text", "number").agg(F.sum(1 - F.col("current")).alias("base"), F.sum("current").alias("current")).persist()
    try:
        missing = text.isNull() & number.isNull()
        share = lambda c: F.try_divide(F.coalesce(F.sum(F.when(missing, F.col(c))), F.lit(0)), F.sum(c))
        shares = counts.groupBy("predictor").agg(share("base").alias("missing_base"), share("current").alias("missing_current"),
                                                 F.sum("base").alias("all_base"), F.sum("current").alias("all_current"))
        apart = lambda a, b, all_a, all_b: F.abs(F.try_divide(F.col(a), F.col(all_a)) - F.try_divide(F.col(b), F.col(all_b)))
        categories = counts.where(F.col("predictor").isin(*spec.categorical_predictors)).join(F.broadcast(shares), "predictor")
        categories = categories.groupBy("predictor").agg((F.sum(apart("base", "current", "all_base", "all_current")) / 2).alias("drift"))
        sums = running_totals(counts.where(number.isNotNull()).select("predictor", "number", "base", "current"), ["predictor"], ["number"], ["base", "current"], totals=True)
        numbers = sums.groupBy("predictor").agg(F.max(apart("cum_base", "cum_current", "total_base", "total_current")).alias("drift"))
        drift = shares.join(F.broadcast(categories.unionByName(numbers)), "predictor", "left").select("predictor", "missing_base", "missing_current", "drift")
        found = {r.predictor: r for r in drift.collect()}
    finally:
        counts.unpersist()
    rows = [tuple(found[c]) if c in found else (c, None, None, None) for c in spec.predictors]
    return active.sparkSession.createDataFrame(rows, "predictor string, missing_base double, missing_current double, drift double")


MOVEMENTS = ("nueva", "aumento", "disminucion", "sin_cambio", "cerrada", "ausente")


def balance_bridge(trusted: DataFrame, year: int, month: int, spec: PortfolioSpec = CREDIT) -> DataFrame:
    """(movimiento, obligaciones, saldo_anterior, saldo_actual): how the active balance moved since the month before.

    An obligation is active in a month if any of its rows there is; its balance is
    the largest of those rows, 0 without one.  All six movements are always
    listed, and their sums are the active balances of both months.
    """
    is_open, now, balance = ~F.col(spec.closed_col), F.col("current") == 1, F.col(spec.balance_col)
    largest = lambda side: F.coalesce(F.max(F.when(is_open & side, balance)), F.lit(0.0))
    per = _two_months(trusted, year, month, spec).groupBy(F.trim(spec.key_col).alias("key")).agg(
        F.max(is_open & ~now).alias("before"), F.max(is_open & now).alias("after"), F.max(now).alias("there"),
        largest(~now).alias("saldo_anterior"), largest(now).alias("saldo_actual"))
    change = F.col("saldo_actual") - F.col("saldo_anterior")
    kind = (F.when(F.col("after") & ~F.col("before"), "nueva").when(F.col("after") & (change > 0), "aumento").when(F.col("after") & (change < 0), "disminucion")
            .when(F.col("after"), "sin_cambio").when(F.col("before") & F.col("there"), "cerrada").when(F.col("before"), "ausente"))
    sums = per.groupBy(kind.alias("movimiento")).agg(F.count(F.lit(1)).alias("obligaciones"), F.sum("saldo_anterior").alias("saldo_anterior"), F.sum("saldo_actual").alias("saldo_actual"))
    listed = trusted.sparkSession.createDataFrame([(m,) for m in MOVEMENTS], "movimiento string")
    return listed.join(F.broadcast(sums), "movimiento", "left").fillna({"obligaciones": 0, "saldo_anterior": 0.0, "saldo_actual": 0.0})
