"""Portfolio and data-quality reports over the trusted table.

All reports are grouped aggregations with partial (map-side) aggregation, so a
hot key - one borrower may hold a tenth of all rows - costs one partial row per
task, not a straggler.  Shares divide by totals computed in the same plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.risk import delinquency_bucket, in_arrears, is_labelled, pseudonym
from riskframe.functions.parsing import parse_date, parse_int
from riskframe.operators.cleaning import parse_failures
from riskframe.operators.profiling import value_counts
from riskframe.spec import CREDIT, PortfolioSpec


def _money(spec: PortfolioSpec):
    return [
        F.count(F.lit(1)).alias("registros"),
        F.sum(spec.balance_col).alias("saldo_total"),
        F.sum(spec.arrears_col).alias("mora_total"),
    ]


def _with_total(agg: DataFrame, total: DataFrame) -> DataFrame:
    """Attaches a one-row global aggregate to every row (broadcast; the side is one row)."""
    return agg.join(F.broadcast(total), how="inner")


def status_summary(trusted: DataFrame, spec: PortfolioSpec = CREDIT) -> DataFrame:
    """Per closed flag: registros, saldo_total, mora_total and pct_registros (share of all rows)."""
    groups = trusted.groupBy(spec.closed_col).agg(*_money(spec))
    total = groups.agg(F.sum("registros").alias("__all"))
    return _with_total(groups, total).select(
        spec.closed_col, "registros", "saldo_total", "mora_total",
        (F.col("registros") / F.col("__all")).alias("pct_registros"),
    ).orderBy(spec.closed_col)


def active_distributions(active: DataFrame, spec: PortfolioSpec = CREDIT) -> DataFrame:
    """Frequencies of state, sub-state, rating and days past due among active rows."""
    cols = list(spec.status_columns) + [spec.days_col]
    return value_counts(active, cols, numeric=[spec.days_col])


def state_breakdown(active: DataFrame, spec: PortfolioSpec = CREDIT) -> DataFrame:
    """Per (state, sub-state): rows, balance, arrears and mean days past due."""
    return active.groupBy(spec.state_col, spec.substate_col).agg(
        *_money(spec), F.avg(spec.days_col).alias("avg_dias_mora")
    ).orderBy(F.desc("registros"), F.asc_nulls_first(spec.state_col), F.asc_nulls_first(spec.substate_col))


def rating_stats(active: DataFrame, spec: PortfolioSpec = CREDIT, exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """Per rating: rows, mean, median and 95th percentile of days past due, arrears.

    ``exact`` uses ``percentile_disc`` (a per-group map of distinct day values,
    bounded by the few thousand possible day counts); otherwise a mergeable
    quantile sketch of relative rank error 1/``accuracy``.
    """
    days = F.col(spec.days_col)
    if exact:
        p95 = F.expr(f"percentile_disc(0.95) WITHIN GROUP (ORDER BY `{spec.days_col}`)")
        p50 = F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY `{spec.days_col}`)")
    else:
        p50 = F.percentile_approx(days, 0.5, accuracy)
        p95 = F.percentile_approx(days, 0.95, accuracy)
    return active.groupBy(spec.rating_col).agg(
        F.count(F.lit(1)).alias("registros"),
        F.avg(days).alias("avg_dias_mora"),
        p50.cast("int").alias("p50_dias_mora"),
        p95.cast("int").alias("p95_dias_mora"),
        F.sum(spec.arrears_col).alias("mora_total"),
    ).orderBy(F.asc_nulls_first(spec.rating_col))


def aging_report(active: DataFrame, spec: PortfolioSpec = CREDIT) -> DataFrame:
    """Per delinquency bucket: active rows, balance and arrears, ordered by bucket."""
    return active.groupBy(delinquency_bucket(spec.days_col, spec).alias(spec.bucket_col)).agg(
        *_money(spec)
    ).orderBy(spec.bucket_col)


def aging_by_rating(active: DataFrame, spec: PortfolioSpec = CREDIT) -> DataFrame:
    """Cross-tab of rating and delinquency bucket: rows, balance, arrears."""
    return active.groupBy(
        spec.rating_col, delinquency_bucket(spec.days_col, spec).alias(spec.bucket_col)
    ).agg(*_money(spec)).orderBy(F.asc_nulls_first(spec.rating_col), spec.bucket_col)


def quality_checks(trusted: DataFrame, spec: PortfolioSpec = CREDIT) -> DataFrame:
    """One row: total_rows and eight rule-violation counts; a NULL comparison is no violation."""
    c = F.col
    lo, hi = spec.age_range
    rules = {
        "valor_limite_negativo": c(spec.limit_col) < 0,
        "saldo_negativo": c(spec.balance_col) < 0,
        "mora_negativa": c(spec.arrears_col) < 0,
        "cuota_negativa": c(spec.installment_col) < 0,
        "otorgamiento_posterior_vencimiento": c(spec.origination_col) > c(spec.maturity_col),
        "cancelacion_anterior_otorgamiento": c(spec.cancellation_col) < c(spec.origination_col),
        "edad_fuera_rango_18_100": (c(spec.age_col) < lo) | (c(spec.age_col) > hi),
        "numero_dias_mora_999": c(spec.days_col) == spec.special_days_code,
    }
    return trusted.agg(
        F.count(F.lit(1)).alias("total_rows"),
        *[F.count_if(F.coalesce(rule, F.lit(False))).alias(name) for name, rule in rules.items()],
    )


def exposure_by_segment(active: DataFrame, spec: PortfolioSpec = CREDIT) -> DataFrame:
    """Per (product, purpose): rows, balance, arrears, rows in arrears and their share."""
    return active.groupBy(spec.product_col, spec.purpose_col).agg(
        *_money(spec), F.count_if(in_arrears(spec.days_col, spec)).alias("en_mora")
    ).withColumn("pct_en_mora", F.col("en_mora") / F.col("registros")).orderBy(
        F.asc_nulls_first(spec.product_col), F.asc_nulls_first(spec.purpose_col)
    )


def borrower_concentration(active: DataFrame, k: int = 20, spec: PortfolioSpec = CREDIT) -> DataFrame:
    """The ``k`` borrowers with the largest active balance, pseudonymised, with their share.

    Per-borrower sums use partial aggregation (a hot borrower is combined map-side);
    the top ``k`` is a bounded per-partition top-k merge, never a global sort.
    """
    borrower = F.trim(F.col(spec.borrower_col))
    rows = active.where(F.col(spec.borrower_col).isNotNull())
    per = rows.groupBy(pseudonym(borrower, None).alias("borrower_key")).agg(
        F.count(F.lit(1)).alias("registros"), F.sum(spec.balance_col).alias("saldo_total")
    )
    top = per.orderBy(F.desc_nulls_last("saldo_total"), F.asc("borrower_key")).limit(k)
    total = active.agg(F.sum(spec.balance_col).alias("__total"))
    ranked = _with_total(top, total).withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc_nulls_last("saldo_total"), F.asc("borrower_key")))
    )
    return ranked.select(
        F.col("rank").cast("int"), "borrower_key", "registros", "saldo_total",
        F.try_divide(F.col("saldo_total"), F.col("__total")).alias("pct_saldo"),
    ).orderBy("rank")


def monthly_trend(trusted: DataFrame, spec: PortfolioSpec = CREDIT) -> DataFrame:
    """Per snapshot (year, month): rows, active rows, balance, arrears, rows in arrears."""
    return trusted.groupBy(spec.year_col, spec.month_col).agg(
        F.count(F.lit(1)).alias("registros"),
        F.count_if(~F.col(spec.closed_col)).alias("activos"),
        F.sum(spec.balance_col).alias("saldo_total"),
        F.sum(spec.arrears_col).alias("mora_total"),
        F.count_if(in_arrears(spec.days_col, spec)).alias("en_mora"),
    ).orderBy(F.asc_nulls_first(spec.year_col), F.asc_nulls_first(spec.month_col))


def latest_per_key(trusted: DataFrame, spec: PortfolioSpec = CREDIT) -> DataFrame:
    """One row per stripped obligation number, from its latest (year, month).

    Among different rows of the latest month a hash of the whole row decides, so
    the pick never depends on arrival order.
    """
    dated = trusted.where(F.col(spec.year_col).isNotNull() & F.col(spec.month_col).isNotNull())
    dated = dated.withColumn(spec.key_col, F.trim(F.col(spec.key_col)))
    others = [c for c in dated.columns if c not in (spec.year_col, spec.month_col, spec.key_col)]
    order = [F.desc(spec.year_col), F.desc(spec.month_col), F.xxhash64(*others)]
    w = Window.partitionBy(spec.key_col).orderBy(*order)
    return dated.withColumn("__rn", F.row_number().over(w)).where("__rn = 1").drop("__rn")


def vintage_curve(active: DataFrame, spec: PortfolioSpec = CREDIT) -> DataFrame:
    """Rows, balance and balance 30 or more days past due by cohort and months on book; the special day code is not late."""
    opened, days, balance = F.col(spec.origination_col), F.col(spec.days_col), F.col(spec.balance_col)
    on_book = (12 * (F.col(spec.year_col) - F.year(opened)) + F.col(spec.month_col) - F.month(opened)).cast("long")
    curve = active.groupBy(F.date_format(opened, "yyyy-MM").alias("cosecha"), on_book.alias("meses_en_libros")).agg(
        F.count(F.lit(1)).alias("registros"), F.sum(balance).alias("saldo_total"),
        F.coalesce(F.sum(F.when((days >= 30) & (days != 999), balance)), F.lit(0.0)).alias("saldo_mora_30"))
    return curve.withColumn("pct_saldo_mora_30", F.try_divide("saldo_mora_30", "saldo_total"))


def rating_migration(active: DataFrame, year: int, month: int, spec: PortfolioSpec = CREDIT) -> DataFrame:
    """Counts obligations by their worst rating in the month before and in the given month."""
    number = 12 * F.col(spec.year_col) + F.col(spec.month_col)
    now, rating = 12 * year + month, F.trim(spec.rating_col)
    rows = active.where(number.isin(now, now - 1)).groupBy(F.trim(spec.key_col).alias("key")).agg(
        F.count_if(number == now - 1).alias("before"), F.count_if(number == now).alias("after"),
        F.max(F.when(number == now - 1, rating)).alias("calificacion_anterior"), F.max(F.when(number == now, rating)).alias("calificacion_actual"))
    pairs = rows.where("before > 0 and after > 0").groupBy("calificacion_anterior", "calificacion_actual").agg(F.count(F.lit(1)).alias("obligaciones"))
    same = F.sum("obligaciones").over(Window.partitionBy("calificacion_anterior"))
    return pairs.withColumn("pct_origen", F.col("obligaciones") / same)


def label_rules(active: DataFrame, spec: PortfolioSpec = CREDIT) -> DataFrame:
    """Per candidate label rule: rows considered and marked, their balance, and rows where it differs from the one in use.

    Rows with the special day code are left out, as in the model frame; a
    comparison with NULL is false.
    """
    days, arrears = F.col(spec.days_col), F.coalesce(F.col(spec.arrears_col) > 0, F.lit(False))
    due = lambda least: F.coalesce(days >= least, F.lit(False))
    used = due(spec.risky_days) | arrears
    rules = {"mora_contable": due(1) | arrears, "umbral_30": due(spec.risky_days), "experimental": used}
    rows = active.where(is_labelled(spec.days_col, spec))
    sums = rows.agg(F.count(F.lit(1)).alias("n"), *[part for name, rule in rules.items() for part in (
        F.count_if(rule).alias(f"{name}_n"), F.coalesce(F.sum(F.when(rule, F.col(spec.balance_col))), F.lit(0.0)).alias(f"{name}_saldo"),
        F.count_if(rule != used).alias(f"{name}_otros"))])
    return sums.select(F.inline(F.array(*[F.struct(
        F.lit(name).alias("regla"), F.col("n").alias("registros"), F.col(f"{name}_n").alias("positivos"),
        F.coalesce(F.try_divide(F.col(f"{name}_n"), F.col("n")), F.lit(0.0)).alias("pct_positivos"), F.col(f"{name}_saldo").alias("saldo_positivos"),
        F.col(f"{name}_otros").alias("distintos")) for name in rules])))


def merge_latest(current: DataFrame | None, load: DataFrame, spec: PortfolioSpec = CREDIT) -> DataFrame:
    """Merges a load into a current-state table; an older month never replaces a newer one."""
    both = load if current is None else current.unionByName(load)
    return latest_per_key(both, spec)


def impossible_dates(raw: DataFrame, spec: PortfolioSpec = CREDIT) -> DataFrame:
    """(check, violations): dates after the cut-off or out of order, and unparsed date text."""
    c = F.col
    cutoff = F.lit(str(spec.cutoff)).cast("date")
    failures = parse_failures(raw, spec)
    typed = raw.select(
        *[parse_date(d, spec.date_formats).alias(d) for d in spec.date_columns],
        F.greatest(*[failures[d].cast("int") for d in spec.date_columns]).alias("__unparsed"),
    )

    def after(cols):
        cond = F.lit(False)
        for col in cols:
            cond = cond | F.coalesce(c(col) > cutoff, F.lit(False))
        return cond

    checks = {
        "birth_after_cutoff": c(spec.birth_col) > cutoff,
        "origination_after_cutoff": c(spec.origination_col) > cutoff,
        "origination_after_maturity": c(spec.origination_col) > c(spec.maturity_col),
        "cancellation_before_origination": c(spec.cancellation_col) < c(spec.origination_col),
        "arrears_start_after_cutoff": after(spec.arrears_start_cols),
        "last_payment_after_cutoff": after(spec.last_payment_cols),
        "unparsed_date": c("__unparsed") == 1,
    }
    counts = typed.agg(*[F.count_if(F.coalesce(rule, F.lit(False))).alias(n) for n, rule in checks.items()])
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(n).alias("check"), F.col(n).cast("bigint").alias("violations")) for n in checks
    ])))


def quarantine_cells(raw: DataFrame, spec: PortfolioSpec = CREDIT) -> DataFrame:
    """One row per non-blank raw cell of a typed column that fails to parse."""
    failures = parse_failures(raw, spec)
    cells = F.array(*[
        F.struct(F.lit(name).alias("column"), F.col(name).alias("raw_value"), failed.alias("failed"))
        for name, failed in failures.items()
    ])
    bad = raw.select(
        F.col(spec.key_col), F.col(spec.year_col), F.col(spec.month_col),
        F.filter(cells, lambda s: s["failed"]).alias("__bad"),
    ).where(F.size("__bad") > 0)
    return bad.select(spec.key_col, spec.year_col, spec.month_col, F.inline("__bad")).select(
        spec.key_col, spec.year_col, spec.month_col, "column", "raw_value"
    )


def obligation_month_duplicates(raw: DataFrame, spec: PortfolioSpec = CREDIT) -> DataFrame:
    """Obligation numbers seen more than once in one (year, month), with distinct raw rows.

    Raw rows are told apart by a SHA-256 of all their columns, so only keys and
    hashes are shuffled.  Each value goes in with its length, which keeps NULL,
    empty text and shifted borders between columns apart.
    """
    whole = F.concat(*[F.coalesce(F.concat(F.length(c).cast("string"), F.lit(":"), F.col(c)), F.lit("-")) for c in raw.columns])
    keyed = raw.select(F.trim(F.col(spec.key_col)).alias("__k"), parse_int(spec.year_col).alias("__y"),
                       parse_int(spec.month_col).alias("__m"), F.unhex(F.sha2(whole, 256)).alias("__row"))
    versions = keyed.groupBy("__k", "__y", "__m", "__row").agg(F.count(F.lit(1)).alias("n"))
    per_key = versions.groupBy("__k", "__y", "__m").agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    ).where("rows > 1")
    return per_key.select(
        F.col("__k").alias(spec.key_col), F.col("__y").alias(spec.year_col), F.col("__m").alias(spec.month_col),
        F.col("rows").cast("bigint"), F.col("distinct_rows").cast("bigint"),
    ).orderBy(spec.key_col, F.asc_nulls_first(spec.year_col), F.asc_nulls_first(spec.month_col))
