"""Raw snapshot -> typed trusted table (narrow transformations only, no shuffle)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.parsing import parse_amount, parse_date, parse_failed, parse_int, strip
from riskframe.functions.risk import age_years, delinquency_bucket, months_since, months_until, safe_ratio
from riskframe.spec import CREDIT, PortfolioSpec


def trim_columns(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Strips outer spaces from the given (default: all) string columns."""
    cols = set(df.columns if cols is None else cols)
    return df.select(*[strip(c).alias(c) if c in cols else F.col(c) for c in df.columns])


def parse_integers(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.withColumns({c: parse_int(c) for c in cols})


def parse_amounts(df: DataFrame, cols: Sequence[str], separator: str = ",") -> DataFrame:
    return df.withColumns({c: parse_amount(c, separator) for c in cols})


def parse_dates(df: DataFrame, cols: Sequence[str], formats=CREDIT.date_formats) -> DataFrame:
    return df.withColumns({c: parse_date(c, formats) for c in cols})


def typed_columns(spec: PortfolioSpec = CREDIT) -> list:
    """Raw columns stripped and parsed to their trusted types, in raw order."""
    out = []
    for c in spec.raw_columns:
        if c in spec.integer_columns:
            e = parse_int(c)
        elif c in spec.amount_columns:
            e = parse_amount(c, spec.thousands_separator)
        elif c in spec.date_columns:
            e = parse_date(c, spec.date_formats)
        else:
            e = strip(c)
        out.append(e.alias(c))
    return out


def derived_columns(spec: PortfolioSpec = CREDIT) -> list:
    """The seven columns derived from typed values at the cut-off."""
    cutoff = F.lit(str(spec.cutoff)).cast("date")
    return [
        cutoff.alias(spec.cutoff_col),
        F.coalesce(F.col(spec.cancellation_col) <= cutoff, F.lit(False)).alias(spec.closed_col),
        age_years(spec.birth_col, spec.cutoff).alias(spec.age_col),
        months_since(spec.origination_col, spec.cutoff).alias(spec.tenure_col),
        months_until(spec.maturity_col, spec.cutoff).alias(spec.term_col),
        safe_ratio(spec.balance_col, spec.limit_col).alias(spec.utilization_col),
        safe_ratio(spec.installment_col, spec.balance_col).alias(spec.installment_ratio_col),
    ]


def build_trusted(raw: DataFrame, spec: PortfolioSpec = CREDIT) -> DataFrame:
    """Raw all-string snapshot -> 39-column trusted table; drops no row, adds no label.

    Two projections, both inside one whole-stage-codegen span: parse, then derive.
    """
    typed = raw.select(*typed_columns(spec))
    return typed.select(*[F.col(c) for c in spec.raw_columns], *derived_columns(spec))


def filter_active(trusted: DataFrame, spec: PortfolioSpec = CREDIT) -> DataFrame:
    """Obligations not closed at the cut-off."""
    return trusted.where(~F.col(spec.closed_col))


def with_bucket(df: DataFrame, spec: PortfolioSpec = CREDIT) -> DataFrame:
    return df.withColumn(spec.bucket_col, delinquency_bucket(spec.days_col, spec))


def parse_failures(raw: DataFrame, spec: PortfolioSpec = CREDIT) -> dict:
    """Per typed column, a boolean expression true when non-blank raw text fails to parse."""
    failures = {}
    for c in spec.integer_columns:
        failures[c] = parse_failed(c, parse_int(c))
    for c in spec.amount_columns:
        failures[c] = parse_failed(c, parse_amount(c, spec.thousands_separator))
    for c in spec.date_columns:
        failures[c] = parse_failed(c, parse_date(c, spec.date_formats))
    return failures
