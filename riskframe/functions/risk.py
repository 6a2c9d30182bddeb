"""Date arithmetic, delinquency buckets, the risk label and pseudonyms as column expressions."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskframe.spec import CREDIT, PortfolioSpec


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _date(value) -> Column:
    if isinstance(value, (_dt.date, str)):
        return F.lit(str(value)).cast("date")
    return _col(value)


def age_years(birth, cutoff) -> Column:
    """Whole years from birth to the cut-off: floor(months_between / 12)."""
    return F.floor(F.months_between(_date(cutoff), _col(birth)) / 12)


def months_since(start, cutoff) -> Column:
    """Whole months elapsed from ``start`` to the cut-off (floored)."""
    return F.floor(F.months_between(_date(cutoff), _col(start)))


def months_until(end, cutoff) -> Column:
    """Whole months from the cut-off to ``end`` (floored, negative once past)."""
    return F.floor(F.months_between(_col(end), _date(cutoff)))


def safe_ratio(numerator, denominator) -> Column:
    """numerator / denominator when the denominator is positive, else NULL."""
    den = _col(denominator)
    return F.when(den > 0, _col(numerator) / den)


def delinquency_bucket(days, spec: PortfolioSpec = CREDIT) -> Column:
    """Bucket label of days past due; first match wins, NULL days fall in the overflow bucket."""
    d = _col(days)
    expr = F.when(d == spec.special_days_code, F.lit(spec.bucket_special))
    for upper, label in spec.bucket_edges:
        expr = expr.when(d <= upper, F.lit(label))
    return expr.otherwise(F.lit(spec.bucket_overflow))


def is_labelled(days, spec: PortfolioSpec = CREDIT) -> Column:
    """False for the special days-past-due code, which the label rule excludes."""
    return F.coalesce(_col(days) != spec.special_days_code, F.lit(True))


def risk_label(days, arrears, spec: PortfolioSpec = CREDIT) -> Column:
    """1 when days past due reach the threshold or arrears are positive, else 0."""
    risky = F.coalesce(_col(days) >= spec.risky_days, F.lit(False)) | F.coalesce(
        _col(arrears) > 0, F.lit(False)
    )
    return risky.cast("int")


def in_arrears(days, spec: PortfolioSpec = CREDIT) -> Column:
    """Days past due at or above the threshold, not the special code."""
    d = _col(days)
    return F.coalesce((d >= spec.risky_days) & (d != spec.special_days_code), F.lit(False))


def pseudonym(value, salt: str | None) -> Column:
    """Lower-case hex SHA-256 of ``value + '|' + salt`` (or of ``value`` alone)."""
    text = _col(value) if salt is None else F.concat(_col(value), F.lit("|" + str(salt)))
    return F.sha2(text, 256)


def hash_unit(key, tag: str, seed) -> Column:
    """First 8 hex digits of SHA-256(key|tag|seed) as an unsigned 32-bit integer."""
    digest = F.sha2(F.concat_ws("|", _col(key), F.lit(tag), F.lit(str(seed))), 256)
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def hash_below(key, tag: str, seed, fraction: float) -> Column:
    """True for the share ``fraction`` of keys, decided by ``hash_unit``; stable across layouts."""
    return hash_unit(key, tag, seed) < F.lit(float(fraction) * 4294967296.0)
