"""Lenient text-to-type parsing as JVM-side column expressions.

Every parser is ANSI-safe: malformed text becomes NULL instead of failing the
job, and a regular expression decides what is well formed so the result does
not depend on the session's cast policy.  A job parses many columns in one
generated method, and Java doesn't compile methods that grow too long, so
expressions stay short.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits, optionally a dot and more digits; group 1 is the whole part.
INTEGER_PATTERN = r"^([+-]?[0-9]+)(\.[0-9]+)?$"
# Optional sign, digits with an optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?$"

# Whole-value shapes of the accepted date formats (4-digit year, 2-digit month and day).
_DATE_SHAPES = {
    "yyyy-MM-dd": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$",
    "dd/MM/yyyy": r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$",
    "MM/dd/yyyy": r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$",
    "yyyyMMdd": r"^[0-9]{8}$",
}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c) -> Column:
    """Removes leading and trailing U+0020 spaces; tabs and other blanks stay."""
    return F.trim(_col(c))


def parse_int(c) -> Column:
    """Text to int: the whole-number part of a plain decimal, else NULL (30.7 -> 30)."""
    return F.regexp_extract(strip(c), INTEGER_PATTERN, 1).try_cast("int")  # "" where nothing matches becomes NULL


def parse_amount(c, separator: str = ",") -> Column:
    """Text to double after removing every thousands separator (12,5 -> 125)."""
    text = F.replace(strip(c), F.lit(separator), F.lit("")) if separator else strip(c)
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def parse_date(c, formats: Sequence[str] = ("yyyy-MM-dd", "dd/MM/yyyy", "MM/dd/yyyy")) -> Column:
    """Text to date: the first format whose shape matches and whose date is valid."""
    text = strip(c)
    attempts = []
    # Formats of one shape share its test.
    for shape, alike in groupby(formats, _DATE_SHAPES.get):
        parsed = [text.try_cast("date") if fmt == "yyyy-MM-dd" else F.try_to_date(text, fmt) for fmt in alike]
        parsed = F.coalesce(*parsed) if len(parsed) > 1 else parsed[0]
        attempts.append(F.when(text.rlike(shape), parsed) if shape else parsed)
    return F.coalesce(*attempts)


def is_blank(c) -> Column:
    """True for NULL or text that is empty after stripping spaces."""
    return _col(c).isNull() | (strip(c) == "")


def parse_failed(raw, parsed: Column) -> Column:
    """True when non-blank raw text produced a NULL value."""
    return ~is_blank(raw) & parsed.isNull()


# Day serials count from this date (the spreadsheet 1900 date system).
SERIAL_EPOCH = "1899-12-30"
SERIAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def normalize_sheet_date(c, epoch: str = SERIAL_EPOCH) -> Column:
    """Spreadsheet date text to ``yyyy-MM-dd``; anything unreadable is left as is.

    First match wins: the first 10 characters form a valid ISO date; the text is
    8 digits forming a valid ``yyyyMMdd`` date; the text is a decimal day serial
    whose date falls in years 1-9999 (fraction of a day dropped).  Empty stays empty.
    """
    text = _col(c)
    head = F.substring(text, 1, 10)
    iso = F.when(head.rlike(_DATE_SHAPES["yyyy-MM-dd"]), F.try_to_date(head, "yyyy-MM-dd"))
    compact = F.when(text.rlike(_DATE_SHAPES["yyyyMMdd"]), F.try_to_date(text, "yyyyMMdd"))
    days = F.floor(text.try_cast("double"))
    # 2,958,465 days after the epoch is 9999-12-31; -693,593 is 0001-01-01.
    serial = F.when(
        text.rlike(SERIAL_PATTERN) & days.between(-693593, 2958465),
        F.date_add(F.lit(epoch).cast("date"), days.cast("int")),
    )
    as_date = F.coalesce(iso, compact, serial)
    return F.when(text.isNull() | (text == ""), text).when(
        as_date.isNotNull(), F.date_format(as_date, "yyyy-MM-dd")
    ).otherwise(text)
