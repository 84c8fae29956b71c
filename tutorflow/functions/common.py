"""Calendar, money and text expressions used across the jobs.

All of them are built from ``pyspark.sql.functions`` so they compile
into whole-stage code and stay on the JVM.  Calendar helpers work from
the instant itself (microseconds since the epoch), so their answers do
not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a TIMESTAMP."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_month(ts: str | Column) -> Column:
    """'YYYY-MM' of a TIMESTAMP in UTC."""
    return F.date_format(utc_date(ts), "yyyy-MM")


def utc_year(ts: str | Column) -> Column:
    """UTC calendar year of a TIMESTAMP."""
    return F.year(utc_date(ts))


def month_of_date(d: str | Column) -> Column:
    """'YYYY-MM' of a DATE."""
    return F.date_format(col(d), "yyyy-MM")


def currency_code(c: str | Column) -> Column:
    """Currency codes compare upper-case with surrounding spaces removed."""
    return F.upper(F.trim(col(c)))


def strip_space(c: str | Column) -> Column:
    """Remove leading and trailing white space (Unicode aware)."""
    return F.regexp_replace(col(c), r"(?U)^\s+|\s+$", "")


def empty_to_null(c: Column) -> Column:
    return F.when(c == F.lit(""), F.lit(None)).otherwise(c)


def email_norm(c: str | Column) -> Column:
    """Trimmed, lower-cased email; null when null or empty."""
    return empty_to_null(F.lower(strip_space(c)))


def exact_avg(total: Column, count: Column, scale: int = 2, precision: int = 14) -> Column:
    """Exact decimal average rounded half-up to ``scale`` digits.

    ``total / count`` is a decimal division carried to many digits, so
    the single rounding step at the end is the only one.
    """
    quotient = total / count.cast("decimal(20,0)")
    return F.round(quotient, scale).cast(f"decimal({precision},{scale})")


def is_settled(status: str | Column) -> Column:
    """Settled payments are the succeeded and refunded ones."""
    return F.lower(col(status)).isin("succeeded", "refunded")
