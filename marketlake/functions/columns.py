"""Column expressions shared by the jobs and reports.

All of them are built-in Spark expressions, so they stay inside whole-stage code generation and
never leave the JVM. None depends on the session time zone: dates are computed from epoch
arithmetic, which keeps results equal on clusters configured in any zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlake.schemas import MONEY

SECONDS_PER_DAY = 86400

# A plain decimal number: optional sign, digits with an optional fraction, or a bare fraction.
# No exponent, no padding, no thousands separators, no special values such as NaN.
PLAIN_DECIMAL_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"

# Text date-times accepted in the text feed, besides plain epoch seconds.
DATE_TIME_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}|T[0-9]{2}:[0-9]{2}:[0-9]{2}Z)\z"
DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def id_prefix(c: Column | str) -> Column:
    """Text of a sale id before its first '&'; the whole id without one; '' when it starts with '&'."""
    return F.substring_index(_col(c), "&", 1)


def mask_quotes(c: Column | str) -> Column:
    """Replace every double quote by '*', leaving everything else (and NULL) as it is."""
    return F.translate(_col(c), '"', "*")


def epoch_to_date(c: Column | str) -> Column:
    """UTC calendar date of epoch seconds; NULL stays NULL."""
    days = F.floor(_col(c) / SECONDS_PER_DAY).cast("int")
    return F.date_from_unix_date(days)


def to_money(c: Column | str) -> Column:
    """Exact 9-place decimal of a stored amount."""
    return _col(c).cast(MONEY)


def exact_mean(total: Column, count: Column) -> Column:
    """Exact sum divided by a count, rounded half away from zero to 9 places; NULL for no values.

    Decimal division in Spark rounds HALF_UP once into decimal(38,9), which is the rounding the
    reports promise; F.avg would carry more places and need a second rounding.
    """
    return F.try_divide(total, count).cast(MONEY)


def is_plain_decimal(c: Column | str) -> Column:
    return _col(c).rlike(PLAIN_DECIMAL_PATTERN)


def plain_decimal_to_double(c: Column | str) -> Column:
    """Text read as a decimal number and rounded to the nearest double; NULL unless plain.

    Surrounding blanks are not trimmed here, so ' 1.5' is not a number; callers trim first when
    their input allows padding.
    """
    c = _col(c)
    return F.when(is_plain_decimal(c), c.try_cast("double"))


def text_to_epoch(c: Column | str) -> Column:
    """Epoch seconds from trimmed text: a plain number as is, 'YYYY-MM-DD HH:MM:SS',
    'YYYY-MM-DDTHH:MM:SSZ' as that UTC time, a bare 'YYYY-MM-DD' as UTC midnight, else NULL.

    The day and the clock are combined arithmetically, so the session time zone plays no part.
    """
    t = F.trim(_col(c))
    day = F.try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd")
    day_seconds = F.unix_date(day).cast("double") * SECONDS_PER_DAY
    hh = F.substring(t, 12, 2).try_cast("int")
    mi = F.substring(t, 15, 2).try_cast("int")
    ss = F.substring(t, 18, 2).try_cast("int")
    valid_clock = (hh <= 23) & (mi <= 59) & (ss <= 59)
    clock = hh * 3600 + mi * 60 + ss
    return (
        F.when(is_plain_decimal(t), t.try_cast("double"))
        .when(t.rlike(DATE_TIME_PATTERN) & valid_clock, day_seconds + clock)
        .when(t.rlike(DATE_PATTERN), day_seconds)
    )


def monday_of(c: Column | str) -> Column:
    """The Monday on or before a date."""
    d = _col(c)
    # dayofweek: Sunday 1 .. Saturday 7, so Monday is 2.
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)


def range_bucket(x: Column | str, start: Column | int, end: Column | int, step: int = 1) -> Column:
    """Number of the bounds start, start+step, ..., end (inclusive) at or below x; NULL for NULL x.

    This is the bucket an integer range partitioning with those bounds assigns: below the first
    bound gives 0, at or above the last gives the number of bounds.
    """
    x = _col(x)
    start = start if isinstance(start, Column) else F.lit(start)
    end = end if isinstance(end, Column) else F.lit(end)
    n_bounds = F.floor((end - start) / step) + 1
    below_or_at = F.floor((x - start) / step) + 1
    bucket = F.least(F.greatest(below_or_at, F.lit(0)), n_bounds).cast("long")
    # greatest and least skip NULLs, so a NULL value is kept NULL explicitly.
    return F.when(x.isNotNull(), bucket)
