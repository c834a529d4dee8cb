"""Exact money arithmetic, rounding of ratios, whole days and other helpers.

Money columns are doubles holding values with two decimals.  Summing doubles
gives a result that depends on the order rows arrive in, which differs from
run to run on a cluster.  Money is therefore summed as whole cents in a
``long`` (exact and order independent) and turned back into a double once.

Ratios that are reported rounded to two places are computed from their exact
integer numerator and denominator, so that a tie (such as 201 / 200 = 1.005)
rounds the same way in every engine and no intermediate rounding can flip it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cents(c: Column | str) -> Column:
    """A two-decimal money value as a whole number of cents (``long``)."""
    return F.round(_col(c) * 100).cast("long")


def sum_cents(c: Column | str) -> Column:
    """Exact sum of a money column in cents; NULL when every value is NULL."""
    return F.sum(cents(c))


def from_cents(c: Column | str) -> Column:
    """Cents back to a double money value (one correctly rounded division)."""
    return _col(c).cast("double") / F.lit(100.0)


def idiv(a: Column, b: Column) -> Column:
    """Integer division truncated toward zero (SQL ``div``)."""
    return F.call_function("div", a, b)


def round_ratio(num: Column | str, den: Column | str, places: int = 2,
                half_even: bool = False) -> Column:
    """``num / den`` rounded to ``places`` decimals, as a double.

    ``num`` and ``den`` are integer columns, so the rounding is exact: ties go
    away from zero, or to the even neighbour with ``half_even``.  NULL when
    either side is NULL or the denominator is 0.
    """
    scale = 10 ** places
    n = _col(num).cast("long") * F.lit(scale)
    d = _col(den).cast("long")
    an, ad = F.abs(n), F.abs(d)
    q = idiv(an, ad)
    twice_rest = (an - q * ad) * 2
    if half_even:
        up = (twice_rest > ad) | ((twice_rest == ad) & (q % 2 == 1))
    else:
        up = twice_rest >= ad
    magnitude = q + F.when(up, 1).otherwise(0)
    negative = (n < 0) != (d < 0)
    signed = F.when(negative, -magnitude).otherwise(magnitude)
    return F.when(d.isNull() | (d == 0) | n.isNull(), F.lit(None).cast("double")).otherwise(
        signed.cast("double") / F.lit(float(scale)))


def whole_days(start: Column | str, end: Column | str) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, truncated toward zero (int).

    The day field of the interval ``end - start``.  Subtracting two
    ``timestamp_ntz`` values involves no time zone, whereas a calendar-day
    count (or ``timestamp_diff``) follows the session zone's daylight-saving
    changes.
    """
    return F.extract(F.lit("DAY"), _col(end) - _col(start)).cast("int")


def ntz_literal(value) -> Column:
    """A ``timestamp_ntz`` literal from a naive datetime or its text, keeping its wall-clock time.

    Going through the text avoids any time-zone conversion between the
    Python process and the session.
    """
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    text = value.isoformat(sep=" ") if hasattr(value, "isoformat") else str(value)
    return F.lit(text).cast("timestamp_ntz")


def month_of(ts: Column | str) -> Column:
    """Calendar month of a timestamp written ``yyyy-MM``; NULL for NULL."""
    return F.date_format(_col(ts), "yyyy-MM")


def joined_distinct(c: Column | str, sep: str = ", ") -> Column:
    """Aggregate: distinct non-NULL strings, sorted, joined by ``sep``; NULL if none."""
    values = F.array_sort(F.collect_set(_col(c)))
    return F.when(F.size(values) > 0, F.array_join(values, sep))
