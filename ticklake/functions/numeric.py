"""Exact decimal rounding helpers.

Marts round an exact quotient once, half away from zero.  Spark's ``avg`` of
a decimal is already rounded to a fixed scale, and decimal division rounds
its result, so a quotient rounded a second time can be off by one cent.  The
helpers here work on integer-valued decimals and round once.

Ingest rounds binary floats the way Python's ``round(x, 2)`` does: from the
exact binary value, exact ties to even.  ``format_number`` formats a double
with ``java.text.DecimalFormat`` (HALF_EVEN on the exact binary value), which
gives exactly that result.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT38 = "decimal(38,0)"


def _int(c: Column) -> Column:
    return c.cast(INT38)


def floor_div_nonneg(a: Column, b: Column) -> Column:
    """Exact ``a div b`` for integer-valued a >= 0 and b > 0 (as decimal(38,0))."""
    a, b = _int(a), _int(b)
    return ((a - a % b) / b).cast(INT38)


def round_half_away(num: Column, den: Column) -> Column:
    """``num / den`` rounded half away from zero to an integer; null when den is 0.

    Both arguments are integer-valued.  Uses
    ``sign * ((2|num| + |den|) div (2|den|))``.
    """
    n, d = _int(num), _int(den)
    q = floor_div_nonneg(F.lit(2) * F.abs(n) + F.abs(d), F.lit(2) * F.abs(d))
    negative = (n < 0) != (d < 0)
    return F.when(d == 0, F.lit(None).cast(INT38)).when(negative, -q).otherwise(q)


def round_half_away_64(num: Column, den: Column) -> Column:
    """``round_half_away`` in 64-bit arithmetic, which is much faster; ``2 |num| + |den|`` must fit."""
    n, d = F.when(den < 0, -num).otherwise(num), F.abs(den)
    return F.when(den != 0, F.call_function("div", n * 2 + F.when(n < 0, -d).otherwise(d), d * 2))


def hundredths(units: Column, precision: int) -> Column:
    """An integer count of hundredths as ``decimal(precision, 2)``; null when it does not fit."""
    return (_int(units) * F.lit(0.01).cast("decimal(2,2)")).try_cast(f"decimal({precision},2)")


def mean_price(total_cents: Column, n: Column) -> Column:
    """Mean of ``n`` prices from the 64-bit sum of their ``price_cents``, rounded once to 2 places."""
    return (round_half_away_64(total_cents, n).cast("decimal(11,0)") * F.lit(0.01).cast("decimal(2,2)")).try_cast("decimal(10,2)")


def cents(dec2: Column) -> Column:
    """A 2-place decimal as its integer number of hundredths."""
    return (dec2 * 100).cast(INT38)


def price_cents(price: Column) -> Column:
    """A ``decimal(10,2)`` price as its integer number of cents (below 10^10, so 64-bit sums are safe)."""
    return (price * 100).cast("bigint")


def round_double_2(x: Column, limit: float = 1e15) -> Column:
    """A finite double rounded to 2 places from its exact binary value, ties to even.

    Returns ``decimal(18,2)``; null for NaN, infinities and magnitudes of
    ``limit`` or more (callers treat those as out of range).
    """
    text = F.regexp_replace(F.format_number(x, 2), ",", "")
    ok = x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(limit))
    return F.when(ok, text.try_cast("decimal(18,2)"))


def truncate_to_long(x: Column) -> Column:
    """A finite double truncated toward zero; null when it does not fit a bigint."""
    ok = x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(2.0**63))
    return F.when(ok, x.try_cast("bigint"))
