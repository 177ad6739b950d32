"""Column expressions for exact money arithmetic, calendar keys and text cleanup.

All expressions are built-in Spark functions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c) -> Column:
    """Strip leading and trailing blanks only; tabs and inner blanks stay, null stays null."""
    return F.trim(_col(c))


def line_total(unitprice="unitprice", discount="unitpricediscount", qty="orderqty") -> Column:
    """unitprice × (1 − discount) × qty, exact, as decimal(38,6).

    price × qty is decimal(25,4); (1 − discount) narrowed to decimal(12,4)
    keeps the product at decimal(38,8), so nothing is rounded before the
    final cast to six places.
    """
    gross = _col(unitprice) * _col(qty)
    keep = (F.lit(1) - _col(discount)).cast(DecimalType(12, 4))
    return (gross * keep).cast(DecimalType(38, 6))


def line_cost(qty="orderqty", cost="standardcost") -> Column:
    """qty × unit cost, exact (null when the cost is unknown)."""
    return _col(qty) * _col(cost)


def discount_amount(discount="unitpricediscount", qty="orderqty", unitprice="unitprice") -> Column:
    """discount × qty × unitprice, exact."""
    return _col(discount) * _col(qty) * _col(unitprice)


def round_half_up(c, scale: int, precision: int = 18) -> Column:
    """Round half away from zero to ``scale`` places and type as decimal(precision, scale)."""
    return F.round(_col(c), scale).cast(DecimalType(precision, scale))


def divide(num, den, scale: int, precision: int = 18) -> Column:
    """num / den rounded half away from zero to ``scale`` places (≤ 6); null when den is 0 or null.

    Exact for operands below 10^18 with up to ten decimal places. Spark's own
    decimal quotient is already rounded to a limited number of places, so a
    second rounding could move a value sitting just below a half. Here the
    remainder r = |num| × 10^scale mod |den| is exact, the quotient
    (|num| × 10^scale − r) / |den| is an exact integer, and it is raised by
    one when 2r ≥ |den|.
    """
    n, d = _col(num), _col(den)
    an = F.abs(n).cast(DecimalType(28, 10))
    ad = F.abs(d).cast(DecimalType(28, 10))
    shifted = an * F.lit(10 ** scale).cast(DecimalType(scale + 1, 0))
    rem = shifted % ad
    whole = F.round((shifted - rem) / ad, 0).cast(DecimalType(28, 0))
    magnitude = whole + F.when(rem * 2 >= ad, F.lit(1)).otherwise(F.lit(0))
    signed = F.when((n < 0) != (d < 0), -magnitude).otherwise(magnitude).cast(DecimalType(28, 0))
    unit = F.lit(_unit(scale)).cast(DecimalType(scale + 1, scale))
    return F.when(d != 0, (signed * unit).cast(DecimalType(precision, scale)))


def _unit(scale: int) -> str:
    return "1" if scale == 0 else "0." + "0" * (scale - 1) + "1"


def date_key(ts) -> Column:
    """Integer calendar key yyyymmdd of a date or timestamp."""
    c = _col(ts)
    return F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)


def calendar_months_between(start, end) -> Column:
    """Month boundaries crossed from ``start`` to ``end``: 12 × years + months."""
    s, e = _col(start), _col(end)
    return (F.year(e) - F.year(s)) * 12 + (F.month(e) - F.month(s))


def week_of_year_sunday(d) -> Column:
    """Week number with weeks starting on Sunday and 1 January in week 1 (up to 54)."""
    c = _col(d)
    return F.floor((F.dayofyear(c) + F.dayofweek(F.trunc(c, "year")) - 2) / 7).cast("int") + 1
