"""Exact means rounded half away from zero.

Spark averages integers as doubles and decimals with a fixed number of extra
digits, so ``round(avg(x), 1)`` can round twice and land on the wrong tenth.
Here the mean is kept as an exact ratio of a sum and a count, and the rounding
is done with integer arithmetic on ``decimal(38, 0)`` values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT = "decimal(38,0)"


def _scaled(col: Column, factor: int) -> Column:
    return col if factor == 1 else col * F.lit(factor)


def round_half_away(num: Column, den: Column) -> Column:
    """Integer nearest to num / den, ties away from zero; den must be > 0.

    floor((2|num| + den) / (2 den)) is computed exactly as
    (x - pmod(x, 2 den)) / (2 den), which divides without remainder.
    """
    num = num.cast(_INT)
    den = den.cast(_INT)
    twice = den * 2
    shifted = F.abs(num) * 2 + den
    mag = ((shifted - F.pmod(shifted, twice)) / twice).cast("long")
    return mag * F.when(num < 0, F.lit(-1)).otherwise(F.lit(1))


def rounded_mean(total: Column, count: Column, scale: int = 0, places: int = 1) -> Column:
    """Mean ``total / count`` rounded half away from zero to ``places`` decimals.

    ``total`` is an exact sum whose values carry ``scale`` fractional digits
    (0 for integer measures, 2 for ``decimal(5,2)``). The result is a double,
    NULL when ``count`` is 0 or NULL.
    """
    units = _scaled(total, 10**scale).cast(_INT)
    num = _scaled(units, 10**places)
    den = _scaled(count.cast(_INT), 10**scale)
    rounded = round_half_away(num, den)
    return F.when(count > 0, rounded.cast("double") / F.lit(float(10**places)))
