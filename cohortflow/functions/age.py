"""Age in completed years and the five reporting age groups."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Upper bounds (exclusive) of the age groups and their labels, youngest first.
# An age below 18 is '0-17', below 35 '18-34', below 50 '35-49', below 65
# '50-64'; everything else, including an unknown age, is '65+'.
AGE_GROUP_BOUNDS = (18, 35, 50, 65)
AGE_GROUP_LABELS = ("0-17", "18-34", "35-49", "50-64", "65+")

DEFAULT_AS_OF = dt.date(2025, 2, 28)


def as_date(value: dt.date | str | None) -> dt.date:
    """Coerce a date parameter given as ``date`` or ISO text."""
    if value is None:
        return DEFAULT_AS_OF
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def _yyyymmdd(col: Column) -> Column:
    return F.year(col) * 10000 + F.month(col) * 100 + F.dayofmonth(col)


def age_years(birth: Column | str, as_of: dt.date | str | None = None) -> Column:
    """Completed years between ``birth`` and ``as_of``.

    The calendar dates are compared as ``yyyymmdd`` integers: a birthday on
    ``as_of`` counts as completed, and a 29 February birth completes its year
    on 1 March in common years. The difference is rounded down, so every birth
    in the future gives a negative age. NULL births give NULL.
    """
    day = as_date(as_of)
    birth = F.col(birth) if isinstance(birth, str) else birth
    diff = F.lit(day.year * 10000 + day.month * 100 + day.day) - _yyyymmdd(birth)
    # diff is an integer well inside 2**53, so the double quotient is exact
    # enough for the floor to be right.
    return F.floor(diff / F.lit(10000)).cast("int")


def age_group(age: Column | str) -> Column:
    """Searched CASE over the age: first bound that the age is below wins.

    A NULL age matches no bound and falls through to the last label.
    """
    age = F.col(age) if isinstance(age, str) else age
    expr = None
    for bound, label in zip(AGE_GROUP_BOUNDS, AGE_GROUP_LABELS):
        expr = F.when(age < bound, label) if expr is None else expr.when(age < bound, label)
    return expr.otherwise(AGE_GROUP_LABELS[-1])


def group_rank(label: Column | str) -> Column:
    """1-based position of an age-group label; NULL for anything else."""
    label = F.col(label) if isinstance(label, str) else label
    pos = F.array_position(F.array(*[F.lit(x) for x in AGE_GROUP_LABELS]), label)
    return F.nullif(pos, F.lit(0)).cast("int")
