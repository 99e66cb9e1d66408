"""Zone-free timestamp literals.

Python ``datetime`` literals pass through the session time zone on their way
into Spark. Building ``timestamp_ntz`` literals from ISO text keeps them
exactly as written, whatever the zones of the Spark driver and the session.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_timestamp(value: dt.datetime | dt.date | str) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))


def ntz(value: dt.datetime | dt.date | str) -> Column:
    """A ``timestamp_ntz`` literal for ``value``."""
    text = as_timestamp(value).isoformat(sep=" ", timespec="microseconds")
    return F.lit(text).cast("timestamp_ntz")


def run_clock(as_of: dt.datetime | dt.date | str | None = None) -> tuple[dt.date, dt.datetime]:
    """The run's date and time, read once on the Spark driver.

    A database evaluates ``CURRENT_DATE`` and ``now()`` per statement; a
    Spark job reads the clock once and passes the values on as literals, so
    every task and every stage of the run sees the same instant. ``as_of``
    pins the clock (for reruns and tests).
    """
    now = dt.datetime.now() if as_of is None else as_timestamp(as_of)
    return now.date(), now


def micros(col: Column) -> Column:
    """Microseconds of a ``timestamp_ntz`` wall-clock time since 1970-01-01.

    Built from the calendar day and the time-of-day fields, which are read
    from the wall-clock value itself, so no time zone is involved.
    """
    days = F.datediff(F.to_date(col), F.lit("1970-01-01").cast("date")).cast("long")
    seconds = F.date_part(F.lit("SECOND"), col)
    return (
        days * F.lit(86_400_000_000)
        + F.hour(col).cast("long") * F.lit(3_600_000_000)
        + F.minute(col).cast("long") * F.lit(60_000_000)
        + (seconds * F.lit(1_000_000)).cast("long")
    )
