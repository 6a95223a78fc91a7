"""Date functions over ``start_date_local`` text (``yyyy-MM-ddTHH:mm:ssZ``).

The local start time is wall-clock time despite the trailing ``Z``, so it is
never converted through a time zone: the calendar date is read from the text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_date(ts) -> Column:
    """The date written in the first 10 characters, NULL when it is not a valid date."""
    head = F.substring(_col(ts), 1, 10)
    return F.when(head.rlike(r"^\d{4}-\d{2}-\d{2}$"),
                  F.try_to_date(head, "yyyy-MM-dd"))


def local_month(ts) -> Column:
    """The first 7 characters ('yyyy-MM'); NULL for a NULL timestamp."""
    return F.substring(_col(ts), 1, 7)


def week_start(d) -> Column:
    """The Monday on or before a date."""
    d = _col(d)
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)


def month_index(month) -> Column:
    """Whole months since year 0 for a 'yyyy-MM' text, NULL when it is not one."""
    m = _col(month)
    ok = m.rlike(r"^\d{4}-\d{2}$")
    return F.when(ok, F.substring(m, 1, 4).cast("int") * 12 + F.substring(m, 6, 2).cast("int"))


EPOCH = "1970-01-01 00:00:00"


def wall_clock_instant(ts) -> Column:
    """A wall-clock (NTZ) timestamp as the instant with that wall-clock time in UTC."""
    micros = F.timestamp_diff("MICROSECOND", F.lit(EPOCH).cast("timestamp_ntz"), _col(ts))
    return F.timestamp_micros(micros)


def instant_wall_clock(ts) -> Column:
    """Inverse of ``wall_clock_instant``: the UTC wall-clock time of an instant."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(ts)),
                           F.lit(EPOCH).cast("timestamp_ntz"))


def valid_local_timestamp(ts) -> Column:
    """True when the text is a real date-time written ``yyyy-MM-ddTHH:mm:ssZ``."""
    ts = _col(ts)
    parsed = F.try_to_timestamp(ts, F.lit("yyyy-MM-dd'T'HH:mm:ss'Z'"))
    return F.coalesce(ts.rlike(TIMESTAMP_PATTERN) & parsed.isNotNull(), F.lit(False))
