"""Strict date and time parsing.

Delivered files hold dates as text, and some of it is junk ('', 'n/a',
'0000-00-00', '2025-02-30').  These helpers turn text into typed values and
give NULL for anything that is not a real calendar value in the expected
layout, instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_LAYOUT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
TIMESTAMP_LAYOUT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c: Column | str) -> Column:
    """``yyyy-MM-dd`` text as a DATE; NULL when empty, malformed or impossible (year 0 included)."""
    text = _col(c)
    parsed = F.try_to_date(text, "yyyy-MM-dd")
    return F.when(text.rlike(DATE_LAYOUT) & (F.year(parsed) >= 1), parsed)


def parse_utc_timestamp(c: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text read as a UTC instant, whatever the session time zone."""
    text = _col(c)
    parsed = F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX"))
    return F.when(text.rlike(TIMESTAMP_LAYOUT) & (F.year(F.to_utc_timestamp(parsed, "UTC")) >= 1), parsed)


def month_key(d: Column | str, sep: str = "-") -> Column:
    """Year and month without zero padding, e.g. ``2025-8`` (or ``2025_8`` with ``sep='_'``)."""
    day = _col(d)
    return F.concat(F.year(day).cast("string"), F.lit(sep), F.month(day).cast("string"))


def nights(check_in: Column | str, check_out: Column | str) -> Column:
    """Whole days between two dates; NULL when either is NULL."""
    return F.datediff(_col(check_out), _col(check_in))
