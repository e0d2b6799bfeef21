"""Date Column expressions: feed date formats and the forward window."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def dotted_date(c: Column) -> Column:
    """Date from ``yyyy.MM.dd`` text; null for any other form."""
    return F.when(c.rlike(r"^\d{4}\.\d{2}\.\d{2}$"),
                  F.try_to_date(c, "yyyy.MM.dd"))


def compact_date(c: Column) -> Column:
    """Date from exactly eight digits ``yyyyMMdd`` forming a real date."""
    return F.when(c.rlike(r"^\d{8}$"), F.try_to_date(c, "yyyyMMdd"))


def format_datetime(c: Column, pattern: str = "yyyyMMdd") -> Column:
    """Format a date or timestamp (default ``yyyyMMdd``).

    Patterns of four-digit years and two-digit parts read the parts as they are, so a time
    without zone that the session's zone skips (02:30 when clocks change) stays as it is.
    """
    parts = re.split("(yyyy|MM|dd|HH|mm|ss)", pattern)
    if re.search("[A-Za-z']", "".join(parts[::2])):
        return F.date_format(c, pattern)
    read = {"yyyy": F.year, "MM": F.month, "dd": F.day, "HH": F.hour, "mm": F.minute, "ss": F.second}
    return F.concat(*(F.lpad(read[p](c).cast("string"), len(p), "0") if p in read else F.lit(p)
                      for p in parts if p))


def local_time(moment: dt.datetime) -> Column:
    """A wall-clock time without zone, as the feeds' landing times are."""
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def horizon(as_of: dt.date, months: int = 3) -> dt.date:
    """``as_of`` plus calendar months, the day clamped to the month's end."""
    y, m = divmod(as_of.month - 1 + months, 12)
    year, month = as_of.year + y, m + 1
    nxt = dt.date(year + (month == 12), month % 12 + 1, 1)
    last = (nxt - dt.timedelta(days=1)).day
    return dt.date(year, month, min(as_of.day, last))


def forward_window(start: Column, end: Column, as_of: dt.date,
                   months: int = 3) -> Column:
    """True when [start, end] overlaps [as_of, as_of + months] inclusively."""
    h = horizon(as_of, months)
    return (start <= F.lit(h)) & (end >= F.lit(as_of))


def to_date_arg(v) -> dt.date:
    if isinstance(v, dt.datetime):
        return v.date()
    if isinstance(v, dt.date):
        return v
    s = str(v).replace("-", "")
    return dt.date(int(s[:4]), int(s[4:6]), int(s[6:8]))
