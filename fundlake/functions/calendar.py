"""Calendar keys shared by the dimensional model."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(c: Column | str) -> Column:
    """Integer ``yyyymmdd`` key of a date."""
    d = _col(c)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def month_start(c: Column | str) -> Column:
    """First day of the date's month, as a date."""
    return F.trunc(_col(c), "month")


def month_name(c: Column | str) -> Column:
    """Abbreviated English month name (``Jan`` .. ``Dec``)."""
    return F.date_format(_col(c), "MMM")


def month_label(c: Column | str) -> Column:
    """``MM/yyyy`` label of a month, as shown on dashboard axes."""
    return F.date_format(_col(c), "MM/yyyy")
