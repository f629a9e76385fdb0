"""Aggregate expressions with the null rules of the reporting model.

All of them are built-in declarative aggregates, so Spark computes them with
partial (map-side) aggregation: a group that holds a large share of the rows
is reduced on every map task before the shuffle.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sum_or_zero(c: Column | str) -> Column:
    """Sum that is 0, not NULL, when every value is NULL."""
    return F.coalesce(F.sum(_col(c)), F.lit(0.0))


def last_non_null(value: Column | str, order: Column | str) -> Column:
    """The non-NULL ``value`` with the greatest ``order``; NULL when all are NULL.

    ``order`` may be a struct for multi-key orders such as (date, line_no).
    """
    v, o = _col(value), _col(order)
    return F.max_by(v, F.when(v.isNotNull(), o))


# Decimal that holds any day number times 2^64 plus any bigint.
ORDER_KEY = "decimal(38,0)"


def date_sequence_key(date: Column | str, seq: Column | str) -> Column:
    """One number that orders rows by (date, seq), for ``max_by``/``min_by``.

    A struct ordering would also work but forces sort-based aggregation; a decimal keeps
    hash aggregation with map-side partial results.  ``seq`` may be any ``bigint``.
    """
    day = F.unix_date(_col(date)).cast("decimal(10,0)") * F.lit(Decimal(1 << 64))
    return (day + _col(seq).cast("decimal(19,0)")).cast(ORDER_KEY)


def compound_return(r: Column | str) -> Column:
    """Product of (1 + r) over non-NULL r, minus 1; NULL when there is none."""
    return F.product(F.lit(1.0) + _col(r)) - F.lit(1.0)


def total_return(r: Column | str) -> Column:
    """Product of (1 + r) over non-NULL r, minus 1; 0 when there is none."""
    return F.coalesce(F.product(F.lit(1.0) + _col(r)), F.lit(1.0)) - F.lit(1.0)


def log_compound_return(r: Column | str) -> Column:
    """exp(sum(ln(1 + r))) - 1; callers keep only r > -1 beforehand."""
    return F.exp(F.sum(F.log(F.lit(1.0) + _col(r)))) - F.lit(1.0)


def safe_ratio(a: Column | str, b: Column | str) -> Column:
    """a / b, NULL when b is 0 or NULL."""
    return F.try_divide(_col(a), _col(b))


def _pairs(a: Column | str, b: Column | str) -> tuple[Column, Column]:
    """Both values where neither is NULL, else NULL for both."""
    a, b = _col(a), _col(b)
    return F.when(b.isNotNull(), a), F.when(a.isNotNull(), b)


def correlation(a: Column | str, b: Column | str) -> Column:
    """Pearson correlation over the pairs without NULL; NULL when a side does not vary."""
    x, y = _pairs(a, b)
    return F.when((F.min(x) < F.max(x)) & (F.min(y) < F.max(y)),
                  F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)))


def slope(y: Column | str, x: Column | str) -> Column:
    """Change of ``y`` for each unit of ``x`` (least squares); NULL when ``x`` does not vary."""
    x, y = _pairs(x, y)
    return F.when(F.min(x) < F.max(x), F.try_divide(F.covar_pop(x, y), F.var_pop(x)))
