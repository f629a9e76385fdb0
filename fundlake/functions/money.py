"""Brazilian money and percent labels as column expressions.

Amounts are rounded half-even (``format_number``), use ``.`` between thousands
and ``,`` before the decimals, as in ``R$ -1.234,56``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Compact-label units, largest first: (threshold, suffix).
COMPACT_UNITS = [(1e12, " tri"), (1e9, " bi"), (1e6, " mi"), (1e3, " mil")]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _brl_digits(v: Column) -> Column:
    # format_number gives 1,234.57 (half-even); swap the two marks.
    return F.translate(F.format_number(v, 2), ",.", ".,")


def format_brl(c: Column | str) -> Column:
    """``R$ 1.234,56``; negatives as ``R$ -1,00``; NULL as ``R$ 0,00``."""
    v = F.coalesce(_col(c).cast("double"), F.lit(0.0))
    return F.concat(F.lit("R$ "), _brl_digits(v))


def format_brl_compact(c: Column | str) -> Column:
    """Money scaled to the first unit (tri, bi, mi, mil) whose size the value reaches.

    The unit is chosen on the unrounded absolute value, so 999999 becomes
    ``R$ 1.000,00 mil``.  Values below a thousand use :func:`format_brl`.
    """
    v = F.coalesce(_col(c).cast("double"), F.lit(0.0))
    label = format_brl(v)
    for threshold, suffix in reversed(COMPACT_UNITS):
        label = F.when(
            F.abs(v) >= F.lit(threshold),
            F.concat(F.lit("R$ "), _brl_digits(v / F.lit(threshold)), F.lit(suffix)),
        ).otherwise(label)
    return label


def format_pct(c: Column | str) -> Column:
    """Fraction as a percent label, ``0.1234`` -> ``12,34%``; no thousands separator; NULL as ``0,00%``."""
    v = F.coalesce(_col(c).cast("double"), F.lit(0.0)) * F.lit(100.0)
    plain = F.call_function("format_number", v, F.lit("0.00"))
    return F.concat(F.translate(plain, ".", ","), F.lit("%"))
