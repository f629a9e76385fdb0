"""Text tests used to clean names and build labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode white space (no-break, ideographic, line ends ...).
UNICODE_EDGE_SPACE = r"(?U)\A\s+|\s+\z"
# A CNPJ-shaped identifier and nothing else: dd.ddd.ddd/dddd-dd.
CNPJ_SHAPE = r"\A[0-9]{2}\.[0-9]{3}\.[0-9]{3}/[0-9]{4}-[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_unicode(c: Column | str) -> Column:
    """Strip Unicode white space at both ends (``trim`` removes only spaces)."""
    return F.regexp_replace(_col(c), UNICODE_EDGE_SPACE, "")


def is_cnpj_shaped(c: Column | str) -> Column:
    """True when the whole text has the CNPJ shape; no check digits; NULL gives false."""
    return F.coalesce(_col(c).rlike(CNPJ_SHAPE), F.lit(False))


def is_named_fund(name: Column | str, fund_id: Column | str) -> Column:
    """A usable public fund name.

    After stripping white space at both ends the name is not NULL, not empty,
    not the fund's own id (stripped alike) and not any CNPJ-shaped text.
    """
    stripped = strip_unicode(name)
    return F.coalesce(
        stripped.isNotNull()
        & (stripped != F.lit(""))
        & (stripped != strip_unicode(fund_id))
        & ~is_cnpj_shaped(stripped),
        F.lit(False),
    )


def city_label(city: Column | str, state: Column | str) -> Column:
    """``city - state``; NULL when either part is NULL."""
    return F.concat(_col(city), F.lit(" - "), _col(state))
