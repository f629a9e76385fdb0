"""Macro rates and market closes: daily silver tables and monthly facts.

Both inputs are small, fixed-size feeds (one row per series or ticker and
day), but they are built with the same partition-safe operators as the fund
tables: the daily return is the segmented scan of ``ordered_return`` and the
monthly facts are partial aggregations.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.functions.aggregates import compound_return, last_non_null
from fundlake.functions.calendar import month_start
from fundlake.functions.parsing import parse_dmy_date, parse_dot_number, session_date
from fundlake.operators.windows import ordered_return

# Central-bank series codes: daily Selic rate (% per day) and monthly IPCA inflation (%).
SELIC_SERIES = 11
IPCA_SERIES = 433


def _date(value) -> _dt.date:
    return _dt.date.fromisoformat(str(value))


def macro_series_values(series: DataFrame, code: int, name: str, start_date, end_date
                        ) -> DataFrame:
    """``(date, name)`` rows of one series in ``start_date..end_date`` inclusive.

    Dates are ``dd/MM/yyyy``; values dot-decimal.  Rows with a NULL date or
    value are dropped.
    """
    d = parse_dmy_date("data")
    v = parse_dot_number("valor")
    return (series.where((F.col("series_code") == F.lit(code)) & d.isNotNull() & v.isNotNull())
            .select(d.alias("date"), v.alias(name))
            .where(F.col("date").between(F.lit(_date(start_date)), F.lit(_date(end_date)))))


def silver_macro_daily(series: DataFrame, start_date="2021-01-01", end_date="2026-12-31"
                       ) -> DataFrame:
    """Daily Selic and monthly IPCA aligned on date by a full outer join, with the month.

    Each Selic row pairs with each IPCA row of the same date; a row without a
    partner keeps the other value NULL.
    """
    selic = macro_series_values(series, SELIC_SERIES, "selic_daily_pct", start_date, end_date)
    ipca = macro_series_values(series, IPCA_SERIES, "ipca_monthly_pct", start_date, end_date)
    return (selic.join(ipca, "date", "full")
            .select("date", "selic_daily_pct", "ipca_monthly_pct",
                    month_start("date").alias("month")))


def fact_macro_monthly(macro_daily: DataFrame) -> DataFrame:
    """Per month: plain sum of daily Selic (0 when none) and the month's last IPCA.

    The last IPCA is the non-NULL value with the latest date; equal dates give
    the largest value.
    """
    order = F.struct("date", "ipca_monthly_pct")
    return (macro_daily.where(F.col("month").isNotNull())
            .groupBy(F.col("month").alias("month_start"))
            .agg(F.coalesce(F.sum("selic_daily_pct"), F.lit(0.0)).alias("selic_monthly_pct"),
                 last_non_null("ipca_monthly_pct", order).alias("ipca_monthly_pct")))


def silver_market_daily(prices: DataFrame, start_date="2021-01-01", end_date="2027-01-01"
                        ) -> DataFrame:
    """Daily closes on their local session date with returns between kept rows.

    The session time is kept as a last column: it orders rows of one day.
    Rows with no date, ticker or close are dropped before the return, so
    nothing is carried forward; ``end_date`` is exclusive.
    """
    close = F.when(~F.isnan("close"), F.col("close"))
    kept = (prices
            .select(session_date("price_time").alias("date"), "ticker", close.alias("close"),
                    "price_time")
            .where(F.col("date").isNotNull() & F.col("ticker").isNotNull()
                   & F.col("close").isNotNull()
                   & (F.col("date") >= F.lit(_date(start_date)))
                   & (F.col("date") < F.lit(_date(end_date)))))
    returns = ordered_return(kept, "ticker", "date", "price_time", "close")
    return returns.select("date", "ticker", "close", month_start("date").alias("month"), "daily_return", "price_time")


def silver_market_daily_table(market_daily: DataFrame) -> DataFrame:
    """The published columns of the daily market table (the session time is internal)."""
    return market_daily.select("date", "ticker", "close", "month", "daily_return")


def fact_market_monthly(market_daily: DataFrame) -> DataFrame:
    """Per ticker and month: last close, compound return and volatility of daily returns.

    The last close is that of the last row in (date, session time) order.
    """
    order = (F.struct("date", "price_time") if "price_time" in market_daily.columns
             else F.col("date"))
    return (market_daily
            .groupBy("ticker", F.col("month").alias("month_start"))
            .agg(F.max_by("close", order).alias("month_close"),
                 compound_return("daily_return").alias("monthly_return"),
                 F.stddev_samp("daily_return").alias("volatility")))
