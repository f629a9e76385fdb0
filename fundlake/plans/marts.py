"""Reporting marts built from the gold facts.

Public-fund marts work on one row per fund and month, so their windows hold
at most one row per month of a fund.  The macro mart joins month-level
summaries only: every input is aggregated to one row per month before the
join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.functions.aggregates import last_non_null, safe_ratio, sum_or_zero, total_return
from fundlake.operators.reshape import pivot_series
from fundlake.operators.windows import base_100_index
from fundlake.plans.ledger import (
    FIXED_INCOME,
    gold_city_investment,
    gold_internal_flows_monthly,
    gold_investor_profile_fund_type,
)

__all__ = [
    "gold_city_investment", "gold_internal_flows_monthly", "gold_investor_profile_fund_type",
    "gold_macro_funds_monthly", "gold_market_comparison_monthly", "gold_public_funds_monthly",
    "gold_risk_return",
]

# Tickers compared by the market mart and their column prefixes.
LISTED_FUND_TICKER = "BCRI11.SA"
INDEX_TICKER = "^BVSP"
MARKET_SERIES = {LISTED_FUND_TICKER: "bcri11", INDEX_TICKER: "ibovespa"}


def gold_public_funds_monthly(fact: DataFrame) -> DataFrame:
    """Named fund months with a base-100 return index and the accumulated return it implies."""
    indexed = base_100_index(fact, "fund_cnpj", "month_start", "monthly_return",
                             "return_index_base_100")
    return indexed.withColumn(
        "accumulated_return", F.col("return_index_base_100") / F.lit(100.0) - F.lit(1.0))


def gold_risk_return(public_monthly: DataFrame) -> DataFrame:
    """Per fund: mean and total return, mean volatility, last net worth, total flow, ratio.

    The ratio divides the total (compounded) return by the mean volatility.
    ``month_start`` is unique per fund in the monthly mart, so counting it
    counts distinct months without a distinct aggregation.
    """
    out = public_monthly.groupBy("fund_cnpj", "public_fund_name").agg(
        F.avg("monthly_return").alias("avg_monthly_return"),
        total_return("monthly_return").alias("accumulated_return"),
        F.avg("volatility").alias("avg_daily_volatility"),
        last_non_null("net_worth", F.col("month_start")).alias("last_net_worth"),
        sum_or_zero("monthly_net_flow").alias("total_net_flow"),
        F.count("month_start").alias("months_count"))
    out = out.withColumn("return_risk_ratio",
                         safe_ratio("accumulated_return", "avg_daily_volatility"))
    return out.orderBy(F.col("return_risk_ratio").desc_nulls_last(), F.col("fund_cnpj"))


def gold_macro_funds_monthly(macro_monthly: DataFrame, internal_flows: DataFrame | None = None,
                             public_monthly: DataFrame | None = None) -> DataFrame:
    """Macro months beside fixed-income ledger flows and public-fund monthly means.

    Each block of columns is added only when its mart is given; months
    without a match keep NULL, not 0.
    """
    out = macro_monthly.select("month_start", "selic_monthly_pct", "ipca_monthly_pct")
    if internal_flows is not None:
        fixed = (internal_flows.where(F.col("fund_type") == F.lit(FIXED_INCOME))
                 .groupBy("month_start")
                 .agg(F.sum("applications").alias("renda_fixa_applications"),
                      F.sum("redemptions").alias("renda_fixa_redemptions"),
                      F.sum("net_flow_amount").alias("renda_fixa_net_flow")))
        out = out.join(fixed, "month_start", "left")
    if public_monthly is not None:
        public = (public_monthly.groupBy("month_start")
                  .agg(F.avg("monthly_return").alias("avg_public_fund_return"),
                       F.avg("volatility").alias("avg_public_fund_volatility"),
                       F.sum("monthly_net_flow").alias("total_public_net_flow")))
        out = out.join(public, "month_start", "left")
    return out.orderBy("month_start")


def gold_market_comparison_monthly(market_monthly: DataFrame) -> DataFrame:
    """Listed fund vs index per month: both returns, their spread and both base-100 indexes.

    Other tickers add months but no columns; two rows of one ticker and month
    are an error.
    """
    indexed = base_100_index(market_monthly, "ticker", "month_start", "monthly_return",
                             "index_base_100")
    wide = pivot_series(indexed, "month_start", "ticker", MARKET_SERIES,
                        {"monthly_return": "_return", "index_base_100": "_index_base_100"})
    return (wide.select(
        "month_start", "bcri11_return", "ibovespa_return",
        (F.col("bcri11_return") - F.col("ibovespa_return")).alias("bcri11_minus_ibovespa_return"),
        "bcri11_index_base_100", "ibovespa_index_base_100")
        .orderBy("month_start"))
