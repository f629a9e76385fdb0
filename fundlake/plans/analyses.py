"""The ten business questions, answered from the gold facts and dimensions.

These read facts and dimensions, never marts.  Unlike the marts, they keep
NULL groups (plain SQL grouping) and use inner joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlake.functions.aggregates import correlation, log_compound_return, safe_ratio, slope
from fundlake.plans.ledger import FIXED_INCOME, dim_fund
from fundlake.plans.marts import INDEX_TICKER, LISTED_FUND_TICKER


def net_worth_trend(public_fact: DataFrame) -> DataFrame:
    """Monthly net worth of each named fund, by month and then size (NULLs last)."""
    return (public_fact.select("month_start", "public_fund_name", "net_worth", "fund_cnpj")
            .orderBy(F.col("month_start"), F.col("net_worth").desc_nulls_last(),
                     F.col("fund_cnpj"))
            .drop("fund_cnpj"))


def accumulated_return_log(public_fact: DataFrame) -> DataFrame:
    """exp(sum(ln(1 + r))) - 1 per fund over months with r > -1; funds without one are absent."""
    return (public_fact.where(F.col("monthly_return") > F.lit(-1.0))
            .groupBy("fund_cnpj", "public_fund_name")
            .agg(log_compound_return("monthly_return").alias("accumulated_return"))
            .orderBy(F.col("accumulated_return").desc_nulls_last(), F.col("fund_cnpj")))


def _with_calendar_and_type(fact: DataFrame, calendar: DataFrame, funds: DataFrame) -> DataFrame:
    cal = F.broadcast(calendar.select("date_key", "month_start"))
    kinds = dim_fund(funds).select("fund_key", "fund_type")
    return fact.join(cal, "date_key", "inner").join(kinds, "fund_key", "inner")


def monthly_flows_by_type(fact: DataFrame, calendar: DataFrame, funds: DataFrame) -> DataFrame:
    """Applications, redemptions and net flow per month and fund type."""
    return (_with_calendar_and_type(fact, calendar, funds)
            .groupBy("month_start", "fund_type")
            .agg(F.sum("application_amount").alias("applications"),
                 F.sum("redemption_amount").alias("redemptions"),
                 F.sum("net_flow_amount").alias("net_flow"))
            .orderBy("month_start", "fund_type"))


def profile_by_fund_type(fact: DataFrame, funds: DataFrame, customers: DataFrame) -> DataFrame:
    """Subscribed volume per fund type and investor profile; a NULL profile is its own group.

    The fact is first reduced per (fund type, customer), so the join with the
    customer dimension sees one row per pair instead of every transaction.
    """
    kinds = dim_fund(funds).select("fund_key", "fund_type")
    per_customer = (fact.join(kinds, "fund_key", "inner")
                    .groupBy("fund_type", "customer_id")
                    .agg(F.sum("application_amount").alias("applications")))
    return (per_customer.join(customers.select("customer_id", "investor_profile"),
                              "customer_id", "inner")
            .groupBy("fund_type", "investor_profile")
            .agg(F.sum("applications").alias("applications"))
            .orderBy(F.col("fund_type").asc_nulls_last(), F.col("applications").desc_nulls_last(),
                     F.col("investor_profile").asc_nulls_last()))


def city_volume(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Subscribed volume and net flow per city and state, NULL groups kept, largest first."""
    per_customer = (fact.groupBy("customer_id")
                    .agg(F.sum("application_amount").alias("applications"),
                         F.sum("net_flow_amount").alias("net_flow")))
    return (per_customer.join(customers.select("customer_id", "city", "state"),
                              "customer_id", "inner")
            .groupBy("city", "state")
            .agg(F.sum("applications").alias("applications"),
                 F.sum("net_flow").alias("net_flow"))
            .orderBy(F.col("applications").desc_nulls_last(), F.col("city").asc_nulls_last(),
                     F.col("state").asc_nulls_last()))


def selic_vs_fixed_income(fact: DataFrame, calendar: DataFrame, funds: DataFrame,
                          macro_monthly: DataFrame) -> DataFrame:
    """Monthly Selic beside fixed-income net flow, for months that have both."""
    flows = (_with_calendar_and_type(fact, calendar, funds)
             .where(F.col("fund_type") == F.lit(FIXED_INCOME))
             .groupBy("month_start").agg(F.sum("net_flow_amount").alias("renda_fixa_net_flow")))
    return (flows.join(macro_monthly.select("month_start", "selic_monthly_pct"),
                       "month_start", "inner")
            .select("month_start", "selic_monthly_pct", "renda_fixa_net_flow")
            .orderBy("month_start"))


def ipca_vs_return(public_fact: DataFrame, macro_monthly: DataFrame) -> DataFrame:
    """Each fund month beside the month's IPCA (months without a macro row drop out)."""
    macro = F.broadcast(macro_monthly.select("month_start", "ipca_monthly_pct"))
    return (public_fact.join(macro, "month_start", "inner")
            .select("month_start", "fund_cnpj", "public_fund_name", "ipca_monthly_pct",
                    "monthly_return"))


def market_returns(market_monthly: DataFrame) -> DataFrame:
    """Monthly return and volatility of the listed fund and the index, long form."""
    return (market_monthly.where(F.col("ticker").isin(LISTED_FUND_TICKER, INDEX_TICKER))
            .select("month_start", "ticker", "monthly_return", "volatility")
            .orderBy("month_start", "ticker"))


def return_risk_mean(public_fact: DataFrame) -> DataFrame:
    """Mean monthly return over mean daily volatility per fund, best first (NULLs last)."""
    out = public_fact.groupBy("fund_cnpj", "public_fund_name").agg(
        F.avg("monthly_return").alias("avg_monthly_return"),
        F.avg("volatility").alias("avg_daily_volatility"))
    return (out.withColumn("return_risk_ratio",
                           safe_ratio("avg_monthly_return", "avg_daily_volatility"))
            .orderBy(F.col("return_risk_ratio").desc_nulls_last(), F.col("fund_cnpj")))


def max_drawdown(public_monthly: DataFrame) -> DataFrame:
    """Largest fall of each fund's base-100 index from its running peak.

    The peak starts at the base level 100 and is the running maximum of the
    monthly index; drawdown = index / peak - 1.  Per fund: the most negative
    drawdown, the month it happened (earliest on ties) and the peak before it.
    The window holds one row per fund and month.
    """
    run = (Window.partitionBy("fund_cnpj").orderBy("month_start")
           .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    idx = F.col("return_index_base_100")
    peaks = public_monthly.select(
        "fund_cnpj", "public_fund_name", "month_start",
        F.greatest(F.lit(100.0), F.max(idx).over(run)).alias("peak"), idx.alias("idx"))
    dd = peaks.withColumn("drawdown", F.col("idx") / F.col("peak") - F.lit(1.0))
    worst = F.struct(F.col("drawdown"), F.col("month_start"))
    return (dd.groupBy("fund_cnpj", "public_fund_name")
            .agg(F.min_by(F.struct("drawdown", "month_start", "peak"), worst).alias("w"))
            .select("fund_cnpj", "public_fund_name", F.col("w.drawdown").alias("max_drawdown"),
                    F.col("w.month_start").alias("trough_month"),
                    F.col("w.peak").alias("peak_index"))
            .orderBy(F.col("max_drawdown").asc_nulls_last(), F.col("fund_cnpj")))


def fund_macro_market_relation(public_monthly: DataFrame, macro: DataFrame, market: DataFrame) -> DataFrame:
    """Per public fund: how its monthly return moves with inflation, Selic and the stock index.

    Each measure uses the months in which both of its values are known.
    """
    rates = macro.select("month_start", "ipca_monthly_pct", "selic_monthly_pct")
    index = market.where(F.col("ticker") == INDEX_TICKER).select(
        "month_start", F.col("monthly_return").alias("index_return"))
    rows = public_monthly.join(rates, "month_start", "left").join(index, "month_start", "left")
    return rows.groupBy("fund_cnpj", "public_fund_name").agg(
        F.count("monthly_return").alias("return_months"),
        correlation("monthly_return", "ipca_monthly_pct").alias("ipca_correlation"),
        correlation("monthly_return", "selic_monthly_pct").alias("selic_correlation"),
        correlation("monthly_return", "index_return").alias("ibovespa_correlation"),
        slope("monthly_return", "index_return").alias("ibovespa_beta"))
