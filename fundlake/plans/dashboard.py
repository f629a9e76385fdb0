"""Dashboard datasets: the tables behind each chart, computed from the marts.

Datasets marked "in period" keep mart rows with ``first <= month_start <=
last``; the default period is :func:`period_bounds`.  Top-k datasets use a
bounded top-k (``orderBy().limit()``), which Spark plans as a per-partition
take-ordered followed by a merge of k rows per partition.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.functions.calendar import month_label
from fundlake.functions.money import format_brl, format_brl_compact, format_pct
from fundlake.functions.text import city_label
from fundlake.operators.relational import in_period, union_by_name
from fundlake.operators.reshape import unpivot_series
from fundlake.operators.windows import latest_per_key

DEFAULT_AS_OF = _dt.date(2026, 6, 30)

MART_MONTH_SOURCES = ["gold_public_funds_monthly", "gold_internal_flows_monthly",
                      "gold_macro_funds_monthly", "gold_market_comparison_monthly"]


@dataclass(frozen=True)
class Period:
    """An inclusive analysis period on ``month_start``."""

    first: _dt.date
    last: _dt.date


def period_bounds_frame(marts: dict[str, DataFrame | None],
                        as_of: _dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """One row: smallest and largest ``month_start`` over the monthly marts present.

    Absent or empty marts add nothing; with no month at all both bounds are
    ``as_of``.  A global aggregate always yields exactly one row.
    """
    as_of = _dt.date.fromisoformat(str(as_of))
    months = [marts[n].select("month_start") for n in MART_MONTH_SOURCES
              if marts.get(n) is not None]
    if not months:
        raise ValueError("period bounds need at least one monthly mart")
    allm = union_by_name(months)
    return allm.agg(F.coalesce(F.min("month_start"), F.lit(as_of)).alias("first_month"),
                    F.coalesce(F.max("month_start"), F.lit(as_of)).alias("last_month"))


def period_bounds(marts: dict[str, DataFrame | None],
                  as_of: _dt.date | str = DEFAULT_AS_OF) -> Period:
    """The default period as driver-side values (a single aggregated row)."""
    present = [n for n in MART_MONTH_SOURCES if marts.get(n) is not None]
    if not present:
        d = _dt.date.fromisoformat(str(as_of))
        return Period(d, d)
    row = period_bounds_frame(marts, as_of).first()
    return Period(row["first_month"], row["last_month"])


def latest_fund_month(public_monthly: DataFrame, period: Period) -> DataFrame:
    """Each fund's latest in-period month, the whole row even when measures are NULL."""
    rows = in_period(public_monthly, period.first, period.last).select(
        "fund_cnpj", "month_start", "public_fund_name", "net_worth", "monthly_return",
        "volatility")
    return latest_per_key(rows, "fund_cnpj", "month_start")


def overview_kpis(public_monthly: DataFrame | None, internal_flows: DataFrame | None,
                  period: Period, spark=None) -> DataFrame:
    """One row: latest total net worth, ledger flow totals, mean monthly return, and labels.

    The three sources are stacked into one union and aggregated once, so the
    result is a single row even when a source is absent or empty.
    """
    parts = []
    if public_monthly is not None:
        latest = latest_fund_month(public_monthly, period)
        parts.append(latest.select(F.col("net_worth").alias("nw")))
        parts.append(in_period(public_monthly, period.first, period.last)
                     .select(F.col("monthly_return").alias("ret")))
    if internal_flows is not None:
        parts.append(in_period(internal_flows, period.first, period.last)
                     .select(F.col("applications").alias("app"),
                             F.col("redemptions").alias("red"),
                             F.col("net_flow_amount").alias("net")))
    if not parts:
        if spark is None:
            raise ValueError("the overview needs a mart or a session")
        parts.append(spark.createDataFrame([], "nw double"))
    stacked = union_by_name(parts)
    for c in ["nw", "app", "red", "net", "ret"]:
        if c not in stacked.columns:
            stacked = stacked.withColumn(c, F.lit(None).cast("double"))
    totals = stacked.agg(
        F.coalesce(F.sum("nw"), F.lit(0.0)).alias("total_net_worth"),
        F.coalesce(F.sum("app"), F.lit(0.0)).alias("total_applications"),
        F.coalesce(F.sum("red"), F.lit(0.0)).alias("total_redemptions"),
        F.coalesce(F.sum("net"), F.lit(0.0)).alias("total_net_flow"),
        F.avg("ret").alias("avg_monthly_return"))
    return totals.select(
        "*",
        format_brl_compact("total_net_worth").alias("net_worth_label"),
        format_brl("total_net_worth").alias("net_worth_exact"),
        format_brl_compact("total_applications").alias("applications_label"),
        format_brl("total_applications").alias("applications_exact"),
        format_brl_compact("total_redemptions").alias("redemptions_label"),
        format_brl("total_redemptions").alias("redemptions_exact"),
        format_brl_compact("total_net_flow").alias("net_flow_label"),
        format_brl("total_net_flow").alias("net_flow_exact"),
        format_pct("avg_monthly_return").alias("return_label"))


def top_funds_net_worth_series(public_monthly: DataFrame, period: Period, k: int = 8
                               ) -> DataFrame:
    """In-period series of the ``k`` funds largest by latest net worth, matched by name.

    Other funds sharing one of those names come along.  The chosen names
    (at most ``k``) are broadcast into a semi-join.
    """
    latest = latest_fund_month(public_monthly, period)
    names = (latest.orderBy(F.col("net_worth").desc_nulls_last(), F.col("fund_cnpj"))
             .limit(k).select("public_fund_name"))
    rows = in_period(public_monthly, period.first, period.last)
    return (rows.join(F.broadcast(names.distinct()), "public_fund_name", "left_semi")
            .select("month_start", "fund_cnpj", "public_fund_name", "net_worth")
            .orderBy("month_start", "fund_cnpj"))


def top_accumulated_return(risk_return: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` funds with the highest total return (NULLs never chosen), shown ascending."""
    top = (risk_return.where(F.col("accumulated_return").isNotNull())
           .orderBy(F.col("accumulated_return").desc(), F.col("fund_cnpj")).limit(k))
    return (top.select("fund_cnpj", "public_fund_name", "accumulated_return")
            .orderBy(F.col("accumulated_return").asc(), F.col("fund_cnpj").desc()))


def _monthly_totals(internal_flows: DataFrame, period: Period) -> DataFrame:
    return (in_period(internal_flows, period.first, period.last).groupBy("month_start")
            .agg(F.sum("applications").alias("applications"),
                 F.sum("redemptions").alias("redemptions"),
                 F.sum("net_flow_amount").alias("net_flow_amount")))


def monthly_flows_long(internal_flows: DataFrame, period: Period) -> DataFrame:
    """In-period monthly applications and redemptions as (month_start, tipo, valor)."""
    totals = _monthly_totals(internal_flows, period)
    return (unpivot_series(totals, ["month_start"], ["applications", "redemptions"],
                           "tipo", "valor")
            .orderBy("month_start", "tipo"))


def top_net_flow_months(internal_flows: DataFrame, period: Period, k: int = 12) -> DataFrame:
    """The ``k`` in-period months with the largest net flow (ties: earlier month), ascending."""
    totals = _monthly_totals(internal_flows, period)
    top = (totals.orderBy(F.col("net_flow_amount").desc_nulls_last(), F.col("month_start"))
           .limit(k))
    return (top.select("month_start", "net_flow_amount",
                       month_label("month_start").alias("mes_ano"))
            .orderBy(F.col("net_flow_amount").asc(), F.col("month_start").desc()))


def fund_table(public_monthly: DataFrame, period: Period) -> DataFrame:
    """In-period fund months, largest net worth first (NULLs last)."""
    return (in_period(public_monthly, period.first, period.last)
            .select("month_start", "fund_cnpj", "public_fund_name", "net_worth",
                    "monthly_net_flow", "monthly_return", "volatility")
            .orderBy(F.col("net_worth").desc_nulls_last(), F.col("fund_cnpj"),
                     F.col("month_start")))


def profile_ranking(profile_mart: DataFrame) -> DataFrame:
    """Investor profiles ranked by applications within each fund type."""
    return profile_mart.orderBy(F.col("fund_type").asc(), F.col("applications").desc(),
                                F.col("investor_profile").asc())


def top_cities(city_mart: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` cities with the most applications, with a ``city - state`` label, ascending."""
    top = city_mart.orderBy(F.col("applications").desc_nulls_last(), F.col("state"),
                            F.col("city")).limit(k)
    return (top.withColumn("cidade_uf", city_label("city", "state"))
            .orderBy(F.col("applications").asc(), F.col("state").desc(), F.col("city").desc()))


def selic_flow_series(macro_mart: DataFrame, period: Period) -> DataFrame:
    """In-period Selic beside fixed-income net flow (NULL flow kept)."""
    return (in_period(macro_mart, period.first, period.last)
            .select("month_start", "selic_monthly_pct", "renda_fixa_net_flow")
            .orderBy("month_start"))


def ipca_return_points(macro_mart: DataFrame, period: Period) -> DataFrame:
    """In-period IPCA beside the mean public fund return."""
    return (in_period(macro_mart, period.first, period.last)
            .select("month_start", "ipca_monthly_pct", "avg_public_fund_return")
            .orderBy("month_start"))


def market_index_long(market_mart: DataFrame, period: Period) -> DataFrame:
    """In-period base-100 indexes in long form (not rebased to the period start)."""
    rows = in_period(market_mart, period.first, period.last)
    return (unpivot_series(rows, ["month_start"],
                           ["bcri11_index_base_100", "ibovespa_index_base_100"], "indice", "valor")
            .orderBy("month_start", "indice"))


def risk_return_points(risk_return: DataFrame) -> DataFrame:
    """Volatility, total return and size of every fund."""
    return risk_return.select("fund_cnpj", "public_fund_name", "avg_daily_volatility",
                              "accumulated_return", "last_net_worth")


def top_return_risk(risk_return: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` funds with the best total-return-to-risk ratio (NULL ratios never chosen)."""
    return (risk_return.where(F.col("return_risk_ratio").isNotNull())
            .orderBy(F.col("return_risk_ratio").desc(), F.col("fund_cnpj")).limit(k)
            .select("fund_cnpj", "public_fund_name", "accumulated_return",
                    "avg_daily_volatility", "last_net_worth", "return_risk_ratio"))


def dashboard_datasets(marts: dict[str, DataFrame | None], period: Period, spark=None
                       ) -> dict[str, DataFrame | None]:
    """All thirteen datasets for one period; a dataset whose mart is absent is ``None``."""
    pm = marts.get("gold_public_funds_monthly")
    rr = marts.get("gold_risk_return")
    fl = marts.get("gold_internal_flows_monthly")
    pr = marts.get("gold_investor_profile_fund_type")
    ct = marts.get("gold_city_investment")
    mc = marts.get("gold_macro_funds_monthly")
    mk = marts.get("gold_market_comparison_monthly")

    def need(frame, build):
        return None if frame is None else build(frame)

    return {
        "overview_kpis": overview_kpis(pm, fl, period, spark)
        if (pm is not None or fl is not None or spark is not None) else None,
        "top_funds_net_worth_series": need(pm, lambda d: top_funds_net_worth_series(d, period)),
        "top_accumulated_return": need(rr, top_accumulated_return),
        "monthly_flows_long": need(fl, lambda d: monthly_flows_long(d, period)),
        "top_net_flow_months": need(fl, lambda d: top_net_flow_months(d, period)),
        "fund_table": need(pm, lambda d: fund_table(d, period)),
        "profile_ranking": need(pr, profile_ranking),
        "top_cities": need(ct, top_cities),
        "selic_flow_series": need(mc, lambda d: selic_flow_series(d, period)),
        "ipca_return_points": need(mc, lambda d: ipca_return_points(d, period)),
        "market_index_long": need(mk, lambda d: market_index_long(d, period)),
        "risk_return_points": need(rr, risk_return_points),
        "top_return_risk": need(rr, top_return_risk),
    }
