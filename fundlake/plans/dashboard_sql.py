"""Reference SQL of the dashboard datasets over the default period.  Dialect: DuckDB."""

from fundlake.plans.marts_sql import ALL_STAGES
from fundlake.plans.sqltext import with_stages

PERIOD = """
SELECT coalesce(min(month_start), DATE '2026-06-30') AS first_month,
       coalesce(max(month_start), DATE '2026-06-30') AS last_month
FROM (SELECT month_start FROM gold_public_funds_monthly
      UNION ALL SELECT month_start FROM gold_internal_flows_monthly
      UNION ALL SELECT month_start FROM gold_macro_funds_monthly
      UNION ALL SELECT month_start FROM gold_market_comparison_monthly)
"""

LATEST = """
SELECT fund_cnpj, month_start, public_fund_name, net_worth, monthly_return, volatility
FROM (SELECT g.*, row_number() OVER (PARTITION BY fund_cnpj ORDER BY month_start DESC) AS rn
      FROM gold_public_funds_monthly g, period p
      WHERE g.month_start BETWEEN p.first_month AND p.last_month)
WHERE rn = 1
"""

PM_IN = """
SELECT g.* FROM gold_public_funds_monthly g, period p
WHERE g.month_start BETWEEN p.first_month AND p.last_month
"""

FL_IN = """
SELECT g.* FROM gold_internal_flows_monthly g, period p
WHERE g.month_start BETWEEN p.first_month AND p.last_month
"""

MC_IN = """
SELECT g.* FROM gold_macro_funds_monthly g, period p
WHERE g.month_start BETWEEN p.first_month AND p.last_month
"""

MK_IN = """
SELECT g.* FROM gold_market_comparison_monthly g, period p
WHERE g.month_start BETWEEN p.first_month AND p.last_month
"""

STAGES = ALL_STAGES + [("period", PERIOD), ("latest", LATEST), ("pm_in", PM_IN),
                       ("fl_in", FL_IN), ("mc_in", MC_IN), ("mk_in", MK_IN)]


def brl_sql(v: str) -> str:
    return f"'R$ ' || translate(format('{{:,.2f}}', coalesce({v}, 0.0)), ',.', '.,')"


def brl_compact_sql(v: str) -> str:
    x = f"coalesce({v}, 0.0)"
    parts = [(1e12, " tri"), (1e9, " bi"), (1e6, " mi"), (1e3, " mil")]
    whens = " ".join(
        f"WHEN abs({x}) >= {t} THEN 'R$ ' || translate(format('{{:,.2f}}', {x} / {t}), ',.', '.,') "
        f"|| '{s}'" for t, s in parts)
    return f"CASE {whens} ELSE {brl_sql(v)} END"


def pct_sql(v: str) -> str:
    return f"replace(format('{{:.2f}}', coalesce({v}, 0.0) * 100), '.', ',') || '%'"


PERIOD_BOUNDS_SQL = with_stages(STAGES, "SELECT * FROM period")
LATEST_FUND_MONTH_SQL = with_stages(STAGES, "SELECT * FROM latest")

OVERVIEW_KPIS_SQL = with_stages(STAGES, f"""
SELECT *, {brl_compact_sql('total_net_worth')} AS net_worth_label,
       {brl_sql('total_net_worth')} AS net_worth_exact,
       {brl_compact_sql('total_applications')} AS applications_label,
       {brl_sql('total_applications')} AS applications_exact,
       {brl_compact_sql('total_redemptions')} AS redemptions_label,
       {brl_sql('total_redemptions')} AS redemptions_exact,
       {brl_compact_sql('total_net_flow')} AS net_flow_label,
       {brl_sql('total_net_flow')} AS net_flow_exact,
       {pct_sql('avg_monthly_return')} AS return_label
FROM (SELECT (SELECT coalesce(sum(net_worth), 0) FROM latest) AS total_net_worth,
             (SELECT coalesce(sum(applications), 0) FROM fl_in) AS total_applications,
             (SELECT coalesce(sum(redemptions), 0) FROM fl_in) AS total_redemptions,
             (SELECT coalesce(sum(net_flow_amount), 0) FROM fl_in) AS total_net_flow,
             (SELECT avg(monthly_return) FROM pm_in) AS avg_monthly_return)
""")

TOP_FUNDS_NET_WORTH_SERIES_SQL = with_stages(STAGES, """
SELECT month_start, fund_cnpj, public_fund_name, net_worth FROM pm_in
WHERE public_fund_name IN (
  SELECT public_fund_name FROM latest ORDER BY net_worth DESC NULLS LAST, fund_cnpj LIMIT 8)
""")

TOP_ACCUMULATED_RETURN_SQL = with_stages(STAGES, """
SELECT fund_cnpj, public_fund_name, accumulated_return FROM gold_risk_return
WHERE accumulated_return IS NOT NULL
ORDER BY accumulated_return DESC, fund_cnpj LIMIT 10
""")

MONTHLY_FLOWS_LONG_SQL = with_stages(STAGES, """
SELECT month_start, 'applications' AS tipo, sum(applications) AS valor FROM fl_in GROUP BY month_start
UNION ALL
SELECT month_start, 'redemptions' AS tipo, sum(redemptions) AS valor FROM fl_in GROUP BY month_start
""")

TOP_NET_FLOW_MONTHS_SQL = with_stages(STAGES, """
SELECT month_start, net_flow_amount, strftime(month_start, '%m/%Y') AS mes_ano FROM (
  SELECT month_start, sum(net_flow_amount) AS net_flow_amount FROM fl_in GROUP BY month_start)
ORDER BY net_flow_amount DESC, month_start LIMIT 12
""")

FUND_TABLE_SQL = with_stages(STAGES, """
SELECT month_start, fund_cnpj, public_fund_name, net_worth, monthly_net_flow, monthly_return,
       volatility FROM pm_in
""")

PROFILE_RANKING_SQL = with_stages(STAGES, "SELECT * FROM gold_investor_profile_fund_type")

TOP_CITIES_SQL = with_stages(STAGES, """
SELECT *, city || ' - ' || state AS cidade_uf FROM gold_city_investment
ORDER BY applications DESC, state, city LIMIT 15
""")

SELIC_FLOW_SERIES_SQL = with_stages(STAGES, """
SELECT month_start, selic_monthly_pct, renda_fixa_net_flow FROM mc_in
""")

IPCA_RETURN_POINTS_SQL = with_stages(STAGES, """
SELECT month_start, ipca_monthly_pct, avg_public_fund_return FROM mc_in
""")

MARKET_INDEX_LONG_SQL = with_stages(STAGES, """
SELECT month_start, 'bcri11_index_base_100' AS indice, bcri11_index_base_100 AS valor FROM mk_in
UNION ALL
SELECT month_start, 'ibovespa_index_base_100' AS indice, ibovespa_index_base_100 AS valor FROM mk_in
""")

RISK_RETURN_POINTS_SQL = with_stages(STAGES, """
SELECT fund_cnpj, public_fund_name, avg_daily_volatility, accumulated_return, last_net_worth
FROM gold_risk_return
""")

TOP_RETURN_RISK_SQL = with_stages(STAGES, """
SELECT fund_cnpj, public_fund_name, accumulated_return, avg_daily_volatility, last_net_worth,
       return_risk_ratio FROM gold_risk_return
WHERE return_risk_ratio IS NOT NULL ORDER BY return_risk_ratio DESC, fund_cnpj LIMIT 15
""")
