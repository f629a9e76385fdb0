"""Reference SQL of the seven reporting marts.  Dialect: DuckDB."""

from fundlake.plans.funds_sql import FUND_STAGES
from fundlake.plans.ledger_sql import LEDGER_MART_STAGES
from fundlake.plans.markets_sql import MACRO_STAGES, MARKET_STAGES
from fundlake.plans.sqltext import with_stages

GOLD_PUBLIC_FUNDS_MONTHLY = """
SELECT *, idx / 100 - 1 AS accumulated_return FROM (
  SELECT *, round_even(100 * product(1 + coalesce(monthly_return, 0)) OVER (
           PARTITION BY fund_cnpj ORDER BY month_start
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 6) AS idx
  FROM fact_public_fund_monthly)
"""

GOLD_RISK_RETURN = """
SELECT *, accumulated_return / nullif(avg_daily_volatility, 0) AS return_risk_ratio FROM (
  SELECT fund_cnpj, public_fund_name, avg(monthly_return) AS avg_monthly_return,
         coalesce(product(1 + monthly_return) FILTER (WHERE monthly_return IS NOT NULL), 1) - 1
           AS accumulated_return,
         avg(volatility) AS avg_daily_volatility,
         arg_max(net_worth, month_start) FILTER (WHERE net_worth IS NOT NULL) AS last_net_worth,
         coalesce(sum(monthly_net_flow), 0) AS total_net_flow,
         count(DISTINCT month_start) AS months_count
  FROM gold_public_funds_monthly GROUP BY fund_cnpj, public_fund_name)
"""

GOLD_MACRO_FUNDS_MONTHLY = """
SELECT m.month_start, m.selic_monthly_pct, m.ipca_monthly_pct,
       f.renda_fixa_applications, f.renda_fixa_redemptions, f.renda_fixa_net_flow,
       p.avg_public_fund_return, p.avg_public_fund_volatility, p.total_public_net_flow
FROM fact_macro_monthly m
LEFT JOIN (SELECT month_start, sum(applications) AS renda_fixa_applications,
                  sum(redemptions) AS renda_fixa_redemptions,
                  sum(net_flow_amount) AS renda_fixa_net_flow
           FROM gold_internal_flows_monthly WHERE fund_type = 'Renda Fixa'
           GROUP BY month_start) f ON m.month_start = f.month_start
LEFT JOIN (SELECT month_start, avg(monthly_return) AS avg_public_fund_return,
                  avg(volatility) AS avg_public_fund_volatility,
                  sum(monthly_net_flow) AS total_public_net_flow
           FROM gold_public_funds_monthly GROUP BY month_start) p ON m.month_start = p.month_start
"""

GOLD_MARKET_COMPARISON_MONTHLY = """
SELECT month_start, b AS bcri11_return, i AS ibovespa_return, b - i AS bcri11_minus_ibovespa_return,
       bi AS bcri11_index_base_100, ii AS ibovespa_index_base_100
FROM (
  SELECT month_start,
         max(CASE WHEN ticker = 'BCRI11.SA' THEN monthly_return END) AS b,
         max(CASE WHEN ticker = '^BVSP' THEN monthly_return END) AS i,
         max(CASE WHEN ticker = 'BCRI11.SA' THEN idx END) AS bi,
         max(CASE WHEN ticker = '^BVSP' THEN idx END) AS ii
  FROM (SELECT *, round_even(100 * product(1 + coalesce(monthly_return, 0)) OVER (
                   PARTITION BY ticker ORDER BY month_start
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 6) AS idx
        FROM fact_market_monthly)
  GROUP BY month_start)
"""

ALL_STAGES = (LEDGER_MART_STAGES + FUND_STAGES + MACRO_STAGES + MARKET_STAGES + [
    ("gold_public_funds_monthly",
     "SELECT * EXCLUDE (idx, accumulated_return), idx AS return_index_base_100, "
     "accumulated_return FROM (" + GOLD_PUBLIC_FUNDS_MONTHLY + ")"),
    ("gold_risk_return", GOLD_RISK_RETURN),
    ("gold_macro_funds_monthly", GOLD_MACRO_FUNDS_MONTHLY),
    ("gold_market_comparison_monthly", GOLD_MARKET_COMPARISON_MONTHLY),
])

GOLD_PUBLIC_FUNDS_MONTHLY_SQL = with_stages(ALL_STAGES, "SELECT * FROM gold_public_funds_monthly")
GOLD_RISK_RETURN_SQL = with_stages(ALL_STAGES, "SELECT * FROM gold_risk_return")
GOLD_MACRO_FUNDS_MONTHLY_SQL = with_stages(ALL_STAGES, "SELECT * FROM gold_macro_funds_monthly")
GOLD_MARKET_COMPARISON_MONTHLY_SQL = with_stages(
    ALL_STAGES, "SELECT * FROM gold_market_comparison_monthly")
