"""Reference SQL of the ten business questions.  Dialect: DuckDB."""

from fundlake.plans.marts_sql import ALL_STAGES
from fundlake.plans.sqltext import with_stages

NET_WORTH_TREND_SQL = with_stages(ALL_STAGES, """
SELECT month_start, public_fund_name, net_worth FROM fact_public_fund_monthly
""")

ACCUMULATED_RETURN_LOG_SQL = with_stages(ALL_STAGES, """
SELECT fund_cnpj, public_fund_name, exp(sum(ln(1 + monthly_return))) - 1 AS accumulated_return
FROM fact_public_fund_monthly WHERE monthly_return > -1
GROUP BY fund_cnpj, public_fund_name
""")

MONTHLY_FLOWS_BY_TYPE_SQL = with_stages(ALL_STAGES, """
SELECT d.month_start, n.fund_type, sum(f.application_amount) AS applications,
       sum(f.redemption_amount) AS redemptions, sum(f.net_flow_amount) AS net_flow
FROM fact_transactions f JOIN dim_date d ON f.date_key = d.date_key
JOIN dim_fund n ON f.fund_key = n.fund_key
GROUP BY d.month_start, n.fund_type
""")

PROFILE_BY_FUND_TYPE_SQL = with_stages(ALL_STAGES, """
SELECT n.fund_type, c.investor_profile, sum(f.application_amount) AS applications
FROM fact_transactions f JOIN dim_customer c ON f.customer_id = c.customer_id
JOIN dim_fund n ON f.fund_key = n.fund_key
GROUP BY n.fund_type, c.investor_profile
""")

CITY_VOLUME_SQL = with_stages(ALL_STAGES, """
SELECT c.city, c.state, sum(f.application_amount) AS applications, sum(f.net_flow_amount) AS net_flow
FROM fact_transactions f JOIN dim_customer c ON f.customer_id = c.customer_id
GROUP BY c.city, c.state
""")

SELIC_VS_FIXED_INCOME_SQL = with_stages(ALL_STAGES, """
SELECT m.month_start, m.selic_monthly_pct, sum(f.net_flow_amount) AS renda_fixa_net_flow
FROM fact_transactions f JOIN dim_date d ON f.date_key = d.date_key
JOIN dim_fund n ON f.fund_key = n.fund_key
JOIN fact_macro_monthly m ON d.month_start = m.month_start
WHERE n.fund_type = 'Renda Fixa'
GROUP BY m.month_start, m.selic_monthly_pct
""")

IPCA_VS_RETURN_SQL = with_stages(ALL_STAGES, """
SELECT p.month_start, p.fund_cnpj, p.public_fund_name, m.ipca_monthly_pct, p.monthly_return
FROM fact_public_fund_monthly p JOIN fact_macro_monthly m ON p.month_start = m.month_start
""")

MARKET_RETURNS_SQL = with_stages(ALL_STAGES, """
SELECT month_start, ticker, monthly_return, volatility FROM fact_market_monthly
WHERE ticker IN ('BCRI11.SA', '^BVSP')
""")

RETURN_RISK_MEAN_SQL = with_stages(ALL_STAGES, """
SELECT fund_cnpj, public_fund_name, avg(monthly_return) AS avg_monthly_return,
       avg(volatility) AS avg_daily_volatility,
       avg(monthly_return) / nullif(avg(volatility), 0) AS return_risk_ratio
FROM fact_public_fund_monthly GROUP BY fund_cnpj, public_fund_name
""")

MAX_DRAWDOWN_SQL = with_stages(ALL_STAGES, """
SELECT fund_cnpj, public_fund_name,
       arg_min(dd, (dd, month_start)) AS max_drawdown,
       arg_min(month_start, (dd, month_start)) AS trough_month,
       arg_min(peak, (dd, month_start)) AS peak_index
FROM (
  SELECT *, return_index_base_100 / peak - 1 AS dd FROM (
    SELECT *, greatest(100.0, max(return_index_base_100) OVER (
             PARTITION BY fund_cnpj ORDER BY month_start
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS peak
    FROM gold_public_funds_monthly))
GROUP BY fund_cnpj, public_fund_name
""")
