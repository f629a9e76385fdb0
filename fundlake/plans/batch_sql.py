"""Reference SQL of the batch summaries: row counts of what each job writes.

Dialect: DuckDB.  Counts are taken over the stages of the reference statements
of each table, so a summary matches when every table it counts matches.
"""

from fundlake.plans import dashboard_sql
from fundlake.plans.funds_sql import SILVER_REGISTRY, TOP_FUNDS, TYPED_REPORTS, USABLE_LINES
from fundlake.plans.ledger_sql import LEDGER_MART_STAGES
from fundlake.plans.marts_sql import ALL_STAGES
from fundlake.plans.sqltext import with_stages

REPORT_MONTH_COVERAGE_SQL = """
SELECT m.month_start, m.source_file, coalesce(c.n, 0) AS line_count,
       coalesce(c.n, 0) > 0 AS present,
       coalesce(c.n, 0) > 0 OR year(m.month_start) = 2026 AS tolerated
FROM (SELECT CAST(d AS DATE) AS month_start,
             'inf_diario_fi_' || strftime(d, '%Y%m') || '.csv' AS source_file
      FROM (SELECT unnest(generate_series(DATE '2021-01-01', DATE '2026-06-01',
                                          INTERVAL 1 MONTH)) AS d)) m
LEFT JOIN (SELECT source_file, count(*) AS n FROM fund_reports GROUP BY source_file) c
  ON m.source_file = c.source_file
"""


def _counts(layer_tables: list[tuple[str, str, str]], columns: str) -> str:
    parts = [f"SELECT {sel}, count(*) AS row_count FROM {table}"
             for sel, table, _ in layer_tables]
    return f"SELECT {columns} FROM (\n" + "\nUNION ALL\n".join(parts) + "\n)"


def _layered(rows: list[tuple[str, str]]) -> list[tuple[str, str, str]]:
    return [(f"'{layer}' AS layer, '{name}' AS table_name", source, name)
            for layer, name, source in rows]


LEDGER_BATCH_RUN_SQL = with_stages(LEDGER_MART_STAGES, _counts(_layered([
    ("silver", "silver_internal_customers", "silver_ledger_customers"),
    ("silver", "silver_internal_accounts", "ledger_accounts"),
    ("silver", "silver_internal_funds", "ledger_funds"),
    ("silver", "silver_internal_transactions", "silver_ledger_transactions"),
    ("gold", "dim_date", "dim_date"),
    ("gold", "dim_customer", "dim_customer"),
    ("gold", "dim_fund", "dim_fund"),
    ("gold", "fact_transactions", "fact_transactions"),
    ("gold", "gold_internal_flows_monthly", "gold_internal_flows_monthly"),
    ("gold", "gold_investor_profile_fund_type", "gold_investor_profile_fund_type"),
    ("gold", "gold_city_investment", "gold_city_investment"),
]), "layer, table_name, row_count"))

MARTS = ["gold_public_funds_monthly", "gold_risk_return", "gold_internal_flows_monthly",
         "gold_investor_profile_fund_type", "gold_city_investment", "gold_macro_funds_monthly",
         "gold_market_comparison_monthly"]
GOLD = ["dim_date", "dim_customer", "dim_fund", "fact_transactions", "fact_public_fund_monthly",
        "fact_macro_monthly", "fact_market_monthly"] + MARTS

MART_REFRESH_SQL = with_stages(ALL_STAGES, _counts(
    [(f"'{m}' AS mart", m, m) for m in MARTS], "mart, row_count"))

LOAD_WAREHOUSE_SQL = with_stages(ALL_STAGES, _counts(
    [(f"'{t}' AS table_name", t, t) for t in GOLD], "table_name, row_count"))

DATASET_SOURCES = {
    "overview_kpis": "(SELECT 1)",
    "top_funds_net_worth_series": "top_funds_net_worth_series",
    "top_accumulated_return": "top_accumulated_return",
    "monthly_flows_long": "monthly_flows_long",
    "top_net_flow_months": "top_net_flow_months",
    "fund_table": "pm_in",
    "profile_ranking": "gold_investor_profile_fund_type",
    "top_cities": "top_cities",
    "selic_flow_series": "mc_in",
    "ipca_return_points": "mc_in",
    "market_index_long": "market_index_long",
    "risk_return_points": "gold_risk_return",
    "top_return_risk": "top_return_risk",
}

_DATASET_STAGES = dashboard_sql.STAGES + [
    ("top_funds_net_worth_series", """
SELECT * FROM pm_in WHERE public_fund_name IN (
  SELECT public_fund_name FROM latest ORDER BY net_worth DESC NULLS LAST, fund_cnpj LIMIT 8)"""),
    ("top_accumulated_return", """
SELECT * FROM gold_risk_return WHERE accumulated_return IS NOT NULL
ORDER BY accumulated_return DESC, fund_cnpj LIMIT 10"""),
    ("monthly_flows_long", """
SELECT month_start, 'a' FROM fl_in GROUP BY month_start
UNION ALL SELECT month_start, 'r' FROM fl_in GROUP BY month_start"""),
    ("top_net_flow_months", """
SELECT month_start FROM fl_in GROUP BY month_start
ORDER BY sum(net_flow_amount) DESC, month_start LIMIT 12"""),
    ("top_cities", "SELECT * FROM gold_city_investment ORDER BY applications DESC LIMIT 15"),
    ("market_index_long", "SELECT * FROM mk_in UNION ALL SELECT * FROM mk_in"),
    ("top_return_risk", """
SELECT * FROM gold_risk_return WHERE return_risk_ratio IS NOT NULL
ORDER BY return_risk_ratio DESC, fund_cnpj LIMIT 15"""),
]

DASHBOARD_REFRESH_SQL = with_stages(_DATASET_STAGES, _counts(
    [(f"'{d}' AS dataset", src, d) for d, src in DATASET_SOURCES.items()],
    "dataset, row_count"))


def _restricted(stages: list[tuple[str, str]]) -> list[tuple[str, str]]:
    """Stages with report lines and registry rows limited to the chosen top funds."""
    chosen = "SELECT fund_cnpj FROM top_funds"
    swap = {
        "typed_reports": f"SELECT * FROM ({TYPED_REPORTS}) WHERE fund_cnpj IN ({chosen})",
        "silver_registry": f"SELECT * FROM ({SILVER_REGISTRY}) WHERE fund_cnpj IN ({chosen})",
    }
    head = [("usable_lines", USABLE_LINES), ("top_funds", TOP_FUNDS)]
    return head + [(n, swap.get(n, body)) for n, body in stages]


MEDALLION_BATCH_RUN_SQL = with_stages(_restricted(ALL_STAGES), _counts(_layered([
    ("silver", "silver_internal_customers", "silver_ledger_customers"),
    ("silver", "silver_internal_accounts", "ledger_accounts"),
    ("silver", "silver_internal_funds", "ledger_funds"),
    ("silver", "silver_internal_transactions", "silver_ledger_transactions"),
    ("silver", "silver_cvm_fund_daily", "silver_fund_daily"),
    ("silver", "silver_cvm_registry", "silver_registry"),
    ("silver", "silver_macro_daily", "silver_macro_daily"),
    ("silver", "silver_market_daily", "market_rows"),
] + [("gold", t, t) for t in GOLD]), "layer, table_name, row_count"))
