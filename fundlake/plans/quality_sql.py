"""Reference SQL of the data-quality reports.  Dialect: DuckDB."""

from fundlake.plans.funds_sql import report_number_sql, whole_number_sql
from fundlake.plans.ledger_sql import LEDGER_MART_STAGES, iso_date_sql
from fundlake.plans.sqltext import with_stages

_BAD_NUMBERS = " + ".join(
    [f"CAST({c} IS NOT NULL AND {report_number_sql(c)} IS NULL AS INTEGER)"
     for c in ["vl_total", "vl_quota", "vl_patrim_liq", "captc_dia", "resg_dia"]]
    + [f"CAST(nr_cotst IS NOT NULL AND {whole_number_sql('nr_cotst')} IS NULL AS INTEGER)"])

FUND_REPORT_VALIDATION_SQL = f"""
SELECT source_file, count(*) AS lines,
       count(*) FILTER (WHERE cnpj_fundo IS NULL AND cnpj_fundo_classe IS NULL) AS no_id,
       count(*) FILTER (WHERE coalesce(cnpj_fundo, cnpj_fundo_classe) IS NOT NULL
                        AND {iso_date_sql('dt_comptc')} IS NULL) AS bad_date,
       count(*) - count(*) FILTER (WHERE cnpj_fundo IS NULL AND cnpj_fundo_classe IS NULL)
         - count(*) FILTER (WHERE coalesce(cnpj_fundo, cnpj_fundo_classe) IS NOT NULL
                            AND {iso_date_sql('dt_comptc')} IS NULL) AS kept,
       CAST(sum({_BAD_NUMBERS}) AS BIGINT) AS bad_numbers,
       count(*) - count(DISTINCT line_no) AS duplicate_lines
FROM fund_reports GROUP BY source_file
"""

LEDGER_VALIDATION_SQL = f"""
SELECT check_name, row_count FROM (
  SELECT 'bad_date' AS check_name,
         count(*) FILTER (WHERE {iso_date_sql('transaction_date')} IS NULL) AS row_count
  FROM ledger_transactions
  UNION ALL SELECT 'null_fund', count(*) FILTER (WHERE fund_key IS NULL) FROM ledger_transactions
  UNION ALL SELECT 'unknown_fund', count(*) FILTER (
      WHERE fund_key IS NOT NULL AND fund_key NOT IN (SELECT fund_key FROM ledger_funds))
    FROM ledger_transactions
  UNION ALL SELECT 'bad_amount', count(*) FILTER (
      WHERE NOT coalesce(regexp_full_match(amount, ' *[+-]?[0-9]+(\\.[0-9]+)? *'), false))
    FROM ledger_transactions
  UNION ALL SELECT 'unknown_type', count(*) FILTER (
      WHERE NOT coalesce(transaction_type IN ('Aplicacao', 'Resgate'), false))
    FROM ledger_transactions
  UNION ALL SELECT 'null_customer', count(*) FILTER (WHERE customer_id IS NULL)
    FROM ledger_transactions
  UNION ALL SELECT 'unknown_customer', count(*) FILTER (
      WHERE customer_id IS NOT NULL
        AND customer_id NOT IN (SELECT customer_id FROM ledger_customers))
    FROM ledger_transactions
  UNION ALL SELECT 'repeated_row', count(*) - count(DISTINCT transaction_id)
    FROM ledger_transactions)
"""

MART_RECONCILIATION_SQL = with_stages(LEDGER_MART_STAGES, """
SELECT 'fact_transactions' AS source, sum(application_amount) AS applications,
       sum(redemption_amount) AS redemptions, sum(net_flow_amount) AS net_flow_amount,
       count(*) AS transaction_count FROM fact_transactions
UNION ALL
SELECT 'gold_internal_flows_monthly', sum(applications), sum(redemptions), sum(net_flow_amount),
       CAST(sum(transaction_count) AS BIGINT) FROM gold_internal_flows_monthly
UNION ALL
SELECT 'gold_investor_profile_fund_type', sum(applications), sum(redemptions),
       sum(net_flow_amount), CAST(sum(transaction_count) AS BIGINT)
FROM gold_investor_profile_fund_type
UNION ALL
SELECT 'gold_city_investment', sum(applications), sum(redemptions), sum(net_flow_amount),
       CAST(sum(transaction_count) AS BIGINT) FROM gold_city_investment
""")
