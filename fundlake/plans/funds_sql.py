"""Reference SQL of report ingestion, daily silver, registry and the monthly fund fact.

Dialect: DuckDB.  Stage names match the builders in ``funds.py``.
"""

from fundlake.plans.ledger_sql import iso_date_sql
from fundlake.plans.sqltext import with_stages

# Unicode white space (the White_Space property) as an RE2 character class.
WHITE_SPACE_CLASS = r"[\t\n\v\f\r\x{85}\p{Z}]"


def report_number_sql(c: str) -> str:
    return (f"CASE WHEN regexp_full_match(trim({c}), '-?[0-9]+([.,][0-9]+)?') "
            f"THEN CAST(replace(trim({c}), ',', '.') AS DOUBLE) END")


def whole_number_sql(c: str) -> str:
    v = report_number_sql(c)
    return f"CASE WHEN {v} = floor({v}) THEN TRY_CAST({v} AS BIGINT) END"


def strip_sql(c: str) -> str:
    return (f"regexp_replace({c}, '^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$', '', 'g')")


def named_fund_sql(name: str, fund: str) -> str:
    s = strip_sql(name)
    return (f"coalesce({s} IS NOT NULL AND {s} <> '' AND {s} <> {strip_sql(fund)} "
            f"AND NOT regexp_full_match({s}, '[0-9]{{2}}\\.[0-9]{{3}}\\.[0-9]{{3}}/[0-9]{{4}}-[0-9]{{2}}'), false)")


TYPED_REPORTS = f"""
SELECT coalesce(cnpj_fundo, cnpj_fundo_classe) AS fund_cnpj, {iso_date_sql('dt_comptc')} AS date,
       {report_number_sql('vl_total')} AS total_assets,
       {report_number_sql('vl_quota')} AS share_value,
       {report_number_sql('vl_patrim_liq')} AS net_worth,
       {report_number_sql('captc_dia')} AS daily_application,
       {report_number_sql('resg_dia')} AS daily_redemption,
       {whole_number_sql('nr_cotst')} AS quota_holders,
       source_file, line_no
FROM fund_reports
WHERE coalesce(cnpj_fundo, cnpj_fundo_classe) IS NOT NULL
  AND {iso_date_sql('dt_comptc')} IS NOT NULL
"""

SILVER_FUND_DAILY = """
SELECT fund_cnpj, date, total_assets, share_value, net_worth, daily_application,
       daily_redemption, quota_holders,
       CAST(strftime(date, '%Y%m%d') AS INTEGER) AS date_key,
       CAST(date_trunc('month', date) AS DATE) AS month_start,
       coalesce(daily_application, 0) - coalesce(daily_redemption, 0) AS daily_net_flow,
       carry / nullif(prev_carry, 0) - 1 AS daily_return,
       line_no
FROM (
  SELECT *, lag(carry) OVER (PARTITION BY fund_cnpj ORDER BY date, line_no) AS prev_carry
  FROM (
    SELECT *, last_value(share_value IGNORE NULLS) OVER (
             PARTITION BY fund_cnpj ORDER BY date, line_no
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS carry
    FROM typed_reports))
"""

SILVER_REGISTRY = f"""
SELECT cnpj_fundo AS fund_cnpj, denom_social AS public_fund_name, sit AS status,
       classe AS public_fund_class, {iso_date_sql('dt_reg')} AS registry_date,
       {iso_date_sql('dt_const')} AS constitution_date, {iso_date_sql('dt_cancel')} AS cancel_date
FROM (SELECT *, row_number() OVER (PARTITION BY cnpj_fundo ORDER BY line_no) AS rn
      FROM fund_registry)
WHERE rn = 1
"""

FACT_PUBLIC_FUND_MONTHLY = f"""
SELECT m.fund_cnpj, m.month_start, m.net_worth, m.monthly_application, m.monthly_redemption,
       m.monthly_net_flow, m.quota_holders, m.monthly_return, m.volatility, r.public_fund_name
FROM (
  SELECT fund_cnpj, month_start,
         arg_max(net_worth, (date, line_no)) FILTER (WHERE net_worth IS NOT NULL) AS net_worth,
         coalesce(sum(daily_application), 0) AS monthly_application,
         coalesce(sum(daily_redemption), 0) AS monthly_redemption,
         coalesce(sum(daily_net_flow), 0) AS monthly_net_flow,
         arg_max(quota_holders, (date, line_no)) FILTER (WHERE quota_holders IS NOT NULL)
           AS quota_holders,
         CASE WHEN count(daily_return) > 0 THEN product(1 + daily_return) - 1 END
           AS monthly_return,
         stddev_samp(daily_return) AS volatility
  FROM silver_fund_daily GROUP BY fund_cnpj, month_start) m
JOIN silver_registry r ON m.fund_cnpj = r.fund_cnpj
WHERE {named_fund_sql('r.public_fund_name', 'r.fund_cnpj')}
"""

TOP_FUNDS = """
SELECT fund_cnpj, peak_net_worth,
       CAST(row_number() OVER (ORDER BY peak_net_worth DESC, fund_cnpj) AS INTEGER) AS fund_rank
FROM (
  SELECT fund_cnpj, max(net_worth) AS peak_net_worth
  FROM usable_lines
  WHERE report_month = (SELECT max(report_month) FROM usable_lines)
  GROUP BY fund_cnpj)
QUALIFY fund_rank <= 80
"""

USABLE_LINES = f"""
SELECT * FROM (
  SELECT coalesce(cnpj_fundo, cnpj_fundo_classe) AS fund_cnpj,
         {report_number_sql('vl_patrim_liq')} AS net_worth,
         nullif(regexp_extract(source_file, 'inf_diario_fi_([0-9]{{6}})', 1), '') AS report_month
  FROM fund_reports)
WHERE fund_cnpj IS NOT NULL AND net_worth IS NOT NULL AND report_month IS NOT NULL
"""

FUND_STAGES = [
    ("typed_reports", TYPED_REPORTS),
    ("silver_fund_daily", SILVER_FUND_DAILY),
    ("silver_registry", SILVER_REGISTRY),
    ("fact_public_fund_monthly", FACT_PUBLIC_FUND_MONTHLY),
]

INGEST_FUND_REPORTS_SQL = TYPED_REPORTS
SILVER_FUND_DAILY_SQL = with_stages(FUND_STAGES[:1], SILVER_FUND_DAILY)
SILVER_REGISTRY_SQL = SILVER_REGISTRY
FACT_PUBLIC_FUND_MONTHLY_SQL = with_stages(FUND_STAGES, "SELECT * FROM fact_public_fund_monthly")
SELECT_TOP_FUNDS_SQL = with_stages([("usable_lines", USABLE_LINES)], TOP_FUNDS)
SELECTED_FUND_REPORTS_SQL = with_stages(
    [("usable_lines", USABLE_LINES), ("top_funds", TOP_FUNDS), ("typed_reports", TYPED_REPORTS)],
    "SELECT * FROM typed_reports WHERE fund_cnpj IN (SELECT fund_cnpj FROM top_funds)")

PUBLIC_FUND_COVERAGE_SQL = with_stages(FUND_STAGES[:1] + FUND_STAGES[2:3] + [
    ("per_fund", """
SELECT fund_cnpj, count(*) AS lines,
       arg_max(net_worth, (date, line_no)) FILTER (WHERE net_worth IS NOT NULL) AS worth
FROM typed_reports GROUP BY fund_cnpj"""),
    ("outcomes", f"""
SELECT p.*, CASE WHEN r.fund_cnpj IS NULL THEN 'no_registry'
                 WHEN coalesce({strip_sql('r.public_fund_name')}, '') = '' THEN 'no_name'
                 WHEN {named_fund_sql('r.public_fund_name', 'r.fund_cnpj')} THEN 'named'
                 ELSE 'id_as_name' END AS outcome
FROM per_fund p LEFT JOIN silver_registry r ON p.fund_cnpj = r.fund_cnpj""")], """
SELECT o.outcome, count(fund_cnpj) AS fund_count, CAST(coalesce(sum(lines), 0) AS BIGINT) AS line_count,
       coalesce(sum(worth), 0) AS net_worth
FROM (VALUES ('no_registry'), ('no_name'), ('id_as_name'), ('named')) o(outcome)
LEFT JOIN outcomes USING (outcome) GROUP BY o.outcome""")

FUND_MONTH_REVISIONS_SQL = with_stages(FUND_STAGES + [("lines", """
SELECT *, coalesce(nullif(regexp_extract(source_file, 'inf_diario_fi_([0-9]{6})', 1), '')
                   > strftime(date, '%Y%m'), false) AS late,
       CAST(date_trunc('month', date) AS DATE) AS month_start
FROM typed_reports""")], """
SELECT f.fund_cnpj, f.month_start, count(*) FILTER (WHERE late) AS late_lines,
       arg_max(l.net_worth, (date, line_no)) FILTER (WHERE NOT late AND l.net_worth IS NOT NULL) AS first_net_worth,
       any_value(f.net_worth) AS final_net_worth,
       arg_max(l.quota_holders, (date, line_no)) FILTER (WHERE NOT late AND l.quota_holders IS NOT NULL)
         AS first_quota_holders,
       any_value(f.quota_holders) AS final_quota_holders,
       sum(coalesce(daily_application, 0) - coalesce(daily_redemption, 0)) FILTER (WHERE NOT late) AS first_net_flow,
       any_value(f.monthly_net_flow) AS final_net_flow
FROM fact_public_fund_monthly f JOIN lines l ON f.fund_cnpj = l.fund_cnpj AND f.month_start = l.month_start
GROUP BY f.fund_cnpj, f.month_start HAVING count(*) FILTER (WHERE late) > 0""")
