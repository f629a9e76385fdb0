"""Reference SQL of the ledger tables and marts, over the raw ledger tables.

Dialect: DuckDB.  Stage names match the builders in ``ledger.py``.
"""

from fundlake.plans.sqltext import with_stages

ISO_DATE_SQL = ("CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
                "THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END")


def iso_date_sql(c: str) -> str:
    return ISO_DATE_SQL.format(c=c)


SILVER_CUSTOMERS = f"""
SELECT customer_id, customer_name, investor_profile, city, state,
       {iso_date_sql('birth_date')} AS birth_date, {iso_date_sql('signup_date')} AS signup_date
FROM ledger_customers
"""

SILVER_ACCOUNTS = f"""
SELECT account_id, customer_id, {iso_date_sql('account_open_date')} AS account_open_date, channel
FROM ledger_accounts
"""

SILVER_TRANSACTIONS = f"""
SELECT transaction_id, account_id, customer_id, fund_key,
       {iso_date_sql('transaction_date')} AS transaction_date, transaction_type,
       CASE WHEN regexp_full_match(amount, ' *[+-]?[0-9]+(\\.[0-9]+)? *')
            THEN CAST(trim(amount) AS DOUBLE) ELSE 0.0 END AS amount,
       ingested_at
FROM ledger_transactions
WHERE {iso_date_sql('transaction_date')} IS NOT NULL AND fund_key IS NOT NULL
"""

DIM_DATE = """
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, CAST(d AS DATE) AS date,
       CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter,
       CAST(month(d) AS INTEGER) AS month, CAST(date_trunc('month', d) AS DATE) AS month_start,
       strftime(d, '%b') AS month_name
FROM (SELECT unnest(generate_series(DATE '2021-01-01', DATE '2026-12-31', INTERVAL 1 DAY)) AS d)
"""

DIM_CUSTOMER = """
SELECT customer_id, customer_name, investor_profile, city, state, birth_date, signup_date
FROM silver_ledger_customers
"""

DIM_FUND = "SELECT fund_key, fund_name, fund_type, risk_bucket FROM ledger_funds"

FACT_TRANSACTIONS = """
SELECT transaction_id, CAST(strftime(transaction_date, '%Y%m%d') AS INTEGER) AS date_key,
       customer_id, account_id, fund_key, transaction_type, amount,
       CASE WHEN transaction_type = 'Aplicacao' THEN amount ELSE 0.0 END AS application_amount,
       CASE WHEN transaction_type = 'Resgate' THEN amount ELSE 0.0 END AS redemption_amount,
       (CASE WHEN transaction_type = 'Aplicacao' THEN amount ELSE 0.0 END)
         - (CASE WHEN transaction_type = 'Resgate' THEN amount ELSE 0.0 END) AS net_flow_amount
FROM silver_ledger_transactions
"""

GOLD_INTERNAL_FLOWS_MONTHLY = """
SELECT d.month_start, d.year, d.month, f.fund_key, n.fund_name, n.fund_type,
       sum(f.application_amount) AS applications, sum(f.redemption_amount) AS redemptions,
       sum(f.net_flow_amount) AS net_flow_amount, count(*) AS transaction_count
FROM fact_transactions f
JOIN dim_date d ON f.date_key = d.date_key
LEFT JOIN dim_fund n ON f.fund_key = n.fund_key
WHERE n.fund_name IS NOT NULL AND n.fund_type IS NOT NULL
GROUP BY ALL
"""

GOLD_INVESTOR_PROFILE_FUND_TYPE = """
SELECT n.fund_type, c.investor_profile,
       sum(f.application_amount) AS applications, sum(f.redemption_amount) AS redemptions,
       sum(f.net_flow_amount) AS net_flow_amount,
       count(DISTINCT f.customer_id) AS investor_count, count(*) AS transaction_count
FROM fact_transactions f
LEFT JOIN dim_fund n ON f.fund_key = n.fund_key
LEFT JOIN dim_customer c ON f.customer_id = c.customer_id
WHERE n.fund_type IS NOT NULL AND c.investor_profile IS NOT NULL
GROUP BY ALL
"""

GOLD_CITY_INVESTMENT = """
SELECT c.state, c.city,
       sum(f.application_amount) AS applications, sum(f.redemption_amount) AS redemptions,
       sum(f.net_flow_amount) AS net_flow_amount,
       count(DISTINCT f.customer_id) AS investor_count, count(*) AS transaction_count
FROM fact_transactions f
LEFT JOIN dim_customer c ON f.customer_id = c.customer_id
WHERE c.state IS NOT NULL AND c.city IS NOT NULL
GROUP BY ALL
"""

LEDGER_STAGES = [
    ("silver_ledger_customers", SILVER_CUSTOMERS),
    ("silver_ledger_transactions", SILVER_TRANSACTIONS),
    ("dim_date", DIM_DATE),
    ("dim_customer", DIM_CUSTOMER),
    ("dim_fund", DIM_FUND),
    ("fact_transactions", FACT_TRANSACTIONS),
]
LEDGER_MART_STAGES = LEDGER_STAGES + [
    ("gold_internal_flows_monthly", GOLD_INTERNAL_FLOWS_MONTHLY),
    ("gold_investor_profile_fund_type", GOLD_INVESTOR_PROFILE_FUND_TYPE),
    ("gold_city_investment", GOLD_CITY_INVESTMENT),
]

SILVER_LEDGER_CUSTOMERS_SQL = SILVER_CUSTOMERS
SILVER_LEDGER_ACCOUNTS_SQL = SILVER_ACCOUNTS
SILVER_LEDGER_TRANSACTIONS_SQL = SILVER_TRANSACTIONS
DIM_CUSTOMER_SQL = with_stages(LEDGER_STAGES[:1], DIM_CUSTOMER)
DIM_FUND_SQL = DIM_FUND
FACT_TRANSACTIONS_SQL = with_stages(LEDGER_STAGES, "SELECT * FROM fact_transactions")
GOLD_INTERNAL_FLOWS_MONTHLY_SQL = with_stages(LEDGER_STAGES, GOLD_INTERNAL_FLOWS_MONTHLY)
GOLD_INVESTOR_PROFILE_FUND_TYPE_SQL = with_stages(LEDGER_STAGES, GOLD_INVESTOR_PROFILE_FUND_TYPE)
GOLD_CITY_INVESTMENT_SQL = with_stages(LEDGER_STAGES, GOLD_CITY_INVESTMENT)
APPROX_INVESTOR_COUNTS_SQL = GOLD_INVESTOR_PROFILE_FUND_TYPE_SQL

INVESTOR_COHORT_RETENTION_SQL = with_stages(LEDGER_STAGES + [
    ("trades", """
SELECT DISTINCT customer_id, date_trunc('month', strptime(CAST(date_key AS VARCHAR), '%Y%m%d')) AS m
FROM fact_transactions WHERE customer_id IN (SELECT customer_id FROM dim_customer)"""),
    ("cohorts", "SELECT customer_id, min(m) AS c FROM trades GROUP BY customer_id"),
    ("sizes", "SELECT c, count(*) AS cohort_size FROM cohorts GROUP BY c")], """
SELECT CAST(c AS DATE) AS cohort_month, CAST(date_diff('month', c, m) AS INTEGER) AS months_since_first,
       cohort_size, count(*) AS active_customers, count(*) / cohort_size AS retention_rate
FROM trades JOIN cohorts USING (customer_id) JOIN sizes USING (c) GROUP BY c, m, cohort_size""")
