"""Reference SQL of the macro and market tables.  Dialect: DuckDB."""

from fundlake.plans.ledger_sql import iso_date_sql
from fundlake.plans.sqltext import with_stages


def dmy_date_sql(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') "
            f"THEN CAST(try_strptime({c}, '%d/%m/%Y') AS DATE) END")


def dot_number_sql(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '-?[0-9]+(\\.[0-9]+)?') THEN CAST({c} AS DOUBLE) END"


def _series(code: int, name: str) -> str:
    return f"""
SELECT {dmy_date_sql('data')} AS date, {dot_number_sql('valor')} AS {name}
FROM macro_series
WHERE series_code = {code} AND {dmy_date_sql('data')} IS NOT NULL
  AND {dot_number_sql('valor')} IS NOT NULL
  AND {dmy_date_sql('data')} BETWEEN DATE '2021-01-01' AND DATE '2026-12-31'
"""


SILVER_MACRO_DAILY = """
SELECT coalesce(s.date, i.date) AS date, s.selic_daily_pct, i.ipca_monthly_pct,
       CAST(date_trunc('month', coalesce(s.date, i.date)) AS DATE) AS month
FROM selic s FULL OUTER JOIN ipca i ON s.date = i.date
"""

FACT_MACRO_MONTHLY = """
SELECT month AS month_start, coalesce(sum(selic_daily_pct), 0) AS selic_monthly_pct,
       arg_max(ipca_monthly_pct, (date, ipca_monthly_pct))
         FILTER (WHERE ipca_monthly_pct IS NOT NULL) AS ipca_monthly_pct
FROM silver_macro_daily GROUP BY month
"""

MARKET_ROWS = f"""
SELECT date, ticker, close, month, price_time,
       close / nullif(lag(close) OVER (PARTITION BY ticker ORDER BY date, price_time), 0) - 1
         AS daily_return
FROM (
  SELECT {iso_date_sql('substr(price_time, 1, 10)')} AS date, ticker,
         CASE WHEN isnan(close) THEN NULL ELSE close END AS close, price_time,
         CAST(date_trunc('month', {iso_date_sql('substr(price_time, 1, 10)')}) AS DATE) AS month
  FROM market_prices)
WHERE date IS NOT NULL AND ticker IS NOT NULL AND close IS NOT NULL
  AND date >= DATE '2021-01-01' AND date < DATE '2027-01-01'
"""

FACT_MARKET_MONTHLY = """
SELECT ticker, month AS month_start, arg_max(close, (date, price_time)) AS month_close,
       CASE WHEN count(daily_return) > 0 THEN product(1 + daily_return) - 1 END AS monthly_return,
       stddev_samp(daily_return) AS volatility
FROM market_rows GROUP BY ticker, month
"""

MACRO_STAGES = [
    ("selic", _series(11, "selic_daily_pct")),
    ("ipca", _series(433, "ipca_monthly_pct")),
    ("silver_macro_daily", SILVER_MACRO_DAILY),
    ("fact_macro_monthly", FACT_MACRO_MONTHLY),
]
MARKET_STAGES = [
    ("market_rows", MARKET_ROWS),
    ("fact_market_monthly", FACT_MARKET_MONTHLY),
]

SILVER_MACRO_DAILY_SQL = with_stages(MACRO_STAGES[:3], "SELECT * FROM silver_macro_daily")
FACT_MACRO_MONTHLY_SQL = with_stages(MACRO_STAGES, "SELECT * FROM fact_macro_monthly")
SILVER_MARKET_DAILY_SQL = with_stages(
    MARKET_STAGES[:1], "SELECT date, ticker, close, month, daily_return FROM market_rows")
FACT_MARKET_MONTHLY_SQL = with_stages(MARKET_STAGES, "SELECT * FROM fact_market_monthly")
