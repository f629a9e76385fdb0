"""Declared schemas of the raw (bronze) tables and the typed layers.

Raw tables are read with these schemas, never inferred.  Text columns hold the
values exactly as they arrived; typing happens in the silver builders.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, D, DT, I, TS = (T.StringType(), T.LongType(), T.DoubleType(), T.DateType(),
                      T.IntegerType(), T.TimestampType())


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW = {
    "fund_reports": struct(
        ("source_file", S), ("line_no", L), ("cnpj_fundo", S), ("cnpj_fundo_classe", S),
        ("id_subclasse", S), ("dt_comptc", S), ("vl_total", S), ("vl_quota", S),
        ("vl_patrim_liq", S), ("captc_dia", S), ("resg_dia", S), ("nr_cotst", S)),
    "fund_registry": struct(
        ("cnpj_fundo", S), ("tp_fundo", S), ("denom_social", S), ("dt_reg", S),
        ("dt_const", S), ("cd_cvm", L), ("dt_cancel", S), ("sit", S), ("dt_ini_sit", S),
        ("classe", S), ("line_no", L)),
    "macro_series": struct(("series_code", L), ("data", S), ("valor", S)),
    "market_prices": struct(("price_time", S), ("ticker", S), ("close", D)),
    "ledger_funds": struct(
        ("fund_key", S), ("fund_name", S), ("fund_type", S), ("risk_bucket", S), ("ticker", S)),
    "ledger_customers": struct(
        ("customer_id", L), ("customer_name", S), ("investor_profile", S), ("city", S),
        ("state", S), ("birth_date", S), ("signup_date", S)),
    "ledger_accounts": struct(
        ("account_id", L), ("customer_id", L), ("account_open_date", S), ("channel", S)),
    "ledger_transactions": struct(
        ("transaction_id", L), ("account_id", L), ("customer_id", L), ("fund_key", S),
        ("transaction_date", S), ("transaction_type", S), ("amount", S), ("ingested_at", TS)),
}

# Columns of a daily report file as published (upper-case CSV headers).
REPORT_FILE_COLUMNS = ["CNPJ_FUNDO", "CNPJ_FUNDO_CLASSE", "ID_SUBCLASSE", "DT_COMPTC",
                       "VL_TOTAL", "VL_QUOTA", "VL_PATRIM_LIQ", "CAPTC_DIA", "RESG_DIA",
                       "NR_COTST"]

TYPED_REPORTS = struct(
    ("fund_cnpj", S), ("date", DT), ("total_assets", D), ("share_value", D), ("net_worth", D),
    ("daily_application", D), ("daily_redemption", D), ("quota_holders", L),
    ("source_file", S), ("line_no", L))

FACT_PUBLIC_FUND_MONTHLY = struct(
    ("fund_cnpj", S), ("month_start", DT), ("net_worth", D), ("monthly_application", D),
    ("monthly_redemption", D), ("monthly_net_flow", D), ("quota_holders", L),
    ("monthly_return", D), ("volatility", D), ("public_fund_name", S))

GOLD_PUBLIC_FUNDS_MONTHLY = struct(
    *[(f.name, f.dataType) for f in FACT_PUBLIC_FUND_MONTHLY.fields],
    ("return_index_base_100", D), ("accumulated_return", D))

GOLD_RISK_RETURN = struct(
    ("fund_cnpj", S), ("public_fund_name", S), ("avg_monthly_return", D),
    ("accumulated_return", D), ("avg_daily_volatility", D), ("last_net_worth", D),
    ("total_net_flow", D), ("months_count", L), ("return_risk_ratio", D))

GOLD_INTERNAL_FLOWS_MONTHLY = struct(
    ("month_start", DT), ("year", I), ("month", I), ("fund_key", S), ("fund_name", S),
    ("fund_type", S), ("applications", D), ("redemptions", D), ("net_flow_amount", D),
    ("transaction_count", L))

GOLD_INVESTOR_PROFILE_FUND_TYPE = struct(
    ("fund_type", S), ("investor_profile", S), ("applications", D), ("redemptions", D),
    ("net_flow_amount", D), ("investor_count", L), ("transaction_count", L))

GOLD_CITY_INVESTMENT = struct(
    ("state", S), ("city", S), ("applications", D), ("redemptions", D),
    ("net_flow_amount", D), ("investor_count", L), ("transaction_count", L))

GOLD_MACRO_FUNDS_MONTHLY = struct(
    ("month_start", DT), ("selic_monthly_pct", D), ("ipca_monthly_pct", D),
    ("renda_fixa_applications", D), ("renda_fixa_redemptions", D), ("renda_fixa_net_flow", D),
    ("avg_public_fund_return", D), ("avg_public_fund_volatility", D),
    ("total_public_net_flow", D))

GOLD_MARKET_COMPARISON_MONTHLY = struct(
    ("month_start", DT), ("bcri11_return", D), ("ibovespa_return", D),
    ("bcri11_minus_ibovespa_return", D), ("bcri11_index_base_100", D),
    ("ibovespa_index_base_100", D))

# The seven dashboard marts and their schemas, used to read them back typed.
MARTS = {
    "gold_public_funds_monthly": GOLD_PUBLIC_FUNDS_MONTHLY,
    "gold_risk_return": GOLD_RISK_RETURN,
    "gold_internal_flows_monthly": GOLD_INTERNAL_FLOWS_MONTHLY,
    "gold_investor_profile_fund_type": GOLD_INVESTOR_PROFILE_FUND_TYPE,
    "gold_city_investment": GOLD_CITY_INVESTMENT,
    "gold_macro_funds_monthly": GOLD_MACRO_FUNDS_MONTHLY,
    "gold_market_comparison_monthly": GOLD_MARKET_COMPARISON_MONTHLY,
}
