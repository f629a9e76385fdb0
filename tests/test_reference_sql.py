"""Each query against its reference SQL over the same landed tables.

Runs on the smallest landed folder and on the copy with nulls, repeated rows
and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from fundlake import jobs
from fundlake.plans import (
    analyses_sql,
    batch_sql,
    dashboard_sql,
    funds_sql,
    ledger_sql,
    markets_sql,
    marts_sql,
    quality_sql,
)
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck_views

CASES = [
    (jobs.silver_ledger_customers, ledger_sql.SILVER_LEDGER_CUSTOMERS_SQL),
    (jobs.silver_ledger_accounts, ledger_sql.SILVER_LEDGER_ACCOUNTS_SQL),
    (jobs.silver_ledger_transactions, ledger_sql.SILVER_LEDGER_TRANSACTIONS_SQL),
    (jobs.dim_customer, ledger_sql.DIM_CUSTOMER_SQL),
    (jobs.dim_fund, ledger_sql.DIM_FUND_SQL),
    (jobs.fact_transactions, ledger_sql.FACT_TRANSACTIONS_SQL),
    (jobs.gold_internal_flows_monthly, ledger_sql.GOLD_INTERNAL_FLOWS_MONTHLY_SQL),
    (jobs.gold_investor_profile_fund_type, ledger_sql.GOLD_INVESTOR_PROFILE_FUND_TYPE_SQL),
    (jobs.gold_city_investment, ledger_sql.GOLD_CITY_INVESTMENT_SQL),
    (jobs.ingest_fund_reports, funds_sql.INGEST_FUND_REPORTS_SQL),
    (jobs.silver_fund_daily, funds_sql.SILVER_FUND_DAILY_SQL),
    (jobs.silver_registry, funds_sql.SILVER_REGISTRY_SQL),
    (jobs.fact_public_fund_monthly, funds_sql.FACT_PUBLIC_FUND_MONTHLY_SQL),
    (jobs.select_top_funds, funds_sql.SELECT_TOP_FUNDS_SQL),
    (jobs.selected_fund_reports, funds_sql.SELECTED_FUND_REPORTS_SQL),
    (jobs.silver_macro_daily, markets_sql.SILVER_MACRO_DAILY_SQL),
    (jobs.fact_macro_monthly, markets_sql.FACT_MACRO_MONTHLY_SQL),
    (jobs.silver_market_daily, markets_sql.SILVER_MARKET_DAILY_SQL),
    (jobs.fact_market_monthly, markets_sql.FACT_MARKET_MONTHLY_SQL),
    (jobs.gold_public_funds_monthly, marts_sql.GOLD_PUBLIC_FUNDS_MONTHLY_SQL),
    (jobs.gold_risk_return, marts_sql.GOLD_RISK_RETURN_SQL),
    (jobs.gold_macro_funds_monthly, marts_sql.GOLD_MACRO_FUNDS_MONTHLY_SQL),
    (jobs.gold_market_comparison_monthly, marts_sql.GOLD_MARKET_COMPARISON_MONTHLY_SQL),
    (jobs.net_worth_trend, analyses_sql.NET_WORTH_TREND_SQL),
    (jobs.accumulated_return_log, analyses_sql.ACCUMULATED_RETURN_LOG_SQL),
    (jobs.monthly_flows_by_type, analyses_sql.MONTHLY_FLOWS_BY_TYPE_SQL),
    (jobs.profile_by_fund_type, analyses_sql.PROFILE_BY_FUND_TYPE_SQL),
    (jobs.city_volume, analyses_sql.CITY_VOLUME_SQL),
    (jobs.selic_vs_fixed_income, analyses_sql.SELIC_VS_FIXED_INCOME_SQL),
    (jobs.ipca_vs_return, analyses_sql.IPCA_VS_RETURN_SQL),
    (jobs.market_returns, analyses_sql.MARKET_RETURNS_SQL),
    (jobs.return_risk_mean, analyses_sql.RETURN_RISK_MEAN_SQL),
    (jobs.max_drawdown, analyses_sql.MAX_DRAWDOWN_SQL),
    (jobs.public_fund_coverage, funds_sql.PUBLIC_FUND_COVERAGE_SQL),
    (jobs.fund_month_revisions, funds_sql.FUND_MONTH_REVISIONS_SQL),
    (jobs.investor_cohort_retention, ledger_sql.INVESTOR_COHORT_RETENTION_SQL),
    (jobs.period_bounds, dashboard_sql.PERIOD_BOUNDS_SQL),
    (jobs.latest_fund_month, dashboard_sql.LATEST_FUND_MONTH_SQL),
    (jobs.overview_kpis, dashboard_sql.OVERVIEW_KPIS_SQL),
    (jobs.top_funds_net_worth_series, dashboard_sql.TOP_FUNDS_NET_WORTH_SERIES_SQL),
    (jobs.top_accumulated_return, dashboard_sql.TOP_ACCUMULATED_RETURN_SQL),
    (jobs.monthly_flows_long, dashboard_sql.MONTHLY_FLOWS_LONG_SQL),
    (jobs.top_net_flow_months, dashboard_sql.TOP_NET_FLOW_MONTHS_SQL),
    (jobs.fund_table, dashboard_sql.FUND_TABLE_SQL),
    (jobs.profile_ranking, dashboard_sql.PROFILE_RANKING_SQL),
    (jobs.top_cities, dashboard_sql.TOP_CITIES_SQL),
    (jobs.selic_flow_series, dashboard_sql.SELIC_FLOW_SERIES_SQL),
    (jobs.ipca_return_points, dashboard_sql.IPCA_RETURN_POINTS_SQL),
    (jobs.market_index_long, dashboard_sql.MARKET_INDEX_LONG_SQL),
    (jobs.risk_return_points, dashboard_sql.RISK_RETURN_POINTS_SQL),
    (jobs.top_return_risk, dashboard_sql.TOP_RETURN_RISK_SQL),
    (jobs.fund_report_validation, quality_sql.FUND_REPORT_VALIDATION_SQL),
    (jobs.ledger_validation, quality_sql.LEDGER_VALIDATION_SQL),
    (jobs.mart_reconciliation, quality_sql.MART_RECONCILIATION_SQL),
    (jobs.ledger_batch_run, batch_sql.LEDGER_BATCH_RUN_SQL),
    (jobs.medallion_batch_run, batch_sql.MEDALLION_BATCH_RUN_SQL),
    (jobs.mart_refresh, batch_sql.MART_REFRESH_SQL),
    (jobs.load_warehouse, batch_sql.LOAD_WAREHOUSE_SQL),
    (jobs.dashboard_refresh, batch_sql.DASHBOARD_REFRESH_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, job, sql):
    base = data_dir(folder)
    if not os.path.isdir(base):
        pytest.skip(f"no {folder} tables")
    got = job(spark, base).toPandas()
    want = duck_views(base).execute(sql).df()
    assert_same_rows(got, want)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_report_month_coverage(spark, folder):
    from fundlake.plans import funds
    from fundlake.sources.tables import read_raw
    base = data_dir(folder)
    if not os.path.isdir(base):
        pytest.skip(f"no {folder} tables")
    coverage = funds.report_month_coverage(spark, read_raw(spark, base, "fund_reports"))
    want = duck_views(base).execute(batch_sql.REPORT_MONTH_COVERAGE_SQL).df()
    assert_same_rows(coverage.toPandas(), want)
    if want["tolerated"].all():
        assert jobs.report_month_coverage(spark, base).count() == len(want)
    else:
        with pytest.raises(RuntimeError):
            jobs.report_month_coverage(spark, base)
