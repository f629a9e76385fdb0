"""Checks on physical plans: JVM-only expressions, partitioned windows, pruned scans."""

from __future__ import annotations

import re

import pytest

from fundlake import jobs
from fundlake.plans import funds
from fundlake.plans.model import Model
from tests.conftest import data_dir

PLANNED = [
    jobs.silver_fund_daily, jobs.fact_public_fund_monthly, jobs.gold_risk_return,
    jobs.gold_internal_flows_monthly, jobs.gold_investor_profile_fund_type,
    jobs.gold_city_investment, jobs.gold_macro_funds_monthly,
    jobs.gold_market_comparison_monthly, jobs.net_worth_trend, jobs.accumulated_return_log,
    jobs.monthly_flows_by_type, jobs.profile_by_fund_type, jobs.city_volume,
    jobs.selic_vs_fixed_income, jobs.ipca_vs_return, jobs.return_risk_mean,
    jobs.fund_report_validation, jobs.ledger_validation, jobs.selected_fund_reports,
]
WINDOW = re.compile(r"Window \[.*?\], \[(.*?)\], \[")


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", PLANNED, ids=[j.__name__ for j in PLANNED])
def test_plans_stay_in_the_jvm_with_partitioned_windows(spark, job):
    plan = physical(job(spark, data_dir("sf0.001")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    for partition_spec in WINDOW.findall(plan):
        assert partition_spec.strip(), plan


def test_monthly_fund_fact_uses_hash_aggregation(spark):
    m = Model(spark, data_dir("sf0.001"))
    plan = physical(funds.fund_monthly_measures(m.silver_fund_daily))
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_daily_returns_are_split_by_date(spark):
    plan = physical(Model(spark, data_dir("sf0.001")).silver_fund_daily)
    assert any("fund_cnpj" in keys and "date" in keys for keys in WINDOW.findall(plan))


def test_ledger_checks_scan_the_transactions_three_times(spark):
    plan = physical(jobs.ledger_validation(spark, data_dir("sf0.001")))
    assert sum("FileScan parquet" in s and "ledger_transactions" in s for s in plan.split("\n")) == 3


def test_scans_read_only_needed_columns(spark):
    plan = physical(jobs.gold_city_investment(spark, data_dir("sf0.001")))
    scans = [line for line in plan.split("\n") if "FileScan parquet" in line]
    tx = [s for s in scans if "transaction_type" in s]
    assert tx and all("ingested_at" not in s and "account_id" not in s for s in tx)
    customers = [s for s in scans if "city" in s]
    assert customers and all("birth_date" not in s for s in customers)
