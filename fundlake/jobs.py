"""Entry points over a landing folder: ``job(spark, base_dir) -> DataFrame``.

``base_dir`` holds the raw tables as ``<name>.parquet``.  Jobs that publish tables
write them below the shared checkpoint folder and return the rows read back.
Dashboard datasets use the default period of the marts.
"""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

from fundlake.plans import analyses as qa
from fundlake.plans import batch
from fundlake.plans import dashboard as db
from fundlake.plans import funds as fp
from fundlake.plans import gold_catalog
from fundlake.plans import ledger as lp
from fundlake.plans import quality
from fundlake.plans.model import GOLD_TABLES, LEDGER_SILVER_TABLES, Model
from fundlake.session import join_path, new_run_dir
from fundlake.sources.sinks import load_warehouse as load
from fundlake.sources.sinks import read_mart, write_layer
from fundlake.sources.tables import read_raw


def _model(spark: SparkSession, base_dir: str) -> Model:
    return Model(spark, base_dir)


def _published(spark, tables):
    """Write tables to a fresh run folder; returns them as read back."""
    folder = new_run_dir(spark, "tables")
    return {name: spark.read.parquet(path) for name, path in write_layer(tables, folder).items()}


def _gold_tables(spark, base_dir):
    """All gold tables, written; the marts are built from the written facts."""
    m = _model(spark, base_dir)
    facts = _published(spark, {n: m.table(n) for n in GOLD_TABLES if not n.startswith("gold_")})
    return facts | _published(spark, batch.build_marts(facts))


# ------------------------------------------------------------------ silver
def silver_ledger_customers(spark, base_dir):
    return _model(spark, base_dir).silver_customers


def silver_ledger_accounts(spark, base_dir):
    return _model(spark, base_dir).silver_accounts


def silver_ledger_transactions(spark, base_dir):
    m = _model(spark, base_dir)
    written = _published(spark, {n: m.table(n) for n in LEDGER_SILVER_TABLES})
    return written["silver_internal_transactions"]


def ingest_fund_reports(spark, base_dir):
    return _model(spark, base_dir).typed_reports


def silver_fund_daily(spark, base_dir):
    daily = _model(spark, base_dir).silver_fund_daily
    return _published(spark, {"silver_cvm_fund_daily": daily})["silver_cvm_fund_daily"]


def silver_registry(spark, base_dir):
    return _model(spark, base_dir).silver_registry


def silver_macro_daily(spark, base_dir):
    return _model(spark, base_dir).silver_macro_daily


def silver_market_daily(spark, base_dir):
    return _model(spark, base_dir).silver_market_daily


# ------------------------------------------------------------------ gold
def dim_customer(spark, base_dir):
    return _model(spark, base_dir).dim_customer


def dim_fund(spark, base_dir):
    return _model(spark, base_dir).dim_fund


def fact_transactions(spark, base_dir):
    m = _model(spark, base_dir)
    tables = ["dim_date", "dim_customer", "dim_fund", "fact_transactions"]
    return _published(spark, {n: m.table(n) for n in tables})["fact_transactions"]


def fact_public_fund_monthly(spark, base_dir):
    return _model(spark, base_dir).fact_public_fund_monthly


def fact_macro_monthly(spark, base_dir):
    return _model(spark, base_dir).fact_macro_monthly


def fact_market_monthly(spark, base_dir):
    return _model(spark, base_dir).fact_market_monthly


# ------------------------------------------------------------------ marts
def gold_public_funds_monthly(spark, base_dir):
    mart = _model(spark, base_dir).gold_public_funds_monthly
    return _published(spark, {"gold_public_funds_monthly": mart})["gold_public_funds_monthly"]


def gold_risk_return(spark, base_dir):
    return _model(spark, base_dir).gold_risk_return


def gold_internal_flows_monthly(spark, base_dir):
    return _model(spark, base_dir).gold_internal_flows_monthly


def gold_investor_profile_fund_type(spark, base_dir):
    return _model(spark, base_dir).gold_investor_profile_fund_type


def gold_city_investment(spark, base_dir):
    return _model(spark, base_dir).gold_city_investment


def gold_macro_funds_monthly(spark, base_dir):
    return _model(spark, base_dir).gold_macro_funds_monthly


def gold_market_comparison_monthly(spark, base_dir):
    return _model(spark, base_dir).gold_market_comparison_monthly


def approx_investor_counts(spark, base_dir):
    m = _model(spark, base_dir)
    return lp.approx_investor_counts(m.fact_transactions, m.silver_funds, m.dim_customer)


def customer_first_last_activity(spark, base_dir):
    m = _model(spark, base_dir)
    return lp.customer_first_last_activity(m.fact_transactions, m.dim_customer)


def investor_cohort_retention(spark, base_dir):
    m = _model(spark, base_dir)
    return lp.investor_cohort_retention(m.fact_transactions, m.dim_customer)


# ------------------------------------------------------------------ analyses
def net_worth_trend(spark, base_dir):
    return qa.net_worth_trend(_model(spark, base_dir).fact_public_fund_monthly)


def accumulated_return_log(spark, base_dir):
    return qa.accumulated_return_log(_model(spark, base_dir).fact_public_fund_monthly)


def monthly_flows_by_type(spark, base_dir):
    m = _model(spark, base_dir)
    return qa.monthly_flows_by_type(m.fact_transactions, m.dim_date, m.silver_funds)


def profile_by_fund_type(spark, base_dir):
    m = _model(spark, base_dir)
    return qa.profile_by_fund_type(m.fact_transactions, m.silver_funds, m.dim_customer)


def city_volume(spark, base_dir):
    m = _model(spark, base_dir)
    return qa.city_volume(m.fact_transactions, m.dim_customer)


def selic_vs_fixed_income(spark, base_dir):
    m = _model(spark, base_dir)
    return qa.selic_vs_fixed_income(m.fact_transactions, m.dim_date, m.silver_funds,
                                    m.fact_macro_monthly)


def ipca_vs_return(spark, base_dir):
    m = _model(spark, base_dir)
    return qa.ipca_vs_return(m.fact_public_fund_monthly, m.fact_macro_monthly)


def market_returns(spark, base_dir):
    return qa.market_returns(_model(spark, base_dir).fact_market_monthly)


def return_risk_mean(spark, base_dir):
    return qa.return_risk_mean(_model(spark, base_dir).fact_public_fund_monthly)


def max_drawdown(spark, base_dir):
    return qa.max_drawdown(_model(spark, base_dir).gold_public_funds_monthly)


def fund_macro_market_relation(spark, base_dir):
    m = _model(spark, base_dir)
    return qa.fund_macro_market_relation(m.fact_public_fund_monthly, m.fact_macro_monthly,
                                         m.fact_market_monthly)


# ------------------------------------------------------------------ fund choice
def select_top_funds(spark, base_dir, n: int = 80):
    return fp.select_top_funds(read_raw(spark, base_dir, "fund_reports"), n)


def selected_fund_reports(spark, base_dir, n: int = 80):
    return fp.selected_fund_reports(read_raw(spark, base_dir, "fund_reports"), n)


def report_month_coverage(spark, base_dir, start_year: int = 2021, end_year: int = 2026,
                          as_of: str = "2026-06-30"):
    coverage = fp.report_month_coverage(spark, read_raw(spark, base_dir, "fund_reports"),
                                        start_year, end_year, as_of)
    return fp.require_report_months(coverage)


# ------------------------------------------------------------------ dashboard
def _dashboard(spark, base_dir):
    """The model, whose marts are built when asked for, and the default period."""
    m = _model(spark, base_dir)
    return m, db.period_bounds(m.mart_months())


def period_bounds(spark, base_dir):
    return db.period_bounds_frame(_model(spark, base_dir).mart_months())


def latest_fund_month(spark, base_dir):
    m, period = _dashboard(spark, base_dir)
    return db.latest_fund_month(m.table("gold_public_funds_monthly"), period)


def overview_kpis(spark, base_dir):
    m, period = _dashboard(spark, base_dir)
    return db.overview_kpis(m.table("gold_public_funds_monthly"),
                            m.table("gold_internal_flows_monthly"), period)


def top_funds_net_worth_series(spark, base_dir):
    m, period = _dashboard(spark, base_dir)
    return db.top_funds_net_worth_series(m.table("gold_public_funds_monthly"), period)


def top_accumulated_return(spark, base_dir):
    return db.top_accumulated_return(_model(spark, base_dir).gold_risk_return)


def monthly_flows_long(spark, base_dir):
    m, period = _dashboard(spark, base_dir)
    return db.monthly_flows_long(m.table("gold_internal_flows_monthly"), period)


def top_net_flow_months(spark, base_dir):
    m, period = _dashboard(spark, base_dir)
    return db.top_net_flow_months(m.table("gold_internal_flows_monthly"), period)


def fund_table(spark, base_dir):
    m, period = _dashboard(spark, base_dir)
    return db.fund_table(m.table("gold_public_funds_monthly"), period)


def profile_ranking(spark, base_dir):
    return db.profile_ranking(_model(spark, base_dir).gold_investor_profile_fund_type)


def top_cities(spark, base_dir):
    return db.top_cities(_model(spark, base_dir).gold_city_investment)


def selic_flow_series(spark, base_dir):
    m, period = _dashboard(spark, base_dir)
    return db.selic_flow_series(m.table("gold_macro_funds_monthly"), period)


def ipca_return_points(spark, base_dir):
    m, period = _dashboard(spark, base_dir)
    return db.ipca_return_points(m.table("gold_macro_funds_monthly"), period)


def market_index_long(spark, base_dir):
    m, period = _dashboard(spark, base_dir)
    return db.market_index_long(m.table("gold_market_comparison_monthly"), period)


def risk_return_points(spark, base_dir):
    return db.risk_return_points(_model(spark, base_dir).gold_risk_return)


def top_return_risk(spark, base_dir):
    return db.top_return_risk(_model(spark, base_dir).gold_risk_return)


# ------------------------------------------------------------------ data quality
def fund_report_validation(spark, base_dir):
    reports = read_raw(spark, base_dir, "fund_reports")
    _published(spark, {"quarantined_reports": fp.quarantined_report_lines(reports)})
    return quality.fund_report_validation(reports)


def public_fund_coverage(spark, base_dir):
    m = _model(spark, base_dir)
    return fp.public_fund_coverage(m.typed_reports, m.silver_registry)


def fund_month_revisions(spark, base_dir):
    m = _model(spark, base_dir)
    return fp.fund_month_revisions(m.typed_reports, m.silver_registry)


def ledger_validation(spark, base_dir):
    transactions = read_raw(spark, base_dir, "ledger_transactions")
    _published(spark, {"quarantined_transactions": quality.ledger_quarantine(transactions)})
    return quality.ledger_validation(transactions,
                                     read_raw(spark, base_dir, "ledger_funds"),
                                     read_raw(spark, base_dir, "ledger_customers"))


def mart_reconciliation(spark, base_dir):
    m = _model(spark, base_dir)
    facts = _published(spark, {n: m.table(n) for n in ["dim_date", "dim_customer", "dim_fund",
                                                       "fact_transactions"]})
    marts = _published(spark, batch.build_marts(facts))
    return quality.mart_reconciliation(
        facts["fact_transactions"], marts["gold_internal_flows_monthly"],
        marts["gold_investor_profile_fund_type"], marts["gold_city_investment"])


# ------------------------------------------------------------------ batch runs
def find_warehouse(spark, run_dir: str) -> str | None:
    """Warehouse address from ``spark.fundlake.warehouse.url``, else an embedded Derby
    database inside the run folder.

    Only one process can open an embedded database, and only in a local folder: there
    is none (``None``) where executors are processes of their own.
    """
    url = spark.conf.get("spark.fundlake.warehouse.url", None)
    if url:
        return url
    one_process = re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master)
    folder = re.sub("^file:(//)?", "", run_dir)
    if not one_process or "://" in folder:
        return None
    return f"jdbc:derby:{join_path(folder, 'warehouse')};create=true"


def warehouse_url(spark, run_dir: str) -> str:
    """Like :func:`find_warehouse`, for jobs that have to load one: none is an error."""
    url = find_warehouse(spark, run_dir)
    if not url:
        raise RuntimeError("set spark.fundlake.warehouse.url to the warehouse's JDBC address")
    return url


def medallion_batch_run(spark, base_dir):
    run_dir = new_run_dir(spark, "medallion")
    return batch.medallion_run(spark, base_dir, run_dir, warehouse_url(spark, run_dir))


def ledger_batch_run(spark, base_dir):
    run_dir = new_run_dir(spark, "ledger")
    return batch.medallion_run(spark, base_dir, run_dir, warehouse_url(spark, run_dir),
                               batch.RunConfig(skip_public=True))


def gold_sql_catalog(spark, base_dir):
    """Run the batch, register its gold tables for SQL and list their columns."""
    run_dir = new_run_dir(spark, "catalog")
    batch.medallion_run(spark, base_dir, run_dir, None)
    return gold_catalog.describe_columns(
        spark, gold_catalog.register_gold_tables(spark, join_path(run_dir, "gold")))


def gold_integrity_check(spark, base_dir):
    """Run the batch and count the rows that break the keys and references of its gold tables."""
    run_dir = new_run_dir(spark, "integrity")
    batch.medallion_run(spark, base_dir, run_dir, None)
    gold = {n: spark.read.parquet(join_path(run_dir, "gold", n)) for n in GOLD_TABLES}
    return gold_catalog.check_integrity(gold, join_path(run_dir, "violations"))


def mart_refresh(spark, base_dir):
    m = _model(spark, base_dir)
    facts = _published(spark, {n: m.table(n) for n in GOLD_TABLES if not n.startswith("gold_")})
    return batch.mart_refresh(spark, facts, join_path(new_run_dir(spark, "marts"), "gold"))


def load_warehouse(spark, base_dir):
    """Load the 14 gold tables into the warehouse and report their row counts there."""
    gold = _gold_tables(spark, base_dir)
    run_dir = new_run_dir(spark, "warehouse")
    loaded = load({n: gold[n] for n in GOLD_TABLES}, warehouse_url(spark, run_dir))
    return spark.createDataFrame(loaded, "table_name string, row_count bigint")


def _published_marts(spark, base_dir):
    """Build the marts, write them to a run folder and load them into the warehouse.

    Without a warehouse the address is ``None``, and readers use the written files.
    """
    gold = _gold_tables(spark, base_dir)
    run_dir = new_run_dir(spark, "dashboard")
    gold_dir = join_path(run_dir, "gold")
    paths = write_layer({n: df for n, df in gold.items() if n.startswith("gold_")}, gold_dir)
    url = find_warehouse(spark, run_dir)
    if url:
        load({n: spark.read.parquet(p) for n, p in paths.items()}, url)
    return run_dir, gold_dir, url


def dashboard_refresh(spark, base_dir):
    run_dir, gold_dir, url = _published_marts(spark, base_dir)
    return batch.dashboard_refresh(spark, join_path(run_dir, "datasets"), url, gold_dir)


def mart_reader(spark, base_dir):
    _, gold_dir, url = _published_marts(spark, base_dir)
    df, _ = read_mart(spark, "gold_public_funds_monthly", url, gold_dir)
    return df
