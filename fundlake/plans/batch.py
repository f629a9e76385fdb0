"""Batch jobs: the medallion run from raw tables to warehouse, mart refresh, dashboard refresh.

Every layer is written and read back before the next layer is built, which
cuts the lineage (a lost executor recomputes from the last written layer, not
from the raw files) and lets each layer be planned on real file statistics.
Tables are replaced folder by folder, so a rerun, also after a stop midway,
leaves identical tables.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.operators.relational import union_by_name
from fundlake.plans import dashboard as db
from fundlake.plans import funds as fp
from fundlake.plans import ledger as lp
from fundlake.plans import markets as mp
from fundlake.plans import marts as mt
from fundlake.plans import quality as qp
from fundlake.plans.model import (
    GOLD_TABLES,
    LEDGER_GOLD_TABLES,
    LEDGER_SILVER_TABLES,
    SILVER_TABLES,
)
from fundlake.schemas import MARTS
from fundlake.session import join_path
from fundlake.sources.sinks import (
    load_warehouse,
    read_mart,
    write_layer,
    write_table,
)
from fundlake.sources.files import (
    PUBLISHED_ENCODING,
    prices_from_wide,
    report_file_months,
    scan_registry_csv,
    scan_report_files,
    scan_series_json,
)
from fundlake.sources.tables import RawTables

LAYER_SUMMARY = "layer string, table_name string, row_count bigint"


@dataclass(frozen=True)
class RunConfig:
    """Parameters of one batch run (defaults: 2021-2026, as of 2026-06-30, top 80 funds)."""

    start_year: int = 2021
    end_year: int = 2026
    as_of: _dt.date = _dt.date(2026, 6, 30)
    max_public_funds: int = 80
    skip_public: bool = False


def _write_and_reload(spark: SparkSession, tables: dict[str, DataFrame], layer_dir: str
                      ) -> dict[str, DataFrame]:
    paths = write_layer(tables, layer_dir)
    return {name: spark.read.parquet(path) for name, path in paths.items()}


def _counts(layer: str, tables: dict[str, DataFrame], order: list[str]) -> list[tuple]:
    return [(layer, name, tables[name].count()) for name in order if name in tables]


def ingest_reports(spark: SparkSession, out_path: str, landed_dir: str | None = None,
                   archive_dir: str | None = None, funds=None) -> DataFrame:
    """Type every report line and write it as a table partitioned by report month.

    Lines come from monthly archives or CSV files (``archive_dir``) or from the
    landed raw table (``landed_dir``); ``funds`` optionally keeps only some ids.
    Returns the written table.
    """
    if archive_dir:
        raw = scan_report_files(spark, archive_dir)
    elif landed_dir:
        raw = RawTables(spark, landed_dir).fund_reports
    else:
        raise ValueError("give archive_dir or landed_dir")
    typed = fp.ingest_fund_reports(raw, funds).withColumn("report_month", fp.report_month())
    write_table(typed, out_path, partition_by=["report_month"])
    return spark.read.parquet(out_path)


def build_marts(gold: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Every mart whose inputs are among the gold tables given.

    Public marts need the monthly fund fact; ledger marts need the transaction
    fact and the date, fund and customer dimensions; the macro mart needs the
    macro fact and adds flow or fund columns only when those marts exist; the
    market mart needs the market fact.
    """
    marts: dict[str, DataFrame] = {}
    if "fact_public_fund_monthly" in gold:
        marts["gold_public_funds_monthly"] = mt.gold_public_funds_monthly(
            gold["fact_public_fund_monthly"])
        marts["gold_risk_return"] = mt.gold_risk_return(marts["gold_public_funds_monthly"])
    if all(t in gold for t in ["fact_transactions", "dim_date", "dim_fund", "dim_customer"]):
        cal = gold["dim_date"]
        marts["gold_internal_flows_monthly"] = mt.gold_internal_flows_monthly(
            gold["fact_transactions"], cal, gold["dim_fund"])
        marts["gold_investor_profile_fund_type"] = mt.gold_investor_profile_fund_type(
            gold["fact_transactions"], gold["dim_fund"], gold["dim_customer"])
        marts["gold_city_investment"] = mt.gold_city_investment(
            gold["fact_transactions"], gold["dim_customer"])
    if "fact_macro_monthly" in gold:
        marts["gold_macro_funds_monthly"] = mt.gold_macro_funds_monthly(
            gold["fact_macro_monthly"], marts.get("gold_internal_flows_monthly"),
            marts.get("gold_public_funds_monthly"))
    if "fact_market_monthly" in gold:
        marts["gold_market_comparison_monthly"] = mt.gold_market_comparison_monthly(
            gold["fact_market_monthly"])
    return marts


def mart_refresh(spark: SparkSession, gold: dict[str, DataFrame], gold_dir: str) -> DataFrame:
    """Build, write and count every mart whose inputs exist: (mart, row_count)."""
    written = _write_and_reload(spark, build_marts(gold), gold_dir)
    rows = [(name, df.count()) for name, df in written.items()]
    return spark.createDataFrame(rows, "mart string, row_count bigint").orderBy("mart")


@dataclass(frozen=True)
class RawFiles:
    """Where the published files and the landed ledger tables of a batch run are.

    ``reports_dir`` holds one archive or CSV file per month, ``series`` maps a series code
    to its JSON file, ``prices_csv`` has a date column and one column per ticker.
    ``encoding`` is that of the reports and the registry.
    """

    reports_dir: str
    registry_csv: str
    series: dict[int, str]
    prices_csv: str
    ledger_dir: str
    encoding: str = PUBLISHED_ENCODING


def medallion_run_from_files(spark: SparkSession, files: RawFiles, out_root: str,
                             warehouse_url: str | None, config: RunConfig = RunConfig()) -> DataFrame:
    """:func:`medallion_run` from published files, reading only the months of the period.

    The files are unpacked once, into landed tables below ``out_root``.  A missing report
    file of a year before the ``as_of`` year stops the run before anything is written.
    """
    months = [f"{m:%Y%m}" for m in fp.report_months(config.start_year, config.end_year, config.as_of)]
    present = report_file_months(spark, files.reports_dir)
    missing = [m for m in months if m not in present and int(m[:4]) < config.as_of.year]
    if missing:
        raise RuntimeError(f"report files missing for {', '.join(missing)}")
    ledger = RawTables(spark, files.ledger_dir)
    tables = {
        "fund_reports": scan_report_files(spark, files.reports_dir, f"inf_diario_fi_{{{','.join(months)}}}*", files.encoding),
        "fund_registry": scan_registry_csv(spark, files.registry_csv, files.encoding),
        "macro_series": union_by_name([scan_series_json(spark, path, code) for code, path in files.series.items()]),
        "market_prices": prices_from_wide(spark.read.option("header", True).csv(files.prices_csv)),
        **{n: getattr(ledger, n) for n in ["ledger_funds", "ledger_customers", "ledger_accounts", "ledger_transactions"]},
    }
    landed_dir = join_path(out_root, "landed")
    write_layer({f"{name}.parquet": df for name, df in tables.items()}, landed_dir)
    return medallion_run(spark, landed_dir, out_root, warehouse_url, config)


def medallion_run(spark: SparkSession, raw_dir: str, out_root: str,
                  warehouse_url: str | None, config: RunConfig = RunConfig()) -> DataFrame:
    """The whole job: quarantine, bronze ledger copy, chosen funds, silver, gold, marts, warehouse.

    Report files count from January of the first year to the earlier of December of the
    last year and the ``as_of`` month.  With ``skip_public`` only the ledger tables are
    built (4 silver, 7 gold).  Returns one row per written silver and gold table with its
    row count.
    """
    raw = RawTables(spark, raw_dir)
    reports = None if config.skip_public else fp.reports_of_months(
        raw.fund_reports, fp.report_months(config.start_year, config.end_year, config.as_of))
    bronze_dir = join_path(out_root, "bronze")
    silver_dir = join_path(out_root, "silver")
    gold_dir = join_path(out_root, "gold")

    # Rows that the silver layer drops are kept aside with their reason.
    quarantine_dir = join_path(out_root, "quarantine")
    write_table(qp.ledger_quarantine(raw.ledger_transactions),
                join_path(quarantine_dir, "ledger_transactions"), partition_by=["reason"])
    if not config.skip_public:
        write_table(fp.quarantined_report_lines(reports),
                    join_path(quarantine_dir, "fund_reports"), partition_by=["reason"])

    bronze = _write_and_reload(spark, {
        "internal_customers": raw.ledger_customers, "internal_accounts": raw.ledger_accounts,
        "internal_funds": raw.ledger_funds, "internal_transactions": raw.ledger_transactions,
    }, bronze_dir)

    silver = {
        "silver_internal_customers": lp.silver_ledger_customers(bronze["internal_customers"]),
        "silver_internal_accounts": lp.silver_ledger_accounts(bronze["internal_accounts"]),
        "silver_internal_funds": bronze["internal_funds"],
        "silver_internal_transactions": lp.silver_ledger_transactions(
            bronze["internal_transactions"]),
    }
    start, end = lp.calendar_bounds(config.start_year, config.end_year)
    market_rows = None
    if not config.skip_public:
        # The fund choice comes first and is written, so reports are loaded for it only.
        chosen_path = write_table(fp.select_top_funds(reports, config.max_public_funds),
                                  join_path(out_root, "selection", "top_funds"))
        chosen = F.broadcast(spark.read.parquet(chosen_path).select("fund_cnpj"))
        typed = (fp.ingest_fund_reports(reports).join(chosen, "fund_cnpj", "left_semi")
                 .withColumn("report_month", fp.report_month()))
        typed_path = write_table(typed, join_path(bronze_dir, "fund_reports_typed"),
                                 partition_by=["report_month"])
        typed = spark.read.parquet(typed_path).drop("report_month")
        registry = raw.fund_registry.join(
            chosen.withColumnRenamed("fund_cnpj", "cnpj_fundo"), "cnpj_fundo", "left_semi")
        market_rows = mp.silver_market_daily(raw.market_prices, start,
                                             _dt.date(config.end_year + 1, 1, 1))
        silver.update({
            "silver_cvm_fund_daily": fp.silver_fund_daily(typed),
            "silver_cvm_registry": fp.silver_registry(registry),
            "silver_macro_daily": mp.silver_macro_daily(raw.macro_series, start, end),
            "silver_market_daily": mp.silver_market_daily_table(market_rows),
        })
    silver = _write_and_reload(spark, silver, silver_dir)

    gold = {
        "dim_date": lp.dim_date(spark, start, end),
        "dim_customer": lp.dim_customer(silver["silver_internal_customers"]),
        "dim_fund": lp.dim_fund(silver["silver_internal_funds"]),
        "fact_transactions": lp.fact_transactions(silver["silver_internal_transactions"]),
    }
    if not config.skip_public:
        gold.update({
            "fact_public_fund_monthly": fp.fact_public_fund_monthly(
                silver["silver_cvm_fund_daily"], silver["silver_cvm_registry"]),
            "fact_macro_monthly": mp.fact_macro_monthly(silver["silver_macro_daily"]),
            # Built from the session-ordered rows, which the published silver table omits;
            # the market feed has one row per ticker and session.
            "fact_market_monthly": mp.fact_market_monthly(market_rows),
        })
    gold = _write_and_reload(spark, gold, gold_dir)
    gold.update(_write_and_reload(spark, build_marts(gold), gold_dir))

    if warehouse_url:
        load_warehouse({n: gold[n] for n in GOLD_TABLES if n in gold}, warehouse_url)

    silver_order = LEDGER_SILVER_TABLES if config.skip_public else SILVER_TABLES
    gold_order = LEDGER_GOLD_TABLES if config.skip_public else GOLD_TABLES
    rows = _counts("silver", silver, silver_order) + _counts("gold", gold, gold_order)
    return spark.createDataFrame(rows, LAYER_SUMMARY)


def dashboard_refresh(spark: SparkSession, out_dir: str, warehouse_url: str | None,
                      layer_dir: str | None, period: db.Period | None = None) -> DataFrame:
    """Read the seven marts whole, compute the thirteen datasets for a period, write each.

    Marts come from the warehouse, or from the layer folder when the warehouse
    is unreachable or empty; a missing mart gives its datasets no rows (the
    overview still has its one row).  Returns (dataset, row_count).
    """
    marts: dict[str, DataFrame | None] = {}
    for name in MARTS:
        df, source = read_mart(spark, name, warehouse_url, layer_dir)
        marts[name] = None if source == "missing" else df
    if period is None:
        period = db.period_bounds(marts)
    datasets = db.dashboard_datasets(marts, period, spark)
    rows = []
    for name, df in datasets.items():
        if df is None:
            rows.append((name, 0))
            continue
        path = write_table(df, join_path(out_dir, name))
        rows.append((name, spark.read.parquet(path).count()))
    return spark.createDataFrame(rows, "dataset string, row_count bigint").orderBy("dataset")
