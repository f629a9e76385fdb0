"""Batch jobs: the medallion run, its rerun, mart refresh and the dashboard refresh."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from fundlake import jobs
from fundlake.plans import batch
from fundlake.plans.model import GOLD_TABLES, SILVER_TABLES, Model
from fundlake.schemas import MARTS, RAW
from fundlake.session import join_path
from tests.conftest import data_dir


def _table_digest(spark, path):
    df = spark.read.parquet(path)
    cols = sorted(df.columns)
    return sorted(tuple(str(v) for v in r) for r in df.select(*cols).collect())


def test_medallion_run_is_repeatable(spark, scratch_dir):
    base = data_dir("sf0.001")
    url = f"jdbc:derby:{os.path.join(scratch_dir, 'wh')};create=true"
    out = os.path.join(scratch_dir, "lake")
    first = {r.table_name: r.row_count for r in
             batch.medallion_run(spark, base, out, url, batch.RunConfig()).collect()}
    assert set(first) == set(SILVER_TABLES) | set(GOLD_TABLES)
    digest = {t: _table_digest(spark, join_path(out, "gold", t)) for t in GOLD_TABLES}
    second = {r.table_name: r.row_count for r in
              batch.medallion_run(spark, base, out, url, batch.RunConfig()).collect()}
    assert first == second
    assert digest == {t: _table_digest(spark, join_path(out, "gold", t)) for t in GOLD_TABLES}
    warehouse = (spark.read.format("jdbc")
                 .options(url=url, dbtable="gold_risk_return",
                          driver="org.apache.derby.iapi.jdbc.AutoloadedDriver").load())
    assert warehouse.count() == first["gold_risk_return"]


def test_medallion_quarantines_dropped_rows(spark, scratch_dir):
    base = data_dir("odd")
    out = os.path.join(scratch_dir, "lake")
    batch.medallion_run(spark, base, out, None, batch.RunConfig(max_public_funds=2))
    q_tx = spark.read.parquet(join_path(out, "quarantine", "ledger_transactions"))
    raw_tx = spark.read.parquet(join_path(base, "ledger_transactions.parquet"))
    silver_tx = spark.read.parquet(join_path(out, "silver", "silver_internal_transactions"))
    assert q_tx.count() + silver_tx.count() == raw_tx.count()
    assert {r.reason for r in q_tx.select("reason").distinct().collect()} <= {"bad_date",
                                                                           "null_fund"}
    q_rep = spark.read.parquet(join_path(out, "quarantine", "fund_reports"))
    raw_rep = spark.read.parquet(join_path(base, "fund_reports.parquet"))
    from fundlake.plans import funds as fp
    assert q_rep.count() + fp.ingest_fund_reports(raw_rep).count() == raw_rep.count()


def test_medallion_restricts_public_tables_to_chosen_funds(spark, scratch_dir):
    base = data_dir("sf0.001")
    out = os.path.join(scratch_dir, "lake")
    batch.medallion_run(spark, base, out, None, batch.RunConfig(max_public_funds=3))
    chosen = spark.read.parquet(join_path(out, "selection", "top_funds"))
    assert chosen.count() <= 3
    daily = spark.read.parquet(join_path(out, "silver", "silver_cvm_fund_daily"))
    assert daily.join(chosen, "fund_cnpj", "left_anti").count() == 0


def test_ledger_only_run(spark, scratch_dir):
    base = data_dir("sf0.001")
    out = os.path.join(scratch_dir, "lake")
    rows = batch.medallion_run(spark, base, out, None, batch.RunConfig(skip_public=True))
    assert rows.count() == 11


def test_mart_refresh_builds_what_inputs_allow(spark, scratch_dir):
    m = Model(spark, data_dir("sf0.001"))
    only_macro = {"fact_macro_monthly": m.fact_macro_monthly}
    got = batch.mart_refresh(spark, only_macro, scratch_dir).collect()
    assert [r.mart for r in got] == ["gold_macro_funds_monthly"]
    macro = spark.read.parquet(join_path(scratch_dir, "gold_macro_funds_monthly"))
    assert macro.columns == ["month_start", "selic_monthly_pct", "ipca_monthly_pct"]


def test_dashboard_refresh_with_missing_marts(spark, scratch_dir):
    m = Model(spark, data_dir("sf0.001"))
    layer = os.path.join(scratch_dir, "gold")
    flows = m.gold_internal_flows_monthly
    flows.write.parquet(join_path(layer, "gold_internal_flows_monthly"))
    got = {r.dataset: r.row_count for r in batch.dashboard_refresh(
        spark, os.path.join(scratch_dir, "datasets"), None, layer).collect()}
    assert got["overview_kpis"] == 1 and got["fund_table"] == 0
    assert got["monthly_flows_long"] == 2 * flows.select("month_start").distinct().count()
    empty = batch.dashboard_refresh(spark, os.path.join(scratch_dir, "none"), None,
                                    os.path.join(scratch_dir, "nothing-here"))
    assert {r.dataset: r.row_count for r in empty.collect()}["overview_kpis"] == 1
    row = spark.read.parquet(os.path.join(scratch_dir, "none", "overview_kpis")).first()
    assert row.total_net_worth == 0.0 and row.net_worth_exact == "R$ 0,00"


@pytest.fixture(params=["local-cluster[3,4,1024]", "spark://cluster:7077"])
def separate_executors(spark, monkeypatch, request):
    monkeypatch.setattr(spark.sparkContext, "master", request.param)


def flow_marts(spark, _base_dir):
    rows = [(dt.date(2021, 1, 1), 2021, 1, "F1", "Fund", "Renda Fixa", 10.0, 4.0, 6.0, 2),
            (dt.date(2021, 2, 1), 2021, 2, "F1", "Fund", "Renda Fixa", 0.0, 1.0, -1.0, 1)]
    return {"gold_internal_flows_monthly": spark.createDataFrame(rows, MARTS["gold_internal_flows_monthly"])}


def test_dashboard_reads_layer_files_where_there_is_no_warehouse(spark, separate_executors, monkeypatch):
    monkeypatch.setattr(jobs, "_gold_tables", flow_marts)
    monkeypatch.setattr(jobs, "load", lambda *_: pytest.fail("there is no warehouse to load"))
    got = {r.dataset: r.row_count for r in jobs.dashboard_refresh(spark, "unused").collect()}
    assert len(got) == 13
    assert got["overview_kpis"] == 1 and got["monthly_flows_long"] == 4


def test_mart_reader_uses_layer_files_where_there_is_no_warehouse(spark, separate_executors, monkeypatch):
    day = dt.date(2021, 1, 1)
    values = {"month_start": day, "fund_cnpj": "1", "monthly_return": 0.5}
    schema = MARTS["gold_public_funds_monthly"]
    mart = spark.createDataFrame([tuple(values.get(c) for c in schema.names)], schema)
    monkeypatch.setattr(jobs, "_gold_tables", lambda *_: {"gold_public_funds_monthly": mart})
    got = jobs.mart_reader(spark, "unused")
    assert got.columns == schema.names
    assert [(r.month_start, r.fund_cnpj, r.monthly_return) for r in got.collect()] == [(day, "1", 0.5)]


def test_embedded_warehouse_needs_one_process_and_a_local_folder(spark, monkeypatch):
    for folder in ["/runs/1", "file:/runs/1", "file:///runs/1"]:
        assert jobs.warehouse_url(spark, folder) == "jdbc:derby:/runs/1/warehouse;create=true"
    assert jobs.find_warehouse(spark, "hdfs://store/runs/1") is None
    monkeypatch.setattr(spark.sparkContext, "master", "local-cluster[3,4,1024]")
    with pytest.raises(RuntimeError, match="spark.fundlake.warehouse.url"):
        jobs.warehouse_url(spark, "/runs/1")


def test_report_month_coverage_fails_on_old_gap(spark):
    from fundlake.plans import funds
    from fundlake.schemas import RAW
    reports = spark.createDataFrame(
        [("inf_diario_fi_202101.csv", 1) + (None,) * 10,
         ("inf_diario_fi_202103.csv", 2) + (None,) * 10], RAW["fund_reports"])
    cov = funds.report_month_coverage(spark, reports, 2021, 2021, "2021-03-31")
    rows = cov.collect()
    assert [(r.line_count, r.present, r.tolerated) for r in rows] == [
        (1, True, True), (0, False, True), (1, True, True)]
    strict = funds.report_month_coverage(spark, reports, 2021, 2022, "2022-02-28")
    try:
        funds.require_report_months(strict)
        raise AssertionError("a missing month before the as_of year must fail")
    except RuntimeError as exc:
        assert "inf_diario_fi_202102.csv" in str(exc)
    assert strict.where(F.col("month_start") == F.lit(dt.date(2022, 2, 1))).first().tolerated


def test_approximate_investor_counts_within_five_percent(spark):
    from fundlake import jobs
    base = data_dir("sf0.01")
    exact = {(r.fund_type, r.investor_profile): r for r in
             jobs.gold_investor_profile_fund_type(spark, base).collect()}
    approx = {(r.fund_type, r.investor_profile): r for r in
              jobs.approx_investor_counts(spark, base).collect()}
    assert exact.keys() == approx.keys()
    for k, r in exact.items():
        assert abs(approx[k].investor_count - r.investor_count) <= 0.05 * r.investor_count
        assert approx[k].transaction_count == r.transaction_count
        assert abs(approx[k].applications - r.applications) <= 1e-6 * max(1.0, abs(r.applications))


def test_command_line_lists_jobs(capsys):
    from fundlake.__main__ import main
    main(["list"])
    names = capsys.readouterr().out.split()
    assert "gold_risk_return" in names and "medallion_batch_run" in names


def test_run_from_files_reads_only_its_period(spark, scratch_dir):
    """Made-up report, registry, rate and price files of one fund."""
    def write(name, text):
        path = os.path.join(scratch_dir, name)
        with open(path, "w", encoding="ISO-8859-1") as fh:
            fh.write(text)
        return path

    fund = "10.000.000/0001-00"
    os.mkdir(os.path.join(scratch_dir, "reports"))
    for day, value in [("2023-12-28", 1), ("2024-01-04", 2), ("2024-02-05", 3)]:
        write(f"reports/inf_diario_fi_{day[:7].replace('-', '')}.csv",
              f"CNPJ_FUNDO;DT_COMPTC;VL_QUOTA;VL_PATRIM_LIQ\n{fund};{day};{value};{value}00\n")
    columns = [c.name.upper() for c in RAW["fund_registry"].fields if c.name != "line_no"]
    values = {"CNPJ_FUNDO": fund, "DENOM_SOCIAL": "Fund One"}
    files = batch.RawFiles(
        reports_dir=os.path.join(scratch_dir, "reports"),
        registry_csv=write("registry.csv", ";".join(columns) + "\n" + ";".join(values.get(c, "") for c in columns) + "\n"),
        series={11: write("11.json", '[{"data": "02/01/2024", "valor": "0.04"}]')},
        prices_csv=write("prices.csv", "Date,^BVSP,BCRI11.SA\n2024-01-02,100,10\n2024-02-02,110,\n"),
        ledger_dir=data_dir("sf0.001"))
    out = os.path.join(scratch_dir, "lake")
    config = batch.RunConfig(start_year=2024, end_year=2024, as_of=dt.date(2024, 2, 15))
    counts = {r.table_name: r.row_count for r in
              batch.medallion_run_from_files(spark, files, out, None, config).collect()}
    assert set(counts) == set(SILVER_TABLES) | set(GOLD_TABLES) and counts["dim_date"] == 366
    fact = spark.read.parquet(join_path(out, "gold", "fact_public_fund_monthly")).orderBy("month_start").collect()
    assert [(r.month_start, r.monthly_return) for r in fact] == [
        (dt.date(2024, 1, 1), None), (dt.date(2024, 2, 1), 0.5)]
    assert counts["silver_macro_daily"] == 1 and counts["silver_market_daily"] == 3
    with pytest.raises(RuntimeError, match="202301"):
        batch.medallion_run_from_files(spark, files, out, None, batch.RunConfig(
            start_year=2023, end_year=2024, as_of=dt.date(2024, 2, 15)))
