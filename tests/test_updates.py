"""Versions of tables, updates of the gold layer, and the validated stream.

All rows are made up for these tests, but for those of the last but one test, which come
from the landed tables.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from fundlake.plans import batch
from fundlake.plans import funds as fp
from fundlake.plans import ledger as lp
from fundlake.plans.model import GOLD_TABLES
from fundlake.plans.monthly_update import apply_delivery
from fundlake.schemas import RAW
from fundlake.sources.tables import RawTables
from fundlake.sources.versions import Table, Version, VersionedTables
from fundlake.streaming import validated_flows as vf
from tests.compare import assert_same_rows
from tests.conftest import data_dir


def test_versions_share_parts_and_stay_readable(spark, scratch_dir):
    store = VersionedTables(spark, scratch_dir)
    rows = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    first = store.commit(store.version(), {"t": store.write("t", rows, F.col("k"), "x")})
    changed = store.write("t", spark.createDataFrame([("b", 3)], rows.schema), F.col("k"), "x")
    second = store.commit(first, {"t": first.tables["t"].replace(changed)})
    assert store.version() == second and store.numbers() == [1, 2]
    assert second.tables["t"].parts["a/x"] == first.tables["t"].parts["a/x"]
    assert sorted(map(tuple, store.read(store.version(1).tables["t"]).collect())) == [("a", 1), ("b", 2)]
    assert sorted(map(tuple, store.read(second.tables["t"]).collect())) == [("a", 1), ("b", 3)]
    with pytest.raises(RuntimeError):
        store.commit(first, {})
    assert store.read(Table(second.tables["t"].schema, {})).columns == ["k", "v"]


def test_newest_usable_month_alone_is_aggregated(spark):
    def line(month, fund, worth):
        return {"source_file": f"inf_diario_fi_{month}.csv", "line_no": 1, "cnpj_fundo": fund, "vl_patrim_liq": worth}
    reports = spark.createDataFrame([line("202401", "old", "900"), line("202402", "a", "5"), line("202402", "b", "5"),
                                     line("202402", "c", "7"), line("202403", "late", "n/d")], RAW["fund_reports"])
    peaks = fp.newest_month_peaks(reports)
    assert {r.report_month for r in peaks.collect()} == {"202402"}
    assert [r.fund_cnpj for r in fp.top_funds(peaks, 2).orderBy("fund_rank").collect()] == ["c", "a"]
    assert "202402" in peaks._jdf.queryExecution().optimizedPlan().toString()
    assert fp.select_top_funds(reports.limit(0), 2).count() == 0


def test_trade_months_before_the_year_1000(spark):
    fact = spark.createDataFrame([(1, 2020305, 5.0), (1, 20210107, 1.0)], "customer_id long, date_key int, net_flow_amount double")
    row = lp.customer_first_last_activity(fact, fact.select("customer_id")).first()
    assert (row.first_trade_month, row.last_trade_month, row.active_months) == (dt.date(202, 3, 1), dt.date(2021, 1, 1), 2)


def test_update_equals_full_run_and_can_be_repeated(spark, scratch_dir):
    base = data_dir("sf0.001")
    raw = {n: getattr(RawTables(spark, base), n) for n in RAW}
    is_new = {"fund_reports": fp.report_month() >= "202605", "ledger_transactions": F.col("ingested_at") >= "2026-05-01",
              "macro_series": F.col("data").endswith("/05/2026"), "market_prices": F.col("price_time") >= "2026-05"}
    earlier = raw | {n: raw[n].where(~F.coalesce(c, F.lit(False))) for n, c in is_new.items()}
    later = raw | {n: raw[n].where(c) for n, c in is_new.items()}
    store = VersionedTables(spark, os.path.join(scratch_dir, "versions"))
    config = batch.RunConfig(max_public_funds=2)
    before = apply_delivery(store, earlier, "initial", config)
    after = apply_delivery(store, later, "2026-05", config)
    again = apply_delivery(store, later, "2026-05", config)
    batch.medallion_run(spark, base, os.path.join(scratch_dir, "lake"), None, config)
    for name in GOLD_TABLES:
        full = spark.read.parquet(os.path.join(scratch_dir, "lake", "gold", name))
        for version in (after, again):
            assert_same_rows(store.read(version.tables[name]).select(full.columns).toPandas(), full.toPandas())

    # Months without new transactions keep their folders: they are neither read nor written.
    arrived = {r[0] for r in lp.fact_transactions(lp.silver_ledger_transactions(later["ledger_transactions"]))
               .select(F.floor(F.col("date_key") / 100).cast("string")).distinct().collect()}
    old, new = (v.tables["gold_internal_flows_monthly"].parts for v in (before, after))
    untouched = {k for k in old if k.partition("/")[0] not in arrived}
    assert untouched and all(new[k] == old[k] for k in untouched)
    assert all(new[k] != old.get(k) for k in new if k not in untouched)
    assert store.read(store.version(1).tables["fact_transactions"]).count() < store.read(after.tables["fact_transactions"]).count()


TRANSACTIONS = [  # fund, trade date, arrival month, expected reason
    ("F1", "2024-01-05", 1, None), ("F1", "2024-01-05", 1, None), ("F1", "05/01/2024", 1, "bad_date"),
    (None, "2024-13-01", 1, "bad_date"), (None, "2024-01-09", 2, "null_fund"), ("F1", "2030-01-01", 2, "outside_calendar"),
    ("f1", "2024-01-09", 2, "unknown_fund"), ("F1", "2024-02-01", 2, None)]


def test_validated_stream_resumes_and_adds_up(spark, scratch_dir):
    funds = spark.createDataFrame([("F1", "Fund", "Renda Fixa", "low", None)], RAW["ledger_funds"])
    calendar = lp.dim_date(spark, "2024-01-01", "2024-12-31")
    landing, out, chk = (os.path.join(scratch_dir, n) for n in ("landing", "out", "chk"))
    rows = [{"transaction_id": k, "account_id": 1, "fund_key": f, "transaction_date": d, "transaction_type": "Aplicacao",
             "amount": "10.5", "ingested_at": dt.datetime(2024, month, 3)} for k, (f, d, month, _) in enumerate(TRANSACTIONS)]
    for month in (1, 2):  # the stream stops after the first month and is started again
        spark.createDataFrame([r for r in rows if r["ingested_at"].month == month], RAW["ledger_transactions"]) \
            .coalesce(1).write.mode("append").parquet(landing)
        vf.start_validated_flows_stream(spark, landing, funds, calendar, out, chk).awaitTermination()
    counts = {r.arrival_month.month: tuple(r)[1:] for r in vf.read_validated(spark, out, vf.ARRIVALS).collect()}
    assert counts == {1: (4, 2, 2, 0, 0, 0), 2: (4, 1, 0, 1, 1, 1)}
    flows = {r.month: (r.applications, r.transaction_count) for r in vf.read_validated(spark, out, vf.FLOWS).collect()}
    assert flows == {1: (21.0, 2), 2: (10.5, 1)}
    rejected = {r.transaction_id: r.reason for r in vf.read_validated(spark, out, vf.REJECTED).collect()}
    assert rejected == {k: t[3] for k, t in enumerate(TRANSACTIONS) if t[3]}

    # A batch that is replayed after its version was published changes nothing.
    store = VersionedTables(spark, out)
    vf.fold_batch(spark.createDataFrame(rows, RAW["ledger_transactions"]), 1, store, calendar, funds)
    assert store.numbers() == [1, 2] and store.version() != Version()
