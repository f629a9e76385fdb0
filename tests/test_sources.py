"""File round trips for the report, registry, series and price readers, and layer sinks."""

from __future__ import annotations

import datetime as dt
import json
import os
import zipfile

from pyspark.sql import functions as F

from fundlake.plans import funds
from fundlake.sources.sinks import load_warehouse, read_mart, warehouse_tables, write_layer


def _write_zip(path, member, header, rows):
    text = "\n".join([";".join(header)] + [";".join(r) for r in rows]) + "\n"
    with zipfile.ZipFile(path, "w") as z:
        z.writestr(member, text.encode("ISO-8859-1"))
        z.writestr("notes/readme.csv", "ignored;x\n1;2\n")


def test_ingest_job_partitions_by_report_month(spark, scratch_dir):
    from fundlake.plans.batch import ingest_reports
    header = ["CNPJ_FUNDO", "DT_COMPTC", "VL_QUOTA"]
    for month in ["202101", "202102"]:
        _write_zip(os.path.join(scratch_dir, f"inf_diario_fi_{month}.zip"),
                   f"inf_diario_fi_{month}.csv", header,
                   [["10.000.000/0001-00", f"{month[:4]}-{month[4:]}-05", "1,5"],
                    ["", f"{month[:4]}-{month[4:]}-06", "1,5"]])
    out = os.path.join(scratch_dir, "typed")
    typed = ingest_reports(spark, out, archive_dir=scratch_dir)
    months = sorted(d for d in os.listdir(out) if d.startswith("report_month="))
    assert months == ["report_month=202101", "report_month=202102"]
    assert typed.count() == 2


def test_layer_and_warehouse_round_trip(spark, scratch_dir):
    table = spark.createDataFrame([(dt.date(2021, 1, 1), 1.5, None)],
                                  "month_start date, bcri11_return double, "
                                  "ibovespa_return double")
    paths = write_layer({"gold_market_comparison_monthly": table}, scratch_dir)
    write_layer({"gold_market_comparison_monthly": table}, scratch_dir)
    assert spark.read.parquet(paths["gold_market_comparison_monthly"]).count() == 1
    url = f"jdbc:derby:{os.path.join(scratch_dir, 'wh')};create=true"
    assert warehouse_tables(spark, url) == set()
    other = spark.createDataFrame([(1,)], "x int")
    load_warehouse({"keep_me": other}, url)
    assert load_warehouse({"gold_market_comparison_monthly": table}, url) == [
        ("gold_market_comparison_monthly", 1)]
    assert load_warehouse({"gold_market_comparison_monthly": table.union(table)}, url) == [
        ("gold_market_comparison_monthly", 2)]
    assert "keep_me" in warehouse_tables(spark, url)
    mart, source = read_mart(spark, "gold_market_comparison_monthly", url, scratch_dir)
    assert source == "warehouse" and mart.count() == 2 and len(mart.columns) == 6
    missing, source = read_mart(spark, "gold_risk_return", url, scratch_dir)
    assert source == "missing" and missing.count() == 0
    unreachable = "jdbc:derby:/nonexistent/place/db"
    fallback, source = read_mart(spark, "gold_market_comparison_monthly", unreachable, scratch_dir)
    assert source == "layer" and fallback.where(F.col("bcri11_return") == 1.5).count() == 1
