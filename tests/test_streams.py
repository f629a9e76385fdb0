"""The fund stream: batches without a usable line neither stop it nor change its result."""

from __future__ import annotations

import datetime as dt
import os

from fundlake.plans.funds import ingest_fund_reports
from fundlake.schemas import RAW
from fundlake.streaming.fund_monthly import month_carry, read_fund_monthly, update_fund_monthly


def lines(spark, *rows):
    """Made-up raw report lines from (date, share value, line number)."""
    full = [{"source_file": "inf_diario_fi_202101.csv", "line_no": n, "cnpj_fundo": "1",
             "dt_comptc": date, "vl_quota": value} for date, value, n in rows]
    return spark.createDataFrame(full, RAW["fund_reports"])


def test_batches_without_usable_lines(spark, scratch_dir):
    state, out = os.path.join(scratch_dir, "state"), os.path.join(scratch_dir, "out")
    registry = spark.createDataFrame([("1", "Fund One")], "fund_cnpj string, public_fund_name string")
    batches = [lines(spark, ("bad", "1", 1)), lines(spark, ("2021-01-04", "1", 2)),
               lines(spark, ("bad", "1", 3)), lines(spark, ("2021-01-05", "1.5", 4))]
    for k, batch in enumerate(batches):
        update_fund_monthly(batch, k, state, out, registry)
    assert read_fund_monthly(spark, out, 0).count() == 0
    assert read_fund_monthly(spark, out, 2).count() == 1
    row = read_fund_monthly(spark, out, 3).first()
    assert row.month_start == dt.date(2021, 1, 1) and abs(row.monthly_return - 0.5) < 1e-12


def test_last_share_values_come_from_typed_lines(spark):
    typed = ingest_fund_reports(lines(spark, ("2021-01-05", "3", 1), ("2021-01-04", "2", 2), ("2021-01-05", "N/D", 3),
                                      ("2021-02-01", "N/D", 4)))
    assert {tuple(r) for r in month_carry(typed).collect()} == {
        ("1", dt.date(2021, 1, 1), 3.0), ("1", dt.date(2021, 2, 1), None)}
