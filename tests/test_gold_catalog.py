"""Keys, references and column lists of gold tables, and returns beside market figures."""

from __future__ import annotations

import datetime as dt

import pytest

from fundlake.plans import analyses, gold_catalog


def test_key_and_reference_violations(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "b"), (1, "c"), (None, "d"), (2, "e")], "k int, v string")
    assert gold_catalog.repeated_or_null_keys(rows, ["k"]).count() == 3
    target = spark.createDataFrame([(1,)], "k int")
    assert [r.v for r in gold_catalog.unknown_references(rows, "k", target).collect()] == ["e"]


def test_columns_are_listed_with_their_nulls(spark):
    spark.createDataFrame([(1, None), (2, "")], "a bigint, b string").createOrReplaceTempView("some_table")
    rows = gold_catalog.describe_columns(spark, ["some_table"]).orderBy("position").collect()
    assert [tuple(r) for r in rows] == [("some_table", 1, "a", "bigint", 2, 0), ("some_table", 2, "b", "string", 2, 1)]


def test_relation_uses_months_with_both_values(spark):
    months = [dt.date(2021, m, 1) for m in range(1, 5)]
    funds = spark.createDataFrame(
        [("1", "One", m, r) for m, r in zip(months, [0.2, 0.4, None, 0.6])] + [("2", "Two", months[0], None)],
        "fund_cnpj string, public_fund_name string, month_start date, monthly_return double")
    macro = spark.createDataFrame([(m, i, 1.0) for m, i in zip(months, [3.0, 2.0, 9.0, 1.0])],
                                  "month_start date, ipca_monthly_pct double, selic_monthly_pct double")
    market = spark.createDataFrame([("^BVSP", m, r) for m, r in zip(months, [0.1, 0.2, 5.0, None])],
                                   "ticker string, month_start date, monthly_return double")
    one, two = analyses.fund_macro_market_relation(funds, macro, market).orderBy("fund_cnpj").collect()
    assert one.return_months == 3 and one.ipca_correlation == pytest.approx(-1)
    assert one.selic_correlation is None and one.ibovespa_correlation == pytest.approx(1)
    assert one.ibovespa_beta == pytest.approx(2)
    assert two.return_months == 0 and two.ibovespa_beta is None and two.ipca_correlation is None
