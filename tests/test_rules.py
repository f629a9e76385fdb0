"""Hand-sized cases for the cleaning, null, order and rounding rules."""

from __future__ import annotations

import datetime as dt
import math
import random

import pandas as pd
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from fundlake.functions import (
    format_brl,
    format_brl_compact,
    format_pct,
    is_named_fund,
    parse_report_number,
)
from fundlake.functions.parsing import parse_dot_number, parse_ledger_amount
from fundlake.operators.reshape import pivot_series
from fundlake.operators.windows import ordered_return
from fundlake.plans import analyses, dashboard, funds, ledger, markets, marts
from fundlake.schemas import RAW, TYPED_REPORTS

D = dt.date


def typed(spark, rows):
    """Typed report lines from (fund, date, share_value, net_worth, line_no) tuples."""
    full = [(f, d, None, sv, nw, None, None, None, "inf_diario_fi_202101.csv", ln)
            for f, d, sv, nw, ln in rows]
    return spark.createDataFrame(full, TYPED_REPORTS)


def test_number_rule_accepts_both_marks(spark):
    df = spark.createDataFrame([("1,5",), ("1.5",), ("x",), ("",), ("NaN",), (" 7 ",),
                                ("1.234,5",), (None,)], "v string")
    got = [r[0] for r in df.select(parse_report_number("v")).collect()]
    assert got == [1.5, 1.5, None, None, None, 7.0, None, None]


@pytest.mark.parametrize("end", ["\n", "\r\n", "\u0085", "\u2028", "\t"])
def test_number_rules_reject_line_ends(spark, end):
    df = spark.createDataFrame([("12" + end,)], "v string")
    got = df.select(parse_report_number("v"), parse_dot_number("v"), parse_ledger_amount("v")).first()
    assert tuple(got) == (None, None, 0.0)


def test_last_value_orders_by_any_line_number(spark):
    rows = [("F", D(2021, 1, 4), 1.0, 10.0, 1 << 62), ("F", D(2021, 1, 4), 1.0, 20.0, (1 << 62) + 1),
            ("F", D(2021, 1, 3), 1.0, 30.0, (1 << 63) - 1)]
    month = funds.fund_monthly_measures(funds.silver_fund_daily(typed(spark, rows))).first()
    assert month.net_worth == 20.0


def test_customer_activity(spark):
    fact = spark.createDataFrame([(1, 20201231, 5.0), (1, 20210105, -7.0), (1, 20210120, 1.0),
                                  (None, 20210101, 9.0), (3, 20210101, 9.0)],
                                 "customer_id bigint, date_key int, net_flow_amount double")
    customers = spark.createDataFrame([(1,), (2,)], "customer_id bigint")
    got = ledger.customer_first_last_activity(fact, customers).orderBy("customer_id").collect()
    assert [tuple(r) for r in got] == [(1, D(2020, 12, 1), D(2021, 1, 1), 2, -1.0), (2, None, None, 0, 0.0)]


def test_share_value_return_carries_nulls_forward(spark):
    df = typed(spark, [("F", D(2021, 1, 4), 100.0, 1.0, 1), ("F", D(2021, 1, 5), None, 1.0, 2),
                       ("F", D(2021, 1, 6), 110.0, 1.0, 3)])
    out = funds.silver_fund_daily(df).orderBy("date").collect()
    assert [r.daily_return for r in out][0] is None
    assert [r.daily_return for r in out][1:] == [0.0, pytest.approx(0.1)]
    assert out[1].share_value is None


def test_zero_previous_price_gives_null(spark):
    df = typed(spark, [("F", D(2021, 1, 4), 10.0, 1.0, 1), ("F", D(2021, 1, 5), 0.0, 1.0, 2),
                       ("F", D(2021, 1, 6), 5.0, 1.0, 3)])
    got = [r.daily_return for r in funds.silver_fund_daily(df).orderBy("date").collect()]
    assert got == [None, -1.0, None]


def test_return_crosses_month_end(spark):
    df = typed(spark, [("F", D(2021, 1, 31), 100.0, 1.0, 1), ("F", D(2021, 2, 1), 110.0, 1.0, 2)])
    monthly = funds.fund_monthly_measures(funds.silver_fund_daily(df))
    feb = monthly.where(F.col("month_start") == F.lit(D(2021, 2, 1))).first()
    assert feb.monthly_return == pytest.approx(0.1)


def test_published_sample_fund_month(spark):
    df = typed(spark, [("F", D(2021, 1, 4), 701.02271134, 1.0, 1),
                       ("F", D(2021, 1, 5), 701.49668255, 1.0, 2),
                       ("F", D(2021, 1, 6), 691.65236546, 16118867705.24, 3)])
    daily = funds.silver_fund_daily(df).orderBy("date").collect()
    assert daily[1].daily_return == pytest.approx(0.000676114, abs=1e-9)
    assert daily[2].daily_return == pytest.approx(-0.014033305, abs=1e-9)
    month = funds.fund_monthly_measures(funds.silver_fund_daily(df)).first()
    assert month.monthly_return == pytest.approx(-0.013366679, abs=1e-9)
    assert month.volatility == pytest.approx(0.010401130, abs=1e-9)
    assert month.net_worth == 16118867705.24


def test_segmented_return_matches_direct_scan(spark):
    # Made-up lines of three funds over many days, with nulls, zeros, subclass
    # lines on one day and exact duplicate lines.
    rnd = random.Random(7)
    rows, line = [], 0
    for fund in ["A", "B", "C"]:
        for day in range(60):
            for _ in range(rnd.choice([1, 1, 2, 3])):
                line += 1
                v = rnd.choice([None, 0.0, round(rnd.uniform(1, 2), 4), round(rnd.uniform(1, 2), 4)])
                rows.append((fund, D(2021, 1, 1) + dt.timedelta(days=day), v, 1.0, line))
                if rnd.random() < 0.1:
                    rows.append(rows[-1])
    rnd.shuffle(rows)
    lines = typed(spark, rows)
    got = (ordered_return(lines, "fund_cnpj", "date", "line_no", "share_value")
           .select("fund_cnpj", "line_no", "daily_return").toPandas())
    pdf = pd.DataFrame(rows, columns=["fund", "date", "v", "nw", "line_no"])
    pdf = pdf.sort_values(["fund", "date", "line_no"], kind="stable")
    pdf["carry"] = pdf.groupby("fund")["v"].ffill()
    pdf["prev"] = pdf.groupby("fund")["carry"].shift()
    pdf["want"] = [None if (pd.isna(c) or pd.isna(p) or p == 0) else c / p - 1
                   for c, p in zip(pdf["carry"], pdf["prev"])]
    want = sorted(((f, ln, None if (w is None or pd.isna(w)) else round(w, 9)) for f, ln, w in
                   zip(pdf["fund"], pdf["line_no"], pdf["want"])), key=str)
    have = sorted(((f, ln, None if (r is None or math.isnan(r)) else round(r, 9)) for f, ln, r in
                   zip(got["fund_cnpj"], got["line_no"], got["daily_return"])), key=str)
    assert have == want


def test_market_drops_null_closes_before_returns(spark):
    rows = [("2021-01-04 00:00:00-03:00", "^BVSP", 100.0),
            ("2021-01-05 00:00:00-03:00", "^BVSP", None),
            ("2021-01-06 00:00:00-03:00", "^BVSP", 110.0)]
    prices = spark.createDataFrame(rows, RAW["market_prices"])
    got = [r.daily_return for r in markets.silver_market_daily(prices).orderBy("date").collect()]
    assert got == [None, pytest.approx(0.1)]


def test_macro_alignment_and_monthly_sum(spark):
    rows = [(433, "01/01/2021", "0.25")] + [(11, f"0{d}/01/2021", "0.007469") for d in (4, 5, 6)]
    series = spark.createDataFrame(rows, RAW["macro_series"])
    daily = markets.silver_macro_daily(series)
    assert daily.count() == 4
    month = markets.fact_macro_monthly(daily).first()
    assert month.selic_monthly_pct == pytest.approx(0.022407)
    assert month.ipca_monthly_pct == 0.25


def test_month_with_ipca_only_has_zero_selic(spark):
    series = spark.createDataFrame([(433, "01/07/2026", "0.3")], RAW["macro_series"])
    month = markets.fact_macro_monthly(markets.silver_macro_daily(series, "2021-01-01",
                                                                  "2026-12-31")).first()
    assert month.selic_monthly_pct == 0.0


def test_compounding_forms_differ(spark):
    fact = spark.createDataFrame(
        [("F", D(2021, m, 1), 1.0, 0.0, 0.0, 0.0, 1, r, 0.01, "Fundo")
         for m, r in [(1, 0.1), (2, -1.0), (3, 0.2)]],
        "fund_cnpj string, month_start date, net_worth double, monthly_application double, "
        "monthly_redemption double, monthly_net_flow double, quota_holders bigint, "
        "monthly_return double, volatility double, public_fund_name string")
    pm = marts.gold_public_funds_monthly(fact)
    assert [r.return_index_base_100 for r in pm.orderBy("month_start").collect()] == [110.0, 0.0, 0.0]
    assert marts.gold_risk_return(pm).first().accumulated_return == pytest.approx(-1.0)
    assert analyses.accumulated_return_log(fact).first().accumulated_return == pytest.approx(0.32)


def test_ratio_uses_total_or_mean_return(spark):
    fact = spark.createDataFrame(
        [("F", D(2021, m, 1), 1.0, 0.0, 0.0, 0.0, 1, 0.1, 0.01, "Fundo") for m in (1, 2)],
        "fund_cnpj string, month_start date, net_worth double, monthly_application double, "
        "monthly_redemption double, monthly_net_flow double, quota_holders bigint, "
        "monthly_return double, volatility double, public_fund_name string")
    assert marts.gold_risk_return(marts.gold_public_funds_monthly(fact)).first() \
        .return_risk_ratio == pytest.approx(21.0)
    assert analyses.return_risk_mean(fact).first().return_risk_ratio == pytest.approx(10.0)


def test_named_fund_rule(spark):
    cnpj = "12.345.678/0001-90"
    names = [None, "\t", cnpj, " 11.111.111/0001-11\n", " Fundo A ", "　", "Fundo "]
    df = spark.createDataFrame([(cnpj, n) for n in names], "id string, name string")
    kept = [r.name for r in df.where(is_named_fund("name", "id")).collect()]
    assert kept == [" Fundo A ", "Fundo "]


def test_registry_keeps_first_line_even_if_unnamed(spark):
    reg = spark.createDataFrame(
        [("F", "FI", None, None, None, 1, None, "X", None, None, 5),
         ("F", "FI", "Fundo Bom", None, None, 1, None, "X", None, None, 9)], RAW["fund_registry"])
    daily = funds.silver_fund_daily(typed(spark, [("F", D(2021, 1, 4), 1.0, 1.0, 1)]))
    assert funds.silver_registry(reg).first().public_fund_name is None
    assert funds.fact_public_fund_monthly(daily, funds.silver_registry(reg)).count() == 0
    assert funds.fact_public_fund_monthly(daily, None).count() == 0


def test_money_and_percent_labels(spark):
    df = spark.createDataFrame([(-1234567.891,), (0.125,), (None,), (999999.0,), (1500000.0,)],
                               "v double")
    got = df.select(format_brl("v"), format_brl_compact("v"), format_pct("v")).collect()
    assert [r[0] for r in got[:3]] == ["R$ -1.234.567,89", "R$ 0,12", "R$ 0,00"]
    assert got[3][1] == "R$ 1.000,00 mil" and got[4][1] == "R$ 1,50 mi"
    pct = spark.createDataFrame([(12.345,)], "v double").select(format_pct("v")).first()[0]
    assert pct == "1234,50%"


def test_market_pivot(spark):
    schema = "ticker string, month_start date, month_close double, monthly_return double, " \
             "volatility double"
    only_index = spark.createDataFrame([("^BVSP", D(2021, 1, 1), 1.0, 0.1, None)], schema)
    row = marts.gold_market_comparison_monthly(only_index).first()
    assert row.bcri11_return is None and row.bcri11_minus_ibovespa_return is None
    assert row.ibovespa_index_base_100 == pytest.approx(110.0)
    empty = marts.gold_market_comparison_monthly(spark.createDataFrame([], schema))
    assert empty.count() == 0 and len(empty.columns) == 6
    dup = spark.createDataFrame([("^BVSP", D(2021, 1, 1), 1.0, 0.1, None)] * 2, schema)
    with pytest.raises(Exception):
        pivot_series(dup, "month_start", "ticker", {"^BVSP": "i"},
                     {"monthly_return": "_r"}).collect()


def test_top_funds_uses_newest_usable_month(spark):
    def line(f, month, nw, ln):
        return (f"inf_diario_fi_{month}.csv", ln, f, None, None, "x", None, None, nw, None,
                None, None)
    reports = spark.createDataFrame(
        [line("A", "202102", "100", 1), line("A", "202102", "10", 2), line("B", "202102", "50", 3),
         line("B", "202102", "50", 4), line("C", "202101", "900", 5),
         line("D", "202103", "N/D", 6)], RAW["fund_reports"])
    top = funds.select_top_funds(reports, 1).collect()
    assert [(r.fund_cnpj, r.peak_net_worth, r.fund_rank) for r in top] == [("A", 100.0, 1)]
    with pytest.raises(ValueError):
        funds.select_top_funds(reports, 0)


def test_period_filter_drops_partial_first_month(spark):
    pm = spark.createDataFrame([("F", D(2021, 1, 1), 1.0, 0.1, 0.01, "Fundo"),
                                ("F", D(2021, 2, 1), None, 0.1, 0.01, "Fundo")],
                               "fund_cnpj string, month_start date, net_worth double, "
                               "monthly_return double, volatility double, public_fund_name string")
    period = dashboard.Period(D(2021, 1, 15), D(2021, 12, 1))
    latest = dashboard.latest_fund_month(pm, period).collect()
    assert len(latest) == 1 and latest[0].net_worth is None


def test_calendar(spark):
    assert ledger.dim_date(spark, "2021-01-01", "2026-12-31").count() == 2191
    assert ledger.dim_date(spark, "2021-02-01", "2021-01-01").count() == 0
    row = ledger.dim_date(spark, "2021-03-05", "2021-03-05").first()
    assert row.asDict() == {"date_key": 20210305, "date": D(2021, 3, 5), "year": 2021,
                            "quarter": 1, "month": 3, "month_start": D(2021, 3, 1),
                            "month_name": "Mar"}


def test_flows_split_only_exact_types(spark):
    rows = [Row(transaction_id=1, account_id=1, customer_id=1, fund_key="F",
                transaction_date=D(2022, 4, 5), transaction_type=t, amount=10.0,
                ingested_at=dt.datetime(2022, 4, 5)) for t in ["Aplicacao", "Resgate",
                                                              "APLICACAO", "Resgate ", None]]
    fact = ledger.fact_transactions(spark.createDataFrame(rows)).collect()
    assert [(r.application_amount, r.redemption_amount, r.net_flow_amount) for r in fact] == [
        (10.0, 0.0, 10.0), (0.0, 10.0, -10.0), (0.0, 0.0, 0.0), (0.0, 0.0, 0.0), (0.0, 0.0, 0.0)]


def test_max_drawdown_starts_from_base_level(spark):
    pm = spark.createDataFrame(
        [("F", D(2021, m, 1), idx, "Fundo") for m, idx in [(1, 90.0), (2, 120.0), (3, 60.0),
                                                             (4, 130.0)]],
        "fund_cnpj string, month_start date, return_index_base_100 double, "
        "public_fund_name string")
    row = analyses.max_drawdown(pm).first()
    assert row.max_drawdown == pytest.approx(-0.5)
    assert row.trough_month == D(2021, 3, 1) and row.peak_index == 120.0
