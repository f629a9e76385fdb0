"""Hand-sized cases for dashboard ranking ties, display order and periods."""

from __future__ import annotations

import datetime as dt

from fundlake.plans import dashboard as db

D = dt.date
FLOWS = ("month_start date, year int, month int, fund_key string, fund_name string, "
         "fund_type string, applications double, redemptions double, net_flow_amount double, "
         "transaction_count bigint")
RISK = ("fund_cnpj string, public_fund_name string, avg_monthly_return double, "
        "accumulated_return double, avg_daily_volatility double, last_net_worth double, "
        "total_net_flow double, months_count bigint, return_risk_ratio double")


def test_top_net_flow_months_ties_go_to_earlier_month(spark):
    rows = [(D(2021, m, 1), 2021, m, "F", "Fundo", "Renda Fixa", 10.0, 0.0, net, 1)
            for m, net in [(1, 5.0), (2, 7.0), (3, 5.0), (4, 1.0)]]
    flows = spark.createDataFrame(rows, FLOWS)
    got = db.top_net_flow_months(flows, db.Period(D(2021, 1, 1), D(2021, 12, 1)), k=2).collect()
    assert [(r.month_start, r.mes_ano) for r in got] == [(D(2021, 1, 1), "01/2021"),
                                                       (D(2021, 2, 1), "02/2021")]


def test_monthly_flows_long_sums_funds_within_period(spark):
    rows = [(D(2021, 1, 1), 2021, 1, "A", "a", "Renda Fixa", 10.0, 2.0, 8.0, 1),
            (D(2021, 1, 1), 2021, 1, "B", "b", "Acoes", 5.0, 1.0, 4.0, 1),
            (D(2021, 2, 1), 2021, 2, "A", "a", "Renda Fixa", 1.0, 1.0, 0.0, 1)]
    flows = spark.createDataFrame(rows, FLOWS)
    got = db.monthly_flows_long(flows, db.Period(D(2021, 1, 1), D(2021, 1, 31))).collect()
    assert [(r.tipo, r.valor) for r in got] == [("applications", 15.0), ("redemptions", 3.0)]


def test_top_return_risk_skips_null_ratio_and_breaks_ties_by_id(spark):
    rows = [("B", "b", 0.1, 0.2, 0.1, 1.0, 0.0, 2, 2.0), ("A", "a", 0.1, 0.2, 0.1, 1.0, 0.0, 2, 2.0),
            ("C", "c", 0.1, 0.2, None, 1.0, 0.0, 2, None), ("D", "d", 0.1, 0.1, 0.1, 1.0, 0.0, 2, 1.0)]
    risk = spark.createDataFrame(rows, RISK)
    assert [r.fund_cnpj for r in db.top_return_risk(risk, k=2).collect()] == ["A", "B"]
    shown = [r.fund_cnpj for r in db.top_accumulated_return(risk, k=3).collect()]
    assert shown == ["C", "B", "A"]


def test_period_bounds_default_when_no_month(spark):
    flows = spark.createDataFrame([], FLOWS)
    row = db.period_bounds_frame({"gold_internal_flows_monthly": flows}, "2026-06-30").first()
    assert row.first_month == D(2026, 6, 30) and row.last_month == D(2026, 6, 30)
