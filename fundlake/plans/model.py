"""The whole medallion model as lazily built DataFrames.

:class:`Model` wires raw tables to every silver, gold and mart table.  Each
property is built once per model, so a plan that uses a table twice shares one
logical subtree (Spark then reuses exchanges).
"""

from __future__ import annotations

import datetime as _dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.functions.calendar import month_start
from fundlake.plans import funds as fp
from fundlake.plans import ledger as lp
from fundlake.plans import markets as mp
from fundlake.plans import marts as mt
from fundlake.session import join_path, new_run_dir
from fundlake.sources.sinks import write_table
from fundlake.sources.tables import RawTables

SILVER_TABLES = ["silver_internal_customers", "silver_internal_accounts",
                 "silver_internal_funds", "silver_internal_transactions",
                 "silver_cvm_fund_daily", "silver_cvm_registry", "silver_macro_daily",
                 "silver_market_daily"]
LEDGER_SILVER_TABLES = SILVER_TABLES[:4]
GOLD_TABLES = ["dim_date", "dim_customer", "dim_fund", "fact_transactions",
               "fact_public_fund_monthly", "fact_macro_monthly", "fact_market_monthly",
               "gold_public_funds_monthly", "gold_risk_return", "gold_internal_flows_monthly",
               "gold_investor_profile_fund_type", "gold_city_investment",
               "gold_macro_funds_monthly", "gold_market_comparison_monthly"]
LEDGER_GOLD_TABLES = ["dim_date", "dim_customer", "dim_fund", "fact_transactions",
                      "gold_internal_flows_monthly", "gold_investor_profile_fund_type",
                      "gold_city_investment"]


class Model:
    """Silver, gold and mart tables of one landing folder.

    The typed report lines and the monthly fund fact are written below the shared
    checkpoint folder and read back, so report text is parsed once and a lost
    executor costs no more than the step at hand.
    """

    def __init__(self, spark: SparkSession, base_dir: str, start_year: int = 2021,
                 end_year: int = 2026):
        self.spark = spark
        self.raw = RawTables(spark, base_dir)
        self.start_year, self.end_year = start_year, end_year

    @cached_property
    def run_dir(self) -> str:
        return new_run_dir(self.spark, "model")

    def _written(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        return self.spark.read.parquet(write_table(df, join_path(self.run_dir, name), partition_by))

    # ---------------------------------------------------------- ledger
    @cached_property
    def silver_customers(self) -> DataFrame:
        return lp.silver_ledger_customers(self.raw.ledger_customers)

    @cached_property
    def silver_accounts(self) -> DataFrame:
        return lp.silver_ledger_accounts(self.raw.ledger_accounts)

    @cached_property
    def silver_funds(self) -> DataFrame:
        return self.raw.ledger_funds

    @cached_property
    def silver_transactions(self) -> DataFrame:
        return lp.silver_ledger_transactions(self.raw.ledger_transactions)

    @cached_property
    def calendar_range(self) -> tuple[_dt.date, _dt.date]:
        return lp.calendar_bounds(self.start_year, self.end_year)

    @cached_property
    def dim_date(self) -> DataFrame:
        return lp.dim_date(self.spark, *self.calendar_range)

    @cached_property
    def calendar_size(self) -> int:
        return lp.calendar_rows(*self.calendar_range)

    @cached_property
    def dim_customer(self) -> DataFrame:
        return lp.dim_customer(self.silver_customers)

    @cached_property
    def dim_fund(self) -> DataFrame:
        return lp.dim_fund(self.silver_funds)

    @cached_property
    def fact_transactions(self) -> DataFrame:
        return lp.fact_transactions(self.silver_transactions)

    # ---------------------------------------------------------- public funds
    @cached_property
    def typed_reports(self) -> DataFrame:
        typed = fp.ingest_fund_reports(self.raw.fund_reports)
        return self._written("fund_reports_typed", typed.withColumn("report_month", fp.report_month()),
                             ["report_month"]).drop("report_month")

    @cached_property
    def silver_fund_daily(self) -> DataFrame:
        return fp.silver_fund_daily(self.typed_reports)

    @cached_property
    def silver_registry(self) -> DataFrame:
        return fp.silver_registry(self.raw.fund_registry)

    @cached_property
    def fact_public_fund_monthly(self) -> DataFrame:
        # One row per fund and month, reused by every public mart and answer.
        return self._written("fact_public_fund_monthly", fp.fact_public_fund_monthly(
            self.silver_fund_daily, self.silver_registry))

    # ---------------------------------------------------------- macro and market
    @cached_property
    def silver_macro_daily(self) -> DataFrame:
        start, end = self.calendar_range
        return mp.silver_macro_daily(self.raw.macro_series, start, end)

    @cached_property
    def fact_macro_monthly(self) -> DataFrame:
        return mp.fact_macro_monthly(self.silver_macro_daily)

    @cached_property
    def market_daily_rows(self) -> DataFrame:
        start, _ = self.calendar_range
        return mp.silver_market_daily(self.raw.market_prices, start,
                                      _dt.date(self.end_year + 1, 1, 1))

    @cached_property
    def silver_market_daily(self) -> DataFrame:
        return mp.silver_market_daily_table(self.market_daily_rows)

    @cached_property
    def fact_market_monthly(self) -> DataFrame:
        return mp.fact_market_monthly(self.market_daily_rows)

    # ---------------------------------------------------------- marts
    @cached_property
    def gold_public_funds_monthly(self) -> DataFrame:
        return mt.gold_public_funds_monthly(self.fact_public_fund_monthly)

    @cached_property
    def gold_risk_return(self) -> DataFrame:
        return mt.gold_risk_return(self.gold_public_funds_monthly)

    @cached_property
    def gold_internal_flows_monthly(self) -> DataFrame:
        return mt.gold_internal_flows_monthly(self.fact_transactions, self.dim_date,
                                              self.silver_funds, self.calendar_size)

    @cached_property
    def gold_investor_profile_fund_type(self) -> DataFrame:
        return mt.gold_investor_profile_fund_type(self.fact_transactions, self.silver_funds,
                                                  self.dim_customer)

    @cached_property
    def gold_city_investment(self) -> DataFrame:
        return mt.gold_city_investment(self.fact_transactions, self.dim_customer)

    @cached_property
    def gold_macro_funds_monthly(self) -> DataFrame:
        return mt.gold_macro_funds_monthly(self.fact_macro_monthly,
                                           self.gold_internal_flows_monthly,
                                           self.gold_public_funds_monthly)

    @cached_property
    def gold_market_comparison_monthly(self) -> DataFrame:
        return mt.gold_market_comparison_monthly(self.fact_market_monthly)

    # ---------------------------------------------------------- by name
    def table(self, name: str) -> DataFrame:
        """A silver or gold table by its published name."""
        aliases = {
            "silver_internal_customers": "silver_customers",
            "silver_internal_accounts": "silver_accounts",
            "silver_internal_funds": "silver_funds",
            "silver_internal_transactions": "silver_transactions",
            "silver_cvm_fund_daily": "silver_fund_daily",
            "silver_cvm_registry": "silver_registry",
        }
        return getattr(self, aliases.get(name, name))

    def mart_months(self) -> dict[str, DataFrame]:
        """The months of the monthly marts, without the measures that take long to compute.

        A fund has a row in each month of its report lines, whatever its returns are.
        """
        public = self.typed_reports.select("fund_cnpj", month_start("date").alias("month_start"))
        return {
            "gold_public_funds_monthly": public.join(fp.named_funds(self.silver_registry), "fund_cnpj", "left_semi"),
            "gold_internal_flows_monthly": self.gold_internal_flows_monthly,
            "gold_macro_funds_monthly": self.fact_macro_monthly,
            "gold_market_comparison_monthly": self.market_daily_rows.select(F.col("month").alias("month_start")),
        }

    def marts(self) -> dict[str, DataFrame]:
        return {n: self.table(n) for n in GOLD_TABLES if n.startswith("gold_")}
