"""Bring the gold layer up to date with what has arrived, without building it anew.

The gold tables are kept in versions (:mod:`fundlake.sources.versions`).  Beside them stand
a few supporting tables: the typed report lines and the transaction fact by month, the peaks
that decide which funds are chosen, monthly measures and last share values per fund, and flow
totals per customer.  One update

* adds the new report lines and transactions as parts of the months they belong to;
* rebuilds monthly ledger flows for those months only;
* chooses the public funds again, rebuilds each fund from the first month that its new lines
  touch, and reads the whole history only of newly chosen funds;
* rebuilds the marts from these monthly and per-customer tables, which don't grow with the
  number of lines.

Parts carry the name of their delivery.  Applying a delivery again replaces its parts by
equal ones, so nothing is counted twice.  The first update, of an empty layer, is the initial
build.  All tables are published together at the end; earlier versions stay readable.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.functions.calendar import month_start
from fundlake.operators.relational import keep_keys
from fundlake.plans import funds as fp
from fundlake.plans import ledger as lp
from fundlake.plans import markets as mp
from fundlake.plans import marts as mt
from fundlake.plans.batch import RunConfig
from fundlake.plans.model import GOLD_TABLES
from fundlake.sources.versions import Table, Version, VersionedTables
from fundlake.streaming.fund_monthly import month_carry, recompute_from, seeds_from_carry

#: Stands for the whole history of a newly chosen fund.
WHOLE_HISTORY = _dt.date(1900, 1, 1)


class GoldUpdate:
    """One update of the gold layer in ``store`` by one delivery."""

    def __init__(self, store: VersionedTables, delivery: str, config: RunConfig):
        self.store, self.spark, self.delivery, self.config = store, store.spark, delivery, config
        self.old = store.version()
        self.new: dict[str, Table] = {}

    def table(self, name: str) -> Table | None:
        return self.new.get(name) or self.old.tables.get(name)

    def read(self, name: str, wanted=lambda value: True) -> DataFrame:
        return self.store.read(self.table(name), wanted)

    def add(self, name: str, df: DataFrame, part: F.Column | None = None) -> Table:
        """Add this delivery's parts to a table, in place of those it brought before."""
        own = self.store.write(name, df, part, self.delivery)
        old = self.old.tables.get(name, own)
        self.new[name] = old.replace(own, gone=lambda k: k.partition("/")[2] == self.delivery)
        return own

    def put(self, name: str, df: DataFrame) -> None:
        """Replace a whole table."""
        self.new[name] = self.store.write(name, df)

    # ---------------------------------------------------------- ledger
    def update_ledger(self, arrived: Mapping[str, DataFrame]) -> None:
        calendar = lp.dim_date(self.spark, *lp.calendar_bounds(self.config.start_year, self.config.end_year))
        self.put("dim_date", calendar)
        self.put("dim_customer", lp.dim_customer(lp.silver_ledger_customers(arrived["ledger_customers"])))
        funds = lp.dim_fund(arrived["ledger_funds"])
        same_funds = "dim_fund" in self.old.tables and set(self.read("dim_fund").collect()) == set(funds.collect())
        self.put("dim_fund", funds)

        before = self.old.tables.get("fact_transactions")
        fact = lp.fact_transactions(lp.silver_ledger_transactions(arrived["ledger_transactions"]))
        own = self.add("fact_transactions", fact, F.floor(F.col("date_key") / 100))
        # A month that an earlier try of this delivery touched counts as touched too.
        touched = {k.partition("/")[0] for k in own.parts} | {
            k.partition("/")[0] for k in (before.parts if before else []) if k.partition("/")[2] == self.delivery}
        if not same_funds:
            touched = {k.partition("/")[0] for k in self.table("fact_transactions").parts}
        flows = lp.gold_internal_flows_monthly(
            self.read("fact_transactions", touched.__contains__), self.read("dim_date"), self.read("dim_fund"))
        rebuilt = self.store.write("gold_internal_flows_monthly", flows, F.date_format("month_start", "yyyyMM"))
        self.new["gold_internal_flows_monthly"] = self.old.tables.get("gold_internal_flows_monthly", rebuilt).replace(
            rebuilt, gone=lambda k: k.partition("/")[0] in touched)

        self.add("customer_totals", lp.customer_totals(self.store.read(own)))
        totals, customers = self.read("customer_totals"), self.read("dim_customer")
        typed = totals.join(self.read("dim_fund").where("fund_type IS NOT NULL").select("fund_key", "fund_type"), "fund_key")
        self.put("gold_investor_profile_fund_type", lp.investor_profiles(
            lp.merge_customer_totals(typed, ["fund_type"]), customers))
        self.put("gold_city_investment", lp.city_investment(lp.merge_customer_totals(totals, []), customers))

    # ---------------------------------------------------------- public funds
    def choose_funds(self, reports: DataFrame) -> None:
        """The largest funds of the newest month that has a usable line."""
        self.add("fund_peaks", fp.fund_peaks(reports), F.col("report_month"))
        newest = max((k.partition("/")[0] for k in self.table("fund_peaks").parts), default="")
        peaks = self.read("fund_peaks", newest.__eq__).groupBy("fund_cnpj").agg(F.max("peak_net_worth").alias("peak_net_worth"))
        self.put("chosen_funds", fp.top_funds(peaks, self.config.max_public_funds))

    def update_funds(self, arrived: Mapping[str, DataFrame]) -> None:
        reports = fp.reports_of_months(arrived["fund_reports"], fp.report_months(
            self.config.start_year, self.config.end_year, self.config.as_of))
        self.choose_funds(reports)
        chosen = self.read("chosen_funds").select("fund_cnpj")
        date_month = F.date_format("date", "yyyyMM")
        before = self.old.tables.get("report_lines")
        own = self.add("report_lines", fp.ingest_fund_reports(reports), date_month)

        # From when on each chosen fund has to be built again.  Both lists have at most as
        # many rows as funds are chosen.
        earlier_try = Table(own.schema, {k: p for k, p in (before.parts if before else {}).items()
                                         if k.partition("/")[2] == self.delivery})
        lines = self.store.read(own).unionByName(self.store.read(earlier_try)).join(F.broadcast(chosen), "fund_cnpj")
        touched = lines.groupBy("fund_cnpj").agg(F.min(month_start("date")).alias("from_month"))
        if "chosen_funds" in self.old.tables:
            known = self.store.read(self.old.tables["chosen_funds"]).select("fund_cnpj")
            added = chosen.join(known, "fund_cnpj", "left_anti").withColumn("from_month", F.lit(WHOLE_HISTORY))
            touched = touched.join(added, "fund_cnpj", "left_anti").unionByName(added)
        else:
            touched = chosen.withColumn("from_month", F.lit(WHOLE_HISTORY))
        rows = touched.collect()
        touched = F.broadcast(self.spark.createDataFrame(rows, "fund_cnpj string, from_month date"))
        new_funds = [r.fund_cnpj for r in rows if r.from_month == WHOLE_HISTORY]
        first = min((r.from_month for r in rows if r.from_month != WHOLE_HISTORY), default=_dt.date.max)
        recent = self.read("report_lines", first.isoformat()[:7].replace("-", "").__le__).join(touched, "fund_cnpj").where(
            (F.col("from_month") > F.lit(WHOLE_HISTORY)) & (F.col("date") >= F.col("from_month"))).drop("from_month")
        if new_funds:
            recent = recent.unionByName(keep_keys(self.read("report_lines"), "fund_cnpj", new_funds))

        carry = self.store.read(self.old.tables["last_share_values"]) if "last_share_values" in self.old.tables else None
        daily = recompute_from(recent, seeds_from_carry(carry, touched))
        for name, rebuilt in (("fund_month_measures", fp.fund_monthly_measures(daily)), ("last_share_values", month_carry(recent))):
            if name in self.old.tables:
                kept = self.store.read(self.old.tables[name]).join(F.broadcast(chosen), "fund_cnpj", "left_semi").join(
                    touched, "fund_cnpj", "left").where("from_month IS NULL OR month_start < from_month").drop("from_month")
                rebuilt = kept.unionByName(rebuilt)
            self.put(name, rebuilt)
        registry = fp.silver_registry(keep_keys(arrived["fund_registry"], "cnpj_fundo", chosen.withColumnRenamed(
            "fund_cnpj", "cnpj_fundo")))
        self.put("fact_public_fund_monthly", self.read("fund_month_measures").join(fp.named_funds(registry), "fund_cnpj"))
        self.put("gold_public_funds_monthly", mt.gold_public_funds_monthly(self.read("fact_public_fund_monthly")))
        self.put("gold_risk_return", mt.gold_risk_return(self.read("gold_public_funds_monthly")))

    # ---------------------------------------------------------- macro and market
    def update_markets(self, arrived: Mapping[str, DataFrame]) -> None:
        """These series have a few rows a day, so their facts are built from all rows."""
        start, end = lp.calendar_bounds(self.config.start_year, self.config.end_year)
        self.add("macro_series", arrived["macro_series"])
        self.add("market_prices", arrived["market_prices"])
        self.put("fact_macro_monthly", mp.fact_macro_monthly(mp.silver_macro_daily(self.read("macro_series"), start, end)))
        self.put("fact_market_monthly", mp.fact_market_monthly(mp.silver_market_daily(
            self.read("market_prices"), start, end + _dt.timedelta(days=1))))
        self.put("gold_market_comparison_monthly", mt.gold_market_comparison_monthly(self.read("fact_market_monthly")))
        self.put("gold_macro_funds_monthly", mt.gold_macro_funds_monthly(
            self.read("fact_macro_monthly"), self.read("gold_internal_flows_monthly"), self.read("gold_public_funds_monthly")))


def apply_delivery(store: VersionedTables, arrived: Mapping[str, DataFrame], delivery: str,
                   config: RunConfig = RunConfig()) -> Version:
    """Publish the next version of the gold layer, with the rows of one delivery.

    ``arrived`` holds raw tables by name: of reports, transactions, series and prices only
    what is new; of the fund registry, funds and customers all rows as they now are.
    """
    update = GoldUpdate(store, delivery, config)
    update.update_ledger(arrived)
    update.update_funds(arrived)
    update.update_markets(arrived)
    return store.commit(update.old, update.new)


def row_counts(spark: SparkSession, store: VersionedTables, before: Version, after: Version) -> DataFrame:
    """Rows of each gold table in two versions: (table_name, rows_before, rows_after)."""
    rows = [(name, *(store.read(v.tables[name]).count() if name in v.tables else 0 for v in (before, after)))
            for name in GOLD_TABLES]
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_after bigint")
