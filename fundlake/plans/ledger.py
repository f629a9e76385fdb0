"""The asset manager's ledger: silver tables, calendar, dimensions, fact and ledger marts.

Ledger marts aggregate the transaction fact by month, fund type, investor
profile and city.  The fact is large and one institutional account holds a
large share of it, so every mart first reduces the fact with a partial
aggregation on the dimension key (fund, customer) before anything is shuffled
or joined to the customer dimension.  The calendar, whose size is fixed by the
period, is broadcast explicitly.  The fund catalogue and the customer dimension
are joined by key and left to the planner: Spark broadcasts a side only when
its estimated size is below ``spark.sql.autoBroadcastJoinThreshold``, and
adaptive execution re-checks that with the real size at run time, falling back
to a shuffle join for a large side.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundlake.functions.calendar import date_key, month_name, month_start
from fundlake.functions.parsing import parse_iso_date, parse_ledger_amount

APPLICATION = "Aplicacao"
REDEMPTION = "Resgate"
FIXED_INCOME = "Renda Fixa"
FLOW_COLUMNS = ["application_amount", "redemption_amount", "net_flow_amount"]



# ---------------------------------------------------------------- silver

def silver_ledger_customers(customers: DataFrame) -> DataFrame:
    """Customers with parsed birth and signup dates; text attributes copied unchanged."""
    return customers.select(
        "customer_id", "customer_name", "investor_profile", "city", "state",
        parse_iso_date("birth_date").alias("birth_date"),
        parse_iso_date("signup_date").alias("signup_date"))


def silver_ledger_accounts(accounts: DataFrame) -> DataFrame:
    """Accounts with a parsed opening date."""
    return accounts.select(
        "account_id", "customer_id",
        parse_iso_date("account_open_date").alias("account_open_date"), "channel")


def silver_ledger_transactions(transactions: DataFrame) -> DataFrame:
    """Dated transactions that name a fund; amounts parsed, bad amounts as 0.

    Repeated deliveries are kept: the ledger is not deduplicated here.
    """
    d = parse_iso_date("transaction_date")
    return (transactions
            .where(d.isNotNull() & F.col("fund_key").isNotNull())
            .select("transaction_id", "account_id", "customer_id", "fund_key",
                    d.alias("transaction_date"), "transaction_type",
                    parse_ledger_amount("amount").alias("amount"), "ingested_at"))


# ---------------------------------------------------------------- gold

def calendar_bounds(start_year: int = 2021, end_year: int = 2026) -> tuple[_dt.date, _dt.date]:
    """First and last day of the configured period."""
    return _dt.date(start_year, 1, 1), _dt.date(end_year, 12, 31)


def dim_date(spark: SparkSession, start: _dt.date | str, end: _dt.date | str) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive; a reversed range gives no rows.

    Rows come from ``spark.range`` so the calendar is generated in parallel;
    its size is fixed by the two dates.
    """
    start = _dt.date.fromisoformat(str(start))
    end = _dt.date.fromisoformat(str(end))
    days = max((end - start).days + 1, 0)
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    return (spark.range(days).select(d.alias("date"))
            .select(date_key("date").alias("date_key"), "date",
                    F.year("date").alias("year"), F.quarter("date").alias("quarter"),
                    F.month("date").alias("month"), month_start("date").alias("month_start"),
                    month_name("date").alias("month_name")))


def calendar_rows(start: _dt.date | str, end: _dt.date | str) -> int:
    """Number of rows of :func:`dim_date` for the range: the proven size of the calendar."""
    start = _dt.date.fromisoformat(str(start))
    end = _dt.date.fromisoformat(str(end))
    return max((end - start).days + 1, 0)


def dim_customer(silver_customers: DataFrame) -> DataFrame:
    """Customer dimension: the seven customer attributes, unchanged."""
    return silver_customers.select(
        "customer_id", "customer_name", "investor_profile", "city", "state",
        "birth_date", "signup_date")


def dim_fund(funds: DataFrame) -> DataFrame:
    """Fund dimension of the manager's catalogue, without the ticker."""
    return funds.select("fund_key", "fund_name", "fund_type", "risk_bucket")


def fact_transactions(silver_transactions: DataFrame) -> DataFrame:
    """Transaction fact with a date key and the amount split into three flows.

    Only the exact types ``Aplicacao`` and ``Resgate`` count; other or NULL
    types keep their row and amount with three zero flows.
    """
    t = F.col("transaction_type")
    app = F.when(t == F.lit(APPLICATION), F.col("amount")).otherwise(F.lit(0.0))
    red = F.when(t == F.lit(REDEMPTION), F.col("amount")).otherwise(F.lit(0.0))
    return silver_transactions.select(
        "transaction_id", date_key("transaction_date").alias("date_key"), "customer_id",
        "account_id", "fund_key", "transaction_type", "amount",
        app.alias("application_amount"), red.alias("redemption_amount"),
        (app - red).alias("net_flow_amount"))


def _calendar_side(calendar: DataFrame, max_rows: int | None) -> DataFrame:
    cal = calendar.select("date_key", "month_start", "year", "month")
    return F.broadcast(cal) if max_rows is not None else cal


def _flow_sums(prefix: str = "") -> list:
    return [F.sum("application_amount").alias(f"{prefix}applications"),
            F.sum("redemption_amount").alias(f"{prefix}redemptions"),
            F.sum("net_flow_amount").alias(f"{prefix}net_flow_amount")]


def gold_internal_flows_monthly(fact: DataFrame, calendar: DataFrame, funds: DataFrame,
                                calendar_size: int | None = None) -> DataFrame:
    """Flows and transaction count per month and fund.

    Inner join to the calendar (rows dated outside it drop out) and left join to
    the fund dimension (unknown funds drop out).  Both small dimensions are
    broadcast, so the fact streams through one map stage into a partial
    aggregation.
    """
    rows = (fact
            .join(_calendar_side(calendar, calendar_size), "date_key", "inner")
            .join(dim_fund(funds), "fund_key", "left")
            .where(F.col("fund_name").isNotNull() & F.col("fund_type").isNotNull()))
    return (rows.groupBy("month_start", "year", "month", "fund_key", "fund_name", "fund_type")
            .agg(*_flow_sums(), F.count(F.lit(1)).alias("transaction_count"))
            .orderBy("month_start", "fund_type", "fund_name", "fund_key"))


def _by_customer(fact: DataFrame, extra_keys: list[str]) -> DataFrame:
    """Fact reduced to one row per (extra keys, customer), with flow sums and row counts."""
    return (fact.where(F.col("customer_id").isNotNull())
            .groupBy(*extra_keys, "customer_id")
            .agg(*[F.sum(c).alias(c) for c in FLOW_COLUMNS], F.count(F.lit(1)).alias("_rows")))


def customer_totals(fact: DataFrame) -> DataFrame:
    """Flow sums and row counts per fund and customer: what the customer marts need of the fact."""
    return _by_customer(fact, ["fund_key"])


def merge_customer_totals(totals: DataFrame, keys: list[str]) -> DataFrame:
    """Totals of several :func:`customer_totals`, per ``keys`` and customer."""
    return totals.groupBy(*keys, "customer_id").agg(*[F.sum(c).alias(c) for c in [*FLOW_COLUMNS, "_rows"]])


def _customer_attrs(customers: DataFrame, cols: list[str]) -> DataFrame:
    return customers.select("customer_id", *cols)


def gold_investor_profile_fund_type(fact: DataFrame, funds: DataFrame,
                                    customers: DataFrame) -> DataFrame:
    """Flows, distinct investors and transaction count per fund type and investor profile.

    No calendar join, so every date counts.  Rows whose fund type or profile is
    NULL (unknown fund, unknown or NULL customer, missing profile) drop out.
    """
    typed = fact.join(dim_fund(funds).select("fund_key", "fund_type"), "fund_key", "inner")
    return investor_profiles(_by_customer(typed.where(F.col("fund_type").isNotNull()), ["fund_type"]), customers)


def investor_profiles(per_customer: DataFrame, customers: DataFrame) -> DataFrame:
    """:func:`gold_investor_profile_fund_type` from one row per fund type and customer."""
    rows = (per_customer
            .join(_customer_attrs(customers, ["investor_profile"]), "customer_id", "inner")
            .where(F.col("investor_profile").isNotNull()))
    return (rows.groupBy("fund_type", "investor_profile")
            .agg(*_flow_sums_of_sums(), F.count("customer_id").alias("investor_count"),
                 F.sum("_rows").alias("transaction_count"))
            .orderBy(F.col("fund_type").asc(), F.col("applications").desc(),
                     F.col("investor_profile").asc()))


def _flow_sums_of_sums() -> list:
    return [F.sum("application_amount").alias("applications"),
            F.sum("redemption_amount").alias("redemptions"),
            F.sum("net_flow_amount").alias("net_flow_amount")]


def gold_city_investment(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Flows, distinct investors and transaction count per state and city.

    City text is compared exactly (accent and case variants are separate
    groups); rows with a NULL city or state drop out.  Unknown funds and dates
    outside the calendar still count.
    """
    return city_investment(_by_customer(fact, []), customers)


def city_investment(per_customer: DataFrame, customers: DataFrame) -> DataFrame:
    """:func:`gold_city_investment` from one row per customer."""
    rows = (per_customer
            .join(_customer_attrs(customers, ["state", "city"]), "customer_id", "inner")
            .where(F.col("state").isNotNull() & F.col("city").isNotNull()))
    return (rows.groupBy("state", "city")
            .agg(*_flow_sums_of_sums(), F.count("customer_id").alias("investor_count"),
                 F.sum("_rows").alias("transaction_count"))
            .orderBy(F.col("applications").desc(), F.col("state"), F.col("city")))


def approx_investor_counts(fact: DataFrame, funds: DataFrame, customers: DataFrame,
                           relative_error: float = 0.01) -> DataFrame:
    """Profile and fund-type flows with an approximate distinct investor count.

    Same groups and flows as :func:`gold_investor_profile_fund_type`; the
    distinct count is a HyperLogLog++ sketch (``approx_count_distinct``), of which each task
    sends one per group.
    """
    rows = (fact.join(dim_fund(funds).select("fund_key", "fund_type"), "fund_key", "inner")
            .join(_customer_attrs(customers, ["investor_profile"]), "customer_id", "inner")
            .where(F.col("investor_profile").isNotNull()))
    return (rows.groupBy("fund_type", "investor_profile")
            .agg(*_flow_sums(),
                 F.approx_count_distinct("customer_id", relative_error).alias("investor_count"),
                 F.count(F.lit(1)).alias("transaction_count"))
            .orderBy(F.col("fund_type").asc(), F.col("applications").desc(),
                     F.col("investor_profile").asc()))


def _trade_month() -> Column:
    # Built from its parts, so that keys of fewer than eight digits (years before 1000) work too.
    return F.make_date((F.col("date_key") / 10000).cast("int"), (F.col("date_key") / 100).cast("int") % 100, F.lit(1))


def customer_first_last_activity(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer: first and last trade month, number of active months and net position.

    Customers who never traded have NULL months, no active month and a position of 0.
    Trades are first reduced to one row per customer and month.
    """
    months = (fact.where(F.col("customer_id").isNotNull())
              .groupBy("customer_id", _trade_month().alias("trade_month"))
              .agg(F.sum("net_flow_amount").alias("net_flow")))
    active = months.groupBy("customer_id").agg(
        F.min("trade_month").alias("first_trade_month"),
        F.max("trade_month").alias("last_trade_month"),
        F.count("trade_month").alias("active_months"), F.sum("net_flow").alias("net_position"))
    return (customers.select("customer_id").distinct().join(active, "customer_id", "left")
            .fillna({"active_months": 0, "net_position": 0.0}))


def investor_cohort_retention(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """How many investors who began in a month still trade in each month after it.

    Trades are first reduced to one row per customer and month, so the window over a
    customer sees at most as many rows as there are months.
    """
    months = (fact.select("customer_id", _trade_month().alias("trade_month")).distinct()
              .join(customers.select("customer_id"), "customer_id", "left_semi"))
    cohort = months.withColumn("cohort_month", F.min("trade_month").over(Window.partitionBy("customer_id")))
    since = ((F.year("trade_month") - F.year("cohort_month")) * 12
             + F.month("trade_month") - F.month("cohort_month"))
    active = cohort.groupBy("cohort_month", since.alias("months_since_first")).agg(
        F.count(F.lit(1)).alias("active_customers"))
    # Every member of a cohort trades in its first month.
    size = F.max(F.when(F.col("months_since_first") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort_month"))
    return active.withColumn("cohort_size", size).select(
        "cohort_month", "months_since_first", "cohort_size", "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention_rate"))
