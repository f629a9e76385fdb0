"""Public fund data: report ingestion, daily silver, registry, monthly fact, fund choice.

Report lines arrive in monthly files, late and sometimes twice, and one fund
class holds a large share of all lines.  Nothing here groups a whole fund into
one task: the daily return is a segmented scan over (fund, date) segments,
monthly figures are partial aggregations per (fund, month), and the registry
keeps its first line per fund with a ``min_by`` aggregate.
"""

from __future__ import annotations

import datetime as _dt
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundlake.functions.aggregates import (
    compound_return,
    date_sequence_key,
    last_non_null,
    sum_or_zero,
)
from fundlake.functions.calendar import date_key, month_start
from fundlake.functions.parsing import (
    parse_iso_date,
    parse_report_number,
    parse_whole_number,
)
from fundlake.functions.text import is_cnpj_shaped, is_named_fund, strip_unicode
from fundlake.operators.relational import first_per_key, keep_keys
from fundlake.operators.windows import ordered_return

# Report file names carry their month: inf_diario_fi_YYYYMM.csv
REPORT_FILE_MONTH = r"inf_diario_fi_([0-9]{6})"
REPORT_FILE_NAME = "inf_diario_fi_{:04d}{:02d}.csv"

MEASURES = [("vl_total", "total_assets"), ("vl_quota", "share_value"),
            ("vl_patrim_liq", "net_worth"), ("captc_dia", "daily_application"),
            ("resg_dia", "daily_redemption")]


def fund_id() -> F.Column:
    """The report's fund id: the fund column, else the fund-class column (newer files)."""
    return F.coalesce(F.col("cnpj_fundo"), F.col("cnpj_fundo_classe"))


def report_month(source_file: str = "source_file") -> F.Column:
    """``YYYYMM`` of a report file name, NULL when the name carries no month."""
    m = F.regexp_extract(F.col(source_file), REPORT_FILE_MONTH, 1)
    return F.when(m != F.lit(""), m)


def ingest_fund_reports(reports: DataFrame, funds: DataFrame | Iterable[str] | None = None
                        ) -> DataFrame:
    """Typed report lines that have a fund id and a valid ``yyyy-MM-dd`` date.

    Exact duplicate lines stay.  Measures follow the report number rule (both
    decimal marks, junk as NULL); holders must be whole.  ``funds`` optionally
    restricts the lines to the given ids (an empty list keeps none).
    """
    d = parse_iso_date("dt_comptc")
    typed = (reports
             .where(fund_id().isNotNull() & d.isNotNull())
             .select(fund_id().alias("fund_cnpj"), d.alias("date"),
                     *[parse_report_number(src).alias(dst) for src, dst in MEASURES],
                     parse_whole_number("nr_cotst").alias("quota_holders"),
                     "source_file", "line_no"))
    return keep_keys(typed, "fund_cnpj", funds)


def quarantined_report_lines(reports: DataFrame) -> DataFrame:
    """Report lines that ingestion drops, with the reason (``no_id`` or ``bad_date``)."""
    reason = (F.when(fund_id().isNull(), F.lit("no_id"))
              .when(parse_iso_date("dt_comptc").isNull(), F.lit("bad_date")))
    return reports.withColumn("reason", reason).where(F.col("reason").isNotNull())


def silver_fund_daily(typed: DataFrame, extra_columns: tuple[str, ...] = ()) -> DataFrame:
    """Daily fund rows with calendar keys, daily net flow and daily share-value return.

    The return runs per fund over rows ordered by date then line_no; a NULL
    share value is carried forward for the return only.  Several lines of one
    fund and day (subclasses, republished or duplicate lines) each count as a
    step.  ``extra_columns`` of the input are carried through unchanged.
    """
    base = typed.select(
        "fund_cnpj", "date", "total_assets", "share_value", "net_worth", "daily_application",
        "daily_redemption", "quota_holders",
        date_key("date").alias("date_key"), month_start("date").alias("month_start"),
        (F.coalesce(F.col("daily_application"), F.lit(0.0))
         - F.coalesce(F.col("daily_redemption"), F.lit(0.0))).alias("daily_net_flow"),
        "line_no", *extra_columns)
    with_return = ordered_return(base, "fund_cnpj", "date", "line_no", "share_value")
    return with_return.select(
        "fund_cnpj", "date", "total_assets", "share_value", "net_worth", "daily_application",
        "daily_redemption", "quota_holders", "date_key", "month_start", "daily_net_flow",
        "daily_return", "line_no", *extra_columns)


def silver_registry(registry: DataFrame, funds: DataFrame | Iterable[str] | None = None
                    ) -> DataFrame:
    """One registry record per fund id: its first line in file order, renamed, dates typed."""
    picked = first_per_key(
        keep_keys(registry, "cnpj_fundo", funds)
        .select("cnpj_fundo", "denom_social", "sit", "classe", "dt_reg", "dt_const",
                "dt_cancel", "line_no"),
        ["cnpj_fundo"], "line_no")
    return picked.select(
        F.col("cnpj_fundo").alias("fund_cnpj"), F.col("denom_social").alias("public_fund_name"),
        F.col("sit").alias("status"), F.col("classe").alias("public_fund_class"),
        parse_iso_date("dt_reg").alias("registry_date"),
        parse_iso_date("dt_const").alias("constitution_date"),
        parse_iso_date("dt_cancel").alias("cancel_date"))


def fund_monthly_measures(daily: DataFrame) -> DataFrame:
    """Per fund and month: last net worth and holders, flow sums, compound return, volatility.

    "Last" means the last non-NULL value in (date, line_no) order.  All
    aggregates are partial aggregations, so a fund holding many lines is
    reduced on the map side.
    """
    order = date_sequence_key("date", "line_no")
    return (daily.groupBy("fund_cnpj", "month_start").agg(
        last_non_null("net_worth", order).alias("net_worth"),
        sum_or_zero("daily_application").alias("monthly_application"),
        sum_or_zero("daily_redemption").alias("monthly_redemption"),
        sum_or_zero("daily_net_flow").alias("monthly_net_flow"),
        last_non_null("quota_holders", order).alias("quota_holders"),
        compound_return("daily_return").alias("monthly_return"),
        F.stddev_samp("daily_return").alias("volatility")))


def named_funds(registry: DataFrame) -> DataFrame:
    """Registry rows whose name passes the named-fund test: (fund_cnpj, public_fund_name)."""
    return (registry.select("fund_cnpj", "public_fund_name")
            .where(is_named_fund("public_fund_name", "fund_cnpj")))


def fact_public_fund_monthly(daily: DataFrame, registry: DataFrame | None) -> DataFrame:
    """Monthly fact of named public funds; with no registry there are no rows."""
    monthly = fund_monthly_measures(daily)
    if registry is None:
        monthly = monthly.withColumn("public_fund_name", F.lit(None).cast("string"))
        return monthly.limit(0)
    return monthly.join(named_funds(registry), "fund_cnpj", "inner").select(
        "fund_cnpj", "month_start", "net_worth", "monthly_application", "monthly_redemption",
        "monthly_net_flow", "quota_holders", "monthly_return", "volatility", "public_fund_name")


def fund_peaks(reports: DataFrame) -> DataFrame:
    """Highest daily net worth per report month and fund, over the usable lines.

    A usable line has a fund id and a parsable net worth (its date is not checked).
    """
    return (reports
            .select(report_month().alias("report_month"), fund_id().alias("fund_cnpj"),
                    parse_report_number("vl_patrim_liq").alias("net_worth"))
            .where(F.col("fund_cnpj").isNotNull() & F.col("net_worth").isNotNull()
                   & F.col("report_month").isNotNull())
            .groupBy("report_month", "fund_cnpj").agg(F.max("net_worth").alias("peak_net_worth")))


def newest_month_peaks(reports: DataFrame) -> DataFrame:
    """:func:`fund_peaks` of the newest report file that has a usable line.

    Files are tried from the newest on, by their names, so the lines of older files are
    neither parsed nor aggregated.
    """
    names = [r[0] for r in reports.select("source_file").distinct()
             .where(report_month().isNotNull()).orderBy(report_month().desc()).collect()]
    by_month: dict[str, list[str]] = {}
    for name in names:
        by_month.setdefault(re.search(REPORT_FILE_MONTH, name)[1], []).append(name)
    for files in by_month.values():
        peaks = fund_peaks(reports.where(F.col("source_file").isin(files)))
        if peaks.limit(1).count():
            return peaks
    return fund_peaks(reports.limit(0))


def top_funds(peaks: DataFrame, n: int = 80) -> DataFrame:
    """The ``n`` funds with the highest peaks; ties go to the lower fund id."""
    if n <= 0:
        raise ValueError("the number of funds must be positive")
    order = [F.col("peak_net_worth").desc(), F.col("fund_cnpj").asc()]
    # The rank numbers at most n rows.
    return peaks.select("fund_cnpj", "peak_net_worth").orderBy(*order).limit(n).select(
        "fund_cnpj", "peak_net_worth", F.row_number().over(Window.orderBy(*order)).cast("int").alias("fund_rank"))


def select_top_funds(reports: DataFrame, n: int = 80) -> DataFrame:
    """The ``n`` funds with the highest peak daily net worth in the newest usable report month."""
    if n <= 0:
        raise ValueError("the number of funds must be positive")
    return top_funds(newest_month_peaks(reports), n)


def selected_fund_reports(reports: DataFrame, n: int = 80) -> DataFrame:
    """Typed report lines, from every month, of the funds chosen by :func:`select_top_funds`.

    The chosen ids (at most ``n``) are broadcast into a semi-join.
    """
    chosen = F.broadcast(select_top_funds(reports, n).select("fund_cnpj"))
    return ingest_fund_reports(reports).join(chosen, "fund_cnpj", "left_semi")


def report_months(start_year: int = 2021, end_year: int = 2026,
                  as_of: _dt.date | str = "2026-06-30") -> list[_dt.date]:
    """Months a period asks for: January of ``start_year`` to the earlier of
    December of ``end_year`` and the month of ``as_of``."""
    as_of = _dt.date.fromisoformat(str(as_of))
    if start_year > end_year:
        raise ValueError("start_year is after end_year")
    if start_year > as_of.year:
        raise ValueError("start_year is after the as_of year")
    last = min(_dt.date(end_year, 12, 1), as_of.replace(day=1))
    months, y, m = [], start_year, 1
    while _dt.date(y, m, 1) <= last:
        months.append(_dt.date(y, m, 1))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return months


def reports_of_months(reports: DataFrame, months: list[_dt.date]) -> DataFrame:
    """Lines of the report files from the first to the last of ``months``, and those of
    files without a month in their name.  The dates in the lines don't matter."""
    inside = report_month().between(f"{months[0]:%Y%m}", f"{months[-1]:%Y%m}")
    return reports.where(F.coalesce(inside, F.lit(True)))


def report_month_coverage(spark: SparkSession, reports: DataFrame, start_year: int = 2021,
                          end_year: int = 2026, as_of: _dt.date | str = "2026-06-30"
                          ) -> DataFrame:
    """One row per asked month: file name, its line count, present, tolerated.

    A missing month is tolerated only inside the ``as_of`` year.  The month
    list is fixed by the parameters; line counts are one partial aggregation
    over the reports.
    """
    as_of = _dt.date.fromisoformat(str(as_of))
    months = spark.createDataFrame(
        [(m, REPORT_FILE_NAME.format(m.year, m.month)) for m in report_months(
            start_year, end_year, as_of)], "month_start date, source_file string")
    counts = reports.groupBy("source_file").agg(F.count(F.lit(1)).alias("line_count"))
    lines = F.coalesce(F.col("line_count"), F.lit(0)).cast("bigint")
    return (months.join(counts, "source_file", "left")
            .select("month_start", "source_file", lines.alias("line_count"))
            .withColumn("present", F.col("line_count") > 0)
            .withColumn("tolerated", F.col("present")
                        | (F.year("month_start") == F.lit(as_of.year)))
            .orderBy("month_start"))


def require_report_months(coverage: DataFrame) -> DataFrame:
    """Fail, after listing the months, when a month outside the as_of year has no file.

    The coverage table has one row per asked month, so it is small by
    construction and safe to list on the driver.
    """
    rows = coverage.collect()
    missing = [r for r in rows if not r["tolerated"]]
    if missing:
        listing = "\n".join(f"{r['month_start']} {r['source_file']} lines={r['line_count']}"
                            for r in rows)
        raise RuntimeError(f"report months missing outside the as_of year:\n{listing}")
    return coverage


NAME_OUTCOMES = ["no_registry", "no_name", "id_as_name", "named"]


def public_fund_coverage(typed: DataFrame, registry: DataFrame) -> DataFrame:
    """Reporting funds, their lines and latest net worth, by what the registry says of their name.

    Only ``named`` funds reach the monthly fact.  All four outcomes are listed, also
    when no fund has them.
    """
    per_fund = typed.groupBy("fund_cnpj").agg(
        F.count(F.lit(1)).alias("lines"),
        last_non_null("net_worth", date_sequence_key("date", "line_no")).alias("worth"))
    known = registry.select("fund_cnpj", strip_unicode("public_fund_name").alias("name"),
                            F.lit(True).alias("registered"))
    name = F.col("name")
    outcome = (F.when(F.col("registered").isNull(), "no_registry")
               .when(name.isNull() | (name == ""), "no_name")
               .when((name == strip_unicode("fund_cnpj")) | is_cnpj_shaped(name), "id_as_name")
               .otherwise("named"))
    found = per_fund.join(known, "fund_cnpj", "left").groupBy(outcome.alias("outcome")).agg(
        F.count(F.lit(1)).alias("funds"), F.sum("lines").alias("lines"), F.sum("worth").alias("worth"))
    outcomes = typed.sparkSession.createDataFrame([(o,) for o in NAME_OUTCOMES], "outcome string")
    return outcomes.join(found, "outcome", "left").select(
        "outcome", F.coalesce("funds", F.lit(0)).alias("fund_count"),
        F.coalesce("lines", F.lit(0)).alias("line_count"),
        F.coalesce("worth", F.lit(0.0)).alias("net_worth"))


def fund_month_revisions(typed: DataFrame, registry: DataFrame) -> DataFrame:
    """Months of named funds that later report files changed, as first published and as now.

    A line is late when its file's month is after the month of its date.  The first
    figures are NULL when every line is late.
    """
    order = date_sequence_key("date", "line_no")
    late = F.coalesce(report_month() > F.date_format("date", "yyyyMM"), F.lit(False))
    flow = (F.coalesce("daily_application", F.lit(0.0)) - F.coalesce("daily_redemption", F.lit(0.0)))
    lines = typed.select("fund_cnpj", month_start("date").alias("month_start"), late.alias("late"),
                         "net_worth", "quota_holders", flow.alias("flow"), order.alias("order"))

    def on_time(column: str) -> F.Column:
        return F.when(~F.col("late"), F.col(column))

    months = lines.groupBy("fund_cnpj", "month_start").agg(
        F.count_if("late").alias("late_lines"),
        last_non_null(on_time("net_worth"), "order").alias("first_net_worth"),
        last_non_null("net_worth", "order").alias("final_net_worth"),
        last_non_null(on_time("quota_holders"), "order").alias("first_quota_holders"),
        last_non_null("quota_holders", "order").alias("final_quota_holders"),
        F.sum(on_time("flow")).alias("first_net_flow"), F.sum("flow").alias("final_net_flow"))
    return months.where("late_lines > 0").join(named_funds(registry), "fund_cnpj", "left_semi")
