"""Monthly public fund fact kept current from report files read as a stream.

Report files arrive one month after another, but a file can carry lines of
earlier days.  A late line changes its own month and, because daily returns
run in (date, line_no) order, the next return of its fund.  Each micro-batch
therefore:

1. types the new lines and writes them to a line store, one folder per batch,
   partitioned by month (replaced if the batch is replayed);
2. finds, per fund in the batch, the first month it touches;
3. reads from the store only the months from the earliest touched month on
   (partition pruning), seeds each touched fund's return scan with its last
   carried share value before its first touched month, taken from a small
   per-(fund, month) carry table, and rebuilds those fund months;
4. writes new versions of the output and of the carry table: the previous
   version without the rebuilt fund months, plus the rebuilt ones.

Lines are read only for the months from the earliest touched one on; the two
version tables are copied whole.  Versions are numbered by batch id, so the previous version of
batch ``n`` is ``n - 1`` and a replayed batch rewrites the same version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fundlake.functions.aggregates import date_sequence_key
from fundlake.functions.calendar import month_start
from fundlake.plans import funds as fp
from fundlake.schemas import RAW
from fundlake.session import join_path

FACT_COLUMNS = ["fund_cnpj", "month_start", "net_worth", "monthly_application",
                "monthly_redemption", "monthly_net_flow", "quota_holders", "monthly_return",
                "volatility", "public_fund_name"]
CARRY_COLUMNS = ["fund_cnpj", "month_start", "last_share_value"]
FACT_SCHEMA = ("fund_cnpj string, month_start date, net_worth double, "
               "monthly_application double, monthly_redemption double, monthly_net_flow double, "
               "quota_holders bigint, monthly_return double, volatility double, "
               "public_fund_name string")
CARRY_SCHEMA = "fund_cnpj string, month_start date, last_share_value double"
LINE_SCHEMA = ("fund_cnpj string, date date, total_assets double, share_value double, "
               "net_worth double, daily_application double, daily_redemption double, "
               "quota_holders bigint, source_file string, line_no bigint, month_start date")


def version_path(root: str, version: int) -> str:
    return join_path(root, f"version={version}")


def month_carry(lines: DataFrame) -> DataFrame:
    """Per fund and month: the last non-NULL share value in (date, line_no) order.

    Typed report lines are enough; no daily return has to be computed for it.
    """
    value = F.col("share_value")
    return (lines.groupBy("fund_cnpj", month_start("date").alias("month_start"))
            .agg(F.max_by(value, F.when(value.isNotNull(), date_sequence_key("date", "line_no")))
                 .alias("last_share_value")))


def seeds_from_carry(carry: DataFrame | None, touched: DataFrame) -> DataFrame | None:
    """One seed row per touched fund: its last carried share value before ``from_month``."""
    if carry is None:
        return None
    before = (carry.join(touched, "fund_cnpj", "inner")
              .where((F.col("month_start") < F.col("from_month"))
                     & F.col("last_share_value").isNotNull()))
    return (before.groupBy("fund_cnpj")
            .agg(F.max_by("last_share_value", F.col("month_start")).alias("share_value"),
                 F.max("from_month").alias("from_month"))
            .select("fund_cnpj", F.date_sub("from_month", 1).alias("date"), "share_value",
                    F.lit(0).cast("long").alias("line_no"), F.lit(True).alias("_seed")))


def recompute_from(recent: DataFrame, seeds: DataFrame | None) -> DataFrame:
    """Daily rows with returns; seed rows precede every real row and are dropped afterwards.

    A seed is dated the day before its fund's first recomputed month, so it
    comes first in (date, line_no) order.
    """
    rows = recent.withColumn("_seed", F.lit(False))
    if seeds is not None:
        rows = rows.unionByName(seeds, allowMissingColumns=True)
    daily = fp.silver_fund_daily(rows, extra_columns=("_seed",))
    return daily.where(~F.col("_seed")).drop("_seed")


def _replace_touched(previous: DataFrame, touched: DataFrame, rebuilt: DataFrame,
                     columns: list[str]) -> DataFrame:
    kept = (previous.join(touched, "fund_cnpj", "left")
            .where(F.col("from_month").isNull() | (F.col("month_start") < F.col("from_month")))
            .select(*columns))
    return kept.unionByName(rebuilt.select(*columns))


def update_fund_monthly(batch: DataFrame, batch_id: int, state_dir: str, output_dir: str,
                        registry: DataFrame) -> None:
    """Fold one micro-batch of raw report lines into the monthly fact (one new version)."""
    spark = batch.sparkSession
    store_dir = join_path(state_dir, "lines")
    carry_dir = join_path(state_dir, "carry")
    typed = fp.ingest_fund_reports(batch).withColumn("month_start", month_start("date"))
    typed.write.mode("overwrite").partitionBy("month_start").parquet(
        join_path(store_dir, f"batch={batch_id}"))
    new_lines = spark.read.schema(LINE_SCHEMA).parquet(join_path(store_dir, f"batch={batch_id}"))
    touched = new_lines.groupBy("fund_cnpj").agg(F.min("month_start").alias("from_month"))
    earliest = touched.agg(F.min("from_month")).first()[0]
    if earliest is None:
        # Nothing usable arrived: the new versions equal the previous ones.
        for root, schema in ((output_dir, FACT_SCHEMA), (carry_dir, CARRY_SCHEMA)):
            same = (spark.read.schema(schema).parquet(version_path(root, batch_id - 1)) if batch_id > 0
                    else spark.createDataFrame([], schema))
            same.write.mode("overwrite").parquet(version_path(root, batch_id))
        return
    recent = (spark.read.schema(LINE_SCHEMA + ", batch bigint").parquet(store_dir)
              .where((F.col("batch") <= F.lit(batch_id))
                     & (F.col("month_start") >= F.lit(earliest)))
              .join(touched, "fund_cnpj", "inner")
              .where(F.col("month_start") >= F.col("from_month"))
              .drop("batch", "from_month", "month_start"))
    carry_prev = (spark.read.schema(CARRY_SCHEMA).parquet(version_path(carry_dir, batch_id - 1))
                  if batch_id > 0 else None)
    daily = recompute_from(recent, seeds_from_carry(carry_prev, touched))
    rebuilt = fp.fact_public_fund_monthly(daily, registry)
    carry_new = month_carry(recent)
    if batch_id > 0:
        previous = spark.read.schema(FACT_SCHEMA).parquet(version_path(output_dir, batch_id - 1))
        rebuilt = _replace_touched(previous, touched, rebuilt, FACT_COLUMNS)
        carry_new = _replace_touched(carry_prev, touched, carry_new, CARRY_COLUMNS)
    carry_new.write.mode("overwrite").parquet(version_path(carry_dir, batch_id))
    rebuilt.select(*FACT_COLUMNS).write.mode("overwrite").parquet(
        version_path(output_dir, batch_id))


def start_fund_monthly_stream(spark: SparkSession, source_dir: str, registry: DataFrame,
                              output_dir: str, state_dir: str, checkpoint_dir: str,
                              files_per_trigger: int = 1, available_now: bool = True
                              ) -> StreamingQuery:
    """Start the stream over report files (taken in modification-time order).

    ``registry`` is the static silver registry (one row per fund id);
    ``state_dir`` holds the line store and the carry table.
    """
    stream = (spark.readStream.schema(RAW["fund_reports"])
              .option("maxFilesPerTrigger", files_per_trigger).parquet(source_dir))
    registry = registry.select("fund_cnpj", "public_fund_name")

    def fold(batch: DataFrame, batch_id: int) -> None:
        update_fund_monthly(batch, batch_id, state_dir, output_dir, registry)

    writer = (stream.writeStream.foreachBatch(fold)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_fund_monthly(spark: SparkSession, output_dir: str, version: int) -> DataFrame:
    """The monthly fact as of a version (the last finished batch id)."""
    return spark.read.schema(FACT_SCHEMA).parquet(version_path(output_dir, version))
