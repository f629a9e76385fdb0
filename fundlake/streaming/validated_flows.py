"""Monthly ledger flows and rejected transactions, kept current from one stream.

Every transaction that arrives is either counted in the flow mart or kept aside with the
first reason that holds: ``bad_date``, ``null_fund``, ``outside_calendar`` or ``unknown_fund``.
A third table counts both by the month of arrival.

The three tables are published together, as one version for each micro-batch
(:mod:`fundlake.sources.versions`).  Version n + 1 is version n with batch n added.  A batch that is
replayed after a stop finds its version published and adds nothing, and readers never find
a table missing.  Mart and counts are small (months x funds, and months), so they are written
whole each time; rejected rows are appended.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fundlake.functions.calendar import month_start
from fundlake.functions.parsing import parse_iso_date
from fundlake.plans import ledger as lp
from fundlake.schemas import RAW
from fundlake.sources.versions import Table, Version, VersionedTables
from fundlake.streaming.ledger_flows import FLOWS, ledger_flow_updates

REASONS = ["bad_date", "null_fund", "outside_calendar", "unknown_fund"]
REJECTED, ARRIVALS = "rejected_transactions", "arrival_counts"


def with_reason(transactions: DataFrame, calendar: DataFrame, funds: DataFrame) -> DataFrame:
    """Transactions with the ``reason`` why the flow mart leaves them out, or NULL."""
    days = F.broadcast(calendar.select(F.col("date").alias("_day")))
    known = lp.dim_fund(funds).dropna(subset=["fund_name", "fund_type"]).select(F.col("fund_key").alias("_fund")).distinct()
    rows = (transactions.withColumn("_date", parse_iso_date("transaction_date"))
            .join(days, F.col("_date") == F.col("_day"), "left")
            .join(known, F.col("fund_key") == F.col("_fund"), "left"))
    holds = [F.col("_date").isNull(), F.col("fund_key").isNull(), F.col("_day").isNull(), F.col("_fund").isNull()]
    reason: Column = F.coalesce(*[F.when(c, F.lit(r)) for r, c in zip(REASONS, holds)])
    return rows.select(*transactions.columns, reason.alias("reason"))


def arrival_counts(judged: DataFrame) -> DataFrame:
    """Arrived, accepted and rejected rows by the month of arrival."""
    return judged.groupBy(month_start("ingested_at").alias("arrival_month")).agg(
        F.count(F.lit(1)).alias("arrived_rows"), F.count_if(F.col("reason").isNull()).alias("accepted_rows"),
        *[F.count_if(F.col("reason") == r).alias(r) for r in REASONS])


def _added(store: VersionedTables, old: Table | None, new: DataFrame, keys: list[str]) -> DataFrame:
    """``new`` added up with the rows of ``old``."""
    rows = store.read(old).unionByName(new) if old else new
    return rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in new.columns if c not in keys])


def fold_batch(batch: DataFrame, batch_id: int, store: VersionedTables, calendar: DataFrame, funds: DataFrame) -> None:
    """Publish version ``batch_id + 1``: the version before it and the rows of one micro-batch."""
    if batch_id + 1 in store.numbers():
        return
    base = store.version(batch_id) if batch_id else Version()
    judged = with_reason(batch, calendar, funds).persist()
    try:
        flows = ledger_flow_updates(judged.where("reason IS NULL").drop("reason"), calendar, funds)
        rejected = store.write(REJECTED, judged.where("reason IS NOT NULL"), F.col("reason"), str(batch_id))
        store.commit(base, {
            FLOWS: store.write(FLOWS, _added(store, base.tables.get(FLOWS), flows, [
                "month_start", "year", "month", "fund_key", "fund_name", "fund_type"])),
            ARRIVALS: store.write(ARRIVALS, _added(store, base.tables.get(ARRIVALS), arrival_counts(judged), ["arrival_month"])),
            REJECTED: base.tables.get(REJECTED, rejected).replace(rejected),
        })
    finally:
        judged.unpersist()


def start_validated_flows_stream(spark: SparkSession, source_dir: str, funds: DataFrame, calendar: DataFrame,
                                 output_dir: str, checkpoint_dir: str, files_per_trigger: int = 1,
                                 available_now: bool = True) -> StreamingQuery:
    """Start the stream over transaction files, taken in arrival (modification-time) order.

    ``output_dir`` belongs to this stream alone; a new ``checkpoint_dir`` needs a new one.
    """
    store = VersionedTables(spark, output_dir)
    stream = (spark.readStream.schema(RAW["ledger_transactions"])
              .option("maxFilesPerTrigger", files_per_trigger).parquet(source_dir))
    writer = (stream.writeStream.foreachBatch(lambda batch, k: fold_batch(batch, k, store, calendar, funds))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_validated(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """The newest state of the flow mart, the rejected transactions or the arrival counts."""
    store = VersionedTables(spark, output_dir)
    return store.read(store.version().tables[name])
