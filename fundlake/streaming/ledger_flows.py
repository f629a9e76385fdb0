"""Monthly ledger flow mart kept current from transaction files read as a stream.

Transactions are read from a landing folder as they arrive.  Each row is
typed, given its date key and flow split, joined to the static calendar and
fund catalogue, and folded into a streaming aggregation per (month, fund).
The aggregation state has one entry per month and fund, bounded by the
calendar and the catalogue, so no watermark is needed: rows arriving long
after their trade date still update their own month.  Every micro-batch
publishes the complete aggregate as a new version of the output, so a replayed
batch changes nothing and readers always find a whole table; the checkpoint
makes a restart resume without losing or double-counting rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fundlake.plans import ledger as lp
from fundlake.schemas import RAW
from fundlake.sources.versions import VersionedTables

FLOWS = "gold_internal_flows_monthly"


def ledger_flow_updates(transactions: DataFrame, calendar: DataFrame, funds: DataFrame
                        ) -> DataFrame:
    """Streaming (or batch) monthly flows per fund, as in the monthly ledger mart."""
    fact = lp.fact_transactions(lp.silver_ledger_transactions(transactions))
    cal = F.broadcast(calendar.select("date_key", "month_start", "year", "month"))
    names = lp.dim_fund(funds)
    rows = (fact.join(cal, "date_key", "inner").join(names, "fund_key", "left")
            .where(F.col("fund_name").isNotNull() & F.col("fund_type").isNotNull()))
    return (rows.groupBy("month_start", "year", "month", "fund_key", "fund_name", "fund_type")
            .agg(F.sum("application_amount").alias("applications"),
                 F.sum("redemption_amount").alias("redemptions"),
                 F.sum("net_flow_amount").alias("net_flow_amount"),
                 F.count(F.lit(1)).alias("transaction_count")))


def start_ledger_flows_stream(spark: SparkSession, source_dir: str, funds: DataFrame,
                              calendar: DataFrame, output_dir: str, checkpoint_dir: str,
                              files_per_trigger: int = 1, available_now: bool = True
                              ) -> StreamingQuery:
    """Start the stream; files are taken in arrival (modification-time) order."""
    stream = (spark.readStream.schema(RAW["ledger_transactions"])
              .option("maxFilesPerTrigger", files_per_trigger).parquet(source_dir))
    flows = ledger_flow_updates(stream, calendar, funds)

    store = VersionedTables(spark, output_dir)

    def replace_output(batch: DataFrame, batch_id: int) -> None:
        store.commit(store.version(), {FLOWS: store.write(FLOWS, batch)})

    writer = (flows.writeStream.outputMode("complete").foreachBatch(replace_output)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_ledger_flows(spark: SparkSession, output_dir: str) -> DataFrame:
    """The current monthly flows, sorted as the batch mart."""
    store = VersionedTables(spark, output_dir)
    return (store.read(store.version().tables[FLOWS])
            .orderBy("month_start", "fund_type", "fund_name", "fund_key"))
