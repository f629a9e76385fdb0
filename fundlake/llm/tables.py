"""Landed text tables and staged results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundlake.session import join_path, new_run_dir


#: Whether Spark removes the shuffle files of a query when it ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: How many rows Spark hands to a Python worker at once.
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The landed table ``name`` of the folder ``base_dir``."""
    return spark.read.parquet(join_path(base_dir, f"{name}.parquet"))


def columns_besides(df: DataFrame, *results: str) -> list[str]:
    """The columns of ``df`` without those that an operator's ``results`` replace."""
    return [f"`{c}`" for c in df.columns if c.lower() not in results]


def staged(df: DataFrame, purpose: str, batch_rows: int | None = None) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later steps then start from files every executor can read, so a lost executor
    costs a re-read and not a recomputation.  The shuffle files behind ``df`` are of no more
    use then and leave the disks at once, not when the driver next collects its garbage.
    ``batch_rows`` bounds the batches that Python workers get, for wide rows.
    """
    spark, path = df.sparkSession, new_run_dir(df.sparkSession, purpose)
    settings = {SHUFFLE_CLEANUP: "true"} | ({BATCH_ROWS: str(batch_rows)} if batch_rows else {})
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        df.write.mode("overwrite").parquet(path)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    return spark.read.schema(df.schema).parquet(path)
