"""The written gold tables as SQL views, their columns, and their keys and references."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundlake.operators.relational import union_by_name
from fundlake.plans.model import GOLD_TABLES
from fundlake.session import join_path
from fundlake.sources.sinks import write_table

PRIMARY_KEYS = {
    "fact_transactions": ["transaction_id"],
    "dim_date": ["date_key"],
    "dim_customer": ["customer_id"],
    "dim_fund": ["fund_key"],
    "fact_macro_monthly": ["month_start"],
    "gold_macro_funds_monthly": ["month_start"],
    "gold_market_comparison_monthly": ["month_start"],
    "fact_market_monthly": ["ticker", "month_start"],
    "fact_public_fund_monthly": ["fund_cnpj", "month_start"],
    "gold_public_funds_monthly": ["fund_cnpj", "month_start"],
    "gold_risk_return": ["fund_cnpj"],
    "gold_internal_flows_monthly": ["month_start", "fund_key"],
    "gold_investor_profile_fund_type": ["fund_type", "investor_profile"],
    "gold_city_investment": ["state", "city"],
}
#: Columns of the transaction fact and the dimensions that they refer to.
FACT_REFERENCES = {"date_key": "dim_date", "customer_id": "dim_customer", "fund_key": "dim_fund"}


def register_gold_tables(spark: SparkSession, gold_dir: str) -> list[str]:
    """Make the written gold tables queryable in this session's SQL under their own names.

    Registering again after a new run shows the new rows.
    """
    for name in GOLD_TABLES:
        spark.read.parquet(join_path(gold_dir, name)).createOrReplaceTempView(name)
    return GOLD_TABLES


def describe_columns(spark: SparkSession, names: list[str]) -> DataFrame:
    """One row per column of the named tables: its place, type, and how many values are NULL."""
    def describe(name: str) -> DataFrame:
        table = spark.table(name)
        columns = F.array(*[F.struct(
            F.lit(k).alias("position"), F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.count_if(F.col(f.name).isNull()).alias("null_count"))
            for k, f in enumerate(table.schema.fields, start=1)])
        counted = table.agg(F.count(F.lit(1)).alias("row_count"), columns.alias("columns"))
        return counted.select(F.lit(name).alias("table_name"), "row_count", F.explode("columns").alias("c"))

    return union_by_name([describe(n) for n in names]).select(
        "table_name", "c.position", "c.column_name", "c.data_type", "row_count", "c.null_count")


def repeated_or_null_keys(table: DataFrame, key: list[str]) -> DataFrame:
    """Rows with a NULL in the key, and all rows but one of each repeated key."""
    has_null = reduce(or_, [F.col(c).isNull() for c in key])
    repeated = table.where(~has_null).groupBy(*key).agg(F.count(F.lit(1)).alias("_copies")).where("_copies > 1")
    beyond = table.join(repeated, key).withColumn(
        "_copy", F.row_number().over(Window.partitionBy(*key).orderBy(*key))).where("_copy > 1")
    return table.where(has_null).union(beyond.select(table.columns))


def unknown_references(table: DataFrame, column: str, target: DataFrame) -> DataFrame:
    """Rows whose value, where it has one, is absent from the same column of ``target``."""
    return table.where(F.col(column).isNotNull()).join(target.select(column), column, "left_anti") \
        .select(table.columns)


def check_integrity(gold: dict[str, DataFrame], violations_path: str) -> DataFrame:
    """Rows and violations of every key and reference of the gold model.

    The violating rows are written to ``violations_path``, as JSON with their constraint.
    """
    checks = [(t, ",".join(key), "primary_key", repeated_or_null_keys(gold[t], key))
              for t, key in PRIMARY_KEYS.items()]
    checks += [("fact_transactions", c, "foreign_key", unknown_references(gold["fact_transactions"], c, gold[t]))
               for c, t in FACT_REFERENCES.items()]
    names = ["table_name", "column_names", "constraint_type"]
    broken = union_by_name([
        rows.select(*[F.lit(v).alias(n) for n, v in zip(names, check)], F.to_json(F.struct("*")).alias("row"))
        for *check, rows in checks])
    spark = broken.sparkSession
    found = spark.read.schema(broken.schema).parquet(write_table(broken, violations_path)) \
        .groupBy(*names).agg(F.count(F.lit(1)).alias("violations"))
    sizes = union_by_name([gold[t].agg(F.lit(t).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
                           for t in PRIMARY_KEYS])
    listed = spark.createDataFrame([tuple(check) for *check, _ in checks], ", ".join(f"{n} string" for n in names))
    return listed.join(sizes, "table_name").join(found, names, "left").select(
        *names, "row_count", F.coalesce("violations", F.lit(0)).alias("violation_count"))
