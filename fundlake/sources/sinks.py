"""Writers and readers of the layer folders and of an external SQL warehouse.

Layer tables are Parquet folders, one per table, replaced on every write: a
rerun (also after a stop midway) leaves the same tables.  The warehouse is any
JDBC database; each given table is replaced by name and other tables are left
alone.  Replacement is per table, not atomic across tables.
"""

from __future__ import annotations

from collections.abc import Mapping

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fundlake.operators.relational import conform_schema
from fundlake.schemas import MARTS
from fundlake.session import join_path

DERBY_NO_DATABASE = "XJ004"
DERBY_DRIVER = "org.apache.derby.iapi.jdbc.AutoloadedDriver"


def jdbc_options(url: str, driver: str | None = None) -> dict[str, str]:
    """Connection options for a warehouse URL; the embedded Derby driver is named for Derby URLs."""
    opts = {"url": url}
    if driver:
        opts["driver"] = driver
    elif url.startswith("jdbc:derby:"):
        opts["driver"] = DERBY_DRIVER
    return opts


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Replace the Parquet table at ``path`` with ``df``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_layer(tables: Mapping[str, DataFrame], layer_dir: str) -> dict[str, str]:
    """Replace each table's folder below ``layer_dir``; returns name -> path."""
    return {name: write_table(df, join_path(layer_dir, name)) for name, df in tables.items()}


def load_warehouse(tables: Mapping[str, DataFrame], url: str, driver: str | None = None
                   ) -> list[tuple[str, int]]:
    """Replace each given table in the warehouse; returns (table_name, rows after the load).

    Tables are loaded one after another.  A failure leaves the tables loaded
    before it replaced; repeating the load gives the same state.
    """
    opts = jdbc_options(url, driver)
    loaded = []
    for name, df in tables.items():
        df.write.mode("overwrite").format("jdbc").options(**opts, dbtable=name).save()
        spark = df.sparkSession
        n = (spark.read.format("jdbc")
             .options(**opts, query=f"SELECT COUNT(*) AS row_count FROM {name}")
             .load().first()[0])
        loaded.append((name, int(n)))
    return loaded


def is_connection_failure(cause) -> bool:
    """Whether a Java exception stems from a database that cannot be reached or is not there."""
    while cause is not None:
        if cause.getClass().getSimpleName().endswith(("SQLException", "ConnectionException")):
            state = cause.getSQLState() or ""
            if state.startswith("08") or state == DERBY_NO_DATABASE:
                return True
        cause = cause.getCause()
    return False


def warehouse_tables(spark: SparkSession, url: str, driver: str | None = None
                     ) -> set[str] | None:
    """Lower-case names of the warehouse's tables, or ``None`` when it is unreachable.

    The catalogue is read from ``information_schema`` (PostgreSQL and most
    databases), Derby's ``sys.systables`` or SQLite's ``sqlite_master``; the
    database's own system tables do not count.
    """
    if url.startswith("jdbc:derby:"):
        query = "SELECT tablename AS name FROM sys.systables WHERE tabletype = 'T'"
    elif url.startswith("jdbc:sqlite:"):
        query = "SELECT name FROM sqlite_master WHERE type = 'table'"
    else:
        query = ("SELECT table_name AS name FROM information_schema.tables "
                 "WHERE table_type IN ('BASE TABLE', 'TABLE') AND lower(table_schema) NOT IN "
                 "('information_schema', 'pg_catalog', 'mysql', 'performance_schema', 'sys')")
    try:
        rows = spark.read.format("jdbc").options(**jdbc_options(url, driver), query=query).load().collect()
    except Py4JJavaError as error:
        if is_connection_failure(error.java_exception):
            return None
        raise
    return {str(r[0]).lower() for r in rows}


def read_mart(spark: SparkSession, name: str, warehouse_url: str | None = None,
              layer_dir: str | None = None, driver: str | None = None
              ) -> tuple[DataFrame, str]:
    """Read one dashboard mart, typed, and say where it came from.

    The warehouse is used when it is reachable and holds tables; otherwise
    the layer folder.  A mart found in neither gives a typed empty table
    (source ``missing``).  Unknown mart names are an error.
    """
    if name not in MARTS:
        raise ValueError(f"unknown mart {name!r}; expected one of {sorted(MARTS)}")
    schema: T.StructType = MARTS[name]
    if warehouse_url:
        names = warehouse_tables(spark, warehouse_url, driver)
        if names:
            if name in names:
                df = (spark.read.format("jdbc")
                      .options(**jdbc_options(warehouse_url, driver), dbtable=name).load())
                return conform_schema(df, schema), "warehouse"
            return spark.createDataFrame([], schema), "missing"
    if layer_dir:
        try:
            df = spark.read.parquet(join_path(layer_dir, name))
            return conform_schema(df, schema), "layer"
        except Exception as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                raise
    return spark.createDataFrame([], schema), "missing"
