"""Declared-schema readers of the landed raw tables (one Parquet table each)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fundlake.schemas import RAW
from fundlake.session import join_path


def read_raw(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``base_dir/name.parquet`` with its declared schema."""
    return spark.read.schema(RAW[name]).parquet(join_path(base_dir, f"{name}.parquet"))


@dataclass
class RawTables:
    """Lazy access to the eight raw tables of one landing folder."""

    spark: SparkSession
    base_dir: str

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW:
            return read_raw(self.spark, self.base_dir, name)
        raise AttributeError(name)
