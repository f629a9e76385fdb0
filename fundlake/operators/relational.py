"""Relational helpers: semi-joins, first row per key, unions and schema alignment."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

def keep_keys(df: DataFrame, key: str, keys: DataFrame | Iterable[str] | None) -> DataFrame:
    """Rows of ``df`` whose ``key`` is among ``keys`` (exact match).

    ``None`` keeps every row; an empty list keeps none.  A DataFrame of keys is
    joined as a left semi-join, so the key list never passes through the driver.
    """
    if keys is None:
        return df
    if isinstance(keys, DataFrame):
        key_df = keys.select(F.col(keys.columns[0]).alias(key)).distinct()
        return df.join(key_df, on=key, how="left_semi")
    values = list(keys)
    if not values:
        return df.limit(0)
    return df.where(F.col(key).isin(values))


def first_per_key(df: DataFrame, key: Sequence[str], order: str) -> DataFrame:
    """The row with the smallest ``order`` for each ``key``, whole.

    Computed as a ``min_by`` aggregate rather than a window, so a key with very
    many rows is reduced by partial aggregation on every map task.
    """
    value_cols = [c for c in df.columns if c not in key]
    picked = df.groupBy(*key).agg(
        F.min_by(F.struct(*value_cols), F.col(order)).alias("_row"))
    return picked.select(*key, *[F.col(f"_row.{c}").alias(c) for c in value_cols]).select(*df.columns)


def union_by_name(frames: Sequence[DataFrame]) -> DataFrame:
    """Union all, aligned by column name, NULL for columns a frame lacks."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def conform_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns in order, adding absent ones as typed NULLs."""
    present = set(df.columns)
    return df.select(*[
        (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields])


def in_period(df: DataFrame, first, last, column: str = "month_start") -> DataFrame:
    """Rows with ``first <= column <= last``; a table without the column passes through."""
    if column not in df.columns:
        return df
    return df.where(F.col(column).between(F.lit(first).cast("date"), F.lit(last).cast("date")))
