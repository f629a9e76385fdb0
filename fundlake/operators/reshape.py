"""Wide/long reshaping of monthly series."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pivot_series(df: DataFrame, index: str, column: str, values: Mapping[str, str],
                 measures: Mapping[str, str]) -> DataFrame:
    """One row per ``index`` with one column per (series value, measure).

    ``values`` maps each series value (for example a ticker) to a safe column
    prefix, and ``measures`` maps each measure column to an output suffix.  Only
    the listed series become columns; other series still contribute index rows.
    Two rows for one (index, series) are an error, as in a strict pivot.
    """
    per_cell = df.groupBy(index, column).agg(
        F.count(F.lit(1)).alias("_rows"), *[F.first(m).alias(m) for m in measures])
    # The check guards the grouping key itself, so the optimizer cannot prune it.
    guarded = F.when(F.col("_rows") > 1, F.raise_error(F.concat(
        F.lit("two rows for one series and index: "), F.col(column).cast("string"))))
    per_cell = per_cell.select(guarded.otherwise(F.col(index)).alias(index), column, *measures)
    aggs = [F.max(F.when(F.col(column) == F.lit(value), F.col(measure))).alias(f"{prefix}{suffix}")
            for value, prefix in values.items() for measure, suffix in measures.items()]
    return per_cell.groupBy(index).agg(*aggs)


def unpivot_series(df: DataFrame, ids: Sequence[str], value_cols: Sequence[str],
                   name_col: str, value_col: str) -> DataFrame:
    """Wide to long: one row per id and value column, NULL values kept."""
    return df.unpivot(list(ids), list(value_cols), name_col, value_col)
