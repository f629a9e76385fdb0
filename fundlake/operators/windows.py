"""Ordered per-entity operators: period returns, running indexes, latest rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def ordered_return(df: DataFrame, entity: str, date_col: str, seq_col: str,
                   value_col: str, out_col: str = "daily_return") -> DataFrame:
    """Return of ``value_col`` over the previous row of the same entity.

    Rows are ordered by ``(date_col, seq_col)`` within each entity.  A NULL
    value is replaced by the entity's latest earlier non-NULL value (the
    carried value) for this computation only; the output is carried / previous
    carried - 1, NULL on the entity's first row, when either carried value is
    NULL or when the previous one is 0.

    The scan is segmented by date, so no task has to hold a whole entity.  Step one
    works inside each (entity, date); step two carries the last value of every earlier
    date forward over a table with one row per entity and date, whose size per entity is
    bounded by the calendar rather than by the data volume.
    """
    seg = Window.partitionBy(entity, date_col).orderBy(seq_col)
    upto_here = seg.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = (df
             .withColumn("_carry_local", F.last(value_col, ignorenulls=True).over(upto_here))
             .withColumn("_prev_local", F.lag("_carry_local").over(seg)))

    # Last non-NULL value of each (entity, date), reduced on the map side, so
    # this branch shuffles at most one row per entity and date from each task.
    value = F.col(value_col)
    segments = df.groupBy(entity, date_col).agg(
        F.max_by(value, F.when(value.isNotNull(), F.col(seq_col))).alias("_seg_last"))
    before = (Window.partitionBy(entity).orderBy(date_col)
              .rowsBetween(Window.unboundedPreceding, -1))
    segments = segments.select(
        entity, date_col, F.last("_seg_last", ignorenulls=True).over(before).alias("_carry_in"))

    joined = local.join(segments, on=[entity, date_col], how="left")
    carried = F.coalesce(F.col("_carry_local"), F.col("_carry_in"))
    previous = F.coalesce(F.col("_prev_local"), F.col("_carry_in"))
    return (joined
            .withColumn(out_col, F.try_divide(carried, previous) - F.lit(1.0))
            .select(*df.columns, out_col))


def base_100_index(df: DataFrame, entity: str, order_col: str, return_col: str,
                   out_col: str) -> DataFrame:
    """100 x running product of (1 + r) per entity, NULL r as 0, rounded half-even to 6 places.

    The first row is 100 x (1 + r1), not 100.  The window holds one row per
    entity and month, so its size is bounded by the calendar.
    """
    run = (Window.partitionBy(entity).orderBy(order_col)
           .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    growth = F.product(F.lit(1.0) + F.coalesce(F.col(return_col), F.lit(0.0))).over(run)
    return df.withColumn(out_col, F.bround(growth * F.lit(100.0), 6))


def latest_per_key(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """The whole row with the greatest ``order_col`` per ``key``, even if its measures are NULL.

    A ``max_by`` aggregate keeps this a partial aggregation.
    """
    value_cols = [c for c in df.columns if c != key]
    picked = df.groupBy(key).agg(F.max_by(F.struct(*value_cols), F.col(order_col)).alias("_row"))
    return picked.select(key, *[F.col(f"_row.{c}").alias(c) for c in value_cols])
