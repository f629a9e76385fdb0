"""Bounded random samples of labelled documents, for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(labels: DataFrame, doc_id: str, label: str, rows: int, *,
                    balanced: bool = False, seed: int = 11) -> DataFrame:
    """At most ``rows`` rows (``doc_id``, ``label``) chosen by a hash of the id.

    Balanced samples take about as many rows of each label.  Rows without an id or a
    label are left out, and each id is taken once.
    """
    known = labels.select(F.col(doc_id).alias("doc_id"), F.col(label).alias("label")).dropna() \
        .groupBy("doc_id").agg(F.min("label").alias("label"))
    draw = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 40)).cast("double")
    if balanced:
        sizes = known.groupBy("label").agg(F.count("*").alias("label_rows"))
        known, draw = known.join(sizes, "label"), draw * F.col("label_rows")
    return known.select("doc_id", "label", draw.alias("draw")).orderBy("draw", "doc_id").limit(rows).drop("draw")
