"""Mixing of text sources to target weights.

A source's natural weight is its share of all tokens.  Raising the shares to an exponent
between 0 and 1 and normalising them flattens the mix: 1 keeps it, 0 gives every source
the same weight.  :func:`mixing_exponent` bisects the exponent that meets either a target
entropy or a limit on how often the most repeated source is read.

:func:`mix_sources` turns the weights into a training order.  Each source gets its weight
of the token budget.  Its documents are read in a pseudo-random permutation, over and over
until that many tokens are reached, so a small source repeats whole passes and a large one
leaves out the end of its permutation.  The order is cut into blocks, and each block takes
the same stretch of every source's budget: the mix holds in every block, not only overall.

Running token sums are needed per source, and one source can hold a third of all rows.
They are taken in two steps, over hash slices of a source and then inside a slice, so no
task sees a whole source.  The number of slices follows the number of documents.

Defined results for odd rows: a null source is a source of its own; a null or empty text
counts as one token; documents with the same id are ordered by their length and then
counted one after the other; repeated rows are documents of their own; an empty table
gives an empty result; further columns are kept,
except that ``n_tokens``, ``pass``, ``block`` and ``place`` are replaced.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundlake.llm.tables import columns_besides, read_table, staged

#: Share of the largest possible entropy, ln(number of sources), that the mix aims at.
TARGET_EVENNESS = 0.92
SLICE_ROWS = 20_000
BLOCK_TOKENS = 50_000_000
#: Halvings of the exponent's interval that one pass over the shares decides.
HALVINGS = 6


def count_tokens(text: Column) -> Column:
    """White-space separated words, at least one."""
    return F.greatest(F.coalesce(F.regexp_count(text, F.lit(r"\S++")), F.lit(0)), F.lit(1)).cast("long")


def mixing_exponent(shares: DataFrame, *, evenness: float | None = None,
                    max_repeats: float | None = None, budget_ratio: float = 1.0,
                    passes: int = 5) -> float:
    """The exponent for the column ``share`` that meets the one given target.

    ``evenness``: entropy of the weights as a share of its largest value.  Where the natural
    mix is at least as even, it is the answer (exponent 1): a mix is never sharpened.
    ``max_repeats``: the flattest mix in which no source is read more often than this, for
    a budget of ``budget_ratio`` times all tokens.  Where even the natural mix repeats
    more, the natural mix (exponent 1) is the answer.

    Each pass evaluates all exponents that the next six halvings could visit, so the
    shares are aggregated five times whatever their number, and never collected.
    """
    if (evenness is None) == (max_repeats is None):
        raise ValueError("give either evenness or max_repeats")
    low, high = 0.0, 1.0
    points = 2 ** HALVINGS
    for _ in range(passes):
        grid = [low + (high - low) * k / points for k in range(1, points)]
        powers = shares.select("share", F.posexplode(F.array(*map(F.lit, grid))).alias("k", "a"))
        sums = powers.groupBy("k").agg(
            F.count("*").alias("n"),
            F.sum(F.expr("power(share, a)")).alias("z"),
            F.sum(F.expr("power(share, a) * a * ln(share)")).alias("zl"),
            F.max(F.expr("power(share, a - 1)")).alias("top")).orderBy("k").collect()
        if not sums:
            return 1.0
        if evenness is not None:
            flat = [math.log(r["z"]) - r["zl"] / r["z"] > evenness * math.log(r["n"]) for r in sums]
        else:
            flat = [budget_ratio * r["top"] / r["z"] > max_repeats for r in sums]
        at = sum(flat)
        low, high = low + (high - low) * at / points, low + (high - low) * (at + 1) / points
    return high


def mix_sources(docs: DataFrame, tokens: Column, source: str = "source", doc_id: str = "doc_id",
                *, evenness: float | None = TARGET_EVENNESS, max_repeats: float | None = None,
                budget_ratio: float = 1.0, seed: int = 7) -> DataFrame:
    """``docs`` in a training order that mixes their sources.

    The budget is ``budget_ratio`` times all tokens.  A document appears once for each
    time it is read, with its ``n_tokens``, ``pass`` (0, 1, ...), ``block`` and ``place``;
    sorting by the last two gives the order.
    """
    spark = docs.sparkSession
    # The whole row is one column, so its names cannot meet those of the steps below.
    counted = docs.select(F.struct("*").alias("row"), tokens.alias("n_tokens"))
    doc_key, of_row = F.col("row").getField(doc_id), F.col("row").getField(source)
    hashed = F.xxhash64(doc_key, F.lit(seed))
    rows = counted.count()
    slices = max(1, math.ceil(rows / SLICE_ROWS))
    sliced = counted.withColumn("slice", F.pmod(hashed, F.lit(slices)))
    slice_sums = staged(sliced.groupBy(of_row.alias("of_source"), F.col("slice").alias("of_slice"))
                        .agg(F.sum("n_tokens").alias("slice_tokens")), "mixing")
    total = slice_sums.agg(F.sum("slice_tokens")).first()[0] or 1
    sources = slice_sums.groupBy("of_source").agg(F.sum("slice_tokens").alias("source_tokens")) \
        .withColumn("share", F.col("source_tokens") / F.lit(total))
    exponent = mixing_exponent(sources, evenness=evenness, max_repeats=max_repeats,
                               budget_ratio=budget_ratio)
    weights = sources.withColumn("power", F.pow("share", F.lit(exponent)))
    norm = weights.agg(F.sum("power")).first()[0] or 1.0
    # Whole tokens: a rounding error above a source's own size would read a document again.
    quotas = weights.select(
        F.col("of_source").alias("quota_source"), "source_tokens",
        F.greatest(F.round(F.col("power") / norm * budget_ratio * total), F.lit(1.0)).alias("quota"))
    # A source has at most ``slices`` slices, each a sum of about SLICE_ROWS documents.
    before = Window.partitionBy("of_source").orderBy("of_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (slice_sums.withColumn("slice_start", F.coalesce(F.sum("slice_tokens").over(before), F.lit(0)))
              .join(quotas, F.col("of_source").eqNullSafe(F.col("quota_source"))))
    inside = (Window.partitionBy(of_row, "slice").orderBy("mix_hash", "n_tokens")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    n_blocks = max(1, round(budget_ratio * total / BLOCK_TOKENS))
    placed = (sliced.withColumn("mix_hash", F.xxhash64(doc_key, F.lit(seed + 1)))
              .withColumn("in_slice", F.sum("n_tokens").over(inside) - F.col("n_tokens"))
              .join(starts, of_row.eqNullSafe(F.col("of_source")) & (F.col("slice") == F.col("of_slice")))
              .withColumn("offset", F.col("slice_start") + F.col("in_slice")))
    # Pass p reads the document when p * source_tokens + offset lies within the quota.
    reads = F.ceil((F.col("quota") - F.col("offset")) / F.col("source_tokens"))
    read = placed.where(reads > 0).withColumn("pass", F.explode(F.sequence(F.lit(0), reads.cast("int") - 1)))
    share_read = (F.col("pass") * F.col("source_tokens") + F.col("offset")) / F.col("quota")
    others = columns_besides(docs, "n_tokens", "pass", "block", "place")
    return read.select(
        *[f"row.{c}" for c in others], "n_tokens", "pass",
        F.least(F.floor(share_read * n_blocks), F.lit(n_blocks - 1)).alias("block"),
        F.xxhash64(doc_key, F.col("pass"), F.lit(seed + 2)).alias("place"))


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The training order of all landed documents, by id."""
    docs = read_table(spark, base_dir, "documents")
    counted = staged(docs.select("doc_id", "source", count_tokens(F.col("text")).alias("tokens")), "mixing")
    return mix_sources(counted, F.col("tokens")).select(
        "doc_id", "source", "n_tokens", "pass", "block", "place")
