"""From raw documents to a training order: clean, deduplicate, decontaminate and mix.

Each stage is a function of (spark, docs, base_dir) and works on everything that the stage
before it kept.  All but the last return the columns of ``documents``.  :func:`run` writes
every stage's result to the shared folder and reads it back, so a stop or a lost executor
costs at most one stage.

Odd rows: documents without a letter, null texts included, leave in the first stage; a
document delivered twice stays once; different texts that share an id are documents of their
own, as are different texts without an id; an empty table passes through all stages; further
columns are carried along, whatever their names, except that the last stage replaces columns
named like its results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.llm.decontaminate import find_contamination
from fundlake.llm.exact_dedup import group_copies, normalised
from fundlake.llm.language import held_out, identify_language, train_language_model
from fundlake.llm.mixing import count_tokens, mix_sources
from fundlake.llm.near_duplicates import group_near_duplicates
from fundlake.llm.tables import read_table, staged


def whole_rows(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` beside the whole document in one column ``row``.

    No column of the documents can then meet one of an operator's.
    """
    return docs.select("doc_id", "text", F.struct("*").alias("row"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop the documents whose language the classifier rejects."""
    model = train_language_model(docs.where(~held_out(F.col("doc_id"))))
    return identify_language(whole_rows(docs), model).where(~F.col("rejected")).select("row.*")


def drop_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts, the one with the smallest id."""
    copies = staged(group_copies(docs).where("group_size > 1").select(
        F.col("doc_id").alias("id"), F.col("text_sha256").alias("print"), "kept"), "copies")
    rows = whole_rows(docs).withColumn("text_sha256", F.sha2(normalised(F.col("text")), 256))
    # With the id in the key, the copies of a very frequent text are spread over the tasks.
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_sha256") == F.col("print"))
    single = rows.join(copies, same, "left_anti")
    first = rows.join(copies.where("kept"), same, "left_semi").dropDuplicates(["text_sha256"])
    return single.union(first).select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id."""
    rows = whole_rows(docs).select("row", "text", F.struct(
        F.col("doc_id").isNull().alias("without_id"), F.coalesce("doc_id", F.lit(0)).alias("id"),
        F.xxhash64("text").alias("print")).alias("key"))
    near = group_near_duplicates(rows, "key").where(F.col("component_id") != F.col("doc_id"))
    return rows.join(near.select(F.col("doc_id").alias("key")), "key", "left_anti").select("row.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop the documents that hold a passage of the benchmark."""
    found = find_contamination(whole_rows(docs), read_table(spark, base_dir, "benchmark"))
    return found.where(F.size("hits") == 0).select("row.*")


def mix_to_target(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents in training order, with the sources mixed to their target weights."""
    return mix_sources(docs, count_tokens(F.col("text")))


STAGES = [
    ("language", keep_known_languages),
    ("exact_copies", drop_copies),
    ("near_copies", drop_near_copies),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("mix", mix_to_target),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages, one after the other, over the landed documents."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, base_dir), f"corpus_{name}")
    return docs
