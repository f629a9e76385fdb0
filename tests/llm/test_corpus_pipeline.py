"""The whole pipeline on small made-up documents."""

from __future__ import annotations

import os
import random

import corpus_pipeline
from pyspark.sql import functions as F

#: Columns named like results and steps of the operators.
CLASHING = ["score", "rejected", "n_words", "hits", "quota", "slice", "offset", "row", "key", "kept", "pass"]


def text(seed: int, n: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(n))


def landed(spark, folder: str, rows: list[tuple]) -> str:
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    docs.withColumns({c: F.lit("own") for c in CLASHING}).write.parquet(os.path.join(folder, "documents.parquet"))
    bench = spark.createDataFrame([(1, text(900, 12))], "item_id long, text string")
    bench.write.parquet(os.path.join(folder, "benchmark.parquet"))
    return folder


def test_each_text_stays_once_whatever_its_id(spark, scratch_dir):
    # All texts are invented for the test.
    texts = [(k, text(k)) for k in range(40)]
    near = text(3).split()
    near[30] = "changed"
    odd = [(5, text(5)), (50, text(6).replace(" ", "\n")), (50, text(51)), (None, text(7)), (None, text(52)), (None, text(53)),
           (60, " ".join(near)), (60, text(54)), (61, text(55) + " " + text(900, 12)), (62, None), (63, "")]
    base = landed(spark, scratch_dir, [(k, t, "xx", "s") for k, t in texts + odd])
    docs = spark.read.parquet(os.path.join(base, "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = docs.columns
        docs = corpus_pipeline.staged(stage(spark, docs, base), name)
        assert docs.columns == before and docs.where("score <> 'own' OR hits <> 'own' OR `row` <> 'own'").isEmpty()
    want = texts + [(50, text(51)), (None, text(52)), (None, text(53)), (60, text(54))]
    assert sorted((r["doc_id"] or -1, r["text"]) for r in docs.collect()) == sorted((k or -1, t) for k, t in want)
    mixed = corpus_pipeline.mix_to_target(spark, docs, base)
    assert mixed.count() == len(want) and mixed.columns.count("pass") == 1
    assert mixed.where("quota = 'own' AND slice = 'own' AND `offset` = 'own' AND pass = 0").count() == len(want)


def test_an_empty_table_passes_through(spark, scratch_dir):
    assert corpus_pipeline.run(spark, landed(spark, scratch_dir, [])).count() == 0
