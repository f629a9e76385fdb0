"""Removal of benchmark passages from training texts.

A benchmark item's n-grams (runs of ``size`` normalised words; an item with fewer words is
one n-gram) go into a hash set that every executor holds.  Each text's word windows are
looked up in it; a hit is verified by comparing the words themselves.  The result can be
used to cut the passages out or to drop the documents.

Words are runs of letters, digits and non-ASCII characters, with A-Z lower-cased.

The hash set's size is proportional to the benchmark.  It is sent out in blocks of at most
``BLOCK_NGRAMS``, so no executor has to load more than one block at a time however large
the benchmark is; the texts are scanned once for each block.

Defined results for odd rows: a null or empty text has no words and no hits; an item
without words matches nothing; items with the same id count as one; repeated documents
are judged each by itself; empty tables give no hits; further columns are kept.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.llm.tables import columns_besides, read_table
from fundlake.llm.words import ALPHANUMERIC, Words, in_batches, split_words

NGRAM_WORDS = 10
BLOCK_NGRAMS = 2_000_000
FILTER_BITS = 22
HIT_TYPE = "array<struct<first:int,size:int,items:array<string>>>"


class NgramSet:
    """Normalised n-grams with the items that hold them, ready for fast look-up."""

    def __init__(self, ngrams: dict[bytes, set[str]]):
        self.by_size: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        self.items = {text: sorted(ids) for text, ids in ngrams.items()}
        sizes = defaultdict(list)
        for text in ngrams:
            sizes[text.count(b" ") + 1].append(text)
        for size, texts in sizes.items():
            hashes = np.sort(split_words(texts, ALPHANUMERIC).windows(size)[0])
            seen = np.zeros(1 << FILTER_BITS, bool)
            seen[hashes >> np.uint64(64 - FILTER_BITS)] = True
            self.by_size[size] = hashes, seen

    def hits(self, words: Words) -> Iterator[tuple[int, int, list[str]]]:
        """First word, size and items of every n-gram that occurs in the words."""
        for size, (known, seen) in self.by_size.items():
            hashes, first = words.windows(size)
            maybe = np.flatnonzero(seen[hashes >> np.uint64(64 - FILTER_BITS)])
            at = np.minimum(np.searchsorted(known, hashes[maybe]), len(known) - 1)
            for begin in first[maybe[known[at] == hashes[maybe]]]:
                items = self.items.get(words.text_of(begin, size))
                if items:
                    yield int(begin), size, items


def benchmark_ngrams(benchmark: DataFrame, item_id: str, text: str,
                     size: int = NGRAM_WORDS, block: int = BLOCK_NGRAMS) -> Iterator[NgramSet]:
    """The benchmark's n-grams in sets of about ``block``."""
    ngrams: dict[bytes, set[str]] = defaultdict(set)
    for row in benchmark.select(F.col(item_id).cast("string"), text).where(F.col(text).isNotNull()).toLocalIterator():
        words = split_words([row[1].encode()], ALPHANUMERIC)
        n = min(size, len(words.hashes))
        for first in range(len(words.hashes) - n + 1 if n else 0):
            ngrams[words.text_of(first, n)].add(row[0] or "")
        if len(ngrams) >= block:
            yield NgramSet(ngrams)
            ngrams = defaultdict(set)
    if ngrams:
        yield NgramSet(ngrams)


def hit_finder(ngrams: NgramSet, spark: SparkSession) -> Callable[[Column], Column]:
    """A column function: the n-gram hits of a text, as word positions and item ids."""
    shared = spark.sparkContext.broadcast(ngrams)

    @F.pandas_udf(f"struct<n_words:int,hits:{HIT_TYPE}>")
    def find(texts: pd.Series) -> pd.DataFrame:
        counts, found = [], []
        for batch in in_batches(texts):
            words = split_words(batch, ALPHANUMERIC)
            counts.extend(np.diff(words.bounds))
            hits: list[list] = [[] for _ in batch]
            for first, size, items in shared.value.hits(words):
                k = int(np.searchsorted(words.bounds, first, side="right")) - 1
                hits[k].append({"first": first - int(words.bounds[k]), "size": size, "items": items})
            found.extend(hits)
        return pd.DataFrame({"n_words": counts, "hits": found})

    return find


def find_contamination(docs: DataFrame, benchmark: DataFrame, text: str = "text",
                       item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """``docs`` with ``n_words`` and ``hits``, the benchmark n-grams of each text.

    Columns of these names are replaced.
    """
    n_words, hits = F.lit(0), []
    found = docs
    for k, ngrams in enumerate(benchmark_ngrams(benchmark, item_id, item_text)):
        found = found.withColumn(f"_hits_{k}", hit_finder(ngrams, docs.sparkSession)(F.col(text)))
        n_words, hits = F.col(f"_hits_{k}.n_words"), [*hits, F.col(f"_hits_{k}.hits")]
    empty = F.array().cast(HIT_TYPE)
    if not hits:
        n_words = F.size(F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"), lambda w: w != ""))
    return found.select(*columns_besides(docs, "n_words", "hits"), n_words.alias("n_words"), F.concat(empty, *hits).alias("hits"))


def hit_words(hits: Column) -> Column:
    """Number of words inside any hit; overlapping hits count once."""
    ordered = F.array_sort(F.transform(hits, lambda h: F.struct(
        h["first"].alias("begin"), (h["first"] + h["size"]).alias("end"))))
    return F.aggregate(
        ordered, F.struct(F.lit(0).alias("n"), F.lit(0).alias("to")),
        lambda acc, h: F.struct(
            (acc["n"] + F.greatest(h["end"] - F.greatest(acc["to"], h["begin"]), F.lit(0))).alias("n"),
            F.greatest(acc["to"], h["end"]).alias("to")),
        lambda acc: acc["n"])


def contamination_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per landed document: how many words lie in benchmark n-grams, and of which items."""
    found = find_contamination(read_table(spark, base_dir, "documents").select("doc_id", "text"),
                               read_table(spark, base_dir, "benchmark"))
    items = F.array_sort(F.array_distinct(F.flatten(F.transform("hits", lambda h: h["items"]))))
    counted = found.select("doc_id", F.col("n_words").cast("long"),
                           hit_words(F.col("hits")).cast("long").alias("n_hit"), items.alias("items"))
    return counted.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))
