"""Collocations: phrases whose words stand together more often than their parts suggest.

A phrase is two to ``LONGEST`` words within one piece of text between punctuation marks or
line ends.  Phrases are counted exactly, each language for itself, by dynamic itemset counting:

* The corpus is cut into ``SHARDS`` shards, which are scanned in a cycle, one a step.
* A longer phrase becomes active once both phrases it has without its last and without its
  first word have reached the threshold, even if their own counts are not complete yet.
* An active phrase is counted for one full cycle, so that it has met every shard once.
* The scans end when no phrase is active any more.

A phrase can't be more frequent than its parts, so every phrase that reaches the threshold
becomes active at some step.

The phrases that have reached the threshold so far go to the tasks as a Bloom filter of
fixed size (``FILTER_BITS``).  The filters of two steps tell the tasks which phrases to
count: those active now that were not yet active one cycle ago.  A false hit makes a
phrase active too early; it is then counted for one full cycle as well, so counts are exact
whatever the filter says, and a filter that is too small only costs time.

Defined results for odd rows: a null text has no words; rows without a language are counted
under ``und``; repeated rows count each time; an empty table gives an empty result; other
columns are not read, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundlake.llm.tables import read_table, staged
from fundlake.llm.words import in_batches, mix
from fundlake.session import new_run_dir

LONGEST = 4
SHARDS = 2
MIN_COUNT = 30
FILTER_BITS = 1 << 25
BATCH_BYTES = 4_000_000
TOP = 2000

_STEP = np.uint64(0x9E3779B97F4A7C15)
_BREAK, _SPACE = 10, 32
BIT = (1 << np.arange(8)).astype(np.uint8)

#: A-Z to a-z, punctuation and line ends to a line feed, tabs to spaces.
PLAIN = bytes(b + 32 if 65 <= b <= 90 else _BREAK if b in b".,;:!?\n\v\f\r" else _SPACE if b == 9 else b
              for b in range(256))


class PhraseText:
    """The words of many texts as numbers, and the hashes of all phrases in them.

    ``sizes[k]`` says for each word whether k more words follow it in its piece, and
    ``hashes[k]`` is the hash of the phrase that they make.
    """

    def __init__(self, texts: list[bytes], lang: str, longest: int):
        data = np.frombuffer(b"\n".join(texts).translate(PLAIN) + b"\n", np.uint8)
        inside = np.concatenate([[False], (data != _BREAK) & (data != _SPACE)])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        self.piece = np.cumsum(data == _BREAK, dtype=np.int32)[starts]
        offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
        letters = np.ascontiguousarray(data[inside[1:]])
        words = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
        words = words.dictionary_encode()
        self.names = words.dictionary
        self.ids = words.indices.to_numpy().astype(np.int64)
        own = pd.util.hash_array(np.array([lang, *self.names.to_pylist()], object), categorize=False)
        first = (own[1:] ^ own[0])[self.ids]
        self.follows, self.hashes = [np.ones(len(first), bool)], [first]
        for k in range(1, longest):
            n = max(len(first) - k, 0)
            self.follows.append(self.piece[:n] == self.piece[k:])
            self.hashes.append(mix(self.hashes[-1][:n] * _STEP + first[k:]))

    def active(self, before: np.ndarray, now: np.ndarray) -> list[np.ndarray]:
        """For each length from two words on, where the phrases start that the filter ``now``
        makes active and the filter ``before`` did not."""
        found, added = [], now & ~before
        for follows, h in zip(self.follows[1:], self.hashes):
            # One of the two parts must be new, and then has a bit that was not set before.
            new = probe(h, added, 0) | probe(h, added, 32)
            at = np.flatnonzero(follows & (new[:len(follows)] | new[1:len(follows) + 1]))
            for part in (0, 1):
                at = at[in_filter(h[at + part], now)]
            found.append(at)
        return found

    def counts(self, at: np.ndarray, size: int) -> tuple[pa.Array, np.ndarray]:
        """The distinct phrases of ``size`` words that start ``at`` the given words, and their numbers."""
        codes = pd.factorize(self.ids[at])[0]
        for k in range(1, size):
            codes = pd.factorize(codes.astype(np.int64) << 32 | self.ids[at + k])[0]
        # Codes are given in order of appearance.
        first = at[np.flatnonzero(np.diff(np.maximum.accumulate(codes), prepend=-1))]
        words = [self.names.take(pa.array(self.ids[first + k])) for k in range(size)]
        text = pc.binary_join_element_wise(*words, b" ") if size > 1 else words[0]
        return text.cast(pa.string()), np.bincount(codes)


def bits_of(hashes: np.ndarray, shift: int, bits: int) -> np.ndarray:
    """Each hash sets two bits of a filter, from its lower (``shift`` 0) and upper half (32)."""
    return (hashes >> np.uint64(shift) & np.uint64(bits - 1)).astype(np.uint32)


def probe(hashes: np.ndarray, reached: np.ndarray, shift: int) -> np.ndarray:
    at = bits_of(hashes, shift, len(reached) * 64)
    return np.take(reached.view(np.uint8), at >> 3) & BIT[at & 7] != 0


def packed(reached: np.ndarray) -> bytes:
    return pa.compress(reached, codec="zstd", asbytes=True)


def unpacked(reached: bytes, bits: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(reached, bits // 8, codec="zstd"), np.uint64)


def in_filter(hashes: np.ndarray, reached: np.ndarray) -> np.ndarray:
    return probe(hashes, reached, 0) & probe(hashes, reached, 32)


def by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.RecordBatch]]:
    """The rows of each batch, one language (its first column) after another."""
    for batch in batches:
        for lang in pc.unique(batch.column(0)).to_pylist():
            yield lang, batch.filter(pc.equal(batch.column(0), lang))


def count_phrases(shard: DataFrame, longest: int, bits: int, filters: Broadcast, first_cycle: bool) -> DataFrame:
    """Numbers of the phrases that the second of two packed ``filters`` makes active and the first did not.

    In the first cycle all single words are counted too, and how many there are in all, as
    a phrase of size 0.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, now = (unpacked(f, bits) for f in filters.value)
        for lang, rows in by_language(batches):
            for texts in in_batches(rows.column(1).to_pylist(), BATCH_BYTES):
                text = PhraseText(texts, lang, longest)
                found = [(0, pa.array([""]), np.array([len(text.ids)])),
                         (1, *text.counts(np.arange(len(text.ids)), 1))] if first_cycle else []
                found += [(size, *text.counts(at, size)) for size, at in enumerate(text.active(before, now), 2)]
                for size, phrase, n in found:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(n), pa.string()), pa.array(np.full(len(n), size, np.int32)), phrase,
                         pa.array(n.astype(np.int64))], ["lang", "size", "phrase", "n"])

    return shard.select("lang", "text").mapInArrow(run, "lang string, size int, phrase string, n long")


def filter_of(phrases: DataFrame, longest: int, bits: int) -> np.ndarray:
    """A Bloom filter of all ``phrases``; at most ``bits`` / 64 rows reach the driver."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, rows in by_language(batches):
            text = PhraseText([p.encode() for p in rows.column(2).to_pylist()], lang, longest)
            starts = np.searchsorted(text.piece, np.arange(rows.num_rows))
            sizes = rows.column(1).to_numpy()
            hashes = np.concatenate([h[starts[sizes == k]] for k, h in enumerate(text.hashes, 1)])
            at = np.concatenate([bits_of(hashes, shift, bits) for shift in (0, 32)]).astype(np.uint64)
            yield pa.RecordBatch.from_arrays(
                [pa.array((at >> np.uint64(6)).astype(np.int64)),
                 pa.array((np.uint64(1) << (at & np.uint64(63))).view(np.int64))], ["block", "bit"])

    blocks = phrases.select("lang", "size", "phrase").mapInArrow(run, "block long, bit long") \
        .groupBy("block").agg(F.bit_or("bit").alias("bit")).toArrow()
    reached = np.zeros(bits // 64, np.uint64)
    reached[blocks["block"].to_numpy()] = blocks["bit"].to_numpy().view(np.uint64)
    return reached


def frequent_phrases(docs: DataFrame, text: str = "text", lang: str = "lang", *, longest: int = LONGEST,
                     min_count: int = MIN_COUNT, shards: int = SHARDS, filter_bits: int = FILTER_BITS) -> DataFrame:
    """``lang``, ``size``, ``phrase`` and ``n`` of all phrases of up to ``longest`` words that
    occur ``min_count`` times, and for each language a row of size 0 with its number of words."""
    spark = docs.sparkSession
    path = new_run_dir(spark, "phrase_shards")
    rows = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    rows.withColumn("shard", (F.monotonically_increasing_id() % shards).cast("int")).write.partitionBy("shard").parquet(path)
    cut = spark.read.schema("lang string, text string, shard int").parquet(path)

    counted = spark.createDataFrame([], "lang string, size int, phrase string, n long, step int")
    # Nothing is known in the first step, nor was it in the cycle before.
    filters = [packed(np.zeros(filter_bits // 64, np.uint64))] * (shards + 1)
    step = 0
    while step < shards or filters[-1] != filters[0]:
        held = spark.sparkContext.broadcast((filters[0], filters[-1]))
        new = count_phrases(cut.where(F.col("shard") == step % shards), longest, filter_bits, held, step < shards)
        # A phrase first met a cycle ago is complete; below the threshold it can go.
        counted = staged(
            counted.unionByName(new.withColumn("step", F.lit(step))).groupBy("lang", "size", "phrase")
            .agg(F.sum("n").alias("n"), F.min("step").alias("step"))
            .where((F.col("n") >= min_count) | (F.col("size") == 0) | (F.col("step") > step + 1 - shards)), "phrases")
        reached = counted.where(F.col("size").between(1, longest - 1) & (F.col("n") >= min_count))
        filters = [*filters[1:], packed(filter_of(reached, longest, filter_bits))]
        held.destroy()
        step += 1
    return counted.where((F.col("n") >= min_count) | (F.col("size") == 0)).drop("step")


def collocations(phrases: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` best collocations of each language, from the result of :func:`frequent_phrases`.

    A phrase of ``a`` occurrences is cut in two at the place where its parts, with ``l`` and
    ``r`` occurrences, explain it best; its score is the share 2a / (l + r) in millionths.
    Phrases that are nearly always (80 %) part of one longer phrase are left out.
    """
    known = phrases.where("size > 0").select("lang", "phrase", "n")
    found = phrases.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"), F.split("phrase", " ").alias("w"))
    cuts = found.select("*", F.explode(F.expr("sequence(1, size - 1)")).alias("k")).select(
        "lang", "phrase", "a", "k", F.expr("array_join(slice(w, 1, k), ' ')").alias("left"),
        F.expr("array_join(slice(w, k + 1, size - k), ' ')").alias("right"))
    # Decimals, because the products may pass 64 bits.
    scored = (cuts.join(known.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
              .join(known.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
              .withColumn("score", F.expr("CAST(2000000 AS DECIMAL(18, 0)) * a DIV (CAST(l AS DECIMAL(20, 0)) + r)"))
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("best")))
    inner = (found.where("size > 2").select("lang", "a", "w", "size", F.explode(F.expr("sequence(2, size - 1)")).alias("part"))
             .select("lang", "a", "w", "part", F.explode(F.expr("sequence(1, size - part + 1)")).alias("at"))
             .groupBy("lang", F.expr("array_join(slice(w, at, part), ' ')").alias("phrase")).agg(F.max("a").alias("longer")))
    kept = scored.join(inner, ["lang", "phrase"], "left").where(
        "longer IS NULL OR CAST(100 AS DECIMAL(18, 0)) * longer < CAST(80 AS DECIMAL(18, 0)) * a")
    order = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    words = phrases.where("size = 0").select("lang", "n")
    return ranked.join(words, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "best.l", "best.r", "n", "best.score")


def phrase_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The best collocations of each language of the landed documents."""
    return collocations(frequent_phrases(read_table(spark, base_dir, "documents")))
