"""Removal of passages that occur more than once in a corpus, by refined suffix buckets.

Every byte is removed that lies in a string of ``PASSAGE_BYTES`` bytes which also starts
anywhere else, in another text or in the same one.

Suffixes that start with the same string belong to one bucket.  The first buckets are
those of the first ``QGRAM_BYTES`` bytes.  They are refined by the buckets of later
offsets: the bucket of a string twice as long follows from the buckets of its two halves,
and the result is used again for the next doubling.  A bucket's identifier is a hash of its
string, so all tasks name it alike, and sorting by identifier brings its suffixes together.

Only suffixes that can still repeat are refined.

1. The starts of a text fall into stretches whose strings contain the same smallest q-gram
   bucket.  Equal strings have equal smallest buckets, so a stretch whose bucket occurs once
   in the corpus has no repeated string.
2. Of the other stretches the first and the last string are refined and compared.  If both
   repeat, the bytes between are covered, as a stretch is shorter than a string.
3. Where they do not, all starts of all stretches with that bucket are refined.

Sizes are bytes of UTF-8.  Defined results for odd rows: a null text is an empty one; texts
shorter than a passage keep all their bytes; repeated rows repeat their passages, so all of
them lose them; an empty table gives an empty result; further columns are kept.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.llm.tables import columns_besides, read_table, staged
from fundlake.llm.words import mix, span_hashes

QGRAM_BYTES = 50
DOUBLINGS = 2
PASSAGE_BYTES = QGRAM_BYTES << DOUBLINGS
#: q-grams inside one passage.
WINDOW = PASSAGE_BYTES - QGRAM_BYTES + 1
PART_PLACES = 1_000_000
#: Texts whose passages one task sorts at a time.
BATCH_TEXTS = 500


def refine(buckets: np.ndarray, size: int) -> np.ndarray:
    """Buckets of strings of twice the ``size``, from those of both halves."""
    return mix(buckets[:-size] * np.uint64(0xD6E8FEB86659FD93) + buckets[size:])


def passage_buckets(qgrams: np.ndarray) -> np.ndarray:
    """The bucket of the passage at every start."""
    buckets = qgrams
    for k in range(DOUBLINGS):
        buckets = refine(buckets, QGRAM_BYTES << k)
    return buckets


def smallest_in_window(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` neighbouring values."""
    size = 1
    while size * 2 <= width:
        values, size = np.minimum(values[:-size], values[size:]), size * 2
    rest = width - size
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def stretches(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Smallest q-gram bucket, first and last start of each stretch of a text.

    A stretch also ends where its q-gram starts, so that text which repeats the q-gram, as
    periodic text does, has a stretch for each occurrence.
    """
    raw = (text or "").encode("utf-8", "surrogatepass")
    if len(raw) < PASSAGE_BYTES:
        return np.empty(0, np.int64), np.empty(0, np.int32), np.empty(0, np.int32)
    qgrams = span_hashes(raw, QGRAM_BYTES)
    smallest = smallest_in_window(qgrams, WINDOW)
    ends = np.flatnonzero(np.append((smallest[1:] != smallest[:-1]) | (qgrams[:len(smallest) - 1] == smallest[:-1]), True))
    return smallest[ends].view(np.int64), np.append(0, ends[:-1] + 1).astype(np.int32), ends.astype(np.int32)


def cut_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each stretch of (``text_key``, ``text``) rows, a few hundred texts at a time."""
    for whole in batches:
        for at in range(0, whole.num_rows, BATCH_TEXTS):
            keys, texts = whole.slice(at, BATCH_TEXTS).columns
            found = [stretches(text.as_py()) for text in texts]
            buckets, first, last = (np.concatenate(column) for column in zip(*found))
            owner = np.repeat(keys.to_numpy(), [len(f[0]) for f in found])
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (owner, buckets, first, last)],
                                             ["text_key", "bucket", "first", "last"])


def range_ends(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    return np.unique(np.concatenate([first, last]))


def range_starts(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    return np.concatenate([np.arange(i, j + 1) for i, j in zip(first, last)])


def starts_by_text(keys: np.ndarray, starts: np.ndarray) -> pd.DataFrame:
    """One row for each text key, with its starts."""
    order = np.argsort(keys, kind="stable")
    found, first = np.unique(keys[order], return_index=True)
    parts = np.split(starts[order], first[1:]) if len(found) else []
    return pd.DataFrame({"text_key": found, "starts": pd.Series(parts, dtype=object)})


def covering(starts: np.ndarray) -> np.ndarray:
    """Starts of passages that cover the same bytes as all of ``starts``.

    Of starts next to each other, the outer ones and one in each ``PASSAGE_BYTES`` do.
    """
    starts = np.unique(starts)
    inner = np.zeros(len(starts), bool)
    inner[1:-1] = starts[2:] - starts[:-2] == 2
    return starts[~inner | (starts % PASSAGE_BYTES == 0)]


def repeated_places(texts: DataFrame, places: Callable[[np.ndarray, np.ndarray], np.ndarray],
                    needed: Callable[[np.ndarray], np.ndarray] = np.unique) -> DataFrame:
    """(``text_key``, ``start``): the chosen places whose passage bucket holds several.

    Of those that a text repeats within its batch, only the ``needed`` ones are returned.

    A batch of texts sorts its passage buckets and settles those that it has twice; of each
    it passes on one.  The buckets are cut into parts of about ``PART_PLACES``, and one task
    sorts each part.  Places travel once, in the order of their texts, in which keys and
    starts compress well; settled ones go along, dealt evenly over the parts.
    """
    size = F.aggregate(F.arrays_zip("first", "last"), F.lit(0), lambda n, r: n + r["last"] - r["first"] + 1)
    parts = 1 + int(texts.agg(F.sum(size.cast("long"))).first()[0] or 0) // PART_PLACES

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in (whole[at:at + BATCH_TEXTS] for whole in batches for at in range(0, len(whole), BATCH_TEXTS)):
            chosen = [places(i, j) for i, j in zip(batch["first"], batch["last"])]
            strings = np.concatenate([passage_buckets(span_hashes(t.encode("utf-8", "surrogatepass"), QGRAM_BYTES))[at]
                                      for t, at in zip(batch["text"], chosen)] or [np.empty(0, np.uint64)])
            keys = np.repeat(batch["text_key"].to_numpy(np.int64), [len(c) for c in chosen])
            starts = np.concatenate([*chosen, []]).astype(np.int32)
            order = np.argsort(strings)
            several, first = np.empty((2, len(strings)), bool)
            several[order], first[order] = runs(strings[order])
            own = starts_by_text(keys[several], starts[several])
            own["starts"] = own["starts"].map(needed)
            yield own.assign(part=np.arange(len(own)) % parts, strings=None, keys=None, several=None)
            sent = np.flatnonzero(first)
            part = (strings[sent] >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
            order = np.argsort(part, kind="stable")
            sent, cuts = sent[order], np.searchsorted(part[order], np.arange(parts + 1, dtype=np.uint64))
            rows = [(k, starts[at], strings[at].tobytes(), keys[at].tobytes(), several[at].tobytes())
                    for k, at in enumerate(sent[i:j] for i, j in zip(cuts[:-1], cuts[1:])) if len(at)]
            yield pd.DataFrame(rows, columns=["part", "starts", "strings", "keys", "several"],
                               dtype=object).assign(text_key=0)

    def settle(rows: pd.DataFrame) -> pd.DataFrame:
        settled = rows["strings"].isna()
        own, rows = rows[settled], rows[~settled]
        strings = np.frombuffer(b"".join(rows["strings"]), np.uint64)
        keys = np.frombuffer(b"".join(rows["keys"]), np.int64)
        known = np.frombuffer(b"".join(rows["several"]), bool)
        starts, order = np.concatenate([*rows["starts"], []]).astype(np.int32), np.argsort(strings)
        met = order[runs(strings[order])[0]]
        met = met[~known[met]]
        return pd.DataFrame({"text_key": np.append(np.repeat(own["text_key"].to_numpy(np.int64), own["starts"].map(len)), keys[met]),
                             "start": np.concatenate([*own["starts"], starts[met]])})

    dealt = texts.mapInPandas(
        deal, "text_key long, starts array<int>, part int, strings binary, keys binary, several binary")
    return staged(dealt.groupBy("part").applyInPandas(settle, "text_key long, start int"), "repeated_passages")


def runs(ordered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which sorted values occur several times, and which are the first of their kind."""
    same = ordered[1:] == ordered[:-1]
    edge = np.zeros(min(1, len(ordered)), bool)
    return np.append(edge, same) | np.append(same, edge), ~np.append(edge, same)


def repeated(rows: DataFrame, bucket: str) -> DataFrame:
    """The rows whose bucket holds at least two; counts are combined before the shuffle."""
    return rows.join(rows.groupBy(bucket).count().where("count > 1").select(bucket), bucket, "left_semi")


def by_text(rows: DataFrame) -> DataFrame:
    """First and last starts of each text's stretches, at most as many as it has bytes."""
    return (rows.groupBy("text_key").agg(F.collect_set(F.struct("first", "last")).alias("r"))
            .select("text_key", F.col("r.first").alias("first"), F.col("r.last").alias("last")))


def repeated_starts(docs: DataFrame, text: str = "text") -> DataFrame:
    """(``text_key``, ``starts``): starts of repeated passages that cover all repeated bytes."""
    keyed = docs.select(text_key(F.col(text)).alias("text_key"), F.col(text).alias("text"))
    cut = staged(keyed.mapInArrow(cut_stretches, "text_key long, bucket long, first int, last int"), "repeated_passages")
    shared = staged(repeated(cut, "bucket"), "repeated_passages")
    texts = staged(keyed.join(by_text(shared), "text_key"), "repeated_passages")

    ends = repeated_places(texts, range_ends)
    end = ends.distinct()
    settled = (shared.join(end.withColumnRenamed("start", "first"), ["text_key", "first"], "left_semi")
               .join(end.withColumnRenamed("start", "last"), ["text_key", "last"], "left_semi"))
    open_buckets = shared.join(settled.select("text_key", "first").distinct(), ["text_key", "first"], "left_anti") \
        .select("bucket").distinct()
    undecided = by_text(shared.join(open_buckets, "bucket", "left_semi"))
    open_texts = staged(texts.drop("first", "last").join(undecided, "text_key"), "repeated_passages")
    inner = repeated_places(open_texts, range_starts, covering)
    return ends.union(inner).groupBy("text_key").agg(F.collect_list("start").alias("starts"))


def text_key(text: Column) -> Column:
    return F.xxhash64(F.coalesce(text, F.lit("")))


def cut_repeated(text: str | None, starts: np.ndarray | None) -> tuple[bytes, int, int]:
    """The bytes that stay, and the number of removed bytes and runs."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    if starts is None or not len(starts):
        return raw, 0, 0
    change = np.zeros(len(raw) + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + PASSAGE_BYTES, -1)
    covered = np.cumsum(change)[:-1] > 0
    runs = int(covered[0]) + int((covered[1:] & ~covered[:-1]).sum())
    return np.frombuffer(raw, np.uint8)[~covered].tobytes(), int(covered.sum()), runs


def remove_repeated(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``kept`` (the remaining bytes), ``n_bytes``, ``n_removed`` and ``n_spans``.

    Columns of these names are replaced.
    """
    @F.pandas_udf("struct<kept:binary,n_bytes:long,n_removed:long,n_spans:long>")
    def cut(texts: pd.Series, starts: pd.Series) -> pd.DataFrame:
        rows = [cut_repeated(t, s) for t, s in zip(texts, starts)]
        return pd.DataFrame({"kept": [r[0] for r in rows], "n_bytes": [len(r[0]) + r[1] for r in rows],
                             "n_removed": [r[1] for r in rows], "n_spans": [r[2] for r in rows]})

    found = repeated_starts(docs, text).toDF("_key", "_starts")
    return (docs.join(found, text_key(F.col(text)) == F.col("_key"), "left")
            .withColumn("_cut", cut(text, "_starts"))
            .select(*columns_besides(docs, "kept", "n_bytes", "n_removed", "n_spans"), "_cut.*"))


def repetition_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """What removing repeated passages leaves of every landed document."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return remove_repeated(docs).select("doc_id", "n_bytes", "n_removed", "n_spans",
                                        F.sha2("kept", 256).alias("kept_sha256"))
