"""Exact duplicates by an extendible-hash index on shared files.

Texts are equal when they are the same after each run of white space is replaced by one
space.  The index maps the 64-bit hash of such a text to the text's group.  It is built
for the hashes that occur more than once; all other texts are groups of their own.

* The directory starts as one bucket over all hashes and doubles: a bucket with more than
  ``BUCKET_KEYS`` distinct hashes splits in two by the next bit.  It is an ordered list of
  the buckets' first hashes, one entry for each bucket.
* Copies are combined within each batch of rows before they move, so a text that fills a
  third of the corpus reaches its bucket as a few rows.
* A bucket belongs to one task.  It reads its rows in order of their hash and chains the
  different texts that share a hash, comparing their bytes.
* The buckets are written to the shared folder, one sub-folder each.

Defined results for odd rows: a null text is an empty one, and all empty texts are equal;
of rows without an id, none is preferred; rows that repeat both id and text are all kept,
as nothing tells them apart; an empty table gives an empty result; further columns are
ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.llm.tables import read_table, staged
from fundlake.session import new_run_dir

BUCKET_KEYS = 200_000
#: Bits by which one pass over the hashes can deepen the directory.
PASS_BITS = 10


def normalised(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def bucket_starts(keys: DataFrame, capacity: int = BUCKET_KEYS) -> np.ndarray:
    """The directory for the distinct hashes in ``key``: each bucket's first hash.

    Every pass counts the hashes below the still overfull prefixes, ten bits deeper, and
    splits buckets from the top until they fit.
    """
    starts: list[int] = []
    open_prefixes, depth = [0], 0
    while open_prefixes:
        width = 63 - depth - PASS_BITS + 1
        # Hashes as unsigned numbers, shifted down to the prefix of this pass.
        cell = F.shiftrightunsigned("key", width)
        cells = keys.select(cell.alias("cell")).groupBy("cell").count()
        if depth:
            cells = cells.where(F.shiftrightunsigned("cell", PASS_BITS).isin(open_prefixes))
        loads: dict[int, np.ndarray] = {p: np.zeros(1 << PASS_BITS, np.int64) for p in open_prefixes}
        for row in cells.toLocalIterator():
            loads[row["cell"] >> PASS_BITS][row["cell"] & ((1 << PASS_BITS) - 1)] = row["count"]
        overfull = []
        for prefix, load in loads.items():
            parts = [(0, len(load))]
            while parts:
                low, high = parts.pop()
                if load[low:high].sum() > capacity and high - low > 1:
                    middle = (low + high) // 2
                    parts += [(low, middle), (middle, high)]
                elif load[low:high].sum() > capacity and width > PASS_BITS:
                    overfull.append(prefix << PASS_BITS | low)
                else:
                    starts.append((prefix << PASS_BITS | low) << width)
        open_prefixes, depth = overfull, depth + PASS_BITS
    return np.sort(np.array(starts, np.uint64))


def smallest(a, b):
    return b if a is None else a if b is None else min(a, b)


def chain_texts(rows: Iterable[tuple]) -> list[list]:
    """Groups of equal texts among (text, keep_id, copies) rows that share a hash."""
    chain: list[list] = []
    for text, keep, copies in rows:
        for group in chain:
            if group[0] == text:
                group[1:] = smallest(group[1], keep), group[2] + copies
                break
        else:
            chain.append([text, keep, copies])
    return chain


def build_index(docs: DataFrame, keys: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Groups (``key``, ``text_sha256``, ``keep_id``, ``group_size``) of the given hashes."""
    spark, id_type = docs.sparkSession, docs.schema[doc_id].dataType.simpleString()
    directory = bucket_starts(keys)
    rows = (docs.select(F.col(doc_id).alias("keep_id"), normalised(F.col(text)).alias("text"))
            .withColumn("key", F.xxhash64("text")).join(keys, "key", "left_semi")
            .select("key", "text", "keep_id"))

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups: dict[tuple, list] = {}
            for key, text, keep in zip(*(c.to_pylist() for c in batch.columns)):
                group = groups.setdefault((key, text), [keep, 0])
                group[:] = smallest(group[0], keep), group[1] + 1
            keys = np.array([k for k, _ in groups], np.int64)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.searchsorted(directory, keys.view(np.uint64), side="right") - 1, pa.int32()),
                pa.array(keys), pa.array([t for _, t in groups], pa.string()),
                pa.array([k for k, _ in groups.values()], batch.schema.field("keep_id").type),
                pa.array([n for _, n in groups.values()], pa.int64())],
                ["bucket", "key", "text", "keep_id", "copies"])

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Chain the texts of each hash; the rows arrive sorted by bucket and hash."""
        pending: list[list] = []
        place = None

        def table(done: list[tuple], id_field: pa.DataType) -> pa.RecordBatch:
            columns = list(zip(*done)) or [[]] * 5
            types = [pa.int32(), pa.int64(), pa.string(), id_field, pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                              ["bucket", "key", "text_sha256", "keep_id", "group_size"])

        def finished() -> list[tuple]:
            return [(*place, hashlib.sha256(t.encode()).hexdigest(), keep, n) for t, keep, n in pending]

        id_field = None
        for batch in batches:
            done, id_field = [], batch.schema.field("keep_id").type
            for bucket, key, text, keep, copies in zip(*(c.to_pylist() for c in batch.columns)):
                if (bucket, key) != place:
                    done += finished()
                    pending, place = [], (bucket, key)
                pending = chain_texts([*pending, (text, keep, copies)])
            yield table(done, id_field)
        if pending:
            yield table(finished(), id_field)

    owned = (rows.mapInArrow(combine, f"bucket int, key long, text string, keep_id {id_type}, copies long")
             .repartition("bucket").sortWithinPartitions("bucket", "key")
             .mapInArrow(own, f"bucket int, key long, text_sha256 string, keep_id {id_type}, group_size long"))
    path = new_run_dir(spark, "exact_dedup")
    owned.write.partitionBy("bucket").parquet(path)
    return spark.read.schema(owned.schema).parquet(path)


def group_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, the ``keep_id`` of its group (the smallest id),
    ``group_size``, whether it is ``kept``, and ``text_sha256`` of the normalised text."""
    whole = normalised(F.col(text))
    prints = staged(docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(whole).alias("key"),
                                F.sha2(whole, 256).alias("text_sha256")), "exact_dedup")
    repeated = staged(prints.groupBy("key").count().where("count > 1").select("key"), "exact_dedup")
    index = build_index(docs, repeated, doc_id, text).drop("bucket")
    return prints.join(index, ["key", "text_sha256"], "left").select(
        "doc_id",
        F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.when(F.col("group_size").isNull(), True).otherwise(
            F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        "text_sha256")


def duplicate_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of equal texts of every landed document."""
    return group_copies(read_table(spark, base_dir, "documents"))
