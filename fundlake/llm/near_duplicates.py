"""Near duplicates: an exact similarity join on word shingles.

Two texts are linked when the Jaccard similarity of their sets of five-word shingles is at
least ``THRESHOLD``.  The join orders all shingles from rare to common and indexes only a
prefix of each set.  Two similar sets share at least k shingles of their prefixes when
each prefix is k - 1 shingles longer than the shortest possible one.  Every text picks its
own k: a longer prefix costs more index entries but spares comparisons, and the better
choice follows from the estimated frequencies of its shingles.  A pair is compared when it
shares as many prefix shingles as the smaller k of the two asks for.

The frequencies come from a table of fixed size, in which hashes of shingles are counted.
They decide only order and k, never which texts are linked.

Groups of copies would give a pair for every two members.  Texts with equal sets are one
node, and the join first links the texts of each index entry to a few of them.
What remains for the full join are texts that share an entry but are not yet connected.

Defined results for odd rows: a null text, or one without words, has an empty set and no
links; a text with fewer than five words has one shingle, all its words; rows without an
id take part but name no component; repeated rows are linked; an empty table gives an
empty result; further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundlake.llm.components import connected_components
from fundlake.llm.tables import read_table, staged
from fundlake.llm.words import SPACED, distinct_per_text, in_batches, mix, split_words

SHINGLE_WORDS = 5
#: The threshold as a whole percentage, so that comparisons are exact.
THRESHOLD = 80
SKETCH_BITS = 20
SLICE_CELLS = 1 << 14
#: A comparison costs about as much as reading this many index entries.
COMPARISON_COST = 50
MAX_SHARED = 4
#: Entries of a shingle in more than this share of the texts are dealt to SALTS tasks.
COMMON_SHARE, SALTS = 0.005, 64
#: Nodes of each index entry that all its nodes are compared with first.
CENTRES = 3
PARITY_LONGS = 8


def shingle_sets(texts: list[bytes]) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    words = split_words(texts, SPACED)
    hashes, first = words.windows(SHINGLE_WORDS)
    owners = np.searchsorted(words.bounds, first, side="right") - 1
    sets = distinct_per_text(hashes, owners, len(texts))
    for k in np.flatnonzero(np.diff(words.bounds) < SHINGLE_WORDS):
        own = words.hashes[words.bounds[k]:words.bounds[k + 1]]
        if len(own):
            whole = np.uint64(len(own))
            for h in own:
                whole = mix(np.array([whole ^ h]))[0]
            sets[k] = np.array([whole])
    return sets


def count_shingles(docs: DataFrame, text: str) -> np.ndarray:
    """How many shingles fall into each cell of a table of fixed size."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cells = np.zeros(1 << SKETCH_BITS, np.int64)
        for batch in batches:
            for part in in_batches(batch.iloc[:, 0]):
                found = split_words(part, SPACED).windows(SHINGLE_WORDS)[0]
                cells += np.bincount(found >> np.uint64(64 - SKETCH_BITS), minlength=len(cells))
        slices = cells.reshape(-1, SLICE_CELLS)
        used = np.flatnonzero(slices.any(axis=1))
        yield pd.DataFrame({"slice": used, "counts": [slices[k].tobytes() for k in used]})

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, counts in zip(batch["slice"], batch["counts"]):
                totals[k] = totals.get(k, 0) + np.frombuffer(counts, np.int64)
        yield pd.DataFrame({"slice": list(totals), "counts": [c.tobytes() for c in totals.values()]})

    schema = "slice long, counts binary"
    table = np.zeros((1 << SKETCH_BITS) // SLICE_CELLS * SLICE_CELLS, np.int64).reshape(-1, SLICE_CELLS)
    for row in docs.select(text).mapInPandas(count, schema).repartition("slice").mapInPandas(add, schema).collect():
        table[row["slice"]] = np.frombuffer(row["counts"], np.int64)
    return table.reshape(-1)


def choose_prefix(shingles: np.ndarray, frequency: np.ndarray) -> tuple[np.ndarray, int]:
    """The prefix of a set, rarest first, and how many of its shingles a similar set must share."""
    n = len(shingles)
    least = -(-THRESHOLD * n // 100)
    order = np.lexsort((shingles, frequency))
    read = np.cumsum(frequency[order])
    shared = np.arange(1, min(MAX_SHARED, least) + 1)
    cost = read[n - least + shared - 1] * (1 + COMPARISON_COST / shared)
    k = int(np.argmin(cost)) + 1
    return shingles[order[:n - least + k]], k


def parity_bits(shingles: np.ndarray) -> np.ndarray:
    """For each of ``64 * PARITY_LONGS`` groups of hashes, whether the set has an odd number
    of them.  Two sets differ in at least as many shingles as in these bits."""
    groups = 64 * PARITY_LONGS
    odd = np.bincount((shingles % np.uint64(groups)).astype(np.int64), minlength=groups) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def index_entries(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Per document its set's size and key, and the prefix with each shingle's salt count.

    Within a batch of rows only the first of several equal sets carries its prefix.
    """
    cells = count_shingles(docs, text)
    # What an average cell holds is other shingles' noise.
    frequency = np.maximum(cells - int(np.median(cells)), 1).astype(np.float32)
    shared = docs.sparkSession.sparkContext.broadcast(frequency)
    common = max(2.0, COMMON_SHARE * docs.count())

    @F.pandas_udf("struct<n:int,node:long,needed:int,prefix:array<long>,common:array<boolean>,parity:array<long>>")
    def index(texts: pd.Series) -> pd.DataFrame:
        rows, seen = [], set()
        for part in in_batches(texts):
            for s in shingle_sets(part):
                if not len(s):
                    rows.append((0, *[None] * 5))
                    continue
                node = int(mix(np.array([np.bitwise_xor.reduce(mix(s)) + np.uint64(len(s))]))[0].view(np.int64))
                if node in seen:
                    rows.append((len(s), node, *[None] * 4))
                    continue
                seen.add(node)
                prefix, needed = choose_prefix(s, shared.value[s >> np.uint64(64 - SKETCH_BITS)])
                hot = shared.value[prefix >> np.uint64(64 - SKETCH_BITS)] > common
                rows.append((len(s), node, needed, prefix.view(np.int64), hot, parity_bits(s)))
        return pd.DataFrame(rows, columns=["n", "node", "needed", "prefix", "common", "parity"])

    return staged(docs.select(
        F.col(doc_id).alias("doc_id"), F.xxhash64(F.coalesce(text, F.lit(""))).alias("text_key"),
        index(text).alias("i")).select("doc_id", "text_key", "i.*"), "near_duplicates")


def shared_entries(indexed: DataFrame) -> DataFrame:
    """Index entries of shingles that several nodes have.

    An entry has the ``shingle``, its ``place`` in the node's prefix, the ``node``, its
    set's size ``n`` and ``needed``.  Entries of very common shingles are spread over
    several tasks and all taken to be shared.
    """
    entries = indexed.where("prefix IS NOT NULL").select(
        "node", "n", "needed", F.posexplode(F.arrays_zip("prefix", "common")).alias("place", "e")).select(
        F.col("e.prefix").alias("shingle"), "place", "node", "n", "needed",
        F.when(F.col("e.common"), F.pmod(F.col("node"), F.lit(SALTS)) + 1).otherwise(0).alias("salt"))
    along = Window.partitionBy("shingle", "salt")
    met = entries.withColumn("before", F.lag("node").over(along.orderBy("node"))).withColumns(
        {"low": F.min("node").over(along), "high": F.max("node").over(along)})
    return staged(met.where(~F.col("node").eqNullSafe(F.col("before")) & ((F.col("salt") > 0) | (F.col("low") < F.col("high"))))
                  .select("shingle", "place", "node", "n", "needed"), "near_duplicates")


def may_be_similar(a, b) -> Column:
    """Whether two entries of a shingle can belong to sets that are similar enough.

    ``a`` and ``b`` give an entry's columns by name.  The entries must be among the first
    ones that similar sets of these sizes share, and the parity bits may not differ in
    more places than such sets can.
    """
    overlap = F.ceil((a("n") + b("n")) * THRESHOLD / (100 + THRESHOLD) - 1e-9)
    spare = F.least(a("needed"), b("needed")) - overlap
    differing = sum((F.bit_count(F.get(a("parity"), F.lit(k)).bitwiseXOR(F.get(b("parity"), F.lit(k))))
                     for k in range(PARITY_LONGS)), F.lit(0))
    return ((a("place") < a("n") + spare) & (b("place") < b("n") + spare)
            & (differing <= a("n") + b("n") - 2 * overlap))


def similar_pairs(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of the node pairs (``a``, ``b``) whose texts are similar enough."""
    @F.pandas_udf("boolean")
    def similar(left: pd.Series, right: pd.Series) -> pd.Series:
        answers: list[bool] = []
        for a, b in zip(in_batches(left, rows=256, limit=1 << 62), in_batches(right, rows=256, limit=1 << 62)):
            for x, y in zip(shingle_sets(a), shingle_sets(b)):
                both = len(np.intersect1d(x, y, assume_unique=True))
                answers.append(both * 100 >= THRESHOLD * (len(x) + len(y) - both))
        return pd.Series(answers)

    left = texts.select(F.col("node").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("node").alias("b"), F.col("text").alias("text_b"))
    return staged(pairs.join(left, "a").join(right, "b")
                  .where(similar("text_a", "text_b")).select("a", "b"), "near_duplicates")


def star_pairs(entries: DataFrame) -> DataFrame:
    """Each entry's node with a few nodes of the same shingle, the same for all of them."""
    centres = entries.groupBy("shingle").agg(F.array_distinct(F.array(*[
        F.min(F.struct(F.xxhash64("node", F.lit(k)).alias("draw"), "node", "n", "needed", "place", "parity"))
        .dropFields("draw") for k in range(CENTRES)])).alias("centres"))
    partners = F.filter("centres", lambda c: (c["node"] != F.col("node")) & may_be_similar(F.col, c.getField))
    return (entries.join(centres, "shingle").select("node", F.explode(F.transform(partners, lambda c: c["node"])).alias("centre"))
            .select(F.least("node", "centre").alias("a"), F.greatest("node", "centre").alias("b")).distinct())


def remaining_pairs(entries: DataFrame) -> DataFrame:
    """All pairs of nodes in different components that share enough prefix shingles."""
    def side(name: str) -> DataFrame:
        return entries.select("shingle", *[F.col(c).alias(name + c) for c in (
            "component", "node", "n", "needed", "place", "parity")])

    met = side("a_").join(side("b_"), "shingle").where(
        (F.col("a_component") < F.col("b_component"))
        & may_be_similar(lambda c: F.col("a_" + c), lambda c: F.col("b_" + c)))
    return (met.groupBy(F.col("a_node").alias("a"), F.col("b_node").alias("b"))
            .agg(F.count("*").alias("shared"), F.min(F.least("a_needed", "b_needed")).alias("needed"))
            .where("shared >= needed").select("a", "b"))


def with_components(entries: DataFrame, edges: DataFrame) -> DataFrame:
    """``entries`` with each node's component, without the shingles of only one component."""
    named = entries.join(connected_components(edges), "node", "left") \
        .withColumn("component", F.coalesce("component", "node"))
    mixed = named.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")) \
        .where("low <> high").select("shingle")
    return staged(named.join(mixed, "shingle", "left_semi"), "near_duplicates")


def group_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest
    id that links lead to."""
    indexed = index_entries(docs, doc_id, text)
    entries = shared_entries(indexed)
    nodes = staged(indexed.where("parity IS NOT NULL").join(entries.select("node").distinct(), "node", "left_semi")
                   .groupBy("node").agg(F.min("text_key").alias("text_key"), F.min("parity").alias("parity")),
                   "near_duplicates")
    texts = staged(docs.select(F.xxhash64(F.coalesce(text, F.lit(""))).alias("text_key"), F.col(text).alias("text"))
                   .join(nodes.select("node", "text_key"), "text_key").dropDuplicates(["node"]).select("node", "text"),
                   "near_duplicates")
    entries = staged(entries.join(nodes.select("node", "parity"), "node"), "near_duplicates")
    edges = similar_pairs(star_pairs(entries), texts)
    edges = edges.union(similar_pairs(remaining_pairs(with_components(entries, edges)), texts))
    linked = indexed.select("doc_id", "n", "node").join(connected_components(edges), "node", "left")
    named = staged(linked.select("doc_id", "n", F.coalesce("component", "node").alias("group")), "near_duplicates")
    smallest = named.where("group IS NOT NULL").groupBy("group").agg(F.min("doc_id").alias("smallest"))
    return named.join(smallest, "group", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("smallest", "doc_id").alias("component_id"))


def near_duplicate_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-duplicate group of every landed document."""
    return group_near_duplicates(read_table(spark, base_dir, "documents"))
