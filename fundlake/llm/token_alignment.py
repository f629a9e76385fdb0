"""Which tokens of one tokenizer cover the same bytes as which tokens of another.

Every text, with a space before it, is tokenized by a byte-level BPE (A) and by a
sentencepiece model with byte fallback (B).  The decoded bytes of the tokens spell the text, so
their lengths give the exact cuts.  (The spans that both libraries can report count characters,
which several tokens can share, and cost more than the ids.)

* A *group* is the shortest run of bytes at whose ends both tokenizers end a token.
* A *link* is a pair of an A token and a B token that share a byte.
* The *count* of two token ids is how many links of the whole corpus join them.

Both tokenizers end a token before a space that follows a word, so a text is the sequence of
its words with the white space before them, and each distinct word is tokenized once for
many texts.  (The vocabulary of B is searched for pieces that break this; with such a piece,
texts are tokenized whole.)

Token ids are written once to the shared folder.  Counting reads them, and so does the last
pass, which looks up the most frequent id pairs (at most ``TABLE_PAIRS``) in a table that
every task holds; the links of all other pairs are joined with their counts.

Defined results for odd rows: a null or empty text, or one that B changes, has no tokens: all
counts are 0 and the digest is ''.  Strings that look like control tokens are ordinary text.
Repeated rows give repeated results, each counted; an empty table gives an empty result;
other columns are not read, whatever their names.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundlake.llm.tables import read_table, staged

#: Id pairs whose counts every task holds; 16 bytes each.
TABLE_PAIRS = 1 << 20
#: Words whose tokens a worker remembers; words, characters and tokens that it handles together.
KNOWN_WORDS = 200_000
WORDS_AT_ONCE = 10_000
BATCH_CHARS = 2_000_000
BATCH_TOKENS = 300_000
#: Texts, or their token lists, that a worker gets at once.
BATCH_TEXTS = 1_000

#: A word with the white space before it; the next one starts at a space after a visible character.
WORD = re.compile(r" \s*\S*(?:[^\S ]\s*\S*)*")
NOT_SPELLED = np.int32(-1).tobytes()
BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")


def byte_alphabet() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary: printable Latin-1
    characters stand for themselves, the other bytes for the characters from 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


class TokenizerPair:
    """Both tokenizers, the bytes of their tokens, and the words seen lately."""

    def __init__(self, byte_level_file: str, piece_file: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.a = Tokenizer.from_file(byte_level_file)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=piece_file)
        byte = byte_alphabet()
        names = self.a.get_vocab(with_added_tokens=False)
        self.a_bytes = [b""] * (max(names.values()) + 1)
        for name, k in names.items():
            self.a_bytes[k] = bytes(byte[c] for c in name)
        pieces = [self.b.id_to_piece(k) for k in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(m[1], 16)]) if self.b.is_byte(k) and (m := BYTE_PIECE.fullmatch(p))
                        else p.replace("▁", " ").encode() for k, p in enumerate(pieces)]
        self.a_sizes = np.array([len(x) for x in self.a_bytes])
        self.b_sizes = np.array([len(x) for x in self.b_bytes])
        # Each code as text: the id, and a comma or the mark that ends its side of a group.
        self.names = np.array([f"{k}{mark}" for k in range(max(len(self.a_bytes), len(self.b_bytes))) for mark in ",|,;"], object)
        self.by_word = not any(re.search("[^▁]▁", p) for p in pieces)
        self.known: dict[str, bytes] = {}
        self.met_again: set[str] = set()

    def align(self, texts: list[str]) -> dict[str, bytes]:
        """The groups of distinct texts that start with a space, as 32-bit codes.

        The tokens of A in a group come before those of B.  A code is four times the id, and
        one more for the last token of A or B in the group, and two more for tokens of B.
        The code is -1 where the tokens don't spell the text.
        """
        if not texts:
            return {}
        # Words can be tokenized in one go, unless white space at their end would join the next one.
        loose = [t for t in texts if not self.by_word or t[-1].isspace()]
        texts = [t for t in texts if self.by_word and not t[-1].isspace()] + loose
        runs = ["".join(texts[:len(texts) - len(loose)]), *loose]
        raw = "".join(texts).encode()
        text_ends = np.cumsum([len(t) for t in texts])
        byte_at = np.append(np.flatnonzero(np.frombuffer(raw, np.uint8) & 0xC0 != 0x80), len(raw))
        text_ends = byte_at[text_ends]

        in_a = self.a.encode_batch_fast(runs, add_special_tokens=False)
        in_b = self.b.encode([t[1:] for t in texts], out_type=int, num_threads=1)
        in_order_a, in_order_b = list(chain.from_iterable(e.ids for e in in_a)), list(chain.from_iterable(in_b))
        a, b = np.array(in_order_a, np.int32), np.array(in_order_b, np.int32)
        ends_a, ends_b = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        upto_a = np.searchsorted(ends_a, text_ends, side="right")
        upto_b = np.searchsorted(ends_b, text_ends, side="right")
        same = (b"".join(map(self.a_bytes.__getitem__, in_order_a)) == raw == b"".join(map(self.b_bytes.__getitem__, in_order_b))
                and (ends_a[upto_a - 1] == text_ends).all() and (ends_b[upto_b - 1] == text_ends).all())
        if not same:
            each = self.a.encode_batch_fast(texts, add_special_tokens=False)
            changed = {t for t, x, y in zip(texts, each, in_b)
                       if not b"".join(self.a_bytes[k] for k in x.ids) == t.encode() == b"".join(self.b_bytes[k] for k in y)}
            return self.align([t for t in texts if t not in changed]) | dict.fromkeys(changed, NOT_SPELLED)

        common = np.intersect1d(ends_a, ends_b, assume_unique=True)
        group_a, group_b = np.searchsorted(common, ends_a), np.searchsorted(common, ends_b)
        codes = np.concatenate([a * 4 + (common[group_a] == ends_a), b * 4 + 2 + (common[group_b] == ends_b)])
        raw = codes[np.argsort(np.concatenate([2 * group_a, 2 * group_b + 1]), kind="stable")].astype(np.int32).tobytes()
        cuts = (4 * (upto_a + upto_b)).tolist()
        return {text: raw[i:j] for text, i, j in zip(texts, [0, *cuts], cuts)}

    def forget(self) -> None:
        self.known, self.met_again = {}, set()

    def align_all(self, texts: list[str | None]) -> list[bytes]:
        """Like :meth:`align` for any texts, word by word; texts without tokens have no codes."""
        words = [WORD.findall(" " + t) if t and self.by_word else [" " + t] if t else [] for t in texts]
        used = set().union(*words)
        new = list(used - self.known.keys())
        self.met_again |= used & self.known.keys()
        if len(self.known) + len(new) > KNOWN_WORDS:
            # Most words of a corpus occur once; those met again are worth their memory.
            kept = self.met_again if len(self.met_again) <= KNOWN_WORDS // 2 else used & self.known.keys()
            self.known, self.met_again = {w: self.known[w] for w in kept}, set()
        for k in range(0, len(new), WORDS_AT_ONCE):
            self.known |= self.align(new[k:k + WORDS_AT_ONCE])
        found = []
        for text, own in zip(texts, words):
            codes = b"".join(map(self.known.__getitem__, own))
            if NOT_SPELLED in codes and (np.frombuffer(codes, np.int32) == -1).any():
                codes = self.align([" " + text])[" " + text].replace(NOT_SPELLED, b"")
            found.append(codes)
        return found


@lru_cache(maxsize=1)
def tokenizer_pair(byte_level_file: str, piece_file: str) -> TokenizerPair:
    """Loaded once in each worker process."""
    return TokenizerPair(byte_level_file, piece_file)


def slices(batch: pa.RecordBatch, sizes: pa.Array, limit: int) -> Iterator[pa.RecordBatch]:
    """Parts of ``batch`` whose rows have about ``limit`` in ``sizes`` together."""
    part = np.cumsum(pc.fill_null(sizes, 0).to_numpy(zero_copy_only=False).astype(np.int64)) // limit
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows] if batch.num_rows else []
    for start, end in zip(cuts, cuts[1:]):
        yield batch.slice(start, end - start)


def token_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slices of batches with the column ``a`` that have about ``BATCH_TOKENS`` tokens of A each."""
    for batch in batches:
        yield from slices(batch, pc.list_value_length(batch.column("a")), BATCH_TOKENS)


def batch_links(batch: pa.RecordBatch, pair: TokenizerPair) -> tuple[np.ndarray, np.ndarray]:
    """All links of a batch with the columns ``a`` and ``b``: the pair of ids as one number
    (B's id in the upper half), and how many links the texts up to each one have."""
    a, b = (batch.column(c).flatten().to_numpy() for c in "ab")
    ends_a, ends_b = np.cumsum(pair.a_sizes[a]), np.cumsum(pair.b_sizes[b])
    # Between two neighbouring cuts lies exactly one link.
    ends = np.sort(np.concatenate([ends_a, ends_b]), kind="stable")
    ends = ends[np.diff(ends, prepend=0) > 0]
    links = b[np.searchsorted(ends_b, ends)].astype(np.int64) << 32 | a[np.searchsorted(ends_a, ends)]
    tokens = np.cumsum(pc.list_value_length(batch.column("a")).to_numpy())
    text_ends = np.concatenate([[0], ends_a])[tokens]
    return links, np.searchsorted(ends, text_ends, side="right")


def per_text(values: np.ndarray, upto: np.ndarray) -> np.ndarray:
    """Sums of ``values`` for each text."""
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[upto], prepend=0)


def tokenized(docs: DataFrame, files: tuple[str, str], doc_id: str, text: str) -> DataFrame:
    """A row for each text: ``doc_id``, id lists ``a`` and ``b``, the groups' number and digest."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = tokenizer_pair(*files)
        for rows in (part for batch in batches for part in slices(batch, pc.binary_length(batch.column("text")), BATCH_CHARS)):
            found = pair.align_all(rows.column("text").to_pylist())
            codes = np.frombuffer(b"".join(found), np.int32)
            upto = np.cumsum([0, *(len(f) // 4 for f in found)])
            lists = []
            for own in (codes & 2 == 0, codes & 2 == 2):
                ends = np.concatenate([[0], np.cumsum(own)])[upto].astype(np.int32)
                lists.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(codes[own] >> 2)))
            groups = np.concatenate([[0], np.cumsum(codes & 3 == 3)])[upto]
            names = pair.names[codes].tolist()
            digests = [hashlib.sha256("".join(names[i:j])[:-1].encode()).hexdigest() if j > i else ""
                       for i, j in zip(upto.tolist(), upto[1:].tolist())]
            yield pa.RecordBatch.from_arrays([rows.column(0), *lists, pa.array(np.diff(groups)), pa.array(digests)],
                                             ["doc_id", "a", "b", "n_groups", "groups_sha256"])

    schema = T.StructType([T.StructField("doc_id", docs.schema[doc_id].dataType),
                           T.StructField("a", T.ArrayType(T.IntegerType())), T.StructField("b", T.ArrayType(T.IntegerType())),
                           T.StructField("n_groups", T.LongType()), T.StructField("groups_sha256", T.StringType())])
    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(run, schema)


def pair_counts(tokens: DataFrame, files: tuple[str, str]) -> DataFrame:
    """``pair`` and the number of its ``links`` in the whole corpus."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = tokenizer_pair(*files)
        pair.forget()  # all texts are tokenized by now
        for batch in token_batches(batches):
            found, n = np.unique(batch_links(batch, pair)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n.astype(np.int64))], ["pair", "links"])

    return tokens.select("a", "b").mapInArrow(run, "pair long, links long").groupBy("pair").agg(F.sum("links").alias("links"))


def frequent_pairs(counts: DataFrame, most: int) -> DataFrame:
    """The pairs with at least so many links that there are no more than ``most`` of them."""
    size = F.ceil(F.log2("links") * 4)
    sizes = counts.groupBy(size.alias("size")).agg(F.count("*").alias("n")).orderBy(F.desc("size")).collect()
    total = np.cumsum([r["n"] for r in sizes])
    least = next((r["size"] for r, n in zip(reversed(sizes), total[::-1]) if n <= most), None)
    return counts.where(F.lit(False) if least is None else size >= least)


def align_tokenizers(docs: DataFrame, byte_level_file: str, piece_file: str, doc_id: str = "doc_id",
                     text: str = "text", table_pairs: int = TABLE_PAIRS) -> DataFrame:
    """For each text: numbers of tokens, groups and links, how many links are the most
    frequent ones of their B id (``n_best``), the sum of their counts, and the groups' digest."""
    spark, files = docs.sparkSession, (byte_level_file, piece_file)
    tokens = staged(tokenized(docs, files, doc_id, text).withColumn("row", F.monotonically_increasing_id()),
                    "token_ids", BATCH_TEXTS)
    counts = staged(pair_counts(tokens, files), "token_pairs", BATCH_TEXTS)
    # At most one row for each id of B, and at most table_pairs pairs.
    best = counts.groupBy(F.shiftright("pair", 32).alias("b")).agg(F.max("links").alias("most")).toPandas()
    table = frequent_pairs(counts, table_pairs).toPandas().sort_values("pair")
    most = np.zeros(int(best["b"].max()) + 1 if len(best) else 1, np.int64)
    most[best["b"].to_numpy(np.int64)] = best["most"]
    held = spark.sparkContext.broadcast((table["pair"].to_numpy(np.int64), table["links"].to_numpy(np.int64), most))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = tokenizer_pair(*files)
        pairs, links, most = held.value
        for batch in token_batches(batches):
            found, upto = batch_links(batch, pair)
            at = np.minimum(np.searchsorted(pairs, found), max(len(pairs) - 1, 0))
            there = pairs[at] == found if len(pairs) else np.zeros(len(found), bool)
            n = np.where(there, links[at], 0) if len(pairs) else np.zeros(len(found), np.int64)
            rest = np.concatenate([[0], np.cumsum(~there)])[np.concatenate([[0], upto])].astype(np.int32)
            own = [batch.column(c) for c in ("row", "doc_id", "n_groups", "groups_sha256")]
            sizes = [pc.cast(pc.list_value_length(batch.column(c)), pa.int64()) for c in "ab"]
            yield pa.RecordBatch.from_arrays(
                [*own, *sizes, pa.array(per_text(there & (n == most[found >> 32]), upto)), pa.array(per_text(n, upto)),
                 pa.ListArray.from_arrays(pa.array(rest), pa.array(found[~there]))],
                ["row", "doc_id", "n_groups", "groups_sha256", "n_a", "n_b", "n_best", "count_sum", "rest"])

    schema = T.StructType([tokens.schema["row"], *(tokens.schema[c] for c in ("doc_id", "n_groups", "groups_sha256")),
                           *(T.StructField(c, T.LongType()) for c in ("n_a", "n_b", "n_best", "count_sum")),
                           T.StructField("rest", T.ArrayType(T.LongType()))])
    looked_up = staged(tokens.mapInArrow(run, schema), "token_links", BATCH_TEXTS)
    rest = (looked_up.select("row", F.explode("rest").alias("pair")).groupBy("row", "pair").agg(F.count("*").alias("n"))
            .join(counts, "pair")
            .join(F.broadcast(spark.createDataFrame(best.astype("int64"), "b long, most long")),
                  F.shiftright("pair", 32) == F.col("b"))
            .groupBy("row").agg(F.sum(F.when(F.col("links") == F.col("most"), F.col("n")).otherwise(0)).alias("more_best"),
                                F.sum(F.col("n") * F.col("links")).alias("more_sum")))
    return looked_up.join(rest, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", (F.col("n_a") + F.col("n_b") - F.col("n_groups")).alias("n_links"),
        (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more_sum", F.lit(0))).alias("count_sum"), "groups_sha256")


def tokenizer_alignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every landed document under the tokenizers of the folder that TOKENIZER_DIR names."""
    folder = os.environ["TOKENIZER_DIR"]
    return align_tokenizers(read_table(spark, base_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                            os.path.join(folder, "piece_bpe_32k.model"))
