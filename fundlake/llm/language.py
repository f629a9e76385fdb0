"""Language identification by averaged subword embeddings.

A text is lower-cased and cut into overlapping pieces of three and four bytes inside
words, word borders included.  Each piece is hashed to one of ``BUCKETS`` embeddings; the
text's vector is their average, and a linear softmax turns it into a probability for each
language.  Embeddings and softmax are trained together by stochastic gradient descent on a
bounded sample of labelled texts.  A fifth of the sample is kept back to calibrate the
probabilities, so a score of 0.5 means that the language is right half of the time; texts
below that are rejected.

The sample has at most ``SAMPLE_ROWS`` texts, about as many of each language, and reaches
the training process as piece counts of fixed size and not as text.

Defined results for odd rows: a null text or one without a letter gets ``und`` and score 0
and is rejected; rows without a language are not learned from; if no language can be
learned, texts with letters get ``und`` and score 0 but are not rejected; repeated rows are
judged alike; an empty table gives an empty result; further columns are kept,
except that ``lang_pred``, ``score`` and ``rejected`` are replaced.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.llm.samples import labelled_sample
from fundlake.llm.tables import columns_besides, read_table
from fundlake.llm.words import in_batches

UNKNOWN = "und"
BUCKETS = 4096
SAMPLE_ROWS = 4000
EMBEDDING = 16
MIN_SCORE = 0.5
#: Texts counted together: few enough that their bucket counts stay small.
BATCH_TEXTS = 200

#: ASCII letters stay; other ASCII characters are word borders.
LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 0 for b in range(256))


def piece_counts(texts: list[bytes]) -> np.ndarray:
    """How often each bucket's pieces occur in each lower-cased text."""
    data = np.frombuffer(b"\0" + b"\0".join(texts).translate(LETTERS) + b"\0\0\0", np.uint8).astype(np.uint32)
    owner = np.repeat(np.arange(len(texts), dtype=np.int64) * BUCKETS, [len(t) + 1 for t in texts])
    n = len(owner)
    inner = (data[1:n + 1] != 0)
    counts = np.zeros(len(texts) * BUCKETS, np.int64)
    triple = data[:n] | data[1:n + 1] << np.uint32(8) | data[2:n + 2] << np.uint32(16)
    fourth = triple | data[3:n + 3] << np.uint32(24)
    for pieces, usable in ((triple, inner), (fourth, inner & (data[2:n + 2] != 0))):
        at = np.flatnonzero(usable)
        bucket = (pieces[at] * np.uint32(2654435761)) >> np.uint32(32 - BUCKETS.bit_length() + 1)
        counts += np.bincount(owner[at] + bucket, minlength=len(counts))
    return counts.reshape(len(texts), BUCKETS)


@dataclass(frozen=True)
class LanguageModel:
    """Languages with each bucket's score for them; scores include the calibration."""

    languages: list[str]
    bucket_scores: np.ndarray
    bias: np.ndarray

    def probabilities(self, counts: np.ndarray) -> np.ndarray:
        average = counts @ self.bucket_scores / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        return softmax(average + self.bias)


def softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def fit_language_model(counts: np.ndarray, labels: list[str], epochs: int = 30, batch: int = 32,
                       rate: float = 2.0, seed: int = 5) -> LanguageModel | None:
    """Train on piece counts; None where there is no labelled text."""
    languages, target = np.unique(np.array(labels, dtype=object).astype(str), return_inverse=True)
    if not len(languages):
        return None
    rng = np.random.default_rng(seed)
    share = (counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)).astype(np.float32)
    kept_back = rng.permutation(len(share))[:len(share) // 5]
    train = np.setdiff1d(np.arange(len(share)), kept_back)
    embed = rng.normal(0, 0.3, (share.shape[1], EMBEDDING)).astype(np.float32)
    linear = rng.normal(0, 0.3, (EMBEDDING, len(languages))).astype(np.float32)
    bias = np.zeros(len(languages), np.float32)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for rows in np.array_split(rng.permutation(train), max(1, len(train) // batch)):
            x = share[rows]
            vector = x @ embed
            error = softmax(vector @ linear + bias)
            error[np.arange(len(rows)), target[rows]] -= 1
            error /= len(rows)
            to_embed = x.T @ (error @ linear.T)
            linear -= step * vector.T @ error
            bias -= step * error.sum(axis=0)
            # Averages over thousands of buckets are small, and so are their gradients.
            embed -= step * 50 * to_embed
    scores, scale = share @ (embed @ linear) + bias, 1.0
    if len(kept_back):
        def loss(s: float) -> float:
            p = softmax(scores[kept_back] * s)[np.arange(len(kept_back)), target[kept_back]]
            return -float(np.log(np.maximum(p, 1e-9)).mean())
        scale = min(np.geomspace(0.1, 10, 41), key=loss)
    return LanguageModel(list(languages), (embed @ linear * scale).astype(np.float32), bias * scale)


def train_language_model(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                         lang: str = "lang", sample_rows: int = SAMPLE_ROWS) -> LanguageModel | None:
    """A model learned from at most ``sample_rows`` rows of ``docs`` that have a language."""
    chosen = labelled_sample(docs, doc_id, lang, sample_rows, balanced=True)

    @F.pandas_udf("binary")
    def count(texts: pd.Series) -> pd.Series:
        return pd.Series([np.minimum(row, 65535).astype(np.uint16).tobytes()
                          for part in in_batches(texts, rows=BATCH_TEXTS) for row in piece_counts(part)])

    rows = (docs.where(F.col(lang).isNotNull()).select(F.col(doc_id).alias("doc_id"), F.lower(text).alias("text")).dropna()
            .join(F.broadcast(chosen), "doc_id").select("label", count("text").alias("counts")).toPandas())
    counts = np.frombuffer(b"".join(rows["counts"]), np.uint16).reshape(-1, BUCKETS)
    return fit_language_model(counts, list(rows["label"]))


def identify_language(docs: DataFrame, model: LanguageModel | None, text: str = "text",
                      min_score: float = MIN_SCORE) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and whether the text is ``rejected``."""
    has_letter = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    if model is None:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0), "rejected": ~has_letter})

    @F.pandas_udf("struct<lang:string,score:double>")
    def predict(texts: pd.Series) -> pd.DataFrame:
        best, score = [], []
        for part in in_batches(texts, rows=BATCH_TEXTS):
            p = model.probabilities(piece_counts(part))
            best.extend(model.languages[k] for k in p.argmax(axis=1))
            score.extend(p.max(axis=1).astype(float))
        return pd.DataFrame({"lang": best, "score": score})

    judged = docs.withColumn("_language", predict(F.lower(text))).withColumn("_letter", has_letter)
    return judged.select(
        *columns_besides(docs, "lang_pred", "score", "rejected"),
        F.when(F.col("_letter"), F.col("_language.lang")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(F.col("_letter"), F.col("_language.score")).otherwise(0.0).alias("score"),
        (~F.col("_letter") | (F.col("_language.score") < min_score)).alias("rejected"))


def held_out(doc_id: Column) -> Column:
    """A quarter of all ids, never learned from, on which accuracy can be measured."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def predicted_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The predicted language of every landed document."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text", "lang")
    model = train_language_model(docs.where(~held_out(F.col("doc_id"))))
    return identify_language(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
