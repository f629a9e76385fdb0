"""Toxicity scores from a sparse linear model over hashed words.

Features are the distinct words, word stems (so that inflected forms count together), word
pairs and pairs with one word between them of a text, hashed to ``BUCKETS`` coordinates.  A logistic regression is trained by
FTRL-proximal: each coordinate has its own learning rate, which falls with the gradients it
has seen, and an L1 penalty keeps a coordinate at exactly zero until the evidence for it is
strong.  The few coordinates left are the whole model that goes to the executors.

The training sample has at most ``SAMPLE_ROWS`` labelled texts.

Defined results for odd rows: a null or empty text has no features and gets the score of
the bias alone; rows without a label are not learned from; with no labels at all every
score is 0; repeated rows are scored alike; an empty table gives an empty result; further
columns are kept.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.llm.samples import labelled_sample
from fundlake.llm.tables import read_table
from fundlake.llm.words import ALPHANUMERIC, distinct_per_text, in_batches, mix, split_words

BITS = 20
BUCKETS = 1 << BITS
SAMPLE_ROWS = 8000
STEM_BYTES = (4, 5)


def word_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Coordinates of all words, stems and pairs, with the number of their text, ascending."""
    words = split_words(texts, ALPHANUMERIC)
    h = words.hashes
    owner = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
    found = [h, *(mix(words.stems(size) + np.uint64(size)) for size in STEM_BYTES)]
    owners = [owner] * len(found)
    for gap in (1, 2):
        pairs = mix(h[:-gap] * np.uint64(2 * gap + 1) + (h[gap:] ^ np.uint64(gap)))
        same = owner[:-gap] == owner[gap:]
        found.append(pairs[same])
        owners.append(owner[:-gap][same])
    coordinates = (np.concatenate(found) >> np.uint64(64 - BITS)).astype(np.int32)
    owners = np.concatenate(owners)
    order = np.argsort(owners, kind="stable")
    return coordinates[order], owners[order]


@dataclass(frozen=True)
class ToxicityModel:
    """Non-zero ``weights`` of the ``coordinates``, and the ``bias``."""

    coordinates: np.ndarray
    weights: np.ndarray
    bias: float

    def dense(self) -> np.ndarray:
        table = np.zeros(BUCKETS, np.float32)
        table[self.coordinates] = self.weights
        return table


def fit_ftrl(features: list[np.ndarray], labels: np.ndarray, *, alpha: float = 0.3, beta: float = 1.0,
             l1: float = 10.0, l2: float = 0.1, epochs: int = 3, seed: int = 3) -> ToxicityModel:
    """Logistic regression on 0/1 features, one text after another.

    ``z`` and ``n`` are the gradient sums and squared gradient sums of each coordinate;
    the last coordinate is the bias and has no penalty.
    """
    z, n = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        w = -(z[at] - np.sign(z[at]) * l1) / ((beta + np.sqrt(n[at])) / alpha + l2)
        return np.where(np.abs(z[at]) <= l1, 0.0, w)

    def bias() -> float:
        return -z[-1] / ((beta + np.sqrt(n[-1])) / alpha)

    rng = np.random.default_rng(seed)
    for _ in range(epochs):
        for k in rng.permutation(len(features)):
            at = features[k]
            w = weights(at)
            error = 1 / (1 + np.exp(-np.clip(w.sum() + bias(), -35, 35))) - labels[k]
            grown = np.sqrt(n[at] + error * error)
            z[at] += error - (grown - np.sqrt(n[at])) / alpha * w
            n[at] += error * error
            b = bias()
            z[-1] += error - (np.sqrt(n[-1] + error * error) - np.sqrt(n[-1])) / alpha * b
            n[-1] += error * error
    w = weights(slice(0, BUCKETS))
    kept = np.flatnonzero(w)
    return ToxicityModel(kept.astype(np.int32), w[kept].astype(np.float32), float(bias()))


def train_toxicity_model(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                         label: str = "toxic", sample_rows: int = SAMPLE_ROWS) -> ToxicityModel | None:
    """A model learned from at most ``sample_rows`` labelled texts; None without any."""
    chosen = labelled_sample(labels, doc_id, label, sample_rows)

    @F.pandas_udf("binary")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([row.tobytes() for part in in_batches(texts)
                          for row in distinct_per_text(*word_features(part), len(part))])

    rows = (docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).dropna(subset=["doc_id"])
            .join(F.broadcast(chosen), "doc_id").select("doc_id", "label", features("text").alias("features"))
            .toPandas().sort_values(["doc_id", "features"]))
    if not len(rows):
        return None
    return fit_ftrl([np.frombuffer(f, np.int32) for f in rows["features"]], rows["label"].to_numpy(float))


def score_toxicity(docs: DataFrame, model: ToxicityModel | None, text: str = "text") -> DataFrame:
    """``docs`` with ``score``, the probability that the whole text is toxic."""
    if model is None:
        return docs.withColumn("score", F.lit(0.0))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        weights, totals = model.dense(), []
        for part in in_batches(texts):
            at, owner = word_features(part)
            used = np.flatnonzero(weights[at])
            # A feature counts once for a text, however often it occurs.
            pairs = np.unique(owner[used].astype(np.int64) << BITS | at[used])
            totals.append(np.bincount(pairs >> BITS, weights[pairs & (BUCKETS - 1)], minlength=len(part)))
        return pd.Series(1 / (1 + np.exp(-np.clip(np.concatenate(totals) + model.bias, -35, 35))))

    return docs.withColumn("score", score(text))


def held_out(doc_id: Column) -> Column:
    """A fifth of all ids, never learned from, on which accuracy can be measured."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """The toxicity of every landed document."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, base_dir, "labels").where(~held_out(F.col("doc_id")))
    scored = score_toxicity(docs, train_toxicity_model(docs, labels))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
