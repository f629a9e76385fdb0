"""Quality of documents, judged passage by passage.

A text is cut into passages of ``PASSAGE_WORDS`` words.  A passage is described by its style
and not by its topic: how often each sequence of three character shapes (letter, capital,
digit, space, each punctuation mark) occurs, and how many of its words repeat an earlier
neighbour.  One small network, trained on labels of whole documents, does the rest
(attention-based multiple-instance learning):

* an encoder turns each passage into a vector;
* gated attention gives each passage a weight, so that a few bad passages can decide;
* the weighted mean of the vectors gives the document's score.

All passages of a text are scored.  Training uses a sample of at most ``SAMPLE_ROWS`` labelled
texts, and of each text at most ``SAMPLE_PASSAGES`` passages, evenly spread.

Defined results for odd rows: a null or empty text, or one of white space, is one passage
without words; rows without a label are not learned from; with no labels at all every score
is 0; repeated rows are scored alike; an empty table gives an empty result; other columns are
not read, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.llm.samples import labelled_sample
from fundlake.llm.tables import read_table
from fundlake.llm.words import SPACED, in_batches, split_words

PASSAGE_WORDS = 60
SHAPE_BUCKETS = 509
FEATURES = SHAPE_BUCKETS + 3
SAMPLE_ROWS = 4000
SAMPLE_PASSAGES = 40
VECTOR, GATE = 24, 12
BATCH_BYTES = 1_000_000

#: Lower-case letters and bytes of other scripts, capitals, digits and white space are one
#: shape each; every other ASCII character is its own.
SHAPES = np.array([1 if b >= 128 or chr(b).islower() else 2 if chr(b).isupper() else 3 if chr(b).isdigit()
                   else 4 if chr(b).isspace() else b + 5 for b in range(256)], np.int32)


def passages(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A row of features for each passage, and the first passage of each text."""
    words = split_words(texts, SPACED)
    n_words = np.diff(words.bounds)
    n_passages = np.maximum(-(-n_words // PASSAGE_WORDS), 1)
    first = np.concatenate([[0], np.cumsum(n_passages)])
    text_of = np.repeat(np.arange(len(texts)), n_words)
    place = np.arange(len(text_of)) - words.bounds[:-1][text_of]
    passage = first[text_of] + place // PASSAGE_WORDS

    # Each byte belongs to the passage of the next word, and after the last word to the last passage.
    raw = np.frombuffer(b" ".join(texts) + b"   ", np.uint8)
    shape = SHAPES[raw]
    triple = (shape[:-2] * 17161 + shape[1:-1] * 131 + shape[2:]) % SHAPE_BUCKETS
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    text_at = np.repeat(np.arange(len(texts)), np.diff(text_ends, prepend=0))
    nearest = np.searchsorted(words.ends, np.arange(len(text_at)), side="right")
    owner = np.minimum(np.append(passage, first[-1])[nearest], first[text_at + 1] - 1)
    counts = np.bincount(owner * FEATURES + triple[:len(owner)], minlength=first[-1] * FEATURES).reshape(-1, FEATURES)
    found = np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)).astype(np.float32)

    size = np.maximum(np.bincount(passage, minlength=first[-1]), 1)
    for k in (1, 2):
        same = (words.hashes[k:] == words.hashes[:-k]) & (text_of[k:] == text_of[:-k])
        found[:, SHAPE_BUCKETS + k - 1] = np.bincount(passage[k:][same], minlength=first[-1]) / size
    found[:, -1] = np.bincount(passage, words.ends - words.starts, minlength=first[-1]) / size / 20
    return found, first[:-1]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass(frozen=True)
class QualityModel:
    """Weights of the encoder, of both attention gates and of the score."""

    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    score: np.ndarray
    bias: np.ndarray

    def forward(self, x: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        """Everything from passages ``x`` to the probability of each text."""
        sizes = np.diff(np.append(first, len(x)))
        vector = np.tanh(x @ self.encoder + self.encoder_bias)
        content, gate = np.tanh(vector @ self.content), sigmoid(vector @ self.gate)
        weight = (content * gate) @ self.attention
        weight = np.exp(weight - np.repeat(np.maximum.reduceat(weight, first), sizes))
        weight /= np.repeat(np.add.reduceat(weight, first), sizes)
        whole = np.add.reduceat(weight[:, None] * vector, first)
        return {"sizes": sizes, "vector": vector, "content": content, "gate": gate, "weight": weight,
                "whole": whole, "p": sigmoid(whole @ self.score + self.bias)}

    def gradients(self, x: np.ndarray, first: np.ndarray, target: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean log loss, in the order of the fields."""
        f = self.forward(x, first)
        error = (f["p"] - target) / len(target)
        to_whole = np.repeat(error[:, None] * self.score, f["sizes"], axis=0)
        use = (to_whole * f["vector"]).sum(axis=1)
        mean = np.repeat(np.add.reduceat(f["weight"] * use, first), f["sizes"])
        to_weight = (f["weight"] * (use - mean))[:, None]
        to_content = to_weight * self.attention * f["gate"] * (1 - f["content"] ** 2)
        to_gate = to_weight * self.attention * f["content"] * f["gate"] * (1 - f["gate"])
        to_vector = f["weight"][:, None] * to_whole + to_content @ self.content.T + to_gate @ self.gate.T
        to_vector *= 1 - f["vector"] ** 2
        return [x.T @ to_vector, to_vector.sum(axis=0), f["vector"].T @ to_content, f["vector"].T @ to_gate,
                (to_weight * f["content"] * f["gate"]).sum(axis=0), f["whole"].T @ error, error.sum(keepdims=True)]


def fit_quality_model(bags: list[np.ndarray], labels: np.ndarray, *, epochs: int = 40, batch: int = 64,
                      rate: float = 0.01, decay: float = 1e-4, seed: int = 7) -> QualityModel:
    """Train on the passages of each text by Adam."""
    rng = np.random.default_rng(seed)
    shapes = [(FEATURES, VECTOR), (VECTOR,), (VECTOR, GATE), (VECTOR, GATE), (GATE,), (VECTOR,), (1,)]
    weights = [(rng.normal(0, 1, s) / np.sqrt(s[0]) if len(s) > 1 or s[0] == GATE else np.zeros(s)).astype(np.float32)
               for s in shapes]
    mean, square, step = [np.zeros(s, np.float32) for s in shapes], [np.zeros(s, np.float32) for s in shapes], 0
    for epoch in range(epochs):
        for rows in np.array_split(rng.permutation(len(bags)), max(1, len(bags) // batch)):
            step += 1
            x = np.concatenate([bags[k] for k in rows])
            first = np.cumsum([0, *(len(bags[k]) for k in rows[:-1])])
            now = rate * (1 - epoch / epochs) * np.sqrt(1 - 0.999 ** step) / (1 - 0.9 ** step)
            for k, g in enumerate(QualityModel(*weights).gradients(x, first, labels[rows])):
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.999 * square[k] + 0.001 * g * g
                weights[k] = weights[k] * (1 - rate * decay) - now * mean[k] / (np.sqrt(square[k]) + 1e-8)
    return QualityModel(*(w.astype(np.float32) for w in weights))


def spread(x: np.ndarray, most: int) -> np.ndarray:
    """At most ``most`` rows of ``x``, evenly spread."""
    return x if len(x) <= most else x[np.linspace(0, len(x) - 1, most).astype(int)]


def passages_by_text(texts: list[bytes]) -> list[np.ndarray]:
    x, first = passages(texts)
    return np.split(x, first[1:])


def train_quality_model(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                        label: str = "quality", sample_rows: int = SAMPLE_ROWS) -> QualityModel | None:
    """A model learned from at most ``sample_rows`` labelled texts; None without any."""
    chosen = labelled_sample(labels, doc_id, label, sample_rows)

    @F.pandas_udf("binary")
    def describe(texts: pd.Series) -> pd.Series:
        return pd.Series([spread(x, SAMPLE_PASSAGES).astype(np.float16).tobytes()
                          for part in in_batches(texts, BATCH_BYTES) for x in passages_by_text(part)])

    rows = (docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
            .join(F.broadcast(chosen), "doc_id").limit(sample_rows)
            .select("doc_id", "label", describe("text").alias("passages")).toPandas().sort_values(["doc_id", "passages"]))
    if not len(rows):
        return None
    bags = [np.frombuffer(p, np.float16).reshape(-1, FEATURES).astype(np.float32) for p in rows["passages"]]
    return fit_quality_model(bags, rows["label"].to_numpy(np.float32))


def score_quality(docs: DataFrame, model: QualityModel | None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``score``, the probability that the text is good."""
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    if model is None:
        return rows.select("doc_id", F.lit(0.0).alias("score"))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.concatenate([model.forward(*passages(part))["p"] for part in in_batches(texts, BATCH_BYTES)]))

    return rows.select("doc_id", score("text").alias("score"))


def held_out(doc_id: Column) -> Column:
    """A quarter of all ids, never learned from, on which accuracy can be measured."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quality of every landed document."""
    docs = read_table(spark, base_dir, "documents")
    labels = read_table(spark, base_dir, "labels").where(~held_out(F.col("doc_id")))
    return score_quality(docs, train_quality_model(docs, labels)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"))
