"""Document quality by a factorisation machine over hashed words and text statistics.

A document is a set of features: its distinct words hashed into a fixed number
of slots, and statistics of its structure cut into steps. The model holds one
weight and one short vector per slot. The pairwise part of a score, the sum of
the inner products of all feature pairs, equals half of (square of the summed
vectors minus the sum of their squares), so scoring takes linear time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.llm.common import read, text_bytes

SLOTS = 1 << 16
FACTORS = 8
# Labelled documents the model is fitted on at most; more are sampled by a hash of their key.
TRAINING_ROWS = 6_000
STATISTIC_WEIGHT = 0.5

_NO_LETTERS = bytes(b for b in range(128) if not chr(b).isalpha())
_PUNCTUATION = bytes(b for b in range(33, 127) if not chr(b).isalnum())
_SENTENCE_MARKS = b".,;:!?'\"()-"


class Model(NamedTuple):
    bias: float
    weights: np.ndarray  # (SLOTS,)
    vectors: np.ndarray  # (SLOTS, FACTORS)


def features(text: bytes, n_chars: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Slots and values of one document; an empty text still has its statistics.

    ``n_chars`` is the length that came with the document, if any.
    """
    words = text.lower().split()
    distinct = set(words)
    n, size = max(len(words), 1), max(len(text), 1)
    lines = text.split(b"\n")
    marks = len(text) - len(text.translate(None, _PUNCTUATION))
    sentence = len(text) - len(text.translate(None, _SENTENCE_MARKS))
    statistics = (
        ("length", int(math.log2(size))),
        ("given length", -1 if n_chars is None else int(math.log2(max(n_chars, 1)))),
        ("distinct words", int(10 * len(distinct) / n) if n < 2000 else 10 + int(20 * len(distinct) / n)),
        ("word length", min(int(2 * size / n), 40)),
        ("letters", int(20 * len(text.translate(None, _NO_LETTERS)) / size)),
        ("symbols", min(int(50 * (marks - sentence) / size), 20)),
        ("sentence marks", min(int(50 * sentence / size), 20)),
        ("words a line", int(2 * math.log2(1 + n / len(lines)))),
        ("repeated lines", int(10 * (1 - len(set(lines)) / len(lines)))),
    )
    named = [crc32(f"{name}={value}".encode()) % SLOTS for name, value in statistics]
    slots = np.array(named + [crc32(w) % SLOTS for w in distinct], np.int32)
    values = np.full(len(slots), 0.5 / math.sqrt(max(len(distinct), 1)), np.float32)
    values[:len(named)] = STATISTIC_WEIGHT
    return slots, values


def _sums(model: Model, slots: np.ndarray, values: np.ndarray, starts: np.ndarray) -> tuple:
    """Each document's score before the logistic function, and its summed vector."""
    scaled = model.vectors[slots] * values[:, None]
    summed = np.add.reduceat(scaled, starts)
    squares = np.add.reduceat((scaled * scaled).sum(axis=1), starts)
    linear = np.add.reduceat(model.weights[slots] * values, starts)
    return model.bias + linear + 0.5 * ((summed * summed).sum(axis=1) - squares), summed


def _joined(rows: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    lengths = np.array([len(s) for s, _ in rows])
    return (np.concatenate([s for s, _ in rows]), np.concatenate([v for _, v in rows]),
            np.cumsum(lengths) - lengths)


def fit(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, epochs: int = 5,
        rate: float = 0.1, decay: float = 1e-5, seed: int = 7) -> Model:
    """Fit by AdaGrad on the logistic loss, in batches of 128 documents.

    Both labels weigh the same in total. With one label or no rows the model
    answers that label's probability, or one half.
    """
    labels = np.asarray(labels, np.float32)
    random = np.random.default_rng(seed)
    weights = np.zeros(SLOTS, np.float32)
    vectors = random.normal(0, 0.01, (SLOTS, FACTORS)).astype(np.float32)
    if not len(rows) or labels.min() == labels.max():
        return Model(0.0 if not len(rows) else float(labels[0] * 8 - 4), weights, vectors * 0)
    share = labels.mean()
    importance = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share)).astype(np.float32)
    bias, seen = 0.0, [np.full(SLOTS, 1e-6), np.full((SLOTS, FACTORS), 1e-6)]
    for _ in range(epochs):
        for batch in np.array_split(random.permutation(len(rows)), max(1, len(rows) // 128)):
            slots, values, starts = _joined([rows[i] for i in batch])
            raw, summed = _sums(Model(bias, weights, vectors), slots, values, starts)
            error = importance[batch] * (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels[batch]) / len(batch)
            of = np.repeat(np.arange(len(batch)), np.diff(np.append(starts, len(slots))))
            push = error[of] * values
            used, at = np.unique(slots, return_inverse=True)
            slope = np.bincount(at, push, len(used)) + decay * weights[used]
            seen[0][used] += slope ** 2
            weights[used] -= rate * slope / np.sqrt(seen[0][used])
            pull = push[:, None] * (summed[of] - vectors[slots] * values[:, None])
            for k in range(FACTORS):
                slope = np.bincount(at, pull[:, k], len(used)) + decay * vectors[used, k]
                seen[1][used, k] += slope ** 2
                vectors[used, k] -= 0.3 * rate * slope / np.sqrt(seen[1][used, k])
            bias -= rate * float(error.sum())
    return Model(bias, weights, vectors)


def predict(model: Model, rows: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Probability of label 1 for each document."""
    if not rows:
        return np.zeros(0)
    raw, _ = _sums(model, *_joined(rows))
    return 1 / (1 + np.exp(-np.clip(raw.astype(float), -30, 30)))


def _inputs(docs: DataFrame) -> list:
    length = F.col("n_chars").cast("long") if "n_chars" in docs.columns else F.lit(None).cast("long")
    return [text_bytes().alias("_text"), length.alias("_length")]


def _featurise(texts: pd.Series, lengths: pd.Series) -> list[tuple[np.ndarray, np.ndarray]]:
    return [features(t, None if pd.isna(n) else int(n)) for t, n in zip(texts, lengths)]


def train(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> Model:
    """Fit on at most ``max_rows`` labelled documents, chosen by a hash of their key.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1); rows where either is
    null and labels without a document are skipped. The sample's size does
    not grow with the corpus, so it is sent to every task and its features
    to the driver.
    """
    sample = (labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)").select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(max_rows))

    def sparse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = _featurise(b["_text"], b["_length"])
            yield pd.DataFrame({"doc_id": b["doc_id"], "quality": b["quality"],
                                "slots": [s.tobytes() for s, _ in rows],
                                "vals": [v.tobytes() for _, v in rows]})

    got = (docs.select("doc_id", *_inputs(docs)).join(F.broadcast(sample), "doc_id")
           .withColumn("doc_id", F.col("doc_id").cast("string"))
           .mapInPandas(sparse, "doc_id string, quality int, slots binary, vals binary")
           .toPandas().sort_values(["doc_id", "quality"]))
    rows = [(np.frombuffer(s, np.int32), np.frombuffer(v, np.float32)) for s, v in zip(got["slots"], got["vals"])]
    return fit(rows, got["quality"].to_numpy())


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``score``, the probability of good quality, in place of a column of that name.

    Null and empty texts are scored from their statistics alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scores(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, lengths in parts:
            out = [predict(shared.value, _featurise(texts[i:i + 256], lengths[i:i + 256]))
                   for i in range(0, len(texts), 256)]
            yield pd.Series(np.concatenate(out) if out else np.zeros(0))

    return docs.withColumn("score", scores(*_inputs(docs)))


def fold(key: str = "doc_id"):
    """The fold (0 to 2) a document belongs to; fold 1 is never trained on."""
    return F.crc32(F.col(key).cast("string")) % 3


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, from a model that has not seen fold 1's labels."""
    docs = read(spark, data_dir, "documents")
    model = train(docs, read(spark, data_dir, "labels").filter(fold() != 1))
    return score(docs, model).select(
        "doc_id", F.coalesce(fold() == 1, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
