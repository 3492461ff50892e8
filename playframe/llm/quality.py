"""Document quality from labels of whole documents, by attention over their passages.

A document is a bag of passages.  Each passage is encoded from its hashed byte trigrams,
gated attention learns which passages tell a document's label, and the score comes from
the weighted mean of the encodings.  The model is fitted on a bounded sample of labelled
documents and then scores every passage of every document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PASSAGE_BYTES = 512
FEATURES = 512
HIDDEN = 24
SAMPLE_PER_CLASS = 1500
#: Of longer texts, this many passages from all parts are used in training; scores always use all.
TRAINING_PASSAGES = 128
EPOCHS = 25
PASSAGES_AT_ONCE = 2048


def passage_features(text: str | None) -> Iterator[np.ndarray]:
    """A row for each passage of the whole text: normalised trigram counts, and how varied they are.

    Rows come in blocks of up to ``PASSAGES_AT_ONCE``.  An empty text has one passage of zeros.
    """
    data = np.frombuffer((text or "").encode(), np.uint8)
    passages = max(1, -(-len(data) // PASSAGE_BYTES))
    if len(data) < 3:
        yield np.zeros((passages, FEATURES + 1), np.float32)
        return
    for low in range(0, passages, PASSAGES_AT_ONCE):
        high = min(passages, low + PASSAGES_AT_ONCE)
        own = data[low * PASSAGE_BYTES : high * PASSAGE_BYTES + 2].astype(np.uint32)
        codes = own[:-2] * np.uint32(0x9E3779B1) ^ own[1:-1] * np.uint32(0x85EBCA77) ^ own[2:] * np.uint32(0xC2B2AE3D)
        codes = (codes * np.uint32(0x27D4EB2F)) >> np.uint32(23)
        rows, out = np.arange(len(codes)) // PASSAGE_BYTES, np.empty((high - low, FEATURES + 1), np.float32)
        counts = np.bincount(rows * FEATURES + codes, minlength=(high - low) * FEATURES).reshape(-1, FEATURES)[: high - low]
        total = np.maximum(counts.sum(axis=1, keepdims=True), 1)
        out[:, :-1] = np.sqrt(counts / total)
        out[:, -1] = (counts > 0).sum(axis=1) / np.minimum(total[:, 0], FEATURES)
        yield out


def training_features(text: str | None) -> np.ndarray:
    """Up to ``TRAINING_PASSAGES`` passages, evenly spread over the whole text."""
    step = 1 + (max(1, -(-len((text or "").encode()) // PASSAGE_BYTES)) - 1) // TRAINING_PASSAGES
    return np.concatenate([block[-k * PASSAGES_AT_ONCE % step :: step] for k, block in enumerate(passage_features(text))])


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class PassageAttention:
    """Gated attention over passages: weights from tanh(V h) * sigmoid(U h), score from their weighted mean."""

    def __init__(self, prior: float = 0.5, seed: int = 7):
        draw = np.random.default_rng(seed)
        scale = lambda *shape: (draw.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        self.p = {
            "E": scale(FEATURES + 1, HIDDEN), "e": np.zeros(HIDDEN, np.float32), "V": scale(HIDDEN, HIDDEN), "U": scale(HIDDEN, HIDDEN),
            "w": np.zeros(HIDDEN, np.float32), "c": np.zeros(HIDDEN, np.float32), "b": np.float32(np.log(prior / (1 - prior))),
        }  # fmt: off

    def encode(self, x: np.ndarray) -> np.ndarray:
        return np.tanh(x @ self.p["E"] * 4 + self.p["e"])

    def score(self, text: str | None) -> float:
        """Probability that the document's label is 1."""
        h = np.concatenate([self.encode(x) for x in passage_features(text)])
        a = (np.tanh(h @ self.p["V"]) * _sigmoid(h @ self.p["U"])) @ self.p["w"]
        a = np.exp(a - a.max())
        return float(_sigmoid(a @ h / a.sum() @ self.p["c"] + self.p["b"]))

    def _gradients(self, x: np.ndarray, bag: np.ndarray, y: np.ndarray, weight: np.ndarray) -> dict:
        p, n = self.p, len(y)
        h = self.encode(x)
        t, s = np.tanh(h @ p["V"]), _sigmoid(h @ p["U"])
        a = (t * s) @ p["w"]
        top = np.full(n, -np.inf, np.float32)
        np.maximum.at(top, bag, a)
        a = np.exp(a - top[bag])
        a /= np.bincount(bag, a, n)[bag]
        z = np.zeros((n, HIDDEN))
        np.add.at(z, bag, a[:, None] * h)
        error = (_sigmoid(z @ p["c"] + p["b"]) - y) * weight / n
        dz = error[:, None] * p["c"]
        pull = (h * dz[bag]).sum(axis=1)
        da = a * (pull - np.bincount(bag, a * pull, n)[bag])
        dt, ds = da[:, None] * p["w"] * s * (1 - t * t), da[:, None] * p["w"] * t * s * (1 - s)
        dh = (a[:, None] * dz[bag] + dt @ p["V"].T + ds @ p["U"].T) * (1 - h * h)
        return {"E": x.T @ dh.astype(np.float32) * 4, "e": dh.sum(axis=0), "V": h.T @ dt, "U": h.T @ ds, "w": (t * s).T @ da, "c": z.T @ error, "b": error.sum()}

    def fit(self, documents: list[np.ndarray], labels: np.ndarray, epochs: int = EPOCHS, seed: int = 7) -> PassageAttention:
        """Adam on the log loss, both labels weighing the same."""
        draw, step = np.random.default_rng(seed), 0
        share = labels.mean()
        weight = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share))
        m, v = ({k: np.zeros_like(x, dtype=np.float64) for k, x in self.p.items()} for _ in range(2))
        for epoch in range(epochs):
            order = draw.permutation(len(documents))
            for low in range(0, len(order), 64):
                own, step = order[low : low + 64], step + 1
                bag = np.repeat(np.arange(len(own)), [len(documents[i]) for i in own])
                for k, g in self._gradients(np.concatenate([documents[i] for i in own]), bag, labels[own], weight[own]).items():
                    m[k], v[k] = 0.9 * m[k] + 0.1 * g, 0.999 * v[k] + 0.001 * g * g
                    rate = 0.005 * (1 - epoch / epochs)
                    self.p[k] = (self.p[k] - rate * (m[k] / (1 - 0.9**step)) / (np.sqrt(v[k] / (1 - 0.999**step)) + 1e-8)).astype(np.float32)
        return self


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from training: a third of all ids, by their checksum."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def fit_quality_model(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> PassageAttention:
    """Learn ``labels.quality`` (0 or 1) from texts that are not held out.

    Up to ``per_class`` documents of each label are drawn by the hash of their ids, so the
    sample is the same each time.  Each gives up to ``TRAINING_PASSAGES`` passages, which bounds
    what the driver holds.  Other labels than 0 and 1 are ignored, and of several
    labels for one document the highest counts.  Without documents of both labels, the
    model gives every text the share of label 1, or one half if there are no labels.
    """
    known = labels.where(~held_out() & F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.max("quality").alias("label"))
    drawn = [known.where(F.col("label") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for y in (0, 1)]
    sample = drawn[0].unionByName(drawn[1])

    @F.pandas_udf("binary")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([training_features(t).astype(np.float16).tobytes() for t in texts])

    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    rows = texts.join(F.broadcast(sample), "doc_id").select("doc_id", "label", features("text").alias("x")).collect()
    rows.sort(key=lambda r: r["doc_id"])
    y = np.array([r["label"] for r in rows], np.float32)
    if len(set(y.tolist())) < 2:
        return PassageAttention(prior=float(np.clip(y.mean() if len(y) else 0.5, 0.01, 0.99)))
    return PassageAttention().fit([np.frombuffer(r["x"], np.float16).reshape(-1, FEATURES + 1).astype(np.float32) for r in rows], y)


def quality_score(model: PassageAttention, text: str = "text"):
    """Column with the probability that a text has label 1; null texts score as empty ones."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype="float64")

    return score(F.col(text).cast("string"))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs``, scored from its text alone.

    Repeated rows get the same score each, rows without an id are scored but never trained on,
    null texts score as empty ones, and other columns are not read.
    """
    model = fit_quality_model(docs, labels)
    scored = docs.select("doc_id", held_out().alias("held_out"), quality_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def accepted(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs``, all columns, without the documents that the quality model rejects."""
    return docs.where(quality_score(fit_quality_model(docs, labels)) >= 0.5)
