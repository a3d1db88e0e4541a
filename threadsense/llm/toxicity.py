"""A toxicity classifier: logistic regression on hashed word n-grams and skip-grams, fitted by FTRL-proximal.

Each feature keeps its own learning rate, and an L1 penalty leaves most weights
at exactly zero, so what goes out for scoring is small. Features are words,
pairs of neighbouring words and pairs with one or two words between them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadsense.llm.batches import map_batches, small_batches
from threadsense.llm.words import PUNCTUATION, WordHasher, as_bytes, mix

BITS = 20
GAPS = (1, 2, 3)
_PAIR_SALT = np.uint64(0xC2B2AE3D27D4EB4F)


def features(words: np.ndarray) -> np.ndarray:
    """Places in the weight table of one text's features, with repeats."""
    parts = [words]
    for gap in GAPS:
        if len(words) > gap:
            parts.append(mix(words[:-gap] * _PAIR_SALT + words[gap:] + np.uint64(gap)))
    return (np.concatenate(parts) >> np.uint64(64 - BITS)).astype(np.int32)


def text_features(texts: list[bytes], hasher: WordHasher) -> Iterator[np.ndarray]:
    words, bounds = hasher.words(texts)
    for a, b in zip(bounds, bounds[1:], strict=False):
        yield features(words[a:b])


class Ftrl:
    """Follow the regularised leader, one example at a time, features present or not."""

    def __init__(self, rate: float = 1.0, smooth: float = 1.0, l1: float = 10.0, l2: float = 0.0):
        self.rate, self.smooth, self.l1, self.l2 = rate, smooth, l1, l2
        self.z, self.n = np.zeros(1 << BITS), np.zeros(1 << BITS)
        self.bias_z = self.bias_n = 0.0

    def weights(self, at: np.ndarray | slice) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        pull = np.sign(z) * self.l1 - z
        return np.where(np.abs(z) <= self.l1, 0.0, pull / ((self.smooth + np.sqrt(n)) / self.rate + self.l2))

    @property
    def bias(self) -> float:
        return -self.bias_z / ((self.smooth + self.bias_n ** 0.5) / self.rate)

    def learn(self, at: np.ndarray, label: int) -> None:
        w, bias = self.weights(at), self.bias
        error = 1 / (1 + np.exp(-np.clip(w.sum() + bias, -30, 30))) - label
        n = self.n[at]
        step = (np.sqrt(n + error * error) - np.sqrt(n)) / self.rate
        self.z[at] += error - step * w
        self.n[at] = n + error * error
        self.bias_z += error - ((self.bias_n + error * error) ** 0.5 - self.bias_n ** 0.5) / self.rate * bias
        self.bias_n += error * error


def fit(examples: DataFrame, max_rows: int = 20_000, passes: int = 3) -> dict[int, float]:
    """Non-zero weights by place, the bias at -1, from ``id``, ``text`` and ``label`` (0 or 1).

    One task learns from at most ``max_rows`` rows, those whose ids have the smallest
    hashes, in that order. Rows without a label take no part; with none left, the
    model is empty and scores every text 0.5.
    """
    def run(batches):
        hasher, rows = WordHasher(PUNCTUATION), []
        for batch in small_batches(batches, "text"):
            own = [np.unique(at) for at in text_features(as_bytes(batch.column("text")), hasher)]
            ends, held = np.cumsum([len(at) for at in own]), np.concatenate(own)  # one array to keep, not one for each text
            rows += [(order, label, held[end - len(at):end]) for order, label, at, end in zip(
                batch.column("order").to_pylist(), batch.column("label").to_pylist(), own, ends, strict=True)]
        rows.sort(key=lambda r: r[:2])
        model = Ftrl()
        for _ in range(passes):
            for _, label, at in rows:
                model.learn(at, label)
        weights = model.weights(slice(None))
        used = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array([-1, *used.tolist()], pa.int32()), pa.array([model.bias, *weights[used].tolist()])],
                                         names=["place", "weight"])

    rows = (examples.where(F.col("label").isin(0, 1))
            .select(F.xxhash64("id").alias("order"), F.col("text").cast("binary").alias("text"), F.col("label").cast("int").alias("label"))
            .orderBy("order").limit(max_rows))
    return dict(map(tuple, rows.coalesce(1).mapInArrow(run, "place int, weight double").collect()))


class Scorer:
    """Probabilities of label 1 from fitted weights."""

    def __init__(self, weights: dict[int, float]):
        self.weights, self.table = weights, None

    def scores(self, texts: list[bytes]) -> np.ndarray:
        if self.table is None:  # made in each task: the weights that are sent are few
            self.table, self.hasher = np.zeros(1 << BITS, np.float32), WordHasher(PUNCTUATION)
            places = [p for p in self.weights if p >= 0]
            self.table[places] = [self.weights[p] for p in places]
        sums = []
        for at in text_features(texts, self.hasher):
            sums.append(float(self.table[np.unique(at[self.table[at] != 0])].sum(dtype=float)))
        return 1 / (1 + np.exp(-np.clip(np.array(sums) + self.weights.get(-1, 0.0), -30, 30)))


def score(df: DataFrame, weights: dict[int, float], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: the id and ``score``, the probability of label 1.

    A null text counts as empty and has the score that no feature gives. Repeated rows
    are each scored. Other columns are ignored. Nothing is shuffled.
    """
    sent = df.sparkSession.sparkContext.broadcast(Scorer(weights))

    def run(batch):
        return {"id": batch.column("id"), "score": sent.value.scores(as_bytes(batch.column("text")))}

    rows = df.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return map_batches(rows, "text", run, f"id {kind}, score double").withColumnRenamed("id", id_column)


def labelled_texts(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> DataFrame:
    """``id``, ``text`` and ``label`` of at most ``max_rows`` labelled documents; few enough to send to every task.

    ``labels`` has ``doc_id`` and ``label``. Those with the smallest id hashes are taken.
    """
    chosen = labels.where(F.col("label").isin(0, 1) & F.col("doc_id").isNotNull()).orderBy(F.xxhash64("doc_id"), "label").limit(max_rows)
    return docs.select(F.col("doc_id").alias("id"), "text").join(F.broadcast(chosen.withColumnRenamed("doc_id", "id")), "id")
