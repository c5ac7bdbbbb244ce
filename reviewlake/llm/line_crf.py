"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. What a line looks like, together with the lines
before and after it, speaks for either state, and the chain carries that
evidence along the text. The forward-backward algorithm gives each line's
probability of being good; their mean, weighted by line length, is the
document's quality.

Only whole documents have labels, so in training all lines of a document take
its label. The field is fitted on the driver, on the line features of at most
``max_docs`` labelled documents; that number bounds what the driver receives.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.llm.texts import byte_texts, remainder_is
from reviewlake.sources.catalog import read_table

LETTERS, CAPITALS = string.ascii_letters.encode(), string.ascii_uppercase.encode()
SYMBOLS, DIGITS = b"#*$%&|<>", string.digits.encode()
FEATURES = 9


def line_features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Features (lines, 9) and lengths of the lines that have words; an empty text counts as one empty line."""
    rows, lengths, seen = [], [], set()
    for line in text.split(b"\n"):
        words = line.split()
        if not words:
            continue
        n, size = len(words), len(line)
        count = lambda chars: size - len(line.translate(None, chars))
        rows.append(
            (
                min(1.0, count(SYMBOLS) / n),
                min(1.0, line.count(b"!") / n),
                count(CAPITALS) / max(1, count(LETTERS)),
                count(DIGITS) / size,
                1 - len(set(words)) / n,
                float(line in seen),
                min(1.0, n / 100),
                min(1.0, size / n / 20),
                float(words[-1][-1:] in b".!?"),
            )
        )
        lengths.append(size)
        seen.add(line)
    if not rows:
        return np.zeros((1, FEATURES)), np.ones(1)
    return np.array(rows), np.array(lengths, float)


@dataclass
class LineCrf:
    """Weights of a line's features and its neighbours', and of the steps between the states bad (0) and good (1)."""

    weights: np.ndarray
    steps: np.ndarray

    @staticmethod
    def with_neighbours(features: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Each line's features, those of the lines before and after it in its document, and a constant."""
        starts = np.cumsum(sizes) - sizes
        before, after = np.roll(features, 1, axis=0), np.roll(features, -1, axis=0)
        before[starts] = 0
        after[starts + sizes - 1] = 0
        return np.hstack([features, before, after, np.ones((len(features), 1))])

    def marginals(self, inputs: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Forward-backward over many documents at once.

        ``sizes`` has each document's number of lines. Returns every line's
        probability of being good and the expected number of each step.
        """
        order = np.argsort(-sizes, kind="stable")
        starts, lines = (np.cumsum(sizes) - sizes)[order], sizes[order]
        scores = inputs @ self.weights
        own = np.stack([1 / (1 + np.exp(np.clip(scores, -500, 500))), 1 / (1 + np.exp(np.clip(-scores, -500, 500)))], axis=1) + 1e-300
        step = np.exp(self.steps)
        forward, backward = own.copy(), np.ones_like(own)
        longest = int(lines[0]) if len(lines) else 0
        going = [starts[: np.searchsorted(-lines, -t, side="left")] + t for t in range(longest)]
        for t in range(longest):
            at = going[t]
            if t:
                forward[at] *= forward[at - 1] @ step
            forward[at] /= forward[at].sum(axis=1, keepdims=True)
        expected = np.zeros((2, 2))
        for t in range(longest - 1, 0, -1):
            at = going[t]
            ahead = own[at] * backward[at]
            both = forward[at - 1][:, :, None] * step * ahead[:, None, :]
            expected += (both / both.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
            reached = ahead @ step.T
            backward[at - 1] = reached / reached.sum(axis=1, keepdims=True)
        joint = forward * backward
        return joint[:, 1] / joint.sum(axis=1), expected

    @classmethod
    def fitted(cls, features: np.ndarray, sizes: np.ndarray, good: np.ndarray, rounds: int = 150, penalty: float = 1e-3) -> LineCrf:
        """Maximum likelihood with a small penalty, by gradient steps of adaptive size.

        ``good`` has a 0 or 1 for each document. Every document counts alike.
        """
        inputs, states = cls.with_neighbours(features, sizes), np.repeat(good, sizes).astype(float)
        weight = np.repeat(1.0 / sizes, sizes)[:, None]
        model = cls(np.zeros(inputs.shape[1]), np.zeros((2, 2)))
        same = np.zeros((2, 2))
        np.add.at(same, (good, good), sizes - 1.0)
        slope, spread = np.zeros(inputs.shape[1] + 4), np.zeros(inputs.shape[1] + 4)
        for i in range(1, rounds + 1):
            likely, expected = model.marginals(inputs, sizes)
            gradient = np.concatenate(
                [
                    (inputs * weight).T @ (states - likely) / len(sizes) - penalty * model.weights,
                    ((same - expected) / len(inputs) - 0.1 * model.steps).ravel(),
                ]
            )
            slope, spread = 0.9 * slope + 0.1 * gradient, 0.99 * spread + 0.01 * gradient**2
            change = 0.2 * (slope / (1 - 0.9**i)) / (np.sqrt(spread / (1 - 0.99**i)) + 1e-9)
            model = cls(model.weights + change[:-4], model.steps + change[-4:].reshape(2, 2))
        return model

    def quality(self, texts: list[bytes]) -> np.ndarray:
        """The length-weighted mean probability of a good line, for every text."""
        if not texts:
            return np.zeros(0)
        features, lengths = zip(*map(line_features, texts))
        sizes = np.array([len(x) for x in lengths])
        good, _ = self.marginals(self.with_neighbours(np.vstack(features), sizes), sizes)
        starts, weights = np.cumsum(sizes) - sizes, np.concatenate(lengths)
        return np.clip(np.add.reduceat(good * weights, starts) / np.add.reduceat(weights, starts), 0, 1)


def learn_quality(docs: DataFrame, labels: DataFrame, max_docs: int = 4000) -> LineCrf:
    """A field fitted on up to ``max_docs`` random documents with a label.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``quality`` (0 or 1). Rows without a label or an id are left out. Without
    any labelled document, every line is as likely good as bad.
    """
    known = labels.where("quality IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", "quality")
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_docs)

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = [line_features(text)[0] for text in byte_texts(batch.column("text"))]
            yield pa.record_batch(
                [batch.column("quality").cast(pa.int32()), pa.array([x.astype("<f4").tobytes() for x in features], pa.binary())], names=["quality", "features"]
            )

    rows = docs.join(F.broadcast(chosen), "doc_id").select("quality", "text").mapInArrow(described, "quality int, features binary").collect()
    if not rows:
        return LineCrf(np.zeros(3 * FEATURES + 1), np.zeros((2, 2)))
    features = [np.frombuffer(row["features"], "<f4").reshape(-1, FEATURES).astype(float) for row in rows]
    return LineCrf.fitted(np.vstack(features), np.array([len(x) for x in features]), np.array([row["quality"] for row in rows]))


def quality_score(text: Column, model: LineCrf) -> Column:
    """Probability-like quality of ``text`` from 0 to 1; a null text is empty."""
    weights, steps = model.weights, model.steps

    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = LineCrf(weights, steps)
        for batch in batches:
            yield pa.array(own.quality(byte_texts(batch)), pa.float64())

    return F.arrow_udf(scored, "double")(text)


def run_line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, learned from labels that are not held out."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = remainder_is(F.col("doc_id"), 3, 1)
    model = learn_quality(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_score(docs["text"], model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
