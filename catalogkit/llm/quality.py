"""Quality scores from a support vector machine on naive Bayes features.

A text's features tell which runs of three bytes it holds. Each is scaled by the
log of how much commoner it is among good texts than among poor ones; on these
scaled indicators a linear classifier with hinge loss is fitted by dual
coordinate descent, and its margin is turned into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogkit.llm.corpus import remainder, table
from catalogkit.llm.labelled import fit_logistic, labelled_sample, probability

# Labelled texts that the classifier is fitted on; their features fit the driver.
FIT_ROWS = 8_000
FEATURE_BITS = 18
COST = 1.0
EPOCHS = 20
THRESHOLD = 0.3


def features(text: str) -> np.ndarray:
    """Hashed numbers of the three-byte runs that ``text`` holds, each once.

    The text is taken to stand between two line breaks, so every text has one.
    One more indicator tells the text's size together with how often its runs
    repeat, both in powers of two or finer: a text that says one thing again
    and again holds few different runs for its size.
    """
    b = np.frombuffer(b"\n" + text.encode() + b"\n\n", dtype=np.uint8).astype(np.uint32)
    runs = b[:-2] | b[1:-1] << 8 | b[2:] << 16
    held = np.zeros(1 << FEATURE_BITS, dtype=bool)
    held[(runs * np.uint32(2654435761)) >> np.uint32(32 - FEATURE_BITS)] = True
    distinct = np.count_nonzero(held)
    size, repeats = int(np.log2(len(runs))), int(4 * np.log2(len(runs) / distinct))
    held[size << 10 | min(repeats, 1023)] = True
    return np.flatnonzero(held).astype(np.int32)


class Model(NamedTuple):
    """``ratio``: class log-count ratio of each feature; ``weight``: the margin's
    weight of each scaled indicator; ``slope`` and ``constant`` of the probability."""

    ratio: np.ndarray
    weight: np.ndarray
    slope: float
    constant: float

    def margin(self, held: np.ndarray) -> float:
        ratio = self.ratio[held]
        return float(self.weight[held] @ ratio) / (float(np.sqrt(ratio @ ratio)) or 1.0)

    def score(self, text: str) -> float:
        return float(probability(self.slope * self.margin(features(text)) + self.constant))


def log_count_ratio(rows: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    counts = np.ones((2, 1 << FEATURE_BITS))
    for held, label in zip(rows, labels):
        counts[label, held] += 1
    shares = counts / counts.sum(1, keepdims=True)
    return np.log(shares[1] / shares[0])


def dual_coordinate_descent(rows: list[np.ndarray], labels: np.ndarray, ratio: np.ndarray,
                            cost: float = COST, epochs: int = EPOCHS) -> np.ndarray:
    """Weights of the hinge-loss classifier over unit vectors of scaled indicators."""
    order = np.random.default_rng(0)
    weight, alpha, sign = np.zeros(len(ratio)), np.zeros(len(rows)), np.where(labels == 1, 1.0, -1.0)
    scaled = [(x := ratio[held]) / (np.sqrt(x @ x) or 1.0) for held in rows]
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            slack = 1 - sign[i] * (weight[rows[i]] @ scaled[i])
            change = min(max(alpha[i] + slack, 0.0), cost) - alpha[i]
            if change:
                alpha[i] += change
                weight[rows[i]] += change * sign[i] * scaled[i]
    return weight


def fit(sample: DataFrame) -> Model:
    """Fit on rows (body, label, part) of a bounded sample; a tenth sets the probabilities.

    If the sample lacks one of the two labels, all texts score the share of
    label 1, a half for an empty sample.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [features(t.as_py()).tobytes() for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(held, pa.binary()), batch.column(1), batch.column(2)], names=["held", "label", "part"])

    collected = sample.mapInArrow(run, "held binary, label int, part int").collect()
    rows = [np.frombuffer(r["held"], dtype=np.int32) for r in collected]
    labels = np.array([r["label"] for r in collected], dtype=np.int64)
    flat = np.zeros(1 << FEATURE_BITS)
    if len(set(labels)) < 2:
        share = (labels.sum() + 0.5) / (len(labels) + 1)
        return Model(flat, flat, 0.0, float(np.log(share / (1 - share))))
    checked = np.array([r["part"] == 0 for r in collected])
    if len(set(labels[checked])) < 2 or len(set(labels[~checked])) < 2:
        checked = np.ones(len(labels), dtype=bool)
        learned = checked
    else:
        learned = ~checked
    own = [r for r, use in zip(rows, learned) if use]
    ratio = log_count_ratio(own, labels[learned])
    model = Model(ratio, dual_coordinate_descent(own, labels[learned], ratio), 1.0, 0.0)
    margins = np.array([model.margin(r) for r, use in zip(rows, checked) if use])
    slope, constant = fit_logistic(margins[:, None], labels[checked])
    return model._replace(slope=float(slope), constant=float(constant))


def score_quality(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (id, score), one per row of ``docs``: how likely the text is a good one.

    Null texts count as empty, and empty texts are scored. Rows that repeat, or
    lack an id, are scored like any other. Other columns of ``docs`` are
    ignored, whatever their names.
    """
    rows = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("body"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.score(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], names=[id_col, "score"])

    return rows.mapInArrow(run, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, score double")


def quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labelled ones."""
    docs, labels = table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels")
    held_out = remainder(F.col("doc_id"), 5) == 0
    model = fit(labelled_sample(docs, labels.where(~held_out), "quality", FIT_ROWS))
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
