"""Drawing a bounded sample of labelled rows, and turning margins into probabilities."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, fit_rows: int,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (body, label, part) of up to ``fit_rows`` labelled documents.

    The choice depends on the ids only. ``part`` runs from 0 to 9 and can set
    some rows apart to check a fit. Labels that are null are left out.
    """
    chosen = (labels.where(F.col(label).isNotNull() & F.col(id_col).isNotNull())
              .select(F.col(id_col).alias("id"), F.col(label).cast("int").alias("label")).dropDuplicates(["id"])
              .orderBy(F.xxhash64("id"), "id").limit(fit_rows))
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("body"))
    return (rows.join(F.broadcast(chosen), "id")
            .select("body", "label", F.pmod(F.xxhash64("id", F.lit("part")), F.lit(10)).cast("int").alias("part")))


def fit_logistic(features: np.ndarray, labels: np.ndarray, steps: int = 30, ridge: float = 1e-2) -> np.ndarray:
    """Weights of a logistic regression by Newton's method; the last one is the constant."""
    x = np.column_stack([features, np.ones(len(features))])
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = probability(x @ weights)
        curve = (x.T * (p * (1 - p))) @ x + ridge * np.eye(x.shape[1])
        weights = weights + np.linalg.solve(curve, x.T @ (labels - p) - ridge * weights)
    return weights


def probability(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
