"""Bounded samples of labelled documents from which the text classifiers learn."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def held_out(fold: int, folds: int) -> str:
    """Whether a document belongs to the fold that is never learnt from."""
    return f"coalesce(crc32(encode(CAST(doc_id AS STRING), 'UTF-8')) % {folds} = {fold}, false)"


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, known: str, rows: int) -> tuple[DataFrame, float]:
    """``doc_id, text, label`` of at most ``rows`` labelled documents, up to half of them of each label, and the
    share of label 1 among all labelled rows.

    ``known`` is the condition under which a label may be used. Rows are drawn by a hash of their id; a document
    that is labelled both ways isn't used.
    """
    usable = (labels.where(f"{known} AND doc_id IS NOT NULL AND {label} IN (0, 1)").groupBy("doc_id")
              .agg(F.min(label).alias("label"), F.max(label).alias("other")).where("label = other"))
    share = usable.agg(F.avg("label")).first()[0]
    drawn = None
    for value in (0, 1):
        part = (usable.where(F.col("label") == value).select("doc_id", "label")
                .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows // 2))
        drawn = part if drawn is None else drawn.union(part)
    return docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id"), 0.0 if share is None else float(share)


def fit_logistic(value: np.ndarray, label: np.ndarray, share: float) -> tuple[float, float]:
    """Slope and offset that turn ``value`` into the chance of label 1, where a ``share`` of all rows has it."""
    ones = max(label.sum(), 1)
    weight = np.where(label == 1, max(share, 1e-6) / ones, (1 - share) / max(len(label) - ones, 1)) * len(label)
    x = np.stack([value, np.ones(len(value))], axis=1)
    # Targets a little inside 0 and 1 keep the slope finite where the labels are parted cleanly.
    target = np.where(label == 1, (ones + 1) / (ones + 2), 1 / (len(label) - label.sum() + 2))
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        bend = (x * (weight * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        w += np.clip(np.linalg.solve(bend, x.T @ (weight * (target - p)) - 1e-3 * w), -5, 5)
    return float(w[0]), float(w[1])


def logistic(value: np.ndarray, curve: tuple[float, float]) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(curve[0] * value + curve[1], -30, 30)))


def collect_features(sample: DataFrame, features, kind: type) -> tuple[list[np.ndarray], np.ndarray, list]:
    """The features of each sampled row (``features`` maps texts to one array a row), the labels and the ids."""
    def run(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["label"], pa.array([x.tobytes() for x in features(batch["text"])], pa.binary())],
                ["doc_id", "label", "features"])

    rows = (sample.selectExpr("CAST(doc_id AS BIGINT) AS doc_id", "CAST(label AS INT) AS label", "text")
            .mapInArrow(run, "doc_id long, label int, features binary").orderBy("doc_id", "features").toArrow())
    return ([np.frombuffer(x, kind) for x in rows["features"].to_pylist()],
            rows["label"].to_numpy().astype(np.int64), rows["doc_id"].to_pylist())
