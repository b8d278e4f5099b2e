"""Scoring the quality of texts with naive Bayes support vectors.

A text is the set of its words and word pairs, hashed into a table of fixed
size. Each indicator is scaled by the log ratio of its smoothed frequencies in
good and poor texts, and a linear model with hinge loss is fitted to the scaled
indicators by dual coordinate descent. Its margin becomes a chance by a logistic
curve, fitted to margins of rows that the model hasn't seen.

The model learns from a bounded sample of labelled rows (``ROWS``) and scores
every whole text.

Defined cases: null and blank texts have no indicators and score what the offset
gives; without labels of both kinds every text scores the share of label 1 (0.5
without any).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.examples import collect_features, fit_logistic, held_out, labelled_sample, logistic
from shoplens.llm.words import pieces, runs, split_words
from shoplens.sources.tables import table_path

#: Most labelled rows that the model is fitted to.
ROWS = 6000
SLOTS = 1 << 18
PASSES = 10
FOLDS, HELD_OUT = 5, 0
GOOD_FROM = 0.3


class Model(NamedTuple):
    weight: np.ndarray
    curve: tuple[float, float]


def indicators(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and slot of the distinct words and word pairs of each text."""
    words = split_words(texts)
    pair, at = runs(words, 2)
    row = np.append(words.row, words.row[at]).astype(np.int64)
    slot = (np.append(words.code, pair) % np.uint64(SLOTS)).astype(np.int64)
    return np.divmod(np.unique(row * SLOTS + slot), SLOTS)


def _by_row(texts: pa.Array) -> list[np.ndarray]:
    row, slot = indicators(texts)
    return np.split(slot.astype(np.int32), np.cumsum(np.bincount(row, minlength=len(texts)))[:-1])


def _margins(row: np.ndarray, slot: np.ndarray, weight: np.ndarray, rows: int) -> np.ndarray:
    """Mean weight of a text's indicators, so that long and short texts compare."""
    count = np.bincount(row, minlength=rows)
    return np.bincount(row, weight[slot], rows) / np.sqrt(np.maximum(count, 1))


def _descend(rows: list[np.ndarray], label: np.ndarray) -> np.ndarray:
    """Weights of the indicators: log-count ratios times the fitted support-vector weights."""
    good, poor = (np.bincount(np.concatenate([r for r, y in zip(rows, label) if y == k]), minlength=SLOTS) + 1.0
                  for k in (1, 0))
    ratio = np.log(good / good.sum()) - np.log(poor / poor.sum())
    sign = np.where(label == 1, 1.0, -1.0)
    scaled = [ratio[r] / np.sqrt(max(len(r), 1)) for r in rows]
    square = np.array([x @ x for x in scaled])
    dual, weight = np.zeros(len(rows)), np.zeros(SLOTS)
    order = np.random.Generator(np.random.PCG64(7))
    for _ in range(PASSES):
        for k in order.permutation(len(rows)).tolist():
            if square[k]:
                slope = sign[k] * (weight[rows[k]] @ scaled[k]) - 1
                new = min(max(dual[k] - slope / square[k], 0.0), 1.0)
                weight[rows[k]] += (new - dual[k]) * sign[k] * scaled[k]
                dual[k] = new
    return ratio * weight


def fit(sample: DataFrame, share: float) -> Model:
    rows, label, _ = collect_features(sample, _by_row, np.int32)
    if not 0 < label.sum() < len(label):
        share = min(max(share if len(label) else 0.5, 1e-3), 1 - 1e-3)
        return Model(np.zeros(SLOTS), (0.0, float(np.log(share / (1 - share)))))
    # Margins for the curve come from two halves that are each scored by the other's model.
    margin, half = np.zeros(len(label)), np.arange(len(label)) % 2
    for k in (0, 1):
        part = [r for r, h in zip(rows, half) if h != k]
        if 0 < label[half != k].sum() < len(part):
            weight = _descend(part, label[half != k])
            margin[half == k] = [weight[r].sum() / np.sqrt(max(len(r), 1)) for r, h in zip(rows, half) if h == k]
    return Model(_descend(rows, label), fit_logistic(margin, label, share))


def score_texts(model: Model, texts: pa.Array) -> np.ndarray:
    return logistic(_margins(*indicators(texts), model.weight, len(texts)), model.curve)


def quality_scores(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id, score`` for every row of ``docs`` (``doc_id``, ``text``): the chance that the text is good."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            yield pa.RecordBatch.from_arrays([piece["doc_id"], pa.array(score_texts(shared.value, piece["text"]))],
                                             ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, score double")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the chance that it is of good quality; one fold of the labels is never learnt from."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    out = held_out(HELD_OUT, FOLDS)
    model = fit(*labelled_sample(docs, spark.read.parquet(table_path(data_dir, "labels")), "quality", f"NOT {out}", ROWS))
    return quality_scores(docs, model).selectExpr("doc_id", f"{out} AS held_out", "score",
                                                  f"CAST(score >= {GOOD_FROM} AS INT) AS predicted")
