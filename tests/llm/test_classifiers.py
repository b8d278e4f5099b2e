"""The text classifiers on a labelled folder: accuracy on the fold that they don't learn from."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from shoplens.llm import quality, toxicity


@pytest.mark.parametrize("job, label, least", [(quality.document_quality, "quality", 0.9),
                                               (toxicity.document_toxicity, "toxic", 0.9)])
def test_held_out_accuracy(spark, data_root, job, label, least):
    folder = os.path.join(data_root, "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", label)
    rows = job(spark, folder).join(labels, "doc_id").where("held_out").collect()
    assert sum(r.predicted == r[label] for r in rows) >= least * len(rows) > 50
    assert all(0 <= r.score <= 1 for r in rows)


def test_without_labels_every_text_gets_the_same_score(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None), (3, "")], "doc_id long, text string")
    none = docs.selectExpr("doc_id", "text", "1 AS label").limit(0)
    scores = {r.score for r in quality.quality_scores(docs, quality.fit(none, 0.0)).collect()}
    scores |= {r.score for r in toxicity.toxicity_scores(docs, toxicity.fit(docs, none, 0.0)).collect()}
    assert len(scores) <= 2 and all(0 <= s <= 1 for s in scores)


def test_blocks_leave_out_no_neighbour(spark):
    """The neighbours of each text against cosines with all examples. Texts are made up for the test."""
    rng = random.Random(6)
    rude = [f"rude{k}" for k in range(12)]
    rows = [(k, " ".join(rng.choices(rude if k % 2 else rude[:3] + ["nice", "calm", "plain"], k=rng.randrange(1, 9))), k % 2)
            for k in range(900)]
    sample = spark.createDataFrame(rows, "doc_id long, text string, label int")
    index = toxicity.fit(sample, sample, 0.5)
    whole = np.zeros((len(index.label), len(index.words)))
    for w in range(len(index.words)):
        entries = slice(index.begin[w, 0], index.begin[w, -1])
        whole[index.example[entries], w] = index.weight[entries]
    assert len(index.words) > 5 and whole.any(axis=1).sum() > 400
    for k in range(0, 900, 7):
        word = np.flatnonzero(whole[k])
        if len(word):
            ids, cosine = toxicity.nearest(index, word, whole[k, word])
            every = (whole @ whole[k]).round(12)
            want = np.lexsort((np.arange(len(every)), -every))[:toxicity.NEIGHBOURS]
            assert ids.tolist() == want[every[want] > 0].tolist() and np.allclose(cosine, every[ids])
