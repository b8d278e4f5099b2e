"""Scoring toxicity by the nearest labelled examples.

Texts and examples are TF-IDF vectors over the words, and beginnings of longer
words, that tell toxic examples from others. For each text the ``NEIGHBOURS`` examples with the highest cosine
are found exactly, and their labels vote, weighted by their cosine. A logistic
curve, fitted to votes on the examples themselves (each without its own), turns
votes into chances.

Examples are a bounded sample of labelled rows (``ROWS``). Their inverted lists
are cut into blocks, and the largest weight of a word in a block bounds what any
example there can score: a block is only read if its bound beats the
neighbours found so far. Document frequencies are counted over the whole corpus.

Defined cases: null and blank texts, and texts without a telling word, have no
neighbours and get the chance of a vote of zero; examples with equal cosines are
taken in order of their id; without examples of both labels every text scores
the share of label 1.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.examples import collect_features, fit_logistic, held_out, labelled_sample, logistic
from shoplens.llm.words import pieces, split_words
from shoplens.session import materialize
from shoplens.sources.tables import table_path

#: Most labelled rows that serve as examples.
ROWS = 6000
NEIGHBOURS = 15
BLOCK = 128
#: A word is telling if its rates in toxic and other examples differ by this many standard errors.
TELLING = 5.0
LEAST_EXAMPLES = 4
#: Bytes in the beginnings of words: related forms of a rare word share them.
BEGINNINGS = (4, 6)
FOLDS, HELD_OUT = 3, 1
TOXIC_FROM = 0.7

#: Letters, digits and non-ASCII characters make words.
_BETWEEN = bytes(c for c in range(128) if not chr(c).isalnum())


class Index(NamedTuple):
    """Inverted lists by word and block of examples, with the largest weight of each."""

    words: np.ndarray  # sorted codes
    idf: np.ndarray
    begin: np.ndarray  # of each word's list in each block
    example: np.ndarray
    weight: np.ndarray
    most: np.ndarray
    label: np.ndarray
    ids: np.ndarray
    curve: tuple[float, float]


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and code of each word and of its beginnings (code 0 where the word isn't longer by two bytes or more)."""
    words = split_words(pc.utf8_lower(texts), separators=_BETWEEN)
    terms = [words.code]
    for length in BEGINNINGS:
        long = np.flatnonzero(words.end - words.start >= length + 2)
        begin = np.zeros(len(long), np.uint64)
        for k in range(length):
            begin = begin << np.uint64(8) | words.data[words.start[long] + k]
        terms.append(np.zeros(len(words.code), np.uint64))
        terms[-1][long] = begin
    return np.repeat(words.row, len(terms)), np.stack(terms, axis=1).ravel()


def _telling(sample: DataFrame, ones: int, zeros: int) -> np.ndarray:
    """The sorted codes of words that are more frequent in toxic examples, of which there are ``ones``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            row, code = _terms(piece["text"])
            order = np.lexsort((row, code))
            row, code = row[order], code[order]
            new = np.append(True, (row[1:] != row[:-1]) | (code[1:] != code[:-1]))[:len(row)]
            code, first, total = np.unique(code[new], return_index=True, return_counts=True)
            toxic = np.add.reduceat(piece["label"].to_numpy()[row[new]], first) if len(first) else first
            yield pa.RecordBatch.from_arrays([pa.array(code.view(np.int64)), pa.array(toxic, pa.int64()), pa.array(total)],
                                             ["code", "toxic", "total"])

    counts = sample.select("label", "text").mapInArrow(run, "code long, toxic long, total long").groupBy("code").agg(
        F.sum("toxic").alias("toxic"), F.sum("total").alias("total"))
    rate, both = f"(total / {ones + zeros})", f"(1 / {ones} + 1 / {zeros})"
    telling = counts.where(f"code <> 0 AND total >= {LEAST_EXAMPLES} AND (toxic / {ones} - (total - toxic) / {zeros})"
                           f" / (sqrt({rate} * (1 - {rate}) * {both}) + 1e-12) >= {TELLING}")
    return np.sort(telling.select("code").toArrow()["code"].to_numpy().astype(np.int64).view(np.uint64))


def _known(code: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which codes are in ``words``, and where."""
    at = np.minimum(np.searchsorted(words, code), max(len(words) - 1, 0))
    own = words[at] == code if len(words) else np.zeros(len(code), bool)
    return own, at[own]


def _frequencies(docs: DataFrame, words: np.ndarray) -> np.ndarray:
    """In how many documents each word stands, and the number of documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(words) + 1, np.int64)
        for piece in pieces(batches, "text"):
            row, code = _terms(piece["text"])
            own, at = _known(code, words)
            total[:-1] += np.bincount(np.unique(row[own] * len(words) + at) % max(len(words), 1),
                                      minlength=len(words))
            total[-1] += piece.num_rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["word", "count"])

    counts = docs.select("text").mapInArrow(run, "word long, count long").groupBy("word").agg(
        F.sum("count").alias("count")).orderBy("word").toArrow()["count"].to_numpy()
    return counts if len(counts) else np.zeros(len(words) + 1, np.int64)


def _vector(at: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    word, count = np.unique(at, return_counts=True)
    weight = (1 + np.log(count)) * idf[word]
    return word, weight / np.sqrt(weight @ weight)


def nearest(index: Index, word: np.ndarray, weight: np.ndarray, leave: int = -1) -> tuple[np.ndarray, np.ndarray]:
    """The examples with the highest cosines, and these."""
    bound = weight @ index.most[word]
    order = np.argsort(-bound, kind="stable")
    order = order[bound[order] > 0]
    ids, cosine = np.zeros(0, np.int64), np.zeros(0)
    done, step = 0, 2
    while done < len(order) and not (len(ids) == NEIGHBOURS and bound[order[done]] < cosine[-1] - 1e-12):
        # The next blocks are read together, ever more of them.
        blocks = order[done:done + step]
        done, step = done + step, 2 * step
        begin = index.begin[word[:, None], blocks].ravel()
        size = index.begin[word[:, None], blocks + 1].ravel() - begin
        entry = np.arange(size.sum()) + np.repeat(begin - np.cumsum(size) + size, size)
        score = np.bincount(index.example[entry], np.repeat(np.repeat(weight, len(blocks)), size) * index.weight[entry],
                            len(index.label))
        found = np.flatnonzero(score > 0)
        found = found[found != leave]
        ids = np.append(ids, found)
        cosine = np.append(cosine, score[found])
        best = np.lexsort((ids, -cosine.round(12)))[:NEIGHBOURS]
        ids, cosine = ids[best], cosine[best]
    return ids, cosine


def _vote(index: Index, ids: np.ndarray, cosine: np.ndarray) -> float:
    return float(cosine @ index.label[ids]) / NEIGHBOURS


def _places(words: np.ndarray) -> Callable[[pa.Array], list[np.ndarray]]:
    """A function from texts to where their words are in ``words``, one array a text."""
    def find(texts: pa.Array) -> list[np.ndarray]:
        row, code = _terms(texts)
        own, at = _known(code, words)
        return np.split(at.astype(np.int32), np.cumsum(np.bincount(row[own], minlength=len(texts)))[:-1])

    return find


def fit(docs: DataFrame, sample: DataFrame, share: float) -> Index:
    """The index over ``sample`` (``doc_id``, ``text``, ``label``). Words are counted by Spark, so that only the
    telling ones of each example come to the driver, however long the texts are."""
    sample = materialize(sample.select("doc_id", F.col("label").cast("int").alias("label"), "text"), "examples")
    ones, zeros = sample.agg(F.expr("count_if(label = 1)"), F.expr("count_if(label = 0)")).first()
    both = ones > 0 and zeros > 0
    words = _telling(sample, ones, zeros) if both else np.zeros(0, np.uint64)
    rows, label, ids = collect_features(sample, _places(words), np.int32)
    counts = _frequencies(docs, words)
    idf = np.log((counts[-1] + 1) / (counts[:-1] + 1)) + 1
    blocks = -(-len(rows) // BLOCK)
    entries = [(w, k, x) for k, r in enumerate(rows) if len(r) for w, x in zip(*_vector(r, idf))]
    word, example, weight = (np.array(x) for x in zip(*entries)) if entries else (np.zeros(0, np.int64),) * 3
    place = word * blocks + example // BLOCK
    order = np.argsort(place * BLOCK + example % BLOCK)
    word, example, weight, place = word[order], example[order], weight[order], place[order]
    begin = np.searchsorted(place, np.arange(len(words) * blocks + 1))
    begin = begin[np.arange(len(words))[:, None] * blocks + np.arange(blocks + 1)] if len(words) else begin
    most = np.zeros(len(words) * blocks)
    np.maximum.at(most, place, weight)
    share = min(max(share, 1e-3), 1 - 1e-3)
    index = Index(words, idf, begin, example, weight, most.reshape(len(words), blocks), label, np.array(ids),
                  (0.0, float(np.log(share / (1 - share)))))
    if not both:
        return index
    votes = np.zeros(len(rows))
    for k, r in enumerate(rows):
        if len(r):
            votes[k] = _vote(index, *nearest(index, *_vector(r, idf), leave=k))
    return index._replace(curve=fit_logistic(votes, label, share))


def score_texts(index: Index, texts: pa.Array) -> tuple[np.ndarray, list[list[int]]]:
    """The chance that each text is toxic, and the examples that say so."""
    votes, evidence = np.zeros(len(texts)), [[] for _ in range(len(texts))]
    row, code = _terms(texts)
    own, at = _known(code, index.words)
    row = row[own]
    cuts = np.flatnonzero(np.diff(row)) + 1
    for part, k in zip(np.split(at, cuts), row[np.append(0, cuts)].tolist() if len(row) else []):
        ids, cosine = nearest(index, *_vector(part, index.idf))
        votes[k] = _vote(index, ids, cosine)
        evidence[k] = index.ids[ids].tolist()
    return logistic(votes, index.curve), evidence


def toxicity_scores(docs: DataFrame, index: Index) -> DataFrame:
    """``doc_id, score, evidence`` for every row of ``docs`` (``doc_id``, ``text``); ``evidence`` lists the
    nearest examples."""
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            score, evidence = score_texts(shared.value, piece["text"])
            yield pa.RecordBatch.from_arrays([piece["doc_id"], pa.array(score), pa.array(evidence, pa.list_(pa.int64()))],
                                             ["doc_id", "score", "evidence"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, score double, evidence array<long>")


def without_toxic(docs: DataFrame, index: Index, toxic_from: float = TOXIC_FROM) -> DataFrame:
    """The rows of ``docs`` whose text isn't toxic, unchanged. Texts without any near example stay."""
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            score, evidence = score_texts(shared.value, piece["text"])
            yield piece.filter(pa.array([x < toxic_from or not near for x, near in zip(score, evidence)], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the chance that it is toxic; one fold of the labels is never learnt from."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    out = held_out(HELD_OUT, FOLDS)
    sample = labelled_sample(docs, spark.read.parquet(table_path(data_dir, "labels")), "toxic", f"NOT {out}", ROWS)
    return toxicity_scores(docs, fit(docs, *sample)).selectExpr(
        "doc_id", f"{out} AS held_out", "score", f"CAST(score >= {TOXIC_FROM} AS INT) AS predicted", "evidence")
