"""Removing passages that already stand elsewhere in the corpus.

A window is ``width`` consecutive words of one document. Every word that lies in
a window whose word sequence also starts earlier (in a smaller document id, or
earlier in the same document) is removed, so that each passage stays once.

Windows are counted exactly, by buckets of minimisers: the smallest code among
the three-word runs of a window is its minimiser, and equal windows have equal
minimisers. Neighbouring windows mostly share theirs, so they travel to its
bucket together as one packed string, a few times the size of the text and not
``width`` times. Each task first settles the repeats among the rows it holds
and sends only the first of them: a passage that stands in a third of all
documents reaches its bucket once per piece of input and not once per document.

Defined cases: a null or blank text has no words; a text shorter than a window
is kept whole; rows that share an id count as one document, and places with the
same id and position aren't earlier than one another; rows without an id come
after all others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.words import mix, pieces, runs, split_words
from shoplens.sources.tables import table_path

WIDTH = 20
#: Words of the runs among which a window's minimiser is chosen.
SEED_WORDS = 3
#: Packed text that a task gathers before it hands rows to the shuffle.
FLUSH_BYTES = 24 << 20
_LAST_ID = (1 << 63) - 1

_PACKED = "bucket int, ids binary, keys binary, starts binary, counts binary, text binary"
_SPANS = "id long, key long, begin int, stop int"
_SPAN_SCHEMA = pa.schema([("id", pa.int64()), ("key", pa.int64()), ("begin", pa.int32()), ("stop", pa.int32())])


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    out, reach = values, 1
    while 2 * reach <= width:
        out, reach = np.minimum(out[:-reach], out[reach:]), 2 * reach
    return out if reach == width else np.minimum(out[:len(values) - width + 1], out[width - reach:])


def _repeated(code: np.ndarray, ids: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Which windows also start earlier; the windows come in order of id and start."""
    order = np.argsort(code, kind="stable")
    ordered = code[order]
    fresh = np.ones(len(code), bool)
    fresh[1:] = ordered[1:] != ordered[:-1]
    first = order[np.flatnonzero(fresh)][np.cumsum(fresh) - 1]
    out = np.zeros(len(code), bool)
    out[order] = (ids[first] != ids[order]) | (start[first] != start[order])
    return out


def _spans(row: np.ndarray, start: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows, begins and ends of the stretches of words that the windows cover."""
    fresh = np.ones(len(row), bool)
    fresh[1:] = (row[1:] != row[:-1]) | (start[1:] > start[:-1] + width)
    begin = np.flatnonzero(fresh)
    last = np.append(begin[1:], len(row))[:len(begin)] - 1
    return row[begin], start[begin], start[last] + width


def _pack(width: int, buckets: int):
    seeds = width - min(SEED_WORDS, width) + 1

    def flush(held: list) -> Iterator[pa.RecordBatch]:
        bucket, ids, keys, start, count = (np.concatenate([x[k] for x in held]) for k in range(5))
        texts = [t for x in held for t in x[5]]
        order = np.argsort(bucket, kind="stable")
        cuts = np.flatnonzero(np.diff(bucket[order])) + 1
        press = zstandard.ZstdCompressor(level=1)
        rows = []
        for part in np.split(order, cuts):
            rows.append((int(bucket[part[0]]), ids[part].tobytes(), keys[part].tobytes(), start[part].tobytes(),
                         count[part].tobytes(), press.compress(b" ".join([texts[i] for i in part.tolist()]))))
        yield _rows(rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for turn, piece in enumerate(pieces(batches, "text")):
            piece = piece.take(pa.array(np.argsort(piece["id"].to_numpy(), kind="stable")))
            ids, keys = piece["id"].to_numpy(), piece["key"].to_numpy()
            words = split_words(piece["text"])
            code, at = runs(words, width)
            if not len(at):
                continue
            row = words.row[at]
            start = (at - np.searchsorted(words.row, row)).astype(np.int32)
            seed = words.code.copy()
            for k in range(1, width - seeds + 1):
                seed[:-k] = seed[:-k] * np.uint64(0x9FB21C651E98DF25) + words.code[k:]
            least = _sliding_min(mix(seed), seeds)[at]
            again = _repeated(code, ids[row], start)
            if again.any():
                r, begin, stop = _spans(row[again], start[again], width)
                yield _rows([(turn % buckets, ids[r].tobytes(), keys[r].tobytes(), begin.astype(np.int32).tobytes(),
                              (stop - begin).astype(np.int32).tobytes(), None)])
            own = np.flatnonzero(~again)
            if not len(own):
                continue
            fresh = np.ones(len(own), bool)
            fresh[1:] = (np.diff(at[own]) != 1) | (np.diff(row[own]) != 0) | (np.diff(least[own]) != 0)
            begin = np.flatnonzero(fresh)
            last = np.append(begin[1:], len(own)) - 1
            a, b = at[own[begin]], at[own[last]] + width
            data = words.data.tobytes()
            texts = [data[i:j] for i, j in zip(words.start[a].tolist(), words.end[b - 1].tolist())]
            r = row[own[begin]]
            held.append(((least[own[begin]] % np.uint64(buckets)).astype(np.int32), ids[r], keys[r],
                         start[own[begin]], (b - a).astype(np.int32), texts))
            size += sum(map(len, texts))
            if size > FLUSH_BYTES:
                yield from flush(held)
                held, size = [], 0
        if held:
            yield from flush(held)

    return run


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int32()] + 5 * [pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows), kinds)],
                                      ["bucket", "ids", "keys", "starts", "counts", "text"])


def _sort_bucket(width: int):
    def run(table: pa.Table) -> pa.Table:
        def joined(name: str, kind: type, packed: bool) -> np.ndarray:
            return np.frombuffer(b"".join(x for x, t in zip(table[name].to_pylist(), full) if t == packed), kind)

        full = table["text"].is_valid().to_pylist()
        ids, keys, begin, count = (joined(n, k, False) for n, k in (
            ("ids", np.int64), ("keys", np.int64), ("starts", np.int32), ("counts", np.int32)))
        out = [(ids, keys, begin, begin + count)]
        if any(full):
            ids, keys, begin, count = (joined(n, k, True) for n, k in (
                ("ids", np.int64), ("keys", np.int64), ("starts", np.int32), ("counts", np.int32)))
            open_ = zstandard.ZstdDecompressor()
            text = b" ".join(open_.decompress(x) for x in table["text"].to_pylist() if x is not None)
            words = split_words(pa.array([text], pa.large_binary()))
            words = words._replace(row=np.repeat(np.arange(len(count)), count))
            code, at = runs(words, width)
            row = words.row[at]
            start = begin[row] + (at - np.searchsorted(words.row, row)).astype(np.int32)
            place = np.lexsort((begin, ids))  # of the packed strings; their windows follow in the same order
            rank = np.empty(len(place), np.int64)
            rank[place] = np.arange(len(place))
            order = np.argsort(rank[row], kind="stable")
            code, row, start = code[order], row[order], start[order]
            again = _repeated(code, ids[row], start)
            r, b, e = _spans(row[again], start[again], width)
            out.append((ids[r], keys[r], b.astype(np.int32), e.astype(np.int32)))
        return pa.Table.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out)], schema=_SPAN_SCHEMA)

    return run


def _keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, "text"):
        total, removed, kept = [], [], []
        for text, spans in zip(batch["text"].cast(pa.binary()).to_pylist(), batch["spans"].to_pylist()):
            words = (text or b"").split()
            total.append(len(words))
            if spans:
                stay = np.ones(len(words), bool)
                for span in spans:
                    stay[span["begin"]:span["stop"]] = False
                words = [words[k] for k in np.flatnonzero(stay).tolist()]
            removed.append(total[-1] - len(words))
            kept.append(b" ".join(words))
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
             pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "kept_text"])


def remove_repeats(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_text`` for every row of ``docs`` (``doc_id``, ``text``).

    ``kept_text`` holds the words that stay, joined by one space.
    """
    spark = docs.sparkSession
    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows = rows.select("*", F.coalesce("doc_id", F.lit(_LAST_ID)).alias("id"), F.xxhash64("text").alias("key"))
    packed = rows.select("id", "key", "text").mapInArrow(_pack(width, buckets), _PACKED)
    spans = (packed.groupBy("bucket").applyInArrow(_sort_bucket(width), _SPANS)
             .groupBy("id", "key").agg(F.collect_list(F.struct("begin", "stop")).alias("spans")))
    return (rows.join(spans, ["id", "key"], "left").select("doc_id", "text", "spans")
            .mapInArrow(_keep, "doc_id long, n_words long, n_removed long, kept_text string"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its words, the words removed as repeats and a digest of what stays."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed",
                                       F.sha2(F.col("kept_text"), 256).alias("kept_sha256"))
