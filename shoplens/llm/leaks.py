"""Finding benchmark questions and answers that leaked into a corpus.

Documents and benchmark items are normalised alike: A-Z becomes a-z, and words
are runs of digits, letters a-z and non-ASCII characters. A window is ten
consecutive words of an item; a shorter item is one window. One Aho-Corasick
automaton over all windows reads each document once, and the places it finds are
mapped back to the original text.

The benchmark travels to the tasks in blocks of bounded size, with an automaton
for each block, so a benchmark of any size works.

Defined cases: null and wordless texts have no words and no hits; a repeated
item id counts once; items without an id still mark words, but aren't listed.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.words import pieces
from shoplens.sources.tables import table_path

WINDOW = 10
#: Characters of windows in one automaton.
BLOCK_CHARS = 16 << 20

_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32
              for c in range(256))
_WORD = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")
LEAKS = ("doc_id long, n_words long, n_hit long, items array<string>, "
         "passages array<struct<begin: int, end: int>>")


def normalised(text: str | None) -> list[bytes]:
    """The words of a text, folded to lower case."""
    return (text or "").encode().translate(_FOLD).split()


def _blocks(benchmark: DataFrame, window: int) -> list:
    """Broadcast dictionaries from a window to the ids of its items."""
    context, out = benchmark.sparkSession.sparkContext, []
    block, size = defaultdict(set), 0
    for item, text in benchmark.selectExpr("cast(item_id AS string)", "text").toLocalIterator():
        words = normalised(text)
        for at in range(max(1, len(words) - window + 1) if words else 0):
            key = b" " + b" ".join(words[at:at + window]) + b" "
            size += len(key)
            block[key].add(item)
        if size > BLOCK_CHARS:
            out.append(context.broadcast(dict(block)))
            block, size = defaultdict(set), 0
    return out + [context.broadcast(dict(block))] if block else out


def _automaton(windows: dict[bytes, set]) -> ahocorasick.Automaton:
    out = ahocorasick.Automaton()
    for key, items in windows.items():
        out.add_word(key.decode("latin-1"), (key.count(b" ") - 1, items))
    out.make_automaton()
    return out


def _scan(blocks: list):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        only = _automaton(blocks[0].value) if len(blocks) == 1 else None
        for piece in pieces(batches, "text"):
            raw = piece["text"].cast(pa.binary()).to_pylist()
            texts = [b" " + b" ".join((x or b"").translate(_FOLD).split()) + b" " for x in raw]
            found = [[] for _ in raw]
            for block in blocks:
                automaton = only or _automaton(block.value)
                for k, text in enumerate(texts):
                    found[k] += automaton.iter(text.decode("latin-1"))
            rows = []
            for text, original, hits in zip(texts, raw, found):
                total = text.count(b" ") - 1 if len(text) > 2 else 0
                if not hits:
                    rows.append((total, 0, [], []))
                    continue
                gaps = np.flatnonzero(np.frombuffer(text, np.uint8) == 32)
                hit = np.zeros(total + 2, bool)
                for end, (length, _) in hits:
                    last = int(np.searchsorted(gaps, end))
                    hit[last - length + 1:last + 1] = True
                items = sorted({x for _, (_, items) in hits for x in items if x is not None})
                edges = np.flatnonzero(hit[1:] != hit[:-1]).reshape(-1, 2)
                places = [m.span() for m in _WORD.finditer(original.decode())]
                rows.append((total, int(hit.sum()), items,
                             [{"begin": places[a][0], "end": places[b - 1][1]} for a, b in edges.tolist()]))
            kinds = [pa.int64(), pa.int64(), pa.list_(pa.string()),
                     pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())]))]
            yield pa.RecordBatch.from_arrays(
                [piece["doc_id"]] + [pa.array(x, k) for x, k in zip(zip(*rows), kinds)],
                ["doc_id", "n_words", "n_hit", "items", "passages"])

    return run


def find_leaks(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """For every row of ``docs`` (``doc_id``, ``text``) what it shares with ``benchmark`` (``item_id``, ``text``).

    ``n_hit`` counts the words inside any window, ``items`` lists the ids of the
    items found as sorted strings, and ``passages`` holds the character ranges of
    the hits in the original text.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(_scan(_blocks(benchmark, window)), LEAKS)


def without_leaks(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The rows of ``docs`` that share no window with ``benchmark``, unchanged."""
    scan = _scan(_blocks(benchmark, window))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def rows() -> Iterator[pa.RecordBatch]:
            for piece in pieces(batches, "text"):
                held.append(piece)
                yield pa.RecordBatch.from_arrays([pa.nulls(piece.num_rows, pa.int64()), piece["text"]], ["doc_id", "text"])

        for found in scan(rows()):
            yield held.pop(0).filter(pa.array(found["n_hit"].to_numpy() == 0))

    return docs.mapInArrow(run, docs.schema)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its words, those shared with benchmark items, and a digest of these items."""
    leaks = find_leaks(spark.read.parquet(table_path(data_dir, "documents")),
                       spark.read.parquet(table_path(data_dir, "benchmark")))
    return leaks.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
