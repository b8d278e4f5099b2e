"""Aligning the tokens of two tokenizers over the same texts.

A byte-level BPE vocabulary (A) and a piece vocabulary (B) cut a text at different places. Where
both have a token end, the text is cut into groups: the tokens of a group cover the same bytes.
Common ends are found by galloping: the shorter list of ends drives, and each of its ends is
searched in the longer list from a known earlier place, in doubling steps and then by halving.

The last tokens of a group end together and form a link. Of two tokens that end together the
shorter is the end of the longer, so there are at most as many different links as the entries
of both vocabularies have bytes (twice, as B also spells bytes), whatever the size of the
corpus. Their counts are therefore small enough to be broadcast.

Defined cases: null and empty texts, and texts that a vocabulary can't give back byte by byte,
have no tokens; control strings inside texts are plain text; every row stands for itself, also
where ids repeat or are null.
"""

from __future__ import annotations

import os
import posixpath
from collections.abc import Callable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding
from tokenizers import Tokenizer

from shoplens.llm.words import pieces
from shoplens.session import materialize
from shoplens.sources.tables import table_path

#: Text bytes that are tokenized at once.
PIECE_BYTES = 1 << 20
#: Ends are searched first at wide strides; those between start from the place found for the one before.
STRIDES = (4096, 512, 64, 8, 1)
#: Longer texts are left to the slower coder, whose split pattern takes white space of any length.
FAST_CHARS = 100_000

#: How byte-level vocabularies of this kind split a text into words.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

ALIGNED = "doc_id long, n_a long, n_b long, groups string, a_last array<int>, b_last array<int>"


class Vocabularies(NamedTuple):
    """Both tokenizers with the bytes of each entry; the first one in two forms that give the same ids."""

    first: Tokenizer
    fast: Encoding
    second: SentencePieceProcessor
    first_bytes: list[bytes]
    second_bytes: list[bytes]


def _byte_letters() -> dict[str, int]:
    """The letters by which byte-level vocabularies write bytes: visible Latin-1 characters stand for themselves,
    the other bytes follow in order from U+0100."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(0x100 + k): b for k, b in enumerate(hidden)}


def load_vocabularies(first: bytes, second: bytes) -> Vocabularies:
    """The tokenizers from the contents of their files. The ids of the first must follow the order of its merges."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
    a = Tokenizer.from_buffer(first)
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_proto=second)
    letters = _byte_letters()
    entries = [a.id_to_token(k) or "" for k in range(a.get_vocab_size())]
    spelled = [b.id_to_piece(k) for k in range(b.get_piece_size())]
    spelled_first = [bytes(letters[c] for c in x) for x in entries]
    special = a.get_added_tokens_decoder()
    ranks = {x: k for k, x in enumerate(spelled_first) if k not in special}
    return Vocabularies(
        a, Encoding("byte_level", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={}), b, spelled_first,
        [bytes([int(x[3:5], 16)]) if b.is_byte(k) else x.replace("▁", " ").encode() for k, x in enumerate(spelled)])


def gallop(ends: np.ndarray, wanted: np.ndarray, start: np.ndarray) -> np.ndarray:
    """For each ``wanted`` value the first place from its ``start`` on where the rising ``ends`` reach it (the last
    of them reaches all)."""
    low, high = start.copy(), start.copy()
    behind, step = np.flatnonzero(ends[high] < wanted), 1
    while len(behind):
        low[behind] = high[behind] + 1
        high[behind] = np.minimum(high[behind] + step, len(ends) - 1)
        behind, step = behind[ends[high[behind]] < wanted[behind]], 2 * step
    between = np.flatnonzero(low < high)
    while len(between):
        middle = (low[between] + high[between]) >> 1
        less = ends[middle] < wanted[between]
        low[between[less]] = middle[less] + 1
        high[between[~less]] = middle[~less]
        between = between[low[between] < high[between]]
    return low


def common_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places in ``a`` and in ``b`` of the values that both rising lists hold; both end with the same value."""
    if len(a) > len(b):
        return common_ends(b, a)[::-1]
    if not len(a):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    at, before = np.zeros(1, np.int64), len(a)
    for stride in STRIDES:
        ends = a[::stride]
        at, before = gallop(b, ends, np.repeat(at, -(-before // stride))[:len(ends)]), stride
    both = np.flatnonzero(b[at] == a)
    return both, at[both]


def _lists(rows: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """The values of all rows one after another, and where each row begins."""
    begin = np.concatenate([[0], np.cumsum([len(r) for r in rows], dtype=np.int64)])
    return np.fromiter(chain.from_iterable(rows), np.int64, begin[-1]), begin


def _encode(vocabularies: Vocabularies, texts: list[str | None]) -> tuple[list[list[int]], list[list[int]]]:
    """The token ids of each text in both vocabularies; none where the text doesn't come back."""
    at = [k for k, text in enumerate(texts) if text]
    some = [texts[k] for k in at]
    first, second = [[] for _ in texts], [[] for _ in texts]
    for k, text, b in zip(at, some, vocabularies.second.encode(some, num_threads=1) if some else []):
        if len(text) <= FAST_CHARS:
            a = vocabularies.fast.encode_ordinary(" " + text)
        else:
            a = vocabularies.first.encode(" " + text, add_special_tokens=False).ids
        whole = b" " + text.encode()
        if (b"".join(map(vocabularies.first_bytes.__getitem__, a)) == whole
                and b"".join(map(vocabularies.second_bytes.__getitem__, b)) == whole):
            first[k], second[k] = a, b
    return first, second


def _aligner(vocabularies: Vocabularies) -> Callable[[list[str | None]], list[pa.Array]]:
    """A function from texts to the last four columns of ``ALIGNED``."""
    sizes = [np.array([len(x) for x in entries]) for entries in vocabularies[3:]]
    # Each id before a comma, a bar and a semicolon.
    spelled = [f"{k}{mark}" for k in range(max(len(x) for x in sizes)) for mark in ",|;"]

    def align(texts: list[str | None]) -> list[pa.Array]:
        (a, a_begin), (b, b_begin) = map(_lists, _encode(vocabularies, texts))
        # Both cover the same bytes of all texts together, so one search serves all texts.
        a_last, b_last = common_ends(np.cumsum(sizes[0][a]), np.cumsum(sizes[1][b]))
        # A group's second ids are written after its first ones.
        a_mark, b_mark = a * 3, b * 3
        a_mark[a_last] += 1
        b_mark[b_last] += 2
        marks = np.zeros(len(a) + len(b), np.int64)
        a_group, b_group = np.diff(a_last, prepend=-1), np.diff(b_last, prepend=-1)
        marks[np.arange(len(a)) + np.repeat(b_last + 1 - b_group, a_group)] = a_mark
        marks[np.arange(len(b)) + np.repeat(a_last + 1, b_group)] = b_mark
        words, begin = [spelled[k] for k in marks.tolist()], (a_begin + b_begin).tolist()
        groups = pa.array(["".join(words[x:y])[:-1] for x, y in zip(begin, begin[1:])], pa.string())
        row = pa.array(np.searchsorted(a_last, a_begin), pa.int32())
        return [pa.array(np.diff(a_begin)), pa.array(np.diff(b_begin)), groups,
                pa.ListArray.from_arrays(row, pa.array(a[a_last], pa.int32())),
                pa.ListArray.from_arrays(row, pa.array(b[b_last], pa.int32()))]

    return align


def align_tokens(docs: DataFrame, first_path: str, second_path: str) -> DataFrame:
    """For every row of ``docs`` (``doc_id``, ``text``) its numbers of tokens in both vocabularies and their groups.

    ``first_path`` names a byte-level BPE file of the tokenizers library, which reads a space and the text;
    ``second_path`` a SentencePiece model, which adds that space itself. ``groups`` lists the token ids of each
    group, as in ``a1,a2|b1;a3|b2,b3``; ``a_last`` and ``b_last`` hold the last ids of each group, which are linked.
    """
    context, files = docs.sparkSession.sparkContext, []
    for path in (first_path, second_path):
        with open(path, "rb") as file:
            files.append(file.read())
    shared = context.broadcast(tuple(files))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align = _aligner(load_vocabularies(*shared.value))
        for piece in pieces(batches, "text", PIECE_BYTES):
            yield pa.RecordBatch.from_arrays([piece["doc_id"], *align(piece["text"].to_pylist())],
                                             ["doc_id", "n_a", "n_b", "groups", "a_last", "b_last"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, ALIGNED)


def count_links(aligned: DataFrame) -> DataFrame:
    """For every row of ``aligned`` (as :func:`align_tokens` returns it) its numbers of tokens, groups and links, how
    many links are the most frequent one of their second id, the counts of its links added up, and a digest of its
    groups (an empty string without tokens). A link's count is how often it occurs in all rows."""
    rows = materialize(aligned.selectExpr(
        "monotonically_increasing_id() AS row", "doc_id", "n_a", "n_b", "a_last", "b_last",
        "CAST(size(a_last) AS BIGINT) AS n_groups",
        "CASE WHEN groups = '' THEN '' ELSE sha2(groups, 256) END AS groups_sha256"), "aligned_tokens")
    links = rows.selectExpr("row", "b_last", "posexplode(a_last) AS (k, a)").selectExpr(
        "row", "shiftleft(CAST(a AS BIGINT), 32) + b_last[k] AS link")
    counts = links.groupBy("link").agg(F.expr("count(1) AS count")).selectExpr(
        "link", "count", "count = max(count) OVER (PARTITION BY link & 4294967295) AS best")
    # Bounded by the vocabularies, see above.
    scored = links.join(F.broadcast(counts), "link").groupBy("row").agg(
        F.expr("count_if(best) AS n_best"), F.expr("sum(count) AS count_sum"))
    return rows.join(scored, "row", "left").selectExpr(
        "doc_id", "n_a", "n_b", "n_groups", "n_groups AS n_links", "coalesce(n_best, 0) AS n_best",
        "coalesce(count_sum, 0) AS count_sum", "groups_sha256")


def document_token_links(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document with its tokens in a byte-level and a piece vocabulary, and how they line up.

    ``tokenizer_dir`` holds both vocabulary files; by default the environment variable TOKENIZER_DIR names it.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    aligned = align_tokens(spark.read.parquet(table_path(data_dir, "documents")),
                           posixpath.join(folder, "byte_bpe_50k.json"), posixpath.join(folder, "piece_bpe_32k.model"))
    return count_links(aligned)
