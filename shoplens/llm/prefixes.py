"""The prefix tree of conversations: which openings they share, and what caching these would save.

Every distinct sequence of first turns is a node; its members are the conversations that begin
with it. Conversations are sorted by their turns, so the members of a node are neighbours, and
Spark deals the sorted rows into blocks. Inside a block the common prefix lengths (LCPs) of
neighbours go into a sparse table of range minimums, in which each candidate prefix finds how
far its members reach by binary search, all candidates at once. Counts over a subtree are then
differences of running totals.

A node that continues in a neighbouring block is counted in part by each of them and added up
afterwards. These are only the prefixes of a block's first and last row, so a very common
opening, or a conversation repeated very often, is spread over many tasks.

Defined cases: turns are taken in order of ``turn`` (null first), then ``role``; a null role or
text is empty; rows without ``conv_id`` belong to no conversation; turns are told apart by a
64-bit hash. One conversation is handled as a whole, as a hash and a number for each turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.session import materialize

#: Turns that one block holds, about.
BLOCK_TURNS = 100_000
#: Nodes over several blocks up to this number (about 100 MB) are broadcast to their children.
BROADCAST_MAX_NODES = 1_000_000

_COUNTS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_NODES = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
          "saved_tokens long, ends_sha256 string, path binary, parent_path binary, block long, ends string")
_TRIE = ["conv_id", "depth", "parent_conv_id", *_COUNTS, "ends_sha256"]
_NO_ENDS = hashlib.sha256().hexdigest()


def _conversations(turns: DataFrame, ids: DataFrame | None) -> DataFrame:
    """``conv_id`` with the hash and the number of words of each turn, in order."""
    rows = turns.selectExpr(
        "CAST(conv_id AS BIGINT) AS conv_id",
        r"""struct(turn, coalesce(role, '') AS role, xxhash64(coalesce(role, ''), coalesce(text, '')) AS code,
                   CAST(coalesce(regexp_count(text, '[^\\x20\\x09-\\x0D]+'), 0) AS BIGINT) AS words) AS said""")
    if ids is not None:
        rows = rows.unionByName(ids.selectExpr("CAST(conv_id AS BIGINT) AS conv_id"), allowMissingColumns=True)
    return (rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.expr("array_sort(collect_list(said)) AS said"))
            .selectExpr("conv_id", "said.code AS codes", "said.words AS words"))


def _blocks(conversations: DataFrame) -> DataFrame:
    """The conversations in sorted order, dealt into blocks; each block also gets its neighbours' nearest rows."""
    turns = conversations.agg(F.expr("coalesce(sum(size(codes) + 1), 0)")).first()[0]
    dealt = conversations.repartitionByRange(-(-turns // BLOCK_TURNS) or 1, "codes", "conv_id").sortWithinPartitions(
        "codes", "conv_id").selectExpr("monotonically_increasing_id() AS place", "*")
    dealt = materialize(dealt.selectExpr("shiftright(place, 33) AS block", "0 AS side", "*"), "sorted_conversations")
    # One row for each block.
    edges = dealt.groupBy("block").agg(F.min("codes").alias("first"), F.max("codes").alias("last")).selectExpr(
        "block", "lag(last) OVER (ORDER BY block) AS before", "lead(first) OVER (ORDER BY block) AS after")
    near = edges.selectExpr("block", "stack(2, -1, before, 1, after) AS (side, codes)").where("codes IS NOT NULL")
    return dealt.unionByName(near, allowMissingColumns=True)


def common_prefixes(codes: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """For all neighbouring rows the number of first codes that they share; row k is ``codes[begin[k]:begin[k + 1]]``."""
    least = np.minimum(np.diff(begin)[:-1], np.diff(begin)[1:])
    pair = np.repeat(np.arange(len(least)), least)
    step = np.arange(len(pair)) - np.repeat(np.cumsum(least) - least, least)
    differ = np.flatnonzero(codes[begin[pair] + step] != codes[begin[pair + 1] + step])
    out = least.copy()
    pairs, first = np.unique(pair[differ], return_index=True)
    out[pairs] = step[differ[first]]
    return out


class RangeMinimum:
    """A sparse table: minimums over all ranges whose length is a power of two."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while 2 << len(self.levels) - 1 <= len(values):
            last, half = self.levels[-1], 1 << len(self.levels) - 1
            self.levels.append(np.minimum(last[:-half], last[half:]))

    def over(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The minimum of each range, both ends included."""
        level = np.frexp(last - first + 1)[1] - 1
        out = np.empty(len(first), self.levels[0].dtype)
        for k, values in enumerate(self.levels):
            at = np.flatnonzero(level == k)
            out[at] = np.minimum(values[first[at]], values[last[at] + 1 - (1 << k)])
        return out

    def reach(self, row: np.ndarray, least: np.ndarray, back: bool) -> np.ndarray:
        """The farthest row before or after ``row`` up to which all neighbours share ``least`` codes; value k is
        shared by the rows k - 1 and k."""
        out = row.copy()
        for k in range(len(self.levels) - 1, -1, -1):
            start = out + 1 - (1 << k) if back else out + 1
            inside = (start >= 0) & (start < len(self.levels[k]))
            far = self.levels[k][np.where(inside, start, 0)] >= least
            out += np.where(inside & far, (-1 if back else 1) << k, 0)
        return out


def _total(values: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(values)])


def _paths(codes: np.ndarray, most: int) -> list[bytes]:
    """A digest of each prefix, from none to ``most`` codes."""
    digest = hashlib.blake2b(digest_size=16)
    out = [digest.digest()]
    for code in codes[:most]:
        digest.update(code.tobytes())
        out.append(digest.digest())
    return out


def _block_nodes(table: pa.Table) -> pa.Table:
    """The nodes of one block; those that neighbouring blocks share have a ``path`` and partial counts."""
    table = table.sort_by([("side", "ascending"), ("place", "ascending")]).combine_chunks()
    side, block = table["side"].to_numpy(), table["block"][0].as_py()
    lists = table["codes"].combine_chunks()
    begin, codes = lists.offsets.to_numpy().astype(np.int64), lists.values.to_numpy()
    shared = common_prefixes(codes, begin)
    before = int(shared[0]) if side[0] < 0 else -1
    after = int(shared[-1]) if side[-1] > 0 else -1
    own = slice(int(side[0] < 0), len(side) - int(side[-1] > 0))
    ids = table["conv_id"].to_numpy()[own].astype(np.int64)
    size, n = np.diff(begin)[own], len(ids)
    lcp = np.concatenate([[-1], shared[own.start:own.start + n - 1]])
    begin = begin[own.start:own.stop + 1]

    # A row is the first member of all its prefixes that are longer than what it shares with the row before.
    new = size - lcp
    node = _total(new)
    row = np.repeat(np.arange(n), new)
    depth = np.arange(len(row)) - (node[:-1] - lcp - 1)[row]
    table_of_lcps = RangeMinimum(lcp)
    last = table_of_lcps.reach(row, depth, back=False)
    above = table_of_lcps.reach(row, np.maximum(depth - 1, 0), back=True)
    parent = np.where(depth > 0, node[above] + depth - 1 - (lcp[above] + 1), -1)
    from_before, into_after = (row == 0) & (depth <= before), (last == n - 1) & (depth <= after)

    # Words of the first k turns of a row; those of new nodes count once, those of members each time.
    words = _total(pc.fill_null(table["words"].combine_chunks().slice(own.start, n).flatten(), 0).to_numpy())
    begin = begin - begin[0]

    def first_words(rows: np.ndarray, turns: np.ndarray) -> np.ndarray:
        return words[begin[rows] + turns] - words[begin[rows]]

    every = np.arange(n)
    all_words = first_words(every, size)
    members, new_words = _total(all_words), _total(all_words - first_words(every, np.maximum(lcp, 0)))
    skipped = np.maximum(depth - 1, 0)
    count = last - row + 1
    known = np.where(row == 0, np.maximum(skipped, max(before, 0)), skipped)
    once = new_words[last + 1] - new_words[row + 1] + all_words[row] - first_words(row, np.minimum(known, size[row]))
    saved = members[last + 1] - members[row] - count * first_words(row, skipped) - once
    leaf = _total(np.append(lcp[1:], after) < size)
    children = np.bincount(parent[(depth > 0) & ~from_before], minlength=len(row))
    smallest = RangeMinimum(ids).over(row, last)

    # Equal conversations end at the same node, in order of their ids.
    starts = np.flatnonzero(new > 0)
    texts = pc.binary_join(pa.ListArray.from_arrays(pa.array(np.append(starts, n), pa.int32()),
                                                    pa.array(ids).cast(pa.string())), ",").to_pylist()
    ends = dict(zip((node[starts + 1] - 1).tolist(), texts))
    path = [None] * len(row)
    for open_, at, most in ((from_before, 0, before), (into_after, n - 1, after)):
        digests = _paths(codes[lists.offsets[own.start + at].as_py():], most) if most >= 0 else []
        for k in np.flatnonzero(open_).tolist():
            path[k] = digests[depth[k]]
    upper = [path[p] if p >= 0 else None for p in parent.tolist()]
    digest = [_NO_ENDS] * len(row)
    for k, text in ends.items():
        if path[k] is None:
            digest[k] = hashlib.sha256(text.encode()).hexdigest()
    unknown = (parent < 0) | np.array([x is not None for x in upper])
    return pa.table({
        "conv_id": smallest, "depth": depth, "parent_conv_id": pa.array(smallest[parent], mask=unknown),
        "n_convs": count, "n_children": children, "n_leaves": leaf[last + 1] - leaf[row], "saved_tokens": saved,
        "ends_sha256": digest, "path": pa.array(path, pa.binary()), "parent_path": pa.array(upper, pa.binary()),
        "block": np.full(len(row), block, np.int64),
        "ends": pa.array([ends.get(k) if p is not None else None for k, p in enumerate(path)], pa.string())})


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes added up over their blocks. Rows come by path and block; a node's ends are digested as they pass."""
    node, digest, any_end = None, hashlib.sha256(), False
    for batch in batches:
        done = []
        for part in batch.to_pylist():
            if node is None or part["path"] != node["path"]:
                if node is not None:
                    done.append({**node, "ends_sha256": digest.hexdigest()})
                node, digest, any_end = {**part, "ends": None}, hashlib.sha256(), False
            else:
                node["conv_id"] = min(node["conv_id"], part["conv_id"])
                for name in _COUNTS:
                    node[name] += part[name]
            if part["ends"] is not None:
                digest.update(("," * any_end + part["ends"]).encode())
                any_end = True
        yield pa.RecordBatch.from_pylist(done, batch.schema)
    if node is not None:
        yield pa.RecordBatch.from_pylist([{**node, "ends_sha256": digest.hexdigest()}], batch.schema)


def prefix_tree(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One row for each node of the prefix tree of the conversations in ``turns`` (``conv_id``, ``turn``, ``role``,
    ``text``); ``ids`` may name further conversations (``conv_id``) that have no turns.

    A node is known by ``conv_id``, its smallest member, and ``depth``, its number of turns; the root has none.
    ``parent_conv_id`` names its parent in the same way. ``n_convs`` counts members, ``n_children`` children and
    ``n_leaves`` the childless nodes at or below it. ``saved_tokens`` adds up the words of the last turn of each
    node at or below it, for all members but one: what need not be read again. ``ends_sha256`` is the digest of
    the ids of members without further turns, ascending and joined by commas; the list itself has no size bound.
    """
    nodes = materialize(_blocks(_conversations(turns, ids)).groupBy("block").applyInArrow(_block_nodes, _NODES),
                        "prefix_nodes")
    wide = nodes.where("path IS NOT NULL").repartition("path").sortWithinPartitions("path", "block")
    wide = materialize(wide.mapInArrow(_merged, _NODES), "wide_prefix_nodes")
    whole = nodes.where("path IS NULL").unionByName(wide)
    above = wide.selectExpr("path AS parent_path", "conv_id AS above")
    if wide.count() <= BROADCAST_MAX_NODES:
        above = F.broadcast(above)
    below = whole.where("parent_path IS NOT NULL").join(above, "parent_path").withColumn("parent_conv_id", F.col("above"))
    return whole.where("parent_path IS NULL").select(_TRIE).unionByName(below.select(_TRIE))
