"""Exact similarity join of documents on the Jaccard overlap of their word n-grams.

A document's set holds its distinct runs of five words (of fewer words, the
whole sequence). Two documents are linked when their sets share at least 75 % of
their union. The join treats small and large sets differently:

* light sets list, for each pair of sizes, all subsets as large as the overlap that
  these sizes need. Sets of the two sizes with a subset in common are linked, with
  nothing left to check.
* heavy sets go into inverted lists, rarest n-grams first, and only as far as a
  partner must meet them (the first quarter). Documents in one list are
  candidates, whose whole texts are then compared.

The size that parts them is the one with the lowest estimated cost for the sizes
that the corpus has.

A list isn't expanded into pairs. Each member is compared with the list's first;
after the components of these links are known, only members of different
components that still share a list are compared. So large groups of copies cost
about one comparison a document, and no link between components is missed.
Documents with equal sets are one node from the start.

N-grams are told apart by 52-bit codes. Which of them are rare is read from
counts of all n-grams in a table of bounded size; it decides the order only, never
the result.

Defined cases: a null, empty or blank text has an empty set and no links; rows
without an id get no component; rows that share an id are one document if their
sets are equal, else each takes part with its own set.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.components import connected_components
from shoplens.llm.words import Words, mix, pieces, runs, split_words
from shoplens.session import materialize
from shoplens.sources.tables import table_path

SHINGLE = 5
#: Largest set size for which listing subsets is considered.
MOST_LIGHT = 16
#: Least and most counters of n-grams, four bytes each, and how many there are for each document in between.
COUNTERS, COUNTERS_EACH = (1 << 20, 1 << 24), 16
#: Least and most places of the table that tells which documents are worth reading again, and how many each one has.
PLACES, PLACES_EACH = (1 << 22, 1 << 27), 16
#: Rounds in which each set is compared with one other, before groups are compared in full.
FIRST_ROUNDS = 3
#: Most nodes whose components are sent to every task; above, they are joined by a shuffle.
MOST_BROADCAST = 1 << 20
_ROW_BITS, _CODE_BITS = 12, 52
_FLUSH_ENTRIES = 3_000_000


def _table_size(rows: int, each: int, bounds: tuple[int, int]) -> int:
    """A power of two with ``each`` places for a row, within bounds."""
    return min(max(1 << (rows * each).bit_length(), bounds[0]), bounds[1])


def needed(a: int, b: int) -> int:
    """The overlap that sets of sizes ``a`` and ``b`` need: 100 * overlap >= 75 * union."""
    return -(-3 * (a + b) // 7)


def _partners(size: int, limit: int) -> range:
    return range(-(-3 * size // 4), min(4 * size // 3, limit) + 1)


def shingle_sets(words: Words, rows: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row and code of the distinct n-grams, ordered by row and code, and the set size of each row."""
    code, at = runs(words, SHINGLE)
    row = words.row[at]
    count = np.bincount(words.row, minlength=rows)
    for length in range(1, SHINGLE):
        if (count == length).any():
            short, at = runs(words, length)
            own = count[words.row[at]] == length
            code, row = np.append(code, short[own]), np.append(row, words.row[at[own]])
    key = np.unique(row.astype(np.uint64) << np.uint64(_CODE_BITS) | code >> np.uint64(_ROW_BITS))
    row = (key >> np.uint64(_CODE_BITS)).astype(np.int64)
    return row, key & np.uint64((1 << _CODE_BITS) - 1), np.bincount(row, minlength=rows)


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches, "text"):
        for at in range(0, piece.num_rows, 1 << _ROW_BITS):
            yield piece.slice(at, 1 << _ROW_BITS)


def _prints(row: np.ndarray, code: np.ndarray, size: np.ndarray) -> np.ndarray:
    """One code for each row's whole set."""
    total = np.zeros(len(code) + 1, np.uint64)
    np.cumsum(mix(code.copy()), out=total[1:])
    end = np.cumsum(size)
    return mix(total[end] - total[end - size] + size.astype(np.uint64)).view(np.int64)


def _profile(counters: int):
    """A row for each document with its set's size and code; at the end the counts of n-grams."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(counters, np.uint32)
        for piece in _texts(batches):
            row, code, size = shingle_sets(split_words(piece["text"], fold_case=True), piece.num_rows)
            np.add.at(counts, (code % np.uint64(counters)).astype(np.int64), np.uint32(1))
            yield pa.RecordBatch.from_arrays(
                [piece["doc_id"], piece["key"], pa.array(size), pa.array(_prints(row, code, size)),
                 pa.nulls(piece.num_rows, pa.binary())], ["doc_id", "key", "n", "node", "counts"])
        if counts.any():
            packed = zstandard.ZstdCompressor(level=1).compress(counts.tobytes())
            yield pa.RecordBatch.from_arrays(4 * [pa.nulls(1, pa.int64())] + [pa.array([packed], pa.binary())],
                                             ["doc_id", "key", "n", "node", "counts"])

    return run


def _add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = None
    for batch in batches:
        for packed in batch["counts"].to_pylist():
            counts = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.uint32)
            total = counts.copy() if total is None else np.add(total, counts, out=total)
    if total is not None:
        packed = zstandard.ZstdCompressor(level=1).compress(total.tobytes())
        yield pa.RecordBatch.from_arrays([pa.array([packed], pa.binary())], ["counts"])


def _levels(profile: DataFrame) -> np.ndarray:
    """How common the n-grams of each counter are, on a scale of 256 steps."""
    counts = profile.where("counts IS NOT NULL").select("counts")
    for tasks in (16, 1):  # a table of bounded size: a few steps of sums
        counts = counts.repartition(tasks).mapInArrow(_add_counts, "counts binary")
    found = counts.first()
    if found is None:
        return np.zeros(1, np.uint8)
    total = np.frombuffer(zstandard.ZstdDecompressor().decompress(found["counts"]), np.uint32)
    return np.minimum(8 * np.log2(total + 1.0), 255).astype(np.uint8)


def light_limit(sizes: dict[int, int]) -> int:
    """The largest set size whose subsets are listed, by the cost over ``sizes`` (set size: sets).

    Costs are in codes handled: a light set lists its subsets; a heavy one its
    prefix, and it is read again to be compared.
    """
    def cost(limit: int) -> int:
        return sum(n * (sum(comb(s, needed(s, p)) for p in _partners(s, limit) if needed(s, p) <= s)
                        if s <= limit else s - needed(s, s) + 1 + s) for s, n in sizes.items())
    return min(range(0, MOST_LIGHT + 1), key=cost)


def _subsets(codes: list[int], limit: int) -> Iterator[tuple[int, int]]:
    """Codes of the subsets, each with the smaller of the two sizes that it is meant for."""
    size = len(codes)
    for partner in _partners(size, limit):
        share = needed(size, partner)
        for subset in combinations(codes, share) if share <= size else ():
            yield hash((subset, min(size, partner), max(size, partner))), min(size, partner)


def _entries(buckets: int, limit: int, levels):
    """Rows of packed entries for each bucket: key, node, set size (negative: the key is a whole subset) and the
    place of the n-gram in the set's order (for a subset: the smaller of its two sizes)."""
    def flush(held: list) -> pa.RecordBatch:
        key, node, size, place = (np.concatenate(x) for x in zip(*held))
        bucket = (mix(key.copy()) % np.uint64(buckets)).astype(np.int32)
        order = np.argsort(bucket, kind="stable")
        parts = np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1)
        return pa.RecordBatch.from_arrays(
            [pa.array([bucket[p[0]] for p in parts], pa.int32())]
            + [pa.array([x[p].tobytes() for p in parts], pa.binary()) for x in (key, node, size, place)],
            ["bucket", "keys", "nodes", "sizes", "places"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        level = levels.value
        held, total = [], 0
        for piece in _texts(batches):
            row, code, size = shingle_sets(split_words(piece["text"], fold_case=True), piece.num_rows)
            node = _prints(row, code, size)
            fresh = np.zeros(piece.num_rows, bool)
            for k, x in enumerate(node.tolist()):
                if size[k] and x not in seen:
                    seen.add(x)
                    fresh[k] = True
            begin = np.cumsum(size) - size
            keys, owners, smaller = [], [], []
            for k in np.flatnonzero(fresh & (size <= limit)).tolist():
                for key, least in _subsets(code[begin[k]:begin[k] + size[k]].tolist(), limit):
                    keys.append(key), owners.append(k), smaller.append(least)
            if keys:
                held.append((np.array(keys, np.int64).view(np.uint64), node[owners], -size[owners].astype(np.int32),
                             np.array(smaller, np.int32)))
            # Rarest first; a list's key keeps 44 bits of the code, which can only add candidates.
            common = level[(code % np.uint64(len(level))).astype(np.int64)].astype(np.uint64)
            key = np.sort(row.astype(np.uint64) << np.uint64(52) | common << np.uint64(44) | code >> np.uint64(8))
            place = np.arange(len(key)) - begin[row]
            heavy = fresh & (size >= -(-3 * (limit + 1) // 4))
            own = heavy[row] & (place <= size[row] - -(-3 * size[row] // 4))
            held.append((key[own] & np.uint64((1 << 52) - 1), node[row[own]], size[row[own]].astype(np.int32),
                         place[own].astype(np.int32)))
            total += int(own.sum()) + len(keys)
            if total > _FLUSH_ENTRIES:
                yield flush(held)
                held, total = [], 0
        if held and total:
            yield flush(held)

    return run


_FOUND = "sure boolean, list long, a long, b long, n int, place int"


def _meet(limit: int):
    """From one bucket: links between light sets, each list's members against its first, and the longer lists.

    The first n-gram that two similar sets have in common comes so early in both that enough others can follow;
    pairs that meet later than that in a list are left to the list where they meet first.
    """
    def run(table: pa.Table) -> pa.Table:
        key, node, size, place = (np.frombuffer(b"".join(table[c].to_pylist()), k) for c, k in (
            ("keys", np.uint64), ("nodes", np.int64), ("sizes", np.int32), ("places", np.int32)))
        order = np.lexsort((node, size < 0, key))
        key, node, size, place = key[order], node[order], size[order], place[order]
        sure = size < 0
        new_list = np.ones(len(key), bool)
        new_list[1:] = (key[1:] != key[:-1]) | (sure[1:] != sure[:-1])
        own = new_list.copy()
        own[1:] |= node[1:] != node[:-1]
        node, size, place, sure, new_list = node[own], size[own], place[own], sure[own], new_list[own]
        if len(node):
            # Who comes too late in its own order even for the list's smallest set has no partner here.
            begin = np.flatnonzero(new_list)
            number = np.cumsum(new_list) - 1
            least = np.minimum.reduceat(np.abs(size), begin)[number]
            own = sure | (place <= size - -(-3 * (size + least) // 7))
            node, size, place, sure, number = node[own], size[own], place[own], sure[own], number[own]
            # A list is headed by the set in which the n-gram comes first: most of the others can match it. That of a
            # subset is headed by a set of the smaller size, to which all others are similar.
            order = np.lexsort((node, np.where(sure, -size, place), number))
            node, size, place, sure, number = node[order], size[order], place[order], sure[order], number[order]
            new_list = np.ones(len(number), bool)
            new_list[1:] = np.diff(number) != 0
        number = np.cumsum(new_list) - 1
        begin = np.flatnonzero(new_list)
        count = np.diff(np.append(begin, len(node)))
        first = begin[number]
        # Lists with the same members ask the same questions: the one with the rarest n-gram stays.
        total = np.zeros(len(node) + 1, np.uint64)
        np.cumsum(mix(node.view(np.uint64).copy()), out=total[1:])
        name = mix(total[begin + count] - total[begin] + np.where(sure, place + 1, 0)[begin].astype(np.uint64)).view(np.int64)
        stay = np.zeros(len(begin), bool)
        stay[np.unique(name, return_index=True)[1]] = True
        stay &= count > 1
        if limit:  # lists of light sets alone are settled by their subsets
            stay &= sure[begin] | (np.maximum.reduceat(size, begin) > limit) if len(begin) else True
        star = stay[number] & ~new_list
        share = -(-3 * (size + size[first]) // 7)
        near = np.where(sure, place == -size[first], (place <= size - share) & (place[first] <= size[first] - share))
        pair = np.flatnonzero(star & near)
        longer = np.flatnonzero((stay & (count > 2) & ~sure[begin])[number])
        pairs = np.unique(np.stack([node[first[pair]], node[pair], sure[pair]]), axis=1) if len(pair) else \
            np.zeros((3, 0), np.int64)
        none = np.zeros(len(longer), bool)
        return pa.table({
            "sure": np.append(pairs[2].astype(bool), none),
            "list": pa.array(np.append(np.zeros(pairs.shape[1], np.int64), name[number[longer]]),
                             mask=np.append(np.ones(pairs.shape[1], bool), none)),
            "a": np.append(pairs[0], node[longer]), "b": np.append(pairs[1], node[longer]),
            "n": np.append(np.zeros(pairs.shape[1], np.int32), size[longer]),
            "place": np.append(np.zeros(pairs.shape[1], np.int32), place[longer])})

    return run


def signatures(row: np.ndarray, code: np.ndarray, size: np.ndarray) -> list[bytes]:
    """For each set the parity of its codes in each of some places, twice as many as codes (a power of two).

    Two sets differ in at least as many codes as their signatures do in bits.
    """
    bits = 1 << np.maximum(np.ceil(np.log2(np.maximum(2 * size, 1))), 6).astype(np.int64)
    end = np.cumsum(bits)
    place = (end - bits)[row] + (code & (bits[row] - 1).astype(np.uint64)).astype(np.int64)
    packed = np.packbits(np.bincount(place, minlength=end[-1] if len(end) else 0) & 1, bitorder="little").tobytes()
    return [packed[b - n:b] for b, n in zip((end // 8).tolist(), (bits // 8).tolist())]


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in _texts(batches):
        row, code, size = shingle_sets(split_words(piece["text"], fold_case=True), piece.num_rows)
        yield pa.RecordBatch.from_arrays(
            [piece["node"], piece["text"], pa.array(size), pa.array(signatures(row, code, size), pa.binary())],
            ["node", "text", "size", "signature"])


def _possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs that can be similar by their signatures."""
    for batch in batches:
        stay = []
        for n, m, x, y in zip(*(batch[c].to_pylist() for c in ("n", "m", "x", "y"))):
            bits = 8 * min(len(x), len(y))
            short = [int.from_bytes(z, "little") for z in (x, y)]
            for k in (0, 1):  # a signature is folded to half its places by adding both halves
                while short[k] >> bits:
                    half = 1 << (short[k].bit_length() - 1).bit_length() - 1
                    short[k] = short[k] >> half ^ short[k] & (1 << half) - 1
            shared = (n + m - (short[0] ^ short[1]).bit_count()) // 2
            stay.append(100 * shared >= 75 * (n + m - shared))
        yield batch.select(["a", "b"]).filter(pa.array(stay, pa.bool_()))


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs whose whole texts are similar enough."""
    for piece in _texts(batches):
        sets = [shingle_sets(split_words(piece[c], fold_case=True), piece.num_rows) for c in ("text", "other")]
        both = np.sort(np.concatenate([r.astype(np.uint64) << np.uint64(_CODE_BITS) | c for r, c, _ in sets]))
        shared = both[1:][both[1:] == both[:-1]] >> np.uint64(_CODE_BITS)
        overlap = np.bincount(shared.astype(np.int64), minlength=piece.num_rows)
        union = sets[0][2] + sets[1][2] - overlap
        yield pa.RecordBatch.from_arrays([piece["a"], piece["b"]], ["a", "b"]).filter(
            pa.array((100 * overlap >= 75 * union) & (overlap > 0)))


def _worth_reading(rows: DataFrame, ids: DataFrame, column: str, count: int) -> DataFrame:
    """The rows with these ids and a few others, told by a bit table of bounded size without a shuffle.

    With more documents (``count``) than half its places the table would tell little; all rows are returned then.
    """
    places = _table_size(count, PLACES_EACH, PLACES)
    if 2 * count > places:
        return rows
    place = F.expr(f"pmod(xxhash64({column}), {places})")
    bits = ids.select(place.alias("p")).groupBy(F.bitmap_bucket_number("p").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("p")).alias("bits"))
    return (rows.withColumn("part", F.bitmap_bucket_number(place)).withColumn("at", F.bitmap_bit_position(place))
            .join(F.broadcast(bits), "part")
            .where("shiftright(cast(conv(hex(substring(bits, cast(at div 8 + 1 AS int), 1)), 16, 10) AS int), "
                   "cast(at % 8 AS int)) & 1 = 1").select(rows.columns))


def _similar(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of the pairs ``(a, b)`` of nodes that are similar. Signatures rule out most others before texts travel."""
    signed = texts.select("node", "size", "signature")
    pairs = materialize(pairs.select("a", "b").join(signed.toDF("a", "n", "x"), "a").join(signed.toDF("b", "m", "y"), "b")
                        .mapInArrow(_possible, "a long, b long"), "possible")
    count = texts.count()
    left, right = (_worth_reading(texts, pairs.selectExpr(f"{c} AS node"), "node", count) for c in ("a", "b"))
    return (pairs.join(right.selectExpr("node AS b", "text AS other"), "b")
            .join(left.selectExpr("node AS a", "text"), "a")
            .select("a", "b", "text", "other").mapInArrow(_compare, "a long, b long"))


def _apart(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """The pairs whose nodes are in different groups."""
    return (pairs.join(groups.selectExpr("node AS a", "component AS part"), "a", "left")
            .join(groups.selectExpr("node AS b", "component AS other"), "b", "left")
            .where("coalesce(part, a) <> coalesce(other, b)").select(pairs.columns))


def _joined(groups: DataFrame | None, links: DataFrame) -> DataFrame:
    """The groups once ``links`` connect some of them; only whole groups take part, so later rounds stay small."""
    if groups is None:
        return connected_components(links)
    between = (links.join(groups.selectExpr("node AS a", "component AS part"), "a", "left")
               .join(groups.selectExpr("node AS b", "component AS other"), "b", "left")
               .selectExpr("coalesce(part, a) AS a", "coalesce(other, b) AS b"))
    whole = connected_components(between)
    moved = (groups.join(whole.selectExpr("node AS component", "component AS whole"), "component", "left")
             .selectExpr("node", "coalesce(whole, component) AS component"))
    return materialize(moved.union(whole.join(groups, "node", "left_anti")), "groups")


def _grouped_rows(docs: DataFrame) -> DataFrame:
    """``doc_id, key, n, part`` of every row of ``docs``: a hash of its text, the size of its set, and its group."""
    spark = docs.sparkSession
    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    docs = docs.withColumn("key", F.xxhash64("text"))  # tells rows apart that share an id
    count = docs.count()
    counters = _table_size(count, COUNTERS_EACH, COUNTERS)
    profile = materialize(
        docs.mapInArrow(_profile(counters), "doc_id long, key long, n long, node long, counts binary"), "profile")
    levels = spark.sparkContext.broadcast(_levels(profile))
    sets = profile.where("counts IS NULL").select("doc_id", "key", "n", "node")
    first = (sets.where("n > 0 AND doc_id IS NOT NULL").groupBy("node")
             .agg(F.min(F.struct("doc_id", "key")).alias("row")).select("node", "row.*"))
    sizes = dict(sets.where(F.col("n").between(1, MOST_LIGHT)).groupBy("n").count().collect())
    limit = light_limit(sizes)
    found = materialize(
        docs.where("doc_id IS NOT NULL").select("text").mapInArrow(_entries(buckets, limit, levels),
                                                    "bucket int, keys binary, nodes binary, sizes binary, places binary")
        .groupBy("bucket").applyInArrow(_meet(limit), _FOUND), "found")
    pairs = materialize(found.where("list IS NULL").groupBy("sure", "a", "b").count(), "pairs")
    lists = found.where("list IS NOT NULL").selectExpr("list", "a AS node", "n", "place")
    met = pairs.where("NOT sure").select("a", "b", "count")
    nodes = met.selectExpr("a AS node").union(met.select("b")).union(lists.select("node")).distinct()
    read = nodes.join(first, "node")
    # Repeated rows of a document go by the columns of the join, so that texts are shuffled once.
    texts = materialize(_worth_reading(docs, read, "doc_id", count).join(read, ["doc_id", "key"])
                        .dropDuplicates(["doc_id", "key"]).select("node", "text")
                        .mapInArrow(_signed, "node long, text string, size long, signature binary"), "texts")
    sure = pairs.where("sure").select("a", "b")
    asked, groups = spark.createDataFrame([], "a long, b long"), None
    for _ in range(FIRST_ROUNDS):
        # Each set is compared with one set outside its group, the one that it meets most often: that connects
        # large groups with few comparisons.
        apart = met if groups is None else _apart(met, groups)
        best = materialize(apart.join(asked, ["a", "b"], "left_anti").groupBy("b").agg(
            F.expr("max_by(a, struct(count, a))").alias("a")).select("a", "b"), "pairs")
        asked = asked.union(best)
        links = _similar(best, texts)
        groups = _joined(groups, materialize(sure.union(links) if groups is None else links, "similar"))
    parts = F.broadcast(groups) if groups.count() <= MOST_BROADCAST else groups
    members = lists.join(parts, "node", "left").select("list", "node", "n", "place",
                                                      F.coalesce("component", "node").alias("part"))
    split = members.groupBy("list").agg((F.min("part") != F.max("part")).alias("split")).where("split")
    members = materialize(members.join(split.select("list"), "list").groupBy("list", "node", "n", "part").agg(
        F.min("place").alias("place")), "members")
    other = members.selectExpr("list", "node AS b", "n AS m", "place AS at", "part AS other")
    across = (members.withColumnRenamed("node", "a").join(other, "list")
              .where("part < other AND place <= n - (3 * (n + m) + 6) div 7 AND at <= m - (3 * (n + m) + 6) div 7"))
    apart = _apart(met, parts).select("a", "b")
    ordered = ["least(a, b) AS a", "greatest(a, b) AS b"]
    rest = materialize(across.selectExpr(*ordered).union(apart.selectExpr(*ordered)).distinct()
                       .join(asked.selectExpr(*ordered), ["a", "b"], "left_anti"), "pairs")
    more = materialize(_similar(rest, texts), "similar")
    if not more.isEmpty():
        groups = _joined(groups, more)
    return sets.join(groups, "node", "left").select("doc_id", "key", "n", F.coalesce("component", "node").alias("part"))


def similar_groups(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every row of ``docs`` (``doc_id``, ``text``).

    ``component_id`` is the smallest id that links lead to, the document's own included.
    """
    # Groups are named by codes of sets; a component is named by its smallest document.
    ids = _grouped_rows(docs)
    rows = ids.where("n > 0 AND doc_id IS NOT NULL").groupBy("part").agg(F.min("doc_id").alias("component_id"))
    return ids.join(rows, "part", "left").select(
        "doc_id", F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group the row with the smallest id stays.

    Rows that share an id are told apart by their texts, and of rows equal in both one stays. Rows without an id stay.
    """
    rows = materialize(_grouped_rows(docs).where("doc_id IS NOT NULL"), "grouped_rows")
    first = rows.where("n > 0").groupBy("part").agg(F.expr("min(struct(doc_id, key)) AS first"))
    fate = (rows.groupBy("doc_id", "key", "part", "n").agg(F.expr("count(1) > 1 AS repeated")).join(first, "part", "left")
            .selectExpr("doc_id AS _id", "key AS _text", "repeated AS _repeated", "n > 0 AND first <> struct(doc_id, key) AS _extra"))
    fate = materialize(fate.where("_repeated OR _extra"), "duplicate_rows")
    if fate.count() <= MOST_BROADCAST:
        fate = F.broadcast(fate)
    told = docs.join(fate, F.expr("CAST(doc_id AS BIGINT) = _id AND xxhash64(CAST(text AS STRING)) = _text"), "left")
    return (told.where("_id IS NULL").select(docs.columns).union(
        told.where("_repeated AND NOT _extra").dropDuplicates(["_id", "_text"]).select(docs.columns)))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the size of its n-gram set and its group of near duplicates."""
    return similar_groups(spark.read.parquet(table_path(data_dir, "documents")))
