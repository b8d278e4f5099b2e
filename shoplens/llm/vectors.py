"""Near duplicates among embeddings: an exact join of all vectors within a cosine distance.

On the unit sphere a cosine of at least ``c`` is a distance of at most
``r = sqrt(2 - 2c)``. Pivots drawn from the vectors part them into cells: a
vector's home is its nearest pivot. Cells are cut into blocks of bounded size,
and the blocks are stored once. Every two blocks meet in one task, which reads
them from storage, so the vectors are shuffled once however many blocks there are.
By the triangle inequality a vector has no partner in another block if it is
more than ``r`` beyond the reach of that block's members, or more than ``r`` from
the border between the two pivots; these vectors are left out of the comparison.

Equal vectors in a block are compared once, with their number as weight. A task
counts all links, but passes on only one link for each vector, which tells the
vectors that are connected.

Defined cases: vectors that are null, zero, or hold null or non-finite
components link with nothing; vectors of different lengths don't link with each other, and each
length is joined on its own; repeated rows count as vectors of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from shoplens.llm.components import connected_components
from shoplens.session import materialize
from shoplens.sources.tables import table_path

COSINE = 0.9
#: Vectors in a block, and the most pivots that are drawn.
BLOCK_ROWS, MOST_PIVOTS = 4096, 1024
_STEP = 1024


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows.astype(np.float64)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # keeps very large and small numbers in range
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def _distance(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def _homes(pivots):
    """Adds the home pivot of each vector."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            home = [(_unit(_matrix(part["embedding"])) @ pivots.value.T).argmax(axis=1)
                    for part in (batch.slice(k, _STEP) for k in range(0, batch.num_rows, _STEP))]
            if home:
                yield batch.append_column("home", pa.array(np.concatenate(home).astype(np.int32)))

    return run


def _cells(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """Runs of rows with the same home, cut after ``size`` rows."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        home = batch["home"].to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(home)) + 1).tolist(), len(home)]
        for begin, end in zip(cuts, cuts[1:]):
            while begin < end:
                rows = sum(part.num_rows for part in held)
                if held and (rows == size or held[0]["home"][0].as_py() != home[begin]):
                    yield pa.Table.from_batches(held).combine_chunks()
                    held, rows = [], 0
                held.append(batch.slice(begin, min(end - begin, size - rows)))
                begin += held[-1].num_rows
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def _blocks(pivots, size: int):
    """Blocks of different vectors: their home, reach and components, how often each occurs, and the rows they stand for."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in _cells(batches, size):
            vectors = _matrix(cell["embedding"].combine_chunks())
            first = np.append(True, (vectors[1:] != vectors[:-1]).any(axis=1))  # equal vectors follow each other
            place = np.cumsum(first) - 1
            vectors, home = vectors[first], cell["home"][0].as_py()
            reach = _distance(_unit(vectors) @ pivots.value[home]).max()
            yield pa.RecordBatch.from_arrays(
                [pa.array([home], pa.int32()), pa.array([reach]), pa.array([vectors.tobytes()], pa.binary()),
                 pa.array([np.bincount(place)], pa.list_(pa.int64())),
                 pa.array([cell["vec_id"].to_numpy()], pa.list_(pa.int64())), pa.array([place], pa.list_(pa.int64()))],
                ["home", "reach", "vectors", "weights", "vec_ids", "places"])

    return run


class _Met:
    """The vectors that a task has compared: how many others each is linked to, and which are connected."""

    def __init__(self) -> None:
        self.start: dict[int, int] = {}
        self.ids, self.links, self.part = (np.zeros(0, np.int64) for _ in range(3))

    def places(self, block: int, size: int) -> np.ndarray:
        begin = self.start.setdefault(block, len(self.ids))
        if begin == len(self.ids):
            self.ids = np.append(self.ids, block + np.arange(size))
            self.links = np.append(self.links, np.zeros(size, np.int64))
            self.part = np.append(self.part, np.arange(begin, begin + size))
        return np.arange(begin, begin + size)

    def connect(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            a, b = self.part[a], self.part[b]
            apart = a != b
            if not apart.any():
                return
            a, b = a[apart], b[apart]
            np.minimum.at(self.part, np.maximum(a, b), np.minimum(a, b))
            while (self.part[self.part] != self.part).any():
                self.part = self.part[self.part]


def _join(pivots, cosine: float, dtype: type):
    """Compares the two blocks ``a`` and ``b`` of each row; gives ``a, b, links`` for each vector with links."""
    radius = float(_distance(np.array(cosine))) + 1e-7  # distances near 0 are rounded that much

    def near(rows: np.ndarray, home: int, other: int, reach: float) -> np.ndarray:
        """Those of ``rows`` that can have a partner in a block around the pivot ``other``."""
        own, far = rows @ pivots.value[home], rows @ pivots.value[other]
        gap = _distance(pivots.value[home] @ pivots.value[other])
        return np.flatnonzero((_distance(far) <= reach + radius) & (own - far <= radius * gap + 1e-7))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met = _Met()
        for batch in batches:
            for k in range(batch.num_rows):
                a, b = batch["a"][k].as_py(), batch["b"][k].as_py()
                sides = []
                for side, other in ((a, b), (b, a)):
                    weight = np.array(side["weights"], np.int64)
                    unit = _unit(np.frombuffer(side["vectors"], dtype).reshape(len(weight), -1))
                    kept = near(unit, side["home"], other["home"], other["reach"])
                    sides.append((met.places(side["id"], len(weight))[kept], weight[kept], unit[kept]))
                (at, weight, unit), (to, weights, units) = sides
                # Single precision finds the candidates; where it can't tell, double precision decides.
                slack = (unit.shape[1] + 8) * 2.0 ** -23
                narrow, narrows = unit.astype(np.float32), units.astype(np.float32)
                for begin in range(0, len(at), _STEP):
                    cosines = narrow[begin:begin + _STEP] @ narrows.T
                    row, col = np.divmod(np.flatnonzero(cosines >= np.float32(cosine - slack)), max(len(to), 1))
                    value = cosines[row, col]
                    row += begin
                    unsure = np.flatnonzero(value <= cosine + slack)
                    linked = np.ones(len(row), bool)
                    for some in np.array_split(unsure, len(unsure) // (1 << 16) + 1):
                        linked[some] = (unit[row[some]] * units[col[some]]).sum(axis=1) >= cosine
                    linked &= at[row] != to[col]
                    row, col = row[linked], col[linked]
                    if len(row):
                        met.links[at] += np.bincount(row, weights[col], len(at)).astype(np.int64)
                        if a["id"] != b["id"]:
                            met.links[to] += np.bincount(col, weight[row], len(to)).astype(np.int64)
                        met.connect(at[row], to[col])
        some = np.flatnonzero(met.links)
        for begin in range(0, len(some), 1 << 16):
            part = some[begin:begin + (1 << 16)]
            yield pa.RecordBatch.from_arrays([pa.array(met.ids[part]), pa.array(met.ids[met.part[part]]),
                                              pa.array(met.links[part])], ["a", "b", "links"])

    return run


def _near_of_one_length(rows: DataFrame, cosine: float) -> DataFrame:
    """``vec_id, n_links, component_id`` for vectors of the same length, none of them null or zero."""
    context, kind = rows.sparkSession.sparkContext, rows.schema["embedding"].dataType
    wanted = min(MOST_PIVOTS, max(1, rows.count() // BLOCK_ROWS))
    drawn = rows.orderBy(F.xxhash64("vec_id"), F.xxhash64("embedding")).limit(wanted).select("embedding").toArrow()
    pivots = context.broadcast(np.unique(_unit(_matrix(drawn["embedding"].combine_chunks())), axis=0))
    # Equal vectors come together, and a large group of them is still cut by vec_id.
    order = ["home", F.xxhash64("embedding"), "vec_id"]
    blocks = materialize(
        rows.mapInArrow(_homes(pivots), f"vec_id long, embedding {kind.simpleString()}, home int")
        .repartitionByRange(*order).sortWithinPartitions(*order)
        .mapInArrow(_blocks(pivots, BLOCK_ROWS), "home int, reach double, vectors binary, weights array<long>, "
                                                 "vec_ids array<long>, places array<long>")
        .withColumn("number", F.monotonically_increasing_id()), "vector_blocks")
    block = blocks.selectExpr(f"struct(number * {BLOCK_ROWS} AS id, home, reach, vectors, weights) AS a", "number AS n")
    # Of two blocks the later one comes first if their numbers differ by an odd number, else the earlier.
    pairs = block.join(block.toDF("b", "m").hint("shuffle_replicate_nl"),
                       F.expr("n = m OR (n > m) = (abs(n - m) % 2 = 1)"))
    dtype = np.float32 if kind == ArrayType(FloatType(), kind.containsNull) else np.float64
    met = materialize(pairs.select("a", "b").mapInArrow(_join(pivots, cosine, dtype), "a long, b long, links long"), "vector_links")

    links = met.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    groups = connected_components(met.where("a <> b").select("a", "b")).toDF("id", "component")
    members = blocks.selectExpr("number", "weights", "explode(arrays_zip(vec_ids, places)) AS row").selectExpr(
        "row.vec_ids AS vec_id", f"number * {BLOCK_ROWS} + row.places AS id", "weights[row.places] AS weight")
    known = members.join(links, "id", "left").join(groups, "id", "left").selectExpr(
        "vec_id", "coalesce(links, 0L) + weight - 1 AS n_links", "coalesce(component, id) AS part")
    lowest = known.where("n_links > 0").groupBy("part").agg(F.min("vec_id").alias("low"))
    return known.join(lowest, "part", "left").selectExpr("vec_id", "n_links", "coalesce(low, vec_id) AS component_id")


def near_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors`` (``vec_id``, ``embedding``).

    ``n_links`` counts the other vectors with a cosine of at least ``cosine``;
    ``component_id`` is the smallest id that links lead to; that vector is kept.
    """
    kind = vectors.schema["embedding"].dataType
    number = "FLOAT" if isinstance(kind, ArrayType) and kind.elementType == FloatType() else "DOUBLE"
    rows = vectors.selectExpr("CAST(vec_id AS BIGINT) AS vec_id", f"CAST(embedding AS ARRAY<{number}>) AS embedding")
    fit = ("embedding IS NOT NULL AND vec_id IS NOT NULL AND exists(embedding, x -> x <> 0D) AND "
           "forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))")
    lengths = [n for n, count in rows.where(fit).groupBy(F.size("embedding")).count().collect() if count > 1]
    fit = f"{fit} AND array_contains(array({', '.join(map(str, lengths))}), size(embedding))" if lengths else "false"
    near = rows.where(f"NOT coalesce({fit}, false)").selectExpr("vec_id", "0L AS n_links", "vec_id AS component_id")
    for n in sorted(lengths):
        near = _near_of_one_length(rows.where(f"{fit} AND size(embedding) = {n}"), cosine).union(near)
    return near.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding with the number of its near duplicates and the group that they form."""
    return near_vectors(spark.read.parquet(table_path(data_dir, "embeddings")))
