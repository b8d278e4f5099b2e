"""Dropping lines that many documents share: menus, notices, footers and other boilerplate.

A line is known by its key: the line without white space at its ends, A-Z in lower case.
Every document names each of its keys once, as a 64-bit hash, so the documents of a key are
counted by a plain aggregation that Spark combines before the shuffle, however common a line
is. Common keys are joined back to the positions of lines, never to their text, and each
text is cut at these positions in one pass.

Defined cases: every row is a document of its own, also where ids repeat or are null; a null
or empty text is one empty line; blank lines have no key and are never dropped; where all
lines go, an empty text is left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.session import materialize
from shoplens.sources.tables import table_path

#: Documents that must hold a line before it is dropped.
LEAST_DOCUMENTS = 10
#: Common keys up to this number (about 100 MB) are broadcast; more are joined by a shuffle.
BROADCAST_MAX_KEYS = 2_000_000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_LINES = r"split(coalesce(text, ''), '\\n', -1)"
_STRIPPED = rf"transform({_LINES}, x -> btrim(x, ' \t\n\u000B\f\r'))"
# lower() folds ASCII text much faster than translate(), but would fold other alphabets as well.
_KEYS = f"""transform({_STRIPPED}, x -> CASE
    WHEN x = '' THEN NULL
    WHEN octet_length(x) = length(x) THEN xxhash64(lower(x))
    ELSE xxhash64(translate(x, '{_UPPER}', '{_LOWER}')) END)"""


def common_lines(docs: DataFrame, least: int = LEAST_DOCUMENTS) -> DataFrame:
    """The key (column ``line``) of every line that stands in at least ``least`` documents."""
    return (docs.selectExpr(f"explode(array_distinct({_KEYS})) AS line").where("line IS NOT NULL")
            .groupBy("line").agg(F.expr("count(1) AS documents")).where(F.col("documents") >= least).select("line"))


def drop_common_lines(docs: DataFrame, least: int = LEAST_DOCUMENTS) -> DataFrame:
    """``doc_id, n_lines, n_dropped, text`` for every row of ``docs`` (``doc_id``, ``text``): the text without
    the lines that stand in at least ``least`` documents."""
    common = materialize(common_lines(docs, least), "common_lines")
    if common.count() <= BROADCAST_MAX_KEYS:
        common = F.broadcast(common)
    # Rows that are equal in id and text are cut alike, so these two say which cuts belong to a row.
    texts = docs.selectExpr("CAST(doc_id AS BIGINT) AS doc_id", "CAST(text AS STRING) AS text").selectExpr(
        "*", "coalesce(doc_id, 0) AS document", "xxhash64(doc_id, text) AS version")
    cuts = (texts.selectExpr("document", "version", f"posexplode({_KEYS}) AS (place, line)").join(common, "line")
            .groupBy("document", "version").agg(F.expr("array_sort(collect_set(place)) AS cut")))
    lines = texts.join(cuts, ["document", "version"], "left").selectExpr("doc_id", "text", "cut", f"{_LINES} AS lines")
    # What lies between one cut and the next stays.
    kept = """array_join(flatten(zip_with(array_prepend(cut, -1), array_append(cut, size(lines)),
                                          (a, b) -> slice(lines, a + 2, b - a - 1))), '\n')"""
    return lines.selectExpr("doc_id", "CAST(size(lines) AS BIGINT) AS n_lines",
                            "CAST(coalesce(size(cut), 0) AS BIGINT) AS n_dropped",
                            f"CASE WHEN cut IS NULL THEN coalesce(text, '') ELSE {kept} END AS text")


def documents_without_common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its lines, those dropped for being common, and a digest of the rest."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return drop_common_lines(docs).selectExpr("doc_id", "n_lines", "n_dropped", "sha2(text, 256) AS kept_sha256")
