"""Mixing the sources of a corpus to target weights.

Each source gets a share of the mix by its weight, in words. No source is asked
for more than ``most_copies`` times its words; what it can't give goes to the
others by their weights. A document is then expected ``target / source_size``
times. The whole part of that number is certain: every document of the source
is taken so many times. For the rest documents are ranked by Pareto order
sampling, that is by their random odds divided by their odds of inclusion, and
taken in this order until the source has reached its target. The odds of inclusion
are those of the source times the document's own ``preference``: where few documents
are taken, one with twice the preference is drawn about twice as often. By default
very short documents are drawn less often, as they teach little.

The order comes from a hash of the document, so reruns agree. The rank at which a
source stops is found from sums over narrow ranges of ranks and then, inside one
range, document by document; no source is sorted as a whole.

Defined cases: null and blank texts have size 0 and are taken 0 words; documents
without a source form a source of their own, the last in order; an empty table
gives an empty mix; repeated rows share their rank, so they are taken or left together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.session import materialize
from shoplens.sources.tables import table_path

#: Weights of the sources in order of their names, repeated as often as needed.
WEIGHTS = (5, 2, 1)
#: Size of the mix as a multiple of the corpus.
SHARE = 1.5
MOST_COPIES = 2
#: Ranges of ranks over which sizes are summed before one of them is looked into.
RANGES = 4096

#: Words of a text: the runs of characters other than ASCII white space.
SIZE = r"CAST(coalesce(regexp_count(text, '[^\\x20\\x09-\\x0D]+'), 0) AS BIGINT)"
#: How much a document is preferred to others of its source: half as much with 100 words as with very many.
PREFERENCE = "size / (size + 100D)"
#: A number in (0, 1) that stays with a document.
CHANCE = "(shiftrightunsigned(xxhash64(doc_id, text, 'mixture'), 11) + 0.5D) / 9007199254740992D"
#: Random odds over inclusion odds, brought back to the range from 0 to 1.
RANK = "chance * (1 - part) / (chance * (1 - part) + (1 - chance) * part * preference)"


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                   most_copies: int = MOST_COPIES) -> DataFrame:
    """``source, source_size, target`` for the table ``source, source_size``.

    Sources are filled in the order in which they reach their cap: from the first
    that stays below its own, all share what is left by weight.
    """
    weight = "element_at(array({}), CAST((row_number() OVER (ORDER BY source NULLS LAST) - 1) % {} + 1 AS INT))"
    named = sizes.selectExpr("*", weight.format(", ".join(map(str, weights)), len(weights)) + " AS weight",
                             f"{most_copies}D * source_size AS cap",
                             f"{share}D * sum(source_size) OVER () AS total")
    level = named.selectExpr(
        "*", "(total - coalesce(sum(cap) OVER (ORDER BY cap / weight, source ROWS BETWEEN UNBOUNDED PRECEDING AND 1 "
        "PRECEDING), 0)) / sum(weight) OVER (ORDER BY cap / weight, source ROWS BETWEEN CURRENT ROW AND UNBOUNDED "
        "FOLLOWING) AS level")
    return level.selectExpr("source", "source_size", "weight", "cap",
                            "max(CASE WHEN level * weight <= cap THEN level END) OVER () AS level").selectExpr(
        "source", "source_size", "least(cap, coalesce(level * weight, cap)) AS target")


def mixture_cuts(docs: DataFrame, targets: DataFrame) -> DataFrame:
    """``source, source_size, target, whole, part, cut`` from ``source, size, preference, chance``: each document is taken ``whole``
    times, and once more if its rank is at most ``cut``."""
    plan = targets.selectExpr("source", "source_size", "target",
                              "CAST(if(source_size > 0, floor(target / source_size), 0) AS INT) AS whole",
                              "if(source_size > 0, target / source_size, 0D) AS copies").selectExpr(
        "source", "source_size", "target", "whole", "copies - whole AS part")
    plan = materialize(plan, "mixture")
    ranked = docs.join(plan.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).where(
        "part > 0 AND size > 0").selectExpr("source", "size", "part * source_size AS wanted", f"{RANK} AS rank")
    ranked = ranked.selectExpr("*", f"CAST(rank * {RANGES} AS INT) AS range")
    ranges = (ranked.groupBy("source", "range").agg(F.sum("size").alias("words"), F.first("wanted").alias("wanted"))
              .selectExpr("source AS name", "range AS at", "wanted", "words",
                          "sum(words) OVER (PARTITION BY source ORDER BY range) - words AS before"))
    open_ = materialize(ranges.where("before < wanted AND wanted <= before + words")
                        .select("name", "at", "before"), "mixture")
    inside = ranked.join(open_, F.col("source").eqNullSafe(F.col("name")) & (F.col("range") == F.col("at")))
    # The document at the border is taken if that brings the source closer to its target.
    cuts = inside.selectExpr("source AS name", "rank", "wanted", "size", "before",
                             "before + sum(size) OVER (PARTITION BY source, at ORDER BY rank) AS words").groupBy(
        "name").agg(F.expr("max(CASE WHEN words - size / 2 <= wanted THEN rank END)").alias("found"),
                    F.min(F.expr("rank")).alias("least"))
    return materialize(plan.join(cuts, F.col("source").eqNullSafe(F.col("name")), "left").selectExpr(
        "source", "source_size", "target", "whole", "part",
        "coalesce(found, least - 1e-12D, if(part > 0, 1D, 0D)) AS cut"), "mixture")


def copies_taken(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                 most_copies: int = MOST_COPIES, preference: str = PREFERENCE) -> DataFrame:
    """``doc_id, size, source_size, target, copies`` for every row of ``docs`` (``doc_id``, ``text``, ``source``).

    ``preference`` is an expression of ``size``, ``source`` and ``doc_id`` that is above 0 for texts with words.
    """
    sized = materialize(docs.selectExpr("doc_id", "source", f"{SIZE} AS size", f"{CHANCE} AS chance").selectExpr(
        "*", f"{preference} AS preference"), "sizes")
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    cuts = mixture_cuts(sized, source_targets(sizes, weights, share, most_copies))
    return sized.join(cuts.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).selectExpr(
        "doc_id", "size", "source_size", "target",
        f"whole + if(part > 0 AND size > 0 AND {RANK} <= cut, 1, 0) AS copies")


def mixed(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
          most_copies: int = MOST_COPIES, preference: str = PREFERENCE) -> DataFrame:
    """The rows of ``docs`` (``doc_id``, ``text``, ``source`` and others), each as often as the mix takes it."""
    sized = docs.selectExpr("doc_id", "source", f"{SIZE} AS size", f"{CHANCE} AS chance").selectExpr(
        "*", f"{preference} AS preference").drop("doc_id")
    sized = materialize(sized, "sizes")
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    cuts = mixture_cuts(sized, source_targets(sizes, weights, share, most_copies)).select(
        F.struct("source", "whole", "part", "cut").alias("_plan"))
    rows = docs.select(F.struct("*").alias("_row"), F.expr(SIZE).alias("size"), F.expr(CHANCE).alias("chance"),
                       "doc_id", "source").selectExpr("_row", "size", "chance", f"{preference} AS preference")
    return rows.join(cuts, F.expr("_row.source <=> _plan.source")).selectExpr(
        "_row", "size", "chance", "preference", "_plan.whole", "_plan.part", "_plan.cut").selectExpr(
        "_row", f"explode(array_repeat(0, whole + if(part > 0 AND size > 0 AND {RANK} <= cut, 1, 0)))").select("_row.*")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its size, its source's size and target, and the words that the mix takes of it."""
    return copies_taken(spark.read.parquet(table_path(data_dir, "documents"))).selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken")
