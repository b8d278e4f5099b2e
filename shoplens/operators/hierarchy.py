"""The category forest: roots, edges, profiles and resolution of every category to its root.

Resolution walks parent pointers set-at-a-time by pointer jumping: each round
joins the still-walking categories with the current pointer table, so a chain of
depth ``d`` resolves in about ``log2(d)`` rounds whatever its length, and every
round is a distributed equi-join. Each round's table is checkpointed to the
shared checkpoint folder so the lineage stays short and a lost executor only
loses the current round.

A category resolves when the walk from it reaches a root (a category whose only
parent is null) through categories that each have exactly one parent, each
parent having a row of its own, and no category repeating. Otherwise it is
unresolved with the reason first met on the walk: ``conflict`` (two or more
parents), ``missing`` (a parent with no row) or ``cycle``.
"""

from __future__ import annotations

import logging
import posixpath
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from shoplens.session import materialize, new_work_dir

log = logging.getLogger(__name__)

ROOT = "root"
CONFLICT = "conflict"
MISSING = "missing"
CYCLE = "cycle"
STEP = "step"

# Pointer tables up to this many categories are broadcast to the join; the
# count is taken before the first round, so the broadcast size is bounded.
BROADCAST_MAX_CATEGORIES = 1_000_000
# Pointer jumps chained in one job before the table is written out: each jump
# doubles the distance covered, two per job halve the number of jobs while the
# plan of a job stays small (it scans the previous table four times).
JUMPS_PER_ROUND = 2


def root_categories(tree: DataFrame) -> DataFrame:
    """Distinct categories listed with a null parent; no validation."""
    return (tree.where("parentid IS NULL AND categoryid IS NOT NULL")
            .select("categoryid").distinct())


def parent_categories(tree: DataFrame) -> DataFrame:
    """Distinct parent ids, with one null row when any row has no parent."""
    return tree.select("parentid").distinct()


def categories_by_parent(tree: DataFrame) -> DataFrame:
    """Distinct non-root edges in parent order, then category order."""
    return (tree.where(F.col("parentid").isNotNull())
            .select("categoryid", "parentid").distinct()
            .orderBy(F.col("parentid").asc(), F.col("categoryid").asc_nulls_first()))


def category_profile(tree: DataFrame) -> DataFrame:
    """One row: records, distinct_records, categories, root_records, roots.

    Rows are first counted per distinct edge, which shrinks the input once; the
    profile is then a single aggregation over the edges.
    """
    edges = tree.groupBy("categoryid", "parentid").agg(F.expr("count(1) AS n"))
    return edges.agg(*[F.expr(e) for e in (
        "CAST(coalesce(sum(n), 0) AS BIGINT) AS records",
        "count(1) AS distinct_records",
        "count(DISTINCT categoryid) AS categories",
        "CAST(coalesce(sum(CASE WHEN parentid IS NULL THEN n END), 0) AS BIGINT) AS root_records",
        "count(DISTINCT CASE WHEN parentid IS NULL THEN categoryid END) AS roots",
    )])


def category_nodes(tree: DataFrame) -> DataFrame:
    """One row per category: its state (root, conflict, missing or step) and parent.

    Only categories with a parent are joined to check that the parent has a
    row; null keys never enter the shuffle.
    """
    edges = tree.where("categoryid IS NOT NULL").select("categoryid", "parentid").distinct()
    nodes = edges.groupBy("categoryid").agg(F.expr("count(1) AS parents"),
                                            F.expr("max(parentid) AS parentid"))
    known = nodes.selectExpr("categoryid AS known_parent")
    has_parent = nodes.where("parentid IS NOT NULL")
    with_parent = (has_parent.join(known, F.expr("parentid = known_parent"), "left")
                   .unionByName(nodes.where("parentid IS NULL")
                                .selectExpr("*", "CAST(NULL AS BIGINT) AS known_parent")))
    return with_parent.selectExpr(
        "categoryid", "parentid",
        f"""CASE WHEN parents >= 2 THEN '{CONFLICT}'
                 WHEN parentid IS NULL THEN '{ROOT}'
                 WHEN known_parent IS NULL THEN '{MISSING}'
                 ELSE '{STEP}' END AS state""")


@dataclass
class CategoryResolution:
    """Result of resolving the forest.

    ``resolved``: categoryid, ancestorid (the root), depth (parent steps to it).
    ``unresolved``: categoryid, reason; ``unresolved_count`` its row count.
    """

    resolved: DataFrame
    unresolved: DataFrame
    rounds: int
    unresolved_count: int


def resolve_categories(tree: DataFrame, broadcast_max: int = BROADCAST_MAX_CATEGORIES,
                       jumps_per_round: int = JUMPS_PER_ROUND) -> CategoryResolution:
    """Resolve every category to its root by pointer jumping; always terminates.

    Each row carries ``ptr`` (the category it currently points at), ``dist``
    (parent steps covered so far; BIGINT, as it keeps doubling on a cycle),
    and once finished ``outcome`` with ``root``.
    A round joins every unfinished row with the row its pointer names: it
    takes over its target's pointer and adds its target's distance, or takes
    over the target's outcome when the target has finished. The unfinished
    count falls every round while any chain can still finish, so the loop stops
    once it no longer falls: the rows left are on or below a cycle.

    A round chains ``jumps_per_round`` such joins and is written as a Parquet
    table under the shared checkpoint folder, then read back: one job per
    round, with the lineage cut after it.
    """
    spark = tree.sparkSession
    work = new_work_dir(spark, "category_resolution")
    nodes = category_nodes(tree)
    start = nodes.selectExpr(
        "categoryid",
        f"CASE WHEN state = '{STEP}' THEN parentid END AS ptr",
        f"CAST(CASE WHEN state = '{STEP}' THEN 1 ELSE 0 END AS BIGINT) AS dist",
        f"CASE WHEN state <> '{STEP}' THEN state END AS outcome",
        f"CASE WHEN state = '{ROOT}' THEN categoryid END AS root",
    )
    state, counts = _materialize(start, posixpath.join(work, "round=0"))
    total, active = counts["rows"], counts["walking"]
    rounds = 0
    while active > 0:
        stepped = state
        for _ in range(jumps_per_round):
            stepped = _jump(stepped, broadcast=total <= broadcast_max)
        rounds += 1
        state, counts = _materialize(stepped, posixpath.join(work, f"round={rounds}"))
        if counts["walking"] == active:
            break
        active = counts["walking"]
    resolved = state.where(f"outcome = '{ROOT}'").selectExpr(
        "categoryid", "root AS ancestorid", "CAST(dist AS INT) AS depth")
    unresolved = state.where(f"outcome IS NULL OR outcome <> '{ROOT}'").selectExpr(
        "categoryid", f"coalesce(outcome, '{CYCLE}') AS reason")
    return CategoryResolution(resolved=resolved, unresolved=unresolved, rounds=rounds,
                              unresolved_count=counts["walking"] + counts["failed"])


def _jump(state: DataFrame, broadcast: bool) -> DataFrame:
    """One pointer jump of every unfinished row; finished rows pass unchanged.

    Only unfinished rows enter the join (their pointers are never null), so
    the finished rows, which soon are nearly all rows, are not shuffled to the
    single partition that null join keys would hash to. Many rows can point
    at the same target; the target side has one row per key, and adaptive
    execution splits a hot pointer's partition.
    """
    target = state.selectExpr("categoryid AS t_id", "ptr AS t_ptr", "dist AS t_dist",
                              "outcome AS t_outcome", "root AS t_root")
    if broadcast:
        target = F.broadcast(target)
    walking = state.where("outcome IS NULL")
    stepped = walking.join(target, F.expr("ptr = t_id"), "inner").selectExpr(
        "categoryid",
        "CASE WHEN t_outcome IS NULL THEN t_ptr END AS ptr",
        "dist + t_dist AS dist",
        "t_outcome AS outcome",
        "t_root AS root",
    )
    return state.where("outcome IS NOT NULL").unionByName(stepped)


def _materialize(df: DataFrame, path: str) -> tuple[DataFrame, dict]:
    """Write one round and read it back; its row and unfinished counts are
    observed while writing, so no extra job counts them."""
    observation = Observation()
    observed = df.observe(observation, F.expr("count(1) AS rows"),
                          F.expr("count_if(outcome IS NULL) AS walking"),
                          F.expr(f"count_if(outcome IN ('{CONFLICT}', '{MISSING}')) AS failed"))
    observed.write.parquet(path)
    return df.sparkSession.read.parquet(path), observation.get


def category_ancestors(tree: DataFrame, strict: bool = False) -> DataFrame:
    """categoryid -> ancestorid (its root; a root maps to itself).

    Unresolved categories are left out and logged; with ``strict`` any
    unresolved category raises instead.
    """
    res = resolve_categories(tree)
    unresolved = res.unresolved_count
    if unresolved:
        if strict:
            sample = [tuple(r) for r in res.unresolved.orderBy("categoryid").take(10)]
            raise ValueError(f"{unresolved} categories cannot be resolved to a root, e.g. {sample}")
        log.warning("%d categories cannot be resolved to a root and are left out", unresolved)
    return res.resolved.select("categoryid", "ancestorid")


def category_branches(tree: DataFrame) -> DataFrame:
    """(categoryid, branchid): every resolved category with itself and each category above it.

    Distances double from round to round: a category's known ancestors are extended by the
    known ancestors of the farthest of them, so a chain of depth ``d`` takes about ``log2(d)``
    rounds. The result has as many rows as the depths of all categories add up to.
    """
    resolved = resolve_categories(tree).resolved
    parents = category_nodes(tree).join(resolved, "categoryid", "left_semi")
    known = parents.selectExpr("categoryid", "explode(array(struct(categoryid AS branchid, 0 AS steps), "
                               "struct(parentid AS branchid, 1 AS steps))) AS up")
    known = materialize(known.selectExpr("categoryid", "up.*").where("branchid IS NOT NULL"), "category_branches")
    depth, reach = resolved.agg(F.max("depth")).first()[0] or 0, 1
    while reach < depth:
        above = known.where("steps > 0").selectExpr("categoryid AS branchid", "branchid AS above", "steps AS more")
        farther = known.where(F.col("steps") == reach).join(above, "branchid").selectExpr(
            "categoryid", "above AS branchid", "steps + more AS steps")
        known, reach = materialize(known.unionByName(farther), "category_branches"), 2 * reach
    return known.select("categoryid", "branchid")


def ancestor_count(ancestors: DataFrame) -> DataFrame:
    """One row: the number of distinct roots the category map reaches."""
    return ancestors.agg(F.count_distinct("ancestorid").alias("ancestors"))


def root_tree_sizes(depths: DataFrame) -> DataFrame:
    """Per root: resolved categories under it (itself included) and the deepest level."""
    return depths.groupBy("ancestorid").agg(F.expr("count(1) AS categories"),
                                            F.expr("CAST(max(depth) AS INT) AS max_depth"))


ROOT_CATEGORIES_SQL = """
SELECT DISTINCT categoryid FROM category_tree WHERE parentid IS NULL AND categoryid IS NOT NULL
"""

PARENT_CATEGORIES_SQL = "SELECT DISTINCT parentid FROM category_tree"

CATEGORIES_BY_PARENT_SQL = """
SELECT DISTINCT categoryid, parentid FROM category_tree WHERE parentid IS NOT NULL
ORDER BY parentid, categoryid NULLS FIRST
"""

CATEGORY_PROFILE_SQL = """
SELECT CAST(count(*) AS BIGINT) AS records,
       CAST((SELECT count(*) FROM (SELECT DISTINCT categoryid, parentid FROM category_tree)) AS BIGINT)
           AS distinct_records,
       CAST(count(DISTINCT categoryid) AS BIGINT) AS categories,
       CAST(count(*) FILTER (WHERE parentid IS NULL) AS BIGINT) AS root_records,
       CAST(count(DISTINCT categoryid) FILTER (WHERE parentid IS NULL) AS BIGINT) AS roots
FROM category_tree
"""

# The walk of the definition, written as a plain recursive query that carries
# the visited path: used as an independent statement of the resolution.
_CATEGORY_WALK_SQL = """
WITH RECURSIVE
edges AS (SELECT DISTINCT categoryid, parentid FROM category_tree WHERE categoryid IS NOT NULL),
nodes AS (SELECT categoryid, count(*) AS parents, max(parentid) AS parentid
          FROM edges GROUP BY categoryid),
walk(start, cur, depth, path) AS (
    SELECT categoryid, categoryid, 0, [categoryid] FROM nodes
    UNION ALL
    SELECT w.start, n.parentid, w.depth + 1, list_append(w.path, n.parentid)
    FROM walk w
    JOIN nodes n ON n.categoryid = w.cur
    JOIN nodes p ON p.categoryid = n.parentid
    WHERE n.parents = 1 AND NOT list_contains(w.path, n.parentid)
)
"""

CATEGORY_DEPTHS_SQL = _CATEGORY_WALK_SQL + """
SELECT w.start AS categoryid, w.cur AS ancestorid, CAST(w.depth AS INTEGER) AS depth
FROM walk w JOIN nodes n ON n.categoryid = w.cur
WHERE n.parents = 1 AND n.parentid IS NULL
"""

CATEGORY_ANCESTORS_SQL = f"""
SELECT categoryid, ancestorid FROM ({CATEGORY_DEPTHS_SQL})
"""

ANCESTOR_COUNT_SQL = f"""
SELECT CAST(count(DISTINCT ancestorid) AS BIGINT) AS ancestors FROM ({CATEGORY_DEPTHS_SQL})
"""

ROOT_TREE_SIZES_SQL = f"""
SELECT ancestorid, CAST(count(*) AS BIGINT) AS categories, CAST(max(depth) AS INTEGER) AS max_depth
FROM ({CATEGORY_DEPTHS_SQL}) GROUP BY ancestorid
"""

CATEGORY_BRANCHES_SQL = _CATEGORY_WALK_SQL + """
SELECT start AS categoryid, cur AS branchid FROM walk WHERE start IN (
    SELECT w.start FROM walk w JOIN nodes n ON n.categoryid = w.cur WHERE n.parents = 1 AND n.parentid IS NULL)
"""

UNRESOLVED_CATEGORIES_SQL = _CATEGORY_WALK_SQL + """
, last AS (SELECT start, arg_max(cur, depth) AS cur FROM walk GROUP BY start)
SELECT l.start AS categoryid,
       CASE WHEN n.parents >= 2 THEN 'conflict'
            WHEN p.categoryid IS NULL THEN 'missing'
            ELSE 'cycle' END AS reason
FROM last l
JOIN nodes n ON n.categoryid = l.cur
LEFT JOIN nodes p ON p.categoryid = n.parentid
WHERE NOT (n.parents = 1 AND n.parentid IS NULL)
"""
