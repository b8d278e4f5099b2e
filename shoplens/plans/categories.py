"""Category-forest jobs: profiles, roots, and resolution of every category to its root."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import hierarchy
from shoplens.plans.delivery import deliver_counted, log, report_row
from shoplens.session import new_work_dir
from shoplens.sources.files import read_category_ancestors as read_ancestors_csv
from shoplens.sources.files import write_csv
from shoplens.sources.tables import load_category_tree


def category_tree_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: records, distinct records, categories, parentless rows and roots, as found."""
    return hierarchy.category_profile(load_category_tree(spark, data_dir))


def export_roots(spark: SparkSession, data_dir: str, out_path: str) -> DataFrame:
    """Resolve every category to its root and write the map as one headered CSV file.

    Writing to an existing path is an error. Unresolved categories are delivered
    beside the file (``<out_path>_unresolved``) and counted in the log, and the
    number of distinct roots reached is reported. Returns the resolved map.
    """
    res = hierarchy.resolve_categories(load_category_tree(spark, data_dir))
    ancestors = res.resolved.select("categoryid", "ancestorid")
    write_csv(ancestors, out_path, mode="errorifexists", single_file=True)
    _, unresolved = deliver_counted(res.unresolved, posixpath.dirname(out_path),
                                    posixpath.basename(out_path) + "_unresolved")
    if unresolved:
        log.warning("%d categories cannot be resolved to a root; see %s_unresolved",
                    unresolved, out_path)
    report_row("roots reached", hierarchy.ancestor_count(ancestors))
    log.info("category roots written to %s after %d rounds", out_path, res.rounds)
    return ancestors


def export_category_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The category-to-root map, written as one headered CSV file in a new folder."""
    out = posixpath.join(new_work_dir(spark, "export_category_roots"), "category_roots")
    return export_roots(spark, data_dir, out)


def read_category_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the category-to-root map as CSV, then reload it under its declared schema."""
    out = posixpath.join(new_work_dir(spark, "read_category_ancestors"), "category_roots")
    export_roots(spark, data_dir, out)
    return read_ancestors_csv(spark, out)


def root_categories(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Categories listed without a parent, also written as one headered CSV file
    (replacing an existing one)."""
    roots = hierarchy.root_categories(load_category_tree(spark, data_dir))
    out_path = out_path or posixpath.join(new_work_dir(spark, "root_categories"), "roots")
    write_csv(roots, out_path, mode="overwrite", single_file=True)
    log.info("root categories written to %s", out_path)
    return roots


def parent_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct parent ids, the root marker (null) included."""
    return hierarchy.parent_categories(load_category_tree(spark, data_dir))


def categories_by_parent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-root edges in parent order."""
    return hierarchy.categories_by_parent(load_category_tree(spark, data_dir))


def ancestor_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: distinct roots reached by the category-to-root map."""
    return hierarchy.ancestor_count(
        hierarchy.category_ancestors(load_category_tree(spark, data_dir)))


def category_depths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Root and depth of every resolvable category."""
    return hierarchy.resolve_categories(load_category_tree(spark, data_dir)).resolved


def root_tree_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per root: resolved categories under it and the deepest level."""
    resolved = hierarchy.resolve_categories(load_category_tree(spark, data_dir)).resolved
    return hierarchy.root_tree_sizes(resolved)


def unresolved_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every category that cannot be resolved to a root, with the reason."""
    return hierarchy.resolve_categories(load_category_tree(spark, data_dir)).unresolved
