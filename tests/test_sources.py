"""CSV readers and writers: round trips that keep nulls, spaces and types."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from shoplens.operators import hierarchy
from shoplens.sources import files
from shoplens.sources.catalog import cached_views
from tests.helpers import FIXTURE_TREE, SUNDAY, events_df, multiset, props_df, rows, tree_df


def test_event_csv_with_na_and_empty_fields(spark, tmp_path):
    path = tmp_path / "events.csv"
    path.write_text(
        "timestamp,visitorid,event,itemid,transactionid\n"
        f"{SUNDAY},1,view,10,\n"
        f"{SUNDAY},1,view,10,NA\n"
        f"{SUNDAY},NA,View ,,500\n"
        f"{SUNDAY},2,\tview,20,501\n"
        f",3,,30,NA\n")
    got = rows(files.read_events(spark, str(path)))
    assert got == [(SUNDAY, 1, "view", 10, None), (SUNDAY, 1, "view", 10, None),
                   (SUNDAY, None, "View ", None, 500), (SUNDAY, 2, "\tview", 20, 501),
                   (None, 3, None, 30, None)]


def test_property_csv_round_trip(spark, tmp_path):
    data = [(SUNDAY, 1, "790", "a,b"), (SUNDAY, 1, "790", 'say "hi"'), (SUNDAY, 1, "790", ""),
            (SUNDAY, 1, "790", None), (SUNDAY, 1, "790", " 1 "), (SUNDAY, 1, "790", "NA"),
            (None, None, None, None)]
    half = len(data) // 2
    paths = []
    for i, part in enumerate((data[:half], data[half:])):
        p = str(tmp_path / f"part{i}")
        files.write_csv(props_df(spark, part), p, header=("timestamp", "itemid", "property",
                                                         "value"))
        paths.append(p)
    got = rows(files.read_item_properties(spark, paths))
    assert multiset(got) == multiset(data)


def test_category_tree_modes_give_same_profile(spark, tmp_path):
    p = str(tmp_path / "tree")
    files.write_csv(tree_df(spark, FIXTURE_TREE), p)
    profiles = {mode: rows(hierarchy.category_profile(files.read_category_tree(spark, p, mode)))
                for mode in (files.DECLARED, files.INFERRED, files.STRINGS)}
    assert profiles[files.DECLARED] == profiles[files.INFERRED] == profiles[files.STRINGS] == [
        (9, 9, 9, 3, 3)]


def test_single_file_write_refuses_existing_path(spark, tmp_path):
    p = str(tmp_path / "anc")
    anc = spark.createDataFrame([(1, 1), (2, 1)], "categoryid long, ancestorid long")
    files.write_csv(anc, p, single_file=True)
    assert len(list((tmp_path / "anc").glob("part-*.csv"))) == 1
    with pytest.raises(AnalysisException):
        files.write_csv(anc, p)
    assert sorted(rows(files.read_category_ancestors(spark, p))) == [(1, 1), (2, 1)]
    files.write_csv(anc.limit(1), p, mode="overwrite", single_file=True)
    assert len(rows(files.read_category_ancestors(spark, p))) == 1


def test_cached_views_are_released(spark):
    ev = events_df(spark, [(SUNDAY, 1, "view", 1, None)])
    with cached_views(spark, {"clickstream_view_test": ev}, cache=["clickstream_view_test"]):
        assert spark.catalog.isCached("clickstream_view_test")
        assert spark.sql("SELECT count(*) FROM clickstream_view_test").collect()[0][0] == 1
    assert not spark.catalog.isCached("clickstream_view_test")
