"""Item states over time, property snapshots and counts over category branches, on hand-made rows."""

from __future__ import annotations

from shoplens.operators import enrich, hierarchy, properties
from tests.helpers import events_df, multiset, props_df, rows, tree_df

PROPS = [
    (10, 1, "categoryid", " 3 "), (20, 1, "categoryid", None), (30, 1, "categoryid", "none"), (30, 1, "categoryid", "5"),
    (30, 1, "categoryid", None), (15, 1, "available", "1"), (25, 1, "available", None), (25, 1, "available", "0"),
    (25, 1, "available", "0"), (12, 1, "790", "x"), (10, 2, "available", "1"), (None, 1, "available", "9"),
    (10, None, "available", "9"), (10, 1, None, "9"),
]


def test_events_see_the_latest_earlier_state(spark):
    tree = tree_df(spark, [(3, 1), (1, None), (5, 99)])
    times = [5, 10, 11, 15, 16, 20, 21, 25, 26, 31, None]
    events = [(t, 7, "view", 1, None) for t in times] + [(16, 7, "view", 1, None), (11, 7, None, 2, None),
                                                         (11, 7, "view", 3, None), (11, None, "view", None, None)]
    got = enrich.events_with_item_state(events_df(spark, events), props_df(spark, PROPS),
                                        hierarchy.category_ancestors(tree))
    state = {5: (None, None, None), 10: (None, None, None), 11: (3, 1, None), 15: (3, 1, None), 16: (3, 1, "1"),
             20: (3, 1, "1"), 21: (None, None, "1"), 25: (None, None, "1"), 26: (None, None, "0"),
             31: (None, None, "0"), None: (None, None, None)}  # "none" is the greatest text at 30 and no number
    want = [e + state[e[0]] for e in events[:12]] + [
        events[12] + (None, None, "1"), events[13] + (None, None, None), events[14] + (None, None, None)]
    assert got.columns == ["ts_ms", "visitorid", "event", "itemid", "transactionid", "categoryid", "ancestorid", "available"]
    assert multiset(rows(got)) == multiset(want)


def test_latest_properties_and_periods(spark):
    props = props_df(spark, PROPS + [(40, 2, "available", "0"), (50, 2, "available", "1"), (60, 2, "available", "1")])
    assert sorted(rows(properties.latest_properties(props, 20))) == [
        (1, "790", "x", 12), (1, "available", "1", 15), (1, "categoryid", None, 20), (2, "available", "1", 10)]
    assert multiset(rows(properties.property_periods(props))) == multiset([
        (1, "790", "x", 12, None), (1, "available", "1", 15, 25), (1, "available", "0", 25, None),
        (1, "categoryid", " 3 ", 10, 20), (1, "categoryid", None, 20, 30), (1, "categoryid", "none", 30, None),
        (2, "available", "1", 10, 40), (2, "available", "0", 40, 50), (2, "available", "1", 50, None)])


def test_branches_of_a_deep_chain_count_items_once(spark):
    depth = 500
    tree = tree_df(spark, [(0, None)] + [(k, k - 1) for k in range(1, depth)] + [(1000, 0), (2000, 2001), (2001, 2000)])
    props = props_df(spark, [(1, 1, "categoryid", str(depth - 1)), (2, 1, "categoryid", "250"), (3, 1, "categoryid", "1000"),
                             (1, 2, "categoryid", "250"), (1, 3, "categoryid", "2000"), (1, None, "categoryid", "3")])
    events = events_df(spark, [(1, 1, "view", 1, None)] * 3 + [(1, 1, "view", 2, None), (1, 1, "view", None, None)])
    got = {r[0]: r[1:] for r in rows(enrich.category_item_counts(events, props, hierarchy.category_branches(tree)))}
    assert len(got) == depth + 1
    assert got[0] == got[250] == (2, 4) and got[251] == got[depth - 1] == got[1000] == (1, 3)


def test_top_items_by_visitors(spark):
    ancestors = hierarchy.category_ancestors(tree_df(spark, [(1, None), (2, 1), (3, None)]))
    props = props_df(spark, [(1, i, "categoryid", "2") for i in range(12)] + [(2, 0, "categoryid", "3"),
                                                                             (3, 0, "categoryid", "1")])
    events = events_df(spark, [(1, v, "view", i, None) for i in range(12) for v in range(1 if i < 11 else 2)]
                       + [(1, 0, "view", 5, None)] * 50 + [(1, None, "view", 0, None)])
    got = sorted(rows(enrich.category_top_items(events, props, ancestors)))
    assert got == [(1, 1, 11, 2)] + [(1, k + 2, k, 1) for k in range(9)] + [(3, 1, 0, 1)]
