"""Funnel counts, ratios and orderings on hand-made events."""

from __future__ import annotations

import pytest

from shoplens.operators import funnel
from tests.helpers import FIXTURE_EVENTS, SUNDAY, events_df, rows


@pytest.fixture(scope="module")
def events(spark):
    return events_df(spark, FIXTURE_EVENTS)


def test_action_counts(events):
    assert rows(funnel.action_counts(events)) == [(8, 4, 1, 2)]


def test_conversion_ratios_and_null_cart_ratio(events):
    got = {r.visitorid: r for r in funnel.visitor_conversion(events).collect()}
    assert (got[1].transactions_to_total, got[1].transactions_to_add_to_cart) == (0.25, 1.0)
    assert (got[2].transactions_to_total, got[2].transactions_to_add_to_cart) == (1.0, None)
    assert (got[3].transactions_to_total, got[3].transactions_to_add_to_cart) == (0.0, None)


def test_kinds_match_exactly(spark):
    ev = events_df(spark, [(SUNDAY, 1, "View", 1, None), (SUNDAY, 1, "view ", 1, None),
                           (SUNDAY, 1, None, 1, None), (SUNDAY, 1, "TRANSACTION", 1, None),
                           (SUNDAY, 1, "view", 1, None)])
    assert rows(funnel.action_counts(ev)) == [(5, 1, 0, 0)]


def test_null_visitor_is_one_group_and_sorts_first_among_equals(spark):
    ev = events_df(spark, [(SUNDAY, None, "transaction", 1, 9), (SUNDAY, None, "view", 1, None),
                           (SUNDAY, 5, "transaction", 1, 8), (SUNDAY, 4, "view", 2, None),
                           (SUNDAY, 3, "transaction", 1, 7), (SUNDAY, 3, "transaction", 1, 6)])
    conv = funnel.visitor_conversion(ev)
    assert [r.visitorid for r in conv.collect()] == [3, None, 5, 4]
    assert rows(funnel.visitor_count(ev)) == [(4,)]
    top = funnel.top_buyers(conv, k=3).collect()
    assert [(r["rank"], r.visitorid) for r in top] == [(1, 3), (2, None), (3, 5)]


def test_high_value_rules_are_independent(spark):
    data = [(SUNDAY + i, 7, "transaction", 1, i) for i in range(11)]
    data += [(SUNDAY, 8, "transaction", 1, 100), (SUNDAY, 8, "view", 1, None),
             (SUNDAY, 9, "transaction", 1, 101)]
    conv = funnel.with_conversion(funnel.visitor_funnel(events_df(spark, data)))
    got = sorted((r.rule, r.visitorid) for r in funnel.high_value_visitors(conv).collect())
    assert got == [("count", 7), ("ratio", 7), ("ratio", 9)]


def test_item_conversion(events):
    got = {r.itemid: tuple(r)[1:] for r in funnel.item_conversion(events).collect()}
    assert got == {10: (6, 4, 1, 1, 0.25, 0.25), 20: (1, 0, 0, 1, None, None),
                   30: (1, 0, 0, 0, None, None)}
    assert [r.itemid for r in funnel.item_conversion(events).collect()][:2] == [10, 20]
