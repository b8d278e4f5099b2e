"""Events joined with categories, roots and the property history."""

from __future__ import annotations

import random

import pytest

from shoplens.operators import enrich, hierarchy
from tests.helpers import (
    FIXTURE_EVENTS,
    FIXTURE_PROPS,
    FIXTURE_TREE,
    HOUR,
    SUNDAY,
    events_df,
    multiset,
    norm,
    props_df,
    rows,
    tree_df,
)


@pytest.fixture(scope="module")
def inputs(spark):
    tree = tree_df(spark, FIXTURE_TREE)
    return (events_df(spark, FIXTURE_EVENTS), props_df(spark, FIXTURE_PROPS), tree,
            hierarchy.category_ancestors(tree))


def test_active_item_categories(inputs):
    events, props, tree, _ = inputs
    assert sorted(rows(enrich.active_item_categories(events, props))) == [(10, 3), (10, 5),
                                                                          (20, 1)]
    assert rows(enrich.root_level_items(events, props, tree)) == [(20, 1)]


def test_event_root_categories_fan_out(inputs):
    events, props, _, anc = inputs
    got = rows(enrich.event_root_categories(events, props, anc))
    assert len(got) == 14
    assert sum(1 for r in got if r[0] == 10 and r[2] == 1) == 6
    assert sum(1 for r in got if r[0] == 10 and r[2] == 4) == 6
    assert sum(1 for r in got if r[0] == 20 and r[2] == 1) == 2


def test_category_funnel_counts_each_event_once_per_root(inputs):
    events, props, _, anc = inputs
    assert sorted(rows(enrich.category_funnel(events, props, anc))) == [(1, 7, 4, 1, 2),
                                                                       (4, 6, 4, 1, 1)]


def test_recency_weights_fixture(inputs):
    events, props, _, _ = inputs
    got = sorted(rows(enrich.property_recency_weights(events, props)))
    want = sorted([
        (SUNDAY, 10, 1, "790", 1.0),
        (SUNDAY + 12 * HOUR, 10, 1, "790", 2 / 3),
        (SUNDAY + 24 * HOUR, 10, 1, "790", 0.5),
        (SUNDAY + 48 * HOUR, 10, 1, "790", 1.0),
        (SUNDAY + 48 * HOUR, 10, 3, "790", 1.0),
    ])
    assert got == [tuple(norm(v) for v in r) for r in want]


def brute_force_weights(events, props):
    evs = {(t, i, v) for t, v, _, i, _ in events if t is not None and i is not None}
    recs = [(t, i, p) for t, i, p, _ in props
            if t is not None and i is not None and p is not None
            and p not in ("categoryid", "available")]
    out = {}
    for t, i, v in evs:
        for rt, ri, p in recs:
            if ri == i and rt < t:
                key = (t, i, v, p)
                out[key] = max(out.get(key, rt), rt)
    return [(t, i, v, p, norm(86400000 / (t - rt))) for (t, i, v, p), rt in out.items()]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_recency_weights_random_ties(spark, seed):
    rnd = random.Random(seed)
    base = SUNDAY
    times = [base + rnd.randrange(0, 6 * 86_400_000, 3_600_000) for _ in range(40)]
    events = [(rnd.choice(times), rnd.choice([1, 2, None]), "view", rnd.choice([1, 2, 3]), None)
              for _ in range(120)]
    props = [(rnd.choice(times + [None]), rnd.choice([1, 2, 3, None]),
              rnd.choice(["790", "888", "available", None]), "v") for _ in range(60)]
    got = rows(enrich.property_recency_weights(events_df(spark, events), props_df(spark, props)))
    assert multiset(got) == multiset(brute_force_weights(events, props))
