"""Resolution of categories to their roots, checked against a direct walk."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shoplens.operators import hierarchy
from tests.helpers import FIXTURE_TREE, rows, tree_df


def walk(edges):
    """Resolve by walking each category's parents one at a time (the definition)."""
    parents = {}
    for c, p in set(edges):
        if c is not None:
            parents.setdefault(c, set()).add(p)
    resolved, unresolved = {}, {}
    for start in parents:
        cur, seen, depth = start, {start}, 0
        while True:
            ps = parents[cur]
            if len(ps) >= 2:
                unresolved[start] = "conflict"
                break
            (p,) = ps
            if p is None:
                resolved[start] = (cur, depth)
                break
            if p not in parents:
                unresolved[start] = "missing"
                break
            if p in seen:
                unresolved[start] = "cycle"
                break
            seen.add(p)
            cur, depth = p, depth + 1
    return resolved, unresolved


def check(spark, edges):
    res = hierarchy.resolve_categories(tree_df(spark, edges))
    resolved, unresolved = walk(edges)
    assert {r[0]: (r[1], r[2]) for r in rows(res.resolved)} == resolved
    assert dict(rows(res.unresolved)) == unresolved


def test_fixture_forest(spark):
    res = hierarchy.resolve_categories(tree_df(spark, FIXTURE_TREE))
    assert sorted(rows(res.resolved)) == [(1, 1, 0), (2, 1, 1), (3, 1, 2), (4, 4, 0), (5, 4, 1),
                                          (6, 6, 0)]
    assert sorted(rows(res.unresolved)) == [(7, "missing"), (8, "cycle"), (9, "cycle")]


def test_strict_mode_raises_on_unresolved(spark):
    with pytest.raises(ValueError):
        hierarchy.category_ancestors(tree_df(spark, FIXTURE_TREE), strict=True)
    assert sorted(rows(hierarchy.category_ancestors(tree_df(spark, FIXTURE_TREE[:6])))) == [
        (1, 1), (2, 1), (3, 1), (4, 4), (5, 4), (6, 6)]


def test_dirty_forest(spark):
    edges = [(1, None), (1, None), (2, 1), (3, 2), (3, 2), (10, None), (10, 1), (11, 10),
             (20, 21), (21, 22), (22, 20), (23, 22), (30, 30), (31, 30), (40, 1), (40, 2),
             (41, 40), (50, 999), (51, 50), (None, 1), (None, None)]
    check(spark, edges)


def test_deep_chain_depth_is_exact(spark):
    edges = [(0, None)] + [(i, i - 1) for i in range(1, 600)]
    res = hierarchy.resolve_categories(tree_df(spark, edges))
    got = dict((r[0], r[2]) for r in rows(res.resolved))
    assert len(got) == 600 and got[599] == 599 and got[300] == 300


def test_without_broadcast_matches(spark):
    res = hierarchy.resolve_categories(tree_df(spark, FIXTURE_TREE), broadcast_max=0)
    assert sorted(rows(res.resolved))[-1] == (6, 6, 0)


forests = st.lists(st.tuples(st.integers(0, 12), st.one_of(st.none(), st.integers(0, 14))),
                   min_size=1, max_size=25)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(edges=forests)
def test_random_forests_match_walk(spark, edges):
    check(spark, edges)


def test_profile_and_roots(spark):
    edges = FIXTURE_TREE + [(1, None), (6, 2)]
    tree = tree_df(spark, edges)
    assert rows(hierarchy.category_profile(tree)) == [(11, 10, 9, 4, 3)]
    assert sorted(r[0] for r in rows(hierarchy.root_categories(tree))) == [1, 4, 6]
    by_parent = rows(hierarchy.categories_by_parent(tree))
    assert [r[1] for r in by_parent] == sorted(r[1] for r in by_parent)
    assert (6, 2) in by_parent and len(by_parent) == 7
    assert sorted(rows(hierarchy.parent_categories(tree)), key=str) == sorted(
        [(None,), (1,), (2,), (4,), (8,), (9,), (99,)], key=str)


def test_unresolved_count_matches_rows(spark):
    res = hierarchy.resolve_categories(tree_df(spark, FIXTURE_TREE + [(12, 13), (13, None),
                                                                      (13, 1)]))
    assert res.unresolved_count == res.unresolved.count() == 5
