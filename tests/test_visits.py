"""Visits, paths to a purchase and retention on hand-made events."""

from __future__ import annotations

import random

from shoplens.operators import visits
from tests.helpers import HOUR, SUNDAY, events_df, multiset, norm, rows

GAP = visits.VISIT_GAP_MS


def test_visits_join_over_slot_and_day_borders(spark):
    midnight = SUNDAY + 24 * HOUR
    events = events_df(spark, [
        (midnight - 1, 1, "view", 10, None), (midnight + GAP - 1, 1, "addtocart", None, None),  # exactly the gap
        (midnight + 2 * GAP, 1, "transaction", 10, 5),  # one millisecond more
        (midnight + 2 * GAP, 1, "View", 10, 5), (midnight + 2 * GAP, 1, "View", 10, 5),
        (midnight, 2, None, None, None), (None, 1, "view", 10, None), (midnight, None, "view", 10, None),
        (-5, 3, "view", 1, None), (5, 3, "view", 1, None)])
    assert sorted(rows(visits.visit_sessions(events))) == [
        (1, midnight - 1, midnight + GAP - 1, 2, 1, 1, 0), (1, midnight + 2 * GAP, midnight + 2 * GAP, 3, 0, 0, 1),
        (2, midnight, midnight, 1, 0, 0, 0), (3, -5, 5, 2, 2, 0, 0)]


def test_visits_match_a_walk_through_each_visitor(spark):
    rng = random.Random(4)
    log = [(SUNDAY + rng.randrange(40 * GAP) // 1000 * 1000, rng.randrange(12), "view", 1, None) for _ in range(600)]
    want, last = [], {}
    for ts, visitor, *_ in sorted(log):
        if visitor in last and ts - last[visitor][2] <= GAP:
            last[visitor][2:] = ts, last[visitor][3] + 1
        else:
            last[visitor] = [visitor, ts, ts, 1]
            want.append(last[visitor])
    got = visits.visit_sessions(events_df(spark, log)).select("visitorid", "start_ms", "end_ms", "events")
    assert multiset(rows(got)) == multiset(want)


def test_monthly_visits(spark):
    june = SUNDAY + 24 * HOUR
    events = events_df(spark, [(june - 60_000, 1, "view", 1, None), (june + 60_000, 1, "transaction", 1, 1),
                               (june + 10 * HOUR, 1, "view", 1, None), (june + 10 * HOUR, 2, "view", 1, None)])
    got = rows(visits.monthly_visits(visits.visit_sessions(events)))
    assert got == [("2015-05-01", 1, 1, 0, 1, 2.0, 2.0, 1.0), ("2015-06-01", 2, 2, 2, 0, 1.0, 0.0, 0.0)]


def test_conversion_paths(spark):
    events = events_df(spark, [
        (5, 1, "transaction", 1, 1), (10, 1, "view", 1, None), (20, 1, "addtocart", 1, None), (15, 1, "transaction", 1, 2),
        (12, 1, "view", 1, None), (12, 1, "view", 1, None),
        (7, 2, "view", 1, None), (7, 2, "transaction", 1, 3), (7, 2, "addtocart", 1, None),  # all at once
        (9, 3, "transaction", 1, 4), (10, 3, "view", 1, None),  # bought before it was viewed
        (1, 4, "addtocart", 1, None), (1, 5, "VIEW", 1, None), (None, 5, "view", 1, None)])
    assert sorted(rows(visits.conversion_paths(events)), key=lambda r: r[0]) == [
        (1, 1, 10, 20, 5, False, 5), (2, 1, 7, 7, 7, True, 0), (3, 1, 10, None, 9, False, None),
        (4, 1, None, 1, None, False, None)]


def test_more_events_make_more_tasks_of_conversion_paths(spark, monkeypatch):
    monkeypatch.setattr(visits, "TASK_EVENTS", 10)
    events = events_df(spark, [(SUNDAY + v, v % 50, "view", v, None) for v in range(1000)])
    paths = visits.conversion_paths(events)
    assert paths.rdd.getNumPartitions() == 100 and paths.count() == 1000


def test_retention(spark):
    day = 24 * HOUR
    events = events_df(spark, [(SUNDAY, 1, "view", 1, None), (SUNDAY + 70 * day, 1, None, None, None),
                               (SUNDAY + 71 * day, 1, "view", 1, None), (SUNDAY, 2, "view", 1, None),
                               (SUNDAY + 230 * day, 2, "view", 1, None),  # over the end of the year
                               (SUNDAY + day, 3, "view", 1, None), (None, 4, "view", 1, None)])
    assert sorted(rows(visits.visitor_retention(events))) == [
        ("2015-05-01", 0, 2, 1.0), ("2015-05-01", 3, 1, 0.5), ("2015-05-01", 8, 1, 0.5), ("2015-06-01", 0, 1, 1.0)]
    assert norm(visits.visitor_retention(events.limit(0)).count()) == 0
