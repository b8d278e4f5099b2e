"""Similar items, recommendations of new items and likely buyers on hand-made events."""

from __future__ import annotations

import random

import pytest
from shoplens.plans import recommendations
from tests.helpers import HOUR, SUNDAY, events_df

DAY = 24 * HOUR


def test_recommendations_are_judged_by_later_events(spark, tmp_path):
    def log(name, events):
        events_df(spark, events).write.parquet(f"{tmp_path / name}/clickstream.parquet")
        return str(tmp_path / name)

    before = [(SUNDAY - 1, v, "view", i, None) for v in range(6) for i in range(6) if (v + i) % 3]
    after = [(SUNDAY, 0, "view", 0, None), (SUNDAY, 0, "view", 3, None), (SUNDAY, 1, "view", 2, None),
             (SUNDAY, 0, "view", 1, None), (SUNDAY, 99, "view", 0, None), (SUNDAY, 0, "view", 99, None)]
    got = recommendations.evaluate_recommendations(spark, log("both", before + after), SUNDAY).first()
    assert tuple(got) == (2, 3, 3, 3, 1.0, 1.0)  # fewer than ten items are new, so all are recommended
    none = recommendations.evaluate_recommendations(spark, log("late", after), SUNDAY).first()
    assert tuple(none) == (0, 0, 0, 0, None, None)
