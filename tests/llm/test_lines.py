"""Dropping common lines against a plain version. All texts are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from shoplens.llm import lines

SPACE = " \t\n\v\f\r"
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _plain(rows, least):
    keys = [[x.strip(SPACE).translate(FOLD) for x in (text or "").split("\n")] for _, text in rows]
    count = Counter(k for found in keys for k in set(found) if k)
    out = []
    for (doc, text), found in zip(rows, keys):
        kept = [x for x, k in zip((text or "").split("\n"), found) if count[k] < least]
        out.append((doc, len(found), len(found) - len(kept), "\n".join(kept)))
    return out


def _rows():
    rng = random.Random(5)
    pool = ["Home | About", "home | about ", "\tHOME | ABOUT\r", "Été", "été", "ÉTÉ", " ", "ſ", "K", "k", "", " ", "\v"]
    rows = [(k, "\n".join(rng.choice(pool) if rng.random() < 0.5 else f"line {rng.randrange(60)}"
                          for _ in range(rng.randrange(1, 12)))) for k in range(80)]
    return rows + [(200, None), (201, ""), (202, "\n\n"), (203, "Home | About"), (203, "Home | About"), (203, "other"),
                   (None, "Home | About\nmine"), (None, "Home | About\nyours"), (204, "x\n" * 30_000 + "Home | About"),
                   (205, "home | about\n" * 20_000), (206, "long " * 100_000)]


@pytest.mark.parametrize("most", [lines.BROADCAST_MAX_KEYS, 0])
def test_matches_a_plain_version(spark, monkeypatch, most):
    monkeypatch.setattr(lines, "BROADCAST_MAX_KEYS", most)
    rows = _rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr(
        "*", "1 AS line", "'a' AS cut", "2 AS document", "3 AS version", "4 AS lines")
    got = [tuple(r) for r in lines.drop_common_lines(docs).collect()]
    want = _plain(rows, lines.LEAST_DOCUMENTS)
    assert Counter(got) == Counter(want)
    assert sum(dropped for _, _, dropped, _ in want) > 20_000


def test_no_rows(spark):
    assert lines.drop_common_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
