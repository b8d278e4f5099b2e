"""Event kinds and the scores derived from them.

Kinds match exactly: case and white space count, so ``View`` or ``view `` is an
unknown kind. A null kind is unknown too. Unknown kinds fall to the default
score, the same as a purchase.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The three event kinds of the log.
VIEW = "view"
ADD_TO_CART = "addtocart"
TRANSACTION = "transaction"
KNOWN_KINDS = (VIEW, ADD_TO_CART, TRANSACTION)

# Scores per kind for the explicit rating scale, with the score of every other kind.
EVENT_SCORE_WEIGHTS = {VIEW: 3, ADD_TO_CART: 7}
EVENT_SCORE_DEFAULT = 10

# Ratings per kind on the unit scale, with the rating of every other kind.
UNIT_RATING_WEIGHTS = {VIEW: 0.3, ADD_TO_CART: 0.7}
UNIT_RATING_DEFAULT = 1.0


def _sql(event: Column | str) -> str | None:
    """The SQL name of a column given by name; None for a column object."""
    return f"`{event}`" if isinstance(event, str) else None


def is_kind(event: Column | str, kind: str) -> Column:
    """True when ``event`` equals ``kind`` exactly, false otherwise (also for null)."""
    name = _sql(event)
    if name is not None:
        return F.expr(f"coalesce({name} = '{kind}', false)")
    return F.coalesce(event == F.lit(kind), F.lit(False))


def is_known_kind(event: Column | str) -> Column:
    """True for the three known kinds, false for anything else including null."""
    name = _sql(event)
    if name is not None:
        listed = ", ".join(f"'{k}'" for k in KNOWN_KINDS)
        return F.expr(f"coalesce({name} IN ({listed}), false)")
    return F.coalesce(event.isin(*KNOWN_KINDS), F.lit(False))


def count_kind(event: Column | str, kind: str) -> Column:
    """Aggregate: rows whose kind is exactly ``kind``."""
    name = _sql(event)
    if name is not None:
        return F.expr(f"count_if(coalesce({name} = '{kind}', false))")
    return F.count_if(is_kind(event, kind))


def kind_weight(event: Column | str, weights: Mapping[str, float | int],
                default: float | int) -> Column:
    """Map each kind to its weight; anything not listed, null included, gets ``default``."""
    name = _sql(event)
    if name is not None:
        cases = " ".join(f"WHEN {name} = '{k}' THEN {w!r}" for k, w in weights.items())
        return F.expr(f"CASE {cases} ELSE {default!r} END" if cases else repr(default))
    expr = None
    for kind, weight in weights.items():
        expr = (F.when(event == F.lit(kind), F.lit(weight)) if expr is None
                else expr.when(event == F.lit(kind), F.lit(weight)))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def with_curated_kind(events: DataFrame) -> DataFrame:
    """The events with their kind freed of white space at its ends and of capitals, and ``reason``: what an event
    lacks to be usable (``time``, ``visitor``, ``item``, or a known ``kind``), else null."""
    kind = r"translate(btrim(event, ' \t\r\n'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    listed = ", ".join(f"'{k}'" for k in KNOWN_KINDS)
    reason = f"""CASE WHEN ts_ms IS NULL THEN 'time' WHEN visitorid IS NULL THEN 'visitor' WHEN itemid IS NULL THEN 'item'
                      WHEN coalesce({kind} IN ({listed}), false) THEN NULL ELSE 'kind' END"""
    return events.withColumns({"reason": F.expr(reason), "event": F.expr(f"CASE WHEN {reason} IS NULL THEN {kind} ELSE event END")})
