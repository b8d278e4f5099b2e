"""Decoding and validating the text lines of the events topic.

A record is a valid event when its value splits at every comma into exactly
five fields, taken as they are (no trimming, no quote handling): timestamp,
visitor and item are base-10 integers within 64 bits, the kind is non-empty,
and the transaction id is empty, ``NA`` or such an integer. The same column
expressions serve batch tables and streams.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from shoplens.functions.parse import EVENT_HEADER, INTEGER_PATTERN, MISSING_MARKERS

POSITION = ("topic", "partition", "offset")
DECODED = ("ts_ms", "visitorid", "event", "itemid", "transactionid")

# Quarantine reasons, in the order they are tested.
REASON_NULL = "null"
REASON_HEADER = "header"
REASON_FIELDS = "fields"
REASON_CONTENT = "content"


# SQL text of the decoding rules; each output column is one SQL expression,
# which builds the plan with far fewer calls into the JVM than column objects.
_FIELDS = "split(`value`, ',', -1)"
_PATTERN = "'" + INTEGER_PATTERN.replace("\\", "\\\\") + "'"
_FIVE = f"coalesce(size({_FIELDS}) = 5, false)"


def _field(i: int) -> str:
    return f"try_element_at({_FIELDS}, {i + 1})"


def _strict(text: str) -> str:
    return f"CASE WHEN {text} RLIKE {_PATTERN} THEN try_cast({text} AS BIGINT) END"


_VALID = (f"coalesce(`value` IS NOT NULL AND {_FIVE}"
          f" AND {_strict(_field(0))} IS NOT NULL AND {_strict(_field(1))} IS NOT NULL"
          f" AND length({_field(2)}) > 0 AND {_strict(_field(3))} IS NOT NULL"
          f" AND ({_field(4)} IN ({', '.join(repr(m) for m in MISSING_MARKERS)})"
          f" OR {_strict(_field(4))} IS NOT NULL), false)")

_REASON = (f"CASE WHEN `value` IS NULL THEN '{REASON_NULL}'"
           f" WHEN `value` = '{EVENT_HEADER}' THEN '{REASON_HEADER}'"
           f" WHEN NOT {_FIVE} THEN '{REASON_FIELDS}'"
           f" ELSE '{REASON_CONTENT}' END")


def with_decoded(records: DataFrame) -> DataFrame:
    """Adds the decoded columns and ``valid``; decoded columns are null when invalid,
    and ``reason`` is null when valid."""
    checked = records.selectExpr("*", f"{_VALID} AS valid")
    return checked.selectExpr(
        "*",
        f"CASE WHEN valid THEN {_strict(_field(0))} END AS ts_ms",
        f"CASE WHEN valid THEN {_strict(_field(1))} END AS visitorid",
        f"CASE WHEN valid THEN {_field(2)} END AS event",
        f"CASE WHEN valid THEN {_strict(_field(3))} END AS itemid",
        f"CASE WHEN valid THEN {_strict(_field(4))} END AS transactionid",
        f"CASE WHEN NOT valid THEN {_REASON} END AS reason",
    )


def decode_events(records: DataFrame) -> DataFrame:
    """Valid records as typed events with their topic position."""
    return with_decoded(records).where("valid").select(*POSITION, *DECODED)


def quarantine_records(records: DataFrame) -> DataFrame:
    """Every record that is not a valid event line, with its raw value and the reason."""
    return with_decoded(records).where("NOT valid").select(*POSITION, "value", "reason")


_FIELDS_SQL = "string_split(value, ',')"
_INT_SQL = "CASE WHEN regexp_full_match({x}, '-?[0-9]+') THEN TRY_CAST({x} AS BIGINT) END"


def _f(i: int) -> str:
    return f"{_FIELDS_SQL}[{i + 1}]"


_VALID_SQL = f"""(value IS NOT NULL AND len({_FIELDS_SQL}) = 5
  AND {_INT_SQL.format(x=_f(0))} IS NOT NULL AND {_INT_SQL.format(x=_f(1))} IS NOT NULL
  AND length({_f(2)}) > 0 AND {_INT_SQL.format(x=_f(3))} IS NOT NULL
  AND ({_f(4)} IN ('', 'NA') OR {_INT_SQL.format(x=_f(4))} IS NOT NULL))"""

DECODED_EVENTS_SQL = f"""
SELECT topic, partition, "offset",
       {_INT_SQL.format(x=_f(0))} AS ts_ms, {_INT_SQL.format(x=_f(1))} AS visitorid,
       {_f(2)} AS event, {_INT_SQL.format(x=_f(3))} AS itemid, {_INT_SQL.format(x=_f(4))} AS transactionid
FROM event_feed WHERE {_VALID_SQL}
"""

QUARANTINE_RECORDS_SQL = f"""
SELECT topic, partition, "offset", value,
       CASE WHEN value IS NULL THEN 'null'
            WHEN value = '{EVENT_HEADER}' THEN 'header'
            WHEN len({_FIELDS_SQL}) <> 5 THEN 'fields'
            ELSE 'content' END AS reason
FROM event_feed WHERE NOT coalesce({_VALID_SQL}, false)
"""
