"""Strict parsing of text fields into numbers, and decoding of event lines.

Spark's own cast from string trims white space and accepts a leading ``+``;
the event feed and the property history need stricter rules, so a value is an
integer only when it is ASCII digits with an optional leading ``-`` and fits
in 64 bits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pattern of a base-10 integer field: optional leading minus, ASCII digits only.
# ``\z`` anchors at the very end; ``$`` would also match before a final line break.
INTEGER_PATTERN = r"^-?[0-9]+\z"

# Header line of an event file, and the field names of an event line.
EVENT_HEADER = "timestamp,visitorid,event,itemid,transactionid"
EVENT_LINE_FIELDS = ("ts_ms", "visitorid", "event", "itemid", "transactionid")

# Text standing for a missing transaction id in an event line.
MISSING_MARKERS = ("", "NA")


def strict_long(text: Column | str) -> Column:
    """BIGINT of ``text`` when it is a base-10 integer within 64 bits, else null."""
    col = F.col(text) if isinstance(text, str) else text
    return F.when(col.rlike(INTEGER_PATTERN), col.try_cast("bigint"))


def is_strict_long(text: Column | str) -> Column:
    """True when ``text`` parses under :func:`strict_long`; false for null."""
    return F.coalesce(strict_long(text).isNotNull(), F.lit(False))


def narrow_to_int(col: Column | str, name: str) -> Column:
    """INT of a BIGINT column; a value outside the signed 32-bit range fails the job.

    The check does not depend on ANSI mode, so overflow never wraps or turns null.
    """
    c = F.col(col) if isinstance(col, str) else col
    in_range = c.between(-(2 ** 31), 2 ** 31 - 1)
    return (F.when(c.isNull() | in_range, c.cast("int"))
            .otherwise(F.raise_error(F.concat(
                F.lit(f"{name} outside the 32-bit range: "), c.cast("string"))).cast("int")))


def split_fields(line: Column | str) -> Column:
    """The fields of a comma-separated line, empty trailing fields kept."""
    col = F.col(line) if isinstance(line, str) else line
    return F.split(col, ",", -1)
