"""Headered CSV files and text lines: the shop's exchange formats.

Readers apply a declared schema by default (no inference pass over the data);
all-string and inferred modes exist for files whose types are not known yet.
Reads stay line-splittable (no multi-line records), so a large file is read by
many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.sources import schemas

DECLARED = "declared"
STRINGS = "strings"
INFERRED = "inferred"

# Null marker of event files; empty fields are read as null as well.
EVENT_NULL_MARKER = "NA"
# Property values are free text, where even ``NA`` is a value. No field can be
# a NUL character, so with it as the marker only empty unquoted fields read as
# null, while a quoted empty field ("") reads as an empty string.
UNUSED_NULL_MARKER = "\u0000"


def _csv_schema(header: tuple[str, ...], typed: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(name, f.dataType) for name, f in zip(header, typed.fields)])


def _strings_schema(header: tuple[str, ...]) -> T.StructType:
    return T.StructType([T.StructField(name, T.StringType()) for name in header])


def _read_csv(spark: SparkSession, paths, header: tuple[str, ...], typed: T.StructType,
              mode: str, null_value: str) -> DataFrame:
    reader = spark.read.option("header", True).option("escape", '"').option("nullValue", null_value)
    if mode == DECLARED:
        df = reader.schema(_csv_schema(header, typed)).csv(paths)
    elif mode == STRINGS:
        df = reader.schema(_strings_schema(header)).csv(paths)
    elif mode == INFERRED:
        df = reader.option("inferSchema", True).csv(paths)
    else:
        raise ValueError(f"unknown schema mode {mode!r}")
    renamed = [F.col(h).alias(f.name) for h, f in zip(header, typed.fields)]
    return df.select(*renamed)


def read_events(spark: SparkSession, path, schema: str = DECLARED) -> DataFrame:
    """An event CSV file (header ``timestamp,visitorid,event,itemid,transactionid``)
    as the event table; ``NA`` and empty fields read as null."""
    return _read_csv(spark, path, schemas.CLICKSTREAM_CSV_HEADER, schemas.CLICKSTREAM, schema,
                     EVENT_NULL_MARKER)


def union_properties(*parts: DataFrame) -> DataFrame:
    """Concatenate parts of the property history, every row kept (UNION ALL)."""
    if not parts:
        raise ValueError("at least one part is needed")
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def read_item_properties(spark: SparkSession, paths: list[str], schema: str = DECLARED) -> DataFrame:
    """Parts of the property history (header ``timestamp,itemid,property,value``),
    each read under one schema and concatenated with every row kept.

    Quoted fields may hold commas and doubled quotes; an empty unquoted field is
    null and a quoted empty field is an empty string.
    """
    parts = [_read_csv(spark, p, schemas.ITEM_PROPERTIES_CSV_HEADER, schemas.ITEM_PROPERTIES,
                       schema, UNUSED_NULL_MARKER) for p in paths]
    return union_properties(*parts)


def read_category_tree(spark: SparkSession, path, schema: str = DECLARED) -> DataFrame:
    """A category CSV file (header ``categoryid,parentid``)."""
    return _read_csv(spark, path, ("categoryid", "parentid"), schemas.CATEGORY_TREE, schema, "")


def read_category_ancestors(spark: SparkSession, path) -> DataFrame:
    """A saved category-to-root map (header ``categoryid,ancestorid``) under its declared schema."""
    return _read_csv(spark, path, ("categoryid", "ancestorid"), schemas.CATEGORY_ANCESTORS,
                     DECLARED, "")


def read_lines(spark: SparkSession, path) -> DataFrame:
    """A text file as one row per line (column ``value``), line breaks removed."""
    return spark.read.text(path)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists", single_file: bool = False,
              header: tuple[str, ...] | None = None) -> str:
    """Write ``df`` as headered CSV under ``path``.

    ``mode`` is Spark's save mode: ``errorifexists`` refuses an existing path,
    ``overwrite`` replaces it. Values are written as they are, spaces included;
    nulls are empty unquoted fields. With ``single_file`` the rows are gathered into one
    part file by a final one-partition exchange; everything before it still runs
    in parallel. ``header`` renames the columns in the file.
    """
    out = df.toDF(*header) if header else df
    if single_file:
        out = out.repartition(1)
    (out.write.mode(mode).option("header", True).option("escape", '"')
     .option("nullValue", "").option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(path))
    return path
