"""From raw documents to a training mix, in stages that each write a table.

A stage takes ``(spark, docs, data_dir)`` and returns a DataFrame. ``run`` writes it
to the shared checkpoint folder and hands the table to the next stage, so a lost
executor costs one stage's tasks and not the whole run. All stages but the last
return the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import examples, leaks, mixture, pseudonyms, similar, toxicity
from shoplens.session import materialize
from shoplens.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the labelled examples don't speak against."""
    known = f"NOT {examples.held_out(toxicity.HELD_OUT, toxicity.FOLDS)}"
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    sample = examples.labelled_sample(docs, labels, "toxic", known, toxicity.ROWS)
    return toxicity.without_toxic(docs, toxicity.fit(docs, *sample))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return similar.one_of_each_group(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return leaks.without_leaks(docs, spark.read.parquet(table_path(data_dir, "benchmark")))


def hide_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents with pseudonyms for personal data. The key is the setting ``spark.shoplens.pseudonymKey``;
    without it, a random key is used once and forgotten."""
    key = spark.conf.get("spark.shoplens.pseudonymKey", None)
    hidden = pseudonyms.pseudonymise(docs, key).select(docs.columns)
    if "n_chars" in docs.columns:
        hidden = hidden.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return hidden


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix takes them."""
    return mixture.mixed(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_leaks),
    ("personal_data", hide_personal_data),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training mix of the documents in ``data_dir``."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name)
    return docs
