"""Pipeline stages on odd tables: missing values, repeated rows, no rows, and columns with names that the code uses.

All texts are made up for the tests.
"""

from __future__ import annotations

import pytest

import corpus_pipeline
from shoplens.llm import leaks, mixture, pseudonyms, quality, repeats, similar, toxicity, vectors

CLASHING = ["key", "size", "copies", "rank", "count", "replaced", "words", "part", "label", "score", "node",
            "component_id", "items", "n_hit", "target", "row", "begin", "taken", "number", "id", "item_id"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    labels = [(1, 1, 0), (2, 0, 1), (None, 1, 1), (3, None, None)]
    spark.createDataFrame(labels, "doc_id long, toxic int, quality int").write.parquet(f"{path}/labels.parquet")
    bench = [(1, "which of these ten words are all in one benchmark question here"), (None, "odd"), (2, None)]
    spark.createDataFrame(bench, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(1, "some plain words that nobody else has written", "en", "a", 45), (2, None, None, None, None),
            (3, "", "en", "a", 0), (None, "a text without an id", "en", None, 20),
            (4, "the same text stands in two rows", "en", "b", 32), (4, "the same text stands in two rows", "en", "b", 32),
            (5, "x" * 300_000, "en", "b", 300_000)]
    odd = spark.createDataFrame(rows, SCHEMA)
    return odd.selectExpr("*", *[f"CAST(n_chars AS STRING) AS `{c}`" for c in CLASHING])


@pytest.mark.parametrize("name", STAGES)
def test_stages_keep_columns_and_clean_rows(spark, docs, folder, name):
    kept = STAGES[name](spark, docs, folder)
    if name != "source_mix":
        assert kept.columns == docs.columns
        ids = [r.doc_id for r in kept.select("doc_id").collect()]
        assert set(ids) == {1, 2, 3, 4, 5, None}
        assert len(ids) == (6 if name == "near_duplicates" else 7)
    else:
        assert kept.count() > 0
    assert STAGES[name](spark, docs.limit(0), folder).count() == 0


def test_operators_take_tables_without_rows(spark, docs, folder):
    none = docs.limit(0)
    bench = spark.read.parquet(f"{folder}/benchmark.parquet")
    unlabelled = none.selectExpr("doc_id", "text", "1 AS label")
    empty = [repeats.remove_repeats(none), similar.similar_groups(none), leaks.find_leaks(none, bench),
             leaks.find_leaks(none, bench.limit(0)), mixture.copies_taken(none), pseudonyms.pseudonymise(none, "k"),
             vectors.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>")),
             quality.quality_scores(none, quality.fit(unlabelled, 0.0)),
             toxicity.toxicity_scores(none, toxicity.fit(none, unlabelled, 0.0))]
    assert [df.count() for df in empty] == [0] * len(empty)
    assert leaks.find_leaks(docs, bench.limit(0)).where("n_hit > 0").isEmpty()
