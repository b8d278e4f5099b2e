"""Rating and recommendation jobs: scores, ratings, the ALS model and its use."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import audience, ratings, recommend
from shoplens.operators.factors import FactorModel, score
from shoplens.plans.delivery import log, report_row
from shoplens.session import checkpoint_root, materialize, new_work_dir, path_exists
from shoplens.sources.tables import load_clickstream

# Default time of the recency-weighted ratings, 2015-10-01, and of the split into training and test, 2015-09-01 (UTC).
RECENCY_MS = 1443657600000
SPLIT_MS = 1441065600000


def event_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event scored by its kind: view 3, cart add 7, anything else 10."""
    return ratings.event_scores(load_clickstream(spark, data_dir))


def events_with_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The events with a unit-scale rating: view 0.3, cart add 0.7, anything else 1.0."""
    return ratings.events_with_ratings(load_clickstream(spark, data_dir))


def mean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per visitor and item, the mean event score."""
    return ratings.mean_ratings(load_clickstream(spark, data_dir))


def summed_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per visitor and item, the sum of event scores."""
    return ratings.summed_ratings(load_clickstream(spark, data_dir))


def unit_rating_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per visitor and item, the mean unit-scale rating."""
    return ratings.unit_rating_means(load_clickstream(spark, data_dir))


def visitor_item_recency_ratings(spark: SparkSession, data_dir: str, at_ms: int = RECENCY_MS) -> DataFrame:
    """Per visitor and item, the mean event score weighted by how recent each event is."""
    return ratings.recency_ratings(load_clickstream(spark, data_dir), at_ms)


def rating_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mean ratings with 32-bit ids."""
    return ratings.rating_triples(ratings.mean_ratings(load_clickstream(spark, data_dir)))


def preview_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty mean ratings, in no defined choice or order."""
    return ratings.preview(ratings.mean_ratings(load_clickstream(spark, data_dir)))


def fit_model(spark: SparkSession, data_dir: str) -> tuple[DataFrame, FactorModel]:
    """The rating triples, checkpointed, and the ALS model fitted to them.

    The triples are used for training and again for scoring, so they are
    written once to the shared checkpoint folder rather than recomputed; the
    model's factors are written there too.
    """
    checkpoint_root(spark)
    triples = ratings.rating_triples(ratings.mean_ratings(load_clickstream(spark, data_dir)))
    triples = materialize(triples, "rating_triples")
    return triples, recommend.train_als(triples)


def train_als(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted model's factors: side, id, features."""
    _, model = fit_model(spark, data_dir)
    return recommend.factor_table(model)


def predict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions for the distinct visitor-item pairs of the log."""
    triples, model = fit_model(spark, data_dir)  # one triple for each pair of the log
    return recommend.predict_ratings(model, triples)


def ratings_with_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed ratings beside the model's predictions."""
    triples, model = fit_model(spark, data_dir)
    return recommend.ratings_with_predictions(model, triples)


def model_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions of the fitted model and of its saved-and-reloaded copy, per rated pair."""
    triples, model = fit_model(spark, data_dir)
    path = posixpath.join(new_work_dir(spark, "model_round_trip"), "als_model")
    recommend.save_model(model, path)
    loaded = recommend.load_model(path)
    return recommend.predictions_before_after(model, loaded, triples)


def recommend_top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten items with the highest prediction for every rated visitor."""
    _, model = fit_model(spark, data_dir)
    return recommend.recommend_top_items(model, 10)


def train_rating_model(spark: SparkSession, data_dir: str, model_path: str | None = None
                       ) -> DataFrame:
    """The batch job: ratings from events, ALS fit, training error, saved model.

    The model is saved to ``model_path`` (a new folder by default; an existing
    path is an error), reloaded, and checked to predict exactly as the fitted
    model. Returns one row: pairs, mean_rating, mse.
    """
    if model_path and path_exists(spark, model_path):
        raise FileExistsError(f"{model_path} exists")
    triples, model = fit_model(spark, data_dir)
    model_path = model_path or posixpath.join(new_work_dir(spark, "train_rating_model"), "model")
    recommend.save_model(model, model_path)
    result = materialize(score(triples, fitted=model, prediction=recommend.load_model(model_path)).selectExpr(
        "count(1) AS pairs", "avg(rating) AS mean_rating", "avg(power(rating - fitted, 2)) AS mse",
        "count_if(NOT fitted <=> prediction) AS differing"), "training_error")
    differing = result.first()["differing"]
    if differing:
        raise RuntimeError(f"reloaded model differs on {differing} predictions")
    summary = result.drop("differing")
    report_row("training error", summary)
    log.info("model saved to %s", model_path)
    return summary


def evaluate_rating_model(spark: SparkSession, data_dir: str, split_ms: int = SPLIT_MS) -> DataFrame:
    """The model's error on pairs that it hasn't seen: trained on the events before ``split_ms``, tested on later ones.

    One row: train_pairs, test_pairs, scored_pairs (test pairs whose visitor and item both occur in
    training), mse, and baseline_mse, the error of predicting the mean training rating for every pair.
    Both errors are null where no pair is scored.
    """
    checkpoint_root(spark)
    train, test = ratings.split_ratings(load_clickstream(spark, data_dir), split_ms)
    train = materialize(train, "training_ratings")
    test = materialize(test, "test_ratings")
    pairs, mean = train.agg(F.expr("count(1)"), F.expr("avg(rating)")).first()
    # Without training ratings there is no model, and nothing to score.
    scored = (recommend.ratings_with_predictions(recommend.train_als(train), test) if pairs
              else test.limit(0).withColumn("prediction", F.col("rating")))
    return scored.agg(F.expr("count(1) AS scored_pairs"), F.expr("avg(power(rating - prediction, 2)) AS mse"),
                      F.avg(F.pow(F.col("rating") - F.lit(mean), 2)).cast("double").alias("baseline_mse")).selectExpr(
        f"{pairs}L AS train_pairs", f"{test.count()}L AS test_pairs", "scored_pairs", "mse", "baseline_mse")


def evaluate_recommendations(spark: SparkSession, data_dir: str, split_ms: int = SPLIT_MS, k: int = 10) -> DataFrame:
    """How many of the new items that visitors turned to after ``split_ms`` were among ``k`` recommended to them before.

    One row: visitors and targets (later pairs of a known visitor and a known item that are new to each other),
    model_hits, popular_hits (the same for the items that most visitors rated), and both as shares of the targets.
    """
    checkpoint_root(spark)
    train, test = ratings.split_ratings(load_clickstream(spark, data_dir), split_ms)
    train = materialize(train, "training_ratings")
    targets = materialize(test.join(train, "visitorid", "left_semi").join(train, "itemid", "left_semi")
                          .select("visitorid", "itemid"), "targets")
    hits = targets.limit(0)
    if not targets.isEmpty():
        visitors = targets.select("visitorid").distinct()
        hits = recommend.recommend_new_items(recommend.train_als(train), train, visitors, k)
    marked = (targets.join(hits.withColumn("model", F.lit(1)), ["visitorid", "itemid"], "left")
              .join(recommend.popular_new_items(train, targets, k).withColumn("popular", F.lit(1)),
                    ["visitorid", "itemid"], "left"))
    return marked.selectExpr(
        "count(DISTINCT visitorid) AS visitors", "count(1) AS targets", "count(model) AS model_hits",
        "count(popular) AS popular_hits").selectExpr("*", "try_divide(model_hits, targets) AS model_recall",
                                                     "try_divide(popular_hits, targets) AS popular_recall")


def similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every item the ten items whose visitors overlap most with its own."""
    return audience.similar_items(load_clickstream(spark, data_dir))
