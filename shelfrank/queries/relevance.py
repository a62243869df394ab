"""Evaluation, tuning and model training jobs based on relevance judgments."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.models.relevance import INTERCEPT, RelevanceModel, pair_features
from shelfrank.operators.evaluation import judged_pairs
from shelfrank.plans import search, tuning
from shelfrank.queries.text import product_index
from shelfrank.queries.vectors import product_vectors
from shelfrank.sources.tables import read_table
from shelfrank.workspace import materialize, new_work_path


def _judged_queries(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    queries = read_table(spark, data_dir, "search_queries")
    labels = read_table(spark, data_dir, "relevance_labels")
    return queries, judged_pairs(
        labels, queries, read_table(spark, data_dir, "products")
    )


def _judged_features(spark: SparkSession, data_dir: str) -> DataFrame:
    text_index = product_index(spark, data_dir)
    vector_index = product_vectors(spark, data_dir)
    return materialize(
        pair_features(text_index, vector_index, *_judged_queries(spark, data_dir))
    )


def _train_and_reload_model(spark: SparkSession, features: DataFrame) -> RelevanceModel:
    path = new_work_path(spark, "relevance-model")
    RelevanceModel.fit(features).save(spark, path)
    return RelevanceModel.load(spark, path)


def evaluate_retrieval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-query NDCG, reciprocal rank and recall for text, vector, fused and reranked search."""
    text_index = product_index(spark, data_dir)
    vector_index = product_vectors(spark, data_dir)
    return tuning.compare_methods(
        text_index, vector_index, *_judged_queries(spark, data_dir)
    )


def tune_bm25(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean NDCG for each of nine BM25 parameter combinations."""
    return tuning.tune_bm25(
        product_index(spark, data_dir), *_judged_queries(spark, data_dir)
    )


def tune_fusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean NDCG for each of nine combinations of RRF constant and vector hit count."""
    text_index = product_index(spark, data_dir)
    vector_index = product_vectors(spark, data_dir)
    return tuning.tune_fusion(
        text_index, vector_index, *_judged_queries(spark, data_dir)
    )


def learn_field_boosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn the per-field text search boosts that maximize mean NDCG over the judged products."""
    result = tuning.learn_field_boosts(
        product_index(spark, data_dir), *_judged_queries(spark, data_dir)
    )
    boosts = spark.createDataFrame(
        pa.table({"field": list(result.boosts), "boost": list(result.boosts.values())})
    )
    metrics = {"train_ndcg": result.train_ndcg, "base_ndcg": result.base_ndcg}
    return boosts.withColumns(
        {name: F.lit(value).cast("double") for name, value in metrics.items()}
    )


def fit_score_fusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model that predicts relevance probability from text score and cosine similarity, and return its weights."""
    features = ["text", "cosine"]
    model = RelevanceModel.fit(_judged_features(spark, data_dir), features)
    names = [INTERCEPT, *features]
    weights = pa.table(
        {
            "feature": names,
            "weight": pa.array(map(model.weights.get, names), pa.float64()),
        }
    )
    return spark.createDataFrame(weights).withColumn(
        "n_pairs", F.lit(model.n_pairs).cast("long")
    )


def train_reranker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model, excluding held-out queries, then predict each judged pair's relevance probability."""
    features = _judged_features(spark, data_dir)
    score = _train_and_reload_model(spark, features).probability()
    return features.select(
        "query_id", "item_id", "held_out", "relevant", score.alias("score")
    )


def hybrid_learned_rerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerank each query's text and vector candidates with a model trained on the relevance judgments."""
    text_index = product_index(spark, data_dir).counted()
    vector_index = product_vectors(spark, data_dir)
    queries, judgments = _judged_queries(spark, data_dir)
    model = _train_and_reload_model(
        spark,
        materialize(
            pair_features(
                text_index, vector_index, queries, judgments.filter("NOT held_out")
            )
        ),
    )
    return search.hybrid_learned_rerank(text_index, vector_index, queries, model)
