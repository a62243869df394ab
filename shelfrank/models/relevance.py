"""A logistic regression model trained on relevance judgments, using text and vector search features."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.functions.vectors import cosine, is_usable, pack_vector
from shelfrank.operators.bm25 import best_field_score, look_up_queries, score_by_field
from shelfrank.operators.nearest import VectorIndex
from shelfrank.operators.partitioning import join_large_table, skew_aware_join
from shelfrank.operators.text_index import TextIndex
from shelfrank.sources.store import Store
from shelfrank.workspace import materialize

INTERCEPT = "intercept"

RERANK_FEATURES = (
    "text",
    "cosine",
    "has_cosine",
    "name_share",
    "keywords_share",
    "name_share_alone",
    "keywords_share_alone",
)

_PAIR = ["query_id", "item_id"]
_COVERAGE_FIELDS = {"name_share": "item_name", "keywords_share": "item_keywords"}

# Clip logits so probabilities stay strictly between 0 and 1 in double precision.
_MAX_LOGIT = 30.0


def _text_features(
    text_index: TextIndex, queries: DataFrame, pairs: DataFrame
) -> DataFrame:
    query_lookup = look_up_queries(text_index, queries)
    field_scores = score_by_field(list(_COVERAGE_FIELDS.values()))
    query_weights = query_lookup.weighted.groupBy("query_id").agg(
        *(
            F.expr(f"sum(if(field = '{field}', repeats * idf, NULL)) AS {field}")
            for field in _COVERAGE_FIELDS.values()
        )
    )
    score_cols = (
        field_scores[field].alias(name) for name, field in _COVERAGE_FIELDS.items()
    )
    scored_pairs = (
        query_lookup.matches_of(pairs)
        .groupBy(*_PAIR)
        .agg(best_field_score(text_index.fields).alias("text"), *score_cols)
    )
    coverage_exprs = (
        f"{name} / {field} AS {name}" for name, field in _COVERAGE_FIELDS.items()
    )
    return skew_aware_join(scored_pairs, query_weights, ["query_id"]).selectExpr(
        *_PAIR, "text", *coverage_exprs
    )


def _vector_features(
    vector_index: VectorIndex, queries: DataFrame, pairs: DataFrame
) -> DataFrame:
    query_vectors = queries.filter(is_usable("embedding", vector_index.dimension))
    query_vectors = materialize(
        query_vectors.select("query_id", pack_vector("embedding").alias("asked"))
    )
    item_vectors = vector_index.usable_records().select("item_id", "embedding")
    vector_pairs = skew_aware_join(
        join_large_table(pairs, item_vectors, ["item_id"]), query_vectors, ["query_id"]
    )
    return vector_pairs.select(
        *_PAIR,
        cosine("asked", "embedding").alias("cosine"),
        F.lit(1.0).alias("has_cosine"),
    )


def pair_features(
    text_index: TextIndex,
    vector_index: VectorIndex,
    queries: DataFrame,
    pairs: DataFrame,
) -> DataFrame:
    """Add :data:`RERANK_FEATURES` to distinct ``(query_id, item_id)`` pairs, filling missing features with 0.

    ``text`` is the BM25 score and ``cosine`` is the vector similarity. BM25 grows with query length, so the name and
    keywords scores are also included, normalized by the query's total term weight in that field. The ``_alone``
    interaction features repeat these for pairs with no cosine score, where they need a higher weight.
    """
    pair_keys = pairs.select(*_PAIR)
    features = pairs.join(_text_features(text_index, queries, pair_keys), _PAIR, "left")
    features = features.join(
        _vector_features(vector_index, queries, pair_keys), _PAIR, "left"
    )
    features = features.fillna(0.0, ["text", "cosine", "has_cosine", *_COVERAGE_FIELDS])
    return features.withColumns(
        {
            f"{name}_alone": F.col(name) * (1 - F.col("has_cosine"))
            for name in _COVERAGE_FIELDS
        }
    )


@dataclass(frozen=True)
class RelevanceModel:
    """Coefficients for each feature and :data:`INTERCEPT`. A model with no weights predicts 0.5 for every pair."""

    weights: dict[str, float]
    n_pairs: int

    @classmethod
    def fit(
        cls,
        labeled_pairs: DataFrame,
        features: Sequence[str] = RERANK_FEATURES,
        penalty: float = 0.0005,
    ) -> RelevanceModel:
        """Minimize the mean logistic loss on ``relevant`` plus ``penalty`` times the sum of squared feature weights.

        Pairs marked ``held_out`` are excluded. The model has no weights unless the training set contains both classes.
        """
        training_pairs = labeled_pairs.filter(~F.col("held_out"))
        n_pairs, n_relevant = training_pairs.agg(
            F.count("*"), F.count_if("relevant")
        ).first()
        if n_relevant in (0, n_pairs):
            return cls({}, n_pairs)
        examples = training_pairs.select(
            array_to_vector(F.array(*features)).alias("features"),
            F.col("relevant").cast("double").alias("label"),
        )
        model = LogisticRegression(
            regParam=2 * penalty, standardization=False, tol=1e-10, maxIter=200
        ).fit(examples)
        coefficients = zip(features, model.coefficients.toArray().tolist(), strict=True)
        return cls({INTERCEPT: model.intercept, **dict(coefficients)}, n_pairs)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RelevanceModel:
        """Load the latest model saved at ``path``."""
        return cls(**Store(spark, path).snapshot().settings)

    def save(self, spark: SparkSession, path: str, replace: bool = False) -> None:
        """Save the model to ``path``. Fails if one already exists, unless ``replace`` is set."""
        Store(spark, path).start(
            {}, {"weights": self.weights, "n_pairs": self.n_pairs}, replace
        )

    def probability(self) -> Column:
        """Return a column expression that computes the relevance probability from the feature columns."""
        weighted_features = (
            F.col(name) * weight
            for name, weight in self.weights.items()
            if name != INTERCEPT
        )
        logit = sum(weighted_features, F.lit(self.weights.get(INTERCEPT, 0.0)))
        return 1 / (
            1
            + F.exp(-F.greatest(F.lit(-_MAX_LOGIT), F.least(logit, F.lit(_MAX_LOGIT))))
        )
