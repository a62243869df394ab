"""An encoder trained on stored embeddings to predict missing product embeddings in the same vector space.

The model is a ridge regression from a product's terms to its normalized embedding. The most frequent ``(field, term)``
pairs get dedicated features and the rest use feature hashing, so no term is dropped. The normal equations are
accumulated in a single pass over the products, and their size depends only on the number of features.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.functions.text import terms
from shelfrank.functions.vectors import directions, to_lists, to_matrix, normalize_rows
from shelfrank.operators.nearest import VectorIndex
from shelfrank.operators.postings import analyze, count_terms, term_stats
from shelfrank.operators.training import aggregate_matrix
from shelfrank.schema import ATTRIBUTES
from shelfrank.sources.store import Store, Table

VOCABULARY = Table("vocabulary")
WEIGHTS = Table("weights")

_PRODUCT_BATCH_SIZE = 1024


def _term_lists() -> Column:
    def with_hash(term: Column) -> Column:
        return F.struct(term.alias("term"), F.xxhash64(term).alias("hash"))

    return F.struct(
        *(F.transform(terms(field), with_hash).alias(field) for field in ATTRIBUTES)
    )


def _build_indicator_matrix(
    term_lists: pa.StructArray, vocabulary: pa.Table, n_features: int
) -> np.ndarray:
    """Build a binary matrix with one row per product: vocabulary features, hashed features, then a bias column."""
    indicators = np.zeros((len(term_lists), n_features), bool)
    n_hashed = n_features - vocabulary.num_rows - 1
    indicators[:, -1] = True
    for field in ATTRIBUTES:
        field_vocabulary = vocabulary.filter(pc.field("field") == field)
        field_terms = term_lists.field(field)
        words, hashes = field_terms.flatten().flatten()
        vocab_indices = (
            field_vocabulary["feature"]
            .take(pc.index_in(words, field_vocabulary["term"]))
            .fill_null(-1)
            .to_numpy()
        )
        hashed_indices = vocabulary.num_rows + hashes.to_numpy() % n_hashed
        indicators[
            field_terms.value_parent_indices().to_numpy(),
            np.where(vocab_indices >= 0, vocab_indices, hashed_indices),
        ] = True
    return indicators


@dataclass(frozen=True)
class ProductEncoder:
    """A linear encoder with a ``(field, term, feature)`` ``vocabulary`` and one row of ``weights`` per feature."""

    vocabulary: pa.Table
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        products: DataFrame,
        targets: VectorIndex,
        n_common: int = 1024,
        n_hashed: int = 512,
        penalty: float = 10.0,
    ) -> ProductEncoder:
        """Fit the encoder on the ``products`` that have a valid embedding in ``targets``."""
        terms_by_frequency = term_stats(
            count_terms(analyze(products, ATTRIBUTES))
        ).orderBy(F.desc("df"), "field", "term")
        vocabulary = (
            terms_by_frequency.limit(n_common).select("field", "term").toArrow()
        )
        vocabulary = vocabulary.append_column(
            "feature", pa.array(np.arange(vocabulary.num_rows, dtype=np.int32))
        )
        n_features = vocabulary.num_rows + n_hashed + 1

        def accumulate_batch(totals: np.ndarray, batch: pa.RecordBatch) -> None:
            features = _build_indicator_matrix(
                batch["terms"], vocabulary, n_features
            ).astype(np.float32)
            totals[:, :n_features] += features.T @ features
            totals[:, n_features:] += features.T @ directions(
                batch["embedding"]
            ).astype(np.float32)

        examples = products.join(targets.usable_records(), "item_id").select(
            _term_lists().alias("terms"), "embedding"
        )
        totals = aggregate_matrix(
            examples, (n_features, n_features + targets.dimension), accumulate_batch
        )
        return cls(
            vocabulary,
            np.linalg.solve(
                totals[:, :n_features] + penalty * np.eye(n_features),
                totals[:, n_features:],
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ProductEncoder:
        """Load the latest encoder saved at ``path``."""
        snapshot = Store(spark, path).snapshot()
        weights = snapshot.read(WEIGHTS).toArrow().sort_by("feature")["weights"]
        return cls(snapshot.read(VOCABULARY).toArrow(), to_matrix(weights))

    def save(self, spark: SparkSession, path: str, replace: bool = False) -> None:
        """Save the encoder to ``path``. Fails if one already exists, unless ``replace`` is set."""
        weights = pa.table(
            {"feature": np.arange(len(self.weights)), "weights": to_lists(self.weights)}
        )
        tables = {
            VOCABULARY: spark.createDataFrame(self.vocabulary),
            WEIGHTS: spark.createDataFrame(weights),
        }
        Store(spark, path).start(tables, replace=replace)

    def encode(self, products: DataFrame) -> DataFrame:
        """Return each product's ``item_id`` and unit-length ``embedding``, predicted from its five text fields only."""
        broadcast_model = products.sparkSession.sparkContext.broadcast(
            (self.vocabulary, self.weights.astype(np.float32))
        )

        @F.arrow_udf("array<float>")
        def predict(term_lists: pa.Array) -> pa.Array:
            vocabulary, weights = broadcast_model.value
            vectors = np.empty((len(term_lists), weights.shape[1]), weights.dtype)
            for start in range(0, len(vectors), _PRODUCT_BATCH_SIZE):
                features = _build_indicator_matrix(
                    term_lists.slice(start, _PRODUCT_BATCH_SIZE),
                    vocabulary,
                    len(weights),
                )
                # Sum per row so identical texts get identical vectors, which matrix multiplication doesn't guarantee.
                predictions = np.array(
                    [weights[feature_mask].sum(axis=0) for feature_mask in features]
                )
                # Fall back to a fixed unit vector for all-zero predictions, e.g. when there was no training data.
                predictions[~predictions.any(axis=1), 0] = 1
                vectors[start : start + len(predictions)] = normalize_rows(predictions)
            return to_lists(vectors)

        return products.select("item_id", predict(_term_lists()).alias("embedding"))
