"""Build, validate and audit vector index records: ``(ns, item_id, embedding, metadata)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.text import null_to_empty
from shelfrank.functions.vectors import is_usable, vector_validation_error
from shelfrank.schema import DEFAULT_NAMESPACE, DIMENSION


def to_vector_records(
    embedded_products: DataFrame, namespace: Column | str = DEFAULT_NAMESPACE
) -> DataFrame:
    """Convert products with an ``embedding`` to vector records, with the product name as metadata."""
    metadata = F.struct("item_name").alias("metadata")
    return embedded_products.select(
        F.lit(namespace).alias("ns"), "item_id", "embedding", metadata
    )


def attach_embeddings(
    products: DataFrame, vectors: DataFrame, dimension: int = DIMENSION
) -> DataFrame:
    """Join products to valid precomputed vectors on ``item_id`` and return records with the current product name."""
    valid_vectors = vectors.filter(is_usable("embedding", dimension)).select(
        "ns", "item_id", "embedding"
    )
    return to_vector_records(
        valid_vectors.join(products.select("item_id", "item_name"), "item_id"),
        F.col("ns"),
    )


def write_reject_reason(dimension: int = DIMENSION) -> Column:
    """Return the reason an index would reject a record, or null if the record is valid."""
    is_missing_key = (null_to_empty("item_id") == "") | (null_to_empty("ns") == "")
    return F.when(is_missing_key, "no_key").otherwise(
        vector_validation_error("embedding", dimension)
    )


def rejected_writes(records: DataFrame, dimension: int = DIMENSION) -> DataFrame:
    """Return the invalid input records with their rejection ``reason`` and vector length ``n_values``."""
    validated = records.withColumns(
        {
            "reason": write_reject_reason(dimension),
            "n_values": F.array_size("embedding"),
        }
    )
    return validated.filter(F.col("reason").isNotNull())


def audit_records(
    products: DataFrame, records: DataFrame, dimension: int = DIMENSION
) -> DataFrame:
    """Reconcile documents with one namespace's records and return each mismatched id with its first ``problem``."""
    # Validate vectors before the join to shuffle a flag instead of the embedding.
    documents = products.select(
        "item_id",
        F.col("item_name").alias("product_name"),
        F.lit(True).alias("is_stored"),
    )
    vectors = records.select(
        "item_id",
        F.col("metadata.item_name").alias("vector_name"),
        is_usable("embedding", dimension).alias("is_usable"),
    )
    problem = (
        F.when(F.isnull("is_usable"), "no_vector")
        .when(F.isnull("is_stored"), "no_document")
        .when(~F.col("is_usable"), "unusable_vector")
        .when(
            null_to_empty("product_name") != null_to_empty("vector_name"), "stale_name"
        )
    )
    joined = documents.join(vectors, "item_id", "full")
    return joined.select(
        "item_id", problem.alias("problem"), "product_name", "vector_name"
    ).dropna(subset="problem")
