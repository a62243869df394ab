"""Batch inference over DataFrames with a user-supplied encoder or scorer.

Models are passed as loader functions, so no weights are pickled into the plan. Each task loads the model once
and runs it on whole Arrow batches. Inputs are deduplicated within each batch before inference.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Iterator
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.text import embedding_text, null_to_empty, passage
from shelfrank.functions.vectors import to_lists
from shelfrank.operators.partitioning import SkewAwareGrouping, join_large_table
from shelfrank.operators.ranking import hit_sort_order
from shelfrank.schema import DIMENSION, EMBEDDED_FIELDS


class Encoder(Protocol):
    """A sentence embedding model."""

    def encode(self, texts: list[str]) -> ArrayLike:
        """Return one embedding per text."""


class Scorer(Protocol):
    """A model that scores the relevance of a passage to a query."""

    def compute_score(self, pairs: list[tuple[str, str]]) -> ArrayLike:
        """Return one score per ``(query, passage)`` pair; higher is more relevant."""


EncoderLoader = Callable[[], Encoder]
ScorerLoader = Callable[[], Scorer]


@dataclass(frozen=True)
class NamedEncoder:
    """An encoder loader with a ``name`` that uniquely identifies its model, such as a digest of the weights."""

    name: str
    load: EncoderLoader

    def __call__(self) -> Encoder:
        return self.load()


def encoder_name(load_encoder: EncoderLoader) -> str:
    """Return the encoder identifier stored in a vector index: the loader's ``name``, or else its qualified name."""
    name = getattr(load_encoder, "name", None) or getattr(
        load_encoder, "__qualname__", "<lambda>"
    )
    if name.endswith("<lambda>"):
        raise ValueError(
            "an index can't tell this encoder from others; wrap it in a NamedEncoder"
        )
    return name


def _deduplicate_inputs(inputs: Iterable[Hashable]) -> tuple[list, list[int]]:
    """Return the distinct inputs and the inverse indices that reconstruct the original sequence."""
    index_by_value: dict[Hashable, int] = {}
    inverse = [
        index_by_value.setdefault(value, len(index_by_value)) for value in inputs
    ]
    return list(index_by_value), inverse


def _validate_model_output(
    output: ArrayLike, dtype: type, expected_shape: tuple[int, ...], model_type: str
) -> np.ndarray:
    values = np.atleast_1d(np.asarray(output, dtype))
    if values.shape != expected_shape:
        raise ValueError(
            f"the {model_type} returned shape {values.shape} in place of {expected_shape}"
        )
    return values


def encode_text(
    text: Column | str, load_encoder: EncoderLoader, dimension: int = DIMENSION
) -> Column:
    """Embed each text in full, treating null as empty. The job fails if the model output has the wrong shape."""

    @F.arrow_udf("array<float>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = load_encoder()
        for texts in batches:
            distinct, inverse = _deduplicate_inputs(texts.to_pylist())
            vectors = _validate_model_output(
                encoder.encode(distinct),
                np.float32,
                (len(distinct), dimension),
                "encoder",
            )
            yield to_lists(vectors[inverse])

    # Marked nondeterministic because Catalyst may re-evaluate a deterministic UDF for each filter on its result.
    return encode.asNondeterministic()(null_to_empty(text))


def pair_score(
    query: Column | str, text: Column | str, load_scorer: ScorerLoader
) -> Column:
    """Score each query-passage pair. The job fails if the model output has the wrong shape."""

    @F.arrow_udf("double")
    def score(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        scorer = load_scorer()
        for queries, passages in batches:
            distinct, inverse = _deduplicate_inputs(
                zip(queries.to_pylist(), passages.to_pylist(), strict=True)
            )
            yield pa.array(
                _validate_model_output(
                    scorer.compute_score(distinct),
                    np.float64,
                    (len(distinct),),
                    "scorer",
                )[inverse]
            )

    return score.asNondeterministic()(query, text)


def embed_products(
    products: DataFrame, load_encoder: EncoderLoader, dimension: int = DIMENSION
) -> DataFrame:
    """Add ``sentence`` and ``embedding`` columns to flattened products."""
    sentences = products.withColumn("sentence", embedding_text())
    return sentences.withColumn(
        "embedding", encode_text("sentence", load_encoder, dimension)
    )


def embed_queries(
    queries: DataFrame, load_encoder: EncoderLoader, dimension: int = DIMENSION
) -> DataFrame:
    """Encode the raw ``query_text`` into the ``embedding`` column."""
    return queries.withColumn(
        "embedding", encode_text("query_text", load_encoder, dimension)
    )


def query_passage_pairs(
    candidates: DataFrame,
    queries: DataFrame,
    documents: DataFrame,
    grouping: SkewAwareGrouping,
) -> DataFrame:
    """Add ``query_text``, ``item_name`` and ``passage``, dropping candidates with no matching query or document."""
    query_texts = queries.select(
        *grouping.keys, null_to_empty("query_text").alias("query_text")
    ).distinct()
    joined = join_large_table(
        grouping.join(candidates, query_texts),
        documents.select("item_id", *EMBEDDED_FIELDS),
        ["item_id"],
    )
    return joined.select(
        *candidates.columns,
        "query_text",
        null_to_empty("item_name").alias("item_name"),
        passage().alias("passage"),
    )


def rerank(
    pairs: DataFrame, load_scorer: ScorerLoader, grouping: SkewAwareGrouping
) -> DataFrame:
    """Replace ``query_text`` and ``passage`` with a ``score`` and a per-query ``rank``. All rows are kept."""
    scored = pairs.withColumn(
        "score", pair_score("query_text", "passage", load_scorer)
    ).drop("query_text", "passage")
    return grouping.rank(scored, hit_sort_order(), "rank")
