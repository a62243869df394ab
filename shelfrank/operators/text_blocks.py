"""Map-side scoring of a broadcast batch of keyword queries against blocks of documents.

Queries with common terms match most of a catalog, so joining them to the postings produces hundreds of rows per
product only to keep ten per query. Instead, each block is scored with one sparse matrix multiplication, and rows
are only emitted for documents in the task's running top k.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfrank.functions.matrices import (
    SparseMatrix,
    top_k_columns,
    quantize_scores,
    group_indices_by_value,
    sparse_matmul,
)
from shelfrank.operators.bm25 import Bm25, TermLookup

_TEXTS_PER_BLOCK = 2048


@dataclass(frozen=True, eq=False)
class _QueryTermMatrix:
    """A sparse query-by-term weight matrix for the queries that have a term in one field of one catalog."""

    ids: pa.Array
    terms: pa.Array
    weights: SparseMatrix
    avgdl: float

    @classmethod
    def of(cls, query_terms: pa.Table) -> _QueryTermMatrix:
        rows = query_terms.sort_by([("query_id", "ascending"), ("term", "ascending")])
        ids, terms = (
            rows[name].combine_chunks().dictionary_encode()
            for name in ("query_id", "term")
        )
        weights = SparseMatrix(
            ids.indices.to_numpy(), terms.indices.to_numpy(), rows["weight"].to_numpy()
        )
        return cls(ids.dictionary, terms.dictionary, weights, rows["avgdl"][0].as_py())

    def term_counts(self, docs: pa.RecordBatch) -> SparseMatrix:
        """Return the frequencies of the query terms as a sparse term-by-document matrix."""
        term_idx = pc.index_in(docs["terms"].flatten(), self.terms)
        doc_idx = (
            docs["terms"].value_parent_indices().filter(term_idx.is_valid()).to_numpy()
        )
        flat_idx = (
            term_idx.drop_null().to_numpy().astype(np.int64) * len(docs) + doc_idx
        )
        flat_idx, counts = np.unique(flat_idx, return_counts=True)
        return SparseMatrix(*np.divmod(flat_idx, len(docs)), counts)


_Blocks = Iterator[tuple[_QueryTermMatrix, pa.RecordBatch]]


def _map_blocks(
    found: TermLookup,
    weight_expr: str,
    process_blocks: Callable[[_Blocks], Iterator[pa.RecordBatch]],
    output_fields: StructType,
) -> DataFrame:
    """Apply ``process_blocks`` to each task's document blocks, paired with their queries.

    ``found`` must be small enough to broadcast.
    """
    section = F.concat_ws("\n", "field", *found.index.scope).alias("section")
    weighted_terms = found.weighted.select(
        section, "query_id", "term", F.expr(weight_expr).alias("weight"), "avgdl"
    )
    broadcast_terms = weighted_terms.sparkSession.sparkContext.broadcast(
        weighted_terms.toArrow()
    )

    def iter_blocks(batches: Iterator[pa.RecordBatch]) -> _Blocks:
        query_terms = broadcast_terms.value
        queries_by_section = {
            name: _QueryTermMatrix.of(query_terms.take(rows))
            for name, rows in group_indices_by_value(query_terms["section"]).items()
        }
        for batch in batches:
            for name, rows in group_indices_by_value(batch["section"]).items():
                if name in queries_by_section:
                    for start in range(0, len(rows), _TEXTS_PER_BLOCK):
                        yield queries_by_section[name], batch.take(
                            rows[start : start + _TEXTS_PER_BLOCK]
                        )

    docs = found.index.term_lists(found.wanted).select(
        section, "item_id", "field", "dl", "terms"
    )
    schema = StructType(
        [weighted_terms.schema["query_id"], *output_fields]
    ).toNullable()
    return docs.mapInArrow(lambda batches: process_blocks(iter_blocks(batches)), schema)


def block_top_k_candidates(
    found: TermLookup, k: int, settings: Sequence[Bm25]
) -> DataFrame:
    """Return a superset of the top ``k`` hits per query and field as ``(query_id, item_id, field, setting, score)``."""

    def select_candidates(blocks: _Blocks) -> Iterator[pa.RecordBatch]:
        running_top_k: dict[_QueryTermMatrix, np.ndarray] = {}
        for queries, docs in blocks:
            if queries not in running_top_k:
                running_top_k[queries] = np.zeros((len(settings), len(queries.ids), k))
            counts = queries.term_counts(docs)
            id_ranks = pc.rank(docs["item_id"]).to_numpy()
            relative_length = docs["dl"].to_numpy()[counts.column] / queries.avgdl
            for setting_idx, (bm25, top_scores) in enumerate(
                zip(settings, running_top_k[queries], strict=True)
            ):
                saturated_tf = counts._replace(
                    value=bm25.saturation(counts.value, relative_length)
                )
                for query_idx, scores in sparse_matmul(
                    queries.weights, saturated_tf, len(docs)
                ):
                    query_idx, doc_idx, candidate_scores = _update_top_k(
                        top_scores, query_idx, scores, id_ranks
                    )
                    yield pa.record_batch(
                        {
                            "query_id": queries.ids.take(query_idx),
                            "item_id": docs["item_id"].take(doc_idx),
                            "field": docs["field"].take(doc_idx),
                            "setting": np.full(
                                len(candidate_scores), setting_idx, np.int32
                            ),
                            "score": candidate_scores,
                        }
                    )

    output_fields = found.index.documents.select("item_id").schema
    output_fields = (
        StructType([*output_fields])
        .add("field", "string")
        .add("setting", "integer")
        .add("score", "double")
    )
    return _map_blocks(found, "repeats * idf", select_candidates, output_fields)


def _update_top_k(
    top_scores: np.ndarray,
    query_idx: np.ndarray,
    scores: np.ndarray,
    id_ranks: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Update ``top_scores`` in place and return the query index, document index and score of each qualifying match."""
    k = top_scores.shape[1]
    meets_threshold = quantize_scores(scores.max(axis=1)) >= top_scores[query_idx, 0]
    query_idx = query_idx[meets_threshold]
    scores = scores[meets_threshold]
    doc_idx = top_k_columns(scores, id_ranks, k)
    block_top_scores = np.take_along_axis(scores, doc_idx, axis=1)
    top_scores[query_idx] = np.sort(
        np.hstack([top_scores[query_idx], quantize_scores(block_top_scores)]), axis=1
    )[:, -k:]
    rows, cols = np.nonzero(
        (block_top_scores > 0)
        & (quantize_scores(block_top_scores) >= top_scores[query_idx, :1])
    )
    return query_idx[rows], doc_idx[rows, cols], block_top_scores[rows, cols]


def block_match_counts(found: TermLookup) -> DataFrame:
    """Count documents matching any (``n_any``) and all (``n_all``) in-vocabulary query terms, per query and block."""

    def count_matches(blocks: _Blocks) -> Iterator[pa.RecordBatch]:
        for queries, docs in blocks:
            counts = queries.term_counts(docs)
            n_query_terms = np.bincount(queries.weights.row)
            term_presence = counts._replace(value=np.ones(len(counts.value)))
            for query_idx, n_matched_terms in sparse_matmul(
                queries.weights, term_presence, len(docs)
            ):
                n_any = (n_matched_terms > 0).sum(axis=1)
                n_all = (n_matched_terms == n_query_terms[query_idx, None]).sum(axis=1)
                yield pa.record_batch(
                    {
                        "query_id": queries.ids.take(query_idx),
                        "n_any": n_any,
                        "n_all": n_all,
                    }
                )

    return _map_blocks(
        found,
        "1D",
        count_matches,
        StructType().add("n_any", "long").add("n_all", "long"),
    )
