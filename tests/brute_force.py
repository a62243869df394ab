"""Brute-force reference implementations of search and its metrics, used to verify the Spark jobs."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Mapping, Sequence

import numpy as np
import pytest
from pyspark.sql import DataFrame

from shelfrank.schema import SEARCH_FIELDS


def terms(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


class ReferenceBM25:
    """Reference BM25 scorer over product tuples."""

    def __init__(
        self, products: Sequence[tuple], k1: float = 1.2, b: float = 0.75
    ) -> None:
        self.k1, self.b = k1, b
        self.texts = {
            (product[0], field): terms(text)
            for product in products
            for field, text in zip(SEARCH_FIELDS, product, strict=True)
            if terms(text)
        }
        self.n = Counter(field for _, field in self.texts)
        self.total = Counter(
            field for (_, field), tokens in self.texts.items() for _ in tokens
        )
        self.df = Counter(
            (field, term)
            for (_, field), tokens in self.texts.items()
            for term in set(tokens)
        )

    def weight(self, item: str, field: str, term: str) -> float:
        tokens = self.texts[item, field]
        n_docs = self.n[field]
        doc_freq = self.df[field, term]
        tf = tokens.count(term)
        length_ratio = len(tokens) * n_docs / self.total[field]
        idf = math.log(1 + (n_docs - doc_freq + 0.5) / (doc_freq + 0.5))
        return (
            idf
            * tf
            * (self.k1 + 1)
            / (tf + self.k1 * (1 - self.b + self.b * length_ratio))
        )

    def scores(
        self, query: str | None, fields: Sequence[str] = SEARCH_FIELDS
    ) -> dict[str, float]:
        """Return the highest per-field score for each matching product."""
        max_scores: dict[str, float] = {}
        for (item, field), tokens in self.texts.items():
            if field in fields and not set(terms(query)).isdisjoint(tokens):
                max_scores[item] = max(
                    max_scores.get(item, 0),
                    sum(self.weight(item, field, term) for term in terms(query)),
                )
        return max_scores


def top_k_ids(scores: Mapping, k: int | None = 10) -> list:
    """Return the top ``k`` ids by descending score, breaking ties by id."""
    return sorted(scores, key=lambda item: (-round(scores[item], 6), item))[:k]


def assert_top_k_hits(
    hits: DataFrame, scores: Mapping[object, Mapping], k: int = 10, by: str = "query_id"
) -> None:
    """Assert that ``hits`` contains exactly the top ``k`` items for each query in ``scores``."""
    actual = {(row[by], row["rank"], row.item_id): row.score for row in hits.collect()}
    expected = {
        (query, rank, item): item_scores[item]
        for query, item_scores in scores.items()
        for rank, item in enumerate(top_k_ids(item_scores, k), 1)
    }
    assert actual == pytest.approx(expected, rel=1e-9, abs=1e-12)


def l2_normalize(vectors: Sequence) -> np.ndarray:
    matrix = np.array(vectors, np.float64)
    return matrix / np.linalg.norm(matrix, axis=-1, keepdims=True)


def cosine_similarities(queries: Mapping, records: Mapping) -> dict[object, dict]:
    """Compute the cosine similarity of every query-record pair."""
    similarities = (
        l2_normalize(list(queries.values())) @ l2_normalize(list(records.values())).T
    )
    return {
        query: dict(zip(records, row, strict=True))
        for query, row in zip(queries, similarities.tolist(), strict=True)
    }


def recall(hits: Sequence[tuple], scores: Mapping[object, Mapping], k: int) -> float:
    """Compute recall@k for ``(query, rank, item, score)`` hits.

    Also asserts that each query's results have the expected length, order and scores.
    """
    true_positives = 0
    for query, item_scores in scores.items():
        retrieved = {
            item: score
            for hit_query, _, item, score in sorted(hits)
            if hit_query == query
        }
        assert len(retrieved) == min(k, len(item_scores))
        assert retrieved == pytest.approx(
            {item: item_scores[item] for item in retrieved}
        )
        assert list(retrieved) == top_k_ids(retrieved, k)
        true_positives += sum(
            score >= item_scores[top_k_ids(item_scores, k)[-1]] - 1e-6
            for score in retrieved.values()
        )
    return true_positives / len(hits)


def ndcg(ranked_items: Sequence, grades: Mapping) -> float:
    def dcg(ranked_grades: Sequence[int]) -> float:
        return sum(
            (2**grade - 1) / math.log2(rank + 1)
            for rank, grade in enumerate(ranked_grades[:10], 1)
        )

    return dcg([grades.get(item, 0) for item in ranked_items]) / dcg(
        sorted(grades.values(), reverse=True)
    )


def edits(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]
