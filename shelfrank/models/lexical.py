"""A lexical encoder and scorer that require no model files. Both measure term overlap, not semantic similarity."""

from __future__ import annotations

import hashlib
import re
from itertools import chain

import numpy as np
import pyarrow as pa

from shelfrank.schema import DIMENSION

_TERM = re.compile(r"[^\W_]+")


def _terms(text: str) -> list[str]:
    return _TERM.findall(text.lower())


class HashingEncoder:
    """Signed feature hashing (Weinberger et al. 2009): each term adds 1 or -1 to a bucket chosen by its MD5 hash."""

    def __init__(self, dimension: int = DIMENSION) -> None:
        self.dimension = dimension

    def encode(self, texts: list[str]) -> np.ndarray:
        """Return one unnormalized vector per text. Texts with no terms get a zero vector."""
        term_lists = [_terms(text) for text in texts]
        encoded_terms = pa.array(
            chain.from_iterable(term_lists), pa.string()
        ).dictionary_encode()
        distinct_terms = encoded_terms.dictionary.to_pylist()
        digests = [
            hashlib.md5(term.encode(), usedforsecurity=False).hexdigest()
            for term in distinct_terms
        ]
        buckets = np.array(
            [int(digest[:8], 16) % self.dimension for digest in digests], np.int64
        )
        signs = np.array(
            [-1.0 if int(digest[8], 16) % 2 else 1.0 for digest in digests]
        )

        term_ids = encoded_terms.indices.to_numpy()
        text_indices = np.repeat(np.arange(len(texts)), list(map(len, term_lists)))
        totals = np.bincount(
            text_indices * self.dimension + buckets[term_ids],
            signs[term_ids],
            len(texts) * self.dimension,
        )
        return totals.reshape(len(texts), self.dimension)


class CoverageScorer:
    """Scores a passage by the fraction of distinct query terms it contains."""

    def compute_score(self, pairs: list[tuple[str, str]]) -> list[float]:
        """Return a score in [0, 1] for each pair. Queries with no terms score 0."""
        term_sets = {
            text: frozenset(_terms(text)) for text in set(chain.from_iterable(pairs))
        }
        return [
            len(term_sets[query] & term_sets[passage]) / max(len(term_sets[query]), 1)
            for query, passage in pairs
        ]
