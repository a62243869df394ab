"""BM25 (Robertson and Zaragoza 2009) as a join of query terms to postings.

The weighted query terms are broadcast and the postings are partitioned by document, so query-document matches
are aggregated within each task and never shuffled. Query batches too large to broadcast fall back to a join
that salts the frequent terms.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import TypeVar

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.functions.text import build_in_predicate, terms
from shelfrank.operators.partitioning import (
    SkewAwareGrouping,
    broadcast_limit,
    join_large_table,
    repartition_for_fanout,
    total_bytes,
)
from shelfrank.operators.postings import build_postings
from shelfrank.operators.ranking import hit_sort_order
from shelfrank.operators.text_index import TermSet, TextIndex
from shelfrank.workspace import materialize

# Target number of matches per scoring task, so that the aggregation fits in memory.
_MATCHES_PER_TASK = 1_000_000
_MAX_SCORING_TASKS = 100_000

Numbers = TypeVar("Numbers", Column, np.ndarray)


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters: ``k1`` controls term frequency saturation and ``b`` controls length normalization."""

    k1: float = 1.2
    b: float = 0.75

    def saturation(self, tf: Numbers, relative_length: Numbers) -> Numbers:
        """Return the saturated, length-normalized term frequency that multiplies a term's ``idf``."""
        return (
            tf
            * (self.k1 + 1)
            / (tf + self.k1 * (1 - self.b + self.b * relative_length))
        )

    def contribution(self) -> Column:
        """Return one match's contribution to its field score: the term weight times its ``repeats`` in the query."""
        return F.expr("repeats * idf") * self.saturation(
            F.col("tf"), F.expr("dl / avgdl")
        )


DEFAULT_BM25 = Bm25()


def query_terms(
    queries: DataFrame,
    keys: Sequence[str] = ("query_id",),
    text_col: str = "query_text",
) -> DataFrame:
    """Tokenize queries into one row per query and distinct ``term``, with its frequency in ``repeats``."""
    analyzed = queries.dropna(subset=text_col).select(
        *keys, terms(text_col).alias("terms")
    )
    return build_postings(analyzed).selectExpr(*keys, "term", "tf AS repeats")


@dataclass(frozen=True)
class TermLookup:
    """Query terms resolved against an index.

    Attributes:
        wanted: The distinct query terms.
        statistics: Statistics for all terms that satisfy the filter condition of ``wanted``.
        weighted: One row per input row and field containing its term, with ``df``, ``n``, ``idf`` and ``avgdl``.
        n_terms: The number of rows in ``weighted``.
        n_matches: The number of rows in :meth:`matches`.
        is_small: Whether the measured size of ``weighted`` is within the broadcast limit.
    """

    index: TextIndex
    wanted: TermSet
    statistics: DataFrame
    weighted: DataFrame
    n_terms: int
    n_matches: int
    is_small: bool

    @classmethod
    def of(cls, index: TextIndex, search_terms: DataFrame) -> TermLookup:
        """Look up each row's ``term``. An optional, non-null ``field_name`` restricts the row to that field."""
        term_set = TermSet.of(search_terms)
        join_keys = [*index.scope, "term"]
        statistics = index.statistics(term_set).drop("total_tf")
        if term_set.table is None and not index.scope:
            # Safe to broadcast: there is only one row per listed term and field.
            weighted = search_terms.join(F.broadcast(statistics), join_keys)
        else:
            weighted = join_large_table(search_terms, statistics, join_keys)
        if "field_name" in search_terms.columns:
            weighted = weighted.filter("coalesce(field_name, field) = field").drop(
                "field_name"
            )
        return cls._measured(index, term_set, statistics, materialize(weighted))

    @classmethod
    def _measured(
        cls,
        index: TextIndex,
        term_set: TermSet,
        statistics: DataFrame,
        weighted: DataFrame,
    ) -> TermLookup:
        n_terms, n_matches, size_bytes = weighted.agg(
            F.count("*"), F.sum("df"), total_bytes(weighted)
        ).first()
        can_broadcast = size_bytes <= broadcast_limit(weighted.sparkSession)
        return cls(
            index,
            term_set,
            statistics.filter(term_set.condition),
            weighted,
            n_terms,
            n_matches or 0,
            can_broadcast,
        )

    def part(self, weighted: DataFrame) -> TermLookup:
        """Return a lookup for a subset of the ``weighted`` rows that reads only the postings of their terms."""
        weighted = materialize(weighted)
        return self._measured(
            self.index, TermSet.of(weighted), self.statistics, weighted
        )

    def matches(self) -> DataFrame:
        """Join each weighted query term to its postings."""
        join_keys = [*self.index.scope, "field", "term"]
        if self.is_small:
            n_tasks = min(self.n_matches // _MATCHES_PER_TASK, _MAX_SCORING_TASKS)
            postings_by_document = repartition_for_fanout(
                self.index.postings(self.wanted), "item_id", at_least=n_tasks
            )
            return postings_by_document.join(F.broadcast(self.weighted), join_keys)

        match_counts = self.weighted.groupBy(*join_keys).agg(
            F.sum("df").alias("n_matches")
        )
        # Too many terms to prefilter the postings, but frequent terms that no query uses can still be dropped.
        unqueried_terms = SkewAwareGrouping.counted(
            self.statistics.join(match_counts, join_keys, "left_anti"), join_keys, "df"
        )
        postings = unqueried_terms.without_heavy(
            self.index.postings(TermSet(self.wanted.condition))
        )
        return SkewAwareGrouping.counted(match_counts, join_keys, "n_matches").join(
            postings, self.weighted
        )

    def matches_of(self, pairs: DataFrame) -> DataFrame:
        """Return matches for only the given ``(query_id, item_id)`` pairs, which must be distinct."""
        join_keys = ["query_id", *self.index.scope, "field", "term"]
        postings = self.index.postings_of(pairs, self.wanted)
        if self.is_small:
            return postings.join(F.broadcast(self.weighted), join_keys)
        return SkewAwareGrouping.measure(pairs, "query_id").join(
            postings, self.weighted, also_on=join_keys[1:]
        )


def look_up_queries(
    index: TextIndex, queries: DataFrame, ignored_terms: Collection[str] = ()
) -> TermLookup:
    """Look up the terms of ``(query_id, query_text)`` rows, excluding ``ignored_terms``."""
    search_terms = query_terms(queries, ["query_id", *index.scope])
    return TermLookup.of(
        index, search_terms.filter(f"NOT {build_in_predicate('term', ignored_terms)}")
    )


def score_by_field(fields: Sequence[str]) -> dict[str, Column]:
    """Return an aggregate expression for each field's score, which is null if the field has no matches."""
    contribution = DEFAULT_BM25.contribution()
    return {
        field: F.sum(F.when(F.col("field") == field, contribution)) for field in fields
    }


def best_field_score(fields: Sequence[str]) -> Column:
    """Return an aggregate expression over matches for the highest field score."""
    return reduce(F.greatest, score_by_field(fields).values())


def field_scores(matches: DataFrame) -> DataFrame:
    """Compute the ``score`` and the number of distinct matched terms per query, document and field."""
    return matches.groupBy("query_id", "item_id", "field").agg(
        F.sum(DEFAULT_BM25.contribution()).alias("score"),
        F.count("*").cast("int").alias("n_matched"),
    )


def explain_hits(lookup: TermLookup, hits: DataFrame) -> DataFrame:
    """Return each hit's best-scoring field and each query term's ``contribution`` to that field's score."""
    matches = lookup.matches_of(hits.select("query_id", "item_id", "rank"))
    matches = matches.withColumn(
        "contribution", DEFAULT_BM25.contribution()
    ).repartition("query_id", "item_id")
    field_total = F.sum("contribution").over(
        Window.partitionBy("query_id", "item_id", "field")
    )
    field_rank_window = Window.partitionBy("query_id", "item_id").orderBy(
        *hit_sort_order("field_total"), "field"
    )
    ranked = matches.withColumn("field_total", field_total).withColumn(
        "place", F.dense_rank().over(field_rank_window)
    )
    return ranked.filter("place = 1").select(
        "query_id", "item_id", "term", "rank", "field", "tf", "dl", "df", "contribution"
    )
