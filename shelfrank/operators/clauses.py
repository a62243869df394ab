"""Structured searches, defined as a table with one row per clause.

=============== =========================================================================================
``clause_id``   Identifies the clause.
``search_id``   The search that the clause belongs to.
``occur``       ``must``, ``should`` or ``must_not``. Clauses with any other value are ignored.
``kind``        ``term``, ``phrase``, ``fuzzy``, ``prefix``, ``wildcard``, ``regex``, ``range``, ``exists``.
``field_name``  The field to search, or null for all fields. An unknown field matches nothing.
``clause_text`` The query text, pattern, or lower bound of a range; ``upper_text`` is the upper bound.
``distance``    The phrase slop (intervening terms allowed), or the maximum fuzzy edit distance.
``boost``       A multiplier for the clause's score.
=============== =========================================================================================

Term, phrase and fuzzy clauses are scored by BM25 on their best field. Other kinds have a constant score of 1.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.functions.text import has_terms, terms
from shelfrank.operators.bm25 import (
    DEFAULT_BM25,
    TermLookup,
    best_field_score,
    query_terms,
)
from shelfrank.operators.partitioning import skew_aware_join
from shelfrank.operators.postings import field_texts
from shelfrank.operators.ranking import top_k_with_total
from shelfrank.operators.text_index import TextIndex
from shelfrank.operators.vocabulary import (
    PATTERN_KINDS,
    fuzzy_terms,
    pattern_terms,
    range_terms,
)
from shelfrank.schema import DEFAULT_TEXT_K
from shelfrank.workspace import materialize

OCCUR_TYPES = ("must", "should", "must_not")

_TERM_EXPANDERS = {
    PATTERN_KINDS: pattern_terms,
    ("range",): range_terms,
    ("fuzzy",): fuzzy_terms,
}


def _filter_by_kind(clauses: DataFrame, *kinds: str) -> DataFrame:
    return clauses.filter(F.col("kind").isin(*kinds))


def _expand_fields(index: TextIndex, clauses: DataFrame) -> DataFrame:
    """Expand each clause into one row per ``field`` that it searches."""
    clause_fields = clauses.withColumn("field", F.explode(F.lit(list(index.fields))))
    return clause_fields.filter(F.coalesce("field_name", "field") == F.col("field"))


def _literal_terms(clauses: DataFrame) -> DataFrame:
    return query_terms(
        _filter_by_kind(clauses, "term"),
        ["clause_id", "kind", "field_name"],
        "clause_text",
    )


def _expand_terms(
    index: TextIndex, clauses: DataFrame, kinds: tuple[str, ...]
) -> DataFrame:
    """Expand clauses of ``kinds`` into matching vocabulary terms, with the same schema as :func:`_literal_terms`."""
    expanded_terms = materialize(
        _TERM_EXPANDERS[kinds](
            index.vocabulary(), _expand_fields(index, _filter_by_kind(clauses, *kinds))
        )
    )
    return expanded_terms.selectExpr(
        "clause_id",
        f"'{kinds[0]}' AS kind",
        "field AS field_name",
        "term",
        "1 AS repeats",
    )


def _score_matches(index: TextIndex, search_terms: DataFrame) -> DataFrame:
    score = (
        F.when(F.col("kind") == "term", best_field_score(index.fields))
        .when(F.col("kind") == "fuzzy", F.max(DEFAULT_BM25.contribution()))
        .otherwise(1.0)
    )
    documents = (
        TermLookup.of(index, search_terms)
        .matches()
        .groupBy("clause_id", "kind", "item_id")
    )
    return documents.agg(score.alias("score")).drop("kind")


def term_matches(index: TextIndex, clauses: DataFrame) -> DataFrame:
    """Return ``(clause_id, item_id, score)`` for documents that contain any term of a ``term`` clause."""
    return _score_matches(index, _literal_terms(clauses))


def fuzzy_matches(index: TextIndex, clauses: DataFrame) -> DataFrame:
    """Return ``(clause_id, item_id, score)`` for ``fuzzy`` clauses, using the top-scoring term within edit distance."""
    return _score_matches(index, _expand_terms(index, clauses, ("fuzzy",)))


def _matches_within_slop(position_lists: Column, slop: Column) -> Column:
    """Check for an ascending sequence of positions, one from each list, that skips at most ``slop`` positions.

    For any start position, greedily taking the earliest later position from each remaining list is optimal.
    """
    remaining_lists = F.slice(position_lists, 2, F.size(position_lists))

    def find_next_position(previous: Column, positions: Column) -> Column:
        return F.array_min(F.filter(positions, lambda position: position > previous))

    def is_within_slop(start: Column) -> Column:
        return (
            F.aggregate(remaining_lists, start, find_next_position)
            - start
            - F.size(remaining_lists)
            <= slop
        )

    return F.exists(position_lists[0], is_within_slop)


def phrase_matches(index: TextIndex, clauses: DataFrame) -> DataFrame:
    """Return ``(clause_id, item_id, score)`` for documents that contain a ``phrase`` within a single field."""
    if "positions" not in index.postings().columns:
        raise ValueError(
            "this index was stored without positions and can't answer phrases"
        )
    phrases = _filter_by_kind(clauses, "phrase").withColumn(
        "words", terms("clause_text")
    )
    phrase_terms = phrases.select(
        "clause_id",
        "field_name",
        F.size("words").alias("n_slots"),
        F.greatest("distance", F.lit(0)).alias("slack"),
        F.lit(1).alias("repeats"),
        F.posexplode("words").alias("slot", "term"),
    )
    candidates = (
        TermLookup.of(index, phrase_terms)
        .matches()
        .groupBy("clause_id", "item_id", "field", "n_slots", "slack")
    )
    candidates = candidates.agg(
        F.sum(DEFAULT_BM25.contribution()).alias("score"),
        F.sort_array(F.collect_list(F.struct("slot", "positions")))["positions"].alias(
            "places"
        ),
    )
    matches = candidates.filter(
        (F.size("places") == F.col("n_slots"))
        & _matches_within_slop(F.col("places"), F.col("slack"))
    )
    return matches.groupBy("clause_id", "item_id").agg(F.max("score").alias("score"))


def pattern_matches(index: TextIndex, clauses: DataFrame) -> DataFrame:
    """Return documents matching a ``prefix``, ``wildcard`` or ``regex`` clause, with their sorted ``matched_terms``."""
    matches = TermLookup.of(
        index, _expand_terms(index, clauses, PATTERN_KINDS)
    ).matches()
    return matches.groupBy("clause_id", "item_id").agg(
        F.sort_array(F.collect_set("term")).alias("matched_terms")
    )


def range_matches(index: TextIndex, clauses: DataFrame) -> DataFrame:
    """Return documents with a term within the bounds of a ``range`` clause, with the number of matching fields."""
    matches = TermLookup.of(index, _expand_terms(index, clauses, ("range",))).matches()
    return matches.groupBy("clause_id", "item_id").agg(
        F.count_distinct("field").cast("int").alias("n_fields")
    )


def exists_matches(index: TextIndex, clauses: DataFrame) -> DataFrame:
    """Return documents with any term in the field of an ``exists`` clause, with the number of matching fields."""
    non_empty_fields = (
        field_texts(index.documents, index.fields)
        .filter(has_terms("text"))
        .select("item_id", "field")
    )
    clause_fields = _expand_fields(index, _filter_by_kind(clauses, "exists")).select(
        "clause_id", "field"
    )
    documents = skew_aware_join(non_empty_fields, clause_fields, ["field"]).groupBy(
        "clause_id", "item_id"
    )
    return documents.agg(F.count("*").cast("int").alias("n_fields"))


def clause_matches(index: TextIndex, clauses: DataFrame) -> DataFrame:
    """Return ``(clause_id, item_id, score)`` for clauses of any kind. Kinds absent from the input add no cost."""
    non_term_clauses = _filter_by_kind(
        clauses,
        "phrase",
        "exists",
        *(kind for kinds in _TERM_EXPANDERS for kind in kinds),
    )
    present_kinds = set(non_term_clauses.agg(F.collect_set("kind")).first()[0])

    # All kinds that expand to a set of terms share one pass over the postings.
    expansions = [
        _expand_terms(index, clauses, kinds)
        for kinds in _TERM_EXPANDERS
        if present_kinds.intersection(kinds)
    ]
    matches = _score_matches(
        index, reduce(DataFrame.unionByName, expansions, _literal_terms(clauses))
    )
    if "phrase" in present_kinds:
        matches = matches.unionByName(phrase_matches(index, clauses))
    if "exists" in present_kinds:
        matches = matches.unionByName(
            exists_matches(index, clauses).selectExpr(
                "clause_id", "item_id", "1D AS score"
            )
        )
    return matches


def combine_clause_matches(matches: DataFrame, clauses: DataFrame) -> DataFrame:
    """Return the documents matching each search, with their boosted ``score`` and unboosted ``plain_score``.

    A document must match every ``must`` clause and no ``must_not`` clause. If there is no ``must`` clause, it must
    match at least one ``should`` clause. A null, negative or non-finite boost is treated as 1.
    """
    occur, boost = F.col("occur"), F.col("boost")
    effective_boost = F.when((boost >= 0) & (boost < float("inf")), boost).otherwise(
        1.0
    )
    valid_clauses = clauses.filter(occur.isin(*OCCUR_TYPES)).select(
        "clause_id", "search_id", "occur", effective_boost.alias("boost")
    )
    valid_clauses = valid_clauses.withColumn(
        "n_required", F.count_if(occur == "must").over(Window.partitionBy("search_id"))
    )

    qualifies = (F.count_if(occur == "must") == F.max("n_required")) & (
        F.count_if(occur == "must_not") == 0
    )
    documents = skew_aware_join(matches, valid_clauses, ["clause_id"]).groupBy(
        "search_id", "item_id"
    )
    documents = documents.agg(
        F.sum(F.col("score") * boost).alias("score"),
        F.sum("score").alias("plain_score"),
        qualifies.alias("qualifies"),
    )
    return documents.filter("qualifies").drop("qualifies")


def filter_keyword_searches(clauses: DataFrame) -> DataFrame:
    """Return the clauses of searches that contain only ``term`` clauses."""
    flagged = clauses.selectExpr(
        "*", "bool_and(kind <=> 'term') OVER (PARTITION BY search_id) AS is_plain"
    )
    return flagged.filter("is_plain").drop("is_plain")


def clause_search(
    index: TextIndex, clauses: DataFrame, k: int = DEFAULT_TEXT_K
) -> DataFrame:
    """Return the top ``k`` documents for each search, with the total match count in ``n_matches``."""
    return top_k_with_total(
        combine_clause_matches(clause_matches(index, clauses), clauses),
        ["search_id"],
        k,
    )
