"""Data sources for keyword search: a prebuilt inverted index or a direct scan of a text table."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.text import build_in_predicate
from shelfrank.operators.partitioning import (
    SkewAwareGrouping,
    join_large_table,
    skew_aware_join,
)
from shelfrank.operators.postings import (
    analyze,
    build_postings,
    count_document_frequencies,
    count_terms,
    field_stats,
    term_stats,
)
from shelfrank.schema import SEARCH_FIELDS
from shelfrank.workspace import materialize

MAX_LISTED_TERMS = 1000


@dataclass(frozen=True)
class TermSet:
    """A filter for the terms that a search needs.

    Attributes:
        condition: SQL predicate used for small term sets. It is pushed down to the Parquet reader, which skips
            pages containing only other terms.
        table: Terms to semi-join against, used for large term sets.
    """

    condition: str = "true"
    table: DataFrame | None = None

    @classmethod
    def of(cls, asked: DataFrame) -> TermSet:
        """Build a term set from the distinct values of the ``term`` column."""
        distinct_terms = asked.select("term").distinct()
        collected_terms = [
            row.term for row in distinct_terms.limit(MAX_LISTED_TERMS + 1).collect()
        ]
        if len(collected_terms) > MAX_LISTED_TERMS:
            return cls(table=materialize(distinct_terms))
        return cls(condition=build_in_predicate("term", collected_terms))

    def joined(self, df: DataFrame) -> DataFrame:
        """Semi-join ``df`` to ``table`` on ``term``, or return it unchanged if there is no table."""
        return (
            df
            if self.table is None
            else skew_aware_join(df, self.table, ["term"], "left_semi")
        )


ALL_TERMS = TermSet()


@dataclass(frozen=True)
class TextIndex(ABC):
    """Base class for searching the text ``fields`` of documents with a unique ``item_id``.

    Attributes:
        scope: Columns, such as a locale, that partition the documents into catalogs with separate statistics.
            A query has the same columns and only searches its own catalog.
    """

    documents: DataFrame
    fields: Sequence[str] = SEARCH_FIELDS
    scope: Sequence[str] = ()

    @abstractmethod
    def postings(self, wanted: TermSet = ALL_TERMS) -> DataFrame:
        """Return ``(item_id, field, dl, term, tf)`` for the requested terms, plus ``positions`` if indexed."""

    @abstractmethod
    def counts(self, wanted: TermSet = ALL_TERMS) -> tuple[DataFrame, DataFrame]:
        """Return term statistics covering at least the requested terms, and field statistics."""

    def analyzed(self) -> DataFrame:
        """Tokenize the documents' text fields into terms."""
        return analyze(self.documents, self.fields, self.scope)

    def postings_of(self, df: DataFrame, wanted: TermSet) -> DataFrame:
        """Join ``df`` to the postings of the requested terms on ``item_id``."""
        return join_large_table(df, self.postings(wanted), ["item_id"])

    def term_lists(self, wanted: TermSet) -> DataFrame:
        """Return ``(item_id, field, dl, terms)``, where ``terms`` has at least every occurrence of a requested term."""
        return self.analyzed()

    def vocabulary(self) -> DataFrame:
        """Return every ``field`` and ``term`` pair with its ``df`` and ``total_tf``."""
        return self.counts()[0]

    def statistics(self, wanted: TermSet = ALL_TERMS) -> DataFrame:
        """Return term statistics with each term's ``idf`` and its field's ``n`` and average length ``avgdl``."""
        term_counts, field_counts = self.counts(wanted)
        field_lengths = field_counts.selectExpr(
            *self.scope, "field", "n", "total_terms / n AS avgdl"
        )
        if self.scope:
            joined = skew_aware_join(term_counts, field_lengths, [*self.scope, "field"])
        else:
            # Without a scope there is only one row per field, so it is safe to broadcast.
            joined = term_counts.join(F.broadcast(field_lengths), "field")
        return joined.selectExpr("*", "ln(1 + (n - df + 0.5D) / (df + 0.5D)) AS idf")


@dataclass(frozen=True, kw_only=True)
class InvertedIndex(TextIndex):
    """An index backed by prebuilt tables. A search reads only the postings of its query terms."""

    posting_rows: DataFrame
    term_rows: DataFrame
    field_rows: DataFrame

    def postings(self, wanted: TermSet = ALL_TERMS) -> DataFrame:
        """Read the postings of the requested terms."""
        return wanted.joined(self.posting_rows.filter(wanted.condition))

    def term_lists(self, wanted: TermSet) -> DataFrame:
        """Aggregate the requested postings per document and field, without reading or tokenizing the source text."""
        # A document's postings are scattered across partitions, so map-side aggregation wouldn't shrink the shuffle.
        grouped_postings = (
            self.postings(wanted)
            .repartition("item_id")
            .groupBy("item_id", "field", "dl")
        )
        return grouped_postings.agg(
            F.expr("flatten(collect_list(array_repeat(term, tf))) AS terms")
        )

    def counts(self, wanted: TermSet = ALL_TERMS) -> tuple[DataFrame, DataFrame]:
        """Read the precomputed term and field statistics."""
        return self.term_rows.filter(wanted.condition), self.field_rows

    def postings_with_df(self, fields: Sequence[str]) -> DataFrame:
        """Join the postings of ``fields`` to their term statistics, salting common terms to handle skew."""
        postings, terms = (
            table.filter(F.col("field").isin(*fields))
            for table in (self.posting_rows, self.term_rows)
        )
        return SkewAwareGrouping.counted(terms, ["field", "term"], "df").join(
            postings, terms
        )


@dataclass(frozen=True)
class TextScan(TextIndex):
    """A text table searched by scanning: one pass counts the query terms, and a second scores them.

    For a single batch of queries this is cheaper than building an index first.
    """

    all_counts: DataFrame | None = None

    def counted(self) -> TextScan:
        """Return a copy with all term counts materialized, for searches that need the full vocabulary."""
        return replace(
            self, all_counts=materialize(count_terms(self.analyzed(), self.scope))
        )

    def postings(self, wanted: TermSet = ALL_TERMS) -> DataFrame:
        """Build postings for the requested terms only."""
        return wanted.joined(build_postings(self.analyzed(), wanted.condition))

    def postings_of(self, df: DataFrame, wanted: TermSet) -> DataFrame:
        """Join ``df`` to the requested postings, analyzing only the documents it references."""
        return join_large_table(
            df,
            self.documents,
            ["item_id"],
            lambda matched_docs: replace(self, documents=matched_docs).postings(wanted),
        )

    def counts(self, wanted: TermSet = ALL_TERMS) -> tuple[DataFrame, DataFrame]:
        """Compute statistics for the requested terms and the fields, reusing ``all_counts`` if available."""
        counts = self.all_counts
        if counts is None and wanted is ALL_TERMS:
            counts = self.counted().all_counts
        elif counts is None:
            counts = materialize(
                count_document_frequencies(
                    self.analyzed(), self.scope, wanted.condition
                )
            )
        return term_stats(counts).filter(wanted.condition), field_stats(counts)
