"""A persistent text index with incremental updates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.indexes.documents import DOCUMENTS, DocumentStore
from shelfrank.operators.postings import (
    analyze,
    build_postings,
    count_terms,
    field_stats,
    term_stats,
)
from shelfrank.operators.text_index import InvertedIndex
from shelfrank.schema import SEARCH_FIELDS
from shelfrank.sources.store import TableDataFrames, Snapshot, Table
from shelfrank.workspace import cached, materialize

POSTINGS = Table("postings", key=("item_id",), owner=DOCUMENTS.name, sort_by="term")
TERM_STATS = Table(
    "term_stats", key=("field", "term"), sums=("df", "total_tf"), sort_by="term"
)
FIELD_STATS = Table("field_stats", key=("field",), sums=("n", "total_terms"))


def _build_derived_tables(
    analyzed: DataFrame, term_counts: DataFrame, positions: bool
) -> TableDataFrames:
    columns = [
        "field",
        "term",
        "item_id",
        "tf",
        "dl",
        *(["positions"] if positions else []),
    ]
    postings = build_postings(analyzed).select(*columns)
    return {
        POSTINGS: postings,
        TERM_STATS: term_stats(term_counts),
        FIELD_STATS: field_stats(term_counts),
    }


class TextIndexStore(DocumentStore):
    """Stores documents with their postings and statistics. All four tables are updated in a single commit.

    Postings store counts and lengths rather than weights, so updating one product doesn't affect the others.
    """

    def create(
        self,
        documents: DataFrame,
        replace: bool = False,
        fields: Sequence[str] = SEARCH_FIELDS,
        positions: bool = True,
        also: TableDataFrames | None = None,
    ) -> Snapshot:
        """Index ``documents``. Fails if the index already exists, unless ``replace`` is set.

        Without ``positions`` the index is smaller and faster to build, but doesn't support phrase queries.
        """
        if not replace:
            self.require_absent()
        with cached(analyze(documents, fields)) as analyzed, cached(
            count_terms(analyzed)
        ) as term_counts:
            tables = {
                DOCUMENTS: documents,
                **_build_derived_tables(analyzed, term_counts, positions),
                **(also or {}),
            }
            return self.start(
                tables, {"fields": list(fields), "positions": positions}, replace
            )

    def open(self) -> InvertedIndex:
        """Open a snapshot of the current index. Later changes to the store don't affect it."""
        snapshot = self.snapshot()
        return InvertedIndex(
            snapshot.read(DOCUMENTS),
            tuple(snapshot.settings["fields"]),
            posting_rows=snapshot.read(POSTINGS),
            term_rows=snapshot.read(TERM_STATS),
            field_rows=snapshot.read(FIELD_STATS),
        )

    def upsert(
        self,
        documents: DataFrame,
        previous: DataFrame | None = None,
        also: TableDataFrames | None = None,
    ) -> Snapshot:
        """Upsert documents, analyzing only their old and new text and applying the delta to the statistics."""
        settings = self.snapshot().settings
        if previous is None:
            documents = materialize(documents)
            previous = self.read(documents)
        changed_fields = [
            field for field in settings["fields"] if field in previous.columns
        ]

        def analyze_with_sign(docs: DataFrame, sign: int) -> DataFrame:
            return analyze(docs, changed_fields).withColumn("sign", F.lit(sign))

        count_deltas = count_terms(
            analyze_with_sign(documents, 1).union(analyze_with_sign(previous, -1)),
            weight="sign",
        )
        with cached(count_deltas.filter("df != 0 OR total_tf != 0")) as nonzero_deltas:
            derived_tables = _build_derived_tables(
                analyze(documents, settings["fields"]),
                nonzero_deltas,
                settings["positions"],
            )
            return super().upsert(
                documents, previous, {**derived_tables, **(also or {})}
            )


def open_document_store(spark: SparkSession, path: str) -> DocumentStore:
    """Open the existing store at ``path``, as a text index if it has postings, so that writes keep them in sync."""
    store = DocumentStore(spark, path)
    return (
        TextIndexStore(spark, path)
        if POSTINGS.name in store.snapshot().tables
        else store
    )
