"""Product document store, keyed by ``item_id``."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfrank.operators.partitioning import broadcast_if_small, key_filter
from shelfrank.sources.store import TableDataFrames, Snapshot, Store, Table

DOCUMENTS = Table("documents", key=("item_id",), sort_by="item_id")


def read_items(snapshot: Snapshot, table: Table, ids: DataFrame) -> DataFrame:
    """Read the rows of ``table`` whose ``item_id`` is in ``ids``. Small id sets use predicate pushdown to skip pages."""
    id_filter = key_filter(ids, "item_id")
    if id_filter is None:
        return snapshot.read(
            table, broadcast_if_small(ids.select("item_id").distinct())
        )
    return snapshot.read(table).filter(id_filter)


class DocumentStore(Store):
    """Stores one row per ``item_id``, with arbitrary additional columns."""

    def create(self, documents: DataFrame, replace: bool = False) -> Snapshot:
        """Create the store from ``documents``. Fails if it already exists, unless ``replace`` is set."""
        return self.start({DOCUMENTS: documents}, replace=replace)

    def read(self, ids: DataFrame | None = None) -> DataFrame:
        """Read the current documents, optionally filtered to the ``item_id`` values in ``ids``."""
        return (
            self.snapshot().read(DOCUMENTS)
            if ids is None
            else read_items(self.snapshot(), DOCUMENTS, ids)
        )

    def upsert(
        self,
        documents: DataFrame,
        previous: DataFrame | None = None,
        also: TableDataFrames | None = None,
    ) -> Snapshot:
        """Overwrite existing documents in full and insert new ones, creating the store and new columns as needed.

        The cost is that of writing ``documents``, regardless of the size of the store.

        Args:
            documents: At most one row per ``item_id``.
            previous: The existing rows being replaced, if the caller has already read them. If there are no
                inserts, unchanged columns may be omitted.
            also: Rows to append to side tables in the same commit.
        """
        return self.commit(append={DOCUMENTS: documents, **(also or {})})
