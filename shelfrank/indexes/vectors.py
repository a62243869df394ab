"""Vector record stores, keyed by namespace and id, for exact and approximate search."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.functions.vectors import is_usable, unpack_vector
from shelfrank.indexes.documents import read_items
from shelfrank.operators.cell_search import CellIndex, count_records_per_cell
from shelfrank.operators.cells import CellPartitioner, train_cells
from shelfrank.operators.inference import EncoderLoader, encoder_name
from shelfrank.operators.nearest import VectorIndex
from shelfrank.operators.ranking import latest_per_key
from shelfrank.operators.routing import cell_extents, merge_extents
from shelfrank.operators.vector_records import (
    to_vector_records,
    rejected_writes,
    write_reject_reason,
)
from shelfrank.schema import DEFAULT_NAMESPACE, DIMENSION, VECTOR_WRITE_SCHEMA
from shelfrank.sources.store import (
    TableDataFrames,
    Snapshot,
    Store,
    Table,
    encode_partition_value,
)
from shelfrank.workspace import cached, materialize

RECORD_KEY = ("ns", "item_id")
RECORD_COLUMNS = (*RECORD_KEY, "embedding", "metadata", "write_no")

RECORDS = Table("records", key=RECORD_KEY, partition_by="ns_folder", sort_by="item_id")
REJECTED_WRITES = Table("rejected_writes", key=("write_no",))

CELL_RECORDS = Table(
    "cell_records", key=RECORD_KEY, sort_by="cell", cluster_by=("cell", "item_id")
)
CELL_SIZES = Table("cell_sizes", key=("cell",), sums=("size",))
CELL_EXTENTS = Table("cell_extents")
CENTROIDS = Table("centroids")


def _select_record_columns(records: DataFrame) -> DataFrame:
    with_write_no = (
        records
        if "write_no" in records.columns
        else records.withColumn("write_no", F.lit(None).cast("long"))
    )
    return with_write_no.select(*RECORD_COLUMNS)


def _latest_valid_writes(writes: DataFrame, dimension: int) -> DataFrame:
    valid_writes = writes.filter(write_reject_reason(dimension).isNull()).select(
        *RECORD_COLUMNS
    )
    return latest_per_key(valid_writes, RECORD_KEY, ["write_no"])


def _filter_newer_writes(stored_records: DataFrame, writes: DataFrame) -> DataFrame:
    applied_writes = stored_records.select(
        *RECORD_KEY, F.col("write_no").alias("applied_no")
    ).dropna(subset="applied_no")
    is_newer = F.isnull("applied_no") | (F.col("write_no") > F.col("applied_no"))
    return (
        writes.join(applied_writes, list(RECORD_KEY), "left")
        .filter(is_newer)
        .drop("applied_no")
    )


def _build_settings(
    dimension: int, load_encoder: EncoderLoader | None
) -> dict[str, object]:
    return {
        "dimension": dimension,
        "metric": "cosine",
        "encoder": load_encoder and encoder_name(load_encoder),
    }


class RecordStore(Store, ABC):
    """Base store for fixed-dimension vectors compared by cosine similarity. Records the encoder name, if given."""

    @property
    def dimension(self) -> int:
        """The dimension of this index's vectors."""
        return self.snapshot().settings["dimension"]

    def require_encoder(self, load_encoder: EncoderLoader) -> None:
        """Raise ``ValueError`` if a different encoder built this index, since their vectors aren't comparable."""
        stored_encoder = self.snapshot().settings.get("encoder")
        if stored_encoder is not None and stored_encoder != (
            requested_encoder := encoder_name(load_encoder)
        ):
            raise ValueError(
                f"the index at {self.path} was built with the encoder {stored_encoder}, not {requested_encoder}"
            )

    @abstractmethod
    def records(self, namespace: str | None = None) -> DataFrame:
        """Return the current records in ``namespace``, or in all namespaces if it is ``None``."""

    @abstractmethod
    def open(self, namespace: str = DEFAULT_NAMESPACE) -> VectorIndex | CellIndex:
        """Open the current snapshot of a namespace for search."""

    @abstractmethod
    def put(self, records: DataFrame, also: TableDataFrames | None = None) -> Snapshot:
        """Upsert newly encoded records, at most one per key. A record without a usable vector acts as a delete.

        Args:
            also: Rows to append to side tables in the same commit.
        """

    @abstractmethod
    def apply_writes(self, writes: DataFrame) -> Snapshot:
        """Upsert valid writes and quarantine invalid ones. Each key keeps the highest ``write_no`` ever applied."""

    def remove(self, ids: DataFrame, namespace: str = DEFAULT_NAMESPACE) -> Snapshot:
        """Remove a namespace's records for the distinct ``item_id`` values in ``ids``."""
        tombstones = ids.selectExpr(
            "item_id",
            "cast(NULL AS array<float>) AS embedding",
            "string(NULL) AS item_name",
        )
        return self.put(to_vector_records(tombstones, namespace))

    def with_embedding(
        self, df: DataFrame, namespace: str = DEFAULT_NAMESPACE
    ) -> DataFrame:
        """Left join the stored ``embedding`` and ``metadata`` on each row's unique ``item_id``, null if unmatched."""
        records = self.records(namespace).select("item_id", "embedding", "metadata")
        # Force a sort-merge join: sparse vectors compress so well that Spark would try to broadcast a large table.
        return df.join(records.hint("merge"), "item_id", "left")


class VectorStore(RecordStore):
    """Record store for exact search, partitioned by namespace."""

    def create_if_absent(
        self,
        dimension: int = DIMENSION,
        records: DataFrame | None = None,
        load_encoder: EncoderLoader | None = None,
    ) -> Snapshot:
        """Create the index from ``records`` as is, or reuse an existing one if its dimension and encoder match."""
        if not self.exists():
            tables = (
                {}
                if records is None
                else {RECORDS: self._as_stored(_select_record_columns(records))}
            )
            return self.start(tables, _build_settings(dimension, load_encoder))
        if self.dimension != dimension:
            raise ValueError(
                f"the index at {self.path} has {self.dimension} dimensions, not {dimension}"
            )
        if load_encoder is not None:
            self.require_encoder(load_encoder)
        return self.snapshot()

    def records(self, namespace: str | None = None) -> DataFrame:
        """Read the records, with partition pruning if ``namespace`` is given."""
        snapshot = self.snapshot()
        if RECORDS.name not in snapshot.tables:
            return self.spark.createDataFrame([], VECTOR_WRITE_SCHEMA).select(
                *RECORD_COLUMNS
            )
        df = snapshot.read(RECORDS)
        if namespace is not None:
            df = df.filter(
                (F.col("ns_folder") == encode_partition_value(F.lit(namespace)))
                & (F.col("ns") == namespace)
            )
        return df.filter(~F.col("is_removed")).select(*RECORD_COLUMNS)

    def open(self, namespace: str = DEFAULT_NAMESPACE) -> VectorIndex:
        """Open the current snapshot of a namespace for exact search."""
        return VectorIndex(self.records(namespace).drop("ns"), self.dimension)

    def put(self, records: DataFrame, also: TableDataFrames | None = None) -> Snapshot:
        """Append the records without reading existing ones."""
        has_usable_vector = is_usable("embedding", self.dimension)
        validated_records = _select_record_columns(records).withColumn(
            "embedding", F.when(has_usable_vector, F.col("embedding"))
        )
        storage_rows = self._as_stored(validated_records).withColumn(
            "is_removed", F.isnull("embedding")
        )
        return self.commit(append={RECORDS: storage_rows, **(also or {})})

    def apply_writes(self, writes: DataFrame) -> Snapshot:
        """Apply the writes for all namespaces."""
        snapshot = self.snapshot()
        dimension = self.dimension
        upserts = _latest_valid_writes(writes, dimension)
        if RECORDS.name in snapshot.tables:
            upserts = _filter_newer_writes(
                read_items(snapshot, RECORDS, writes), upserts
            )
        rejected = rejected_writes(writes, dimension).distinct()
        return self.commit(
            append={RECORDS: self._as_stored(upserts), REJECTED_WRITES: rejected}
        )

    @staticmethod
    def _as_stored(records: DataFrame) -> DataFrame:
        return records.withColumns(
            {
                "is_removed": F.lit(False),
                "ns_folder": encode_partition_value(F.col("ns")),
            }
        )


class CellStore(RecordStore):
    """Store for one namespace's usable records, sorted by cell so that a search reads only the cells it probes.

    A removed record is kept as a tombstone row with a null cell.
    """

    def create(
        self,
        records: DataFrame,
        namespace: str = DEFAULT_NAMESPACE,
        dimension: int = DIMENSION,
        replace: bool = False,
        load_encoder: EncoderLoader | None = None,
        calibrate: Callable[[CellIndex], CellIndex] | None = None,
    ) -> Snapshot:
        """Train cells on the namespace's usable ``records`` and store each record in its assigned cell.

        Args:
            load_encoder: The encoder that produced the records, if known.
            calibrate: Chooses the default number of probes used when opening the index. A calibrated index also
                stores its cell extents, to reach its target recall with fewer probes.
        """
        if not replace:
            self.require_absent()
        settings = _build_settings(dimension, load_encoder) | {"namespace": namespace}
        usable_records = _select_record_columns(records).filter(
            (F.col("ns") == namespace) & is_usable("embedding", dimension)
        )
        partitioner = train_cells(usable_records, dimension)
        with cached(partitioner.assign(usable_records)) as assigned:
            tables = {
                CELL_RECORDS: assigned,
                CELL_SIZES: count_records_per_cell(assigned),
                CENTROIDS: partitioner.to_table(self.spark),
            }
            if calibrate is not None:
                tables[CELL_EXTENTS] = materialize(cell_extents(assigned))
                index = CellIndex.of(
                    assigned,
                    partitioner,
                    tables[CELL_SIZES],
                    extents=tables[CELL_EXTENTS],
                )
                settings["n_probes"] = calibrate(index).n_probes
            return self.start(tables, settings, replace)

    def records(self, namespace: str | None = None) -> DataFrame:
        """Read the records and unpack their embeddings."""
        df = self.snapshot().read(CELL_RECORDS).dropna(subset="cell")
        if namespace is not None:
            df = df.filter(F.col("ns") == namespace)
        return df.withColumn("embedding", unpack_vector("embedding")).select(
            *RECORD_COLUMNS
        )

    def open(
        self, namespace: str | None = None, n_probes: int | None = None
    ) -> CellIndex:
        """Open the current snapshot of the index for approximate search."""
        snapshot = self.snapshot()
        if namespace not in (None, snapshot.settings["namespace"]):
            raise ValueError(
                f"the index at {self.path} only holds the namespace {snapshot.settings['namespace']}"
            )
        records = snapshot.read(CELL_RECORDS).dropna(subset="cell").drop("ns")
        partitioner = CellPartitioner.from_table(snapshot.read(CENTROIDS))
        cell_sizes = snapshot.read(CELL_SIZES)
        extents = (
            merge_extents(snapshot.read(CELL_EXTENTS))
            if CELL_EXTENTS.name in snapshot.tables
            else None
        )
        return CellIndex.of(
            records,
            partitioner,
            cell_sizes,
            n_probes or snapshot.settings.get("n_probes"),
            extents,
        )

    def put(self, records: DataFrame, also: TableDataFrames | None = None) -> Snapshot:
        """Upsert this namespace's records into the existing cells without retraining."""
        snapshot = self.snapshot()
        partitioner = CellPartitioner.from_table(snapshot.read(CENTROIDS))
        has_usable_vector = is_usable("embedding", self.dimension)
        with (
            cached(
                _select_record_columns(records).filter(
                    F.col("ns") == snapshot.settings["namespace"]
                )
            ) as ns_records,
            cached(
                partitioner.assign(ns_records.filter(has_usable_vector))
            ) as assigned,
        ):
            replaced_counts = count_records_per_cell(
                read_items(snapshot, CELL_RECORDS, ns_records).dropna(subset="cell")
            )
            changes = {
                CELL_RECORDS: assigned.unionByName(
                    ns_records.filter(~has_usable_vector).drop("embedding"),
                    allowMissingColumns=True,
                ),
                CELL_SIZES: count_records_per_cell(assigned).union(
                    replaced_counts.withColumn("size", -F.col("size"))
                ),
            }
            if CELL_EXTENTS.name in snapshot.tables:
                changes[CELL_EXTENTS] = cell_extents(assigned)
            return self.commit(append={**changes, **(also or {})})

    def apply_writes(self, writes: DataFrame) -> Snapshot:
        """Apply the writes for this namespace."""
        snapshot = self.snapshot()
        dimension = self.dimension
        ns_writes = writes.filter(F.col("ns") == snapshot.settings["namespace"])
        upserts = _filter_newer_writes(
            read_items(snapshot, CELL_RECORDS, ns_writes),
            _latest_valid_writes(ns_writes, dimension),
        )
        return self.put(
            upserts,
            also={REJECTED_WRITES: rejected_writes(writes, dimension).distinct()},
        )


def open_vector_store(spark: SparkSession, path: str) -> RecordStore:
    """Open the vector index at ``path``, detecting its type. Defaults to exact search if it doesn't exist yet."""
    store = VectorStore(spark, path)
    return (
        CellStore(spark, path)
        if store.exists() and CENTROIDS.name in store.snapshot().tables
        else store
    )
