"""Storage for quantized vector codes, which are 1/32 the size of the vectors and used to retrieve candidate neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.vectors import cosine, is_usable, pack_vector, normalize_rows
from shelfrank.operators.nearest import VectorIndex, nearest_brute_force
from shelfrank.operators.partitioning import join_large_table, skew_aware_join
from shelfrank.operators.quantization import Codebook
from shelfrank.operators.ranking import top_k
from shelfrank.schema import DEFAULT_VECTOR_K
from shelfrank.sources.store import Snapshot, Store, Table
from shelfrank.workspace import materialize

CODEBOOK = Table("codebook")
CODES = Table("codes", key=("item_id",))

_FIRST_SHORTLIST_PER_HIT = 16
_SHORTLIST_GROWTH = 4


class CodeStore(Store):
    """Stores a codebook and the quantized code of every valid record."""

    def create(self, vectors: VectorIndex, replace: bool = False) -> Snapshot:
        """Train a codebook on ``vectors`` and encode every valid record."""
        if not replace:
            self.require_absent()
        valid_records = vectors.usable_records()
        codebook = Codebook.learn(valid_records, vectors.dimension)
        codes = valid_records.select(
            "item_id", codebook.encode("embedding").alias("code")
        )
        tables = {CODEBOOK: codebook.to_table(self.spark), CODES: codes}
        return self.start(tables, {"dimension": vectors.dimension}, replace)

    def codes(self) -> DataFrame:
        """Return the ``item_id`` and ``code`` of each record."""
        return self.snapshot().read(CODES)

    def decode(self, df: DataFrame) -> DataFrame:
        """Add a ``decoded`` column with the vector reconstructed from ``code`` using the stored codebook."""
        return df.withColumn(
            "decoded",
            Codebook.from_table(self.snapshot().read(CODEBOOK)).decode("code"),
        )

    def search(
        self,
        vectors: VectorIndex,
        queries: DataFrame,
        k: int = DEFAULT_VECTOR_K,
        recall: float = 0.9,
    ) -> DataFrame:
        """Shortlist candidates by their codes, then rerank by exact cosine similarity on the full ``vectors``.

        The shortlists grow until their first half contains at least a ``recall`` fraction of the hits. Hits get rarer
        at lower ranks, so roughly as few are missed as fall in the second half. ``place`` is each hit's shortlist rank.
        """
        valid_queries = queries.filter(is_usable("embedding", vectors.dimension))
        valid_queries = materialize(
            valid_queries.select(
                "query_id", pack_vector("embedding").alias("embedding")
            )
        )
        length = k * _FIRST_SHORTLIST_PER_HIT
        while True:
            candidates = join_large_table(
                self.shortlist(valid_queries, length), vectors.records, ["item_id"]
            )
            candidates = skew_aware_join(
                candidates,
                valid_queries.withColumnRenamed("embedding", "asked"),
                ["query_id"],
            )
            scored = candidates.withColumn("score", cosine("asked", "embedding")).drop(
                "asked", "embedding"
            )
            hits = materialize(top_k(scored, ["query_id"], k))
            n_first_half_hits, n_hits = hits.agg(
                F.count_if(2 * F.col("place") <= length), F.count("*")
            ).first()
            if n_first_half_hits >= min(recall, 1) * n_hits:
                return hits
            length *= _SHORTLIST_GROWTH

    def shortlist(self, queries: DataFrame, length: int) -> DataFrame:
        """Return the ``length`` nearest candidates for each valid query. Codes are decoded only at scoring time."""
        codebook = Codebook.from_table(self.snapshot().read(CODEBOOK))
        records = self.codes().withColumnRenamed("code", "embedding")
        nearest = nearest_brute_force(
            records,
            queries,
            length,
            lambda codes: normalize_rows(codebook.vectors(codes)),
        )
        return nearest.selectExpr("query_id", "item_id", "rank AS place")
