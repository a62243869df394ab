"""Queries for text embedding, vector index maintenance and vector search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.functions.vectors import cosine
from shelfrank.indexes.codes import CodeStore
from shelfrank.indexes.vectors import CellStore, VectorStore
from shelfrank.models.lexical import HashingEncoder
from shelfrank.models.pretrained import encoder_from_files
from shelfrank.models.text_encoder import ProductEncoder
from shelfrank.operators import inference, vector_records
from shelfrank.operators.cell_search import CellIndex, find_similar_records
from shelfrank.operators.inference import EncoderLoader
from shelfrank.operators.nearest import VectorIndex
from shelfrank.plans import indexing, search
from shelfrank.schema import DEFAULT_NAMESPACE
from shelfrank.sources.tables import read_table_parallel, read_table
from shelfrank.workspace import new_work_path


def product_vectors(spark: SparkSession, data_dir: str) -> VectorIndex:
    """Return an index that searches the default namespace of the ``product_vectors`` table directly."""
    records = read_table_parallel(spark, data_dir, "product_vectors")
    return VectorIndex(
        records.filter(F.col("ns") == DEFAULT_NAMESPACE).select("item_id", "embedding")
    )


def stored_vector_index(spark: SparkSession, data_dir: str) -> VectorStore:
    """Build and persist a new vector index from the ``product_vectors`` table."""
    store = VectorStore(spark, new_work_path(spark, "vector-index"))
    store.create_if_absent(
        records=read_table_parallel(spark, data_dir, "product_vectors")
    )
    return store


def stored_cell_index(spark: SparkSession, data_dir: str) -> CellStore:
    """Build and persist a new cell (IVF) index for approximate search of the default namespace."""
    store = CellStore(spark, new_work_path(spark, "cell-index"))
    store.create(read_table_parallel(spark, data_dir, "product_vectors"))
    return store


def record_listing(store: VectorStore) -> DataFrame:
    """Return every record in ``store`` with its item name and write sequence number."""
    return store.records().select(
        "ns", "item_id", "embedding", "metadata.item_name", "write_no"
    )


def embed_documents(
    spark: SparkSession, data_dir: str, load_encoder: EncoderLoader = HashingEncoder
) -> DataFrame:
    """Return the encoder input sentence and embedding for each product."""
    embedded = inference.embed_products(
        read_table_parallel(spark, data_dir, "products"), load_encoder
    )
    return embedded.select("item_id", "sentence", "embedding")


def neural_embed_documents(
    spark: SparkSession,
    data_dir: str,
    model_file: str,
    tokenizer_file: str,
    on_executors: bool = False,
) -> DataFrame:
    """Embed and index all products with a pretrained sentence model (an ONNX file and a ``tokenizer.json``)."""
    load_encoder = encoder_from_files(
        spark, model_file, tokenizer_file, on_executors=on_executors
    )
    store = VectorStore(spark, new_work_path(spark, "vector-index"))
    indexing.index_vectors(
        read_table_parallel(spark, data_dir, "products"), store, load_encoder
    )
    return record_listing(store).drop("write_no")


def embed_queries(
    spark: SparkSession, data_dir: str, load_encoder: EncoderLoader = HashingEncoder
) -> DataFrame:
    """Return the embedding and request count for each distinct query text in the request log."""
    requests = read_table(spark, data_dir, "search_requests").dropna(
        subset="query_text"
    )
    query_counts = requests.groupBy("query_text").agg(
        F.count_distinct("request_id").alias("n_requests")
    )
    return inference.embed_queries(query_counts, load_encoder)


def attach_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join precomputed embeddings to known products, returning vector records with the current product names."""
    products = read_table(spark, data_dir, "products")
    vectors = read_table(spark, data_dir, "product_vectors")
    return vector_records.attach_embeddings(products, vectors)


def vector_write_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pending vector upserts that fail validation, with the rejection reason."""
    rejected = vector_records.rejected_writes(
        read_table(spark, data_dir, "vector_upserts")
    )
    return rejected.select("write_no", "ns", "item_id", "reason", "n_values")


def upsert_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the pending upserts to a persisted vector index and return its records."""
    store = stored_vector_index(spark, data_dir)
    store.apply_writes(read_table_parallel(spark, data_dir, "vector_upserts"))
    return record_listing(store)


def audit_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the products with the default vector namespace and return the inconsistent items."""
    records = read_table(spark, data_dir, "product_vectors").filter(
        F.col("ns") == DEFAULT_NAMESPACE
    )
    return vector_records.audit_records(
        read_table(spark, data_dir, "products"), records
    )


def vector_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three nearest neighbours per query from a persisted index."""
    results = search.vector_search(
        stored_vector_index(spark, data_dir),
        read_table(spark, data_dir, "search_queries"),
    )
    return results.hits.select(
        "query_id", "item_id", "rank", "score", "metadata.item_name"
    )


def vector_search_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return three approximate nearest neighbours per query by probing a few cells of a persisted index."""
    hits = (
        stored_cell_index(spark, data_dir)
        .open()
        .search(read_table(spark, data_dir, "search_queries"))
    )
    return hits.select("query_id", "rank", "item_id", "score", "metadata.item_name")


def search_after_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the pending upserts to a cell index without retraining it, then run an approximate search."""
    store = stored_cell_index(spark, data_dir)
    store.apply_writes(read_table_parallel(spark, data_dir, "vector_upserts"))
    hits = store.open().search(read_table(spark, data_dir, "search_queries"))
    return hits.select("query_id", "rank", "item_id", "score", "write_no")


def train_vector_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a cell index and return each record's assigned cell and cosine similarity to its centroid."""
    index = stored_cell_index(spark, data_dir).open()
    return index.cells.with_similarity(index.records).select(
        "item_id", "cell", "similarity"
    )


def vector_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure recall and the fraction of records scored for ``search_queries`` as more cells are probed."""
    return CellIndex.over(product_vectors(spark, data_dir)).recall_curve(
        read_table(spark, data_dir, "search_queries")
    )


def similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three nearest neighbours of each product with an embedding, excluding self-matches."""
    return find_similar_records(product_vectors(spark, data_dir))


def quantize_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's persisted 48-byte code, reconstructed vector and cosine similarity to the original."""
    vectors = product_vectors(spark, data_dir)
    store = CodeStore(spark, new_work_path(spark, "codes"))
    store.create(vectors)
    decoded = store.decode(store.codes().join(vectors.records, "item_id"))
    return decoded.select(
        "item_id", "code", "decoded", cosine("decoded", "embedding").alias("similarity")
    )


def quantized_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return three approximate nearest neighbours per query, shortlisting on codes to limit full-vector reads."""
    vectors = product_vectors(spark, data_dir)
    store = CodeStore(spark, new_work_path(spark, "codes"))
    store.create(vectors)
    hits = store.search(vectors, read_table(spark, data_dir, "search_queries"))
    return hits.select("query_id", "rank", "item_id", "score")


def train_text_encoder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a text encoder and embed every product. About 3/16 of the products are held out of training."""
    is_held_out = F.substring(F.md5("item_id"), 1, 1).isin("0", "1", "2")
    products = read_table_parallel(spark, data_dir, "products")
    model_path = new_work_path(spark, "text-encoder")
    ProductEncoder.fit(
        products.filter(~is_held_out), product_vectors(spark, data_dir)
    ).save(spark, model_path)
    return (
        ProductEncoder.load(spark, model_path)
        .encode(products)
        .select("item_id", is_held_out.alias("held_out"), "embedding")
    )
