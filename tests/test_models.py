"""Tests for lexical, custom and pretrained models, and the product encoder trained on stored vectors."""

import hashlib
import tracemalloc
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from shelfrank.models.lexical import CoverageScorer, HashingEncoder
from shelfrank.models.pretrained import CrossEncoder, SentenceEncoder
from shelfrank.models.text_encoder import ProductEncoder
from shelfrank.operators.inference import embed_products
from shelfrank.operators.nearest import VectorIndex
from tests.brute_force import terms, l2_normalize
from tests.samples import (
    FURNITURE_PRODUCTS,
    PRODUCT_SCHEMA,
    random_products,
    table,
    collect_sorted_tuples,
)

TOKENS = ["[PAD]", "[UNK]", "oak", "table", "needle"]


def test_hashing_encoder_accumulates_signed_term_counts():
    texts = ["Oak oak, café_table", "", "?!"]
    expected = np.zeros((len(texts), 384))
    for term in terms(texts[0]):
        digest = hashlib.md5(term.encode()).hexdigest()
        expected[0, int(digest[:8], 16) % 384] += 1 if digest[8] in "02468ace" else -1
    assert (HashingEncoder().encode(texts) == expected).all()
    assert (HashingEncoder().encode(texts[1:]) == expected[1:]).all()


def test_coverage_scorer_counts_distinct_query_terms():
    pairs = [("oak OAK pine", "Oak table"), ("?", "oak"), ("oak", "")]
    assert list(CoverageScorer().compute_score(pairs)) == [0.5, 0, 0]


def test_embed_products_uses_custom_encoder_and_validates_dimension(spark):
    class TextLengthEncoder:
        def encode(self, texts):
            return [[len(text), 1] for text in texts]

    products_df = table(spark, FURNITURE_PRODUCTS[2:], PRODUCT_SCHEMA)
    assert collect_sorted_tuples(
        embed_products(products_df, TextLengthEncoder, 2), "sentence", "embedding"
    ) == [("Table Lamp Warm light", [21, 1])]
    with pytest.raises(PythonException, match="the encoder returned"):
        embed_products(products_df, TextLengthEncoder).collect()


@pytest.fixture
def load_model(monkeypatch):
    """Return a model factory that uses a real tokenizer and stubs ONNX inference with a function of the token IDs."""
    onnxruntime = pytest.importorskip("onnxruntime")
    tokenizers = pytest.importorskip("tokenizers")
    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.WordLevel(
            {token: token_id for token_id, token in enumerate(TOKENS)}, "[UNK]"
        )
    )
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()

    def load(model_cls, forward_fn, max_tokens=8):
        def run(_, tensors):
            assert tensors["input_ids"].shape[1] <= max_tokens
            return [forward_fn(tensors["input_ids"])]

        session = SimpleNamespace(
            run=run, get_inputs=lambda: [SimpleNamespace(name="input_ids")]
        )
        monkeypatch.setattr(onnxruntime, "InferenceSession", lambda *_, **__: session)
        return model_cls(b"", tokenizer.to_str(), max_tokens)

    return load


def test_sentence_encoder_mean_pools_over_full_text(load_model):
    encoder = load_model(SentenceEncoder, lambda ids: np.eye(len(TOKENS))[ids])
    vectors = encoder.encode(["oak " * 300 + "table " * 400, "table", ""])
    assert vectors == pytest.approx(
        np.array([[0, 0, 0.6, 0.8, 0], [0, 0, 0, 1, 0], [0, 0, 0, 0, 0]])
    )


def test_cross_encoder_does_not_truncate_long_inputs(load_model):
    scorer = load_model(
        CrossEncoder,
        lambda ids: (ids == TOKENS.index("needle")).sum(axis=1, keepdims=True) * 1.0,
    )
    pairs = [
        ("needle", "oak " * 500 + "needle"),
        ("oak " * 20 + "needle", "table needle"),
        ("oak", "table"),
        ("", ""),
    ]
    assert scorer.compute_score(pairs).tolist() == [2, 2, 0, 0]


def test_product_encoder_generalizes_to_held_out_products(spark, tmp_path):
    products = random_products(400)
    vocabulary = sorted({term for product in products for term in terms(product[2])})
    term_vectors = dict(
        zip(
            vocabulary,
            np.random.default_rng(0).normal(size=(len(vocabulary), 16)),
            strict=True,
        )
    )
    targets = {
        item_id: sum(map(term_vectors.get, set(terms(name))))
        for item_id, _, name, *_ in products
        if terms(name)
    }
    vector_rows = [
        (item_id, vector.tolist()) for item_id, vector in targets.items()
    ] + [("long", [0.0] * 16), ("", None)]
    vector_index = VectorIndex(
        table(spark, vector_rows, "item_id string, embedding array<float>"), 16
    )

    ProductEncoder.fit(
        table(spark, products[100:], PRODUCT_SCHEMA), vector_index, penalty=1.0
    ).save(spark, str(tmp_path))
    embeddings = dict(
        collect_sorted_tuples(
            ProductEncoder.load(spark, str(tmp_path)).encode(
                table(spark, products, PRODUCT_SCHEMA)
            )
        )
    )

    assert len(embeddings) == len(products)
    assert np.linalg.norm(list(embeddings.values()), axis=1) == pytest.approx(
        1, abs=1e-5
    )
    assert all(
        embeddings[product[0]] == embeddings["P0000"] for product in products[:400:3]
    )
    held_out_ids = [
        product[0]
        for i, product in enumerate(products[:100])
        if i % 3 and product[0] in targets
    ]
    assert (
        np.mean(
            [
                l2_normalize(targets[item_id]) @ embeddings[item_id]
                for item_id in held_out_ids
            ]
        )
        > 0.9
    )


def test_out_of_vocabulary_terms_affect_embedding(spark):
    names = ["the zebrano", "the wenge", "the"]
    products_df = table(
        spark, [(name, None, name, None, None, None) for name in names], PRODUCT_SCHEMA
    )
    vector_index = VectorIndex(
        table(
            spark,
            zip(names, np.eye(3).tolist()),
            "item_id string, embedding array<float>",
        ),
        3,
    )
    encoder = ProductEncoder.fit(products_df, vector_index, n_common=1, penalty=0.01)
    embeddings = dict(collect_sorted_tuples(encoder.encode(products_df)))
    assert encoder.vocabulary["term"].to_pylist() == ["the"]
    assert [np.argmax(embeddings[name]) for name in names] == [0, 1, 2]


def test_large_batch_peak_memory_is_below_twice_output_size(spark, monkeypatch):
    peak_bytes = spark.sparkContext.accumulator(0)
    original_arrow_udf = F.arrow_udf

    def trace_peak_memory(func):
        def wrapper(values: pa.Array) -> pa.Array:
            # Warm up first so that model loading is excluded from the batch's memory usage.
            func(values[:1])
            tracemalloc.start()
            result = func(values)
            peak_bytes.add(tracemalloc.get_traced_memory()[1])
            tracemalloc.stop()
            return result

        return wrapper

    monkeypatch.setattr(
        F,
        "arrow_udf",
        lambda return_type: lambda func: original_arrow_udf(return_type)(
            trace_peak_memory(func)
        ),
    )
    names = ["oak", "ash", "elm"]
    vocabulary = pa.table(
        {"field": ["item_name"] * 3, "term": names, "feature": [0, 1, 2]}
    )
    products_df = table(
        spark,
        [(f"{i:04}", None, names[i % 3], None, None, None) for i in range(9_000)],
        PRODUCT_SCHEMA,
    )
    encoded_table = (
        ProductEncoder(vocabulary, np.eye(1537, 384))
        .encode(products_df.coalesce(1))
        .toArrow()
        .sort_by("item_id")
    )
    vectors = np.stack(encoded_table["embedding"].to_numpy())
    assert (vectors == np.eye(384)[np.arange(9_000) % 3]).all()
    assert 0 < peak_bytes.value < 2 * vectors.nbytes


def test_product_encoder_fit_on_empty_data_returns_unit_vectors(spark):
    products_df = table(spark, FURNITURE_PRODUCTS, PRODUCT_SCHEMA)
    empty_index = VectorIndex(
        table(spark, [], "item_id string, embedding array<float>"), 2
    )
    encoder = ProductEncoder.fit(products_df.limit(0), empty_index)
    assert (
        collect_sorted_tuples(encoder.encode(products_df), "embedding")
        == [([1.0, 0.0],)] * 3
    )
