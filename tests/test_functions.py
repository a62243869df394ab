"""Tests for text, JSON and vector column expressions and the matrix helpers."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfrank.functions import json_objects, matrices, text, vectors
from shelfrank.functions.centroids import nearest_centre
from shelfrank.schema import UPDATE_PAYLOAD_SCHEMA
from tests.brute_force import l2_normalize
from tests.samples import (
    PRODUCT_SCHEMA,
    STOP_WORDS,
    clustered_vectors,
    table,
    collect_sorted_tuples,
    invalid_vectors,
)


def evaluate_column(spark, column, values, data_type="string"):
    """Evaluate ``column`` with ``values`` as input column ``x`` and return the results in input order."""
    result_df = table(spark, enumerate(values), f"number int, x {data_type}").select(
        "number", column.alias("result")
    )
    return [
        row.result for row in sorted(result_df.collect(), key=lambda row: row.number)
    ]


def assert_evaluates_to(spark, column, cases):
    assert dict(zip(cases, evaluate_column(spark, column, cases), strict=True)) == cases


def test_terms_extracts_lowercase_alphanumeric_tokens(spark):
    cases = {
        "Non-slip 2.5cm": ["non", "slip", "2", "5cm"],
        "it's a_b": ["it", "s", "a", "b"],
        "CAFÉ cafés ＸＬ уют ½": ["café", "cafe", "s", "ｘｌ", "уют", "½"],
        " ?! 🙂": [],
        None: None,
    }
    assert_evaluates_to(spark, text.terms("x"), cases)


def test_remove_stop_words_preserves_other_tokens(spark):
    cases = {
        "The Table is oak, and it is sturdy.": "Table oak , sturdy .",
        "oak oak THE oak": "oak oak oak",
        "3.5-inch🙂": "3 . 5 - inch 🙂",
        "the and of": "",
        "": "",
        None: None,
    }
    idempotency_cases = {result: result for result in cases.values()}
    assert_evaluates_to(
        spark, text.remove_stop_words("x", STOP_WORDS), cases | idempotency_cases
    )


def test_remove_stop_words_handles_empty_list_and_special_characters(spark):
    assert_evaluates_to(spark, text.remove_stop_words("x", []), {"the oak": "the oak"})
    assert_evaluates_to(
        spark,
        text.remove_stop_words("x", ["'", "\\", "it's"]),
        {"it's a\\b": "it s a b"},
    )


def test_strip_trims_unicode_whitespace(spark):
    assert_evaluates_to(
        spark,
        text.strip("x"),
        {"\t　a \n b \r\n": "a \n b", "​a": "​a", " ": "", None: None},
    )


def test_embedding_text_and_passage_formatting(spark):
    products = [
        ("1", "Acme", "Lamp", "light", "Warm", "Tall"),
        ("2", None, " Lamp", None, None, "Tall"),
        ("3", None, "", None, "Warm", None),
        ("4", None, "Lamp", None, " ", ""),
    ]
    assert collect_sorted_tuples(
        table(spark, products, PRODUCT_SCHEMA).select(
            "item_id", text.embedding_text(), text.passage()
        )
    ) == [
        (
            "1",
            "Lamp Warm Tall",
            "Product Name: Lamp\n- bullet points: Warm\n- description: Tall",
        ),
        ("2", "Lamp  Tall", "Product Name:  Lamp\n- description: Tall"),
        ("3", "Warm", ""),
        ("4", "Lamp", "Product Name: Lamp\n- bullet points:  "),
    ]


def test_parse_object_requires_single_well_formed_object(spark):
    # Synthetic invalid payloads.
    invalid_payloads = [
        '{"ASIN": "A"',
        '{"ASIN": "A"} x',
        '{"ASIN": "A"},{}',
        '[{"ASIN": "A"}]',
        "{'ASIN': 'A'}",
        '{"ASIN":"A"}],"x":[1',
        '{"ASIN":"A","item_keywords":"x"}],"closed":true} junk',
        '{"ASIN":"A"}],"rows":[{"ASIN":"B","item_keywords":"y"}',
        '{"ASIN":"A"},{}]}',
        '{"ASIN":"A","x":[1',
        '{"ASIN": 01}',
        '{"ASIN": 1.}',
        "7",
        "null",
        "",
    ]
    cases = dict.fromkeys([*invalid_payloads, None]) | {
        ' {"ASIN": "\\u00e9", "other": 1} ': ("é", None, None),
        '{"asin": "A", "item_keywords": 12, "product_description": ["a", true]}': (
            None,
            "12",
            '["a",true]',
        ),
        "{}": (None, None, None),
    }
    assert_evaluates_to(
        spark, json_objects.parse_object("x", UPDATE_PAYLOAD_SCHEMA), cases
    )


def test_parse_object_preserves_numeric_literals_in_string_fields(spark):
    numbers = ["1.50", "1e2", "-0", "0.12345678901234567890123", "1e400"]
    cases = {f'{{"ASIN" : {number}}}': (number, None, None) for number in numbers}
    cases['{"item_keywords": "\\"ASIN\\": 1.50"}'] = (None, '"ASIN": 1.50', None)
    assert_evaluates_to(
        spark, json_objects.parse_object("x", UPDATE_PAYLOAD_SCHEMA), cases
    )


def test_key_types_distinguishes_strings_from_other_json_types(spark):
    cases = {
        '{"a": "37", "b": 37, "c": "true", "d": false}': [
            ("a", "string"),
            ("b", "number"),
            ("c", "string"),
            ("d", "boolean"),
        ],
        '{"\\u0061": {"b": 1}, "c\\"": [], "": null}': [
            ("a", "object"),
            ('c"', "array"),
            ("", "null"),
        ],
        '{"a": 1, "a": "x"}': [("a", "string")],
        "[1]": None,
    }
    assert_evaluates_to(spark, json_objects.key_types("x"), cases)


def test_vector_validation_reports_error_reason(spark):
    input_vectors = invalid_vectors(3) | {
        "tiny": [0.0, -1e-40, 0.0],
        "huge": [3e38, -3e38, 3e38],
    }
    reasons = evaluate_column(
        spark,
        vectors.vector_validation_error("x", 3),
        input_vectors.values(),
        "array<float>",
    )
    assert dict(zip(input_vectors, reasons, strict=True)) == {
        "null": "no_vector",
        **dict.fromkeys(["empty", "short"], "wrong_dimension"),
        **dict.fromkeys(["nan", "inf", "-inf", "hole"], "not_finite"),
        "zero": "zero_vector",
        **dict.fromkeys(["tiny", "huge"]),
    }


def test_cosine_is_scale_invariant_and_accepts_packed_vectors(spark):
    unit_x = F.lit([1.0, 0.0]).cast("array<float>")
    input_vectors = [[3.0, 4.0], [3e37, 4e37], [-1e-40, 0.0]]
    similarities = evaluate_column(
        spark,
        vectors.cosine(vectors.pack_vector("x"), unit_x),
        input_vectors,
        "array<float>",
    )
    assert similarities == pytest.approx([0.6, 0.6, -1.0])


def test_matrix_round_trips_through_arrow_list_and_binary_arrays():
    matrix = clustered_vectors(5)
    for column in (vectors.to_lists(matrix), vectors.to_bytes(matrix)):
        assert (
            vectors.to_matrix(pa.chunked_array([column[1:2], column[2:]])) == matrix[1:]
        ).all()
        assert len(vectors.to_matrix(column[:0])) == 0


@settings(deadline=None, database=None)
@given(st.integers(0, 10_000), st.floats(0, 1), st.sampled_from([1, 7, 100_000]))
def test_sparse_matmul_matches_dense_matmul(seed, density, width):
    rng = np.random.default_rng(seed)
    left, right = (
        rng.random(shape) * (rng.random(shape) < density)
        for shape in [(6, 4), (4, width)]
    )
    product = np.zeros((6, width))
    factors = (
        matrices.SparseMatrix(*np.nonzero(dense), dense[dense > 0])
        for dense in (left, right)
    )
    for rows, block in matrices.sparse_matmul(*factors, width):
        assert not product[rows].any()
        product[rows] = block
    assert np.allclose(product, left @ right)


def test_top_k_columns_breaks_rounded_ties_by_id():
    scores = np.array([[0.5000001, 0.5, 0.9, 0.5000004]])
    assert set(matrices.top_k_columns(scores, np.array([2, 1, 4, 3]), 2)[0]) == {1, 2}
    assert set(matrices.top_k_columns(scores, np.array([2, 1, 4, 3]), 9)[0]) == {
        0,
        1,
        2,
        3,
    }


def test_nearest_centre_handles_many_centroids():
    centroids, points = (
        l2_normalize(np.random.default_rng(count).normal(size=(count, 32)))
        for count in (32_768, 300)
    )
    assignments = nearest_centre(points, centroids)
    exact_cosines = points @ centroids.T
    assert exact_cosines[np.arange(len(points)), assignments] == pytest.approx(
        exact_cosines.max(axis=1), abs=1e-3
    )
    assert [
        nearest_centre(points[[row]], centroids)[0] for row in range(20)
    ] == assignments[:20].tolist()
