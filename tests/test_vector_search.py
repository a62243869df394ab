"""Test exact, IVF and product-quantized vector search against brute-force cosine similarity."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfrank.indexes import codes as code_index
from shelfrank.indexes.codes import CODEBOOK, CodeStore
from shelfrank.indexes.vectors import CENTROIDS, REJECTED_WRITES, CellStore, VectorStore
from shelfrank.operators.cell_search import CellIndex, find_similar_records
from shelfrank.operators.cells import train_cells
from shelfrank.operators.nearest import VectorIndex, nearest_in_cells
from shelfrank.plans import search
from shelfrank.schema import VECTOR_WRITE_SCHEMA
from tests.brute_force import (
    assert_top_k_hits,
    cosine_similarities,
    recall,
    l2_normalize,
)
from tests.samples import (
    clustered_vectors,
    table,
    collect_sorted_tuples,
    invalid_vectors,
)

DIMENSION = 16
QUERY_SCHEMA = "query_id string, embedding array<float>"

_SAMPLE_VECTORS = clustered_vectors(600)
# A third of the records are duplicates of one vector, some of them scaled.
ITEM_VECTORS = {
    f"V{n:03d}": (
        _SAMPLE_VECTORS[0] * (1 + n % 2) if n % 3 == 0 else _SAMPLE_VECTORS[n]
    ).tolist()
    for n in range(len(_SAMPLE_VECTORS))
}
QUERY_VECTORS = {
    f"q{n}": vector.tolist()
    for n, vector in enumerate(
        [*clustered_vectors(40, seed=1), _SAMPLE_VECTORS[0], -_SAMPLE_VECTORS[0]]
    )
}
COSINE_SCORES = cosine_similarities(QUERY_VECTORS, ITEM_VECTORS)


def write_table(spark, writes):
    rows = [
        (write_no, item_id, ns, vector, {"item_name": item_id})
        for write_no, ns, item_id, vector in writes
    ]
    return table(spark, rows, VECTOR_WRITE_SCHEMA)


def create_record_df(spark, vectors):
    return write_table(
        spark, [(None, "ns1", item_id, vector) for item_id, vector in vectors.items()]
    )


def build_exact_index(spark, vectors):
    records_df = create_record_df(spark, vectors | invalid_vectors(DIMENSION))
    return VectorIndex(records_df.select("item_id", "embedding"), DIMENSION)


def collect_hits(hits_df):
    return collect_sorted_tuples(hits_df, "query_id", "rank", "item_id", "score")


@pytest.fixture(scope="module")
def queries(spark):
    return table(
        spark, (QUERY_VECTORS | invalid_vectors(DIMENSION)).items(), QUERY_SCHEMA
    )


@pytest.fixture(scope="module")
def records(spark):
    other_namespace_df = write_table(
        spark, [(None, "NS1", "V001", QUERY_VECTORS["q0"])]
    )
    return create_record_df(spark, ITEM_VECTORS | invalid_vectors(DIMENSION)).union(
        other_namespace_df
    )


@pytest.fixture(scope="module")
def cell_index(spark, records, tmp_path_factory):
    store = CellStore(spark, str(tmp_path_factory.mktemp("cells")))
    store.create(records, dimension=DIMENSION)
    return store.open()


def test_exact_search_within_namespace(spark, records, queries, tmp_path, any_size):
    store = VectorStore(spark, str(tmp_path))
    store.create_if_absent(DIMENSION, records)
    results = search.vector_search(store, queries)
    assert_top_k_hits(
        results.hits.filter("metadata.item_name = item_id"), COSINE_SCORES, k=3
    )
    assert {query_id for query_id, _ in collect_sorted_tuples(results.unusable)} == set(
        invalid_vectors(DIMENSION)
    )


@pytest.mark.parametrize(
    "place", [0, 9_216], ids=["in a full piece", "in a narrow last piece"]
)
def test_higher_score_outranks_lower_id(spark, any_size, place):
    item_cosines = [(f"M{n:04d}", 0.0) for n in range(9_216)]
    item_cosines[place:place] = [
        ("Z_best", 0.900005),
        ("A1", 0.9),
        ("A2", 0.9),
        ("A3", 0.9),
    ]
    item_vectors = {
        item_id: np.float32([cosine, math.sqrt(1 - cosine**2)]).tolist()
        for item_id, cosine in item_cosines
    }
    index = VectorIndex(create_record_df(spark, item_vectors).coalesce(1), 2)
    query_vectors = {"east": [1.0, 0.0]}
    assert_top_k_hits(
        index.search(table(spark, query_vectors.items(), QUERY_SCHEMA)),
        cosine_similarities(query_vectors, item_vectors),
        k=3,
    )


@pytest.mark.parametrize("cells_per_area", [1, 2])
def test_tiles_cover_exactly_the_probed_cells(spark, as_if_huge, cells_per_area):
    records_df = create_record_df(spark, ITEM_VECTORS).selectExpr(
        "item_id", "embedding", "int(right(item_id, 3)) % 4 AS cell"
    )
    queries_df = table(spark, QUERY_VECTORS.items(), QUERY_SCHEMA).withColumn(
        "cells", F.lit([0, 3, 9])
    )
    probed_vectors = {
        item_id: vector
        for item_id, vector in ITEM_VECTORS.items()
        if int(item_id[1:]) % 4 in (0, 3)
    }
    assert_top_k_hits(
        nearest_in_cells(records_df, queries_df, 5, cells_per_area, tile_rows=20),
        cosine_similarities(QUERY_VECTORS, probed_vectors),
        k=5,
    )


def test_upsert_keeps_valid_write_with_highest_write_no(spark, tmp_path):
    store = VectorStore(spark, str(tmp_path))
    store.create_if_absent(
        2,
        write_table(spark, [(None, "ns1", "A", [1.0, 0.0]), (None, "ns2", "A", [0.0])]),
    )
    writes = [
        (5, "ns1", "A", [5.0, 0.0]),
        (2, "ns1", "A", [2.0, 0.0]),
        (9, "ns1", "A", [9.0]),
        (3, "ns3", "B", [3.0, 0.0]),
        (4, "", "B", [4.0, 0.0]),
    ]
    for batch in (writes, writes[1:]):
        store.apply_writes(write_table(spark, batch))
    assert collect_sorted_tuples(
        store.records(), "ns", "item_id", "embedding", "write_no"
    ) == [
        ("ns1", "A", [5.0, 0.0], 5),
        ("ns2", "A", [0.0], None),
        ("ns3", "B", [3.0, 0.0], 3),
    ]
    rejected_df = store.snapshot().read(REJECTED_WRITES)
    assert collect_sorted_tuples(rejected_df, "write_no", "reason") == [
        (4, "no_key"),
        (9, "wrong_dimension"),
    ]

    assert store.create_if_absent(2).commit_no == 3
    with pytest.raises(ValueError, match="dimensions"):
        store.create_if_absent(3)


def test_cell_assignments_converge(cell_index):
    item_ids, cell_ids, similarities = zip(
        *collect_sorted_tuples(
            cell_index.cells.with_similarity(cell_index.records),
            "item_id",
            "cell",
            "similarity",
        ),
        strict=True,
    )
    n_cells, cell_ids, unit_vectors = (
        math.ceil(math.sqrt(len(ITEM_VECTORS))),
        np.array(cell_ids),
        l2_normalize(list(ITEM_VECTORS.values())),
    )
    assert list(item_ids) == list(ITEM_VECTORS)
    assert n_cells / 2 <= len(set(cell_ids)) and set(cell_ids) <= set(range(n_cells))
    assert len(set(cell_ids[::3])) == 1

    nonempty_cells, assignments = np.unique(cell_ids, return_inverse=True)
    centroid_similarities = (
        unit_vectors
        @ l2_normalize(
            [
                unit_vectors[cell_ids == cell_id].mean(axis=0)
                for cell_id in nonempty_cells
            ]
        ).T
    )
    assert similarities == pytest.approx(
        centroid_similarities[np.arange(len(unit_vectors)), assignments], abs=1e-5
    )
    assert (centroid_similarities.argmax(axis=1) == assignments).mean() >= 0.9


def test_train_cells_raises_if_not_converged(spark):
    with pytest.raises(RuntimeError, match="still change their cell"):
        train_cells(
            create_record_df(spark, ITEM_VECTORS), DIMENSION, unsettled=0, max_steps=1
        )


def test_calibration_adjusts_probes_to_target_recall(cell_index, queries):
    low_recall_index, high_recall_index = (
        cell_index.calibrated(queries, target_recall) for target_recall in (0.4, 1.0)
    )
    assert low_recall_index.n_probes < high_recall_index.n_probes
    assert (
        recall(collect_hits(high_recall_index.search(queries)), COSINE_SCORES, 3) == 1
    )
    assert cell_index.calibrated(queries.limit(0), 0.4).n_probes == len(
        cell_index.sizes
    )


def test_cell_store_upserts_and_deletes_idempotently(spark, records, queries, tmp_path):
    store = CellStore(spark, str(tmp_path))
    deleted_id = max(ITEM_VECTORS, key=COSINE_SCORES["q1"].get)
    store.create(records, dimension=DIMENSION)
    upserts = {"V001": QUERY_VECTORS["q3"], "new": QUERY_VECTORS["q2"]}
    for _ in range(2):
        store.put(create_record_df(spark, upserts | {"V002": [0.0] * DIMENSION}))
        store.remove(table(spark, [(deleted_id,), ("never there",)], "item_id string"))
    expected_vectors = {
        item_id: vector
        for item_id, vector in (ITEM_VECTORS | upserts).items()
        if item_id not in (deleted_id, "V002")
    }
    assert (
        dict(collect_sorted_tuples(store.records(), "item_id", "embedding"))
        == expected_vectors
    )
    assert store.open().sizes.sum() == len(expected_vectors)
    assert_top_k_hits(
        store.open(n_probes=100).search(queries),
        cosine_similarities(QUERY_VECTORS, expected_vectors),
        k=3,
    )


def test_shortlist_respects_size_and_expands_to_target_recall(
    spark, queries, tmp_path, monkeypatch
):
    store = CodeStore(spark, str(tmp_path))
    exact_index = build_exact_index(spark, ITEM_VECTORS)
    store.create(exact_index)
    assert store.shortlist(
        table(spark, QUERY_VECTORS.items(), QUERY_SCHEMA), 12
    ).count() == 12 * len(QUERY_VECTORS)
    monkeypatch.setattr(code_index, "_FIRST_SHORTLIST_PER_HIT", 1)
    low_recall_df, high_recall_df = (
        store.search(exact_index, queries, recall=target_recall)
        for target_recall in (0, 0.99)
    )
    assert (
        recall(collect_hits(low_recall_df), COSINE_SCORES, 3)
        < 0.99
        <= recall(collect_hits(high_recall_df), COSINE_SCORES, 3)
    )


def test_approximate_search_has_high_recall(cell_index, queries, any_size):
    assert cell_index.n_probes < len(cell_index.sizes) / 2
    assert recall(collect_hits(cell_index.search(queries)), COSINE_SCORES, 3) >= 0.9


def test_recall_curve_predicts_search_recall(cell_index, queries):
    curve = collect_sorted_tuples(
        cell_index.recall_curve(queries), "n_probes", "recall", "scored_share"
    )
    assert curve[-1] == (np.count_nonzero(cell_index.sizes), 1.0, 1.0)
    assert all(list(column) == sorted(column) for column in zip(*curve, strict=True))

    single_probe_index = CellIndex(
        cell_index.records, cell_index.cells, cell_index.sizes, n_probes=1
    )
    assert recall(
        collect_hits(single_probe_index.search(queries)), COSINE_SCORES, 3
    ) == pytest.approx(curve[0][1], abs=0.05)


@pytest.mark.parametrize("count", [0, 2])
def test_search_with_fewer_than_k_records(spark, queries, count):
    item_vectors = dict(list(ITEM_VECTORS.items())[:count])
    assert_top_k_hits(
        CellIndex.over(build_exact_index(spark, item_vectors), 1).search(queries),
        cosine_similarities(QUERY_VECTORS, item_vectors) if item_vectors else {},
        k=3,
    )
    assert find_similar_records(build_exact_index(spark, item_vectors)).count() == count


def test_upserts_update_cells_without_retraining(spark, records, queries, tmp_path):
    store = CellStore(spark, str(tmp_path))
    initial_centroid_table = store.create(records, dimension=DIMENSION).tables[
        CENTROIDS.name
    ]
    nearest_id = max(ITEM_VECTORS, key=COSINE_SCORES["q1"].get)
    upserts = {
        nearest_id: [-x for x in QUERY_VECTORS["q1"]],
        "new": QUERY_VECTORS["q2"],
    }
    writes = [
        (write_no, "ns1", *upsert) for write_no, upsert in enumerate(upserts.items())
    ]
    store.apply_writes(
        write_table(
            spark,
            [
                *writes,
                (7, "ns2", "other", QUERY_VECTORS["q3"]),
                (8, "ns1", "new", [1.0]),
            ],
        )
    )

    index = store.open()
    assert (
        store.snapshot().tables[CENTROIDS.name]["folders"]
        == initial_centroid_table["folders"]
    )
    assert index.sizes.sum() == len(ITEM_VECTORS) + 1
    hits = collect_hits(index.search(queries))
    assert (
        recall(hits, cosine_similarities(QUERY_VECTORS, ITEM_VECTORS | upserts), 3)
        >= 0.9
    )
    assert ("q2", 1, "new", pytest.approx(1.0)) in hits


def test_find_similar_records_returns_neighbours_excluding_self(spark, any_size):
    pairwise_scores = cosine_similarities(ITEM_VECTORS, ITEM_VECTORS)
    for item_id, scores in pairwise_scores.items():
        del scores[item_id]
    assert (
        recall(
            collect_sorted_tuples(
                find_similar_records(build_exact_index(spark, ITEM_VECTORS))
            ),
            pairwise_scores,
            3,
        )
        >= 0.9
    )


def test_pq_codes_are_compact_and_approximate_original_vectors(
    spark, queries, tmp_path
):
    store = CodeStore(spark, str(tmp_path))
    exact_index = build_exact_index(spark, ITEM_VECTORS)
    store.create(exact_index)
    item_ids, codes, decoded = zip(
        *collect_sorted_tuples(store.decode(store.codes())), strict=True
    )
    assert list(item_ids) == list(ITEM_VECTORS)
    assert {len(code) for code in codes} == {DIMENSION // 8} and len(
        set(map(bytes, codes[::3]))
    ) == 1
    assert (l2_normalize(decoded) * l2_normalize(list(ITEM_VECTORS.values()))).sum(
        axis=1
    ).mean() > 0.95

    codebook = np.array(
        [row for _, row in collect_sorted_tuples(store.snapshot().read(CODEBOOK))]
    ).reshape(DIMENSION // 8, 256, 8)
    assert [codebook[[0, 1], list(code)].ravel().tolist() for code in codes] == list(
        decoded
    )
    assert (
        recall(collect_hits(store.search(exact_index, queries)), COSINE_SCORES, 3)
        >= 0.9
    )
