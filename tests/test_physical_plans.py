"""Properties of the physical plans that matter on a large cluster."""

import re
from types import SimpleNamespace

import pytest

from shelfrank.indexes.text import TextIndexStore
from shelfrank.indexes.vectors import VectorStore
from shelfrank.operators import bm25, partitioning, postings
from shelfrank.operators.text_index import TextScan
from shelfrank.plans import request_log, search
from shelfrank.queries import catalog, vectors
from shelfrank.sources.tables import read_table
from shelfrank.streaming import requests
from shelfrank.workspace import materialize
from tests.comparison import data_dir
from tests.samples import create_query_df


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def read(spark):
    return lambda name: read_table(spark, data_dir("sf0.001"), name)


@pytest.fixture
def text_store(spark, read, tmp_path):
    store = TextIndexStore(spark, str(tmp_path))
    store.create(read("products"))
    return store


def steps(plan):
    """Return the plan's operator names, from the scans upwards."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_build_postings_does_not_shuffle(read, plan_of):
    postings_df = postings.build_postings(postings.analyze(read("products")))
    assert "Exchange" not in steps(plan_of(postings_df))
    assert plan_of(postings_df).count("regexp_extract_all") == 1
    assert "places" not in plan_of(postings_df.drop("positions"))


def test_text_hits_applies_top_k_before_shuffle(read, plan_of):
    plan = plan_of(
        search.text_hits(TextScan(read("products"), ["brand"]), read("search_queries"))
    )
    assert steps(plan).index("WindowGroupLimit") < steps(plan).index("Exchange")
    assert "ReadSchema: struct<item_id:string,brand:string>" in plan


def test_field_scores_aggregates_matches_without_shuffle(read, plan_of):
    lookup = bm25.look_up_queries(TextScan(read("products")), read("search_queries"))
    operators = steps(plan_of(bm25.field_scores(lookup.matches())))
    assert "Exchange" not in operators[operators.index("BroadcastHashJoin") :]


def test_selective_query_pushes_term_filter_to_postings_scan(
    spark, plan_of, text_store
):
    plan = plan_of(
        search.text_hits(text_store.open(), create_query_df(spark, ["walnut desk"]))
    )
    assert "In(term, [desk,walnut])" in plan
    assert "positions" not in plan and "documents" not in plan


def _scanned_tables(plan):
    return set(re.findall(r"/(documents|postings)/commit=", plan))


def test_full_query_table_is_scored_from_stored_postings(read, plan_of, text_store):
    plan = plan_of(search.text_hits(text_store.open(), read("search_queries")))
    assert _scanned_tables(plan) == {"postings"} and "regexp_extract_all" not in plan


def test_request_batch_is_scored_from_stored_postings(read, plan_of, text_store):
    plans = []
    result_store = SimpleNamespace(exists=lambda: False, commit=lambda append: None)

    def capture_plan_and_materialize(df):
        plans.append(plan_of(df))
        return materialize(df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(request_log, "materialize", capture_plan_and_materialize)
        requests.process_request_batch(
            read("search_requests"), text_store, result_store
        )
    assert (
        _scanned_tables("".join(plans)) == {"postings"}
        and "regexp_extract_all" not in plans[-1]
    )


def test_hit_ids_are_pushed_down_to_large_catalog_scan(
    spark, plan_of, text_store, monkeypatch
):
    monkeypatch.setattr(partitioning, "_DEFAULT_BROADCAST_BYTES", 5_000)
    plan = plan_of(
        search.text_search(
            text_store.open(), create_query_df(spark, ["walnut desk"]), k=2
        )
    )
    assert re.search(r"PushedFilters: .*In\(item_id, \[\w+,\w+\]\)", plan)


def test_fits_broadcast_rejects_oversized_files_without_scanning(read, as_if_huge):
    assert not partitioning.fits_broadcast(
        read("products").selectExpr("string(raise_error(item_id)) AS item_id")
    )


def test_vector_search_prunes_namespaces_and_limits_before_shuffle(
    spark, read, plan_of, tmp_path
):
    store = VectorStore(spark, str(tmp_path))
    store.create_if_absent(records=read("product_vectors"))
    plan = plan_of(search.vector_search(store, read("search_queries")).hits)
    assert re.search(r"PartitionFilters: .*ns_folder#\d+ = ns1-", plan)
    assert steps(plan).index("WindowGroupLimit") < steps(plan).index("Exchange")


def test_approximate_search_reads_only_probed_cells(spark, read, plan_of):
    index = vectors.stored_cell_index(spark, data_dir("sf0.001")).open(n_probes=2)
    plan = plan_of(
        index.search(read("search_queries").orderBy("query_id").limit(1), k=1)
    )
    assert re.search(r"PushedFilters: .*In\(cell, \[\d+,\d+\]\)", plan)


def test_product_ids_are_deduplicated_before_shuffle(spark, plan_of):
    operators = steps(plan_of(catalog.delivered_products(spark, data_dir("sf0.001"))))
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


def test_large_query_tables_are_not_broadcast_or_cross_joined(
    spark, read, plan_of, as_if_huge
):
    text_index = TextScan(read("products"))
    vector_index = vectors.product_vectors(spark, data_dir("sf0.001"))
    plan = plan_of(search.hybrid_rrf(text_index, vector_index, read("search_queries")))
    assert not {"CartesianProduct", "BroadcastNestedLoopJoin"} & set(steps(plan))
    broadcast_columns = set(
        re.findall(
            r"(\w+)#", " ".join(re.findall(r"\) BroadcastExchange\nInput (.*)", plan))
        )
    )
    skewed_term_columns = {"field", "term", "_heavy_field", "_heavy_term"}
    block_count_columns = {"record_blocks", "query_blocks"}
    assert broadcast_columns <= {
        *skewed_term_columns,
        "_pieces",
        "area",
        *block_count_columns,
    }


def test_large_batch_filters_unqueried_frequent_terms_before_shuffle(
    spark, read, plan_of, as_if_huge
):
    lookup = bm25.look_up_queries(
        TextScan(read("products")), create_query_df(spark, ["walnut"])
    )
    pre_shuffle_plan = re.split(r"\(\d+\) Exchange", plan_of(lookup.matches()))[0]
    assert "Join type: LeftAnti" in pre_shuffle_plan
