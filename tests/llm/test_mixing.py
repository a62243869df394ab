"""Test that proportionate-fair mixing keeps every source within one block of its target share."""

import random
from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfrank.llm import mixing, queries
from shelfrank.llm.mixing import (
    earliest_deadline_first,
    mix_sources,
    to_integer_weights,
)
from tests.comparison import data_dir

SCHEMA = "doc_id long, text string, source string"


def _create_docs_df(spark, counts, text_length=9):
    sources = [source for source, count in counts.items() for _ in range(count)]
    return spark.createDataFrame(
        [(doc_id, "x" * text_length, source) for doc_id, source in enumerate(sources)],
        SCHEMA,
    )


def _assert_proportional_mix(schedule, weights):
    block_counts = Counter()
    total = sum(weights.values())
    for slot, source in enumerate(schedule, 1):
        block_counts[source] += 1
        assert all(
            abs(block_counts[name] * total - slot * weight) < total
            for name, weight in weights.items()
        )


@settings(deadline=None)
@given(st.lists(st.integers(0, 40), max_size=8))
def test_every_schedule_prefix_is_within_one_block_of_target(weights):
    _assert_proportional_mix(
        [source for source, _ in earliest_deadline_first(weights)],
        dict(enumerate(weights)),
    )


def test_integer_weights_are_exact_where_possible_and_never_round_to_zero():
    assert to_integer_weights({"a": Fraction(1, 3), "b": Fraction(2, 3)}) == {
        "a": 1,
        "b": 2,
    }
    tiny_weight = Fraction(1, 10**9)
    assert to_integer_weights({"a": tiny_weight, "b": 1 - tiny_weight}) == {
        "a": 1,
        "b": 10**9 - 1,
    }


@settings(deadline=None, max_examples=500)
@given(
    st.lists(st.integers(0, 3) | st.integers(0, 90), max_size=12),
    st.integers(1, 40),
    st.sampled_from([1, 10**20]),
)
def test_multi_period_schedule_matches_single_pass(weights, period_length, scale):
    scaled_weights = [weight * scale for weight in weights]
    block_counts = [0] * len(weights)
    schedule = []
    for start in range(0, sum(weights), period_length):
        stop = min(start + period_length, sum(weights))
        schedule += earliest_deadline_first(scaled_weights, block_counts, stop)
        block_counts = mixing.advance_block_counts(scaled_weights, block_counts, stop)
    assert schedule == list(earliest_deadline_first(weights))


@pytest.mark.parametrize(
    ("weights", "n_slots"),
    [
        ({"a": 131, "b": 97, "c": 53, "d": 1, "e": 1}, None),
        ({"a": 31, "b": 17, "c": 11, "d": 1, "e": 1}, 500),
        ({"a": 1 / 3, "b": 1 / 7, "c": 1 / 11, "d": 1 / 7001, "e": 1 / 601}, None),
    ],
)
def test_shares_stay_exact_over_many_periods(spark, monkeypatch, weights, n_slots):
    counts = {"a": 131, "b": 97, "c": 53, "d": 1, "e": 1}
    docs = _create_docs_df(spark, counts)
    exact_weights = {
        source: Fraction(str(weight)) for source, weight in weights.items()
    }
    single_period_rows = sorted(
        mix_sources(docs, weights, n_slots, block_bytes=10).collect()
    )
    monkeypatch.setattr(mixing, "WEIGHT_RESOLUTION", 16)
    rows = sorted(mix_sources(docs, weights, n_slots, block_bytes=10).collect())
    blocks = sorted((row.slot, row.source) for row in rows if row.selected)
    length = n_slots or min(
        counts[source] * sum(exact_weights.values()) // weight
        for source, weight in exact_weights.items()
    )
    assert [slot for slot, _ in blocks] == list(range(length))
    _assert_proportional_mix([source for _, source in blocks], exact_weights)
    assert all(row.release <= row.slot < row.deadline for row in rows)
    assert rows == single_period_rows


def test_mix_is_proportional_contiguous_and_ends_when_a_source_is_exhausted(spark):
    docs = _create_docs_df(spark, {"web": 400, "books": 60, None: 100, "unweighted": 4})
    rows = mix_sources(
        docs, {"web": 0.5, "books": 0.3, "": 0.2, "absent": 1}, block_bytes=20
    ).collect()
    assert len({row.doc_id for row in rows}) == len(rows) == 564
    blocks = sorted({(row.slot, row.source) for row in rows if row.selected})
    assert [slot for slot, _ in blocks] == list(range(100))
    _assert_proportional_mix(
        [source for _, source in blocks], {"web": 5, "books": 3, "": 2}
    )
    assert all(
        row.release <= row.slot < row.deadline
        for row in rows
        if row.source != "unweighted"
    )
    assert {(row.slot, row.selected) for row in rows if row.source == "unweighted"} == {
        (None, False)
    }


def test_explicit_n_slots_upsamples_small_sources(spark):
    mixed_df = mix_sources(
        _create_docs_df(spark, {"web": 100, "books": 4}),
        {"web": 1, "books": 1},
        n_slots=20,
        block_bytes=10,
    )
    epoch_counts = Counter(
        (row.source, row.epoch) for row in mixed_df.filter("selected").collect()
    )
    assert epoch_counts == {
        ("web", 0): 10,
        ("books", 0): 4,
        ("books", 1): 4,
        ("books", 2): 2,
    }


def test_document_offsets_are_contiguous_regardless_of_partitioning(spark):
    rng = random.Random(0)
    texts = [None, "", "é" * 100_000, *("x" * rng.randrange(300) for _ in range(200))]
    docs = spark.createDataFrame(
        [(doc_id, text, "only") for doc_id, text in enumerate(texts)], SCHEMA
    )
    rows = mix_sources(docs, block_bytes=100).orderBy("slot", "offset").collect()
    position = 0
    for row in rows:
        assert (row.slot * 100 + row.offset, row.selected) == (position, True)
        position += len((texts[row.doc_id] or "").encode()) + 1
    assert (
        mix_sources(docs.repartition(7), block_bytes=100)
        .orderBy("slot", "offset")
        .collect()
        == rows
    )


def test_default_weights_downsample_only_the_dominant_source(spark):
    mixed_df = mix_sources(
        _create_docs_df(spark, {"hot": 361, "b": 20, "c": 18, "tiny": 1}),
        block_bytes=10,
    )
    assert Counter(row.source for row in mixed_df.filter("selected").collect()) == {
        "hot": 220,
        "b": 20,
        "c": 18,
        "tiny": 1,
    }


@pytest.mark.parametrize(
    ("sizes", "n_tiny"),
    [
        ([], 0),
        ([1_000], 1),
        ([1_000] * 20, 20),
        ([180_000] * 20, 10_000),
        ([361, 20, 18], 1),
        ([900, 300, 200], 50),
    ],
)
def test_tiny_sources_do_not_affect_other_weights(sizes, n_tiny):
    large = {f"large{n}": size for n, size in enumerate(sizes)}
    tiny = {f"tiny{n}": 1 for n in range(n_tiny)}
    assert (
        mixing.tempered_weights(large | tiny) == mixing.tempered_weights(large) | tiny
    )


def test_single_null_source_row_drops_no_documents(spark):
    assert (
        mixing.select_mixed_documents(
            _create_docs_df(spark, {"web": 500, None: 1}), block_bytes=10
        ).count()
        == 501
    )


def test_rejects_negative_weights_and_too_many_sources(spark, monkeypatch):
    docs = _create_docs_df(spark, {"a": 1, "b": 1})
    with pytest.raises(ValueError, match="not negative"):
        mix_sources(docs, {"a": -1})
    monkeypatch.setattr(mixing, "MAX_SOURCES", 1)
    with pytest.raises(ValueError, match="at most 1 sources"):
        mix_sources(docs)


def test_job_meets_target_shares(spark):
    rows = [
        row
        for row in queries.source_mix(spark, data_dir("sf0.01")).collect()
        if row.selected
    ]
    for source, share in {(row.source, row.target_share) for row in rows}:
        size = sum(row.size for row in rows if row.source == source)
        assert size / sum(row.size for row in rows) == pytest.approx(share, abs=0.01)
