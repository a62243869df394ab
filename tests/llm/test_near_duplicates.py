"""Test MinHash grouping against an all-pairs comparison, and star-based connected components against union-find."""

import random

import numpy as np
import pyarrow as pa
import pytest

from shelfrank.llm import near_duplicates, queries
from shelfrank.llm.components import connected_components, spanning_forest_edges
from shelfrank.llm.minhash import Banding, ShingleSets
from shelfrank.llm.near_duplicates import group_near_duplicates
from tests.comparison import data_dir
from tests.llm import brute_force
from tests.llm.samples import (
    create_corpus_df,
    collect_by_doc_id,
    make_overlapping_corpus,
    random_text,
    read_sample_corpus,
)


def _apply_random_edits(rng, text, n_edits):
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = random_text(rng, 1)
    return " ".join(words)


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    path = rng.sample(range(1_000, 1_040), 40)
    edges = [*zip(path, path[1:]), *((2_500, leaf) for leaf in range(2_000, 3_000))]
    edges += [(rng.randrange(-50, 50), rng.randrange(-50, 50)) for _ in range(60)]
    expected = brute_force.components({node for edge in edges for node in edge}, edges)
    actual = connected_components(
        spark.createDataFrame([*edges, *edges[:5], (None, 3)], "a long, b long")
    ).collect()
    star_edges = sorted((node, root) for node, root in expected.items() if node != root)
    assert (
        sorted(map(tuple, actual))
        == list(map(tuple, spanning_forest_edges(*np.array(edges).T).T))
        == star_edges
    )


def test_signature_match_rate_approximates_jaccard_similarity():
    texts = [
        " ".join(f"w{pair}_{n}" for n in range(start, start + 90))
        for pair in range(300)
        for start in (0, 10)
    ]
    banding = Banding()
    signatures = banding.signatures(ShingleSets.of(pa.array(texts), 1))
    buckets = banding.buckets(signatures)
    assert np.mean(signatures[::2] == signatures[1::2]) == pytest.approx(0.8, abs=0.01)
    assert np.mean(buckets[::2] == buckets[1::2]) == pytest.approx(
        0.8**banding.band_rows, abs=0.02
    )


@pytest.mark.parametrize("shingle_words", [2, 5])
def test_groups_match_brute_force(spark, shingle_words):
    rng = random.Random(shingle_words)
    corpus = make_overlapping_corpus(4)
    edited_text = random_text(rng, 200)
    long_text = random_text(rng, 60_000)
    for doc_id in rng.sample(range(2_000, 2_012), 12):
        corpus[doc_id] = edited_text = _apply_random_edits(rng, edited_text, 3)
    corpus |= {3_000: long_text, 3_001: _apply_random_edits(rng, long_text, 300)}
    # The first two documents have a Jaccard similarity of exactly 80%; the third's best match is just below that.
    words = [f"u{i}" for i in range(200)]
    corpus |= {
        4_000 + size: " ".join(words[: size + shingle_words - 1])
        for size in (80, 100, 126)
    }
    actual = collect_by_doc_id(
        group_near_duplicates(create_corpus_df(spark, corpus), shingle_words)
    )
    assert actual == brute_force.near_duplicates(corpus, shingle_words)
    assert [actual[4_000 + size][1] for size in (80, 100, 126)] == [4_080, 4_080, 4_126]


def test_finds_near_duplicates_in_skewed_bucket_of_dissimilar_documents(
    spark, as_if_huge, monkeypatch
):
    """A single hash puts all documents in one bucket, so most near-duplicates are only compared in a later pass."""
    monkeypatch.setattr(near_duplicates, "BLOCK_WEIGHT", 8_000)
    monkeypatch.setattr(near_duplicates, "MAX_MISS_PROBABILITY", 1)
    rng = random.Random(1)
    banding = Banding(n_bands=1, band_rows=1)
    words = [f"w{i}" for i in range(20_000)]
    min_hash_word = words[
        banding.signatures(ShingleSets.of(pa.array(words), 1)).argmin()
    ]
    texts = [" ".join([min_hash_word, *rng.sample(words, 30)]) for _ in range(100)]
    corpus = dict(
        enumerate(
            [
                *texts,
                *(f"{text} {rng.choice(words)}" for text in texts),
                *[texts[7]] * 100,
            ]
        )
    )
    actual = collect_by_doc_id(
        group_near_duplicates(create_corpus_df(spark, corpus), 1, banding=banding)
    )
    assert actual == brute_force.near_duplicates(corpus, 1)


def test_many_documents_near_similarity_threshold_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_WEIGHT", 50_000)
    rng = random.Random(2)
    original = random_text(rng, 100)
    corpus = {
        doc_id: _apply_random_edits(rng, original, rng.randrange(1, 9))
        for doc_id in range(600)
    }
    expected = brute_force.near_duplicates(corpus, 2)
    assert 100 < sum(is_canonical for *_, is_canonical in expected.values()) < 400
    assert (
        collect_by_doc_id(group_near_duplicates(create_corpus_df(spark, corpus), 2))
        == expected
    )


def test_rejects_banding_with_insufficient_recall(spark):
    with pytest.raises(ValueError, match="would miss links"):
        group_near_duplicates(create_corpus_df(spark, {}), min_percent=50)


def test_job_matches_brute_force(spark):
    actual = collect_by_doc_id(queries.near_duplicate_groups(spark, data_dir("sf0.01")))
    assert actual == brute_force.near_duplicates(read_sample_corpus("sf0.01"), 2)
