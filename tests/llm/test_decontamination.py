"""Test winnowing-based decontamination against a brute-force n-gram search."""

import random

import pyarrow as pa
import pytest

from shelfrank.llm import queries
from shelfrank.llm.decontamination import find_contamination, winnow
from shelfrank.llm.texts import TextBatch
from tests.comparison import data_dir
from tests.llm import brute_force
from tests.llm.samples import (
    create_corpus_df,
    collect_by_doc_id,
    make_overlapping_corpus,
    random_text,
    read_sample_corpus,
    read_sample_table,
)

COLUMNS = ("n_words", "n_hit", "contaminated", "item_ids")


def _create_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string").selectExpr(
        "*", "1 AS doc_id", "2 AS needed"
    )


def test_winnowing_fingerprints_are_sparse_and_cover_every_window():
    words = TextBatch.of(pa.array([random_text(random.Random(0), 4_000)])).words()
    positions, _ = winnow(words, words.hashes(), 13)
    assert len(positions) < 0.3 * len(words)
    assert all(
        ((start <= positions) & (positions <= start + 6)).any()
        for start in words.window_starts(13)
    )


@pytest.mark.parametrize("vocabulary", [3, 5_000])
def test_contamination_matches_brute_force_across_item_lengths(
    spark, any_size, vocabulary
):
    rng = random.Random(vocabulary)
    corpus = make_overlapping_corpus(3, vocabulary=vocabulary) | {
        5_000: random_text(rng, 100_000)
    }
    long_texts = [
        text.split() for text in corpus.values() if text and len(text.split()) > 40
    ]
    items = [
        (100, None),
        (101, "?!"),
        (102, "AB, ab; " * 9),
        (None, "One"),
        (7, "漢字 🙂"),
    ]
    for length in range(1, 30):
        words = rng.choice(long_texts)
        start = rng.choice([0, len(words) - length, rng.randrange(10)])
        items.append((length, "-".join(words[start : start + length])))
        items.append(
            (
                200 + length,
                " ".join(["unseen", *words[start : start + length], "unseen"]),
            )
        )
    items += items[-3:]
    actual = collect_by_doc_id(
        find_contamination(
            create_corpus_df(spark, corpus), _create_benchmark_df(spark, items)
        ),
        *COLUMNS,
    )
    assert actual == brute_force.compute_contamination(corpus, items)


def test_contamination_threshold_is_five_percent_inclusive(spark):
    item = " ".join(f"item{i}" for i in range(13))
    corpus = {
        n_words: f"{item} {random_text(random.Random(0), n_words - 13)}"
        for n_words in (260, 261)
    }
    actual = collect_by_doc_id(
        find_contamination(
            create_corpus_df(spark, corpus), _create_benchmark_df(spark, [(1, item)])
        ),
        "contaminated",
        "spans",
    )
    assert actual == {
        260: (True, [{"start": 0, "end": 13}]),
        261: (False, [{"start": 0, "end": 13}]),
    }


def test_handles_long_fully_contaminated_document(spark):
    item = " ".join(f"item{i}" for i in range(20))
    result_df = find_contamination(
        create_corpus_df(spark, {1: f"{item} " * 10_000}),
        _create_benchmark_df(spark, [(1, item)]),
    )
    assert collect_by_doc_id(result_df, *COLUMNS) == {
        1: (200_000, 200_000, True, ["1"])
    }


def test_empty_benchmark_produces_no_matches(spark):
    actual = collect_by_doc_id(
        find_contamination(
            create_corpus_df(spark, {1: "a b", 2: None}),
            _create_benchmark_df(spark, []),
        ),
        *COLUMNS,
    )
    assert actual == {1: (2, 0, False, []), 2: (0, 0, False, [])}


def test_job_matches_brute_force(spark):
    benchmark = read_sample_table("sf0.01", "benchmark", "item_id", "text")
    expected = brute_force.compute_contamination(
        read_sample_corpus("sf0.01"), benchmark
    )
    assert collect_by_doc_id(queries.benchmark_overlap(spark, data_dir("sf0.01"))) == {
        doc_id: (
            n_words,
            n_hit,
            len(item_ids),
            brute_force.sha256(",".join(item_ids)),
            contaminated,
        )
        for doc_id, (n_words, n_hit, contaminated, item_ids) in expected.items()
    }
