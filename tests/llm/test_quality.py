"""Test base statistics against brute force, Viterbi against enumeration, and the trained model on held-out labels."""

import random
from itertools import pairwise, product

import numpy as np
import pytest

from shelfrank.llm import queries
from shelfrank.llm.line_crf import LineModel, forward_backward
from shelfrank.llm.quality import fit_line_model, score_quality
from shelfrank.sources.tables import read_table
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

BASE_QUALITY_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


@pytest.fixture(scope="module")
def model(spark) -> LineModel:
    """Train a line model on the documents with even ids."""
    docs, labels = (
        read_table(spark, data_dir("sf0.01"), name) for name in ("documents", "labels")
    )
    return fit_line_model(docs, labels.filter("doc_id % 2 = 0"))


def _score_label_sequence(labels, scores, switch_cost):
    return np.dot(labels, scores) - switch_cost * sum(
        previous != current for previous, current in pairwise(labels)
    )


@pytest.mark.parametrize("switch_cost", [-0.7, 0.0, 0.5, 2.0])
def test_viterbi_finds_highest_scoring_label_sequence(switch_cost):
    for scores in np.random.default_rng(0).normal(size=(40, 7)):
        expected = max(
            product([False, True], repeat=7),
            key=lambda labels: _score_label_sequence(labels, scores, switch_cost),
        )
        assert (
            tuple(
                LineModel((1.0,), switch_cost).decode(scores[:, None], np.array([0, 7]))
            )
            == expected
        )


def test_forward_backward_matches_enumeration():
    scores = np.random.default_rng(1).normal(size=5)
    label_sequences = np.array(list(product([0, 1], repeat=5)))
    probabilities = np.exp(
        [_score_label_sequence(labels, scores, 1.3) for labels in label_sequences]
    )
    probabilities /= probabilities.sum()
    content_marginals, switches = forward_backward(scores[:, None], 1.3)
    assert content_marginals[:, 0] == pytest.approx(probabilities @ label_sequences)
    assert switches == pytest.approx(
        probabilities @ np.abs(np.diff(label_sequences)).sum(axis=1)
    )


def test_base_statistics_match_brute_force(spark, model):
    corpus = make_overlapping_corpus(1) | {
        5_000: random_text(random.Random(0), 200_000, vocabulary=5)
    }
    assert collect_by_doc_id(
        score_quality(create_corpus_df(spark, corpus), model), *BASE_QUALITY_COLUMNS
    ) == brute_force.compute_base_quality(corpus)


def test_job_matches_brute_force(spark):
    actual = collect_by_doc_id(
        queries.line_quality(spark, data_dir("sf0.001")), *BASE_QUALITY_COLUMNS
    )
    assert actual == brute_force.compute_base_quality(read_sample_corpus("sf0.001"))


def test_model_meets_per_class_recall_on_held_out_documents(spark, model):
    predictions = collect_by_doc_id(
        score_quality(read_table(spark, data_dir("sf0.01"), "documents"), model),
        "base_failed",
        "kept",
    )
    labels = read_sample_table("sf0.01", "labels", "doc_id", "quality")
    for label, min_recall in ((1, 0.99), (0, 0.9)):
        held_out = [
            predictions[i][1]
            for i, quality in labels
            if i % 2 and quality == label and not predictions[i][0]
        ]
        assert held_out.count(bool(label)) >= min_recall * len(held_out) > 0


def test_content_fraction_determines_whether_document_is_kept(spark, model):
    sentences = [
        line for line in read_sample_corpus("sf0.001")[0].split("\n") if len(line) > 80
    ][:2]
    # Synthetic navigation menus serve as boilerplate lines.
    menus = [
        " | ".join(f"section{letter}{suffix}" for letter in "abcdefghijkl")
        for suffix in "abcdefghijklmnopqrst"
    ]
    corpus = {
        1: "\n".join([menus[0], *sentences]),
        2: "\n".join([*menus, *sentences]),
        3: None,
    }
    actual = collect_by_doc_id(
        score_quality(create_corpus_df(spark, corpus), model),
        "base_failed",
        "kept",
        "line_labels",
    )
    assert actual[1] == (False, True, [False, True, True])
    assert actual[2] == (False, False, [False] * len(menus) + [True, True])
    assert actual[3] == (True, False, [])


@pytest.mark.parametrize(
    "labels", [[], [(1, 1)], [(1, 0)], [(1, None), (None, 0), (9, 0)]]
)
def test_all_lines_are_content_when_training_data_lacks_a_class(spark, labels):
    docs = create_corpus_df(spark, {1: random_text(random.Random(0), 30)})
    model = fit_line_model(
        docs, spark.createDataFrame(labels, "doc_id long, quality int")
    )
    assert collect_by_doc_id(score_quality(docs, model), "kept") == {1: (True,)}
