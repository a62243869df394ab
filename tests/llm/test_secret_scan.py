"""Test fixed secret patterns against reference regexes, and learned formats on held-out credentials.

All credentials here are synthetic and randomly generated for testing.
"""

import random
import string

import numpy as np
import pyarrow as pa
import pytest

from shelfrank.llm import queries
from shelfrank.llm.automata import SYMBOL_OF, Automaton
from shelfrank.llm.secret_scan import (
    fit_secret_model,
    extract_pattern_credentials,
    scan_secrets,
)
from shelfrank.llm.texts import TextBatch
from tests.comparison import data_dir
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    create_corpus_df,
    collect_by_doc_id,
    read_sample_corpus,
)

SECRET_GENERATORS = {
    "service": lambda rng: "demo_"
    + "".join(rng.choices(string.ascii_letters + string.digits, k=24)),
    "uuid": lambda rng: "-".join(
        "".join(rng.choices("0123456789abcdef", k=size)) for size in (8, 4, 4, 4, 12)
    ),
    "ticket": lambda rng: "TK"
    + "".join(rng.choices(string.ascii_uppercase + "234567", k=rng.randrange(16, 40))),
}


def _compute_log_likelihoods(automaton, values):
    texts = TextBatch.of(pa.array(values))
    return automaton.log_likelihood(
        texts.classify(SYMBOL_OF), texts.bounds[:-1], texts.bounds[1:]
    )


def test_state_merging_generalizes_repetition_to_loop():
    counts = np.random.default_rng(0).geometric(0.3, 1_000)
    automaton = Automaton.infer([b"k" + b"a1" * count for count in counts])
    assert len(automaton.next_state) <= 5
    unseen_length_score, wrong_order_score = _compute_log_likelihoods(
        automaton, ["k" + "a1" * 60, "k" + "1a" * 60]
    )
    assert abs(unseen_length_score - np.log2(0.3 * 0.7**59)) < 5
    assert wrong_order_score < -1_000


def test_batched_span_scores_match_individual_scores():
    rng = random.Random(0)
    automaton = Automaton.infer(
        [SECRET_GENERATORS["ticket"](rng).encode() for _ in range(100)]
    )
    values = [
        generate(rng) for generate in SECRET_GENERATORS.values() for _ in range(40)
    ]
    assert _compute_log_likelihoods(automaton, values) == pytest.approx(
        [_compute_log_likelihoods(automaton, [value])[0] for value in values]
    )


def test_learns_format_prefix_and_length():
    rng = random.Random(0)
    automaton = Automaton.infer(
        [SECRET_GENERATORS["service"](rng).encode() for _ in range(300)]
    )
    key = SECRET_GENERATORS["service"](rng)
    valid_score, *invalid_scores = _compute_log_likelihoods(
        automaton, [key, "dem0_" + key[5:], key + "x"]
    )
    assert abs(valid_score + 24 * np.log2(62)) < 8
    assert max(invalid_scores) < valid_score - 10


def test_detects_held_out_credentials_without_flagging_prose(spark):
    rng = random.Random(1)
    corpus = read_sample_corpus("sf0.001")
    injected_spans = set()
    training_rows = [
        (kind, generate(rng))
        for kind, generate in SECRET_GENERATORS.items()
        for _ in range(200)
    ]
    for doc_id in range(90):
        kind = list(SECRET_GENERATORS)[doc_id % 3]
        prefix = f"{corpus[doc_id]} é🙂 ("
        secret = SECRET_GENERATORS[kind](rng)
        corpus[doc_id] = f"{prefix}{secret})."
        injected_spans.add((doc_id, kind, len(prefix), len(prefix) + len(secret)))
    docs_df = create_corpus_df(spark, corpus)
    credentials_df = spark.createDataFrame(
        [*training_rows, (None, "x" * 20), ("uuid", None)], "kind string, value string"
    )
    spans_by_doc = collect_by_doc_id(
        scan_secrets(docs_df, fit_secret_model(credentials_df, docs_df))
    )
    detected_spans = {
        (i, s["format"], s["start"], s["end"])
        for i, (spans,) in spans_by_doc.items()
        for s in spans
        if s["format"]
    }
    assert injected_spans <= detected_spans
    # The sample corpus already contains keys. Its prose words have no digits, so any extra match must contain one.
    assert all(
        any(map(str.isdigit, corpus[doc_id][start:end]))
        for doc_id, _, start, end in detected_spans - injected_spans
    )


def test_fixed_patterns_match_reference_regexes(spark):
    rng = random.Random(2)
    parts = [
        "token",
        "PassWd",
        "api_key",
        "ſecret",
        "toKen",
        '"',
        "'",
        " ",
        "=",
        ":",
        "é🙂",
        "\n",
        "AKIA",
        "x",
    ]
    parts += ["token = ", "secret:", "0123abcd", "ABCDEFG", "AKIAQQQQQQQ", "a.b-c_d"]
    texts = [*EDGE_CASE_TEXTS, "é" * 300_000 + " token=" + "f" * 2_000_000]
    corpus = dict(
        enumerate(texts + ["".join(rng.choices(parts, k=60)) for _ in range(300)])
    )
    docs_df = create_corpus_df(spark, corpus)
    for doc_id, (spans,) in collect_by_doc_id(
        scan_secrets(
            docs_df, fit_secret_model(extract_pattern_credentials(docs_df), docs_df)
        )
    ).items():
        pattern_spans = [
            (span["kind"], span["start"], span["end"])
            for span in spans
            if span["kind"] != "learned"
        ]
        assert pattern_spans == brute_force.find_secrets_by_pattern(corpus[doc_id])


def test_reports_full_assignment_and_extracts_only_its_value(spark, tmp_path):
    corpus = {
        0: 'é🙂 Token = "0123456789abcdef"',
        1: "my_API_KEY:AKIAQQQQQQQQQQQQQQ",
        2: "password = 'elevenchars'",
    }
    expected = {0: "assign:3:28,hex:12:28", 1: "assign:3:29,access:11:29", 2: ""}
    docs_df = create_corpus_df(spark, corpus)
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    digests = {
        row.doc_id: row.base_sha256
        for row in queries.secret_spans(spark, str(tmp_path)).collect()
    }
    assert digests == {
        doc_id: brute_force.sha256(spans) for doc_id, spans in expected.items()
    }
    assert {row.value for row in extract_pattern_credentials(docs_df).collect()} == {
        "0123456789abcdef",
        "AKIAQQQQQQQQQQQQQQ",
    }


def test_job_matches_brute_force(spark):
    corpus = read_sample_corpus("sf0.01")
    rows = queries.secret_spans(spark, data_dir("sf0.01")).collect()
    assert len(rows) == len(corpus) and sum(row.n_learned for row in rows) > 0
    for row in rows:
        spans = brute_force.find_secrets_by_pattern(corpus[row.doc_id])
        kinds = [kind for kind, _, _ in spans]
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(
            map(kinds.count, ("assign", "access", "hex"))
        )
        assert row.base_sha256 == brute_force.sha256(",".join(serialized_spans))
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("learned")
        ] == serialized_spans
