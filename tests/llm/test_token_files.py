"""Test tokenization, Arrow sequence files and the separator scan."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfrank.llm import queries, tokenizing
from shelfrank.llm.sequence_files import (
    SequenceFile,
    read_documents,
    read_manifest,
    write_sequences,
)
from shelfrank.llm.token_counts import count_tokens, list_token_files
from shelfrank.llm.tokenizing import Encoder
from tests.comparison import data_dir
from tests.llm import brute_force
from tests.llm.samples import (
    create_corpus_df,
    collect_by_doc_id,
    make_overlapping_corpus,
    random_text,
    read_sample_corpus,
    load_test_tokenizer,
    get_tokenizer_path,
)

FRAGMENTS = [
    *" \n\t\xa0\x85 　\x1c\x00.!1éß漢🙂",
    "  ",
    "\n\n",
    "the",
    "'s",
    "'",
    "s",
    "<|endoftext|>",
]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_full_text_tokenization(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 20_000)
    tokenizer = load_test_tokenizer(name)
    encoder = Encoder(tokenizer.to_str(), end_id=7)

    @settings(deadline=None, max_examples=400)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join),
            min_size=1,
            max_size=5,
        )
    )
    def assert_token_ids_match(texts):
        ids, ends = encoder.encode(pa.array(texts))
        expected = [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, ends)[:-1]] == expected

    assert_token_ids_match()


def test_replaces_invalid_utf8_bytes():
    # The input is intentionally invalid UTF-8.
    ids, _ = Encoder(load_test_tokenizer().to_str(), end_id=0).encode(
        pa.array([b"oak \xc3 table\xff"])
    )
    assert load_test_tokenizer().decode(ids[:-1]) == "oak \ufffd table\ufffd"


def test_sequence_files_round_trip_and_support_random_access(spark, tmp_path):
    corpus = make_overlapping_corpus(2) | {5_000: random_text(random.Random(0), 30_000)}
    output_dir = f"{tmp_path}/a b"
    tokenizer = load_test_tokenizer()
    write_sequences(
        create_corpus_df(spark, corpus),
        output_dir,
        0,
        get_tokenizer_path(),
        sequence_length=16,
    )
    ids = {
        i: [*tokenizer.encode(corpus[i] or "", add_special_tokens=False).ids, 0]
        for i in sorted(corpus)
    }
    starts = np.cumsum([0, *map(len, ids.values())])
    expected = {
        i: (start, len(ids[i]), np.array(ids[i], "<u4").tobytes())
        for i, start in zip(ids, starts)
    }
    assert collect_by_doc_id(read_documents(spark, output_dir)) == expected

    token_stream = np.concatenate(list(ids.values()))
    entries = read_manifest(spark, output_dir).collect()
    assert len(entries) > 1
    for entry in entries:
        file = SequenceFile(entry.path)
        assert len(file) == entry.n_sequences
        for sequence_idx in (len(file) - 1, 0, len(file) // 2):
            sequence, offset = file[sequence_idx], entry.first_token + 16 * sequence_idx
            size = min(16, entry.n_tokens - 16 * sequence_idx)
            assert sequence["attention_mask"].tolist() == [True] * size + [False] * (
                16 - size
            )
            assert (
                sequence["input_ids"][:size].tolist()
                == token_stream[offset : offset + size].tolist()
            )
            assert sequence["end_mask"][:size].tolist() == [
                offset + position + 1 in starts for position in range(size)
            ]
            assert not sequence["input_ids"].flags.owndata


def test_does_not_overwrite_completed_output(spark, tmp_path):
    write_sequences(create_corpus_df(spark, {1: "one"}), str(tmp_path), end_id=70_000)
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_sequences(create_corpus_df(spark, {2: "two"}), str(tmp_path), end_id=0)
    (ids,) = collect_by_doc_id(read_documents(spark, str(tmp_path)), "ids")[1]
    assert np.frombuffer(ids, "<u4")[-1] == 70_000


def test_job_matches_brute_force(spark):
    actual = collect_by_doc_id(queries.token_sequences(spark, data_dir("sf0.001")))
    assert actual == brute_force.compute_token_positions(
        read_sample_corpus("sf0.001"), load_test_tokenizer()
    )


@pytest.mark.parametrize(
    ("dtype", "block_tokens"), [("<u2", 1), ("<u2", 7), ("<u4", 64), (">u2", 1 << 20)]
)
def test_separator_scan_finds_documents_at_any_block_size(
    spark, tmp_path, dtype, block_tokens
):
    rng = np.random.default_rng(0)
    separator = 0x0100
    expected = []
    doc_lengths_by_file = {
        "a b": [0, 0, 6, 7, 1_500, 0, 13],
        "cut": [3, 40],
        "open": [9],
        "empty": [],
    }
    for name, counts in doc_lengths_by_file.items():
        # Adjacent token IDs can contain the separator's bytes, but not aligned to a token boundary.
        ids = [
            value
            for count in counts
            for value in [*rng.choice([0, 1, 2], count), separator]
        ]
        is_truncated = name in ("cut", "open")
        (tmp_path / name).write_bytes(
            np.array(ids, dtype).tobytes()[: -1 if is_truncated else None]
        )
        starts = np.cumsum([0, *counts]) + np.arange(len(counts) + 1)
        expected += [
            (name, n, starts[n], count, not is_truncated or n < len(counts) - 1)
            for n, count in enumerate(counts)
        ]
    files_df = list_token_files(spark, str(tmp_path))
    files_df = files_df.union(files_df).union(
        spark.createDataFrame([(None, 4), ("gone", None)], "path string, length long")
    )
    actual = count_tokens(
        files_df.selectExpr("*", "1 AS block", "2 AS n_ids"),
        separator,
        dtype,
        block_tokens,
    ).collect()
    assert sorted((path.rpartition("/")[2], *rest) for path, *rest in actual) == sorted(
        expected
    )


def test_empty_directory_returns_no_documents(spark, tmp_path):
    assert count_tokens(list_token_files(spark, str(tmp_path)), 0).collect() == []
