"""Test the array helpers against plain Python equivalents."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfrank.llm import arrays
from shelfrank.llm.texts import TextBatch
from tests.llm.brute_force import sliding_windows, split_words


@settings(deadline=None)
@given(st.lists(st.integers(0, 9), max_size=30), st.integers(1, 12))
def test_sliding_minimum(values, width):
    assert arrays.sliding_window_reduce(
        np.minimum, np.array(values), width
    ).tolist() == list(map(min, sliding_windows(values, width)))


@settings(deadline=None)
@given(st.lists(st.text("ab \n\x00é\xa0", max_size=40), max_size=6))
def test_words_are_split_and_get_content_based_ids_and_hashes(texts):
    words = TextBatch.of(pa.array(["skipped", *texts], pa.string())[1:]).words()
    expected = [word.encode() for text in texts for word in split_words(text)]
    assert words.spellings().to_pylist() == expected
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    for keys in (words.ids(), words.hashes()):
        assert (
            len(set(zip(expected, keys, strict=True)))
            == len(set(expected))
            == len(set(keys))
        )


def test_sort_windows_handles_hash_collisions(monkeypatch):
    original_hash_windows = arrays.hash_windows
    calls = []

    def collide_on_first_call(hashes, width):
        calls.append(width)
        return original_hash_windows(hashes, width) * np.uint64(len(calls) > 1)

    monkeypatch.setattr(arrays, "hash_windows", collide_on_first_call)
    order, run_offsets = arrays.sort_windows(np.array([1, 2, 3, 1, 2]), np.arange(4), 2)
    assert sorted(
        sorted(group.tolist()) for group in np.split(order, run_offsets[1:-1])
    ) == [[0, 3], [1], [2]]


def test_chunks_cover_every_segment_once():
    offsets = arrays.lengths_to_offsets(np.array([0, 5, 100, 0, 1, 1, 0]))
    assert [
        segment
        for chunk in arrays.chunk_segments(offsets, 4)
        for segment in range(7)[chunk]
    ] == list(range(7))
