"""Test the array kernels against pure Python reference implementations."""

from __future__ import annotations

from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martworks.llm.arrays import (
    HashTable,
    Words,
    merge_overlapping_windows,
    mix64,
    sliding_minimum,
    window_hashes,
)
from martworks.llm.suffix_arrays import build_plcp_array, build_suffix_array

deterministic_settings = settings(deadline=None, database=None, derandomize=True)


def assert_sorts_suffixes(symbols):
    raw = bytes([*symbols, 0])
    text = np.frombuffer(raw, np.uint8).astype(np.int16)
    suffix_array = build_suffix_array(text)
    assert suffix_array.tolist() == sorted(
        range(len(raw)), key=lambda start: raw[start:]
    )
    expected_lcp = [
        len(commonprefix([raw[i:], raw[j:]]))
        for i, j in zip(suffix_array, suffix_array[1:])
    ]
    assert (
        build_plcp_array(text, suffix_array)[suffix_array][1:].tolist() == expected_lcp
    )


@deterministic_settings
@given(st.lists(st.integers(1, 3), max_size=60))
def test_suffix_array_on_short_texts(symbols):
    assert_sorts_suffixes(symbols)


@pytest.mark.parametrize(
    ("alphabet", "period"),
    [(1, 1), (2, 7), (2, 4000), (4, 900), (30, 1500), (255, 4000)],
)
def test_suffix_array_on_long_and_periodic_texts(alphabet, period):
    assert_sorts_suffixes(
        np.resize(
            np.random.default_rng(period).integers(1, alphabet + 1, period), 4000
        ).tolist()
    )


@deterministic_settings
@given(st.lists(st.text("ab \n\x0b\x00\xa0", max_size=70).map(str.encode), max_size=5))
def test_words_split_on_ascii_whitespace_and_hash_all_bytes(texts):
    texts = [
        *texts,
        b" ".join(
            b"a" * size + suffix for size in range(40) for suffix in (b"a", b"b", b"\0")
        ),
    ]
    words = Words.of(texts)
    expected = [word for text in texts for word in text.split()]
    assert words.counts().tolist() == [len(text.split()) for text in texts]
    assert (
        len(set(zip(expected, words.hashes())))
        == len(set(expected))
        == len(set(words.hashes()))
    )


@deterministic_settings
@given(st.lists(st.integers(1, 3), max_size=40), st.integers(1, 13))
def test_window_hashes_and_sliding_minimum(values, width):
    windows = [
        tuple(values[start : start + width]) for start in range(len(values) - width + 1)
    ]
    hashes = window_hashes(mix64(np.array(values, np.uint64)), width)
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )
    assert sliding_minimum(np.array(values), width).tolist() == [
        min(window) for window in windows
    ]


def test_merges_overlapping_windows():
    starts, ends = merge_overlapping_windows(np.array([0, 2, 5, 9]), 3)
    assert list(zip(starts, ends)) == [(0, 5), (5, 8), (9, 12)]


def test_hash_table_returns_stored_value_or_default():
    keys = mix64(np.arange(20_000, dtype=np.uint64))
    table = HashTable.of(keys[:10_000], np.arange(10_000))
    assert table.get(keys, -7).tolist() == [*range(10_000), *[-7] * 10_000]
