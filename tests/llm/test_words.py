"""Compare vectorized word splitting and hashing with per-text reference implementations."""

from unittest import mock

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from gridlens.llm.batches import iter_text_slices, iter_word_chunks
from gridlens.llm.words import Words, sliding_reduce
from gridlens.operators.arrow import rebatch_by_key
from tests.llm.support import ascii_lower, split_words

TEXTS = st.lists(
    st.text("aB \t\n\x0b\x00\x1cé\xa0", max_size=12), min_size=1, max_size=6
)


@settings(deadline=None)
@given(TEXTS, st.booleans())
def test_words_are_split_on_ascii_whitespace(texts, fold_case):
    words = Words.of(pa.array(["sliced off", *texts])[1:], fold_case)
    expected = [split_words(ascii_lower(text) if fold_case else text) for text in texts]
    vocabulary, indices = words.vocabulary()
    assert list(words.counts) == [len(text_words) for text_words in expected]
    assert vocabulary.take(indices).to_pylist() == [
        word.encode() for text_words in expected for word in text_words
    ]


@settings(deadline=None)
@given(st.lists(st.sampled_from("ab"), max_size=40), st.integers(1, 9))
def test_hashes_match_iff_windows_are_equal(tokens, width):
    hashes = sliding_reduce(
        Words.of(pa.array([" ".join(tokens)])).hashes(), width
    ).tolist()
    windows = [
        tuple(tokens[start : start + width]) for start in range(len(tokens) - width + 1)
    ]
    assert (
        len(set(zip(hashes, windows, strict=True)))
        == len(set(hashes))
        == len(set(windows))
    )


def test_text_slices_do_not_split_rows():
    texts = ["", "abc", "x" * 50, "", "de", "fghi"]
    slices = [
        batch["text"].to_pylist()
        for batch in iter_text_slices([pa.record_batch({"text": texts})], size=5)
    ]
    assert sum(slices, []) == texts and len(slices) > 2


@settings(deadline=None)
@given(st.text("ab \n\x0b\x1c", max_size=60), st.integers(1, 4))
def test_each_window_of_long_text_appears_in_exactly_one_chunk(text, width):
    def get_windows(words, offset=0):
        return [
            (offset + start, words[start : start + width])
            for start in range(max(len(words) - width + 1, 1))
        ]

    with mock.patch("gridlens.llm.batches.SLICE_BYTES", 5):
        batches = list(
            iter_word_chunks([pa.record_batch({"text": [text, "z"]})], width - 1)
        )
    *chunks, last_chunk = [row for batch in batches for row in batch.to_pylist()]
    actual = [
        window
        for chunk in chunks
        for window in get_windows(split_words(chunk["text"]), chunk["first_word"])
    ]
    assert actual == get_windows(split_words(text)) and last_chunk == {
        "text": "z",
        "row": 1,
        "first_word": 0,
    }


@settings(deadline=None)
@given(st.lists(st.integers(-3, 3), min_size=1), st.integers(1, 4))
def test_rebatch_by_key_does_not_split_groups(keys, batch_size):
    batches = pa.table({"key": sorted(keys)}).to_batches(batch_size)
    keys_per_batch = [
        table["key"].to_pylist() for table in rebatch_by_key(batches, "key")
    ]
    assert sum(keys_per_batch, []) == sorted(keys)
    assert sum(len(np.unique(batch_keys)) for batch_keys in keys_per_batch) == len(
        set(keys)
    )
