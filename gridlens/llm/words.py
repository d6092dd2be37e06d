"""Vectorized tokenization of text batches. A word is a run of bytes other than ASCII whitespace."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow import compute as pc

from gridlens.llm.batches import (
    to_binary_array,
    to_bytes_and_offsets,
    enumerate_segments,
)

SPACE = np.uint8(ord(" "))
# The multipliers of the SplitMix64 generator.
HASH_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts, with words indexed consecutively across all texts.

    ``data`` holds each word followed by one space. Word ``i`` starts at byte ``edges[i]``, and text
    ``t`` at word ``bounds[t]``. Both arrays include a trailing end offset.
    """

    data: np.ndarray
    edges: np.ndarray
    bounds: np.ndarray

    @staticmethod
    def of(texts: pa.Array, fold_case: bool = False) -> "Words":
        """Tokenize texts, which must be non-null. ``fold_case`` lowercases ASCII letters only."""
        raw, offsets = to_bytes_and_offsets(
            pc.ascii_lower(texts) if fold_case else texts
        )
        padded = np.insert(raw, offsets[1:], SPACE)
        padded[(padded >= ord("\t")) & (padded <= ord("\r"))] = SPACE
        in_word = padded != SPACE
        is_word_end = ~in_word & np.roll(in_word, 1)
        bounds = np.searchsorted(
            np.flatnonzero(is_word_end), offsets + np.arange(len(offsets))
        )
        data = padded[in_word | is_word_end]
        return Words(
            data, np.concatenate([[0], np.flatnonzero(data == SPACE) + 1]), bounds
        )

    def __len__(self) -> int:
        return len(self.edges) - 1

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each word position."""
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def vocabulary(self) -> tuple[pa.Array, np.ndarray]:
        """Return the distinct words and each word's vocabulary index."""
        encoded = to_binary_array(self.data, self.edges).dictionary_encode()
        return pc.binary_slice(encoded.dictionary, 0, -1), encoded.indices.to_numpy()

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return the XXH64 hash of each word."""
        vocab, vocab_idx = self.vocabulary()
        return hash_values(vocab.to_numpy(zero_copy_only=False), seed)[vocab_idx]

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of every sliding window of ``width`` words within a text."""
        text_idx, word_offset = enumerate_segments(
            np.maximum(self.counts - width + 1, 0)
        )
        return text_idx, self.bounds[text_idx] + word_offset

    def phrases(
        self, starts: np.ndarray, ends: np.ndarray, last_space: bool = False
    ) -> Iterator[bytes]:
        """Return the words in each ``[start, end)`` range, joined by spaces."""
        byte_slices = map(
            slice,
            self.edges[starts].tolist(),
            (self.edges[ends] - (not last_space)).tolist(),
        )
        return map(self.data.tobytes().__getitem__, byte_slices)


def hash_values(values: Iterable[bytes], seed: int) -> np.ndarray:
    """Return the unsigned XXH64 hash of each value."""
    return np.fromiter(map(xxhash.xxh64_intdigest, values, repeat(seed)), np.uint64)


def combine(left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
    """Hash each ordered pair of unsigned 64-bit values."""
    mixed = left * HASH_MULTIPLIERS[0]
    mixed ^= mixed >> 31
    mixed += right
    mixed *= HASH_MULTIPLIERS[1]
    mixed ^= mixed >> 29
    return mixed


def sliding_reduce(values: np.ndarray, width: int, merge=combine) -> np.ndarray:
    """Reduce every sliding window of ``width`` values by doubling. The two spans passed to ``merge`` may overlap."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = merge(values[:-step], values[step:])
        current_width += step
    return values
