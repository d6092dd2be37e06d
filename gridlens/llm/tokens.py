"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow import compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8
from tokenizers import Encoding, Tokenizer

from gridlens.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    to_bytes_and_offsets,
    enumerate_segments,
    iter_text_slices,
)
from gridlens.llm.corpus import texts
from gridlens.llm.words import Words
from gridlens.operators.arrow import Batches, Columns, map_partitions, column_to_numpy

TOKEN_ID_DTYPE = np.dtype("<u4")
# A worker clears its cache of words and their token ids when it exceeds this size.
REMEMBERED_BYTES = 2**25
# Each slice adds an Arrow chunk to the cache. Compact above this limit, as many small chunks are slow to search.
MAX_CHUNKS = 256
WORDS_PER_CALL = 512

_WORD_IDS_SCHEMA = pa.schema({"word": pa.large_binary(), "ids": pa.large_binary()})


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str,
    max_tokens: int,
    eos_token_id: int,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each text, append ``eos_token_id``, and split the ids into chunks of at most ``max_tokens``.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the document), ``length``
    and ``ids`` (little-endian unsigned 32-bit integers). The tokenizer file is read on the driver and broadcast
    to the executors. Special token strings within a text are treated as ordinary text.

    ``by_word`` tokenizes each distinct word only once, which is several times faster. It produces the
    same ids if the tokenizer lowercases, drops whitespace, and never lets a token span whitespace or
    cross from a letter into punctuation.

    A null or empty text produces one chunk containing only ``eos_token_id``. Invalid UTF-8 becomes U+FFFD,
    and texts are never truncated. Duplicate rows each produce their chunks. Rows with a null id are
    dropped, and other columns are ignored.
    """
    # Each worker keeps its copy of a broadcast between tasks, so the tokenizer and word cache are reused.
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        (Path(tokenizer_path).read_text(encoding="utf-8"), {})
    )

    def tokenize_partition(batches: Batches) -> Iterator[Columns]:
        for batch in iter_text_slices(batches):
            tokenizer_json, worker_cache = broadcast_state.value
            encoder = worker_cache["encoder"] = worker_cache.get("encoder") or _Encoder(
                tokenizer_json
            )
            ids, offsets = (
                encoder.by_word(batch["text"])
                if by_word
                else encoder.whole(batch["text"])
            )
            token_counts = np.diff(offsets) + 1
            text_idx, chunk_idx = enumerate_segments(-(-token_counts // max_tokens))
            lengths = np.minimum(
                token_counts[text_idx] - chunk_idx * max_tokens, max_tokens
            )
            yield {
                "doc_id": column_to_numpy(batch, "doc_id")[text_idx],
                "piece": chunk_idx,
                "start": chunk_idx * max_tokens,
                "length": lengths,
                "ids": to_binary_array(
                    np.insert(ids, offsets[1:], eos_token_id),
                    TOKEN_ID_DTYPE.itemsize * lengths_to_offsets(lengths),
                ),
            }

    valid_texts = texts(docs).withColumn("text", make_valid_utf8("text"))
    return map_partitions(
        valid_texts,
        tokenize_partition,
        "doc_id long, piece int, start long, length long, ids binary",
    )


class _Encoder:
    """Tokenizer wrapper. ``whole`` and ``by_word`` both return a flat array of token ids and per-text offsets."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        # Cache words in an Arrow table, as a Python dict would use about four times the memory.
        self.known = _WORD_IDS_SCHEMA.empty_table()

    def whole(self, values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            np.array(self._encode(text.as_py()).ids, TOKEN_ID_DTYPE) for text in values
        ]
        return np.concatenate(ids), lengths_to_offsets(
            [len(token_ids) for token_ids in ids]
        )

    def by_word(self, values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Words.of(_normalize_texts(values))
        vocabulary, vocabulary_idx = words.vocabulary()
        data, byte_offsets = to_bytes_and_offsets(
            self._look_up(vocabulary).take(vocabulary_idx)
        )
        return (
            data.view(TOKEN_ID_DTYPE),
            byte_offsets[words.bounds] // TOKEN_ID_DTYPE.itemsize,
        )

    def _look_up(self, vocabulary: pa.Array) -> pa.Array:
        """Return the token ids of each word, tokenizing and caching any cache misses."""
        entries = self.known.filter(pc.is_in(self.known["word"], vocabulary))
        misses = vocabulary.filter(
            pc.invert(pc.is_in(vocabulary, entries["word"].combine_chunks()))
        )
        if len(misses):
            ids = [
                self._encode_words(misses.slice(start, WORDS_PER_CALL))
                for start in range(0, len(misses), WORDS_PER_CALL)
            ]
            new_entries = pa.table(
                [misses, pa.concat_arrays(ids)], schema=_WORD_IDS_SCHEMA
            )
            self._remember(new_entries)
            entries = pa.concat_tables([entries, new_entries])
        return (
            entries["ids"]
            .combine_chunks()
            .take(pc.index_in(vocabulary, entries["word"].combine_chunks()))
        )

    def _remember(self, new_entries: pa.Table) -> None:
        self.known = pa.concat_tables([self.known, new_entries])
        if self.known.get_total_buffer_size() > REMEMBERED_BYTES:
            self.known = _WORD_IDS_SCHEMA.empty_table()
        elif self.known["word"].num_chunks > MAX_CHUNKS:
            self.known = self.known.combine_chunks()

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Tokenize the words as a single string, which costs less than half as much as one call per word."""
        text = b" ".join(words.to_numpy(zero_copy_only=False)).decode()
        encoding = self._encode(text)
        word_starts = lengths_to_offsets(
            np.fromiter(map(len, text.split(" ")), np.int64) + 1
        )
        token_offsets = np.searchsorted(
            [start for start, _ in encoding.offsets], word_starts
        )
        return to_binary_array(
            np.array(encoding.ids, TOKEN_ID_DTYPE),
            TOKEN_ID_DTYPE.itemsize * token_offsets,
        )

    def _encode(self, text: str) -> Encoding:
        return self.tokenizer.encode(text, add_special_tokens=False)


def _normalize_texts(values: pa.Array) -> pa.Array:
    """Lowercase ASCII letters and split off commas and periods, giving fewer distinct words but the same tokens."""
    data, offsets = to_bytes_and_offsets(values)
    lowercased = data | ord(" ")
    is_letter = (lowercased >= ord("a")) & (lowercased <= ord("z"))
    next_byte = np.roll(data, -1)
    # Skip letters followed by a non-ASCII byte: a combining accent may compose with only one case of the letter.
    normalized = np.where(is_letter & (next_byte < 128), lowercased, data)
    punctuation_pos = (
        np.flatnonzero(is_letter & ((next_byte == ord(",")) | (next_byte == ord("."))))
        + 1
    )
    return to_binary_array(
        np.insert(normalized, punctuation_pos, ord(" ")),
        offsets + np.searchsorted(punctuation_pos, offsets),
    )
