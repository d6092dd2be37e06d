"""Helpers for processing a partition's Arrow batches with NumPy in chunks of bounded size."""

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyarrow import compute as pc
from pyspark.sql import DataFrame, SparkSession

from gridlens.operators.arrow import Batches, Columns, map_partitions

# Intermediate arrays use a few dozen times as much memory as the input text.
SLICE_BYTES = 2**21
BATCH_BYTES = 2 * SLICE_BYTES
BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

_WORD_END_RE = re.compile(rb"\s|\Z")


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit Arrow batches to about ``BATCH_BYTES``, unless the session already sets a limit.

    Spark's default batch holds up to 64 MB of text, and each task keeps several off-heap copies of it.
    """
    if spark.conf.get(BATCH_BYTES_CONF_KEY, None):
        yield
        return
    spark.conf.set(BATCH_BYTES_CONF_KEY, str(BATCH_BYTES))
    try:
        yield
    finally:
        spark.conf.unset(BATCH_BYTES_CONF_KEY)


def map_text_slices(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each slice of ``df`` produced by :func:`iter_text_slices`."""
    return map_partitions(
        df, lambda batches: map(func, iter_text_slices(batches)), schema
    )


def map_word_chunks(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], overlap: int, schema: str
) -> DataFrame:
    """Apply ``func`` to each chunk of ``df`` produced by :func:`iter_word_chunks`."""
    return map_partitions(
        df,
        lambda batches: map(func, iter_word_chunks(iter_text_slices(batches), overlap)),
        schema,
    )


def iter_text_slices(
    batches: Batches, size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``size`` bytes in the ``text`` column."""
    for batch in batches:
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64
        )
        for start, n_rows in zip(
            *find_equal_runs(cumulative_bytes // size), strict=True
        ):
            yield batch.slice(start, n_rows)


def iter_word_chunks(slices: Batches, overlap: int) -> Iterator[pa.RecordBatch]:
    """Yield the slices from :func:`iter_text_slices`, splitting texts over ``SLICE_BYTES`` into single-row chunks.

    Consecutive chunks share ``overlap`` words, so each n-gram of ``overlap + 1`` words falls in exactly one chunk.
    Adds the columns ``row`` (the text's index in its slice) and ``first_word`` (the chunk's word offset in the text).
    """
    for batch in slices:
        indexed = batch.append_column("row", pa.array(np.arange(len(batch))))
        indexed = indexed.append_column("first_word", pa.repeat(0, len(batch)))
        # An oversized text is always the first row of its slice.
        if len(text := batch["text"][0].as_buffer()) > SLICE_BYTES:
            first_row = {name: indexed[name][:1] for name in indexed.column_names}
            for word_offset, chunk in _chunk_text(text, overlap):
                yield pa.record_batch(
                    first_row
                    | {"text": single_string_array(chunk), "first_word": [word_offset]}
                )
            indexed = indexed[1:]
        if len(indexed):
            yield indexed


def find_equal_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal values."""
    is_run_start = np.ones(len(values), dtype=bool)
    is_run_start[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(values))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def enumerate_segments(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given segment lengths, return each element's segment index and its position within that segment."""
    segment_ids = np.repeat(np.arange(len(lengths)), lengths)
    return (
        segment_ids,
        np.arange(len(segment_ids)) - lengths_to_offsets(lengths)[segment_ids],
    )


def to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and value offsets of a string or binary array, which must not contain nulls."""
    binary = values.cast(pa.large_binary())
    _, offsets_buffer, data = binary.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary) + 1, 8 * binary.offset
    )
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. Inverse of :func:`to_bytes_and_offsets`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def single_string_array(content: bytes) -> pa.Array:
    """Wrap bytes in a single-element string array without UTF-8 validation."""
    return pa.array([content]).view(pa.string())


def _chunk_text(text: pa.Buffer, overlap: int) -> Iterator[tuple[int, bytes]]:
    """Yield ``(word_offset, chunk)`` pairs. Each chunk has over ``overlap`` words, unless the text is too short."""
    words, word_offset, start = [], 0, 0
    while start < len(text):
        end = _WORD_END_RE.search(text, start + SLICE_BYTES).start()
        words = words + text[start:end].to_pybytes().split()
        start = end
        if (stride := len(words) - overlap) > 0:
            yield word_offset, b" ".join(words)
            words = words[stride:]
            word_offset = word_offset + stride
    if word_offset == 0:
        yield 0, b" ".join(words)
