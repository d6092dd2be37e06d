"""Shared helpers for the two implementations of repeated-passage removal.

A *window* is a fixed number of consecutive words in one document. It is a duplicate if the same words
occur earlier: in a document with a smaller id, or at a lower offset in the same one. Windows are encoded as
*ranges*: ``size`` consecutive windows of ``doc_id``, the first of which starts at word ``start``. Very long
texts are split deterministically into chunks that overlap by one word less than a window.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow import compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, collect_list, lead, row_number, struct

from gridlens.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    find_equal_runs,
    map_text_slices,
    iter_text_slices,
    iter_word_chunks,
)
from gridlens.llm.corpus import deduplicate_by_doc_id, texts
from gridlens.llm.words import Words
from gridlens.operators.arrow import (
    Batches,
    Columns,
    coalesce_batches,
    map_partitions,
    column_to_numpy,
)

# Number of ranges a task compares locally before the shuffle.
RANGE_BATCH_ROWS = 2**19

# Returns the keyed ranges of a document chunk for a given window width.
RangeKeyExtractor = Callable[[pa.RecordBatch, int], Columns]


def partition_texts_by_id(docs: DataFrame) -> DataFrame:
    """Repartition and deduplicate texts by ``doc_id``. Later joins in the same query reuse this shuffle."""
    return deduplicate_by_doc_id(texts(docs).repartition("doc_id"))


def map_range_batches(
    docs: DataFrame,
    extract_ranges: RangeKeyExtractor,
    width: int,
    names: Sequence[str],
    compare: Callable[[Columns], Columns],
    extra_schema: str,
) -> DataFrame:
    """Apply ``compare`` to each partition's batches of ranges, sorted by the key columns ``names``, then position.

    ``compare`` must return the ranges with the additional columns in ``extra_schema``.
    """

    def process_partition(batches: Batches) -> Iterator[Columns]:
        keyed_ranges = (
            pa.record_batch(extract_ranges(chunk, width))
            for chunk in iter_word_chunks(iter_text_slices(batches), width - 1)
        )
        for batch in coalesce_batches(keyed_ranges, RANGE_BATCH_ROWS):
            sorted_batch = batch.combine_chunks().sort_by(
                [(key, "ascending") for key in (*names, "doc_id", "start")]
            )
            yield compare(
                {
                    name: column_to_numpy(sorted_batch, name)
                    for name in sorted_batch.column_names
                }
            )

    key_schema = ", ".join(f"{name} long" for name in names)
    return map_partitions(
        docs,
        process_partition,
        f"{key_schema}, doc_id long, start int, size int, {extra_schema}",
    )


def equals_previous(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that equal the previous row in every column."""
    equal = np.zeros(len(columns[0]), dtype=bool)
    equal[1:] = np.logical_and.reduce([column[1:] == column[:-1] for column in columns])
    return equal


def flag_duplicate_ranges(
    docs: DataFrame,
    extract_ranges: RangeKeyExtractor,
    width: int,
    names: Sequence[str],
    extra_schema: str,
) -> DataFrame:
    """Flag ranges whose key also occurs in an earlier range (``earlier``) or in any other range (``shares``).

    ``extract_ranges`` returns the ranges with the key columns ``names`` and the columns in ``extra_schema``.
    Only a key's first occurrence in each batch is shuffled to that key's partition, which avoids hot keys.
    """
    compare = partial(_compare_locally, names=names)
    ranges = map_range_batches(
        docs,
        extract_ranges,
        width,
        names,
        compare,
        f"{extra_schema}, earlier boolean, shares boolean",
    )
    key_window = Window.partitionBy(*names).orderBy("doc_id", "start")
    has_earlier = col("earlier") | (row_number().over(key_window) > 1)
    shares_key = (
        col("shares") | has_earlier | lead("doc_id").over(key_window).isNotNull()
    )
    return ranges.withColumns({"earlier": has_earlier, "shares": shares_key}).drop(
        *names
    )


def with_ranges(docs: DataFrame, ranges: DataFrame, how: str = "inner") -> DataFrame:
    """Add each document's ``ranges`` as an array column. Its size is bounded by the document length."""
    range_struct = struct(*[name for name in ranges.columns if name != "doc_id"])
    ranges_by_doc = (
        ranges.repartition("doc_id")
        .groupBy("doc_id")
        .agg(collect_list(range_struct).alias("ranges"))
    )
    return docs.join(ranges_by_doc, "doc_id", how)


def read_ranges(
    chunk: pa.RecordBatch, words: Words, width: int
) -> dict[str, np.ndarray]:
    """Return the fields of ``ranges`` clipped to the chunk, with ``start`` as a word offset across all its texts."""
    flat_ranges = chunk["ranges"].flatten()
    fields = {
        field.name: flat_ranges.field(field.name).to_numpy(zero_copy_only=False)
        for field in flat_ranges.type
    }
    text_idx = np.repeat(
        np.arange(len(chunk)), pc.list_value_length(chunk["ranges"]).fill_null(0)
    )
    start = fields["start"] - column_to_numpy(chunk, "first_word")[text_idx]
    start, end = np.maximum(start, 0), np.minimum(
        start + fields["size"], words.counts[text_idx] - width + 1
    )
    fields |= {"start": start + words.bounds[text_idx], "size": end - start}
    return {name: values[end > start] for name, values in fields.items()}


def locate_words(chunk: pa.RecordBatch, words: Words, positions: np.ndarray) -> Columns:
    """Convert word positions in a chunk to a ``doc_id`` and a document-relative ``start``."""
    text_idx = words.text_at(positions)
    start = (
        positions
        - words.bounds[text_idx]
        + column_to_numpy(chunk, "first_word")[text_idx]
    )
    return {"doc_id": column_to_numpy(chunk, "doc_id")[text_idx], "start": start}


def spans_to_mask(length: int, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return a mask of the positions covered by any of the given spans."""
    deltas = np.bincount(starts, minlength=length + 1) - np.bincount(
        starts + sizes, minlength=length + 1
    )
    return np.cumsum(deltas[:length]) > 0


def mask_to_spans(
    mask: np.ndarray, group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return starts and sizes of the maximal masked spans within each group. Inverse of :func:`spans_to_mask`."""
    starts, sizes = find_equal_runs(np.where(mask, group_ids, -1))
    return starts[mask[starts]], sizes[mask[starts]]


def remove_windows(
    docs: DataFrame, duplicate_ranges: DataFrame, width: int
) -> DataFrame:
    """Remove the words covered by ``duplicate_ranges`` from each document.

    Returns ``doc_id``, ``n_words``, ``n_removed``, ``removed`` (spans as word offset and word
    count) and ``text``: the remaining words, joined by single spaces.
    """
    return map_text_slices(
        with_ranges(
            docs,
            duplicate_ranges.selectExpr(
                "doc_id", "start", f"size + {width - 1} AS size"
            ),
            "left",
        ),
        _remove_word_ranges,
        "doc_id long, n_words long, n_removed long, removed array<struct<start: long, size: long>>, text binary",
    ).withColumn("text", col("text").cast("string"))


def _compare_locally(columns: Columns, names: Sequence[str]) -> Columns:
    has_earlier = equals_previous(*[columns[name] for name in names])
    # Use doc_id as the shuffle key for known duplicates to spread them evenly across partitions.
    shuffle_keys = {
        name: np.where(has_earlier, columns["doc_id"], columns[name].view(np.int64))
        for name in names
    }
    return (
        columns
        | shuffle_keys
        | {"earlier": has_earlier, "shares": has_earlier | np.roll(has_earlier, -1)}
    )


def _remove_word_ranges(batch: pa.RecordBatch) -> Columns:
    """Remove each text's ``ranges``, which here are measured in words rather than windows."""
    (n_words, n_kept_bytes), masks, kept_bytes = (
        np.zeros((2, len(batch)), dtype=np.int64),
        [],
        [],
    )
    for chunk in iter_word_chunks([batch], overlap=0):
        words = Words.of(chunk["text"])
        rows = column_to_numpy(chunk, "row")
        ranges = read_ranges(chunk, words, width=1)
        word_bytes = np.diff(words.edges)
        masks.append(spans_to_mask(len(words), ranges["start"], ranges["size"]))
        kept_bytes.append(words.data[np.repeat(~masks[-1], word_bytes)])
        n_words[rows] += words.counts
        n_kept_bytes[rows] += np.diff(
            lengths_to_offsets(word_bytes * ~masks[-1])[words.bounds]
        )

    text_idx = np.repeat(np.arange(len(batch), dtype=np.int32), n_words)
    starts, sizes = mask_to_spans(np.concatenate(masks), text_idx)
    removed_spans = pa.StructArray.from_arrays(
        [starts - lengths_to_offsets(n_words)[text_idx[starts]], sizes],
        ["start", "size"],
    )
    span_offsets = np.searchsorted(starts, lengths_to_offsets(n_words))
    return {
        "doc_id": batch["doc_id"],
        "n_words": n_words,
        "n_removed": np.diff(lengths_to_offsets(sizes)[span_offsets]),
        "removed": pa.ListArray.from_arrays(span_offsets, removed_spans),
        "text": pc.binary_slice(
            to_binary_array(
                np.concatenate(kept_bytes), lengths_to_offsets(n_kept_bytes)
            ),
            0,
            -1,
        ),
    }
