"""Remove repeated passages with a sparse suffix array.

Only suffixes that start at a minimiser are indexed: in each window, the run of ``seed`` words with
the smallest hash. Identical windows have their minimiser at the same offset, so every duplicate is a pair
of indexed suffixes that match for some words to the right and for the rest of a window to the left.

A first pass drops suffixes whose seed is unique. The rest are truncated at the end of their windows
and sorted by seed hash, then by text. The longest common prefixes (LCP) of adjacent suffixes give
the matches to the right, and the LCPs of the reversed preceding words give the matches to the left.
Range partitioning uses only hashes and positions, so Spark's sample for the partition bounds contains no text.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    concat,
    row_number,
    substring_index,
    when,
    xxhash64,
)

from gridlens.llm.batches import find_equal_runs, map_word_chunks, iter_text_slices
from gridlens.llm.repeats import (
    flag_duplicate_ranges,
    locate_words,
    read_ranges,
    mask_to_spans,
    remove_windows,
    partition_texts_by_id,
    with_ranges,
)
from gridlens.llm.words import Words, sliding_reduce
from gridlens.operators.arrow import Batches, Columns, map_partitions, column_to_numpy


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 50, seed_words: int = 20
) -> DataFrame:
    """Remove every passage of at least ``min_words`` words that also starts earlier in the corpus.

    Earlier means a smaller ``doc_id``, or a lower offset in the same document, so the first occurrence
    is kept. ``seed_words`` only affects performance: shorter seeds index fewer suffixes, but more of them match
    by chance. See :func:`gridlens.llm.repeats.remove_windows` for the output columns.

    Nothing is removed from null, empty or short texts, and texts are never truncated. Rows with a null
    id are dropped. Rows that share an id are deduplicated, keeping the text that sorts last. Other columns
    are ignored. Empty input returns an empty result.
    """
    if not 0 < seed_words < min_words:
        raise ValueError("seed_words must be positive and less than min_words.")
    docs = partition_texts_by_id(docs)
    minimisers = flag_duplicate_ranges(
        docs,
        partial(_compute_minimisers, seed=seed_words),
        min_words,
        ["name"],
        "lead int",
    )
    candidates = with_ranges(
        docs, minimisers.filter("shares").select("doc_id", "start", "size", "lead")
    )
    extract_suffixes = partial(_extract_suffixes, width=min_words)
    suffixes = map_word_chunks(
        candidates,
        extract_suffixes,
        min_words - 1,
        "doc_id long, start int, lead int, left binary, suffix binary",
    )
    with_seed_hash = suffixes.withColumn(
        "seed", xxhash64(substring_index(col("suffix").cast("string"), " ", seed_words))
    )
    partitioned = with_seed_hash.repartitionByRange(
        "seed", xxhash64("suffix"), "doc_id", "start"
    )
    suffix_array = partitioned.sortWithinPartitions("seed", "suffix", "doc_id", "start")
    matches = map_partitions(
        suffix_array.select(
            "seed", "doc_id", "start", "lead", concat("left", "suffix").alias("text")
        ),
        partial(_match_adjacent_suffixes, width=min_words, seed=seed_words),
        "doc_id long, start int, size int, open_window binary",
    )
    is_known_duplicate = col("open_window").isNull()
    dedup_window = Window.partitionBy(
        "open_window", when(is_known_duplicate, col("doc_id"))
    ).orderBy("doc_id", "start")
    duplicate_ranges = matches.withColumn(
        "rank", row_number().over(dedup_window)
    ).filter(is_known_duplicate | (col("rank") > 1))
    return remove_windows(docs, duplicate_ranges, min_words)


def _compute_minimisers(batch: pa.RecordBatch, width: int, seed: int) -> Columns:
    """Return each minimiser's hash, the range of windows that select it, and its offset in that range (``lead``)."""
    words = Words.of(batch["text"])
    seed_hashes = sliding_reduce(words.hashes(), seed)
    # Pack the position into the low 32 bits so that hash ties resolve to the leftmost seed.
    packed = seed_hashes >> 32 << 32 | np.arange(len(seed_hashes), dtype=np.uint64)
    _, windows = words.windows(width)
    minimiser_pos = (
        sliding_reduce(packed, width - seed + 1, np.minimum)[windows] & 0xFFFFFFFF
    ).astype(np.int64)
    run_starts, sizes = find_equal_runs(minimiser_pos)
    starts = windows[run_starts]
    minimiser_pos = minimiser_pos[run_starts]
    return locate_words(batch, words, starts) | {
        "name": seed_hashes[minimiser_pos],
        "size": sizes,
        "lead": minimiser_pos - starts,
    }


def _extract_suffixes(batch: pa.RecordBatch, width: int) -> Columns:
    words = Words.of(batch["text"])
    ranges = read_ranges(batch, words, width)
    start = ranges["start"]
    suffix_start = ranges["start"] + ranges["lead"]
    # A trailing space after every word keeps suffixes with the same leading words adjacent in byte order.
    return locate_words(batch, words, start) | {
        "lead": ranges["lead"],
        "left": list(words.phrases(start, suffix_start, last_space=True)),
        "suffix": list(
            words.phrases(
                suffix_start, start + ranges["size"] + width - 1, last_space=True
            )
        ),
    }


def _match_adjacent_suffixes(
    batches: Batches, width: int, seed: int
) -> Iterator[Columns]:
    """Find the duplicate windows within each block of the suffix array.

    A block's first and last seeds may span other blocks, as very frequent seeds do. Their windows that
    are not local duplicates are emitted in full as ``open_window``, to be compared across blocks.
    """
    for block in iter_text_slices(batches):
        words = Words.of(block["text"])
        doc_id, start, left_length = (
            column_to_numpy(block, name) for name in ("doc_id", "start", "lead")
        )
        tokens = words.vocabulary()[1]
        suffix_start = words.bounds[:-1] + left_length
        suffix_length = words.counts - left_length
        right_lcp = _common_prefix_lengths(
            _gather_tokens(tokens, suffix_start, suffix_length, np.arange(width))
        )
        left_context = _gather_tokens(
            tokens, suffix_start - 1, left_length, -np.arange(width - seed)
        )
        left_order = np.argsort(left_context.view(f"S{left_context[0].nbytes}").ravel())
        left_lcp = _common_prefix_lengths(left_context[left_order])

        corpus_order = np.lexsort([start, doc_id])
        is_window, is_first = np.zeros((2, len(words)), dtype=bool)
        left_class = np.empty_like(left_order)
        for n_left in range(width - seed + 1):
            right_class = np.cumsum(right_lcp < width - n_left)
            left_class[left_order] = np.cumsum(left_lcp < n_left)
            rows = corpus_order[
                ((left_length >= n_left) & (suffix_length >= width - n_left))[
                    corpus_order
                ]
            ]
            _, first_idx = np.unique(
                right_class[rows] << 32 | left_class[rows], return_index=True
            )
            is_window[suffix_start[rows] - n_left] = True
            is_first[suffix_start[rows[first_idx]] - n_left] = True

        row_idx = np.repeat(np.arange(len(block)), words.counts)
        seed_hashes = column_to_numpy(block, "seed")
        unresolved = np.flatnonzero(
            is_first
            & ((seed_hashes == seed_hashes[0]) | (seed_hashes == seed_hashes[-1]))[
                row_idx
            ]
        )
        duplicate_starts, sizes = mask_to_spans(is_window & ~is_first, row_idx)
        positions = np.concatenate([unresolved, duplicate_starts])
        yield {
            "doc_id": doc_id[row_idx[positions]],
            "start": positions + (start - words.bounds[:-1])[row_idx[positions]],
            "size": np.concatenate([np.ones_like(unresolved), sizes]),
            "open_window": [
                *words.phrases(unresolved, unresolved + width),
                *[None] * len(duplicate_starts),
            ],
        }


def _gather_tokens(
    tokens: np.ndarray, starts: np.ndarray, lengths: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Gather one row of tokens at ``offsets`` from each start, padded with -1 beyond the row's length."""
    return np.where(
        np.abs(offsets) < lengths[:, None],
        tokens.take(starts[:, None] + offsets, mode="clip"),
        -1,
    )


def _common_prefix_lengths(rows: np.ndarray) -> np.ndarray:
    """Return the LCP array: the number of leading tokens each row shares with the previous row."""
    is_match = (rows[1:] == rows[:-1]) & (rows[1:] >= 0)
    return np.concatenate(
        [[0], np.logical_and.accumulate(is_match, axis=1).sum(axis=1)]
    )
