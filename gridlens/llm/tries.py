"""Assign node ids in a vocabulary's forward and reversed tries without building either on a single machine.

A node is a distinct prefix, and the words under it are contiguous in sorted order. Sampled *splitters*
range-partition the words, with one range per task. A prefix shared by two ranges is also a prefix of the splitter
between them, so only the splitters' small trie needs globally assigned ids. Each task assigns the rest locally.
Prefixes are never hashed, so ids cannot collide.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, reverse, substring, xxhash64

from gridlens.llm.batches import lengths_to_offsets, enumerate_segments
from gridlens.operators.arrow import (
    Batches,
    Columns,
    map_partitions,
    map_rows,
    scalar,
    column_to_numpy,
)
from gridlens.runtime import shuffle_partitions

ROOT = 0
SAMPLES_PER_RANGE = 32
# Splitters are truncated to this length to bound driver memory. The words themselves are never truncated.
SPLITTER_LETTERS = 128
# Each range's word and node ids start at a multiple of this value.
_IDS_PER_RANGE = 2**40
_ROWS_PER_BATCH = 10_000


class Path(NamedTuple):
    """A string and the node id of each of its non-empty prefixes."""

    spelling: str
    nodes: np.ndarray


def with_trie_nodes(words_df: DataFrame) -> DataFrame:
    """Add ``prefixes``, ``suffixes`` and ``word_id`` to a DataFrame of distinct ``word`` values.

    ``word_id`` increases in code-point order. Entry ``i`` of the two arrays is the node id of the word's first
    or last ``i`` characters. The arrays may end early once no other word shares the node. ``words_df`` is read
    twice, so it should be materialized.
    """
    directions_df = words_df.withColumns(
        {"forward": col("word"), "backward": reverse("word")}
    )
    n_ranges = shuffle_partitions(words_df.sparkSession)
    truncated_cols = [
        substring(name, 1, SPLITTER_LETTERS).alias(name)
        for name in ("forward", "backward")
    ]
    sample = (
        directions_df.select(*truncated_cols, xxhash64("word").alias("draw"))
        .orderBy("draw")
        .take(SAMPLES_PER_RANGE * n_ranges)
    )

    def select_splitters(direction: str) -> list[str]:
        return sorted({row[direction] for row in sample})[
            SAMPLES_PER_RANGE::SAMPLES_PER_RANGE
        ]

    suffixes_df = _assign_trie_ids(
        directions_df, "backward", select_splitters("backward"), "suffixes"
    ).drop("word_id")
    return _assign_trie_ids(
        suffixes_df, "forward", select_splitters("forward"), "prefixes"
    )


def _assign_trie_ids(
    df: DataFrame, spelling: str, splitters: list[str], name: str
) -> DataFrame:
    """Replace the column ``spelling`` with ``word_id`` and a column ``name`` holding its shared node ids."""
    boundaries = ["", *splitters, ""]
    node_ids, offsets = _assign_prefix_ids(boundaries)
    boundary_paths = list(map(Path, boundaries, np.split(node_ids, offsets[1:-1])))
    splitter_array = np.array(splitters, dtype=object)

    def find_range(batch: pa.RecordBatch) -> Columns:
        return {
            "range": np.searchsorted(
                splitter_array, column_to_numpy(batch, spelling), side="right"
            )
        }

    ranges_df = map_rows(df, df.columns, find_range, "range int", _ROWS_PER_BATCH)
    sorted_df = ranges_df.repartitionById(
        len(splitters) + 1, "range"
    ).sortWithinPartitions(spelling)
    passthrough_cols = df.drop(spelling).columns
    assign_ids = partial(
        _assign_range_ids,
        borders=boundary_paths,
        spelling=spelling,
        kept=passthrough_cols,
        name=name,
    )
    return map_partitions(
        sorted_df, assign_ids, f"word_id long, {name} array<long>", passthrough_cols
    )


def _assign_range_ids(
    batches: Batches,
    borders: Sequence[Path],
    spelling: str,
    kept: Sequence[str],
    name: str,
) -> Iterator[Columns]:
    """Assign word and node ids per batch, reusing the node ids of the preceding path and the upper splitter."""
    lower = None
    for batch in batches:
        if lower is None:
            range_id = scalar(batch, "range")
            lower = borders[range_id]
            upper = borders[range_id + 1]
            next_word_id = next_node_id = (range_id + 1) * _IDS_PER_RANGE
        words = [lower.spelling, *batch[spelling].to_pylist(), upper.spelling]
        local_ids, offsets = _assign_prefix_ids(words)
        global_ids = next_node_id + np.arange(len(local_ids) + 1)
        global_ids[local_ids[: offsets[1]]], global_ids[local_ids[offsets[-2] :]] = (
            lower.nodes,
            upper.nodes,
        )

        is_shared = np.bincount(local_ids)[local_ids] > 1
        last_word = slice(offsets[-3], offsets[-2])
        # The next batch may share any prefix of the last word.
        is_shared[last_word] = True
        starts = lengths_to_offsets(is_shared)[offsets]
        node_ids = np.insert(global_ids[local_ids[is_shared]], starts[:-1], ROOT)
        paths = pa.ListArray.from_arrays(starts + np.arange(len(starts)), node_ids)[
            1:-1
        ]
        yield {column: batch[column] for column in kept} | {
            "word_id": next_word_id + np.arange(len(batch)),
            name: paths,
        }

        lower = Path(words[-2], global_ids[local_ids[last_word]])
        next_word_id = next_word_id + len(batch)
        next_node_id = next_node_id + len(global_ids)


def _assign_prefix_ids(sorted_words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the 1-based node id of the prefix ending at each character, and the word offsets."""
    lengths = np.fromiter(map(len, sorted_words), np.int64)
    code_points = np.frombuffer("".join(sorted_words).encode("utf-32-le"), "<u4")
    (word_idx, depth), offsets = enumerate_segments(lengths), lengths_to_offsets(
        lengths
    )
    prev_length = np.pad(lengths, (1, 0))[word_idx]
    n_mismatches = lengths_to_offsets(
        (depth >= prev_length)
        | (code_points != code_points[np.arange(len(code_points)) - prev_length])
    )
    # All of a word's nodes are new from its first mismatch with the previous word onwards.
    is_new = n_mismatches[1:] > n_mismatches[offsets[word_idx]]
    level_order = np.argsort(depth, kind="stable")
    node_ids = np.empty(len(code_points), dtype=np.int64)
    node_ids[level_order] = np.cumsum(is_new[level_order])
    return node_ids, offsets
