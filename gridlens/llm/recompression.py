"""Deduplicate passages by recompression (Jeż, "Recompression: a simple and powerful technique", 2016).

Rounds alternately compress runs of one symbol and pairs of a left and a right symbol, until each
text is a single symbol. A symbol's name is a hash of its parts, and a hash of its name makes it left or right.
All tasks therefore name symbols consistently without a shared dictionary, and identical passages get
identical symbols except near their boundaries. Two kinds of symbol are then compared across the corpus:

- Long symbols: if one also occurs earlier, all its windows are duplicates.
- Anchors: a window's anchor is a symbol fully determined by the window's own words. Identical windows have
  the same anchor, so a window whose anchor occurs only once is not a duplicate.

Each symbol is shuffled with its *context*: a second, independent hash of all the windows it represents.
An earlier symbol with the same name and context confirms all of them as duplicates at once. Windows are
compared individually, by 128-bit fingerprint, only when an anchor has several contexts, such as at the
boundary of a shared passage.
"""

import math
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lit

from gridlens.llm.batches import find_equal_runs
from gridlens.llm.repeats import (
    flag_duplicate_ranges,
    spans_to_mask,
    equals_previous,
    locate_words,
    map_range_batches,
    read_ranges,
    mask_to_spans,
    remove_windows,
    partition_texts_by_id,
    with_ranges,
)
from gridlens.llm.words import Words, combine, sliding_reduce
from gridlens.operators.arrow import Columns

# Minimum length of a long symbol, in window widths.
LONG_SYMBOL_WIDTHS = 3
# An anchor depends on at least this fraction of a window's words, so chance matches are rare.
ANCHOR_FRACTION = 0.35
NO_ANCHOR = np.uint64(2**63)


def remove_repeated_windows(docs: DataFrame, width: int = 20) -> DataFrame:
    """Remove every word in a window of ``width`` words that also starts earlier in the corpus.

    Earlier means a smaller ``doc_id``, or a smaller offset in the same document. Words are compared without
    normalization, and all windows are evaluated against the original input. For the output schema, see
    :func:`gridlens.llm.repeats.remove_windows`.

    Nothing is removed from null, empty or short texts, and texts of any length are searched in full. Rows with
    a null id are dropped. Rows with the same id are deduplicated, keeping the text that sorts last. Other columns
    are ignored. Empty input gives empty output.
    """
    docs = partition_texts_by_id(docs)
    candidates = (
        _compare_symbols(docs, width)
        .filter("proven OR doubtful")
        .select("doc_id", "start", "size", "proven")
    )
    windows = flag_duplicate_ranges(
        with_ranges(docs, candidates),
        _find_candidate_windows,
        width,
        ["high", "low"],
        "proven boolean",
    )
    return remove_windows(docs, windows.filter("proven OR earlier"), width)


@dataclass(frozen=True)
class Symbols:
    """Symbols that each represent the words in ``[start, end)``.

    ``[since, until)`` is the dependency span: wherever those words recur, they produce the same symbol.
    """

    name: np.ndarray
    start: np.ndarray
    end: np.ndarray
    since: np.ndarray
    until: np.ndarray

    def __getitem__(self, index: np.ndarray) -> "Symbols":
        return Symbols(
            self.name[index],
            self.start[index],
            self.end[index],
            self.since[index],
            self.until[index],
        )

    def merge(
        self, merge_mask: np.ndarray, lookahead: np.ndarray, lookbehind: np.ndarray
    ) -> tuple["Symbols", "Symbols"]:
        """Apply one merge round and return all resulting symbols, plus the newly created subset.

        Each argument is a mask over the boundaries between adjacent symbols. ``merge_mask`` marks where to merge.
        ``lookahead`` and ``lookbehind`` mark where the left or right symbol, respectively, needs its neighbour to decide.
        """
        since = self.since.copy()
        until = self.until.copy()
        lookahead_idx = np.flatnonzero(lookahead)
        lookbehind_idx = np.flatnonzero(lookbehind)
        for dependent, neighbour in (
            (lookahead_idx, lookahead_idx + 1),
            (lookbehind_idx + 1, lookbehind_idx),
        ):
            since[dependent] = np.minimum(since[dependent], self.since[neighbour])
            until[dependent] = np.maximum(until[dependent], self.until[neighbour])

        heads = np.flatnonzero(np.concatenate([[True], ~merge_mask]))
        merged = Symbols(self.name, self.start, self.end, since, until)[heads]
        tails = np.flatnonzero(merge_mask) + 1
        group_ids = tails - np.arange(1, len(tails) + 1)
        np.minimum.at(merged.since, group_ids, since[tails])
        np.maximum.at(merged.until, group_ids, until[tails])
        run_starts, n_tails = find_equal_runs(group_ids)
        new_idx = group_ids[run_starts]
        last_idx = tails[run_starts + n_tails - 1]
        merged.end[new_idx] = self.end[last_idx]
        merged.name[new_idx] = combine(
            merged.name[new_idx], self.name[last_idx] + n_tails.astype(np.uint64)
        )
        return merged, merged[new_idx]


def recompress(tokens: np.ndarray, offsets: np.ndarray) -> Symbols:
    """Return all run and pair symbols in creation order, given word hashes and the ``offsets`` of each text."""
    same_text = np.ones(len(tokens) + 1, dtype=bool)
    same_text[offsets] = False
    positions = np.arange(len(tokens), dtype=np.int32)
    symbols = Symbols(tokens, positions, positions + 1, positions - 1, positions + 2)
    created = [symbols[positions[:0]]]
    while len(symbols.name) > np.count_nonzero(np.diff(offsets)):
        # One word across the boundary is enough to rule out a run, unless the neighbour has the same first or last word.
        first_token = tokens[symbols.start]
        last_token = tokens[symbols.end - 1]
        in_run = (symbols.name[:-1] == symbols.name[1:]) & same_text[symbols.start[1:]]
        symbols, runs = symbols.merge(
            in_run,
            first_token[:-1] == first_token[1:],
            last_token[:-1] == last_token[1:],
        )

        is_left = combine(combine(symbols.name, len(created)), 0) < 2**63
        in_pair = is_left[:-1] & ~is_left[1:] & same_text[symbols.start[1:]]
        symbols, pairs = symbols.merge(in_pair, is_left[:-1], ~is_left[1:])
        created += [runs, pairs]
    return Symbols(
        *[
            np.concatenate([getattr(part, field.name) for part in created])
            for field in fields(Symbols)
        ]
    )


def _compare_symbols(docs: DataFrame, width: int) -> DataFrame:
    """Flag each symbol's window range as ``proven`` if it has an earlier match, or ``doubtful`` if contexts differ."""
    symbols = map_range_batches(
        docs,
        _select_candidate_symbols,
        width,
        ["name", "context"],
        _compare_symbols_in_batch,
        "proven boolean, doubtful boolean",
    )
    ordered_window = Window.partitionBy("name").orderBy("context", "doc_id", "start")
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_duplicate = coalesce(
        lag("context").over(ordered_window) == col("context"), lit(False)
    )
    contexts_differ = F.min("context").over(unbounded_window) != F.max("context").over(
        unbounded_window
    )
    return symbols.withColumns(
        {
            "proven": col("proven") | is_duplicate,
            "doubtful": F.max("doubtful").over(unbounded_window) | contexts_differ,
        }
    )


def _compare_symbols_in_batch(symbols: Columns) -> Columns:
    """Resolve all but the first symbol of each name locally. Only the first is shuffled by name, avoiding hot keys."""
    is_resolved = equals_previous(symbols["name"])
    is_duplicate = equals_previous(symbols["name"], symbols["context"])
    run_starts, run_lengths = find_equal_runs(symbols["name"])
    contexts_differ = (
        symbols["context"][run_starts]
        != symbols["context"][run_starts + run_lengths - 1]
    )
    return symbols | {
        "name": np.where(
            is_resolved, symbols["doc_id"], symbols["name"].view(np.int64)
        ),
        "context": pa.array(symbols["context"].view(np.int64), mask=is_resolved),
        "proven": is_duplicate,
        "doubtful": symbols["doubtful"] | np.repeat(contexts_differ, run_lengths),
    }


def _select_candidate_symbols(batch: pa.RecordBatch, width: int) -> Columns:
    """Return the anchors and long symbols of a batch, each with the range of windows it represents.

    The few windows with no suitable anchor, such as those within long runs, are flagged ``doubtful`` immediately.
    """
    words = Words.of(batch["text"])
    tokens = words.hashes()
    min_span = math.ceil(ANCHOR_FRACTION * width)
    symbols = recompress(tokens, words.bounds)
    long_symbols = symbols[
        np.flatnonzero(symbols.end - symbols.start >= LONG_SYMBOL_WIDTHS * width)
    ]
    span = symbols.until - symbols.since
    in_bounds = (symbols.since >= 0) & (symbols.until <= len(words))
    candidates = symbols[
        np.flatnonzero(in_bounds & (span >= min_span) & (span <= width))
    ]
    # An anchor's name also hashes the leading words of the symbol's dependency span.
    anchor_names = np.append(
        combine(candidates.name, sliding_reduce(tokens, min_span)[candidates.since]),
        NO_ANCHOR,
    )

    text_idx, window_starts = words.windows(width)
    anchor_idx = _choose_anchors(candidates, len(words), width)[window_starts]
    run_starts, sizes = find_equal_runs(
        np.where(anchor_idx < 0, -1 - text_idx, anchor_idx)
    )
    starts = np.concatenate([window_starts[run_starts], long_symbols.start])
    sizes = np.concatenate([sizes, long_symbols.end - long_symbols.start - width + 1])
    hash_sums = np.pad(np.cumsum(sliding_reduce(tokens, width)), (1, 0))
    return locate_words(batch, words, starts) | {
        "name": np.concatenate(
            [anchor_names[anchor_idx[run_starts]], long_symbols.name]
        ),
        "context": hash_sums[starts + sizes] - hash_sums[starts],
        "size": sizes,
        "doubtful": np.pad(anchor_idx[run_starts] < 0, (0, len(long_symbols.name))),
    }


def _choose_anchors(symbols: Symbols, n_words: int, width: int) -> np.ndarray:
    """For each window start, return the index of a symbol whose dependency span lies within the window, or -1.

    The symbol with the shortest span is chosen, since it can anchor the most windows.
    """
    # Break ties by the name's high bits, then by the index, which is stored in the rank's low 32 bits.
    slack = (width - symbols.until + symbols.since).astype(np.uint64)
    ranks = (
        slack << 48
        | symbols.name >> 48 << 32
        | np.arange(1, len(slack) + 1, dtype=np.uint64)
    )
    # Sparse table: row k holds the maximum rank for 2 ** k consecutive windows, so two entries cover any range.
    sparse_table = np.zeros((width.bit_length(), n_words), dtype=np.uint64)
    range_start = np.maximum(symbols.until - width, 0)
    range_end = symbols.since + 1
    levels = np.log2(range_end - range_start).astype(np.int64)
    for start in (range_start, range_end - (1 << levels)):
        np.maximum.at(sparse_table.ravel(), levels * n_words + start, ranks)
    for level in range(len(sparse_table) - 1, 0, -1):
        half = 2 ** (level - 1)
        parent_row = sparse_table[level]
        child_row = sparse_table[level - 1]
        np.maximum(child_row, parent_row, out=child_row)
        np.maximum(child_row[half:], parent_row[:-half], out=child_row[half:])
    return (sparse_table[0] & 0xFFFFFFFF).astype(np.int64) - 1


def _find_candidate_windows(batch: pa.RecordBatch, width: int) -> Columns:
    """Return the confirmed (``proven``) duplicate ranges, plus one row for each unconfirmed candidate window."""
    words = Words.of(batch["text"])
    ranges = read_ranges(batch, words, width)
    is_confirmed = spans_to_mask(
        len(words), ranges["start"][ranges["proven"]], ranges["size"][ranges["proven"]]
    )
    unconfirmed_starts = np.flatnonzero(
        spans_to_mask(len(words), ranges["start"], ranges["size"]) & ~is_confirmed
    )
    confirmed_starts, confirmed_sizes = mask_to_spans(
        is_confirmed, np.repeat(np.arange(len(batch)), words.counts)
    )
    starts = np.concatenate([unconfirmed_starts, confirmed_starts])
    digests = b"".join(
        map(xxhash.xxh3_128_digest, words.phrases(starts, starts + width))
    )
    high, low = np.frombuffer(digests, "<u8").reshape(-1, 2).T
    sizes = np.concatenate([np.ones_like(unconfirmed_starts), confirmed_sizes])
    return locate_words(batch, words, starts) | {
        "high": high,
        "low": low,
        "size": sizes,
        "proven": is_confirmed[starts],
    }
