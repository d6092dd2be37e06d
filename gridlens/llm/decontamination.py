"""Benchmark decontamination: detect benchmark items in documents using MinHash containment search.

An item's sketch is the ``k`` smallest hashes of its shingles. The fraction of them found in a document
estimates containment, regardless of document length. Items are bucketed by size, and each bucket's
``k`` exceeds the number of missing shingles allowed for its largest item, so there are no false
negatives. An item shorter than the shingle width is treated as a single shingle, and documents are
also shingled at each such width. Candidate pairs are then verified against their full shingle sets.
"""

import unicodedata
from collections.abc import Callable, Iterable
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow import compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    ceil,
    col,
    explode,
    expr,
    floor,
    least,
    log2,
    make_valid_utf8,
    row_number,
    xxhash64,
)

from gridlens.llm.batches import lengths_to_offsets, enumerate_segments, map_text_slices
from gridlens.llm.corpus import texts
from gridlens.llm.salting import salted_join
from gridlens.llm.words import Words, combine, hash_values, sliding_reduce
from gridlens.operators.arrow import Columns, column_to_numpy
from gridlens.runtime import materialize

# The shingle prefilter bitmap uses roughly this many bits per sketch value, capped at 32 MiB.
PREFILTER_BITS_PER_VALUE = 4096
MAX_PREFILTER_BITS = 2**28
# Unicode punctuation, plus the backtick used to quote code.
PUNCTUATION = "`" + "".join(
    char for char in map(chr, range(2**16)) if unicodedata.category(char)[0] == "P"
)

# Returns the row index, hash and width (in words) of every shingle in a batch.
Shingler = Callable[[pa.RecordBatch], np.ndarray]


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """Return the ``doc_id`` and ``item_id`` pairs whose ``containment`` is at least ``threshold``.

    Containment is the fraction of the item's distinct shingles that occur in the document. Shingles are
    n-grams of ``shingle_words`` words (or the whole item, if shorter), compared by 64-bit hash. ASCII letters are
    lowercased, and punctuation is stripped from both ends of each word. ``benchmark`` has ``item_id`` and ``text``.
    Items with identical text are searched once but reported separately. Items with a null id are reported as null.

    Texts with no words, including null and empty ones, never match on either side. Documents are never
    truncated, and those with a null id are dropped. For duplicate document or item ids, the highest containment
    is returned. Other columns are ignored. If either input is empty, the result is empty.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1.")
    docs = texts(docs).withColumn("text", make_valid_utf8("text"))
    benchmark_rows = benchmark.filter("text IS NOT NULL").select(
        col("item_id").cast("long"),
        xxhash64("text").alias("item"),
        make_valid_utf8("text").alias("text"),
    )
    item_shingler = partial(
        _extract_shingles,
        widths=[shingle_words],
        whole_if_shorter=range(1, shingle_words),
    )
    items = materialize(
        _with_shingle_sets(
            benchmark_rows.select("item", "text").distinct(), item_shingler
        )
    )
    sketches = materialize(_build_sketches(items, threshold))
    widths = [
        row.width
        for row in items.select("width").filter("width > 0").distinct().collect()
    ]
    doc_shingler = partial(_extract_shingles, widths=widths)

    bitmap = docs.sparkSession.sparkContext.broadcast(_build_prefilter_bitmap(sketches))
    prefiltered = map_text_slices(
        docs,
        partial(_prefilter_shingles, shingler=doc_shingler, bitmap=bitmap),
        "doc_id long, hash long",
    )
    hits = salted_join(materialize(prefiltered), sketches, "hash", deal_by="doc_id")
    candidates = materialize(
        hits.groupBy("doc_id", "item", "needed").count().filter("count >= needed")
    )

    candidate_docs = _with_shingle_sets(
        docs.join(candidates, "doc_id", "semi"), doc_shingler
    ).selectExpr("doc_id", "shingles AS found")
    pairs = salted_join(candidates, items, "item", deal_by="doc_id").join(
        candidate_docs, "doc_id"
    )
    containment = (
        F.size(array_intersect("found", "shingles")) / F.size("shingles")
    ).alias("containment")
    verified = materialize(pairs.select("doc_id", "item", containment)).filter(
        col("containment") >= threshold
    )
    with_item_ids = salted_join(
        verified, benchmark_rows.drop("text").distinct(), "item", deal_by="doc_id"
    )
    return with_item_ids.groupBy("doc_id", "item_id").agg(
        F.max("containment").alias("containment")
    )


def _extract_shingles(
    batch: pa.RecordBatch, widths: Iterable[int], whole_if_shorter: Iterable[int] = ()
) -> np.ndarray:
    """Extract shingles of the given ``widths``, plus one per text whose word count is in ``whole_if_shorter``."""
    words = Words.of(batch["text"], fold_case=True)
    vocab, vocab_indices = words.vocabulary()
    stripped = pc.utf8_trim(vocab.cast(pa.large_string()), PUNCTUATION).cast(
        pa.large_binary()
    )
    is_word = pc.binary_length(stripped).to_numpy()[vocab_indices] > 0
    tokens = hash_values(stripped.to_numpy(zero_copy_only=False), 0)[
        vocab_indices[is_word]
    ]
    offsets = lengths_to_offsets(is_word)[words.bounds]

    counts_by_width = {
        width: (np.diff(offsets) == width).astype(int) for width in whole_if_shorter
    }
    counts_by_width |= {
        width: np.maximum(np.diff(offsets) - width + 1, 0) for width in widths
    }
    chunks = [np.empty((3, 0), dtype=np.int64)]
    for width, shingle_counts in counts_by_width.items():
        rows, positions = enumerate_segments(shingle_counts)
        hashes = combine(
            sliding_reduce(tokens, width)[offsets[rows] + positions], width
        ).view(np.int64)
        chunks.append([rows, hashes, np.full_like(rows, width)])
    return np.hstack(chunks)


def _with_shingle_sets(df: DataFrame, shingler: Shingler) -> DataFrame:
    """Replace the ``text`` column with its distinct ``shingles`` and their maximum ``width``."""
    passthrough_schema = df.drop("text").schema

    def shingle_batch(batch: pa.RecordBatch) -> Columns:
        rows, hashes, widths = shingler(batch)
        offsets = lengths_to_offsets(np.bincount(rows, minlength=len(batch)))
        max_widths = np.zeros(len(batch), dtype=np.int64)
        np.maximum.at(max_widths, rows, widths)
        shingles = pa.ListArray.from_arrays(
            offsets, hashes[np.argsort(rows, kind="stable")]
        )
        return {name: batch[name] for name in passthrough_schema.names} | {
            "shingles": shingles,
            "width": max_widths,
        }

    shingled = map_text_slices(
        df,
        shingle_batch,
        f"{passthrough_schema.toDDL()}, shingles array<long>, width int",
    )
    return shingled.withColumn("shingles", array_distinct("shingles"))


def _build_sketches(items: DataFrame, threshold: float) -> DataFrame:
    """Return one row per ``item`` and sketch ``hash``, with the number of matches ``needed`` to reach the threshold."""

    def max_missing(size: Column) -> Column:
        return least(floor(size * (1 - threshold) + 1e-6), size - 1)

    shingles = items.select(
        "item", F.size("shingles").alias("size"), explode("shingles").alias("hash")
    )
    # Rank frequent shingles last: they would pair every item that shares them with every document containing them.
    rank_window = Window.partitionBy("item").orderBy("count", "hash")
    with_counts = salted_join(
        shingles, shingles.groupBy("hash").count(), "hash", deal_by="item"
    )
    bucket_max_size = F.pow(2, ceil(log2("size"))).cast("long")
    k = least(max_missing(bucket_max_size) + 2, col("size"))
    sketches = with_counts.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= k
    )
    return sketches.select(
        "hash", "item", (k - max_missing(col("size"))).alias("needed")
    )


def _build_prefilter_bitmap(sketches: DataFrame) -> np.ndarray:
    """Build a bitmap of sketch hashes, indexed by their low bits and stored in a power-of-two number of 64-bit words."""
    n_bits = min(
        2 ** (PREFILTER_BITS_PER_VALUE * (sketches.count() + 1)).bit_length(),
        MAX_PREFILTER_BITS,
    )
    by_word = sketches.groupBy(
        expr(f"shiftright(hash & {n_bits - 1}, 6)").alias("word")
    )
    nonzero_words = by_word.agg(
        expr("bit_or(shiftleft(1L, int(hash & 63)))").alias("bits")
    ).toArrow()
    bitmap = np.zeros(n_bits // 64, dtype=np.int64)
    bitmap[column_to_numpy(nonzero_words, "word")] = column_to_numpy(
        nonzero_words, "bits"
    )
    return bitmap


def _prefilter_shingles(
    batch: pa.RecordBatch, shingler: Shingler, bitmap: Broadcast
) -> Columns:
    """Return each document's distinct shingle hashes that pass the bitmap filter and so may be in a sketch."""
    rows, hashes, _ = shingler(batch)
    bitmap_words = bitmap.value[(hashes >> 6) & (len(bitmap.value) - 1)]
    hit_indices = np.flatnonzero((bitmap_words >> (hashes & 63)) & 1)
    doc_ids, hit_hashes = np.unique(
        [column_to_numpy(batch, "doc_id")[rows[hit_indices]], hashes[hit_indices]],
        axis=1,
    )
    return {"doc_id": doc_ids, "hash": hit_hashes}
