"""Near-duplicate clustering with SimHash and covering locality-sensitive hashing.

The masks follow Pagh, "Locality-sensitive Hashing without False Negatives" (2016): any two
fingerprints within the Hamming radius agree on all the bits of at least one mask.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, ceil, coalesce, count, explode, expr, lit

from gridlens.llm.batches import enumerate_segments, map_text_slices, iter_word_chunks
from gridlens.llm.corpus import texts
from gridlens.llm.salting import salted_join
from gridlens.llm.words import Words, hash_values
from gridlens.operators.arrow import (
    Batches,
    Columns,
    map_partitions,
    column_to_numpy,
    rebatch_by_key,
)
from gridlens.operators.components import (
    EDGE_SCHEMA,
    connected_components,
    union_components,
)
from gridlens.operators.joins import join_salted
from gridlens.runtime import materialize

FINGERPRINT_BITS = 64
SHINGLE_SEED = 42


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    chunk_rows: int = 2048,
) -> DataFrame:
    """Return each row's ``fingerprint`` and ``component_id``, the smallest ``doc_id`` in its connected component.

    Documents are connected when their fingerprints differ in at most ``max_distance`` bits. There are no false
    negatives: buckets with more than ``chunk_rows`` fingerprints are split into chunks and compared pairwise.

    Null, empty and blank texts have fingerprint zero and are clustered normally. Texts are never
    truncated. Rows with a null id are dropped, rows that share an id each produce an output row, and other
    columns are ignored. Empty input returns an empty result.
    """
    fingerprints = materialize(compute_fingerprints(docs, shingle_words))
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    tiles = (
        _assign_tiles(nodes, build_covering_masks(max_distance), chunk_rows)
        .repartition("tile")
        .sortWithinPartitions("tile")
    )
    roots = connected_components(
        map_partitions(
            tiles, partial(_find_spanning_edges, radius=max_distance), EDGE_SCHEMA
        )
    )
    clusters = nodes.join(roots, "node", "left").select(
        "fingerprint", coalesce("root", "node").alias("component_id")
    )
    return salted_join(fingerprints, clusters, "fingerprint", "doc_id").select(
        "doc_id", "fingerprint", "component_id"
    )


def compute_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Compute each row's SimHash as a signed long: the bits set in more than half of its shingle hashes.

    ASCII letters are lowercased first. Every occurrence of a shingle counts, and a text shorter than
    ``shingle_words`` is treated as a single shingle.
    """
    return map_text_slices(
        texts(docs),
        partial(_simhash, width=shingle_words),
        "doc_id long, fingerprint long",
    )


def build_covering_masks(radius: int) -> list[int]:
    """Build signed 64-bit masks such that any set of ``radius`` bits is excluded by at least one mask.

    Each bit has a non-zero code of ``radius + 1`` binary digits. Any ``radius`` codes have a non-zero
    vector orthogonal to them all, and that vector's mask excludes their bits.
    """
    vectors = range(1, 2 ** (radius + 1))
    codes = [vectors[bit % len(vectors)] for bit in range(FINGERPRINT_BITS)]
    masks = [
        sum(((code & v).bit_count() % 2) << bit for bit, code in enumerate(codes))
        for v in vectors
    ]
    return np.array(masks, dtype=np.uint64).view(np.int64).tolist()


def _simhash(batch: pa.RecordBatch, width: int) -> Columns:
    votes = np.zeros((len(batch), FINGERPRINT_BITS), dtype=np.int64)
    for chunk in iter_word_chunks([batch], width - 1):
        votes[column_to_numpy(chunk, "row")] += _count_votes(chunk, width)
    return {
        "doc_id": batch["doc_id"],
        "fingerprint": np.packbits(votes > 0, bitorder="little").view("<i8"),
    }


def _count_votes(batch: pa.RecordBatch, width: int) -> np.ndarray:
    """For each text and bit, return the number of shingle hashes with the bit set minus the number without."""
    words = Words.of(batch["text"], fold_case=True)
    n_shingles = np.maximum(words.counts - width + 1, words.counts > 0)
    text_idx, shingle_idx = enumerate_segments(n_shingles)
    starts = words.bounds[text_idx] + shingle_idx
    hashes = hash_values(
        words.phrases(starts, np.minimum(starts + width, words.bounds[text_idx + 1])),
        SHINGLE_SEED,
    )

    byte_to_bits = (np.arange(256)[:, None] >> np.arange(8)) & 1
    set_bit_counts = [
        np.bincount(text_idx * 256 + byte, minlength=len(batch) * 256).reshape(-1, 256)
        @ byte_to_bits
        for byte in hashes.astype("<u8").view(np.uint8).reshape(-1, 8).T
    ]
    return 2 * np.hstack(set_bit_counts) - n_shingles[:, None]


def _assign_tiles(
    fingerprints: DataFrame, masks: list[int], chunk_rows: int
) -> DataFrame:
    """Replicate fingerprints into tiles of bounded size, so that every pair in a bucket shares a tile."""
    masked = fingerprints.withColumn(
        "mask", explode(array(*[lit(mask).cast("long") for mask in masks]))
    )
    bucketed = masked.select(
        "node",
        "fingerprint",
        expr("xxhash64(mask, fingerprint & mask)").alias("bucket"),
    )
    chunk_counts = bucketed.groupBy("bucket").agg(
        ceil(count("*") / chunk_rows).alias("chunks")
    )
    with_counts = join_salted(
        bucketed,
        materialize(chunk_counts.filter("chunks > 1")),
        ["bucket"],
        "left",
        salt="node",
    )
    chunked = with_counts.fillna({"chunks": 1}).withColumn(
        "chunk", expr("pmod(xxhash64(node), chunks)")
    )
    return (
        chunked.withColumn("partner", expr("explode(sequence(0, chunks - 1))"))
        .filter("partner <> chunk OR chunks = 1")
        .selectExpr(
            "xxhash64(bucket, least(chunk, partner), greatest(chunk, partner)) AS tile",
            "node",
            "fingerprint",
        )
    )


def _find_spanning_edges(batches: Batches, radius: int) -> Iterator[Columns]:
    """Compare fingerprints within each tile and yield only the edges needed to connect each component."""
    for batch in rebatch_by_key(batches, "tile"):
        tile = column_to_numpy(batch, "tile")
        node = column_to_numpy(batch, "node")
        fingerprints = column_to_numpy(batch, "fingerprint").view(np.uint64)
        tile_end = np.searchsorted(tile, tile, side="right")
        roots = np.arange(len(tile))
        left = np.arange(len(tile))
        for offset in range(1, (tile_end - left).max()):
            left = left[left + offset < tile_end[left]]
            matches = left[
                np.bitwise_count(fingerprints[left] ^ fingerprints[left + offset])
                <= radius
            ]
            union_components(roots, matches, matches + offset)
        is_non_root = node[roots] != node
        yield {
            "node": np.maximum(node, node[roots])[is_non_root],
            "root": np.minimum(node, node[roots])[is_non_root],
        }
