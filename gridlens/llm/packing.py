"""Pack document chunks into training sequences using hierarchical best-fit bin packing.

Each leaf packs a hash partition of the chunks. Nearly full bins are final. Underfull bins move
up a level and become the items of the next best-fit round. Each level has fewer nodes than the one
below, unless too many bins remain. Packing stops at a single node, or once a round stops saving sequences.
"""

import math
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyarrow import compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    sort_array,
    struct,
)

from gridlens.llm.batches import lengths_to_offsets
from gridlens.llm.best_fit import best_fit_decreasing
from gridlens.operators.arrow import Columns, map_groups, scalar, column_to_numpy
from gridlens.runtime import materialize

FAN_IN = 16
FULL_BIN_THRESHOLD = 0.998
# Stop once a round eliminates less than this fraction of its input sequences.
MIN_SAVING_RATIO = 1e-4


def pack_chunks(chunks: DataFrame, capacity: int, leaf_pieces: int = 4096) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and a contiguous ``offset``, using few sequences of size ``capacity``.

    ``chunks`` has ``doc_id``, ``piece`` and a positive ``length``, as returned by
    :func:`gridlens.llm.tokens.tokenize_and_chunk`. Other columns pass through, except that the two output columns
    are overwritten. A leaf gets about ``leaf_pieces`` chunks, and other nodes up to roughly ``FAN_IN`` times as many.
    Every chunk is packed, including duplicates, and ties on length are broken by id. Empty input gives empty output.
    """
    input_rows = materialize(
        chunks.drop("sequence_id", "offset").select(struct("*").alias("row"))
    )
    n_nodes = max(1, -(-input_rows.count() // leaf_pieces))
    nodes_below = 0
    n_input_bins = math.inf
    pending = input_rows.selectExpr(
        "row", "xxhash64(row.doc_id, row.piece) AS draw", "0L AS sequence_id"
    )
    schema = (
        f"{input_rows.schema.toDDL()}, sequence_id long, offset long, is_final boolean"
    )
    finalized = []
    while True:
        pack = partial(_pack_node, capacity=capacity, nodes_below=nodes_below)
        level = materialize(
            map_groups(
                pending.withColumn("node", pmod("draw", n_nodes)),
                ["node"],
                pack,
                schema,
            )
        )
        n_bins, n_underfull, n_pending_chunks = level.selectExpr(
            "count_if(offset = 0)",
            "count_if(offset = 0 AND NOT is_final)",
            "count_if(NOT is_final)",
        ).first()
        if (
            n_nodes == 1
            or n_underfull < 2
            or n_bins > (1 - MIN_SAVING_RATIO) * n_input_bins
        ):
            break
        finalized.append(level.filter("is_final"))
        pending = level.filter("NOT is_final").selectExpr(
            "row", "xxhash64(sequence_id) AS draw", "sequence_id"
        )
        nodes_below = nodes_below + n_nodes
        n_input_bins = n_underfull
        n_nodes = math.ceil(max(n_nodes, n_pending_chunks / leaf_pieces) / FAN_IN)
    return reduce(lambda acc, df: acc.union(df), finalized, level).select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: the concatenated ``ids``, and its chunks' ``doc_ids`` and ``lengths`` in order."""
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    ).alias("members")
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select(
            "sequence_id",
            aggregate("members.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("members.doc_id").alias("doc_ids"),
            col("members.length").alias("lengths"),
        )
    )


def _pack_node(group: pa.Table, capacity: int, nodes_below: int) -> Columns:
    sort_keys = [
        (name, "ascending")
        for name in ("row.doc_id", "row.piece", "row.length", "sequence_id")
    ]
    group = group.take(pc.sort_indices(group.flatten(), sort_keys))
    lengths = column_to_numpy(group.flatten(), "row.length")
    bin_ids = _assign_bins(lengths, capacity)
    if nodes_below:
        _, input_bin_ids = np.unique(
            column_to_numpy(group, "sequence_id"), return_inverse=True
        )
        merged_bin_ids = _assign_bins(_sum_by_group(input_bin_ids, lengths), capacity)[
            input_bin_ids
        ]
        # Bins over half full can't be merged, so repack the individual chunks when that saves a sequence.
        bin_ids = merged_bin_ids if merged_bin_ids.max() <= bin_ids.max() else bin_ids

    bin_sizes = _sum_by_group(bin_ids, lengths)
    order = np.argsort(bin_ids, kind="stable")
    bin_ids = bin_ids[order]
    return {
        "row": group["row"].take(order),
        "sequence_id": (nodes_below + scalar(group, "node")) << 32 | bin_ids,
        "offset": lengths_to_offsets(lengths[order])[:-1]
        - lengths_to_offsets(bin_sizes)[bin_ids],
        "is_final": bin_sizes[bin_ids] >= FULL_BIN_THRESHOLD * capacity,
    }


def _assign_bins(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's bin id under best-fit decreasing."""
    distinct_sizes, counts = np.unique(sizes, return_counts=True)
    _, item_counts, bins = np.array(
        best_fit_decreasing(
            zip(distinct_sizes.tolist(), counts.tolist(), strict=True), capacity
        )
    ).T
    bin_ids = np.empty_like(sizes)
    bin_ids[np.argsort(-sizes, kind="stable")] = np.repeat(bins, item_counts)
    return bin_ids


def _sum_by_group(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    return np.bincount(group_ids, values).astype(np.int64)
