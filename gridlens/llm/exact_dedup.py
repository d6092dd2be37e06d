"""Sort-based exact deduplication on the full text.

Normalised texts are range-partitioned on sampled boundaries, Spark's external sort makes duplicates
adjacent, and adjacent rows are compared in full. The partition key includes the id, so a text with
millions of copies spans many partitions. Its partial groups are merged afterwards, using one row each.
"""

from collections.abc import Iterator
from typing import Literal

import numpy as np
import pyarrow as pa
from pyarrow import compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, desc, sha2, struct, substring, xxhash64

from gridlens.llm.batches import map_text_slices
from gridlens.llm.corpus import texts
from gridlens.operators.arrow import Batches, Columns, map_partitions, column_to_numpy
from gridlens.runtime import materialize

# Rows are sorted by content prefix, then hash, then full content. Partition boundaries need only the first two.
SPLITTER_BYTES = 16
_RUN_SCHEMA = "doc_id long, keep_id long, group_size long, kept boolean, text_sha256 string, seam long, content binary"


def find_exact_duplicates(
    docs: DataFrame, keep: Literal["smallest", "largest"] = "smallest"
) -> DataFrame:
    """Group rows by ASCII-lowercased text and mark the row to keep in each duplicate group.

    Returns ``doc_id``, ``keep_id`` (the smallest or largest id with that text), ``group_size``,
    ``kept`` and ``text_sha256``, the digest of the normalised text.

    Null text is treated as empty, and texts are never truncated. Fully duplicated rows all count towards
    the group size, but at most one is kept. Rows with a null id are dropped, and other columns are
    ignored. Empty input returns an empty result.
    """
    id_order, keep_agg = {
        "smallest": (asc("doc_id"), F.min),
        "largest": (desc("doc_id"), F.max),
    }[keep]
    normalised = map_text_slices(
        texts(docs), _normalise, "doc_id long, content binary"
    ).withColumns(
        {"head": substring("content", 1, SPLITTER_BYTES), "hash": xxhash64("content")}
    )
    sorted_docs = normalised.repartitionByRange(
        "head", "hash", id_order
    ).sortWithinPartitions("head", "hash", "content", id_order)
    with_digests = sorted_docs.select(
        "doc_id", "content", sha2("content", 256).alias("text_sha256")
    )
    rows = materialize(
        map_partitions(with_digests, _group_adjacent_duplicates, _RUN_SCHEMA)
    )

    boundary_runs = rows.filter("content IS NOT NULL")
    totals = boundary_runs.groupBy("content").agg(
        keep_agg(struct("keep_id", "seam")).alias("winner"),
        F.sum("group_size").alias("total"),
    )
    boundary_totals = (
        boundary_runs.select("content", "seam").join(totals, "content").drop("content")
    )
    merged = rows.join(boundary_totals, "seam").selectExpr(
        "doc_id",
        "winner.keep_id",
        "total AS group_size",
        "kept AND seam = winner.seam AS kept",
        "text_sha256",
    )
    return rows.filter("seam IS NULL").select(merged.columns).union(merged)


def _normalise(batch: pa.RecordBatch) -> Columns:
    return {"doc_id": batch["doc_id"], "content": pc.ascii_lower(batch["text"])}


def _group_adjacent_duplicates(batches: Batches) -> Iterator[Columns]:
    """Compute the duplicate-group columns for each run of identical content in each sorted batch.

    A batch's first and last runs may continue in another batch or partition. Their rows get a unique
    run id in ``seam``, and the first row of each retains its content for the later merge.
    """
    next_boundary_id = TaskContext.get().partitionId() << 32
    for batch in batches:
        content = batch["content"]
        is_run_start = np.concatenate(
            [
                [True],
                pc.not_equal(content[1:], content[:-1]).to_numpy(zero_copy_only=False),
            ]
        )
        run_ids = np.cumsum(is_run_start) - 1
        is_interior = (run_ids > 0) & (run_ids < run_ids[-1])
        yield {
            "doc_id": batch["doc_id"],
            "keep_id": column_to_numpy(batch, "doc_id")[is_run_start][run_ids],
            "group_size": np.bincount(run_ids)[run_ids],
            "kept": is_run_start,
            "text_sha256": batch["text_sha256"],
            "seam": pa.array(
                next_boundary_id + np.minimum(run_ids, 1), mask=is_interior
            ),
            "content": content.take(
                pa.array(np.arange(len(run_ids)), mask=is_interior | ~is_run_start)
            ),
        }
        next_boundary_id += 2
