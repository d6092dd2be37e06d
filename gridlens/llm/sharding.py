"""Size-balanced sharding using best-fit-decreasing bin packing over groups of identical texts.

Groups of the same size are interchangeable, so the packing is computed from a histogram of group
sizes. A corpus of ``b`` bytes has fewer than ``sqrt(2 * b)`` distinct sizes. Spark then ranks the groups
of each size and assigns them to shards according to that plan.
"""

from bisect import bisect_left
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import crc32, expr, octet_length, sha2, unhex

from gridlens.llm.best_fit import (
    Placement,
    best_fit_decreasing,
    count_used_bins,
    rebalance_bins,
)
from gridlens.llm.corpus import deduplicate_by_doc_id, texts
from gridlens.llm.salting import salted_join, salted_row_number
from gridlens.operators.arrow import create_small_df
from gridlens.runtime import materialize

# Each row stores a 64-bit id in addition to its text.
ROW_OVERHEAD_BYTES = 8
# Groups per page in the shard lookup join. Paging prevents a common size from becoming a hot key.
PAGE_GROUPS = 4096

SizeHistogram = list[tuple[int, int]]


def assign_shards(
    docs: DataFrame, *, capacity: int | None = None, n_shards: int | None = None
) -> DataFrame:
    """Assign each row a zero-based ``shard`` and a consecutive ``slot`` in it. Identical texts share a shard.

    Pass either ``capacity`` (bytes per shard) to pack into few shards, or ``n_shards`` for a fixed number,
    packed at a tight capacity and then rebalanced. A group that exceeds the capacity gets its own shard.
    Returns ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    Null text is treated as empty, and texts are never truncated. Each duplicate row gets its own slot.
    Groups of equal size are assigned by digest. Rows with a null id are dropped, and other columns are ignored.
    Empty input returns an empty result. If there are fewer groups than shards, the last shards are empty.
    """
    if (capacity is None) == (n_shards is None) or (capacity or n_shards or 0) < 1:
        raise ValueError("Give either a positive capacity or a positive n_shards.")
    doc_metadata = materialize(
        texts(docs).select(
            "doc_id",
            (octet_length("text").cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
            crc32("text").alias("text_crc32"),
            unhex(sha2("text", 256)).alias("digest"),
        )
    )
    groups = materialize(
        doc_metadata.groupBy("digest").agg(F.sum("size").alias("bytes"))
    )
    histogram = [tuple(row) for row in groups.groupBy("bytes").count().collect()]
    placements = best_fit_decreasing(
        histogram, capacity or find_shard_capacity(histogram, n_shards)
    )
    if n_shards:
        placements = rebalance_bins(placements, n_shards)

    ranked = salted_row_number(groups, "bytes", "digest", "rank").withColumn(
        "page", expr(f"rank DIV {PAGE_GROUPS}")
    )
    group_shards = ranked.join(
        _build_shard_quotas(docs.sparkSession, placements), ["bytes", "page"]
    ).filter("rank BETWEEN low AND high")
    assigned = materialize(
        salted_join(
            doc_metadata, group_shards.select("digest", "shard"), "digest", "doc_id"
        ).drop("digest")
    )
    return salted_row_number(assigned, "shard", "doc_id", "slot").select(
        "doc_id", "size", "text_crc32", "shard", "slot"
    )


def write_shards(docs: DataFrame, assignment: DataFrame, path: str) -> None:
    """Write the texts as Parquet to the new directory ``path``, partitioned by shard.

    A large shard is written by several tasks, and sorting its files by name gives slot order.
    Rows that share an id are all written with the text that sorts last.
    """
    assigned = assignment.select("doc_id", "shard", "slot").join(
        deduplicate_by_doc_id(texts(docs)), "doc_id"
    )
    sorted_docs = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(path)


def find_shard_capacity(histogram: SizeHistogram, n_shards: int) -> int:
    """Find a capacity that needs at most ``n_shards`` bins, searching upwards from the perfectly balanced size."""

    def fits_in_shards(capacity: int) -> bool:
        return count_used_bins(best_fit_decreasing(histogram, capacity)) <= n_shards

    lower_bound = _balanced_shard_bytes(histogram, n_shards)
    step = 1
    while not fits_in_shards(lower_bound + step - 1):
        lower_bound, step = lower_bound + step, 4 * step
    return lower_bound + bisect_left(
        range(lower_bound, lower_bound + step - 1), True, key=fits_in_shards
    )


def _balanced_shard_bytes(histogram: SizeHistogram, n_shards: int) -> int:
    """Return the perfectly balanced shard size in bytes, after giving oversized groups their own shards."""
    total_bytes = sum(size * count for size, count in histogram)
    for size, count in sorted(histogram, reverse=True):
        if size * n_shards <= total_bytes:
            break
        total_bytes = total_bytes - size * count
        n_shards = n_shards - count
    return -(-total_bytes // n_shards)


def _build_shard_quotas(spark: SparkSession, placements: list[Placement]) -> DataFrame:
    """Build a lookup from group size and rank range to shard, with one row per page that the range overlaps."""
    quotas = []
    for size, size_placements in groupby(
        placements, key=lambda placement: placement.size
    ):
        low = 0
        for _, count, shard in size_placements:
            quotas.append(
                {"bytes": size, "low": low, "high": low + count - 1, "shard": shard}
            )
            low += count
    pages = expr(f"explode(sequence(low DIV {PAGE_GROUPS}, high DIV {PAGE_GROUPS}))")
    return create_small_df(
        spark, quotas, "bytes long, low long, high long, shard int"
    ).withColumn("page", pages)
