"""Hard negative mining: build (anchor, positive, negative) training triplets for embedding models."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    floor,
    lit,
    sort_array,
    struct,
)

from gridlens.llm.vector_block import HIGHEST, LOWEST
from gridlens.llm.vector_index import VectorIndex
from gridlens.runtime import materialize


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    n_positives: int = 5,
    n_negatives: int = 3,
    percent_range: tuple[int, int] = (50, 95),
    scale: float = 256.0,
    sample_rows: int = 65_536,
) -> DataFrame:
    """For each of an anchor's top positives, find the top negatives in a score range below that positive.

    ``vectors`` has ``vec_id``, an integer ``label`` and an ``embedding``; ``is_anchor`` is a predicate on the first
    two. Each component ``x`` is quantised to ``floor(scale * x)``, and a row's score is its exact inner product with
    the anchor. Positives are the other rows with the anchor's label. Negatives have a different label and score within
    ``percent_range`` of the positive's score: lower ones are uninformative, and higher ones are probably mislabelled.

    Returns ``anchor_id``, ``positive_id``, a 1-based ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score``. The search is exact; ``sample_rows`` only limits the sample used to build the index structure.

    Ties are broken by smallest id. A row is dropped if its id, label, vector or any component is null, or if a
    component is non-finite or large enough that a score could overflow 64 bits. Rows are deduplicated by id,
    keeping one with the smallest label. Vectors are never truncated, and short or empty ones are zero-padded.
    Other columns are ignored. Empty input returns an empty result.
    """
    if (
        min(n_positives, n_negatives) < 1
        or scale <= 0
        or not 0 <= percent_range[0] <= percent_range[1] <= 100
    ):
        raise ValueError(
            "The counts and the scale must be positive, and the percents must rise from 0 to 100."
        )
    index = VectorIndex.build(vectors, scale, sample_rows)
    anchors = index.rows.filter(is_anchor)
    unbounded_queries = anchors.withColumns(
        {"floors": lit([LOWEST]), "ceilings": lit([HIGHEST])}
    )
    positives = materialize(
        index.search(unbounded_queries, n_positives, same_label=True).selectExpr(
            "query_id",
            "rank - 1 AS window",
            "vec_id AS positive_id",
            "score AS positive_score",
        )
    )

    min_score, max_score = (
        col("positive_score") * lit(Decimal(percent) / 100) for percent in percent_range
    )
    score_window = struct(
        "window",
        ceil(min_score).cast("long").alias("floor"),
        floor(max_score).cast("long").alias("ceiling"),
    )
    windows_by_query = positives.groupBy("query_id").agg(
        sort_array(collect_list(score_window)).alias("windows")
    )
    score_bounds = windows_by_query.selectExpr(
        "query_id AS vec_id", "windows.floor AS floors", "windows.ceiling AS ceilings"
    )
    negatives = index.search(
        anchors.join(score_bounds, "vec_id"), n_negatives, same_label=False
    )
    return negatives.join(positives, ["query_id", "window"]).selectExpr(
        "query_id AS anchor_id",
        "positive_id",
        "rank",
        "vec_id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )
