"""Tests for hard negative mining against brute-force scoring of every row for every anchor."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from gridlens.llm import jobs, vector_block
from gridlens.llm.gnat import Tree
from gridlens.llm.hard_negatives import mine_hard_negatives
from gridlens.llm.vector_index import VectorIndex
from tests.llm.support import table_rows
from tests.support import make_dataframe, collect_sorted_rows, get_sample_dir


def brute_force_hard_negatives(rows, every):
    vectors = {
        vec_id: [math.floor(256 * x) for x in embedding]
        for vec_id, embedding, _ in rows
    }
    labels = {vec_id: label for vec_id, _, label in rows}
    triplets = []
    for anchor in (vec_id for vec_id in vectors if vec_id % every == 0):
        scores = {
            other: sum(
                a * b for a, b in zip(vectors[anchor], vectors[other], strict=False)
            )
            for other in vectors
        }
        ranked = sorted(
            set(vectors) - {anchor},
            key=lambda other, scores=scores: (-scores[other], other),
        )
        for positive in [other for other in ranked if labels[other] == labels[anchor]][
            :5
        ]:
            positive_score = scores[positive]
            candidates = [
                other
                for other in ranked
                if 50 * positive_score <= 100 * scores[other] <= 95 * positive_score
            ]
            negatives = [
                other for other in candidates if labels[other] != labels[anchor]
            ][:3]
            triplets += [
                (anchor, positive, n + 1, other, positive_score, scores[other])
                for n, other in enumerate(negatives)
            ]
    return sorted(triplets)


def make_embeddings_df(spark, rows):
    df = make_dataframe(
        spark, rows, "vec_id long, embedding array<double>, label int"
    ).repartition(3)
    return df.withColumns(
        dict.fromkeys(
            ["block", "cell", "floors", "rank", "score", "vector"], lit("clash")
        )
    )


def collect_hard_negatives(spark, rows, every):
    return collect_sorted_rows(
        mine_hard_negatives(make_embeddings_df(spark, rows), col("vec_id") % every == 0)
    )


def clustered_vectors(rng, n):
    centres = rng.normal(size=(40, 12)) * rng.uniform(0.2, 0.5, (40, 1))
    return centres[rng.integers(40, size=n)] + rng.normal(0, 0.02, (n, 12))


def test_tree_prunes_most_clustered_vectors_without_missing_scores_in_range():
    rng = np.random.default_rng(1)
    vectors = np.floor(256 * clustered_vectors(rng, 5000))
    tree = Tree.grow(vectors[:1000], leaf_rows=5)
    leaves = tree.place(vectors)
    scores = vectors[:100] @ vectors.T
    sorted_scores = np.sort(scores, axis=1).astype(np.int64)
    lower_bounds = sorted_scores[:, [-30, 2500]]
    upper_bounds = sorted_scores[:, [-10, 2500]]

    is_scanned = np.zeros_like(scores, dtype=bool)
    for leaf, query_indices in tree.covering(vectors, leaves).visits(
        vectors[:100], lower_bounds, upper_bounds
    ):
        is_scanned[np.ix_(query_indices, leaves == leaf)] = True
    in_range = (
        (scores[..., None] >= lower_bounds[:, None])
        & (scores[..., None] <= upper_bounds[:, None])
    ).any(axis=2)
    assert is_scanned[in_range].all() and is_scanned.mean() < 0.5


@pytest.mark.parametrize("kind", ["clustered", "tied", "huge"])
def test_matches_brute_force_with_many_cells_and_leaves(
    spark, limit_tasks, monkeypatch, kind
):
    limit_tasks(100)
    monkeypatch.setattr(vector_block, "LEAF_ROWS", 8)
    rng = np.random.default_rng(2)
    vectors = (
        rng.integers(-3, 8, (1200, 3)) / 256
        if kind == "tied"
        else clustered_vectors(rng, 1200)
    )
    if kind == "huge":
        # Scores near 2 ** 60 whose differences would be lost in double precision.
        vectors = np.column_stack(
            [rng.choice([2e6, 3e6, 4e6], 1200), rng.integers(0, 9, (1200, 3)) / 256]
        )
    rows = [
        (n - 100, vector, int(rng.integers(4)))
        for n, vector in enumerate(vectors.tolist())
    ]
    assert (
        collect_hard_negatives(spark, rows, every=20)
        == brute_force_hard_negatives(rows, every=20)
        != []
    )


@pytest.mark.usefixtures("small_pieces")
def test_splits_identical_vectors_into_blocks_without_losing_ties(spark, limit_tasks):
    limit_tasks(40)
    rng = np.random.default_rng(3)
    rows = [
        (n, [0.5] * 4 if n % 2 else rng.uniform(0, 1, 4).tolist(), n % 3)
        for n in range(600)
    ]
    block_sizes = (
        VectorIndex.build(make_embeddings_df(spark, rows), 256.0, sample_rows=200)
        .rows.groupBy("block")
        .count()
        .collect()
    )
    assert (
        sum(size for _, size in block_sizes) == 600
        and max(size for _, size in block_sizes) < 80
    )
    assert collect_hard_negatives(spark, rows, every=15) == brute_force_hard_negatives(
        rows, every=15
    )


def test_high_dimensional_vectors_use_smaller_blocks_and_colliding_labels_stay_distinct(
    spark, limit_tasks
):
    limit_tasks(400)
    rng = np.random.default_rng(4)
    labels = [3, 3 + vector_block.LABEL_BUCKETS, 3 - vector_block.LABEL_BUCKETS, 4]
    rows = [
        (n, rng.uniform(0, 1, 1024).tolist(), labels[n % 4] if n else 99)
        for n in range(900)
    ]
    block_sizes = (
        VectorIndex.build(make_embeddings_df(spark, rows), 256.0, sample_rows=2000)
        .rows.groupBy("block")
        .count()
        .collect()
    )
    assert (
        sum(size for _, size in block_sizes) == 900
        and max(size for _, size in block_sizes) < 75
    )
    assert (
        collect_hard_negatives(spark, rows, every=151)
        == brute_force_hard_negatives(rows, every=151)
        != []
    )


def test_handles_edge_case_invalid_and_duplicate_rows(spark):
    valid_rows = [
        (0, [1.0, 0.0], 1),
        (1, [1.0, 9.0], 1),
        (2, [0.5], 2),
        (3, [0.95, 0.0, 7.0], 2),
        (4, [0.499], 2),
    ]
    valid_rows += [
        (5, [0.954], 2),
        (6, [], 1),
        (7, [0.0, -1.0], 3),
        (8, [-1.0], 1),
        (2**63 - 1, [0.5, 0.1], 2),
    ]
    invalid_rows = [
        (None, [0.9], 2),
        (10, None, 2),
        (11, [0.9], None),
        (12, [0.9, None], 2),
        (13, [0.9, 1e30], 2),
    ]
    invalid_rows += [
        (14 + n, [0.9, value], 2)
        for n, value in enumerate([math.nan, math.inf, -math.inf])
    ]
    actual = collect_hard_negatives(
        spark, [*valid_rows, *invalid_rows, *valid_rows[:3], (0, [0.7], 2)], every=1
    )
    assert actual == brute_force_hard_negatives(valid_rows, every=1)
    assert [row[3] for row in actual if row[:2] == (0, 1)] == [3, 2, 2**63 - 1] and (
        0,
        6,
        1,
        7,
        0,
        0,
    ) in actual


def test_all_invalid_input_returns_no_rows(spark):
    assert collect_hard_negatives(spark, [(1, None, 1)], every=1) == []


def test_job_has_full_recall(spark):
    data_dir = get_sample_dir("sf0.1")
    assert (
        collect_sorted_rows(jobs.hard_negatives(spark, data_dir))
        == brute_force_hard_negatives(table_rows(data_dir, "embeddings"), 50)
        != []
    )
