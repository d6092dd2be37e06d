"""Gradient boosting with early stopping, trained in stages that resume from checkpointed residuals.

MLlib's booster supports neither early-stopping patience nor warm starts, so this module fits MLlib decision
trees one at a time. Each stage trains only the trees that the patience requires regardless of their errors,
then commits them with the updated residuals, computing the error metrics during the write.
No tree is trained unnecessarily or twice, and a lost executor or interrupted run costs at most the current stage.

Each MLlib fit re-bins all rows, so large tables are instead binned once and passed between stages as shards.
"""

import re
from collections.abc import Sequence
from dataclasses import replace
from typing import NamedTuple

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count_if, expr, when, xxhash64

from gridlens.models.binned import binned_once, is_worth_sharding, plain_grower
from gridlens.models.penalised import TreeEnsemble, as_model, grown_together
from gridlens.models.problem import (
    BINS,
    BoostSettings,
    TrainingSpec,
    repartition_deterministically,
    steady_root,
)
from gridlens.models.trees import Coding
from gridlens.runtime import scratch_path
from gridlens.sources.table import Table

_NODE_RE = re.compile(
    r"If \(feature (?P<feature>\d+) <= (?P<threshold>\S+)\)|Predict: (?P<value>\S+)"
)


class BoostingRound(NamedTuple):
    """One tree in heap layout, with weighted leaves, and the ensemble's errors after adding it."""

    heap: dict[str, list]
    train_rmse: float
    validation_rmse: float


def fit_with_early_stopping(
    train_df: DataFrame,
    validation_df: DataFrame,
    problem: TrainingSpec,
    settings: BoostSettings,
    patience: int,
    checkpoint_path: str | None = None,
) -> TreeEnsemble:
    """Train up to ``n_trees`` trees, stopping once validation error has not improved for ``patience`` rounds.

    Both DataFrames must be non-empty. The model is truncated at the earliest best round, while its learning
    curves run to the stopping point. Its trees are a prefix of those :func:`boosting.fit_boosted` would produce.

    If the latest commits at ``checkpoint_path`` match the data and settings, training resumes from them,
    even with a different ``patience`` or ``n_trees``. The result is identical to training from scratch.
    """
    if patience < 1 or min(settings.row_fraction, settings.feature_fraction) < 1:
        raise ValueError(
            "The patience must be positive, and every tree sees all rows and features."
        )
    spark = train_df.sparkSession
    table = Table(spark, checkpoint_path or scratch_path(spark))
    checkpoints = _StageCheckpoints(
        table, problem.marked_examples(train_df, validation_df), problem, settings
    )
    rounds, best_round = [], 1
    while (n_required := min(best_round + patience, settings.n_trees)) > len(rounds):
        rounds = checkpoints.first_rounds(n_required)
        best_round = 1 + int(np.argmin([result.validation_rmse for result in rounds]))

    heaps, train_rmse, validation_rmse = map(list, zip(*rounds, strict=True))
    trees = {
        field: [entry for heap in heaps[:best_round] for entry in heap[field]]
        for field in heaps[0]
    }
    metadata = {
        "features": list(problem.features),
        "base": 0.0,
        "max_depth": settings.max_depth,
    }
    metrics = {
        "n_train": checkpoints.n_train,
        "train_rmse": train_rmse,
        "validation_rmse": validation_rmse,
    }
    return TreeEnsemble(metadata | trees | metrics)


class _StageCheckpoints:
    """Checkpoints of the residuals. Each commit records a stage's trees, errors and ``origin`` fingerprint."""

    def __init__(
        self,
        table: Table,
        examples: DataFrame,
        problem: TrainingSpec,
        settings: BoostSettings,
    ) -> None:
        self.table = table
        self.examples = examples
        self.problem = problem
        self.settings = settings
        checksum = F.sum(xxhash64(*examples.columns).cast("decimal(38)"))
        self.n_train, checksum = examples.agg(
            count_if(~col("_validates")), checksum
        ).first()
        self.origin = f"{checksum} {replace(settings, n_trees=1)}"
        assembled = VectorAssembler(
            inputCols=list(problem.features), outputCol="features"
        ).transform(examples)
        self.targets = assembled.select(
            "_lot", "_validates", "features", col(problem.target).alias("residual")
        )

    def first_rounds(self, n_trees: int) -> list[BoostingRound]:
        """Return the first ``n_trees`` rounds, training any that are not yet committed in a single stage."""
        if (n_committed := len(self._committed())) < n_trees:
            self._grow(range(n_committed, n_trees))
        return self._committed()[:n_trees]

    def _committed(self) -> list[BoostingRound]:
        rounds, commit = [], self.table.latest()
        while commit and commit.notes["origin"] == self.origin:
            rmse_curves = (
                map(steady_root, commit.notes[metric])
                for metric in ("train_mse", "validation_mse")
            )
            rounds = [*map(BoostingRound, commit.notes["heaps"], *rmse_curves), *rounds]
            commit = self.table.latest(before=commit.version)
        return rounds

    def _grow(self, tree_ids: Sequence[int]) -> None:
        """Train one stage. A resumed run keeps its layout (shards or rows) whatever the session's task size."""
        if tree_ids[0] and "edges" in (metadata := self.table.latest().notes):
            self._grow_shards(
                tree_ids,
                Coding(np.array(metadata["edges"]), 0.0, metadata["grain"]),
                self.table.read(),
            )
        elif not tree_ids[0] and is_worth_sharding(
            self.examples.sparkSession, self.n_train, [self.settings]
        ):
            self._grow_shards(
                tree_ids,
                *binned_once(
                    self.examples, self.problem, [self.settings], self.n_train
                ),
            )
        else:
            self._grow_rows(tree_ids)

    def _grow_shards(
        self, tree_ids: Sequence[int], encoding: Coding, shards: DataFrame
    ) -> None:
        grower = plain_grower(
            replace(self.settings, n_trees=len(tree_ids)),
            encoding,
            is_resumed=tree_ids[0] > 0,
        )
        with grown_together(shards, [grower]) as updated_shards:
            model = as_model(grower, self.problem).row
            fields = ("split_feature", "threshold", "leaf")
            by_tree = {
                field: np.reshape(model[field], (len(tree_ids), -1)).tolist()
                for field in fields
            }
            heaps = [
                {field: by_tree[field][tree] for field in fields}
                for tree in range(len(tree_ids))
            ]
            metrics = {
                f"{split}_mse": np.square(model[f"{split}_rmse"]).tolist()
                for split in ("train", "validation")
            }
            bins = {"edges": encoding.edges.tolist(), "grain": encoding.grain}
            self.table.replace(
                updated_shards, origin=self.origin, heaps=heaps, **metrics, **bins
            )

    def _grow_rows(self, tree_ids: Sequence[int]) -> None:
        depth = self.settings.max_depth
        seed = self.settings.seed
        estimator = DecisionTreeRegressor(
            labelCol="residual", maxDepth=depth, maxBins=BINS, seed=seed
        )
        df = (
            self.table.read().select(*self.targets.columns)
            if tree_ids[0]
            else self.targets
        )
        train_df = cached_df = repartition_deterministically(
            df.filter("NOT _validates"), self.n_train
        ).persist()
        heaps = []
        for tree_id in tree_ids:
            # As in MLlib's booster, the first tree replaces the mean as the base prediction and has no shrinkage.
            tree = estimator.fit(train_df)
            weight = self.settings.learning_rate if tree_id else 1.0
            heaps.append(_tree_to_heap(tree, depth, weight))
            train_df = _update_residuals(train_df, tree, weight)
            df = _update_residuals(df, tree, weight).withColumn(
                f"square_{tree_id}", expr("residual * residual")
            )
        cached_df.unpersist()

        metrics = {
            name: array(
                *[avg(when(in_split, col(f"square_{tree_id}"))) for tree_id in tree_ids]
            )
            for name, in_split in {
                "train_mse": ~col("_validates"),
                "validation_mse": col("_validates"),
            }.items()
        }
        self.table.replace(df, origin=self.origin, heaps=heaps, **metrics)


def _update_residuals(
    df: DataFrame, tree: DecisionTreeRegressionModel, weight: float
) -> DataFrame:
    residual = col("residual") - weight * col("prediction")
    return tree.transform(df).withColumn("residual", residual).drop("prediction")


def _tree_to_heap(
    tree: DecisionTreeRegressionModel, depth: int, weight: float
) -> dict[str, list]:
    """Convert a tree to the :mod:`gridlens.models.trees` heap layout: one row per model, not a directory per tree.

    MLlib only exposes nodes to Python through the debug string, which lists them in preorder at full precision.
    """
    n_leaves = 2**depth
    feature = [0] * n_leaves
    threshold = [np.inf] * n_leaves
    leaf = [0.0] * n_leaves
    stack = [1]
    for match in _NODE_RE.finditer(tree.toDebugString):
        node = stack.pop()
        if match["value"]:
            # Store a leaf above the last level at its leftmost descendant, as infinite thresholds always route left.
            leaf[(node << (depth + 1 - node.bit_length())) - n_leaves] = weight * float(
                match["value"]
            )
        else:
            feature[node], threshold[node] = int(match["feature"]), float(
                match["threshold"]
            )
            stack += [2 * node + 1, 2 * node]
    return {"split_feature": feature, "threshold": threshold, "leaf": leaf}
