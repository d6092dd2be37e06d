"""Training data preparation, deterministic ordering and hyperparameters shared by all tree learners."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64

BINS = 64
MIN_PARTITIONS = 4
PARTITION_ROWS = 2**18


@dataclass(frozen=True)
class TrainingSpec:
    """Feature, target and row ID columns. All must be non-null, and ``row_id`` must be a unique key."""

    features: Sequence[str]
    target: str
    row_id: Sequence[str]

    def examples(self, df: DataFrame, *extra_cols: str) -> DataFrame:
        """Select the features and target as doubles, plus ``_lot``, a row hash used for ordering and sampling."""
        numeric_cols = [
            col(name).cast("double") for name in (*self.features, self.target)
        ]
        return df.select(
            *extra_cols, *numeric_cols, xxhash64(*self.row_id).alias("_lot")
        )

    def marked_examples(
        self, train_df: DataFrame, validation_df: DataFrame
    ) -> DataFrame:
        """Union the :meth:`examples` of both DataFrames, flagging validation rows with ``_validates``."""
        train = self.examples(train_df)
        validation = self.examples(validation_df)
        return train.withColumn("_validates", lit(False)).union(
            validation.withColumn("_validates", lit(True))
        )


@dataclass(frozen=True)
class BoostSettings:
    """Boosting hyperparameters, including model size and per-tree row and feature subsampling."""

    n_trees: int = 100
    max_depth: int = 4
    learning_rate: float = 0.1
    row_fraction: float = 1.0
    feature_fraction: float = 1.0
    seed: int = 42

    def __post_init__(self) -> None:
        if self.n_trees < 1 or not 1 <= self.max_depth <= 12:
            raise ValueError(
                "A model needs at least one tree, and a depth from 1 to 12."
            )
        if not (0 < self.row_fraction <= 1 and 0 < self.feature_fraction <= 1):
            raise ValueError("Row and feature fractions must lie in (0, 1].")


def repartition_deterministically(examples: DataFrame, n_rows: int) -> DataFrame:
    """Repartition and sort by row hash so that training is independent of file layout and session config."""
    n_partitions = max(math.ceil(n_rows / PARTITION_ROWS), MIN_PARTITIONS)
    return examples.repartition(n_partitions, "_lot").sortWithinPartitions("_lot")


def steady_root(mean_square: float) -> float:
    """Return the RMSE to ten significant digits. Further digits vary between runs with task completion order."""
    return float(f"{math.sqrt(mean_square):.10g}")
