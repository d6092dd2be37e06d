"""A toxicity classifier: gradient-boosted trees over dense features, calibrated by isotonic regression."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    xxhash64,
)

from gridlens.llm.corpus import texts
from gridlens.llm.toxicity_features import FOLDS, Lexicon
from gridlens.models.boosting import in_fixed_order
from gridlens.runtime import materialize

# Fold 0 is held out from tree training and used for calibration.
TRAINING_FOLD_FILTER = "fold > 0"
CALIBRATION_PARTITIONS = 4


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier. If training lacked either class, ``trees`` is None and every text scores ``base_rate``."""

    base_rate: float
    lexicon: Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` column with the probability, from 0 to 1, that each text is labelled toxic.

        The score depends only on the full text, so identical texts get identical scores. Null text is treated
        as empty. All rows and columns are preserved, except that an existing ``score`` is replaced.
        No shuffle is required.
        """
        if self.trees is None:
            return docs.withColumn("score", lit(self.base_rate))
        features_df = docs.drop("score").select(
            struct("*").alias("row"), _build_feature_vector(self.lexicon, lit(FOLDS))
        )
        return self.calibration.transform(self.trees.transform(features_df)).select(
            "row.*", "score"
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 100_000,
    n_trees: int = 16,
    max_depth: int = 3,
) -> ToxicityModel:
    """Train a classifier on ``docs`` joined to ``labels`` on ``doc_id``, with ``toxic`` (0 or 1) as the target.

    At most ``max_examples`` distinct texts are sampled by hash, and texts are never truncated.
    The lexicon keeps every term that meets the significance threshold. The model is independent of the
    input partitioning.

    Null text is treated as empty. Labels that are null, or whose id is null or unknown, are ignored. Identical
    texts are deduplicated and count as toxic if any of their labels is toxic. Other columns are ignored.
    If there are no examples, every text scores 0.
    """
    docs = texts(docs)
    labelled_df = docs.select("doc_id", xxhash64("text").alias("draw")).join(
        labels.filter("toxic IN (0, 1)").select("doc_id", "toxic"), "doc_id"
    )
    deduplicated_df = labelled_df.groupBy("draw").agg(
        F.min("doc_id").alias("doc_id"), F.max("toxic").cast("int").alias("label")
    )
    fold = pmod("draw", lit(FOLDS)).alias("fold")
    sample_df = materialize(
        deduplicated_df.orderBy("draw")
        .limit(max_examples)
        .select("doc_id", "label", fold)
    )
    base_rate, n_classes = sample_df.selectExpr(
        "avg(label)", f"count(DISTINCT label) FILTER (WHERE {TRAINING_FOLD_FILTER})"
    ).first()
    if n_classes < 2:
        return ToxicityModel(base_rate or 0.0)

    examples_df = docs.join(broadcast(sample_df), "doc_id").withColumn(
        "text", make_valid_utf8("text")
    )
    lexicon = Lexicon.learn(examples_df, base_rate)
    row_hash = xxhash64("text", "label").alias("_lot")
    features_df = materialize(
        examples_df.select(
            row_hash, "label", "fold", _build_feature_vector(lexicon, col("fold"))
        )
    )
    classifier = GBTClassifier(
        maxIter=n_trees, maxDepth=max_depth, stepSize=0.2, minInstancesPerNode=5, seed=1
    )
    trees = classifier.fit(
        in_fixed_order(features_df.filter(TRAINING_FOLD_FILTER), max_examples)
    )
    calibration = calibrate(
        trees.transform(features_df.filter(f"NOT {TRAINING_FOLD_FILTER}"))
    )
    return ToxicityModel(base_rate, lexicon, trees, calibration)


def _build_feature_vector(lexicon: Lexicon, held_out_fold: Column) -> Column:
    @arrow_udf("array<double>")
    def extract_features(values: pa.Array, folds: pa.Array) -> pa.Array:
        return lexicon.features(values, folds)

    return array_to_vector(
        extract_features(make_valid_utf8(coalesce("text", lit(""))), held_out_fold)
    ).alias("features")


def calibrate(predictions_df: DataFrame) -> IsotonicRegressionModel:
    """Fit an isotonic regression from predicted probabilities to labels.

    Synthetic examples at probabilities 0 and 1 prevent a constant fit on very small datasets.
    """
    endpoints_df = predictions_df.sparkSession.range(2, numPartitions=1).select(
        col("id").cast("int").alias("label"),
        array_to_vector(expr("array(1D - id, id)")).alias("probability"),
    )
    regression = IsotonicRegression(
        featuresCol="probability", featureIndex=1, predictionCol="score"
    )
    return regression.fit(
        predictions_df.select("label", "probability")
        .union(endpoints_df)
        .coalesce(CALIBRATION_PARTITIONS)
    )
