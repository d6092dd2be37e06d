"""Join forecasts to actuals and compute accuracy metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from gridlens.functions.metrics import standard_scores

ACTUAL_COL = "actual_eur_mwh"
PREDICTED_COL = "predicted_eur_mwh"


def join_actuals(
    forecasts: DataFrame, prices: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each forecast to its actual price. An inner join drops forecasts with no matching price."""
    actuals = prices.select("area_id", "ts", col("price_eur_mwh").alias(ACTUAL_COL))
    return forecasts.join(actuals, ["area_id", "ts"], how)


def accuracy_report(joined_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the five standard metrics per key over the ``n`` forecasts that have an actual price."""
    return (
        joined_df.filter(col(ACTUAL_COL).isNotNull())
        .groupBy(*keys)
        .agg(
            count("*").alias("n"),
            count_if(col(ACTUAL_COL) == 0).alias("n_zero_actual"),
            *standard_scores(ACTUAL_COL, PREDICTED_COL),
        )
    )
