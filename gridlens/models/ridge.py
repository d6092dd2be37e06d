"""Closed-form ridge regression with one model per series.

MLlib fits one model per job, which doesn't scale to thousands of series. Instead, each bounded chunk of a
series is reduced to its cross products (Gram matrix). These are summed per series and solved for the weights.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, array_prepend, lit, zip_with

from gridlens.operators.arrow import (
    Columns,
    map_groups,
    column_to_matrix,
    column_to_numpy,
)


def cross_products(features: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return the flattened Gram matrix of ``[1, features..., target]``. Its first element is the row count."""
    columns = np.column_stack([np.ones(len(target)), features, target])
    return (columns.T @ columns).ravel()


def solve(products: np.ndarray, penalty: float) -> np.ndarray:
    """Return the least-squares weights under an L2 ``penalty``. The intercept comes first and is not penalised."""
    gram = _to_square_matrix(products)
    penalties = np.full(len(gram) - 1, penalty)
    penalties[0] = 0
    return np.linalg.solve(gram[:-1, :-1] + np.diag(penalties), gram[:-1, -1])


def root_mean_squared_error(products: np.ndarray, weights: np.ndarray) -> float | None:
    """Compute the RMSE of ``weights`` from the cross products, or return None if they cover no rows."""
    coeffs = np.append(weights, -1)
    return (
        float(
            np.sqrt(max(coeffs @ _to_square_matrix(products) @ coeffs, 0) / products[0])
        )
        if products[0]
        else None
    )


def fit_ridge(
    df: DataFrame,
    keys: Sequence[str],
    chunk_id: Column,
    features_col: str,
    target_col: str,
    penalty: float,
) -> DataFrame:
    """Fit per-series ``weights`` on the ``features_col`` array. ``chunk_id`` splits a series into bounded chunks."""
    partials = map_groups(
        df.select(*keys, chunk_id.alias("_share"), features_col, target_col),
        [*keys, "_share"],
        lambda chunk: {
            "products": [
                cross_products(
                    column_to_matrix(chunk, features_col),
                    column_to_numpy(chunk, target_col),
                )
            ]
        },
        "products array<double>",
    )
    return map_groups(
        partials, keys, partial(_solve_series, penalty=penalty), "weights array<double>"
    )


def linear_prediction(features_col: str) -> Column:
    """Apply the joined ``weights`` to the array column ``features_col``."""
    terms = zip_with(
        array_prepend(features_col, 1.0),
        "weights",
        lambda value, weight: value * weight,
    )
    return aggregate(terms, lit(0.0), lambda acc, term: acc + term)


def _to_square_matrix(products: np.ndarray) -> np.ndarray:
    return products.reshape(int(np.sqrt(len(products))), -1)


def _solve_series(shares: pa.Table, penalty: float) -> Columns:
    return {
        "weights": [
            solve(
                column_to_matrix(shares.sort_by("_share"), "products").sum(axis=0),
                penalty,
            )
        ]
    }
