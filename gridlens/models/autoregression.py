"""Per-series ridge autoregression: predict the next value from lagged values and time covariates."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyarrow import compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    lit,
    posexplode,
    sequence,
    sqrt,
    transform,
)

from gridlens.functions.clock import (
    floor_div,
    to_micros,
    slot_offset_micros,
    shift_time,
    slot_index,
)
from gridlens.models import ridge
from gridlens.models.covariates import Covariates
from gridlens.operators.arrow import (
    Columns,
    matrix_to_column,
    map_cogroups,
    map_groups,
    map_rows,
    column_to_matrix,
    scalar,
    column_to_numpy,
)
from gridlens.operators.cuts import CHUNK
from gridlens.operators.grid import BLOCK, SLOT, with_blocks
from gridlens.operators.ordered import IS_OVERLAP, SeriesOrder
from gridlens.runtime import spread

_SAMPLES_PER_BATCH = 4096
_SERIES_PER_BATCH = 512
_PARTIALS_PER_BATCH = 128
_PARTIAL_SCHEMA = "training array<double>, held_out array<double>, last_ts timestamp, history array<double>"


@dataclass(frozen=True)
class Autoregression:
    """Specification of a linear model over the previous ``lookback`` rows, ignoring time gaps.

    ``known_ahead`` lists exogenous feature columns whose future values are known at forecast time.
    """

    lookback: int
    penalty: float
    covariates: Covariates
    known_ahead: Sequence[str] = ()

    @property
    def terms(self) -> list[str]:
        """Names of the model terms, in the same order as ``weights``."""
        return [
            "intercept",
            *[f"lag_{k}" for k in range(self.lookback, 0, -1)],
            *self.covariates.names,
            *self.known_ahead,
        ]

    def fit(
        self,
        df: DataFrame,
        order: SeriesOrder,
        value_col: str,
        held_out: Column | None = None,
    ) -> DataFrame:
        """Fit a model for each series with at least one complete sample, returning one row per model.

        Each row contains ``weights``, ``n_samples``, and the ``history`` up to ``last_ts`` that seeds
        a forecast. ``held_out`` rows must come after the training rows and are only used to compute
        the one-step-ahead ``validation_rmse``.
        """
        is_held_out = lit(False) if held_out is None else held_out
        input_df = df.select(
            *order.keys,
            "ts",
            col(value_col).alias("value"),
            is_held_out.alias("held_out"),
            *self.known_ahead,
        )
        partials = map_groups(
            order.with_margins(input_df, self.lookback),
            order.parts,
            self._reduce_chunk,
            _PARTIAL_SCHEMA,
        )
        if order.is_cut:
            batched = partials.withColumn(CHUNK, floor_div(CHUNK, _PARTIALS_PER_BATCH))
            partials = map_groups(
                batched, order.parts, _merge_partials, _PARTIAL_SCHEMA
            )
        return map_groups(
            partials,
            order.keys,
            self._solve,
            "weights array<double>, n_samples long, train_rmse double, validation_rmse double, "
            "last_ts timestamp, history array<double>",
        )

    def forecast(self, origins: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Forecast the timestamps in each row's ``future_ts`` from its ``weights`` and ``history``.

        Forecasting is recursive. All rows must have the same horizon and an array for each
        ``known_ahead`` column. Returns the ``keep`` columns, a 1-based ``step``, ``ts`` and ``predicted``.
        """
        inputs = spread(
            origins.select(*keep, "weights", "history", "future_ts", *self.known_ahead)
        )
        paths = map_rows(
            inputs,
            [*keep, "future_ts"],
            self._forecast_batch,
            "path array<double>",
            _SERIES_PER_BATCH,
        )
        steps = paths.select(*keep, posexplode(arrays_zip("future_ts", "path")))
        return steps.select(*keep, col("pos") + 1, "col.*").toDF(
            *keep, "step", "ts", "predicted"
        )

    def histories(
        self,
        df: DataFrame,
        order: SeriesOrder,
        value_col: str,
        is_origin: Column,
        keep: Sequence[str] = (),
    ) -> DataFrame:
        """Return the ``history`` window of values ending at each row that matches ``is_origin``."""
        input_df = df.select(
            *order.keys,
            "ts",
            *keep,
            col(value_col).alias("value"),
            is_origin.alias("is_origin"),
        )
        result_ddl = (
            input_df.select("ts", *keep, array("value").alias("history"))
            .schema.toNullable()
            .toDDL()
        )
        chunks = order.with_margins(input_df, self.lookback)
        return map_groups(
            chunks,
            order.parts,
            partial(self._cut_histories, keep=["ts", *keep]),
            result_ddl,
        ).drop(CHUNK)

    def backtest(
        self,
        origins: DataFrame,
        actuals: DataFrame,
        keys: Sequence[str],
        value_col: str,
        horizon: int,
        step: timedelta,
    ) -> DataFrame:
        """Compute the ``rmse`` per series and ``step`` over the ``n`` forecasts that have an actual value.

        ``origins`` must have ``ts``, ``history`` and ``weights``. Origins and actuals are cogrouped by time
        block and errors are summed within each block, so individual forecasts are never materialised as rows.
        """

        def assign_blocks(df: DataFrame) -> DataFrame:
            slotted = df.withColumns(
                {SLOT: slot_index("ts", step), "phase": slot_offset_micros("ts", step)}
            ).drop("ts")
            return with_blocks(slotted, lookahead=horizon)

        errors = map_cogroups(
            assign_blocks(origins.select(*keys, "ts", "history", "weights")).filter(
                ~col(IS_OVERLAP)
            ),
            assign_blocks(actuals.select(*keys, "ts", col(value_col).alias("value"))),
            [*keys, "phase", BLOCK],
            partial(self._errors_in_block, horizon=horizon, width=to_micros(step)),
            "step int, n long, squared_error double",
        )
        rmse = sqrt(F.sum("squared_error") / F.sum("n"))
        return errors.groupBy(*keys, "step").agg(
            F.sum("n").alias("n"), rmse.alias("rmse")
        )

    def _reduce_chunk(self, chunk: pa.Table) -> Columns:
        chunk = chunk.sort_by("ts")
        values = column_to_numpy(chunk, "value")
        times = column_to_numpy(chunk, "ts")
        held_out = column_to_numpy(chunk, "held_out")
        exog = [column_to_numpy(chunk, name) for name in self.known_ahead]
        is_sample = ~column_to_numpy(chunk, IS_OVERLAP) & (
            np.arange(len(values)) >= self.lookback
        )

        def sum_cross_products(mask: np.ndarray) -> np.ndarray:
            total = np.zeros((len(self.terms) + 1) ** 2)
            sample_idx = np.flatnonzero(mask)
            for start in range(0, len(sample_idx), _SAMPLES_PER_BATCH):
                idx = sample_idx[start : start + _SAMPLES_PER_BATCH]
                lags = sliding_window_view(values, self.lookback)[idx - self.lookback]
                features = np.column_stack(
                    [
                        lags,
                        self.covariates.at(times[idx]),
                        *[column[idx] for column in exog],
                    ]
                )
                total += ridge.cross_products(features, values[idx])
            return total

        return {
            "training": [sum_cross_products(is_sample & ~held_out)],
            "held_out": [sum_cross_products(is_sample & held_out)],
            "last_ts": [max(times[~held_out][-1:].tolist(), default=None)],
            "history": [values[~held_out][-self.lookback :]],
        }

    def _solve(self, shares: pa.Table) -> Columns:
        merged = _merge_partials(shares)
        training = merged.pop("training")[0]
        held_out = merged.pop("held_out")[0]
        if training[0] == 0:
            return {}
        weights = ridge.solve(training, self.penalty)
        return {
            "weights": [weights],
            "n_samples": [int(training[0])],
            "train_rmse": [ridge.root_mean_squared_error(training, weights)],
            "validation_rmse": [ridge.root_mean_squared_error(held_out, weights)],
        } | merged

    def _roll(
        self, history: np.ndarray, weights: np.ndarray, exog_effects: np.ndarray
    ) -> np.ndarray:
        """Forecast recursively, vectorised over rows. ``exog_effects`` is the sum of the non-lag terms per step."""
        path = np.hstack([history, exog_effects])
        lag_weights = weights[:, 1 : self.lookback + 1]
        for t in range(self.lookback, path.shape[1]):
            path[:, t] += np.einsum(
                "ij,ij->i", path[:, t - self.lookback : t], lag_weights
            )
        return path[:, self.lookback :]

    def _outside(
        self, weights: np.ndarray, times: np.ndarray, *exog: np.ndarray
    ) -> np.ndarray:
        return (
            weights[0]
            + np.column_stack([self.covariates.at(times), *exog])
            @ weights[self.lookback + 1 :]
        )

    def _forecast_batch(self, origins: pa.RecordBatch) -> Columns:
        weights, *future_inputs = (
            column_to_matrix(origins, name)
            for name in ("weights", "future_ts", *self.known_ahead)
        )
        exog_effects = np.stack(
            [self._outside(*row) for row in zip(weights, *future_inputs, strict=True)]
        )
        return {
            "path": matrix_to_column(
                self._roll(column_to_matrix(origins, "history"), weights, exog_effects)
            )
        }

    def _cut_histories(self, chunk: pa.Table, keep: Sequence[str]) -> Columns:
        chunk = chunk.sort_by("ts")
        origin_idx = np.flatnonzero(
            column_to_numpy(chunk, "is_origin") & ~column_to_numpy(chunk, IS_OVERLAP)
        )
        origin_idx = origin_idx[origin_idx >= self.lookback - 1]
        histories = column_to_numpy(chunk, "value")[
            origin_idx[:, None] + np.arange(1 - self.lookback, 1)
        ]
        return {name: chunk[name].take(origin_idx) for name in keep} | {
            "history": matrix_to_column(histories)
        }

    def _errors_in_block(
        self, origins: pa.Table, actuals: pa.Table, horizon: int, width: int
    ) -> Columns:
        origin_slots = column_to_numpy(origins, SLOT)
        actual_slots = column_to_numpy(actuals, SLOT)
        weights = column_to_matrix(origins, "weights")
        first_slot = min(origin_slots.min(), actual_slots.min())
        slots = np.arange(
            first_slot, max(origin_slots.max() + horizon, actual_slots.max()) + 1
        )
        actual = np.full(len(slots), np.nan)
        actual[actual_slots - first_slot] = column_to_numpy(actuals, "value")

        target_idx = (origin_slots - first_slot)[:, None] + np.arange(1, horizon + 1)
        exog_effects = self._outside(
            weights[0], slots * width + scalar(origins, "phase")
        )
        errors = (
            self._roll(
                column_to_matrix(origins, "history"), weights, exog_effects[target_idx]
            )
            - actual[target_idx]
        )
        has_actual = ~np.isnan(actual[target_idx])
        steps = np.flatnonzero(has_actual.any(axis=0))
        return {
            "step": steps + 1,
            "n": has_actual.sum(axis=0)[steps],
            "squared_error": np.sum(errors**2, axis=0, where=has_actual)[steps],
        }


def future_timestamps(ts: Column | str, horizon: int, step: timedelta) -> Column:
    """Build a ``future_ts`` array of the next ``horizon`` timestamps after ``ts``, spaced by ``step``."""
    return transform(sequence(lit(1), lit(horizon)), lambda k: shift_time(ts, k, step))


def _merge_partials(shares: pa.Table) -> Columns:
    """Merge partial aggregates by summing their cross products and keeping the latest history."""
    history_len = pc.list_value_length(shares["history"])
    shares = shares.append_column("length", history_len).sort_by(
        [("last_ts", "descending"), ("length", "descending")]
    )
    sums = {
        name: [column_to_matrix(shares, name).sum(axis=0)]
        for name in ("training", "held_out")
    }
    return sums | {name: shares[name].slice(0, 1) for name in ("last_ts", "history")}
