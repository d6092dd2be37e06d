"""Window operations on ordered series of any length.

A window partitioned by series alone puts each series into one task, however long it is.
:class:`SeriesOrder` splits long series into *chunks* of about equal row count, runs the window per
chunk, and carries state across chunk boundaries through a table with one row per chunk. Results are
exact and don't depend on where the boundaries fall. If no series is long, the plan is a plain window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    collect_list,
    desc,
    flatten,
    inline,
    lag,
    last,
    lit,
    max_by,
    min_by,
    row_number,
    sort_array,
    struct,
    when,
)

from gridlens.operators.cuts import CHUNK, SERIES, ChunkBoundaries, join_by_chunk
from gridlens.runtime import spread

IS_OVERLAP = "_borrowed"


@dataclass(frozen=True)
class SeriesOrder:
    """Rows grouped into series by ``keys`` and ordered by ``by``, which must be unique within a series.

    Use :meth:`measure` unless series are short by construction. An instance can be reused for any DataFrame
    with those columns, so a chain of operators measures only once. Chunks are repartitioned into ``finer``
    times the session's shuffle partitions.
    """

    keys: Sequence[str]
    by: Sequence[str]
    cuts: ChunkBoundaries | None = None
    finer: int = 1

    @classmethod
    def measure(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        by: Sequence[str],
        identity: Sequence[str] = (),
    ) -> SeriesOrder:
        """Find the long series in ``df`` and compute their chunk boundaries. This triggers a small Spark job.

        If a subset of ``by`` is unique within a series, passing it as ``identity`` makes that job cheaper.
        """
        return cls(keys, by, ChunkBoundaries.find(df, keys, by, identity or by))

    @property
    def is_cut(self) -> bool:
        """Whether any series is long enough to have been split into chunks."""
        return self.cuts is not None

    @property
    def parts(self) -> list[str]:
        """The partition columns of :meth:`chunked`: the series keys, plus the chunk if any series was split."""
        return [*self.keys, CHUNK] if self.is_cut else list(self.keys)

    @property
    def window(self) -> WindowSpec:
        """Ordered window over the rows of one chunk."""
        return Window.partitionBy(*self.parts).orderBy(*self.by)

    @property
    def earlier_chunks(self) -> WindowSpec:
        """Window over a series' preceding chunks, for a table with one row per chunk."""
        return (
            Window.partitionBy(*self.keys)
            .orderBy(CHUNK)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    def chunked(self, df: DataFrame) -> DataFrame:
        """Label each row with its chunk."""
        return self.cuts.label(df) if self.is_cut else df

    def long_series(self, df: DataFrame) -> DataFrame:
        """Return the rows of the series that were split, labelled with their chunk."""
        return self.cuts.long_series(df)

    def with_carry(
        self, df: DataFrame, per_chunk: DataFrame, *carry_cols: Column
    ) -> DataFrame:
        """Label rows with their chunk and join ``carry_cols``, computed on a table with one row per chunk.

        Rows of series that were not split get nulls.
        """
        carry = per_chunk.select(
            struct(*self.keys).alias(SERIES), col(CHUNK).alias("_carry_to"), *carry_cols
        )
        return self._by_chunk(
            join_by_chunk(self.chunked(df), carry, self.keys, "_carry_to").drop(
                SERIES, "_carry_to"
            )
        )

    def with_margins(self, df: DataFrame, before: int, after: int = 0) -> DataFrame:
        """Label rows with their chunk, and pad each chunk with ``before`` preceding and ``after`` following rows.

        The copied rows are flagged with ``IS_OVERLAP``.
        """
        rows = self.chunked(df).withColumn(IS_OVERLAP, lit(False))
        for n_rows, direction in ((before, desc), (after, asc)):
            if self.is_cut and n_rows:
                rows = rows.unionByName(self._margin(df, n_rows, direction))
        return rows

    def with_lags(self, df: DataFrame, lags: dict[str, tuple[str, int]]) -> DataFrame:
        """Add a column for each ``name: (column, k)``, holding that column lagged by ``k`` rows."""
        lagged = {
            name: lag(column, k).over(self.window) for name, (column, k) in lags.items()
        }
        padded = self.with_margins(df, before=max(k for _, k in lags.values()))
        return (
            padded.withColumns(lagged).filter(~col(IS_OVERLAP)).drop(CHUNK, IS_OVERLAP)
        )

    def with_sum_before(
        self, df: DataFrame, amount: Column, name: str, total: str | None = None
    ) -> DataFrame:
        """Add each series' running sum of ``amount``, excluding the current row, and optionally its ``total``."""
        before = coalesce(
            F.sum(amount).over(self.window.rowsBetween(Window.unboundedPreceding, -1)),
            lit(0),
        )
        overall = F.sum(amount).over(
            self.window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        )
        if self.is_cut:
            chunk_sums = (
                self.long_series(df)
                .groupBy(*self.parts)
                .agg(F.sum(amount).alias("_sum"))
            )
            df = self.with_carry(
                df,
                chunk_sums,
                F.sum("_sum").over(self.earlier_chunks).alias("_before"),
                F.sum("_sum").over(Window.partitionBy(*self.keys)).alias("_overall"),
            )
            before = before + coalesce("_before", lit(0))
            overall = coalesce("_overall", overall)
        new_cols = {name: before, total: overall} if total else {name: before}
        return df.withColumns(new_cols).drop(CHUNK, "_before", "_overall")

    def with_position(
        self, df: DataFrame, name: str = "position", total: str | None = None
    ) -> DataFrame:
        """Add a 0-based row number within each series and, optionally, the series' row count as ``total``."""
        return self.with_sum_before(df, lit(1), name, total)

    def fill_forward(self, df: DataFrame, column: str) -> DataFrame:
        """Forward-fill nulls in ``column`` with the last non-null value in the series."""
        filled = last(column, ignorenulls=True).over(self._so_far)
        if self.is_cut:
            last_value = max_by(column, when(col(column).isNotNull(), struct(*self.by)))
            per_chunk = (
                self.long_series(df)
                .groupBy(*self.parts)
                .agg(last_value.alias("_closing"))
            )
            carry_in = last("_closing", ignorenulls=True).over(self.earlier_chunks)
            df = self.with_carry(df, per_chunk, carry_in.alias("_opening"))
            filled = coalesce(filled, "_opening")
        return df.withColumn(column, filled).drop(CHUNK, "_opening")

    def with_run_number(
        self,
        df: DataFrame,
        lag_cols: Sequence[str],
        is_same_run: Column,
        name: str,
        keep_parts: bool = False,
    ) -> DataFrame:
        """Number each series' runs of consecutive rows from 1 (gaps and islands).

        A row continues the current run if ``is_same_run`` is true. That condition can reference the
        ``lag_cols`` of the current row, and those of the previous row as ``previous_<column>``.
        With ``keep_parts`` the result includes the :attr:`parts`, by which it can be grouped without a shuffle.
        """
        run_start = when(is_same_run, 0).otherwise(1)

        def with_previous(
            rows: DataFrame, window: WindowSpec, prefix: str = ""
        ) -> DataFrame:
            return rows.withColumns(
                {
                    f"previous_{column}": lag(prefix + column).over(window)
                    for column in lag_cols
                }
            )

        rows, runs_before = df, lit(0)
        if self.is_cut:
            sort_key = struct(*self.by)
            chunks = (
                with_previous(self._by_chunk(self.long_series(df)), self.window)
                .groupBy(*self.parts)
                .agg(
                    F.sum(run_start).alias("_runs"),
                    *[min_by(column, sort_key).alias(column) for column in lag_cols],
                    *[
                        max_by(column, sort_key).alias(f"_last_{column}")
                        for column in lag_cols
                    ],
                )
            )
            # Each chunk counts its first row as a run start. Subtract it if the run began in an earlier chunk.
            edges = with_previous(
                chunks, Window.partitionBy(*self.keys).orderBy(CHUNK), prefix="_last_"
            )
            offset = (
                F.sum(col("_runs") + run_start - 1).over(self.earlier_chunks)
                + run_start
                - 1
            )
            rows, runs_before = self.with_carry(
                df, edges, offset.alias("_before")
            ), coalesce("_before", lit(0))
        elif self.finer > 1:
            rows = self._by_chunk(df)
        run_number = F.sum(run_start).over(self._so_far) + runs_before
        output_cols = [*df.columns, CHUNK] if keep_parts and self.is_cut else df.columns
        return with_previous(rows, self.window).select(
            *output_cols, run_number.alias(name)
        )

    def _margin(
        self, df: DataFrame, n_rows: int, direction: Callable[[str], Column]
    ) -> DataFrame:
        """Return the ``n_rows`` overlap rows that precede (``F.desc``) or follow (``F.asc``) each chunk."""
        chunk_window = Window.partitionBy(*self.parts).orderBy(*map(direction, self.by))
        row = struct("_depth", *df.columns)
        edges = (
            self.long_series(df)
            .withColumn("_depth", row_number().over(chunk_window))
            .filter(col("_depth") <= n_rows)
            .groupBy(*self.parts)
            .agg(sort_array(collect_list(row)).alias("_edge"))
        )
        # Filtering can leave chunks nearly empty, so the overlap may span several of them.
        adjacent_chunks = (
            Window.partitionBy(*self.keys)
            .orderBy(direction(CHUNK))
            .rowsBetween(1, n_rows)
        )
        nearest_rows = F.slice(
            flatten(collect_list("_edge").over(adjacent_chunks)), 1, n_rows
        )
        overlap = edges.select(CHUNK, nearest_rows.alias("_rows")).select(
            inline("_rows"), CHUNK
        )
        return overlap.drop("_depth").withColumn(IS_OVERLAP, lit(True))

    def _by_chunk(self, chunked_df: DataFrame) -> DataFrame:
        """Repartition by chunk. Spark would otherwise reuse a partitioning by series, as it also co-locates chunks."""
        return spread(chunked_df, *self.parts, finer=self.finer)

    @property
    def _so_far(self) -> WindowSpec:
        return self.window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int, rank: str
) -> DataFrame:
    """Return the first ``n`` rows per key, with a 1-based row number in column ``rank``.

    For ``n`` up to 1,000 Spark applies the limit in each partition before the shuffle, so key skew is harmless.
    """
    ranked = df.withColumn(
        rank, row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(col(rank) <= n)
