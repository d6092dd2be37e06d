"""An index for exact inner-product search over a table of labelled vectors.

The top levels of a :mod:`gridlens.llm.gnat` tree partition the rows into *cells* and determine which cells a query
must search. A cell is one *block* of bounded size, or several if it is too large. A task loads one block at a time,
builds the lower tree levels locally, and streams the queries routed to that block.

Pruning effectiveness depends on the data. With clustered vectors, a query searches only a few cells. With vectors
spread uniformly over many dimensions, it searches all of them, and the cost is that of a blocked cross join.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    broadcast,
    col,
    count,
    desc,
    forall,
    greatest,
    isnotnull,
    lit,
    pmod,
    size,
    xxhash64,
)

from gridlens.llm.batches import lengths_to_offsets, find_equal_runs
from gridlens.llm.gnat import Tree
from gridlens.llm.vector_block import (
    HIGHEST,
    VectorBlock,
    Quantizer,
    Shortlists,
    get_window_bounds,
)
from gridlens.llm.words import combine
from gridlens.operators.arrow import (
    Batches,
    Columns,
    matrix_to_column,
    map_partitions,
    map_rows,
    scalar,
    slice_batches,
    create_small_df,
    column_to_numpy,
)
from gridlens.operators.ordered import top_n_per_key
from gridlens.runtime import materialize, shuffle_partitions, task_rows

# Target and minimum sampled rows per cell. The minimum caps the number of cells; past that cap, cells get larger.
SAMPLES_PER_CELL = 256
MIN_SAMPLES_PER_CELL = 16
ROWS_PER_BATCH = 2048
# A vector counts as one row per this many dimensions, which bounds the size of blocks and the sample in bytes.
ROW_DIMENSIONS = 128

_QUERY_SCHEMA = (
    "vec_id long, label long, vector binary, floors array<long>, ceilings array<long>"
)


@dataclass(frozen=True)
class VectorIndex:
    """A distributed vector index. ``rows`` has ``vec_id``, ``label``, the packed ``vector`` and its ``block``."""

    rows: DataFrame
    layout: "Layout"

    @staticmethod
    def build(vectors: DataFrame, scale: float, sample_rows: int) -> "VectorIndex":
        """Index all valid rows, as defined by :func:`gridlens.llm.hard_negatives.mine_hard_negatives`.

        Top-level split points are chosen from at most ``sample_rows`` rows. Ranges are computed from all rows.
        """
        spark = vectors.sparkSession
        max_abs = greatest(
            F.abs(array_min("embedding")), F.abs(array_max("embedding")), lit(0)
        )
        component_bound = max_abs.cast("double") * scale + 1
        # The overflow check also rejects NaN and infinite components.
        is_scorable = forall("embedding", isnotnull) & (
            size("embedding") * component_bound * component_bound < 2.0**63
        )
        typed_df = vectors.selectExpr(
            "CAST(vec_id AS long) AS vec_id",
            "CAST(label AS long) AS label",
            "embedding",
        )
        valid_df = typed_df.dropna().filter(is_scorable)
        n_rows, dimensions, max_bound = valid_df.agg(
            count("*"), F.max(size("embedding")), F.max(component_bound)
        ).first()
        grid = Quantizer(scale, dimensions or 1, int(max_bound or 0))

        # Each extra block adds a copy of a query, so shrink blocks only enough to keep all tasks busy.
        row_weight = math.ceil(grid.dimensions / ROW_DIMENSIONS)
        max_block_rows = math.ceil(task_rows(spark) / row_weight)
        block_rows = min(
            max(n_rows // shuffle_partitions(spark), max_block_rows // 8, 1),
            max_block_rows,
        )
        n_cells = math.ceil(n_rows / block_rows)
        sample_df = valid_df.orderBy(xxhash64("vec_id")).limit(
            min(sample_rows // row_weight, SAMPLES_PER_CELL * n_cells)
        )
        sample = grid.round_down(
            sample_df.select("embedding").toArrow()["embedding"].combine_chunks()
        )
        tree = Tree.grow(
            sample, max(len(sample) // max(n_cells, 1), MIN_SAMPLES_PER_CELL)
        )

        assign_cells = partial(_assign_cells, grid=grid, tree=tree)
        assigned_df = map_rows(
            valid_df,
            ["vec_id", "label"],
            assign_cells,
            "vector binary, cell long",
            ROWS_PER_BATCH,
        )
        deduplicated_df = materialize(
            top_n_per_key(assigned_df, ["vec_id"], ["label", "vector"], 1, "rank").drop(
                "rank"
            )
        )
        tree, sizes = _measure(deduplicated_df, grid, tree)
        is_cell = np.array([not children for children in tree.children])
        layout = Layout(
            grid, tree, lengths_to_offsets(np.maximum(-(-sizes // block_rows), is_cell))
        )
        return VectorIndex(layout.with_blocks(deduplicated_df), layout)

    def search(self, queries: DataFrame, k: int, same_label: bool) -> DataFrame:
        """Return the top ``k`` matches in each score window of each query, excluding the query itself.

        Matches have the query's label if ``same_label`` is true, and a different label otherwise.
        ``queries`` is a subset of ``rows`` with the arrays ``floors`` and ``ceilings``: the minimum and maximum
        score of each window. Returns ``query_id``, 0-based ``window``, ``vec_id``, ``score`` and 1-based ``rank``.
        Matches are ranked by descending score, then ascending id.

        Each query first probes one block of its own cell. Those matches raise its lower bounds, which narrows
        its search annuli for the full tree traversal.
        """
        layout = self.layout
        search_blocks = partial(self._answer, k=k, same_label=same_label)
        queries = queries.select("vec_id", "label", "vector", "floors", "ceilings")
        narrowed_df = search_blocks(
            map_partitions(queries, layout.send_home, f"block int, {_QUERY_SCHEMA}"),
            _with_updated_bounds,
            _QUERY_SCHEMA,
        )
        routed_df = map_partitions(
            narrowed_df, layout.send_around, f"block int, {_QUERY_SCHEMA}"
        )
        matches_df = search_blocks(
            routed_df,
            _to_match_columns,
            "query_id long, window int, vec_id long, score long",
        )
        return top_n_per_key(
            matches_df, ["query_id", "window"], [desc("score"), "vec_id"], k, "rank"
        )

    def _answer(
        self,
        routed_df: DataFrame,
        format_results: Callable,
        output_schema: str,
        k: int,
        same_label: bool,
    ) -> DataFrame:
        """Co-partition rows and queries by block, search each block, and apply ``format_results`` to the matches."""
        grid = self.layout.grid
        n_tasks = min(
            int(self.layout.bounds[-1]), shuffle_partitions(routed_df.sparkSession)
        )
        combined_df = self.rows.unionByName(
            routed_df, allowMissingColumns=True
        ).repartitionById(n_tasks, "block")

        def search_partition(batches: Batches) -> Iterator[Columns]:
            for block, queries in _iter_blocks_with_queries(batches, grid, same_label):
                yield format_results(block, queries, block.search(queries, k))

        return map_partitions(
            combined_df.sortWithinPartitions("block", isnotnull("floors"), "vec_id"),
            search_partition,
            output_schema,
        )


@dataclass(frozen=True)
class Layout:
    """Index metadata shared with every task. Node ``n`` owns the blocks in ``range(bounds[n], bounds[n + 1])``."""

    grid: Quantizer
    tree: Tree
    bounds: np.ndarray

    def with_blocks(self, df: DataFrame) -> DataFrame:
        """Replace each row's ``cell`` with one of that cell's blocks, chosen by hashing ``vec_id``."""
        block_spans = zip(
            self.bounds.tolist(), np.diff(self.bounds).tolist(), strict=False
        )
        cell_records = [
            {"cell": cell, "first": first_block, "n": n_blocks}
            for cell, (first_block, n_blocks) in enumerate(block_spans)
            if n_blocks
        ]
        cells_df = broadcast(
            create_small_df(
                df.sparkSession, cell_records, "cell long, first int, n int"
            )
        )
        block = col("first") + pmod(F.hash("vec_id"), "n")
        return df.join(cells_df, "cell").select(
            "vec_id", "label", "vector", block.alias("block")
        )

    def send_home(self, batches: Batches) -> Iterator[Columns]:
        """Route each query to one block of the cell that its vector falls in."""
        for queries in batches:
            cell = self.tree.place(self.grid.unpack(queries["vector"]))
            id_hash = (
                combine(column_to_numpy(queries, "vec_id").view(np.uint64), 0) >> 1
            ).astype(np.int64)
            yield _batch_to_columns(queries) | {
                "block": self.bounds[cell] + id_hash % np.diff(self.bounds)[cell]
            }

    def send_around(self, batches: Batches) -> Iterator[Columns]:
        """Replicate each query to every block of the cells that the tree can't prune."""
        for queries in batches:
            for cell, query_idx in self.tree.visits(
                self.grid.unpack(queries["vector"]), *get_window_bounds(queries)
            ):
                query_cols = _batch_to_columns(queries.take(query_idx))
                for block in range(self.bounds[cell], self.bounds[cell + 1]):
                    yield query_cols | {"block": np.full(len(query_idx), block)}


def _assign_cells(batch: pa.RecordBatch, grid: Quantizer, tree: Tree) -> Columns:
    vectors = grid.round_down(batch["embedding"])
    return {"vector": grid.pack(vectors), "cell": tree.place(vectors)}


def _measure(df: DataFrame, grid: Quantizer, tree: Tree) -> tuple[Tree, np.ndarray]:
    """Return the tree with its ranges updated to cover all rows, and the row count of each cell."""

    def compute_partition_stats(batches: Batches) -> Iterator[Columns]:
        local_tree = tree
        sizes = np.zeros(len(tree.points), dtype=np.int64)
        for batch in batches:
            local_tree = local_tree.covering(
                grid.unpack(batch["vector"]), column_to_numpy(batch, "cell")
            )
            sizes += np.bincount(column_to_numpy(batch, "cell"), minlength=len(sizes))
        nonempty_idx = node, reference = np.nonzero(local_tree.low <= local_tree.high)
        range_cols = {
            "low": local_tree.low[nonempty_idx],
            "high": local_tree.high[nonempty_idx],
        }
        yield range_cols | {"node": node, "reference": reference, "n": sizes[node]}

    partition_stats_df = map_partitions(
        df,
        compute_partition_stats,
        "node long, reference long, low double, high double, n long",
    )
    stats = (
        partition_stats_df.groupBy("node", "reference")
        .agg(F.min("low"), F.max("high"), F.sum("n"))
        .toArrow()
    )
    node, reference, min_low, max_high, n_rows = (
        column_to_numpy(stats, name) for name in stats.column_names
    )
    low = tree.low.copy()
    high = tree.high.copy()
    sizes = np.zeros(len(tree.points), dtype=np.int64)
    low[node, reference], high[node, reference], sizes[node] = min_low, max_high, n_rows
    return replace(tree, low=low, high=high), sizes


def _iter_blocks_with_queries(
    batches: Batches, grid: Quantizer, same_label: bool
) -> Iterator[tuple[VectorBlock, pa.RecordBatch]]:
    runs = (
        batch.slice(*run)
        for batch in batches
        for run in zip(*find_equal_runs(column_to_numpy(batch, "block")), strict=True)
    )
    for _, chunks in groupby(runs, key=partial(scalar, name="block")):
        row_batches, block = [], None
        for chunk in chunks:
            n_rows = chunk["floors"].null_count
            if block is None:
                row_batches.append(chunk.slice(0, n_rows))
            for queries in slice_batches([chunk.slice(n_rows)], ROWS_PER_BATCH):
                block = block or VectorBlock(
                    pa.concat_batches(row_batches), grid, same_label
                )
                yield block, queries


def _with_updated_bounds(
    _block: VectorBlock, queries: pa.RecordBatch, best: Shortlists
) -> Columns:
    return _batch_to_columns(queries) | {
        "floors": matrix_to_column(best.floors),
        "ceilings": matrix_to_column(best.ceilings),
    }


def _to_match_columns(
    block: VectorBlock, queries: pa.RecordBatch, best: Shortlists
) -> Columns:
    match_idx = query, window, _ = np.nonzero(best.rows != HIGHEST)
    ids = {
        "query_id": column_to_numpy(queries, "vec_id")[query],
        "vec_id": block.ids[best.rows[match_idx]],
    }
    return ids | {"window": window, "score": best.scores[match_idx]}


def _batch_to_columns(batch: pa.RecordBatch) -> Columns:
    return dict(zip(batch.column_names, batch.columns, strict=True))
