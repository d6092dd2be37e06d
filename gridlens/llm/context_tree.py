"""A byte-level language model using context-tree weighting (Willems, Shtarkov and Tjalkens, 1995).

Each byte is decomposed into eight binary decisions, identified by their bit prefixes. Each decision has
a context tree over the previous byte, the previous two bytes, and so on. Every node uses the
Krichevsky-Trofimov (KT) estimator and is weighted against its children by likelihood on the training data.

An *n-gram* is a byte and its context, packed into an integer with the newest byte most significant. A *node*
packs a decision and a context in the same layout, so dropping its least significant byte gives its parent.
Nodes have at most 256 children, so no join or aggregation here has a hot key.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow import compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    log,
    log10,
    sequence,
    shiftright,
)

from gridlens.llm.batches import to_bytes_and_offsets, single_string_array
from gridlens.llm.lookup import KEY_SLICE_BYTES, Corpus, KeyBatches
from gridlens.runtime import materialize

# This byte never occurs in UTF-8, so it serves as the end-of-text marker and as padding for the initial context.
BOUNDARY_BYTE = 0xFF
MAX_DEPTH = 6


def context_tree_scores(corpus: Corpus, depth: int = 4) -> DataFrame:
    """Score every document with contexts of up to ``depth`` bytes.

    The model is trained once and then frozen. It scores the bytes of each ASCII-lowercased text plus an
    end-of-text marker. Returns ``doc_id``, ``n_bytes`` (including the marker), ``log10_probability``
    and ``bits_per_byte``.

    Null or empty text is scored as the marker alone, and long texts are never truncated. Without training
    data, every byte costs eight bits. Empty input returns an empty result. For the handling of null IDs,
    duplicate IDs and extra columns, see :meth:`gridlens.llm.lookup.Corpus.of`.
    """
    if not 0 <= depth <= MAX_DEPTH:
        raise ValueError(f"depth must lie between 0 and {MAX_DEPTH}.")
    iter_ngrams = partial(_iter_ngram_chunks, depth=depth)
    counts = corpus.count_keys(iter_ngrams, with_unseen=True)
    doc_totals = corpus.sum_values(
        iter_ngrams, materialize(ngram_probabilities(counts, depth))
    )
    return doc_totals.select(
        "doc_id",
        col("n_keys").alias("n_bytes"),
        col("total").alias("log10_probability"),
        (-col("total") / col("n_keys") / math.log10(2)).alias("bits_per_byte"),
    )


def ngram_probabilities(counts: DataFrame, depth: int) -> DataFrame:
    """Compute the log10 probability (``value``) of the last byte of each n-gram (``key``) from n-gram counts."""
    context_bits = 8 * depth
    decisions = counts.withColumn("rest", explode(sequence(lit(0), lit(7)))).selectExpr(
        "key",
        "count",
        f"shiftright(key, {context_bits} + rest) & 1 AS bit",
        f"""shiftleft(shiftright(256 + shiftright(key, {context_bits}), rest + 1), {context_bits})
            + (key & {2**context_bits - 1}) AS node""",
    )
    leaves = decisions.groupBy("node").agg(
        expr("sum(count * (1 - bit))").alias("zeros"),
        expr("sum(count * bit)").alias("ones"),
    )
    leaf_probs = _mix_leaf_probabilities(_compute_node_weights(leaves, depth))
    bit_prob = expr("if(bit = 1, p_one, p_zero)")
    return (
        decisions.join(leaf_probs, "node")
        .groupBy("key")
        .agg(F.sum(log10(bit_prob)).alias("value"))
    )


def _iter_ngram_chunks(batch: pa.RecordBatch, depth: int) -> KeyBatches:
    """Yield a batch's n-grams. An oversized text (always the first row) is chunked with overlapping context."""
    row_indices = np.arange(len(batch))
    text = batch["text"][0].as_buffer()
    if len(text) > KEY_SLICE_BYTES:
        for start in range(0, len(text) + 1, KEY_SLICE_BYTES):
            overlap = min(start, depth)
            ngrams, _ = _extract_ngrams(
                single_string_array(
                    text[start - overlap : start + KEY_SLICE_BYTES].to_pybytes()
                ),
                depth,
            )
            chunk_ngrams = ngrams[overlap : overlap + KEY_SLICE_BYTES]
            yield row_indices[:1], chunk_ngrams, np.array([0, len(chunk_ngrams)])
        row_indices = row_indices[1:]
    if len(row_indices):
        yield row_indices, *_extract_ngrams(batch["text"][row_indices[0] :], depth)


def _extract_ngrams(texts: pa.Array, depth: int) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = to_bytes_and_offsets(pc.ascii_lower(texts))
    padding = np.full(8, BOUNDARY_BYTE, dtype=np.uint8)
    stream = np.concatenate(
        [padding[:depth], np.insert(data, offsets[1:], BOUNDARY_BYTE), padding]
    )
    offsets = offsets + np.arange(len(offsets))
    ngrams = np.ndarray(offsets[-1], "<i8", stream, strides=1) & (
        256 ** (depth + 1) - 1
    )
    for position in range(depth):
        # Mask context bytes that belong to the previous text.
        indices = offsets[:-1][np.diff(offsets) > position] + position
        ngrams[indices] |= 256 ** (depth - position) - 1
    return ngrams, offsets


def _compute_node_weights(leaves: DataFrame, depth: int) -> list[DataFrame]:
    """Compute node weights bottom-up and return one DataFrame per tree level, roots first.

    ``weighted`` is the log probability that a node's subtree assigns to its training bits. ``own`` is
    the fraction of that probability contributed by the node's own KT estimate.
    """
    log_kt = _log_kt_estimate(col("zeros"), col("ones"))
    levels = [materialize(leaves.withColumns({"weighted": log_kt, "own": lit(1.0)}))]
    for _ in range(depth):
        children = levels[0].withColumn("node", shiftright("node", 8))
        nodes = children.groupBy("node").agg(
            F.sum("zeros").alias("zeros"),
            F.sum("ones").alias("ones"),
            F.sum("weighted").alias("split"),
        )
        weighted_nodes = nodes.withColumn("whole", log_kt).selectExpr(
            "node",
            "zeros",
            "ones",
            "greatest(whole, split) + log1p(exp(-abs(whole - split))) - ln(2) AS weighted",
            "1 / (1 + exp(split - whole)) AS own",
        )
        levels.insert(0, materialize(weighted_nodes))
    return levels


def _mix_leaf_probabilities(levels: list[DataFrame]) -> DataFrame:
    """Compute each leaf's ``p_zero`` and ``p_one`` as a weighted mixture of the estimates on its root-to-leaf path."""
    mixture = None
    for nodes in levels:
        if mixture is None:
            nodes = nodes.withColumns(
                {"p_zero": lit(0.0), "p_one": lit(0.0), "weight_left": lit(1.0)}
            )
        else:
            parents = mixture.withColumnRenamed("node", "parent")
            nodes = nodes.withColumn("parent", shiftright("node", 8)).join(
                parents, "parent"
            )
        mixture = nodes.selectExpr(
            "node",
            "p_zero + weight_left * own * (zeros + 0.5D) / (zeros + ones + 1) AS p_zero",
            "p_one + weight_left * own * (ones + 0.5D) / (zeros + ones + 1) AS p_one",
            "weight_left * (1 - own) AS weight_left",
        )
    return mixture


def _log_kt_estimate(zeros: Column, ones: Column) -> Column:
    """Return the Krichevsky-Trofimov log probability of a sequence with the given bit counts."""
    return (
        _log_gamma(zeros + 0.5)
        + _log_gamma(ones + 0.5)
        - _log_gamma(zeros + ones + 1.0)
        - math.log(math.pi)
    )


def _log_gamma(x: Column) -> Column:
    """Approximate log-gamma using Stirling's series at ``x + 8`` (accurate to nine digits) and the gamma recurrence."""
    z = x + 8
    series = (
        (z - 0.5) * log(z)
        - z
        + math.log(2 * math.pi) / 2
        + 1 / (12 * z)
        - 1 / (360 * z**3)
        + 1 / (1260 * z**5)
    )
    return series - log(math.prod(x + step for step in range(8)))
