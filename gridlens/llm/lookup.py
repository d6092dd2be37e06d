"""Counting and looking up the many small keys of texts, such as words, without a row per occurrence.

A table of values by key grows with the corpus, so it is never forced into a broadcast. Instead, documents
are dealt into blocks of bounded size. Each block asks for its distinct keys by a join, and gets their values.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, octet_length, pmod

from gridlens.llm.batches import iter_text_slices
from gridlens.llm.corpus import deduplicate_by_doc_id, texts
from gridlens.operators.arrow import Batches, Columns, map_partitions, column_to_numpy
from gridlens.runtime import materialize, shuffle_partitions

# Gives the 64-bit keys of a slice's texts in parts of bounded size. A part has the rows that it speaks for,
# their keys, at least one each, and the bounds of each row among these. A very long text has several parts.
KeyBatches = Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]
KeyExtractor = Callable[[pa.RecordBatch], KeyBatches]

BLOCK_BYTES = 2**24
# What a row takes in a block besides its text.
ROW_BYTES = 16
# There may be a key for every byte, so slices are smaller than elsewhere.
KEY_SLICE_BYTES = 2**20


@dataclass(frozen=True)
class Corpus:
    """``docs`` has ``doc_id``, ``text``, and ``learn`` for the documents that models may learn from."""

    docs: DataFrame
    n_blocks: int

    @staticmethod
    def of(
        docs: DataFrame, learn_from: Column, block_bytes: int = BLOCK_BYTES
    ) -> "Corpus":
        """Measure ``docs`` for scoring.

        A null text is the empty one, and a null in ``learn_from`` means no. Rows without an id are left
        out. Rows that share one are all learnt from, and scored once, by the text that sorts last.
        Other columns are ignored.
        """
        marked = texts(
            docs.withColumn("learn", coalesce(learn_from, lit(False))), "learn"
        )
        total = marked.agg(F.sum(octet_length("text") + ROW_BYTES)).first()[0] or 0
        n_blocks = max(
            -(-total // block_bytes), docs.sparkSession.sparkContext.defaultParallelism
        )
        # A few blocks left over would double some tasks' work. Sharing them out makes a block at most half larger.
        n_tasks = min(n_blocks, shuffle_partitions(docs.sparkSession))
        return Corpus(marked, n_tasks * round(n_blocks / n_tasks))

    def count_keys(self, keys_of: KeyExtractor, with_unseen: bool = False) -> DataFrame:
        """Each ``key`` of the documents to learn from, and its ``count``. ``with_unseen`` adds the others' at zero."""

        def run(batches: Batches) -> Iterator[Columns]:
            for batch in iter_text_slices(batches, 2 * BLOCK_BYTES):
                for learn in (False, True):
                    keys, counts = _count_distinct_keys(
                        [batch.filter(pc.equal(batch["learn"], learn))], keys_of
                    )
                    yield {"key": keys, "count": counts * learn}

        counted = self.docs if with_unseen else self.docs.where("learn")
        counts = map_partitions(
            counted.select("text", "learn"), run, "key long, count long"
        )
        return materialize(
            counts.repartition("key").groupBy("key").agg(F.sum("count").alias("count"))
        )

    def sum_values(self, keys_of: KeyExtractor, table: DataFrame) -> DataFrame:
        """Per ``doc_id``: ``n_keys``, ``n_found`` as a ``key`` of ``table``, and the ``total`` of their ``value``.

        The texts are shuffled once, however many tables one query looks up. Blocks go to the tasks in turn,
        since a hash would give some tasks several of them and others none.
        """
        n_tasks = min(self.n_blocks, shuffle_partitions(self.docs.sparkSession))
        # As the block can't be null, no step infers a null check of its own and so loses the shared shuffle.
        block = coalesce(pmod(F.hash("doc_id"), lit(self.n_blocks)), lit(0)).alias(
            "block"
        )
        dealt = self.docs.select(block, "doc_id", "text").repartitionById(
            n_tasks, "block"
        )
        blocks = deduplicate_by_doc_id(dealt, "block").groupBy("block")
        asked = blocks.applyInArrow(
            lambda docs: _build_lookup_requests(docs, keys_of), "asker int, key long"
        )
        answers = (
            asked.join(table.select("key", "value"), "key")
            .repartitionById(n_tasks, "asker")
            .groupBy("asker")
        )
        return blocks.cogroup(answers).applyInArrow(
            lambda docs, values: _sum_lookup_values(docs, keys_of, values),
            "doc_id long, n_keys long, n_found long, total double",
        )


def _count_distinct_keys(
    batches: Batches, keys_of: KeyExtractor
) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys of some rows, and how often each occurs."""
    tallies = [np.empty((2, 0), dtype=np.int64)]
    for piece in iter_text_slices(batches, KEY_SLICE_BYTES):
        tallies += [
            np.unique(keys, return_counts=True) for _, keys, _ in keys_of(piece)
        ]
    keys, counts = np.hstack(tallies)
    index, distinct = pd.factorize(keys, sort=True)
    return distinct, np.bincount(index, counts).astype(np.int64)


def _build_lookup_requests(block: pa.Table, keys_of: KeyExtractor) -> pa.Table:
    keys, _ = _count_distinct_keys(block.to_batches(), keys_of)
    return pa.table({"asker": pa.repeat(block["block"][0], len(keys)), "key": keys})


def _sum_lookup_values(
    block: pa.Table, keys_of: KeyExtractor, answers: pa.Table
) -> pa.Table:
    known = pd.Index(column_to_numpy(answers, "key"))
    values = np.append(column_to_numpy(answers, "value"), 0.0)
    sums = []
    for piece in iter_text_slices(block.to_batches(), KEY_SLICE_BYTES):
        (n_keys, n_found), total = np.zeros((2, len(piece)), dtype=np.int64), np.zeros(
            len(piece)
        )
        for rows, keys, bounds in keys_of(piece):
            index = known.get_indexer(keys)
            n_keys[rows] += np.diff(bounds)
            n_found[rows] += np.add.reduceat(index >= 0, bounds[:-1], dtype=np.int64)
            total[rows] += np.add.reduceat(values[index], bounds[:-1])
        sums.append(
            pa.table(
                {
                    "doc_id": piece["doc_id"],
                    "n_keys": n_keys,
                    "n_found": n_found,
                    "total": total,
                }
            )
        )
    return pa.concat_tables(sums)
