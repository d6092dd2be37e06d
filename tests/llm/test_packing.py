"""Compare best-fit packing with a linear scan of bins, and packed sequences with per-document tokenization."""

import os
import random
import tracemalloc
import zlib
from collections import Counter
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import shiftright
from tokenizers import Tokenizer

from gridlens.llm import jobs, packing, tokens
from gridlens.llm.best_fit import best_fit_decreasing, count_used_bins
from gridlens.llm.packing import assemble_sequences, pack_chunks
from gridlens.llm.tokens import tokenize_and_chunk
from tests.llm.support import (
    make_documents_df,
    edge_case_docs,
    random_text,
    table_rows,
    make_long_text,
)
from tests.support import (
    to_sorted_pandas,
    make_dataframe,
    collect_sorted_rows,
    get_sample_dir,
)


def get_tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_chunks(docs, name, max_tokens):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    for doc_id, text in docs:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(token_ids), max_tokens)):
            chunk = token_ids[start : start + max_tokens]
            yield doc_id, chunk_index, start, len(chunk), chunk.tobytes()


def validate_and_count_sequences(packed_df, capacity):
    chunks = to_sorted_pandas(packed_df, "sequence_id", "offset")
    end_offsets = chunks.groupby("sequence_id").length.cumsum()
    assert (
        chunks.offset == end_offsets - chunks.length
    ).all() and end_offsets.max() <= capacity
    return chunks.sequence_id.nunique()


@pytest.fixture
def run_task(spark, monkeypatch):
    """Run per-word tokenization in-process, simulating a worker reused across tasks, so its memory can be measured."""
    monkeypatch.setattr(
        tokens, "map_partitions", lambda df, function, returns: function
    )
    tokenize_partition = tokenize_and_chunk(
        make_documents_df(spark, []),
        get_tokenizer_path(jobs.TOKENIZER_FILE),
        256,
        1,
        by_word=True,
    )

    def run(docs):
        batch = pa.record_batch(
            list(map(list, zip(*docs, strict=True))), names=["doc_id", "text"]
        )
        return [
            tuple(row.values())
            for columns in tokenize_partition([batch])
            for row in pa.table(columns).to_pylist()
        ]

    run([(0, "first")])
    return run


def measure_retained_bytes(run_task, texts):
    """Return the additional bytes the worker retains after running one task per text."""
    baseline_bytes = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        for text in texts:
            run_task([(1, text)])
        return (
            tracemalloc.get_traced_memory()[0]
            + pa.total_allocated_bytes()
            - baseline_bytes
        )
    finally:
        tracemalloc.stop()


@settings(deadline=None)
@given(st.lists(st.integers(1, 60), max_size=200))
def test_best_fit_matches_linear_scan(sizes):
    free_space, expected = [], []
    for size in sorted(sizes, reverse=True):
        _, bin_id = min(
            [(free, n) for n, free in enumerate(free_space) if free >= size],
            default=(0, len(free_space)),
        )
        free_space += [50] * (bin_id == len(free_space))
        free_space[bin_id] -= size
        expected.append((size, bin_id))
    placements = best_fit_decreasing(Counter(sizes).items(), 50)
    assert [
        (size, bin_id) for size, count, bin_id in placements for _ in range(count)
    ] == expected


def test_tree_stays_balanced_when_bins_are_inserted_in_sorted_order():
    assert (
        count_used_bins(
            best_fit_decreasing([(size, 1) for size in range(1, 20_000)], 20_000)
        )
        == 10_000
    )


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_packed_sequences_preserve_all_documents(spark, name, by_word):
    docs = [
        *edge_case_docs(),
        *[(20, "It's ΟΔΟΣ ́é <|endoftext|> 12")] * 2,
        (21, "a " * 255),
        (22, "a " * 256),
    ]
    docs += [(23, ".Dr. J\N{COMBINING CARON}'LL, e.g...,'s A"), (24, ",b")]
    packed_df = pack_chunks(
        tokenize_and_chunk(
            make_documents_df(spark, docs), get_tokenizer_path(name), 256, 1, by_word
        ),
        256,
    )
    assert collect_sorted_rows(packed_df.drop("sequence_id", "offset")) == sorted(
        reference_token_chunks(docs, name, 256)
    )

    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert len(sequences) == validate_and_count_sequences(packed_df, 256)
    for chunk in packed_df.collect():
        sequence = sequences[chunk.sequence_id]
        assert (
            sequence.ids[4 * chunk.offset :].startswith(chunk.ids)
            and chunk.doc_id in sequence.doc_ids
        )


@pytest.mark.parametrize(
    "lengths", [range(1, 700), range(501, 600), [1]], ids=["mixed", "over half", "tiny"]
)
def test_hierarchical_packing_is_nearly_as_efficient_as_single_node(spark, lengths):
    rng = random.Random(4)
    rows = [(n, 0, rng.choice(lengths), "kept", "replaced") for n in range(3000)]
    chunks_df = make_dataframe(
        spark, rows, "doc_id long, piece int, length long, node string, offset string"
    )
    packed_df = pack_chunks(chunks_df, 1000, leaf_pieces=100)
    assert collect_sorted_rows(
        packed_df.select("doc_id", "piece", "length", "node")
    ) == [row[:4] for row in rows]
    baseline_bins = count_used_bins(
        best_fit_decreasing(Counter(row[2] for row in rows).items(), 1000)
    )
    assert validate_and_count_sequences(packed_df, 1000) <= 1.01 * baseline_bins + 1


def test_repacks_underfilled_bins_and_splits_oversized_parent_nodes(spark, monkeypatch):
    monkeypatch.setattr(packing, "FAN_IN", 4)
    chunks_df = spark.range(1600).selectExpr(
        "id AS doc_id", "0 AS piece", "6L AS length"
    )
    node_counts = (
        pack_chunks(chunks_df, 10, leaf_pieces=50)
        .groupBy(shiftright("sequence_id", 32))
        .count()
        .collect()
    )
    assert sorted(node for node, _ in node_counts) == list(range(32, 40))
    assert (
        sum(n for _, n in node_counts) == 1600
        and max(n for _, n in node_counts) < 1.5 * 4 * 50
    )


def test_long_text_is_chunked_and_packed_without_token_loss(spark):
    docs = [(1, make_long_text(seed=1)), (2, "short")]
    expected = [
        (*row[:4], zlib.crc32(row[4]))
        for row in reference_token_chunks(docs, jobs.TOKENIZER_FILE, 4096)
    ]
    assert (
        collect_sorted_rows(
            jobs.build_packing_plan(make_documents_df(spark, docs)).drop(
                "sequence_id", "offset"
            )
        )
        == expected
    )


def test_word_cache_has_low_memory_overhead_per_entry(run_task):
    texts = [
        " ".join(f"w{n}" for n in range(start, start + 5000))
        for start in range(0, 30_000, 5000)
    ]
    assert measure_retained_bytes(run_task, texts) < 64 * 30_000


def test_word_cache_memory_is_bounded_for_long_words(run_task, monkeypatch):
    monkeypatch.setitem(vars(tokens), "REMEMBERED_BYTES", 200_000)
    rng = random.Random(5)
    assert (
        measure_retained_bytes(run_task, [rng.randbytes(2500).hex() for _ in range(60)])
        < 2 * 200_000
    )


def test_worker_reuses_tokenizer_across_tasks(run_task):
    with mock.patch.object(tokens, "Tokenizer", wraps=Tokenizer) as tokenizer_spy:
        run_task([(1, "second")])
    assert not tokenizer_spy.from_str.called


@pytest.mark.parametrize("limit", [0, 8000, 2**25])
def test_token_ids_do_not_depend_on_cache_state(run_task, monkeypatch, limit):
    monkeypatch.setattr(tokens, "REMEMBERED_BYTES", limit)
    monkeypatch.setattr(tokens, "MAX_CHUNKS", 3)
    docs = list(
        enumerate(
            [
                *[random_text(40, seed, vocabulary=600) for seed in range(30)],
                "",
                " ",
                "漢字 🙂 \x00",
            ]
            * 2
        )
    )
    assert [chunk for doc in docs for chunk in run_task([doc])] == list(
        reference_token_chunks(docs, jobs.TOKENIZER_FILE, 256)
    )


def test_no_documents(spark):
    assert (
        collect_sorted_rows(jobs.build_packing_plan(make_documents_df(spark, []))) == []
    )


def test_job_checksums_each_chunk_and_packs_efficiently(spark):
    data_dir = get_sample_dir("sf0.01")
    chunks = list(
        reference_token_chunks(
            table_rows(data_dir, "documents", "doc_id", "text"),
            jobs.TOKENIZER_FILE,
            4096,
        )
    )
    packed_df = jobs.packed_sequences(spark, data_dir)
    assert collect_sorted_rows(packed_df.drop("sequence_id", "offset")) == sorted(
        (*row[:4], zlib.crc32(row[4])) for row in chunks
    )
    assert (
        validate_and_count_sequences(packed_df, 4096)
        <= 1.01 * sum(row[3] for row in chunks) / 4096
    )
