"""Test sharding: co-location of duplicate texts, contiguous slots, size balance and output files."""

import random
import zlib
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import parquet

from gridlens.llm import jobs, sharding
from gridlens.llm.best_fit import best_fit_decreasing, rebalance_bins
from gridlens.llm.sharding import assign_shards, find_shard_capacity, write_shards
from tests.llm.support import (
    make_documents_df,
    edge_case_docs,
    table_rows,
    make_long_text,
)
from tests.support import to_sorted_pandas, collect_sorted_rows, get_sample_dir


def validate_and_get_shard_sizes(assignment_df, docs):
    """Check the shard assignment invariants and return the sorted shard sizes in bytes."""
    contents = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    assert collect_sorted_rows(
        assignment_df.select("doc_id", "size", "text_crc32")
    ) == sorted(
        (doc_id, len(content) + 8, zlib.crc32(content)) for doc_id, content in contents
    )
    rows = to_sorted_pandas(assignment_df, "shard", "slot")
    assert (rows.slot == rows.groupby("shard").cumcount()).all()
    assert rows.groupby(rows.doc_id.map(dict(contents))).shard.nunique().max() == 1
    shard_sizes = rows.groupby("shard")["size"].sum()
    assert list(shard_sizes.index) == list(range(len(shard_sizes)))
    return sorted(shard_sizes)


def reference_best_fit(sizes, capacity):
    loads = []
    for size in sorted(sizes, reverse=True):
        if best_fit_load := max(
            (load for load in loads if load + size <= capacity), default=0
        ):
            loads.remove(best_fit_load)
        loads.append(best_fit_load + size)
    return sorted(loads)


@pytest.fixture
def short_docs(monkeypatch):
    monkeypatch.setattr(sharding, "PAGE_GROUPS", 4)
    rng = random.Random(5)
    return [
        (100 + n, f"{n % 500:03d}" + "é" * rng.choice([0, 5, n % 90]))
        for n in range(700)
    ]


@pytest.mark.usefixtures("small_pieces")
def test_isolates_oversized_groups_and_balances_remaining_shards(spark, short_docs):
    docs = [
        *edge_case_docs(),
        *short_docs,
        *short_docs[:9],
        *[(1000 + n, "a crowd of copies " * 5) for n in range(400)],
    ]
    shard_sizes = validate_and_get_shard_sizes(
        assign_shards(make_documents_df(spark, docs), n_shards=9), docs
    )
    assert shard_sizes[6:] == [400 * 98, 100_008, len(edge_case_docs()[-1][1]) + 8]
    assert shard_sizes[5] <= 1.01 * shard_sizes[0]


def test_fixed_capacity_sharding_matches_reference_best_fit(
    spark, short_docs, tmp_path
):
    group_sizes = Counter()
    for _, text in short_docs:
        group_sizes[text] += len(text.encode()) + 8
    docs_df = make_documents_df(spark, short_docs)
    assignment_df = assign_shards(docs_df, capacity=2000)
    shard_sizes = validate_and_get_shard_sizes(assignment_df, short_docs)
    assert shard_sizes == reference_best_fit(group_sizes.values(), 2000)

    write_shards(docs_df, assignment_df, str(tmp_path / "shards"))
    files = [
        parquet.read_table(path).to_pydict()
        for path in tmp_path.glob("shards/shard=*/*.parquet")
    ]
    assert len(files) == len(shard_sizes) and all(
        file["slot"] == list(range(len(file["slot"]))) for file in files
    )
    assert (
        sorted(
            row
            for file in files
            for row in zip(file["doc_id"], file["text"], strict=True)
        )
        == short_docs
    )


@pytest.mark.parametrize("n_docs", [25, 100, 241])
def test_equal_size_texts_are_distributed_evenly(spark, n_docs):
    docs = [(n, f"{n:04d}") for n in range(n_docs)]
    round_robin_sizes = sorted(12 * len(docs[shard::24]) for shard in range(24))
    assert (
        validate_and_get_shard_sizes(
            assign_shards(make_documents_df(spark, docs), n_shards=24), docs
        )
        == round_robin_sizes
    )


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([8, 9, 20, 21, 500]), min_size=1, max_size=200),
    st.integers(1, 24),
)
def test_no_single_move_improves_rebalanced_shards(sizes, n_shards):
    histogram = list(Counter(sizes).items())
    placements = rebalance_bins(
        best_fit_decreasing(histogram, find_shard_capacity(histogram, n_shards)),
        n_shards,
    )
    shards = [
        [
            size
            for size, count, shard_id in placements
            if shard_id == n
            for _ in range(count)
        ]
        for n in range(n_shards)
    ]
    assert sorted(sum(shards, [])) == sorted(sizes)
    assert all(
        sum(shard) - size <= min(map(sum, shards)) for shard in shards for size in shard
    )


@pytest.mark.usefixtures("small_pieces")
def test_large_shard_is_written_by_multiple_tasks_in_slot_order(
    spark, short_docs, tmp_path
):
    docs_df = make_documents_df(spark, [*short_docs, (1, make_long_text(seed=1))])
    write_shards(docs_df, assign_shards(docs_df, n_shards=2), str(tmp_path / "shards"))
    slots_per_file = [
        parquet.read_table(path)["slot"].to_pylist()
        for path in sorted(tmp_path.glob("shards/shard=1/*.parquet"))
    ]
    assert len(slots_per_file) > 4 and sum(slots_per_file, []) == list(
        range(len(short_docs))
    )


def test_few_or_no_documents(spark):
    docs = [(1, "a"), (2, "b")]
    assert validate_and_get_shard_sizes(
        assign_shards(make_documents_df(spark, docs), n_shards=24), docs
    ) == [9, 9]
    assert (
        collect_sorted_rows(assign_shards(make_documents_df(spark, []), n_shards=24))
        == []
    )
    with pytest.raises(ValueError, match="either"):
        assign_shards(make_documents_df(spark, docs), capacity=9, n_shards=2)


@pytest.mark.parametrize("sample", ["sf0.001", "sf0.01"])
def test_job_produces_balanced_shards(spark, sample):
    docs = table_rows(get_sample_dir(sample), "documents", "doc_id", "text")
    shard_sizes = validate_and_get_shard_sizes(
        jobs.balanced_shards(spark, get_sample_dir(sample)), docs
    )
    assert len(shard_sizes) == 24 and shard_sizes[0] >= 0.9 * sum(shard_sizes) / 24
