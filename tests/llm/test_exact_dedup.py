"""Tests for exact deduplication against an in-memory grouping by text."""

from collections import defaultdict
from hashlib import sha256

import pytest

from gridlens.llm import jobs
from gridlens.llm.definitions import EXACT_DUPLICATES_SQL
from gridlens.llm.exact_dedup import find_exact_duplicates
from tests.llm.support import (
    make_documents_df,
    ascii_lower,
    edge_case_docs,
    sql_rows,
    make_long_text,
)
from tests.support import collect_sorted_rows, get_sample_dir


@pytest.mark.usefixtures("small_pieces")
@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_groups_duplicates_across_batches_and_partitions(spark, keep):
    duplicate_docs = [
        (
            100 + n,
            "The same, again and AGAIN" if n % 2 else f"{'same start ' * 9}{n % 40}",
        )
        for n in range(200)
    ]
    duplicate_id_docs = [(500, "twice")] * 20 + [(501, "one id"), (501, "two texts")]
    long_docs = [
        (600 + n, make_long_text(seed=1) + suffix) for n, suffix in enumerate("aAb")
    ]
    docs = [*edge_case_docs(), *duplicate_docs, *duplicate_id_docs, *long_docs]
    groups = defaultdict(list)
    for doc_id, text in docs:
        groups[ascii_lower(text)].append(doc_id)
    expected = []
    for text, ids in groups.items():
        ids.sort(reverse=keep == "largest")
        digest = sha256(text.encode()).hexdigest()
        expected += [
            (doc_id, ids[0], len(ids), n == 0, digest) for n, doc_id in enumerate(ids)
        ]
    assert collect_sorted_rows(
        find_exact_duplicates(make_documents_df(spark, docs), keep)
    ) == sorted(expected)


def test_empty_corpus_returns_no_rows(spark):
    assert (
        collect_sorted_rows(find_exact_duplicates(make_documents_df(spark, []))) == []
    )


def test_job_matches_reference_sql(spark):
    data_dir = get_sample_dir("sf0.01")
    assert collect_sorted_rows(jobs.exact_copies(spark, data_dir)) == sql_rows(
        EXACT_DUPLICATES_SQL, data_dir
    )
