"""Tests for benchmark contamination detection against a brute-force comparison of all items and documents."""

import random

import pytest
import regex

from gridlens.llm import jobs
from gridlens.llm.decontamination import find_leaks
from tests.llm.support import (
    make_documents_df,
    ascii_lower,
    edge_case_docs,
    random_text,
    table_rows,
    make_long_text,
    split_words,
)
from tests.support import (
    assert_rows,
    make_dataframe,
    collect_sorted_rows,
    get_sample_dir,
)


def normalised_words(text):
    return split_words(
        regex.sub(
            r"(?<![^ \t-\r])[\p{P}`]+|[\p{P}`]+(?![^ \t-\r])", "", ascii_lower(text)
        )
    )


def shingles(words, width):
    return {
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    }


def brute_force_contamination(docs, items, threshold=0.8):
    tokenised_items = [
        (item_id, words, min(len(words), 5))
        for item_id, text in items
        if (words := normalised_words(text))
    ]
    item_ngrams, scores = [
        (item_id, width, shingles(words, width))
        for item_id, words, width in tokenised_items
    ], set()
    for doc_id, text in docs:
        words = normalised_words(text)
        doc_ngrams = {
            width: shingles(words, width)
            for width in {width for _, width, _ in item_ngrams}
        }
        scores |= {
            (doc_id, item_id, len(ngrams & doc_ngrams[width]) / len(ngrams))
            for item_id, width, ngrams in item_ngrams
        }
    return sorted(row for row in scores if row[2] >= threshold)


def make_benchmark_df(spark, items):
    return make_dataframe(
        spark,
        [(*item, "clash") for item in items],
        "item_id long, text string, item string",
    )


@pytest.mark.usefixtures("small_pieces")
@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_finds_items_of_any_length_at_or_above_threshold(spark, threshold):
    rng = random.Random(3)
    prefix = "which of the following is true"
    items = [
        (n, f"{prefix} {random_text(size, seed=n + 10)}")
        for n, size in enumerate([0, 1, 3, 8, 13, 30, 63, 200])
    ]
    items += [
        (20, None),
        (21, "too short"),
        (22, "again " * 9),
        (23, " ".join(edge_case_docs()[-1][1].split()[-12:])),
    ]
    docs = edge_case_docs()
    for n in range(160):
        words = items[n % 8][1].upper().split()
        if n % 3:
            words[rng.randrange(len(words))] = "changed"
        excerpt = words[: rng.randint(len(words) // 2, len(words))]
        docs.append((100 + n, " ".join([random_text(20, seed=n + 50), *excerpt])))
    docs += [*docs[-5:], (300, "Far too short.")]
    items.append((99, items[3][1]))
    expected = brute_force_contamination(docs, items, threshold)
    assert (2**62, 23, 1.0) in expected
    actual = find_leaks(
        make_documents_df(spark, docs),
        make_benchmark_df(spark, items),
        threshold=threshold,
    )
    assert_rows(actual, expected)


def test_reports_short_quoted_duplicate_and_null_id_items(spark):
    question = "how many moons does the fourth planet really have?"
    items = [
        (1, "name the largest ocean"),
        (2, question),
        (3, question),
        (3, question),
        (None, "Zugzwang"),
    ]
    items += [(4, "a b b c"), (5, "?!")]
    docs = [
        (1, "Now NAME the largest ocean, please"),
        (2, f'She asked "{question}"'),
        (3, f"« {question[:-1]} ? »"),
    ]
    docs += [
        (4, "name the largest lake"),
        (5, "a b c ?!"),
        (6, f"{make_long_text(seed=1)} (zugzwang)"),
    ]
    actual = find_leaks(
        make_documents_df(spark, docs), make_benchmark_df(spark, [*items, (6, "c b a")])
    )
    assert [row[:2] for row in collect_sorted_rows(actual)] == [
        (1, 1),
        (2, 2),
        (2, 3),
        (3, 2),
        (3, 3),
        (6, None),
    ]


def test_empty_corpus_or_benchmark_returns_no_rows(spark):
    rows = [(1, random_text(9, seed=1))]
    assert (
        collect_sorted_rows(
            find_leaks(make_documents_df(spark, []), make_benchmark_df(spark, rows))
        )
        == []
    )
    assert (
        collect_sorted_rows(
            find_leaks(make_documents_df(spark, rows), make_benchmark_df(spark, []))
        )
        == []
    )


def test_job_reports_every_document(spark):
    data_dir = get_sample_dir("sf0.01")
    docs = table_rows(data_dir, "documents", "doc_id", "text")
    leaks = brute_force_contamination(docs, table_rows(data_dir, "benchmark"))
    item_ids_by_doc = {
        doc_id: [
            str(item_id) for leak_doc_id, item_id, _ in leaks if leak_doc_id == doc_id
        ]
        for doc_id, _ in docs
    }
    report = jobs.benchmark_leaks(spark, data_dir).drop("containment")
    assert leaks and collect_sorted_rows(report) == sorted(
        (doc_id, bool(ids), len(ids), ",".join(ids))
        for doc_id, ids in item_ids_by_doc.items()
    )
