"""Compare context tree weighting with the textbook recursion, and the unigram model with direct token counts."""

import math
import zlib
from collections import Counter
from dataclasses import replace
from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, spark_partition_id

from gridlens.llm import jobs
from gridlens.llm.context_tree import context_tree_scores, ngram_probabilities
from gridlens.llm.lookup import Corpus
from gridlens.llm.unigram import unigram_scores
from tests.llm.support import (
    make_documents_df,
    ascii_lower,
    edge_case_docs,
    table_rows,
    make_long_text,
    split_words,
    write_corpus,
)
from tests.support import (
    to_sorted_pandas,
    assert_rows,
    make_dataframe,
    collect_sorted_rows,
    get_sample_dir,
)


def bit_contexts(text, depth):
    """Yield (preceding bits in the byte, preceding bytes, bit) for each bit of the text and its end marker."""
    data = b"\xff" * depth + ascii_lower(text).encode() + b"\xff"
    for pos in range(depth, len(data)):
        bits = f"{data[pos]:08b}"
        yield from (
            (bits[:n], data[pos - depth : pos][::-1], int(bits[n])) for n in range(8)
        )


def weighted_probability(events, level, depth):
    """Return the probability that the subtree at `level` assigns to the bits of its (context, bit) events."""
    estimate, bit_counts = 1.0, [0, 0]
    for _, bit in events:
        estimate *= (bit_counts[bit] + 0.5) / (sum(bit_counts) + 1)
        bit_counts[bit] += 1
    if level == depth:
        return estimate
    context_bytes = {context[level] for context, _ in events}
    children = [
        [(context, bit) for context, bit in events if context[level] == byte]
        for byte in context_bytes
    ]
    return (
        estimate
        + math.prod(weighted_probability(child, level + 1, depth) for child in children)
    ) / 2


def unigram_rows(docs, is_train):
    tokens = {doc_id: [*split_words(ascii_lower(text)), None] for doc_id, text in docs}
    counts = Counter(
        token for doc_id in tokens if is_train(doc_id) for token in tokens[doc_id]
    )
    total = counts.total()

    def score(doc_tokens):
        return sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in doc_tokens
        )

    return sorted(
        (
            doc,
            len(doc_tokens),
            sum(t in counts for t in doc_tokens),
            total,
            score(doc_tokens),
        )
        for doc, doc_tokens in tokens.items()
    )


@pytest.mark.usefixtures("small_pieces")
@pytest.mark.parametrize("depth", [0, 3])
def test_context_tree_scores_match_reference_recursion(spark, depth):
    train_texts = ["abracadabra " * 3, "Abab abab é", "", "a", "cadabra"]
    docs = list(enumerate([*train_texts, "ABRACADABRA", "unseen 漢", None, "b"]))
    train_events = [
        train_event for text in train_texts for train_event in bit_contexts(text, depth)
    ]
    expected = []
    for doc_id, text in docs:
        log_prob = 0.0
        for prefix, context, bit in bit_contexts(text, depth):
            events = [event[1:] for event in train_events if event[0] == prefix]
            log_prob += math.log10(
                weighted_probability([*events, (context, bit)], 0, depth)
                / weighted_probability(events, 0, depth)
            )
        n_bytes = len((text or "").encode()) + 1
        expected.append(
            (doc_id, n_bytes, log_prob, -log_prob / n_bytes / math.log10(2))
        )
    corpus = Corpus.of(
        make_documents_df(spark, [*docs, docs[-1]]),
        col("doc_id") < len(train_texts),
        block_bytes=20,
    )
    assert_rows(context_tree_scores(corpus, depth), expected, tolerance=1e-6)


def test_next_byte_probabilities_sum_to_one_per_context(spark):
    counts = [
        (byte << 8 | context, (byte % 7) * context**9)
        for byte in range(256)
        for context in (0, 1, 20)
    ]
    ngrams_df = ngram_probabilities(
        make_dataframe(spark, counts, "key long, count long"), depth=1
    )
    assert_rows(
        ngrams_df.groupBy(col("key") % 256).agg(F.sum(10 ** col("value"))),
        [(0, 1.0), (1, 1.0), (20, 1.0)],
    )


def test_unigram_scores_handle_edge_case_texts(spark):
    corpus = Corpus.of(
        make_documents_df(spark, edge_case_docs()),
        expr("if(doc_id = 4, NULL, doc_id <> 10)"),
    )
    assert_rows(
        unigram_scores(corpus),
        unigram_rows(edge_case_docs(), lambda doc_id: doc_id not in (4, 10)),
    )


def test_long_text_scores_match_unchunked_reference(spark):
    docs = [(1, make_long_text(seed=1)), (2, "w1 w2")]
    corpus = Corpus.of(make_documents_df(spark, docs), lit(True))
    assert_rows(unigram_scores(corpus), unigram_rows(docs, lambda doc_id: True))

    streams = [b"\xff" + text.encode() + b"\xff" for _, text in docs]
    bigrams_per_doc = [
        Counter(byte << 8 | prev_byte for prev_byte, byte in pairwise(stream))
        for stream in streams
    ]
    counts_df = make_dataframe(
        spark, sum(bigrams_per_doc, Counter()).items(), "key long, count long"
    )
    log_probs = dict(ngram_probabilities(counts_df, depth=1).collect())
    expected = [
        (n + 1, bigrams.total(), sum(log_probs[key] * bigrams[key] for key in bigrams))
        for n, bigrams in enumerate(bigrams_per_doc)
    ]
    assert_rows(context_tree_scores(corpus, depth=1).drop("bits_per_byte"), expected)


def test_empty_training_set_scores_eight_bits_per_byte(spark):
    scores_df = context_tree_scores(
        Corpus.of(make_documents_df(spark, edge_case_docs()), lit(False)), depth=1
    )
    expected = sorted(
        (doc_id, len((text or "").encode()) + 1, 8.0)
        for doc_id, text in edge_case_docs()
    )
    assert_rows(scores_df.drop("log10_probability"), expected)


def test_blocks_are_partitioned_round_robin_without_reshuffle(spark, capsys):
    docs = [(doc_id, f"w{doc_id % 7} w{doc_id % 5}") for doc_id in range(300)]
    scores_df = unigram_scores(
        replace(Corpus.of(make_documents_df(spark, docs), lit(True)), n_blocks=16)
    )
    assert_rows(scores_df, unigram_rows(docs, lambda doc_id: True))

    block_partitions_df = scores_df.select(
        pmod(F.hash("doc_id"), 16), spark_partition_id()
    )
    assert set(map(tuple, block_partitions_df.collect())) == {
        (block, block % 8) for block in range(16)
    }
    block_partitions_df.explain()
    assert "hashpartitioning(block" not in capsys.readouterr().out


def test_no_documents(spark, tmp_path):
    assert (
        collect_sorted_rows(jobs.language_model_scores(spark, write_corpus(tmp_path)))
        == []
    )


def test_job_matches_unigram_reference_and_compresses_held_out_texts(spark, capsys):
    def is_train(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 7 != 2

    data_dir = get_sample_dir("sf0.01")
    result_df = jobs.language_model_scores(spark, data_dir)
    scores = to_sorted_pandas(result_df, "doc_id")
    expected = unigram_rows(
        table_rows(data_dir, "documents", "doc_id", "text"), is_train
    )
    actual = scores[["doc_id", "n_tokens", "n_known", "train_tokens", "base_score"]]
    assert actual.to_numpy().ravel() == pytest.approx(
        [value for row in expected for value in row], rel=1e-10
    )
    assert list(scores.held_out) == [not is_train(doc_id) for doc_id in scores.doc_id]
    assert scores.bits_per_byte[scores.held_out].median() < 2.5

    result_df.explain()
    plan = capsys.readouterr().out.partition("Initial Plan")[0]
    assert (
        sum("FileScan" in line and "text#" in line for line in plan.splitlines()) == 1
    )


@pytest.mark.parametrize(("n_full", "n_blocks"), [(1025, 1024), (1031, 1032)])
def test_block_count_divides_evenly_across_tasks(spark, n_full, n_blocks):
    docs_df = spark.range(n_full).selectExpr("id AS doc_id", "repeat('a', 84) AS text")
    assert Corpus.of(docs_df, lit(True), block_bytes=100).n_blocks == n_blocks
