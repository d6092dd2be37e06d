"""Test the toxicity classifier: feature extraction, held-out accuracy and absence of data leakage."""

import math
import random
import zlib
from statistics import fmean

import pyarrow as pa
import pytest
import regex
from pyspark.ml.functions import array_to_vector

from gridlens.llm import jobs
from gridlens.llm.corpus import load
from gridlens.llm.toxicity import calibrate, fit_toxicity
from gridlens.llm.toxicity_features import (
    FEATURES,
    FOLDS,
    INSULTS,
    SECOND_PERSON,
    STYLE_PATTERNS,
    Lexicon,
)
from tests.llm.support import (
    CLASHING_NAMES,
    make_documents_df,
    edge_case_docs,
    random_text,
    table_rows,
    make_long_text,
    write_corpus,
)
from tests.support import (
    to_sorted_pandas,
    assert_rows,
    make_dataframe,
    collect_sorted_rows,
    get_sample_dir,
)


def labels(spark, rows):
    return make_dataframe(
        spark, [(*row, "clash") for row in rows], "doc_id long, toxic int, text string"
    )


def test_features_measure_tone(spark):
    # The toxic sentences and the insult "grobnik" are made up for the test.
    examples = [("grobnik" if n < 10 else "hello", int(n < 10), 0) for n in range(100)]
    lexicon = Lexicon.learn(
        make_dataframe(spark, examples, "text string, label int, fold long"), 0.1
    )
    texts = [
        "You are an 1d10t, MORON!!",
        "idiot",
        "you",
        "Grobniks, grobnik.",
        "Grobniks, grobnik.",
        "",
    ]
    rows = lexicon.features(pa.array(texts), pa.array([FOLDS] * 4 + [0, 0])).to_pylist()
    toxic, insult, pronoun, learned, same_fold, empty = (
        dict(zip(FEATURES, row, strict=True)) for row in rows
    )

    assert (
        toxic["insults_count"],
        toxic["insults_density"],
        toxic["second_person"],
    ) == (2, 0.4, 0.2)
    assert toxic["second_person_proximity"] == pytest.approx(1 / 3 + 1 / 4)
    assert [toxic[name] for name in FEATURES[-5:]] == [0.4, 0.2, 0.4, 0.2, 0.2]
    assert insult["second_person_proximity"] == pronoun["second_person_proximity"] == 0
    assert (
        learned["terms_0_count"],
        learned["terms_5_count"],
        same_fold["offence_count"],
    ) == (1, 2, 0)
    assert not any(empty.values())


def reference_tokenize(text):
    return [
        word.lower().strip("!?,.").translate(str.maketrans("01", "oi"))
        for word in text.split()
    ]


def reference_term_weight(term, prefix_length, examples, base_rate):
    term_labels = [
        label
        for text, label, _ in examples
        if term in [word[: prefix_length or None] for word in reference_tokenize(text)]
    ]
    if not term_labels or fmean(term_labels) <= (1 + base_rate) / 2:
        return 0
    expected_counts = [len(term_labels) * (1 - base_rate), len(term_labels) * base_rate]
    g_statistic = 2 * sum(
        math.log(term_labels.count(label) / expected_counts[label])
        for label in term_labels
    )
    return (sum(term_labels) / (len(term_labels) + 1)) ** 2 if g_statistic >= 12 else 0


def reference_features(text, examples, base_rate):
    words = reference_tokenize(text)
    n_words = max(len(words), 1)
    source_weights = [[word in INSULTS for word in words]]
    source_weights += [
        [
            reference_term_weight(word[: n or None], n, examples, base_rate)
            for word in words
        ]
        for n in (0, 5, 7)
    ]
    max_weights = [max(weights) for weights in zip(*source_weights, strict=True)]
    pronoun_positions = [pos for pos, word in enumerate(words) if word in SECOND_PERSON]
    yield math.log1p(len(words))
    for weights in (*source_weights, max_weights):
        yield from (sum(map(bool, weights)), sum(weights), sum(weights) / n_words)
    yield len(pronoun_positions) / n_words
    yield sum(
        max(
            [
                0,
                *[
                    weight / max(abs(pos - pronoun_pos), 1)
                    for pronoun_pos in pronoun_positions
                ],
            ]
        )
        for pos, weight in enumerate(max_weights)
    )
    for pattern in STYLE_PATTERNS.values():
        yield sum(bool(regex.search(pattern, word)) for word in text.split()) / n_words


def test_lexicon_features_match_reference_implementation(spark):
    # The toxic words are made up for the test.
    rng = random.Random(1)
    common_words = "you Du well, FINE a.b.c 1d10t so?".split()
    toxic_words = ["grobnik", "GR0BNIKS!", "Zarf"]
    examples = [
        (
            " ".join(rng.choices(common_words + toxic_words * (n % 4 == 0), k=n % 9)),
            n % 4 == 0,
            n % 5,
        )
        for n in range(99)
    ]
    examples = [
        (text, int(label), fold)
        for text, label, fold in [*examples, ("zarf", False, 0)]
    ]
    lexicon = Lexicon.learn(
        make_dataframe(
            spark, examples, "text string, label int, fold long"
        ).repartition(3),
        0.25,
    )
    texts, _, folds = zip(*examples, strict=True)
    actual = lexicon.features(pa.array(texts), pa.array(folds)).to_pylist()
    for text, fold, features in zip(texts, folds, actual, strict=True):
        out_of_fold_examples = [example for example in examples if example[2] != fold]
        assert features == pytest.approx(
            list(reference_features(text, out_of_fold_examples, 0.25))
        )
    assert any(features[FEATURES.index("terms_0_weight")] for features in actual)


def test_lexicon_keeps_all_significant_terms(spark):
    examples = [
        (" ".join(f"x{n}" for n in range(25_000)) if n < 5 else "hello", int(n < 5), 0)
        for n in range(100)
    ]
    lexicon = Lexicon.learn(
        make_dataframe(spark, examples, "text string, label int, fold long"), 0.05
    )
    assert lexicon.terms["length"].to_pylist().count(0) == 25_000


def test_calibration_matches_isotonic_regression(spark):
    rng = random.Random(2)
    targets = [0, *[int(rng.random() < n / 40) for n in range(1, 40)], 1]
    rows = [(n, targets[n], [1 - n / 40, n / 40]) for n in range(1, 40)]
    predictions_df = make_dataframe(
        spark, rows, "n int, label int, p array<double>"
    ).withColumn("probability", array_to_vector("p"))
    expected = [
        max(min(fmean(targets[a : b + 1]) for b in range(n, 41)) for a in range(n + 1))
        for n in range(1, 40)
    ]
    assert_rows(
        calibrate(predictions_df).transform(predictions_df).select("n", "score"),
        list(enumerate(expected, start=1)),
    )


def test_scores_do_not_depend_on_partitioning(spark):
    docs_df, labels_df = (
        load(spark, get_sample_dir("sf0.01"), name) for name in ("documents", "labels")
    )
    baseline_df = jobs.score_toxicity(docs_df, labels_df)
    repartitioned_df = jobs.score_toxicity(
        docs_df.repartition(7), labels_df.repartition(3)
    )
    assert collect_sorted_rows(
        baseline_df.select("doc_id", "score")
    ) == collect_sorted_rows(repartitioned_df.select("doc_id", "score"))


def test_held_out_precision_and_per_language_recall_meet_thresholds(spark):
    data_dir = get_sample_dir("sf0.1")
    scores = to_sorted_pandas(jobs.toxicity_scores(spark, data_dir), "doc_id")
    languages = dict(table_rows(data_dir, "documents", "doc_id", "lang"))
    assert list(scores.doc_id) == sorted(languages) and scores.score.between(0, 1).all()
    assert list(scores.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in scores.doc_id
    ]
    assert (scores.predicted == (scores.score >= 0.3)).all()

    ground_truth = dict(table_rows(data_dir, "labels", "doc_id", "toxic"))
    test_set = (
        scores[scores.held_out]
        .assign(toxic=lambda rows: rows.doc_id.map(ground_truth))
        .dropna()
    )
    positives = test_set[test_set.toxic == 1]
    assert test_set.toxic[test_set.predicted == 1].mean() > 0.9
    assert (
        positives.predicted.mean() > 0.85
        and positives.groupby(positives.doc_id.map(languages)).predicted.mean().min()
        > 0.7
    )
    assert test_set.score.mean() == pytest.approx(test_set.toxic.mean(), abs=0.02)


def test_held_out_labels_and_metadata_do_not_leak_into_scores(spark, tmp_path):
    docs, label_rows = (
        table_rows(get_sample_dir("sf0.001"), name) for name in ("documents", "labels")
    )
    flipped_labels = [
        (doc, 0, 1 - toxic if zlib.crc32(str(doc).encode()) % 4 == 2 else toxic)
        for doc, _, toxic in label_rows
    ]
    baseline_dir = write_corpus(tmp_path / "plain", documents=docs, labels=label_rows)
    docs_without_metadata = [(*doc[:2], None, None, None) for doc in docs]
    modified_dir = write_corpus(
        tmp_path / "changed", documents=docs_without_metadata, labels=flipped_labels
    )
    assert collect_sorted_rows(
        jobs.toxicity_scores(spark, baseline_dir)
    ) == collect_sorted_rows(jobs.toxicity_scores(spark, modified_dir))


def test_scores_all_edge_case_rows(spark):
    # The insult "grobnik" is made up for the test.
    examples = [
        (100 + n, random_text(20, seed=n) + (" hello" if n % 3 else " grobnik"))
        for n in range(150)
    ]
    label_rows = [(doc_id, int("grobnik" in text)) for doc_id, text in examples]
    edge_case_labels = [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
        (2**62, 0),
        *label_rows[:5],
    ]
    docs_df = make_documents_df(
        spark,
        [
            *edge_case_docs(),
            *examples,
            *examples[:5],
            (20, f"{make_long_text(seed=1)} grobnik"),
        ],
    )
    model = fit_toxicity(
        docs_df,
        labels(spark, label_rows + edge_case_labels),
        max_examples=120,
        n_trees=3,
    )

    scored = to_sorted_pandas(model.score(docs_df), "doc_id")
    assert (
        sorted(scored.columns) == sorted(["doc_id", "text", *CLASHING_NAMES])
        and len(scored) == docs_df.count()
    )
    assert list(scored.score >= 0.3) == [
        "grobnik" in (text or "") for text in scored.text
    ]
    assert collect_sorted_rows(model.score(docs_df.limit(0))) == []


@pytest.mark.parametrize(
    ("marks", "score"), [([], 0.0), ([(1, 0)], 0.0), ([(1, 1), (2, 1)], 1.0)]
)
def test_falls_back_to_base_rate_when_a_class_is_missing(spark, marks, score):
    docs_df = make_documents_df(spark, [(1, "some text"), (2, None)])
    assert (
        collect_sorted_rows(
            fit_toxicity(docs_df, labels(spark, marks)).score(docs_df).select("score")
        )
        == [(score,)] * 3
    )
