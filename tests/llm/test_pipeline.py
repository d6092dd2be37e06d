"""Test each pipeline stage on a synthetic corpus with one injected data quality issue per stage."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import arrow_udf, col, expr, lit

import corpus_pipeline
from gridlens.llm.corpus import SCHEMAS
from gridlens.runtime import materialize
from tests.llm.support import (
    CLASHING_NAMES,
    edge_case_docs,
    random_text,
    make_long_text,
    write_corpus,
)
from tests.support import make_dataframe, collect_sorted_rows

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BENCHMARK_TEXT = random_text(30, seed=900)
LONG_TEXT = random_text(3000, seed=901)
CLEAN_DOCS = [(100 + n, random_text(40, seed=100 + n)) for n in range(100)]
# The insult "grobnik" is made up for the test.
TOXIC_DOCS = [(300 + n, f"{random_text(39, seed=300 + n)} grobnik") for n in range(50)]
DUPLICATE_AND_CONTAMINATED_DOCS = [
    (400, CLEAN_DOCS[0][1].upper()),
    (401, LONG_TEXT),
    (402, f"{LONG_TEXT} postscript"),
    (403, f"{random_text(500, 902)} {BENCHMARK_TEXT}"),
]
LABELS = [
    (doc_id, None, int(doc_id >= 300)) for doc_id, _ in CLEAN_DOCS + TOXIC_DOCS[:-5]
]


def make_document_rows(docs):
    return [(doc_id, text, None, "web", len(text or "")) for doc_id, text in docs]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    rows = make_document_rows(
        [*CLEAN_DOCS, *TOXIC_DOCS, *DUPLICATE_AND_CONTAMINATED_DOCS]
    )
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=rows,
        labels=LABELS,
        benchmark=[(1, BENCHMARK_TEXT)],
    )


def test_each_stage_drops_expected_rows_and_handles_edge_cases(spark, data_dir):
    rows = set(
        make_document_rows(
            [
                *CLEAN_DOCS,
                *TOXIC_DOCS,
                *DUPLICATE_AND_CONTAMINATED_DOCS,
                *edge_case_docs(),
                (500, make_long_text(seed=903)),
            ]
        )
    )
    dropped_ids_by_stage = {
        "toxicity": {doc_id for doc_id, _ in TOXIC_DOCS},
        "exact_dedup": {100, 0, 3},
        "near_dedup": {402, 2, 9},
        "decontamination": {403},
    }
    for name, stage in corpus_pipeline.STAGES:
        (duplicate_row,) = make_document_rows(CLEAN_DOCS[-1:])
        docs_df = make_dataframe(
            spark, [*rows, duplicate_row, (None,) * 5], SCHEMAS["documents"]
        )
        result_df = materialize(
            stage(
                spark,
                docs_df.withColumns(dict.fromkeys(CLASHING_NAMES, lit("clash"))),
                data_dir,
            )
        )
        if name in dropped_ids_by_stage:
            rows = {row for row in rows if row[0] not in dropped_ids_by_stage[name]}
            assert collect_sorted_rows(result_df) == sorted(
                [*rows, *[duplicate_row] * ("dedup" not in name)]
            ), name
    assert collect_sorted_rows(
        result_df.filter("piece = 0").select("doc_id")
    ) == sorted(row[:1] for row in [*rows, duplicate_row])


def test_run_packs_documents_that_pass_all_stages(spark, data_dir):
    packed_ids_df = corpus_pipeline.run(spark, data_dir).select("doc_id").distinct()
    assert collect_sorted_rows(packed_ids_df) == [
        (doc_id,) for doc_id in [*range(101, 200), 400, 401]
    ]


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_limits_arrow_batch_size(spark, data_dir, name):
    @arrow_udf("string")
    def check_batch_size(padded_texts: pa.Array) -> pa.Array:
        assert padded_texts.nbytes < 5 * 2**20
        return pa.repeat("a short text", len(padded_texts))

    docs_df = spark.range(1200, numPartitions=1).select(
        col("id").alias("doc_id"),
        check_batch_size(expr("rpad(string(id), 10000, ' ')")).alias("text"),
        *[lit(None).alias(column) for column in ("lang", "source", "n_chars")],
    )
    original_batch_size = spark.conf.get(ARROW_BATCH_BYTES_KEY)
    dict(corpus_pipeline.STAGES)[name](spark, docs_df, data_dir)
    assert spark.conf.get(ARROW_BATCH_BYTES_KEY) == original_batch_size


def test_run_preserves_user_configured_arrow_batch_size(spark, data_dir, monkeypatch):
    def report_batch_size(spark, docs_df, data_dir):
        return spark.range(1).select(
            lit(spark.conf.get(ARROW_BATCH_BYTES_KEY)).alias("size")
        )

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("report", report_batch_size)])
    assert collect_sorted_rows(corpus_pipeline.run(spark, data_dir)) == [
        (str(4 * 2**20),)
    ]
    spark.conf.set(ARROW_BATCH_BYTES_KEY, "32m")
    try:
        assert (
            collect_sorted_rows(corpus_pipeline.run(spark, data_dir)) == [("32m",)]
            and spark.conf.get(ARROW_BATCH_BYTES_KEY) == "32m"
        )
    finally:
        spark.conf.unset(ARROW_BATCH_BYTES_KEY)


def test_empty_tables(spark, tmp_path):
    assert collect_sorted_rows(corpus_pipeline.run(spark, write_corpus(tmp_path))) == []
