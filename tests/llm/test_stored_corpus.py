"""Test that the full corpus can be read back from the sequences and shards written by the jobs."""

import numpy as np

from gridlens.llm import jobs
from tests.llm.support import table_rows
from tests.llm.test_packing import reference_token_chunks
from tests.support import collect_sorted_rows, get_sample_dir, read_output_table

SAMPLE_DIR = get_sample_dir("sf0.001")
DOCS = sorted(table_rows(SAMPLE_DIR, "documents", "doc_id", "text"))


def test_stored_sequences_contain_all_tokens(spark, tmp_path):
    jobs.store_sequences(spark, SAMPLE_DIR, str(tmp_path))
    chunks = []
    for row in read_output_table(spark, tmp_path, "sequences").collect():
        token_arrays = np.split(
            np.frombuffer(row.ids, "<u4"), np.cumsum(row.lengths)[:-1]
        )
        chunks += zip(row.doc_ids, map(bytes, token_arrays), strict=True)
    assert sorted(chunks) == sorted(
        (row[0], row[4])
        for row in reference_token_chunks(DOCS, jobs.TOKENIZER_FILE, 4096)
    )


def test_stored_shards_contain_all_documents(spark, tmp_path):
    jobs.store_shards(spark, SAMPLE_DIR, str(tmp_path))
    assert (
        collect_sorted_rows(
            spark.read.parquet(str(tmp_path / "shards")).select("doc_id", "text")
        )
        == DOCS
    )
