"""A word unigram model with add-one smoothing, used as the baseline for other language models."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, log10

from gridlens.llm.batches import lengths_to_offsets, iter_word_chunks
from gridlens.llm.lookup import Corpus, KeyBatches
from gridlens.llm.words import Words
from gridlens.operators.arrow import column_to_numpy

END_OF_TEXT = 0


def unigram_scores(corpus: Corpus) -> DataFrame:
    """Score each document using token frequencies from the training documents.

    Tokens are ASCII-lowercased words, identified by 64-bit hashes, plus one end-of-text token. Returns
    ``doc_id``, ``n_tokens``, ``n_known`` (seen in training), ``train_tokens`` and ``log10_probability``.
    """
    counts_df = corpus.count_keys(_extract_token_keys)
    n_train_tokens, vocab_size = counts_df.agg(
        coalesce(F.sum("count"), lit(0)), count("*")
    ).first()
    sums_df = corpus.sum_values(
        _extract_token_keys, counts_df.withColumn("value", log10(col("count") + 1))
    )
    return sums_df.select(
        "doc_id",
        col("n_keys").alias("n_tokens"),
        col("n_found").alias("n_known"),
        lit(n_train_tokens).cast("long").alias("train_tokens"),
        (
            col("total") - col("n_keys") * log10(lit(n_train_tokens + vocab_size + 1))
        ).alias("log10_probability"),
    )


def _extract_token_keys(batch: pa.RecordBatch) -> KeyBatches:
    for chunk in iter_word_chunks([batch], overlap=0):
        words = Words.of(chunk["text"], fold_case=True)
        # Token order doesn't matter, so emit the end-of-text token with each text's first chunk.
        is_first_chunk = column_to_numpy(chunk, "first_word") == 0
        keys = np.insert(
            words.hashes().view(np.int64), words.bounds[1:][is_first_chunk], END_OF_TEXT
        )
        yield column_to_numpy(chunk, "row"), keys, words.bounds + lengths_to_offsets(
            is_first_chunk
        )
