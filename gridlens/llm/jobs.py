"""Jobs that run each operator on a full stored table with production settings.

Results describe the texts by ids, counts and digests. The ``store_...`` jobs write the training data.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat_ws,
    count,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    transform,
)

from gridlens.llm.context_tree import context_tree_scores
from gridlens.llm.corpus import load, texts
from gridlens.llm.decontamination import find_leaks
from gridlens.llm.exact_dedup import find_exact_duplicates
from gridlens.llm.hard_negatives import mine_hard_negatives
from gridlens.llm.html_text import extract_text
from gridlens.llm.lookup import Corpus
from gridlens.llm.packing import assemble_sequences, pack_chunks
from gridlens.llm.recompression import remove_repeated_windows
from gridlens.llm.secret_ledger import SecretLedger
from gridlens.llm.secret_rules import BASE_RULES
from gridlens.llm.sharding import assign_shards, write_shards
from gridlens.llm.simhash import cluster_near_duplicates
from gridlens.llm.spelling import count_words, group_variants, extract_words
from gridlens.llm.suffix_array import remove_repeated_passages
from gridlens.llm.tokens import tokenize_and_chunk
from gridlens.llm.toxicity import fit_toxicity
from gridlens.llm.unigram import unigram_scores
from gridlens.runtime import output_folder
from gridlens.sources.table import store

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 1
TOXICITY_THRESHOLD = 0.3
TOXICITY_FOLDS = 4
LANGUAGE_MODEL_FOLDS = 7
HELD_OUT_FOLD = 2
SIMHASH_SHINGLE_WORDS = 4
SIMHASH_MAX_DISTANCE = 4
N_SHARDS = 24
ANCHOR_INTERVAL = 50
# Shorter words are too often one edit away from an unrelated word, and a single occurrence is not a pattern.
VARIANT_MIN_LETTERS = 7
VARIANT_MIN_COUNT = 2


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text of every web page, preserving its layout."""
    return extract_text(load(spark, data_dir, "pages"))


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the training sequence and offset of every document chunk."""
    return build_packing_plan(load(spark, data_dir, "documents"), tokenizer_dir)


def store_sequences(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the training sequences, including token ids, to the ``sequences`` table and return them."""
    packed = pack_chunks(
        _chunk_documents(load(spark, data_dir, "documents"), tokenizer_dir),
        SEQUENCE_TOKENS,
    )
    return store(assemble_sequences(packed), f"{output_dir}/sequences")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every document to the id to keep: the largest one with identical text."""
    return find_exact_duplicates(load(spark, data_dir, "documents"), keep="largest")


def repeated_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen 20-word windows and summarize the result for every document."""
    return _build_removal_report(
        remove_repeated_windows(load(spark, data_dir, "documents"), width=20)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity with a model trained without the ``held_out`` documents' labels."""
    scored = score_toxicity(
        texts(load(spark, data_dir, "documents")), load(spark, data_dir, "labels")
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id", held_out(TOXICITY_FOLDS).alias("held_out"), "score", predicted
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's log10 probability under context-tree weighting (``score``) and unigrams (``base_score``)."""
    corpus = Corpus.of(
        load(spark, data_dir, "documents"), learn_from=~held_out(LANGUAGE_MODEL_FOLDS)
    )
    base_scores = unigram_scores(corpus).withColumnRenamed(
        "log10_probability", "base_score"
    )
    model_scores = context_tree_scores(corpus).withColumnRenamed(
        "log10_probability", "score"
    )
    return base_scores.join(model_scores, "doc_id").select(
        "doc_id",
        held_out(LANGUAGE_MODEL_FOLDS).alias("held_out"),
        *base_scores.columns[1:],
        "score",
        "bits_per_byte",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen passages of 50 words or more and summarize the result for every document."""
    return _build_removal_report(
        remove_repeated_passages(load(spark, data_dir, "documents"), min_words=50)
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document: a flag, the matched items' count and ids, and max containment."""
    docs = load(spark, data_dir, "documents")
    leaks = (
        find_leaks(docs, load(spark, data_dir, "benchmark"))
        .groupBy("doc_id")
        .agg(
            count("*").alias("n_items"),
            F.max("containment").alias("containment"),
            concat_ws(
                ",", sort_array(collect_list("item_id")).cast("array<string>")
            ).alias("items"),
        )
    )
    report = (
        texts(docs)
        .join(leaks, "doc_id", "left")
        .fillna({"n_items": 0, "containment": 0.0, "items": ""})
    )
    return report.select(
        "doc_id",
        (col("n_items") > 0).alias("contaminated"),
        "n_items",
        "containment",
        "items",
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document a slot in one of 24 shards of near-equal byte size.

    Adding a shard would move documents between the existing ones, so ``grown_shard`` is null.
    """
    return assign_shards(
        load(spark, data_dir, "documents"), n_shards=N_SHARDS
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS INT) AS grown_shard",
    )


def store_shards(spark: SparkSession, data_dir: str, output_dir: str) -> None:
    """Write the texts to a new ``shards`` directory, using the assignments from :func:`balanced_shards`."""
    write_shards(
        load(spark, data_dir, "documents"),
        balanced_shards(spark, data_dir),
        f"{output_dir}/shards",
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document's hexadecimal SimHash and its near-duplicate cluster."""
    clusters = cluster_near_duplicates(
        load(spark, data_dir, "documents"), SIMHASH_SHINGLE_WORDS, SIMHASH_MAX_DISTANCE
    )
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine training triplets from all embeddings, using every fiftieth one as an anchor."""
    return build_training_triplets(load(spark, data_dir, "embeddings"))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each long word in the documents to the frequent word it is likely a misspelling of."""
    return build_variant_groups(
        extract_words(load(spark, data_dir, "documents"), VARIANT_MIN_LETTERS)
    )


def secret_spans(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Report each document's secrets as ``kind:start:end`` spans, with counts and a digest for the base rules.

    Given the ``ledger_dir`` of an earlier run, the scan is incremental and covers only new texts and new rules.
    """

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        return array_join(
            transform(
                findings, lambda x: concat_ws(":", x["kind"], x["start"], x["end"])
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    scan_results = SecretLedger(spark, output_folder(spark, ledger_dir)).scan(
        load(spark, data_dir, "documents")
    )
    return scan_results.select(
        "doc_id",
        *[
            size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(format_spans(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
    )


def held_out(n_folds: int) -> Column:
    """Return whether a row's ``doc_id`` hashes to the fold, out of ``n_folds``, that is excluded from training."""
    return crc32(col("doc_id").cast("string")) % n_folds == HELD_OUT_FOLD


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add a toxicity ``score`` to ``docs``, training on the labels outside the held-out fold."""
    return fit_toxicity(docs, labels.filter(~held_out(TOXICITY_FOLDS))).score(docs)


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack ``docs``, replacing each chunk's ids with a checksum. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    chunks = _chunk_documents(docs, tokenizer_dir)
    return pack_chunks(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def build_training_triplets(vectors: DataFrame) -> DataFrame:
    """Mine three hard negatives for each of the top five positives of every anchor in ``vectors``."""
    return mine_hard_negatives(
        vectors, col("vec_id") % ANCHOR_INTERVAL == 0, n_positives=5, n_negatives=3
    )


def build_variant_groups(occurrences: DataFrame) -> DataFrame:
    """Group spelling variants of long, recurring words, given one ``word`` row per occurrence."""
    return group_variants(
        count_words(occurrences, VARIANT_MIN_LETTERS, VARIANT_MIN_COUNT), dominance=10
    )


def _chunk_documents(docs: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return tokenize_and_chunk(
        docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID, by_word=True
    )


def _build_removal_report(cleaned: DataFrame) -> DataFrame:
    return cleaned.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )
