"""Turn raw documents into a sequence packing plan: toxicity filtering, deduplication, decontamination and packing.

Each stage takes a Spark session, the previous stage's output and the input table directory. All stages
treat null text as empty without overwriting it, process texts without truncation, drop rows with a null
``doc_id``, drop input columns outside the ``documents`` schema, and return an empty result for empty
input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gridlens.llm import jobs
from gridlens.llm.batches import small_batches
from gridlens.llm.corpus import load, deduplicate_by_doc_id
from gridlens.llm.decontamination import find_leaks
from gridlens.llm.exact_dedup import find_exact_duplicates
from gridlens.llm.simhash import cluster_near_duplicates
from gridlens.runtime import materialize

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on ``labels``. Duplicates get the same outcome."""
    with small_batches(spark):
        scored = jobs.score_toxicity(
            _select_documents(docs), load(spark, sf_dir, "labels")
        )
    return scored.filter(col("score") < jobs.TOXICITY_THRESHOLD).select(COLUMNS)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the largest ``doc_id``. Return one row per ID."""
    with small_batches(spark):
        return _filter_by_doc_ids(
            docs, find_exact_duplicates(docs, keep="largest").filter("kept")
        )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest ``doc_id``."""
    with small_batches(spark):
        clusters = cluster_near_duplicates(
            docs, jobs.SIMHASH_SHINGLE_WORDS, jobs.SIMHASH_MAX_DISTANCE
        )
    return _filter_by_doc_ids(docs, clusters.filter("doc_id = component_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item, along with all rows that share their ``doc_id``."""
    with small_batches(spark):
        contaminated_ids = materialize(
            find_leaks(docs, load(spark, sf_dir, "benchmark")).select("doc_id")
        )
    return _select_documents(docs).join(contaminated_ids, "doc_id", "anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a training sequence, including chunks of duplicate rows."""
    with small_batches(spark):
        return jobs.build_packing_plan(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result to shared storage for the next stage to read."""
    docs = load(spark, sf_dir, "documents")
    with small_batches(spark):
        for _, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _select_documents(docs: DataFrame) -> DataFrame:
    return docs.select(COLUMNS).filter("doc_id IS NOT NULL")


def _filter_by_doc_ids(docs: DataFrame, kept: DataFrame) -> DataFrame:
    return deduplicate_by_doc_id(
        _select_documents(docs).join(
            materialize(kept.select("doc_id")), "doc_id", "semi"
        )
    )
