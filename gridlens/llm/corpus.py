"""Corpus table schemas and the document preprocessing shared by all operators."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import coalesce, col, desc, lit, row_number

from gridlens.sources.catalog import table_path

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "pages": "page_id long, url string, html string",
    "benchmark": "item_id long, text string",
    "labels": "doc_id long, quality int, toxic int",
}


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))


def texts(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``extra_cols``, dropping null IDs and filling null text with an empty string."""
    return docs.filter("doc_id IS NOT NULL").select(
        col("doc_id").cast("long"), coalesce("text", lit("")).alias("text"), *extra_cols
    )


def deduplicate_by_doc_id(docs: DataFrame, *partition_cols: str) -> DataFrame:
    """Deduplicate by ``doc_id``, keeping the row whose text sorts last.

    If ``docs`` is already partitioned by columns determined by the ID, pass them as ``partition_cols``
    to avoid a shuffle.
    """
    window = Window.partitionBy(*partition_cols, "doc_id").orderBy(desc("text"))
    rank_col = "rank" + "_" * max(map(len, docs.columns))
    return (
        docs.withColumn(rank_col, row_number().over(window))
        .filter(col(rank_col) == 1)
        .drop(rank_col)
    )
