"""Read delimited files of any size in parallel across Spark's *input splits*.

A task can only number the lines within its own split. A running sum over each file's splits yields file-level
line numbers and the total line count, which identify the header and footer regardless of split boundaries.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    regexp_replace,
)

from gridlens.operators.ordered import SeriesOrder
from gridlens.runtime import materialize
from gridlens.sources.delimited import Layout, parse_fields


def read_in_splits(
    spark: SparkSession, path: str, layout: Layout, pattern: str = "*"
) -> DataFrame:
    """Parse the data lines of the files under ``path`` whose names match ``pattern``, adding each file's ``path``.

    The lines match :func:`gridlens.sources.delimited.read_delimited`, except that a file with no data lines
    yields no rows, and a file's leading byte order mark and lone trailing carriage return are dropped.
    ``spark.sql.files.maxPartitionBytes`` limits the input per task, though compressed files may not be splittable.
    """
    text_df = spark.read.text(
        path, lineSep="\n", pathGlobFilter=pattern, recursiveFileLookup=True
    )
    lines_df = text_df.select(
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("_split"),
        layout.decode(col("value").cast("binary")).alias("line"),
    )
    lines_df = lines_df.filter(~col("value").isin("", "\r")).withColumn(
        "line", regexp_replace("line", r"\r\z", "")
    )
    # IDs are consecutive within a split. Materialize them, since a second scan might use different split boundaries.
    parsed_df = materialize(
        parse_fields(
            lines_df.withColumn("_serial", monotonically_increasing_id()), layout
        )
    )

    splits_df = parsed_df.groupBy("path", "_split").agg(
        count("*").alias("_lines"), F.min("_serial").alias("_first")
    )
    splits_df = SeriesOrder(["path"], ["_split"]).with_sum_before(
        splits_df, col("_lines"), "_earlier", total="_in_file"
    )
    line_no = col("_earlier") + col("_serial") - col("_first") - layout.header_lines
    n_data_lines = col("_in_file") - layout.header_lines - layout.footer_lines
    data_df = parsed_df.join(materialize(splits_df), ["path", "_split"]).filter(
        (line_no >= 0) & (line_no < n_data_lines)
    )
    return data_df.select(
        "path",
        line_no.alias("line_no"),
        *parsed_df.drop("path", "_split", "_serial").columns
    )
