"""Parse delimited text files while preserving line order.

Spark's CSV source provides no line numbers and cannot skip footers, so files are split into numbered
lines with column expressions. Each file is a single row, so parallelism is per file. For files too
large for a single row, see :mod:`gridlens.sources.splits`.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    array_size,
    col,
    greatest,
    lit,
    make_valid_utf8,
    posexplode_outer,
    replace,
    split,
    when,
)

from gridlens.functions.parsing import field
from gridlens.runtime import spread

_REJECTED = "rejected_line"
# Columns required by `filter_rejected`, in addition to the file identifier.
REJECTION_COLUMNS = ("line_no", _REJECTED, "reason")


@dataclass(frozen=True)
class Field:
    """A field name and its parser. A line is rejected if a ``required`` field cannot be parsed."""

    name: str
    parse: Callable[[Column], Column]
    required: bool = False


@dataclass(frozen=True)
class Layout:
    """A delimited file format. Quoting is not supported, and extra fields are ignored."""

    fields: Sequence[Field]
    separator: str
    header_lines: int = 1
    footer_lines: int = 0
    encoding: str = "UTF-8"

    def decode(self, content: Column) -> Column:
        """Decode bytes to text. For UTF-8, invalid sequences become replacement characters."""
        if self.encoding == "UTF-8":
            return make_valid_utf8(content.cast("string"))
        return F.decode(content, self.encoding)


def read_delimited(files_df: DataFrame, layout: Layout) -> DataFrame:
    """Repartition the files by ``file_id`` and parse them with :func:`parse_lines`."""
    return parse_lines(spread(files_df, "file_id"), layout)


def parse_lines(files_df: DataFrame, layout: Layout) -> DataFrame:
    """Parse the :func:`data_lines`. Split the result with :func:`filter_accepted` and :func:`filter_rejected`."""
    return parse_fields(data_lines(files_df, layout), layout)


def parse_fields(lines_df: DataFrame, layout: Layout) -> DataFrame:
    """Replace ``line`` with its parsed fields. Rejected lines keep their raw text and get a ``reason``."""
    field_exprs = {
        spec.name: spec.parse(field("_fields", i))
        for i, spec in enumerate(layout.fields)
    }
    parsed_df = lines_df.withColumn(
        "_fields", split("line", re.escape(layout.separator))
    ).withColumns(field_exprs)
    reason = when(col("line").isNull(), lit(None).cast("string"))
    for spec in layout.fields:
        if spec.required:
            reason = reason.when(col(spec.name).isNull(), f"unreadable_{spec.name}")
    return (
        parsed_df.withColumn("reason", reason)
        .withColumn(_REJECTED, when(col("reason").isNotNull(), col("line")))
        .drop("line", "_fields")
    )


def data_lines(files_df: DataFrame, layout: Layout) -> DataFrame:
    """Explode ``file_bytes`` into ``line`` and a zero-based ``line_no``, skipping empty, header and footer lines.

    A file with no data lines yields one row with both columns null.
    """
    text = layout.decode(col("file_bytes"))
    lines = array_remove(split(replace(text, lit("\r\n"), lit("\n")), "\n"), "")
    n_data_lines = greatest(
        array_size("_lines") - layout.header_lines - layout.footer_lines, lit(0)
    )
    body_lines = F.slice("_lines", layout.header_lines + 1, n_data_lines)
    return (
        files_df.withColumn("_lines", lines)
        .select("*", posexplode_outer(body_lines).alias("line_no", "line"))
        .withColumn("line_no", col("line_no").cast("long"))
        .drop("file_bytes", "_lines")
    )


def is_valid_line() -> Column:
    """Return whether the row is a data line whose required fields all parsed successfully."""
    return col("line_no").isNotNull() & col("reason").isNull()


def filter_accepted(lines_df: DataFrame) -> DataFrame:
    """Return the lines that satisfy :func:`is_valid_line`."""
    return lines_df.filter(is_valid_line()).drop("reason", _REJECTED)


def filter_rejected(lines_df: DataFrame, file: str = "file_id") -> DataFrame:
    """Return the ``file`` identifier column, line number, raw text and reason for each rejected line."""
    return lines_df.filter(col("reason").isNotNull()).select(
        file, "line_no", col(_REJECTED).alias("line"), "reason"
    )
