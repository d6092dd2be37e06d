"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
import string
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyarrow import parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from gridlens.llm.batches import SLICE_BYTES
from gridlens.llm.corpus import SCHEMAS
from tests.support import make_arrow_table, make_dataframe

Doc = tuple[int | None, str | None]

# Names that the operators use for their internal and output columns.
CLASHING_NAMES = """
    blob block bytes content count digest features findings fingerprint fold hash head holder item key label learn n
    node path probability ranges rank root row run score seam sequence_id shard size slot start value word _salt
""".split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(n_words: int, seed: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def edge_case_docs() -> list[Doc]:
    """Return edge-case documents with unique IDs, including negative and very large ones."""
    passage = random_text(70, seed=1)
    return [
        (0, None),
        (1, ""),
        (2, " \t\r\n\x0b\x0c"),
        (3, "One"),
        (4, "oNE"),
        (5, "Äpfel und Birnen"),
        (6, "äpfel und birnen"),
        (7, "no\N{NO-BREAK SPACE}break\x1fand\x00nul 漢字 🙂"),
        (-8, passage),
        (9, passage.replace(" ", " \n ")),
        (10, f"{random_text(30, seed=2)} {passage} {random_text(30, seed=3)}"),
        (11, "again " * 300),
        (12, "x" * 100_000),
        (2**62, random_text(60_000, seed=4)),
    ]


def make_long_text(seed: int) -> str:
    """Generate text longer than ``SLICE_BYTES``, the slice size that tasks process at a time."""
    text = random_text(SLICE_BYTES // 5, seed)
    assert len(text) > SLICE_BYTES
    return text


def make_documents_df(spark: SparkSession, docs: Iterable[Doc]) -> DataFrame:
    """Build a multi-partition documents DataFrame, adding a null-ID row and columns that operators should ignore."""
    df = make_dataframe(
        spark, [*docs, (None, "a text without an id")], "doc_id long, text string"
    ).repartition(3)
    return df.withColumns({name: lit("clash") for name in CLASHING_NAMES})


def write_corpus(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write the corpus tables to ``folder`` as Parquet and return its path. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        parquet.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = parquet.read_table(f"{data_dir}/{table_name}.parquet")
    return list(
        zip(
            *[table[name].to_pylist() for name in columns or table.column_names],
            strict=True,
        )
    )


def sql_rows(sql: str, data_dir: str) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS SELECT * FROM '{data_dir}/documents.parquet'"
        )
        return sorted(connection.execute(sql).fetchall())
