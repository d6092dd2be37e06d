"""Jobs that ingest delivered price files and upsert them into the stored history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from gridlens.plans.prices.series import PRICE
from gridlens.runtime import materialize, output_folder
from gridlens.sources.catalog import latest_quotes, load
from gridlens.sources.delimited import filter_rejected
from gridlens.sources.landing import load_landed_files
from gridlens.sources.overlay import Overlay
from gridlens.sources.price_files import latest_delivered_prices, read_price_lines
from gridlens.sources.table import Table, store

PRICE_KEY = ["area_id", "ts"]


def price_ingest_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all price files into a table with one row per area and UTC timestamp.

    Writes the tables ``prices`` and ``rejected_price_lines``.
    """
    folder = output_folder(spark, output_dir)
    return store(
        read_prices(load_landed_files(spark, data_dir, "price_csv"), folder),
        f"{folder}/prices",
    )


def price_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest quotes and then the price files, including null prices, into the table ``price_history``.

    ``outcome`` records how the files changed each row relative to the quotes. Also writes ``rejected_price_lines``.
    """
    folder = output_folder(spark, output_dir)
    outcome = (
        when(col("base").isNull(), "inserted")
        .when(col("base")[PRICE].eqNullSafe(col(PRICE)), "unchanged")
        .otherwise("updated")
    )
    history = Overlay(Table(spark, f"{folder}/price_history", key=PRICE_KEY), outcome)
    history.merge_base(
        latest_quotes(load(spark, data_dir, "spot_prices")).select(*PRICE_KEY, PRICE)
    )
    history.merge_delivered(
        read_prices(load_landed_files(spark, data_dir, "price_csv"), folder).select(
            *PRICE_KEY, PRICE
        )
    )
    return history.read()


def read_prices(price_files: DataFrame, folder: str) -> DataFrame:
    """Return the latest prices in the files, writing lines without a valid timestamp to ``rejected_price_lines``."""
    lines = materialize(read_price_lines(price_files))
    store(filter_rejected(lines), f"{folder}/rejected_price_lines")
    return latest_delivered_prices(lines)
