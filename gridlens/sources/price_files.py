"""Parse spot-price files with decimal commas and timestamps with UTC offsets."""

from functools import partial

from pyspark.sql import DataFrame

from gridlens.functions.parsing import parse_instant, parse_number
from gridlens.operators.cleaning import keep_last
from gridlens.sources.delimited import Field, Layout, filter_accepted, read_delimited

# Example line: 2022-10-30T02:00:00+01:00;99,92
PRICE_CSV = Layout(
    fields=[
        Field("ts", parse_instant, required=True),
        Field("price_eur_mwh", partial(parse_number, decimal=",")),
    ],
    separator=";",
)


def read_price_lines(files_df: DataFrame) -> DataFrame:
    """Parse the data lines of price files with a non-null ``area_id``."""
    return read_delimited(
        files_df.filter("area_id IS NOT NULL").select(
            "file_id", "area_id", "file_bytes"
        ),
        PRICE_CSV,
    )


def latest_delivered_prices(lines_df: DataFrame) -> DataFrame:
    """Deduplicate by area and timestamp, keeping the last line of the latest file even if its price is null."""
    latest_df = keep_last(
        filter_accepted(lines_df), ["area_id", "ts"], ["file_id", "line_no"]
    )
    return latest_df.select("area_id", "ts", "price_eur_mwh", "file_id")
