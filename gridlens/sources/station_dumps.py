"""Parse saved station service responses, each a JSON array of stations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    concat,
    from_json,
    get,
    lit,
    md5,
    posexplode_outer,
    regexp_replace,
    replace,
    schema_of_variant,
    substring_index,
    try_validate_utf8,
    try_variant_get,
    when,
    zip_with,
)

from gridlens.runtime import spread

# Leaf fields are variants to prevent implicit coercion, such as a number to a title or "NaN" to a latitude.
ENTRY_SCHEMA = """
    ID variant,
    CountryCode variant,
    AddressInfo struct<Title: variant, AddressLine1: variant, Latitude: variant, Longitude: variant>
"""
STATION_COLUMNS = (
    "station_id",
    "country_code",
    "title",
    "address_line1",
    "latitude",
    "longitude",
)

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def read_responses(files_df: DataFrame) -> DataFrame:
    """Flatten responses to one row per station, with its array ``position`` and the response's ``verdict``.

    ``verdict`` is ``failed`` unless the HTTP status is 200, ``corrupt`` unless the body is exactly one valid
    UTF-8 JSON array, and otherwise ``empty`` or ``ok``. A response that is not ``ok`` yields one row with null
    station fields. Missing or wrongly typed values become null without affecting other fields.
    """
    is_success = col("http_status").eqNullSafe(200)
    text = when(is_success, try_validate_utf8(col("file_bytes").cast("string")))
    responses_df = spread(
        files_df.select("file_id", "http_status", "file_bytes"), "file_id"
    ).withColumn("_text", text)
    response_status = (
        when(~is_success, "failed")
        .when(col("entries").isNull(), "corrupt")
        .when(array_size("entries") == 0, "empty")
        .otherwise("ok")
    )
    parsed_df = _with_entries(responses_df).withColumn("verdict", response_status)
    entries_df = parsed_df.select(
        "file_id", "verdict", posexplode_outer("entries").alias("position", "entry")
    )
    entry = col("entry")
    address = entry["AddressInfo"]
    return entries_df.withColumn("entry", from_json("entry", ENTRY_SCHEMA)).select(
        "file_id",
        "verdict",
        "position",
        _cast_variant(entry["ID"], "long", "BIGINT").alias("station_id"),
        _cast_variant(entry["CountryCode"], "string", "STRING").alias("country_code"),
        _cast_variant(address["Title"], "string", "STRING").alias("title"),
        _cast_variant(address["AddressLine1"], "string", "STRING").alias(
            "address_line1"
        ),
        _cast_variant(
            address["Latitude"], "double", "BIGINT", "DECIMAL", "DOUBLE"
        ).alias("latitude"),
        _cast_variant(
            address["Longitude"], "double", "BIGINT", "DECIMAL", "DOUBLE"
        ).alias("longitude"),
    )


def _with_entries(responses_df: DataFrame) -> DataFrame:
    """Parse ``_text`` into an ``entries`` array, which is null unless the text is exactly one JSON array.

    Spark's parser stops after the first JSON value. To detect trailing content, the text is wrapped in a
    two-element array with its checksum as a sentinel. Any trailing content then fails the size or checksum check.
    """
    checksum = md5("_text")
    pair = from_json(
        concat(lit("["), "_text", lit(',["'), checksum, lit('"]]')),
        "array<array<string>>",
        _STRICT_JSON,
    )
    is_single_array = (array_size("_pair") == 2) & (get("_pair", 1) == array(checksum))
    # from_json unquotes string elements, so a string containing JSON could be mistaken for an object.
    # After prefixing literal opening braces with a space and blanking escaped ones, only real objects start with "{".
    padded_text = replace(
        regexp_replace("_text", "u007[bB]", "u0020"), lit("{"), lit(" {")
    )
    entries = zip_with(
        get("_pair", 0),
        from_json(padded_text, "array<string>", _STRICT_JSON),
        lambda entry, padded_entry: when(padded_entry.startswith("{"), entry),
    )
    return responses_df.withColumn("_pair", pair).withColumn(
        "entries", when(is_single_array, entries)
    )


def _cast_variant(value: Column, target_type: str, *allowed_types: str) -> Column:
    json_type = substring_index(schema_of_variant(value), "(", 1)
    return when(
        json_type.isin(*allowed_types), try_variant_get(value, "$", target_type)
    )
