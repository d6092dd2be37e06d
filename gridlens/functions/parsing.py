"""Strict parsers for fields in raw text files. Malformed values become null."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import concat, get, lit, replace, trim, when

from gridlens.functions.numbers import ColumnOrName, as_column

ISO_WITH_OFFSET = "yyyy-MM-ddTHH:mm:ss+hh:nn"

# Datetime format tokens and their regexes. Each token has the same width as the text it matches.
_FORMAT_TOKENS = {
    "+hh:nn": r"[+-]\d\d:[0-5]\d",
    "yyyy": r"(?!0000)\d{4}",
    "MM": r"\d\d",
    "dd": r"\d\d",
    "HH": r"([01]\d|2[0-3])",
    "mm": r"[0-5]\d",
    "ss": r"[0-5]\d",
}
_FORMAT_TOKEN_RE = re.compile("(" + "|".join(map(re.escape, _FORMAT_TOKENS)) + ")")


def field(fields: ColumnOrName, index: int) -> Column:
    """Return the trimmed field at ``index`` of a split line, or null if the index is out of range."""
    return trim(get(fields, index))


def parse_number(text: ColumnOrName, decimal: str = ".") -> Column:
    """Parse a double from an optional minus sign and digits, optionally followed by ``decimal`` and more digits."""
    text = as_column(text)
    is_valid = text.rlike(rf"\A-?0*\d{{1,308}}({re.escape(decimal)}\d+)?\z")
    return when(is_valid, replace(text, lit(decimal), lit(".")).try_cast("double"))


def parse_index(text: ColumnOrName) -> Column:
    """Parse a row index of up to 18 digits."""
    text = as_column(text)
    return when(text.rlike(r"\A\d{1,18}\z"), text.try_cast("long"))


def parse_instant(text: ColumnOrName, pattern: str = ISO_WITH_OFFSET) -> Column:
    """Parse a timestamp with a UTC offset, requiring an exact match of ``pattern``.

    A pattern contains ``yyyy``, ``MM``, ``dd``, ``HH``, ``mm``, ``ss`` and the offset ``+hh:nn``, with any
    literal text between them. The format is never inferred, because dates such as 01/02 are ambiguous.
    """
    return _reformat_datetime(as_column(text), pattern, ISO_WITH_OFFSET).try_cast(
        "timestamp"
    )


def parse_wall_time(text: ColumnOrName, pattern: str) -> Column:
    """Parse a wall-clock time without an offset as ``TIMESTAMP_NTZ``. See :func:`parse_instant` for patterns."""
    return _reformat_datetime(as_column(text), pattern, "yyyy-MM-dd HH:mm:ss").try_cast(
        "timestamp_ntz"
    )


def _reformat_datetime(text: Column, pattern: str, target_pattern: str) -> Column:
    """Reformat a datetime string from ``pattern`` to ``target_pattern``, or return null if it does not match.

    Casting the result is three times as fast as using ``to_timestamp``.
    """
    regex = "".join(
        _FORMAT_TOKENS.get(token, re.escape(token))
        for token in _FORMAT_TOKEN_RE.split(pattern)
    )
    parts = [
        (
            text.substr(pattern.index(token) + 1, len(token))
            if token in _FORMAT_TOKENS
            else lit(token)
        )
        for token in filter(None, _FORMAT_TOKEN_RE.split(target_pattern))
    ]
    return when(
        text.rlike(rf"\A{regex}\z"),
        text if pattern == target_pattern else concat(*parts),
    )
