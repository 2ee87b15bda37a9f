"""Strict parsers from cell text to typed values.

A plain cast would accept `+5`, `.5` or `1e2`, which in a sheet are data entry errors, so each parser
validates the format first. Leading and trailing spaces are ignored. Invalid input returns null
instead of raising an error, regardless of the session's ANSI mode.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, nullif, substring_index, trim, when

# Accepted input formats.
INTEGER_PATTERN = r"-?[0-9]+"
DECIMAL_PATTERN = r"-?[0-9]+(\.[0-9]+)?"
IDENTIFIER_PATTERN = r"[0-9]+(\.0)?"
TIMESTAMP = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?)?"


def blank_to_null(text: Column | str) -> Column:
    """Trim leading and trailing spaces (U+0020 only) and convert empty strings to null."""
    return nullif(trim(text), lit(""))


def matches_pattern(text: Column | str, pattern: str) -> Column:
    """Check whether the trimmed text fully matches `pattern`. A trailing newline is not ignored."""
    return trim(text).rlike(rf"\A{pattern}\z")


def parse_int(text: Column | str) -> Column:
    """Parse digits with an optional minus sign as an `int`."""
    return when(matches_pattern(text, INTEGER_PATTERN), trim(text).try_cast("int"))


def parse_decimal(text: Column | str, precision: int = 12, scale: int = 4) -> Column:
    """Parse plain decimal notation, rounding half away from zero."""
    number = trim(text).try_cast(f"decimal({precision},{scale})")
    return when(matches_pattern(text, DECIMAL_PATTERN), number)


def parse_id(text: Column | str) -> Column:
    """Parse unsigned digits as a `bigint`, allowing the `.0` that spreadsheets append."""
    digits = substring_index(trim(text), ".", 1)
    return when(matches_pattern(text, IDENTIFIER_PATTERN), digits.try_cast("bigint"))


def parse_timestamp(text: Column | str) -> Column:
    """Parse a valid ISO date with an optional time as a `timestamp_ntz`, without time zone conversion."""
    return when(matches_pattern(text, TIMESTAMP), trim(text).try_cast("timestamp_ntz"))
