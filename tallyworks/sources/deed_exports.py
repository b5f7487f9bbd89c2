"""Parse the registry's CSV exports of property sales, which arrive as one row per raw line.

Spark's CSV reader is lenient about stray and unclosed quotes, and would load such lines with their
fields shifted. This module validates each line separately against a strict CSV pattern.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.text import null_if_empty
from tallyworks.sources.schemas import BIGINT, DOUBLE, SCHEMAS, TIMESTAMP

EXPORT_SCHEMA = SCHEMAS["property_sales"][:9]

# Month names for parsing dates such as "April 9, 2019".
MONTH_NAMES = "January February March April May June July August September October November December".split()

# A field is either fully quoted with inner quotes doubled, or contains no quotes. Possessive
# quantifiers prevent backtracking.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_LINE_PATTERN = (
    rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(EXPORT_SCHEMA) - 1}}}\z"
)
_ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d(?: \d\d:\d\d:\d\d)?\z"
_LONG_DATE_PATTERN = r"\A[A-Za-z]+ (\d\d?), (?!0000)(\d{4})\z"


def parse_export_lines(lines: DataFrame) -> DataFrame:
    """Parse `lines`, adding a `status` and the typed columns of `EXPORT_SCHEMA`.

    The status is `header`, `loaded` or `rejected`. A line is loaded if its field count matches the
    schema, it has a valid id, and its date and price are parseable or empty. Empty fields become
    null, whitespace is not trimmed, and all typed columns are null for lines that are not loaded.
    """
    text = F.col("line_text")
    fields = F.regexp_extract_all(
        F.concat(text, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    raw_cols = {name: F.col(f"_{name}") for name in EXPORT_SCHEMA.names}
    parsers = {BIGINT: _parse_id, TIMESTAMP: _parse_timestamp, DOUBLE: _parse_price}
    typed_cols = {
        field.name: parsers[field.dataType](raw_cols[field.name])
        for field in EXPORT_SCHEMA
        if field.dataType in parsers
    }
    is_valid = F.col("unique_id").isNotNull()
    for name in typed_cols:
        is_valid &= raw_cols[name].isNull() | F.col(name).isNotNull()
    is_header = text.startswith("unique_id,")
    status = F.when(is_header, "header").when(is_valid, "loaded").otherwise("rejected")
    loaded_values = [
        F.when(F.col("status") == "loaded", F.col(name)).alias(name)
        for name in raw_cols
    ]
    return (
        lines.withColumn("_fields", F.when(text.rlike(_LINE_PATTERN), fields))
        .withColumns(
            {
                f"_{name}": _unquote(F.get("_fields", i))
                for i, name in enumerate(raw_cols)
            }
        )
        .withColumns({**raw_cols, **typed_cols})
        .withColumn("status", status)
        .select(*lines.columns, "status", *loaded_values)
    )


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return null_if_empty(F.when(field.startswith('"'), unescaped).otherwise(field))


def _parse_id(text: Column) -> Column:
    return F.when(text.rlike(r"\A\d{1,18}\z"), text.try_cast(BIGINT))


def _parse_timestamp(text: Column) -> Column:
    """`2019-04-09`, `2019-04-09 13:05:00` or `April 9, 2019`; null unless that day exists."""
    long_date_as_iso = F.concat_ws(
        "-",
        F.regexp_extract(text, _LONG_DATE_PATTERN, 2),
        F.array_position(F.lit(MONTH_NAMES), F.substring_index(text, " ", 1)),
        F.regexp_extract(text, _LONG_DATE_PATTERN, 1),
    )
    iso_text = F.when(text.rlike(_ISO_DATE_PATTERN), text).when(
        text.rlike(_LONG_DATE_PATTERN), long_date_as_iso
    )
    return iso_text.try_cast(TIMESTAMP)


def _parse_price(text: Column) -> Column:
    """Parse a price such as `125800` or `$125,800.50`."""
    digits = F.translate(text, "$,", "")
    return F.when(digits.rlike(r"\A\d+(?:\.\d+)?\z"), digits.try_cast(DOUBLE))
