"""Parse CSV export lines into fields and cast each field to its type."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    from_csv,
    lit,
    octet_length,
    regexp_extract_all,
    substring_index,
    try_make_timestamp_ntz,
    when,
)

from tillhouse.functions.dates import parse_timestamp
from tillhouse.functions.text import parse_customer_id, full_match
from tillhouse.schemas import INT, LINE_COLUMNS, PRICE, TEXT, record

HEADER_PREFIX = "Invoice,"

# Fields are read as strings and cast individually, so one bad value does not invalidate the whole line.
# `misshapen` is the corrupt record column; Spark populates it when a line does not have exactly eight fields.
RAW_FIELDS_SCHEMA = record(**dict.fromkeys([*LINE_COLUMNS, "misshapen"], TEXT))
_CSV_OPTIONS = {
    "escape": '"',
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "misshapen",
}

_TRAILING_OPEN_QUOTE_PATTERN = r'(?:(?:"(?:[^"]++|"")*+"|(?!")[^,]*+),)*+"'
# Spark's parser fails above this field count, so lines long enough to exceed it are truncated to nine fields.
_MAX_FIELDS = 20_000
_COMMA_AND_FIELD_PATTERN = r',("(?:[^"]++|"")*+"?|[^,]*+)'

INTEGER_PATTERN = "-?[0-9]+"
_PRICE_PATTERN = r"-?[0-9]+(\.[0-9]{1,2})?"
_EXPORT_TIMESTAMP_PATTERN = "[0-9]{1,2}/[0-9]{1,2}/[0-9]{2} [0-9]{1,2}:[0-9]{2}"


def is_record(line: Column) -> Column:
    """Return false for empty lines and headers, which can also appear mid-file in concatenated exports."""
    return (line != "") & ~line.startswith(HEADER_PREFIX)


def split_fields(line: Column) -> Column:
    """Parse a line into a `RAW_FIELDS_SCHEMA` struct. Empty and missing fields become null."""
    fields = regexp_extract_all(concat(lit(","), line), lit(_COMMA_AND_FIELD_PATTERN))
    line = when(
        octet_length(line) > _MAX_FIELDS, array_join(F.slice(fields, 1, 9), ",")
    ).otherwise(line)
    # Close an opening quote at the end of the line, or Spark would treat it as the field's value.
    ends_with_open_quote = line.endswith('"') & full_match(
        line, _TRAILING_OPEN_QUOTE_PATTERN
    )
    repaired_line = when(ends_with_open_quote, concat(line, lit('"'))).otherwise(line)
    return from_csv(repaired_line, RAW_FIELDS_SCHEMA.simpleString(), _CSV_OPTIONS)


def parse_export_timestamp(text: Column) -> Column:
    """Parse an M/d/yy H:mm timestamp in the years 2000 to 2099, returning null if it is invalid."""
    date_part = substring_index(text, " ", 1)
    time_part = substring_index(text, " ", -1)
    month, day, year = (
        _extract_nth_int(date_part, "/", position) for position in (1, 2, 3)
    )
    hour, minute = (_extract_nth_int(time_part, ":", position) for position in (1, 2))
    timestamp = try_make_timestamp_ntz(year + 2000, month, day, hour, minute, lit(0))
    return when(full_match(text, _EXPORT_TIMESTAMP_PATTERN), timestamp)


def cast_fields(fields: Column, date_formats: Sequence[str] = ()) -> dict[str, Column]:
    """Cast a `RAW_FIELDS_SCHEMA` struct to the eight line columns. Malformed or out-of-range values become null.

    `date_formats` are fallback Spark datetime patterns, tried in order if `parse_export_timestamp` returns null.
    """
    quantity = fields["quantity"]
    date_text = fields["invoice_date"]
    price = fields["price"]
    typed_columns = {
        "quantity": when(full_match(quantity, INTEGER_PATTERN), quantity.try_cast(INT)),
        "invoice_date": coalesce(
            parse_export_timestamp(date_text),
            *[parse_timestamp(date_text, pattern) for pattern in date_formats],
        ),
        "price": when(full_match(price, _PRICE_PATTERN), price.try_cast(PRICE)),
        "customer_id": parse_customer_id(fields["customer_id"]),
    }
    return {name: typed_columns.get(name, fields[name]) for name in LINE_COLUMNS}


def _extract_nth_int(text: Column, separator: str, position: int) -> Column:
    return substring_index(
        substring_index(text, separator, position), separator, -1
    ).try_cast(INT)
