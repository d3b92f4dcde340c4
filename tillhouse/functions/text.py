"""String helpers that are independent of locale and Unicode version."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import substring_index, translate, when


def ascii_upper(text: Column | str) -> Column:
    """Convert ASCII letters to uppercase, leaving all other characters unchanged."""
    return translate(text, string.ascii_lowercase, string.ascii_uppercase)


def full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string, including any trailing newline, matches the regex."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_customer_id(text: Column, digits: str = "[0-9]+") -> Column:
    """Parse a numeric customer ID, allowing the '.0' suffix that spreadsheets add. Return null if invalid."""
    return when(
        full_match(text, rf"{digits}(\.0)?"),
        substring_index(text, ".", 1).try_cast("bigint"),
    )
