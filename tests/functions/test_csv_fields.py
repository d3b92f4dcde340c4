import csv
import io
import random
from datetime import datetime
from decimal import Decimal

import pytest

from tests.rows import CSV_HEADER, evaluate
from tillhouse.functions.csv_fields import is_record, split_fields, cast_fields
from tillhouse.schemas import LINE_COLUMNS

# Raw field values, many deliberately malformed, mapped to their expected cast results.
CONVERSIONS = {
    "quantity": {
        "7": 7,
        "-007": -7,
        "2147483647": 2**31 - 1,
        "2147483648": None,
        "+7": None,
        " 7": None,
        "7.0": None,
    },
    "price": {
        "2": Decimal("2.00"),
        "-2.5": Decimal("-2.50"),
        "9999999999.99": Decimal("9999999999.99"),
        "10000000000": None,
        "2.555": None,
        ".5": None,
        "1e2": None,
    },
    "customer_id": {
        "12": 12,
        "0012.0": 12,
        "12.00": None,
        "-12": None,
        "１２": None,
        "9223372036854775808": None,
    },
    "invoice_date": {
        "1/2/11 3:04": datetime(2011, 1, 2, 3, 4),
        "02/29/12 23:59": datetime(2012, 2, 29, 23, 59),
        "12/31/99 0:00": datetime(2099, 12, 31),
        "2/29/11 3:04": None,
        "1/2/11 24:00": None,
        "1/2/2011 3:04": None,
        "1/2/11 3:04:05": None,
    },
}


def make_csv_line(column: str, text: str) -> str:
    return ",".join(text if name == column else "" for name in LINE_COLUMNS)


def test_split_fields_round_trips_csv_writer_output(spark):
    rng = random.Random(3)
    records = [
        ["".join(rng.choices('ab ,"\\#é', k=rng.randrange(6))) for _ in range(8)]
        for _ in range(500)
    ]
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)

    actual = evaluate(spark, split_fields, buffer.getvalue().splitlines())

    assert [list(fields) for fields in actual] == [
        [*(value or None for value in record), None] for record in records
    ]


def test_split_fields_flags_wrong_field_count_and_unclosed_quotes(spark):
    short, long, unclosed = evaluate(
        spark, split_fields, ["1,2", "1,2,3,4,5,6,7,8,9", '1,"2,3']
    )

    assert short[:3] == ("1", "2", None)
    assert long[:8] == tuple("12345678")
    assert unclosed[:3] == ("1", "2,3", None)
    assert all(fields.misshapen for fields in (short, long, unclosed))


def test_split_fields_tolerates_many_extra_fields_and_stray_quotes(spark):
    rng = random.Random(4)
    records = [
        ["".join(rng.choices('ab ,"\r', k=rng.randrange(6))) for _ in range(8)]
        for _ in range(100)
    ]
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    malformed_lines = [
        "".join(rng.choices('ab ,,"\r', k=rng.randrange(30))) for _ in range(200)
    ]
    lines = [
        prefix + "," * 25_000
        for prefix in buffer.getvalue().split("\r\n") + malformed_lines
    ]

    actual = evaluate(spark, split_fields, lines)

    assert len(actual) == len(lines)
    for fields, record in zip(actual, records):
        assert fields.misshapen and list(fields[:8]) == [
            value or None for value in record
        ]


@pytest.mark.parametrize("column", CONVERSIONS)
def test_malformed_or_out_of_range_values_cast_to_null(spark, column):
    lines = [make_csv_line(column, text) for text in CONVERSIONS[column]]

    actual = evaluate(
        spark, lambda line: cast_fields(split_fields(line))[column], lines
    )

    assert dict(zip(CONVERSIONS[column], actual)) == CONVERSIONS[column]


def test_extra_date_formats_preserve_timestamps_in_dst_gap(spark, configure):
    configure("spark.sql.session.timeZone", "Europe/Berlin")
    lines = [
        make_csv_line("invoice_date", text)
        for text in ("3/27/11 2:30", "2011-03-27 02:30", "27.03.2011")
    ]

    actual = evaluate(
        spark,
        lambda line: cast_fields(split_fields(line), ["yyyy-MM-dd HH:mm"])[
            "invoice_date"
        ],
        lines,
    )

    assert actual == [datetime(2011, 3, 27, 2, 30), datetime(2011, 3, 27, 2, 30), None]


def test_is_record_rejects_only_headers_and_empty_lines(spark):
    assert evaluate(
        spark, is_record, ["", CSV_HEADER, " ", "invoice,x", "Invoice"]
    ) == [False, False, True, True, True]
