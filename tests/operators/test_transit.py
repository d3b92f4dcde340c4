from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql.functions import concat, desc, lit, unhex

from tests.rows import make_df, collect_sorted
from tillhouse.operators import transit

RECORD_SCHEMA = "code: string, units: int, price: decimal(12,2), is_return: boolean"
# Synthetic values that text serialization could corrupt. Some deliberately contain the delimiter.
RECORDS = [
    ("A", 1, Decimal("2.00"), False),
    ("", -(2**31), Decimal("-9999999999.99"), True),
    (' crème, "brûlée" \U0001f36e\n\x00 ', 0, Decimal("0.00"), False),
    ("A\x1f1", 2, Decimal("0.01"), True),
    ("\x1f", None, Decimal("0.10"), False),
    (None, None, None, None),
]


def test_shuffle_as_text_preserves_schema_and_values(spark):
    df = make_df(
        spark,
        [(row_id, *record) for row_id, record in enumerate(RECORDS)],
        f"struct<id: int, {RECORD_SCHEMA}>",
    )

    shuffled_df = transit.shuffle_as_text(
        df, df.columns[1:], lambda packed_df: packed_df.repartition(3, "id")
    )

    assert shuffled_df.dtypes == df.dtypes and collect_sorted(
        shuffled_df
    ) == collect_sorted(df)


def test_shuffle_as_text_preserves_invalid_utf8_bytes(spark):
    # The strings deliberately contain invalid UTF-8.
    df = spark.range(2).select(
        "id", concat(unhex(lit("41FF")).cast("string"), "id").alias("code")
    )

    shuffled_df = transit.shuffle_as_text(
        df, ["code"], lambda packed_df: packed_df.repartition("id")
    )

    assert collect_sorted(shuffled_df.select(F.hex("code"))) == [
        ("41FF30",),
        ("41FF31",),
    ]


def test_shuffle_with_compressed_arrays_preserves_values_and_order(spark, monkeypatch):
    monkeypatch.setattr(transit, "MAX_PACKED_RECORDS", 6)
    arrays = [
        None,
        [],
        [None],
        RECORDS,
        RECORDS[:3],
        3 * RECORDS[:3],
        *([record] for record in RECORDS),
    ]
    df = make_df(
        spark, enumerate(arrays), f"id int, items array<struct<{RECORD_SCHEMA}>>"
    )

    shuffled_df = transit.shuffle_with_compressed_arrays(
        df, lambda packed_df: packed_df.orderBy(desc("id"))
    )

    assert (
        shuffled_df.dtypes == df.dtypes and shuffled_df.collect() == df.collect()[::-1]
    )
