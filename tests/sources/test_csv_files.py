import csv
import gzip
from datetime import datetime

from tests.rows import make_df, collect_sorted
from tillhouse.schemas import EXPORT_ARCHIVE
from tillhouse.sources.csv_files import read_export_lines, write_report
from tillhouse.sources.replay import restore_exports


def test_write_report_produces_one_sorted_file_and_preserves_text(spark, tmp_path):
    texts = ['12" MUG, "TIN"', " spaced ", "ÉMAIL\\", "two\nlines", "", None]
    rows = [(i, text, datetime(2011, 3, 27, 2, 30)) for i, text in enumerate(texts)]

    report_df = write_report(
        make_df(spark, rows[::-1], "n int, text string, at timestamp_ntz"),
        str(tmp_path),
        ["n"],
    )

    assert collect_sorted(report_df) == rows
    (csv_path,) = tmp_path.glob("*.csv")
    with csv_path.open(encoding="utf-8", newline="") as csv_file:
        assert [record["text"] for record in csv.DictReader(csv_file)] == [
            text or "" for text in texts
        ]


def test_reads_nested_and_gzipped_exports_with_file_names(spark, tmp_path):
    (tmp_path / "2011").mkdir()
    (tmp_path / "2011" / "may 50%+é.csv").write_bytes(b"\xef\xbb\xbfa,1\r\nb,2\r\n")
    (tmp_path / "june.csv.gz").write_bytes(gzip.compress(b"c,3"))

    assert collect_sorted(read_export_lines(spark, str(tmp_path))) == [
        ("june.csv.gz", "c,3"),
        ("may 50%+é.csv", "a,1"),
        ("may 50%+é.csv", "b,2"),
    ]


def test_restore_exports_preserves_file_names_and_line_order(spark, tmp_path):
    archive = [
        (9, "a/b=c.csv", "last"),
        (2, "a/b=c.csv", "first"),
        (5, "a/b=c.csv", ""),
        (3, "_hidden.csv", "only"),
    ]

    restore_exports(make_df(spark, archive, EXPORT_ARCHIVE), str(tmp_path))

    assert sorted(file.read_text() for file in tmp_path.rglob("part-*")) == [
        "first\n\nlast\n",
        "only\n",
    ]
    assert collect_sorted(read_export_lines(spark, str(tmp_path))) == sorted(
        row[1:] for row in archive
    )


def test_large_export_is_restored_as_sorted_part_files(
    spark, tmp_path, many_partitions
):
    archive = [(i, "long.csv", f"{i:03d}") for i in range(200)]

    restore_exports(
        make_df(spark, archive, EXPORT_ARCHIVE), str(tmp_path), lines_per_part=20
    )

    parts = [file.read_text().split() for file in tmp_path.rglob("part-*")]
    assert len(parts) > 1 and all(part == sorted(part) for part in parts)
    assert sorted(text for part in parts for text in part) == [
        row[2] for row in archive
    ]
