"""CSV I/O for raw exports and small reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    left,
    length,
    lit,
    replace,
    substring_index,
    url_decode,
    when,
)
from pyspark.sql.types import StructType

from tillhouse.schemas import TEXT, record
from tillhouse.sources import files

_TEXT_LINE_SCHEMA = record(value=TEXT)
_REPORT_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read one export, or all exports under a directory, as (file_name, csv_line) rows.

    Files are read as text so large ones can be split across tasks. Headers are detected by content
    and fields are parsed downstream, so a malformed line can be quarantined verbatim. Lines end
    with LF or CRLF; a lone CR is treated as data.
    """
    return _with_file_name(
        spark.read.schema(_TEXT_LINE_SCHEMA).text(
            path, lineSep="\n", recursiveFileLookup=True
        )
    )


def read_export_lines_stream(
    spark: SparkSession, directory: str, files_per_batch: int
) -> DataFrame:
    """Read exports as a stream, with the same output as `read_export_lines`."""
    reader = spark.readStream.schema(_TEXT_LINE_SCHEMA).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return _with_file_name(
        reader.text(directory, lineSep="\n", recursiveFileLookup=True)
    )


def _with_file_name(lines_df: DataFrame) -> DataFrame:
    """Add the export name to each line and strip a trailing CR.

    An export is either a single file or a `file_name=NAME` partition directory of part files.
    """

    def percent_decode(text: Column) -> Column:
        return url_decode(replace(text, lit("+"), lit("%2B")))

    path = col("_metadata.file_path")
    parent_dir = substring_index(substring_index(path, "/", -2), "/", 1)
    file_name = when(
        parent_dir.startswith("file_name="),
        percent_decode(substring_index(parent_dir, "=", -1)),
    )
    file_name = percent_decode(file_name.otherwise(substring_index(path, "/", -1)))
    line = col("value")
    line = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)
    return lines_df.select(file_name.alias("file_name"), line.alias("csv_line"))


def write_report(
    report_df: DataFrame, directory: str, sort_columns: Sequence[Column | str]
) -> DataFrame:
    """Overwrite `directory` with a single CSV file with a header, and return the rows read back from it.

    A single task writes the file, so use this only for bounded results such as top-N or monthly reports.
    """
    files.require_replaceable(report_df.sparkSession, directory)
    sorted_df = report_df.repartition(1).sortWithinPartitions(*sort_columns)
    sorted_df.write.options(**_REPORT_CSV_OPTIONS).csv(directory, mode="overwrite")
    return read_report(report_df.sparkSession, directory, report_df.schema)


def read_report(spark: SparkSession, directory: str, schema: StructType) -> DataFrame:
    # Use a nullValue that never occurs in the data, so missing values read as null and "" as an empty string.
    return spark.read.options(**_REPORT_CSV_OPTIONS).csv(
        directory, schema, multiLine=True, nullValue="\0"
    )
