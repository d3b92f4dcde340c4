"""Hadoop FileSystem helpers for metadata operations on HDFS, object stores and local paths."""

import json

from pyspark.sql import SparkSession

from tillhouse.errors import IncompleteDatasetError

SUCCESS_MARKER = "_SUCCESS"
# Name prefixes of the files and directories that an interrupted job can leave behind.
_JOB_OUTPUT_PREFIXES = (
    "part-",
    "year=",
    "_temporary",
    "_state",
    "_versions",
    "_notes",
    "_merges",
    "_deliveries",
    ".part-",
    "._SUCCESS",
    ".spark-staging",
)


def resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve(spark, path)
    return file_system.exists(hadoop_path)


def get_size_bytes(spark: SparkSession, pattern: str) -> int:
    """Return the total size of all files at or under the paths matching a glob pattern."""
    file_system, hadoop_path = resolve(spark, pattern)
    matches = file_system.globStatus(hadoop_path) or []
    return sum(
        file_system.getContentSummary(match.getPath()).getLength() for match in matches
    )


def is_local(spark: SparkSession, path: str) -> bool:
    file_system, _ = resolve(spark, path)
    return file_system.getUri().getScheme() == "file"


def is_complete(spark: SparkSession, directory: str) -> bool:
    """Return whether the directory has the `_SUCCESS` marker of a completed write."""
    return exists(spark, f"{directory}/{SUCCESS_MARKER}")


def require_complete(spark: SparkSession, directory: str) -> None:
    if not is_complete(spark, directory):
        raise IncompleteDatasetError(
            f"{directory} is missing, or the job that writes it did not finish"
        )


def require_replaceable(spark: SparkSession, directory: str) -> None:
    """Raise `FileExistsError` if the directory has no `_SUCCESS` marker and contains anything but job output."""
    if not is_complete(spark, directory) and not all(
        name.startswith(_JOB_OUTPUT_PREFIXES) for name in list_names(spark, directory)
    ):
        raise FileExistsError(
            f"{directory} holds files that no job wrote, and is not replaced"
        )


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve(spark, directory)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)
    )


def make_folder(spark: SparkSession, directory: str) -> None:
    file_system, hadoop_path = resolve(spark, directory)
    file_system.mkdirs(hadoop_path)


def create_text(spark: SparkSession, directory: str, file_name: str, text: str) -> None:
    """Create a small text file atomically by writing a temporary file and renaming it."""
    file_system, temp_path = resolve(spark, f"{directory}/.{file_name}.draft")
    _, target_path = resolve(spark, f"{directory}/{file_name}")
    stream = file_system.create(temp_path, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if not file_system.rename(temp_path, target_path):
        raise OSError(f"could not create {directory}/{file_name}")


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = resolve(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_metadata(spark: SparkSession, directory: str, **metadata: object) -> None:
    """Write dataset metadata, superseding earlier versions. Overwriting the dataset deletes its metadata."""
    create_text(
        spark,
        f"{directory}/_notes",
        f"{len(_notes(spark, directory)) + 1:010d}.json",
        json.dumps(metadata),
    )


def read_latest_metadata(spark: SparkSession, directory: str) -> dict:
    """Return the dataset's latest metadata, or an empty dict if it has none."""
    file_names = _notes(spark, directory)
    return (
        json.loads(read_text(spark, f"{directory}/_notes/{file_names[-1]}"))
        if file_names
        else {}
    )


def _notes(spark: SparkSession, directory: str) -> list[str]:
    return [
        name
        for name in list_names(spark, f"{directory}/_notes")
        if name.endswith(".json")
    ]
