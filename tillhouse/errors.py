"""Exceptions that jobs raise to avoid publishing incorrect data."""


class SchemaMismatchError(ValueError):
    """A declared column is missing from a dataset or has the wrong type."""


class IncompleteDatasetError(FileNotFoundError):
    """A stored dataset is missing, or the job that wrote it did not finish."""


class StaleDatasetError(RuntimeError):
    """A stored dataset was derived from an older version of its source."""


class VerificationError(RuntimeError):
    """The data a job reads back does not match what it intended to write."""


def verify_equal(description: str, expected: object, actual: object) -> None:
    if expected != actual:
        raise VerificationError(f"{description}: expected {expected}, found {actual}")
