"""A stand-in for the MongoDB client that keeps each document in a file, so that all tasks see the same data."""

import json
import operator
import shutil
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from types import SimpleNamespace

_OPERATORS = {
    "$gte": operator.ge,
    "$lt": operator.lt,
    "$ne": operator.ne,
    "$in": lambda value, some: value in some,
}


class FakeCollection:
    """Refuses a document whose `total_revenue` is negative, or that is larger than `max_bytes`."""

    max_bytes = 200_000

    def __init__(self, folder: Path):
        self.folder, self.name = folder, folder.name

    def bulk_write(self, documents: list[dict], ordered: bool) -> None:
        assert not ordered
        self._note("batches", len(documents))
        for document in documents:
            if (
                document.get("total_revenue", 0) < 0
                or len(json.dumps(document)) > self.max_bytes
            ):
                raise ValueError("write errors")
            (self.folder / f"{document['_id']}.json").write_text(json.dumps(document))

    def find(self, query: dict, fields: dict) -> Iterator[dict]:
        return (
            {name: value for name, value in found.items() if fields.get(name)}
            for found in self._matching(query)
        )

    def delete_many(self, query: dict) -> None:
        for document in self._matching(query):
            (self.folder / f"{document['_id']}.json").unlink()

    def create_index(self, keys: list[tuple]) -> None:
        self._note("indexes", keys)

    def count_documents(self, query: dict) -> int:
        return len(self._matching(query))

    def drop(self) -> None:
        shutil.rmtree(self.folder, ignore_errors=True)

    def rename(self, name: str, **options: bool) -> None:
        if options.get("dropTarget"):
            FakeCollection(self.folder.with_name(name)).drop()
        self.folder.rename(self.folder.with_name(name))

    def documents(self) -> list[dict]:
        return [json.loads(file.read_text()) for file in self.folder.glob("*.json")]

    def notes(self, topic: str) -> list:
        return [
            json.loads(note) for note in (self.folder / topic).read_text().splitlines()
        ]

    def _matching(self, query: dict) -> list[dict]:
        def fits(value: object, condition: object) -> bool:
            if not isinstance(condition, dict):
                return value == condition
            return all(
                _OPERATORS[name](value, operand) for name, operand in condition.items()
            )

        return [
            found
            for found in self.documents()
            if all(fits(found.get(name), query[name]) for name in query)
        ]

    def _note(self, topic: str, value: object) -> None:
        self.folder.mkdir(exist_ok=True)
        with (self.folder / topic).open("a") as notes:
            notes.write(json.dumps(value) + "\n")


class FakeDatabase:
    def __init__(self, folder: Path):
        self.folder = folder

    def __getitem__(self, name: str) -> FakeCollection:
        return FakeCollection(self.folder / name)

    def create_collection(self, name: str) -> FakeCollection:
        (self.folder / name).mkdir()
        return self[name]


@contextmanager
def connect(folder: str) -> Iterator[dict[str, FakeDatabase]]:
    yield {"shop": FakeDatabase(Path(folder))}


def replacement(key: dict, document: dict, upsert: bool) -> dict:
    assert upsert
    return key | document


def library() -> SimpleNamespace:
    """What the store uses of the `pymongo` module."""
    return SimpleNamespace(MongoClient=connect, ReplaceOne=replacement)
