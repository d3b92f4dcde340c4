"""Small test corpora. All words, texts and addresses are synthetic."""

import random
import re
import string
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.rows import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Names that collide with the operators' temporary columns or require quoting.
CONFLICTING_COLUMNS = [
    "row",
    "Digest",
    "_digest",
    "join_key",
    "found",
    "keys",
    "fitting",
    "size",
    "weight",
    "lot",
    "draw",
    "quota",
    "count",
    "identity",
    "copy",
    "range",
    "rows_before",
    "group",
    "key",
    "a.b",
    "back`tick",
]

_SYLLABLES = ["ba", "ke", "mi", "no", "su", "ta", "ré", "lo", "vin", "dar", "ül", "pe"]
_VOCABULARY = [
    a + b + c for a in _SYLLABLES for b in ["", *_SYLLABLES] for c in ["", *_SYLLABLES]
]
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def prose(words: int, seed: int) -> str:
    """Generate sentences of synthetic words with a skewed frequency distribution."""
    rng = random.Random(str(seed))
    tokens = [
        _VOCABULARY[int(len(_VOCABULARY) * rng.random() ** 2)] for _ in range(words)
    ]
    return " ".join(
        " ".join(tokens[start : start + 9]).capitalize() + "."
        for start in range(0, words, 9)
    )


def junk(words: int, seed: int) -> str:
    """Generate low-quality text that is all caps, symbol-heavy or highly repetitive."""
    text = prose(words, seed)
    variants = [
        text.upper().replace(" ", "!! "),
        text.replace(" ", "## "),
        " ".join(sorted(text.split()[:3] * words)),
    ]
    return random.Random(seed).choice(variants)


def reworded(text: str, num_edits: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = rng.sample(
            _VOCABULARY, rng.randint(0, 1)
        )
    return " ".join(words)


def lower(text: str | None) -> str:
    return (text or "").translate(_LOWER_CASE)


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lower(text))


def document(
    doc_id: int | None,
    text: str | None,
    source: str | None = "web",
    lang: str | None = "en",
) -> dict:
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": text and len(text) or None,
    }


def make_documents(texts: Iterable[str | None], start_id: int = 0) -> list[dict]:
    return [document(doc_id, text) for doc_id, text in enumerate(texts, start_id)]


def make_edge_case_documents() -> list[dict]:
    """Return documents covering nulls in every column, empty, blank and very long texts, and duplicate rows and IDs."""
    return [
        document(-1, None),
        document(-2, ""),
        document(-3, " \t\r\n\x0b\x0c"),
        document(-4, "one"),
        document(-5, "ONE\n", source=None),
        document(-6, "École\u00a0İ \x00 😀 漢字 ÉCOLE", lang=None),
        document(-7, prose(170_000, -7)),
        document(-8, "x" * 150),
        *[document(-9, prose(90, -9))] * 2,
        document(-9, prose(70, -10)),
        document(None, prose(80, -11)),
        *[document(None, None, None, None)] * 2,
    ]


def documents(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return with_conflicting_columns(make_df(spark, rows, DOCUMENTS_SCHEMA))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[lit(name).alias(name) for name in CONFLICTING_COLUMNS])


def to_multiset(rows: Iterable[dict]) -> Counter:
    return Counter(
        (row["doc_id"], row["text"], row["lang"], row["source"], row["n_chars"])
        for row in rows
    )


def collect_and_verify(df: DataFrame) -> list[dict]:
    """Collect rows as dicts and assert that the conflicting columns passed through unchanged."""
    rows = df.toArrow().to_pylist()
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
    return rows
