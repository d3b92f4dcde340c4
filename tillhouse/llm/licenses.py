"""Licence detection using conditional compression.

The text around a cue keyword is a candidate block. It is compressed once on its own and once with
each template as a raw zstandard dictionary. A template that occurs in the block saves roughly its
own compressed size, so the savings rank the templates without any alignment. Only the top-ranked
templates are then diffed against the block word by word, which distinguishes similar licences and
reports what changed.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from difflib import SequenceMatcher
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tillhouse.llm.license_templates import CUE_PATTERN, DECISIVE_WORDS, TEMPLATES
from tillhouse.llm.texts import ALPHANUMERIC, Texts, map_texts
from tillhouse.operators.expand import with_pushdown_barrier

_NOTICES_SCHEMA = (
    "array<struct<license:string,status:string,start:long,stop:long,saving:double,"
    "missing:array<string>,added:array<string>>>"
)
_STATUSES = ("exact", "reworded", "altered")


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    cues: str = CUE_PATTERN,
    top_k: int = 8,
    tolerance: float = 0.15,
) -> DataFrame:
    """Add a `notices` column listing the licence notices in each text, in order of appearance.

    `templates` are (licence, text) pairs, and each text must match the regex `cues`. Matching ignores
    case, punctuation and line breaks. Each notice has a `license`, UTF-8 byte offsets `start` and
    `stop`, the compression `saving` relative to the template's saving on itself, and the words
    `missing` from and `added` to the template. Edits are limited to `tolerance` times the template's
    length. `status` is `exact`, `reworded` or `altered`. `altered` means that a number or a word such
    as "not" differs, so the licence may not apply.

    Null and empty texts have no notices, and duplicate rows get identical results. Ties go to the
    longer template, then the earlier one. Texts are never truncated, and empty input produces empty
    output.
    """
    parsed_templates = [
        _Template.of(name, template_text, cues) for name, template_text in templates
    ]
    arrow_type = to_arrow_type(DataType.fromDDL(_NOTICES_SCHEMA))

    def scan_batch(texts: Texts) -> pa.Array:
        scanner = _LicenseScanner(parsed_templates, cues, top_k, tolerance)
        lowercased = list(texts.lower())
        cue_mask = pc.match_substring_regex(
            pa.array(lowercased, pa.large_binary()), _allow_any_separator(cues)
        )
        notices = [
            scanner.scan(text) if has_cue else []
            for text, has_cue in zip(lowercased, cue_mask.to_pylist())
        ]
        return pa.array(notices, arrow_type)

    return with_pushdown_barrier(
        docs, "notices", map_texts(scan_batch, _NOTICES_SCHEMA, limit=8 * 2**20)
    )


def _allow_any_separator(cues: str) -> str:
    """Rewrite the cue pattern so that each space matches any run of non-alphanumeric characters."""
    return cues.replace(" ", "[^0-9a-z]+")


def _tokenize(text: bytes) -> tuple[list[bytes], list[int]]:
    """Return the words of a lowercased text and their start offsets, normalizing "licence" to "license"."""
    words = Texts.of([text]).words(ALPHANUMERIC)
    text, starts = text.replace(b"licenc", b"licens"), words.starts.tolist()
    return [
        text[start:stop] for start, stop in zip(starts, words.stops.tolist())
    ], starts


@dataclass(frozen=True)
class _Template:
    license: str
    words: list[bytes]

    @classmethod
    def of(cls, name: str, template_text: str, cues: str) -> "_Template":
        text = template_text.encode().lower()
        if not re.search(_allow_any_separator(cues).encode(), text):
            raise ValueError(
                f"no cue occurs in the template for {name}, so it could never be found"
            )
        return cls(name, _tokenize(text)[0])


@dataclass(frozen=True)
class _TemplateMatch:
    """A template aligned with a block's words from index `first` up to, but excluding, `last`."""

    template: _Template
    saving: float
    first: int
    last: int
    missing: list[str]
    added: list[str]

    @property
    def status(self) -> str:
        changed = self.missing + self.added
        if any(word in DECISIVE_WORDS or word.isdigit() for word in changed):
            return "altered"
        return "reworded" if changed else "exact"

    def precedence(self) -> tuple[int, int, int]:
        return (
            _STATUSES.index(self.status),
            len(self.missing + self.added),
            -len(self.template.words),
        )


class _LicenseScanner:
    """Scans the texts of a single task for licence notices, using one compressor per template."""

    def __init__(
        self, templates: list[_Template], cues: str, top_k: int, tolerance: float
    ):
        self.templates = templates
        self.winners = top_k
        self.tolerance = tolerance
        self.cues = re.compile(_allow_any_separator(cues).encode())
        texts = [b" ".join(template.words) for template in templates]
        self.plain, *self.primed = (self._compressor(text) for text in (b"", *texts))
        self.full_savings = [
            self._saved(text, compressor)
            for text, compressor in zip(texts, self.primed)
        ]
        self.reach = max(map(self._radius, templates), default=0)
        # Cache matches, because boilerplate produces the same block repeatedly.
        self.best_match = lru_cache(4096)(self._best_match)

    @staticmethod
    def _compressor(template: bytes) -> zstandard.ZstdCompressor:
        dictionary = zstandard.ZstdCompressionDict(
            _pad_for_zstd(template), dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        # The fast strategy with a target length leaves literals uncompressed, so only matches affect the size.
        params = zstandard.ZstdCompressionParameters(
            strategy=zstandard.STRATEGY_FAST,
            target_length=1,
            min_match=4,
            hash_log=12,
            window_log=17,
        )
        return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)

    def _saved(self, block: bytes, compressor: zstandard.ZstdCompressor) -> int:
        return len(self.plain.compress(_pad_for_zstd(block))) - len(
            compressor.compress(_pad_for_zstd(block))
        )

    def _radius(self, template: _Template) -> int:
        """Return the maximum number of words that a matching notice can extend from a cue inside it."""
        return int(len(template.words) * (1 + self.tolerance))

    def scan(self, text: bytes) -> list[dict]:
        words, starts = _tokenize(text)
        cue_indices = (
            np.searchsorted(
                starts,
                [cue_match.start() for cue_match in self.cues.finditer(text)],
                "right",
            )
            - 1
        )
        notices, cursor = [], 0
        for cue_index in cue_indices.tolist():
            block_start = max(cue_index - self.reach, cursor)
            if cue_index >= cursor and (
                match := self.best_match(
                    tuple(words[block_start : cue_index + self.reach + 1]),
                    cue_index - block_start,
                )
            ):
                cursor = block_start + match.last
                notices.append(
                    {
                        "license": match.template.license,
                        "status": match.status,
                        "start": starts[block_start + match.first],
                        "stop": starts[cursor - 1] + len(words[cursor - 1]),
                        "saving": match.saving,
                        "missing": match.missing,
                        "added": match.added,
                    }
                )
        return notices

    def _best_match(
        self, words: Sequence[bytes], cue_index: int
    ) -> _TemplateMatch | None:
        """Rank the templates by compression saving around a cue, verify the top ones and return the best match."""
        ranked = []
        for template, compressor, full_saving in zip(
            self.templates, self.primed, self.full_savings
        ):
            start = max(cue_index - self._radius(template), 0)
            stop = cue_index + self._radius(template) + 1
            ranked.append(
                (
                    self._saved(b" ".join(words[start:stop]), compressor)
                    / max(full_saving, 1),
                    template,
                    start,
                    stop,
                )
            )
        ranked.sort(key=lambda entry: -entry[0])
        matches = (
            self._confirm(words, cue_index, *entry)
            for entry in ranked[: self.winners]
            if entry[0] > 0
        )
        return min(filter(None, matches), key=_TemplateMatch.precedence, default=None)

    def _confirm(
        self,
        words: Sequence[bytes],
        cue_index: int,
        saving: float,
        template: _Template,
        block_start: int,
        block_stop: int,
    ) -> _TemplateMatch | None:
        edit_distance, start, stop = find_closest_passage(
            template.words, words[block_start:block_stop], cue_index - block_start
        )
        if edit_distance > self.tolerance * len(template.words):
            return None
        passage = words[block_start + start : block_start + stop]
        missing = []
        added = []
        for tag, i1, i2, j1, j2 in SequenceMatcher(
            None, template.words, passage, autojunk=False
        ).get_opcodes():
            if tag != "equal":
                missing += [word.decode() for word in template.words[i1:i2]]
                added += [word.decode(errors="replace") for word in passage[j1:j2]]
        return _TemplateMatch(
            template, saving, block_start + start, block_start + stop, missing, added
        )


def _pad_for_zstd(text: bytes) -> bytes:
    """Pad the text, because zstandard does not search the last eight bytes of a dictionary or block for matches."""
    return b" " + text + b" " + bytes(8)


def find_closest_passage(
    template_words: Sequence[bytes], words: Sequence[bytes], anchor: int
) -> tuple[int, int, int]:
    """Find the span of `words` that covers index `anchor` and is closest to `template_words`.

    Return the word-level edit distance and the span's start and stop indices.
    """
    # Each dynamic programming cell holds (edit distance, span start).
    row = [(max(stop - anchor, 0), min(stop, anchor)) for stop in range(len(words) + 1)]
    for template_word in template_words:
        prev_row, row = row, [(row[0][0] + 1, 0)]
        for stop, word in enumerate(words):
            (sub_cost, sub_start), (del_cost, del_start), (ins_cost, ins_start) = (
                prev_row[stop],
                prev_row[stop + 1],
                row[stop],
            )
            row.append(
                min(
                    (sub_cost + (word != template_word), sub_start),
                    (del_cost + 1, del_start),
                    (ins_cost + 1, ins_start),
                )
            )
    edit_distance, start, negated_stop = min(
        (*row[stop], -stop) for stop in range(anchor + 1, len(row))
    )
    return edit_distance, start, -negated_stop
