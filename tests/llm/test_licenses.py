import textwrap

import pytest

from tests.llm.corpus import (
    to_multiset,
    collect_and_verify,
    documents,
    make_documents,
    make_edge_case_documents,
    prose,
)
from tillhouse.llm.license_templates import TEMPLATES
from tillhouse.llm.licenses import scan_licenses


def collect_notices(spark, texts: list[str], **scan_options) -> list[list[dict]]:
    rows = collect_and_verify(
        scan_licenses(documents(spark, make_documents(texts)), **scan_options)
    )
    return [row["notices"] for row in sorted(rows, key=lambda row: row["doc_id"])]


def test_compression_ranking_shortlists_every_template(spark):
    cases = [
        (name, template, size)
        for name, template in TEMPLATES
        for size in (0, 3, 9, 20, 80)
    ]
    texts = [
        f"{prose(size, seed)}\n{textwrap.fill(template, 30, subsequent_indent='# ')}.\n{prose(size, -seed - 1)}"
        for seed, (_, template, size) in enumerate(cases)
    ]

    actual = collect_notices(spark, texts)

    assert [[(n["license"], n["status"]) for n in notices] for notices in actual] == [
        [(name, "exact")] for name, *_ in cases
    ]


def test_word_diff_determines_match_status(spark):
    """The license texts in this test are intentionally modified."""
    mit = TEMPLATES[0][1]
    texts = [
        mit.replace("any person", "anyone"),
        mit.replace("is hereby", "is not hereby"),
        "Released under the GNU General Public License, version 9.",
        "RELEASED UNDER THE MIT LICENCE",
        "A driving license gives permission to drive under the rules.",
        "Published under the Acme License.",
    ]

    (reworded,), (negated,), (wrong_version,), (uppercase,), *unrelated = (
        collect_notices(spark, texts)
    )

    assert (reworded["status"], reworded["missing"], reworded["added"]) == (
        "reworded",
        ["any", "person"],
        ["anyone"],
    )
    assert (negated["license"], negated["status"], negated["added"]) == (
        "MIT",
        "altered",
        ["not"],
    )
    assert (wrong_version["status"], wrong_version["added"]) == ("altered", ["9"])
    assert (uppercase["license"], uppercase["status"]) == (
        "MIT",
        "exact",
    ) and unrelated == [[], []]


def test_locates_all_notices_in_very_long_line(spark):
    text = f"All rights reserved. Under CC BY-NC 4.0. {prose(200_000, 1)} Offered under the MIT License"

    notices, repeated_notices = collect_notices(
        spark, [text, "All rights reserved. " * 20_000]
    )

    passages = [text.encode()[notice["start"] : notice["stop"]] for notice in notices]
    assert passages == [
        b"All rights reserved",
        b"Under CC BY-NC 4.0",
        b"under the MIT License",
    ]
    assert len(repeated_notices) == 20_000


def test_custom_templates_break_ties_by_order_and_require_cue(spark, no_documents):
    templates = [
        ("first", "House terms of use apply"),
        ("second", "House terms of use apply"),
    ]

    ((notice,),) = collect_notices(
        spark, ["house terms of use apply"], templates=templates, cues="terms"
    )

    assert notice["license"] == "first"
    with pytest.raises(ValueError, match="no cue"):
        scan_licenses(no_documents, templates)


def test_edge_case_rows_have_no_notices(spark, no_documents):
    actual = collect_and_verify(
        scan_licenses(documents(spark, make_edge_case_documents()))
    )

    assert to_multiset(actual) == to_multiset(make_edge_case_documents()) and not any(
        row["notices"] for row in actual
    )
    assert scan_licenses(no_documents).collect() == []
