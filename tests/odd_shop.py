"""A small retail dataset made up mostly of edge cases. All data, including the malformed text, is synthetic."""

import json
import random
from datetime import datetime, timedelta

from tests.rows import CSV_HEADER, delivered, line

CODES = ["10", "10a", "10A", "11", "12", "13", "14", "", "é", "😀", None]
DESCRIPTIONS = [
    "OAK TRAY",
    " oak tray ",
    'TIN, 12" MUG',
    "SILK\\",
    "ÉMAIL bowl",
    "",
    "  ",
    "WOOL " * 700,
]
COUNTRIES = [
    "Norvessa",
    "Norvessa",
    "norvessa",
    "Norvessa ",
    "Côte Vère",
    "Ostmark",
    "",
    None,
]
TIMES = [
    "2010-12-31 23:59",
    "2011-01-01 00:00",
    "2011-03-27 02:30",
    "2011-11-30 12:00",
    "2011-12-01 00:00",
    "2011-12-01 12:00",
    None,
]

CSV_EDGE_CASES = [
    "",
    CSV_HEADER,
    " ",
    ",,,,,,,",
    "#7,10,HASH,1,1/2/11 3:04,1,1,X",
    '7,10,"UNCLOSED,1,1/2/11 3:04,1,1,X',
    '7,10,"",1,1/2/11 3:04,1,1,"',
    '7,10,"ENDS IN \\",1,1/2/11 3:04,1.5,1.0,X',
    "7,10,UNQUOTED, COMMA,1,1/2/11 3:04,1,1,X",
    "7,10,SHORT,1",
    "7,10, SPACED , 1,1/2/11 3:04,1,1, X ",
    "7,10,BARCODE,4006381333931,1/2/11 3:04,1,1,X",
    "7,10,NO SUCH DAY,1,2/30/11 3:04,1,1,X",
    "7,10,LONG YEAR,1,1/2/2011 3:04,1,1,X",
    "7,10,THREE DECIMALS,1,1/2/11 3:04,1.005,1,X",
    "7,10,WIDE DIGITS,1,1/2/11 3:04,1,１２,X",
]

JSON_EDGE_CASES = [
    "",
    "null",
    "[]",
    '[{"invoice_id": "1"}]',
    '{"invoice_id": "1", "line_items": [{"quantity": 1',
    '{"invoice_id": "1"} {"invoice_id": "2"}',
    "{}",
    '{"invoice_id": null, "Invoice": "2", "total_items": 2.0, "total_revenue": 1.005}',
    '{"invoice_id": "3", "total_items": 0, "total_revenue": 0, "line_items": []}',
    '{"invoice_id": "4", "total_items": 2, "total_revenue": 1, "line_items": [null, {"revenue": 1}]}',
    '{"invoice_id": "5", "customer_id": "x", "invoice_date": "soon", "line_items": [{"quantity": 1.5, "price": 2}]}',
    '{"invoice_id": "6", "total_items": "many", "line_items": "none"}',
]

SEARCH_TEXTS = [
    "1",
    " 1 ",
    "001",
    "1.0",
    "1.5",
    "-4",
    "2",
    "10",
    "101",
    "C1",
    "c",
    "%",
    "_",
    "",
    "  ",
    "１",
    None,
]


def tables(seed: int = 11) -> dict[str, list]:
    rng = random.Random(seed)
    lines = generate_lines(rng, 700)
    return {
        "invoice_lines": lines,
        "invoice_feed": _generate_feed(rng, lines),
        "csv_exports": _generate_exports(rng),
        "invoice_documents": _generate_documents(rng),
        "batch_runs": _generate_batch_attempts(rng),
        "search_requests": _generate_search_requests(),
        "country_regions": [
            ("Norvessa", "NV", "Home"),
            ("Ostmark", "OM", "East"),
            ("Unsold", "UN", "East"),
        ],
    }


def generate_lines(rng: random.Random, count: int, invoices: int = 40) -> list[dict]:
    """Generate lines with many ties and nulls, skewed toward one invoice, one customer and one duplicated line."""
    invoice_ids = (
        [str(100 + i) for i in range(invoices)]
        + ["100"] * 15
        + ["C1", "C2", "c1", " C1", "", None]
    )
    lines = [
        line(
            rng.choice(invoice_ids),
            rng.choice(CODES),
            rng.choice(
                [1, 1, 1, 2, 2, 3, 12, 0, -1, -2, 10_000, -10_000, 10_001, None]
            ),
            rng.choice(
                [
                    "0.01",
                    "1.00",
                    "1.00",
                    "2.50",
                    "2.50",
                    "19.99",
                    "99999.99",
                    "0.00",
                    "-1.00",
                    None,
                ]
            ),
            date=rng.choice(TIMES),
            customer=rng.choice([*range(2, 24), *[1] * 12, 0, -4, 2**62, None]),
            description=rng.choice([*DESCRIPTIONS, None]),
            country=rng.choice(COUNTRIES),
        )
        for _ in range(count)
    ]
    unique_key_lines = [
        line("900", "RETURNED", -3, customer=90, description="ONLY RETURNED"),
        line("901", "ZERO", 0, customer=91, description="ONLY ZERO"),
        line(
            "902",
            "UNDATED",
            2,
            customer=92,
            description="ONLY UNDATED",
            date=None,
            country=None,
        ),
    ]
    return (
        lines
        + rng.choices(lines, k=count // 10)
        + unique_key_lines
        + [line(stock_code="10")] * (count // 2)
    )


def _generate_feed(rng: random.Random, history: list[dict]) -> list[dict]:
    start = datetime(2012, 1, 1, 12)
    delays = [
        timedelta(0),
        timedelta(hours=24),
        timedelta(hours=24, microseconds=1),
        timedelta(microseconds=-1),
    ]
    rows = []
    for row in generate_lines(rng, 300, invoices=60):
        received_at = start + timedelta(hours=12 * rng.randrange(12))
        if rng.random() < 0.7:
            row = row | {"invoice_date": received_at - rng.choice(delays)}
        rows.append(delivered(row, received_at))
    redeliveries = [
        row | {"received_at": row["received_at"] + timedelta(hours=12)}
        for row in rng.sample(rows, 60)
    ]
    first_sale = line("903", "RETURNED", 5, customer=90, description="SOLD AT LAST")
    return (
        rows
        + redeliveries
        + [delivered(row, start) for row in [*rng.sample(history, 60), first_sale]]
    )


def _generate_exports(rng: random.Random) -> list[tuple]:
    def format_csv_field(value: object) -> str:
        if isinstance(value, datetime):
            return f"{value.month}/{value.day}/{value:%y} {value.hour}:{value:%M}"
        text = "" if value is None else str(value)
        return (
            '"' + text.replace('"', '""') + '"' if '"' in text or "," in text else text
        )

    records = [
        ",".join(map(format_csv_field, row.values()))
        for row in generate_lines(rng, 150)
    ] + CSV_EDGE_CASES
    file_names = [
        "plain.csv",
        "_draft.csv",
        "sales 100%+more=é.csv",
        "2011/may [1].csv",
    ]
    file_lines = [(name, CSV_HEADER) for name in [*file_names, "header only.csv"]]
    file_lines += [(rng.choice(file_names), text) for text in records] + [
        ("no header.csv", "8,1,A,1,1/2/11 3:04,1,1,X")
    ]
    return [(i * 7, name, text) for i, (name, text) in enumerate(file_lines)]


def _generate_documents(rng: random.Random) -> list[tuple]:
    def generate_body() -> str:
        item = {
            "stock_code": "10",
            "description": rng.choice(DESCRIPTIONS),
            "quantity": 3,
            "price": 0.1,
        }
        items = [item | {"revenue": 3 * 0.1, "is_return": False}] * rng.randrange(1, 4)
        document = {
            "invoice_id": rng.choice(["1", "1", "2", "a", "A", None]),
            "customer_id": 12.0,
            "invoice_date": rng.choice(["2009-03-04T10:15:00.000", None]),
            "total_items": rng.choice([len(items), len(items), 9]),
            "total_revenue": rng.choice([0.3 * len(items), 0.3 * len(items), 9]),
            "line_items": items,
        }
        return json.dumps(document, ensure_ascii=rng.random() < 0.5)

    bodies = [generate_body() for _ in range(40)] + JSON_EDGE_CASES
    return [
        (i, datetime(2010, 1, rng.randint(1, 3)), text) for i, text in enumerate(bodies)
    ]


def _generate_batch_attempts(rng: random.Random) -> list[dict]:
    attempts = [
        {
            "run_id": rng.randrange(6),
            "batch_number": rng.randint(1, 5),
            "batch_year": 2011,
            "batch_month": rng.randint(1, 4),
            "started_at": datetime(2012, 1, 1) + timedelta(minutes=i),
            "outcome": rng.choice(["ok", "ok", "ok", "OK", "failed"]),
            "records_extracted": rng.choice([10, 10, 10, 11, None]),
            "records_cleaned": 7,
            "records_removed": rng.choice([3, 3, 3, None]),
            "records_loaded": rng.choice([2, None]),
            "total_time": rng.choice(
                [1.0, 1.5, 2.0, 3.0, 3.5, 50.0, float("nan"), None]
            ),
        }
        for i in range(90)
    ]
    return attempts + attempts[:10]


def _generate_search_requests() -> list[tuple]:
    searches = [
        (scope, text)
        for scope in ("Customer ID", "Invoice ID", "customer id")
        for text in SEARCH_TEXTS
    ]
    return [
        (i, datetime(2012, 1, 1), *search)
        for i, search in enumerate(searches + searches[:1] * 30)
    ]
