"""Small synthetic input tables for tests, sampled from pools of edge-case values."""

import csv
import io
import json
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

from tests.helpers import customer_row, make_order_row, product_row, write_inputs


def _make_id_pool(prefix: str, count: int) -> list[str | None]:
    overlong_ids = [prefix * 50 + "a", prefix * 50 + "b"]
    edge_case_ids = [
        None,
        "",
        "  ",
        f" {prefix}1 ",
        f"{prefix}1\t",
        f"{prefix}-1",
        *overlong_ids,
        "😀",
        "ｚ",
    ]
    return [f"{prefix}{i}" for i in range(count)] * 3 + edge_case_ids


ORDER_VALUE_POOLS = {
    "order_id": _make_id_pool("O", 25),
    "customer_id": _make_id_pool("C", 12),
    "status": ["CREATED", "PAID"] * 3
    + [" paid ", "Shipped", "CANCELLED", "refunded", None, "", " ", "lost", "PAID\t"],
    "currency": ["AZN", "USD"] * 3 + [" azn", "eur", "XXX", "NIL", "BIG", "", None],
}
ITEM_VALUE_POOLS = {
    "product_id": _make_id_pool("P", 6),
    "quantity": [1, 2, 5] * 6 + [0, -1, None, 2**31 - 1, 2**31],
    "unit_price": [5.0, 19.9, 100.0] * 7
    + [0.005, 1.005, 0.0004, 1e-7, 0.1 + 0.2, 12345678.9, 9e15, 1e16, 0.0, -1.0, None],
}
CUSTOMER_VALUE_POOLS = {
    "customer_id": _make_id_pool("C", 10),
    "full_name": [
        "Ada Test",
        " ada test ",
        'Bo "B" Lee, Jr',
        "Иван\nТест",
        "",
        None,
        "N" * 300,
    ],
    "country": [
        "Azerbaijan",
        " usa",
        "UNITED STATES",
        "de",
        "Georgia\t",
        "a/b=c%",
        "NA",
        "",
        None,
    ],
    "segment": ["premium", " Business ", "household", "", None],
    "signup_date": ["2024-01-31", "31.01.2024", " 2024-02-29 ", None] * 3
    + ["10.10.1582", "9999-12-31", "2023-02-29", "31.04.2024", "2024-1-5", ""],
}
PRODUCT_VALUE_POOLS = {
    "product_id": _make_id_pool("P", 5),
    "product_name": [
        "Kettle",
        " kettle",
        "Rake, 3 m",
        "DUPLICATE ROW",
        " duplicate row",
        "",
        None,
    ],
    "category": ["Kitchen", "kitchen ", "Garden", "", None],
    "unit_price": ["5", "5.00", " 19.905 ", "+7.5"] * 3
    + ["0.004", "-3", "1e3", ".5", "5.", "free", "", "9" * 16, "9" * 17, None],
    "currency": ["AZN", "AZN", " usd", "XXX", None],
}

EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "soon",
    "2025-11-31T10:00:00",
    "2025-11-02T24:00:00",
    "2026-01-02",
]
UNREADABLE_JSON = ["", "not json", "[1, 2]", '{"page": 1, "data": [{"order_id": "O']

# Pagination links for each feed as (page, next_page) pairs, in fetch order.
FEED_PAGE_CHAINS = [
    [(1, 2), (2, 3), (3, None)],
    [(5, None), (1, 9), (9, 5), (9, 1), (7, 1)],
    [(1, None)],
    [(1, 1)],
    [(1, 2), (2, 3), (3, 2)],
    [(1, 4), (2, None)],
    [(2, None)],
    [(1, 2**40), (2**40, -1), (-1, None)],
]

RATE_DOCUMENTS = [
    (datetime(2025, 10, 30, 4), '{"rates": {"USD": 0.5, "OLD": 2, "AZN": 3}}'),
    (
        datetime(2025, 11, 20, 4),
        '{"rates": {" usd\\t": 0.6, "USD": 0.55, "EUR": null}}',
    ),
    (datetime(2025, 11, 20, 23), '{"rates": {"USD": 0.7, "EUR": 0.51, "NIL": 0}}'),
    (datetime(2025, 12, 1, 4), '{"rates": {}}'),
    (datetime(2026, 1, 2, 4), '{"rates": {"USD": 0.58, "EUR": -1}}'),
    (
        datetime(2026, 1, 4, 4),
        '{"rates": {"USD": 0.59, "EUR": 1e9, "NIL": 0, "BIG": 1e-9}}',
    ),
    (datetime(2026, 1, 5, 4), '{"rates": {"USD": 0.'),
    (datetime(2026, 1, 5, 5), None),
    (datetime(2026, 1, 6, 0), '{"rates": {"USD": 9, "TINY": 1e-20}}'),
]

REGISTRY = [
    ("bronze_customers", "csv", "customers.csv"),
    ("../escape me", "csv", "products.csv"),
    ("bronze_orders", "json", "orders.json"),
    ("bronze_returns", "json", "returns.json"),
    ("bronze_coupons", "csv", "coupons.csv"),
    ("bronze_stores", "CSV", "customers.csv"),
]


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> Path:
    rng = Random(seed)
    tables = {
        "order_loads": _generate_order_loads(rng),
        "customer_loads": _extracts(rng, customer_row, CUSTOMER_VALUE_POOLS),
        "product_loads": _extracts(rng, product_row, PRODUCT_VALUE_POOLS),
        "csv_files": _generate_csv_files(rng),
        "order_pages": _generate_order_pages(rng),
        "order_messages": _generate_order_messages(rng),
        "rate_documents": RATE_DOCUMENTS,
        "source_registry": REGISTRY,
    }
    return write_inputs(
        output_dir,
        **tables,
        landing_files=_generate_landing_files(rng, tables["csv_files"]),
    )


def _generate_landing_files(rng: Random, csv_files: list[tuple]) -> list[tuple]:
    files = [csv_file[1:] for csv_file in csv_files]
    files += [
        (timestamp.date(), "rates.json", body or "")
        for timestamp, body in RATE_DOCUMENTS
    ]
    for day in (date(2025, 12, 31), date(2026, 1, 2), date(2026, 1, 3)):
        pages = [
            page
            for page in _generate_order_pages(rng)
            if page[3] not in (None, *UNREADABLE_JSON)
        ]
        for feed_id in range(len(FEED_PAGE_CHAINS)):
            pages_json = ", ".join(
                body for _, _, page_feed_id, body in pages if page_feed_id == feed_id
            )
            files.append((day, "orders.json", f'{{"pages": [{pages_json}]}}'))
        valid_json = files[-len(FEED_PAGE_CHAINS)][2]
        files += [
            (day, "orders.json", text)
            for text in ("", valid_json[:-1], valid_json + "}", "{}")
        ]
        files += [
            (day, name, valid_json)
            for name in ("orders.json.tmp", "../orders.json", "..")
        ]
    return [(file_id, day, 1, *file) for file_id, (day, *file) in enumerate(files, -5)]


def _sample_row(rng: Random, pools: dict[str, list]) -> dict:
    return {name: rng.choice(pool) for name, pool in pools.items()}


def _random_timestamp(rng: Random, day: date) -> str | None:
    typical_timestamps = [
        f"{day}T00:00:00",
        f"{day}T01:30:00",
        f"{day} 04:00:00",
        f"{day}T23:59:59  ",
    ]
    return rng.choice(
        typical_timestamps * 8
        + [f" {day}T10:00:00", f"{day}T10:00:00Z", *EDGE_CASE_TIMESTAMPS]
    )


def _generate_order_loads(rng: Random) -> list[dict]:
    rows = []
    for offset in (0, 5, 6, 18, 33, 34, 50, 57):
        day = date(2025, 10, 28) + timedelta(offset)
        lines = [
            _sample_row(rng, ORDER_VALUE_POOLS | ITEM_VALUE_POOLS)
            | {"order_ts": _random_timestamp(rng, day)}
            for _ in range(50)
        ]
        lines += [lines[0] | {"unit_price": float(text)} for text in ("nan", "inf")]
        first_load_time = datetime(day.year, day.month, day.day, 4) + timedelta(
            rng.choice([-1, 1, 1, 2])
        )
        rows += [make_order_row(first_load_time, **line) for line in lines + lines[:5]]
        if offset % 2:
            redelivered_lines = [
                line | {"status": rng.choice([line["status"], "", None])}
                for line in lines
            ]
            rows += [
                make_order_row(first_load_time + timedelta(days=29, hours=1), **line)
                for line in redelivered_lines[10:]
            ]
    return rows


def _extracts(rng: Random, make_row, pools: dict[str, list]) -> list[dict]:
    load_times = [
        datetime(2025, 10, 1, 4, 0, 0, 120000),
        datetime(2025, 11, 2, 1, 30),
        datetime(2025, 11, 2, 4),
        datetime(2025, 12, 1),
        datetime(2025, 12, 20, 4, 0, 0, 1),
    ]
    return [
        make_row(load_time, **_sample_row(rng, pools))
        for load_time in load_times
        for _ in range(24)
    ]


def _generate_csv_files(rng: Random) -> list[tuple]:
    files = []
    for day in (date(2026, 1, 1), date(2026, 1, 3), date(2026, 1, 5), date(2026, 1, 6)):
        for name, pools in [
            ("customers.csv", CUSTOMER_VALUE_POOLS),
            ("products.csv", PRODUCT_VALUE_POOLS),
        ] * 3:
            columns = [*pools, "note"]
            header = rng.sample(columns, rng.choice([5, 6, 6]))
            buffer = io.StringIO(rng.choice(["", "\ufeff"]), newline="")
            buffer.read()
            writer = csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n"]))
            writer.writerow(header)
            for _ in range(8):
                values = _sample_row(rng, pools | {"note": ["N/A", "#N/A N/A", "ok"]})
                record = [values[column] for column in header]
                writer.writerow(
                    rng.choice([record] * 6 + [[], record[:3], [*record, "x"]])
                )
            files.append((len(files), day, name, buffer.getvalue()))
    return files


def _generate_order(rng: Random, day: date) -> dict:
    items = [_sample_row(rng, ITEM_VALUE_POOLS) for _ in range(rng.randrange(4))]
    order = _sample_row(rng, ORDER_VALUE_POOLS) | {
        "order_ts": _random_timestamp(rng, day),
        "note": {"items": 1},
    }
    return order | rng.choice([{"items": items}] * 8 + [{"items": None}, {}])


def _generate_order_pages(rng: Random) -> list[tuple]:
    pages = []
    for feed_id, links in enumerate(FEED_PAGE_CHAINS):
        pages.append((feed_id, rng.choice([None, *UNREADABLE_JSON])))
        for page, next_page in links:
            days = [date(2025, 12, 31) + timedelta(rng.randrange(7)) for _ in range(12)]
            data = rng.choice(
                [[_generate_order(rng, day) for day in days]] * 6 + [[], None]
            )
            body = json.dumps({"data": data, "page": page, "next_page": next_page})
            pages.append((feed_id, body))
    return [(page_id, "orders.json", *page) for page_id, page in enumerate(pages)]


def _generate_order_messages(rng: Random) -> list[tuple]:
    messages = []
    for offset in rng.sample(range(400), 150):
        timestamp = datetime(2025, 12, 31, 22) + timedelta(
            minutes=30 * rng.randrange(12)
        )
        order = _generate_order(rng, timestamp.date() - timedelta(rng.randrange(2)))
        payload = rng.choice([json.dumps(order)] * 25 + [None, None, *UNREADABLE_JSON])
        messages.append(
            (offset, rng.randrange(3), timestamp, order["order_id"], payload)
        )
        if order["status"] is None:
            blank_status_payload = json.dumps(order | {"status": " "})
            messages.append(
                (
                    offset + 400,
                    0,
                    timestamp + timedelta(hours=3),
                    order["order_id"],
                    blank_status_payload,
                )
            )
    return messages + rng.sample(messages, 20)
