"""Two days of synthetic landing files for a shop, small enough to verify by hand."""

import json
from datetime import date
from pathlib import Path

MONDAY = date(2026, 3, 2)
TUESDAY = date(2026, 3, 3)

_CUSTOMER_HEADER = "customer_id,full_name,country,segment,signup_date\n"


def _make_order(order_id, customer_id, order_ts, status, currency, *items) -> dict:
    return {
        "order_id": order_id,
        "customer_id": customer_id,
        "order_ts": order_ts,
        "status": status,
        "currency": currency,
        "items": [
            dict(zip(("product_id", "quantity", "unit_price"), item)) for item in items
        ],
    }


_FIRST_ORDER = _make_order(
    "O1", "C1", f"{MONDAY}T09:00:00", "paid", "usd", ("P1", 2, 10.0), ("P2", 0, 3.0)
)
_SECOND_ORDER = _make_order(
    "O2", "C2", f"{MONDAY}T23:59:59", "CREATED", "AZN", ("P2", 1, 7.5)
)
_THIRD_ORDER = _make_order(
    "O3", "C1", f"{TUESDAY}T00:00:00", "PAID", "USD", ("P1", 1, 10.0)
)
_UNKNOWN_CUSTOMER_ORDER = _make_order(
    "O4", "C9", f"{TUESDAY}T12:00:00", "PAID", "XXX", ("P1", 1, 1.0)
)
_UNLINKED_ORDER = _make_order(
    "O5", "C1", f"{MONDAY}T10:00:00", "PAID", "AZN", ("P1", 1, 1.0)
)

FILES = {
    f"{MONDAY}/customers.csv": _CUSTOMER_HEADER
    + "C1,Ada Test,Azerbaijan,premium,31.01.2024\nC2,Bo Test,usa,,2024-05-01\n",
    f"{TUESDAY}/customers.csv": _CUSTOMER_HEADER
    + "C1,Ada Test,Georgia,premium,31.01.2024\nC3,Cy Test,DE,business,2024-02-30\n",
    "products.csv": "product_id,product_name,category,unit_price,currency\n"
    + 'P1,Kettle,Kitchen,10,usd\nP2,"Rake, long",Garden,7.5,AZN\nP1,DUPLICATE ROW,Toys,1,AZN\n',
    "stores.csv": "store_id,city\nS1,Baku\n",
    f"{MONDAY}/rates.json": json.dumps(
        {"base": "AZN", "rates": {"AZN": 1, "USD": 0.5}}
    ),
    f"{TUESDAY}/rates.json": json.dumps(
        {"base": "AZN", "rates": {"AZN": 1, "USD": 0.25}}
    ),
    "orders.json": json.dumps(
        {
            "pages": [
                {"page": 1, "next_page": 3, "data": [_FIRST_ORDER, _THIRD_ORDER]},
                {"page": 2, "next_page": None, "data": [_UNLINKED_ORDER]},
                {
                    "page": 3,
                    "next_page": None,
                    "data": [_FIRST_ORDER, _SECOND_ORDER, _UNKNOWN_CUSTOMER_ORDER],
                },
            ]
        },
        indent=2,
    ),
}


def write_landing_files(landing_dir: Path, files: dict[str, str] = FILES) -> Path:
    for name, text in files.items():
        (landing_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (landing_dir / name).write_bytes(text.encode())
    return landing_dir
