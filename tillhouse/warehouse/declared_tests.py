"""Data quality tests declared in a JSON file, so that adding a test requires no code changes.

The file is a list of objects with ``table``, ``column``, ``test`` and an optional SQL predicate
``where``. The 'accepted_values' test also takes ``values``. The 'relationships' test takes
``parent_table`` and ``parent_column``, which defaults to ``column``.
"""

import json
from collections import Counter
from pathlib import Path

from tillhouse.operators.checks import (
    AcceptedValues,
    Check,
    NotBlank,
    NotNull,
    Relationship,
    Unique,
)
from tillhouse.storage.lake import Lake
from tillhouse.warehouse.quality import run_checks, select_checks_to_hash

RULES = {
    rule.name: rule
    for rule in (Unique, NotNull, NotBlank, AcceptedValues, Relationship)
}

# Tests for the fact and silver tables, which also serve as an example of the format.
WAREHOUSE_TESTS = Path(__file__).with_name("warehouse_tests.json")

RUN = "declared"


class InvalidDeclarationError(ValueError):
    """Raised when a declared test is incomplete or references an unknown rule, table or column."""


def run_declared_tests(lake: Lake, path: Path | str) -> bool:
    """Run the tests in a file, store the results under ``RUN`` and return whether all passed.

    No tests are run if any declaration is invalid.
    """
    checks = read_checks(path)
    check_counts = Counter((check.table, check.column, check.name) for check in checks)
    if not checks or max(check_counts.values()) > 1:
        raise InvalidDeclarationError(
            f"{path} must declare some tests, and each of them once"
        )
    column_refs = [(check.table, check.column) for check in checks]
    column_refs += [
        (c.parent_table, c.parent_column) for c in checks if isinstance(c, Relationship)
    ]
    stored_tables = lake.stored_tables()
    tables = {
        name: stored_tables[name].read()
        for name in dict(column_refs)
        if name in stored_tables
    }
    for table, column in column_refs:
        if table not in tables or column not in tables[table].columns:
            raise InvalidDeclarationError(
                f"{lake.root} has no table {table} with a column {column}"
            )
    return run_checks(lake, checks, tables, RUN, select_checks_to_hash(checks, tables))


def read_checks(path: Path | str) -> list[Check]:
    """Parse the checks declared in a JSON file."""
    return [
        _parse_check(entry)
        for entry in json.loads(Path(path).read_text(encoding="utf-8"))
    ]


def _parse_check(entry: dict) -> Check:
    options = dict(entry)
    check_class = RULES.get(options.pop("test", None))
    if check_class is None:
        raise InvalidDeclarationError(
            f"the test of {entry} is none of {', '.join(RULES)}"
        )
    if check_class is Relationship:
        options.setdefault("parent_column", options.get("column"))
    if isinstance(options.get("values"), list):
        options["values"] = tuple(options["values"])
    try:
        return check_class(**options)
    except TypeError as error:
        raise InvalidDeclarationError(
            f"{entry} doesn't fit its test: {error}"
        ) from error
