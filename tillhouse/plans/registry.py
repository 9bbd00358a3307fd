"""Config-driven ingestion: adding a source requires only a registry entry, with no new code."""

import json
import logging
from collections.abc import Iterable, Sequence
from datetime import date
from functools import cache, partial
from pathlib import PurePosixPath
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillhouse.concurrency import run_in_parallel
from tillhouse.sources.inputs import MissingSourceError
from tillhouse.storage.lake import Lake
from tillhouse.storage.table import Table
from tillhouse.warehouse import bronze
from tillhouse.warehouse.master_data import CUSTOMERS, PRODUCTS

log = logging.getLogger(__name__)


class UnknownFileTypeError(ValueError):
    """Raised when a registry entry specifies a file type that has no reader."""


class Source(NamedTuple):
    """A registry entry: the target bronze table, file type ('csv' or 'json') and file to load.

    A JSON source uses the orders schema, or its own fields when ``own_fields`` is set.
    """

    target_table: str
    file_type: str
    file_name: str | None
    own_fields: bool = False


# Sources required by the models. A file name of None selects the default order source.
CORE_SOURCES = (
    Source("bronze_customers", "csv", CUSTOMERS.file_name),
    Source("bronze_products", "csv", PRODUCTS.file_name),
    Source("bronze_orders", "json", None),
)


def sources_from_table(registry: DataFrame) -> list[Source]:
    """Collect registry entries from a configuration table with one row per bronze table."""
    columns = [name for name in Source._fields if name in registry.columns]
    return [Source(**row.asDict()) for row in registry.select(columns).collect()]


def sources_from_json(text: str) -> list[Source]:
    """Parse registry entries from a JSON array, or from an object whose values are arrays.

    Files are resolved in the landing directory, so only the base name of each path is used.
    """
    document = json.loads(text)
    entry_lists = document.values() if isinstance(document, dict) else [document]
    return [
        Source(
            entry["target_table"],
            entry["file_type"],
            PurePosixPath(entry["file_name"]).name,
            entry.get("own_fields", False),
        )
        for entries in entry_lists
        for entry in entries
    ]
