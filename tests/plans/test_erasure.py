"""Test PII erasure for departed customers. All customer data is synthetic."""

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.helpers import assert_rows_equal, to_multiset, customer_row, make_df
from tillhouse.plans.erasure import erase_departed
from tillhouse.storage.lake import Lake
from tillhouse.storage.table import Table
from tillhouse.warehouse.master_data import CUSTOMERS

EARLY_TIMESTAMP = datetime(2025, 1, 1)


def filled(lake: Lake) -> Lake:
    rows = [
        customer_row(EARLY_TIMESTAMP, customer_id=" C2", full_name="Gone Test"),
        customer_row(
            EARLY_TIMESTAMP,
            customer_id="C2",
            full_name="Gone Test",
            signup_date="never",
        ),
        customer_row(EARLY_TIMESTAMP, customer_id=None, full_name="No Id"),
        customer_row(EARLY_TIMESTAMP),
        customer_row(signup_date="never"),
    ]
    loads_df = make_df(lake.spark, "customer_loads", rows)
    lake.bronze_customers.replace(loads_df)
    CUSTOMERS.store_silver(lake, loads_df, "run")
    CUSTOMERS.store_history(lake.snap_customers, loads_df)
    CUSTOMERS.store_dimension(lake)
    malformed_df = make_df(
        lake.spark, "record string", zip(["Gone Test,C2,x", "C1,Ada Test,x"])
    )
    lake.quarantine("bronze_customers").record("run", malformed_df)
    return lake


def find_dirs_with_erased_name(lake: Lake) -> set[str]:
    files = Path(lake.root).rglob("*.parquet")
    return {
        str(file.parent) for file in files if "Gone" in str(pq.ParquetFile(file).read())
    }


def test_retry_of_interrupted_erasure_removes_name_from_all_files(spark, monkeypatch):
    lake = filled(Lake.scratch(spark))
    original_replace = Table.replace
    original_rows = to_multiset(lake.dim_customer.read().drop("customer_name"))

    def fail_on_snapshot_replace(table: Table, *args) -> None:
        if table.name == "snap_customers":
            raise OSError("connection lost")
        original_replace(table, *args)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "replace", fail_on_snapshot_replace)
        erase_departed(lake)
    assert erase_departed(lake) == [] and not find_dirs_with_erased_name(lake)
    assert to_multiset(lake.dim_customer.read().drop("customer_name")) == original_rows
    expected_names = [None, None, "No Id", "Ada Test", "Ada Test"]
    assert_rows_equal(
        lake.bronze_customers.read().select("full_name"), zip(expected_names)
    )
    assert_rows_equal(
        lake.quarantine("bronze_customers").read("run"), zip([None, "C1,Ada Test,x"])
    )


def test_reports_files_from_previous_runs_without_deleting_them(lake):
    remaining_dirs = erase_departed(filled(lake))
    assert remaining_dirs and set(remaining_dirs) == find_dirs_with_erased_name(lake)
