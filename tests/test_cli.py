"""CLI tests against a shared lake backfilled from landing files."""

import json

import pyarrow.parquet as pq
import pytest

from tests.helpers import LOADED_AT, make_arrow_table, assert_rows_equal
from tests.small_shop import MONDAY, TUESDAY
from tillhouse.cli import EXIT_SUCCESS, EXIT_WITH_FAILURES, EXIT_ABORTED, run_command
from tillhouse.reports.queries import monthly_revenue
from tillhouse.storage.lake import Lake


def run(*args) -> int:
    return run_command([str(arg) for arg in args])


def write_registry(path, *entries):
    field_names = ("target_table", "file_type", "file_name")
    path.write_text(
        json.dumps({"sources": [dict(zip(field_names, entry)) for entry in entries]})
    )
    return path


@pytest.fixture(scope="module")
def shop(spark, shop_dir, tmp_path_factory) -> Lake:
    base_dir = tmp_path_factory.mktemp("cli")
    registry = write_registry(
        base_dir / "sources.json", ("bronze_stores", "csv", "/in/stores.csv")
    )
    path_args = ("--lake", base_dir / "lake", "--landing", shop_dir)
    assert run("run-day", MONDAY, *path_args, "--registry", registry) == EXIT_SUCCESS
    assert (
        run("backfill", MONDAY, TUESDAY, *path_args, "--split-csv")
        == EXIT_WITH_FAILURES
    )
    return Lake(spark, str(base_dir / "lake"))


def test_tables_lists_registered_sources_and_quarantine_tables(shop, capsys):
    assert run("tables", "--lake", shop.root) == EXIT_SUCCESS
    output = capsys.readouterr().out.replace(" ", "")
    assert "|bronze_stores|1|" in output and "|rejected_silver_orders|2|" in output


def test_sql_reads_star_schema(spark, shop, tmp_path):
    statement = """
        SELECT country_code, sum(quantity * unit_price_azn)::int AS spent
        FROM datalake.gold_fct_order_items JOIN gold_dim_customer USING (customer_id)
        WHERE is_current GROUP BY 1;
    """
    assert (
        run("sql", statement, "--lake", shop.root, "--output", tmp_path / "out")
        == EXIT_SUCCESS
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "out")), [("GE", 80), ("US", 7)]
    )


def test_query_runs_report_against_lake(shop, capsys):
    assert run("query", "top_customers", "--data", shop.root) == EXIT_SUCCESS
    assert "|C1|AdaTest|GE|80.00|2|" in capsys.readouterr().out.replace(" ", "")


def test_exit_code_reflects_quality_check_results(shop):
    assert run("check", MONDAY, "--lake", shop.root) == EXIT_SUCCESS
    assert run("check", "--lake", shop.root) == EXIT_WITH_FAILURES
    assert run("publish", "--lake", shop.root) == EXIT_WITH_FAILURES
    assert_rows_equal(
        shop.published_fact.read().select("order_date").distinct(), [(MONDAY,)]
    )


def test_run_only_reruns_single_layer_without_sources(shop):
    assert run("run-only", TUESDAY, "gold", "--lake", shop.root) == EXIT_SUCCESS
    assert run("run-only", TUESDAY, "platinum", "--lake", shop.root) == EXIT_ABORTED


def test_check_declared_runs_data_tests_from_file(shop, tmp_path):
    def run_check_declared(*entries: dict) -> int:
        (tmp_path / "tests.json").write_text(json.dumps(entries))
        return run("check-declared", tmp_path / "tests.json", "--lake", shop.root)

    unique_test = {"table": "bronze_stores", "column": "city", "test": "unique"}
    assert run_check_declared(unique_test) == EXIT_SUCCESS
    failing_test = unique_test | {"test": "accepted_values", "values": ["Ganja"]}
    assert run_check_declared(failing_test, unique_test) == EXIT_WITH_FAILURES
    for invalid_field in ("table", "column", "test", "values"):
        assert (
            run_check_declared(unique_test | {invalid_field: "unknown"}) == EXIT_ABORTED
        )
    results_df = (
        shop.audit("test_results").read("declared").select("test_name", "failures")
    )
    assert_rows_equal(results_df, [("accepted_values", 1), ("unique", 0)])


def test_registry_entry_can_preserve_source_fields(lake, shop_dir, tmp_path):
    entry = {"target_table": "raw", "file_type": "json", "file_name": "orders.json"}
    (tmp_path / "sources.json").write_text(json.dumps([entry | {"own_fields": True}]))
    path_args = (
        "--lake",
        lake.root,
        "--landing",
        shop_dir,
        "--registry",
        tmp_path / "sources.json",
    )
    for options in ([], ["--late-orders"]):
        assert run("ingest", TUESDAY, *path_args, *options) == EXIT_SUCCESS
    ingested_df = lake.stored_tables()["raw"].read().select("order_id", "unit_price")
    assert_rows_equal(ingested_df, [("O3", "10"), ("O4", "1")])


def test_stream_resumes_from_previous_run(shop, tmp_path):
    order = {"customer_id": "C1", "order_ts": f"{TUESDAY}T10:00:00", "currency": "USD"}
    order["items"] = [{"product_id": "P2", "quantity": 1, "unit_price": 1}]
    for offset, key in enumerate(["O7", "O8"]):
        message = (offset, 0, LOADED_AT, key, json.dumps(order | {"order_id": key}))
        pq.write_table(
            make_arrow_table("order_messages", [message]), tmp_path / f"{key}.parquet"
        )
        assert (
            run("stream", "fact-orders", "--lake", shop.root, "--inbox", tmp_path)
            == EXIT_SUCCESS
        )
    live_items_df = shop.stored_tables()["live_order_items"].read()
    assert_rows_equal(
        live_items_df.select("order_id", "unit_price_azn", "country_code", "category"),
        [("O7", 4, "GE", "Garden"), ("O8", 4, "GE", "Garden")],
    )


def test_erasure_is_incomplete_while_stale_directories_remain(shop, capsys):
    assert run("erase-departed", "--lake", shop.root) == EXIT_WITH_FAILURES
    assert "snap_customers" in capsys.readouterr().out
    names_df = (
        shop.dim_customer.read().select("customer_id", "customer_name").distinct()
    )
    assert_rows_equal(names_df, [("C1", "Ada Test"), ("C2", None)])


def test_invalid_registry_entry_does_not_block_other_sources(lake, shop_dir, tmp_path):
    entries = [("carriers", "xml", "stores.csv"), ("stores", "csv", "stores.csv")]
    registry = write_registry(tmp_path / "sources.json", *entries)
    path_args = ("--lake", lake.root, "--landing", shop_dir)
    assert (
        run("ingest", MONDAY, *path_args, "--registry", registry) == EXIT_WITH_FAILURES
    )
    assert set(lake.stored_tables()) == {"stores", "rejected_stores"}
