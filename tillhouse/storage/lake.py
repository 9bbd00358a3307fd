"""Data lake layout: tables, their layers and their partition columns."""

import re
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.storage.files import Folder, TempFolder
from tillhouse.storage.scratch import scratch_folder
from tillhouse.storage.table import Table, quoted

LAYERS = ("bronze", "silver", "history", "gold", "state", "quarantine", "audit")


class Lake:
    """The tables under one root directory. Layers and tables are created on first write."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._own_folder: TempFolder | None = None
        self.bronze_customers = self.table("bronze", "bronze_customers")
        self.bronze_products = self.table("bronze", "bronze_products")
        self.bronze_orders = self.table("bronze", "bronze_orders", "order_date")
        self.bronze_currency = self.table("bronze", "bronze_currency")
        self.silver_customers = self.table("silver", "silver_customers")
        self.silver_products = self.table("silver", "silver_products")
        self.silver_orders = self.table("silver", "silver_orders", "order_date")
        self.snap_customers = self.table("history", "snap_customers")
        self.snap_products = self.table("history", "snap_products")
        self.dim_customer = self.table("gold", "gold_dim_customer")
        self.dim_product = self.table("gold", "gold_dim_product")
        self.fact = self.table("gold", "gold_fct_order_items", "order_date")
        self.published_fact = self.table("gold", "published_order_items", "order_date")
        self.held_fact = self.table("quarantine", "held_order_items", "order_date")

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake in the session's shared scratch directory."""
        folder = scratch_folder(spark, "lake")
        lake = cls(spark, folder.path)
        lake._own_folder = folder
        return lake

    def retire(self, tables: Iterable[Table]) -> list[str]:
        """Return the tables' unused directories for a retention job to delete.

        A scratch lake deletes them immediately instead, since this run created all of its files.
        """
        unused_folders = [
            folder for table in tables for folder in table.unused_folders()
        ]
        if not self._own_folder:
            return unused_folders
        for folder in unused_folders:
            self._own_folder.remove(folder.removeprefix(f"{self.root}/"))
        return []

    def table(self, layer: str, name: str, *partition_by: str) -> Table:
        """Return a table in ``layer``. The name is escaped because it may come from a registry."""
        escaped_name = re.sub(r"\A(?![A-Za-z0-9])|[^A-Za-z0-9_]", _escape, name)
        return Table(self.spark, f"{self.root}/{layer}/{escaped_name}", partition_by)

    def bronze_tables(self) -> list[Table]:
        """Return the four bronze tables loaded by every daily run."""
        return [
            self.bronze_customers,
            self.bronze_products,
            self.bronze_orders,
            self.bronze_currency,
        ]

    def modelled_tables(self) -> dict[Table, str]:
        """Map the silver, history and gold tables to their entity ID columns."""
        return {
            self.silver_customers: "customer_id",
            self.silver_products: "product_id",
            self.silver_orders: "order_id",
            self.snap_customers: "customer_id",
            self.snap_products: "product_id",
            self.dim_customer: "customer_id",
            self.dim_product: "product_id",
            self.fact: "order_id",
        }

    def stored_tables(self) -> dict[str, Table]:
        """Return all tables that exist in the lake, keyed by name."""
        folders = sorted(
            Folder(self.spark, self.root).find(f"{{{','.join(LAYERS)}}}/*")
        )
        tables = [Table.open(self.spark, f"{self.root}/{folder}") for folder in folders]
        return {table.name: table for table in tables if table.exists()}

    def create_views(self) -> None:
        """Register each table's current snapshot as a temp view and a global temp view."""
        for name, table in self.stored_tables().items():
            df = table.read()
            df.createOrReplaceTempView(quoted(name))
            df.createOrReplaceGlobalTempView(quoted(name))

    def quarantine(self, name: str) -> "RunRecords":
        """Return the quarantine table for rows rejected from the table ``name``."""
        return RunRecords(self.table("quarantine", f"rejected_{name}", "run"))

    def audit(self, name: str) -> "RunRecords":
        """Return an audit table for operational results, such as test outcomes and broken feeds."""
        return RunRecords(self.table("audit", name, "run"))


class RunRecords:
    """A table partitioned by run ID. A rerun overwrites its own partition."""

    def __init__(self, table: Table):
        self.table = table

    def record(self, run_id: str, df: DataFrame) -> None:
        """Overwrite the run's partition with ``df``."""
        if not re.fullmatch(r"[A-Za-z0-9_.-]+", run_id):
            raise ValueError(
                f"a run is named with letters, digits, '_', '.' and '-', not {run_id!r}"
            )
        run_df = df.withColumn("run", F.lit(run_id))
        self.table.replace_partitions(run_df, clear=[run_id], rebalance=False)

    def read(self, run_id: str | None = None) -> DataFrame:
        """Read one run, or all runs including the ``run`` column if ``run_id`` is omitted."""
        return (
            self.table.read()
            if run_id is None
            else self.table.read([run_id]).drop("run")
        )


def row_counts(tables: Iterable[Table]) -> DataFrame:
    """Return the ``table_name`` and ``row_count`` of one or more tables."""
    count_dfs = [
        table.read().select(F.lit(table.name), F.count("*")) for table in tables
    ]
    return reduce(DataFrame.union, count_dfs).toDF("table_name", "row_count")


def _escape(match: re.Match) -> str:
    return f"-{match.group().encode().hex()}-"
