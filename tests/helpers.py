"""Helpers for building small test inputs and comparing results."""

from collections import Counter
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.crosscheck import crosscheck_sql
from tillhouse.sources.inputs import SCHEMAS

LOADED_AT = datetime(2025, 11, 2, 4)


def make_order_row(at: datetime = LOADED_AT, **values) -> dict:
    """Build an ``order_loads`` row from valid defaults, overridden by ``values``."""
    return _audit_columns(at) | {
        "order_id": "O1",
        "customer_id": "C1",
        "order_ts": "2025-11-01T10:00:00",
        "status": "PAID",
        "currency": "AZN",
        "product_id": "P1",
        "quantity": 1,
        "unit_price": 5.0,
        **values,
    }


def customer_row(at: datetime = LOADED_AT, **values) -> dict:
    """Build a synthetic ``customer_loads`` row from valid defaults, overridden by ``values``."""
    return _audit_columns(at) | {
        "customer_id": "C1",
        "full_name": "Ada Test",
        "country": "AZ",
        "segment": "premium",
        "signup_date": "2024-01-31",
        **values,
    }


def product_row(at: datetime = LOADED_AT, **values) -> dict:
    """Build a ``product_loads`` row from valid defaults, overridden by ``values``."""
    return _audit_columns(at) | {
        "product_id": "P1",
        "product_name": "Kettle",
        "category": "Kitchen",
        "unit_price": "5.00",
        "currency": "AZN",
        **values,
    }


def make_arrow_table(schema: str, rows) -> pa.Table:
    """Build an Arrow table from tuples or dicts. ``schema`` is a DDL string or input table name."""
    struct = StructType.fromDDL(SCHEMAS.get(schema, schema))
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(struct))


def make_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def write_inputs(data_dir: Path, **tables) -> Path:
    """Write all input tables as Parquet. Tables that aren't provided are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return data_dir


def to_multiset(rows) -> Counter:
    """Convert rows or a DataFrame to a multiset of tuples, with floats at 12 significant digits."""

    def normalize(value):
        if isinstance(value, float):
            return f"{value:.12g}"
        return (
            tuple(map(normalize, value)) if isinstance(value, list | tuple) else value
        )

    return Counter(
        map(normalize, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def assert_rows_equal(actual, expected) -> None:
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    extra = list((actual - expected).items())
    missing = list((expected - actual).items())
    assert (len(extra), len(missing)) == (
        0,
        0,
    ), f"got {extra[:3]}\nwanted {missing[:3]}"


def connect_duckdb(data_dir: Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir / name}.parquet'")
    return connection


def expected_rows(data_dir: Path, query_name: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.execute(crosscheck_sql(query_name)).fetchall()


def assert_matches_sql(result_df: DataFrame, data_dir: Path, query_name: str) -> None:
    with connect_duckdb(data_dir) as connection:
        cursor = connection.execute(crosscheck_sql(query_name))
        assert result_df.columns == [column[0] for column in cursor.description]
        assert_rows_equal(result_df, cursor.fetchall())


def _audit_columns(at: datetime) -> dict:
    return {"_batch_id": at.isoformat(), "_ingested_at": at, "_source_name": "test"}
