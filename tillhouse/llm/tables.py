"""Read corpus tables and deduplicate rows by key."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def deduplicate_by_key(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """Keep the row with the greatest ``order_col`` value for each ``key``.

    All rows with a null key are kept. If there are no duplicates, only the key column is scanned.
    """
    has_key = F.isnotnull(key)
    if df.filter(has_key).groupBy(key).count().filter(F.col("count") > 1).isEmpty():
        return df
    row = F.col("row")
    window = Window.partitionBy(row[key]).orderBy(row[order_col].desc(), F.to_json(row))
    keyed_rows = df.filter(has_key).select(F.struct("*").alias("row"))
    deduped = keyed_rows.withColumn("rank", F.row_number().over(window)).filter(
        F.col("rank") == 1
    )
    return deduped.select("row.*").union(df.filter(~has_key))


def select_unique_keyed_rows(
    df: DataFrame, key: str, order_col: str, *other_cols: str
) -> DataFrame:
    """Select the given columns, drop rows with a null key and apply ``deduplicate_by_key``."""
    return deduplicate_by_key(
        df.select(key, order_col, *other_cols).filter(F.isnotnull(key)), key, order_col
    )
