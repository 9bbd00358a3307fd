"""Bronze load audits: merge metrics, row outcomes, reconciliation and arrival delays."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import line_amount, zero_if_null, percent
from tillhouse.operators.joins import join_lookup
from tillhouse.warehouse.master_data import Entity
from tillhouse.warehouse.orders import (
    FINGERPRINT_COLUMNS,
    fingerprint,
    is_valid,
    clean_lines_with_load_time,
)


def build_merge_log(order_loads: DataFrame) -> DataFrame:
    """Count the keys inserted, replaced and retained by each load's merge, per order date.

    Merges are not replayed: a key counts as inserted by its first load and replaced by later ones.
    """
    group_keys = ["loaded_at", "order_date"]
    loaded_keys = (
        clean_lines_with_load_time(order_loads, *fingerprint())
        .select(*FINGERPRINT_COLUMNS, *group_keys)
        .distinct()
    )
    is_first = (
        F.row_number().over(
            Window.partitionBy(*FINGERPRINT_COLUMNS).orderBy("loaded_at")
        )
        == 1
    )
    cumulative_inserts = F.sum("inserted").over(
        Window.partitionBy("order_date").orderBy("loaded_at")
    )
    return (
        loaded_keys.withColumn("is_first", is_first)
        .groupBy(group_keys)
        .agg(
            F.count_if("is_first").alias("inserted"),
            F.count_if(~F.col("is_first")).alias("replaced"),
        )
        .withColumn(
            "retained", cumulative_inserts - F.col("inserted") - F.col("replaced")
        )
        .withColumn(
            "rows_after", F.col("inserted") + F.col("replaced") + F.col("retained")
        )
    )


def count_row_outcomes(entity: Entity, loads: DataFrame) -> DataFrame:
    """Count the rows kept and the rows dropped for each reason, per extract."""
    is_unreadable = entity.is_unreadable()
    input_counts = loads.groupBy(F.col("_ingested_at").alias("loaded_at")).agg(
        F.count_if(is_unreadable).alias("unreadable"),
        F.count_if(~is_unreadable & F.isnull(entity.key)).alias("missing_id"),
        F.count_if(~is_unreadable & F.isnotnull(entity.key)).alias("competing"),
    )
    deduplicated_counts = (
        entity.load_winners(loads)
        .groupBy(F.col("bronze_ingested_at").alias("loaded_at"))
        .agg(
            F.count("*").alias("winners"),
            F.count_if(entity.is_acceptable()).alias("kept"),
        )
    )
    return (
        input_counts.join(deduplicated_counts, "loaded_at", "left")
        .fillna({"winners": 0, "kept": 0})
        .select(
            F.lit(entity.name).alias("entity"),
            "loaded_at",
            "unreadable",
            "missing_id",
            (F.col("competing") - F.col("winners")).alias("outranked"),
            (F.col("winners") - F.col("kept")).alias("bad_price"),
            "kept",
        )
        .unpivot(["entity", "loaded_at"], None, "outcome", "row_count")
        .filter(F.col("row_count") > 0)
    )


def reconcile(order_loads: DataFrame, fact: DataFrame) -> DataFrame:
    """Reconcile bronze row counts with rejected, duplicate and fact row counts per order date.

    Bronze and fact are counted independently, so the totals match only if no rows were lost.
    """
    day = F.substring("order_ts", 1, 10)
    valid = F.col("valid")
    row_count = F.col("count")
    bronze = (
        order_loads.select(
            day.alias("order_day"), is_valid().alias("valid"), *fingerprint()
        )
        .groupBy("order_day", "valid", *FINGERPRINT_COLUMNS)
        .count()
        .groupBy("order_day")
        .agg(
            F.sum(row_count).alias("bronze_rows"),
            F.sum(F.when(valid, 0).otherwise(row_count)).alias("rejected_rows"),
            F.sum(F.when(valid, row_count - 1).otherwise(0)).alias("repeated_rows"),
        )
    )
    gold = fact.groupBy(F.col("order_date").cast("string").alias("order_day")).agg(
        F.count("*").alias("fact_rows"),
        F.count_if(F.isnull("unit_price_azn")).alias("unpriced_rows"),
        F.sum(line_amount()).alias("revenue_azn"),
    )
    return (
        join_lookup(bronze, gold, ["order_day"])
        .fillna({"fact_rows": 0, "unpriced_rows": 0})
        .withColumn("revenue_azn", zero_if_null("revenue_azn"))
    )


def compute_arrival_delays(order_loads: DataFrame) -> DataFrame:
    """Count orders by order date and days until first load, with the cumulative percent loaded."""
    date_window = Window.partitionBy("order_date")
    cumulative_count = F.sum("order_count").over(date_window.orderBy("delay_days"))
    delay = F.datediff(F.col("first_loaded").cast("date"), "order_date")
    return (
        clean_lines_with_load_time(order_loads)
        .groupBy("order_id", "order_date")
        .agg(F.min("loaded_at").alias("first_loaded"))
        .groupBy("order_date", delay.alias("delay_days"))
        .agg(F.count("*").alias("order_count"))
        .withColumns(
            {
                "so_far": cumulative_count,
                "in_all": F.sum("order_count").over(date_window),
            }
        )
        .withColumn("complete_pct", percent(F.col("so_far"), F.col("in_all")))
        .drop("so_far", "in_all")
    )
