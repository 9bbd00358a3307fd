"""The order-item fact table: silver order lines with prices converted to the reporting currency."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import load_time
from tillhouse.functions.money import (
    RATE_TYPE,
    REPORTING_CURRENCY,
    to_reporting_currency,
)
from tillhouse.operators.joins import broadcast_if_small, join_lookup
from tillhouse.operators.merge import delete_insert
from tillhouse.sources.rates import extract_all_rates, fetch_day
from tillhouse.storage.lake import Lake
from tillhouse.storage.scratch import materialize
from tillhouse.warehouse.orders import KEY

COLUMNS = (
    KEY,
    "order_id",
    "customer_id",
    "product_id",
    "order_ts",
    "order_date",
    "order_status",
    "quantity",
    "original_unit_price",
    "currency_code",
    "unit_price_azn",
)


def with_rate(df: DataFrame, rates: DataFrame) -> DataFrame:
    """Add ``rate_to_azn`` by joining a single document's rates on ``currency_code``."""
    rate_lookup = broadcast_if_small(rates.select("currency_code", "rate_to_azn"))
    return join_lookup(df, rate_lookup, ["currency_code"])


def convert(
    df: DataFrame, rates: DataFrame, price_column: str, output_column: str
) -> DataFrame:
    """Add a column with the price converted to the reporting currency at one document's rates."""
    return _convert_price(with_rate(df, rates), price_column, output_column)


def build_fact_lines(
    silver_lines: DataFrame, rates: DataFrame, *extra_columns: str
) -> DataFrame:
    """Build one fact row per silver line. Lines with no exchange rate get a null converted price."""
    return with_prices(with_rate(silver_lines, rates)).select(*COLUMNS, *extra_columns)


def with_prices(silver_lines: DataFrame) -> DataFrame:
    """Replace ``unit_price`` and ``rate_to_azn`` with the original and converted unit prices."""
    lines = silver_lines.withColumnRenamed("unit_price", "original_unit_price")
    return _convert_price(lines, "original_unit_price", "unit_price_azn")


def build_fact_with_load_time(silver_lines: DataFrame, rates: DataFrame) -> DataFrame:
    """Build fact rows in the stored schema, including the load timestamp."""
    return build_fact_lines(silver_lines, rates).withColumn(
        "_ingested_gold", load_time()
    )


def merge_into_fact(
    lake: Lake, silver_lines: DataFrame, rates: DataFrame, days: Sequence[date]
) -> None:
    """Convert the prices of the given days' silver lines and upsert them into the fact table."""
    # A single day of silver data is already evenly partitioned, so it needs no shuffle.
    delete_insert(
        lake.fact,
        build_fact_with_load_time(silver_lines, rates),
        KEY,
        days,
        rebalance=len(days) > 1,
    )


def daily_quotes(rate_documents: DataFrame) -> DataFrame:
    """Return the latest rate per currency and ``quoted_on`` date, with the next quote's date."""
    next_quote = F.lead("quoted_on").over(
        Window.partitionBy("currency_code").orderBy("quoted_on")
    )
    return (
        extract_all_rates(rate_documents)
        .groupBy("currency_code", fetch_day().alias("quoted_on"))
        .agg(F.max_by("rate_to_azn", "fetched_at").alias("rate_to_azn"))
        .withColumn("next_quote", next_quote)
    )


def daily_rates(rate_documents: DataFrame) -> DataFrame:
    """Return one rate per currency and day, forward-filling days that have no valid quote."""
    max_quote_date = extract_all_rates(rate_documents).agg(F.max(fetch_day())).scalar()
    days = F.sequence(
        "quoted_on", F.coalesce(F.date_sub("next_quote", 1), max_quote_date)
    )
    return (
        daily_quotes(rate_documents)
        .withColumn("days", days)
        .withColumn("rate_date", F.explode("days"))
        .select(
            "currency_code",
            "rate_date",
            "rate_to_azn",
            F.datediff("rate_date", "quoted_on").alias("age_days"),
        )
    )


def with_daily_rate(
    lines: DataFrame, rate_calendar: DataFrame, price_column: str, output_column: str
) -> DataFrame:
    """Add ``rate_to_azn`` as of each line's order date, and the price converted at that rate."""
    rate_calendar = materialize(rate_calendar.drop("age_days"), "rate-calendar")
    max_rate_date = rate_calendar.agg(F.max("rate_date")).first()[0]
    with_rate_date = lines.withColumn(
        "rate_date", F.least("order_date", F.lit(max_rate_date))
    )
    currency = F.col("currency_code")
    rate = F.col("rate_to_azn")
    effective_rate = (
        F.when(currency == REPORTING_CURRENCY, 1).otherwise(rate).cast(RATE_TYPE)
    )
    return (
        join_lookup(
            with_rate_date,
            broadcast_if_small(rate_calendar),
            ["currency_code", "rate_date"],
        )
        .withColumn("rate_to_azn", effective_rate)
        .withColumn(
            output_column, to_reporting_currency(F.col(price_column), currency, rate)
        )
        .drop("rate_date")
    )


def _convert_price(df: DataFrame, price_column: str, output_column: str) -> DataFrame:
    converted = to_reporting_currency(
        F.col(price_column), F.col("currency_code"), F.col("rate_to_azn")
    )
    return df.withColumn(output_column, converted).drop("rate_to_azn")
