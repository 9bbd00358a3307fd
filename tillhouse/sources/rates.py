"""Parse exchange rates from fetched documents, quoted as units of each currency per AZN."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import inverse_rate
from tillhouse.functions.text import strip_whitespace
from tillhouse.sources.json_shapes import RATE_DOCUMENT_SCHEMA, with_parsed_json


def fetch_day() -> Column:
    """Return the date a document was fetched. Any date in its body is ignored."""
    return F.col("fetched_at").cast("date")


def validate_documents(documents_df: DataFrame) -> DataFrame:
    """Add ``rates`` and ``outcome``: 'usable', 'no_body', 'unreadable' or 'no_rates'."""
    rates = F.col("document.rates")
    outcome = (
        F.when(F.isnull("body"), "no_body")
        .when(F.isnull("document"), "unreadable")
        .when(F.array_max(F.map_values(rates)).isNull(), "no_rates")
        .otherwise("usable")
    )
    parsed_df = with_parsed_json(documents_df, "body", RATE_DOCUMENT_SCHEMA, "document")
    return parsed_df.select("fetched_at", "body", rates, outcome.alias("outcome"))


def extract_all_rates(documents_df: DataFrame) -> DataFrame:
    """Return the rate and its inverse for each usable document and normalized currency code."""
    return _explode_rates(_filter_usable_documents(documents_df))


def get_rates_as_of(documents_df: DataFrame, as_of_date: date) -> DataFrame:
    """Return the rates from the latest usable document fetched on or before ``as_of_date``."""
    usable_df = _filter_usable_documents(documents_df.filter(fetch_day() <= as_of_date))
    return _explode_rates(usable_df.orderBy(F.desc("fetched_at")).limit(1)).drop(
        "fetched_at"
    )


def _filter_usable_documents(documents_df: DataFrame) -> DataFrame:
    return validate_documents(documents_df).filter(F.col("outcome") == "usable")


def _explode_rates(documents_df: DataFrame) -> DataFrame:
    return (
        documents_df.select("fetched_at", F.explode("rates").alias("code", "rate"))
        .filter(F.isnotnull("rate"))
        .groupBy("fetched_at", F.upper(strip_whitespace("code")).alias("currency_code"))
        .agg(F.max("rate").alias("rate_from_azn"))
        .withColumn("rate_to_azn", inverse_rate(F.col("rate_from_azn")))
    )
