"""Silver order lines: validated, typed, and keyed by a content hash.

The key hashes all of a line's values, so a redelivered line is deduplicated, while a line whose
status has changed becomes a new row. The status funnel depends on this.
"""

from collections.abc import Sequence
from datetime import date
from functools import cache, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.concurrency import run_in_parallel
from tillhouse.functions.dates import is_real_time, parse_date_prefix, load_time
from tillhouse.functions.money import PRICE_TYPE
from tillhouse.functions.text import (
    clean_code,
    clean_id,
    concat_key_parts,
    plain_decimal,
    surrogate_key,
)
from tillhouse.operators import day_parts, group_parts
from tillhouse.operators.dedup import deduplicate_by_key
from tillhouse.operators.merge import merge_in_bulk, merge_within_days, upsert
from tillhouse.storage.lake import Lake
from tillhouse.storage.table import Table, quoted

KEY = "order_item_key"
NATURAL_KEY = ("order_id", "product_id")

# The string columns hashed into the key, in order; quantity and unit price follow them.
KEY_STRING_COLUMNS = (
    "order_id",
    "customer_id",
    "order_ts",
    "status",
    "currency",
    "product_id",
)

FINGERPRINT_COLUMNS = ("_hash_a", "_hash_b")

# Temporary aliases that hold a line's raw values until they are parsed and the key is computed.
RAW_COLUMNS = {
    name: f"_sent_{name}" for name in (*KEY_STRING_COLUMNS, "quantity", "unit_price")
}

MAX_QUANTITY = 2**31 - 1
PRICE_LIMIT = 1e16


def validation_rules() -> dict[str, Column]:
    """Return the conditions a bronze line must satisfy, keyed by rejection reason."""
    return {
        "missing_order_id": F.isnotnull("order_id"),
        "missing_customer_id": F.isnotnull("customer_id"),
        "missing_product_id": F.isnotnull("product_id"),
        "missing_currency": F.isnotnull("currency"),
        "bad_quantity": F.col("quantity").between(1, MAX_QUANTITY),
        # NaN sorts above every number, so it fails the upper limit.
        "bad_price": (F.col("unit_price") > 0) & (F.col("unit_price") < PRICE_LIMIT),
        "bad_time": is_real_time(F.col("order_ts")),
    }


@cache
def is_valid() -> Column:
    """Return a predicate that is true for a valid bronze line, otherwise false or null."""
    return reduce(and_, validation_rules().values())


def content_key() -> Column:
    """Compute the key of a valid bronze line. Case is preserved and the price is not rounded."""
    numeric_columns = (F.col("quantity"), plain_decimal(F.col("unit_price")))
    return surrogate_key(*map(F.trim, KEY_STRING_COLUMNS), *numeric_columns)


@cache
def fingerprint() -> tuple[Column, Column]:
    """Compute the ``FINGERPRINT_COLUMNS`` of a valid bronze line: 128 bits, equal for equal keys.

    They are half as wide as the hex key and far cheaper, so jobs that only need to detect
    duplicates shuffle these instead. Unlike the key, they are never stored.
    """
    key_string = concat_key_parts(*map(F.trim, KEY_STRING_COLUMNS))
    numeric_columns = ("quantity", "unit_price")
    alias_a, alias_b = FINGERPRINT_COLUMNS
    return F.xxhash64(key_string, *numeric_columns).alias(alias_a), F.xxhash64(
        *numeric_columns, key_string
    ).alias(alias_b)


@cache
def precedence() -> Column:
    """Return a tie-breaker for cleaned lines that share a key. The highest value is kept.

    Such lines can differ only by a null versus an empty status, or by the position of a "-" in
    their string columns. Lengths distinguish them deterministically, however loads are batched.
    """
    status_length = F.coalesce(F.octet_length("order_status").cast("long"), F.lit(-1))
    return (status_length * 1000 + F.octet_length("order_id")) * 1000 + F.octet_length(
        "product_id"
    )


def has_ambiguous_key() -> Column:
    """Return whether a bronze line's key could collide with that of a line with other values."""
    return (
        F.isnull("status")
        | (F.trim("status") == "")
        | _concat_free_text_columns().contains("-")
    )


def has_embedded_timestamp() -> Column:
    """Return whether a bronze line has a time in its free-text columns.

    Only such lines can share a key across days.
    """
    return _concat_free_text_columns().contains(
        ":"
    ) & _concat_free_text_columns().rlike(r"\d\d:\d\d:\d\d")


def clean_lines(bronze: DataFrame, *extra_columns: Column) -> DataFrame:
    """Convert valid bronze lines to the silver schema, without deduplicating."""
    return bronze.filter(is_valid()).select(*_silver_columns(), *extra_columns)


def clean_lines_with_load_time(bronze: DataFrame, *extra_columns: Column) -> DataFrame:
    """Return the cleaned lines with their load time as ``loaded_at``."""
    return clean_lines(bronze, F.col("_ingested_at").alias("loaded_at"), *extra_columns)


def deduplicate_lines(bronze: DataFrame) -> DataFrame:
    """Return one cleaned line per key."""
    return deduplicate_by_key(clean_lines(bronze), [KEY], [precedence().desc()])


def deduplicate_lines_by_day(
    bronze: DataFrame, day_sizes: day_parts.DaySizes | None = None
) -> DataFrame:
    """Return the rows of ``deduplicate_lines``, partitioned to write many days without a rebalance.

    Each partition is sorted by time, then key. That keeps an order's lines together, so they are
    cheaper to sort, store, shuffle and aggregate than in the random order of their keys.
    """
    # Lines with different timestamps can share a key only if a free-text column contains a time.
    lines = clean_lines(
        bronze, _concat_free_text_columns().contains(":").alias("_ambiguous")
    )
    sort_time = F.when(~F.col("_ambiguous"), F.col("order_ts"))
    lines = lines.withColumn("_time", sort_time).drop("_ambiguous")
    ordering = [precedence().desc()]
    if day_sizes is None:
        day_sizes = (
            day_parts.DaySizes()
            if day_parts.fits_one_task(bronze)
            else _measure_day_sizes(bronze)
        )
    deduplicated = day_parts.first_per_key_by_day(
        lines, "order_date", ["_time", KEY], ordering, day_sizes
    )
    return deduplicated.drop("_time")


def build_silver_lines(bronze: DataFrame, *extra_columns: Column) -> DataFrame:
    """Return the rows of ``deduplicate_lines``, in a plan that prunes the key if it is unused."""
    lines = clean_lines(bronze, *fingerprint(), *extra_columns)
    # The content determines the date; including it lets date filters push down below the shuffle.
    deduplicated = deduplicate_by_key(
        lines, [*FINGERPRINT_COLUMNS, "order_date"], [precedence().desc()]
    )
    return deduplicated.drop(*FINGERPRINT_COLUMNS)


def lines_with_repeats(bronze: DataFrame) -> DataFrame:
    """Return the rows of ``build_silver_lines``, possibly with duplicates.

    Only lines whose key may collide with a different line's are hashed and shuffled, so reports
    that are unaffected by duplicates avoid the largest shuffle.
    """
    resolved_lines = build_silver_lines(bronze.filter(has_ambiguous_key()))
    return clean_lines(bronze.filter(~has_ambiguous_key())).union(resolved_lines)


def select_raw_lines(bronze: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the ``RAW_COLUMNS`` of each silver line, joined to ``customers``.

    Raw values compress far better than the key, so they suit further shuffles; ``parse_raw_lines``
    converts them afterwards. The cleaned customer, product, currency and date are added for joins.
    """
    raw_columns = [
        (F.trim(name) if name in KEY_STRING_COLUMNS else F.col(name)).alias(alias)
        for name, alias in RAW_COLUMNS.items()
    ]
    unambiguous_lines = bronze.filter(~has_ambiguous_key() & is_valid()).select(
        raw_columns
    )
    # Lines with colliding keys may reference different customers, so deduplicate them first.
    resolved_lines = build_silver_lines(
        bronze.filter(has_ambiguous_key()), *raw_columns
    ).select(unambiguous_lines.columns)
    lines = unambiguous_lines.union(resolved_lines).withColumn(
        "customer_id", clean_id(RAW_COLUMNS["customer_id"])
    )
    group_sizes = group_parts.estimate_group_sizes(
        bronze, clean_id("customer_id"), [F.trim("order_ts")]
    )
    return group_parts.distinct_with_lookup(
        lines, customers, "customer_id", group_sizes
    ).withColumns(
        {
            "product_id": clean_id(RAW_COLUMNS["product_id"]),
            "currency_code": clean_code(RAW_COLUMNS["currency"]),
            "order_date": F.col(RAW_COLUMNS["order_ts"]).try_cast("date"),
        }
    )


def parse_raw_lines(raw_lines: DataFrame) -> DataFrame:
    """Convert ``select_raw_lines`` output to the silver schema, followed by any joined columns."""
    lines = raw_lines.drop("customer_id", "product_id", "currency_code", "order_date")
    joined_columns = [
        name for name in lines.columns if name not in RAW_COLUMNS.values()
    ]
    bronze_lines = lines.withColumnsRenamed(
        {alias: name for name, alias in RAW_COLUMNS.items()}
    )
    return bronze_lines.select(*_silver_columns(), *joined_columns)


def get_rejected_lines(bronze: DataFrame) -> DataFrame:
    """Return the invalid lines unchanged, with the first failed rule as ``reason``."""
    return bronze.withColumn("reason", _rejection_reason()).filter(
        F.isnotnull("reason")
    )


def quarantine_and_measure(
    lake: Lake, bronze: DataFrame, run: str
) -> day_parts.DaySizes:
    """Quarantine the rejected lines and measure each day's size in the same scan."""

    def quarantine_rejected(lines: DataFrame) -> None:
        rejected = get_rejected_lines(lines.select(*map(quoted, bronze.columns)))
        lake.quarantine(lake.silver_orders.name).record(run, rejected)

    if day_parts.fits_one_task(bronze):
        quarantine_rejected(bronze)
        return day_parts.DaySizes()
    return _measure_day_sizes(bronze, during=quarantine_rejected)


def replace_silver(
    lake: Lake, bronze: DataFrame, day_sizes: day_parts.DaySizes | None = None
) -> None:
    """Overwrite the silver table with the lines of ``bronze``, reusing ``day_sizes`` if given."""
    lines = deduplicate_lines_by_day(bronze, day_sizes).withColumn(
        "_ingested_silver", load_time()
    )
    lake.silver_orders.replace(lines, rebalance=False)


def merge_into_silver(
    lake: Lake, bronze: DataFrame, run: str, days: Sequence[date] | None = None
) -> None:
    """Merge bronze lines into their silver date partitions and quarantine the rejected lines."""
    target = lake.silver_orders
    ordering = [precedence().desc()]
    batch = clean_lines(bronze, load_time().alias("_ingested_silver"))

    def merge_batch() -> None:
        if days is not None:
            merge_within_days(target, batch, [KEY], ordering, days)
        elif target.exists():
            merge_in_bulk(target, batch, [KEY], ordering, _measure_day_sizes(bronze))
        else:
            replace_silver(lake, bronze)

    quarantine = lake.quarantine(target.name)
    run_in_parallel(
        lake.spark,
        merge_batch,
        lambda: quarantine.record(run, get_rejected_lines(bronze)),
    )


def get_latest_lines(bronze: DataFrame) -> DataFrame:
    """Return the most recently loaded line for each order and product."""
    return deduplicate_by_key(
        clean_lines_with_load_time(bronze), NATURAL_KEY, _latest_first_ordering()
    )


def upsert_latest_lines(target: Table, bronze: DataFrame) -> None:
    """Upsert the rows of ``get_latest_lines``. An older load never overwrites a newer row."""
    upsert(
        target,
        clean_lines_with_load_time(bronze),
        NATURAL_KEY,
        _latest_first_ordering(),
    )


def _concat_free_text_columns() -> Column:
    return F.concat_ws("", *[name for name in KEY_STRING_COLUMNS if name != "order_ts"])


def _measure_day_sizes(
    bronze: DataFrame, during: day_parts.Scan | None = None
) -> day_parts.DaySizes:
    """Measure day sizes from ``order_ts`` alone, as lines with the same key share a timestamp."""
    lines = bronze.withColumns(
        {"_day": parse_date_prefix("order_ts"), "_time": F.trim("order_ts")}
    )
    return day_parts.measure_days(lines, "_day", ["_time"], during)


@cache
def _silver_columns() -> tuple[Column, ...]:
    order_ts = F.col("order_ts").try_cast("timestamp_ntz")
    return (
        content_key().alias(KEY),
        *[
            clean_id(name).alias(name)
            for name in ("order_id", "customer_id", "product_id")
        ],
        order_ts.cast("date").alias("order_date"),
        order_ts.alias("order_ts"),
        clean_code("status").alias("order_status"),
        clean_code("currency").alias("currency_code"),
        F.col("quantity").try_cast("int").alias("quantity"),
        F.col("unit_price").try_cast(PRICE_TYPE).alias("unit_price"),
    )


@cache
def _rejection_reason() -> Column:
    reasons = [
        F.when(~condition.eqNullSafe(True), reason)
        for reason, condition in validation_rules().items()
    ]
    return F.coalesce(*reasons)


def _latest_first_ordering() -> list[Column]:
    return [*map(F.desc_nulls_last, ("loaded_at", "order_ts", KEY, "order_status"))]
