"""Data quality checks that end every run, and the audit tables that store their results."""

from collections.abc import Sequence
from datetime import date
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import REPORTING_CURRENCY
from tillhouse.operators.checks import (
    NO_ROWS,
    AcceptedValues,
    Check,
    NotBlank,
    NotNull,
    Relationship,
    Tables,
    Unique,
    check_outcomes,
    narrowed,
    offending_values,
)
from tillhouse.operators.day_parts import fits_one_task
from tillhouse.storage.lake import Lake, RunRecords
from tillhouse.warehouse.master_data import COUNTRY_CODES
from tillhouse.warehouse.orders import KEY
from tillhouse.warehouse.star import StarSchema

# The expected order statuses, spelled exactly as the shops send them.
ACCEPTED_STATUSES = (
    "CREATED",
    "PAID",
    "SHIPPED",
    "DELIVERED",
    "CANCELLED",
    "REFUNDED",
    "RETRYED",
)

FACT = "gold_fct_order_items"
DIM_CUSTOMER = "gold_dim_customer"
DIM_PRODUCT = "gold_dim_product"
RATES = "bronze_currency"

UNIQUE_KEY_CHECK = Unique(FACT, KEY)
FACT_CHECKS = (
    UNIQUE_KEY_CHECK,
    NotNull(FACT, KEY),
    NotNull(FACT, "order_id"),
    NotNull(FACT, "customer_id"),
    Relationship(FACT, "customer_id", DIM_CUSTOMER, "customer_id"),
    AcceptedValues(FACT, "order_status", ACCEPTED_STATUSES),
)

# Invariants that reports rely on. An id with two current rows double-counts revenue. An id with
# none, an unknown country, a missing category or a currency without a rate leaves it unattributed.
DIMENSION_CHECKS = (
    Unique(DIM_CUSTOMER, "customer_sk"),
    Unique(DIM_CUSTOMER, "customer_id", where="is_current"),
    Relationship(
        DIM_CUSTOMER, "customer_id", DIM_CUSTOMER, "customer_id", "is_current"
    ),
    NotBlank(DIM_CUSTOMER, "country_code", where="is_current"),
    AcceptedValues(
        DIM_CUSTOMER, "country_code", (*COUNTRY_CODES.values(),), where="is_current"
    ),
    Unique(DIM_PRODUCT, "product_sk"),
    Unique(DIM_PRODUCT, "product_id", where="is_current"),
    Relationship(DIM_PRODUCT, "product_id", DIM_PRODUCT, "product_id", "is_current"),
    NotBlank(DIM_PRODUCT, "category", where="is_current"),
    NotBlank(DIM_PRODUCT, "currency_code", where="is_current"),
    Relationship(
        DIM_PRODUCT,
        "currency_code",
        RATES,
        "currency_code",
        parent_where="rate_to_azn > 0",
        where=f"is_current AND currency_code != '{REPORTING_CURRENCY}'",
    ),
)

# The audit tables that hold each check's result and its failing values.
TEST_RESULTS = "test_results"
TEST_FAILURES = "test_failures"


class CompletedChecks(NamedTuple):
    """The ``checks`` that a ``run`` has just completed, on rows that can't have changed since."""

    run: str
    checks: Sequence[Check]

    def includes(self, checks: Sequence[Check]) -> bool:
        """Return whether the run completed all of the given checks."""
        return all(check in self.checks for check in checks)


def run_checks(
    lake: Lake,
    checks: Sequence[Check],
    tables: Tables,
    run: str,
    hashed_checks: Sequence[Unique] = (),
    finished: CompletedChecks | None = None,
) -> bool:
    """Run the checks, store failures and results under ``run``, and return whether all passed.

    If ``finished`` covers every check, its failures are reused and ``tables`` are not scanned.
    """
    failures = lake.audit(TEST_FAILURES)
    results = lake.audit(TEST_RESULTS)
    if finished and finished.includes(checks):
        check_filter = reduce(or_, [check.is_reported() for check in checks])
        failures.record(run, failures.read(finished.run).filter(check_filter))
    else:
        _record_failures(failures, checks, tables, run, hashed_checks)
    results.record(run, check_outcomes(checks, failures.read(run)))
    return results.read(run).filter(~F.col("passed")).isEmpty()


def check_fact(lake: Lake, fact: DataFrame, dim_customer: DataFrame, run: str) -> bool:
    """Run the fact checks on any DataFrames that have the required columns."""
    return run_checks(lake, FACT_CHECKS, {FACT: fact, DIM_CUSTOMER: dim_customer}, run)


def check_dimensions(lake: Lake, star: StarSchema, run: str) -> bool:
    """Run the dimension checks. They are for master data stewards and never fail a daily run."""
    tables = {
        DIM_CUSTOMER: star.dim_customer,
        DIM_PRODUCT: star.dim_product,
        RATES: star.rates,
    }
    return run_checks(lake, DIMENSION_CHECKS, tables, run)


def check_lake(
    lake: Lake,
    run: str,
    days: Sequence[date] | None = None,
    finished: CompletedChecks | None = None,
) -> bool:
    """Run the fact checks on a lake's stored fact table, optionally limited to ``days``."""
    fact, checks = lake.fact.read(days), FACT_CHECKS
    if not (fits_one_task(fact) or (finished and finished.includes(checks))):
        # Hashing uses less memory in a separate pass than in the scan shared by all checks.
        checks = [narrowed(check, fact) for check in checks]
    tables = {FACT: fact, DIM_CUSTOMER: lake.dim_customer.read()}
    return run_checks(lake, checks, tables, run, finished=finished)


def select_checks_to_hash(
    checks: Sequence[Check], stored_tables: Tables
) -> list[Unique]:
    """Select the key uniqueness check for hashing, if it is requested and the fact table is large.

    Hashing pays off because the key is wide and rarely duplicated.
    """
    return (
        [UNIQUE_KEY_CHECK]
        if UNIQUE_KEY_CHECK in checks and not fits_one_task(stored_tables[FACT])
        else []
    )


def _record_failures(
    failures: RunRecords,
    checks: Sequence[Check],
    tables: Tables,
    run: str,
    hashed_checks: Sequence[Unique],
) -> None:
    """Scan the tables and record the values that fail a check.

    The ``hashed_checks`` compare hashes in the shared scan. The table is rescanned only if a
    duplicate hash is found, to replace it with the actual duplicate values.
    """
    scan_checks = [
        check.by_hash() if check in hashed_checks else check for check in checks
    ]
    failures.record(run, offending_values(scan_checks, tables))
    for check in hashed_checks:
        recorded_failures = failures.read(run)
        exact_check = narrowed(check, tables[check.table], recorded_failures)
        if exact_check.where != NO_ROWS:
            other_failures = recorded_failures.filter(~check.by_hash().is_reported())
            failures.record(
                run, other_failures.union(offending_values([exact_check], tables))
            )
