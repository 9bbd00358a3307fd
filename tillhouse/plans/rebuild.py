"""A full refresh of the warehouse from archived loads, in one pass instead of day by day."""

from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame

from tillhouse.concurrency import run_in_parallel
from tillhouse.plans.run_log import RunLog
from tillhouse.storage.lake import Lake
from tillhouse.warehouse import bronze, declared_tests, fact, orders, quality
from tillhouse.warehouse.master_data import CUSTOMERS, PRODUCTS, Entity

RUN_ID = "rebuild"


def rebuild_lake(
    lake: Lake,
    order_loads: DataFrame,
    customer_loads: DataFrame,
    product_loads: DataFrame,
    rates: DataFrame,
    declarations: Path | str | None = None,
) -> bool:
    """Overwrite all silver, history and gold tables and return whether all data tests passed.

    The fact table's tests always run. Tests in the ``declarations`` file also run if it is given.
    """
    with RunLog(lake) as run_log:
        run_log.begin(RUN_ID)
        run_log.forget_days()
        run_in_parallel(
            lake.spark,
            partial(_rebuild_orders, lake, order_loads, rates),
            partial(bronze.store_rates, lake, rates),
            partial(CUSTOMERS.store_silver, lake, customer_loads, RUN_ID),
            partial(PRODUCTS.store_silver, lake, product_loads, RUN_ID),
            partial(_rebuild_dimension, lake, CUSTOMERS, customer_loads),
            partial(_rebuild_dimension, lake, PRODUCTS, product_loads),
        )
        if declarations is None:
            return quality.check_lake(lake, RUN_ID)
        return _run_all_checks(lake, declarations)


def _run_all_checks(lake: Lake, declarations: Path | str) -> bool:
    """Run the declared tests, then the built-in fact table checks.

    This order avoids rescanning the fact table when the declared tests already cover its checks.
    """
    try:
        completed = quality.CompletedChecks(
            declared_tests.RUN, declared_tests.read_checks(declarations)
        )
        passed = declared_tests.run_declared_tests(lake, declarations)
    except declared_tests.InvalidDeclarationError:
        quality.check_lake(lake, RUN_ID)
        raise
    return quality.check_lake(lake, RUN_ID, finished=completed) and passed


def _rebuild_orders(lake: Lake, order_loads: DataFrame, rates: DataFrame) -> None:
    sizes = orders.quarantine_and_measure(lake, order_loads, RUN_ID)
    orders.replace_silver(lake, order_loads, sizes)
    # Silver files are already partitioned by day and well sized, so this write needs no shuffle.
    lake.fact.replace(
        fact.build_fact_with_load_time(lake.silver_orders.read(), rates),
        rebalance=False,
    )


def _rebuild_dimension(lake: Lake, entity: Entity, loads: DataFrame) -> None:
    entity.store_history(entity.tables(lake).history, loads)
    entity.store_dimension(lake)
