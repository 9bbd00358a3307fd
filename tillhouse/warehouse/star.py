"""The star schema used by reports, either read from a lake or derived from the archived loads."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from datetime import date, timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import timestamp_ntz_literal
from tillhouse.operators.joins import join_lookup
from tillhouse.periods import LAST_DAY
from tillhouse.sources.inputs import read_input
from tillhouse.sources.rates import get_rates_as_of
from tillhouse.storage.lake import Lake
from tillhouse.warehouse import orders
from tillhouse.warehouse.fact import build_fact_lines, with_prices, with_rate
from tillhouse.warehouse.master_data import CUSTOMERS, PRODUCTS, Entity

LayoutTransform = Callable[[DataFrame], DataFrame]


class StarSchema(ABC):
    """The modelled tables, exposed as lazy DataFrames."""

    @property
    @abstractmethod
    def rates(self) -> DataFrame:
        """The current exchange rates."""

    @property
    @abstractmethod
    def silver_orders(self) -> DataFrame:
        """The deduplicated order lines."""

    @property
    def lines_with_repeats(self) -> DataFrame:
        """The silver lines, possibly with duplicates. Sufficient for counting distinct ids."""
        return self.silver_orders

    @property
    @abstractmethod
    def fact(self) -> DataFrame:
        """The order lines, priced in the reporting currency."""

    def arranged_fact(self, transform: LayoutTransform) -> DataFrame:
        """Join current customer attributes to the fact table and apply a layout ``transform``.

        ``transform`` may add columns and shuffle rows. It may read the customer attributes,
        ``product_id`` and ``order_date``, and must preserve all columns. The remaining fact
        columns may be computed only afterwards, without another shuffle.
        """
        return transform(join_lookup(self.fact, self.customers, ["customer_id"]))

    @abstractmethod
    def dimension(self, entity: Entity) -> DataFrame:
        """Return all versions of an entity."""

    def current(self, entity: Entity) -> DataFrame:
        """Return the id and tracked columns of each current version of an entity."""
        return (
            self.dimension(entity)
            .filter("is_current")
            .select(entity.key, *entity.tracked)
        )

    @property
    def dim_customer(self) -> DataFrame:
        return self.dimension(CUSTOMERS)

    @property
    def dim_product(self) -> DataFrame:
        return self.dimension(PRODUCTS)

    @property
    def customers(self) -> DataFrame:
        return self.current(CUSTOMERS)

    @property
    def products(self) -> DataFrame:
        return self.current(PRODUCTS)


class StoredStarSchema(StarSchema):
    """A star schema backed by the tables that daily runs or a rebuild have written to a lake."""

    def __init__(self, lake: Lake):
        self.lake = lake

    @cached_property
    def rates(self) -> DataFrame:
        return self.lake.bronze_currency.read()

    @cached_property
    def silver_orders(self) -> DataFrame:
        return self.lake.silver_orders.read()

    @cached_property
    def fact(self) -> DataFrame:
        return self.lake.fact.read()

    def dimension(self, entity: Entity) -> DataFrame:
        return entity.tables(self.lake).dimension.read()


class ArchiveStarSchema(StarSchema):
    """An unmaterialized star schema, equal to a rebuild from the input tables in ``data_dir``."""

    def __init__(self, spark: SparkSession, data_dir: str, rates_day: date = LAST_DAY):
        self.spark = spark
        self.data_dir = data_dir
        self.rates_day = rates_day

    @cached_property
    def order_loads(self) -> DataFrame:
        return read_input(self.spark, self.data_dir, "order_loads")

    @cached_property
    def rate_documents(self) -> DataFrame:
        return read_input(self.spark, self.data_dir, "rate_documents")

    def loads(self, entity: Entity) -> DataFrame:
        """Read all archived extracts of an entity."""
        return read_input(self.spark, self.data_dir, f"{entity.name}_loads")

    @cached_property
    def rates(self) -> DataFrame:
        return get_rates_as_of(self.rate_documents, self.rates_day)

    @cached_property
    def silver_orders(self) -> DataFrame:
        return orders.build_silver_lines(self.order_loads)

    @cached_property
    def lines_with_repeats(self) -> DataFrame:
        return orders.lines_with_repeats(self.order_loads)

    @cached_property
    def fact(self) -> DataFrame:
        return build_fact_lines(self.silver_orders, self.rates)

    def arranged_fact(self, transform: LayoutTransform) -> DataFrame:
        lines = with_rate(
            orders.select_raw_lines(self.order_loads, self.customers), self.rates
        )
        return with_prices(orders.parse_raw_lines(transform(lines)))

    def dimension(self, entity: Entity) -> DataFrame:
        return entity.dimension(entity.history(self.loads(entity)))

    def current(self, entity: Entity) -> DataFrame:
        return entity.current(self.loads(entity))


def open_star_schema(spark: SparkSession, path: str) -> StarSchema:
    """Open the star schema at ``path``, which is either a lake or a directory of input tables."""
    lake = Lake(spark, path)
    return (
        StoredStarSchema(lake) if lake.fact.exists() else ArchiveStarSchema(spark, path)
    )


def split_recent_loads(
    loads: DataFrame, lookback: timedelta = timedelta()
) -> tuple[DataFrame, DataFrame]:
    """Split loads into earlier ones and those within ``lookback`` of the latest load, inclusive."""
    max_load_time = loads.agg(F.max("_ingested_at")).first()[0]
    if max_load_time is None:
        return loads, loads
    is_recent = F.col("_ingested_at") >= timestamp_ntz_literal(max_load_time - lookback)
    return loads.filter(~is_recent), loads.filter(is_recent)
