"""Registry of warehouse models, and a view for querying them without materialising tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from salesmart.clock import RunClock
from salesmart.functions.dates import timestamp_ntz_literal
from salesmart.sources.tables import TableReader
from salesmart.warehouse import dimensions, facts
from salesmart.warehouse.calendar import CALENDAR_TABLE, generate_calendar
from salesmart.warehouse.keys import DIMENSIONS, PRODUCT, with_audit_columns


@dataclass(frozen=True)
class Model:
    """The query and upstream warehouse dependencies of a table that is fully refreshed on every run."""

    query: Callable[[TableReader, TableReader], DataFrame]
    reads: tuple[str, ...] = ()

    def rows(
        self, read_staging: TableReader, read_warehouse: TableReader, clock: RunClock
    ) -> DataFrame:
        return with_audit_columns(
            self.query(read_staging, read_warehouse),
            timestamp_ntz_literal(clock.local_time),
        )


MODELS = {
    "dim_currency": Model(dimensions.currency),
    "dim_currency_rate": Model(dimensions.currency_rate),
    "dim_sales_territory": Model(dimensions.sales_territory),
    "dim_sales_reason": Model(dimensions.sales_reason),
    "dim_ship_method": Model(dimensions.ship_method),
    "dim_special_offer": Model(dimensions.special_offer),
    "dim_sales_person": Model(dimensions.sales_person, ("dim_sales_territory",)),
    "dim_store": Model(dimensions.store, ("dim_sales_person",)),
    "dim_customer": Model(dimensions.customer, ("dim_sales_territory", "dim_store")),
    "fact_order": Model(
        facts.order,
        (CALENDAR_TABLE, *(dimension.table for dimension in facts.ORDER_DIMENSIONS)),
    ),
    "fact_order_reason": Model(
        facts.order_reason, (CALENDAR_TABLE, "dim_sales_reason")
    ),
    "fact_sales_quota_history": Model(
        facts.sales_quota_history, (CALENDAR_TABLE, "dim_sales_person")
    ),
    "fact_sales_territory_history": Model(
        facts.sales_territory_history,
        (CALENDAR_TABLE, "dim_sales_person", "dim_sales_territory"),
    ),
}

# Listed in build order. The calendar and the product history persist across runs.
WAREHOUSE_TABLES = (CALENDAR_TABLE, PRODUCT.table, *MODELS)


@dataclass(frozen=True)
class StagingView:
    """Warehouse tables exposed as unmaterialised queries over the staging tables.

    Lookup keys are derived directly from staging, so querying a table does not compute the dimensions that it
    references. Without ``product_history``, each product has one version.
    """

    spark: SparkSession
    staged: TableReader
    clock: RunClock
    product_history: DataFrame | None = None

    def table(self, name: str) -> DataFrame:
        if name in MODELS:
            return MODELS[name].rows(self.staged, self.keys, self.clock)
        if name == PRODUCT.table and self.product_history is None:
            return dimensions.product(
                self.staged(PRODUCT.source),
                timestamp_ntz_literal(self.clock.local_time),
            )
        return self.keys(name)

    def keys(self, name: str) -> DataFrame:
        """Return a dimension with at least the columns required for key lookups."""
        if name == CALENDAR_TABLE:
            return generate_calendar(self.spark)
        if name == PRODUCT.table and self.product_history is not None:
            return self.product_history
        dimension = DIMENSIONS[name]
        return self.staged(dimension.source).select(dimension.key_columns())
