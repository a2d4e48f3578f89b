"""Dimension key definitions and surrogate key lookups."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from salesmart.catalog import TABLES
from salesmart.functions.keys import surrogate_key
from salesmart.operators.joins import JoinType, lookup
from salesmart.sources.tables import TableReader
from salesmart.warehouse.calendar import CALENDAR_TABLE


@dataclass(frozen=True)
class Dimension:
    """A dimension table, its surrogate and natural keys, and its source staging table (one row per member)."""

    table: str
    surrogate: str
    natural: str
    source: str
    # Whether the table grows with business volume. Large dimensions use a shuffle join, and the join key may be skewed.
    is_large: bool = False

    def key_columns(self) -> list[Column]:
        """Return the surrogate and natural key columns, derived from the staging table's primary key."""
        (source_id,) = TABLES[self.source].key
        return [
            surrogate_key(source_id).alias(self.surrogate),
            col(source_id).alias(self.natural),
        ]


CURRENCY_RATE = Dimension(
    "dim_currency_rate", "currency_rate_id", "nk_currency_rate", "currencyrate"
)
TERRITORY = Dimension(
    "dim_sales_territory", "sales_territory_id", "nk_territory", "salesterritory"
)
SALES_REASON = Dimension(
    "dim_sales_reason", "sales_reason_id", "nk_sales_reason", "salesreason"
)
SHIP_METHOD = Dimension(
    "dim_ship_method", "ship_method_id", "nk_ship_method", "shipmethod"
)
SPECIAL_OFFER = Dimension(
    "dim_special_offer", "special_offer_id", "nk_special_offer", "specialoffer"
)
SALES_PERSON = Dimension(
    "dim_sales_person",
    "sales_person_id",
    "nk_sales_person",
    "salesperson",
    is_large=True,
)
STORE = Dimension("dim_store", "store_id", "nk_store", "salesstore", is_large=True)
CUSTOMER = Dimension(
    "dim_customer", "customer_id", "nk_customer", "salescustomer", is_large=True
)
PRODUCT = Dimension("dim_product", "product_id", "nk_product", "product", is_large=True)

DIMENSIONS = {
    dimension.table: dimension
    for dimension in (
        CURRENCY_RATE,
        TERRITORY,
        SALES_REASON,
        SHIP_METHOD,
        SPECIAL_OFFER,
        SALES_PERSON,
        STORE,
        CUSTOMER,
        PRODUCT,
    )
}


def with_surrogate_keys(
    rows: DataFrame, read_dimension: TableReader, how: JoinType, **ids: Dimension
) -> DataFrame:
    """Add the surrogate key for each ID column. A null or unmatched ID drops the row, or yields null in a left join.

    In a left join, rows with a null ID are salted by their first column to avoid skew.
    """
    salt_columns = rows.columns[:1] if how == "left" else ()
    for id_column, dimension in ids.items():
        keys_df = read_dimension(dimension.table).select(
            dimension.natural, dimension.surrogate
        )
        rows = lookup(
            rows,
            keys_df,
            {id_column: dimension.natural},
            how,
            dimension.is_large,
            salt_columns,
        )
    return rows


def with_date_keys(
    rows: DataFrame, read_dimension: TableReader, how: JoinType, **date_keys: str
) -> DataFrame:
    """Add the date key for each timestamp column, under the given name. Only midnight timestamps match a date."""
    calendar_df = read_dimension(CALENDAR_TABLE)
    for timestamp_column, key_column in date_keys.items():
        keys_df = calendar_df.select(
            col("date_actual").cast("timestamp_ntz"), col("date_id").alias(key_column)
        )
        rows = lookup(rows, keys_df, {timestamp_column: "date_actual"}, how)
    return rows


def alias_staging_columns(*names: str) -> list[Column]:
    """Alias staging columns to the given warehouse names. Staging names are the same without underscores."""
    return [col(name.replace("_", "")).alias(name) for name in names]


def with_audit_columns(rows: DataFrame, built_at: Column) -> DataFrame:
    """Append the audit columns shared by all dimension and fact tables."""
    return rows.withColumns({"created_at": built_at, "updated_at": built_at})
