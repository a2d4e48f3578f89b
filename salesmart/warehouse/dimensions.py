"""Dimension builders. Each takes the staging tables and the dimensions needed for surrogate key lookups."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from salesmart.functions.dates import next_midnight
from salesmart.functions.keys import surrogate_key
from salesmart.operators.history import build_history, merge_history
from salesmart.operators.joins import lookup
from salesmart.sources.tables import TableReader
from salesmart.warehouse import keys
from salesmart.warehouse.keys import (
    alias_staging_columns,
    with_audit_columns,
    with_surrogate_keys,
)

# A change in any of these columns creates a new SCD Type 2 version of the product.
TRACKED_PRODUCT_COLUMNS = ("standard_cost",)

_PERSON_NAME_COLUMNS = (
    "person_type",
    "name_style",
    "title",
    "first_name",
    "middle_name",
    "last_name",
    "suffix",
)


def currency(staged: TableReader, dimensions: TableReader) -> DataFrame:
    """Build the currency dimension, keyed by currency code."""
    return staged("currency").select(
        alias_staging_columns("currency_code", "name", "modified_date")
    )


def currency_rate(staged: TableReader, dimensions: TableReader) -> DataFrame:
    """Build the currency rate dimension with each rate's date and currency pair. Rate values remain in staging."""
    return staged("currencyrate").select(
        *keys.CURRENCY_RATE.key_columns(),
        *alias_staging_columns(
            "currency_rate_date",
            "from_currency_code",
            "to_currency_code",
            "modified_date",
        ),
    )


def sales_territory(staged: TableReader, dimensions: TableReader) -> DataFrame:
    """Build the sales territory dimension with country and territory group."""
    return staged("salesterritory").select(
        *keys.TERRITORY.key_columns(),
        *alias_staging_columns("name", "country_region_code"),
        col("territorygroup").alias("group"),
        *alias_staging_columns("modified_date"),
    )


def sales_reason(staged: TableReader, dimensions: TableReader) -> DataFrame:
    """Build the sales reason dimension with each reason's type."""
    return staged("salesreason").select(
        *keys.SALES_REASON.key_columns(),
        *alias_staging_columns("reason_type", "modified_date"),
    )


def ship_method(staged: TableReader, dimensions: TableReader) -> DataFrame:
    """Build the shipping method dimension with base charge and rate."""
    return staged("shipmethod").select(
        *keys.SHIP_METHOD.key_columns(),
        *alias_staging_columns("name", "ship_base", "ship_rate", "modified_date"),
    )


def special_offer(staged: TableReader, dimensions: TableReader) -> DataFrame:
    """Build the special offer dimension with discount and terms."""
    return staged("specialoffer").select(
        *keys.SPECIAL_OFFER.key_columns(),
        *alias_staging_columns("description", "discount_pct", "type", "category"),
        *alias_staging_columns(
            "start_date", "end_date", "min_qty", "max_qty", "modified_date"
        ),
    )


def sales_person(staged: TableReader, dimensions: TableReader) -> DataFrame:
    """Build the salesperson dimension with employee and person attributes.

    Person is joined through employee, so a missing employee leaves both null. ``modified_date`` comes from person.
    """
    employees = (
        staged("employee")
        .drop("rowguid", "modifieddate")
        .withColumn("personid", col("businessentityid"))
    )
    df = lookup(
        staged("salesperson").drop("rowguid", "modifieddate"),
        employees,
        "businessentityid",
        "left",
    )
    df = lookup(df, staged("person"), {"personid": "businessentityid"}, "left")
    return with_surrogate_keys(
        df, dimensions, "left", territoryid=keys.TERRITORY
    ).select(
        *keys.SALES_PERSON.key_columns(),
        "sales_territory_id",
        *alias_staging_columns(
            "national_id_number",
            "login_id",
            *_PERSON_NAME_COLUMNS,
            "job_title",
            "birth_date",
            "demographics",
        ),
        *alias_staging_columns(
            "marital_status",
            "gender",
            "salaried_flag",
            "vacation_hours",
            "sick_leave_hours",
            "current_flag",
        ),
        *alias_staging_columns(
            "organization_node",
            "sales_quota",
            "bonus",
            "commission_pct",
            "sales_ytd",
            "sales_last_year",
        ),
        *alias_staging_columns("modified_date"),
    )


def store(staged: TableReader, dimensions: TableReader) -> DataFrame:
    """Build the store (reseller) dimension, with the salesperson key where one matches."""
    return with_surrogate_keys(
        staged("salesstore"), dimensions, "left", salespersonid=keys.SALES_PERSON
    ).select(
        *keys.STORE.key_columns(),
        "name",
        "sales_person_id",
        *alias_staging_columns("demographics", "modified_date"),
    )


def customer(staged: TableReader, dimensions: TableReader) -> DataFrame:
    """Build the customer dimension, left joining person, store and territory. ``modified_date`` is from the account."""
    accounts = with_surrogate_keys(
        staged("salescustomer"),
        dimensions,
        "left",
        territoryid=keys.TERRITORY,
        storeid=keys.STORE,
    )
    people = staged("person").drop("rowguid", "modifieddate")
    join_keys = {"personid": "businessentityid"}
    return lookup(
        accounts, people, join_keys, "left", skewed=True, spread_nulls_by=["customerid"]
    ).select(
        *keys.CUSTOMER.key_columns(),
        "store_id",
        "sales_territory_id",
        *alias_staging_columns(
            *_PERSON_NAME_COLUMNS,
            "email_promotion",
            "additional_contact_info",
            "demographics",
            "modified_date",
        ),
    )


def product(
    products: DataFrame, snapshot_time: Column, history: DataFrame | None = None
) -> DataFrame:
    """Build the SCD Type 2 product dimension from ``products`` at ``snapshot_time``, merging into any ``history``."""
    attributes = products.select(
        *keys.PRODUCT.key_columns(),
        *alias_staging_columns(
            "name",
            "product_number",
            "make_flag",
            "finished_goods_flag",
            "color",
            "safety_stock_level",
        ),
        *alias_staging_columns(
            "reorder_point",
            "standard_cost",
            "list_price",
            "size",
            "size_unit_measure_code",
        ),
        *alias_staging_columns(
            "weight_unit_measure_code",
            "weight",
            "days_to_manufacture",
            "product_line",
            "class",
            "style",
        ),
        *alias_staging_columns(
            "product_subcategory_id",
            "product_model_id",
            "sell_start_date",
            "sell_end_date",
        ),
        *alias_staging_columns("discontinued_date", "modified_date"),
        snapshot_time.alias("created_at"),
    )
    created_at = col("created_at")
    snapshots = with_audit_columns(attributes, created_at).withColumns(
        {
            "scd_id": surrogate_key("nk_product", "created_at"),
            "scd_updated_at": created_at,
            "valid_from": created_at,
        }
    )
    if history is None:
        return build_history(snapshots, ["nk_product"], TRACKED_PRODUCT_COLUMNS)
    return merge_history(history, snapshots, ["nk_product"], TRACKED_PRODUCT_COLUMNS)


def product_from_deliveries(
    versions: DataFrame, history: DataFrame | None = None
) -> DataFrame:
    """Build the product history as if a snapshot had been taken at the end of each ``data_date``."""
    return product(versions, next_midnight("data_date"), history)
