"""Fact table builders. Each takes the staging tables and the dimensions needed for surrogate key lookups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    isnull,
    lit,
    sequence,
    to_date,
    when,
)

from salesmart.catalog import LINES
from salesmart.functions.keys import surrogate_key
from salesmart.functions.money import line_amount
from salesmart.operators.joins import JoinType, lookup
from salesmart.operators.salting import HotKeys
from salesmart.sources.tables import TableReader
from salesmart.warehouse import keys
from salesmart.warehouse.calendar import DATED_TABLES
from salesmart.warehouse.keys import (
    alias_staging_columns,
    with_date_keys,
    with_surrogate_keys,
)

LINE_KEY = ("nk_sales_order", "nk_sales_order_detail")
ORDER_COLUMNS = (
    "nk_sales_order",
    "order_date",
    "customer_id",
    "sales_person_id",
    "total_due",
)

HEADER_DATES = DATED_TABLES["salesorderheader"][1]
# Join small dimensions first so that unmatched rows are filtered out before any shuffle.
HEADER_IDS = {
    "territoryid": keys.TERRITORY,
    "shipmethodid": keys.SHIP_METHOD,
    "currencyrateid": keys.CURRENCY_RATE,
    "salespersonid": keys.SALES_PERSON,
    "customerid": keys.CUSTOMER,
}
ORDER_DIMENSIONS = (*HEADER_IDS.values(), keys.SPECIAL_OFFER, keys.PRODUCT)

# Reasons a line is dropped from the order fact, in priority order, mapped to the column that is null in each case.
_DROP_REASONS = {
    "no_header": "has_header",
    "order_date": "order_date",
    "due_date": "due_date",
    "ship_date": "ship_date",
    "customer": "customer_id",
    "sales_person": "sales_person_id",
    "territory": "sales_territory_id",
    "ship_method": "ship_method_id",
    "currency_rate": "currency_rate_id",
    "special_offer": "special_offer_id",
    "product": "product_id",
}


def add_header_keys(
    headers: DataFrame, dimensions: TableReader, how: JoinType = "inner"
) -> DataFrame:
    """Add date and dimension keys to order headers, so that lookups run once per order rather than per line."""
    return with_surrogate_keys(
        with_date_keys(headers, dimensions, how, **HEADER_DATES),
        dimensions,
        how,
        **HEADER_IDS,
    )


def add_line_keys(
    lines: DataFrame, dimensions: TableReader, how: JoinType = "inner"
) -> DataFrame:
    """Add special offer and product keys to order lines, along with the ``product_versions`` count."""
    by_product = dimensions(keys.PRODUCT.table).groupBy(
        keys.PRODUCT.natural, keys.PRODUCT.surrogate
    )
    version_counts = by_product.agg(count("*").alias("product_versions"))
    lines_with_offers = with_surrogate_keys(
        lines, dimensions, how, specialofferid=keys.SPECIAL_OFFER
    )
    return lookup(
        lines_with_offers,
        version_counts,
        {"productid": keys.PRODUCT.natural},
        how,
        skewed=True,
    )


def find_hot_order_keys(staged: TableReader) -> HotKeys:
    """Find orders with enough lines to skew the header join and require salting."""
    return HotKeys.of(staged(LINES.name), "salesorderid", LINES.key)


def order(staged: TableReader, dimensions: TableReader) -> DataFrame:
    """Build the order fact: one row per order line and product version, with header amounts repeated on each row.

    Lines with any failed lookup are dropped, which excludes online and unshipped orders. ``complete_order``
    retains these lines, and ``dropped_lines`` reports why they were dropped.
    """
    headers = add_header_keys(
        staged("salesorderheader").drop("rowguid", "modifieddate"), dimensions
    )
    joined = find_hot_order_keys(staged).lookup(
        add_line_keys(staged("salesorderdetail"), dimensions), headers
    )
    lines = joined.select(
        surrogate_key("salesorderid", "salesorderdetailid").alias("sales_order_id"),
        col("salesorderid").alias("nk_sales_order"),
        col("salesorderdetailid").alias("nk_sales_order_detail"),
        *alias_staging_columns("revision_number"),
        *HEADER_DATES.values(),
        *alias_staging_columns(
            "status", "onlineorderflag", "purchaseordernumber", "accountnumber"
        ),
        "customer_id",
        "sales_person_id",
        "sales_territory_id",
        *alias_staging_columns("bill_to_address_id", "ship_to_address_id"),
        "ship_method_id",
        *alias_staging_columns("credit_card_id", "credit_card_approval_code"),
        "currency_rate_id",
        *alias_staging_columns("sub_total"),
        col("taxamt").alias("tax_amount"),
        *alias_staging_columns(
            "freight", "total_due", "comment", "carrier_tracking_number", "order_qty"
        ),
        "product_id",
        "special_offer_id",
        *alias_staging_columns("unit_price", "unit_price_discount", "modified_date"),
        "product_versions",
    )
    # A line's rows are identical across product versions, so defer the explode until after the last shuffle.
    copy_index = explode(sequence(lit(1), "product_versions"))
    return lines.withColumn("copy", copy_index).drop("copy", "product_versions")


def order_summary(staged: TableReader, dimensions: TableReader) -> DataFrame:
    """Return the number of ``lines``, ``fact_rows`` and ``units`` that each order contributes to the order fact.

    Lines are aggregated before the header join, so only one row per order is shuffled and joined.
    """
    order_totals = (
        add_line_keys(staged("salesorderdetail"), dimensions)
        .groupBy("salesorderid")
        .agg(
            count("*").alias("lines"),
            F.sum("product_versions").alias("fact_rows"),
            F.sum("orderqty").alias("units"),
        )
    )
    return (
        order_totals.join(
            add_header_keys(staged("salesorderheader"), dimensions), "salesorderid"
        )
        .withColumnsRenamed({"salesorderid": "nk_sales_order", "totaldue": "total_due"})
        .select(*ORDER_COLUMNS, "lines", "fact_rows", "units")
    )


def complete_order(staged: TableReader, dimensions: TableReader) -> DataFrame:
    """Return all lines that have a header, with line amounts. Time of day is ignored and failed lookups yield null."""
    truncated_dates = {
        name: to_date(name).cast("timestamp_ntz") for name in HEADER_DATES
    }
    headers = add_header_keys(
        staged("salesorderheader").withColumns(truncated_dates), dimensions, "left"
    )
    return (
        find_hot_order_keys(staged)
        .lookup(add_line_keys(staged("salesorderdetail"), dimensions, "left"), headers)
        .select(
            col("salesorderid").alias("nk_sales_order"),
            col("salesorderdetailid").alias("nk_sales_order_detail"),
            *HEADER_DATES.values(),
            "customer_id",
            "sales_person_id",
            "sales_territory_id",
            "ship_method_id",
            "currency_rate_id",
            "product_id",
            "special_offer_id",
            *alias_staging_columns("order_qty"),
            line_amount().alias("line_amount"),
        )
    )


def dropped_lines(staged: TableReader, dimensions: TableReader) -> DataFrame:
    """Summarize all order lines by the first failed lookup that excludes them from ``order``, or 'kept' if none."""
    headers = add_header_keys(
        staged("salesorderheader").withColumn("has_header", lit(True)),
        dimensions,
        "left",
    )
    lines = find_hot_order_keys(staged).lookup(
        add_line_keys(staged("salesorderdetail"), dimensions, "left"), headers, "left"
    )
    reasons = [when(isnull(column), reason) for reason, column in _DROP_REASONS.items()]
    return lines.groupBy(coalesce(*reasons, lit("kept")).alias("outcome")).agg(
        count("*").alias("line_count"),
        count_distinct("salesorderid").alias("order_count"),
        F.sum(line_amount()).alias("line_amount"),
    )


def order_reason(staged: TableReader, dimensions: TableReader) -> DataFrame:
    """Build one fact row per order and reason. The surrogate key uses only the order ID, so it is not unique."""
    orders = staged("salesorderheader").select("salesorderid", "orderdate")
    orders = with_date_keys(orders, dimensions, "inner", orderdate="order_date")
    order_reasons = with_surrogate_keys(
        staged("salesorderheadersalesreason"),
        dimensions,
        "inner",
        salesreasonid=keys.SALES_REASON,
    )
    return lookup(order_reasons, orders, "salesorderid").select(
        surrogate_key("salesorderid").alias("sales_order_reason_id"),
        col("salesorderid").alias("nk_sales_order"),
        "sales_reason_id",
        "order_date",
        *alias_staging_columns("modified_date"),
    )


def sales_quota_history(staged: TableReader, dimensions: TableReader) -> DataFrame:
    """Build the quota history fact. All quotas are retained, with null salesperson and date keys where unmatched."""
    quotas = with_date_keys(
        staged("salespersonquotahistory"), dimensions, "left", quotadate="quota_date"
    )
    return with_surrogate_keys(
        quotas, dimensions, "left", businessentityid=keys.SALES_PERSON
    ).select(
        surrogate_key("rowguid").alias("sales_quota_history_id"),
        col("rowguid").alias("nk_sales_quota_history"),
        "sales_person_id",
        "quota_date",
        *alias_staging_columns("sales_quota", "modified_date"),
    )


def sales_territory_history(staged: TableReader, dimensions: TableReader) -> DataFrame:
    """Build the territory assignment fact. Salesperson, territory and start date must match; end date is optional."""
    assignments = with_date_keys(
        staged("salesterritoryhistory"), dimensions, "inner", startdate="start_date"
    )
    assignments = with_date_keys(assignments, dimensions, "left", enddate="end_date")
    assignments = with_surrogate_keys(
        assignments,
        dimensions,
        "inner",
        territoryid=keys.TERRITORY,
        businessentityid=keys.SALES_PERSON,
    )
    return assignments.select(
        surrogate_key("rowguid").alias("sales_territory_history_id"),
        col("rowguid").alias("nk_sales_territory_history"),
        "sales_person_id",
        "sales_territory_id",
        "start_date",
        "end_date",
        *alias_staging_columns("modified_date"),
    )
