"""Sales performance analytics for salespeople, managers and stores."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    isnotnull,
    lit,
    regexp_count,
    sequence,
    struct,
    to_date,
    when,
    zeroifnull,
)

from salesmart.functions.dates import quarter_start
from salesmart.functions.money import coalesce_zero, safe_divide, total
from salesmart.operators.intervals import max_priority_per_day
from salesmart.operators.joins import lookup
from salesmart.operators.ranking import rank_all
from salesmart.operators.versions import latest
from salesmart.scratch import materialize
from salesmart.sources.tables import TableReader

# Materialized path of a node in the organization hierarchy, such as /1/4/2/. The root is /.
_NODE_PATH = r"\A/(?:[0-9]++/)*+\z"


def quota_attainment(staged: TableReader) -> DataFrame:
    """Compare each salesperson's quarterly sales with their latest quota in that quarter, ranking by sales within it."""
    keys = ["businessentityid", "quarter_start"]
    quotas = staged("salespersonquotahistory").dropna(
        subset=["businessentityid", "quotadate", "salesquota"]
    )
    quotas = latest(
        quotas.withColumn(keys[1], quarter_start("quotadate")),
        keys,
        "quotadate",
        "modifieddate",
        "rowguid",
    )
    sales = _aggregate_sales_by(
        staged, quarter_start("orderdate").alias("quarter_start")
    )
    quota = col("salesquota")
    total_sales = coalesce_zero("sales")
    attainment = quotas.join(sales, keys, "left").select(
        *keys,
        quota.alias("quota"),
        zeroifnull("orders").alias("order_count"),
        total_sales.alias("total_sales"),
        when(quota > 0, safe_divide(total_sales * 100, quota)).alias("attainment_pct"),
    )
    return rank_all(attainment, "total_sales", "sales_rank", group=["quarter_start"])


def territory_assignment_sales(staged: TableReader) -> DataFrame:
    """Aggregate the salesperson's orders and sales during each territory assignment.

    When assignments overlap, an order is attributed to the one with the latest start date.
    """
    assignments = staged("salesterritoryhistory").dropna(
        subset=["businessentityid", "startdate"]
    )
    intervals = assignments.select(
        "businessentityid",
        to_date("startdate").alias("first_day"),
        to_date("enddate").alias("last_day"),
        struct("startdate", "rowguid", "territoryid").alias("priority"),
    )
    sales = materialize(
        _aggregate_sales_by(
            staged, to_date("orderdate").alias("day"), col("territoryid")
        )
    )
    out_of_territory_orders = when(
        col("territoryid") != col("priority.territoryid"), col("orders")
    )
    attributed_sales = (
        lookup(
            sales,
            max_priority_per_day(sales, intervals, "businessentityid"),
            ["businessentityid", "day"],
        )
        .groupBy("priority.rowguid")
        .agg(
            F.sum("orders").alias("order_count"),
            total("sales").alias("total_sales"),
            F.sum(out_of_territory_orders).alias("orders_elsewhere"),
        )
    )
    all_assignments = assignments.select("rowguid", "businessentityid", "territoryid")
    return all_assignments.join(attributed_sales, "rowguid", "left").fillna(
        0, attributed_sales.columns
    )


def team_sales(staged: TableReader) -> DataFrame:
    """Compute each employee's own sales and the totals for their subtree of the organization hierarchy.

    A materialized path encodes all of a node's ancestors, so totals roll up without a recursive traversal.
    """
    node = col("organizationnode")
    employees = (
        staged("employee")
        .filter(node.rlike(_NODE_PATH))
        .select(
            "businessentityid",
            node,
            (regexp_count(node, lit("/")) - 1).alias("node_depth"),
        )
        .join(_aggregate_sales_by(staged), "businessentityid", "left")
    )
    employees = materialize(employees)
    team_totals = (
        employees.groupBy(node, "node_depth")
        .agg(
            count("*").alias("people"),
            F.sum("orders").alias("orders"),
            F.sum("sales").alias("sales"),
        )
        .withColumn("slashes", explode(sequence(lit(1), col("node_depth") + 1)))
        .groupBy(
            expr("concat(substring_index(organizationnode, '/', slashes), '/')").alias(
                "ancestor"
            )
        )
        .agg(
            F.sum("people").alias("team_size"),
            zeroifnull(F.sum("orders")).alias("team_orders"),
            total("sales").alias("team_sales"),
        )
    )
    return lookup(
        employees, team_totals, {"organizationnode": "ancestor"}, skewed=True
    ).select(
        "businessentityid",
        "node_depth",
        "team_size",
        "team_orders",
        "team_sales",
        coalesce_zero("sales").alias("own_sales"),
    )


def store_sales(staged: TableReader) -> DataFrame:
    """Aggregate each store's sales across its accounts, and count the orders taken by its assigned salesperson."""
    stores = staged("salesstore").select("businessentityid", "name", "salespersonid")
    stores = stores.toDF("storeid", "store_name", "own")
    accounts = staged("salescustomer").select("customerid", "storeid").dropna()
    per_salesperson = (
        staged("salesorderheader")
        .groupBy("customerid", "salespersonid")
        .agg(
            count("*").alias("orders"),
            F.sum("totaldue").alias("sales"),
            F.max("orderdate").alias("last"),
        )
    )
    store_totals = (
        lookup(
            per_salesperson,
            lookup(accounts, stores, "storeid", skewed=True),
            "customerid",
            skewed=True,
        )
        .groupBy("storeid")
        .agg(
            F.sum("orders").alias("order_count"),
            total("sales").alias("total_sales"),
            F.sum(when(col("salespersonid") == col("own"), col("orders"))).alias(
                "own_seller_orders"
            ),
            to_date(F.max("last")).alias("last_order"),
        )
    )
    account_counts = accounts.groupBy("storeid").agg(count("*").alias("accounts"))
    return (
        stores.drop("own")
        .join(account_counts, "storeid", "left")
        .join(store_totals, "storeid", "left")
        .fillna(0)
    )


def _aggregate_sales_by(staged: TableReader, *group_cols: Column) -> DataFrame:
    """Aggregate orders and sales by salesperson and ``group_cols``, excluding orders without a salesperson."""
    return (
        staged("salesorderheader")
        .filter(isnotnull("salespersonid"))
        .groupBy(col("salespersonid").alias("businessentityid"), *group_cols)
        .agg(count("*").alias("orders"), F.sum("totaldue").alias("sales"))
    )
