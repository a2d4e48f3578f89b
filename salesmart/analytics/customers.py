"""Customer analytics: spend ranking, cohort retention, income bands and account groups."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    isnotnull,
    posexplode,
    to_date,
    trim,
    when,
    year,
)

from salesmart.analytics.orders import UNKNOWN
from salesmart.functions.dates import month_index, month_start
from salesmart.functions.money import TOTAL_TYPE, safe_divide, total
from salesmart.functions.text import ascii_lower
from salesmart.functions.xml import extract_child_text
from salesmart.operators.components import find_component_roots
from salesmart.operators.joins import lookup, semi_join
from salesmart.operators.ranking import rank_all
from salesmart.scratch import materialize
from salesmart.sources.tables import TableReader


def spend_ranking(staged: TableReader) -> DataFrame:
    """Rank customers by total spend, with a running total in rank order."""
    customers = (
        staged("salesorderheader")
        .groupBy("customerid")
        .agg(
            count("*").alias("total_orders"),
            total("totaldue").alias("total_spent"),
            to_date(F.min("orderdate")).alias("first_order"),
            to_date(F.max("orderdate")).alias("last_order"),
        )
    )
    ranked = rank_all(
        customers, "total_spent", "customer_rank", running_total="cumulative_spent"
    )
    return ranked.withColumn(
        "cumulative_spent", col("cumulative_spent").cast(TOTAL_TYPE)
    )


def cohort_retention(staged: TableReader) -> DataFrame:
    """Compute monthly retention and revenue for customer cohorts defined by first order month."""
    active_months = (
        staged("salesorderheader")
        .groupBy("customerid", month_start("orderdate").alias("month"))
        .agg(F.sum("totaldue").alias("due"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customerid"))
        )
    )
    months_since = (month_index("month") - month_index("cohort_month")).alias(
        "months_since"
    )
    cohort_activity = active_months.groupBy("cohort_month", months_since).agg(
        count("*").alias("active_customers"), total("due").alias("revenue")
    )
    # The whole cohort is active in its first month, so the maximum active count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohort_activity.select(
        "cohort_month",
        "months_since",
        "active_customers",
        cohort_size.alias("cohort_size"),
        safe_divide(col("active_customers"), cohort_size).alias("retention"),
        "revenue",
    )


def by_income_band(staged: TableReader) -> DataFrame:
    """Aggregate yearly customers, orders and revenue by the income band in the customer's demographics."""
    per_customer = (
        staged("salesorderheader")
        .groupBy("customerid", year("orderdate").alias("order_year"))
        .agg(count("*").alias("orders"), F.sum("totaldue").alias("due"))
    )
    buyers = semi_join(staged("salescustomer"), per_customer.select("customerid"))
    people = semi_join(
        staged("person"),
        buyers.select(col("personid").alias("businessentityid")).distinct(),
    )
    bands = people.select(
        "businessentityid",
        extract_child_text("demographics", "IncomeBand").alias("band"),
    )
    accounts = lookup(
        staged("salescustomer"), bands, {"personid": "businessentityid"}, skewed=True
    )
    band = ascii_lower(trim("band"))
    return (
        lookup(per_customer, accounts, "customerid", "left")
        .groupBy(
            when(band != "", band).otherwise(UNKNOWN).alias("income_band"), "order_year"
        )
        .agg(
            count("*").alias("customers"),
            F.sum("orders").alias("order_count"),
            total("due").alias("revenue"),
        )
    )


def account_groups(staged: TableReader) -> DataFrame:
    """Assign accounts to buying groups: the connected components formed by a shared person, store or credit card.

    Each account gets an edge only to the lowest customer ID sharing each identifier. This keeps the edge count
    linear rather than quadratic when many accounts share one, such as a credit card.
    """
    accounts = staged("salescustomer")
    per_card = materialize(
        staged("salesorderheader")
        .groupBy("customerid", "creditcardid")
        .agg(F.sum("totaldue").alias("due"))
    )
    cards = semi_join(
        per_card.select("customerid", "creditcardid"), accounts.select("customerid")
    )
    shared_ids = (
        accounts.select("customerid", "personid", "storeid")
        .unionByName(cards, allowMissingColumns=True)
        .select(
            "customerid",
            posexplode(array("personid", "storeid", "creditcardid")).alias(
                "kind", "id"
            ),
        )
        .filter(isnotnull("id"))
    )
    min_customer_ids = shared_ids.groupBy("kind", "id").agg(
        F.min("customerid").alias("first_holder")
    )
    edges = lookup(shared_ids, min_customer_ids, ["kind", "id"], skewed=True)
    roots = find_component_roots(edges, "customerid", "first_holder")

    members = lookup(
        accounts.select("customerid"), roots, {"customerid": "node"}, "left"
    ).select("customerid", coalesce("root", "customerid").alias("group_id"))
    spend = per_card.groupBy("customerid").agg(F.sum("due").alias("due"))
    group_totals = (
        members.join(spend, "customerid", "left")
        .groupBy("group_id")
        .agg(count("*").alias("group_size"), total("due").alias("group_spent"))
    )
    return lookup(members, group_totals, "group_id", skewed=True)
