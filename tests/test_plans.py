"""Tests for physical plan properties that only matter at scale and are not visible in query results."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from salesmart.cli import jobs
from salesmart.operators.joins import lookup
from salesmart.operators.salting import HotKeys
from salesmart.operators.upsert import upsert
from salesmart.operators.versions import latest
from salesmart.sources.extracts import ExtractSource
from salesmart.warehouse.jobs import current_view


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(autouse=True)
def nothing_is_small(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "2000",
        }
    )


def test_deduplication_limits_rows_before_shuffle_and_prunes_columns(
    spark, small_extracts
):
    plan_text = plan(
        ExtractSource(spark, small_extracts)
        .current("salesorderheader")
        .select("totaldue")
    )
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan_text)
    assert (
        "ReadSchema: struct<salesorderid:bigint,totaldue:decimal(19,4),data_date:date>"
        in plan_text
    )


@pytest.mark.parametrize("name", ["person", "salesorderdetail"])
def test_date_filter_is_pushed_down(spark, small_extracts, name):
    plan_text = plan(
        ExtractSource(spark, small_extracts).modified_on(name, date(2024, 9, 1))
    )
    assert (
        "GreaterThanOrEqual(modifieddate,2024-09-01T00:00), LessThan(modifieddate,2024-09-02T00:00)"
        in plan_text
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_is_optimized_between_aggregations_on_join_key(spark, configure, how):
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    numbers = spark.range(0, 60_000, numPartitions=8)
    lines = numbers.selectExpr(
        "if(id % 3 = 0, 0, id) AS order_id", "hash(id) AS amount"
    )
    headers = latest(
        numbers.selectExpr("id % 50000 AS order_id", "id AS version"),
        ["order_id"],
        "version",
    )
    totals = (
        lookup(lines, headers, "order_id", how, skewed=True)
        .groupBy("order_id")
        .agg(F.sum("amount"))
    )
    totals.collect()
    assert "skew=true" in plan(totals)


@pytest.mark.parametrize(
    "name",
    [
        "monthly_sales_growth",
        "fact_order_drop_audit",
        "top_products",
        "top_products_by_territory",
        "product_margin_as_of",
        "territory_posting_sales",
        "open_order_backlog",
        "org_sales_rollup",
        "products_bought_together",
        "check_foreign_keys",
        "approx_best_sellers",
    ],
)
def test_plans_avoid_nested_loop_joins_python_udfs_and_forced_broadcasts(
    spark, small_extracts, monkeypatch, name
):
    written, write = [], DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda self, path: written.append(self._df) or write(self, path),
    )
    plan_text = "".join(map(plan, [jobs()[name](spark, small_extracts), *written]))
    assert "salesorderheader" in plan_text or "salesorderdetail" in plan_text
    assert (
        re.findall("Cartesian|NestedLoop|EvalPython|BroadcastExchange", plan_text) == []
    )


def test_fact_order_pushes_filter_to_both_scans_and_scans_lines_once(
    spark, small_extracts
):
    text = plan(
        current_view(spark, small_extracts)
        .table("fact_order")
        .filter("nk_sales_order = 5")
    )
    scans = [
        line
        for line in text.splitlines()
        if re.search(r"FileScan.*salesorder(header|detail)\.parquet", line)
    ]
    assert len(scans) == 2 and all("EqualTo(salesorderid,5)" in scan for scan in scans)


def test_upsert_shuffles_only_its_inputs(spark):
    target, batch = (
        spark.range(size).selectExpr("id * 3 AS id", "id AS v", "id AS since")
        for size in (100, 10)
    )
    assert (
        plan(upsert(target, batch.drop("since"), ["id"])).count(
            "Exchange hashpartitioning"
        )
        == 5
    )


def test_null_join_keys_are_spread_across_partitions_and_never_match(
    spark, many_partitions
):
    orders = spark.range(8000).selectExpr("id", "IF(id % 4 = 0, id, NULL) AS seller")
    sellers = spark.range(8000).selectExpr(
        "IF(id % 2 = 0, id, xxhash64(id)) AS seller", "true AS found"
    )
    joined = lookup(orders, sellers, "seller", "left", spread_nulls_by=["id"])
    partitions = (
        joined.groupBy(spark_partition_id()).agg(count("*"), count("found")).collect()
    )
    assert (
        max(size for _, size, _ in partitions) < 1200
        and sum(matched for _, _, matched in partitions) == 2000
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_reduces_skew_and_matches_unsalted_join(
    spark, many_partitions, how
):
    lines = spark.range(600_000).selectExpr(
        "nullif(if(id % 3 = 0, 0, id DIV 4), 7) AS order_id", "id AS line"
    )
    headers = spark.range(149_000).selectExpr("id AS order_id", "id + 1 AS total")
    salted = HotKeys.of(lines, "order_id", ["line"]).lookup(lines, headers, how)
    partition_sizes = [
        row["count"] for row in salted.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 5

    checksum_aggs = [count("*"), F.sum(F.hash("order_id", "line", "total"))]
    assert (
        salted.agg(*checksum_aggs).first()
        == lines.join(headers, "order_id", how).agg(*checksum_aggs).first()
    )


def test_top_customers_avoids_global_sort(spark, small_extracts):
    plan_text = plan(jobs()["top_customers"](spark, small_extracts))
    assert "TakeOrderedAndProject(limit=10" in plan_text
    assert "Exchange SinglePartition" not in plan_text
