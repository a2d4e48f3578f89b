"""Tests for the output size and shuffle volume of a pipeline run."""

from pathlib import Path

from salesmart.reports.sales import summarize_orders
from tests.support import rows


def test_hashed_keys_are_compressed_on_disk(spark, store):
    store.replace(
        "t", spark.range(50_000, numPartitions=1).selectExpr("md5(string(id)) AS key")
    )
    assert (
        sum(path.stat().st_size for path in Path(store.root).rglob("*.parquet"))
        < 50_000 * 20
    )


def test_summarize_orders_avoids_line_level_shuffle(table):
    lines = [(1, line_id) for line_id in (-1, 0, 0, 63, 63, 64, 2**40, None)] + [
        (2, None),
        (3, 0),
    ]
    fact = table(
        "nk_sales_order bigint, nk_sales_order_detail bigint, order_date int, customer_id string, "
        "sales_person_id string, total_due int",
        *[(*line, 20240101, "c", None, 5) for line in lines],
    )
    orders = summarize_orders(fact)
    plan = orders._jdf.queryExecution().executedPlan().toString().splitlines()
    assert [
        node for node in plan if "Exchange" in node and "nk_sales_order_detail" in node
    ] == []
    assert rows(orders, "nk_sales_order", "lines", "fact_rows") == [
        (1, 5, 8),
        (2, 0, 1),
        (3, 1, 1),
    ]
