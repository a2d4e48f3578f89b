"""Tests for the star schema and reports, using datasets small enough to verify by hand."""

from datetime import date, datetime

import pytest

from salesmart.clock import CUTOVER_DAY, YEAR_END_RUN
from salesmart.reports import sales
from salesmart.sources.extracts import ExtractSource
from salesmart.warehouse import facts
from salesmart.warehouse.build import merge_changed_orders, open_versions
from salesmart.warehouse.calendar import (
    CALENDAR_TABLE,
    COVERAGE_TABLE,
    CalendarOptions,
    update_calendar,
    write_seed,
)
from salesmart.warehouse.dimensions import product_from_deliveries
from salesmart.warehouse.models import MODELS, WAREHOUSE_TABLES, StagingView
from tests.support import rows


def make_staging_view(shop):
    source = shop.extracts()
    return StagingView(
        shop.spark,
        source.current,
        YEAR_END_RUN,
        product_from_deliveries(source.versions("product")),
    )


def get_order_summary(view):
    return sales.summarize_orders(view.table("fact_order"))


def test_model_dependencies_are_declared_and_built_first(shop):
    view = make_staging_view(shop)
    for name, model in MODELS.items():
        accessed = set()
        model.query(
            view.staged,
            lambda table, accessed=accessed: accessed.add(table) or view.keys(table),
        )
        assert (
            accessed
            == set(model.reads)
            <= set(WAREHOUSE_TABLES[: WAREHOUSE_TABLES.index(name)])
        )


def test_order_total_is_counted_per_line_unless_deduplicated(shop):
    shop.order(1, products=(1, 1, 1), totaldue=100)
    view = make_staging_view(shop)
    for orders, expected in (
        (get_order_summary(view), (300, 3)),
        (sales.count_orders_once(get_order_summary(view)), (100, 1)),
    ):
        assert rows(
            sales.monthly_growth(orders, view.table), "total_revenue", "total_orders"
        ) == [expected]


def test_failed_lookups_drop_lines_from_standard_fact_only(shop):
    shop.order(1)
    shop.order(2, shipdate=None, salespersonid=None)
    shop.order(3, salespersonid=None)
    shop.order(4, orderdate=datetime(2024, 1, 1, 9))
    shop.order(5, products=(99,))
    shop.add("salesorderdetail", salesorderid=6)
    view = make_staging_view(shop)
    assert rows(view.table("fact_order"), "nk_sales_order") == [(1,)]
    assert (
        rows(facts.complete_order(view.staged, view.keys), "order_date")
        == [(20240101,)] * 5
    )
    outcomes = [
        outcome
        for (outcome,) in rows(facts.dropped_lines(view.staged, view.keys), "outcome")
    ]
    assert outcomes == [
        "kept",
        "no_header",
        "order_date",
        "product",
        "sales_person",
        "ship_date",
    ]


def test_product_versions_fan_out_fact_rows_unless_filtered_to_current(shop):
    shop.product(1, date(2024, 2, 1), standardcost=2)
    shop.order(1)
    view = make_staging_view(shop)
    assert rows(
        sales.monthly_growth(get_order_summary(view), view.table),
        "total_revenue",
        "total_orders",
    ) == [(2, 1)]
    assert rows(
        sales.top_products(view.table("fact_order"), view.table), "total_units_sold"
    ) == [(4,)]
    assert rows(facts.order_summary(view.staged, view.keys).drop("units")) == rows(
        get_order_summary(view)
    )
    assert facts.order(view.staged, open_versions(view.keys)).count() == 1


def test_monthly_growth_uses_previous_month_with_sales_and_sorts_newest_first(shop):
    for month, total in ((1, 100), (3, 150), (4, 0), (5, 20), (6, None)):
        shop.order(month, orderdate=datetime(2024, month, 1), totaldue=total)
    view = make_staging_view(shop)
    report = (
        sales.monthly_growth(get_order_summary(view), view.table)
        .select("month_actual", "revenue_growth_pct")
        .collect()
    )
    assert report == [(6, None), (5, None), (4, -100), (3, 50), (1, None)]


def test_top_customers_ranks_nulls_first_and_treats_null_name_parts_as_empty(shop):
    shop.add(
        "person", businessentityid=2, firstname="Ann", middlename=None, lastname="Lee"
    )
    for customer_id, (person_id, total) in enumerate(
        ((None, None), (2, 50), (2, 50), (1, 10)), start=2
    ):
        shop.add("salescustomer", customerid=customer_id, personid=person_id)
        shop.order(customer_id, customerid=customer_id, totaldue=total)
    view = make_staging_view(shop)
    report = (
        sales.top_customers(get_order_summary(view), view.table)
        .select("customer_rank", "customer_name")
        .collect()
    )
    assert report == [(1, "  "), (2, "Ann  Lee"), (2, "Ann  Lee"), (4, "x x x")]


def test_sales_rank_includes_products_outside_top_ten(shop):
    for product_id in range(2, 13):
        shop.product(product_id)
        shop.order(
            product_id,
            products=(product_id,),
            totaldue=product_id,
            orderqty=9 if product_id == 2 else 1,
        )
    view = make_staging_view(shop)
    report = (
        sales.top_products(view.table("fact_order"), view.table)
        .select("revenue_rank", "sales_rank")
        .collect()
    )
    assert report == [(rank, 2) for rank in range(1, 11)]


def test_salesperson_without_employee_record_has_null_name(shop):
    shop.add("person", businessentityid=2)
    shop.add("salesperson", businessentityid=2)
    dim_sales_person = make_staging_view(shop).table("dim_sales_person")
    assert rows(dim_sales_person, "nk_sales_person", "first_name", "bonus") == [
        (1, "x", 1),
        (2, None, 1),
    ]


@pytest.mark.usefixtures("many_partitions")
def test_merge_changed_orders_matches_full_rebuild(spark, awkward_extracts, store):
    source = ExtractSource(spark, awkward_extracts)
    view = StagingView(spark, source.current, YEAR_END_RUN)
    cutover_fact = MODELS["fact_order"].rows(
        lambda name: source.state_on(name, CUTOVER_DAY), view.keys, YEAR_END_RUN
    )
    store.replace("fact_order", cutover_fact, key="nk_sales_order")
    order_ids = source.raw("salesorderdetail").select("salesorderid")

    changes = merge_changed_orders(
        view.staged, view.keys, store, order_ids, YEAR_END_RUN
    )
    assert set(rows(changes, "change_type")) == {("insert",), ("update",), ("delete",)}
    assert merge_changed_orders(
        view.staged, view.keys, store, order_ids, YEAR_END_RUN
    ).isEmpty()
    assert rows(store.read("fact_order")) == rows(view.table("fact_order"))


def test_seeded_calendar_is_not_extended_by_default_and_reports_gaps(
    spark, shop, store
):
    shop.order(1, shipdate=datetime(2026, 3, 5, 9))
    read_staged = shop.extracts().current
    seed = write_seed(spark, date(2024, 1, 1), date(2024, 1, 31))
    steps = [
        (CalendarOptions(seed), 31),
        (CalendarOptions(), 31),
        (CalendarOptions(extend=True), 31 + 365),
    ]
    for step, (options, expected_days) in enumerate(steps):
        update_calendar(read_staged, store, options, initial=not step)
        assert store.size(CALENDAR_TABLE) == expected_days
        gaps = rows(store.read(COVERAGE_TABLE).filter("uncovered_rows > 0"))
        assert gaps == [
            ("salesorderheader", "shipdate", 2026, 1, 1, bool(options.extend))
        ]
