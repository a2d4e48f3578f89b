"""Tests for each analytics job and data quality check against hand-calculated results on synthetic data."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from decimal import Decimal

import pytest
from pytest import approx

from salesmart.cli import jobs
from tests.shop import Shop
from tests.support import rows

JAN = date(2023, 1, 1)
FEB = date(2023, 2, 1)
APR = date(2023, 4, 1)
NEXT_JAN = date(2024, 1, 1)
HEADER = "salesorderheader"
LINE = "salesorderdetail"
POSTING = "salesterritoryhistory"
QUOTA = "salespersonquotahistory"


def make_datetime(month, day, year=2023):
    return datetime(year, month, day)


def populate_sample_orders(shop):
    """Add five orders for three customers. Every line has a unit price of 10, and order 2 has a 10% discount."""
    shop.add("salesterritory", territoryid=2, countryregioncode=None)
    shop.add(
        "currencyrate",
        currencyrateid=2,
        tocurrencycode="EUR",
        averagerate=Decimal("1.5"),
    )
    shop.add(
        "specialoffer",
        specialofferid=2,
        startdate=make_datetime(1, 1),
        enddate=make_datetime(1, 19),
        minqty=2,
        maxqty=None,
    )
    shop.add("specialofferproduct", specialofferid=2)
    shop.add(
        "person",
        businessentityid=2,
        demographics="<Survey><IncomeBand> High </IncomeBand></Survey>",
    )
    shop.add("employee", businessentityid=2, organizationnode="/1/4/")
    shop.add("employee", businessentityid=3, organizationnode="/")
    shop.add("salescustomer", customerid=2, personid=2)
    shop.add("salescustomer", customerid=3, personid=None, storeid=None)
    shop.add("salescustomer", customerid=4, personid=2, storeid=None)
    shop.add("salesstore", businessentityid=2, name="idle")
    shop.product(2, date(2022, 12, 1), name="old", standardcost=4)
    shop.product(2, date(2023, 1, 20), name="bell", standardcost=6)
    shop.add("salesreason", salesreasonid=2)
    shop.add("salesreason", salesreasonid=3, reasontype=None)
    for reason_id in (1, 2, 3):
        shop.add("salesorderheadersalesreason", salesorderid=2, salesreasonid=reason_id)
    shop.add(QUOTA, businessentityid=1, quotadate=make_datetime(1, 1), salesquota=999)
    shop.add(QUOTA, businessentityid=1, quotadate=make_datetime(2, 1), salesquota=200)
    shop.add(QUOTA, businessentityid=2, quotadate=make_datetime(1, 1), salesquota=0)
    shop.tables[POSTING].clear()
    shop.add(POSTING, rowguid="a", startdate=make_datetime(1, 1), enddate=None)
    shop.add(
        POSTING,
        rowguid="b",
        startdate=make_datetime(1, 15),
        enddate=make_datetime(1, 20),
        territoryid=2,
    )

    columns = "orderdate duedate shipdate customerid salespersonid territoryid currencyrateid totaldue".split()
    for order_id, (values, quantities) in enumerate(
        [
            (
                (
                    make_datetime(1, 10),
                    make_datetime(1, 15),
                    make_datetime(1, 12),
                    1,
                    1,
                    1,
                    2,
                    100,
                ),
                {1: 1, 2: 2},
            ),
            (
                (
                    make_datetime(1, 20),
                    make_datetime(1, 25),
                    make_datetime(1, 28),
                    2,
                    1,
                    1,
                    2,
                    300,
                ),
                {1: 5, 2: 1},
            ),
            (
                (
                    make_datetime(2, 5),
                    make_datetime(2, 9),
                    make_datetime(2, 4),
                    1,
                    2,
                    2,
                    None,
                    200,
                ),
                {1: 1, 2: 1},
            ),
            (
                (
                    make_datetime(4, 1),
                    make_datetime(4, 5),
                    make_datetime(4, 2),
                    3,
                    None,
                    None,
                    None,
                    None,
                ),
                {1: 2},
            ),
            (
                (
                    make_datetime(1, 1, 2024),
                    make_datetime(1, 2, 2024),
                    None,
                    3,
                    None,
                    None,
                    9,
                    100,
                ),
                {},
            ),
        ],
        start=1,
    ):
        header = dict(zip(columns, values, strict=True)) | {
            "salesorderid": order_id,
            "creditcardid": None,
        }
        shop.add(HEADER, **header)
        for product_id, quantity in quantities.items():
            discount_fields = (
                {"specialofferid": 2, "unitpricediscount": Decimal("0.1")}
                if order_id == 2
                else {}
            )
            ids = {
                "salesorderid": order_id,
                "salesorderdetailid": product_id,
                "productid": product_id,
            }
            shop.add(LINE, orderqty=quantity, unitprice=10, **ids, **discount_fields)
    shop.add(HEADER, date(2024, 1, 4), status=6, **header)


EXPECTED_ANALYSES = {
    "monthly_sales_per_order": [
        (2023, 1, 2, 2, 400, 200, 400, None, None),
        (2023, 2, 1, 1, 200, 200, 600, -50, None),
        (2023, 4, 1, 1, 0, 0, 600, None, None),
        (2024, 1, 1, 1, 100, 100, 100, None, -75),
    ],
    "territory_sales_rollup": [
        (2023, "all", None, None, None, 3, 2, 600),
        (2023, "country", "x", "unknown", None, 1, 1, 200),
        (2023, "country", "x", "x", None, 2, 2, 400),
        (2023, "group", "x", None, None, 3, 2, 600),
        (2023, "territory", "x", "unknown", 2, 1, 1, 200),
        (2023, "territory", "x", "x", 1, 2, 2, 400),
    ],
    "sales_by_currency": [
        ("EUR", JAN, 2, 400, 600),
        ("none", FEB, 1, 200, None),
        ("none", APR, 1, None, None),
        ("none", NEXT_JAN, 1, 100, None),
    ],
    "sales_by_reason": [
        ("unknown", 2023, 1, 300, approx(100)),
        ("x", 2023, 1, 300, approx(200)),
    ],
    "shipping_lead_times": [
        (1, JAN, 2, 2, 1, 5, 2, 8),
        (1, FEB, 1, 0, 0, None, None, None),
        (1, APR, 1, 1, 0, 1, 1, 1),
        (1, NEXT_JAN, 1, 0, 0, None, None, None),
    ],
    "open_order_backlog": [
        (date(2024, 1, day), 1, 100, overdue)
        for day, overdue in ((1, 0), (2, 0), (3, 1))
    ],
    "customer_spend_ranking": [
        (1, 2, 300, date(2023, 1, 10), date(2023, 2, 5), 1, 600),
        (2, 1, 300, date(2023, 1, 20), date(2023, 1, 20), 1, 600),
        (3, 2, 100, APR, NEXT_JAN, 3, 700),
    ],
    "customer_cohort_retention": [
        (JAN, 0, 2, 2, 1, 400),
        (JAN, 1, 1, 2, 0.5, 200),
        (APR, 0, 1, 1, 1, 0),
        (APR, 9, 1, 1, 1, 100),
    ],
    "sales_by_income_band": [
        ("high", 2023, 1, 1, 300),
        ("unknown", 2023, 2, 3, 300),
        ("unknown", 2024, 1, 1, 100),
    ],
    "customer_account_groups": [
        (1, 1, 3, 600),
        (2, 1, 3, 600),
        (3, 3, 1, 100),
        (4, 1, 3, 600),
    ],
    "top_products_by_territory": [
        (1, 2023, 1, "x", 55, 6, 1, 1),
        (1, 2023, 2, "bell", 29, 3, 2, 2),
        (2, 2023, 1, "x", 10, 1, 1, 1),
        (2, 2023, 2, "bell", 10, 1, 1, 1),
    ],
    "product_monthly_growth": [
        (1, JAN, 2, 55, None, None),
        (1, FEB, 1, 10, JAN, approx(-4500 / 55)),
        (1, APR, 1, 20, FEB, 100),
        (2, JAN, 2, 29, None, None),
        (2, FEB, 1, 10, JAN, approx(-1900 / 29)),
    ],
    "product_margin_as_of": [(1, 2023, 9, 85, 9, 76), (2, 2023, 4, 39, 18, 21)],
    "special_offer_performance": [(1, 5, 2, 70, 0, 5, 2, 0), (2, 2, 1, 60, 6, 2, 1, 1)],
    "products_bought_together": [(1, 2, 3, 4, 3, 1)],
    "cart_product_conversion": [(2, JAN, 1, 6, 3, 0.5)],
    "salesperson_quota_attainment": [
        (1, JAN, 200, 2, 400, 200, 1),
        (1, NEXT_JAN, 1, 0, 0, 0, 1),
        (2, JAN, 0, 1, 200, None, 2),
    ],
    "territory_posting_sales": [("a", 1, 1, 1, 100, 0), ("b", 1, 2, 1, 300, 1)],
    "org_sales_rollup": [(2, 2, 1, 1, 200, 200), (3, 0, 2, 1, 200, 0)],
    "store_sales_summary": [
        (1, "x", 2, 3, 600, 2, date(2023, 2, 5)),
        (2, "idle", 0, 0, 0, 0, None),
    ],
    "approx_distinct_customers": [
        *[("2023", 4, 3), ("2023-01", 2, 2), ("2023-02", 1, 1), ("2023-04", 1, 1)],
        *[("2024", 1, 1), ("2024-01", 1, 1), ("all", 5, 3)],
    ],
    "approx_order_value_quantiles": [
        (1, 2023, 2, 100, 300, 300),
        (2, 2023, 1, 200, 200, 200),
    ],
    "approx_best_sellers": [(1, 4, 7), (2, 3, 7)],
}


def populate_quality_violations(shop):
    """Add at least one violation for each check, along with boundary values that should pass."""
    shop.add(
        "person",
        businessentityid=2,
        firstname=None,
        lastname="",
        persontype="em",
        title="123456789",
    )
    shop.add(
        "employee",
        businessentityid=2,
        gender="x",
        birthdate=date(2007, 1, 2),
        hiredate=date(2025, 1, 2),
    )
    shop.add(
        "salesstore", businessentityid=2, salespersonid=None, demographics="<open>"
    )
    shop.product(2, listprice=-1)
    shop.product(2, date(2024, 2, 1), weight=0, data_date=date(2024, 2, 2))
    shop.order(1, totaldue=Decimal("3.01"))
    shop.order(
        2, totaldue=Decimal("3.0101"), shipdate=make_datetime(12, 31), customerid=7
    )
    shop.add(LINE, salesorderid=3, salesorderdetailid=0, data_date=date(2024, 1, 2))
    shop.tables[LINE].append(shop.tables[LINE][0])
    shop.add(POSTING, rowguid="a", startdate=make_datetime(1, 5, 2024), enddate=None)
    shop.add(POSTING, rowguid="b", startdate=make_datetime(3, 1, 2024), enddate=None)


EXPECTED_FINDINGS = {
    "check_required_columns": [("person", "firstname", "2")],
    "check_numeric_ranges": [("product", "weight", "2", 0)],
    "check_code_lists": [("employee", "gender", 2, "x")],
    "check_date_order": [
        (HEADER, "shipdate", "2", make_datetime(1, 1, 2024), make_datetime(12, 31))
    ],
    "check_employee_dates": [(2, "birthdate", date(2007, 1, 2), "too_late")],
    "check_text_formats": [
        ("person", "title", "2", "length", 9),
        ("salesstore", "demographics", "2", "xml", 6),
        (POSTING, "rowguid", "a", "uuid", 1),
        (POSTING, "rowguid", "b", "uuid", 1),
    ],
    "check_primary_keys": [("product", "2", 2, 2, False), (LINE, "1|0", 2, 1, False)],
    "check_foreign_keys": [
        (LINE, HEADER, "3-0", "3"),
        (HEADER, "salescustomer", "2", "7"),
    ],
    "incremental_drift_audit": [
        ("product", "2", "different", datetime(2024, 2, 1, 9), datetime(2024, 1, 1, 9)),
        (LINE, "3-0", "missing", datetime(2024, 1, 1, 9), None),
    ],
    "order_total_reconciliation": [
        (2, "total", 1, 1, 1, Decimal("3.0101")),
        (3, "no_header", 1, 1, None, None),
    ],
    "territory_history_conflicts": [
        ("a", 1, date(2024, 1, 5), NEXT_JAN, "gap", 3),
        ("b", 1, date(2024, 3, 1), None, "overlap", 0),
    ],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run jobs concurrently and yield their futures by name. On data this small, one job leaves most cores idle."""

    def run_job(name, extracts_dir):
        result_df = jobs()[name](spark, extracts_dir)
        return rows(
            result_df.filter("open_orders > 0")
            if name == "open_order_backlog"
            else result_df
        )

    futures = {}
    with ThreadPoolExecutor(5) as pool:
        for populate, names in (
            (populate_sample_orders, EXPECTED_ANALYSES),
            (populate_quality_violations, EXPECTED_FINDINGS),
        ):
            shop = Shop(spark, tmp_path_factory.mktemp("shop"))
            populate(shop)
            header = "shoppingcartitemid,shoppingcartid,productid,quantity"
            cart = {
                "record_id": 1,
                "data_date": JAN,
                "header_line": header,
                "record_text": "1,a,2,6",
            }
            shop.tables["shoppingcartitem"] = [cart]
            extracts_dir = shop.extracts().folder
            futures |= {
                name: pool.submit(run_job, name, extracts_dir) for name in names
            }
        yield futures


@pytest.mark.parametrize("name", [*EXPECTED_ANALYSES, *EXPECTED_FINDINGS])
def test_job_matches_hand_calculated_result(results, name):
    assert results[name].result() == (EXPECTED_ANALYSES | EXPECTED_FINDINGS)[name]
