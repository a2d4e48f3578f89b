"""Tests for the data quality runner, plus XML-parsing jobs compared with plain Python reference implementations."""

import string
from collections import defaultdict

import pytest

from salesmart.analytics.jobs import sales_by_income_band
from salesmart.catalog import TABLES, TYPED_TABLES
from salesmart.quality.jobs import check_text_formats
from salesmart.quality.suite import foreign_key, not_null, primary_key, run_tests
from salesmart.sources.extracts import ASSIGNMENT_TABLES, ExtractSource
from salesmart.sql import prepend_ctes
from tests.support import run_duckdb, find_format_violation, sort_rows, parse_xml, rows


def test_counts_failures_for_each_test_type(table):
    tables = {
        "child": table(
            "id string, code string",
            ("1", "a"),
            ("1", "A"),
            ("1", "A"),
            (None, None),
            (None, "a "),
        ),
        "parent": table("code string", ("a",), ("a",), (None,), ("unused",)),
        "empty": table("code string"),
    }
    tests = [
        not_null("child", "id"),
        primary_key("child", "id"),
        foreign_key("child", "code", "parent"),
    ]
    tests += [not_null("empty", "code"), foreign_key("parent", "code", "empty")]
    assert rows(run_tests(tables.get, tests)) == [
        ("child", "code", "foreign_key", 3, False),
        ("child", "id", "not_null", 2, False),
        ("child", "id", "primary_key", 1, False),
        ("empty", "code", "not_null", 0, True),
        ("parent", "code", "foreign_key", 3, False),
    ]


@pytest.mark.parametrize("extracts", ["medium_extracts", "awkward_extracts"])
def test_text_format_check_matches_python_reference(spark, request, extracts):
    extracts_dir = request.getfixturevalue(extracts)
    expected = []
    for name in TYPED_TABLES:
        for row in (
            ExtractSource(spark, extracts_dir).current(name).toArrow().to_pylist()
        ):
            key = (
                row["rowguid"]
                if name in ASSIGNMENT_TABLES
                else "-".join(str(row[col]) for col in TABLES[name].key)
            )
            for field in TABLES[name].fields:
                if violation := find_format_violation(field, row[field.name]):
                    expected.append(
                        (name, field.name, key, violation, len(row[field.name]))
                    )
    assert {row[3] for row in expected} == {"length", "uuid", "xml"}
    assert rows(check_text_formats(spark, extracts_dir)) == sort_rows(expected)


@pytest.mark.parametrize("extracts", ["medium_extracts", "awkward_extracts"])
def test_sales_by_income_band_matches_python_reference(spark, request, extracts):
    extracts_dir = request.getfixturevalue(extracts)
    query = """SELECT demographics, year(orderdate), customerid, coalesce(totaldue, 0) FROM current_headers
               LEFT JOIN salescustomer USING (customerid) LEFT JOIN person ON businessentityid = personid"""
    groups = defaultdict(list)
    for demographics_xml, year, customer_id, due in run_duckdb(
        extracts_dir, prepend_ctes(query)
    ).fetchall():
        root = parse_xml(demographics_xml)
        band = "" if root is None else root.findtext("IncomeBand", "").strip(" ")
        band = band.translate(
            str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        )
        groups[band or "unknown", year].append((customer_id, due))
    expected = [
        (*key, len(dict(orders)), len(orders), sum(due for _, due in orders))
        for key, orders in groups.items()
    ]
    assert rows(sales_by_income_band(spark, extracts_dir)) == sort_rows(expected)
