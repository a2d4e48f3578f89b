import hashlib
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from salesmart.catalog import CodeList, DateWindow
from salesmart.clock import RunClock
from salesmart.functions import dates, money
from salesmart.functions.keys import NULL_KEY_PLACEHOLDER, surrogate_key
from salesmart.functions.xml import extract_child_text
from tests.support import parse_xml


def values(df, expression):
    return df.select(expression).toArrow().column(0).to_pylist()


def test_data_date_rolls_over_at_local_midnight():
    assert RunClock(datetime(2024, 9, 1, 16, 59, 59, tzinfo=UTC)).data_date == date(
        2024, 8, 31
    )
    assert RunClock(datetime(2024, 9, 1, 17, tzinfo=UTC)) == RunClock.closing(
        date(2024, 9, 1)
    )
    assert RunClock(datetime(2024, 9, 1, 17, tzinfo=UTC), "UTC").data_date == date(
        2024, 8, 31
    )


def test_clock_rejects_naive_datetime():
    with pytest.raises(ValueError, match="offset"):
        RunClock(datetime(2024, 9, 1))


def test_surrogate_key_hashes_concatenated_columns(table):
    keys = values(
        table("a bigint, b int", (2**40, -1), (7, None)), surrogate_key("a", "b")
    )
    assert keys == [
        hashlib.md5(text.encode()).hexdigest()
        for text in (f"{2**40}--1", f"7-{NULL_KEY_PLACEHOLDER}")
    ]


def test_date_range_covers_full_day_and_excludes_next_midnight(table):
    timestamps = [datetime(2024, 8, 31, 23, 59, 59, 999999), datetime(2024, 9, 1)]
    timestamps += [datetime(2024, 9, 1, 23, 59, 59, 999999), datetime(2024, 9, 2)]
    in_range = dates.in_date_range("at", date(2024, 9, 1))
    assert values(table("at timestamp_ntz", *zip(timestamps)), in_range) == [
        False,
        True,
        True,
        False,
    ]


def test_timestamps_in_dst_gap_are_not_shifted(table):
    df = table("n int", (1,)).withColumn(
        "at", dates.timestamp_ntz_literal(datetime(2024, 3, 10, 2, 30, 0, 500))
    )
    assert values(df, dates.format_timestamp_micros("at")) == [
        "2024-03-10 02:30:00.000500"
    ]


def test_amounts_preserve_decimal_precision(table):
    price = Decimal("999999999999999.9999")
    discount = Decimal("0.3333")
    line = table(
        "orderqty smallint, unitprice decimal(19,4), unitpricediscount decimal(19,4)",
        (32767, price, discount),
    )
    assert values(line, money.line_amount()) == [32767 * price * (1 - discount)]
    assert values(line, money.discount_amount()) == [32767 * price * discount]
    amount_with_rate = table(
        "amount decimal(29,4), rate decimal(19,4)", (price, Decimal("-16000.0001"))
    )
    assert values(amount_with_rate, money.convert_currency("amount", "rate")) == [
        price * Decimal("-16000.0001")
    ]


@pytest.mark.parametrize(
    "discount", [Decimal("2000000000.0001"), Decimal("-999999999999999.9999")]
)
def test_amounts_are_exact_for_extreme_discounts(table, discount):
    price = Decimal("12.3457")
    line = table(
        "orderqty smallint, unitprice decimal(19,4), unitpricediscount decimal(19,4)",
        (3, price, discount),
    )
    assert values(line, money.line_amount()) == [3 * price * (1 - discount)]
    assert values(
        line, money.multiply_by_count(money.discount_amount(), lit(7).cast("long"), 8)
    ) == [21 * price * discount]


def test_mean_is_rounded_once_with_ties_away_from_zero(table):
    groups = [
        (Decimal("4.69"), 2),
        (Decimal("-4.69"), 2),
        (Decimal("4999.9999"), 1_000_000),
        (None, 0),
    ]
    mean = money.rounded_mean(col("total"), col("n"))
    expected = [Decimal("2.35"), Decimal("-2.35"), Decimal("0.00"), None]
    assert values(table("total decimal(29,4), n bigint", *groups), mean) == expected


def test_code_lists_ignore_only_ascii_case_and_trailing_spaces(table):
    codes = table("code string", *zip(["S", "s  ", None, " S", "S\t", "", "ſ"]))
    assert values(codes, CodeList("code", ("S",)).broken()) == [
        False,
        False,
        None,
        True,
        True,
        True,
        True,
    ]


def test_relative_date_bound_handles_leap_day(table):
    birthdates = table(
        "born date",
        *zip(
            [date(1929, 12, 31), date(1930, 1, 1), date(2006, 2, 28), date(2006, 3, 1)]
        ),
    )
    age_check = DateWindow("born", date(1930, 1, 1), years=-18)
    assert values(birthdates, age_check.broken(date(2024, 2, 29))) == [
        True,
        False,
        False,
        True,
    ]


def test_flat_xml_extraction_matches_reference_parser(table):
    texts = ["x", " é\t\n", "", "a\rb", "]]>", "\x01", "\uffff", "&amp;", "😀", "<c/>"]
    documents = [
        f"<{root}><bb>no</bb><b>{text}</b><b>second</b></{root}>"
        for text in texts
        for root in "ab"
    ]
    documents += [
        "<b>root</b>",
        "<a><b>x</c></a>",
        "<a><b>x</b></a>\n",
        "<a><1>x</1></a>",
    ]
    documents.append(f"<a>{'<c>x</c>' * 50_000}</a>")
    expected = [
        None if (root := parse_xml(document)) is None else root.findtext("b", "")
        for document in documents
    ]
    assert (
        values(table("xml string", *zip(documents)), extract_child_text("xml", "b"))
        == expected
    )


def test_xml_extraction_does_not_resolve_external_entities(table, tmp_path):
    # Simulate an XXE attack: the document declares an external entity that points to a local file.
    (tmp_path / "private.txt").write_text("private")
    document = f'<!DOCTYPE a [<!ENTITY x SYSTEM "{(tmp_path / "private.txt").as_uri()}">]><a><b>&x;</b></a>'
    assert values(table("xml string", (document,)), extract_child_text("xml", "b")) == [
        ""
    ]
