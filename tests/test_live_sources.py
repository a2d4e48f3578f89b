"""Test live sources without a server: JDBC uses Derby embedded in the Spark JVM, and the feed uses file URLs."""

import json
import uuid
from datetime import date, datetime

import pytest

from salesmart.clock import YEAR_END_RUN
from salesmart.ingest import currency
from salesmart.ingest.loads import LoadOptions, load_day, load_full
from salesmart.sources import feed
from tests.support import rows

ITEM_SCHEMA = "id bigint, name string, price decimal(19,4), modifieddate timestamp_ntz"
MIDNIGHT = datetime(2024, 9, 1)


def test_feed_preserves_numeric_literals_and_rejects_trailing_content(table):
    # Synthetic responses; the last five are deliberately malformed.
    numbers = ["12345678.5", "0.0001", "1.50", "-1e3", "1E+400", "9" * 40]
    valid = '[{"currencycode":"AAA","name":"x"}]'
    payloads = [
        f'[{{"note":"a \\" 7","rates":[1,-2],"currencycode":-0,"name":{number}}}]'
        for number in numbers
    ]
    payloads += [
        f'{valid},"error":"truncated"',
        f'{valid},"entries":{valid}',
        f'{valid},"seal":"x"}} tail',
    ]
    payloads += [
        '[{"currencycode":"AAA","name":01}]',
        '[{"currencycode":"AAA","name":"x",1:2}]',
    ]
    entries = feed.entries(
        table(
            feed.RESPONSE_SCHEMA,
            *[(n, MIDNIGHT, text) for n, text in enumerate(payloads)],
        )
    )
    expected = [("-0", number, None) for number in numbers] + [
        (None, None, "unreadable")
    ] * 5
    assert [
        row[1:] for row in rows(entries, "fetch_id", "currencycode", "name", "fault")
    ] == expected


def test_response_is_fetched_once_per_run(lake, table, tmp_path):
    feed_path = tmp_path / "feed.json"
    requests = table(feed.REQUEST_SCHEMA, (1, MIDNIGHT, feed_path.as_uri()))
    with pytest.raises(Exception, match="No such file"):
        currency.land_responses(feed.fetch(requests), lake, YEAR_END_RUN)
    for text in ("[\n]", "changed"):
        feed_path.write_text(text)
        assert rows(
            currency.land_responses(feed.fetch(requests), lake, YEAR_END_RUN)
        ) == [(1, MIDNIGHT, "[\n]")]


def test_invalid_payloads_and_entries_are_quarantined(lake, staging, table):
    # Synthetic responses, some of them deliberately invalid.
    entries = [
        {"currencycode": "AAA", "name": "first"},
        {"currencycode": "AAA", "name": "last", "symbol": "a"},
        {"currencycode": 840, "name": "number", "modifieddate": "2024-02-29 01:02:03"},
        {"currencycode": "AAA"},
        {"currencycode": "LONG", "name": "long"},
        {
            "currencycode": "BBB",
            "name": "no such day",
            "modifieddate": "2023-02-29 00:00:00",
        },
    ]
    responses = table(
        feed.RESPONSE_SCHEMA,
        (1, MIDNIGHT, json.dumps(entries)),
        (2, MIDNIGHT, "timed out"),
    )
    staged = currency.load_responses(responses, lake, staging, YEAR_END_RUN).drop(
        "created_at"
    )
    assert rows(staged) == [
        ("840", "number", datetime(2024, 2, 29, 1, 2, 3)),
        ("AAA", "last", MIDNIGHT),
    ]
    quarantined = staging.quarantine.read(currency.ENTRIES_TABLE)
    assert rows(quarantined, "fetch_id", "fault") == [
        (1, "length"),
        (1, "missing"),
        (1, "type"),
        (2, "unreadable"),
    ]
    assert rows(quarantined.filter("fetch_id = 2"), "text") == [("timed out",)]
