"""Fetch and parse the currency feed, a web service that returns a JSON array of currencies.

Responses are rows of ``fetch_id``, ``fetched_at`` and ``payload``.
"""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    forall,
    from_json,
    isnotnull,
    isnull,
    json_object_keys,
    length,
    lit,
    nvl2,
    posexplode,
    regexp_replace,
    sha2,
    size,
    to_json,
    when,
)

from salesmart.catalog import CURRENCY
from salesmart.functions.text import parse_timestamp
from salesmart.operators.versions import latest

CODE_LENGTH = 3
REQUEST_SCHEMA = "fetch_id bigint, fetched_at timestamp_ntz, url string"
RESPONSE_SCHEMA = "fetch_id bigint, fetched_at timestamp_ntz, payload string"

# Payloads are wrapped in an envelope. Otherwise ``from_json`` would accept a single object as an array and ignore
# text after the closing bracket. The envelope ends with the payload's digest, which the payload cannot forge.
_ENVELOPE_SCHEMA = "entries array<struct<currencycode: string, name: string, modifieddate: string>>, seal string"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Captures the text before the next number outside a string, and that number. Quoting it preserves its formatting.
_NEXT_NUMBER_PATTERN = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)([-0-9][-+.0-9eE]*+)'


def fetch(requests: DataFrame, timeout_seconds: float = 60) -> DataFrame:
    """Fetch each row's ``url`` on an executor and return the body as ``payload``. Failures rely on task retries."""

    def fetch_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from urllib.request import urlopen

        def fetch_url(url: str) -> str:
            with urlopen(url, timeout=timeout_seconds) as response:
                return response.read().decode(
                    response.headers.get_content_charset("utf-8")
                )

        for batch in batches:
            yield batch[["fetch_id", "fetched_at"]].assign(
                payload=batch["url"].map(fetch_url)
            )

    return requests.mapInPandas(fetch_batches, RESPONSE_SCHEMA)


def entries(responses: DataFrame) -> DataFrame:
    """Return one row per entry, or per payload that is not an array of objects. Valid entries have a null ``fault``."""
    digest = sha2("payload", 256)
    envelope = concat(
        lit('{"entries":'), "payload", lit(',"seal":"'), digest, lit('"}')
    )
    quoted_json = regexp_replace(envelope, _NEXT_NUMBER_PATTERN, '$1"$2"')
    parsed = responses.withColumn(
        "feed", from_json(quoted_json, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS)
    )
    is_valid_envelope = (size(json_object_keys(envelope)) == 2) & (
        col("feed.seal") == digest
    )
    is_well_formed = coalesce(
        is_valid_envelope & forall("feed.entries", isnotnull), lit(False)
    )
    items = when(is_well_formed, col("feed.entries")).otherwise(array(lit(None)))
    exploded = parsed.select(
        "fetch_id",
        "fetched_at",
        when(~is_well_formed, col("payload")).alias("payload"),
        posexplode(items).alias("position", "entry"),
    )
    modified = nvl2(
        "entry.modifieddate",
        parse_timestamp(col("entry.modifieddate"), fraction=False),
        "fetched_at",
    )
    error = (
        when(isnull("entry"), "unreadable")
        .when(isnull("entry.currencycode") | isnull("entry.name"), "missing")
        .when(length("entry.currencycode") > CODE_LENGTH, "length")
        .when(modified.isNull(), "type")
    )
    return exploded.select(
        "fetch_id",
        "position",
        "entry.currencycode",
        "entry.name",
        modified.alias("modifieddate"),
        error.alias("fault"),
        coalesce("payload", to_json("entry")).alias("text"),
    )


def get_latest_currencies(feed_entries: DataFrame) -> DataFrame:
    """Return the latest valid entry for each currency code, by fetch and then by position in the payload."""
    valid_entries = feed_entries.where(isnull("fault"))
    return latest(valid_entries, CURRENCY.key, "fetch_id", "position").select(
        *CURRENCY.columns
    )
