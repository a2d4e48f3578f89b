"""Ingest the currency feed into the lake and staging."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, isnotnull
from pyspark.sql.types import StructType

from salesmart.catalog import CURRENCY
from salesmart.clock import RunClock
from salesmart.functions.dates import timestamp_ntz_literal
from salesmart.ingest.manifest import Outcome, full_batch_id
from salesmart.ingest.staging import Staging
from salesmart.operators.upsert import UpsertCounts
from salesmart.sources import feed
from salesmart.sources.lake import Lake

RESPONSES_TABLE = "currency_responses"
ENTRIES_TABLE = "currency_entries"


def land_responses(responses_df: DataFrame, lake: Lake, clock: RunClock) -> DataFrame:
    """Write the raw responses to the lake and read them back, so that a rerun does not fetch them again."""
    batch_id = full_batch_id(clock)
    lake.land(RESPONSES_TABLE, batch_id, responses_df)
    return lake.read(
        RESPONSES_TABLE, batch_id, StructType.fromDDL(feed.RESPONSE_SCHEMA)
    )


def validate_responses(
    responses_df: DataFrame, staging: Staging, clock: RunClock
) -> tuple[DataFrame, Outcome]:
    """Quarantine invalid entries and return the latest valid currencies with the feed's manifest record.

    The status is 'unreadable' if no response parsed as a list of entries, distinguishing an outage from an empty feed.
    """
    batch_id = full_batch_id(clock)
    entries_df = feed.entries(responses_df)
    staging.refuse(
        ENTRIES_TABLE,
        entries_df.filter(isnotnull("fault")).select(
            "fetch_id", "position", "fault", "text"
        ),
        batch_id,
    )
    unreadable_count_expr = count_if(col("fault") == "unreadable")
    entry_count, rejected_count, unreadable_count = entries_df.agg(
        count("*"), count("fault"), unreadable_count_expr
    ).first()
    status = (
        "skipped"
        if not entry_count
        else "unreadable" if unreadable_count == entry_count else "success"
    )
    outcome = Outcome(
        batch_id,
        ENTRIES_TABLE,
        clock.data_date,
        status,
        entry_count,
        rejected_count,
        UpsertCounts(0, 0, 0),
    )
    return feed.get_latest_currencies(entries_df), outcome


def load_responses(
    responses_df: DataFrame, lake: Lake, staging: Staging, clock: RunClock
) -> DataFrame:
    """Upsert valid currencies into staging via the lake, quarantine invalid entries, and return the staged table."""
    batch_id, (currencies_df, _) = full_batch_id(clock), validate_responses(
        responses_df, staging, clock
    )
    lake.land(CURRENCY.name, batch_id, currencies_df)
    staging.upsert(
        CURRENCY.name,
        lake.read(CURRENCY.name, batch_id, CURRENCY.schema),
        timestamp_ntz_literal(clock.local_time),
        batch_id,
    )
    return staging.read(CURRENCY.name)
