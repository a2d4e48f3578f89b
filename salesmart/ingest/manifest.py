"""The load manifest: an audit log with one row per batch and table."""

from collections.abc import Iterable
from dataclasses import asdict, dataclass
from datetime import UTC, date
from typing import Literal

from pyspark.sql import DataFrame

from salesmart.clock import RunClock
from salesmart.ingest.staging import Staging
from salesmart.operators.joins import semi_join
from salesmart.operators.upsert import UpsertCounts
from salesmart.sources.tables import create_small_dataframe

MANIFEST_TABLE = "manifest"
_SCHEMA = (
    "batch string, table_name string, data_date date, status string, batch_rows bigint, bad_rows bigint, "
    "inserted bigint, updated bigint, table_rows bigint"
)


@dataclass(frozen=True)
class Outcome:
    """The result of loading one table's batch. Empty batches are skipped; batches after a failed table are blocked."""

    batch: str
    table_name: str
    data_date: date
    status: Literal["success", "skipped", "failed", "blocked", "unreadable"]
    batch_rows: int
    bad_rows: int
    counts: UpsertCounts

    @classmethod
    def loaded(
        cls, batch_id: str, table_name: str, data_date: date, counts: UpsertCounts
    ) -> "Outcome":
        """Build the outcome for a batch that was staged in full."""
        row_count = counts.inserted + counts.updated
        return cls(
            batch_id,
            table_name,
            data_date,
            "success" if row_count else "skipped",
            row_count,
            0,
            counts,
        )


def full_batch_id(clock: RunClock) -> str:
    """Build a batch ID from the run timestamp, so a later full load never rereads a stale extract."""
    return f"full-{clock.instant.astimezone(UTC):%Y%m%dT%H%M%SZ}"


def record(staging: Staging, outcomes: Iterable[Outcome]) -> DataFrame:
    """Upsert outcomes into the manifest by batch and table, and return the stored rows."""
    entries = [asdict(outcome) | asdict(outcome.counts) for outcome in outcomes]
    entries_df = create_small_dataframe(staging.logs.spark, entries, _SCHEMA)
    keys = entries_df.select("batch", "table_name")
    staging.logs.replace_matching(MANIFEST_TABLE, keys, entries_df)
    return semi_join(staging.logs.read(MANIFEST_TABLE), keys)
