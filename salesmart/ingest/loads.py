"""Full, daily and backfill loads into staging.

All loads are catalog-driven, go through the lake, and are safe to rerun after an interruption: each batch is landed
and loaded only once. A load never overwrites data from a later date. Each load returns its manifest rows.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import cached_property
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, isnotnull, isnull, lit, to_date

from salesmart.catalog import CART, CURRENCY, TABLES
from salesmart.clock import RunClock, date_range
from salesmart.concurrency import run_concurrently, run_pipelined
from salesmart.functions.dates import timestamp_ntz_literal
from salesmart.ingest import carts, currency, retries
from salesmart.ingest.manifest import Outcome, full_batch_id, record
from salesmart.ingest.staging import Staging
from salesmart.operators.upsert import UpsertCounts, fill_missing_columns
from salesmart.quality.validation import Batch
from salesmart.scratch import materialize, temporary_scratch_dir
from salesmart.sources.extracts import ExtractSource
from salesmart.sources.lake import Lake
from salesmart.sources.source import Aliases, Source

BadRowPolicy = Literal["quarantine", "stop", "accept"]


@dataclass(frozen=True)
class LoadOptions:
    """Options for reading and validating source data.

    ``bad_rows`` quarantines individual invalid rows ('quarantine'), stops the load at their table ('stop'), or skips
    validation ('accept'). Full loads default to 'quarantine' and daily loads to 'stop'. Invalid cart records are always
    quarantined individually. ``formats`` also rejects over-length text and malformed UUIDs or XML. ``retry`` adds each
    table's quarantined rows to its batch. ``columns`` maps each table to its source column aliases.
    """

    bad_rows: BadRowPolicy | None = None
    formats: bool = False
    carts: bool = True
    retry: bool = False
    columns: Mapping[str, Aliases] = field(default_factory=dict)


DEFAULT_OPTIONS = LoadOptions()


def load_full(
    source: Source,
    lake: Lake,
    staging: Staging,
    clock: RunClock,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Load every table in full, parents first. By default, quarantine invalid rows and the rows that reference them."""
    with temporary_scratch_dir(lake.spark, "load") as scratch:
        loader = _BatchLoader(
            source, None, lake, staging, clock, full_batch_id(clock), options, scratch
        )
        return loader.run(source.tables, options.bad_rows or "quarantine")


def load_day(
    source: Source,
    lake: Lake,
    staging: Staging,
    clock: RunClock,
    options: LoadOptions = DEFAULT_OPTIONS,
    batch: str | None = None,
) -> DataFrame:
    """Load the rows modified on the run's data date. The currency feed has no daily extract.

    By default, each table's batch is all-or-nothing. The first batch with invalid rows fails, has those rows
    quarantined, and blocks all later tables. The lake keeps the failed extract, so pass a new ``batch`` ID after
    fixing the source.
    """
    day = clock.data_date
    with temporary_scratch_dir(lake.spark, "load") as scratch:
        loader = _BatchLoader(
            source,
            day,
            lake,
            staging,
            clock,
            batch or day.isoformat(),
            options,
            scratch,
        )
        return loader.run(
            [name for name in source.tables if name != CURRENCY.name],
            options.bad_rows or "stop",
        )


def backfill(
    source: ExtractSource,
    lake: Lake,
    staging: Staging,
    table_names: Sequence[str],
    start_date: date,
    end_date: date,
    max_batches: int | None = None,
    late_rows: bool = True,
) -> DataFrame:
    """Replay source deliveries from ``start_date`` to ``end_date``, without validation.

    Rows already superseded by a later day are skipped, so days can be loaded in any order. If ``late_rows`` is false,
    each day includes only the rows its daily load would have extracted.

    Each call processes at most ``max_batches`` pending batches, by day and then in ``table_names`` order, and the next
    call resumes from there. Each table is rewritten once per call, regardless of the number of days.
    """
    prefix = "delivered-" if late_rows else "on-time-"
    batch_dates = {f"{prefix}{day}": day for day in date_range(start_date, end_date)}
    loaded = {name: staging.loaded(name, list(batch_dates)) for name in table_names}
    pending = [
        (name, batch)
        for batch in batch_dates
        for name in table_names
        if batch not in loaded[name]
    ][:max_batches]

    def backfill_table(name: str) -> list[Outcome]:
        if batches := {
            batch: batch_dates[batch] for table, batch in pending if table == name
        }:
            rows = source.versions(name).filter(
                col("data_date").isin(*batches.values())
            )
            rows = (
                rows
                if late_rows
                else rows.filter(to_date("modifieddate") == col("data_date"))
            )
            lake.land_many(
                name,
                rows.withColumn("batch", concat(lit(prefix), "data_date")).drop(
                    "data_date"
                ),
            )
            with temporary_scratch_dir(lake.spark, "load") as scratch:
                landed_df = materialize(
                    lake.read_many(name, TABLES[name].schema, list(batches)), scratch
                )
                staging.upsert_series(name, landed_df, batches)
        history = staging.loaded(name, list(batch_dates))
        return [
            Outcome.loaded(batch, name, batch_dates[batch], counts)
            for batch, counts in history.items()
        ]

    outcomes_by_table = run_concurrently(
        lake.spark, table_names, backfill_table, after=_get_parent_tables
    )
    return record(
        staging,
        [outcome for outcomes in outcomes_by_table.values() for outcome in outcomes],
    )


@dataclass
class _BatchLoader:
    """Lands, validates and stages one batch per table."""

    source: Source
    day: date | None
    lake: Lake
    staging: Staging
    clock: RunClock
    batch_id: str
    options: LoadOptions
    scratch: str
    deliveries: dict[str, "_TypedRows | _CartRecords"] = field(default_factory=dict)
    feed_outcomes: list[Outcome] = field(default_factory=list)

    def run(self, source_tables: Sequence[str], bad_rows: BadRowPolicy) -> DataFrame:
        if self.options.retry and bad_rows != "quarantine":
            raise ValueError(
                "quarantined rows can be retried only by a load that quarantines bad rows one by one"
            )
        spark = self.lake.spark
        table_names = [
            name for name in source_tables if self.options.carts or name != CART.name
        ]
        if bad_rows == "stop":
            outcomes = self._until_a_table_fails(table_names)
        else:
            steps = [
                self._sift if bad_rows == "quarantine" else self._sift_only_carts,
                self._stage,
            ]
            outcomes = run_pipelined(
                spark, table_names, self._land, steps, after=_get_parent_tables
            )
        return record(self.staging, [*outcomes.values(), *self.feed_outcomes])

    def keys_once_staged(self, name: str, lookup_keys: DataFrame) -> DataFrame:
        """Return a table's incoming keys plus its staged keys from the partitions covering ``lookup_keys``."""
        key = TABLES[name].key
        staged_keys = self.staging.read_dated(name, near=lookup_keys).select(*key)
        return (
            staged_keys.union(self.deliveries[name].incoming.select(*key))
            if name in self.deliveries
            else staged_keys
        )

    def _until_a_table_fails(self, table_names: list[str]) -> dict[str, Outcome]:
        run_concurrently(self.lake.spark, table_names, self._land)
        # A result only matters if all earlier tables load, so assume they do and validate all batches concurrently.
        run_concurrently(
            self.lake.spark, table_names, lambda name: self.deliveries[name].validate()
        )
        failed_table = next(
            (name for name in table_names if self.deliveries[name].stops_a_load), None
        )
        excluded_tables = (
            table_names[table_names.index(failed_table) :] if failed_table else []
        )

        def finalize_table(name: str) -> Outcome:
            if name not in excluded_tables:
                return self._stage(name)
            if name == failed_table:
                self.deliveries[name].quarantine()
            return self._outcome(name, "failed" if name == failed_table else "blocked")

        return run_concurrently(
            self.lake.spark, table_names, finalize_table, after=_get_parent_tables
        )

    def _land(self, name: str) -> None:
        """Write the extract to the lake unless it already exists, then read it back."""
        extract = self.source.extract(name, self.day, self.options.columns.get(name))
        rows = extract.rows
        if extract.form == "feed_responses":
            responses = currency.land_responses(rows, self.lake, self.clock)
            rows, outcome = currency.validate_responses(
                responses, self.staging, self.clock
            )
            self.feed_outcomes.append(outcome)
        has_rows = self.lake.land(name, self.batch_id, rows)
        batch_cls = _CartRecordBatch if extract.form == "cart_records" else _TypedRows
        self.deliveries[name] = batch_cls(
            self, name, self.lake.read(name, self.batch_id, rows.schema), has_rows
        )

    def _sift(self, name: str) -> None:
        self.deliveries[name].validate()
        self.deliveries[name].drop_bad_rows()

    def _sift_only_carts(self, name: str) -> None:
        if isinstance(self.deliveries[name], _CartRecordBatch):
            self._sift(name)

    def _stage(self, name: str) -> Outcome:
        delivery = self.deliveries[name]
        counts = delivery.stage() if delivery.size else None
        # Released rows must be staged before they are removed from quarantine.
        delivery.quarantine()
        return self._outcome(name, "success" if delivery.size else "skipped", counts)

    def _outcome(
        self, name: str, status: str, counts: UpsertCounts | None = None
    ) -> Outcome:
        delivery = self.deliveries[name]
        counts = counts or UpsertCounts(0, 0, self.staging.size(name))
        return Outcome(
            self.batch_id,
            name,
            self.clock.data_date,
            status,
            delivery.size,
            delivery.bad_rows,
            counts,
        )


class _TypedRows:
    """A landed batch of typed rows. ``incoming`` holds the rows to stage."""

    def __init__(
        self, loader: _BatchLoader, name: str, rows: DataFrame, has_rows: bool
    ):
        self.load = loader
        self.spec = TABLES[name]
        self.loaded_at = timestamp_ntz_literal(loader.clock.local_time)
        if missing_columns := [
            column for column in self.spec.columns if column not in rows.columns
        ]:
            stored_df = loader.staging.read_dated(
                name, near=rows.select(*self.spec.key)
            ).select(*self.spec.key, *missing_columns)
            rows = fill_missing_columns(
                rows, stored_df, self.spec.key, self.spec.defaults(self.loaded_at)
            )
        self.earlier = self.violations = None
        if loader.options.retry and loader.staging.quarantine.exists(name):
            self.earlier = materialize(
                retries.get_quarantined_rows(loader.staging, name, rows), loader.scratch
            )
            rows, has_rows = (
                rows.unionByName(
                    self.earlier.filter("NOT superseded"), allowMissingColumns=True
                ),
                True,
            )
        self.batch = Batch.of(self.spec, rows, loader.scratch if has_rows else None)
        self.incoming, self.size, self.bad_rows = (
            self.batch.rows,
            self.batch.rows.count() if has_rows else 0,
            0,
        )

    @property
    def stops_a_load(self) -> bool:
        return self.bad_rows > 0

    def validate(self) -> None:
        loader = self.load
        if self.size or self.earlier is not None:
            run_date = loader.clock.run_date
            check_formats = loader.options.formats
            violations = self.batch.violations(
                loader.keys_once_staged, run_date, loader.scratch, check_formats
            )
            self.violations = materialize(violations, loader.scratch)
            self.bad_rows = self.violations.count()

    def drop_bad_rows(self) -> None:
        if self.bad_rows:
            self.incoming, _ = self._divided

    def stage(self) -> UpsertCounts:
        loader = self.load
        is_validated = self.violations is not None
        return loader.staging.upsert(
            self.spec.name,
            self.incoming,
            self.loaded_at,
            loader.batch_id,
            loader.clock.data_date,
            keys_checked=is_validated,
        )

    def quarantine(self) -> None:
        loader = self.load
        name = self.spec.name
        is_retry = self.earlier is not None
        if self.bad_rows or is_retry:
            _, invalid_df = self._divided
            rejected_df = invalid_df.withColumn(
                "data_date", lit(loader.clock.data_date)
            )
            if is_retry:
                retries.log_retries(
                    loader.staging, name, self.earlier, rejected_df, loader.batch_id
                )
            loader.staging.refuse(name, rejected_df, loader.batch_id, replace=is_retry)

    @cached_property
    def _divided(self) -> tuple[DataFrame, DataFrame]:
        return self.batch.divided(self.violations, self.load.scratch)


class _CartRecordBatch:
    """A landed batch of raw cart records. No table references cart items, so invalid records never stop a load."""

    stops_a_load = False

    def __init__(
        self, loader: _BatchLoader, name: str, records: DataFrame, has_rows: bool
    ):
        self.load = loader
        self.records = records
        self.size = records.count() if has_rows else 0
        self.bad_rows = 0

    def validate(self) -> None:
        if self.size:
            self.records = materialize(
                carts.validate_records(self.records, self.load.keys_once_staged),
                self.load.scratch,
            )
            self.bad_rows = self.records.filter(isnotnull("fault")).count()

    def drop_bad_rows(self) -> None:
        """No-op: ``stage`` already filters out invalid records."""

    def stage(self) -> UpsertCounts:
        valid_df = self.records.filter(isnull("fault"))
        return carts.stage(
            valid_df, self.load.staging, self.load.batch_id, self.load.clock.data_date
        )

    def quarantine(self) -> None:
        if self.size:
            carts.quarantine(self.records, self.load.staging)


def _get_parent_tables(name: str) -> list[str]:
    return TABLES[name].parents
