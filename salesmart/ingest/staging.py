"""The staging area: the latest row per source key, quarantined rows, and load logs."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, create_map, explode, lit, max_by, struct
from pyspark.sql.types import DateType, StructType, TimestampNTZType

from salesmart.catalog import TABLES
from salesmart.functions.dates import next_midnight
from salesmart.operators.bitsets import SIEVE_BITS, split_by_hash_filter
from salesmart.operators.joins import semi_join, anti_join
from salesmart.operators.upsert import (
    UpsertCounts,
    preview_upsert_batches,
    preview_upsert,
    upsert,
    upsert_with_reducer,
)
from salesmart.scratch import materialize, temporary_scratch_dir
from salesmart.sources.tables import (
    MAX_PARTITION_ROWS,
    Revision,
    TableStore,
    create_small_dataframe,
)


class ForeignKeyViolationError(ValueError):
    """Raised when rows to be deleted are referenced through a non-cascading foreign key."""


@dataclass(frozen=True)
class Staging:
    """The staging area. Each staged row stores its ``data_date``, so loading an earlier day cannot overwrite it."""

    tables: TableStore
    quarantine: TableStore
    logs: TableStore

    @classmethod
    def at(
        cls, spark: SparkSession, root: str, partition_rows: int = MAX_PARTITION_ROWS
    ) -> "Staging":
        return cls(
            *(
                TableStore(spark, f"{root}/{subdir}", partition_rows)
                for subdir in ("tables", "quarantine", "logs")
            )
        )

    def read(self, name: str) -> DataFrame:
        """Read a staged table's source columns and ``created_at``. The result is empty before the first load."""
        return self.read_dated(name).drop("data_date")

    def read_dated(self, name: str, near: DataFrame | None = None) -> DataFrame:
        """Read a staged table with ``data_date``, optionally pruned to the partitions covering the keys in ``near``."""
        return self.tables.read(name, _staged_schema(name), near)

    def size(self, name: str) -> int:
        return self.tables.size(name) if self.tables.exists(name) else 0

    def seed(
        self, name: str, df: DataFrame, loaded_at: Column, as_of: date | None = None
    ) -> DataFrame:
        """Initialize a table from a snapshot without validation, e.g. when migrating from another system."""
        seed_df = df.withColumns(
            {"created_at": loaded_at, "data_date": lit(as_of).cast("date")}
        )
        self.tables.replace(name, seed_df, key=TABLES[name].key[0])
        return self.read(name)

    def loaded(self, name: str, batch_ids: Sequence[str]) -> dict[str, UpsertCounts]:
        """Return the upsert counts for each of the given batches that has already been loaded."""
        return {
            batch_id: UpsertCounts(**counts)
            for batch_id, counts in self.tables.notes(name, batch_ids).items()
        }

    def upsert(
        self,
        name: str,
        df: DataFrame,
        loaded_at: Column,
        batch_id: str | None = None,
        as_of: date | None = None,
        null_is_omitted: bool = False,
        keys_checked: bool = False,
    ) -> UpsertCounts:
        """Upsert rows atomically. New keys get the declared defaults and ``loaded_at`` as ``created_at``.

        Staged rows dated after ``as_of`` are preserved. Duplicate or null keys raise ``BatchKeyError``; an initial
        load skips that check if ``keys_checked`` is set. With a ``batch_id`` the upsert is idempotent: a rerun
        returns the original counts, which are committed together with the table.
        """
        if batch_id is not None and (previous_counts := self.loaded(name, [batch_id])):
            return previous_counts[batch_id]
        spec = TABLES[name]
        is_initial_load = not self.tables.exists(name)
        keys = df.select(*spec.key)
        with _prune_revision(
            self.tables.revision(name, keys, _staged_schema(name)), keys
        ) as revision:
            if is_initial_load and keys_checked:
                counts = UpsertCounts(revision.incoming, 0, revision.incoming)
            else:
                counts = _to_table_counts(
                    preview_upsert(revision.stored, df, spec.key), revision
                )
            if (
                as_of
                and not is_initial_load
                and not (
                    newer_df := revision.stored.filter(col("data_date") > as_of)
                ).isEmpty()
            ):
                df = anti_join(df, newer_df.select(*spec.key))
            dated_df = df.withColumn("data_date", lit(as_of).cast("date"))
            merged_df = upsert(
                revision.stored,
                dated_df,
                spec.key,
                spec.defaults(loaded_at),
                null_is_omitted,
            )
            revision.save(merged_df, {batch_id: asdict(counts)} if batch_id else {})
        return counts

    def upsert_series(
        self, name: str, df: DataFrame, batch_dates: Mapping[str, date]
    ) -> None:
        """Upsert multiple daily batches with a single table rewrite.

        ``batch_dates`` maps batch IDs, which must sort chronologically, to dates. ``df`` holds each row's batch ID in
        its ``batch`` column. The latest row per key is kept, with ties going to the staged row. For a new key,
        ``created_at`` is midnight at the end of its earliest day.
        """
        spec = TABLES[name]
        revision = self.tables.revision(
            name, df.select(*spec.key), _staged_schema(name)
        )
        counts_by_batch = preview_upsert_batches(
            revision.stored, df, spec.key, list(batch_dates)
        )
        data_date = create_map(
            *[lit(item) for entry in batch_dates.items() for item in entry]
        )[col("batch")]
        dated_df = (
            df.withColumn("data_date", data_date)
            .withColumn("created_at", next_midnight("data_date"))
            .drop("batch")
        )

        def merge_versions(versions: DataFrame) -> DataFrame:
            values = struct(
                *[
                    column
                    for column in versions.columns
                    if column not in (*spec.key, "created_at")
                ]
            )
            latest_values = max_by(values, struct("data_date", "_staged")).alias("last")
            min_created_at = F.min("created_at").alias("created_at")
            return (
                versions.groupBy(*spec.key)
                .agg(latest_values, min_created_at)
                .select(*spec.key, "last.*", "created_at")
            )

        metadata = {
            batch_id: asdict(_to_table_counts(counts, revision))
            for batch_id, counts in counts_by_batch.items()
        }
        staged_df = revision.stored.withColumn("_staged", lit(True))
        incoming_df = dated_df.withColumn("_staged", lit(False))
        revision.save(
            upsert_with_reducer(staged_df, incoming_df, spec.key, merge_versions).drop(
                "_staged"
            ),
            metadata,
        )

    def delete(self, name: str, condition: Column) -> dict[str, DataFrame]:
        """Delete matching rows, cascade to child tables, and return the deleted keys per table.

        Children are deleted before their parents, so an interrupted delete leaves no orphaned rows.
        """
        deleted_keys = {
            name: self.read(name).filter(condition).select(*TABLES[name].key)
        }
        for child in TABLES.values():
            for fk in (fk for fk in child.foreign_keys if fk.parent in deleted_keys):
                parent_keys = deleted_keys[fk.parent].toDF(*fk.columns)
                keys = semi_join(
                    self.read(child.name), parent_keys, skewed=True
                ).select(*child.key)
                if fk.cascade:
                    deleted_keys[child.name] = (
                        deleted_keys[child.name].union(keys).distinct()
                        if child.name in deleted_keys
                        else keys
                    )
                elif not keys.isEmpty():
                    raise ForeignKeyViolationError(
                        f"rows of {child.name} point at the rows to be deleted from {fk.parent}"
                    )
        for table, keys in reversed(deleted_keys.items()):
            self.tables.revise(
                table,
                keys,
                lambda stored_df, keys=keys: anti_join(stored_df, keys),
                _staged_schema(table),
            )
        return deleted_keys

    def refuse(
        self, name: str, df: DataFrame, batch_id: str, replace: bool = False
    ) -> None:
        """Quarantine a batch's invalid rows idempotently. With ``replace``, overwrite the table's quarantine."""
        write = self.quarantine.replace if replace else self.quarantine.append
        write(name, df.withColumn("batch", lit(batch_id)), batch_id)

    def refusals(self) -> DataFrame:
        """Count quarantined rows by table and violated rule."""
        spark = self.quarantine.spark
        per_table_dfs = [
            self.quarantine.read(name).select(lit(name), explode("broken_rules"))
            for name in self.quarantine.names()
            if name in TABLES
        ]
        violations = reduce(
            DataFrame.union,
            per_table_dfs,
            create_small_dataframe(spark, [], "table_name string, rule string"),
        )
        return violations.groupBy("table_name", "rule").agg(
            count("*").alias("row_count")
        )


@contextmanager
def _prune_revision(revision: Revision, keys: DataFrame) -> Iterator[Revision]:
    """Yield a revision pruned to the stored rows that may match ``keys``. Saving it copies the rest without a shuffle.

    Pruning is skipped if the batch may match most rows or would saturate the hash filter, since it would not help.
    """
    stored_count = revision.stored.count() if revision.stored.inputFiles() else 0
    if 2 * revision.incoming >= min(stored_count, SIEVE_BITS):
        yield revision
        return
    candidate_df, unmatched_df = split_by_hash_filter(revision.stored, keys)
    with temporary_scratch_dir(keys.sparkSession, "upsert") as scratch:
        candidate_df = materialize(candidate_df, scratch)
        unaffected_count = revision.other_rows + stored_count - candidate_df.count()
        yield Revision(
            candidate_df,
            revision.incoming,
            unaffected_count,
            lambda df, metadata: revision.save(unmatched_df.unionByName(df), metadata),
        )


def _to_table_counts(counts: UpsertCounts, revision: Revision) -> UpsertCounts:
    return UpsertCounts(
        counts.inserted, counts.updated, counts.table_rows + revision.other_rows
    )


def _staged_schema(name: str) -> StructType:
    return (
        TABLES[name]
        .schema.add("created_at", TimestampNTZType())
        .add("data_date", DateType())
    )
