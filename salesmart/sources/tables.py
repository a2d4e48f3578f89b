"""Named Parquet tables with atomic commits.

A table that is updated by key is range-partitioned on that key. An update reads only the partitions containing its
keys and rewrites them to a new folder (copy-on-write), so its cost scales with those partitions, not the table size.
"""

import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    from_json,
    get,
    lit,
    spark_partition_id,
    unix_date,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DateType, IntegralType, StructType

from salesmart.operators.joins import anti_join
from salesmart.scratch import compressed_writer
from salesmart.sources.receipts import ManifestLog, validate_path_segment

# A callable that returns a table by name, such as ``TableStore.read`` or ``ExtractSource.current``.
TableReader = Callable[[str], DataFrame]

MAX_PARTITION_ROWS = 50_000_000

_MIN_KEY = -(2**63)
_RANGE_COLUMN = "keys_from"


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few metadata rows, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


class _Partition(NamedTuple):
    """The key range from ``start`` to the next partition's start. Only multi-partition tables track row counts."""

    start: int
    folders: Sequence[str]
    rows: int = 0


class TableStore:
    """Reads and writes the tables under a root folder. A partition is split when it would exceed ``partition_rows``.

    ``read`` returns an immutable snapshot, so a table can be recomputed from itself. Writes with a ``batch`` ID are
    idempotent: retrying or replaying the batch is a no-op. The first column of any ``keys`` argument is the table's
    partition key and must be the same on every call.
    """

    def __init__(
        self, spark: SparkSession, root: str, partition_rows: int = MAX_PARTITION_ROWS
    ):
        self.spark = spark
        self._receipts = ManifestLog(spark, root)
        self.root = self._receipts.root
        self._partition_rows = partition_rows

    def names(self) -> list[str]:
        return self._receipts.tables()

    def exists(self, name: str) -> bool:
        return self._receipts.latest(name) is not None

    def read(
        self,
        name: str,
        default_schema: StructType | None = None,
        near: DataFrame | None = None,
    ) -> DataFrame:
        """Read the latest snapshot, optionally pruned to the partitions that cover the keys in ``near``.

        If the table does not exist and ``default_schema`` is given, return an empty DataFrame with that schema.
        """
        schema, partitions = self._state(name, default_schema)
        if near is not None and len(partitions) > 1:
            key_counts = _count_rows_per_partition(near, partitions)
            partitions = [
                partition for partition in partitions if partition.start in key_counts
            ]
        return self._scan(schema, partitions)

    def size(self, name: str) -> int:
        """Return the row count. Multi-partition tables use the manifest's counts to avoid a scan."""
        schema, partitions = self._state(name, None)
        return (
            sum(p.rows for p in partitions)
            if len(partitions) > 1
            else self._scan(schema, partitions).count()
        )

    def register_views(self) -> None:
        """Register each table's current snapshot as a temporary view of the same name."""
        for name in self.names():
            self.read(name).createOrReplaceTempView(name)

    def has_batch(self, name: str, batch: str | None) -> bool:
        return batch is not None and bool(self._receipts.all(name, [batch]))

    def notes(self, name: str, batches: Sequence[str]) -> dict[str, Any]:
        """Return the commit metadata for each of ``batches`` that has been committed."""
        metadata = {
            batch: note
            for m in self._receipts.all(name, batches)
            for batch, note in m["notes"].items()
        }
        return {batch: metadata[batch] for batch in batches if batch in metadata}

    def replace(
        self, name: str, df: DataFrame, batch: str | None = None, key: str | None = None
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return the table. Pass ``key`` if it will later be updated by key."""
        table = self._add_folder(name, df, [], batch)
        if key is None or self.size(name) <= self._partition_rows:
            return table
        self.revise(name, table.select(key).limit(0), lambda existing_df: existing_df)
        return self.read(name)

    def append(self, name: str, df: DataFrame, batch: str | None = None) -> DataFrame:
        """Append ``df`` and return the table. Only for tables that are not updated by key."""
        _, partitions = self._state(name, df.schema)
        return self._add_folder(
            name,
            df,
            [folder for partition in partitions for folder in partition.folders],
            batch,
        )

    def revision(
        self, name: str, keys: DataFrame, default_schema: StructType | None = None
    ) -> "Revision":
        """Start a copy-on-write update of the rows for ``keys``, reading only the partitions that cover them."""
        schema, partitions = self._state(name, default_schema)
        key = keys.columns[0]
        key_counts = _count_rows_per_partition(keys, partitions)
        if len(partitions) == 1:
            row_count = (
                self._scan(schema, partitions).count() if partitions[0].folders else 0
            )
            affected, unaffected = [partitions[0]._replace(rows=row_count)], []
        else:
            affected = [
                partition for partition in partitions if partition.start in key_counts
            ]
            unaffected = [
                partition
                for partition in partitions
                if partition.start not in key_counts
            ]

        sizes = {
            partition.start: partition.rows + key_counts.get(partition.start, 0)
            for partition in affected
        }
        starts = set(sizes)
        if oversized := [
            partition
            for partition in affected
            if sizes[partition.start] > self._partition_rows
        ]:
            incoming_keys = keys.where(
                _partition_start(keys, key, partitions).isin(
                    [p.start for p in oversized]
                )
            )
            combined_keys = (
                self._scan(schema, oversized)
                .select(key)
                .union(incoming_keys.select(key))
            )
            num_partitions = (
                2
                * sum(sizes[partition.start] for partition in oversized)
                // self._partition_rows
            )
            starts |= _find_split_points(combined_keys, num_partitions)
        ranges = [_Partition(start, []) for start in sorted(starts)]

        def save(df: DataFrame, notes: Mapping[str, Any] | None = None) -> None:
            if len(ranges) + len(unaffected) > 1:
                rewritten = self._write_ranges(name, df, key, ranges)
            else:
                rewritten = [_Partition(_MIN_KEY, [self._write(name, df)])]
            self._finish(name, df.schema, sorted(unaffected + rewritten), notes or {})

        return Revision(
            self._scan(schema, affected),
            sum(key_counts.values()),
            sum(p.rows for p in unaffected),
            save,
        )

    def revise(
        self,
        name: str,
        keys: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        default_schema: StructType | None = None,
    ) -> None:
        """Apply ``transform`` to the affected partitions and commit. It must modify only rows matching ``keys``."""
        revision = self.revision(name, keys, default_schema)
        revision.save(transform(revision.stored))

    def replace_matching(self, name: str, keys: DataFrame, df: DataFrame) -> None:
        """Delete the rows matching ``keys`` and insert ``df`` in a single commit."""
        self.revise(
            name,
            keys,
            lambda existing_df: anti_join(existing_df, keys).unionByName(df),
            df.schema,
        )

    def _state(
        self, name: str, default_schema: StructType | None
    ) -> tuple[StructType, list[_Partition]]:
        manifest = self._receipts.latest(name)
        if manifest is not None:
            return StructType.fromJson(manifest["schema"]), [
                _Partition(*entry) for entry in manifest["partitions"]
            ]
        if default_schema is None:
            raise LookupError(f"there is no table {name} in {self.root}")
        return default_schema, [_Partition(_MIN_KEY, [])]

    def _scan(self, schema: StructType, partitions: Sequence[_Partition]) -> DataFrame:
        folders = [
            f"{self.root}/{folder}"
            for partition in partitions
            for folder in partition.folders
        ]
        return (
            self.spark.read.schema(schema).parquet(*folders)
            if folders
            else create_small_dataframe(self.spark, [], schema)
        )

    def _add_folder(
        self, name: str, df: DataFrame, retained_folders: list[str], batch: str | None
    ) -> DataFrame:
        if not self.has_batch(name, batch):
            partition = _Partition(_MIN_KEY, [*retained_folders, self._write(name, df)])
            self._finish(name, df.schema, [partition], {batch: None} if batch else {})
        return self.read(name)

    def _write(self, name: str, df: DataFrame, *partition_by: str) -> str:
        folder = f"{validate_path_segment(name)}/{uuid.uuid4().hex}"
        compressed_writer(df).partitionBy(*partition_by).parquet(
            f"{self.root}/{folder}"
        )
        return folder

    def _write_ranges(
        self, name: str, df: DataFrame, key: str, ranges: Sequence[_Partition]
    ) -> list[_Partition]:
        if not ranges:
            return []
        output_df = df.withColumn(_RANGE_COLUMN, _partition_start(df, key, ranges))
        folder = self._write(
            name, output_df.hint("rebalance", _RANGE_COLUMN), _RANGE_COLUMN
        )
        written_df = self.spark.read.schema(output_df.schema).parquet(
            f"{self.root}/{folder}"
        )
        counts = dict(written_df.groupBy(_RANGE_COLUMN).count().collect())
        return [
            _Partition(
                start,
                [f"{folder}/{_RANGE_COLUMN}={start}"] if start in counts else [],
                counts.get(start, 0),
            )
            for start, _, _ in ranges
        ]

    def _finish(
        self,
        name: str,
        schema: StructType,
        partitions: list[_Partition],
        notes: Mapping[str, Any],
    ) -> None:
        self._receipts.add(
            name,
            {"schema": schema.jsonValue(), "partitions": partitions, "notes": notes},
            list(notes),
        )


@dataclass(frozen=True)
class Revision:
    """A pending update: the affected partitions' ``stored`` rows, the ``incoming`` key count, and the row count of
    the unaffected partitions (``other_rows``).

    ``save(df, notes)`` overwrites the affected partitions and stores the per-batch ``notes`` in the same commit.
    """

    stored: DataFrame
    incoming: int
    other_rows: int
    save: Callable[..., None]


def _key_ordinal(df: DataFrame, key: str) -> Column:
    """Map a key to a long. Integers and dates keep their order to co-locate recent keys; other types are hashed."""
    data_type = df.schema[key].dataType
    if isinstance(data_type, IntegralType | DateType):
        return (unix_date(key) if isinstance(data_type, DateType) else col(key)).cast(
            "long"
        )
    return xxhash64(key)


def _partition_start(
    df: DataFrame, key: str, partitions: Sequence[_Partition]
) -> Column:
    """Find the lower bound of each row's partition by binary search. Null keys go to the first partition."""
    starts = from_json(
        lit(str([partition.start for partition in partitions])), "array<bigint>"
    )
    steps = lit([1 << bit for bit in reversed(range(len(partitions).bit_length()))])
    ordinal = _key_ordinal(df, key)

    def advance(index: Column, step: Column) -> Column:
        return when(get(starts, index + step) <= ordinal, index + step).otherwise(index)

    return starts[aggregate(steps, lit(0), advance)]


def _count_rows_per_partition(
    keys: DataFrame, partitions: Sequence[_Partition]
) -> dict[int, int]:
    if len(partitions) == 1:
        return {partitions[0].start: keys.count()}
    return dict(
        keys.groupBy(_partition_start(keys, keys.columns[0], partitions))
        .count()
        .collect()
    )


def _find_split_points(keys: DataFrame, num_partitions: int) -> set[int]:
    """Return the range boundaries that split ``keys`` into partitions of roughly equal size."""
    ordinals = (
        keys.select(_key_ordinal(keys, keys.columns[0]).alias("at"))
        .dropna()
        .repartitionByRange(num_partitions, "at")
    )
    lower_bounds = (
        ordinals.withColumn("piece", spark_partition_id())
        .groupBy("piece")
        .agg(F.min("at").alias("at"))
    )
    return set(sorted(row.at for row in lower_bounds.collect())[1:])
