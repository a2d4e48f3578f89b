"""Base class for streaming jobs: file sources, checkpointing, and historical replay.

State is kept in tables rather than Spark's state store. Rows can arrive arbitrarily late and must not be dropped,
so a watermark could never evict the state. Tables can also be queried and repaired. They are partitioned by key
range, and each micro-batch reads and rewrites only the partitions that contain its keys.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from itertools import pairwise
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    isnotnull,
    lit,
    struct,
    unix_date,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from salesmart.concurrency import run_concurrently
from salesmart.operators.upsert import upsert_with_reducer
from salesmart.sources.tables import TableStore


class StreamJob(ABC):
    """A job that streams Parquet files from ``<inbox>/<table>`` and stores tables and checkpoints under ``root``."""

    inputs: ClassVar[Mapping[str, StructType]]

    def __init__(self, spark: SparkSession, inbox: str, root: str):
        self.spark = spark
        self.inbox = inbox
        self.store = TableStore(spark, f"{root}/tables")
        self._progress = f"{root}/progress"

    @abstractmethod
    def apply(self, batches: Mapping[str, DataFrame], batch_id: str) -> None:
        """Process a micro-batch of each input. Must be idempotent, since Spark retries the batch after a crash."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's currently stored output."""

    def start(
        self, max_files: int | None = None, **trigger: str | bool
    ) -> StreamingQuery:
        """Start the streaming query, resuming from its checkpoint.

        Each micro-batch reads at most ``max_files`` files per input, oldest first. If the job requires input in date
        order, set this limit only when the files were written in date order.
        """
        tagged_streams = [
            self._source(name, max_files).select(struct("*").alias(name))
            for name in self.inputs
        ]
        stream = reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
            tagged_streams,
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            batches = {
                name: batch_df.filter(isnotnull(name)).select(f"{name}.*")
                for name in self.inputs
            }
            self.apply(batches, f"stream-{batch_id}")

        writer = stream.writeStream.foreachBatch(process_batch).option(
            "checkpointLocation", self._progress
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, max_files: int | None = None) -> None:
        """Process all available input, then stop."""
        self.start(max_files, availableNow=True).awaitTermination()

    def replay(self, history: Mapping[str, DataFrame], num_deliveries: int = 3) -> None:
        """Replay historical rows in ``data_date`` order, splitting the date range evenly into ``num_deliveries``.

        The job processes each delivery and then stops, as it would in periodic scheduled runs.
        """
        epoch_day = unix_date("data_date")
        all_dates = reduce(
            DataFrame.union, [df.select("data_date") for df in history.values()]
        )
        first, last = all_dates.agg(
            zeroifnull(F.min(epoch_day)), zeroifnull(F.max(epoch_day))
        ).first()
        boundaries = [
            first + (last - first + 1) * i // num_deliveries
            for i in range(num_deliveries + 1)
        ]
        for start, end in pairwise(
            date_from_unix_date(lit(boundary)) for boundary in boundaries
        ):
            in_date_range = (col("data_date") >= start) & (col("data_date") < end)
            self.deliver(
                {name: df.filter(in_date_range) for name, df in history.items()}
            )
            self.catch_up()

    def deliver(self, tables: Mapping[str, DataFrame]) -> None:
        """Append each table to its input directory, selecting only the columns in the input schema."""

        def write_input(name: str) -> None:
            tables[name].select(self.inputs[name].names).write.parquet(
                f"{self.inbox}/{name}", mode="append"
            )

        run_concurrently(self.spark, tables, write_input)

    def _merge(
        self,
        name: str,
        df: DataFrame,
        key_columns: Sequence[str],
        reducer: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Upsert ``df`` using ``reducer`` into a table partitioned by the first key column."""
        self.store.revise(
            name,
            df.select(*key_columns),
            lambda target: upsert_with_reducer(target, df, key_columns, reducer),
            df.schema,
        )

    def _source(self, name: str, max_files: int | None) -> DataFrame:
        reader = self.spark.readStream.schema(self.inputs[name])
        return (
            reader.option("maxFilesPerTrigger", max_files) if max_files else reader
        ).parquet(f"{self.inbox}/{name}")
