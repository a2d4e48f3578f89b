"""The write-once CSV data lake, laid out as ``<table>/batch=<id>/attempt=<token>/``.

Files are UTF-8 with a header. Null is written as a backslash followed by N. Backslashes and line breaks in strings are
escaped, so no string is mistaken for null, every record is one line, and files of any size are splittable.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, xxhash64
from pyspark.sql.types import StringType, StructType

from salesmart.operators.joins import anti_join
from salesmart.sources.receipts import ManifestLog, find_paths
from salesmart.sources.tables import create_small_dataframe

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "nullValue": r"\N",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    # With column pruning, the parser misreads some quoted values and shifts the fields after them.
    "columnPruning": False,
}
_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
# (character, escape sequence) pairs. Each sequence has only one backslash, so replacing in reverse order unescapes.
_ESCAPES = (("\\", r"\134"), ("\n", r"\n"), ("\r", r"\r"), ("\0", r"\000"))
# Manifest label for writes that may span multiple batches.
_MULTI_BATCH = "several"


class Lake:
    """Stores batches of source tables. The first committed write of a batch wins and is immutable."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._receipts = ManifestLog(spark, root)
        self.root = self._receipts.root

    def batches(self, table: str) -> list[str]:
        """Return the IDs of committed batches. Partially written batches are excluded."""
        return sorted(self._folders(table))

    def land(self, table: str, batch: str, df: DataFrame) -> bool:
        """Write a batch unless it already exists, and return whether it now exists. Empty batches are not committed."""
        if self._folders(table, [batch]):
            return True
        return bool(self._write(table, df.withColumn("batch", lit(batch)), batch))

    def land_many(self, table: str, df: DataFrame) -> list[str]:
        """Write all new batches in one job, partitioned by the ``batch`` column, and return their IDs."""
        new_df = anti_join(
            df,
            create_small_dataframe(
                self.spark, [{"batch": b} for b in self.batches(table)], "batch string"
            ),
        )
        # Range partitioning gives a small batch one file and spreads a large one over tasks in proportion to its size.
        return self._write(
            table, new_df.repartitionByRange("batch", xxhash64(*df.columns))
        )

    def read(self, table: str, batch: str, schema: StructType) -> DataFrame:
        """Read one batch. Return an empty DataFrame if it has not been committed."""
        return self.read_many(table, schema, [batch]).drop("batch")

    def read_many(
        self, table: str, schema: StructType, batches: Sequence[str] | None = None
    ) -> DataFrame:
        """Read committed batches (all by default) with their ID in ``batch``. A schema mismatch fails the job."""
        paths = [
            f"{self.root}/{folder}" for folder in self._folders(table, batches).values()
        ]
        read_schema = (
            StructType(list(schema.fields))
            .add("batch", StringType())
            .add("attempt", StringType())
        )
        if not paths:
            return create_small_dataframe(self.spark, [], read_schema).drop("attempt")
        reader = self.spark.read.options(
            **_CSV_OPTIONS, basePath=f"{self.root}/{table}"
        )
        df = reader.csv(paths, read_schema, mode="FAILFAST", enforceSchema=False)
        return _replace_in_text(
            df.drop("attempt"),
            [(escape, character) for character, escape in _ESCAPES[::-1]],
        )

    def _folders(
        self, table: str, batches: Sequence[str] | None = None
    ) -> dict[str, str]:
        manifests = self._receipts.all(
            table, None if batches is None else [*batches, _MULTI_BATCH]
        )
        folders = {
            batch: folder
            for manifest in reversed(manifests)
            for batch, folder in manifest["folders"].items()
        }
        return (
            folders
            if batches is None
            else {batch: folders[batch] for batch in batches if batch in folders}
        )

    def _write(
        self, table: str, df: DataFrame, single_batch: str | None = None
    ) -> list[str]:
        attempt = uuid.uuid4().hex
        writer = (
            _replace_in_text(df, _ESCAPES).withColumn("attempt", lit(attempt)).write
        )
        writer = writer.partitionBy("batch", "attempt").options(
            **_CSV_OPTIONS, timestampNTZFormat=_TIMESTAMP_FORMAT
        )
        writer.csv(f"{self.root}/{table}", mode="append")
        written_paths = find_paths(
            self.spark,
            self.root,
            f"{table}/batch={single_batch or '*'}/attempt={attempt}",
        )
        folders = {
            folder.split("/")[1].removeprefix("batch="): folder
            for folder in written_paths
        }
        if folders:
            self._receipts.add(
                table, {"folders": folders}, [single_batch or _MULTI_BATCH]
            )
        return sorted(folders)


def _replace_in_text(
    df: DataFrame, replacements: Sequence[tuple[str, str]]
) -> DataFrame:
    def build_expr(name: str) -> str:
        sql = f"`{name}`"
        for old, new in replacements:
            sql = f"replace({sql}, r'{old}', r'{new}')"
        return f"{sql} AS `{name}`"

    return df.selectExpr(
        [
            build_expr(name) if dtype == "string" and name != "batch" else f"`{name}`"
            for name, dtype in df.dtypes
        ]
    )
