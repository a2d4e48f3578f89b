"""Working space that every executor can reach, beneath the folder named in ``spark.checkpoint.dir``."""

import atexit
import functools
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch directory path."""
    return f"{_shared_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def temporary_scratch_dir(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Create a scratch directory and delete it when the context exits."""
    scratch_dir = new_scratch_path(spark, prefix)
    path = spark._jvm.org.apache.hadoop.fs.Path(scratch_dir)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    fs.mkdirs(path)
    try:
        yield scratch_dir
    finally:
        fs.delete(path, True)


def compressed_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer configured to write full tables as Zstandard-compressed Parquet.

    Snappy, the default, barely compresses hex strings such as UUIDs and hashed keys. Zstandard halves their size, and
    compresses numeric columns so well that dictionary encoding them is not worth the overhead.
    """
    codec = {
        "compression": "zstd",
        "parquet.compression.codec.zstd.level": 1,
        "parquet.enable.dictionary": False,
    }
    dictionary_options = {
        f"parquet.enable.dictionary#{name}": True
        for name, dtype in df.dtypes
        if dtype == "string"
    }
    return df.write.options(**codec, **dictionary_options)


def materialize(
    df: DataFrame, parent_dir: str | None = None, compact: bool = False
) -> DataFrame:
    """Write ``df`` to shared storage, in a new scratch directory or under ``parent_dir``, and read it back.

    The result has no lineage, survives executor loss and has accurate size statistics for join planning. Set
    ``compact`` for wide rows. Key-only data would compress so well that Spark would broadcast too many rows.
    """
    spark = df.sparkSession
    path = (
        f"{parent_dir}/{uuid.uuid4().hex}"
        if parent_dir
        else new_scratch_path(spark, "rows")
    )
    (compressed_writer(df) if compact else df.write).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _local_root()


@functools.cache
def _local_root() -> str:
    """Return a fallback scratch root for local mode, which is deleted on process exit."""
    temp_dir = tempfile.TemporaryDirectory(
        prefix="salesmart-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    return Path(temp_dir.name).as_uri()
