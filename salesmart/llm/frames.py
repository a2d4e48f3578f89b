"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    explode,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    shiftright,
    struct,
    transform,
    xxhash64,
)

from salesmart.scratch import materialize

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_SCRATCH_WRITE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}
_COPIES_PER_TASK = 65_536
_SIEVE_WORDS = 1 << 20
_KEYS_PER_WORD = 4


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def text_bytes() -> Column:
    """Return the text as UTF-8 bytes, so that a malformed string cannot fail a task in a Python worker."""
    return text_or_empty().cast("binary")


def document_key() -> Column:
    """Build the key that identifies and orders documents. It is never null, so it is safe to use as a join key."""
    doc_id = col("doc_id")
    return struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("doc_id"),
        xxhash64(text_bytes()).alias("digest"),
    )


def hash128(*values: Column) -> Column:
    """Compute a 128-bit hash. With only 64 bits, collisions become likely at a few billion rows."""
    return struct(
        xxhash64(lit(1), *values).alias("high"), xxhash64(lit(2), *values).alias("low")
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, so that array functions do not re-evaluate it per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def nest_rows(rows: DataFrame, /, **extra_columns: Column) -> DataFrame:
    """Nest each row in a ``row`` struct, so that its column names cannot collide with the added ``extra_columns``."""
    return rows.select(
        struct("*").alias("row"),
        *[value.alias(name) for name, value in extra_columns.items()],
    )


def unnest_rows(rows: DataFrame, /, **result_columns: Column) -> DataFrame:
    """Restore the columns nested by ``nest_rows``. ``result_columns`` replace same-named columns or are appended."""
    columns = {
        name.lower(): col("row")[name].alias(name)
        for name in rows.schema["row"].dataType.names
    }
    return rows.select(
        *(
            columns
            | {name: value.alias(name) for name, value in result_columns.items()}
        ).values()
    )


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows, without shuffling them, into those that may match the materialized ``keys`` and those that cannot.

    Only the possible matches then need to be shuffled for a join. The Bloom filter is broadcast as a bitmap of up to
    about a million 64-bit words. If there are enough keys to saturate it, every row is treated as a possible match.
    """
    n_keys = keys.count()
    if n_keys > 64 * _SIEVE_WORDS:
        return rows, rows.limit(0)
    bit_index = pmod(
        xxhash64(*on), lit(64 * min(_SIEVE_WORDS, n_keys // _KEYS_PER_WORD + 1))
    ).cast("int")
    word_index = shiftright(bit_index, 6)
    bit_mask = call_function("shiftleft", lit(1).cast("long"), bit_index % 64)
    bitmap = broadcast(
        keys.groupBy(word_index.alias("word")).agg(bit_or(bit_mask).alias("bits"))
    )
    is_set = (word_index == col("word")) & (bit_mask.bitwiseAND(col("bits")) != 0)
    return rows.join(bitmap, is_set, "left_semi"), rows.join(
        bitmap, is_set, "left_anti"
    )


def keep_canonical_rows(documents: DataFrame, groups: DataFrame) -> DataFrame:
    """Deduplicate ``documents``, keeping one canonical row per group.

    ``groups`` holds each document's ``key``, row count (``copies``) and group's canonical key (``keeper``). A Bloom
    filter lets documents that are neither dropped nor repeated skip the shuffle.
    """
    affected = stored(
        groups.filter("key != keeper OR copies > 1").select("key", "keeper")
    )
    candidates, unaffected = split_by_bloom_filter(
        nest_rows(documents, key=document_key()), affected, ["key"]
    )
    deduplicated = candidates.groupBy("key").agg(
        min_by("row", xxhash64(col("row").cast("string"))).alias("row")
    )
    return unnest_rows(
        unaffected.unionByName(
            deduplicated.join(affected.filter("key != keeper"), "key", "left_anti")
        )
    )


def explode_copies(rows: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, with a zero-based ``copy`` index. Large counts are split across tasks."""
    last_index = col("copies") - 1
    extra_offsets = sequence(lit(_COPIES_PER_TASK), last_index, lit(_COPIES_PER_TASK))
    extra_starts = (
        rows.filter(last_index >= _COPIES_PER_TASK)
        .withColumn("copy", explode(extra_offsets))
        .repartition("copy")
    )
    starts = rows.withColumn("copy", lit(0).cast("long")).unionByName(extra_starts)
    return starts.withColumn(
        "copy",
        explode(
            sequence("copy", least(last_index, col("copy") + _COPIES_PER_TASK - 1))
        ),
    )


def stored(rows: DataFrame, within: str | None = None) -> DataFrame:
    """Materialize ``rows`` and clean up their shuffle files immediately, so only one step's shuffles use disk space."""
    with _temporary_conf_defaults(rows.sparkSession, _SCRATCH_WRITE_CONF):
        return materialize(rows, within)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at 2 MB unless the session already sets a limit. Text grows tenfold as arrays."""
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, "2m")


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` for config keys that are not already set on the session."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
