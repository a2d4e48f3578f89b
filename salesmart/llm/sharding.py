"""Seeded two-pass shuffle into equal-sized shards, using only built-in Spark functions.

The first pass partitions records by a seeded hash into buckets that fit in memory. The second applies a Fisher-Yates
shuffle to each bucket. Concatenating the buckets gives a uniform permutation of all records, which is then split into
shards. Full records cross the network only once; everything else is computed from their fingerprints.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    expr,
    first,
    flatten,
    get,
    lit,
    log2,
    octet_length,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import BinaryType, DataType, StringType

from salesmart.llm.frames import (
    nest_rows,
    let,
    explode_copies,
    stored,
    unnest_rows,
    hash128,
)
from salesmart.operators.running import add_preceding_aggregates
from salesmart.scratch import temporary_scratch_dir

# Per-record overhead on top of the field sizes. It also bounds the number of records per bucket.
_RECORD_OVERHEAD_BYTES = 128


def shuffle_into_shards(
    records: DataFrame, num_shards: int, seed: int = 0, bucket_bytes: int = 8 << 20
) -> DataFrame:
    """Add zero-based ``shard`` and ``slot`` (consecutive per shard) columns. Shard sizes differ by at most one row.

    The order depends only on record contents and the arguments, not on partitioning or retries. Any schema is
    supported, including nulls in any column. Duplicate texts, and even identical rows, are shuffled independently.
    """
    if num_shards < 1 or bucket_bytes < 1:
        raise ValueError("shards and bucket_bytes must be positive")
    fingerprinted = _add_fingerprints(records)
    with temporary_scratch_dir(records.sparkSession, "census") as scratch_dir:
        stats = fingerprinted.groupBy("fingerprint").agg(
            F.count("*").alias("copies"), F.sum("bytes").alias("bytes")
        )
        stats = stored(stats, scratch_dir)
        totals = stats.agg(F.sum("copies"), F.sum("bytes"), F.max("copies")).first()
        row_count, total_bytes, max_copies = (total or 1 for total in totals)
        num_buckets = lit(math.ceil(total_bytes / bucket_bytes))
        bucket = pmod(xxhash64(lit(seed), "fingerprint", "copy"), num_buckets).cast(
            "int"
        )
        sizes = explode_copies(stats).groupBy(bucket.alias("bucket")).count()
        offsets = stored(
            add_preceding_aggregates(
                sizes, ["bucket"], sums={"start": col("count")}, within=scratch_dir
            )
        )

    if max_copies > 1:
        deduped = fingerprinted.groupBy("fingerprint").agg(
            first("row").alias("row"), F.count("*").alias("copies")
        )
        numbered = explode_copies(deduped)
    else:
        numbered = fingerprinted.withColumn("copy", lit(0).cast("long"))

    row_index = (
        row_number().over(Window.partitionBy("bucket").orderBy("fingerprint", "copy"))
        - 1
    )
    bucketed = _partition_round_robin(numbered.withColumn("bucket", bucket)).select(
        "row", "bucket", row_index.alias("arrival")
    )
    permutation = fisher_yates(col("count").cast("int"), xxhash64(lit(seed), "bucket"))
    # The permutations hold one element per input row in total, so they must not be broadcast.
    permutations = (
        _partition_round_robin(offsets)
        .select("bucket", "start", permutation.alias("places"))
        .hint("merge")
    )
    position = col("start") + col("places")[col("arrival")]
    shuffled = bucketed.join(permutations, "bucket").select(
        "row", position.alias("position")
    )
    shuffled = shuffled.withColumn(
        "shard", expr(f"position * {num_shards} DIV {row_count}")
    )
    slot = expr(f"position - (shard * {row_count} + {num_shards - 1}) DIV {num_shards}")
    return unnest_rows(shuffled, shard=col("shard").cast("int"), slot=slot)


def write_shards(
    records: DataFrame,
    path: str,
    num_shards: int,
    seed: int = 0,
    bucket_bytes: int = 8 << 20,
) -> DataFrame:
    """Shuffle the records, write them to a new Parquet directory partitioned by shard, and return the written data.

    Each file is sorted by ``slot``. A shard may span several files; merge them by ``slot`` to read it in order.
    """
    shuffled = shuffle_into_shards(records, num_shards, seed, bucket_bytes)
    shuffled.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    return records.sparkSession.read.schema(shuffled.schema).parquet(path)


def fisher_yates(count: Column, seed: Column) -> Column:
    """Return the final positions of ``count`` >= 1 items after swapping each item i in turn with a random index <= i.

    Spark arrays are immutable, so applying the swaps directly would take quadratic time. Each item's moves are traced
    instead: item i stays at its swap target until a later step j picks that index and moves it to j, and so on.
    """
    steps = sequence(lit(0), count - 1)

    def pick_index(step: Column) -> Column:
        return pmod(xxhash64(seed, step), step + 1).cast("int")

    def make_move(position: Column, step: Column, displaced: bool) -> Column:
        return struct(
            position.alias("place"),
            step.alias("step"),
            lit(displaced).alias("displaced"),
        )

    def find_next_steps(sorted_moves: Column) -> Column:
        """Return the step at which each item next moves: first for all inserted items, then for all displaced ones."""

        def find_next_step(move: Column, index: Column) -> Column:
            next_move = get(sorted_moves, index + 1)
            next_step = when(next_move["place"] == move["place"], next_move["step"])
            return struct(
                move["displaced"].alias("displaced"),
                move["step"].alias("step"),
                next_step.alias("leaves"),
            )

        return transform(
            sort_array(transform(sorted_moves, find_next_step)),
            lambda entry: entry["leaves"],
        )

    def resolve_positions(next_steps: Column) -> Column:
        successors = transform(
            steps, lambda pos: coalesce(next_steps[count + pos], pos)
        )
        doubling_rounds = sequence(lit(0), ceil(log2(count)).cast("int"))
        resolved = aggregate(
            doubling_rounds,
            successors,
            lambda acc, _: transform(acc, lambda pos: acc[pos]),
        )
        return let(
            resolved,
            lambda dest: transform(
                steps, lambda i: coalesce(dest[next_steps[i]], pick_index(i))
            ),
        )

    move_pairs = transform(
        steps,
        lambda i: array(make_move(pick_index(i), i, False), make_move(i, i, True)),
    )
    return let(let(sort_array(flatten(move_pairs)), find_next_steps), resolve_positions)


def _partition_round_robin(df: DataFrame) -> DataFrame:
    """Distribute buckets evenly across partitions. Hash partitioning would leave some tasks heavily skewed."""
    return df.repartitionById(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), "bucket"
    )


def _add_fingerprints(records: DataFrame) -> DataFrame:
    """Nest each record under ``row`` and add a ``fingerprint`` of all its fields and its estimated size in ``bytes``."""
    hash_inputs = []
    size = lit(_RECORD_OVERHEAD_BYTES).cast("long")
    for field in records.schema:
        value = col("row")[field.name]
        is_unhashable = any(
            type_name in field.dataType.simpleString()
            for type_name in ("map<", "variant")
        )
        hash_inputs += [
            value.isNull(),
            value.cast("string") if is_unhashable else value,
        ]
        size += zeroifnull(_estimate_field_bytes(value, field.dataType))
    return nest_rows(records).withColumns(
        {"fingerprint": hash128(*hash_inputs), "bytes": size}
    )


def _estimate_field_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StringType | BinaryType):
        return octet_length(value)
    return (
        octet_length(value.cast("string"))
        if data_type.typeName() in ("array", "map", "struct")
        else lit(8)
    )
