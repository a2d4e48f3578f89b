"""Exact deduplication by content-defined chunking, using only built-in Spark functions.

Each text is split at content-defined boundaries and represented by its recipe: the ordered list of its chunk ids. The
distinct chunks are shuffled once, to verify byte by byte that each id maps to exactly one chunk. After that only
recipes are shuffled, at about 1% of the size of the text. Texts are never treated as equal based on a hash alone.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    flatten,
    get,
    lit,
    pmod,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    row_number,
    sequence,
    sha2,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from salesmart.llm.frames import (
    document_key,
    keep_canonical_rows,
    let,
    explode_copies,
    stored,
    text_or_empty,
)
from salesmart.scratch import temporary_scratch_dir

# Matches any run of ASCII whitespace other than a single space.
_IRREGULAR_WHITESPACE = r"\s(?:\s+|(?<! ))"
# Chunks are made of phrases, which end at a full stop or after 256 characters.
_PHRASE = r"(?s)[^.]{0,255}."
_MEAN_CHUNK_PHRASES = 16
_MAX_CHUNK_PHRASES = 128


def find_duplicate_groups(
    documents: DataFrame, fingerprint_bits: int = 64
) -> DataFrame:
    """Group texts that are identical after collapsing each run of ASCII whitespace to one space, without trimming.

    For each input row, returns ``doc_id``, ``keep_id`` (the group's smallest id), ``group_size`` (its row count),
    ``kept`` and ``text_sha256`` (of the normalized text). Exactly one row per group is kept, even if that row is
    duplicated. Null and empty texts form one group, and a null id is kept only if the group has no non-null id.

    Lowering ``fingerprint_bits`` causes more chunk collisions, which costs time but never changes the result.
    """
    groups = explode_copies(_group_duplicates(documents, fingerprint_bits))
    return groups.select(
        "key.doc_id",
        col("keeper.doc_id").alias("keep_id"),
        "group_size",
        ((col("key") == col("keeper")) & (col("copy") == 0)).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(
    documents: DataFrame, fingerprint_bits: int = 64
) -> DataFrame:
    """Return the rows that ``find_duplicate_groups`` marks as kept, unchanged and with all their columns."""
    with temporary_scratch_dir(documents.sparkSession, "groups") as scratch_dir:
        return keep_canonical_rows(
            documents, _group_duplicates(documents, fingerprint_bits, scratch_dir)
        )


def normalize_whitespace(text: Column) -> Column:
    return regexp_replace(text, _IRREGULAR_WHITESPACE, " ")


def content_defined_chunks(text: Column) -> Column:
    """Split text into chunks at boundaries chosen by phrase hash, so that an edit affects only nearby chunks."""

    def chunk_end(starts: Column, index: Column, phrases: Column) -> Column:
        return coalesce(get(starts, index + 1), size(phrases))

    def start_or_null(phrase: Column, index: Column) -> Column:
        return when(
            (index == 0) | (pmod(xxhash64(phrase), lit(_MEAN_CHUNK_PHRASES)) == 0),
            index,
        )

    def build_chunks(phrases: Column) -> Column:
        def split_oversized_chunks(starts: Column) -> Column:
            step = lit(_MAX_CHUNK_PHRASES)
            return flatten(
                transform(
                    starts,
                    lambda start, i: sequence(
                        start, chunk_end(starts, i, phrases) - 1, step
                    ),
                )
            )

        def concat_phrases(starts: Column) -> Column:
            return transform(
                starts,
                lambda start, i: concat_ws(
                    "",
                    F.slice(phrases, start + 1, chunk_end(starts, i, phrases) - start),
                ),
            )

        boundaries = F.filter(
            transform(phrases, start_or_null), lambda start: start.isNotNull()
        )
        return let(let(boundaries, split_oversized_chunks), concat_phrases)

    return let(regexp_extract_all(text, lit(_PHRASE), 0), build_chunks)


def _group_duplicates(
    documents: DataFrame, fingerprint_bits: int, output_dir: str | None = None
) -> DataFrame:
    """Return one row per document, with its ``key``, row count (``copies``) and group's canonical key (``keeper``)."""
    texts = documents.select(
        document_key().alias("key"), normalize_whitespace(text_or_empty()).alias("text")
    )
    with temporary_scratch_dir(documents.sparkSession, "recipes") as scratch_dir:
        recipes = _assign_chunk_ids(
            texts,
            lambda chunk: shiftright(xxhash64(chunk), 64 - fingerprint_bits),
            scratch_dir,
        )
        recipes = stored(
            recipes.groupBy("key", "text_sha256", "recipe").agg(
                count("*").alias("copies")
            ),
            scratch_dir,
        )
        groups = recipes.groupBy("recipe").agg(
            F.min("key").alias("keeper"), F.sum("copies").alias("group_size")
        )
        # Materialize so that the join shares neither shuffle with an aggregation and Spark can split skewed recipes.
        groups = stored(groups.filter("group_size > 1"), scratch_dir)
        return stored(
            recipes.join(groups, "recipe", "left").select(
                "key",
                "copies",
                "text_sha256",
                coalesce("keeper", "key").alias("keeper"),
                coalesce("group_size", "copies").alias("group_size"),
            ),
            output_dir,
        )


def _assign_chunk_ids(
    texts: DataFrame, fingerprint: Callable[[Column], Column], scratch_dir: str
) -> DataFrame:
    """Build each text's recipe from chunk fingerprints, adding variant numbers to resolve fingerprint collisions."""
    chunks = texts.select(
        "key", posexplode(content_defined_chunks(col("text"))).alias("place", "chunk")
    )
    distinct_chunks = chunks.select("chunk").distinct()
    fingerprint_counts = distinct_chunks.groupBy(
        fingerprint(col("chunk")).alias("fingerprint")
    ).count()
    collisions = stored(
        fingerprint_counts.filter("count > 1").select("fingerprint"), scratch_dir
    )

    recipes = texts.select(
        "key",
        sha2("text", 256).alias("text_sha256"),
        transform(content_defined_chunks(col("text")), fingerprint).alias("recipe"),
    )
    if collisions.isEmpty():
        return recipes

    colliding_chunks = chunks.withColumn("fingerprint", fingerprint(col("chunk"))).join(
        collisions, "fingerprint", "left_semi"
    )
    colliding_chunks = stored(colliding_chunks, scratch_dir)
    variant = row_number().over(Window.partitionBy("fingerprint").orderBy("chunk"))
    variants = stored(
        colliding_chunks.select("fingerprint", "chunk")
        .distinct()
        .withColumn("variant", variant),
        scratch_dir,
    )
    variants_by_key = (
        colliding_chunks.join(variants, ["fingerprint", "chunk"])
        .groupBy("key")
        .agg(sort_array(collect_set(struct("place", "variant"))).alias("variants"))
    )
    return recipes.join(variants_by_key, "key", "left").withColumn(
        "recipe", struct("recipe", "variants")
    )
