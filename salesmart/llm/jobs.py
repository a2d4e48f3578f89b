"""Corpus jobs that take ``(spark, source_dir)``. Each reports on a full table, returning digests instead of text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    trim,
)

from salesmart.llm.bpe import Vocabulary, encode
from salesmart.llm.chat import audit_windows, build_chat_windows
from salesmart.llm.embedding_dedup import find_embedding_duplicates
from salesmart.llm.exact_dedup import find_duplicate_groups, normalize_whitespace
from salesmart.llm.frames import text_bytes, text_or_empty
from salesmart.llm.jaccard_join import similarity_components
from salesmart.llm.language_id import LanguageIdentifier
from salesmart.llm.packing import pack
from salesmart.llm.sharding import write_shards
from salesmart.llm.substring_dedup import remove_repeated_passages
from salesmart.llm.suffix_dedup import remove_repeated_strings
from salesmart.scratch import new_scratch_path

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 0
NUM_SHARDS = 40
RECORD_HEADER_BYTES = 16


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def _read_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "documents").select("doc_id", "text")


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report what remains of each document after removing 50-word passages that occur in earlier documents."""
    normalized_text = trim(normalize_whitespace(text_or_empty()))
    deduplicated = remove_repeated_passages(
        _read_texts(spark, source_dir), min_words=50
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each document's language after training on two thirds of them. The rest are marked ``held_out``."""
    documents = read_table(spark, source_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    predictions = LanguageIdentifier.fit(documents.filter(~held_out)).predict(
        documents.select("doc_id", "text")
    )
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        "cross_entropy",
        "rejected",
    )


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find connected components of documents whose 4-word shingles have a Jaccard similarity of at least 0.85."""
    return similarity_components(
        _read_texts(spark, source_dir), shingle_words=4, threshold=0.85
    )


def repeated_strings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report what remains of each document after removing later occurrences of repeated 100-byte substrings."""
    return remove_repeated_strings(
        _read_texts(spark, source_dir), min_bytes=100
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def shuffled_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the documents to 40 shuffled shards with equal row counts, and return each document's location."""
    written = write_shards(
        read_table(spark, source_dir, "documents"),
        new_scratch_path(spark, "shards"),
        NUM_SHARDS,
    )
    return written.select(
        "doc_id",
        (octet_length(text_bytes()).cast("long") + RECORD_HEADER_BYTES).alias("size"),
        crc32(text_bytes()).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Map each document to the canonical document of its duplicate group, ignoring whitespace differences."""
    return find_duplicate_groups(_read_texts(spark, source_dir))


def chat_report(conversations: DataFrame) -> DataFrame:
    """Format conversations as sequence-length training windows, and audit each conversation from its windows."""
    return audit_windows(
        build_chat_windows(
            conversations, Vocabulary.load(BYTE_VOCABULARY), SEQUENCE_TOKENS
        )
    )


def similar_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each embedding's links and connected component at a cosine similarity threshold of 0.95."""
    return find_embedding_duplicates(
        read_table(spark, source_dir, "embeddings"), min_cosine=0.95
    )


def token_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    return encode(
        _read_texts(spark, source_dir),
        Vocabulary.load(WORD_VOCABULARY),
        with_decoded=True,
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the placement of each document piece in 1,024-token sequences, with a checksum of its token ids."""
    return pack_training_documents(_read_texts(spark, source_dir)).drop("ids")


def pack_training_documents(documents: DataFrame) -> DataFrame:
    """Pack documents into training sequences, returning each piece with its ``ids`` and their checksum."""
    pieces = pack(
        documents, Vocabulary.load(BYTE_VOCABULARY), SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )
