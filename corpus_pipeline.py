"""Pipeline that turns raw documents into packed training sequences.

Each stage reads the output of the previous one. All stages except the last preserve their input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit

from salesmart.llm.exact_dedup import drop_exact_duplicates
from salesmart.llm.frames import nest_rows, stored, unnest_rows
from salesmart.llm.jaccard_join import drop_near_duplicates
from salesmart.llm.jobs import read_table, pack_training_documents
from salesmart.llm.language_id import LanguageIdentifier
from salesmart.llm.suffix_dedup import remove_repeated_strings
from salesmart.scratch import temporary_scratch_dir


def filter_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the documents' labels and drop documents that match no known language."""
    predictions = LanguageIdentifier.fit(docs).predict(
        nest_rows(docs, text=col("text"))
    )
    return unnest_rows(predictions.filter(~col("rejected")))


def deduplicate_exact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents whose text is identical apart from whitespace, keeping the first."""
    return drop_exact_duplicates(docs)


def deduplicate_fuzzy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard threshold of 0.8 on 5-word shingles)."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def deduplicate_substrings(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove later occurrences of 100-byte substrings, update ``n_chars`` and drop documents that become empty."""
    # Nest the input columns in a struct so the operator cannot overwrite them. Blank the nested text to avoid a copy.
    nested = nest_rows(docs, doc_id=col("doc_id"), text=col("text"))
    deduped = remove_repeated_strings(
        nested.withColumn("row", col("row").withField("text", lit(""))), min_bytes=100
    )
    updated_columns = {"text": col("text")}
    if "n_chars" in docs.columns:
        updated_columns["n_chars"] = length("text").cast(
            docs.schema["n_chars"].dataType
        )
    return unnest_rows(deduped.filter("n_removed = 0 OR text != ''"), **updated_columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their chunks into 1,024-token sequences."""
    return pack_training_documents(docs)


STAGES = [
    ("language_id", filter_known_languages),
    ("exact_dedup", deduplicate_exact),
    ("jaccard_join", deduplicate_fuzzy),
    ("suffix_array_dedup", deduplicate_substrings),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    *cleaning_stages, (_, last_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with temporary_scratch_dir(spark, "stages") as scratch_dir:
        for _, stage in cleaning_stages:
            docs = stored(stage(spark, docs, sf_dir), scratch_dir)
        return stored(last_stage(spark, docs, sf_dir))
