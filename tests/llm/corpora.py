"""Small synthetic text corpora for tests."""

import random

import pyarrow as pa
from pyspark.sql.functions import lit

# Names that collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "data",
    "doc",
    "digest",
    "count",
    "group",
    "size",
    "copy",
    "result",
    "odd.`name",
)


def random_words(seed, num_words, vocab_size=5000):
    rng = random.Random(seed)
    suffixes = ["", "", "é", ".", "longer-ending"]
    return [
        f"w{rng.randrange(vocab_size)}{rng.choice(suffixes)}" for _ in range(num_words)
    ]


def apply_random_edits(words, seed, num_edits):
    rng, words = random.Random(seed), list(words)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return words


def edge_case_documents():
    """Return rows with exact and near-duplicate texts, shared passages, nulls, blanks, duplicate rows and a long text."""
    base_words = random_words(1, 150)
    passage = random_words(2, 70)
    texts = [
        None,
        "",
        " \t\r\n",
        "x",
        "X",
        "a b",
        "a  b",
        "a\u00a0b",
        "a" * 101,
        "ab " * 400,
        "ab " * 60,
        "日本語😀" * 40,
    ]
    texts += [
        " ".join(base_words),
        "\n ".join(base_words),
        " ".join(base_words).upper(),
        " ".join(base_words + base_words),
    ]
    texts += [" ".join(random_words(3, 30_000))]
    texts += [
        " ".join(apply_random_edits(base_words, seed, seed % 5)) for seed in range(12)
    ]
    texts += [
        " ".join(random_words(seed, seed) + passage + random_words(-seed - 99, 30))
        for seed in range(10, 22)
    ]
    random.Random(0).shuffle(texts)
    rows = [(index * 3 - 10, text) for index, text in enumerate(texts)]
    return [
        *rows,
        *rows[:6],
        *[(2**40, " ".join(random_words(4, 80)))] * 3,
        (None, " ".join(passage + random_words(5, 60))),
    ]


def documents(spark, rows, add_conflicting_columns=True):
    ids, texts = zip(*rows, strict=True) if rows else ((), ())
    df = spark.createDataFrame(
        pa.table(
            {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
        )
    )
    extra_columns = (
        [lit(name).alias(name) for name in CONFLICTING_COLUMNS]
        if add_conflicting_columns
        else []
    )
    return df.select("*", *extra_columns).repartition(3)


def records(df):
    return df.toArrow().to_pylist()


def corpus_sort_key(doc_id):
    return doc_id is None, doc_id
