"""Synthetic texts and DataFrames for the corpus operator tests."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Output and intermediate column names used by the operators, plus names that require quoting.
CONFLICTING_COLUMN_NAMES = (
    "score",
    "predicted",
    "spans",
    "n_words",
    "n_tokens",
    "features",
    "digest",
    "bytes",
    "id",
    "hash",
    "row",
    "group",
    "size",
    "start",
    "count",
    "term",
    "toxic",
    "carried",
    "block",
    "length",
    "payload",
    "_salt",
    "_0",
    "a.b",
    "c`d",
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n",
    "x",
    "Ünïcödé ΣΟΦΟΣ 漢字 🙂",
    "nul\x00inside",
    "\N{BYTE ORDER MARK}mark",
    "12 34",
)


def words(rng: random.Random, n_words: int, vocab_size: int = 5000) -> list[str]:
    """Sample synthetic words uniformly from a vocabulary of ``vocab_size`` words."""
    syllables = "ba de fi go hu ka le mi no pu ra se ti vo wu za".split()
    word_ids = (rng.randrange(vocab_size) for _ in range(n_words))
    return [
        "".join(syllables[int(digit, 16)] for digit in f"{word_id:x}")
        for word_id in word_ids
    ]


def random_text(rng: random.Random, n_words: int, vocab_size: int = 5000) -> str:
    """Generate a text of ``n_words`` synthetic words."""
    return " ".join(words(rng, n_words, vocab_size))


def with_doc_ids(texts: Iterable[str | None]) -> list[tuple[int, str | None]]:
    """Return ``(doc_id, text)`` rows with sequential IDs."""
    return list(enumerate(texts))


def table(
    spark: SparkSession,
    rows: Sequence[tuple],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a DataFrame coalesced to two partitions, with extra columns to expose name conflicts."""
    df = spark.createDataFrame(rows, schema).coalesce(2)
    return df.select(
        "*",
        *(
            F.lit("extra").alias(name)
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        ),
    )
