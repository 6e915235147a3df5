"""Small synthetic corpora with edge-case rows for testing operators."""

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two  WORDS\n",
    "ÉCOLE école Straße \u212a \u00a0 non\u2003breaking \U0001f600 日本語のテキスト",
    "nul\x00byte and \x1c\x1d separators\x85too",
    "same text, twice over and over again",
    "same text, twice over and over again",
]

# Names that the operators use for their own intermediate or result columns.
CONFLICTING_COLUMN_NAMES = (
    "arcs count draw fingerprint id label length node part pattern place row score seed size "
    "taken_for text_hash tie unit value _key _hash"
).split()

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_TO_LOWER))


def generate_text(seed: int, num_words: int, vocab_size: int = 2000) -> str:
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "ter", "on", "su", "ré", "ban", "ix", "the"]

    def generate_word() -> str:
        word = "".join(
            syllables[int(digit)] for digit in str(rng.randrange(vocab_size))
        )
        return word + rng.choice([""] * 12 + [",", ".", ".\n"])

    return " ".join(generate_word() for _ in range(num_words))


def make_documents_df(
    spark: SparkSession, texts: list, ids: list | None = None, **extra_cols: list
) -> DataFrame:
    """Build a documents DataFrame with three partitions and extra, conflicting column names."""
    columns = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    return with_conflicting_columns(
        spark.createDataFrame(pa.table(columns | extra_cols)).repartition(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    names = [
        name for name in (*CONFLICTING_COLUMN_NAMES, "a.b") if name not in df.columns
    ]
    return df.withColumns({name: F.lit("extra") for name in names})


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    rows = df.collect()
    rows_by_id = {row[key]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
