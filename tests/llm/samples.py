"""Sample data and helpers for the corpus tests. All texts are synthetic."""

import random
import tracemalloc

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.sources.workspace import create_local_dataframe

DOCUMENT_COLUMNS = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Temporary column names used by the operators and their helpers, plus one that needs quoting.
INTERNAL_COLUMN_NAMES = [
    "row",
    "node",
    "digest",
    "stop",
    "template",
    "_salt",
    "_lookup_key",
    "odd.name",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "one",
    "  leading and   trailing  \n\n",
    "It's we'll THEY'VE don't, isn't.\nNew line.\n\nAnother  one!?",
    "12345 6.7 8,9 -- (x) [y] $5",
    "no\u00a0break\u2003em \u00a0 \u3000wide\u0085next \x1c\x00nul",
    "Cafe\u0301 café ΟΔΟΣ İstanbul ß ǅ \u0301mark",
    "Привет, мир. 日本語のテキスト 🙂🙂 👩\u200d💻",
    "a  <|endoftext|> b<|startoftext|>c <|ENDOFTEXT|> <|endoftext|",
    "a" * 3000,
    "thequickbrownfox" * 300,
    "a long text goes on and on. " * 20_000,
]


def words(seed: int, count: int) -> list[str]:
    """Generate seeded random words that are unlikely to repeat."""
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghijklmnop", k=7)) for _ in range(count)]


def make_documents(
    spark: SparkSession, texts, ids=None, langs=None, sources=None
) -> DataFrame:
    texts = list(texts)
    nulls = [None] * len(texts)
    columns = ids or range(len(texts)), texts, langs or nulls, sources or nulls
    rows = [
        (*row, row[1] and len(row[1]) or None) for row in zip(*columns, strict=True)
    ]
    return create_local_dataframe(spark, rows, DOCUMENT_COLUMNS)


def with_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add columns whose names collide with internal columns and the given output columns."""
    names = [*INTERNAL_COLUMN_NAMES, *output_columns]
    return df.select("*", *(F.lit("extra").alias(name) for name in names))


def assert_extra_columns_preserved(df: DataFrame) -> None:
    assert len({name.lower() for name in df.columns}) == len(df.columns)
    first_row = df.first()
    assert all(first_row[name] == "extra" for name in INTERNAL_COLUMN_NAMES)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def measure_peak_memory(func) -> tuple:
    """Call `func` and return its result and its peak Python and NumPy memory usage in bytes."""
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
