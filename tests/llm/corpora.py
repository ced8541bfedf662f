"""Builders for small test corpora. All text is synthetic."""

import random
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeloom.functions.fields import exact_column
from tests.builders import make_df
from tests.llm.brute_force import Document

SCHEMA = "doc_id bigint, text string, lang string, source string"

# Names that collide with the operators' internal columns, plus one that needs quoting.
CLASHING_COLUMNS = [
    "row",
    "rank",
    "tag",
    "digest",
    "line",
    "Key",
    "spans",
    "size",
    "address",
    "a.`b",
]

_SYLLABLES = "ka lo mi ren tu sha ve ni dor pa el fin go ur zé bö".split()


def random_text(
    rng: random.Random, word_count: int, syllables: list[str] = _SYLLABLES
) -> str:
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(word_count)
    )


def with_replaced_words(rng: random.Random, text: str, count: int) -> str:
    words = text.split(" ")
    for i in rng.sample(range(len(words)), count):
        words[i] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def edge_case_documents(first_id: int = 9_000) -> list[Document]:
    """Return null, empty, blank, Unicode and very long texts, null/extreme ids and duplicates."""
    rng = random.Random(0)
    texts = [None, None, "", " \t\n\r\v\f", "\n", "x", "😀 𝒜 世界 a b\x00", "12 34 !?"]
    duplicate_doc = (first_id - 1, random_text(rng, 30))
    return [
        *enumerate([*texts, random_text(rng, 30_000)], first_id),
        *[duplicate_doc] * 3,
        (None, random_text(rng, 25)),
        (None, None),
        (-(2**63), random_text(rng, 25)),
    ]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame from `rows`, adding each of the `CLASHING_COLUMNS`."""
    extra_columns = (F.lit(name).alias(name) for name in CLASHING_COLUMNS)
    return make_df(spark, SCHEMA, rows).select("*", *extra_columns)


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    """Count rows by their values in `columns`, asserting that `CLASHING_COLUMNS` are unchanged."""
    rows = df.select(*columns, *map(exact_column, CLASHING_COLUMNS)).collect()
    assert all(list(row[len(columns) :]) == CLASHING_COLUMNS for row in rows)
    return Counter(_to_hashable(row[: len(columns)]) for row in rows)


def _to_hashable(value):
    if isinstance(value, list | tuple):
        return tuple(map(_to_hashable, value))
    return bytes(value) if isinstance(value, bytearray) else value
