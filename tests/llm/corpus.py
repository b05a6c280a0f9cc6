"""Helpers for building small test corpora. All texts, including malformed ones, are synthetic."""

import random
import re
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit
from pyspark.sql.types import LongType

from tests.samples import records
from trailhouse.schemas import TEXT, columns
from trailhouse.sources.literals import literal_dataframe

DOCUMENTS = columns(
    doc_id=LongType(), text=TEXT, lang=TEXT, source=TEXT, n_chars=LongType()
)
PAGES = columns(page_id=LongType(), url=TEXT, html=TEXT)

# Column names that the operators use internally.
_CONFLICTING_COLUMNS = (
    "row row_key row_no size kept keeper digest fingerprint group words number offset start length"
    " shard slot stream epoch block payload sha256 script score keywords pieces ids language _range"
).split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(
    seed: int, n_words: int = 120, syllables: str = "the an er on re in ed st ing ly"
) -> str:
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def documents(spark: SparkSession, *rows: tuple) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    full_rows = [
        (*row, *("en", "web")[len(row) - 2 :], row[1] and len(row[1]) or 0)
        for row in rows
    ]
    return literal_dataframe(spark, full_rows, DOCUMENTS)


def pages(spark: SparkSession, *rows: tuple) -> DataFrame:
    return literal_dataframe(spark, rows, PAGES)


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Build documents with nulls, blank and very long texts, ties, duplicates and name collisions."""
    rows = [
        (1, generate_text(1)),
        (1, generate_text(1)),
        (1, generate_text(2)),
        (2, generate_text(1)),
        (3, generate_text(1).replace(" ", " \t")),
        (-4, generate_text(1).upper()),
        (None, generate_text(1)),
        (None, generate_text(3)),
        (None, generate_text(3)),
        (5, None),
        (6, ""),
        (7, " \n\x0b\x0c\r\t"),
        (8, "one"),
        (9, "ÉCOLE nbsp em 𝒳 \x00 \x1f İ K"),
        (10, generate_text(4), None, None),
        (11, generate_text(5, 60_000), "fr", "books"),
        (12, "a b c\na b c\n\n\n a b c | # a b c", "de", ""),
        (None, None, None, None),
    ]
    return with_conflicting_columns(documents(spark, *rows))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = {name: lit(name) for name in _CONFLICTING_COLUMNS}
    return df.withColumns(extra_columns | {"a.b": create_map(lit("k"), lit(1))})


def row_multiset(df: DataFrame) -> Counter:
    return Counter(map(repr, records(df)))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
