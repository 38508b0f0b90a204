"""Small corpora for tests. All texts, including the insults, personal data and secrets, are synthetic."""

import random
from collections.abc import Iterable
from importlib.resources import files

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.sources.inputs import table_location
from tests.comparison import sort_null_safe, rows
from tests.fleet import create_df

SYLLABLES = "an ber co da el fin gu ho is ka lo mer nu or pel ra sti tu ven wo".split()
SHORT_WORDS = "the of and to in is it".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r",
    "one",
    "\x00",
    "é😀\u00a0ß \u3000日本語\x0bend\x85.",
    "x" * 30_000,
]
# Names that operators use for intermediate columns, and names that need quoting.
CONFLICTING_COLUMNS = [
    "id",
    "node",
    "content",
    "tie",
    "count",
    "offset",
    "Group",
    "salt",
    "result",
    "found",
    "_given0",
    "a.b",
    "`",
]


def generate_prose(seed: int, num_words: int = 120) -> str:
    """Generate seeded random text from synthetic words, with a few sentences per line."""
    rng = random.Random(seed)

    def generate_word(position: int) -> str:
        word = (
            rng.choice(SHORT_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(SYLLABLES, k=3))
        )
        return word + (
            ".\n" if position % 36 == 35 else ". " if position % 12 == 11 else " "
        )

    return "".join(map(generate_word, range(num_words))).rstrip(". \n") + "."


def create_documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    """Create a documents DataFrame with the given IDs, or sequential IDs from 0 by default."""
    return create_df(
        spark,
        "doc_id bigint, text string",
        enumerate(texts) if ids is None else zip(ids, texts),
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a map column and columns whose names may collide with an operator's intermediate columns."""
    return df.select(
        "*",
        *[F.lit(name).alias(name) for name in CONFLICTING_COLUMNS],
        F.create_map(F.lit(1), F.lit(2)).alias("map"),
    )


def check_and_drop_conflicting_columns(result_df: DataFrame) -> DataFrame:
    """Evaluate the result once, check that the columns from `with_conflicting_columns` are preserved, and drop them."""
    table = result_df.toArrow()
    assert all(set(table[name].to_pylist()) <= {name} for name in CONFLICTING_COLUMNS)
    return result_df.sparkSession.createDataFrame(
        table.drop_columns([*CONFLICTING_COLUMNS, "map"])
    )


def assert_agrees_with_sql(
    result_df: DataFrame, query_name: str, data_dir: str
) -> None:
    """Assert that the result matches the named reference SQL query on the columns that the query returns."""
    with duckdb.connect() as db:
        for table in ("documents", "pages", "embeddings"):
            db.read_parquet(table_location(data_dir, table)).create_view(table)
        expected = db.sql(
            files("holdfast.llm").joinpath(f"sql/{query_name}.sql").read_text()
        )
        assert rows(result_df, *expected.columns) == sort_null_safe(expected.fetchall())
