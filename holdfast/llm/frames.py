"""DataFrame helpers shared by the corpus operators. All of them run entirely in the JVM."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MAX_ID = 2**63 - 1
_ORIGINAL_ROW_COLUMN = "_given"


def set_aside(df: DataFrame, **working_columns: Column) -> DataFrame:
    """Add `working_columns` and rename the input columns so they cannot collide with an operator's column names."""
    temp_names = [f"{_ORIGINAL_ROW_COLUMN}{index}" for index in range(len(df.columns))]
    return df.select("*", *working_columns.values()).toDF(*temp_names, *working_columns)


def restore_columns(
    df: DataFrame, original_df: DataFrame, *added_columns: str
) -> DataFrame:
    """Undo `set_aside`: select the columns of `original_df`, then `added_columns`, which replace same-named columns."""
    original_names = {
        index: name
        for index, name in enumerate(original_df.columns)
        if name.lower() not in added_columns
    }
    return df.select(
        *[
            F.col(f"{_ORIGINAL_ROW_COLUMN}{index}").alias(name)
            for index, name in original_names.items()
        ],
        *added_columns,
    )


def row_hash(df: DataFrame, seed: int = 0) -> Column:
    """Hash the input columns renamed by `set_aside`, for use as a deterministic tiebreaker."""
    hashable_columns = [
        name
        for name, dtype in df.dtypes
        if name.startswith(_ORIGINAL_ROW_COLUMN)
        and "map<" not in dtype
        and "variant" not in dtype
    ]
    return F.xxhash64(
        F.lit(seed), *hashable_columns, *[F.isnull(name) for name in hashable_columns]
    )


def text_or_empty(column: Column | str) -> Column:
    """Replace invalid UTF-8 sequences and convert null to an empty string."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def id_or_max(column: str) -> Column:
    """Cast an id to bigint, replacing null with `MAX_ID` so that missing ids sort last."""
    return F.coalesce(F.col(column).cast("bigint"), F.lit(MAX_ID))


def word_count(column: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(column, F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )


def digest(column: Column | str) -> Column:
    """Return a 128-bit hash of the text for use as a join or grouping key."""
    return F.unhex(F.substring(F.sha2(column, 256), 1, 32))


def typed_literal(value: list | dict, schema: str) -> Column:
    """Convert a list or dict of any size to a single literal of the SQL type `schema`."""
    return F.from_json(F.lit(json.dumps(value)), schema)


def add_cell_offsets(
    cell_counts: DataFrame, group_key: str, levels: Sequence[str]
) -> DataFrame:
    """Add `offset` to each cell: the total `count` of the preceding cells with the same `group_key`.

    Cells are ordered by `levels`. Prefix sums are computed level by level, so no window partition holds a whole group.
    """
    *outer_levels, inner_level = levels
    parent_keys = [group_key, *outer_levels]
    running_total = F.sum("count").over(
        Window.partitionBy(*parent_keys).orderBy(inner_level)
    )
    offsets = cell_counts.withColumn("offset", running_total - F.col("count"))
    if not outer_levels:
        return offsets
    parent_offsets = add_cell_offsets(
        cell_counts.groupBy(*parent_keys).agg(F.sum("count").alias("count")),
        group_key,
        outer_levels,
    )
    offsets = offsets.join(
        parent_offsets.select(*parent_keys, F.col("offset").alias("above")), parent_keys
    )
    return offsets.withColumn("offset", F.col("offset") + F.col("above")).drop("above")


def number_rows(
    df: DataFrame, offsets: DataFrame, cell_keys: Sequence[str], order_by: str
) -> DataFrame:
    """Add a consecutive, zero-based `position` within each group, plus any extra per-cell columns from `offsets`.

    Rows are shuffled once, by `cell_keys`, so even a heavily skewed group is numbered by many tasks.
    """
    ranked = df.withColumn(
        "position",
        F.row_number().over(Window.partitionBy(*cell_keys).orderBy(order_by)) - 1,
    )
    numbered = ranked.join(offsets, list(cell_keys)).withColumn(
        "position", F.col("offset") + F.col("position")
    )
    return numbered.drop("offset", "count")


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, limit: int, text: str, key: str
) -> DataFrame:
    """Sample up to `limit` documents by id hash, returning `id`, `content`, `label` and a pseudorandom `draw`.

    Null ids and labels are skipped. Nonzero labels become 1, which takes precedence if a document has both 0 and 1.
    """
    doc_id = F.col(key).cast("bigint").alias("id")
    valid_labels = labels.select(
        doc_id, (F.col(label).cast("int") != 0).alias("label")
    ).dropna()
    sampled_labels = (
        valid_labels.groupBy("id")
        .agg(F.max("label").cast("int").alias("label"))
        .orderBy(F.xxhash64("id"))
        .limit(limit)
    )
    labelled_docs = docs.select(doc_id, F.col(text).alias("content")).join(
        F.broadcast(sampled_labels), "id"
    )
    sample = labelled_docs.groupBy("id", "label").agg(
        F.max(text_or_empty("content")).alias("content")
    )
    return sample.withColumn("draw", F.xxhash64("content"))
