"""Equality, as-of, range and prefix joins that avoid a per-key Cartesian product."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.columns import ColumnNames, names
from holdfast.operators.measures import LastKnown, RunningCount
from holdfast.operators.timeline import Timeline
from holdfast.session import materialize

POINTS_PER_BLOCK = 64


def max_subquery(df: DataFrame, column: str) -> Column:
    """Return the maximum of `column` as a scalar subquery."""
    return df.select(F.max(column)).scalar()


def lookup(
    df: DataFrame, lookup_df: DataFrame, keys: ColumnNames, how: str = "left"
) -> DataFrame:
    """Equi-join on `keys` in a way that lets adaptive query execution split skewed keys in `df`.

    Spark does not split a skewed join that shares its shuffle with an aggregate, a window or another join on
    the same keys. Also joining on a hash of the keys, seeded by the plan of `df`, forces dedicated shuffles.
    Prefer a plain join when `df` cannot have hot keys, as it can reuse a shuffle or use bucketing.
    """
    keys = names(keys)
    left_types = dict(df.dtypes)
    right_types = dict(lookup_df.dtypes)
    if mismatched := [key for key in keys if left_types[key] != right_types[key]]:
        raise TypeError(
            f"join keys must have the same type on both sides: {mismatched}"
        )
    key_aliases = {key: f"_key_{key}" for key in keys}
    seed = F.lit(str(df.semanticHash()))
    join_conditions = [
        F.xxhash64(seed, *keys) == F.xxhash64(seed, *key_aliases.values())
    ]
    join_conditions += [
        F.col(key) == F.col(alias) for key, alias in key_aliases.items()
    ]
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())


def as_of(
    probes_df: DataFrame,
    states_df: DataFrame,
    keys: ColumnNames,
    order_col: str,
    distinct: bool = False,
    timeline: Timeline | None = None,
) -> DataFrame:
    """As-of join each probe to its key's latest row in `states_df` at or before its `order_col`.

    The match is added as the struct `state`, or null if there is none. States with the same key and ordering value
    must be duplicates. With `distinct`, such probes are also treated as duplicates and counted once. Both sides
    are unioned into one timeline and the states are forward-filled.
    """
    timeline = timeline or as_of_timeline(
        probes_df, states_df, keys, order_col, distinct
    )
    filled_df = timeline.scan(
        _union_probes_and_states(probes_df, states_df, keys, order_col, distinct),
        distinct,
        state=LastKnown("_state"),
    )
    return filled_df.where("_tie >= 0").select(*probes_df.columns, "state")


def as_of_timeline(
    probes_df: DataFrame,
    states_df: DataFrame,
    keys: ColumnNames,
    order_col: str,
    distinct: bool = False,
) -> Timeline:
    """Build a timeline to reuse across `as_of` calls whose probes are distributed like `probes_df`."""
    return Timeline.of(
        _union_probes_and_states(probes_df, states_df, keys, order_col, distinct),
        keys,
        [order_col, "_tie"],
    )


def _union_probes_and_states(
    probes_df: DataFrame,
    states_df: DataFrame,
    keys: ColumnNames,
    order_col: str,
    distinct: bool,
) -> DataFrame:
    state_cols = [column for column in states_df.columns if column not in names(keys)]
    # States sort before probes with the same ordering value. The hash salts tied probes so they can span partitions.
    tiebreaker = (
        F.lit(0)
        if distinct
        else F.shiftrightunsigned(F.hash(*_get_hashable_columns(probes_df)), 1)
    )
    return probes_df.withColumn("_tie", tiebreaker).unionByName(
        states_df.select(
            *names(keys),
            order_col,
            F.lit(-1).alias("_tie"),
            F.struct(*state_cols).alias("_state"),
        ),
        allowMissingColumns=True,
    )


def points_within(
    intervals_df: DataFrame,
    points_df: DataFrame,
    keys: ColumnNames,
    start_col: str,
    end_col: str,
    point_col: str,
) -> DataFrame:
    """Range join each interval to the points with the same key where `start_col <= point_col < end_col`.

    Points are numbered within each key and grouped into small blocks. An interval joins only the blocks it
    overlaps, so the cost scales with the output size. The intervals must be distinct rows, and the two sides
    must not share any columns other than the keys.
    """
    keys = names(keys)
    interval = F.struct(
        *[column for column in intervals_df.columns if column not in keys]
    )
    point = F.struct(*[column for column in points_df.columns if column not in keys])
    bounds_df = intervals_df.where(F.col(start_col) < F.col(end_col)).select(
        *keys,
        interval.alias("_interval"),
        F.explode(F.array(start_col, end_col)).alias("_at"),
        F.lit(False).alias("_is_point"),
    )
    events_df = bounds_df.unionByName(
        points_df.select(
            *keys,
            point.alias("_point"),
            F.col(point_col).alias("_at"),
            F.lit(True).alias("_is_point"),
        ),
        allowMissingColumns=True,
    ).withColumn("_salt", F.hash("_interval", "_point"))
    timeline = Timeline.of(events_df, keys, ["_at", "_is_point", "_salt"])
    numbered_df = timeline.scan(events_df, _number=RunningCount(F.col("_is_point")))
    numbered_df = materialize(
        numbered_df.select(*keys, "_interval", "_point", "_is_point", "_number")
    )

    def get_block_index(point_number: Column) -> Column:
        return F.floor(point_number / POINTS_PER_BLOCK)

    interval_blocks_df = (
        numbered_df.where("NOT _is_point")
        .groupBy(*keys, "_interval")
        .agg((F.min("_number") + 1).alias("_first"), F.max("_number").alias("_last"))
        .where("_first <= _last")
        .withColumn(
            "_block",
            F.explode(
                F.sequence(
                    get_block_index(F.col("_first")), get_block_index(F.col("_last"))
                )
            ),
        )
    )
    point_blocks_df = numbered_df.where("_is_point").select(
        *keys, "_point", "_number", get_block_index(F.col("_number")).alias("_block")
    )
    matches_df = lookup(
        interval_blocks_df, point_blocks_df, [*keys, "_block"], "inner"
    ).where("_number BETWEEN _first AND _last")
    return matches_df.select(*keys, "_interval.*", "_point.*")


def match_prefixes(
    df: DataFrame, text_col: str, prefixes_df: DataFrame, prefix_col: str
) -> DataFrame:
    """Join each row to the rows of `prefixes_df` whose `prefix_col` is a non-empty prefix of its `text_col`.

    Candidate prefixes are extracted wherever the text matches a known prefix's length and last character, then
    equi-joined. The number of such pairs is bounded by the maximum prefix length times the alphabet size.
    """
    signature = F.struct(
        F.length(prefix_col).alias("length"),
        F.right(F.col(prefix_col), F.lit(1)).alias("last"),
    )
    signatures = (
        prefixes_df.where(F.length(prefix_col) > 0)
        .select(F.collect_set(signature))
        .scalar()
    )
    candidates_df = (
        df.withColumn("_endings", signatures)
        .select(*df.columns, F.inline("_endings").alias("_length", "_last"))
        .where(F.substring(text_col, F.col("_length"), F.lit(1)) == F.col("_last"))
        .select(
            *df.columns, F.left(F.col(text_col), F.col("_length")).alias(prefix_col)
        )
    )
    return lookup(candidates_df, prefixes_df, prefix_col, "inner")


def _get_hashable_columns(df: DataFrame) -> list[str]:
    return [
        column
        for column, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
