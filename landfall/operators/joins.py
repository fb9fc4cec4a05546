"""Equi-joins for potentially skewed keys such as port, state or day.

Salts are row hashes rather than random numbers, so a task retried after executor loss sends
every row to the same partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    ceil,
    col,
    explode,
    expr,
    floor,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from landfall.operators.frames import any_null, union_all
from landfall.session import get_parallelism

BROADCAST_LIMIT_BYTES = 32 * 1024 * 1024
_FIELD_BYTES = 8
_FIXED_WIDTH = (NumericType, BooleanType, DateType, TimestampType, TimestampNTZType)
# At four numbers per slot, this many slots fit under the broadcast limit.
_HOT_KEY_SLOTS = 1 << 19
_LOOKUP_SALTS = 32
_TILES_PER_TASK = 16
# A Bloom filter of 1M words fits under the broadcast limit and supports 20M keys.
_FILTER_WORDS = 1 << 20


def estimate_row_bytes(rows: DataFrame) -> Column:
    """Estimate the in-memory size of each row."""
    size_exprs = [
        f"coalesce(octet_length(CAST(`{field.name}` AS string)), 0)"
        for field in rows.schema
        if not isinstance(field.dataType, _FIXED_WIDTH)
    ]
    return expr(" + ".join([f"{_FIELD_BYTES * (len(rows.columns) + 1)}L", *size_exprs]))


def estimate_df_bytes(rows: DataFrame) -> int:
    """Estimate a DataFrame's in-memory size. Runs an action, so materialize expensive inputs."""
    return rows.agg(F.sum(estimate_row_bytes(rows))).first()[0] or 0


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Hint a join side with unique keys for broadcast if it is small, else for sort-merge."""
    return rows.hint(
        "broadcast" if estimate_df_bytes(rows) <= BROADCAST_LIMIT_BYTES else "merge"
    )


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    size_bytes: int | None = None,
) -> DataFrame:
    """Join a lookup table, using a broadcast if it is small enough and a salted shuffle otherwise.

    `size_bytes` is a known upper bound on the lookup's size. If omitted, estimating the size
    evaluates the lookup an extra time, so materialize an expensive one first. `how` is 'inner',
    'left', 'left_semi' or 'left_anti'.
    """
    if size_bytes is None:
        size_bytes = estimate_df_bytes(lookup)
    if size_bytes <= BROADCAST_LIMIT_BYTES:
        return rows.join(broadcast(lookup), list(keys), how)
    # The lookup is replicated once per salt. AQE splits any partitions that are still too large.
    num_salts = lit(_LOOKUP_SALTS)
    left = rows.withColumn("_salt", _hash_salt(num_salts, rows))
    return _join_salted(
        left, lookup.withColumn("_salt", _explode_salts(num_salts)), keys, how
    )


def broadcast_join_daily(
    rows: DataFrame, daily_metrics: DataFrame, day: str, how: str = "inner"
) -> DataFrame:
    """Broadcast-join metrics that have one row per date.

    The calendar bounds the row count and fixed-width columns bound the row size, so no size
    estimate is needed, however large the source table was.
    """
    if not all(
        isinstance(field.dataType, _FIXED_WIDTH) for field in daily_metrics.schema
    ):
        raise TypeError(
            "daily figures must have fixed-width columns; use join_lookup for others"
        )
    return rows.join(broadcast(daily_metrics), day, how)


def join_salting_hot_keys(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    size: str | None = None,
    rows_per_task: int = 200_000,
) -> DataFrame:
    """Join a lookup with few rows per key that is too large to broadcast, salting only hot keys.

    AQE cannot split a skewed join whose other side is an aggregate, which is typical when joining
    group totals back to their rows. `size` names the `lookup` column holding each key's row
    count; if omitted, the counts are computed here.

    Hot keys are broadcast as hash ranges, one for each of a fixed number of slots, so the
    broadcast size is bounded regardless of key count or length. Every key in a range uses the
    salt count required by the most frequent key in that range.
    """
    keys = list(keys)
    if size is None:
        key_counts = rows.groupBy(keys).agg(F.count("*").alias("_size"))
    else:
        key_counts = lookup.select(*keys, col(size).alias("_size"))
    # Cast both sides to their common key types so that equal keys have equal hashes.
    key_schema = rows.select(keys).union(lookup.select(keys)).schema
    key_hash = xxhash64(*(col(field.name).cast(field.dataType) for field in key_schema))
    slot = pmod(key_hash, lit(_HOT_KEY_SLOTS)).alias("_slot")
    hash_bounds = F.min(key_hash).alias("_low"), F.max(key_hash).alias("_high")
    by_slot = key_counts.filter(
        (col("_size") > rows_per_task) & ~any_null(keys)
    ).groupBy(slot)
    hot_ranges = broadcast(
        by_slot.agg(*hash_bounds, ceil(F.max("_size") / rows_per_task).alias("_salts"))
    )
    num_salts = when(
        key_hash.between(col("_low"), col("_high")), col("_salts")
    ).otherwise(1)

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_ranges = df.select("*", slot).join(hot_ranges, "_slot", "left")
        return with_ranges.withColumn("_salt", salt).drop(*hot_ranges.columns)

    # Rows with a null key never match, so they can go to any partition.
    salt = when(any_null(keys), xxhash64(*rows.columns)).otherwise(
        _hash_salt(num_salts, rows)
    )
    return _join_salted(
        add_salt(rows, salt), add_salt(lookup, _explode_salts(num_salts)), keys, how
    )


def join_group_aggregates(
    rows: DataFrame, aggregates: DataFrame, keys: Sequence[str], how: str, size: str
) -> DataFrame:
    """Join materialized group aggregates back to their rows, for any group count or skew.

    Small aggregates are broadcast. Otherwise the join salts the hot keys, identified by the row
    counts in the `size` column.
    """
    if estimate_df_bytes(aggregates) <= BROADCAST_LIMIT_BYTES:
        return rows.join(broadcast(aggregates), list(keys), how)
    return join_salting_hot_keys(rows, aggregates, keys, how, size)


def tiled_join_on_date(
    left: DataFrame,
    right: DataFrame,
    day: str,
    left_weight: Column | None = None,
    rows_per_tile: int = 100_000,
    right_rows_per_tile: int = 5_000,
) -> DataFrame:
    """Run a many-to-many inner join on a date, balancing partitions by output size.

    Each day's matches are split into a grid of tiles, whose dimensions take one row per day. Tiles
    are shuffled before the join fans out, and the partition count scales with the tile count. Each
    output partition is sorted by day, so it can be written to daily partitions with no further
    shuffle or sort. `left_weight` is the number of rows a downstream join will produce per match.
    Both sides are read twice, so materialize expensive inputs.
    """
    spark = left.sparkSession
    weight = lit(1) if left_weight is None else left_weight
    sides = [
        left.select(day, weight.alias("_left")),
        right.select(day, lit(1).alias("_right")),
    ]
    left_rows = F.sum("_left").cast("double")
    right_rows = F.sum("_right")
    rows_per_right_split = left_rows * least(right_rows, lit(right_rows_per_tile))
    left_splits = floor(rows_per_right_split / rows_per_tile) + 1
    grid = (
        union_all(sides)
        .groupBy(day)
        .agg(
            left_splits.alias("_across"),
            ceil(right_rows / right_rows_per_tile).alias("_down"),
        )
        .dropna()
        .toArrow()
    )
    num_tiles = int(grid["_across"].to_numpy() @ grid["_down"].to_numpy())
    num_partitions, grid = max(
        get_parallelism(spark), num_tiles // _TILES_PER_TASK
    ), spark.createDataFrame(grid)
    tile_keys = [day, "_across", "_down"]

    def assign_tiles(rows: DataFrame, split_col: str, replicate_col: str) -> DataFrame:
        return (
            broadcast_join_daily(rows, grid, day)
            .withColumn(split_col, _hash_salt(col(split_col), rows))
            .withColumn(replicate_col, _explode_salts(col(replicate_col)))
            .repartition(num_partitions, *tile_keys)
        )

    return (
        assign_tiles(left, split_col="_across", replicate_col="_down")
        .join(
            assign_tiles(right, split_col="_down", replicate_col="_across").hint(
                "merge"
            ),
            tile_keys,
        )
        .drop("_across", "_down")
    )


def narrow_to_keys(rows: DataFrame, key: Column, others: DataFrame) -> DataFrame:
    """Return rows whose key is in `others` (a null-safe semi join), avoiding a full shuffle.

    A small key set is broadcast. For a larger one, a fixed-size Bloom filter is broadcast instead,
    and only rows that pass it at scan time are shuffled for the exact match.
    """
    other_keys = others.select(key.alias("_wanted"))
    join_condition = key.eqNullSafe(col("_wanted"))
    if estimate_df_bytes(other_keys) <= BROADCAST_LIMIT_BYTES:
        return rows.join(broadcast(other_keys), join_condition, "left_semi")
    candidates, _ = split_by_bloom_filter(rows, key, build_bloom_filter(others, key))
    # Avoid a semi join: the optimizer would push it, and its shuffle, below the Bloom filter.
    return candidates.join(other_keys.distinct().hint("merge"), join_condition).select(
        rows.columns
    )


def bloom_anti_join(rows: DataFrame, key: Column, others: DataFrame) -> DataFrame:
    """Return rows whose key is null or not in `others`, shuffling at most the candidate matches."""
    other_keys = others.select(key.alias("_unwanted"))
    join_condition = key == col("_unwanted")
    if estimate_df_bytes(other_keys) <= BROADCAST_LIMIT_BYTES:
        return rows.join(broadcast(other_keys), join_condition, "left_anti")
    candidates, unmatched = split_by_bloom_filter(
        rows, key, build_bloom_filter(others, key)
    )
    # Avoid an anti join: the optimizer would push it, and its shuffle, below the Bloom filter.
    joined = candidates.join(
        other_keys.distinct().hint("merge"), join_condition, "left"
    )
    return unmatched.union(joined.filter(isnull("_unwanted")).select(rows.columns))


def build_bloom_filter(rows: DataFrame, key: Column) -> DataFrame:
    """Build a Bloom filter of the keys that is small enough to broadcast for any key count."""
    return (
        _with_bloom_bits(rows, key).groupBy("_word").agg(bit_or("_bits").alias("_set"))
    )


def split_by_bloom_filter(
    rows: DataFrame, key: Column, bloom_filter: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible Bloom filter matches and definite non-matches, without a shuffle."""
    probed = _with_bloom_bits(rows, key).join(broadcast(bloom_filter), "_word", "left")
    might_match = expr("coalesce(_set, 0) & _bits = _bits")
    return probed.filter(might_match).select(rows.columns), probed.filter(
        ~might_match
    ).select(rows.columns)


def null_safe_anti_join(
    rows: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows whose key is not in `existing`, using null-safe equality."""
    existing_keys = existing.select(
        [col(name).alias(f"_known_{name}") for name in keys]
    )
    join_condition = [col(name).eqNullSafe(col(f"_known_{name}")) for name in keys]
    return rows.join(existing_keys, join_condition, "left_anti")


def _with_bloom_bits(rows: DataFrame, key: Column) -> DataFrame:
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in (32, 38, 44)
    )
    bloom_cols = {
        "_word": col("_hash").bitwiseAND(_FILTER_WORDS - 1),
        "_bits": expr(bitmask),
    }
    return rows.withColumn("_hash", xxhash64(key)).withColumns(bloom_cols)


def _join_salted(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    # Force sort-merge: both sides grow with the data, and size estimates from compressed files
    # are far too low.
    return left.join(right.hint("merge"), [*keys, "_salt"], how).drop("_salt")


def _hash_salt(count: Column, rows: DataFrame) -> Column:
    return pmod(xxhash64(*rows.columns), count)


def _explode_salts(count: Column) -> Column:
    return explode(sequence(lit(0).cast("bigint"), count - 1))
