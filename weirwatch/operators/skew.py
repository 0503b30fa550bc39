"""Skew-resistant joins and groupings for data with hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirwatch import runtime
from weirwatch.functions.keys import bucket

_SALT = "_salt"


def join_on(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe equi-join on ``join_keys``."""
    right_keys = {key: f"_right_{key}" for key in join_keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    spread_by: Column | str,
    how: str = "inner",
    row_bytes: int = 128,
) -> DataFrame:
    """Join ``df`` to a lookup table that has at most one row per key, each no larger than ``row_bytes``.

    The lookup table is counted first and, if small enough, broadcast to avoid shuffling ``df``. Otherwise the join is
    salted by ``spread_by``, which should distinguish rows that share a join key.
    """
    lookup_df = runtime.stage(lookup_df)
    if lookup_df.count() * row_bytes <= runtime.BROADCAST_BYTES:
        return join_on(df, F.broadcast(lookup_df), join_keys, how)
    salted_df = df.withColumn(
        _SALT, bucket(df.sparkSession.sparkContext.defaultParallelism, spread_by)
    )
    salted_lookup_df = join_on(
        salted_df.select(*join_keys, _SALT).distinct(), lookup_df, join_keys
    )
    return join_on(salted_df, salted_lookup_df, [*join_keys, _SALT], how).drop(_SALT)


def assign_shards(df: DataFrame, key: str, unique_key: bool = True) -> DataFrame:
    """Assign each row a ``shard`` in ``[0, n_shards)``, evenly and deterministically.

    Hashing alone would put all duplicates of a row in one shard, so unless the key is unique, duplicates are counted
    and then distributed round-robin. ``copies`` is the number of input rows that each output row represents.
    """
    n_shards = F.col("n_shards")
    count = F.col("count")
    shard_offset = F.col("turn")
    hashed_df = df.withColumns(
        {"shard": bucket(n_shards, key), "copies": F.lit(1).cast("bigint")}
    )
    if unique_key:
        return hashed_df
    round_robin_df = (
        df.filter(n_shards > 1)
        .groupBy(*df.columns)
        .count()
        .withColumn(
            "turn", F.explode(F.sequence(F.lit(0), F.least(count, n_shards) - 1))
        )
        .select(
            *df.columns,
            F.pmod(bucket(n_shards, key) + shard_offset, n_shards)
            .cast("int")
            .alias("shard"),
            F.ceil((count - shard_offset) / n_shards).alias("copies"),
        )
    )
    return hashed_df.filter(n_shards == 1).unionByName(round_robin_df)
