"""Top-1 and top-k per group.

Expressed as row_number over a partitioned window followed by a filter on
the rank, which Catalyst turns into a partial WindowGroupLimit before the
shuffle: each map task keeps at most k rows per group, so a hot group (one
key holding a large share of the rows) is cut down before it is moved.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__rank"


def first_per_group(df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column]) -> DataFrame:
    """One row per distinct key (NULL keys form one group): the first row in
    the given order.  The order must be total for a deterministic result."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK)


def first_turn_per_key(df: DataFrame, keys: Sequence[str | Column], turn: str = "turn") -> DataFrame:
    """Of the rows that share a key, all those with the smallest turn."""
    w = Window.partitionBy(*keys).orderBy(turn)
    return df.withColumn(_RANK, F.rank().over(w)).where(F.col(_RANK) == 1).drop(_RANK)


def top_k_per_group(
    df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """Rows ranked 1..k per group by the given order, numbered in rank_col."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Global top k.  A constant group key would pull every row into one
    task, so the rows are first cut to the top k of each partition with a
    partition-local limit, and only those survivors are ranked globally."""
    ordered = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return ordered.withColumn(rank_col, F.row_number().over(w))
