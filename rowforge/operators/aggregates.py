"""Keyed and global aggregates.  All use Spark's built-in partial aggregation,
so hot keys are combined on the map side before any shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowforge.operators.ranking import with_global_position


def count_by_key(df: DataFrame, *keys: str, name: str = "count") -> DataFrame:
    """Rows per key combination."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def sum_by_key(df: DataFrame, key: str, col: str, name: str | None = None, dtype: str | None = None) -> DataFrame:
    """Sum of ``col`` per key; with ``dtype`` (e.g. a decimal) the values are cast first,
    so money totals are exact and independent of partitioning."""
    value = F.col(col).cast(dtype) if dtype else F.col(col)
    total = F.sum(value)
    if dtype:
        total = total.cast(dtype)
    return df.groupBy(key).agg(total.alias(name or f"sum_{col}"))


def global_aggregate(df: DataFrame, **aggs: Column) -> DataFrame:
    """One row of ungrouped aggregates, e.g. ``global_aggregate(df, low=F.min('x'))``."""
    return df.agg(*[expr.alias(name) for name, expr in aggs.items()])


def cosine_from_sums(sxy: str, sxx: str, syy: str) -> Column:
    """Cosine from the three sums, clipped to [0, 1] against rounding of the last bit."""
    den = F.sqrt(F.col(sxx)) * F.sqrt(F.col(syy))
    score = F.when(den == 0, F.lit(0.0)).otherwise(F.col(sxy) / den)
    return F.least(score, F.lit(1.0))


def approx_distinct_by_key(df: DataFrame, key: str, col: str, name: str, log_buckets: int = 14) -> DataFrame:
    """Estimate of distinct ``col`` values per key from a HyperLogLog sketch.

    Sketches hold few values exactly and grow only with the values they see,
    so millions of small keys stay small; they merge on the map side, so a key
    holding a third of all rows costs one sketch per partition.
    """
    sketches = df.groupBy(key).agg(F.hll_sketch_agg(F.col(col).cast("string"), log_buckets).alias("_sketch"))
    return sketches.select(key, F.coalesce(F.hll_sketch_estimate("_sketch"), F.lit(0)).cast("long").alias(name))


def approx_median_by_key(df: DataFrame, key: str, col: str, name: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median per key with rank error at most ``1/accuracy`` of the group."""
    return df.groupBy(key).agg(
        F.count(col).alias("n"), F.percentile_approx(col, 0.5, accuracy).alias(name)
    )


def sorted_totals(df: DataFrame, key: str, col: str, dtype: str, name: str = "total", position: str = "position") -> DataFrame:
    """Exact totals per key, smallest first (null totals last, then key), numbered from 1.

    The numbering uses range partitions and per-partition offsets, never a
    single-task window.
    """
    totals = sum_by_key(df, key, col, name, dtype)
    numbered = with_global_position(totals, [F.asc_nulls_last(name), F.asc(key)], position)
    return numbered.select(position, key, name)
