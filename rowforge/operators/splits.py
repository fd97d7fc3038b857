"""Train/test splits that are reproducible and independent of partitioning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowforge.operators.ranking import numbered_with_total, top_k_per_group, with_global_position


def keyed_split(
    df: DataFrame,
    key: Sequence[str],
    seed: int = 42,
    name: str = "split",
    cut: str = "80000000",
) -> DataFrame:
    """Label each row 'train' or 'test' by a hash of its key.

    A row is 'train' when the first eight hex digits of ``md5('k1:k2:...:seed')``
    sort below ``cut``.  The label depends only on the key, so the split is
    the same on every run and under any partitioning.
    """
    text = F.concat_ws(":", *[F.col(k).cast("string") for k in key], F.lit(str(seed)))
    train = F.substring(F.md5(text), 1, 8) < F.lit(cut)
    return df.withColumn(name, F.when(train, F.lit("train")).otherwise(F.lit("test")))


def keyed_halves(df: DataFrame, key: Sequence[str], seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """Training and test rows of :func:`keyed_split` at an even cut.

    The label follows from the key alone, so the halves stay disjoint and
    complete however often, and however partitioned, the table is read.
    """
    split = keyed_split(df, key, seed, "_split")
    return tuple(split.where(F.col("_split") == label).drop("_split") for label in ("train", "test"))


def _exact_floor_div(num: Column, den: Column) -> Column:
    """floor(num / den) for non-negative integers, without floating point."""
    return ((num - F.pmod(num, den)) / den).cast("long")


def kfold_split(df: DataFrame, order: Sequence[Column | str], k: int = 5, name: str = "fold") -> DataFrame:
    """Contiguous folds in a unique ``order``: the row at position p of n gets
    ``floor((p - 1) * k / n) + 1``, so fold sizes differ by at most one.

    Positions come from a range-partitioned numbering, never a single-task window.
    """
    numbered, n = numbered_with_total(df, order, "_p")
    if n == 0:
        return numbered.drop("_p").withColumn(name, F.lit(None).cast("int"))
    fold = _exact_floor_div((F.col("_p") - 1) * F.lit(k), F.lit(n)) + 1
    return numbered.withColumn(name, fold.cast("int")).drop("_p")


def holdout_per_key(
    df: DataFrame,
    key: str,
    row_id: Sequence[str],
    order: Sequence[Column | str],
    cap_order: Sequence[Column | str],
    start: int = 1,
    stop: int = 10,
    max_test: int = 0,
    name: str = "split",
) -> DataFrame:
    """Rows numbered ``start``..``stop`` within their key (in ``order``) go to 'test', the rest to 'train'.

    Only the first ``stop`` rows of each key are ranked, with the limit
    applied on the map side, so a key with a very long history is never
    sorted whole.  The picked rows are matched back by ``row_id`` (unique per
    row).  A positive ``max_test`` keeps only the first ``max_test`` test rows
    in ``cap_order`` and moves the others to 'train'.
    """
    ranked = top_k_per_group(df, [key], order, stop, rank="_r").where(F.col("_r") >= start)
    test = ranked.select(*row_id)
    if max_test > 0:
        test = with_global_position(ranked, cap_order, "_pos").where(F.col("_pos") <= max_test).select(*row_id)
    flagged = test.withColumn("_test", F.lit(True))
    return (
        df.join(flagged, list(row_id), "left")
        .withColumn(name, F.when(F.col("_test"), F.lit("test")).otherwise(F.lit("train")))
        .drop("_test")
    )
