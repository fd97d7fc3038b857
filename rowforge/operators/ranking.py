"""Sorting, top-k and global row numbering that never funnels all rows through one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from rowforge.session import reliable_checkpoint


def _cols(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def top_k(df: DataFrame, order: Sequence[Column | str], k: int, rank: str = "rank") -> DataFrame:
    """First ``k`` rows of a total ordering, numbered ``rank`` = 1..k.

    The limit is taken before numbering (``TakeOrderedAndProject``), so the
    unpartitioned window only ever sees ``k`` rows.  End ``order`` with a
    unique key to make ties deterministic.
    """
    cols = _cols(order)
    head = df.orderBy(*cols).limit(k)
    return head.withColumn(rank, F.row_number().over(Window.orderBy(*cols)))


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column | str], k: int, rank: str = "rank"
) -> DataFrame:
    """First ``k`` rows of each group, numbered from 1.

    A ``row_number() <= k`` filter lets Spark cut each group to ``k`` rows on
    the map side (window group limit) before the shuffle, so a hot group
    does not move whole.
    """
    w = Window.partitionBy(*group).orderBy(*_cols(order))
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)


def with_global_position(
    df: DataFrame,
    order: Sequence[Column | str],
    name: str = "position",
    num_partitions: int | None = None,
) -> DataFrame:
    """Number all rows 1..n in a total ``order``; see :func:`numbered_with_total`."""
    return numbered_with_total(df, order, name, num_partitions)[0]


def numbered_with_total(
    df: DataFrame,
    order: Sequence[Column | str],
    name: str = "position",
    num_partitions: int | None = None,
) -> tuple[DataFrame, int]:
    """Number all rows 1..n in a total ``order`` without a single-task window.

    Rows are range-partitioned and sorted within partitions, then checkpointed
    so that the sampled range bounds and row order are fixed even if a task
    is retried.  Each row's position is its index inside its partition plus
    the number of rows in all earlier partitions; only the per-partition
    counts (one number per partition) reach the driver.  ``order`` must be a
    unique ordering for the numbering to be deterministic.  Returns the
    numbered rows and their count, which those per-partition counts give
    without another pass.
    """
    spark = df.sparkSession
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = _cols(order)
    ranged = reliable_checkpoint(df.repartitionByRange(parts, *cols).sortWithinPartitions(*cols))
    return numbered_as_stored(ranged, name)


def numbered_as_stored(df: DataFrame, name: str = "position") -> tuple[DataFrame, int]:
    """Number the rows of a stored table or checkpoint 1..n in the order in which they lie there, and count them.

    Nothing is sorted or moved.  ``df`` must give the same partitions each time it is read.
    """
    tagged = df.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_local", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)
    )
    counts = dict(tagged.groupBy("_pid").count().collect())
    offsets, running = [], 0
    for pid in range(max(counts, default=0) + 1):
        offsets.append(running)
        running += counts.get(pid, 0)
    offset_col = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]), F.col("_pid") + 1)
    numbered = tagged.withColumn(name, offset_col + F.col("_local") + 1).drop("_pid", "_local")
    return numbered, running


def top_k_by_count(df: DataFrame, key: str, k: int = 10, name: str = "count", rank: str = "rank") -> DataFrame:
    """The ``k`` keys with the most rows, ties to the smaller key, ranked from 1.

    Rows are counted with a map-side partial aggregate first, so only one
    row per key reaches the top-k step.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(name))
    return top_k(counts, [F.desc(name), F.asc(key)], k, rank)


def top_k_named(
    df: DataFrame, dim: DataFrame, key: str, label: str, k: int = 10, name: str = "count"
) -> DataFrame:
    """:func:`top_k_by_count` with a label from a dimension keyed by ``key`` (null when absent).

    The label is joined after the limit, so only ``k`` rows meet the dimension.
    """
    top = top_k_by_count(df, key, k, name)
    return top.join(dim.select(key, label), key, "left").select("rank", key, label, name)
