"""Filters, joins and lookups expressed as plain DataFrame operations."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest dimension, in rows, that a lookup join ships to every executor.
# Beyond it the lookup falls back to a shuffled join.  A million id-and-title
# rows is some tens of megabytes, copied once to every executor.
MAX_BROADCAST_ROWS = 1_000_000


_COMPARISONS = {
    "=": lambda c, v: c == v,
    "==": lambda c, v: c == v,
    "!=": lambda c, v: c != v,
    "<": lambda c, v: c < v,
    "<=": lambda c, v: c <= v,
    ">": lambda c, v: c > v,
    ">=": lambda c, v: c >= v,
}


def filter_compare(df: DataFrame, col: str, op: str, value: Any) -> DataFrame:
    """Rows where ``col op value``; nulls never qualify.  Pushed down to Parquet scans."""
    return df.where(_COMPARISONS[op](F.col(col), F.lit(value)))


def sql_over_view(spark: SparkSession, query: str, **tables: DataFrame) -> DataFrame:
    """Register each DataFrame as a temporary view under its keyword and run SQL."""
    for name, table in tables.items():
        table.createOrReplaceTempView(name)
    return spark.sql(query)


def sized_broadcast(dim: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``dim`` for broadcast only after counting it under ``max_rows``.

    The count reads the table once with no columns; when it is too large the
    table is returned unmarked and Spark plans a shuffled join instead.  Use
    it on stored tables: on a derived table the count would compute it twice,
    and adaptive execution's runtime size check is the better guard there.
    """
    return F.broadcast(dim) if dim.count() <= max_rows else dim


#: Rows that one task groups or joins at a time; larger inputs get more tasks than the session's usual number.
ROWS_PER_TASK = 500_000


def spread(df: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """``df``, whose size is ``n_rows``, dealt out by ``keys``: to more tasks than usual if they are too few for it.

    Grouping by these keys then needs no more memory in a task when the input grows.
    """
    tasks = -(-n_rows // ROWS_PER_TASK)
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(tasks, *keys) if tasks > usual else df.repartition(*keys)


def join_broadcast_lookup(
    df: DataFrame,
    dim: DataFrame,
    key: str,
    label: str | Sequence[str],
    max_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Attach ``label`` columns of a dimension with unique ``key``; a missing key gives null.

    Every input row is kept exactly once because dimension keys are unique.
    """
    labels = [label] if isinstance(label, str) else list(label)
    return df.join(sized_broadcast(dim.select(key, *labels), max_rows), key, "left")


def lookup_by_key(dim: DataFrame, key: str, wanted: DataFrame, label: str | Sequence[str]) -> DataFrame:
    """One row per distinct wanted key with its labels, null when the key is absent.

    ``wanted`` is a small caller-given table: it is broadcast to pick the
    matching dimension rows (a semi-join), and only those few rows meet the
    request list again to keep the unmatched keys.
    """
    labels = [label] if isinstance(label, str) else list(label)
    requested = wanted.select(key).where(F.col(key).isNotNull()).distinct()
    found = dim.select(key, *labels).join(F.broadcast(requested), key, "left_semi")
    return requested.join(found, key, "left")


def rows_at_minimum(df: DataFrame, col: str) -> DataFrame:
    """Every row tied at the global minimum of ``col`` (none if all are null).

    The minimum is a one-row aggregate, so broadcasting it is always safe.
    """
    low = df.agg(F.min(col).alias("_low"))
    return df.join(F.broadcast(low), F.col(col) == F.col("_low"), "inner").drop("_low")
