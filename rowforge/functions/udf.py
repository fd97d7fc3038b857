"""Running a user's own Python function over columns.

Built-in functions stay on the JVM and inside generated code; use this only
for logic they cannot express.  The function runs on Arrow batches, not one
pickled row at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Any

from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def apply_udf(
    df: DataFrame,
    fn: Callable[..., Any],
    cols: Sequence[str],
    return_type: DataType | str,
    name: str = "result",
) -> DataFrame:
    """Add column ``name`` = ``fn(*row values of cols)``, evaluated as an Arrow-batched Python UDF."""
    wrapped = F.udf(fn, return_type, useArrow=True)
    return df.withColumn(name, wrapped(*[F.col(c) for c in cols]))


def broadcast_lookup(df: DataFrame, key: str, value: str, max_rows: int) -> Broadcast:
    """Ship a small key -> value table to every executor as a Python dict.

    The table is counted first and refused when it holds more than
    ``max_rows`` rows, so only data of a proven size reaches the driver.
    Keys must be unique.
    """
    n = df.count()
    if n > max_rows:
        raise ValueError(f"lookup holds {n} rows, more than the allowed {max_rows}")
    pairs = {r[0]: r[1] for r in df.select(key, value).collect()}
    return df.sparkSession.sparkContext.broadcast(pairs)


def lookup_column(lookup: Broadcast) -> Callable[[Any], Any]:
    """A per-row function reading a broadcast dict, for :func:`apply_udf`."""

    def fetch(k):
        return lookup.value.get(k)

    return fetch
