"""Intermediate tables and byte-level text helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowforge.session import fresh_dir

#: Rows without an id count as one document with an id below all others.
NO_ID = -(2**63)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint folder and read it back.

    Everything built on the result survives the loss of executors without
    repeating the work above it.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it until ``df`` has no such column."""
    taken = {column.lower() for column in df.columns}
    while name in taken:
        name = f"_{name}"
    return name


def others(df: DataFrame, *replaced: str) -> list[str]:
    """The columns of ``df`` but for those that a result replaces."""
    return [column for column in df.columns if column.lower() not in replaced]


def text_bytes(text: str | Column = "text") -> Column:
    """The UTF-8 bytes of a text column; a null text has none."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")).cast("binary")


def id_or_lowest(column: str) -> Column:
    """An id column in which a null id reads as :data:`NO_ID`."""
    return F.coalesce(F.col(column), F.lit(NO_ID)).cast("long")
