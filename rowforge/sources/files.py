"""File sources and sinks.

Readers take declared schemas wherever the layout is known: inference costs a
pass over the data and guesses differently from file to file.  All readers are
lazy and splittable, so a folder of many files reads in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line (``value string``); line terminators are not kept."""
    return spark.read.text(path)


def scan_csv_schema(spark: SparkSession, path: str, schema: StructType | str, sep: str = ",") -> DataFrame:
    """Headerless delimited files with declared types.

    Malformed fields become null and never fail the job (permissive mode);
    empty fields are null.
    """
    return spark.read.schema(schema).option("mode", "PERMISSIVE").csv(path, sep=sep, header=False)


def scan_csv_infer(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Delimited files whose first line names the columns; types are inferred from values.

    A UTF-8 byte-order mark before the header is dropped from the first name.
    """
    return spark.read.csv(path, sep=sep, header=True, inferSchema=True, encoding="UTF-8")


def scan_delimited(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    sep: str,
    quote: str | None = None,
) -> DataFrame:
    """Tab, space, pipe or multi-character (e.g. ``::``) separated records with declared types.

    Fields beyond the declared schema are ignored, so a short schema keeps
    only the leading fields of a wider record.
    """
    reader = spark.read.schema(schema).option("mode", "PERMISSIVE")
    if quote is not None:
        reader = reader.option("quote", quote)
    return reader.csv(path, sep=sep, header=False)


def scan_encoded(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    sep: str,
    encoding: str,
) -> DataFrame:
    """Delimited files in a non-UTF-8 charset (e.g. ``ISO-8859-1``), decoded to Unicode."""
    return (
        spark.read.schema(schema)
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path, sep=sep, header=False, encoding=encoding)
    )


def parse_delimited(df: DataFrame, col: str, sep: str, fields: Sequence[tuple[str, str]]) -> DataFrame:
    """Typed columns chosen by position from a column of delimited lines.

    ``fields`` lists ``(name, type)`` for positions 0, 1, ...  A missing
    field, an empty field or a value that does not convert is null; no line
    fails the job.
    """
    parts = F.split(F.col(col), sep)
    out: list[Column] = []
    for i, (name, dtype) in enumerate(fields):
        raw = F.get(parts, i)
        value = F.when(raw != "", raw if dtype == "string" else raw.try_cast(dtype))
        out.append(value.alias(name))
    return df.select(*out)


def sink_delimited_text(df: DataFrame, path: str, sep: str = ",", compression: str = "none") -> None:
    """Write rows as delimited text part files, one line per row.

    With ``compression`` (such as ``gzip``) the files are smaller; Spark's readers
    unpack them by their names, each file in one task.  Gzip packs at its fastest level.

    Values are rendered with Spark's own casts to text, which read back to
    the same values; line order is not preserved.  Values are not quoted, so
    they must not contain ``sep``.  An existing ``path`` is never replaced.
    """
    line = F.concat_ws(sep, *[F.col(c).cast("string") for c in df.columns])
    writer = df.select(line.alias("value")).write.mode("errorifexists").option("zlib.compress.level", "BEST_SPEED")
    writer.text(path, compression=compression)


def write_table(df: DataFrame, path: str, sort_within: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as a Parquet table and return a DataFrame reading it back.

    Sorting within partitions by ``sort_within`` tightens the per-row-group
    min/max statistics, so later point lookups on those columns skip most of
    the file.  Reading back cuts the lineage at the written table.  An
    existing ``path`` is never replaced.
    """
    out = df.sortWithinPartitions(*sort_within) if sort_within else df
    out.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
