"""Shuffled shards by a two-pass external shuffle.

Pass one scatters records over buckets small enough for memory by seeded
hashes; pass two puts each bucket in random order (Fisher-Yates, Spark's
``shuffle``) and writes it.  Buckets follow each other inside a shard, so the
shard as a whole is in random order though it never sits in memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowforge.llm.tables import others, stored
from rowforge.session import read_table

SHARDS = 16
SEED = 7
#: Bytes of text that one bucket is meant to hold.
BUCKET_BYTES = 8_000_000


def shard_of(key: Column, n_shards: int, seed: int = SEED) -> Column:
    """The shard whose seeded hash with the key is highest.

    Only the key and the number of shards decide, and one more shard takes keys
    only into itself.
    """
    marks = F.transform(
        F.sequence(F.lit(0), F.lit(n_shards - 1)),
        lambda s: F.struct(F.xxhash64(key, s, F.lit(seed)).alias("mark"), s.alias("shard")),
    )
    return F.array_max(marks)["shard"]


def shuffled_shards(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    n_shards: int = SHARDS, seed: int = SEED, bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """All columns of ``docs`` with ``shard`` and ``slot``, the place in the shard from 0 without gaps.

    Columns of these names in ``docs`` are replaced.
    Null and empty texts are rows like any other; rows without an id share a
    shard.  Repeated rows are spread over buckets by their position in the
    input, so ``docs`` should be a stored table.
    """
    total = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    n_buckets = total // (n_shards * bucket_bytes) + 1
    bucket = F.pmod(F.xxhash64(id_col, F.monotonically_increasing_id(), F.lit(seed)), F.lit(n_buckets))
    scattered = docs.select(
        shard_of(F.col(id_col), n_shards, seed).alias("_shard"), bucket.alias("_bucket"),
        F.struct(*docs.columns).alias("_row"),
    )
    order = [F.col("_shard"), F.col("_bucket"), F.xxhash64("_row")]
    buckets = (
        scattered.repartition("_shard", "_bucket").sortWithinPartitions(*order)
        .groupBy("_shard", "_bucket").agg(F.collect_list("_row").alias("_rows"))
    )
    rows = stored(
        buckets.select("_shard", "_bucket", F.posexplode(F.shuffle("_rows", seed)).alias("_place", "_row")), "buckets"
    )
    before = Window.partitionBy("_shard").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy("_shard", "_bucket").agg(F.count("*").alias("_n"))
    offsets = sizes.select("_shard", "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # Stored, this table of one row per bucket has a known size: Spark then broadcasts it
    # while it is small, and the texts need no second shuffle.
    placed = rows.join(stored(offsets, "bucket-offsets"), ["_shard", "_bucket"])
    kept = (F.col("_row")[column].alias(column) for column in others(docs, "shard", "slot"))
    return placed.select(*kept, F.col("_shard").alias("shard"), (F.col("_offset") + F.col("_place")).alias("slot"))


def write_shards(shards: DataFrame, path: str) -> None:
    """Write each shard to a folder ``shard=<n>`` of Parquet files in slot order; ``path`` must be new."""
    ordered = shards.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
    ordered.write.partitionBy("shard").parquet(path)


def documents_sharded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document, and its shard if there were one more."""
    placed = shuffled_shards(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    text = F.coalesce("text", F.lit(""))
    return placed.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"), "shard", "slot", shard_of(F.col("doc_id"), SHARDS + 1).alias("grown_shard"),
    )
