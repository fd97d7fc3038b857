"""Keeping the stored clean ratings current as new ratings arrive in batches.

The store is a folder of changes, one part per batch.  A rating is only ever replaced
by a newer one, so the newest change of each user and movie is the current rating, and
a batch writes no more than the rows it changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowforge.plans.ratings import effective_ratings_of
from rowforge.session import fresh_dir
from rowforge.sources.files import write_table

KEY = ["user_id", "movie_id"]
CHANGES = "user_id LONG, movie_id LONG, change STRING, old_rating INT, rating INT, rated_at LONG, batch INT"


def stored_changes(spark: SparkSession, store: str) -> DataFrame:
    """Every change in the folder ``store``, with the batch that made it."""
    return spark.read.schema(CHANGES).parquet(store)


def apply_batch(store: str, number: int, arrived: DataFrame, first: bool = False) -> None:
    """Add what ``arrived`` changes to the folder ``store``, as batch ``number``; ``first`` starts a new store.

    ``change`` is 'insert' or 'update'.  A row counts only if it is newer than the
    current one, or as new with a greater rating, so late rows and repeats do no harm.
    A batch number can be applied once.
    """
    spark = arrived.sparkSession
    new = effective_ratings_of(arrived)
    earlier = spark.createDataFrame([], CHANGES) if first else stored_changes(spark, store)
    current = effective_ratings_of(earlier.join(new.select(*KEY), KEY, "left_semi"))
    old = current.select(*KEY, F.col("rating").alias("old_rating"), F.struct("rated_at", "rating").alias("_old"))
    change = F.when(F.col("_old").isNull(), "insert").when(F.struct("rated_at", "rating") > F.col("_old"), "update")
    changed = new.join(old, KEY, "left").withColumn("change", change).where("change is not null")
    write_table(changed.select(*KEY, "change", "old_rating", "rating", "rated_at"), f"{store}/batch={number}")


def refresh_ratings(raw: DataFrame, batch: str = "batch") -> tuple[DataFrame, DataFrame]:
    """Apply the batches of ``raw`` in ascending order; returns the clean ratings, stored, and the change log.

    The rating log is dealt into its batches once, so that each batch reads its own rows only.
    """
    spark = raw.sparkSession
    dealt, store = fresh_dir(spark, "rating-batches"), fresh_dir(spark, "rating-changes")
    raw.write.partitionBy(batch).parquet(dealt)
    arrived = spark.read.schema(raw.schema).parquet(dealt)
    numbers = sorted(number for (number,) in arrived.select(batch).distinct().collect()) or [0]
    for number in numbers:
        apply_batch(store, number, arrived.where(F.col(batch) == number), first=number == numbers[0])
    log = stored_changes(spark, store)
    return write_table(effective_ratings_of(log), fresh_dir(spark, "current-ratings")), log.select(
        "batch", *KEY, "change", "old_rating", "rating", "rated_at"
    )
