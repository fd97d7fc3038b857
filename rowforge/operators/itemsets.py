"""Items that often occur together, as groups of any size with rules between them."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowforge.session import fresh_dir
from rowforge.sources.files import write_table


def frequent_groups(pairs: DataFrame, basket: str, item: str, one_in: int = 50) -> tuple[DataFrame, int]:
    """``(items, n)``: every set of items held by at least one basket in ``one_in``, and the number of baskets.

    ``pairs`` has one row per basket and item.  Items that are rare by themselves
    belong to no such set, so baskets are cut down to the frequent ones before
    prefix trees of them are built and mined; a basket then holds few items however
    many it began with.  Counts are exact; items are in ascending order.
    """
    n_baskets = pairs.select(basket).distinct().count()
    often = lambda n: F.col(n) * one_in >= n_baskets
    common = pairs.groupBy(item).agg(F.count(F.lit(1)).alias("_n")).where(often("_n")).select(item)
    baskets = pairs.join(common, item).groupBy(basket).agg(F.collect_set(item).alias("items"))
    if not n_baskets or common.isEmpty():
        return baskets.select("items", F.lit(0).cast("long").alias("n")).limit(0), n_baskets
    # The share is measured against the baskets that are left; half a basket less avoids rounding.
    least = (-(-n_baskets // one_in) - 0.5) / baskets.count()
    groups = FPGrowth(itemsCol="items", minSupport=min(1.0, least)).fit(baskets).freqItemsets
    return groups.select(F.array_sort("items").alias("items"), F.col("freq").alias("n")).where(often("n")), n_baskets


def rules_within_groups(groups: DataFrame, n_baskets: int) -> DataFrame:
    """``(if_items, then_item, n, confidence, lift)`` for every group of two or more and each item in it.

    Every part of a frequent group is itself frequent, so the counts a rule needs
    are in ``groups``.
    """
    groups = write_table(groups, fresh_dir(groups.sparkSession, "frequent-groups"))
    rules = groups.where(F.size("items") > 1).select("items", "n", F.explode("items").alias("then_item")).select(
        F.array_remove("items", F.col("then_item")).alias("if_items"), "then_item", "n"
    )
    conditions = groups.select(F.col("items").alias("if_items"), F.col("n").alias("_if"))
    single = groups.where(F.size("items") == 1).select(F.col("items")[0].alias("then_item"), F.col("n").alias("_then"))
    confidence = F.col("n") / F.col("_if")
    return rules.join(conditions, "if_items").join(single, "then_item").select(
        "if_items", "then_item", "n", confidence.alias("confidence"),
        (confidence / (F.col("_then") / F.lit(n_baskets))).alias("lift"),
    )
