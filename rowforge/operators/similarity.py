"""Item-to-item cosine similarity over co-rating users.

For items a < b the score is Σxy / (√Σx² · √Σy²) over the users who rated
both, with x and y their ratings of a and b (not centred), and ``n_pairs`` is
the number of such users.  Every user counts, however many items they rated.

A user with n ratings contributes n(n-1)/2 pairs.  They are not shuffled one by
one: each rating goes to the task of its item together with the user's ratings of
more popular items, as two short arrays, and is paired there.  The rarer item of a
pair thus decides where the pair is summed up, so no task gets all pairs of a
very popular item.  To keep one prolific user from landing in a single task, its
ratings are dealt over ``ceil(n / chunk)`` blocks by a hash of the item, and every
pair of blocks is work of its own.  Ordinary users have one block and are not copied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from rowforge.operators.aggregates import cosine_from_sums
from rowforge.operators.relational import sized_broadcast, spread
from rowforge.session import fresh_dir
from rowforge.sources.files import write_table

# Ratings per block of one user.
PAIR_CHUNK = 1024
# Co-ratings that one task sums up, on average; this bounds its memory whatever the input's size.
PAIRS_PER_TASK = 1_000_000


def _narrow_types(table: DataFrame, *cols: str) -> list[str]:
    """For each column the smallest integer type that holds all its values; its own type if they are no integers."""
    ends = table.agg(*[F.struct(F.min(c), F.max(c)) for c in cols]).first()
    types = dict(table.dtypes)

    def narrow(own: str, low, high) -> str:
        if own not in ("int", "bigint") or low is None:
            return own
        return next((t for t, bits in (("tinyint", 7), ("int", 31)) if -(2**bits) <= low and high < 2**bits), own)

    return [narrow(types[c], *ends[k]) for k, c in enumerate(cols)]


def co_rating_pairs(
    ratings: DataFrame,
    user: str = "user_id",
    item: str = "movie_id",
    value: str = "rating",
    chunk: int = PAIR_CHUNK,
) -> DataFrame:
    """``(rarer, other, x, y)`` for every user and every pair of items it rated, dealt over tasks by ``rarer``.

    ``rarer`` is the item with fewer ratings, or the smaller one of two that are
    equally popular.  ``ratings`` must hold one row per (user, item).  They are
    read several times, so they are stored once first.  The lists of items and values
    are most of what is shuffled, so they travel in the smallest types that hold them.
    """
    spark = ratings.sparkSession
    store = lambda df, name: write_table(df, fresh_dir(spark, name))
    base = store(ratings.select(F.col(user).alias("_u"), F.col(item).alias("_i"), F.col(value).alias("_v")), "co-ratings")
    popular = store(base.groupBy("_i").agg((-F.count(F.lit(1))).alias("_place")), "item-counts")
    sizes = base.groupBy("_u").agg(F.count(F.lit(1)).alias("_n"))
    total = Observation()
    blocks_of = F.ceil(F.col("_n") / F.lit(chunk))
    counted = sizes.observe(
        total, F.sum(F.col("_n").cast("double") * (F.col("_n") - 1) / 2).alias("pairs"), F.sum(F.col("_n") * blocks_of).alias("placed")
    )
    prolific = store(
        counted.where(F.col("_n") > chunk).select("_u", blocks_of.cast("int").alias("_blocks")), "prolific-users"
    )
    tasks = max(int((total.get["pairs"] or 0) / PAIRS_PER_TASK) + 1, int(spark.conf.get("spark.sql.shuffle.partitions")))

    (item_type, value_type), (item_sent, value_sent) = [t for _, t in base.select("_i", "_v").dtypes], _narrow_types(base, "_i", "_v")
    blocks = F.coalesce("_blocks", F.lit(1))
    placed = base.join(sized_broadcast(popular), "_i").join(sized_broadcast(prolific), "_u", "left").select(
        "_u", F.struct(
            "_place", F.negate("_i").alias("_order"), F.col("_i").cast(item_sent).alias("_i"), F.col("_v").cast(value_sent).alias("_v"),
            F.pmod(F.xxhash64("_i"), blocks).cast("int").alias("_own"),
        ).alias("_r"),
        F.explode(F.sequence(F.lit(0), blocks - 1)).alias("_with"),
    )
    cells = placed.select("_u", "_r", F.least("_r._own", "_with").alias("_row"), F.greatest("_r._own", "_with").alias("_column"))
    group = ["_u", "_row", "_column"]
    # Most popular first, so the ratings before one are those of more popular items.
    lists = spread(cells, total.get["placed"] or 0, *group).groupBy(*group).agg(F.sort_array(F.collect_list("_r")).alias("_all"))
    each = lists.select("_row", "_column", "_all", F.posexplode("_all").alias("_before", "_r")).where("_before > 0")
    before = F.slice("_all", F.lit(1), F.col("_before"))
    met = F.when(F.col("_row") == F.col("_column"), before).otherwise(F.filter(before, lambda r: r["_own"] != F.col("_r._own")))
    sent = each.select(F.col("_r._i").cast(item_type).alias("rarer"), F.col("_r._v").cast(value_type).alias("x"), met["_i"].alias("_items"), met["_v"].alias("_values"))
    return sent.repartition(tasks, "rarer").select("rarer", "x", F.explode(F.arrays_zip("_items", "_values")).alias("_o")).select(
        "rarer", F.col("_o._items").cast(item_type).alias("other"), "x", F.col("_o._values").cast(value_type).alias("y")
    )


def item_similarity(
    ratings: DataFrame,
    user: str = "user_id",
    item: str = "movie_id",
    value: str = "rating",
    chunk: int = PAIR_CHUNK,
) -> DataFrame:
    """``(item_1, item_2, score, n_pairs)`` for every pair with at least one co-rater.

    All pairs of an item meet in one task, so they are summed up where they are
    made; integer ratings give exact integer sums.
    """
    pairs = co_rating_pairs(ratings, user, item, value, chunk)
    sums = pairs.groupBy("rarer", "other").agg(
        F.sum(F.col("x") * F.col("y")).alias("_sxy"),
        F.sum(F.col("x") * F.col("x")).alias("_sxx"),
        F.sum(F.col("y") * F.col("y")).alias("_syy"),
        F.count(F.lit(1)).alias("n_pairs"),
    )
    return sums.select(
        F.least("rarer", "other").alias("item_1"), F.greatest("rarer", "other").alias("item_2"), cosine_from_sums("_sxy", "_sxx", "_syy").alias("score"), "n_pairs"
    )


def neighbours_of(
    ratings: DataFrame,
    target: int,
    user: str = "user_id",
    item: str = "movie_id",
    value: str = "rating",
) -> DataFrame:
    """``(item, score, n_pairs)`` of every item co-rated with ``target``.

    Each rating is set beside its user's rating of the target (one per user), so the
    work is linear in the ratings, and ratings that are dealt out by user stay in place.
    """
    base = ratings.select(F.col(user).alias("_u"), F.col(item).alias("_i"), F.col(value).alias("y"))
    of_target = F.max(F.when(F.col("_i") == F.lit(target), F.col("y"))).over(Window.partitionBy("_u"))
    others = base.withColumn("x", of_target).where(F.col("x").isNotNull() & (F.col("_i") != F.lit(target)))
    sums = others.groupBy("_i").agg(
        F.sum(F.col("x") * F.col("y")).alias("_sxy"),
        F.sum(F.col("x") * F.col("x")).alias("_sxx"),
        F.sum(F.col("y") * F.col("y")).alias("_syy"),
        F.count(F.lit(1)).alias("n_pairs"),
    )
    return sums.select(
        F.col("_i").alias(item), cosine_from_sums("_sxy", "_sxx", "_syy").alias("score"), "n_pairs"
    )


def symmetric_pairs(pairs: DataFrame, left: str = "item_1", right: str = "item_2") -> DataFrame:
    """Both directions of each unordered pair: ``(item, neighbour, score, n_pairs)``."""
    rest = [c for c in pairs.columns if c not in (left, right)]
    way = lambda a, b: F.struct(F.col(a).alias("item"), F.col(b).alias("neighbour"))
    return pairs.select(F.explode(F.array(way(left, right), way(right, left))).alias("_way"), *rest).select("_way.item", "_way.neighbour", *rest)
