"""Model fitting with MLlib, plus an exact closed form for a one-feature elastic net."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    DecisionTreeRegressor,
    LinearRegression,
    LinearRegressionModel,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowforge.operators.ranking import top_k_per_group, with_global_position
from rowforge.session import reliable_checkpoint


def assemble_features(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = (), output: str = "features") -> DataFrame:
    """Pack numeric columns into one ML vector beside the ``keep`` columns."""
    assembler = VectorAssembler(inputCols=list(cols), outputCol=output, handleInvalid="error")
    return assembler.transform(df.select(*keep, *cols)).select(*keep, output)


def features_as_array(df: DataFrame, col: str = "features") -> DataFrame:
    """Replace an ML vector column by ``array<double>`` for storage or comparison."""
    return df.withColumn(col, vector_to_array(F.col(col)))


@dataclass(frozen=True)
class Line:
    slope: float
    intercept: float
    n: int


def elastic_net_line(df: DataFrame, x: str, y: str, reg: float = 0.3, l1_ratio: float = 0.8) -> Line:
    """Exact elastic-net least squares with one standardised feature and an intercept.

    With r the correlation and sx, sy the population deviations:
    slope = sign(r) * max(|r| - reg*l1_ratio/sy, 0) / (1 + reg*(1-l1_ratio)/sy) * sy/sx,
    intercept = mean(y) - slope * mean(x).  This is the optimum MLlib's
    ``LinearRegression`` approaches iteratively; the five moments come from one
    distributed aggregate.
    """
    row = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(x).alias("mx"),
        F.avg(y).alias("my"),
        F.stddev_pop(x).alias("sx"),
        F.stddev_pop(y).alias("sy"),
        F.corr(x, y).alias("r"),
    ).collect()[0]
    n = int(row["n"])
    if n == 0 or not row["sx"] or not row["sy"] or row["r"] is None:
        mean_y = float(row["my"]) if row["my"] is not None else float("nan")
        return Line(0.0, mean_y, n)
    r, sx, sy = float(row["r"]), float(row["sx"]), float(row["sy"])
    shrunk = max(abs(r) - reg * l1_ratio / sy, 0.0) / (1.0 + reg * (1.0 - l1_ratio) / sy)
    slope = math.copysign(shrunk, r) * sy / sx
    return Line(slope, float(row["my"]) - slope * float(row["mx"]), n)


def linear_regression(
    train: DataFrame,
    features: str = "features",
    label: str = "label",
    max_iter: int = 10,
    reg: float = 0.3,
    l1_ratio: float = 0.8,
) -> LinearRegressionModel:
    """MLlib elastic-net linear regression on an assembled feature vector."""
    est = LinearRegression(
        featuresCol=features, labelCol=label, maxIter=max_iter, regParam=reg, elasticNetParam=l1_ratio
    )
    return est.fit(train)


def tree_regression(
    train: DataFrame,
    features: str = "features",
    label: str = "label",
    seed: int = 42,
    max_depth: int = 5,
    max_bins: int = 32,
) -> DecisionTreeRegressionModel:
    """One regression tree: variance impurity, depth and bins bounded."""
    est = DecisionTreeRegressor(
        featuresCol=features,
        labelCol=label,
        impurity="variance",
        maxDepth=max_depth,
        maxBins=max_bins,
        seed=seed,
    )
    return est.fit(train)


def predict_with_labels(model, test: DataFrame, keep: Sequence[str], label: str = "label") -> DataFrame:
    """Each held-out row's prediction beside its true label."""
    return model.transform(test).select(*keep, F.col(label).alias("label"), F.col("prediction").cast("double"))


def dense_index(df: DataFrame, col: str, name: str = "idx") -> DataFrame:
    """``(col, idx)``: distinct values of ``col`` numbered 0..n-1 in value order.

    MLlib's ALS needs 32-bit ids; this maps 64-bit ids onto a dense range
    with a distributed numbering and no single-task window.
    """
    values = df.select(col).where(F.col(col).isNotNull()).distinct()
    numbered = with_global_position(values, [col], "_p")
    return numbered.select(col, (F.col("_p") - 1).cast("int").alias(name))


#: Blocks that users and items are split into each.  Initial factors are drawn by
#: block and every task holds a grid of blocks x blocks, so the number is fixed
#: instead of following the cluster; raise it for more than some 10^9 ratings.
ALS_BLOCKS = 32


@dataclass
class FactorModel:
    model: ALSModel | None
    users: DataFrame  # (user, user_idx)
    items: DataFrame  # (item, item_idx)
    user_col: str
    item_col: str

    def to_index(self, df: DataFrame, which: str) -> DataFrame:
        return df.join(*((self.users, self.user_col) if which == "user" else (self.items, self.item_col)))


def als_fit(
    ratings: DataFrame,
    user: str = "user_id",
    item: str = "movie_id",
    rating: str = "rating",
    rank: int = 10,
    max_iter: int = 5,
    reg: float = 0.01,
    seed: int = 42,
    num_blocks: int = ALS_BLOCKS,
    stored: bool = False,
) -> FactorModel:
    """Explicit-feedback ALS on ratings whose ids may exceed 32 bits.

    Ids are mapped to dense 32-bit indexes in id order (checkpointed), the
    model is fitted on the indexes, and the index tables are kept to map
    results back.  Mapping and block count depend on neither the size of the
    cluster nor the range of the ids, so equal ratings give equal models.
    Ratings that are ``stored`` already are read from there instead of being written again.
    """
    ratings = ratings.select(user, item, rating)
    ratings = ratings if stored else reliable_checkpoint(ratings)
    users = reliable_checkpoint(dense_index(ratings, user, "user_idx"))
    items = reliable_checkpoint(dense_index(ratings, item, "item_idx"))
    shell = FactorModel(None, users, items, user, item)
    indexed = shell.to_index(shell.to_index(ratings, "user"), "item").select(
        "user_idx", "item_idx", F.col(rating).cast("float").alias("rating")
    )
    als = ALS(
        numUserBlocks=num_blocks,
        numItemBlocks=num_blocks,
        rank=rank,
        maxIter=max_iter,
        regParam=reg,
        implicitPrefs=False,
        userCol="user_idx",
        itemCol="item_idx",
        ratingCol="rating",
        coldStartStrategy="nan",
        seed=seed,
    )
    shell.model = als.fit(indexed)
    return shell


def als_predict(fm: FactorModel, rows: DataFrame) -> DataFrame:
    """``rows`` whose user and item the model knows, with its ``prediction`` (not clipped)."""
    return fm.model.transform(fm.to_index(fm.to_index(rows, "user"), "item")).drop("user_idx", "item_idx")


#: Most items that one task compares its users with; larger catalogues are cut into slices.
MAX_ITEMS_PER_TASK = 1 << 20


def _best_of(users: np.ndarray, items: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``items`` and scores of the ``k`` greatest inner products of each of ``users``, greatest first.

    ``items`` come longest first.  A product is at most that of the two lengths, so a
    user is done when its ``k`` products exceed what the longest item left can give.
    """
    length = np.linalg.norm(users, axis=1)
    place = np.zeros((len(users), k), dtype=np.int64)
    score = np.full((len(users), k), -np.inf, dtype=np.float32)
    open_users, start, step = np.arange(len(users)), 0, max(k, 256)
    while start < len(items) and len(open_users):
        part = items[start : start + step]
        products = users[open_users] @ part.T
        if start == 0:
            place = np.argsort(-products, axis=1, kind="stable")[:, :k]
            score = np.take_along_axis(products, place, axis=1)
        else:
            row, column = np.divmod(np.flatnonzero(products > score[open_users, -1:]), len(part))
            rows, owner = np.unique(row, return_inverse=True)
            better = open_users[rows]
            # All users' old and new products are sorted at once; of equal ones the old come first.
            owners = np.concatenate([np.repeat(np.arange(len(rows)), k), owner])
            scores = np.concatenate([score[better].ravel(), products[row, column]])
            places = np.concatenate([place[better].ravel(), column + start])
            order = np.lexsort((-scores, owners))
            best = order[np.searchsorted(owners[order], np.arange(len(rows)))[:, None] + np.arange(k)]
            place[better], score[better] = places[best], scores[best]
        start, step = start + len(part), min(step * 2, 8192)
        if start < len(items):
            # The margin covers rounding in the products and lengths.
            most = length[open_users] * np.linalg.norm(items[start]) * np.float32(1.0001)
            open_users = open_users[most >= score[open_users, -1]]
    return place, score


def best_products(users: DataFrame, items: DataFrame, k: int = 10, max_items: int = MAX_ITEMS_PER_TASK) -> DataFrame:
    """``(user, rank, item, score)``: for each user the ``k`` items whose vectors have the greatest inner product with its own.

    Both tables have ``(id, features)``.  Users are dealt into parts, and each part
    meets the items in slices of about ``max_items``; only the best ``k`` of a user
    leave a task.
    """
    n_users = users.count()
    parts = max(-(-n_users // (1 << 18)), min(64, -(-n_users // (1 << 12))), 1)
    slices = max(-(-items.count() // max_items), 1)
    dealt = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    group = ["_part", "_slice"]
    left = users.select("id", "features", dealt(parts).alias("_part"), every(slices).alias("_slice"))
    right = items.select("id", "features", every(parts).alias("_part"), dealt(slices).alias("_slice"))

    def compare(own: pa.Table, offered: pa.Table) -> pa.Table:
        vectors = lambda t: pc.list_flatten(t["features"]).to_numpy().reshape(t.num_rows, -1)
        found = {"user": [], "rank": [], "item": [], "score": []}
        if own.num_rows and offered.num_rows:
            ids, there = own["id"].to_numpy(), offered["id"].to_numpy()
            u, v = vectors(own), vectors(offered)
            order = np.lexsort((there, -np.linalg.norm(v, axis=1)))
            there, v, n = there[order], v[order], min(k, len(v))
            for start in range(0, len(u), 1024):
                place, score = _best_of(u[start : start + 1024], v, n)
                found["user"].append(np.repeat(ids[start : start + 1024], n))
                found["rank"].append(np.tile(np.arange(1, n + 1, dtype=np.int32), len(place)))
                found["item"].append(there[place.ravel()])
                found["score"].append(score.ravel())
        types = (pa.int64(), pa.int32(), pa.int64(), pa.float32())
        return pa.table({c: pa.array(np.concatenate(x) if x else [], t) for (c, x), t in zip(found.items(), types)})

    meet = left.repartition(parts * slices, *group).groupBy(*group).cogroup(right.repartition(parts * slices, *group).groupBy(*group))
    best = meet.applyInArrow(compare, "user long, rank int, item long, score float")
    return best if slices == 1 else top_k_per_group(best.drop("rank"), ["user"], [F.desc("score"), F.asc("item")], k).select(
        "user", "rank", "item", "score"
    )


def als_recommend(fm: FactorModel, k: int = 10, users: DataFrame | None = None) -> DataFrame:
    """``(user, rank, item, score)``: the top ``k`` items of each user (all users,
    or those in ``users`` that the model knows), ranked from 1; rated items are
    not excluded."""
    known = fm.users
    if users is not None:
        known = known.join(users.select(fm.user_col), fm.user_col, "left_semi")
    named = lambda factors, ids, idx, col: factors.join(ids.withColumnRenamed(idx, "id"), "id").select(F.col(col).cast("long").alias("id"), "features")
    best = best_products(
        named(fm.model.userFactors, known, "user_idx", fm.user_col), named(fm.model.itemFactors, fm.items, "item_idx", fm.item_col), k
    )
    return best.select(F.col("user").alias(fm.user_col), "rank", F.col("item").alias(fm.item_col), "score")
