"""Model jobs: elastic-net line, regression tree on property sales, and ALS
recommendations over effective ratings."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from rowforge.operators.models import (
    als_fit,
    als_predict,
    als_recommend,
    assemble_features,
    elastic_net_line,
    features_as_array,
    predict_with_labels,
    tree_regression,
)
from rowforge.operators.splits import keyed_halves, kfold_split
from rowforge.plans.ratings import effective_ratings, effective_ratings_of, movies
from rowforge.session import fresh_dir, read_table, reliable_checkpoint
from rowforge.sources.files import write_table

PROPERTY_FEATURES = ["house_age", "distance_to_station", "convenience_stores"]
PROPERTY_LABEL = "price_per_unit_area"


def regression_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled one-feature points with a feature present."""
    return read_table(spark, base_dir, "regression_points").where(F.col("feature").isNotNull())


def linear_regression_predictions(
    spark: SparkSession, base_dir: str, reg: float = 0.3, l1_ratio: float = 0.8, seed: int = 42
) -> DataFrame:
    """Fit the elastic-net line on a random half and predict the other half beside its labels.

    The halves follow from a hash of ``point_id``, so the training half is
    exactly the points that are not returned.
    """
    train, test = keyed_halves(regression_points(spark, base_dir), ["point_id"], seed)
    line = elastic_net_line(train, "feature", "label", reg, l1_ratio)
    prediction = F.lit(line.intercept) + F.lit(line.slope) * F.col("feature")
    return test.select("point_id", "label", prediction.cast("double").alias("prediction"))


def regression_coefficients_all(
    spark: SparkSession, base_dir: str, reg: float = 0.3, l1_ratio: float = 0.8
) -> DataFrame:
    """Slope, intercept and point count of the elastic-net line over all points."""
    line = elastic_net_line(regression_points(spark, base_dir), "feature", "label", reg, l1_ratio)
    schema = StructType(
        [
            StructField("slope", DoubleType(), True),
            StructField("intercept", DoubleType(), True),
            StructField("n_points", LongType(), False),
        ]
    )
    return spark.createDataFrame([(line.slope, line.intercept, line.n)], schema)


REGRESSION_COEFFICIENTS_ALL_SQL = """
WITH s AS (SELECT count(*) AS n, avg(feature) AS mx, avg(label) AS my, stddev_pop(feature) AS sx,
                  stddev_pop(label) AS sy, corr(feature, label) AS r
           FROM regression_points WHERE feature IS NOT NULL),
b AS (SELECT *, sign(r) * greatest(abs(r) - 0.24 / sy, 0) / (1 + 0.06 / sy) * sy / sx AS slope FROM s)
SELECT slope, my - slope * mx AS intercept, n AS n_points FROM b
"""


def property_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales with the predictors and the label present."""
    return read_table(spark, base_dir, "property_sales").where(
        F.col("house_age").isNotNull() & F.col(PROPERTY_LABEL).isNotNull()
    )


def property_features_assembled(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three predictors of each sale packed into one vector beside its label."""
    sales = property_sales(spark, base_dir).select("sale_no", *PROPERTY_FEATURES, F.col(PROPERTY_LABEL).alias("label"))
    packed = assemble_features(sales, PROPERTY_FEATURES, keep=("sale_no", "label"))
    return features_as_array(packed).select("sale_no", "features", "label")


PROPERTY_FEATURES_ASSEMBLED_SQL = """
SELECT sale_no, [house_age, distance_to_station, CAST(convenience_stores AS DOUBLE)] AS features,
       price_per_unit_area AS label
FROM property_sales WHERE house_age IS NOT NULL AND price_per_unit_area IS NOT NULL
"""


def house_price_tree_predictions(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """One regression tree (depth 5, 32 bins) fitted on a random half of the sales,
    predicting the held-out half."""
    sales = property_sales(spark, base_dir).select(
        "sale_no", *PROPERTY_FEATURES, F.col(PROPERTY_LABEL).alias("label")
    )
    packed = assemble_features(sales, PROPERTY_FEATURES, keep=("sale_no", "label"))
    train, test = keyed_halves(packed, ["sale_no"], seed)
    model = tree_regression(train, "features", "label", seed=seed)
    return predict_with_labels(model, test, keep=("sale_no",))


DEFAULT_RECOMMEND_USERS = (1, 2, 987654321987)


def als_top10_recommendations(
    spark: SparkSession, base_dir: str, users: Sequence[int] = DEFAULT_RECOMMEND_USERS, k: int = 10, clean: DataFrame | None = None
) -> DataFrame:
    """Ten titled recommendations for each requested user the model knows."""
    fm = als_fit(effective_ratings(spark, base_dir, clean))
    schema = StructType([StructField("user_id", LongType(), False)])
    wanted = spark.createDataFrame([(int(u),) for u in users], schema)
    recs = als_recommend(fm, k, wanted)
    titled = recs.join(movies(spark, base_dir).select("movie_id", "title"), "movie_id", "left")
    return titled.select("user_id", "rank", "movie_id", "title", "score")


def als_recommend_all_users(spark: SparkSession, base_dir: str, k: int = 10, clean: DataFrame | None = None) -> DataFrame:
    """Top ``k`` movies for every user of one factorisation model, written as a Parquet table."""
    fm = als_fit(effective_ratings(spark, base_dir, clean))
    recs = als_recommend(fm, k)
    return write_table(recs, fresh_dir(spark, "recommendations"), sort_within=["user_id", "rank"])


#: Models of a cross-validation that are fitted at the same time.
FITS_AT_ONCE = 5


def recommender_cross_validation(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Error of the movie recommender on unseen panel ratings, per fold in time order.

    Each fold is predicted by a model of the other folds.  ``rmse`` covers the
    rows whose user and movie both occur there, and ``mean_rmse`` is the error
    of predicting the mean training rating for the same rows.  A fit is a long chain
    of short steps, so the folds are fitted side by side to keep all cores busy.
    """
    clean = effective_ratings_of(read_table(spark, base_dir, "panel_ratings"))
    folds = reliable_checkpoint(kfold_split(clean, ["rated_at", "user_id", "movie_id"], k=k))
    # Wrapped one by one, as threads must not share Spark's local properties.
    fits = [inheritable_thread_target(spark)(partial(_fold_error, folds, fold)) for fold in range(1, k + 1)]
    with ThreadPool(min(k, FITS_AT_ONCE)) as pool:
        return reduce(DataFrame.union, pool.map(lambda fit: fit(), fits))


def _fold_error(folds: DataFrame, fold: int) -> DataFrame:
    """One row comparing the predictions for ``fold`` with its ratings."""
    train, test = folds.where(F.col("fold") != fold), folds.where(F.col("fold") == fold)
    predicted = als_predict(als_fit(train, stored=True), test)
    known = train.agg(F.count(F.lit(1)).alias("n_train"), F.avg("rating").alias("_mean"))
    # Sums from which the error of any constant prediction follows.
    errors = predicted.agg(
        F.count(F.lit(1)).alias("n_scored"),
        F.sqrt(F.avg((F.col("prediction") - F.col("rating")) ** 2)).alias("rmse"),
        F.avg("rating").alias("_avg"), F.avg(F.col("rating") ** 2).alias("_square"),
    )
    counted = test.agg(F.count(F.lit(1)).alias("n_test"))
    same = lambda df: df.withColumn("fold", F.lit(fold))  # one row each
    mean_error = F.sqrt(F.col("_square") - 2 * F.col("_mean") * F.col("_avg") + F.col("_mean") ** 2)
    return same(known).join(same(counted), "fold").join(same(errors), "fold").select(
        "fold", "n_train", "n_test", "n_scored", "rmse", mean_error.alias("mean_rmse")
    )
