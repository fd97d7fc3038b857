"""Rating jobs: cleaning, popularity, summaries, genres, splits and sketches.

Most jobs start from the *effective ratings*: non-null ratings reduced to one
row per (user, movie), the latest by ``rated_at`` with ties going to the
greater rating.  That reduction is a single partially-aggregated
maximum of ``rated_at`` and ``rating`` packed into one long, so repeated and
re-rated rows collapse on the map side with hash aggregation and no sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from rowforge.functions.text import strip_non_ascii
from rowforge.functions.udf import apply_udf, broadcast_lookup, lookup_column
from rowforge.operators.aggregates import approx_distinct_by_key, approx_median_by_key
from rowforge.operators.ranking import top_k, top_k_by_count, top_k_named
from rowforge.operators.relational import join_broadcast_lookup, lookup_by_key
from rowforge.operators.splits import holdout_per_key, keyed_split, kfold_split
from rowforge.session import fresh_dir, read_table, reliable_checkpoint
from rowforge.sources.files import write_table

RATING_COLUMNS = ["user_id", "movie_id", "rating", "rated_at"]


def raw_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "movie_ratings").select(*RATING_COLUMNS)


def movies(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "movies")


def effective_ratings_of(raw: DataFrame) -> DataFrame:
    """Non-null ratings, one per (user_id, movie_id): latest ``rated_at``, ties to the greater rating.

    Ratings lie in 1..5, so ``rated_at * 8 + rating`` orders rows by time and
    then by rating, and the pick is a plain ``max`` of one long, which Spark
    combines with hash aggregation on the map side (a struct maximum would
    need a sort).  A rating outside 0..7 stops the job instead of being
    mis-packed.
    """
    rating = F.col("rating")
    checked = F.when(rating.between(0, 7), rating).otherwise(
        F.raise_error(F.concat(F.lit("rating outside 0..7: "), rating.cast("string")))
    )
    packed = F.col("rated_at") * 8 + checked
    best = (
        raw.where(rating.isNotNull())
        .groupBy("user_id", "movie_id")
        .agg(F.max(packed).alias("_p"))
    )
    return best.select(
        "user_id",
        "movie_id",
        F.col("_p").bitwiseAND(F.lit(7)).cast("int").alias("rating"),
        F.shiftright(F.col("_p"), 3).alias("rated_at"),
    )


def effective_ratings(spark: SparkSession, base_dir: str, clean: DataFrame | None = None) -> DataFrame:
    """The effective ratings of the rating log, or ``clean`` if the caller has them already.

    Every job over effective ratings passes its own ``clean`` on, so the table
    that :func:`ratings_deduplicated` writes can serve all of them.
    """
    return effective_ratings_of(raw_ratings(spark, base_dir)) if clean is None else clean


def _titles(spark: SparkSession, base_dir: str) -> DataFrame:
    return movies(spark, base_dir).select("movie_id", "title")


# Reference SQL (DuckDB) for the effective ratings, shared by the queries below.
EFFECTIVE_RATINGS_CTE = """
e AS (
  SELECT user_id, movie_id, rating, rated_at FROM (
    SELECT user_id, movie_id, rating, rated_at,
           row_number() OVER (PARTITION BY user_id, movie_id
                              ORDER BY rated_at DESC, rating DESC) AS rn
    FROM movie_ratings WHERE rating IS NOT NULL) t
  WHERE rn = 1)
"""


def ratings_deduplicated(spark: SparkSession, base_dir: str) -> DataFrame:
    """The effective ratings, written as a Parquet table for later rating jobs."""
    return write_table(
        effective_ratings(spark, base_dir),
        fresh_dir(spark, "effective-ratings"),
        sort_within=["movie_id"],
    )


RATINGS_DEDUPLICATED_SQL = "WITH " + EFFECTIVE_RATINGS_CTE + "SELECT * FROM e"


def ratings_histogram(spark: SparkSession, base_dir: str, clean: DataFrame | None = None) -> DataFrame:
    """How many effective ratings hold each rating value, in value order."""
    e = effective_ratings(spark, base_dir, clean)
    return e.groupBy("rating").agg(F.count(F.lit(1)).alias("n_ratings")).orderBy("rating")


RATINGS_HISTOGRAM_SQL = (
    "WITH " + EFFECTIVE_RATINGS_CTE
    + "SELECT rating, count(*) AS n_ratings FROM e GROUP BY rating ORDER BY rating"
)


def raw_ratings_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each rating value occurs over every raw rating row.

    Unlike :func:`ratings_histogram`, repeated and superseded rows all count,
    and rows without a rating form one null row; this is the plain tally of
    the rating log as delivered.
    """
    raw = raw_ratings(spark, base_dir)
    return raw.groupBy("rating").agg(F.count(F.lit(1)).alias("n_rows")).orderBy(F.asc_nulls_first("rating"))


RAW_RATINGS_HISTOGRAM_SQL = """
SELECT rating, count(*) AS n_rows FROM movie_ratings GROUP BY rating ORDER BY rating NULLS FIRST
"""


def popular_movies_top10(spark: SparkSession, base_dir: str, k: int = 10, clean: DataFrame | None = None) -> DataFrame:
    """The ``k`` movies with the most effective ratings, ties to the smaller id."""
    ranked = top_k_by_count(effective_ratings(spark, base_dir, clean), "movie_id", k, "n_ratings")
    return ranked.select(F.col("rank").cast("int"), "movie_id", "n_ratings")


POPULAR_MOVIES_TOP10_SQL = (
    "WITH " + EFFECTIVE_RATINGS_CTE
    + """, c AS (SELECT movie_id, count(*) AS n_ratings FROM e GROUP BY movie_id)
SELECT CAST(row_number() OVER (ORDER BY n_ratings DESC, movie_id) AS INTEGER) AS rank,
       movie_id, n_ratings
FROM c ORDER BY n_ratings DESC, movie_id LIMIT 10"""
)


def popular_movies_named(spark: SparkSession, base_dir: str, k: int = 10, clean: DataFrame | None = None) -> DataFrame:
    """The ``k`` most-rated movies with their stored titles (null when unknown).

    Titles are attached after the limit, so only ``k`` rows meet the dimension.
    """
    named = top_k_named(effective_ratings(spark, base_dir, clean), _titles(spark, base_dir), "movie_id", "title", k, "n_ratings")
    return named.select(F.col("rank").cast("int"), "movie_id", "title", "n_ratings")


POPULAR_MOVIES_NAMED_SQL = (
    "WITH " + EFFECTIVE_RATINGS_CTE
    + """, c AS (SELECT movie_id, count(*) AS n_ratings FROM e GROUP BY movie_id),
t AS (SELECT CAST(row_number() OVER (ORDER BY n_ratings DESC, movie_id) AS INTEGER) AS rank,
             movie_id, n_ratings FROM c ORDER BY n_ratings DESC, movie_id LIMIT 10)
SELECT t.rank, t.movie_id, m.title, t.n_ratings
FROM t LEFT JOIN movies m ON m.movie_id = t.movie_id"""
)


def popular_movies_named_udf(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most-rated movies titled by a Python function reading a broadcast lookup.

    Same result as :func:`popular_movies_named`.  Only the titles of the
    ``k`` ranked movies are gathered and broadcast, so the shipped lookup is
    bounded by ``k`` whatever the size of the movie table.
    """
    top = reliable_checkpoint(popular_movies_top10(spark, base_dir, k))
    wanted = _titles(spark, base_dir).join(F.broadcast(top.select("movie_id")), "movie_id", "left_semi")
    titles = broadcast_lookup(wanted, "movie_id", "title", max_rows=k)
    titled = apply_udf(top, lookup_column(titles), ["movie_id"], "string", "title")
    return titled.select("rank", "movie_id", "title", "n_ratings")


POPULAR_MOVIES_NAMED_UDF_SQL = POPULAR_MOVIES_NAMED_SQL


def most_rated_movie(spark: SparkSession, base_dir: str) -> DataFrame:
    """The single movie with the most effective ratings (smallest id on ties) and its title."""
    top = popular_movies_named(spark, base_dir, 1)
    return top.select("movie_id", "title", "n_ratings")


MOST_RATED_MOVIE_SQL = (
    "WITH " + EFFECTIVE_RATINGS_CTE
    + """, c AS (SELECT movie_id, count(*) AS n_ratings FROM e GROUP BY movie_id),
t AS (SELECT movie_id, n_ratings FROM c ORDER BY n_ratings DESC, movie_id LIMIT 1)
SELECT t.movie_id, m.title, t.n_ratings FROM t LEFT JOIN movies m ON m.movie_id = t.movie_id"""
)


def ratings_with_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw rating row, repeats and null ratings included, with its movie title.

    The movie dimension is broadcast after its size is checked, so the hot
    movies of the fact table never meet in one shuffle partition.
    """
    raw = raw_ratings(spark, base_dir)
    out = join_broadcast_lookup(raw, _titles(spark, base_dir), "movie_id", "title")
    return out.select(*RATING_COLUMNS, "title")


RATINGS_WITH_TITLES_SQL = """
SELECT r.user_id, r.movie_id, r.rating, r.rated_at, m.title
FROM movie_ratings r LEFT JOIN movies m ON m.movie_id = r.movie_id
"""

DEFAULT_MOVIE_IDS = (1, 2, 3, 20, 987654321987)


def movie_lookup_by_ids(spark: SparkSession, base_dir: str, ids: Sequence[int] = DEFAULT_MOVIE_IDS) -> DataFrame:
    """Titles for a caller-given list of movie ids; unknown ids get a null title."""
    schema = StructType([StructField("movie_id", LongType(), False)])
    wanted = spark.createDataFrame([(int(i),) for i in ids], schema)
    return lookup_by_key(_titles(spark, base_dir), "movie_id", wanted, "title")


MOVIE_LOOKUP_BY_IDS_SQL = """
SELECT w.movie_id, m.title
FROM (SELECT DISTINCT unnest([1, 2, 3, 20, 987654321987]::BIGINT[]) AS movie_id) w
LEFT JOIN movies m ON m.movie_id = w.movie_id
"""


def movie_titles_ascii(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each movie's title with every non-ASCII character deleted."""
    return movies(spark, base_dir).select("movie_id", strip_non_ascii("title").alias("title_ascii"))


MOVIE_TITLES_ASCII_SQL = """
SELECT movie_id, regexp_replace(title, '[^\\x00-\\x7F]', '', 'g') AS title_ascii FROM movies
"""


def _movie_stats(e: DataFrame) -> DataFrame:
    return e.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("avg_rating")
    )


def movie_rating_summary(spark: SparkSession, base_dir: str, clean: DataFrame | None = None) -> DataFrame:
    """Per rated movie: effective rating count, mean rating and title (null when unknown)."""
    stats = _movie_stats(effective_ratings(spark, base_dir, clean))
    out = join_broadcast_lookup(stats, _titles(spark, base_dir), "movie_id", "title")
    return out.select("movie_id", "title", "n_ratings", "avg_rating")


MOVIE_RATING_SUMMARY_SQL = (
    "WITH " + EFFECTIVE_RATINGS_CTE
    + """SELECT s.movie_id, m.title, s.n_ratings, s.avg_rating FROM (
  SELECT movie_id, count(*) AS n_ratings, avg(rating) AS avg_rating FROM e GROUP BY movie_id) s
LEFT JOIN movies m ON m.movie_id = s.movie_id"""
)


def top_rated_movies_min_support(
    spark: SparkSession, base_dir: str, min_ratings: int = 100, k: int = 10, clean: DataFrame | None = None
) -> DataFrame:
    """Best mean rating among movies with at least ``min_ratings`` effective ratings."""
    stats = _movie_stats(effective_ratings(spark, base_dir, clean)).where(F.col("n_ratings") >= min_ratings)
    top = top_k(stats, [F.desc("avg_rating"), F.desc("n_ratings"), F.asc("movie_id")], k)
    titled = top.join(_titles(spark, base_dir), "movie_id", "left")
    return titled.select(F.col("rank").cast("int"), "movie_id", "title", "n_ratings", "avg_rating")


TOP_RATED_MOVIES_MIN_SUPPORT_SQL = (
    "WITH " + EFFECTIVE_RATINGS_CTE
    + """, s AS (SELECT movie_id, count(*) AS n_ratings, avg(rating) AS avg_rating
      FROM e GROUP BY movie_id HAVING count(*) >= 100),
t AS (SELECT CAST(row_number() OVER (ORDER BY avg_rating DESC, n_ratings DESC, movie_id) AS INTEGER) AS rank,
             movie_id, n_ratings, avg_rating FROM s
      ORDER BY avg_rating DESC, n_ratings DESC, movie_id LIMIT 10)
SELECT t.rank, t.movie_id, m.title, t.n_ratings, t.avg_rating
FROM t LEFT JOIN movies m ON m.movie_id = t.movie_id"""
)


def genre_popularity(spark: SparkSession, base_dir: str, clean: DataFrame | None = None) -> DataFrame:
    """Ratings and mean rating per genre; a rating counts once for each genre flagged on its movie.

    Ratings are first reduced to one (count, sum) per movie, so the join to
    the movie-genre table handles one row per movie however hot the movie.
    All genres appear, with a null mean when nothing is rated.
    """
    per_movie = effective_ratings(spark, base_dir, clean).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s")
    )
    movie_genres = (
        movies(spark, base_dir)
        .select("movie_id", F.posexplode("genre_flags").alias("genre_id", "flag"))
        .where(F.col("flag") == 1)
        .select("movie_id", F.col("genre_id").cast("int").alias("genre_id"))
    )
    per_genre = (
        per_movie.join(movie_genres, "movie_id")
        .groupBy("genre_id")
        .agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
    )
    genres = read_table(spark, base_dir, "genres").select("genre_id", "genre_name")
    # per_genre is derived: counting it first would recompute the ratings, so
    # adaptive execution sizes it after its aggregation stage and picks the join.
    out = genres.join(per_genre, "genre_id", "left")
    return out.select(
        "genre_id",
        "genre_name",
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n_ratings"),
        (F.col("s") / F.col("n")).alias("avg_rating"),
    )


GENRE_POPULARITY_SQL = (
    "WITH " + EFFECTIVE_RATINGS_CTE
    + """, mg AS (SELECT movie_id, CAST(g.i - 1 AS INTEGER) AS genre_id
       FROM movies, LATERAL (SELECT unnest(range(1, len(genre_flags) + 1)) AS i) g
       WHERE genre_flags[g.i] = 1),
x AS (SELECT mg.genre_id, e.rating FROM e JOIN mg ON mg.movie_id = e.movie_id)
SELECT g.genre_id, g.genre_name, CAST(count(x.rating) AS BIGINT) AS n_ratings, avg(x.rating) AS avg_rating
FROM genres g LEFT JOIN x ON x.genre_id = g.genre_id
GROUP BY g.genre_id, g.genre_name"""
)


def user_rating_summary(spark: SparkSession, base_dir: str, clean: DataFrame | None = None) -> DataFrame:
    """Per user: effective rating count, mean, and first and last rating time (UTC instants)."""
    e = effective_ratings(spark, base_dir, clean)
    return e.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.avg("rating").alias("avg_rating"),
        F.timestamp_seconds(F.min("rated_at")).alias("first_rated_at"),
        F.timestamp_seconds(F.max("rated_at")).alias("last_rated_at"),
    )


USER_RATING_SUMMARY_SQL = (
    "WITH " + EFFECTIVE_RATINGS_CTE
    + """SELECT user_id, count(*) AS n_ratings, avg(rating) AS avg_rating,
       make_timestamp(min(rated_at) * 1000000) AS first_rated_at,
       make_timestamp(max(rated_at) * 1000000) AS last_rated_at
FROM e GROUP BY user_id"""
)


def utc_month(epoch_seconds: str) -> F.Column:
    """'yyyy-MM' of an epoch-seconds column in UTC, whatever the session time zone."""
    secs = F.col(epoch_seconds)
    day = ((secs - F.pmod(secs, F.lit(86400))) / 86400).cast("int")
    return F.date_format(F.date_from_unix_date(day), "yyyy-MM")


def monthly_rating_counts(spark: SparkSession, base_dir: str, clean: DataFrame | None = None) -> DataFrame:
    """Effective ratings and distinct active users per UTC calendar month."""
    e = effective_ratings(spark, base_dir, clean).withColumn("month", utc_month("rated_at"))
    return e.groupBy("month").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.countDistinct("user_id").alias("n_users")
    )


MONTHLY_RATING_COUNTS_SQL = (
    "WITH " + EFFECTIVE_RATINGS_CTE
    + """SELECT strftime(make_timestamp(rated_at * 1000000), '%Y-%m') AS month,
       count(*) AS n_ratings, count(DISTINCT user_id) AS n_users
FROM e GROUP BY 1"""
)


def distinct_raters_per_movie_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sketch estimate of distinct users per movie over all raw rows (1% standard error)."""
    raw = raw_ratings(spark, base_dir)
    return approx_distinct_by_key(raw, "movie_id", "user_id", "approx_users")


def movie_rating_median_approx(spark: SparkSession, base_dir: str, clean: DataFrame | None = None) -> DataFrame:
    """Approximate median effective rating per movie, rank error well under 1%."""
    e = effective_ratings(spark, base_dir, clean)
    med = approx_median_by_key(e, "movie_id", "rating", "median_rating", accuracy=10_000)
    return med.select("movie_id", F.col("n").alias("n_ratings"), F.col("median_rating").cast("int"))


def ratings_kfold_split(spark: SparkSession, base_dir: str, k: int = 5, clean: DataFrame | None = None) -> DataFrame:
    """Five contiguous folds of the effective ratings in (rated_at, user_id, movie_id) order."""
    e = effective_ratings(spark, base_dir, clean)
    return kfold_split(e, ["rated_at", "user_id", "movie_id"], k=k).select(*RATING_COLUMNS, "fold")


RATINGS_KFOLD_SPLIT_SQL = (
    "WITH " + EFFECTIVE_RATINGS_CTE
    + """SELECT user_id, movie_id, rating, rated_at,
       CAST(floor((row_number() OVER (ORDER BY rated_at, user_id, movie_id) - 1) * 5
                  / count(*) OVER ()) + 1 AS INTEGER) AS fold
FROM e"""
)


def ratings_holdout_per_user(
    spark: SparkSession, base_dir: str, start: int = 1, stop: int = 10, max_test: int = 0, clean: DataFrame | None = None
) -> DataFrame:
    """Each user's ratings ``start``..``stop`` in (rated_at, movie_id) order are 'test', the rest 'train'."""
    e = effective_ratings(spark, base_dir, clean)
    out = holdout_per_key(
        e,
        key="user_id",
        row_id=["user_id", "movie_id"],
        order=["rated_at", "movie_id"],
        cap_order=["rated_at", "user_id", "movie_id"],
        start=start,
        stop=stop,
        max_test=max_test,
    )
    return out.select(*RATING_COLUMNS, "split")


RATINGS_HOLDOUT_PER_USER_SQL = (
    "WITH " + EFFECTIVE_RATINGS_CTE
    + """SELECT user_id, movie_id, rating, rated_at,
       CASE WHEN row_number() OVER (PARTITION BY user_id ORDER BY rated_at, movie_id) BETWEEN 1 AND 10
            THEN 'test' ELSE 'train' END AS split
FROM e"""
)


def ratings_train_test_split(spark: SparkSession, base_dir: str, seed: int = 42, clean: DataFrame | None = None) -> DataFrame:
    """Reproducible half split keyed by md5 of 'user_id:movie_id:seed'."""
    e = effective_ratings(spark, base_dir, clean)
    return keyed_split(e, ["user_id", "movie_id"], seed=seed).select(*RATING_COLUMNS, "split")


RATINGS_TRAIN_TEST_SPLIT_SQL = (
    "WITH " + EFFECTIVE_RATINGS_CTE
    + """SELECT user_id, movie_id, rating, rated_at,
       CASE WHEN substr(md5(CAST(user_id AS VARCHAR) || ':' || CAST(movie_id AS VARCHAR) || ':42'), 1, 8)
                 < '80000000' THEN 'train' ELSE 'test' END AS split
FROM e"""
)
