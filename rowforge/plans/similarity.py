"""Movie-to-movie similarity jobs over effective ratings.

Scores are the cosine of co-raters' ratings (not centred) and ``n_pairs``
the number of co-raters; see :mod:`rowforge.operators.similarity` for how the
pair self-join is salted so that prolific users spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowforge.operators.itemsets import frequent_groups, rules_within_groups
from rowforge.operators.ranking import top_k, top_k_per_group
from rowforge.operators.relational import spread
from rowforge.operators.similarity import item_similarity, neighbours_of, symmetric_pairs
from rowforge.plans.ratings import EFFECTIVE_RATINGS_CTE, effective_ratings, effective_ratings_of, movies, raw_ratings
from rowforge.session import fresh_dir, reliable_checkpoint
from rowforge.sources.files import scan_delimited, sink_delimited_text, write_table

PAIR_SCHEMA = "movie_1 BIGINT, movie_2 BIGINT, score DOUBLE, n_pairs BIGINT"


def pair_table(e: DataFrame) -> DataFrame:
    """``(movie_1, movie_2, score, n_pairs)`` for every co-rated pair, movie_1 < movie_2."""
    sims = item_similarity(e, user="user_id", item="movie_id", value="rating")
    return sims.select(
        F.col("item_1").alias("movie_1"), F.col("item_2").alias("movie_2"), "score", "n_pairs"
    )


def movie_similarities_all_pairs(spark: SparkSession, base_dir: str, clean: DataFrame | None = None) -> DataFrame:
    """Every co-rated movie pair with score and support, kept as a Parquet table.

    The table is sorted within files by ``movie_1`` so that later lookups of
    one movie skip most row groups.
    """
    pairs = pair_table(effective_ratings(spark, base_dir, clean))
    return write_table(pairs, fresh_dir(spark, "movie-pairs"), sort_within=["movie_1", "movie_2"])


# Reference SQL (DuckDB): the pair sums over co-raters of the effective ratings.
PAIR_SUMS_SQL = (
    "WITH " + EFFECTIVE_RATINGS_CTE
    + """, p AS (
  SELECT a.movie_id AS movie_1, b.movie_id AS movie_2,
         sum(a.rating * b.rating) AS sxy, sum(a.rating * a.rating) AS sxx,
         sum(b.rating * b.rating) AS syy, count(*) AS n_pairs
  FROM e a JOIN e b ON a.user_id = b.user_id AND a.movie_id < b.movie_id
  GROUP BY 1, 2),
s AS (
  SELECT movie_1, movie_2,
         least(CASE WHEN sqrt(sxx) * sqrt(syy) = 0 THEN 0.0
                    ELSE sxy / (sqrt(sxx) * sqrt(syy)) END, 1.0) AS score,
         n_pairs
  FROM p)
"""
)

MOVIE_SIMILARITIES_ALL_PAIRS_SQL = PAIR_SUMS_SQL + "SELECT movie_1, movie_2, score, n_pairs FROM s"


def _neighbour_order():
    return [F.desc(F.round("score", 6)), F.desc("n_pairs"), F.desc("movie_id")]


def _titled_top(spark: SparkSession, base_dir: str, candidates: DataFrame, k: int) -> DataFrame:
    top = top_k(candidates, _neighbour_order(), k)
    titled = top.join(movies(spark, base_dir).select("movie_id", "title"), "movie_id", "left")
    return titled.select(F.col("rank").cast("int"), "movie_id", "title", "score", "n_pairs")


def similar_movies_top10(
    spark: SparkSession,
    base_dir: str,
    movie: int = 1,
    min_score: float = 0.97,
    min_pairs: int = 50,
    k: int = 10,
) -> DataFrame:
    """The ``k`` movies most similar to ``movie`` with strict score and support thresholds.

    Only pairs that include ``movie`` are built.  Ratings are dealt out by user once,
    and both the cleaning and the pairing happen there.
    """
    raw = raw_ratings(spark, base_dir)
    e = effective_ratings_of(spread(raw, raw.count(), "user_id"))
    near = neighbours_of(e, movie, user="user_id", item="movie_id", value="rating")
    cands = near.where((F.col("score") > min_score) & (F.col("n_pairs") > min_pairs))
    return _titled_top(spark, base_dir, cands, k)


def _neighbours_sql(movie: int, min_score: float, min_pairs: int, k: int) -> str:
    return PAIR_SUMS_SQL + f""", n AS (
  SELECT movie_2 AS movie_id, score, n_pairs FROM s WHERE movie_1 = {movie}
  UNION ALL
  SELECT movie_1 AS movie_id, score, n_pairs FROM s WHERE movie_2 = {movie}),
c AS (SELECT * FROM n WHERE score > {min_score} AND n_pairs > {min_pairs}),
t AS (SELECT CAST(row_number() OVER (ORDER BY round(score, 6) DESC, n_pairs DESC, movie_id DESC) AS INTEGER) AS rank,
             movie_id, score, n_pairs FROM c
      ORDER BY round(score, 6) DESC, n_pairs DESC, movie_id DESC LIMIT {k})
SELECT t.rank, t.movie_id, m.title, t.score, t.n_pairs
FROM t LEFT JOIN movies m ON m.movie_id = t.movie_id"""


SIMILAR_MOVIES_TOP10_SQL = _neighbours_sql(1, 0.97, 50, 10)


def movie_similarities_export(
    spark: SparkSession,
    base_dir: str,
    movie: int = 1,
    min_score: float = 0.97,
    min_pairs: int = 1000,
    k: int = 10,
    clean: DataFrame | None = None,
) -> DataFrame:
    """Batch export: write every pair as delimited text, then report ``movie``'s best neighbours.

    The text is packed with gzip, as the pairs far outnumber the ratings.  The report
    reads the written text back, so it also proves that the export round-trips; the
    pairs are computed once.
    """
    out_dir = fresh_dir(spark, "movie-pairs-text")
    sink_delimited_text(pair_table(effective_ratings(spark, base_dir, clean)), out_dir, sep=",", compression="gzip")
    written = scan_delimited(spark, out_dir, PAIR_SCHEMA, sep=",")
    own = written.where((F.col("movie_1") == movie) | (F.col("movie_2") == movie))
    near = symmetric_pairs(own, "movie_1", "movie_2").where(F.col("item") == F.lit(movie))
    cands = near.select(F.col("neighbour").alias("movie_id"), "score", "n_pairs").where(
        (F.col("score") > min_score) & (F.col("n_pairs") > min_pairs)
    )
    return _titled_top(spark, base_dir, cands, k)


MOVIE_SIMILARITIES_EXPORT_SQL = _neighbours_sql(1, 0.97, 1000, 10)


def similar_movies_top10_low_support(spark: SparkSession, base_dir: str) -> DataFrame:
    """The movies most similar to movie 1, with thresholds that a small rating log can meet."""
    return similar_movies_top10(spark, base_dir, movie=1, min_score=0.9, min_pairs=5)


SIMILAR_MOVIES_TOP10_LOW_SUPPORT_SQL = _neighbours_sql(1, 0.9, 5, 10)


def movie_similarities_export_low_support(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text export of all pairs, then movie 1's best neighbours with thresholds that a small rating log can meet."""
    return movie_similarities_export(spark, base_dir, movie=1, min_score=0.9, min_pairs=50)


MOVIE_SIMILARITIES_EXPORT_LOW_SUPPORT_SQL = _neighbours_sql(1, 0.9, 50, 10)


def nearest_movies(pairs: DataFrame, min_pairs: int = 50, k: int = 10) -> DataFrame:
    """Top ``k`` neighbours of every movie with support above ``min_pairs``.

    Pairs are mirrored so each movie sees all its neighbours, filtered by
    support, and cut to ``k`` per movie with a map-side group limit.
    """
    both = symmetric_pairs(pairs, "movie_1", "movie_2").where(F.col("n_pairs") > min_pairs)
    ranked = top_k_per_group(
        both, ["item"], [F.desc(F.round("score", 6)), F.desc("n_pairs"), F.desc("neighbour")], k
    )
    return ranked.select(
        F.col("item").alias("movie_id"),
        F.col("rank").cast("int"),
        F.col("neighbour").alias("neighbour_id"),
        "score",
        "n_pairs",
    )


def similar_movies_for_all(
    spark: SparkSession,
    base_dir: str,
    min_pairs: int = 50,
    k: int = 10,
    pairs: DataFrame | None = None,
    clean: DataFrame | None = None,
) -> DataFrame:
    """:func:`nearest_movies` as a Parquet serving table.

    Pass the table written by :func:`movie_similarities_all_pairs` as ``pairs`` to
    reuse it instead of computing the pairs again.
    """
    if pairs is None:
        pairs = pair_table(effective_ratings(spark, base_dir, clean))
    near = nearest_movies(pairs, min_pairs, k)
    return write_table(near, fresh_dir(spark, "similar-movies"), sort_within=["movie_id", "rank"])


SIMILAR_MOVIES_FOR_ALL_SQL = PAIR_SUMS_SQL + """, b AS (
  SELECT movie_1 AS movie_id, movie_2 AS neighbour_id, score, n_pairs FROM s
  UNION ALL
  SELECT movie_2 AS movie_id, movie_1 AS neighbour_id, score, n_pairs FROM s),
r AS (SELECT movie_id,
             CAST(row_number() OVER (PARTITION BY movie_id
                  ORDER BY round(score, 6) DESC, n_pairs DESC, neighbour_id DESC) AS INTEGER) AS rank,
             neighbour_id, score, n_pairs
      FROM b WHERE n_pairs > 50)
SELECT movie_id, rank, neighbour_id, score, n_pairs FROM r WHERE rank <= 10"""


def movies_seen_together(spark: SparkSession, base_dir: str, one_in: int = 50, clean: DataFrame | None = None) -> DataFrame:
    """Groups of movies, of any size, that at least one user in ``one_in`` has rated all of, as rules.

    ``confidence`` is the share of those who rated ``if_movies`` that also rated
    ``then_movie``; ``lift`` compares it with the share among all users.
    """
    rated = reliable_checkpoint(effective_ratings(spark, base_dir, clean).select("user_id", "movie_id"))
    rules = rules_within_groups(*frequent_groups(rated, "user_id", "movie_id", one_in))
    return rules.select(
        F.col("if_items").alias("if_movies"), F.col("then_item").alias("then_movie"), F.col("n").alias("n_users"), "confidence", "lift"
    )
