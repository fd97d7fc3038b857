"""Page data of a film site, built from one stored table of clean ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowforge.operators.ranking import with_global_position
from rowforge.operators.relational import join_broadcast_lookup
from rowforge.plans.ratings import movies, ratings_deduplicated
from rowforge.plans.similarity import SIMILAR_MOVIES_FOR_ALL_SQL, pair_table, similar_movies_for_all
from rowforge.session import fresh_dir, read_table
from rowforge.sources.files import write_table


def _listed(rows: DataFrame, order: str, value: str, name: str) -> DataFrame:
    """``value`` of each movie's few rows as an array in ``order``."""
    pairs = F.sort_array(F.collect_list(F.struct(order, value)))
    return rows.groupBy("movie_id").agg(pairs.getField(value).alias(name))


def movie_pages_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Title, genres, rating figures, popularity and similar movies of every movie, as a stored table.

    The rating log is cleaned once and written; everything else reads that table.
    Unrated movies have zero ratings, no mean and no similar movies.
    """
    clean = ratings_deduplicated(spark, base_dir)
    rated = clean.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("avg_rating"))
    near = similar_movies_for_all(spark, base_dir, pairs=pair_table(clean))
    films = movies(spark, base_dir).select("movie_id", "title", "genre_flags")
    flagged = films.select("movie_id", F.posexplode("genre_flags").alias("genre_id", "_flag")).where("_flag = 1")
    named = join_broadcast_lookup(flagged, read_table(spark, base_dir, "genres"), "genre_id", "genre_name")
    pages = (
        films.drop("genre_flags").join(rated, "movie_id", "left").fillna(0, ["n_ratings"])
        .join(_listed(named, "genre_id", "genre_name", "genres"), "movie_id", "left")
        .join(_listed(near, "rank", "neighbour_id", "similar"), "movie_id", "left")
    )
    placed = with_global_position(pages, [F.desc("n_ratings"), F.asc("movie_id")], "popularity")
    filled = placed.select(
        "movie_id", "title", F.coalesce("genres", F.array().cast("array<string>")).alias("genres"),
        "n_ratings", "avg_rating", "popularity", F.coalesce("similar", F.array().cast("array<bigint>")).alias("similar"),
    )
    return write_table(filled, fresh_dir(spark, "movie-pages"))


MOVIE_PAGES_REFRESH_SQL = f"""
WITH n AS ({SIMILAR_MOVIES_FOR_ALL_SQL}),
near AS (SELECT movie_id, list(neighbour_id ORDER BY rank) AS similar FROM n GROUP BY movie_id),
clean AS (SELECT DISTINCT ON (user_id, movie_id) * FROM movie_ratings WHERE rating IS NOT NULL
          ORDER BY user_id, movie_id, rated_at DESC, rating DESC),
rated AS (SELECT movie_id, count(*) AS n, avg(rating) AS mean FROM clean GROUP BY movie_id),
named AS (SELECT movie_id, list(genre_name ORDER BY genre_id) AS genres
          FROM movies JOIN genres ON genre_flags[genre_id + 1] = 1 GROUP BY movie_id)
SELECT m.movie_id, m.title, coalesce(named.genres, []) AS genres, coalesce(rated.n, 0) AS n_ratings,
       rated.mean AS avg_rating, row_number() OVER (ORDER BY coalesce(rated.n, 0) DESC, m.movie_id) AS popularity,
       coalesce(near.similar, []) AS similar
FROM movies m LEFT JOIN named USING (movie_id) LEFT JOIN rated USING (movie_id) LEFT JOIN near USING (movie_id)"""
