"""The nightly build of a film site: clean the ratings once and rebuild every rating table from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowforge.operators.models import als_fit, als_recommend
from rowforge.operators.ranking import top_k_per_group
from rowforge.operators.relational import sized_broadcast
from rowforge.plans import ratings
from rowforge.plans.similarity import SIMILAR_MOVIES_FOR_ALL_SQL, nearest_movies, pair_table
from rowforge.session import fresh_dir
from rowforge.sources.files import write_table

#: Views with this prefix name the tables of the newest build.
VIEW_PREFIX = "film_site_"


def unseen_movies(clean: DataFrame, near: DataFrame, titles: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best movies that each user has not rated, with the rated movie that suggested each.

    A rated movie gives each of its neighbours ``near`` points: the rating times the
    neighbour's score.  Ratings are dealt out by user once; candidates are made, added
    up and compared where the user's ratings are.  A user has at most one rating of a movie.
    """
    offer = F.struct(F.col("neighbour_id").alias("movie_id"), "score")
    offers = near.groupBy(F.col("movie_id").alias("seen_id")).agg(F.collect_list(offer).alias("_offers"))
    rated = clean.select("user_id", F.col("movie_id").alias("seen_id"), "rating").repartition("user_id")
    # The rated movie itself comes along without a score and marks what the user has seen.
    seen = F.array(F.struct(F.col("seen_id").alias("movie_id"), F.lit(None).cast("double").alias("score")))
    offered = rated.join(sized_broadcast(offers), "seen_id", "left").select(
        "user_id", "seen_id", "rating", F.inline(F.concat(seen, F.coalesce("_offers", F.array().cast("array<struct<movie_id:bigint,score:double>>"))))
    )
    reason = F.max(F.when(F.col("score").isNotNull(), F.struct("rating", "seen_id")))["seen_id"]
    candidates = offered.groupBy("user_id", "movie_id").agg(
        F.sum(F.col("rating") * F.col("score")).alias("points"), reason.alias("because_id"), F.bool_or(F.col("score").isNull()).alias("_seen")
    ).where("not _seen")
    best = top_k_per_group(candidates, ["user_id"], [F.desc(F.round("points", 6)), F.desc("movie_id")], k)
    titled = best.join(sized_broadcast(titles.select("movie_id", "title")), "movie_id", "left")
    return titled.select("user_id", F.col("rank").cast("int"), "movie_id", "title", "points", "because_id")


def unseen_movies_for_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every user's page of ten unseen movies, as a stored table; users without candidates have no rows."""
    clean = ratings.ratings_deduplicated(spark, base_dir)
    near = write_table(nearest_movies(pair_table(clean)), fresh_dir(spark, "similar-movies"))
    page = unseen_movies(clean, near, ratings.movies(spark, base_dir))
    return write_table(page, fresh_dir(spark, "unseen-movies"), sort_within=["user_id", "rank"])


UNSEEN_MOVIES_FOR_USERS_SQL = "WITH " + ratings.EFFECTIVE_RATINGS_CTE + f""", near AS ({SIMILAR_MOVIES_FOR_ALL_SQL}),
c AS (SELECT e.user_id, n.neighbour_id AS movie_id, sum(e.rating * n.score) AS points,
             max({{'rating': e.rating, 'id': e.movie_id}}).id AS because_id
      FROM e JOIN near n ON n.movie_id = e.movie_id
      WHERE NOT EXISTS (SELECT 1 FROM e s WHERE s.user_id = e.user_id AND s.movie_id = n.neighbour_id)
      GROUP BY e.user_id, n.neighbour_id),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY round(points, 6) DESC, movie_id DESC) AS INTEGER) AS rank FROM c)
SELECT r.user_id, r.rank, r.movie_id, m.title, r.points, r.because_id
FROM r LEFT JOIN movies m ON m.movie_id = r.movie_id WHERE r.rank <= 10"""


def film_site_nightly_build(spark: SparkSession, base_dir: str, prefix: str = VIEW_PREFIX) -> DataFrame:
    """Build all rating tables of the site and return ``(table_name, n_rows)`` for each.

    The rating log is cleaned and written once; every other table comes from that
    one.  A build writes into a folder of its own.  When all tables are complete, the
    views ``<prefix><table>`` are pointed at them, so readers never see half a build;
    folders of earlier builds are left for the caller to expire.
    """
    folder = fresh_dir(spark, "film-site")
    films = ratings.movies(spark, base_dir)
    store = lambda df, name, *order: write_table(df, f"{folder}/{name}", sort_within=order)
    clean = store(ratings.effective_ratings(spark, base_dir), "ratings_deduplicated", "movie_id")
    near = store(nearest_movies(pair_table(clean)), "similar_movies_for_all", "movie_id", "rank")
    tables = {
        "ratings_deduplicated": clean,
        "similar_movies_for_all": near,
        "unseen_movies_for_users": store(unseen_movies(clean, near, films), "unseen_movies_for_users", "user_id", "rank"),
        "als_recommend_all_users": store(als_recommend(als_fit(clean)), "als_recommend_all_users", "user_id", "rank"),
    }
    for job in (
        ratings.movie_rating_summary, ratings.user_rating_summary, ratings.genre_popularity, ratings.monthly_rating_counts,
    ):
        tables[job.__name__] = store(job(spark, base_dir, clean=clean), job.__name__)
    for name in tables:
        spark.sql(f"CREATE OR REPLACE VIEW {prefix}{name} AS SELECT * FROM parquet.`{folder}/{name}`")
    log = [table.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("n_rows")) for name, table in tables.items()]
    total = log[0]
    for row in log[1:]:
        total = total.union(row)
    return total
