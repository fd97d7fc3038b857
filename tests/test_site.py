"""The film site's tables on the smallest ratings."""

import os

from rowforge.plans import ratings, site
from tests.conftest import data_root
from tests.oracle import assert_same_rows
from tests.test_plan_shapes import _plan


def test_a_second_build_replaces_the_tables_and_logs_the_same(spark):
    base = os.path.join(data_root(), "sf0.001")
    first = site.film_site_nightly_build(spark, base)
    folder = spark.table("film_site_movie_rating_summary").inputFiles()[0]
    assert len(first.collect()) == 8 and sorted(first.collect()) == sorted(site.film_site_nightly_build(spark, base).collect())
    assert spark.table("film_site_movie_rating_summary").inputFiles()[0] != folder
    assert_same_rows(spark.table("film_site_movie_rating_summary"), base, ratings.MOVIE_RATING_SUMMARY_SQL)
    assert_same_rows(spark.table("film_site_unseen_movies_for_users"), base, site.UNSEEN_MOVIES_FOR_USERS_SQL)


def test_candidates_are_compared_where_the_users_ratings_are(spark):
    clean = spark.createDataFrame([(1, 1, 5), (1, 2, 3), (2, 1, 4)], "user_id LONG, movie_id LONG, rating INT")
    near = spark.createDataFrame([(1, 2, 0.9), (1, 3, 0.8), (2, 3, 0.5)], "movie_id LONG, neighbour_id LONG, score DOUBLE")
    titles = spark.createDataFrame([(2, "B")], "movie_id LONG, title STRING")
    page = site.unseen_movies(clean, near, titles)
    assert _plan(page, "simple").count("Exchange hashpartitioning(user_id") == 1
    got = sorted((r.user_id, r["rank"], r.movie_id, r.title, round(r.points, 6), r.because_id) for r in page.collect())
    assert got == [(1, 1, 3, None, 5.5, 1), (2, 1, 2, "B", 3.6, 1), (2, 2, 3, None, 3.2, 1)]
