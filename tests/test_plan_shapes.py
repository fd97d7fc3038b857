"""The physical plans keep the properties that matter on large inputs."""

import contextlib
import io
import os

from rowforge.plans import books, ratings, weather
from tests.conftest import data_root



def _plan(df, mode="formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def _base():
    return os.path.join(data_root(), "sf0.01")


def test_rating_dedup_is_hash_aggregated(spark):
    plan = _plan(ratings.effective_ratings(spark, _base()))
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_per_user_holdout_limits_before_the_shuffle(spark):
    plan = _plan(ratings.ratings_holdout_per_user(spark, _base()), "simple")
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_title_lookup_is_broadcast(spark):
    plan = _plan(ratings.ratings_with_titles(spark, _base()), "simple")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_filters_and_columns_reach_the_scan(spark):
    plan = _plan(weather.min_temperature_by_station(spark, _base()))
    assert "EqualTo(measure_type,TMIN)" in plan
    assert "ReadSchema: struct<station_id:string,measure_type:string,value:int>" in plan


def test_tokenizing_uses_no_lambda_functions(spark):
    plan = _plan(books.word_count_normalized(spark, _base()), "simple")
    assert "lambdafunction" not in plan.lower() and "array_remove" in plan
