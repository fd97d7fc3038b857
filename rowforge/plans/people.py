"""Social-profile jobs: friends by age, age filters and a SQL view.

Rows that share a ``person_id`` are copies of one person, so every job first
keeps one row per person.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowforge.functions.measures import round_half_up_ratio
from rowforge.operators.relational import filter_compare, sql_over_view
from rowforge.session import read_table

PERSON_COLUMNS = ["person_id", "name", "age", "friends"]


def persons(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per person."""
    return read_table(spark, base_dir, "profiles").select(*PERSON_COLUMNS).distinct()


PERSONS_CTE = "p AS (SELECT DISTINCT person_id, name, age, friends FROM profiles)\n"


def _with_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return persons(spark, base_dir).where(F.col("age").isNotNull() & F.col("friends").isNotNull())


def friends_by_age_avg(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean friend count per age, unrounded."""
    return _with_counts(spark, base_dir).groupBy("age").agg(F.avg("friends").alias("avg_friends"))


FRIENDS_BY_AGE_AVG_SQL = "WITH " + PERSONS_CTE + """SELECT age, avg(friends) AS avg_friends
FROM p WHERE age IS NOT NULL AND friends IS NOT NULL GROUP BY age"""


def friends_by_age_rounded(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean friend count per age, rounded half away from zero to 2 places, by age.

    The rounding uses the exact integer sum and count, not a binary mean.
    """
    sums = _with_counts(spark, base_dir).groupBy("age").agg(
        F.sum("friends").alias("_s"), F.count(F.lit(1)).alias("_n")
    )
    return sums.select("age", round_half_up_ratio("_s", "_n", 2).cast("double").alias("avg_friends")).orderBy("age")


FRIENDS_BY_AGE_ROUNDED_SQL = "WITH " + PERSONS_CTE + """SELECT age,
       CAST(round(CAST(sum(friends) AS DECIMAL(38, 10)) / count(*), 2) AS DOUBLE) AS avg_friends
FROM p WHERE age IS NOT NULL AND friends IS NOT NULL GROUP BY age ORDER BY age"""


def people_count_by_age(spark: SparkSession, base_dir: str) -> DataFrame:
    """Persons per age, null ages forming one row, ordered by age with null first."""
    counts = persons(spark, base_dir).groupBy("age").agg(F.count(F.lit(1)).alias("n_people"))
    return counts.orderBy(F.asc_nulls_first("age"))


PEOPLE_COUNT_BY_AGE_SQL = "WITH " + PERSONS_CTE + """SELECT age, count(*) AS n_people
FROM p GROUP BY age ORDER BY age ASC NULLS FIRST"""

TEENAGERS_QUERY = "SELECT person_id, name, age, friends FROM people WHERE age >= 13 AND age <= 19"


def teenagers_sql(spark: SparkSession, base_dir: str) -> DataFrame:
    """Everyone aged 13 to 19 inclusive, selected in SQL over a named view."""
    return sql_over_view(spark, TEENAGERS_QUERY, people=persons(spark, base_dir))


TEENAGERS_SQL_SQL = "WITH " + PERSONS_CTE + """SELECT person_id, name, age, friends FROM p
WHERE age BETWEEN 13 AND 19"""


def people_under_21(spark: SparkSession, base_dir: str) -> DataFrame:
    """Everyone strictly younger than 21."""
    return filter_compare(persons(spark, base_dir), "age", "<", 21)


PEOPLE_UNDER_21_SQL = "WITH " + PERSONS_CTE + "SELECT person_id, name, age, friends FROM p WHERE age < 21"


def people_age_plus_ten(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each person's name and age ten years on."""
    return persons(spark, base_dir).select("person_id", "name", (F.col("age") + 10).alias("age_plus_ten"))


PEOPLE_AGE_PLUS_TEN_SQL = "WITH " + PERSONS_CTE + "SELECT person_id, name, age + 10 AS age_plus_ten FROM p"
