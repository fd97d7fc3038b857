"""Weather-station jobs: temperature extremes per station, reported in Fahrenheit.

Values are tenths of a degree Celsius.  Extremes are taken on the integer
values and converted afterwards (the conversion is increasing), in exact
decimal arithmetic, so '-3.10F' never becomes '-3.09F' through binary error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowforge.functions.measures import format_measure, tenths_c_to_f
from rowforge.session import read_table


def readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "weather_readings")


def _extreme_f(df: DataFrame, qualifies: Column, agg, prefix: str) -> DataFrame:
    best = (
        df.where(qualifies & F.col("value").isNotNull())
        .groupBy("station_id")
        .agg(agg("value").alias("_v"))
    )
    f = tenths_c_to_f("_v")
    return best.select(
        "station_id",
        f.cast("double").alias(f"{prefix}_f"),
        format_measure(f, 2, "F").alias(f"{prefix}_text"),
    )


def min_temperature_by_station(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lowest TMIN reading per station (measure code equal to 'TMIN')."""
    return _extreme_f(readings(spark, base_dir), F.col("measure_type") == "TMIN", F.min, "min")


def _extreme_sql(where: str, agg: str, prefix: str) -> str:
    return f"""SELECT station_id, CAST(round({agg}(value) * 0.18 + 32, 2) AS DOUBLE) AS {prefix}_f,
       printf('%.2fF', round({agg}(value) * 0.18 + 32, 2)) AS {prefix}_text
FROM weather_readings WHERE {where} AND value IS NOT NULL GROUP BY station_id"""


MIN_TEMPERATURE_BY_STATION_SQL = _extreme_sql("measure_type = 'TMIN'", "min", "min")


def min_temperature_by_station_substring(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lowest reading per station over every measure whose code contains 'TMIN'."""
    return _extreme_f(readings(spark, base_dir), F.col("measure_type").contains("TMIN"), F.min, "min")


MIN_TEMPERATURE_BY_STATION_SUBSTRING_SQL = _extreme_sql("contains(measure_type, 'TMIN')", "min", "min")


def max_temperature_by_station(spark: SparkSession, base_dir: str) -> DataFrame:
    """Highest TMAX reading per station."""
    return _extreme_f(readings(spark, base_dir), F.col("measure_type") == "TMAX", F.max, "max")


MAX_TEMPERATURE_BY_STATION_SQL = _extreme_sql("measure_type = 'TMAX'", "max", "max")


def station_temperature_extremes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per station: coldest TMIN and hottest TMAX, each with the earliest date it occurred.

    Both come from one aggregation: ``min(struct(value, date))`` gives the
    least value and its earliest date; negating the TMAX value turns the
    greatest value into a least one with the same tie rule.
    """
    df = readings(spark, base_dir).where(
        F.col("measure_type").isin("TMIN", "TMAX") & F.col("value").isNotNull()
    )
    is_min = F.col("measure_type") == "TMIN"
    is_max = F.col("measure_type") == "TMAX"
    agg = df.groupBy("station_id").agg(
        F.min(F.when(is_min, F.struct(F.col("value").alias("v"), F.col("obs_date").alias("d")))).alias("lo"),
        F.min(F.when(is_max, F.struct((-F.col("value")).alias("v"), F.col("obs_date").alias("d")))).alias("hi"),
    )
    return agg.select(
        "station_id",
        F.col("lo.v").cast("int").alias("min_tenths"),
        F.col("lo.d").cast("int").alias("min_date"),
        (-F.col("hi.v")).cast("int").alias("max_tenths"),
        F.col("hi.d").cast("int").alias("max_date"),
    )


STATION_TEMPERATURE_EXTREMES_SQL = """
WITH r AS (SELECT * FROM weather_readings WHERE measure_type IN ('TMIN', 'TMAX') AND value IS NOT NULL),
lo AS (SELECT station_id, min(value) AS v FROM r WHERE measure_type = 'TMIN' GROUP BY station_id),
lod AS (SELECT r.station_id, lo.v, min(r.obs_date) AS d FROM r JOIN lo ON r.station_id = lo.station_id
        AND r.value = lo.v WHERE r.measure_type = 'TMIN' GROUP BY r.station_id, lo.v),
hi AS (SELECT station_id, max(value) AS v FROM r WHERE measure_type = 'TMAX' GROUP BY station_id),
hid AS (SELECT r.station_id, hi.v, min(r.obs_date) AS d FROM r JOIN hi ON r.station_id = hi.station_id
        AND r.value = hi.v WHERE r.measure_type = 'TMAX' GROUP BY r.station_id, hi.v),
s AS (SELECT DISTINCT station_id FROM r)
SELECT s.station_id, lod.v AS min_tenths, lod.d AS min_date, hid.v AS max_tenths, hid.d AS max_date
FROM s LEFT JOIN lod ON lod.station_id = s.station_id LEFT JOIN hid ON hid.station_id = s.station_id
"""


def readings_fahrenheit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every non-null TMIN or TMAX reading in Fahrenheit, with a display text."""
    df = readings(spark, base_dir).where(
        F.col("measure_type").isin("TMIN", "TMAX") & F.col("value").isNotNull()
    )
    f = tenths_c_to_f("value")
    return df.select(
        "station_id",
        "obs_date",
        "measure_type",
        f.cast("double").alias("fahrenheit"),
        format_measure(f, 2, "F").alias("text"),
    )


READINGS_FAHRENHEIT_SQL = """
SELECT station_id, obs_date, measure_type, CAST(round(value * 0.18 + 32, 2) AS DOUBLE) AS fahrenheit,
       printf('%.2fF', round(value * 0.18 + 32, 2)) AS text
FROM weather_readings WHERE measure_type IN ('TMIN', 'TMAX') AND value IS NOT NULL
"""


def temperature_seven_day_mean(spark: SparkSession, base_dir: str, days: int = 7) -> DataFrame:
    """Each station's daily high with the mean of the highs of the last ``days`` calendar days.

    The days are counted on the calendar, not in rows: missing days are left out,
    and ``n_days`` tells how many the mean covers.  A date's high is its greatest
    reading; dates that don't exist are dropped.
    """
    highs = (
        readings(spark, base_dir).where((F.col("measure_type") == "TMAX") & F.col("value").isNotNull())
        .groupBy("station_id", "obs_date").agg(F.max("value").cast("int").alias("high_tenths"))
    )
    date = F.try_to_date(F.lpad(F.col("obs_date").cast("string"), 8, "0"), "yyyyMMdd")
    dated = highs.withColumn("_day", F.unix_date(date)).where("_day is not null")
    last_days = Window.partitionBy("station_id").orderBy("_day").rangeBetween(1 - days, 0)
    return dated.select(
        "station_id", "obs_date", "high_tenths", F.avg("high_tenths").over(last_days).alias("mean_tenths"),
        F.count("high_tenths").over(last_days).cast("int").alias("n_days"),
    )


TEMPERATURE_SEVEN_DAY_MEAN_SQL = """
WITH h AS (SELECT station_id, obs_date, max(value) AS high_tenths,
                  CAST(try_strptime(CAST(obs_date AS VARCHAR), '%Y%m%d') AS DATE) AS day
           FROM weather_readings WHERE measure_type = 'TMAX' AND value IS NOT NULL GROUP BY station_id, obs_date)
SELECT station_id, obs_date, high_tenths, avg(high_tenths) OVER w AS mean_tenths, CAST(count(*) OVER w AS INTEGER) AS n_days
FROM h WHERE day IS NOT NULL
WINDOW w AS (PARTITION BY station_id ORDER BY day RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)"""
