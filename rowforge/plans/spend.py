"""Customer spend jobs.  Amounts are summed as DECIMAL(18,2), so totals are
exact to the cent and do not depend on row order or partitioning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowforge.operators.aggregates import sorted_totals
from rowforge.operators.ranking import top_k
from rowforge.session import read_table

MONEY = "decimal(18,2)"


def spend_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "spend_lines").select(
        "cust_id", "item_id", F.col("amount_spent").cast(MONEY).alias("amount_spent")
    )


def _totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return spend_lines(spark, base_dir).groupBy("cust_id").agg(
        F.sum("amount_spent").cast(MONEY).alias("total_spent"), F.count(F.lit(1)).alias("n_lines")
    )


def total_spent_by_customer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact total per customer, refunds included; null when all amounts are null."""
    return _totals(spark, base_dir).select("cust_id", "total_spent")


TOTALS_SQL = """
t AS (SELECT cust_id, CAST(sum(CAST(amount_spent AS DECIMAL(18, 2))) AS DECIMAL(18, 2)) AS total_spent,
             count(*) AS n_lines
      FROM spend_lines GROUP BY cust_id)
"""

TOTAL_SPENT_BY_CUSTOMER_SQL = "WITH " + TOTALS_SQL + "SELECT cust_id, total_spent FROM t"


def total_spent_sorted(spark: SparkSession, base_dir: str) -> DataFrame:
    """All customers by total, smallest first (null totals last), numbered from 1."""
    lines = spend_lines(spark, base_dir)
    return sorted_totals(lines, "cust_id", "amount_spent", MONEY, "total_spent")


TOTAL_SPENT_SORTED_SQL = "WITH " + TOTALS_SQL + """SELECT row_number() OVER (ORDER BY total_spent ASC NULLS LAST, cust_id) AS position,
       cust_id, total_spent FROM t"""


def top_customers_by_spend(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` customers with the greatest totals, with their line counts."""
    totals = _totals(spark, base_dir).where(F.col("total_spent").isNotNull())
    ranked = top_k(totals, [F.desc("total_spent"), F.asc("cust_id")], k)
    return ranked.select(F.col("rank").cast("int"), "cust_id", "total_spent", "n_lines")


TOP_CUSTOMERS_BY_SPEND_SQL = "WITH " + TOTALS_SQL + """SELECT CAST(row_number() OVER (ORDER BY total_spent DESC, cust_id) AS INTEGER) AS rank,
       cust_id, total_spent, n_lines
FROM t WHERE total_spent IS NOT NULL ORDER BY total_spent DESC, cust_id LIMIT 10"""


def spend_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row: lines, distinct customers, null amounts, exact total, least and greatest amount."""
    df = spend_lines(spark, base_dir)
    return df.agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.countDistinct("cust_id").alias("n_customers"),
        F.count_if(F.col("amount_spent").isNull()).alias("n_null_amounts"),
        F.sum("amount_spent").cast(MONEY).alias("total_spent"),
        F.min("amount_spent").alias("min_amount"),
        F.max("amount_spent").alias("max_amount"),
    )


SPEND_SUMMARY_SQL = """
SELECT count(*) AS n_lines, count(DISTINCT cust_id) AS n_customers,
       count(*) FILTER (WHERE amount_spent IS NULL) AS n_null_amounts,
       CAST(sum(CAST(amount_spent AS DECIMAL(18, 2))) AS DECIMAL(18, 2)) AS total_spent,
       min(CAST(amount_spent AS DECIMAL(18, 2))) AS min_amount,
       max(CAST(amount_spent AS DECIMAL(18, 2))) AS max_amount
FROM spend_lines
"""
