"""Revenue over the shared star schema (lineitem, orders, customer,
nation, region)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tutorflow.sources.tables import read_table

REVENUE_BY_REGION_1996_SQL = """
SELECT r_name,
       CAST(count(*) AS BIGINT) AS n_lines,
       CAST(sum(CAST(l_extendedprice AS DECIMAL(12, 2))
                * (1 - CAST(l_discount AS DECIMAL(4, 2)))) AS DOUBLE) AS revenue
FROM lineitem
JOIN orders   ON l_orderkey = o_orderkey
JOIN customer ON o_custkey = c_custkey
JOIN nation   ON c_nationkey = n_nationkey
JOIN region   ON n_regionkey = r_regionkey
WHERE o_orderdate >= TIMESTAMP '1996-01-01' AND o_orderdate < TIMESTAMP '1997-01-01'
GROUP BY r_name
"""


def revenue_by_region(lineitem: DataFrame, orders: DataFrame, customer: DataFrame,
                      nation: DataFrame, region: DataFrame,
                      start: str = "1996-01-01", end: str = "1997-01-01") -> DataFrame:
    """Line count and exact line revenue per customer region for orders in [start, end).

    The date filter is pushed into the orders scan; orders are joined to
    lines after filtering, and nation/region (fixed 25 and 5 rows) are
    broadcast.  Revenue is summed as DECIMAL and cast once at the end.
    """
    kept_orders = orders.filter(
        (F.col("o_orderdate") >= F.to_timestamp_ntz(F.lit(start)))
        & (F.col("o_orderdate") < F.to_timestamp_ntz(F.lit(end)))
    ).select("o_orderkey", "o_custkey")
    geo = (F.broadcast(nation.select("n_nationkey", "n_regionkey"))
           .join(F.broadcast(region.select("r_regionkey", "r_name")),
                 F.col("n_regionkey") == F.col("r_regionkey")))
    lines = lineitem.select("l_orderkey", "l_extendedprice", "l_discount")
    joined = (lines.join(kept_orders, F.col("l_orderkey") == F.col("o_orderkey"))
              .join(customer.select("c_custkey", "c_nationkey"),
                    F.col("o_custkey") == F.col("c_custkey"))
              .join(F.broadcast(geo), F.col("c_nationkey") == F.col("n_nationkey")))
    line_revenue = (F.col("l_extendedprice").cast("decimal(12,2)")
                    * (F.lit(1) - F.col("l_discount").cast("decimal(4,2)")))
    return (joined.groupBy("r_name")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.sum(line_revenue).cast("double").alias("revenue")))


def revenue_by_region_1996(spark: SparkSession, base_dir: str) -> DataFrame:
    """1996 line revenue and line count per customer region."""
    t = {n: read_table(spark, base_dir, n)
         for n in ("lineitem", "orders", "customer", "nation", "region")}
    return revenue_by_region(t["lineitem"], t["orders"], t["customer"], t["nation"], t["region"])
