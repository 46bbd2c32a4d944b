"""Reports written as Spark SQL over the published warehouse tables.

The warehouse registers its tables as views under their own names
(``fact_sales``, ``dim_dates``, ...), so a report can be stated in SQL and
planned by Catalyst exactly like the DataFrame version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Revenue per purchase year and the change against the previous year present.
# The fact is summed per date key before it meets the date dimension, and the
# growth is rounded half away from zero with whole-number arithmetic:
# sign(n * d) * floor((2 * |n| * 100 + |d|) / (2 * |d|)) / 100.
YEARLY_REVENUE_GROWTH_SQL = """
WITH per_key AS (
    SELECT order_date_key, sum(price) AS revenue
    FROM fact_sales
    GROUP BY order_date_key
), per_year AS (
    SELECT d.year, round(sum(k.revenue), 0) AS total
    FROM per_key k JOIN dim_dates d ON k.order_date_key = d.date_key
    GROUP BY d.year
), with_prev AS (
    SELECT year, total, lag(total) OVER (ORDER BY year) AS prev FROM per_year
), parts AS (
    SELECT year, total, prev,
           CAST((total - prev) * 100 AS DECIMAL(38, 0)) AS n,
           CAST(prev AS DECIMAL(38, 0)) AS d
    FROM with_prev
)
SELECT CAST(year AS INT) AS year,
       CAST(total AS DOUBLE) AS total_revenue,
       CAST(prev AS DOUBLE) AS previous_year_revenue,
       CASE WHEN d IS NULL OR d = 0 OR n IS NULL THEN NULL
            ELSE CAST(sign(n) * sign(d)
                      * CAST((2 * abs(n) * 100 + abs(d)
                              - pmod(2 * abs(n) * 100 + abs(d), 2 * abs(d))) / (2 * abs(d)) AS DECIMAL(38, 0))
                      AS DOUBLE) / 100.0
       END AS growth_rate
FROM parts
ORDER BY year
"""


def yearly_revenue_growth(spark: SparkSession) -> DataFrame:
    """Run the yearly growth report over the views ``fact_sales`` and ``dim_dates``."""
    return spark.sql(YEARLY_REVENUE_GROWTH_SQL)
