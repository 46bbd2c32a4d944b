"""Statistical fits expressed as Spark aggregates.

A least-squares fit needs only a handful of sums, so it is a single
distributed aggregate with a map-side partial step; the normal equations are
solved on population covariances, which Spark accumulates with a numerically
stable merge.  The demand forecast fits one linear trend per category the
same way, as a grouped aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.normalize import calendar_days, month_start
from ordermart.plans.lookups import distinct_items, with_category


def two_feature_least_squares(rows: DataFrame, y: str, x1: str, x2: str) -> DataFrame:
    """Ordinary least squares ``y = a + b1 x1 + b2 x2``; one row with the coefficients.

    They are NULL where the features don't determine them, as when one is constant.
    """
    s = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(y).alias("my"), F.avg(x1).alias("m1"), F.avg(x2).alias("m2"),
        F.var_pop(x1).alias("s11"), F.var_pop(x2).alias("s22"),
        F.covar_pop(x1, x2).alias("s12"), F.covar_pop(x1, y).alias("s1y"), F.covar_pop(x2, y).alias("s2y"),
    )
    det = F.col("s11") * F.col("s22") - F.col("s12") * F.col("s12")
    b1 = F.try_divide(F.col("s1y") * F.col("s22") - F.col("s2y") * F.col("s12"), det)
    b2 = F.try_divide(F.col("s2y") * F.col("s11") - F.col("s1y") * F.col("s12"), det)
    return s.select(
        (F.col("my") - b1 * F.col("m1") - b2 * F.col("m2")).alias("intercept"),
        b1.alias("b1"),
        b2.alias("b2"),
        F.col("n").cast("bigint").alias("rows"),
    )


def delivery_fit_rows(current: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """(days, weight_kg, freight) per distinct item of a delivered, dated order."""
    done = current.where(
        F.col("order_purchase_timestamp").isNotNull() & F.col("order_delivered_customer_date").isNotNull()
    ).select("order_id", calendar_days("order_purchase_timestamp", "order_delivered_customer_date").alias("days"))
    weights = products.where(F.col("product_weight_g").isNotNull()).groupBy("product_id").agg(
        F.min("product_weight_g").alias("w")
    )
    return (
        distinct_items(items).where(F.col("freight_value").isNotNull())
        .join(done, "order_id")
        .join(weights, "product_id")
        .select(
            F.col("days").cast("double").alias("days"),
            (F.col("w") / 1000.0).alias("weight_kg"),
            F.col("freight_value").cast("double").alias("freight"),
        )
    )


def delivery_days_linear_fit(current: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    fit = two_feature_least_squares(delivery_fit_rows(current, items, products), "days", "weight_kg", "freight")
    return fit.select(
        "intercept", F.col("b1").alias("coef_weight_kg"), F.col("b2").alias("coef_freight"), "rows"
    )


def monthly_category_revenue(current: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue per (category, month), zero for months without sales.

    Each category's series runs from its first month to the last month of the
    whole data set, so a category that stopped selling trends towards zero.
    """
    months = current.where(F.col("order_purchase_timestamp").isNotNull()).select(
        "order_id", month_start("order_purchase_timestamp").alias("month")
    )
    rows = with_category(distinct_items(items), products).join(months, "order_id")
    revenue = rows.groupBy("category", "month").agg(F.sum(F.coalesce("price", F.lit(0))).alias("revenue"))
    last = months.agg(F.max("month")).scalar()
    spans = revenue.groupBy("category").agg(F.min("month").alias("first"))
    calendar = spans.select(
        "category", F.explode(F.sequence("first", last, F.expr("interval 1 month"))).alias("month")
    )
    return calendar.join(revenue, ["category", "month"], "left").select(
        "category", "month", F.coalesce(F.col("revenue"), F.lit(0)).cast("double").alias("revenue")
    )


def linear_trend_forecast(series: DataFrame, horizon: int = 3) -> DataFrame:
    """Per category, a least-squares linear trend over its months, extended
    ``horizon`` months past the last month of the data."""
    t = F.months_between("month", F.lit("2000-01-01").cast("date")).cast("double")
    pts = series.withColumn("t", t)
    s = pts.groupBy("category").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("t").alias("st"), F.sum("revenue").alias("sy"),
        F.sum(F.col("t") * F.col("t")).alias("stt"), F.sum(F.col("t") * F.col("revenue")).alias("sty"),
        F.max("month").alias("last_month"),
    )
    den = F.col("n") * F.col("stt") - F.col("st") * F.col("st")
    slope = F.when(den != 0, (F.col("n") * F.col("sty") - F.col("st") * F.col("sy")) / den).otherwise(F.lit(0.0))
    fitted = s.select(
        "category", "n", "last_month", slope.alias("slope"), "st", "sy"
    ).withColumn("level", (F.col("sy") - F.col("slope") * F.col("st")) / F.col("n"))
    ahead = fitted.select(
        "category", "n", "last_month", "slope", "level",
        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"),
    ).withColumn("month", F.add_months("last_month", F.col("step")))
    tt = F.months_between("month", F.lit("2000-01-01").cast("date")).cast("double")
    return ahead.select(
        "category",
        "month",
        F.col("step").cast("int").alias("months_ahead"),
        F.greatest(F.lit(0.0), F.col("level") + F.col("slope") * tt).alias("forecast_revenue"),
        F.col("slope").alias("trend_per_month"),
        F.col("n").cast("bigint").alias("history_months"),
    )


def category_demand_forecast(current: DataFrame, items: DataFrame, products: DataFrame, horizon: int = 3) -> DataFrame:
    return linear_trend_forecast(monthly_category_revenue(current, items, products), horizon)

