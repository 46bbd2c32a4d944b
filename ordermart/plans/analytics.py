"""Business analytics over the cleaned order data.

These reports read the raw inputs (staged) rather than the star schema.  They
count each real thing once: one current row per order, one row per
(order, item) and per (order, payment sequence), one home zip per customer.

Aggregation is pushed as early as possible: items are summed per order before
they meet orders, orders per customer before they meet customers, so every
join moves aggregated rows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.geo import haversine_km
from ordermart.functions.ids import pack_ids
from ordermart.functions.normalize import UNKNOWN, calendar_days, label_normal_form, month_start
from ordermart.functions.numeric import exact_sum, round_money_ratio, round_ratio
from ordermart.config import ensure_checkpoint_dir
from ordermart.operators.nearest import nearest_distance_km
from ordermart.operators.ranking import running_totals, top_k_per_group, value_ranks
from ordermart.plans.lookups import (
    distinct_items,
    distinct_payments,
    home_zip,
    order_customer_state,
    party_state,
    person_orders,
    with_category,
    zip_centroids,
)
from ordermart.sources.tables import written_once

MONEY = "decimal(38,2)"


def _dated(current: DataFrame) -> DataFrame:
    return current.where(F.col("order_purchase_timestamp").isNotNull())


def _order_item_totals(items: DataFrame) -> DataFrame:
    """Per order: item count and exact price total (NULL price as 0)."""
    return distinct_items(items).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("items"), exact_sum("price").alias("revenue")
    )


def monthly_revenue_by_state(current: DataFrame, items: DataFrame, customers: DataFrame, geolocation: DataFrame) -> DataFrame:
    orders = order_customer_state(_dated(current), customers, geolocation).select(
        "order_id", "state", month_start("order_purchase_timestamp").alias("month")
    )
    return (
        orders.join(_order_item_totals(items), "order_id")
        .groupBy("state", "month")
        .agg(F.sum("items").cast("bigint").alias("items"), F.sum("revenue").cast(MONEY).alias("revenue"))
    )


YEAR_COLUMNS = ("2019", "2020", "2021")


def category_revenue_by_year_pivot(current: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    years = _dated(current).select(
        "order_id", F.year("order_purchase_timestamp").cast("string").alias("y")
    )
    bucket = F.when(F.col("y").isin(*YEAR_COLUMNS), F.col("y")).otherwise(F.lit("other"))
    rows = with_category(distinct_items(items), products).join(years, "order_id")
    pivoted = (
        rows.withColumn("bucket", bucket)
        .groupBy("category")
        .pivot("bucket", [*YEAR_COLUMNS, "other"])
        .agg(exact_sum("price"))
    )
    zero = F.lit(0).cast(MONEY)
    return pivoted.select(
        "category",
        *[F.coalesce(F.col(f"`{y}`"), zero).cast(MONEY).alias(f"rev_{y}") for y in YEAR_COLUMNS],
        F.coalesce(F.col("other"), zero).cast(MONEY).alias("rev_other"),
    )


def late_delivery_rate_by_state(current: DataFrame, customers: DataFrame, geolocation: DataFrame) -> DataFrame:
    delivered = current.where(
        (F.col("order_status") == "delivered")
        & F.col("order_delivered_customer_date").isNotNull()
        & F.col("order_estimated_delivery_date").isNotNull()
    )
    rows = order_customer_state(delivered, customers, geolocation)
    late = F.to_date("order_delivered_customer_date") > F.to_date("order_estimated_delivery_date")
    return (
        rows.groupBy("state")
        .agg(F.count(F.lit(1)).alias("delivered"), F.count_if(late).alias("late"))
        .select(
            "state",
            F.col("delivered").cast("bigint"),
            F.col("late").cast("bigint"),
            round_ratio("late", "delivered", 4).alias("late_rate"),
        )
    )


def seller_shipping_limit_breaches(current: DataFrame, items: DataFrame) -> DataFrame:
    carrier = current.where(F.col("order_delivered_carrier_date").isNotNull()).select(
        "order_id", "order_delivered_carrier_date"
    )
    rows = distinct_items(items).where(F.col("shipping_limit_date").isNotNull()).join(carrier, "order_id")
    breach = F.col("order_delivered_carrier_date") > F.col("shipping_limit_date")
    return (
        rows.groupBy("seller_id")
        .agg(F.count(F.lit(1)).alias("items"), F.count_if(breach).alias("breaches"))
        .select(
            "seller_id",
            F.col("items").cast("bigint"),
            F.col("breaches").cast("bigint"),
            round_ratio("breaches", "items", 4).alias("breach_rate"),
        )
    )


def order_payment_reconciliation(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    item_totals = distinct_items(items).groupBy("order_id").agg(
        F.sum(F.coalesce("price", F.lit(0)) + F.coalesce("freight_value", F.lit(0))).alias("items_total")
    )
    paid = distinct_payments(payments).groupBy("order_id").agg(exact_sum("payment_value").alias("paid_total"))
    ids = orders.select("order_id").distinct()
    both = item_totals.join(paid, "order_id", "full").join(ids, "order_id", "left_semi")
    zero = F.lit(0).cast(MONEY)
    it = F.coalesce(F.col("items_total").cast(MONEY), zero)
    pt = F.coalesce(F.col("paid_total").cast(MONEY), zero)
    return both.select(
        "order_id",
        it.alias("items_total"),
        pt.alias("paid_total"),
        (pt - it).cast(MONEY).alias("difference"),
    ).where(F.col("items_total") != F.col("paid_total"))


def installment_distribution(payments: DataFrame) -> DataFrame:
    rows = distinct_payments(payments).select(
        label_normal_form("payment_type").alias("payment_type"),
        F.col("payment_installments").alias("installments"),
    )
    counts = rows.groupBy("payment_type", "installments").agg(F.count(F.lit(1)).alias("payments"))
    per_type = counts.groupBy("payment_type").agg(F.sum("payments").alias("type_total"))
    return counts.join(per_type, "payment_type").select(
        "payment_type",
        F.col("installments").cast("int"),
        F.col("payments").cast("bigint"),
        round_ratio("payments", "type_total", 4).alias("share"),
    )


def repeat_purchase_rate(orders: DataFrame, customers: DataFrame) -> DataFrame:
    people = customers.select("customer_id", "customer_unique_id").distinct()
    pairs = (
        orders.select("order_id", "customer_id").distinct()
        .join(people, "customer_id")
        .select("customer_unique_id", "order_id")
        .distinct()
    )
    per_person = pairs.groupBy("customer_unique_id").agg(F.count(F.lit(1)).alias("n"))
    return per_person.agg(
        F.count(F.lit(1)).cast("bigint").alias("buyers"),
        F.count_if(F.col("n") >= 2).cast("bigint").alias("repeat_buyers"),
    ).select("buyers", "repeat_buyers", round_ratio("repeat_buyers", "buyers", 4).alias("repeat_rate"))


def customer_lifetime_value(current: DataFrame, items: DataFrame, customers: DataFrame) -> DataFrame:
    revenue = distinct_items(items).groupBy("order_id").agg(exact_sum("price").alias("revenue"))
    rows = person_orders(current, customers).join(revenue, "order_id", "left")
    return rows.groupBy("customer_unique_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        exact_sum("revenue").alias("revenue"),
        F.min("order_purchase_timestamp").alias("first_purchase"),
        F.max("order_purchase_timestamp").alias("last_purchase"),
    )


def default_as_of(current: DataFrame) -> Column:
    """The day after the latest purchase in the data: a stable reference date."""
    latest = current.agg(F.max(F.to_date("order_purchase_timestamp"))).scalar()
    return F.date_add(latest, 1)


def rfm_segments(clv: DataFrame, as_of: _dt.date | str | Column) -> DataFrame:
    """Recency, frequency and monetary scores 1..5 (5 best) per person.

    The per-person rows are checkpointed once (into the shared checkpoint
    folder) because four steps read them; each measure is ranked on its
    distinct values, and the three rank tables are joined back.  Adaptive
    execution broadcasts a rank table when its measured size is small (few
    distinct recencies or order counts) and shuffles it otherwise.
    """
    as_of_col = as_of if isinstance(as_of, Column) else F.lit(str(as_of)).cast("date")
    people = clv.where(F.col("last_purchase").isNotNull()).select(
        "customer_unique_id",
        F.datediff(as_of_col, F.to_date("last_purchase")).alias("recency_days"),
        "orders",
        "revenue",
    )
    ensure_checkpoint_dir(people.sparkSession)
    people = people.checkpoint(eager=True)
    n = people.count()
    ranked = people
    for column, ascending, rank_col in (
        ("recency_days", False, "r_rank"),
        ("orders", True, "f_rank"),
        ("revenue", True, "m_rank"),
    ):
        ranks = value_ranks(people, column, ascending, rank_col).withColumnRenamed(column, "__v")
        ranked = ranked.join(ranks, ranked[column].eqNullSafe(ranks["__v"]), "left").drop("__v")

    def score(rank: str) -> Column:
        return (F.floor(F.lit(5) * (F.col(rank) - 1) / F.lit(n)) + 1).cast("int")

    return ranked.select(
        "customer_unique_id",
        F.col("recency_days").cast("int"),
        "orders",
        F.col("revenue").cast(MONEY),
        score("r_rank").alias("r_score"),
        score("f_rank").alias("f_score"),
        score("m_rank").alias("m_score"),
    ).withColumn(
        "segment", F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"), F.col("m_score").cast("string"))
    )


def monthly_cohort_retention(current: DataFrame, customers: DataFrame) -> DataFrame:
    activity = (
        person_orders(_dated(current), customers)
        .select("customer_unique_id", month_start("order_purchase_timestamp").alias("month"))
        .distinct()
    )
    cohorts = activity.groupBy("customer_unique_id").agg(F.min("month").alias("cohort_month"))
    rows = activity.join(cohorts, "customer_unique_id").withColumn(
        "months_since",
        ((F.year("month") * 12 + F.month("month")) - (F.year("cohort_month") * 12 + F.month("cohort_month"))).cast("int"),
    )
    active = rows.groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).alias("active"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return active.join(sizes, "cohort_month").select(
        "cohort_month",
        "months_since",
        F.col("cohort_size").cast("bigint"),
        F.col("active").cast("bigint"),
        round_ratio("active", "cohort_size", 4).alias("retention"),
    )


def basket_size_distribution(orders: DataFrame, items: DataFrame) -> DataFrame:
    per_order = items.select("order_id", "order_item_id").distinct().groupBy("order_id").agg(
        F.count(F.lit(1)).alias("items")
    )
    ids = orders.select("order_id").distinct()
    return (
        ids.join(per_order, "order_id", "left")
        .select(F.coalesce("items", F.lit(0)).cast("bigint").alias("items"))
        .groupBy("items")
        .agg(F.count(F.lit(1)).cast("bigint").alias("orders"))
    )


def order_baskets(items: DataFrame, products: DataFrame) -> DataFrame:
    """Per order, the sorted array of its distinct item categories.

    The array is bounded by the number of categories however many items an
    order holds, and the set is built map-side before the shuffle.
    """
    return with_category(items.select("order_id", "product_id"), products).groupBy("order_id").agg(
        F.array_sort(F.collect_set("category")).alias("basket")
    )


def category_pair_cooccurrence(items: DataFrame, products: DataFrame) -> DataFrame:
    """Orders containing both categories of each unordered pair.

    Orders are counted per distinct basket first, so the pairs of a basket are
    listed once for all orders sharing it (single-category orders list none),
    and the pair counts are those listings weighted by the order counts.
    """
    kinds = (
        order_baskets(items, products)
        .where(F.size("basket") > 1)
        .groupBy("basket")
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    def later(a: Column, i: Column) -> Column:
        """Pairs of category ``a`` (at index ``i``) with each category after it."""
        return F.transform(
            F.slice("basket", i + 2, F.size("basket") - i - 1),
            lambda b: F.struct(a.alias("category_a"), b.alias("category_b")),
        )

    pairs = kinds.select(F.explode(F.flatten(F.transform("basket", later))).alias("p"), "orders")
    return pairs.groupBy("p.category_a", "p.category_b").agg(F.sum("orders").cast("bigint").alias("orders"))


def seller_customer_distance(
    current: DataFrame, items: DataFrame, customers: DataFrame, sellers: DataFrame, geolocation: DataFrame
) -> DataFrame:
    centroids = zip_centroids(geolocation)
    cust = party_state(customers, "customer_id", "customer_zip_code_prefix", geolocation).join(
        centroids, "zip"
    ).select("customer_id", F.col("state").alias("customer_state"), F.col("lat").alias("c_lat"), F.col("lng").alias("c_lng"))
    sell = party_state(sellers, "seller_id", "seller_zip_code_prefix", geolocation).join(
        centroids, "zip"
    ).select("seller_id", F.col("state").alias("seller_state"), F.col("lat").alias("s_lat"), F.col("lng").alias("s_lng"))
    rows = (
        distinct_items(items).select("order_id", "seller_id")
        .join(current.select("order_id", "customer_id"), "order_id")
        .join(cust, "customer_id")
        .join(sell, "seller_id")
    )
    return rows.groupBy("customer_state", "seller_state").agg(
        F.count(F.lit(1)).cast("bigint").alias("items"),
        F.avg(haversine_km("c_lat", "c_lng", "s_lat", "s_lng")).alias("avg_distance_km"),
    )


def nearest_seller_distance(
    current: DataFrame, items: DataFrame, customers: DataFrame, sellers: DataFrame, geolocation: DataFrame
) -> DataFrame:
    """How far items travelled, and how far the nearest seller of the same product is.

    Items are added up per product and customer zip first; every later step handles one row for those.
    """
    current, customers = pack_ids(current, "order_id", "customer_id"), pack_ids(customers, "customer_id")
    items, sellers = pack_ids(items, "order_id", "product_id", "seller_id"), pack_ids(sellers, "seller_id")
    centroids = zip_centroids(geolocation)
    homes = party_state(customers, "customer_id", "customer_zip_code_prefix", geolocation)
    shops = home_zip(sellers, "seller_id", "seller_zip_code_prefix").join(centroids, "zip").select(
        "seller_id", F.col("lat").alias("s_lat"), F.col("lng").alias("s_lng")
    )
    buyers = current.select("order_id", "customer_id").join(homes, "customer_id").join(centroids, "zip").select(
        "order_id", F.col("state").alias("customer_state"), "lat", "lng"
    )
    sent = (
        distinct_items(items).select("order_id", "product_id", "seller_id").join(shops, "seller_id").join(buyers, "order_id")
        .groupBy("customer_state", "product_id", "lat", "lng")
        .agg(F.count(F.lit(1)).alias("items"), F.sum(haversine_km("lat", "lng", "s_lat", "s_lng")).alias("km"))
    )
    offers = items.select("product_id", "seller_id").distinct().join(shops, "seller_id").select(
        "product_id", F.col("s_lat").alias("lat"), F.col("s_lng").alias("lng")
    )
    sent = written_once(sent, "sent-items")
    nearest = nearest_distance_km(sent, offers, "product_id")
    return sent.join(nearest, ["product_id", "lat", "lng"]).groupBy("customer_state").agg(
        F.sum("items").cast("bigint").alias("items"),
        (F.sum("km") / F.sum("items")).alias("avg_distance_km"),
        (F.sum(F.col("nearest_km") * F.col("items")) / F.sum("items")).alias("avg_nearest_km"),
    )


def freight_share_by_category(items: DataFrame, products: DataFrame) -> DataFrame:
    rows = distinct_items(items).where(F.col("price").isNotNull() & F.col("freight_value").isNotNull())
    sums = with_category(rows, products).groupBy("category").agg(
        F.count(F.lit(1)).cast("bigint").alias("items"),
        F.sum("price").cast(MONEY).alias("price_total"),
        F.sum("freight_value").cast(MONEY).alias("freight_total"),
    )
    return sums.select(
        "category",
        "items",
        "price_total",
        "freight_total",
        round_money_ratio("freight_total", F.col("price_total") + F.col("freight_total"), 4).alias("freight_share"),
    )


def cumulative_monthly_revenue(current: DataFrame, items: DataFrame) -> DataFrame:
    monthly = (
        _dated(current).select("order_id", month_start("order_purchase_timestamp").alias("month"))
        .join(_order_item_totals(items), "order_id")
        .groupBy("month")
        .agg(F.sum("revenue").cast(MONEY).alias("revenue"))
    )
    # At most twelve rows per year partition.
    ytd = Window.partitionBy(F.year("month")).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.select(
        "month", "revenue", F.sum("revenue").over(ytd).cast(MONEY).alias("year_to_date")
    ).orderBy("month")


def seller_rank_within_state(orders: DataFrame, items: DataFrame, sellers: DataFrame, geolocation: DataFrame) -> DataFrame:
    known = distinct_items(items).join(orders.select("order_id").distinct(), "order_id", "left_semi")
    revenue = known.groupBy("seller_id").agg(exact_sum("price").alias("revenue"))
    states = party_state(sellers, "seller_id", "seller_zip_code_prefix", geolocation).select("seller_id", "state")
    rows = revenue.join(states, "seller_id", "left").withColumn("state", F.coalesce("state", F.lit(UNKNOWN)))
    # Different revenues, counted along all states at once, so that a large state is ranked by many tasks.
    steps = rows.select("state", "revenue", F.lit(1).alias("one")).distinct()
    counted = running_totals(steps, [F.asc("state"), F.desc("revenue")], ["one"])
    first = counted.groupBy("state").agg(F.min("one_before").alias("earlier_states"))
    ranks = counted.join(first, "state").select(
        "state", "revenue", (F.col("one_before") - F.col("earlier_states") + 1).cast("int").alias("rank_in_state")
    )
    return rows.join(ranks, ["state", "revenue"]).select("seller_id", "state", "revenue", "rank_in_state")


def top_products_per_category(items: DataFrame, products: DataFrame, k: int = 3) -> DataFrame:
    per_product = with_category(distinct_items(items), products).groupBy("category", "product_id").agg(
        exact_sum("price").alias("revenue"), F.count(F.lit(1)).cast("bigint").alias("items")
    )
    top = top_k_per_group(
        per_product, ["category"], [F.desc("revenue"), F.asc("product_id")], k,
        rank_col="rank", salt_cols=["product_id"],
    )
    return top.select("category", F.col("rank").cast("int"), "product_id", "revenue", "items")


def order_status_funnel(current: DataFrame) -> DataFrame:
    counts = current.groupBy(F.coalesce("order_status", F.lit("unknown")).alias("order_status")).agg(
        F.count(F.lit(1)).alias("orders")
    )
    total = counts.agg(F.sum("orders")).scalar()
    return counts.select(
        "order_status", F.col("orders").cast("bigint"), round_ratio("orders", total, 4).alias("share")
    )


def purchase_weekday_hour_matrix(current: DataFrame) -> DataFrame:
    ts = F.col("order_purchase_timestamp")
    return (
        _dated(current)
        .groupBy(F.dayofweek(ts).alias("weekday"), F.hour(ts).alias("hour"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("orders"))
    )


def category_medians(rows: DataFrame, group: str, value: str) -> DataFrame:
    """Exact median of ``value`` per ``group``.

    Values are first counted per (group, value), so a large group is reduced
    to its distinct values before the ordered pass that locates the middle.
    """
    return medians_of_counts(rows.groupBy(group, value).agg(F.count(F.lit(1)).alias("n")), group, value)


def medians_of_counts(counts: DataFrame, group: str, value: str) -> DataFrame:
    """Exact median per ``group`` from rows (group, value, n): ``n`` copies of
    ``value``.  The ordered pass only sees the distinct values of a group."""
    w = Window.partitionBy(group).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    total = Window.partitionBy(group)
    located = counts.select(
        group,
        value,
        F.sum("n").over(w).alias("upto"),
        (F.sum("n").over(w) - F.col("n")).alias("before"),
        F.sum("n").over(total).alias("size"),
    )
    lo = F.floor((F.col("size") + 1) / 2)
    hi = F.floor(F.col("size") / 2) + 1
    return located.groupBy(group).agg(
        F.max(F.when((F.col("before") < lo) & (lo <= F.col("upto")), F.col(value))).alias("lo"),
        F.max(F.when((F.col("before") < hi) & (hi <= F.col("upto")), F.col(value))).alias("hi"),
    ).select(group, ((F.col("lo") + F.col("hi")) / 2).cast("decimal(38,4)").alias("median"))


def price_outliers_by_category(items: DataFrame, products: DataFrame) -> DataFrame:
    rows = with_category(distinct_items(items).where(F.col("price").isNotNull()), products)
    medians = category_medians(rows, "category", "price")
    return rows.join(medians, "category").where(F.col("price") > F.col("median") * 3).select(
        "order_id",
        "order_item_id",
        "product_id",
        "category",
        "price",
        F.col("median").alias("category_median"),
    )


def delivery_days(current: DataFrame, customers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """(state, days) for current orders with purchase and delivery dates."""
    done = current.where(
        F.col("order_purchase_timestamp").isNotNull() & F.col("order_delivered_customer_date").isNotNull()
    )
    return order_customer_state(done, customers, geolocation).select(
        "state", calendar_days("order_purchase_timestamp", "order_delivered_customer_date").alias("days")
    )


def seller_late_delivery_share(current: DataFrame, items: DataFrame) -> DataFrame:
    """Per seller: delivered items, those that arrived after the estimated date,
    their share, and the mean calendar days late of the late ones."""
    delivered = current.where(
        (F.col("order_status") == "delivered")
        & F.col("order_delivered_customer_date").isNotNull()
        & F.col("order_estimated_delivery_date").isNotNull()
    ).select(
        "order_id",
        calendar_days("order_estimated_delivery_date", "order_delivered_customer_date").alias("days_late"),
    )
    late = F.col("days_late") > 0
    return (
        distinct_items(items).select("order_id", "seller_id")
        .join(delivered, "order_id")
        .groupBy("seller_id")
        .agg(
            F.count(F.lit(1)).alias("delivered_items"),
            F.count_if(late).alias("late_items"),
            F.avg(F.when(late, F.col("days_late"))).alias("avg_days_late"),
        )
        .select(
            "seller_id",
            F.col("delivered_items").cast("bigint"),
            F.col("late_items").cast("bigint"),
            round_ratio("late_items", "delivered_items", 4).alias("late_share"),
            F.col("avg_days_late").cast("double"),
        )
    )


def product_weights(staged_products: DataFrame) -> DataFrame:
    """Per product id, the smallest positive weight recorded for it, in grams."""
    return (
        staged_products.where(F.col("product_weight_g") > 0)
        .groupBy("product_id")
        .agg(F.min("product_weight_g").alias("weight_g"))
    )


def state_pair_freight_per_kg(
    current: DataFrame,
    items: DataFrame,
    customers: DataFrame,
    sellers: DataFrame,
    products: DataFrame,
    geolocation: DataFrame,
) -> DataFrame:
    """Freight paid per kilogram shipped, per (seller state, customer state).

    Items count when their freight is known and their product has a positive
    weight.  Seller states are one row per seller and product weights one row
    per product, so both lookups are small next to the items; the totals are
    summed per state pair before anything is divided.
    """
    orders = order_customer_state(current, customers, geolocation).select(
        "order_id", F.col("state").alias("customer_state")
    )
    seller_states = party_state(sellers, "seller_id", "seller_zip_code_prefix", geolocation).select(
        "seller_id", F.col("state").alias("seller_state")
    )
    rows = (
        distinct_items(items).where(F.col("freight_value").isNotNull())
        .select("order_id", "product_id", "seller_id", "freight_value")
        .join(product_weights(products), "product_id")
        .join(orders, "order_id")
        .join(seller_states, "seller_id", "left")
        .withColumn("seller_state", F.coalesce("seller_state", F.lit(UNKNOWN)))
    )
    totals = rows.groupBy("seller_state", "customer_state").agg(
        F.count(F.lit(1)).alias("items"),
        F.sum("freight_value").cast(MONEY).alias("freight"),
        (F.sum("weight_g") / F.lit(1000.0)).alias("weight_kg"),
    )
    return totals.select(
        "seller_state",
        "customer_state",
        F.col("items").cast("bigint"),
        "freight",
        "weight_kg",
        (F.col("freight").cast("double") / F.col("weight_kg")).alias("freight_per_kg"),
    )


def category_monthly_growth(current: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Item revenue per category and purchase month, with the revenue of the
    calendar month before (NULL when the category sold nothing then) and the
    growth in percent.

    The previous month is found by joining each month to the month after it,
    not by the previous row, so a month without sales is never skipped over.
    Both sides are already one row per (category, month).
    """
    rows = _dated(current).select("order_id", month_start("order_purchase_timestamp").alias("month")).join(
        distinct_items(items).select("order_id", "product_id", "price"), "order_id"
    )
    monthly = (
        with_category(rows, products)
        .groupBy("category", "month")
        .agg(exact_sum("price").alias("revenue"))
    )
    previous = monthly.select(
        "category", F.add_months("month", 1).alias("month"), F.col("revenue").alias("previous_revenue")
    )
    change = (F.col("revenue") - F.col("previous_revenue")) * 100
    return monthly.join(previous, ["category", "month"], "left").select(
        "category",
        "month",
        F.col("revenue").cast(MONEY),
        F.col("previous_revenue").cast(MONEY),
        round_money_ratio(change, "previous_revenue", 2).alias("growth_pct"),
    )


def split_payment_orders(payments: DataFrame) -> DataFrame:
    """Orders paid with more than one payment type, one row per (order, type)
    with that type's payments, value and share of the order's paid value.

    Payments are first summed per (order, type), so the per-order step sees at
    most one row per payment type even for an order with very many payments.
    """
    rows = distinct_payments(payments).select(
        "order_id",
        label_normal_form("payment_type").alias("payment_type"),
        F.coalesce("payment_value", F.lit(0)).alias("payment_value"),
    )
    per_type = rows.groupBy("order_id", "payment_type").agg(
        F.count(F.lit(1)).alias("payments"), exact_sum("payment_value").alias("value")
    )
    per_order = (
        per_type.groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("types"), F.sum("value").alias("order_value"))
        .where(F.col("types") > 1)
    )
    return per_type.join(per_order, "order_id").select(
        "order_id",
        "payment_type",
        F.col("payments").cast("bigint"),
        F.col("value").cast(MONEY),
        round_money_ratio("value", "order_value", 4).alias("share"),
    )


def delivery_estimate_accuracy_by_month(current: DataFrame) -> DataFrame:
    """Per purchase month of delivered orders: orders, those delivered on or
    before the estimated date, their share, and the mean calendar days by
    which the estimate exceeded the delivery (negative when late)."""
    rows = current.where(
        (F.col("order_status") == "delivered")
        & F.col("order_purchase_timestamp").isNotNull()
        & F.col("order_delivered_customer_date").isNotNull()
        & F.col("order_estimated_delivery_date").isNotNull()
    ).select(
        month_start("order_purchase_timestamp").alias("month"),
        calendar_days("order_delivered_customer_date", "order_estimated_delivery_date").alias("days_early"),
    )
    return (
        rows.groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("delivered"),
            F.count_if(F.col("days_early") >= 0).alias("on_time"),
            F.avg("days_early").alias("avg_days_early"),
        )
        .select(
            "month",
            F.col("delivered").cast("bigint"),
            F.col("on_time").cast("bigint"),
            round_ratio("on_time", "delivered", 4).alias("on_time_share"),
            F.col("avg_days_early").cast("double"),
        )
    )


def seller_activity_by_month(current: DataFrame, items: DataFrame) -> DataFrame:
    """Per purchase month in which any seller sold: the active sellers, those
    selling for the first time, and those that sold the month before but not
    in this month.

    Everything works on the distinct (seller, month) pairs, at most one row per
    seller and month however many items a seller has; the month before comes
    from the calendar, so a gap month counts as not selling.
    """
    active = (
        _dated(current).select("order_id", month_start("order_purchase_timestamp").alias("month"))
        .join(distinct_items(items).select("order_id", "seller_id"), "order_id")
        .select("seller_id", "month")
        .distinct()
    )
    first = active.groupBy("seller_id").agg(F.min("month").alias("first_month"))
    counts = (
        active.join(first, "seller_id")
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("active_sellers"),
            F.count_if(F.col("month") == F.col("first_month")).alias("new_sellers"),
        )
    )
    lapsed = (
        active.select("seller_id", F.add_months("month", 1).alias("month"))
        .join(active, ["seller_id", "month"], "left_anti")
        .groupBy("month")
        .agg(F.count(F.lit(1)).alias("lapsed_sellers"))
    )
    return counts.join(lapsed, "month", "left").select(
        "month",
        F.col("active_sellers").cast("bigint"),
        F.col("new_sellers").cast("bigint"),
        F.coalesce("lapsed_sellers", F.lit(0)).cast("bigint").alias("lapsed_sellers"),
    )


def category_basket_attach_rate(items: DataFrame, products: DataFrame) -> DataFrame:
    """For each ordered pair of categories (a, b) bought together: orders with
    both, orders with a, and the share of a's orders that also contain b.

    Built from the unordered pair counts, mirrored into both directions and
    joined with the per-category order counts, a table of one row per
    category; both come from the same per-order baskets.
    """
    pairs = category_pair_cooccurrence(items, products)
    directed = pairs.select("category_a", "category_b", "orders").unionByName(
        pairs.select(
            F.col("category_b").alias("category_a"), F.col("category_a").alias("category_b"), "orders"
        )
    )
    per_category = (
        order_baskets(items, products)
        .select(F.explode("basket").alias("category"))
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("orders_with_a"))
    )
    return directed.join(per_category.withColumnRenamed("category", "category_a"), "category_a").select(
        "category_a",
        "category_b",
        F.col("orders").cast("bigint").alias("orders_with_both"),
        F.col("orders_with_a").cast("bigint"),
        round_ratio("orders", "orders_with_a", 4).alias("attach_rate"),
    )


def customer_repeat_interval(current: DataFrame, customers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Per location state of a person's home zip (``UNKNOWN`` when none): the
    people with more than one dated order, their intervals between consecutive
    orders, and the median and mean calendar days of those intervals.

    Orders are first counted per (person, purchase day), so however many
    orders one person places, the per-person ordered pass sees at most one row
    per calendar day.  Orders on the same day are intervals of 0 days; each
    day after the first adds one interval to the day before.  The mean needs
    no ordering at all: a person's intervals add up to the days between the
    first and last purchase.
    """
    days = (
        person_orders(_dated(current), customers)
        .groupBy("customer_unique_id", F.to_date("order_purchase_timestamp").alias("day"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_person = days.groupBy("customer_unique_id").agg(
        (F.sum("n") - 1).alias("intervals"),
        F.datediff(F.max("day"), F.min("day")).alias("span"),
    ).where(F.col("intervals") > 0)
    step = Window.partitionBy("customer_unique_id").orderBy("day")
    stepped = days.withColumn("gap", F.datediff("day", F.lag("day").over(step)))
    gaps = stepped.where(F.col("n") > 1).select(
        "customer_unique_id", F.lit(0).alias("gap"), (F.col("n") - 1).alias("n")
    ).unionByName(stepped.where(F.col("gap").isNotNull()).select("customer_unique_id", "gap", F.lit(1).alias("n")))
    states = party_state(customers, "customer_unique_id", "customer_zip_code_prefix", geolocation).select(
        "customer_unique_id", F.coalesce("state", F.lit(UNKNOWN)).alias("state")
    )

    def located(rows: DataFrame) -> DataFrame:
        return rows.join(states, "customer_unique_id", "left").withColumn(
            "state", F.coalesce("state", F.lit(UNKNOWN))
        )

    counts = located(gaps).groupBy("state", "gap").agg(F.sum("n").alias("n"))
    medians = medians_of_counts(counts, "state", "gap")
    totals = located(per_person).groupBy("state").agg(
        F.count(F.lit(1)).alias("repeat_buyers"),
        F.sum("intervals").alias("intervals"),
        F.sum("span").alias("days"),
    )
    return totals.join(medians, "state").select(
        "state",
        F.col("repeat_buyers").cast("bigint"),
        F.col("intervals").cast("bigint"),
        F.col("median").alias("median_days"),
        round_ratio("days", "intervals", 4).alias("mean_days"),
    )
