"""Jobs over the cleaned order data: current orders, business analytics,
approximate answers and data quality.

Each job reads the raw inputs of ``source_dir`` through staging (typed,
zips padded) and returns a lazy DataFrame; only the upsert and the quarantine
write tables, under the session's warehouse folder.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from ordermart.plans import analytics as A
from ordermart.plans import approximate, assortment, dashboards, periods, promises, quality
from ordermart.plans.history import address_history
from ordermart.plans.orders import CurrentOrdersTable, current_orders
from ordermart.plans.profile import column_profile
from ordermart.plans.warehouse import Warehouse
from ordermart.schemas import STAGING_TABLES
from ordermart.sources.raw import input_path, inputs_fingerprint
from ordermart.sources.staging import staged_input
from ordermart.sources.tables import TableStore


class Inputs:
    """Lazily staged raw inputs of one folder."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = staged_input(self.spark, self.source_dir, name)
        return self._cache[name]

    @property
    def current(self) -> DataFrame:
        return current_orders(self["customer_orders"])


def orders_current_state_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the whole order feed into ``orders_current`` (one current row per
    order) and return the table.  Rerunning on the same files stores nothing."""
    wh = Warehouse.for_source(spark, source_dir)
    table = CurrentOrdersTable(spark, wh.root)
    table.merge(staged_input(spark, source_dir, "customer_orders"), inputs_fingerprint(spark, source_dir, ("customer_orders",)))
    return table.read()


def monthly_revenue_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Item revenue and item count per customer state and purchase month."""
    i = Inputs(spark, source_dir)
    return A.monthly_revenue_by_state(i.current, i["order_items"], i["customers"], i["geolocation"])


def category_revenue_by_year_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Item revenue per product category, one column per purchase year."""
    i = Inputs(spark, source_dir)
    return A.category_revenue_by_year_pivot(i.current, i["order_items"], i["products"])


def late_delivery_rate_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of delivered orders that arrived after their estimate, per state."""
    i = Inputs(spark, source_dir)
    return A.late_delivery_rate_by_state(i.current, i["customers"], i["geolocation"])


def seller_shipping_limit_breaches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per seller: items handed to the carrier after the shipping limit."""
    i = Inputs(spark, source_dir)
    return A.seller_shipping_limit_breaches(i.current, i["order_items"])


def order_payment_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose payments differ from their items' price plus freight."""
    i = Inputs(spark, source_dir)
    return A.order_payment_reconciliation(i["customer_orders"], i["order_items"], i["payments"])


def installment_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distribution of instalment counts per normalised payment type."""
    return A.installment_distribution(Inputs(spark, source_dir)["payments"])


def repeat_purchase_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of persons who placed more than one order."""
    i = Inputs(spark, source_dir)
    return A.repeat_purchase_rate(i["customer_orders"], i["customers"])


def customer_lifetime_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per person: orders, item revenue, first and last purchase."""
    i = Inputs(spark, source_dir)
    return A.customer_lifetime_value(i.current, i["order_items"], i["customers"])


def rfm_segments(spark: SparkSession, source_dir: str, as_of: str | None = None) -> DataFrame:
    """Recency, frequency and monetary scores per person.  Without ``as_of``
    the reference date is the day after the latest purchase."""
    i = Inputs(spark, source_dir)
    clv = A.customer_lifetime_value(i.current, i["order_items"], i["customers"])
    return A.rfm_segments(clv, as_of if as_of is not None else A.default_as_of(i.current))


def monthly_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each first-purchase cohort ordering again in later months."""
    i = Inputs(spark, source_dir)
    return A.monthly_cohort_retention(i.current, i["customers"])


def basket_size_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many orders have each number of items."""
    i = Inputs(spark, source_dir)
    return A.basket_size_distribution(i["customer_orders"], i["order_items"])


def category_pair_cooccurrence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of categories bought together, with the orders containing both."""
    i = Inputs(spark, source_dir)
    return A.category_pair_cooccurrence(i["order_items"], i["products"])


def seller_customer_distance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean great-circle seller-to-customer distance per pair of states."""
    i = Inputs(spark, source_dir)
    return A.seller_customer_distance(i.current, i["order_items"], i["customers"], i["sellers"], i["geolocation"])


def nearest_seller_distance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer state: how far items travelled, and how far the nearest seller of the same product is."""
    i = Inputs(spark, source_dir)
    return A.nearest_seller_distance(i.current, i["order_items"], i["customers"], i["sellers"], i["geolocation"])


def freight_share_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Freight as a share of what buyers paid, per category."""
    i = Inputs(spark, source_dir)
    return A.freight_share_by_category(i["order_items"], i["products"])


def cumulative_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly item revenue with a running total inside each year."""
    i = Inputs(spark, source_dir)
    return A.cumulative_monthly_revenue(i.current, i["order_items"])


def seller_rank_within_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dense rank of sellers by item revenue within their location state."""
    i = Inputs(spark, source_dir)
    return A.seller_rank_within_state(i["customer_orders"], i["order_items"], i["sellers"], i["geolocation"])


def top_products_per_category(spark: SparkSession, source_dir: str, k: int = 3) -> DataFrame:
    """The k best-selling products by revenue in each category."""
    i = Inputs(spark, source_dir)
    return A.top_products_per_category(i["order_items"], i["products"], k)


def order_status_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number and share of orders in each current status."""
    return A.order_status_funnel(Inputs(spark, source_dir).current)


def purchase_weekday_hour_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order counts by weekday (1 = Sunday) and hour of purchase."""
    return A.purchase_weekday_hour_matrix(Inputs(spark, source_dir).current)


def price_outliers_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Items priced above three times their category's median price."""
    i = Inputs(spark, source_dir)
    return A.price_outliers_by_category(i["order_items"], i["products"])


def approx_distinct_buyers_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct buyers per customer state (HyperLogLog++)."""
    i = Inputs(spark, source_dir)
    return approximate.approx_distinct_buyers_by_state(i.current, i["customers"], i["geolocation"])


def approx_delivery_days_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of delivery days per state."""
    i = Inputs(spark, source_dir)
    return approximate.approx_delivery_days_quantiles(A.delivery_days(i.current, i["customers"], i["geolocation"]))


def approx_heavy_hitter_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products holding a large share of item rows."""
    return approximate.heavy_hitter_products(Inputs(spark, source_dir)["order_items"])


def city_name_canonicalization(spark: SparkSession, source_dir: str) -> DataFrame:
    """One canonical city spelling per zip."""
    return quality.city_name_canonicalization(Inputs(spark, source_dir)["geolocation"])


def customer_state_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers whose own state disagrees with their zip's location state."""
    i = Inputs(spark, source_dir)
    return quality.customer_state_mismatch(i["customers"], i["geolocation"])


def referential_orphans_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """References between the raw inputs that point at nothing."""
    i = Inputs(spark, source_dir)
    return quality.referential_orphans(
        i["customer_orders"], i["order_items"], i["payments"], i["customers"], i["products"], i["sellers"]
    )


def quarantine_invalid_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check staged rows against the validation rules, write failing rows to
    the ``quarantine`` table and rows passing all rules to ``validated/``,
    and return the failures per rule."""
    i = Inputs(spark, source_dir)
    rules = quality.validation_rules()
    staged = {name: i[name] for name in STAGING_TABLES}
    wh = Warehouse.for_source(spark, source_dir)
    wh.staging.overwrite(quality.quarantined_rows(staged, rules), "quarantine")
    for name in {r.source for r in rules}:
        wh.staging.overwrite(quality.passing_rows(staged[name], name, rules), f"validated/{STAGING_TABLES[name]}")
    return quality.rule_counts(staged, rules)


def seller_late_delivery_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per seller: share of delivered items that arrived late, and mean days late."""
    i = Inputs(spark, source_dir)
    return A.seller_late_delivery_share(i.current, i["order_items"])


def state_pair_freight_per_kg(spark: SparkSession, source_dir: str) -> DataFrame:
    """Freight per kilogram per (seller state, customer state) route."""
    i = Inputs(spark, source_dir)
    return A.state_pair_freight_per_kg(
        i.current, i["order_items"], i["customers"], i["sellers"], i["products"], i["geolocation"]
    )


def category_monthly_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month-over-month item revenue growth per product category."""
    i = Inputs(spark, source_dir)
    return A.category_monthly_growth(i.current, i["order_items"], i["products"])


def split_payment_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders paid with several payment types and how their value splits."""
    i = Inputs(spark, source_dir)
    return A.split_payment_orders(i["payments"])


def delivery_estimate_accuracy_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per purchase month: share of delivered orders on time and mean days early."""
    i = Inputs(spark, source_dir)
    return A.delivery_estimate_accuracy_by_month(i.current)


def seller_activity_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month: active, first-time and lapsed sellers."""
    i = Inputs(spark, source_dir)
    return A.seller_activity_by_month(i.current, i["order_items"])


def category_basket_attach_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of orders with category a that also contain category b."""
    i = Inputs(spark, source_dir)
    return A.category_basket_attach_rate(i["order_items"], i["products"])


def customer_repeat_interval(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer state: median and mean days between a person's consecutive orders."""
    i = Inputs(spark, source_dir)
    return A.customer_repeat_interval(i.current, i["customers"], i["geolocation"])


def order_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and return ``order_mart``: one wide row per order for dashboards and models."""
    i = Inputs(spark, source_dir)
    rows = dashboards.order_mart(
        i.current, i["order_items"], i["products"], i["payments"], i["customers"], i["geolocation"], i["order_reviews"]
    )
    return TableStore(spark, Warehouse.for_source(spark, source_dir).root).overwrite(rows, "order_mart")


def late_delivery_satisfaction(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review scores by how many days late the delivery was."""
    i = Inputs(spark, source_dir)
    return dashboards.late_delivery_satisfaction(i.current, i["order_reviews"])


def seller_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales, cancellations, late deliveries and review scores per seller."""
    i = Inputs(spark, source_dir)
    return dashboards.seller_scorecard(i.current, i["order_items"], i["order_reviews"])


def installment_cash_flow(spark: SparkSession, source_dir: str) -> DataFrame:
    """Money falling due per month and payment type."""
    i = Inputs(spark, source_dir)
    return dashboards.installment_cash_flow(i.current, i["payments"])


def sales_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales totals for all combinations of year, customer state and category."""
    i = Inputs(spark, source_dir)
    return dashboards.sales_cube(i.current, i["order_items"], i["products"], i["customers"], i["geolocation"])


def open_order_backlog_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders placed, delivered and still open on each calendar day."""
    return dashboards.open_order_backlog_by_day(Inputs(spark, source_dir).current)


def customer_address_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each person lived over time, from the zips of their orders."""
    i = Inputs(spark, source_dir)
    return address_history(i.current, i["customers"])


def product_abc_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products by revenue rank, in classes A (80% of revenue), B (to 95%) and C."""
    i = Inputs(spark, source_dir)
    return assortment.product_abc_classes(i.current, i["order_items"])


def product_bundles(spark: SparkSession, source_dir: str, min_orders: int = 3) -> DataFrame:
    """Sets of products, of any size, that several orders contain."""
    return assortment.product_bundles(Inputs(spark, source_dir)["order_items"], min_orders)


def input_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every column of the seven inputs as delivered: gaps, repeats and extremes."""
    return reduce(DataFrame.unionByName, [
        column_profile(spark.read.parquet(input_path(source_dir, name)), name) for name in STAGING_TABLES
    ])


def buyers_and_delivery_any_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct buyers and delivery days for every span of months, from stored monthly summaries."""
    i = Inputs(spark, source_dir)
    summaries = periods.monthly_summaries(i.current, i["customers"], i["geolocation"])
    stored = TableStore(spark, Warehouse.for_source(spark, source_dir).root).overwrite(summaries, "monthly_buyer_summaries")
    return periods.any_period(stored)


def delivery_date_promise(spark: SparkSession, source_dir: str) -> DataFrame:
    """A delivery date for each order, judged at its purchase, that 95 in 100 orders keep."""
    i = Inputs(spark, source_dir)
    return promises.delivery_date_promise(i.current, i["customers"], i["geolocation"])
