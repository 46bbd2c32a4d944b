"""Analytics, quality and current-order jobs against their reference SQL at sf0.01."""

from __future__ import annotations

import pytest

from ordermart.jobs import analytics
from ordermart.plans.sql import sql_text
from tests.oracle import assert_same_rows

UNORDERED = [
    "orders_current_state_upsert",
    "monthly_revenue_by_state",
    "category_revenue_by_year_pivot",
    "late_delivery_rate_by_state",
    "seller_shipping_limit_breaches",
    "order_payment_reconciliation",
    "installment_distribution",
    "repeat_purchase_rate",
    "customer_lifetime_value",
    "rfm_segments",
    "monthly_cohort_retention",
    "basket_size_distribution",
    "category_pair_cooccurrence",
    "seller_customer_distance",
    "nearest_seller_distance",
    "freight_share_by_category",
    "seller_rank_within_state",
    "top_products_per_category",
    "order_status_funnel",
    "purchase_weekday_hour_matrix",
    "price_outliers_by_category",
    "customer_state_mismatch",
    "referential_orphans_report",
    "quarantine_invalid_rows",
    "seller_late_delivery_share",
    "state_pair_freight_per_kg",
    "category_monthly_growth",
    "split_payment_orders",
    "delivery_estimate_accuracy_by_month",
    "seller_activity_by_month",
    "category_basket_attach_rate",
    "customer_repeat_interval",
    "order_mart",
    "seller_scorecard",
    "installment_cash_flow",
    "sales_cube",
    "open_order_backlog_by_day",
    "customer_address_history",
    "product_abc_classes",
]

ORDERED = ["cumulative_monthly_revenue", "late_delivery_satisfaction"]


@pytest.mark.parametrize("name", UNORDERED)
def test_matches_reference(spark, sf001, name):
    assert_same_rows(getattr(analytics, name)(spark, sf001), sf001, sql_text(name))


@pytest.mark.parametrize("name", ORDERED)
def test_ordered_matches_reference(spark, sf001, name):
    assert_same_rows(getattr(analytics, name)(spark, sf001), sf001, sql_text(name), ordered=True)


@pytest.mark.parametrize("name", UNORDERED + ORDERED)
def test_odd_rows_match_reference(spark, odd, name):
    assert_same_rows(getattr(analytics, name)(spark, odd), odd, sql_text(name), ordered=name in ORDERED)
