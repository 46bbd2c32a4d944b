"""Data-quality jobs: validation rules with a quarantine, orphan references,
state disagreements and canonical city spellings."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions.geo import valid_point
from ordermart.functions.normalize import UNKNOWN, city_normal_form
from ordermart.plans.lookups import location_per_zip


@dataclass(frozen=True)
class Rule:
    """A validation rule: rows of ``source`` for which ``failing`` is true fail it."""

    name: str
    source: str
    table: str
    failing: Column


def _bad_zip(c: str) -> Column:
    return F.col(c).isNull() | ~F.col(c).rlike("^[0-9]{5}$")


def validation_rules() -> list[Rule]:
    """The seven rules checked on staged rows (zips already padded)."""
    purchase = F.col("order_purchase_timestamp")
    delivered = F.col("order_delivered_customer_date")
    return [
        Rule("missing_purchase_time", "customer_orders", "staging_orders", purchase.isNull()),
        Rule(
            "delivered_before_purchase",
            "customer_orders",
            "staging_orders",
            purchase.isNotNull() & delivered.isNotNull() & (delivered < purchase),
        ),
        Rule("bad_price", "order_items", "staging_order_items", F.col("price").isNull() | (F.col("price") < 0)),
        Rule(
            "bad_payment_value",
            "payments",
            "staging_payments",
            F.col("payment_value").isNull() | (F.col("payment_value") < 0),
        ),
        Rule(
            "bad_coordinates",
            "geolocation",
            "staging_geolocations",
            ~valid_point("geolocation_lat", "geolocation_lng"),
        ),
        Rule("bad_customer_zip", "customers", "staging_customers", _bad_zip("customer_zip_code_prefix")),
        Rule("bad_seller_zip", "sellers", "staging_sellers", _bad_zip("seller_zip_code_prefix")),
    ]


def rule_counts(staged: dict[str, DataFrame], rules: list[Rule]) -> DataFrame:
    """One row per rule with the number of rows failing it (zero included).

    All rules on one table are counted in a single pass over it.
    """
    parts = []
    by_source: dict[str, list[Rule]] = {}
    for rule in rules:
        by_source.setdefault(rule.source, []).append(rule)
    for source, group in by_source.items():
        counted = staged[source].agg(*[F.count_if(r.failing).alias(r.name) for r in group])
        stack = ", ".join(f"'{r.table}', '{r.name}', `{r.name}`" for r in group)
        parts.append(
            counted.selectExpr(f"stack({len(group)}, {stack}) AS (source_table, rule, failed_rows)")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("source_table", "rule", F.col("failed_rows").cast("bigint"))


def quarantined_rows(staged: dict[str, DataFrame], rules: list[Rule]) -> DataFrame:
    """Every failing row with its rule; the row itself is kept as JSON text."""
    parts = [
        staged[r.source].where(F.coalesce(r.failing, F.lit(False))).select(
            F.lit(r.table).alias("source_table"),
            F.lit(r.name).alias("rule"),
            F.to_json(F.struct(*staged[r.source].columns)).alias("record"),
        )
        for r in rules
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def passing_rows(df: DataFrame, source: str, rules: list[Rule]) -> DataFrame:
    """Rows of ``source`` that fail none of its rules, unchanged."""
    failing = [F.coalesce(r.failing, F.lit(False)) for r in rules if r.source == source]
    if not failing:
        return df
    any_failing = failing[0]
    for f in failing[1:]:
        any_failing = any_failing | f
    return df.where(~any_failing)


def referential_orphans(
    orders: DataFrame, items: DataFrame, payments: DataFrame, customers: DataFrame, products: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Rows and distinct ids of five references that point at nothing."""
    relations = (
        ("items_to_orders", items, "order_id", orders, "order_id"),
        ("items_to_products", items, "product_id", products, "product_id"),
        ("items_to_sellers", items, "seller_id", sellers, "seller_id"),
        ("payments_to_orders", payments, "order_id", orders, "order_id"),
        ("orders_to_customers", orders, "customer_id", customers, "customer_id"),
    )
    parts = []
    for name, src, col, target, target_col in relations:
        ids = target.select(F.col(target_col).alias("__id")).distinct()
        refs = src.select(F.col(col).alias("__id")).where(F.col("__id").isNotNull())
        # Count per referenced id first, so the anti join moves one row per id.
        per_id = refs.groupBy("__id").agg(F.count(F.lit(1)).alias("n"))
        orphans = per_id.join(ids, "__id", "left_anti")
        parts.append(
            orphans.agg(
                F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("orphan_rows"),
                F.count(F.lit(1)).cast("bigint").alias("orphan_ids"),
            ).select(F.lit(name).alias("relation"), "orphan_rows", "orphan_ids")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def customer_state_mismatch(customers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Distinct customer rows whose state disagrees with their zip's location state."""
    locations = location_per_zip(geolocation).where(F.col("state") != UNKNOWN).select(
        F.col("zip_code_prefix").alias("customer_zip_code_prefix"), F.col("state").alias("location_state")
    )
    rows = customers.distinct().where(F.col("customer_state").isNotNull()).join(
        locations, "customer_zip_code_prefix"
    )
    cs = F.upper(F.trim("customer_state"))
    ls = F.upper(F.trim("location_state"))
    return (
        rows.select(cs.alias("customer_state"), ls.alias("location_state"))
        .where(F.col("customer_state") != F.col("location_state"))
        .groupBy("customer_state", "location_state")
        .agg(F.count(F.lit(1)).cast("bigint").alias("customers"))
    )


def city_name_canonicalization(geolocation: DataFrame) -> DataFrame:
    """Per zip: the most frequent normalised city spelling, and its variants.

    Rows are counted per (zip, spelling) first; only the distinct spellings
    pass through the Python normaliser.
    """
    spellings = (
        geolocation.where(F.col("geolocation_city").isNotNull())
        .groupBy(F.col("geolocation_zip_code_prefix").alias("zip_code_prefix"), F.col("geolocation_city").alias("city"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    forms = spellings.select("city").distinct().withColumn("form", city_normal_form("city"))
    per_form = spellings.join(forms, "city").groupBy("zip_code_prefix", "form").agg(F.sum("n").alias("n"))
    best = per_form.groupBy("zip_code_prefix").agg(
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("form").alias("form"))).alias("b")
    )
    summary = spellings.groupBy("zip_code_prefix").agg(
        F.count(F.lit(1)).cast("bigint").alias("variants"), F.sum("n").cast("bigint").alias("rows")
    )
    return best.join(summary, "zip_code_prefix").select(
        "zip_code_prefix", F.col("b.form").alias("canonical_city"), "variants", "rows"
    )


def same_rows_report(expected: dict[str, DataFrame], actual: dict[str, DataFrame]) -> DataFrame:
    """Per table name: rows on each side and rows found on one side only,
    comparing the two sides as multisets of whole rows (NULL equals NULL).

    Both sides are tagged and grouped by every column in one shuffle; a
    repeated row counts as often as it occurs.
    """
    parts = []
    for name, left in expected.items():
        right = actual[name].select(*left.columns)
        tagged = left.withColumn("__l", F.lit(1)).withColumn("__r", F.lit(0)).unionByName(
            right.withColumn("__l", F.lit(0)).withColumn("__r", F.lit(1))
        )
        per_row = tagged.groupBy(*left.columns).agg(F.sum("__l").alias("l"), F.sum("__r").alias("r"))
        parts.append(
            per_row.agg(
                F.coalesce(F.sum("l"), F.lit(0)).cast("bigint").alias("expected_rows"),
                F.coalesce(F.sum("r"), F.lit(0)).cast("bigint").alias("actual_rows"),
                F.coalesce(F.sum(F.greatest(F.col("l") - F.col("r"), F.lit(0))), F.lit(0)).cast("bigint").alias("only_expected"),
                F.coalesce(F.sum(F.greatest(F.col("r") - F.col("l"), F.lit(0))), F.lit(0)).cast("bigint").alias("only_actual"),
            ).select(F.lit(name).alias("table_name"), "*")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
