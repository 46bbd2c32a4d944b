"""Build and publish the star schema.

Layout under one warehouse folder (one per input folder):

* ``staging/<staging table>`` -- the seven staged inputs, replaced on each load;
* ``runs/<run id>/<table>`` -- the dimensions and facts of one build;
* ``_published`` -- the commit log; the newest entry names the current run.

A build writes its six dimensions, checks that every surrogate key is present
and unique, builds the facts from the *written* dimensions (so fact keys
resolve to the rows published beside them), writes them, and only then
publishes.  A build that stops part-way leaves an unpublished run folder that
readers never look at; rerunning starts a fresh run and publishes a complete,
consistent set.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.config import source_namespace, warehouse_dir
from ordermart.functions.keys import next_key_offset
from ordermart.operators.concurrent import run_concurrently
from ordermart.plans.dimensions import build_dimension, dimension_specs, one_location_per_zip
from ordermart.plans.facts import one_row_per_zip, payments_fact, sales_fact
from ordermart.schemas import STAGING_TABLES
from ordermart.sources.staging import staged_input
from ordermart.sources.tables import RunLog, TableStore, merge_columns, new_run_id

DIMENSION_ORDER = (
    "dim_customers", "dim_geolocation", "dim_products", "dim_sellers", "dim_orders", "dim_dates",
)
FACT_ORDER = ("fact_sales", "fact_payments")

KEY_COLUMNS = {
    "dim_customers": "customer_key",
    "dim_geolocation": "geolocation_key",
    "dim_products": "product_key",
    "dim_sellers": "seller_key",
    "dim_orders": "order_key",
    "dim_dates": "date_key",
    "fact_payments": "payment_key",
}

# Foreign keys of the sales fact and the dimension each one resolves in.
SALES_FOREIGN_KEYS = (
    ("order_key", "dim_orders", "order_key"),
    ("customer_key", "dim_customers", "customer_key"),
    ("product_key", "dim_products", "product_key"),
    ("seller_key", "dim_sellers", "seller_key"),
    ("geolocation_key", "dim_geolocation", "geolocation_key"),
    ("order_date_key", "dim_dates", "date_key"),
)


class DuplicateKeyError(RuntimeError):
    """A surrogate key is NULL or repeats; the build is not published."""


@dataclass
class BuildResult:
    run_id: str
    counts: dict[str, int] = field(default_factory=dict)


def key_violations(df: DataFrame, key: str) -> int:
    """1 when some key is NULL or occurs more than once, else 0 (one pass).

    Surrogate keys are dense, so each is one bit of a bitmap and only the bitmaps move.
    """
    bits = F.bitmap_construct_agg(F.bitmap_bit_position(F.col(key)))
    ranges = df.groupBy(F.bitmap_bucket_number(F.col(key)).alias("range"))
    bad = ranges.agg(F.count("*").alias("rows"), F.bitmap_count(bits).alias("keys")).where("rows <> keys")
    return bad.limit(1).count()


def staging_counts(staging: TableStore) -> dict[str, int]:
    return {table: staging.read(table).count() for table in STAGING_TABLES.values()}


class Warehouse:
    """The star schema derived from one input folder."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.staging = TableStore(spark, f"{self.root}/staging", fmt)
        self.log = RunLog(spark, self.root)

    @classmethod
    def for_source(cls, spark: SparkSession, source_dir: str) -> "Warehouse":
        return cls(spark, f"{warehouse_dir(spark)}/{source_namespace(source_dir)}")

    # -- staging -------------------------------------------------------------
    def stage(self, source_dir: str, fmt: str = "parquet", names: tuple[str, ...] | None = None) -> dict[str, int]:
        """Load raw inputs into their staging tables, replacing earlier contents."""
        def load(name: str):
            return lambda: self.staging.overwrite_counted(
                staged_input(self.spark, source_dir, name, fmt), STAGING_TABLES[name]
            )

        return run_concurrently({STAGING_TABLES[n]: load(n) for n in names or tuple(STAGING_TABLES)})

    def staged(self, name: str) -> DataFrame:
        return self.staging.read(STAGING_TABLES[name])

    # -- build ---------------------------------------------------------------
    def build(
        self,
        as_of: _dt.date | str | None = None,
        zip_grain: bool = False,
        staged: dict[str, DataFrame] | None = None,
        note: str = "",
    ) -> BuildResult:
        """Build all dimensions and facts into a new run and publish it with ``note``."""
        inputs = staged or {name: self.staged(name) for name in STAGING_TABLES}
        run_id = new_run_id()
        store = self.log.store(run_id)
        specs = dimension_specs()

        def write_dimension(name: str):
            frame = build_dimension(inputs[specs[name].source], specs[name], as_of)
            return lambda: store.overwrite_counted(frame, name)

        counts: dict[str, int] = run_concurrently({n: write_dimension(n) for n in DIMENSION_ORDER})
        dims = {name: store.read(name) for name in DIMENSION_ORDER}
        violations = run_concurrently(
            {n: (lambda n=n: key_violations(dims[n], KEY_COLUMNS[n])) for n in DIMENSION_ORDER}
        )
        for name, bad in violations.items():
            if bad:
                raise DuplicateKeyError(f"{name}.{KEY_COLUMNS[name]} is NULL or repeats")
        orders, items = inputs["customer_orders"], inputs["order_items"]
        facts = {
            "fact_sales": sales_fact(orders, items, dims, dims["dim_geolocation"]),
            "fact_payments": payments_fact(inputs["payments"], orders, dims["dim_dates"]),
        }

        def write_fact(name: str, df: DataFrame):
            stored = self._with_earlier_columns(df, name)
            return lambda: store.overwrite_counted(stored, name)

        counts.update(run_concurrently({n: write_fact(n, df) for n, df in facts.items()}))
        if zip_grain:
            counts["fact_sales_zip"] = self._write_zip_grain(store)
        if key_violations(store.read("fact_payments"), "payment_key"):
            raise DuplicateKeyError("fact_payments.payment_key is NULL or repeats")
        self.log.publish(run_id, counts, note=note)
        return BuildResult(run_id, counts)

    def build_dimension(self, name: str, inputs: dict[str, DataFrame], as_of: _dt.date | str, note: str = "") -> str:
        """Build one dimension alone and publish it as a run of its own; returns the run."""
        run_id = new_run_id()
        self._publish_checked(run_id, {name: self._write_dimension(run_id, name, inputs, as_of)}, note)
        return run_id

    def build_payments(self, inputs: dict[str, DataFrame], as_of: _dt.date | str, note: str = "") -> str:
        """Build the payments fact with the one dimension that it refers to; returns their run."""
        run_id = new_run_id()
        counts = {"dim_dates": self._write_dimension(run_id, "dim_dates", inputs, as_of)}
        store = self.log.store(run_id)
        fact = payments_fact(inputs["payments"], inputs["customer_orders"], store.read("dim_dates"))
        counts["fact_payments"] = store.overwrite_counted(self._with_earlier_columns(fact, "fact_payments"), "fact_payments")
        self._publish_checked(run_id, counts, note)
        return run_id

    def _write_dimension(self, run_id: str, name: str, inputs: dict[str, DataFrame], as_of: _dt.date | str) -> int:
        spec = dimension_specs()[name]
        return self.log.store(run_id).overwrite_counted(build_dimension(inputs[spec.source], spec, as_of), name)

    def _publish_checked(self, run_id: str, counts: dict[str, int], note: str) -> None:
        for name in counts:
            if key_violations(self.log.store(run_id).read(name), KEY_COLUMNS[name]):
                raise DuplicateKeyError(f"{name}.{KEY_COLUMNS[name]} is NULL or repeats")
        self.log.publish(run_id, counts, note)

    def _with_earlier_columns(self, fact: DataFrame, name: str) -> DataFrame:
        """``fact`` with the columns of its last published version first."""
        earlier = self.log.latest_run(table=name)
        prior = self.log.store(earlier).schema_of(name) if earlier else None
        return merge_columns(fact, prior) if prior is not None else fact

    def _write_zip_grain(self, store: TableStore) -> int:
        fact = one_row_per_zip(store.read("fact_sales"), one_location_per_zip(store.read("dim_geolocation")))
        return store.overwrite_counted(self._with_earlier_columns(fact, "fact_sales_zip"), "fact_sales_zip")

    def add_zip_grain(self, run_id: str, note: str = "") -> int:
        """Add ``fact_sales_zip`` to a published run, from that run's own sales fact and locations."""
        count = self._write_zip_grain(self.log.store(run_id))
        self.log.publish(run_id, {"fact_sales_zip": count}, note)
        return count

    # -- reading -------------------------------------------------------------
    def current(self) -> TableStore:
        """The newest build of the whole warehouse."""
        run = self.log.latest_run(table="fact_sales")
        if run is None:
            raise RuntimeError(f"no published build under {self.root}")
        return self.log.store(run)

    def table(self, name: str) -> DataFrame:
        if name == "geolocation_one_per_zip":
            return one_location_per_zip(self.current().read("dim_geolocation"))
        return self.current().read(name)

    def register_views(self, names: tuple[str, ...] = DIMENSION_ORDER + FACT_ORDER) -> None:
        """Make the published tables queryable by name in SQL."""
        store = self.current()
        for name in names:
            if store.exists(name):
                store.register_view(name)

    def register_tables(self, database: str = "ordermart", names: tuple[str, ...] = DIMENSION_ORDER + FACT_ORDER) -> None:
        """Name the published tables in the session's catalog, as ``<database>.<table>``.

        Every session that shares the catalog finds them there without this
        library.  The catalog holds names only; dropping one deletes no file, and
        a table of that name whose files belong to the catalog is an error.
        """
        store, catalog = self.current(), self.spark.catalog
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{self.root}/catalog'")
        for name in names:
            table = f"{database}.{name}"
            if catalog.tableExists(table):
                if catalog.getTable(table).tableType != "EXTERNAL":
                    raise ValueError(f"{table} exists and is not a published table")
                self.spark.sql(f"DROP TABLE `{database}`.`{name}`")
            catalog.createTable(table, path=store.path(name), source=store.fmt)

    # -- incremental loads ---------------------------------------------------
    def extend_dimension(self, store: TableStore, name: str, staged: DataFrame, as_of=None) -> DataFrame:
        """Add rows of a new batch that the stored dimension lacks, with keys
        above every existing key; existing rows and keys are kept."""
        spec = dimension_specs()[name]
        existing = store.read(name) if store.exists(name) else None
        fresh = build_dimension(staged, spec, as_of)
        if existing is None:
            return store.overwrite(fresh, name)
        natural = [c for c in spec.order if c not in (spec.key, "effective_date", "end_date")]
        old = existing.select(*[F.col(c).alias(f"__old_{c}") for c in natural])
        match = [F.col(c).eqNullSafe(F.col(f"__old_{c}")) for c in natural]
        new_rows = fresh.join(old, match, "left_anti")
        offset = next_key_offset(existing, spec.key)
        new_rows = new_rows.withColumn(spec.key, F.monotonically_increasing_id() + F.lit(offset))
        new_rows.select(*spec.order).write.format(store.fmt).mode("append").options(**store.write_options).save(store.path(name))
        return store.read(name)


def integrity_report(wh: Warehouse) -> DataFrame:
    """Per keyed table: rows, distinct non-null keys and NULL keys."""
    store = wh.current()
    parts = []
    for table, key in KEY_COLUMNS.items():
        df = store.read(table)
        parts.append(
            df.agg(
                F.count(F.lit(1)).alias("row_count"),
                F.countDistinct(key).alias("distinct_keys"),
                F.count_if(F.col(key).isNull()).alias("null_keys"),
            ).select(
                F.lit(table).alias("table_name"),
                F.lit(key).alias("key_column"),
                F.col("row_count").cast("bigint"),
                F.col("distinct_keys").cast("bigint"),
                F.col("null_keys").cast("bigint"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def key_resolution_report(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Per foreign key of the sales fact: NULL rows and keys no dimension row has."""
    parts = []
    for column, dim_name, dim_key in SALES_FOREIGN_KEYS:
        keys = fact.groupBy(F.col(column).alias("k")).agg(F.count("*").alias("rows"))
        known = dims[dim_name].select(F.col(dim_key).alias("k"))
        unresolved = keys.where(F.col("k").isNotNull()).join(known, "k", "left_anti")
        parts.append(
            keys.agg(F.coalesce(F.sum(F.when(F.col("k").isNull(), F.col("rows"))), F.lit(0)).alias("n")).select(
                F.lit(column).alias("key_column"),
                F.lit(dim_name).alias("dimension"),
                F.col("n").cast("bigint").alias("null_rows"),
                unresolved.agg(F.coalesce(F.sum("rows"), F.lit(0))).scalar().cast("bigint").alias("unresolved_rows"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
