"""Staging: raw inputs as typed tables, every row kept.

Staging copies values unchanged, with one exception: zip prefixes that lost
their leading zeros (``1007``) are padded back to five digits, so they still
match the location table.  Repeated rows, repeated ids and orphans all stay;
later steps decide what they mean.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermart.functions.normalize import pad_zip
from ordermart.schemas import STAGING_TABLES, raw_schema
from ordermart.sources.raw import bind_by_name, input_path, read_csv_inferred, read_input

_ZIP_COLUMNS = {
    "customers": "customer_zip_code_prefix",
    "geolocation": "geolocation_zip_code_prefix",
    "sellers": "seller_zip_code_prefix",
}


def stage(raw: DataFrame, name: str) -> DataFrame:
    """Typed raw rows of input ``name`` -> staging rows."""
    zip_column = _ZIP_COLUMNS.get(name)
    if zip_column:
        return raw.withColumn(zip_column, pad_zip(zip_column))
    return raw


def staged_input(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read and stage one input without writing it."""
    return stage(read_input(spark, root, name, fmt), name)


def staged_inputs(spark: SparkSession, root: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    """All seven warehouse inputs, staged, keyed by input name."""
    return {name: staged_input(spark, root, name, fmt) for name in STAGING_TABLES}


def staged_inferred_csv(spark: SparkSession, csv_root: str, name: str) -> DataFrame:
    """Stage one input from ``<csv_root>/<name>.csv`` with column types inferred
    from the data, then cast to the declared types by column name.

    Inference reads the whole file once more before loading it, so declared
    schemas stay the fast path; this path serves extracts that arrive without
    one.  A zip that inference takes for a number has lost its leading zeros;
    staging pads it back.
    """
    raw = read_csv_inferred(spark, input_path(csv_root, name, "csv"))
    return stage(bind_by_name(raw, raw_schema(name)), name)
