"""Read raw input files with a declared schema bound by column name.

Inputs may be Parquet (the default), CSV with a header row, JSON or ORC.  CSV
is read as text and then cast, because a declared CSV schema binds columns by
position and the real files' column order is not fixed.  ``try_cast`` turns a
malformed value into NULL instead of failing the load; the quarantine job
reports such rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermart.schemas import HEADER_ALIASES, raw_schema

_EXTENSIONS = {"parquet": "parquet", "csv": "csv", "json": "json", "orc": "orc"}


def input_path(root: str, name: str, fmt: str = "parquet") -> str:
    return f"{root.rstrip('/')}/{name}.{_EXTENSIONS.get(fmt, fmt)}"


def bind_by_name(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the declared columns by (case-insensitive) name and cast them.

    A column may also arrive under one of its known alternative headers.
    """
    available = {c.lower(): c for c in df.columns}
    selected = []
    for field in schema.fields:
        candidates = (field.name,) + HEADER_ALIASES.get(field.name, ())
        source = next((available[c.lower()] for c in candidates if c.lower() in available), None)
        if source is None:
            raise ValueError(f"input has no column {field.name!r}; columns are {df.columns}")
        column = F.col(f"`{source}`")
        if df.schema[source].dataType != field.dataType:
            column = column.try_cast(field.dataType)
        selected.append(column.alias(field.name))
    return df.select(*selected)


def read_input(
    spark: SparkSession,
    root: str,
    name: str,
    fmt: str = "parquet",
    path: str | None = None,
) -> DataFrame:
    """Load one raw input (``customers``, ``customer_orders``, ...) as typed columns."""
    location = path or input_path(root, name, fmt)
    if fmt == "csv":
        # Quotes are doubled inside quoted fields, which may span lines; an empty field is NULL.
        df = spark.read.options(header=True, multiLine=True, escape='"').csv(location)
        df = df.select(*[F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) for c in df.columns])
    else:
        df = spark.read.format(fmt).load(location)
    return bind_by_name(df, raw_schema(name))


def inputs_fingerprint(spark: SparkSession, root: str, names: tuple[str, ...], fmt: str = "parquet") -> str:
    """A short text that changes when a file of the inputs is added, removed or rewritten.

    Only names, sizes and times of files are read.
    """
    files = spark.read.format("binaryFile").load([input_path(root, name, fmt) for name in names])
    digest = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    found = files.agg(F.count("*").alias("files"), F.sum(digest).alias("digest")).first()
    return f"{found['files']}:{found['digest']}"


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Header row gives names, data gives types; an empty field is NULL."""
    return spark.read.option("header", True).option("inferSchema", True).csv(path)
