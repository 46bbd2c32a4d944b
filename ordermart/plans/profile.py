"""Profile of a table's columns: gaps, repeated values and extremes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType, StructField, TimestampNTZType, TimestampType


def _known(field: StructField) -> Column:
    """The column's value; NaN counts as missing, and -0.0 as 0.0."""
    value = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (DoubleType, FloatType)):
        return F.when(~F.isnan(value), value + F.lit(0.0))
    return value


def column_profile(table: DataFrame, name: str) -> DataFrame:
    """One row per column of ``table``: rows, NULLs, distinct values, the rows that
    hold the most frequent one, and the range of numbers, times or text lengths.

    Distinct values are exact.  A value that many rows share is counted where they are read,
    before it moves.
    """
    fields = table.schema.fields
    extremes = []
    for field in fields:
        value, kind = _known(field), field.dataType
        number = value.cast("double") if isinstance(kind, NumericType) else F.lit(None).cast("double")
        time = value.cast("timestamp_ntz") if isinstance(kind, (TimestampType, TimestampNTZType)) else F.lit(None).cast("timestamp_ntz")
        length = F.length(value) if isinstance(kind, StringType) else F.lit(None).cast("int")
        extremes.append(F.struct(
            F.lit(field.name).alias("column_name"),
            F.min(number).alias("min_number"), F.max(number).alias("max_number"),
            F.min(time).alias("min_time"), F.max(time).alias("max_time"),
            F.min(length).alias("min_length"), F.max(length).alias("max_length"),
        ))
    ranges = table.agg(F.count("*").alias("row_count"), F.array(*extremes).alias("columns")).select("row_count", F.inline("columns"))

    values = F.array(*[F.struct(F.lit(f.name).alias("column_name"), _known(f).cast("string").alias("value")) for f in fields])
    counted = table.select(F.inline(values)).groupBy("column_name", "value").agg(F.count("*").alias("n"))
    held = F.when(F.col("value").isNotNull(), F.col("n"))
    counts = counted.groupBy("column_name").agg(
        F.count("value").alias("distinct_count"), F.sum(held).alias("held"), F.max(held).alias("top_count")
    )
    zero = F.lit(0).cast("long")
    return ranges.join(counts, "column_name", "left").select(
        F.lit(name).alias("table_name"), "column_name", "row_count",
        (F.col("row_count") - F.coalesce("held", zero)).alias("null_count"),
        F.coalesce("distinct_count", zero).alias("distinct_count"), F.coalesce("top_count", zero).alias("top_count"),
        "min_number", "max_number", "min_time", "max_time", "min_length", "max_length",
    )
