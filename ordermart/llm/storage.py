"""Tables and files that operators keep in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ordermart.config import CHECKPOINT_CONF, checkpoint_dir, warehouse_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """A path for this run alone, below the session's shared checkpoint folder, or its warehouse where none is set."""
    root = checkpoint_dir(spark) if spark.conf.get(CHECKPOINT_CONF, None) else warehouse_dir(spark)
    return f"{root}/llm/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to shared storage and read it from there, so later steps survive lost executors."""
    path = new_folder(df.sparkSession, name)
    # Small row groups, since a task holds one in memory while it writes.
    df.write.option("parquet.block.size", 16 << 20).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
