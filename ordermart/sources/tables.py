"""Tables stored as Parquet folders, and the write modes the warehouse uses.

* ``overwrite`` replaces rows and schema.
* ``overwrite_keeping_schema`` replaces rows but keeps the stored columns; a
  build that brings a new column is rejected.
* ``overwrite_merging_schema`` replaces rows, keeps the stored columns in their
  order (NULL where the new build lacks them) and appends the new build's other
  columns.  Parquet's own ``mergeSchema`` option only affects reads, so the
  columns are aligned here before writing.

A set of tables that must be read together (dimensions and the facts keyed to
them) is written into a fresh run folder and published by appending one row
to a commit log.  Readers resolve the latest published run, so they never see
half of a build, and a build that stopped part-way is simply never published.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermart.config import warehouse_dir


def new_run_id() -> str:
    """Sortable, unique name for one build."""
    now = _dt.datetime.now(_dt.timezone.utc)
    return f"{now:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def written_once(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the warehouse and read it from there, for steps that pass over it several times."""
    path = f"{warehouse_dir(df.sparkSession)}/derived/{name}-{new_run_id()}"
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


class TableStore:
    """Tables under one folder, addressed by name."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt
        # Most bytes are hexadecimal ids, which zstd halves.
        self.write_options = {"compression": "zstd"} if fmt == "parquet" else {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def schema_of(self, name: str) -> StructType | None:
        try:
            return self.spark.read.format(self.fmt).load(self.path(name)).schema
        except AnalysisException:
            return None

    def exists(self, name: str) -> bool:
        return self.schema_of(name) is not None

    def read(self, name: str, schema: str | None = None) -> DataFrame:
        """The stored table; with ``schema``, also one whose folder holds no rows yet."""
        reader = self.spark.read.format(self.fmt)
        return (reader.schema(schema) if schema else reader).load(self.path(name))

    def overwrite(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Replace rows and schema; returns the stored table."""
        if partition_by:
            # A few files per partition value rather than one per task.
            df = df.hint("rebalance", *partition_by)
        writer = df.write.format(self.fmt).mode("overwrite").options(**self.write_options)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(self.path(name))
        return self.read(name)

    def overwrite_counted(self, df: DataFrame, name: str) -> int:
        """Replace rows and schema; returns the rows written.

        The count reads the new table back without any column, so Parquet
        answers it from file footers rather than by scanning the data.
        """
        return self.overwrite(df, name).count()

    def overwrite_keeping_schema(self, df: DataFrame, name: str) -> DataFrame:
        """Replace rows; the stored columns stay and new columns are rejected."""
        stored = self.schema_of(name)
        if stored is None:
            return self.overwrite(df, name)
        extra = [c for c in df.columns if c not in stored.fieldNames()]
        if extra:
            raise ValueError(f"{name}: new columns {extra} are not in the stored schema")
        return self.overwrite(align_to_schema(df, stored), name)

    def overwrite_merging_schema(
        self, df: DataFrame, name: str, prior: StructType | None = None
    ) -> DataFrame:
        """Replace rows, keep the stored columns first and add the new ones."""
        stored = prior if prior is not None else self.schema_of(name)
        if stored is None:
            return self.overwrite(df, name)
        return self.overwrite(merge_columns(df, stored), name)

    def register_view(self, name: str, view_name: str | None = None) -> None:
        self.read(name).createOrReplaceTempView(view_name or name)


def align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Columns of ``schema`` in its order; a column ``df`` lacks becomes typed NULL."""
    present = set(df.columns)
    return df.select(
        *[
            (F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in schema.fields
        ]
    )


def merge_columns(df: DataFrame, stored: StructType) -> DataFrame:
    """Stored columns first (in their order), then ``df``'s other columns."""
    old_names = stored.fieldNames()
    new_only = [c for c in df.columns if c not in old_names]
    present = set(df.columns)
    cols = [
        (F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in stored.fields
    ] + [F.col(c) for c in new_only]
    return df.select(*cols)


class RunLog:
    """Append-only log of published runs under ``root/_published``.

    Each publish appends one small file; Spark's commit protocol makes it
    appear whole or not at all.  The newest logged run is the current one.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.path = f"{self.root}/_published"

    def run_root(self, run_id: str) -> str:
        return f"{self.root}/runs/{run_id}"

    def store(self, run_id: str) -> TableStore:
        return TableStore(self.spark, self.run_root(run_id))

    def publish(self, run_id: str, tables: dict[str, int], note: str = "") -> None:
        rows = [(run_id, name, int(count), note) for name, count in tables.items()]
        (
            self.spark.createDataFrame(
                rows, "run_id string, table_name string, row_count bigint, note string"
            )
            .withColumn("published_at", F.current_timestamp())
            .coalesce(1)
            .write.mode("append")
            .parquet(self.path)
        )

    def entries(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(self.path)
        except AnalysisException:
            return None

    def latest_run(self, table: str | None = None, note: str | None = None) -> str | None:
        """The newest run, of those that hold ``table`` and carry ``note`` if given."""
        log = self.entries()
        if log is None:
            return None
        for column, wanted in (("table_name", table), ("note", note)):
            if wanted is not None:
                log = log.where(F.col(column) == wanted)
        return log.agg(F.max("run_id")).first()[0]
