"""Tables that grow by merging batches, without rewriting what is stored.

A batch is written to a folder of its own and becomes part of the table when
one line about it is appended to the log.  A merge that stops before that line
leaves nothing that readers see, and no merge touches stored rows.  Readers
combine the rows of all batches; the combining step must give the same rows for
batches in any order and any number of times, so merging a batch again after a
failure changes nothing.

After every ``compact_after`` batches the combined rows are written as one new
batch that stands for all earlier ones.  The folders of those stay where they
are, since a reader may still use them; delete them when no job is running.
A table has one writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.sources.tables import RunLog

_COMPACTED = "compacted"


class MergedTable:
    """The table ``name`` under ``root``; ``combine`` reduces a union of batches to its rows."""

    def __init__(self, spark: SparkSession, root: str, name: str,
                 combine: Callable[[DataFrame], DataFrame], compact_after: int = 16):
        self.spark = spark
        self.log = RunLog(spark, f"{root.rstrip('/')}/{name}")
        self.name = name
        self.combine = combine
        self.compact_after = compact_after

    def batches(self) -> list[str]:
        """The batches that make up the table, oldest first."""
        log = self.log.entries()
        if log is None:
            return []
        start = log.where(F.col("note") == _COMPACTED).agg(F.max("run_id")).first()[0]
        current = log if start is None else log.where(F.col("run_id") >= start)
        return sorted(row["run_id"] for row in current.select("run_id").collect())

    def exists(self) -> bool:
        return self.log.entries() is not None

    def read(self) -> DataFrame:
        """The table's rows; later merges do not change the frame."""
        return self._rows(self.batches())

    def _rows(self, batches: list[str]) -> DataFrame:
        rows = self.spark.read.parquet(*[self.log.store(b).path(self.name) for b in batches])
        # A single batch was combined before it was written.
        return rows if len(batches) == 1 else self.combine(rows)

    def merge(self, batch: DataFrame, source: str = "") -> None:
        """Add the rows of ``batch``; one whose ``source`` was merged before is not stored again."""
        if source and self.exists() and not self.log.entries().where(F.col("note") == source).isEmpty():
            return
        stored = self.batches()
        stored.append(self._publish(self.combine(batch), stored, source))
        if len(stored) > self.compact_after:
            self._publish(self._rows(stored), stored, _COMPACTED)

    def _publish(self, rows: DataFrame, stored: list[str], note: str) -> str:
        # Numbered rather than timed, so a writer's clock cannot put a batch before a compacted one.
        number = int(stored[-1].split("-")[0]) + 1 if stored else 0
        batch = f"{number:012d}-{uuid.uuid4().hex[:8]}"
        count = self.log.store(batch).overwrite_counted(rows, self.name)
        self.log.publish(batch, {self.name: count}, note)
        return batch
