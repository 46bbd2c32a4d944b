"""Document frequencies in a hashed table whose size doesn't depend on the corpus."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ordermart.llm.words import steps

_SLICE = 1 << 14
_SCHEMA = "slice int, n bigint, counts binary"


def _summed(table: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(x, np.int64) for x in table.column("counts").to_pylist())
    n = sum(table.column("n").to_pylist())
    return pa.table({"slice": table.column("slice")[:1], "n": pa.array([n], pa.int64()), "counts": pa.array([total.tobytes()], pa.binary())})


def slot_frequencies(documents: DataFrame, features: Callable[[pa.Array], Iterable[np.ndarray]], slots: int) -> tuple[int, np.ndarray]:
    """The number of texts, and in how many of them each slot of hashed features occurs.

    ``features`` gives the 64-bit hashes of each text in an array.  Each task
    counts in a table of its own, and the tables are added up slice by slice.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, n = np.zeros(slots, np.int64), 0
        for batch in steps(batches):
            for own in features(batch.column("text")):
                counts[np.unique(own % np.uint64(slots)).astype(np.int64)] += 1
            n += len(batch)
        slices = counts.reshape(-1, min(slots, _SLICE))
        yield pa.record_batch(
            [pa.array(range(len(slices)), pa.int32()), pa.array([n] * len(slices), pa.int64()), pa.array([x.tobytes() for x in slices], pa.binary())],
            ["slice", "n", "counts"],
        )

    rows = documents.select("text").mapInArrow(task, _SCHEMA).groupBy("slice").applyInArrow(_summed, _SCHEMA).collect()
    counts = [np.frombuffer(row["counts"], np.int64) for row in sorted(rows, key=lambda row: row["slice"])]
    return (rows[0]["n"], np.concatenate(counts)) if rows else (0, np.zeros(slots, np.int64))
