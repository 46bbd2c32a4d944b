"""Documents as token ids, packed into matrices for training.

Each document is encoded and closed with an end mark.  One that is longer than
a row is split into full rows and a rest, without loss.  The rests are packed
best-fit decreasing: the longest first, each into the row that has the least room
still sufficient, which a segment tree over free capacities finds.

A shard is one ``.npz`` file with three arrays:

* ``ids``: the matrix, its rows padded with the end mark;
* ``cu_seqlens``: cumulative segment lengths over the flattened matrix, padding
  included, as attention kernels for packed input take them;
* ``resets``: flat places where position ids start again at 0.

Tasks pack and write what they read, so token ids never cross the network.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.storage import new_folder
from ordermart.llm.tokenizing import load
from ordermart.llm.words import steps

LENGTH = 2048
SHARD_ROWS = 4096

MANIFEST = "shard string, row int, lengths array<int>, doc_ids array<bigint>, starts array<bigint>"


class CapacityTree:
    """Counts of open rows by free capacity; finds the least capacity that fits in logarithmic time."""

    def __init__(self, most: int):
        self.leaves = 1 << most.bit_length()
        self.counts = [0] * (2 * self.leaves)

    def add(self, capacity: int, change: int) -> None:
        node = self.leaves + capacity
        while node:
            self.counts[node] += change
            node >>= 1

    def least(self, size: int) -> int | None:
        """The least capacity of at least ``size`` that some row has."""
        node = self.leaves + size
        if self.counts[node]:
            return size
        while node > 1 and (node & 1 or not self.counts[node + 1]):
            node >>= 1
        if node <= 1:
            return None
        node += 1
        while node < self.leaves:
            node *= 2
            if not self.counts[node]:
                node += 1
        return node - self.leaves


def pack(sizes: np.ndarray, length: int) -> list[list[int]]:
    """Rows of pieces, by their place in ``sizes``; no row's sizes add up to more than ``length``."""
    tree, rows, open_rows = CapacityTree(length), [], {}
    for piece in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[piece])
        room = tree.least(size)
        if room is None:
            room, row = length, len(rows)
            rows.append([])
        else:
            row = open_rows[room].pop()
            tree.add(room, -1)
        rows[row].append(piece)
        if room > size:
            open_rows.setdefault(room - size, []).append(row)
            tree.add(room - size, 1)
    return rows


def build_shard(pieces: list[tuple[int | None, int, np.ndarray]], length: int, end: int, dtype: np.dtype) -> tuple[dict[str, np.ndarray], list[dict]]:
    """The arrays of one shard, and a row of the manifest for each of its rows."""
    rows = pack(np.array([len(ids) for _, _, ids in pieces], np.int64), length)
    matrix = np.full((len(rows), length), end, dtype)
    segments, manifest = [], []
    for number, row in enumerate(rows):
        own = [pieces[i] for i in row]
        filled = np.concatenate([ids for _, _, ids in own])
        matrix[number, : len(filled)] = filled
        lengths = [len(ids) for _, _, ids in own]
        segments += lengths + [length - len(filled)] * (len(filled) < length)
        manifest.append({"row": number, "lengths": lengths, "doc_ids": [doc for doc, _, _ in own], "starts": [start for _, start, _ in own]})
    cumulative = np.append(0, np.cumsum(segments, dtype=np.int64))
    return {"ids": matrix, "cu_seqlens": cumulative, "resets": cumulative[:-1]}, manifest


def position_ids(shard: dict[str, np.ndarray]) -> np.ndarray:
    """The position of each token in its segment, in the shape of the matrix."""
    flat = np.arange(shard["ids"].size)
    return (flat - np.repeat(shard["resets"], np.diff(shard["cu_seqlens"]))).reshape(shard["ids"].shape)


def pack_documents(documents: DataFrame, tokenizer: str, folder: str | None = None, length: int = LENGTH, shard_rows: int = SHARD_ROWS) -> tuple[str, DataFrame]:
    """Write all documents as packed shards; returns the folder and its manifest.

    ``tokenizer`` is the path of a ``.tiktoken`` rank file that all executors
    have.  The manifest has a row for each row of the matrices: ``shard``,
    ``row``, and for its segments their ``lengths``, ``doc_ids`` and ``starts``, the place of the segment's
    first token in its document.  A NULL or empty text has no tokens and so no
    segment; repeated rows are packed as often as they occur.  Shards get new names, and only those that the manifest
    names are complete.
    """
    spark = documents.sparkSession
    folder = folder or new_folder(spark, "packed")
    store, root = pa.fs.FileSystem.from_uri(folder)
    store.create_dir(root)
    schema = pa.schema([
        ("shard", pa.string()), ("row", pa.int32()), ("lengths", pa.list_(pa.int32())),
        ("doc_ids", pa.list_(pa.int64())), ("starts", pa.list_(pa.int64())),
    ])

    def write(pieces: list) -> pa.RecordBatch:
        own = load(tokenizer)
        arrays, manifest = build_shard(pieces, length, own.end, own.dtype)
        store, root = pa.fs.FileSystem.from_uri(folder)
        name, file = f"{uuid.uuid4().hex}.npz", io.BytesIO()
        np.savez(file, **arrays)
        with store.open_output_stream(f"{root}/{name}", compression=None) as sink:
            sink.write(file.getbuffer())
        return pa.RecordBatch.from_pylist([{"shard": name, **row} for row in manifest], schema)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, waiting, tokens = load(tokenizer), [], 0
        for batch in steps(batches):
            ids, first = own.encode(batch.column("text"))
            for doc, start, end in zip(batch.column("doc_id").to_pylist(), first[:-1], first[1:]):
                if start == end:
                    continue
                whole = np.append(ids[start:end], own.dtype.type(own.end))
                waiting += [(doc, at, whole[at : at + length]) for at in range(0, len(whole), length)]
                tokens += len(whole)
            if tokens >= shard_rows * length:
                yield write(waiting)
                waiting, tokens = [], 0
        if waiting:
            yield write(waiting)

    path = new_folder(spark, "packed-manifest")
    documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(task, MANIFEST).write.parquet(path)
    return folder, spark.read.schema(MANIFEST).parquet(path)


def read_segments(manifest: DataFrame, folder: str) -> DataFrame:
    """``doc_id``, ``start`` and ``ids`` of every segment, read back from the shards."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = pa.fs.FileSystem.from_uri(folder)
        name, matrix = None, None
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                if row["shard"] != name:
                    name = row["shard"]
                    with store.open_input_file(f"{root}/{name}") as source:
                        matrix = np.load(io.BytesIO(source.read()))["ids"]
                cuts = np.cumsum(row["lengths"])
                parts = np.split(matrix[row["row"]], cuts)[:-1]
                found += [{"doc_id": d, "start": s, "ids": ids.tolist()} for d, s, ids in zip(row["doc_ids"], row["starts"], parts)]
            yield pa.RecordBatch.from_pylist(found, pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.list_(pa.int32()))]))

    return manifest.mapInArrow(task, "doc_id bigint, start bigint, ids array<int>")
