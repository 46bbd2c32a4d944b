"""Removal of passages that repeat an earlier one, within or across documents.

Every window of ``width`` consecutive words is hashed (Rabin-Karp) where its
document is read, and the hashes are counted in Spark.  A window whose word
sequence starts earlier in the corpus is repeated; repeated windows merge into
maximal intervals, and the words they cover go.

How the work is dealt out:

* A scan task settles repeats within one step of its input by itself and sends
  on only the first window of each hash, so a passage that a third of the
  documents share reaches its bucket once for each step, not once a document.
* Windows go to parts by hash, packed as binary columns: 7 bytes of hash and
  about 2 of position each.  The part gives the lowest bits of the hash.
* Each part reports its repeated windows to shards by document, where they merge
  into intervals.  Only these few intervals meet the texts, in a join on the id.

Two different windows pass for the same about once in ``2**62 / n`` windows of
a corpus of ``n``.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.words import mixed, split_words, steps, window_hashes

_STEP = 8 << 20


def pack(values: np.ndarray) -> bytes:
    """Integers in few bytes: differences, byte by byte, compressed."""
    planes = np.diff(values.astype("<i8"), prepend=0).view(np.uint8).reshape(-1, 8).T
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.uint8)
    return np.cumsum(np.ascontiguousarray(planes.reshape(8, -1).T).view("<i8").ravel())


def _dealt(group: np.ndarray, parts: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each group's number and its positions, in their order."""
    order = np.argsort(group.astype(np.uint16 if parts <= 1 << 16 else np.int64), kind="stable")
    cuts = np.flatnonzero(np.diff(group[order], prepend=-1))
    for a, b in zip(cuts, [*cuts[1:], len(order)]):
        yield int(group[order[a]]), order[a:b]


def _later(order: np.ndarray, *keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the windows in ``order`` repeat the first one of their hash, and which are that one.

    ``keys`` are their documents, starts and hashes.  A window at the same place of the same document is
    the same window, met again because the document's row occurs twice.
    """
    docs, starts, hashes = (key[order] for key in keys)
    head = np.append(True, hashes[1:] != hashes[:-1])[: len(order)]
    first = np.flatnonzero(head)[np.cumsum(head) - 1]
    return order[(docs != docs[first]) | (starts != starts[first])], order[head]


def _windows(width: int, parts: int):
    """Task over documents: the first windows of each hash, and where others repeat them, by part."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches, limit=_STEP):
            batch = batch.sort_by("doc_id")  # so that of two windows the one that counts as earlier comes first
            words = split_words(batch.column("text"))
            hashes, text_of = window_hashes(words.hashes(), width), words.text_of
            at = np.flatnonzero(text_of[: len(hashes)] == text_of[len(text_of) - len(hashes) :])
            if not len(at):
                continue
            hashes = hashes[at]
            docs = batch.column("doc_id").to_numpy()[text_of[at]]
            starts = at - words.first[text_of[at]]
            ids = batch.column("doc_id").to_numpy()
            unique = (ids[1:] != ids[:-1]).all()
            order = np.argsort(hashes, kind="stable") if unique else np.lexsort((starts, docs, hashes))
            rows = []
            for repeated, mine in zip((True, False), _later(order, docs, starts, hashes)):
                mine.sort()
                for part, own in _dealt((hashes[mine] % np.uint64(parts)).astype(np.int64), parts):
                    own = mine[own]
                    top = None if repeated else hashes[own].view(np.uint8).reshape(-1, 8)[:, 1:].tobytes()
                    rows.append((part, pack(docs[own]), pack(starts[own]), top))
            yield pa.record_batch(
                [pa.array(x, t) for x, t in zip(zip(*rows), (pa.int32(), pa.binary(), pa.binary(), pa.binary()))],
                ["part", "docs", "starts", "hashes"],
            )

    return task


def _repeats(parts: int):
    """Task over the windows of one part: those that repeat an earlier one, by shard of their documents."""

    def task(table: pa.Table) -> pa.Table:
        columns = [table.column(c).to_pylist() for c in ("docs", "starts", "hashes")]
        found, seen = [], []
        for docs, starts, top in zip(*columns):
            docs, starts = unpack(docs), unpack(starts)
            if top is None:  # the scan has found them repeated
                found.append((docs, starts))
            else:
                own = np.zeros((len(docs), 8), np.uint8)
                own[:, 1:] = np.frombuffer(top, np.uint8).reshape(-1, 7)
                seen.append((docs, starts, own.view("<u8").ravel()))
        if seen:
            docs, starts, hashes = map(np.concatenate, zip(*seen))
            order = np.argsort(hashes)
            same = np.append(hashes[order[1:]] == hashes[order[:-1]], False)
            order = order[same | np.roll(same, 1)]
            order = order[np.lexsort((starts[order], docs[order], hashes[order]))]
            later, _ = _later(order, docs, starts, hashes)
            found.append((docs[later], starts[later]))
        docs, starts = map(np.concatenate, zip(*found))
        order = np.lexsort((starts, docs))
        docs, starts = docs[order], starts[order]
        shard = (mixed(docs.astype(np.uint64)) % np.uint64(parts)).astype(np.int64)
        rows = [(s, pack(docs[own]), pack(starts[own])) for s, own in _dealt(shard, parts)]
        shards, docs, starts = zip(*rows) if rows else ((), (), ())
        return pa.table({"shard": pa.array(shards, pa.int32()), "docs": pa.array(docs, pa.binary()), "starts": pa.array(starts, pa.binary())})

    return task


def _intervals(width: int):
    """Task over the repeated windows of one shard of documents: the intervals of words that they cover."""

    def task(table: pa.Table) -> pa.Table:
        docs = np.concatenate([unpack(x) for x in table.column("docs").to_pylist()])
        starts = np.concatenate([unpack(x) for x in table.column("starts").to_pylist()])
        order = np.lexsort((starts, docs))
        docs, starts = docs[order], starts[order]
        new_doc = np.append(True, docs[1:] != docs[:-1])
        begins = np.flatnonzero(new_doc | np.append(True, starts[1:] > starts[:-1] + width))
        ends = starts[np.append(begins[1:], len(docs)) - 1] + width
        first = np.flatnonzero(new_doc[begins])
        offsets = pa.array(np.append(first, len(begins)), pa.int32())
        return pa.table({
            "doc_id": pa.array(docs[begins[first]], pa.int64()),
            "starts": pa.ListArray.from_arrays(offsets, pa.array(starts[begins], pa.int32())),
            "ends": pa.ListArray.from_arrays(offsets, pa.array(ends, pa.int32())),
        })

    return task


def repeated_intervals(documents: DataFrame, width: int = 20) -> DataFrame:
    """``doc_id``, ``starts``, ``ends``: the words of each document that an earlier passage already holds.

    ``documents`` has ``doc_id`` (not NULL) and ``text``.  Documents in which
    nothing repeats have no row.
    """
    # Parts grow in number with the input, not in size: an input partition makes more than enough for one.
    least = max(int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")), 4 * documents.rdd.getNumPartitions())
    parts = 64
    while parts < least:
        parts *= 2
    windows = documents.select("doc_id", "text").mapInArrow(
        _windows(width, parts), "part int, docs binary, starts binary, hashes binary"
    )
    repeats = windows.groupBy("part").applyInArrow(_repeats(parts), "shard int, docs binary, starts binary")
    return repeats.groupBy("shard").applyInArrow(_intervals(width), "doc_id bigint, starts array<int>, ends array<int>")


def _without_intervals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task over documents with their intervals: the words outside them, joined by single spaces."""
    for batch in steps(batches):
        n_words, n_removed, kept = [], [], []
        for text, starts, ends in zip(*(batch.column(c).to_pylist() for c in ("text", "starts", "ends"))):
            words = (text or "").encode().split()
            n_words.append(len(words))
            for start, end in zip(reversed(starts or []), reversed(ends or [])):
                del words[start:end]
            n_removed.append(n_words[-1] - len(words))
            kept.append(b" ".join(words))
        yield pa.record_batch(
            [batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
            ["doc_id", "n_words", "n_removed", "text"],
        )


def remove_repeated_passages(documents: DataFrame, width: int = 20) -> DataFrame:
    """Each document without the words of passages that repeat an earlier one.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and the remaining ``text``,
    its words joined by single spaces; other columns of ``documents`` play no
    part.  Of two equal windows the one in the smaller ``doc_id``, then at the
    earlier word, is the original.  A NULL or empty text has no words.  Rows
    without an id come after all others, in an order that their text decides.
    Rows that share an id count as one document: they all keep what one keeps.
    """
    late = F.xxhash64("text").bitwiseAND(F.lit((1 << 62) - 1)) + F.lit(1 << 62)
    rows = documents.select(F.col("doc_id").cast("long").alias("own_id"), "text")
    rows = rows.select("own_id", "text", F.coalesce("own_id", late).alias("doc_id"))
    found = repeated_intervals(rows, width)
    joined = rows.join(found, "doc_id", "left").select(F.col("own_id").alias("doc_id"), "text", "starts", "ends")
    return joined.mapInArrow(_without_intervals, "doc_id bigint, n_words bigint, n_removed bigint, text string")
