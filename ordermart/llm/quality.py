"""Document quality by boosted trees over statistics of the text.

The statistics describe form, not content: which characters a text is made of,
how long its words and lines are, and how much of it repeats.  So the model carries over to
languages and sources that the labels don't cover.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm.boosted_trees import Trees, fit_trees
from ordermart.llm.words import mixed, split_words, steps

TRAINING_ROWS = 200_000
GOOD = 0.7  # least score of a document worth keeping

# Kinds of bytes whose shares are features; 0 stands for all others.
_GROUPS = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n", ".", ",", "!?", "|", "#$%&*@^~", "<>{}[]()=+/\\_", ";:'\"-"]
_KIND = np.zeros(256, np.int64)
for _number, _group in enumerate(_GROUPS, 1):
    _KIND[list(_group.encode())] = _number
_KIND[128:] = len(_GROUPS) + 1
_KINDS = len(_GROUPS) + 2


def _repeated(text_of: np.ndarray, hashes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Of each text's values: how many are repeats of others in it, and how often the most frequent one occurs."""
    keyed = np.sort(mixed(hashes ^ mixed(text_of.astype(np.uint64))) & np.uint64((1 << 40) - 1) | (text_of.astype(np.uint64) << np.uint64(40)))
    cuts = np.flatnonzero(np.append(True, keyed[1:] != keyed[:-1])) if len(keyed) else np.zeros(0, np.int64)
    owner = (keyed[cuts] >> np.uint64(40)).astype(np.int64)
    runs = np.diff(np.append(cuts, len(keyed)))
    most = np.zeros(n)
    np.maximum.at(most, owner, runs)
    return np.bincount(text_of, minlength=n) - np.bincount(owner, minlength=n), most


def text_statistics(texts: pa.Array) -> np.ndarray:
    """A row of features for each text; NULL counts as empty, and an empty text has all zeros."""
    n = len(texts)
    words = split_words(texts)
    data, counts, text_of = words.data, words.counts, words.text_of
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    byte_of = np.repeat(np.arange(n), sizes)
    kinds = np.bincount(byte_of * _KINDS + _KIND[data], minlength=n * _KINDS).reshape(n, _KINDS)
    hashes = words.hashes()
    again, most = _repeated(text_of, hashes, n)
    pair = mixed(hashes[:-1] * np.uint64(3) + hashes[1:]) if len(hashes) > 1 else hashes[:0]
    inside = text_of[:-1] == text_of[1:] if len(hashes) > 1 else np.zeros(0, bool)
    pairs_again, _ = _repeated(text_of[:-1][inside] if len(hashes) > 1 else text_of[:0], pair[inside], n)
    long = words.ends - words.starts
    last = _KIND[data[words.ends - 1]] if len(hashes) else long
    first = _KIND[data[words.starts]] if len(hashes) else long
    per_word = [
        again, most, pairs_again,
        np.bincount(text_of, long, n), np.bincount(text_of, long.astype(float) ** 2, n),
        np.bincount(text_of, long <= 3, n), np.bincount(text_of, (last >= 6) & (last < _KINDS - 1), n), np.bincount(text_of, first == 2, n),
        kinds[:, 5], kinds[:, 6],
    ]
    return np.column_stack([
        np.log1p(counts), kinds / np.maximum(sizes, 1)[:, None], np.stack(per_word, axis=1) / np.maximum(counts, 1)[:, None],
    ])


def fit_quality(documents: DataFrame, labels: DataFrame, bound: int = TRAINING_ROWS) -> Trees:
    """Fit on ``labels`` (``doc_id``, ``quality``) and the texts they belong to.

    At most ``bound`` labels take part, picked by a hash of their document's id.
    Only these, a table of bounded size, are sent to the tasks that read the texts.
    Repeated labels of a document count as their mean.  NULL labels are left out.
    """
    usable = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.avg("quality").alias("quality"))
    share = min(1.0, 0.95 * bound / max(1, usable.count()))
    picked = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30))).limit(bound)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            values = text_statistics(batch.column("text"))
            yield pa.record_batch([batch.column("quality"), pa.array(list(values), pa.list_(pa.float64()))], ["quality", "values"])

    rows = (
        documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "quality")
        .mapInArrow(measure, "quality double, values array<double>").toArrow()
    )
    width = text_statistics(pa.array([""])).shape[1]
    values = rows.column("values").combine_chunks().flatten().to_numpy().reshape(-1, width)
    order = np.lexsort(values.T)  # the order in which tasks end must not matter
    return fit_trees(values[order], rows.column("quality").to_numpy()[order])


def score_quality(documents: DataFrame, model: Trees, column: str = "score") -> DataFrame:
    """All columns of ``documents`` and ``score``, the chance that a text is good, from 0 to 1."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        batch = pa.record_batch([pa.array(texts, pa.string())], ["text"])
        parts = [shared.value.score(text_statistics(part.column("text"))) for part in steps(iter([batch]))]
        return pd.Series(np.concatenate(parts) if parts else np.zeros(0))

    return documents.withColumn(column, score("text"))


def is_held_out(doc_id: Column) -> Column:
    """A fixed quarter of all documents, whose labels serve for tests only."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))
