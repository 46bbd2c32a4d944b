"""Periodic runs of words: stretches that repeat a shorter one at least twice.

Every run of period ``q`` covers a multiple of ``q`` and the place ``q`` words
later, and the words there are the same.  These pairs of places, a harmonic
number of them, are the candidates.  How far each agrees to the right and to the left comes
from a grammar of the words (``word_grammar``), so the bounds of a run are exact.

A batch of texts is one sequence with separators, so a step costs the same
few array operations whether it holds one long text or thousands of short ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.word_grammar import Grammar
from ordermart.llm.words import split_words, steps

_AT_ONCE = 1 << 19  # candidates whose extensions are looked up together


def _candidates(symbols: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods of equal words on the grid of each period, periods in ascending order."""
    places, periods, size = [], [], 0
    for q in range(1, longest // 2 + 1):
        at = np.flatnonzero(symbols[:-q:q] == symbols[q::q]) * q
        places.append(at)
        periods.append(np.full(len(at), q))
        size += len(at)
        if size >= _AT_ONCE:
            yield np.concatenate(places), np.concatenate(periods)
            places, periods, size = [], [], 0
    if size:
        yield np.concatenate(places), np.concatenate(periods)


def word_runs(texts: pa.Array, least: int = 12) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, first word, length and smallest period of each maximal run of at least ``least`` words and two periods."""
    words = split_words(texts)
    counts = words.counts
    apart = len(counts) + 1
    if not len(words.starts):
        return (np.zeros(0, np.int64),) * 4
    # A separator before each text and one after the last.
    symbols = np.zeros(len(words.starts) + apart, np.int64)
    borders = words.first + np.arange(apart)
    symbols[borders] = np.arange(apart)
    inside = np.ones(len(symbols), bool)
    inside[borders] = False
    symbols[inside] = np.unique(words.hashes(), return_inverse=True)[1] + apart
    onward, back = Grammar(symbols, apart), Grammar(symbols[::-1], apart)
    owner = np.cumsum(~inside)
    found = []
    for place, period in _candidates(symbols, int(counts.max())):
        near = owner[place] == owner[place + period]
        place, period = place[near], period[near]
        after = onward.extensions(place, place + period)
        before = back.extensions(len(symbols) - place, len(symbols) - place - period)
        run = after + before >= np.maximum(period, least - period)
        found.append(np.stack([(place - before)[run], (place + period + after)[run], period[run]], axis=1))
    start, end, period = np.concatenate(found).T if found else np.zeros((3, 0), np.int64)
    # Multiples of a period find the same stretch again, after the period itself.
    _, first = np.unique(start * len(symbols) + end, return_index=True)
    start, end, period = start[first], end[first], period[first]
    order = np.lexsort((period, start))
    start, length, period = start[order], (end - start)[order], period[order]
    text = owner[start] - 1
    return text, start - borders[text] - 1, length, period


def find_runs(documents: DataFrame, least: int = 12) -> DataFrame:
    """The periodic runs of each text, and the text with one period of each.

    Returns ``doc_id``, ``n_words``, ``runs`` (arrays of ``start``, ``length`` and
    ``period`` in words, by start, then period) and ``text``: the words that no run
    contains after its first period, joined by single spaces.  Words are runs of bytes other than
    ASCII white space.  A NULL or empty text has no words and no runs; rows with the
    same id, or none, are handled one by one; other columns play no part.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            texts = batch.column("text")
            text, start, length, period = word_runs(texts, least)
            cuts = np.searchsorted(text, np.arange(len(batch) + 1))
            runs = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (start, length, period)], ["start", "length", "period"])
            n_words, kept = [], []
            for value, low, high in zip(texts.to_pylist(), cuts[:-1], cuts[1:]):
                words = (value or "").encode().split()
                n_words.append(len(words))
                if high > low:
                    change = np.zeros(len(words) + 1, np.int64)
                    np.add.at(change, start[low:high] + period[low:high], 1)
                    np.add.at(change, start[low:high] + length[low:high], -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
                kept.append(b" ".join(words))
            yield pa.record_batch(
                [
                    batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), runs),
                    pa.array(kept, pa.binary()).cast(pa.string()),
                ],
                ["doc_id", "n_words", "runs", "text"],
            )

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(task, "doc_id bigint, n_words bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, text string")
