"""Toxic documents, learned from confirmed examples and unlabelled text.

Confirmed toxic documents are known, but nobody can label all clean ones.  So the
classifier is fitted with the non-negative risk of positive-unlabelled learning:
unlabelled text counts as clean, the share of toxic text that hides in it is
taken off by the class prior, and that difference may not fall below zero, which
stops a flexible model from memorising the examples.

1. Words are described by their beginnings of several lengths, so that inflected
   forms of an insult share features.  Two passes count in how many confirmed
   and in how many unlabelled documents each hashed feature occurs.
2. The features that are most over-represented in confirmed documents form the
   columns of a sparse matrix over a bounded sample of the training documents.
3. A linear model is fitted to it in numpy and shared with the tasks that score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.frequencies import slot_frequencies
from ordermart.llm.words import mixed, split_words, steps

TOXIC = 0.3  # least score of a document to set aside
CONFIRMED, UNLABELLED = 10_000, 30_000  # documents that the fit sees at most, about

_PREFIXES = (4, 5, 6, 7, 8)  # bytes
_SLOTS = 1 << 20
_FEATURES = 4096
_LEAST = 3  # confirmed documents that a feature has to occur in
_HALF = 0.01  # share of a text's words at which a feature's value is one half


@dataclass
class ToxicityModel:
    """``weights`` of the features in ``slots``, which are in ascending order."""

    slots: np.ndarray
    weights: np.ndarray
    offset: float

    def score(self, texts: pa.Array) -> np.ndarray:
        text, feature, value = feature_values(texts, self.slots)
        total = np.bincount(text, self.weights[feature] * value, len(texts)) + self.offset
        return 1 / (1 + np.exp(-total))


def word_slots(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashed features of each word in a row, and where each text's words begin."""
    words = split_words(pc.utf8_lower(texts.cast(pa.string())), plain=True)
    parts = [replace(words, ends=np.minimum(words.ends, words.starts + size)).hashes() for size in _PREFIXES]
    parts.append(mixed(words.hashes() + np.uint64(1)))  # a whole word is another feature than an equal beginning
    return (np.stack(parts, axis=1) % np.uint64(_SLOTS)).astype(np.int32), words.first


def _each_text(texts: pa.Array) -> Iterator[np.ndarray]:
    slots, first = word_slots(texts)
    for start, end in zip(first[:-1], first[1:]):
        yield slots[start:end].ravel().astype(np.uint64)


def feature_values(texts: pa.Array, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, place in ``slots`` and value of each feature that occurs.

    The value grows with the share of the text's words that have the feature, from 0 to 1.
    """
    found, first = word_slots(texts)
    place = np.full(_SLOTS, -1, np.int32)
    place[slots] = np.arange(len(slots))
    place = place[found]
    word, _ = hit = np.nonzero(place >= 0)
    text = np.searchsorted(first, word, side="right") - 1
    keys, counts = np.unique(text * max(1, len(slots)) + place[hit], return_counts=True)
    text, feature = np.divmod(keys, max(1, len(slots)))
    return text, feature, counts / (counts + _HALF * np.diff(first)[text])


def fit_positive_unlabelled(
    confirmed: tuple[np.ndarray, np.ndarray, np.ndarray], unlabelled: tuple[np.ndarray, np.ndarray, np.ndarray],
    sizes: tuple[int, int], width: int, prior: float, rounds: int = 400, rate: float = 0.05, sparsity: float = 0.02, decay: float = 1e-3,
) -> tuple[np.ndarray, float]:
    """Weights and offset that minimise the non-negative risk, by Adam steps on all rows.

    ``confirmed`` and ``unlabelled`` are sparse matrices of ``sizes`` rows (row, column, value).
    With logistic loss, the risk is ``prior * loss(confirmed as toxic)`` plus
    ``max(0, loss(unlabelled as clean) - prior * loss(confirmed as clean))``.
    """

    def outputs(part, n):
        row, column, value = part
        return np.bincount(row, weights[column] * value, n) + weights[-1]

    def gradient(part, of_row):
        row, column, value = part
        return np.append(np.bincount(column, of_row[row] * value, width), of_row.sum()) / len(of_row)

    weights = np.append(np.zeros(width), np.log(prior / (1 - prior)))
    mean, square = np.zeros(width + 1), np.zeros(width + 1)
    for step in range(1, rounds + 1):
        toxic, mixed_in = outputs(confirmed, sizes[0]), outputs(unlabelled, sizes[1])
        of_toxic, of_mixed = 1 / (1 + np.exp(-toxic)), 1 / (1 + np.exp(-mixed_in))
        clean_risk = np.logaddexp(0, mixed_in).mean() - prior * np.logaddexp(0, toxic).mean()
        clean = gradient(unlabelled, of_mixed) - prior * gradient(confirmed, of_toxic)
        # Below zero the model has started to memorise, and the step goes back up.
        slope = clean - prior * gradient(confirmed, 1 - of_toxic) if clean_risk >= 0 else -clean
        slope[:-1] += decay * weights[:-1]
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        weights = weights - rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        weights[:-1] = np.sign(weights[:-1]) * np.maximum(np.abs(weights[:-1]) - sparsity * rate, 0)
    return weights[:-1], float(weights[-1])


def telling_slots(confirmed: np.ndarray, n_confirmed: int, everywhere: np.ndarray, n_everywhere: int) -> np.ndarray:
    """Slots that occur in far more confirmed documents than in as many others, by likelihood ratio."""
    expected = (everywhere + 1) * n_confirmed / max(1, n_everywhere)
    usable = np.flatnonzero((confirmed >= _LEAST) & (confirmed > expected))
    seen, expected = confirmed[usable], expected[usable]
    evidence = seen * np.log(seen / expected) - (seen - expected)
    return np.sort(usable[np.argsort(-evidence, kind="stable")[:_FEATURES]])


def _sampled(rows: DataFrame, slots: np.ndarray) -> tuple[tuple[np.ndarray, np.ndarray, np.ndarray], int]:
    """The sparse matrix of the texts in ``rows``, and its number of rows."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            text, feature, value = feature_values(batch.column("text"), slots)
            offsets = pa.array(np.searchsorted(text, np.arange(len(batch) + 1)), pa.int32())
            lists = [pa.ListArray.from_arrays(offsets, pa.array(x, t)) for x, t in ((feature, pa.int32()), (value, pa.float32()))]
            yield pa.record_batch(lists, ["features", "features_values"])

    table = rows.select("text").mapInArrow(task, "features array<int>, features_values array<float>").toArrow()
    features, values = (column.combine_chunks() for column in table.columns)
    row = np.repeat(np.arange(len(table)), pc.list_value_length(features).to_numpy(zero_copy_only=False))
    column, value = features.flatten().to_numpy(), values.flatten().to_numpy()
    order = np.lexsort((row, value, column))  # sums must not depend on the order in which tasks end
    return (row[order], column[order], value[order]), len(table)


def fit_toxicity(documents: DataFrame, labels: DataFrame, confirmed: int = CONFIRMED, unlabelled: int = UNLABELLED) -> ToxicityModel:
    """Fit on ``documents``, of which those that ``labels`` (``doc_id``, ``toxic``) calls toxic are confirmed.

    The share of toxic rows among the labels is the class prior; apart from it,
    documents labelled as clean count as unlabelled.  Repeated labels of a document count as toxic if one
    of them is.  NULL labels are left out.  Features are counted over all documents; about ``confirmed``
    and ``unlabelled`` documents, picked by a hash, take part in the fit.  Without
    a confirmed document every text gets a score near zero.
    """
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    n_known, n_toxic = known.agg(F.count("*"), F.coalesce(F.sum((F.col("toxic") > 0).cast("long")), F.lit(0))).first()
    if not n_toxic:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), -10.0)
    prior = min(n_toxic / n_known, 0.99)

    def picked(rows: DataFrame, n: int, bound: int) -> DataFrame:
        return rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(min(1.0, bound / max(1, n)) * (1 << 30)))

    examples = F.broadcast(picked(known.where("toxic > 0"), n_toxic, confirmed).select("doc_id"))
    toxic = documents.select("doc_id", "text").join(examples, "doc_id", "left_semi")
    n_everywhere, everywhere = slot_frequencies(documents, _each_text, _SLOTS)
    n_examples, in_examples = slot_frequencies(toxic, _each_text, _SLOTS)
    slots = telling_slots(in_examples, n_examples, everywhere, n_everywhere)
    rows, n_rows = _sampled(toxic, slots)
    others, n_others = _sampled(picked(documents, n_everywhere, unlabelled), slots)
    if not (n_rows and n_others):
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), -10.0)
    return ToxicityModel(slots, *fit_positive_unlabelled(rows, others, (n_rows, n_others), len(slots), prior))


def score_toxicity(documents: DataFrame, model: ToxicityModel, column: str = "score") -> DataFrame:
    """All columns of ``documents`` and ``column``, the chance that a text is toxic, from 0 to 1.

    NULL and empty texts have no features and get the score of a text without any telling word.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        batch = pa.record_batch([pa.array(texts, pa.string())], ["text"])
        parts = [shared.value.score(part.column("text")) for part in steps(iter([batch]))]
        return pd.Series(np.concatenate(parts) if parts else np.zeros(0))

    return documents.withColumn(column, score("text"))
