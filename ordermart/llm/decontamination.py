"""Benchmark passages in documents, verbatim or paraphrased, by latent semantic retrieval.

1. Words are weighted by TF-IDF, with frequencies from the whole corpus.
2. A distributed randomised singular value decomposition over all passages of the
   corpus and of the benchmark, in the benchmark's words, gives the latent space.
3. Every passage of every document is compared with all benchmark passages by cosine in that space.
   Passages whose words can't add up to a high enough cosine with any benchmark passage are left out first.
4. Candidates are checked on their words: the longest common subsequence of the
   item and the text around the match has to cover ``VERBATIM`` of the item, or
   ``PARAPHRASE`` of it within a span at most a quarter longer than the item.
   Where an item has an answer, a paraphrase counts only with that answer in or beside it.

Words are compared in lower case and without ASCII punctuation.  A large benchmark
is searched in blocks that each task can hold.  An item of only a few very
common words can be missed: they weigh too little in a passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.words import mixed, split_words, steps

WIDTH, STRIDE = 16, 4  # words of a passage, and from one passage of a text to the next
FEATURES = 1 << 15
RANK = 256
COLUMNS = 512  # in which the decomposition sums up what words stand together
BENCHMARK_WEIGHT = 0.02  # of a benchmark passage there, where the corpus as a whole weighs one, as the space has to tell these apart
COSINE = 0.25
VERBATIM, PARAPHRASE = 0.8, 0.6
MARGIN = WIDTH
BLOCK_BYTES = 2 << 20  # of the benchmark's texts; their passages take about 20 times as much in a task

_VOCABULARY = 1 << 20
_SLICE = 1 << 11
_PART = 1 << 18  # numbers that one row of partial sums holds


def plain_hashes(texts: pa.Array) -> Iterator[np.ndarray]:
    words = split_words(texts, plain=True)
    return iter(np.split(words.hashes(), words.first[1:-1])) if len(words.first) > 1 else iter(())


def passages(first: np.ndarray, stride: int = STRIDE) -> tuple[np.ndarray, np.ndarray]:
    """First word and length of each passage, for texts whose words begin at ``first``."""
    counts = np.diff(first)
    of_text = np.where(counts > 0, np.maximum(-(-(counts - WIDTH) // stride), 0) + 1, 0)
    text = np.repeat(np.arange(len(counts)), of_text)
    start = first[text] + stride * (np.arange(len(text)) - np.repeat(np.cumsum(of_text) - of_text, of_text))
    return start, np.minimum(WIDTH, first[text + 1] - start)


def passages_around(first: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Numbers of the earliest and the latest passage that hold each word of ``at``, and how many passages all texts have.

    Passages are numbered through all texts, so words of different texts share none.
    """
    of_text = np.diff(np.searchsorted(passages(first)[0], first))
    before = np.append(0, np.cumsum(of_text))
    text = np.searchsorted(first, at, side="right") - 1
    place = at - first[text]
    earliest = np.maximum(0, -(-(place - WIDTH + 1) // STRIDE))
    latest = np.minimum(place // STRIDE, of_text[text] - 1)
    return before[text] + earliest, before[text] + latest, int(before[-1])


def gathered(hashes: np.ndarray, start: np.ndarray, length: np.ndarray, width: int = WIDTH) -> tuple[np.ndarray, np.ndarray]:
    """The words of each passage in a row, and which places of the row are filled."""
    place = np.arange(width)
    filled = place < length[:, None]
    return hashes[np.minimum(start[:, None] + place, len(hashes) - 1)], filled


def projected(slots: np.ndarray, weights: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Weighted passages in the space of ``basis``."""
    out = np.zeros((len(slots), basis.shape[1]), np.float32)
    for slot, weight in zip(slots.T, weights.T):
        out += weight[:, None] * basis[slot]
    return out


def spread(slots: np.ndarray, weights: np.ndarray, values: np.ndarray, features: int) -> np.ndarray:
    """The transpose of ``projected``: passages' values back onto the features of their words."""
    out = np.zeros((features, values.shape[1]), np.float32)
    order = np.argsort(slots, axis=None, kind="stable")
    feature = slots.ravel()[order]
    cuts = np.flatnonzero(np.diff(feature, prepend=-1))
    for at in range(0, values.shape[1], 16):  # a few columns at a time bounds the memory
        part = values[order // slots.shape[1], at : at + 16] * weights.ravel()[order, None]
        out[feature[cuts], at : at + 16] = np.add.reduceat(part, cuts, axis=0)
    return out


def lengths(words: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Euclidean length of each passage's vector, in which equal words add up."""
    same = (words[:, :, None] == words[:, None, :]).astype(np.float32)
    return np.sqrt((np.matmul(same, weights[:, :, None])[:, :, 0] * weights).sum(axis=1))


def common_subsequence(masks: dict[int, int], n: int, words: list[int]) -> int:
    """Length of the longest common subsequence of an item of ``n`` words and a text, by bit-parallel steps.

    ``masks`` has the places of each of the item's words as bits.
    """
    whole = (1 << n) - 1
    row = whole
    for word in words:
        if mask := masks.get(word):
            hit = row & mask
            row = ((row + hit) | (row - hit)) & whole
    return n - row.bit_count()


def places(words: list[int]) -> dict[int, int]:
    masks: dict[int, int] = {}
    for i, word in enumerate(words):
        masks[word] = masks.get(word, 0) | 1 << i
    return masks


def holds(words: list[int], phrase: list[int]) -> bool:
    """Whether the phrase stands in the words, unbroken."""
    return any(words[at : at + len(phrase)] == phrase for at in range(len(words) - len(phrase) + 1))


def stands_together(masks: dict[int, int], n: int, words: list[int]) -> bool:
    """Whether ``PARAPHRASE`` of an item of ``n`` words is in order within a span at most a quarter longer."""
    span = n + n // 4
    return any(common_subsequence(masks, n, words[at : at + span]) >= PARAPHRASE * n for at in range(max(1, len(words) - span + 1)))


@dataclass
class Benchmark:
    """The items, and their passages in the latent space."""

    ids: list[int]
    words: list[list[int]]
    answers: list[list[int]]  # no words where an item has none
    item_of: np.ndarray  # of each passage
    offset: np.ndarray  # of each passage in its item
    known: np.ndarray
    rarity: np.ndarray
    row_of: np.ndarray  # in the basis, of each feature that the items have
    basis: np.ndarray | None = None
    vectors: np.ndarray | None = None
    reach: np.ndarray | None = None  # the most that a word of each feature, at weight one, adds to any passage's cosine

    def __post_init__(self) -> None:
        self.masks = [places(own) for own in self.words]


def _weights(hashes: np.ndarray, filled: np.ndarray, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    slots = (hashes % np.uint64(FEATURES)).astype(np.int64)
    return slots, np.where(filled, rarity[slots], 0).astype(np.float32)


def _columns(features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A column and a sign for each feature, by a hash."""
    spots = mixed(features.astype(np.uint64) + np.uint64(1))
    return (spots % np.uint64(COLUMNS)).astype(np.int64), np.where(spots >> np.uint64(63), -1.0, 1.0)


@dataclass
class Corpus:
    """What all texts and passages of a corpus add up to."""

    texts: int
    passages: int
    frequencies: np.ndarray  # the texts in which each feature occurs
    features: np.ndarray  # those of the benchmark's words
    together: np.ndarray  # how often each of these stands in a passage with others, summed up by the others' columns and signs


def count_corpus(documents: DataFrame, vocabulary: np.ndarray) -> Corpus:
    """Count words in texts, and the words of ``vocabulary`` (their hashes) that share a passage, in one pass over all texts."""
    features = np.unique((vocabulary % np.uint64(FEATURES)).astype(np.int64))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, place = np.zeros(_VOCABULARY, bool), np.zeros(FEATURES, np.int64)
        known[(vocabulary % np.uint64(_VOCABULARY)).astype(np.int64)] = True
        place[features] = np.arange(len(features))
        column, sign = _columns(features)
        sizes, frequencies, together = np.zeros(2), np.zeros(FEATURES), np.zeros(len(features) * COLUMNS)
        cells, signs, waiting = [], [], 0

        def add_up() -> None:
            nonlocal waiting
            if cells:
                together[:] += np.bincount(np.concatenate(cells), np.concatenate(signs), len(together))
            cells.clear(), signs.clear()
            waiting = 0

        for batch in steps(batches):
            words = split_words(batch.column("text"), plain=True)
            hashes = words.hashes()
            slots = (hashes % np.uint64(FEATURES)).astype(np.int64)
            frequencies += np.bincount(np.unique(words.text_of * FEATURES + slots) % FEATURES, minlength=FEATURES)
            own = np.flatnonzero(known[(hashes % np.uint64(_VOCABULARY)).astype(np.int64)])
            at = place[slots[own]]
            earliest, latest, whole = passages_around(words.first, own)
            sizes += len(batch), whole
            for apart in range(min(WIDTH, len(at))):
                shared = latest[: len(at) - apart] - earliest[apart:] + 1
                first = np.flatnonzero(shared > 0)
                shared = shared[first]
                for i, j in ((at[first], at[first + apart]), (at[first + apart], at[first]))[: 2 if apart else 1]:
                    cells.append(i * COLUMNS + column[j])
                    signs.append(sign[j] * shared)
                    waiting += len(i)
            if waiting >= len(together):
                add_up()
        add_up()
        sums = np.concatenate([sizes, frequencies, together])
        parts = [sums[i : i + _PART].tobytes() for i in range(0, len(sums), _PART)]
        yield pa.record_batch([pa.array(range(len(parts)), pa.int32()), pa.array(parts, pa.binary())], ["part", "sums"])

    # Each task sends one table of sums, so there are few tasks however many files there are.
    few = documents.select("text").coalesce(2 * documents.sparkSession.sparkContext.defaultParallelism)
    rows = few.mapInArrow(task, "part int, sums binary").groupBy("part").applyInArrow(_added, "part int, sums binary").collect()
    sums = np.concatenate([np.frombuffer(row["sums"]) for row in sorted(rows, key=lambda row: row["part"])] or [np.zeros(2 + FEATURES + len(features) * COLUMNS)])
    together = sums[2 + FEATURES :].reshape(-1, COLUMNS)
    return Corpus(int(sums[0]), int(sums[1]), sums[2 : 2 + FEATURES], features, together)


def _added(table: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(x) for x in table.column("sums").to_pylist())
    return pa.table({"part": table.column("part")[:1], "sums": pa.array([total.tobytes()], pa.binary())})


def latent_space(corpus: Corpus, own: tuple[np.ndarray, np.ndarray], rarity: np.ndarray) -> np.ndarray:
    """Leading right singular vectors of the TF-IDF matrix of all passages, with a row for each of ``corpus.features``.

    ``own`` are the benchmark's passages, by the rows of their words.  The corpus takes part by its matrix of words that stand together, which
    ``corpus.together`` has times a random matrix: enough to restore its leading part (the Nystrom method).
    """
    column, sign = _columns(corpus.features)
    core = np.zeros((COLUMNS, COLUMNS))
    np.add.at(core, column, sign[:, None] * corpus.together)
    powers, axes = np.linalg.eigh(core)
    kept = powers > max(powers[-1], 1.0) * 1e-9
    factor = corpus.together @ (axes[:, kept] / np.sqrt(powers[kept] * max(1, corpus.passages)))
    factor = (rarity[corpus.features, None] * factor).astype(np.float32)
    basis = np.random.default_rng(7).standard_normal((len(factor), RANK), np.float32)
    slots, weights = own
    for _ in range(2):
        product = BENCHMARK_WEIGHT * spread(slots, weights, projected(slots, weights, basis), len(basis))
        product += factor @ (factor.T @ basis)
        # An orthonormal basis of the same space, by the small matrix of inner products.
        powers, axes = np.linalg.eigh(product.T @ product)
        basis = product @ (axes / np.sqrt(np.maximum(powers, powers[-1] * 1e-7))).astype(np.float32)
    return basis


def load_benchmark(documents: DataFrame, benchmark: DataFrame) -> Benchmark | None:
    """Read the items and fit the latent space; None if no item has any word."""
    answer = F.lower("answer") if "answer" in benchmark.columns else F.lit(None).cast("string")
    rows = benchmark.where("item_id is not null and text is not null").select("item_id", "text", answer.alias("answer")).distinct().collect()
    found = split_words(pa.array([row["text"] for row in rows], pa.string()), plain=True)
    hashes = found.hashes()
    if not len(hashes):
        return None
    corpus = count_corpus(documents, np.unique(hashes))
    rarity = np.log((2 + corpus.texts) / (1 + corpus.frequencies))
    start, length = passages(found.first, WIDTH // 2)
    words, filled = gathered(hashes, start, length)
    slots, weights = _weights(words, filled, rarity)
    known = np.zeros(_VOCABULARY, bool)
    known[(hashes % np.uint64(_VOCABULARY)).astype(np.int64)] = True
    item_of = np.searchsorted(found.first, start, side="right") - 1
    items = [own.tolist() for own in np.split(hashes, found.first[1:-1])]
    answers = [own.tolist() for own in plain_hashes(pa.array([row["answer"] for row in rows], pa.string()))]
    row_of = np.zeros(FEATURES, np.int64)
    row_of[corpus.features] = np.arange(len(corpus.features))
    result = Benchmark([row["item_id"] for row in rows], items, answers, item_of, start - found.first[item_of], known, rarity, row_of)
    result.basis = latent_space(corpus, (row_of[slots], weights), rarity)
    vectors = projected(row_of[slots], weights, result.basis)
    result.vectors = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    result.reach = np.zeros(FEATURES, np.float32)
    for i in range(0, len(result.basis), _SLICE):
        result.reach[corpus.features[i : i + _SLICE]] = (result.basis[i : i + _SLICE] @ result.vectors.T).max(axis=1).clip(0)
    return result


def projected_by_block(hashes: np.ndarray, first: np.ndarray, start: np.ndarray, benchmark: Benchmark) -> np.ndarray:
    """The known words of each passage in the latent space.

    Passages overlap, so blocks of ``STRIDE`` words are projected once and each passage adds up its own.
    """
    border = np.append(0, np.cumsum(-(-np.diff(first) // STRIDE)))  # the first block of each text
    text = np.searchsorted(first, start, side="right") - 1
    own = (border[text] + (start - first[text]) // STRIDE)[:, None] + np.arange(WIDTH // STRIDE)
    own[own >= border[text + 1][:, None]] = border[-1]  # beyond the text
    blocks, place = np.unique(own, return_inverse=True)
    of_text = np.minimum(np.searchsorted(border, blocks, side="right") - 1, len(first) - 2)
    begin = first[of_text] + (blocks - border[of_text]) * STRIDE
    words, filled = gathered(hashes, begin, first[of_text + 1] - begin, STRIDE)
    slots, weights = _weights(words, filled & benchmark.known[(words % np.uint64(_VOCABULARY)).astype(np.int64)], benchmark.rarity)
    parts = projected(benchmark.row_of[slots], weights, benchmark.basis)
    out = np.zeros((len(start), parts.shape[1]), np.float32)
    for column in place.reshape(own.shape).T:
        out += parts[column]
    return out


def candidates(hashes: np.ndarray, first: np.ndarray, benchmark: Benchmark) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a word position and a benchmark passage that may match there."""
    start, length = passages(first)
    known = benchmark.known[(hashes % np.uint64(_VOCABULARY)).astype(np.int64)]
    slots = (hashes % np.uint64(FEATURES)).astype(np.int64)
    weight = benchmark.rarity[slots]
    upto = np.append(0, np.cumsum(weight**2)), np.append(0, np.cumsum(weight * known * benchmark.reach[slots]))
    whole, most = (x[start + length] - x[start] for x in upto)
    likely = most >= COSINE * np.sqrt(whole.clip(0)) * 0.999  # leaves room for rounding
    start, length = start[likely], length[likely]
    found = []
    for at in range(0, len(start), 4096):
        words, filled = gathered(hashes, start[at : at + 4096], length[at : at + 4096])
        _, weights = _weights(words, filled, benchmark.rarity)
        size = np.maximum(lengths(words, weights), 1e-9)
        cosines = projected_by_block(hashes, first, start[at : at + 4096], benchmark) @ benchmark.vectors.T / size[:, None]
        i, j = np.nonzero(cosines >= COSINE)
        found.append((start[at + i], j))
    return tuple(map(np.concatenate, zip(*found))) if found else (start, start)


def matches(texts: pa.Array, benchmark: Benchmark) -> Iterator[tuple[int, int, float]]:
    """Text, item and share of the item's words found there in order, for each item that a text holds."""
    words = split_words(texts, plain=True)
    hashes = words.hashes()
    if not len(hashes):
        return
    at, passage = candidates(hashes, words.first, benchmark)
    text, item = np.searchsorted(words.first, at, side="right") - 1, benchmark.item_of[passage]
    begin = (at - benchmark.offset[passage]) // WIDTH  # where the item would begin
    best: dict[tuple[int, int], float] = {}
    for t, i, b in np.unique(np.stack([text, item, begin], axis=1), axis=0).tolist():
        own = benchmark.words[i]
        low, high = max(words.first[t], b * WIDTH - MARGIN), min(words.first[t + 1], (b + 1) * WIDTH + len(own) + MARGIN)
        around = hashes[low:high].tolist()
        share = common_subsequence(benchmark.masks[i], len(own), around) / len(own)
        beside = hashes[low : min(words.first[t + 1], high + len(benchmark.answers[i]))].tolist()
        if share >= VERBATIM or (
            share >= PARAPHRASE and stands_together(benchmark.masks[i], len(own), around) and holds(beside, benchmark.answers[i])
        ):
            best[t, i] = max(share, best.get((t, i), 0.0))
    for (t, i), share in best.items():
        yield t, i, share


def benchmark_matches(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id`` and ``share`` for each benchmark item that a document holds.

    ``benchmark`` has ``item_id``, ``text`` and, if wanted, ``answer``.
    ``share`` is the part of the item's words that stand there in order.
    Documents without a match have no row.  NULL and empty texts match nothing,
    items without an id or text are left out, and rows that are the same give the same rows.
    """
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    block = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    return reduce(DataFrame.union, [_matches_of_block(documents, benchmark.where(block == i)) for i in range(blocks)])


def _matches_of_block(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    schema = "doc_id bigint, item_id bigint, share double"
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.lower("text").alias("text"))
    items = load_benchmark(documents, benchmark.withColumn("text", F.lower("text")))
    if items is None:
        return documents.sparkSession.createDataFrame([], schema)
    shared = documents.sparkSession.sparkContext.broadcast(items)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            found = list(matches(batch.column("text"), shared.value))
            if found:
                text, item, share = zip(*found)
                yield pa.record_batch(
                    [batch.column("doc_id").take(pa.array(text)), pa.array([shared.value.ids[i] for i in item], pa.int64()), pa.array(share, pa.float64())],
                    ["doc_id", "item_id", "share"],
                )

    return documents.mapInArrow(task, schema)
