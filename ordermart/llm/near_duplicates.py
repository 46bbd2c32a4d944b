"""Near-duplicate documents by weighted similarity of their word shingles.

A document is the set of its five-word shingles, each weighted by how often it
occurs there and how rare it is in the corpus (TF-IDF).  Two documents are near
duplicates where the weighted Jaccard similarity of these sets is at least 0.8.

1. Document frequencies are counted over all texts in ``SLOTS`` hashed slots, a
   table whose size doesn't depend on the corpus.
2. Consistent weighted sampling (Ioffe's improved scheme) draws samples that two documents
   share with a probability equal to their similarity.  Bands of samples put
   likely duplicates into common buckets.
3. In a bucket, a maximum spanning tree over the similarities that the samples suggest
   links members that belong together without comparing all texts with each
   other.  Large buckets are split, and the most central members of each piece
   meet again in the next round.  Members that this doesn't tie to most of
   their bucket then meet all of it.
4. Suggested pairs are verified on their whole texts, and the verified links
   make up classes.  Equal texts take part once.
5. Samples only estimate which texts are nearest, so groups that suggested pairs tie together but
   links don't are searched exactly.  Two similar texts always share one of the rarest shingles that make up a fifth of
   each one's weight.  Texts of different classes that share such a shingle are compared, and all that they are tied to by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.components import components
from ordermart.llm.frequencies import slot_frequencies
from ordermart.llm.storage import stored
from ordermart.llm.words import STEP_BYTES, mixed, split_words, steps, window_hashes

SHINGLE = 5
SIMILARITY = 0.8
SLOTS = 1 << 18
BANDS, ROWS = 14, 4  # two texts of similarity 0.8 miss each other in all bands once in 1,500 times
GROUP = 1024  # members of a bucket that one tree spans
CENTRES = 16
FEW = 16

_DRAWS = 1 << 16
_random = np.random.default_rng(20)
# Of each slot of random draws: two Gamma(2, 1) variables and a uniform one.
_R = _random.gamma(2, 1, _DRAWS)
_LOG_C = np.log(_random.gamma(2, 1, _DRAWS))
_BETA = _random.random(_DRAWS)
# A different multiplier for each sample deals the draws out anew.
_DEALS = _random.integers(0, 1 << 63, (BANDS * ROWS, 1), np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(texts: pa.Array) -> Iterator[np.ndarray]:
    """The hashed shingles of each text; of one that is shorter, all its words together."""
    words = split_words(texts)
    hashes = words.hashes()
    windows = window_hashes(hashes, SHINGLE)
    for start, end in zip(words.first[:-1], words.first[1:]):
        if end - start >= SHINGLE:
            yield windows[start : end - SHINGLE + 1]
        else:
            yield window_hashes(hashes[start:end], end - start) if end > start else hashes[:0]


def slot_weights(documents: DataFrame) -> np.ndarray:
    """The rarity of the shingles of each slot: one and the decimal logarithm of the share of texts, inverted."""
    n, counts = slot_frequencies(documents, shingles, SLOTS)
    return 1 + np.log10((1 + n) / (1 + counts))


def weighted(own: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles in ascending order, and their weights."""
    distinct, counts = np.unique(own, return_counts=True)
    return distinct, counts * weights[(distinct % np.uint64(SLOTS)).astype(np.int64)]


def draw_samples(own: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """One consistent weighted sample of a set for each row of all bands, hashed."""
    best, sample = None, None
    for at in range(0, len(own), 4096):
        part = own[at : at + 4096]
        draw = ((part * _DEALS) >> np.uint64(48)).astype(np.int64)
        r = _R[draw]
        step = np.floor(np.log(weight[at : at + 4096]) / r + _BETA[draw])
        key = _LOG_C[draw] - r * (step - _BETA[draw] + 1)
        least = key.argmin(axis=1)[:, None]
        found = mixed(part[least[:, 0]] ^ (np.take_along_axis(step, least, 1)[:, 0].astype(np.int64).view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))
        key = np.take_along_axis(key, least, 1)[:, 0]
        if best is None:
            best, sample = key, found
        else:
            sample = np.where(key < best, found, sample)
            best = np.minimum(key, best)
    return sample


def _sample(weights):
    """Task over documents: 16 bits of each sample, and a hash of each band."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            samples, bands = [], []
            for own in shingles(batch.column("text")):
                if not len(own):
                    samples.append(None)
                    bands.append([])
                    continue
                drawn = draw_samples(*weighted(own, weights.value))
                samples.append(drawn.astype(np.uint16).tobytes())
                bands.append(window_hashes(drawn, ROWS)[::ROWS].view(np.int64))
            yield pa.record_batch(
                [batch.column("doc_id"), batch.column("digest"), pa.array(samples, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                ["doc_id", "digest", "samples", "bands"],
            )

    return task


def spanning_links(samples: np.ndarray, least: float = SIMILARITY - 0.3) -> tuple[list[tuple[int, int]], np.ndarray]:
    """Pairs of rows to verify, and all rows from the most central one.

    The pairs are a maximum spanning tree over the share of samples that two
    rows have in common, and each row's two nearest others.  Shares that can't
    come from near duplicates but by a chance of one in a hundred thousand are left out.
    """
    n = len(samples)
    if n == 2:
        return ([(0, 1)] if (samples[0] == samples[1]).mean() >= least else []), np.arange(2)
    share = np.stack([(samples == row).mean(axis=1) for row in samples])
    central = np.argsort(-share.sum(axis=1), kind="stable")
    np.fill_diagonal(share, -1)
    near = np.argpartition(-share, 1, axis=1)[:, :2]
    pairs = {(min(i, j), max(i, j)) for i in range(n) for j in near[i].tolist() if share[i, j] >= least}
    start = int(central[0])
    closest, nearness = np.full(n, start), share[start].copy()
    outside = np.ones(n, bool)
    outside[start] = False
    for _ in range(n - 1):
        new = int(np.where(outside, nearness, -2).argmax())
        outside[new] = False
        if nearness[new] >= least:
            pairs.add((min(new, int(closest[new])), max(new, int(closest[new]))))
        better = share[new] > nearness
        closest[better], nearness[better] = new, share[new][better]
    return sorted(pairs), central


def _link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task over pieces of buckets: pairs to verify; of a split bucket also its central members, for the next round."""
    for batch in batches:
        rows = []
        for bucket, pieces, members in zip(*(batch.column(c) for c in ("bucket", "pieces", "members"))):
            ids = members.values.field("doc_id").to_pylist()
            samples = np.frombuffer(b"".join(members.values.field("samples").to_pylist()), np.uint16).reshape(len(ids), -1)
            if len(ids) > 1:
                pairs, central = spanning_links(samples)
                rows += [(None, ids[i], ids[j], None) for i, j in pairs]
            else:
                central = [0]
            if pieces.as_py() > 1:
                rows += [(bucket.as_py(), ids[i], None, samples[i].tobytes()) for i in central[:CENTRES]]
        columns = zip(*rows) if rows else ((), (), (), ())
        yield pa.record_batch(
            [pa.array(x, t) for x, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.binary()))], ["bucket", "a", "b", "samples"]
        )


def stray_pairs(members: DataFrame, pairs: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` from split buckets: members that ``pairs`` don't tie to the largest group there meet all others.

    Of two members in different groups one at least is such a stray, so no two stay apart unseen.
    """
    groups = components(pairs).select(F.col("node").alias("doc_id"), F.col("root").alias("group"))
    split = members.groupBy("bucket").agg(F.count("*").alias("n")).where(F.col("n") > GROUP)
    placed = stored(
        members.join(split, "bucket").join(groups, "doc_id", "left").withColumn("group", F.coalesce("group", "doc_id")), "split-buckets"
    )
    largest = placed.groupBy("bucket", "group").agg(F.count("*").alias("size")).groupBy("bucket").agg(
        F.max(F.struct("size", "group")).alias("most"), F.sum("size").alias("whole")
    )
    apart = largest.select(
        "bucket", F.col("most.group").alias("main"), F.ceil(F.col("whole") / GROUP).alias("pieces"),
        F.ceil((F.col("whole") - F.col("most.size")) / GROUP).alias("stray_pieces"),
    ).where("stray_pieces > 0")
    placed = placed.join(apart, "bucket")

    def met(rows: DataFrame, own: str, other: str) -> DataFrame:
        piece = F.pmod(F.xxhash64("doc_id", "bucket"), own)
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1))
        return rows.withColumn(f"of_{own}", piece).withColumn(f"of_{other}", every).select("bucket", "of_pieces", "of_stray_pieces", "doc_id", "samples")

    cells = met(placed, "pieces", "stray_pieces").union(met(placed.where("`group` <> main"), "stray_pieces", "pieces")).distinct()
    linked = cells.groupBy("bucket", "of_pieces", "of_stray_pieces").agg(F.collect_list(F.struct("doc_id", "samples")).alias("members"))
    return stored(
        linked.select("bucket", F.lit(1).alias("pieces"), "members").mapInArrow(_link, "bucket bigint, a bigint, b bigint, samples binary")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")),
        "stray-pairs",
    )


def likely_pairs(texts: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of documents that share a bucket and many samples.

    They tie together all members of a bucket that any such pairs do.
    """
    every = members = texts.select("doc_id", "samples", F.posexplode("bands").alias("band", "value")).select(
        F.xxhash64("band", "value").alias("bucket"), "doc_id", "samples"
    )
    found = []
    while True:
        sizes = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
        pieces = F.ceil(F.col("n") / GROUP)
        pieces_of = members.join(sizes, "bucket").groupBy(
            "bucket", pieces.alias("pieces"), F.pmod(F.xxhash64("doc_id", "bucket"), pieces).alias("piece")
        )
        linked = stored(
            pieces_of.agg(F.collect_list(F.struct("doc_id", "samples")).alias("members"))
            .mapInArrow(_link, "bucket bigint, a bigint, b bigint, samples binary"),
            "likely-pairs",
        )
        found.append(linked.where("b is not null").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")))
        members = linked.where("b is null").select("bucket", F.col("a").alias("doc_id"), "samples")
        if members.isEmpty():
            break
    pairs = found[0]
    for more in found[1:]:
        pairs = pairs.union(more)
    if len(found) > 1:
        pairs = pairs.union(stray_pairs(every, pairs))
    return pairs.distinct()


def weighted_jaccard(left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]) -> float:
    _, i, j = np.intersect1d(left[0], right[0], assume_unique=True, return_indices=True)
    common = np.minimum(left[1][i], right[1][j]).sum()
    return float(common / (left[1].sum() + right[1].sum() - common))


def _verify(weights):
    """Task over pairs with their texts: those that are similar enough."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches, "text_a"):
            sides = [[weighted(own, weights.value) for own in shingles(batch.column(c))] for c in ("text_a", "text_b")]
            similar = [weighted_jaccard(*pair) >= SIMILARITY for pair in zip(*sides)]
            yield batch.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))

    return task


def occurrences(own: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A key and a weight for each shingle of a text.

    A shingle's second occurrence counts as another shingle, so that the common weight of two texts is a sum over what both have.
    """
    own, at = np.sort(own), np.arange(len(own))
    nth = at - np.maximum.accumulate(np.where(np.append(True, own[1:] != own[:-1])[: len(own)], at, 0))
    return mixed(own + nth.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), weights[(own % np.uint64(SLOTS)).astype(np.int64)]


def rarest_keys(own: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Keys of the rarest shingles of a text, of which any similar text has at least one among its own rarest.

    All texts rank shingles alike.  What two similar texts share weighs at least ``SIMILARITY`` of either text, so
    the first shingle that they share comes before less than that is left.
    """
    keys, values = occurrences(own, weights)
    order = np.lexsort((keys, -values))
    left = np.cumsum(values[order][::-1])[::-1]
    return keys[order][left >= SIMILARITY * values.sum() * (1 - 1e-9)]


def similar_links(texts: list[np.ndarray], weights: np.ndarray) -> list[tuple[int, int]]:
    """Links between similar texts, given by their shingles: enough to join all that any similar pairs join.

    All pairs are compared.
    """
    n = len(texts)
    keys, values = zip(*(occurrences(own, weights) for own in texts))
    text, key, value = np.repeat(np.arange(n), [len(own) for own in texts]), np.concatenate(keys), np.concatenate(values)
    total = np.bincount(text, value, n)
    order = np.argsort(key, kind="stable")
    text, key, value = text[order], key[order], value[order]
    first = np.flatnonzero(np.append(True, key[1:] != key[:-1])[: len(key)])
    holders = np.diff(np.append(first, len(key)))
    # What few texts have is added pair by pair, what many have by matrix products.
    few = np.repeat(holders <= FEW, holders)
    common = np.zeros((n, n))
    for apart in range(1, FEW):
        i = np.flatnonzero(few[:-apart] & (key[:-apart] == key[apart:]))
        if not len(i):
            break
        common += np.bincount(text[i] * n + text[i + apart], value[i], n * n).reshape(n, n)
    common += common.T
    column = np.repeat(np.cumsum(holders > FEW) - 1, holders)[~few]
    text, value = text[~few], value[~few]
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 2048):
        part = slice(*np.searchsorted(column, (start, start + 2048)))
        held, weighed = np.zeros((2, n, 2048))
        held[text[part], column[part] - start] = 1
        weighed[text[part], column[part] - start] = value[part]
        common += weighed @ held.T
    similar = common >= SIMILARITY * (total[:, None] + total - common) * (1 - 1e-12)
    links, waiting = [], np.ones(n, bool)
    for start in range(n):
        reached = [start] if waiting[start] else []
        waiting[start] = False
        while reached:
            at = reached.pop()
            new = np.flatnonzero(similar[at] & waiting).tolist()
            waiting[new] = False
            links += [(at, other) for other in new]
            reached += new
    return links


def _compare(weights):
    """Task over the texts of two pieces of a group: links between similar ones."""

    def task(table: pa.Table) -> pa.Table:
        ids = table.column("doc_id").to_numpy()
        links = np.array(similar_links(list(shingles(table.column("text"))), weights.value), np.int64).reshape(-1, 2)
        return pa.table({"a": ids[links[:, 0]], "b": ids[links[:, 1]]})

    return task


def _rarest(weights):
    """Task over texts: a row for each of their rarest shingles."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            keys = [rarest_keys(own, weights.value) for own in shingles(batch.column("text"))]
            rows = batch.select(["group", "class", "doc_id"]).take(pa.array(np.repeat(np.arange(len(keys)), [len(own) for own in keys])))
            yield pa.record_batch([*rows.columns, pa.array(np.concatenate(keys).view(np.int64))], ["group", "class", "doc_id", "key"])

    return task


def with_roots(links: DataFrame) -> DataFrame:
    """``doc_id`` and ``group`` of all documents that ``links`` tie to others."""
    groups = components(links).select(F.col("node").alias("doc_id"), F.col("root").alias("group"))
    return groups.union(groups.select("group", "group")).distinct()


def remaining_links(pairs: DataFrame, roots: DataFrame, by_id: DataFrame, weights) -> DataFrame:
    """All links ``a``, ``b`` that are missing between texts that ``pairs`` tie together but ``roots`` don't.

    Of such a group, only texts meet that one of their rarest shingles ties to a text of another class.
    They are cut into pieces, and each two pieces meet in a task of their own.
    """
    class_of = roots.select(F.col("node").alias("doc_id"), F.col("root").alias("class"))
    ends = pairs
    for end in ("a", "b"):
        ends = ends.join(class_of.select(F.col("doc_id").alias(end), F.col("class").alias(f"class_{end}")), end, "left")
    # Links have tied each class together already, so only what ties classes to each other is left to follow.
    between = ends.select(F.coalesce("class_a", "a").alias("a"), F.coalesce("class_b", "b").alias("b")).where("a <> b")
    tied = stored(with_roots(between).withColumnRenamed("doc_id", "class"), "tied-classes")
    # A class is named by one of its documents, which has no row among the roots.
    classes = tied.select("group", "class", F.col("class").alias("doc_id")).union(class_of.join(tied, "class").select("group", "class", "doc_id"))
    # The texts of a group of two have been compared.
    parted = classes.groupBy("group").agg(F.min("class").alias("least"), F.max("class").alias("most"), F.count("*").alias("n")).where("least < most and n > 2")
    texts = stored(classes.join(parted.select("group"), "group").join(by_id, "doc_id").select("group", "class", "doc_id", "text"), "resembling-texts")
    keys = stored(texts.mapInArrow(_rarest(weights), "group bigint, class bigint, doc_id bigint, key bigint"), "rarest-shingles")
    shared = keys.groupBy("group", "key").agg(F.min("class").alias("least"), F.max("class").alias("most"), F.min("doc_id").alias("first"))
    sharing = keys.join(shared.where("least < most"), ["group", "key"]).select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    members = stored(with_roots(sharing).join(texts.select("doc_id", "text"), "doc_id"), "comparable-texts")
    pieces = F.ceil(F.greatest(F.count("*") / GROUP, F.sum(F.octet_length("text")) / STEP_BYTES))
    placed = members.join(members.groupBy("group").agg(pieces.alias("pieces")), "group").withColumn("piece", F.pmod(F.xxhash64("doc_id", "group"), "pieces"))
    met = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("pieces") - 1))).where("other <> piece or pieces = 1")
    return (
        met.select("group", F.least("piece", "other").alias("i"), F.greatest("piece", "other").alias("j"), "doc_id", "text")
        .groupBy("group", "i", "j")
        .applyInArrow(_compare(weights), "a bigint, b bigint")
    )


def near_duplicate_classes(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``class_id``, the least id of the near duplicates it belongs to.

    Every document has one row.  Documents are in one class if verified links
    join them, directly or through others.  A text without words is like no other, so each such
    document is its own class; so is one without an id, unless a document with an id has the same text.  Rows that share an id are taken for one document.
    """
    weights = documents.sparkSession.sparkContext.broadcast(slot_weights(documents))
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.sha2("text", 256).alias("digest"))
    sampled = stored(rows.mapInArrow(_sample(weights), "doc_id bigint, digest string, samples binary, bands array<bigint>"), "samples")
    worded = sampled.where("samples is not null")
    texts = stored(
        worded.groupBy("digest").agg(F.min("doc_id").alias("doc_id"), F.first("samples").alias("samples"), F.first("bands").alias("bands")),
        "distinct-texts",
    )
    pairs = likely_pairs(texts.where("doc_id is not null"))
    by_id = rows.select("doc_id", "text")
    with_a = pairs.join(by_id.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
    with_both = with_a.join(by_id.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
    links = with_both.select("a", "b", "text_a", "text_b").mapInArrow(_verify(weights), "a bigint, b bigint")
    roots = components(links)
    more = stored(remaining_links(pairs, roots, by_id, weights), "remaining-links")
    if not more.isEmpty():
        roots = components(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).union(more))
    firsts = texts.select("digest", F.col("doc_id").alias("first_id")).join(
        roots.withColumnRenamed("node", "first_id"), "first_id", "left"
    )
    classes = firsts.select(F.col("digest").alias("text"), F.coalesce("root", "first_id").alias("class_id"))
    own_text = F.when(F.col("samples").isNotNull(), F.col("digest"))
    return sampled.select("doc_id", own_text.alias("text")).join(classes, "text", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id")
    )
