"""Which tokens of two vocabularies stand for the same stretch of text.

Each text is encoded by a byte-level vocabulary (A) and a sentence-piece one (B).
Both lists of tokens spell the same bytes, so the places where tokens end are two
ascending lists of numbers.  The shorter list searches the longer one by galloping: from the
last match on in doubling steps, then by halving.  Where both end, the text is
cut; how far the ranks moved since the last cut tells which tokens of A and B
overlap.  Two tokens that end together are linked, and links are counted over the
whole corpus to tell which token of A usually stands for one of B.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.storage import stored
from ordermart.llm.tokenizing import Tokenizer, default_tokenizer, load
from ordermart.llm.words import steps

_STEP = 1 << 20  # bytes of text whose tokens are held together
_PART = 1 << 16  # characters that are encoded at once
_SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")


class Pieces:
    """A sentence-piece vocabulary, and the bytes that each of its tokens stands for."""

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.spelt = [
            bytes([int(name[3:5], 16)]) if self.model.is_byte(i) else name.replace("▁", " ").encode()
            for i, name in enumerate(map(self.model.id_to_piece, range(self.model.get_piece_size())))
        ]
        if any(b" " in token.lstrip(b" ") for token in self.spelt):
            raise ValueError("tokens that go on after a space can't be encoded in parts")
        self.lengths = np.array([len(x) for x in self.spelt])

    def encode(self, text: str) -> list[int]:
        """The ids of a text, before which the vocabulary puts a space; none if they don't spell it.

        Long texts are encoded in parts: no token reaches across a single space
        between two words, except that it begins the next one.
        """
        if not text:
            return []
        ids = [i for part in _parts(text) for i in self.model.encode(part)]
        return ids if b"".join(map(self.spelt.__getitem__, ids)) == f" {text}".encode() else []


def _parts(text: str) -> Iterator[str]:
    start = 0
    while cut := _SINGLE_SPACE.search(text, start + _PART):
        yield text[start : cut.start()]
        start = cut.end()
    yield text[start:]


@cache
def load_pieces(path: str) -> Pieces:
    """A vocabulary that a Python process reads once."""
    return Pieces(path)


@cache
def _written(n: int) -> list[str]:
    """Each id below ``n`` followed by a comma, then each followed by ``|``, then by ``;``."""
    return [f"{i}{mark}" for mark in ",|;" for i in range(n)]


def default_vocabularies() -> tuple[str, str]:
    """The byte-level vocabulary of ``default_tokenizer`` and one of 32,000 pieces in the folder that ``TOKENIZER_DIR`` names."""
    return default_tokenizer(), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def gallop(wanted: np.ndarray, among: np.ndarray) -> np.ndarray:
    """For each value of ``wanted``, the first place in ``among`` that holds it or more.

    Both ascend.  Every search goes on from the place of an earlier value: first those of values
    far apart, then those of the values half way between them, each
    round for all its values at once.
    """
    found = np.zeros(len(wanted) + 1, np.int64)  # found[i + 1] belongs to wanted[i]
    stride = 1 << len(wanted).bit_length()
    while stride := stride >> 1:
        own = np.arange(stride, len(found), 2 * stride)
        value, low = wanted[own - 1], found[own - stride]
        high, going, step = np.full(len(own), len(among)), np.arange(len(own)), 1
        while len(going):  # doubling steps, until one reaches the value
            probe = low[going] + step - 1
            short = probe < len(among)
            short[short] = among[probe[short]] < value[going[short]]
            high[going[~short]] = np.minimum(probe[~short], len(among))
            going = going[short]
            low[going] = probe[short] + 1
            step *= 2
        while len(going := np.flatnonzero(low < high)):  # halving the last step
            middle = (low[going] + high[going]) // 2
            below = among[middle] < value[going]
            low[going[below]] = middle[below] + 1
            high[going[~below]] = middle[~below]
        found[own] = low
    return found[1:]


def common_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where in ``a`` and where in ``b`` the values stand that both hold."""
    if len(a) > len(b):
        return common_ends(b, a)[::-1]
    place = gallop(a, b)
    both = np.flatnonzero(place < len(b))
    both = both[b[place[both]] == a[both]]
    return both, place[both]


def align_texts(texts: pa.Array, tokenizer: Tokenizer, pieces: Pieces) -> pa.RecordBatch:
    """``n_a``, ``n_b``, ``groups`` and ``links`` of each text, as ``align_tokens`` describes them."""
    lists = [np.array(pieces.encode(text), np.int64) for text in texts.fill_null("").to_pylist()]
    n_b = np.array([len(x) for x in lists], np.int64)
    b = np.concatenate([*lists, np.zeros(0, np.int64)])
    spaced = pc.binary_join_element_wise("", texts.cast(pa.string()), " ")
    a, first = tokenizer.encode(pc.if_else(pa.array(n_b > 0), spaced, ""))
    a, n_a = a.astype(np.int64), np.diff(first)
    # Every text ends in both lists, so the texts of a batch can be searched as one.
    a_last, b_last = common_ends(np.cumsum(tokenizer.lengths[a]), np.cumsum(pieces.lengths[b]))
    a_many, b_many = np.diff(a_last, prepend=-1), np.diff(b_last, prepend=-1)
    # Written out, a group's tokens of A come first, then those of B.
    kinds = max(len(tokenizer.lengths), len(pieces.spelt))
    order = np.empty(len(a) + len(b), np.int64)
    a_place = np.arange(len(a)) + np.repeat(b_last + 1 - b_many, a_many)
    b_place = np.arange(len(b)) + np.repeat(a_last + 1, b_many)
    order[a_place], order[b_place] = a, b
    order[a_place[a_last]] += kinds
    order[b_place[b_last]] += 2 * kinds
    tokens, written = np.append(0, np.cumsum(n_a + n_b)), _written(kinds).__getitem__
    groups = ["".join(map(written, order[low:high].tolist()))[:-1] for low, high in zip(tokens[:-1], tokens[1:])]
    links = pa.array(a[a_last] * len(pieces.spelt) + b[b_last], pa.int64())
    cuts = pa.array(np.searchsorted(a_last, first), pa.int32())
    return pa.record_batch(
        [pa.array(n_a, pa.int64()), pa.array(n_b, pa.int64()), pa.array(groups, pa.string()), pa.ListArray.from_arrays(cuts, links)],
        ["n_a", "n_b", "groups", "links"],
    )


def align_tokens(documents: DataFrame, ranks: str, pieces: str) -> DataFrame:
    """The tokens of each text in two vocabularies, in groups that stand for the same bytes.

    ``ranks`` is the rank file of the byte-level vocabulary, ``pieces`` the model file of the other.
    Returns ``doc_id``; the numbers of tokens ``n_a`` and ``n_b``; ``groups``, such as
    ``5,7|2;9|1,4``: ids of A and B, a group after the other; and ``links``, the
    pairs of tokens that end together, one for each group, as ``id of A * size of B + id of B``.
    NULL and empty texts have no tokens, nor do texts that a vocabulary can't spell.
    Rows with the same id, or none, are handled one by one; other columns play no part.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches, limit=_STEP):
            found = align_texts(batch.column("text"), load(ranks), load_pieces(pieces))
            yield pa.record_batch([batch.column("doc_id"), *found.columns], ["doc_id", *found.schema.names])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(task, "doc_id bigint, n_a bigint, n_b bigint, groups string, links array<bigint>")


def count_links(aligned: DataFrame, pieces: int) -> DataFrame:
    """Each link of the corpus with its ``count``, and whether no link of its token of B (one of ``pieces``) has more."""
    counts = aligned.select(F.explode("links").alias("link")).groupBy("link").count()
    best = counts.groupBy((F.col("link") % pieces).alias("b")).agg(F.max("count").alias("most"))
    return counts.join(best, F.col("link") % pieces == F.col("b")).select("link", "count", (F.col("count") == F.col("most")).alias("best"))


def weigh_links(documents: DataFrame, ranks: str, pieces: str) -> DataFrame:
    """``align_tokens`` with the support that the corpus gives to each text's links.

    ``count_sum`` adds up how often each link occurs in the corpus; ``n_best`` counts the
    links that are their token of B's most frequent.  The aligned texts are
    stored once and read twice.  The counts of all links are shared with every task: of two tokens that end
    together one is an end of the other, so the number of
    different links is below twice the letters of both vocabularies, whatever the corpus.
    """
    aligned = stored(align_tokens(documents, ranks, pieces), "aligned-tokens")
    table = count_links(aligned, len(load_pieces(pieces).spelt)).toArrow().sort_by("link")
    shared = documents.sparkSession.sparkContext.broadcast(tuple(table.column(c).to_numpy() for c in ("link", "count", "best")))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, count, best = shared.value
        for batch in batches:
            links = batch.column("links")
            place = np.searchsorted(known, links.flatten().to_numpy())
            ends = np.cumsum(pc.list_value_length(links).to_numpy(zero_copy_only=False))
            sums = [np.diff(np.append(0, np.cumsum(x[place], dtype=np.int64))[ends], prepend=0) for x in (count, best)]
            yield pa.record_batch([*batch.columns, *map(pa.array, sums)], [*batch.schema.names, "count_sum", "n_best"])

    return aligned.mapInArrow(task, "doc_id bigint, n_a bigint, n_b bigint, groups string, links array<bigint>, count_sum bigint, n_best bigint")
