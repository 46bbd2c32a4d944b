"""Token alignment, periodic runs and toxicity on small tables that the tests build, against brute force."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ordermart.llm import token_alignment
from ordermart.llm.queries import periodic_runs
from ordermart.llm.repetitions import find_runs, word_runs
from ordermart.llm.token_alignment import align_tokens, common_ends, default_vocabularies, gallop, load_pieces, weigh_links
from ordermart.llm.tokenizing import load
from ordermart.llm.toxicity import TOXIC, fit_toxicity, score_toxicity

SCHEMA = "doc_id bigint, text string, links string, score string"

#: Invented texts: spaces in odd places, marks of special tokens, several alphabets, and one that a vocabulary can't spell.
TEXTS = [
    "a  b \n c\t d  ", " ", "", None, "<s> hello</s> <|endoftext|> <0x41>", "nul\x00 and   wide　space \u0085 q",
    "नमस्ते दुनिया 你好 世界 é", "the same words again and again", "the same words again and again", "a▁b", "word " * 40,
]


def _aligned_by_hand(text: str | None) -> list[tuple[list[int], list[int]]]:
    """Groups of tokens, from the sets of places where tokens end; the whole text is encoded at once."""
    ranks, pieces = default_vocabularies()
    a, b = load(ranks).encoding, load_pieces(pieces)
    if not text or "▁" in text:
        return []
    ids = a.encode_ordinary(f" {text}"), b.model.encode(text)
    ends = [np.cumsum([len(x) for x in spelt]).tolist() for spelt in (map(a.decode_single_token_bytes, ids[0]), map(b.spelt.__getitem__, ids[1]))]
    groups, done = [], (0, 0)
    for end in sorted(set(ends[0]) & set(ends[1])):
        upto = ends[0].index(end) + 1, ends[1].index(end) + 1
        groups.append((ids[0][done[0] : upto[0]], ids[1][done[1] : upto[1]]))
        done = upto
    return groups


def test_gallop_finds_the_first_place_that_is_not_less():
    rng = np.random.default_rng(3)
    for n, m in ((0, 5), (5, 0), (1, 1), (40, 400), (300, 30), (257, 256)):
        a, b = (np.unique(rng.integers(0, 500, size)) for size in (n, m))
        assert gallop(a, b).tolist() == np.searchsorted(b, a).tolist()
        left, right = common_ends(a, b)
        assert a[left].tolist() == b[right].tolist() == np.intersect1d(a, b).tolist()


@pytest.mark.parametrize("part", [3, 1 << 16])
def test_long_texts_are_encoded_in_parts_as_if_whole(monkeypatch, part):
    monkeypatch.setattr(token_alignment, "_PART", part)
    ranks, pieces = default_vocabularies()
    found = token_alignment.align_texts(pa.array(TEXTS, pa.string()), load(ranks), load_pieces(pieces)).column("groups").to_pylist()
    assert found == [";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in _aligned_by_hand(text)) for text in TEXTS]


def test_links_are_counted_over_all_texts(spark):
    rows = [(None if text == " " else i, text, "x", "y") for i, text in enumerate(TEXTS)]
    documents = spark.createDataFrame(rows, SCHEMA).repartition(3)
    size = len(load_pieces(default_vocabularies()[1]).spelt)
    own = {row[0]: [(a[-1], b[-1]) for a, b in _aligned_by_hand(row[1])] for row in rows}
    counts = Counter(link for links in own.values() for link in links)
    most = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    found = {row["doc_id"]: row for row in weigh_links(documents, *default_vocabularies()).collect()}
    assert found.keys() == own.keys()
    for doc, links in own.items():
        assert found[doc]["links"] == [a * size + b for a, b in links]
        assert found[doc]["count_sum"] == sum(counts[link] for link in links)
        assert found[doc]["n_best"] == sum(counts[link] == most[link[1]] for link in links)
    nothing = spark.createDataFrame([], SCHEMA)
    assert align_tokens(nothing, *default_vocabularies()).count() == 0
    assert weigh_links(nothing, *default_vocabularies()).count() == 0


def _runs_by_hand(words: list[str], least: int) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - start + period >= max(least, 2 * period):
                found.setdefault((start, end - start + period), period)
            start = end + 1
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda run: (run[0], run[2]))


def test_runs_equal_brute_force():
    rng = random.Random(1)
    for _ in range(60):
        texts = []
        for _ in range(rng.randint(1, 6)):
            words: list[str] = []
            while len(words) < rng.randint(0, 150):
                words += [rng.choice("abcd"[: rng.randint(1, 4)]) for _ in range(rng.randint(1, 9))] * rng.randint(1, 6)
            texts.append(words)
        least = rng.choice((2, 5, 12))
        found: list[list[tuple]] = [[] for _ in texts]
        for text, *run in zip(*(x.tolist() for x in word_runs(pa.array([" ".join(words) for words in texts] + [None]), least))):
            found[text].append(tuple(run))
        assert found == [_runs_by_hand(words, least) for words in texts]


def test_runs_of_odd_rows(spark):
    unit = "one two three four"
    rows = [(1, f"start {' '.join([unit] * 4)} end"), (1, "same " * 50), (None, None), (2, ""), (3, "a b c"), (4, "same " * 200_000)]
    documents = spark.createDataFrame([(*row, "x", "y") for row in rows], SCHEMA)
    found = {(row["doc_id"], row["n_words"]): row for row in find_runs(documents).collect()}
    assert [tuple(run) for run in found[1, 18]["runs"]] == [(1, 16, 4)]
    assert found[1, 18]["text"] == f"start {unit} end"
    assert (found[1, 50]["text"], found[4, 200_000]["text"], found[3, 3]["text"]) == ("same", "same", "a b c")
    assert found[None, 0]["runs"] == found[2, 0]["runs"] == []
    digest = {(row["doc_id"], row["length"]): row for row in periodic_runs(documents).collect()}
    assert digest[1, 16]["exponent_milli"] == 4000 and digest[1, 16]["start"] == 1
    assert digest[3, None]["n_runs"] == 0 and digest[3, None]["runs_sha256"].startswith("e3b0c442")  # of no bytes
    assert find_runs(spark.createDataFrame([], SCHEMA)).count() == 0


def test_toxicity_on_texts_it_has_not_seen(spark):
    """The insults are invented words; one in five documents holds some."""
    rng = np.random.default_rng(5)
    insults = ["grumblefang", "snotwhistle", "mudbrained"]
    rows, labels = [], []
    for i in range(1200):
        words = [f"w{x}" for x in rng.integers(0, 800, 40)]
        if i % 5 == 0:
            words[3], words[20] = rng.choice(insults), f"{rng.choice(insults)}s"
        rows.append((i, " ".join(words), None, "x"))
        labels.append((i, int(i % 5 == 0)))
    documents = spark.createDataFrame(rows, SCHEMA)
    known = F.col("doc_id") < 900
    table = spark.createDataFrame(labels + [(1, None), (None, 1), (0, 0)], "doc_id bigint, toxic int")
    model = fit_toxicity(documents.where(known), table.where(known))
    unseen = documents.where(~known).unionByName(spark.createDataFrame([(5000, None, "x", "y"), (None, "", "x", "y")], SCHEMA))
    found = score_toxicity(unseen, model, "toxicity").collect()
    assert len(found) == 302 and all(0 <= row["toxicity"] <= 1 for row in found)
    right = [(row["toxicity"] >= TOXIC) == (row["doc_id"] is not None and row["doc_id"] < 5000 and row["doc_id"] % 5 == 0) for row in found]
    assert np.mean(right) > 0.98
    nothing = spark.createDataFrame([], SCHEMA)
    empty = fit_toxicity(nothing, table.limit(0))
    assert score_toxicity(nothing, empty).count() == 0 and score_toxicity(documents, empty).where("score >= 0.3").count() == 0
