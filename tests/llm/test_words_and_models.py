"""The arrays behind the corpus operators, against plain Python."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from ordermart.llm.boosted_trees import fit_trees
from ordermart.llm.decontamination import common_subsequence, places
from ordermart.llm.near_duplicates import BANDS, ROWS, draw_samples, spanning_links, weighted_jaccard
from ordermart.llm.token_packing import build_shard, pack, position_ids
from ordermart.llm.tokenizing import default_tokenizer, load
from ordermart.llm.words import split_words, steps, window_hashes

# Invented for the tests: odd spacing, other alphabets, empty and NULL texts.
TEXTS = ["", None, " ", "a", "one two  three\n\tfour ", "éa b\xa0c", "two", "one two", "x" * 300 + " y", "\x1c z", "end", ""]


def test_words_are_those_of_ascii_white_space():
    words = split_words(pa.array(TEXTS, pa.string()))
    raw = words.data.tobytes()
    for i, text in enumerate(TEXTS):
        own = slice(words.first[i], words.first[i + 1])
        assert [raw[a:b] for a, b in zip(words.starts[own], words.ends[own])] == (text or "").encode().split()
    hashes = words.hashes().tolist()
    spelled = [raw[a:b] for a, b in zip(words.starts, words.ends)]
    assert len(set(hashes)) == len(set(spelled)) == len(set(zip(hashes, spelled)))


@pytest.mark.parametrize("width", [1, 2, 3, 5, 20])
def test_window_hashes_tell_windows_apart(width):
    values = np.random.default_rng(1).integers(0, 3, 400).astype(np.uint64)
    windows = [tuple(values[i : i + width]) for i in range(len(values) - width + 1)]
    hashes = window_hashes(values, width).tolist()
    assert len(hashes) == len(windows)
    assert len(set(hashes)) == len(set(windows)) == len(set(zip(hashes, windows)))


def test_steps_keep_every_row():
    batch = pa.record_batch([pa.array(TEXTS, pa.string())], ["text"])
    parts = list(steps(iter([batch]), limit=5))
    assert [x for part in parts for x in part.column("text").to_pylist()] == TEXTS
    assert len(parts) > 3


def test_samples_agree_as_often_as_sets_do():
    rng = np.random.default_rng(3)
    shingles = np.sort(rng.integers(1, 1 << 62, 240).astype(np.uint64))
    weights = rng.uniform(1, 5, 240)
    shares, similarities = [], []
    for cut in (10, 40, 100):
        left, right = (shingles[cut:], weights[cut:]), (shingles[:-cut], weights[:-cut])
        samples = [draw_samples(*side) for side in (left, right)]
        assert len(samples[0]) == BANDS * ROWS
        shares.append((samples[0] == samples[1]).mean())
        similarities.append(weighted_jaccard(left, right))
    assert np.abs(np.subtract(shares, similarities)).max() < 0.2
    assert weighted_jaccard((shingles, weights), (shingles, weights)) == pytest.approx(1)


def test_spanning_links_join_all_members_that_are_alike():
    rng = np.random.default_rng(5)
    base = rng.integers(0, 1 << 16, (2, 40)).astype(np.uint16)
    samples = np.repeat(base, 20, axis=0)
    for row in samples:
        row[rng.integers(0, 40, 4)] = rng.integers(0, 1 << 16)
    links, central = spanning_links(samples)
    assert len(links) <= 3 * len(samples) and len(central) == len(samples)
    root = list(range(40))
    for a, b in links:
        root = [root[a] if x == root[b] else x for x in root]
    assert len(set(root[:20])) == len(set(root[20:])) == 1 and root[0] != root[-1]


def test_common_subsequence_against_the_table_method():
    rng = np.random.default_rng(7)
    for _ in range(50):
        a, b = rng.integers(0, 6, rng.integers(1, 70)).tolist(), rng.integers(0, 6, rng.integers(0, 70)).tolist()
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        assert common_subsequence(places(a), len(a), b) == table[-1][-1]


def test_trees_learn_a_rule_and_hold_out_rows_follow_it():
    rng = np.random.default_rng(9)
    values = rng.normal(size=(4000, 5))
    labels = ((values[:, 0] > 0.3) ^ (values[:, 1] > 0)).astype(float)
    scores = fit_trees(values[:3000], labels[:3000]).score(values[3000:])
    assert ((scores > 0.5) == (labels[3000:] > 0)).mean() > 0.97
    one_sided = fit_trees(values[:50], np.ones(50)).score(values)
    assert (one_sided > 0.9).all() and (one_sided <= 1).all()
    assert fit_trees(values[:0], labels[:0]).score(values).tolist() == [0.5] * 4000


def test_packing_is_best_fit_decreasing():
    sizes = np.random.default_rng(11).integers(1, 65, 500)
    rows = pack(sizes, 64)
    assert sorted(i for row in rows for i in row) == list(range(500))
    free, expected = [], {}
    for piece in np.argsort(-sizes, kind="stable").tolist():
        fits = [room for room in free if room >= sizes[piece]]
        room = min(fits) if fits else 64
        if fits:
            free.remove(room)
        free.append(room - sizes[piece])
        expected[piece] = room
    assert sorted(64 - sizes[row].sum() for row in rows) == sorted(free)


def test_shard_positions_restart_at_each_segment():
    pieces = [(1, 0, np.arange(1, 5)), (1, 4, np.arange(5, 7)), (2, 0, np.arange(7, 8))]
    shard, manifest = build_shard(pieces, 4, 9, np.dtype(np.uint16))
    assert shard["ids"].tolist() == [[1, 2, 3, 4], [5, 6, 7, 9]]
    assert shard["cu_seqlens"].tolist() == [0, 4, 6, 7, 8]
    assert position_ids(shard).tolist() == [[0, 1, 2, 3], [0, 1, 0, 0]]
    assert [row["doc_ids"] for row in manifest] == [[1], [1, 2]]


def test_tokens_are_those_of_whole_texts():
    tokenizer = load(default_tokenizer())
    # Invented: spaces of other alphabets next to plain ones group in their own ways.
    texts = [*TEXTS, "a　 b　  c", "it's  we'll , , ,\n\n x", " lead", "trail ", "word word word", " word", "12 34 word"]
    ids, first = tokenizer.encode(pa.array(texts, pa.string()))
    for i, text in enumerate(texts):
        assert ids[first[i] : first[i + 1]].tolist() == tokenizer.encoding.encode_ordinary(text or "")
