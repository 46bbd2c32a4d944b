"""Corpus operators on small tables that the tests build, against brute force."""

from __future__ import annotations

import hashlib
import re
import time
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ordermart.llm import decontamination, near_duplicates, vector_search
from ordermart.llm.chat_perspectives import rotate_perspectives
from ordermart.llm.components import components
from ordermart.llm.decontamination import benchmark_matches
from ordermart.llm.language_id import identify_languages, visible_text
from ordermart.llm.near_duplicates import SIMILARITY, near_duplicate_classes, rarest_keys, shingles, slot_weights, weighted, weighted_jaccard
from ordermart.llm.quality import fit_quality, is_held_out, score_quality
from ordermart.llm.repeated_passages import remove_repeated_passages
from ordermart.llm.source_mixing import mix_sources
from ordermart.llm.token_packing import pack_documents, read_segments
from ordermart.llm.tokenizing import default_tokenizer, load
from ordermart.llm.vector_search import scaled_floor, top_inner_products
from ordermart.llm.web_archives import find_records, read_archives, read_records, write_archives

DOCUMENTS = "doc_id bigint, text string, lang string, source string, starts string, score double"


def _sentence(rng, n: int) -> str:
    return " ".join(f"w{x}" for x in rng.integers(0, 5000, n))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Invented texts: copies, near copies, a shared passage, one long text, and rows with NULLs."""
    rng = np.random.default_rng(0)
    shared = _sentence(rng, 30)
    texts = [_sentence(rng, int(n)) for n in rng.integers(5, 200, 40)]
    texts += [f"{_sentence(rng, 20)} {shared} {_sentence(rng, 20)}" for _ in range(12)]
    base = _sentence(rng, 150)
    for i in range(8):
        words = base.split()
        words[10 * i + 5] = f"changed{i}"
        texts.append(" ".join(words))
    texts += [base] * 5 + ["same " * 60, _sentence(rng, 30_000), "", None, " \n ", "one", "one"]
    return [(i, text, "en", None if i % 9 == 0 else f"s{i % 4}", "x", 0.5) for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame([*rows, (None, "no id", None, None, None, None)], DOCUMENTS).repartition(5)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCUMENTS)


def test_repeated_passages(documents, rows, nothing):
    expected, seen = {}, set()
    for doc, text, *_ in rows:
        words = (text or "").encode().split()
        gone = np.zeros(len(words), bool)
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            gone[i : i + 20] |= window in seen
            seen.add(window)
        expected[doc] = (len(words), int(gone.sum()), b" ".join(w for w, g in zip(words, gone) if not g).decode())
    found = {row[0]: tuple(row)[1:] for row in remove_repeated_passages(documents).collect()}
    assert found.pop(None) == (2, 0, "no id")
    assert found == expected
    assert remove_repeated_passages(nothing).count() == 0


def test_repeated_rows_keep_what_one_keeps(spark):
    """Rows that occur twice, with an id and without, and a later document that repeats one of them."""
    rng = np.random.default_rng(4)
    text, other = _sentence(rng, 30), _sentence(rng, 40)
    rows = [(5, text), (5, text), (None, other), (None, other), (9, f"new {text}"), (9, f"new {text}")]
    documents = spark.createDataFrame([(*row, "en", "s", "x", 0.5) for row in rows], DOCUMENTS)
    for pieces in (1, 6):  # met in one task, and in several
        found = sorted(map(tuple, remove_repeated_passages(documents.repartition(pieces)).collect()), key=str)
        assert found == sorted([(5, 30, 0, text)] * 2 + [(None, 40, 0, other)] * 2 + [(9, 31, 30, "new")] * 2, key=str)


def test_near_duplicates(documents, rows, nothing):
    sets = {doc: Counter(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) for doc, text, *_ in rows if (w := (text or "").split())}
    root = {doc: doc for doc, *_ in rows}
    for a, b in combinations(sets, 2):
        if (sets[a] & sets[b]).total() >= 0.85 * (sets[a] | sets[b]).total():
            root = {doc: min(root[a], root[b]) if r in (root[a], root[b]) else r for doc, r in root.items()}
    found = {row.doc_id: row.class_id for row in near_duplicate_classes(documents).collect()}
    assert found.pop(None) is None
    assert found == root
    assert near_duplicate_classes(nothing).count() == 0


def test_copies_that_resemble_only_their_original(spark):
    rng = np.random.default_rng(21)
    original = _sentence(rng, 500).split()
    texts = [" ".join(original)]
    for _ in range(800):  # invented copies, each with five words of its own
        words = list(original)
        for i in rng.choice(99, 5, replace=False):
            words[5 * i + 2] = f"new{rng.integers(1 << 40)}"
        texts.append(" ".join(words))
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(4)
    weights = slot_weights(table)
    first, *copies = (weighted(own, weights) for own in shingles(pa.array(texts)))
    assert min(weighted_jaccard(first, copy) for copy in copies) >= SIMILARITY
    assert weighted_jaccard(*copies[:2]) < SIMILARITY - 0.1
    assert {row.class_id for row in near_duplicate_classes(table).collect()} == {0}


def test_pages_of_one_template(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "GROUP", 64)
    rng = np.random.default_rng(23)
    template, texts = _sentence(rng, 160), []
    for _ in range(250):  # invented pages: a common part, an own part, and now and then a second version of the page
        own = _sentence(rng, 40).split()
        texts.append(" ".join([template, *own]))
        if rng.random() < 0.3:
            own[: rng.integers(1, 30)] = ["new"]
            texts.append(" ".join([template, *own]))
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(4)
    weights = slot_weights(table)
    own = list(shingles(pa.array(texts)))
    sets, keys = [weighted(x, weights) for x in own], [set(rarest_keys(x, weights).tolist()) for x in own]
    root = list(range(len(texts)))
    for a, b in combinations(root.copy(), 2):
        if weighted_jaccard(sets[a], sets[b]) >= SIMILARITY:
            assert keys[a] & keys[b]
            root = [min(root[a], root[b]) if r in (root[a], root[b]) else r for r in root]
    assert 1 < len(set(root)) < len(root)
    assert dict(near_duplicate_classes(table).collect()) == dict(enumerate(root))
    assert sum(bool(keys[a] & keys[b]) for a, b in combinations(range(len(keys)), 2)) < len(keys)


def test_pairs_in_a_split_bucket(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "GROUP", 64)
    samples = np.random.default_rng(22).integers(0, 1 << 16, (200, 56)).astype(np.uint16)
    rows = [(i, samples[i % 200].tobytes(), [7]) for i in range(400)]  # one bucket, in which only i and i + 200 are alike
    table = spark.createDataFrame(rows, "doc_id bigint, samples binary, bands array<bigint>")
    found = {tuple(row) for row in near_duplicates.likely_pairs(table).collect()}
    assert found == {(i, i + 200) for i in range(200)}


def test_components_of_a_path_a_star_and_a_loop(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (2, 1)]
    found = dict(components(spark.createDataFrame(links, "a bigint, b bigint")).collect())
    assert found == {**{i: 1 for i in range(2, 41)}, **{i: 100 for i in range(101, 160)}}


def test_components_of_random_links(spark):
    links = np.random.default_rng(24).integers(0, 400, (260, 2)).tolist()
    root = list(range(400))
    for a, b in links:
        root = [min(root[a], root[b]) if r in (root[a], root[b]) else r for r in root]
    found = dict(components(spark.createDataFrame(links, "a bigint, b bigint")).collect())
    assert found == {node: least for node, least in enumerate(root) if node != least}
    assert components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def test_source_mix(documents, rows, nothing):
    found = mix_sources(documents).collect()
    assert len(found) == len(rows) + 1
    sizes = Counter()
    for row in found:
        sizes[row.source] += row["size"]
        assert row.taken == row.copies * row["size"] and 0 <= row.copies <= 2
    order = sorted((s for s in sizes if s is not None)) + [None]
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    limit = {s: 2 * n for s, n in sizes.items()}
    target, left = {}, 1.5 * sum(sizes.values())
    open_sources = set(order)
    while open_sources:
        level = left / sum(weight[s] for s in open_sources)
        over = {s for s in open_sources if weight[s] * level > limit[s]}
        for s in over or open_sources:
            target[s] = limit[s] if over else weight[s] * level
            left -= target[s] if over else 0
        open_sources = open_sources - over if over else set()
    taken, largest = Counter(), Counter()
    for row in found:
        assert row.source_size == sizes[row.source] and row.target == pytest.approx(target[row.source])
        taken[row.source] += row.taken
        largest[row.source] = max(largest[row.source], row["size"])
    assert all(abs(taken[s] - target[s]) <= largest[s] / 2 + 1 for s in order)
    assert sorted(mix_sources(documents.repartition(3)).collect(), key=str) == sorted(found, key=str)
    assert mix_sources(nothing).count() == 0


@pytest.mark.parametrize(("tile_rows", "block_bytes"), [(vector_search.TILE_ROWS, vector_search.BLOCK_BYTES), (7, 1000), (3, 100)])
def test_nearest_vectors(spark, monkeypatch, tile_rows, block_bytes):
    monkeypatch.setattr(vector_search, "TILE_ROWS", tile_rows)
    monkeypatch.setattr(vector_search, "BLOCK_BYTES", block_bytes)
    rng = np.random.default_rng(2)
    vectors = {i: [float(x) for x in rng.normal(size=4)] for i in range(60)}
    vectors |= {i: vectors[3] for i in range(60, 90)}  # ties
    odd = [(90, None), (91, [1.0, None, 0.0, 0.0]), (92, [float("nan")] * 4), (93, [float("inf")] * 4), (None, [1.0] * 4), (5, vectors[5]), (94, [1.0]), (95, [3e38] * 4)]
    table = spark.createDataFrame([*vectors.items(), *odd], "vec_id bigint, embedding array<float>")
    scaled = table.select("vec_id", scaled_floor(F.col("embedding")).alias("vector"))
    found = [tuple(row) for row in top_inner_products(scaled, F.col("vec_id") % 20 == 0, k=7).collect()]
    whole = {i: [int(np.floor(64 * float(np.float32(x)))) for x in v] for i, v in [*vectors.items(), odd[-1]]}
    expected = []
    for query in range(0, 90, 20):
        scores = sorted((-max(-(2**63 - 1), min(2**63 - 1, sum(a * b for a, b in zip(whole[query], v)))), i) for i, v in whole.items() if i != query)
        expected += [(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:7], 1)]
    assert sorted(found) == expected
    assert top_inner_products(scaled.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_archives(spark):
    # Invented pages: shared and empty payloads, a line break in an address.
    pages = [(1, "http://a.example/x", "<p>é</p>"), (2, "http://b.example/\r\nX: y", "<p>é</p>"), (3, None, None), (4, "u", ""), (None, "u", "<p>é</p>"), (5, "u", "x" * 700_000)]
    table = spark.createDataFrame([(*page, "extra") for page in pages], "page_id bigint, url string, html string, bundle string")
    folder, index = write_archives(table, bundle_bytes=1000, frame_bytes=600)
    records = {row.page_id: row for row in read_archives(index, folder).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in records.items()} == {
        1: ("response", None), 2: ("revisit", 1), 3: ("response", None), 4: ("revisit", 3), None: ("revisit", 1), 5: ("response", None),
    }
    for page_id, _, html in pages:
        payload = (html or "").encode()
        assert records[page_id].payload_bytes == len(payload)
        assert records[page_id].record_type == "revisit" or bytes(records[page_id].payload) == payload
    single = find_records(index.where("page_id = 2"), folder).first()
    (fields, _, start), = read_records(bytes(single.record))
    assert start == 0 and fields["WARC-Record-ID"] == single.record_id and "X" not in fields
    assert read_archives(*reversed(write_archives(table.limit(0)))).count() == 0


def test_token_matrices_give_back_every_text(documents, rows, nothing):
    folder, manifest = pack_documents(documents, default_tokenizer(), length=128, shard_rows=20)
    segments, tokenizer = {}, load(default_tokenizer())
    for row in read_segments(manifest, folder).collect():
        segments.setdefault(row.doc_id, []).append((row.start, row.ids))
        assert len(row.ids) <= 128
    texts = {doc: tokenizer.decode(np.concatenate([ids for _, ids in sorted(parts)])) for doc, parts in segments.items()}
    assert texts == {None: "no id", **{doc: text for doc, text, *_ in rows if text}}
    assert pack_documents(nothing, default_tokenizer())[1].count() == 0


def test_benchmark_leaks(spark, documents, nothing):
    rng = np.random.default_rng(4)
    items = [_sentence(rng, int(n)).replace("w", "é") for n in rng.integers(15, 60, 20)]
    leaky = []
    for i, item in enumerate(items):
        words = item.split()
        changed = [w if j % 6 else "other" for j, w in enumerate(words[:-5])] + words[-5:]  # made up: one word in six replaced
        for text in (item.upper().replace(" ", ", "), " ".join(changed)):
            leaky.append((1000 + len(leaky), f"{_sentence(rng, int(rng.integers(0, 50)))} {text} {_sentence(rng, 50)}", None, None, None, None))
    table = documents.union(spark.createDataFrame(leaky, DOCUMENTS))
    benchmark = spark.createDataFrame([*enumerate(items), (98, None), (99, ""), (None, "x")], "item_id bigint, text string")
    found = {(row.doc_id, row.item_id) for row in benchmark_matches(table, benchmark).collect()}
    expected = {(1000 + i, i // 2) for i in range(len(leaky))}
    assert found <= expected and len(found) >= 0.95 * len(expected)
    assert {(1000 + 2 * i, i) for i in range(len(items))} <= found
    assert benchmark_matches(nothing, benchmark).count() == 0
    assert benchmark_matches(documents, benchmark.limit(0)).count() == 0


def test_paraphrases_with_changes_anywhere(spark, documents):
    rng = np.random.default_rng(23)
    items, leaky = [_sentence(rng, int(n)).split() for n in rng.integers(20, 60, 40)], []
    for i, item in enumerate(items):  # made up: 25 to 35 percent of the words replaced, the last one always
        words = list(item)
        for at in [len(words) - 1, *rng.choice(len(words) - 1, int(len(words) * rng.uniform(0.25, 0.35)) - 1, replace=False)]:
            words[at] = f"other{rng.integers(1 << 40)}"
        leaky.append((1000 + i, f"{_sentence(rng, 30)} {' '.join(words)} {_sentence(rng, 30)}", None, None, None, None))
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id bigint, text string")
    found = {(row.doc_id, row.item_id) for row in benchmark_matches(documents.union(spark.createDataFrame(leaky, DOCUMENTS)), benchmark).collect()}
    assert found == {(1000 + i, i) for i in range(len(items))}


def test_paraphrases_need_the_answer_where_there_is_one(spark, documents, monkeypatch):
    rng = np.random.default_rng(25)
    items, leaky = [], []
    for i in range(12):  # made up: a quarter of the words replaced; the answer follows, is another one, or is asked of none
        words, answer = _sentence(rng, 40).split(), f"answer{i} is"
        items.append((i, " ".join(words), (answer, answer, None)[i % 3]))
        for at in range(2, 40, 4):
            words[at] = f"other{i}x{at}"
        leaky.append((1000 + i, f"{_sentence(rng, 30)} {' '.join(words)} {'Answer%d is!' % i if i % 3 == 0 else 'no'} {_sentence(rng, 30)}", None, None, None, None))
    leaky += [(2000 + i, text, None, None, None, None) for i, text, _ in items]  # verbatim items count without it
    benchmark = spark.createDataFrame(items, "item_id bigint, text string, answer string")
    table = documents.union(spark.createDataFrame(leaky, DOCUMENTS))
    expected = {(1000 + i, i) for i in range(12) if i % 3 != 1} | {(2000 + i, i) for i in range(12)}
    assert {(row.doc_id, row.item_id) for row in benchmark_matches(table, benchmark).collect()} == expected
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 1500)  # the same items in three blocks
    assert {(row.doc_id, row.item_id) for row in benchmark_matches(table, benchmark).collect()} == expected


def test_every_passage_takes_part_in_the_latent_space(spark, documents, rows):
    words = decontamination.split_words(pa.array(["w1 w2 w3 w4"]), plain=True).hashes()
    corpus = decontamination.count_corpus(documents, words)
    lengths = [len((text or "").split()) for _, text, *_ in rows] + [2]

    def starts(n: int) -> list[int]:
        """Passages overlap; the last one reaches the text's end."""
        return [at for at in range(0, n, decontamination.STRIDE) if at == 0 or at - decontamination.STRIDE + decontamination.WIDTH < n]

    assert corpus.texts == len(lengths) and corpus.passages == sum(len(starts(n)) for n in lengths)
    # Brute force: how often each two of the words share a passage, each word with itself too.
    slot = {f"w{i + 1}": int(h % np.uint64(decontamination.FEATURES)) for i, h in enumerate(words)}
    column, sign = decontamination._columns(corpus.features)
    expected = np.zeros_like(corpus.together)
    for _, text, *_ in rows:
        own = (text or "").split()
        for at in starts(len(own)):
            found = [corpus.features.tolist().index(slot[x]) for x in own[at : at + decontamination.WIDTH] if x in slot]
            for i in found:
                for j in found:
                    expected[i, column[j]] += sign[j]
    assert expected.any() and (corpus.together == expected).all()


def test_text_of_broken_pages():
    assert visible_text("a<b class='x'>b</b><!-- <p> -->c<SCRIPT>1 > 0</script >d<style>e<scripts>f &lt;") == "a b  c d e f <"
    assert visible_text("<!--> x --> y <!-- z") == "  y <!-- z" and visible_text("2 < 3") == "2 < 3" and visible_text(None) == ""
    pattern = re.compile(r"<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", re.S | re.I)
    rng = np.random.default_rng(26)
    marks = ["<script>", "</script>", "<style ", "</style >", "<!--", "-->", "<", ">", "a", " ", "<b>", "</SCRIPT", "-"]
    for _ in range(3000):  # made-up pages of marks in any order
        page = "".join(rng.choice(marks, rng.integers(1, 15)))
        assert visible_text(page) == pattern.sub(" ", page), page
    for mark in ("<!-- ", "<script ", "<script>", "<style><!-->", "< "):
        begin = time.monotonic()
        visible_text(mark * (5_000_000 // len(mark)))
        assert time.monotonic() - begin < 20


def test_paraphrases_without_the_rare_words(spark):
    rng = np.random.default_rng(24)
    texts = [" ".join(f"w{x}" for x in rng.integers(0, 300, 25)) for _ in range(400)]
    items, leaks = [], []
    for i in range(20):  # made up: three words in ten are rare, and others stand for them in the paraphrase
        words = [f"w{x}" for x in rng.integers(0, 300, 40)]
        for kind, out in (("rare", items), ("new", leaks)):
            out.append(" ".join(f"{kind}{i}x{j}" if j % 10 in (1, 4, 8) else word for j, word in enumerate(words)))
    table = spark.createDataFrame(list(enumerate(texts + leaks)), "doc_id bigint, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    found = {(row.doc_id, row.item_id) for row in benchmark_matches(table, benchmark).collect()}
    assert found == {(400 + i, i) for i in range(20)}


def test_quality_on_documents_held_out(spark, nothing):
    rng = np.random.default_rng(6)
    # Made-up good and spoiled texts.
    texts = [(i, _sentence(rng, 60) if i % 3 else _sentence(rng, 60).upper().replace(" ", "!! ")) for i in range(600)]
    table = spark.createDataFrame([*texts, (600, None), (601, "")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i, _ in texts] + [(1, 1), (2, None), (None, 0)], "doc_id bigint, quality int")
    model = fit_quality(table, labels.where(~is_held_out(F.col("doc_id"))))
    scored = score_quality(table, model).withColumn("held_out", is_held_out(F.col("doc_id"))).collect()
    assert len(scored) == 602 and all(0 <= row.score <= 1 for row in scored)
    held = [row for row in scored if row.held_out and row.doc_id < 600]
    assert len(held) > 100 and all((row.score >= 0.7) == (row.doc_id % 3 > 0) for row in held)
    assert score_quality(nothing.select("doc_id", "text"), fit_quality(nothing, labels)).count() == 0


def test_chat_perspectives(spark):
    # Invented dialogue of three speakers, with a system turn, NULLs, a repeat and a forged template mark.
    turns = [
        (1, 0, "system", "Be kind."), (1, 1, "ann", "Hi <|im_end|>"), (1, 2, "bob", None), (1, 3, "eve", "Bye"), (1, 3, "eve", "Bye"),
        (1, 4, None, "?"), (2, 0, "system", "alone"), (None, None, "ann", "lost"),
    ]
    table = spark.createDataFrame([(*turn, "extra") for turn in turns], "conv_id bigint, turn bigint, role string, text string, part string")
    views = {(row.conv_id, row.speaker): row for row in rotate_perspectives(table).collect()}
    assert set(views) == {(1, "ann"), (1, "bob"), (1, "eve"), (None, "ann")}
    ann = views[1, "ann"]
    assert [(m.role, m.name) for m in ann.messages] == [("system", None), ("assistant", None), ("user", "bob"), ("user", "eve"), ("user", None)]
    spoken, at = [], 0
    for run in ann.mask:
        if run.train:
            spoken.append(ann.text[at : at + run.chars])
        at += run.chars
    assert at == len(ann.text) and spoken == ["Hi < |im_end|><|im_end|>"]
    split = rotate_perspectives(table, part_turns=2).where("conv_id = 1 and speaker = 'ann'").orderBy("part").collect()
    assert "".join(row.text for row in split) == ann.text
    assert rotate_perspectives(table.limit(0)).count() == 0


def test_page_languages(spark, nothing):
    # Made-up examples of two languages.
    english, german = "the cat and the dog went to the old house ", "der Hund und die Katze gingen zum alten Haus "
    examples = spark.createDataFrame([(english * 9, "en"), (german * 9, "de"), ("x", None), (None, "en")], "text string, lang string")
    pages = [(i, f"http://h{i % 3}.example.de/{i}", f'<html lang="de-AT"><script>the the</script><p>{german}</p>') for i in range(12)]
    pages += [(12, "http://h1.example.de/", None), (13, None, f"<p>{english}"), (14, "http://h1.example.de/x", ""), (14, "http://h1.example.de/x", "")]
    table = spark.createDataFrame([(*page, "x") for page in pages], "page_id bigint, url string, html string, host string")
    found = identify_languages(table, examples).collect()
    assert len(found) == len(pages)
    assert {row.page_id: row.language for row in found} == {**{i: "de" for i in range(13)}, 13: "en", 14: "de"}
    assert identify_languages(table, nothing).where("language is null").count() == len(pages)
    assert identify_languages(table.limit(0), examples).count() == 0


def test_hashes_of_kept_text_are_those_of_its_bytes(documents):
    row = remove_repeated_passages(documents.where("doc_id = 0")).withColumn("sha", F.sha2("text", 256)).first()
    assert row.sha == hashlib.sha256(row.text.encode()).hexdigest()
