"""The language of web pages, from all the evidence that a page gives.

Bayes' rule combines four kinds of evidence:

* the text, by trigrams of bytes whose frequencies come from labelled documents;
* the language that the markup declares, as reliable as it has proved for other pages;
* the suffix of the address, such as a country's;
* the host: what its other pages are written in, smoothed towards its domain, and
  that towards the whole collection.

Counts for the last three are grouped sums over what the texts alone suggest.
A page's own share is taken out of them, so it never confirms itself.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm.storage import stored
from ordermart.llm.words import PLAIN, bytes_of, steps

SLOTS = 1 << 15
TEMPER = 0.3  # neighbouring trigrams share bytes, so each counts for less than a whole observation
SMOOTHING = 5.0  # pages that the next higher level counts for

_MARK = re.compile(r"<(?:(script|style)\b|(!--))?", re.I)
_ENDS = {"script": re.compile(r"</script\s*>", re.I), "style": re.compile(r"</style\s*>", re.I), "!--": re.compile("-->")}


def visible_text(page: str | None) -> str:
    """A page without its markup, scripts, styles and comments.

    One pass from mark to mark: where each kind of part ends next is looked up once and kept
    until the pass is beyond it, so marks that are never closed cost no further search.
    A script, style or comment without an end hides its own mark only.
    """
    page, kept, at, seen = page or "", [], 0, 0
    ends: dict[str, tuple[int, int]] = {}
    while mark := _MARK.search(page, seen):
        stop = page.find(">", mark.end())
        if stop < 0:  # nothing closes any more
            break
        stop += 1
        if kind := (mark[1] or mark[2] or "").lower():
            if ends.get(kind, (-1, 0))[0] < mark.end():
                end = _ENDS[kind].search(page, mark.end())
                ends[kind] = end.span() if end else (len(page) + 1, 0)
            stop = ends[kind][1] or stop
        kept.append(page[at : mark.start()])
        at = seen = stop
    return html.unescape(" ".join([*kept, page[at:]]))


def trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The slot of each trigram, and the text that it begins in; one that reaches into the next text is left out."""
    data, offsets = bytes_of(texts)
    text_of = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    if len(data) < 3:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    plain = PLAIN[data].astype(np.uint32)
    value = plain[:-2] << np.uint32(16) | plain[1:-1] << np.uint32(8) | plain[2:]
    slots = (value * np.uint32(0x9E3779B1)) >> np.uint32(17)
    inside = text_of[:-2] == text_of[2:]
    return slots[inside].astype(np.int64), text_of[:-2][inside]


def language_models(documents: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages in order, and for each the logarithm of every slot's frequency in its texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in steps(batches):
            names, codes = np.unique(np.array(batch.column("lang").to_pylist(), object).astype(str), return_inverse=True)
            slots, text = trigrams(batch.column("text"))
            own = np.bincount(codes[text] * SLOTS + slots, minlength=len(names) * SLOTS).reshape(-1, SLOTS)
            for name, row in zip(names.tolist(), own):
                counts[name] = counts.get(name, 0) + row
        if counts:
            yield pa.record_batch([pa.array(list(counts)), pa.array([x.astype(np.int64).tobytes() for x in counts.values()], pa.binary())], ["lang", "counts"])

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x, np.int64) for x in table.column("counts").to_pylist())
        return pa.table({"lang": table.column("lang")[:1], "counts": pa.array([total.tobytes()], pa.binary())})

    schema = "lang string, counts binary"
    rows = documents.where("lang is not null").select("lang", "text").mapInArrow(count, schema).groupBy("lang").applyInArrow(add, schema).collect()
    rows.sort(key=lambda row: row["lang"])
    counts = np.array([np.frombuffer(row["counts"], np.int64) for row in rows]).reshape(-1, SLOTS) + 0.1
    return [row["lang"] for row in rows], np.log(counts / counts.sum(axis=1, keepdims=True))


def _normal(weights: Column) -> Column:
    """Log weights as probabilities."""
    most = F.array_max(weights)
    scaled = F.transform(weights, lambda x: F.exp(x - most))
    total = F.aggregate(scaled, F.lit(0.0), lambda a, x: a + x)
    return F.transform(scaled, lambda x: x / total)


def identify_languages(pages: DataFrame, documents: DataFrame) -> DataFrame:
    """The most probable language of each page.

    ``pages`` has ``page_id``, ``url`` and ``html``; ``documents`` gives labelled
    examples in ``text`` and ``lang``.  Returns ``page_id``, ``host``, ``declared`` (language
    of the markup, if any), ``text_language`` (from the text alone), ``language`` and its ``probability``.
    Every row of ``pages`` has one in the result.  A page without text rests on its other evidence; one without an address
    counts as of an unnamed host.  Equal chances go to the language that comes first by name.  Without labelled documents all languages are NULL.
    """
    names, model = language_models(documents)
    if not names:
        none = F.lit(None)
        return pages.select("page_id", none.cast("string").alias("host"), none.cast("string").alias("declared"), none.cast("string").alias("text_language"), none.cast("string").alias("language"), none.cast("double").alias("probability"))
    shared = pages.sparkSession.sparkContext.broadcast(model)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches, "html"):
            texts = pa.array([visible_text(page) for page in batch.column("html").to_pylist()], pa.string())
            slots, text = trigrams(texts)
            chances = [TEMPER * np.bincount(text, row[slots], len(texts)) for row in shared.value]
            yield pa.record_batch(
                [*(batch.column(c) for c in ("page_id", "host", "declared")), pa.array(list(np.column_stack(chances)), pa.list_(pa.float64()))],
                ["page_id", "host", "declared", "text"],
            )

    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    declared = F.lower(F.regexp_extract(F.coalesce("html", F.lit("")), r"""(?i)<html\b[^<>]*?\slang\s*=\s*["']?([a-z]+)""", 1))
    evidence = stored(
        pages.select(F.col("page_id").cast("long").alias("page_id"), host.alias("host"), declared.alias("declared"), "html")
        .mapInArrow(read, "page_id bigint, host string, declared string, text array<double>")
        .withColumn("guess", _normal(F.col("text"))),
        "language-evidence",
    )
    sums = F.array(*(F.sum(F.col("guess")[i]) for i in range(len(names))))

    def added(arrays: str) -> Column:
        return F.array(*(F.sum(F.col(arrays)[i]) for i in range(len(names))))

    domain, suffix = F.substring_index("host", ".", -2), F.substring_index("host", ".", -1)
    hosts = evidence.groupBy("host").agg(sums.alias("of_host")).withColumn("domain", domain).withColumn("suffix", suffix)
    hosts = stored(hosts, "hosts")
    domains = hosts.groupBy("domain").agg(added("of_host").alias("of_domain"))
    suffixes = hosts.groupBy("suffix").agg(added("of_host").alias("of_suffix"))
    total = [x or 0.0 for x in hosts.agg(added("of_host").alias("n")).first()["n"]]
    hosts = hosts.join(domains, "domain").join(suffixes, "suffix").select("host", "of_host", "of_domain", "of_suffix")
    marks = evidence.groupBy("declared").agg(sums.alias("of_declared"))
    everywhere = F.array(*map(F.lit, total))
    place = F.sequence(F.lit(0), F.lit(len(names) - 1))

    def others(arrays: str, i: Column) -> Column:
        """What other pages of the same kind add up to."""
        return F.greatest(F.col(arrays)[i] - F.col("guess")[i], F.lit(0.0))

    def size(arrays: str) -> Column:
        return F.greatest(F.aggregate(arrays, F.lit(0.0), lambda a, x: a + x) - 1, F.lit(0.0))

    def combined(i: Column) -> Column:
        prior = (everywhere[i] + 1) / (sum(total) + len(names))
        of_domain = (others("of_domain", i) + SMOOTHING * prior) / (size("of_domain") + SMOOTHING)
        of_host = (others("of_host", i) + SMOOTHING * of_domain) / (size("of_host") + SMOOTHING)
        # How often pages of this language have such a mark, against how often any page has it.
        seen = [
            (others(kind, i) + SMOOTHING * prior) / (size(kind) + SMOOTHING) / prior for kind in ("of_declared", "of_suffix")
        ]
        return F.col("text")[i] + F.log(of_host) + F.log(seen[0]) + F.log(seen[1])

    def best(chances: Column) -> Column:
        return F.array(*map(F.lit, names))[F.array_position(chances, F.array_max(chances)).cast("int") - 1]

    return (
        evidence.join(hosts, "host").join(marks, "declared")
        .withColumn("chances", _normal(F.transform(place, combined)))
        .select(
            "page_id", "host", F.nullif("declared", F.lit("")).alias("declared"), best(F.col("guess")).alias("text_language"),
            best(F.col("chances")).alias("language"), F.array_max("chances").alias("probability"),
        )
    )
