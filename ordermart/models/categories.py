"""Product categories told from names, measures and sellers.

Every word of a product's name, its band of weight and volume, and each of its
sellers is a clue.  How often each clue goes with each category is counted over
all products with a known category; a product takes the category that its clues
together make most likely.  Its own category never counts for it, so known
products show how far the predictions can be trusted.

Products are scored in parts.  A part receives the counts of each of its clues
once, however many of its products share that clue, so what is moved grows with
the clues and not with the categories that each product might have.  Clues are
compared by 64-bit hashes, and the categories have to fit a task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions.normalize import label_normal_form
from ordermart.sources.tables import written_once

#: Products for which the overall mix of categories counts beside those that share a clue.
PRIOR_PRODUCTS = 10.0
#: Products that one task scores together, about.
PART_PRODUCTS = 20_000

_CELLS = 1 << 21  # products times categories, or votes, that are held at a time


def product_clues(products: DataFrame, names: DataFrame, items: DataFrame) -> DataFrame:
    """Each product's distinct clues, hashed: words whatever their case, a size band, and sellers."""
    words = names.select("product_id", F.explode(F.array_distinct(F.split(F.lower("product_name"), r"\s+"))).alias("word"))
    weight, volume = F.col("product_weight_g"), F.col("product_length_cm") * F.col("product_height_cm") * F.col("product_width_cm")
    band = F.concat_ws(" ", *[F.coalesce(F.floor(F.log2(F.greatest(x, F.lit(0.0)) + 1)).cast("string"), F.lit("-")) for x in (weight, volume)])

    def clue(kind: str, value: Column | str) -> Column:
        return F.xxhash64(F.lit(kind), value).alias("clue")

    clues = words.where("word <> ''").select("product_id", clue("word", "word"))
    clues = clues.unionByName(products.where(weight.isNotNull() | volume.isNotNull()).select("product_id", clue("size", band)))
    return clues.unionByName(items.where("seller_id IS NOT NULL").select("product_id", clue("seller", "seller_id"))).distinct()


def _scored(sizes: dict[str, int]):
    """Task over the products of a part and the counts of their clues: each product's most likely category.

    ``sizes`` has the known products of each category.
    """
    names = sorted(sizes)
    size = np.array([sizes[name] for name in names], np.int64)
    # The two largest categories compete without a clue; a product can only make the first of them smaller.
    largest = sorted(range(len(names)), key=lambda i: (size[i], i))[-2:]
    place = {name: i for i, name in enumerate(names)}

    def task(products: pa.Table, counts: pa.Table) -> pa.Table:
        counts = counts.sort_by("clue").combine_chunks()
        known = counts.column("clue").to_numpy()
        category = np.array([place[x] for x in counts.column("category").to_pylist()], np.int64)
        together = counts.column("together").to_numpy()
        own = np.array([place.get(x, -1) for x in products.column("own").to_pylist()], np.int64)
        clues = products.column("clues").combine_chunks()
        held = np.diff(clues.offsets.to_numpy())
        product, clue = np.repeat(np.arange(len(own)), held), clues.flatten().to_numpy()
        first = np.searchsorted(known, clue, side="left")
        votes = np.searchsorted(known, clue, side="right") - first
        upto = np.append(0, np.cumsum(np.bincount(product, votes, len(own)).astype(np.int64)))
        clues_upto = np.append(0, np.cumsum(held))
        best, start = np.full(len(own), -1), 0
        while start < len(own) and names:
            most = start + max(1, _CELLS // len(names))
            stop = min(len(own), most, max(start + 1, int(np.searchsorted(upto, upto[start] + _CELLS, side="right")) - 1))
            part = slice(clues_upto[start], clues_upto[stop])
            n = votes[part]
            at = np.repeat(first[part] - np.cumsum(n) + n, n) + np.arange(n.sum())
            row, column = np.repeat(product[part], n) - start, category[at]
            mine = own[start:stop]
            itself = mine[:, None] == np.arange(len(names))
            others, total = size - itself, size.sum() - (mine >= 0)[:, None]
            cell = row * len(names) + column
            shared = np.maximum(together[at] - itself.ravel()[cell], 0)
            with np.errstate(divide="ignore", invalid="ignore"):
                weight = np.log1p(shared * total[row, 0] / (PRIOR_PRODUCTS * others.ravel()[cell]))
                score = np.bincount(cell, weight, itself.size).reshape(itself.shape) + np.log(others / total)
            competes = (np.bincount(cell, minlength=itself.size) > 0).reshape(itself.shape)
            competes[:, largest] = True
            # Rounded: sums differ with the order of their terms.  Of equal scores the last category wins.
            score = np.where(competes & (others > 0), np.round(score, 9), -np.inf)[:, ::-1]
            top = score.argmax(axis=1)
            best[start:stop] = np.where(np.isfinite(score[np.arange(len(top)), top]), len(names) - 1 - top, -1)
            start = stop
        predicted = pa.array([names[i] if i >= 0 else None for i in best.tolist()], pa.string())
        return pa.table({"product_id": products.column("product_id"), "own": products.column("own"), "predicted": predicted})

    return task


def impute_product_categories(products: DataFrame, names: DataFrame, items: DataFrame) -> DataFrame:
    """Every product with its category, or the predicted one where it has none.

    Returns ``product_id``, ``product_category`` (the smallest known one), ``imputed`` and
    ``predicted_category``, which some other product always has; it is NULL only if none has any.
    Products without clues are predicted the most common category.
    """
    own = products.groupBy("product_id").agg(
        F.min(F.when(F.col("product_category").isNotNull(), label_normal_form("product_category"))).alias("own")
    )
    clues = product_clues(products, names, items).groupBy("product_id").agg(F.collect_list("clue").alias("clues"))
    with_clues = written_once(
        own.join(clues, "product_id", "left").withColumn("clues", F.coalesce("clues", F.array().cast("array<bigint>"))), "product-clues"
    )
    sizes = {row["own"]: row["n"] for row in with_clues.where("own IS NOT NULL").groupBy("own").agg(F.count("*").alias("n")).collect()}
    parts = 1 + with_clues.count() // PART_PRODUCTS
    placed = with_clues.withColumn("part", F.pmod(F.xxhash64("product_id"), F.lit(parts)))
    each = placed.select(F.col("part").alias("of_part"), F.col("own").alias("category"), F.explode("clues").alias("clue"))
    together = each.where("category IS NOT NULL").groupBy("clue", "category").agg(F.count("*").alias("together"))
    counts = each.select("of_part", "clue").distinct().join(together, "clue")
    scored = placed.groupBy("part").cogroup(counts.groupBy("of_part")).applyInArrow(
        _scored(sizes), "product_id string, own string, predicted string"
    )
    predicted = F.when(F.col("product_id").isNotNull(), F.col("predicted"))
    return scored.select(
        "product_id", F.coalesce("own", predicted).alias("product_category"), F.col("own").isNull().alias("imputed"),
        predicted.alias("predicted_category"),
    )
