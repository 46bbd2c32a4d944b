"""Join and ranking helpers against plain Spark equivalents on small built rows.

The rows include NULL keys, a hot key holding most rows, ties and repeated
rows.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Window
from pyspark.sql import functions as F

from ordermart.operators.joins import fan_out_join
from ordermart.operators.ranking import best_row_per_key, top_k_per_group, value_ranks
from ordermart.operators.sequence import carry_forward, time_cuts, with_neighbours


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def _left_and_right(spark):
    left = spark.createDataFrame(
        [(i, "hot" if i % 3 else f"z{i % 5}") for i in range(60)]
        + [(100, None), (101, "nowhere"), (102, "hot"), (102, "hot")],
        "id int, zip string",
    )
    right = spark.createDataFrame(
        [("hot", p) for p in range(7)] + [("z0", 50), ("z1", 51), ("z1", 51), (None, 99)],
        "rzip string, point int",
    )
    return left, right


def test_fan_out_join_equals_plain_left_join(spark):
    left, right = _left_and_right(spark)
    plain = left.join(right, left["zip"] == right["rzip"], "left")
    joined = fan_out_join(left, right, "zip", "rzip", "left")
    assert joined.columns == plain.columns
    assert _rows(joined) == _rows(plain)


def test_fan_out_inner_join_drops_unmatched(spark):
    left, right = _left_and_right(spark)
    plain = left.join(right, left["zip"] == right["rzip"], "inner")
    assert _rows(fan_out_join(left, right, "zip", "rzip", "inner")) == _rows(plain)


def test_best_row_per_key_takes_largest_order_tuple(spark):
    df = spark.createDataFrame(
        [("a", 1, "x"), ("a", 3, "y"), ("a", 3, "z"), ("b", None, "w"), ("b", 2, "v"), (None, 5, "u")],
        "k string, v int, p string",
    )
    got = {r["k"]: (r["v"], r["p"]) for r in best_row_per_key(df, ["k"], [F.col("v")]).collect()}
    assert got == {"a": (3, "z"), "b": (2, "v"), None: (5, "u")}


def test_top_k_per_group_matches_row_number(spark):
    df = spark.createDataFrame(
        [("hot", i, f"p{i}") for i in range(200)] + [("cold", i, f"q{i}") for i in range(2)],
        "g string, v int, p string",
    )
    order = [F.col("v").desc(), F.col("p")]
    got = top_k_per_group(df, ["g"], order, 3, salts=8)
    w = Window.partitionBy("g").orderBy(*order)
    expected = df.withColumn("rank", F.row_number().over(w)).where("rank <= 3")
    assert _rows(got.select(*expected.columns)) == _rows(expected)


def test_value_ranks_match_rank_over_whole_table(spark):
    values = [i % 37 for i in range(500)] + [None, None, 5, 5, 5]
    df = spark.createDataFrame([(v,) for v in values], "v int")
    for ascending in (True, False):
        got = {r["v"]: r["rank"] for r in value_ranks(df, "v", ascending, ranges=6).collect()}
        key = F.col("v").asc_nulls_first() if ascending else F.col("v").desc_nulls_last()
        w = Window.orderBy(key)
        expected = {r["v"]: r["rank"] for r in df.withColumn("rank", F.rank().over(w)).distinct().collect()}
        assert got == expected


def _sequence_rows(spark):
    rows = [("hot", i, f"v{i}") for i in range(0, 200, 3)]
    rows += [("cold", 5, "a"), ("cold", 1, "b"), ("cold", None, "c"), ("one", 7, "d")]
    rows += [(None, 2, "e"), (None, 9, "f"), ("hot", None, "g")]
    return spark.createDataFrame(rows, "k string, t int, v string")


def test_with_neighbours_matches_lag_and_lead_over_whole_keys(spark):
    df = _sequence_rows(spark)
    w = Window.partitionBy("k").orderBy(F.col("t").asc_nulls_first())
    plain = df.select("k", "t", "v", F.lag("v").over(w).alias("prev_v"), F.lead("t").over(w).alias("next_t"))
    for cuts in (None, [], [10.0, 50.0, 51.0, 120.0], [-5.0, 500.0]):
        got = with_neighbours(df, ["k"], "t", prev=["v"], nxt=["t"], cuts=cuts)
        assert got.columns == plain.columns
        assert _rows(got) == _rows(plain)


def test_time_cuts_split_a_hot_key_into_ranges(spark):
    df = _sequence_rows(spark)
    cuts = time_cuts(df, "t", ranges=8)
    assert cuts == sorted(cuts) and 1 < len(cuts) <= 7
    ts = spark.createDataFrame([(1, "2020-01-01 00:00:00"), (2, "2021-06-01 12:00:00")], "k int, t string")
    ts = ts.withColumn("t", F.to_timestamp("t"))
    assert len(time_cuts(ts, "t", ranges=2)) == 1


def test_carry_forward_matches_one_window_per_key(spark):
    df = _sequence_rows(spark).withColumn("v", F.when(F.col("t") % 7 == 3, F.col("v")))
    w = Window.partitionBy("k").orderBy(F.col("t").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    plain = df.select("k", "t", F.last("v", ignorenulls=True).over(w).alias("v"))
    for cuts in (None, [], [10.0, 50.0, 51.0, 120.0]):
        assert _rows(carry_forward(df, ["k"], "t", "v", cuts=cuts)) == _rows(plain)


def test_partition_settings_cover_the_input_at_the_target_size():
    from ordermart.config import partition_settings

    conf = partition_settings(10 * 1024**4)
    assert conf["spark.sql.shuffle.partitions"] == str(10 * 1024**4 // (256 * 1024**2))
    assert conf["spark.sql.files.maxPartitionBytes"] == str(512 * 1024**2)
    assert partition_settings(100 * 1024**4)["spark.sql.shuffle.partitions"] == "100000"
    assert partition_settings(1)["spark.sql.shuffle.partitions"] == "1"
    assert partition_settings(10, target_bytes=3)["spark.sql.shuffle.partitions"] == "4"
