"""Sources and sinks: CSV with inferred types, row-multiset comparison and
the three overwrite modes of the table store."""

from __future__ import annotations

import os
import uuid
from collections import Counter

import pytest
from pyspark.sql.types import IntegerType, LongType

from ordermart.plans.quality import same_rows_report
from ordermart.sources.raw import read_csv_inferred
from ordermart.sources.staging import staged_inferred_csv
from ordermart.sources.tables import TableStore


def _fresh(scratch: str, label: str) -> str:
    path = os.path.join(scratch, f"{label}-{uuid.uuid4().hex[:8]}")
    os.makedirs(path)
    return path


def test_inferred_csv_zip_is_padded_back(spark, scratch):
    root = _fresh(scratch, "csv")
    os.makedirs(os.path.join(root, "customers.csv"))
    # Made-up customers: a zip that lost nothing, one with a leading zero,
    # one missing, and a city with surrounding spaces.
    with open(os.path.join(root, "customers.csv", "part-0.csv"), "w") as f:
        f.write("customer_id,customer_unique_id,customer_zip_code_prefix,customer_city,customer_state\n")
        f.write("c1,u1,12345,rio,RJ\n")
        f.write('c2,u2,01001," sao paulo ",SP\n')
        f.write("c3,u3,,campinas,\n")
    raw = read_csv_inferred(spark, os.path.join(root, "customers.csv"))
    assert isinstance(raw.schema["customer_zip_code_prefix"].dataType, (IntegerType, LongType))
    staged = staged_inferred_csv(spark, root, "customers")
    rows = {r["customer_id"]: r for r in staged.collect()}
    assert rows["c1"]["customer_zip_code_prefix"] == "12345"
    assert rows["c2"]["customer_zip_code_prefix"] == "01001"
    assert rows["c2"]["customer_city"] == " sao paulo "
    assert rows["c3"]["customer_zip_code_prefix"] is None
    assert rows["c3"]["customer_state"] is None


def test_same_rows_report_counts_whole_row_multisets(spark):
    left_rows = [(1, "a"), (1, "a"), (2, None), (4, "d")]
    right_rows = [(1, "a"), (2, None), (3, "b"), (4, "d"), (4, "d")]
    schema = "k int, v string"
    report = same_rows_report(
        {"t": spark.createDataFrame(left_rows, schema)},
        {"t": spark.createDataFrame(right_rows, schema)},
    ).collect()[0]
    left, right = Counter(left_rows), Counter(right_rows)
    assert report["expected_rows"] == len(left_rows)
    assert report["actual_rows"] == len(right_rows)
    assert report["only_expected"] == sum((left - right).values())
    assert report["only_actual"] == sum((right - left).values())


def test_overwrite_keeping_schema_rejects_new_columns(spark, scratch):
    store = TableStore(spark, _fresh(scratch, "keep"))
    store.overwrite(spark.createDataFrame([(1, "a")], "k int, v string"), "t")
    kept = store.overwrite_keeping_schema(spark.createDataFrame([("b", 2)], "v string, k int"), "t")
    assert kept.columns == ["k", "v"] and kept.collect()[0]["k"] == 2
    with pytest.raises(ValueError):
        store.overwrite_keeping_schema(spark.createDataFrame([(3, "c", 1.0)], "k int, v string, w double"), "t")


def test_overwrite_merging_schema_keeps_old_columns_first(spark, scratch):
    store = TableStore(spark, _fresh(scratch, "merge"))
    store.overwrite(spark.createDataFrame([(1, "a")], "k int, legacy string"), "t")
    merged = store.overwrite_merging_schema(spark.createDataFrame([(2, 5.0)], "k int, w double"), "t")
    assert merged.columns == ["k", "legacy", "w"]
    row = merged.collect()[0]
    assert (row["k"], row["legacy"], row["w"]) == (2, None, 5.0)


def test_overwrite_replaces_rows_and_schema(spark, scratch):
    store = TableStore(spark, _fresh(scratch, "replace"))
    store.overwrite(spark.createDataFrame([(1, "a")], "k int, v string"), "t")
    replaced = store.overwrite(spark.createDataFrame([(2.5,)], "w double"), "t")
    assert replaced.columns == ["w"] and replaced.count() == 1
