"""Ids keep their texts and their differences when packed."""

from __future__ import annotations

from ordermart.functions.ids import pack_ids, unpack_ids


def test_packed_ids_are_equal_exactly_when_their_texts_are(spark):
    # Made-up ids: hexadecimal ones, some in capitals, of odd length or empty, and plain text.
    texts = ["00ff", "00FF", "0ff", "ff", "", " ff", "o1", "\x01", "\x00ÿ", "01", "é", None, "8dc2de00318544b8c7b2877275149da7"]
    rows = spark.createDataFrame([(t, t) for t in texts], "id string, text string")
    packed = pack_ids(rows, "id")
    assert packed.select("id").distinct().count() == len(texts)
    assert all(r.id == r.text for r in unpack_ids(packed, "id").collect())
    assert len(packed.where("text = '8dc2de00318544b8c7b2877275149da7'").first().id) == 17
